"""Queries on addresses, buildings and the company master."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, array_size

from tapledger.functions.months import add_months, utc_month
from tapledger.operators import addresses, companies
from tapledger.operators.masters import filter_company_source
from tapledger.plans import companies as jobs
from tapledger.plans import upstream
from tapledger.plans.run import Run
from tapledger.queries.scratch_runs import (
    CLOSED_MONTH,
    COLLECTED_MONTH,
    REVIEW_MONTH,
    create_backfill_run,
    create_month_run,
)
from tapledger.sources.tables import Tables


def _create_all_liquor_run(spark: SparkSession, data_dir: str) -> Run:
    """Create a run for the latest month that uses the liquor lines from all months as its input."""
    run = create_backfill_run(spark, data_dir, "invoice_lines")
    return replace(
        run, months=run.months[-1], given={"liquor_lines": upstream.liquor_lines(run)}
    )


def address_search_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the distinct addresses from all liquor lines to the address search queue, and read the file back."""
    return jobs.queue_addresses(_create_all_liquor_run(spark, data_dir))


def address_web_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record the building numbers returned by the external search service for every address on a liquor line.

    Addresses missing from the search log stay 'pending' unless ``spark.tapledger.addressSearchUrl`` is set.
    """
    results = jobs.search_addresses(_create_all_liquor_run(spark, data_dir))
    hit_columns = [
        array_size("hits").alias("hit_cnt"),
        array_join("hits", " ").alias("hits"),
    ]
    return results.select("src_adrs", "search_text", "status", *hit_columns)


def address_dictionary_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed an address dictionary from the search log, upsert the latest month of searches, and return it."""
    run = create_month_run(spark, data_dir, COLLECTED_MONTH)
    latest_month = (
        run.tables["address_searches"].agg(utc_month(F.max("searched_ts"))).first()[0]
        or run.month
    )
    jobs.update_address_dictionary(run.for_months(add_months(latest_month, -1)))
    return jobs.update_address_dictionary(run.for_months(latest_month)).drop(
        *addresses.SEARCH_ORDER_COLUMNS
    )


def building_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each building in the register."""
    return addresses.get_latest_buildings(Tables(spark, data_dir)["buildings"])


def address_register_match(
    spark: SparkSession, data_dir: str, month: str = REVIEW_MONTH
) -> DataFrame:
    """Match base line addresses that no search resolved against the building register, token by token."""
    return jobs.match_open_addresses(
        create_month_run(spark, data_dir, month, "base_lines")
    )


def company_population_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each company's transaction amounts by raw name, raw address and population."""
    tables = Tables(spark, data_dir)
    return companies.aggregate_population_amounts(
        tables["base_lines"], tables["item_dictionary"], tables["item_master"]
    )


def company_representatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each company's representative building and name."""
    address_lookup = addresses.address_dictionary(
        Tables(spark, data_dir)["address_searches"]
    )
    return companies.select_company_representatives(
        company_population_amounts(spark, data_dir), address_lookup
    )


def company_refined_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's standardized address from the building register, split into area levels."""
    return companies.refined_addresses(
        company_representatives(spark, data_dir), building_latest(spark, data_dir)
    )


def company_master_build(
    spark: SparkSession, data_dir: str, month: str = REVIEW_MONTH
) -> DataFrame:
    """Build and store the company master for the base lines."""
    return jobs.build_company_master(
        create_month_run(spark, data_dir, month, "base_lines")
    )


def company_city_variant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the company master with city districts moved to the neighbourhood level."""
    variant = companies.move_district_to_neighbourhood(
        filter_company_source(Tables(spark, data_dir)["companies"], "master")
    )
    return variant.select("com_rgno", "addr1", "addr2", "addr3d", "addr3r", "addr3")


def company_master_quality(
    spark: SparkSession, data_dir: str, month: str = CLOSED_MONTH
) -> DataFrame:
    """Count the companies with a standardized address, by address source and age."""
    return jobs.summarise_company_master(create_month_run(spark, data_dir, month))
