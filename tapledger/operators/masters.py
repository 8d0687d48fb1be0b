"""Lookups on the master tables and the manually maintained control lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_overlap, col, lit


def filter_active(master: DataFrame) -> DataFrame:
    """Return the active rows of a master table."""
    return master.filter(col("use_yn") == "Y")


def get_service_items(items: DataFrame, *services: str) -> DataFrame:
    """Return the active products covered by any of the given services."""
    return filter_active(items).filter(arrays_overlap("services", lit(list(services))))


def get_service_menus(menus: DataFrame, service: str) -> DataFrame:
    """Return the active menus of a service."""
    return filter_active(menus).filter(col("service_cd") == service)


def get_list_codes(
    control_lists: DataFrame, *list_names: str, column: str
) -> DataFrame:
    """Return the codes in the named lists, aliased to ``column`` for use as a join key."""
    return control_lists.filter(col("list_cd").isin(*list_names)).select(
        col("code").alias(column)
    )


def get_city_entries(control_lists: DataFrame, list_name: str) -> DataFrame:
    """Return a list's provinces and cities (``addr1``, ``addr2``), with a value column named after the list."""
    entries = control_lists.filter(col("list_cd") == list_name)
    return (
        entries.select("code", "code2", "val")
        .distinct()
        .toDF("addr1", "addr2", list_name)
    )


def get_city_mapping(control_lists: DataFrame, list_name: str) -> DataFrame:
    """Return the rows of :func:`get_city_entries` that have a non-null value."""
    return get_city_entries(control_lists, list_name).filter(col(list_name).isNotNull())


def get_territories(control_lists: DataFrame) -> DataFrame:
    """Return the provinces that are sales territories, with the sequence used to break ties within a cohort."""
    entries = control_lists.filter(col("list_cd") == "territory")
    return entries.groupBy(col("code").alias("addr1")).agg(
        F.min("seq").alias("territory_seq")
    )


def filter_company_source(companies: DataFrame, source: str) -> DataFrame:
    """Select one address source: 'master', 'fixed' or 'legacy'. The active flag applies only to 'fixed' rows."""
    source_rows = companies.filter(col("src") == source)
    return (filter_active(source_rows) if source == "fixed" else source_rows).drop(
        "src", "use_yn"
    )
