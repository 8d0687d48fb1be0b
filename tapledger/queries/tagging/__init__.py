"""Queries for the item dictionary, its monthly review and line tagging."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tapledger.codes import ITEM_KEY
from tapledger.operators import dictionary, review, spellings, tag_model
from tapledger.plans import tag_review
from tapledger.plans import tagging as jobs
from tapledger.queries.scratch_runs import (
    REVIEW_MONTH,
    get_job_output,
    create_month_run,
)
from tapledger.sources.formats import CSV
from tapledger.sources.scratch import scratch_folder
from tapledger.sources.tables import Tables


def write_tag_sheet_csv(sheet_df: DataFrame) -> str:
    """Write a tag sheet in the CSV format that reviewers submit, and return its path."""
    path = f"{scratch_folder(sheet_df.sparkSession)}/sheet"
    CSV.writer(sheet_df).save(path)
    return path


def _with_ground_truth_item(df: DataFrame, tables: Tables) -> DataFrame:
    """Add each item key's reviewed tag as ``true_item``, the ground truth for model evaluation."""
    labels_df = dictionary.extract_sheet_tags(
        tables["tag_reviews"], tables["item_master"]
    )
    return df.join(labels_df.withColumnRenamed("item", "true_item"), ITEM_KEY, "left")


def tag_candidates(
    spark: SparkSession, data_dir: str, month: str = REVIEW_MONTH
) -> DataFrame:
    """Return the base table's item keys with amount, price, barcode and type, flagged as known or new."""
    return tag_review.prepare_candidates(
        create_month_run(spark, data_dir, month, "base_lines")
    )


def tag_prediction(
    spark: SparkSession, data_dir: str, month: str = REVIEW_MONTH
) -> DataFrame:
    """Predict a tag for each unreviewed item key and return it with the ground-truth tag."""
    run = create_month_run(spark, data_dir, month, "base_lines")
    return _with_ground_truth_item(tag_review.propose_tags(run), run.tables)


def tag_review_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an error score for each auto-assigned dictionary tag, and whether the review found it incorrect."""
    tables = Tables(spark, data_dir)
    scores_df = tag_model.score_tag_errors(
        tables["item_dictionary"], tag_model.train(tables["item_dictionary"])
    )
    is_wrong = col("item") != col("true_item")
    return _with_ground_truth_item(scores_df, tables).select(
        *scores_df.columns, is_wrong.alias("is_wrong")
    )


def similar_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each new item key, return the most similar reviewed key with the same item size, and its tag."""
    tables = Tables(spark, data_dir)
    new_keys_df = dictionary.find_new_keys(
        tables["base_lines"], tables["item_dictionary"]
    )
    return spellings.similar_spellings(new_keys_df, tables["item_dictionary"])


def barcode_spelling_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster item keys linked by shared barcodes and count the reviewed tags in each cluster."""
    tables = Tables(spark, data_dir)
    return review.barcode_clusters(tables["base_lines"], tables["item_dictionary"])


def keyword_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a fallback category to each unreviewed item key using the keyword list."""
    tables = Tables(spark, data_dir)
    unreviewed_df = review.find_unconfirmed_keys(
        tables["base_lines"], tables["item_dictionary"]
    )
    return review.categorize_by_keyword(unreviewed_df, tables["control_lists"])


def review_sheet(
    spark: SparkSession, data_dir: str, month: str = REVIEW_MONTH
) -> DataFrame:
    """Return each item key's tag alongside the most frequent tag for its barcode."""
    return get_job_output(
        lambda: tag_review.prepare_review_sheet(
            create_month_run(spark, data_dir, month, "base_lines")
        )
    )


def review_priority(
    spark: SparkSession, data_dir: str, month: str = REVIEW_MONTH
) -> DataFrame:
    """Identify the unreviewed item keys that need manual review, with the reason for each."""
    return tag_review.prioritise_review(
        create_month_run(spark, data_dir, month, "base_lines")
    )


def review_checks(
    spark: SparkSession, data_dir: str, month: str = REVIEW_MONTH
) -> DataFrame:
    """Submit the reviewed tag sheet and return its validation findings."""
    run = create_month_run(spark, data_dir, month, "base_lines")
    get_job_output(
        lambda: jobs.accept_tag_sheet(
            run, write_tag_sheet_csv(run.tables["tag_reviews"])
        )
    )
    return run.read("sheet_findings")


def dictionary_merge(
    spark: SparkSession, data_dir: str, month: str = REVIEW_MONTH
) -> DataFrame:
    """Merge the reviewed tag sheet into the dictionary. Conflicts are flagged and block publishing."""
    return get_job_output(
        lambda: jobs.merge_dictionary(
            create_month_run(spark, data_dir, month, "tag_reviews")
        )
    )


def tag_base_lines(
    spark: SparkSession, data_dir: str, month: str = REVIEW_MONTH
) -> DataFrame:
    """Tag each base line with its product. Ambiguous lines are flagged and block publishing for the month."""
    tagged_df = get_job_output(
        lambda: jobs.tag_lines(create_month_run(spark, data_dir, month, "base_lines"))
    )
    return tagged_df.select(
        "iss_id",
        "item_no",
        "wr_dt",
        "sup_rgno",
        "byr_rgno",
        *ITEM_KEY,
        "sup_amt",
        "item",
        "status",
    )


def dictionary_progress(
    spark: SparkSession, data_dir: str, month: str = REVIEW_MONTH
) -> DataFrame:
    """Summarize the dictionary's review statuses before and after the monthly merge."""
    return jobs.summarise_dictionary(
        create_month_run(spark, data_dir, month, "tag_reviews")
    )


def review_workload(
    spark: SparkSession, data_dir: str, month: str = REVIEW_MONTH
) -> DataFrame:
    """Count the previously unreviewed item keys that were checked automatically versus manually."""
    return jobs.summarise_workload(
        create_month_run(spark, data_dir, month, "tag_reviews")
    )
