"""Pipeline that turns raw documents into token shards in training order.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. All stages
but the last return documents with the same columns as their input. See the underlying operators for
how each stage handles nulls, duplicate rows and empty tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tapledger.llm import decontamination, jaccard, mixing, quality, training_order
from tapledger.llm.queries import SHUFFLE_KEY, TRAINING_TOKENIZER, table
from tapledger.llm.shingles import Similarity
from tapledger.llm.tokenizer import tokenizer_file
from tapledger.operators.scaling import materialize
from tapledger.sources.scratch import scratch_folder

OUTPUT_SETTING = "spark.tapledger.tokenShardFolder"


def clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out lines and documents that fail the quality rules."""
    cleaned_df = quality.keep_clean(docs)
    if "n_chars" not in docs.columns:
        return cleaned_df
    return cleaned_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each group."""
    return jaccard.drop_near_duplicates(docs, Similarity(width=5, percent=80))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap too much with the benchmark."""
    return decontamination.drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Rebalance the sources. Return one row for each time a document is sampled, in mixture order."""
    return mixing.mix_sources_sorted(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the shards to ``spark.tapledger.tokenShardFolder`` (scratch if unset) and return the shard index."""
    output_dir = spark.conf.get(OUTPUT_SETTING, None) or scratch_folder(spark)
    return training_order.write_training_order(
        docs, output_dir, tokenizer_file(TRAINING_TOKENIZER), SHUFFLE_KEY
    )


STAGES = [
    ("quality_rules", clean),
    ("jaccard_join", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix),
    ("token_output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet for the next stage."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
