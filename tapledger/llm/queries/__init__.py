"""Entry points that run each corpus operator on full input tables with production settings.

Operators that write files use a new scratch directory. The ``.sql`` files in this package contain
equivalent DuckDB queries for the results that can be expressed in SQL.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    crc32,
    lit,
    md5,
    octet_length,
    sha2,
    size,
    sort_array,
    zeroifnull,
)

from tapledger.llm.decontamination import find_contamination
from tapledger.llm.jaccard import find_similarity_groups
from tapledger.llm.language import identify_language, train_language_model
from tapledger.llm.mixing import mix_sources
from tapledger.llm.pii import replace_personal_data
from tapledger.llm.quality import LINE_RULES, assess_quality
from tapledger.llm.sharding import text_size, write_shards
from tapledger.llm.shingles import Similarity
from tapledger.llm.token_counts import count_tokens
from tapledger.llm.tokenizer import tokenizer_file
from tapledger.llm.training_order import write_training_order
from tapledger.llm.warc import read_records, write_warc
from tapledger.sources.scratch import scratch_folder

COUNTING_TOKENIZER = "word_bpe_49k.json"
TRAINING_TOKENIZER = "byte_bpe_50k.json"
CONTEXT_TOKENS = 2048
SHARDS = 8
NEAR_DUPLICATE_SIMILARITY = Similarity(width=3, percent=90)
SHUFFLE_KEY = "first-epoch"

SURROGATE_KEY_SETTING = "spark.tapledger.surrogateSecret"
_DEMO_SURROGATE_KEY = "for trials only"


def statement(name: str) -> str:
    """Read the ``.sql`` file for the named query."""
    return Path(__file__).with_name(f"{name}.sql").read_text(encoding="utf-8")


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, filter result and line removal counts."""
    return assess_quality(table(spark, data_dir, "documents")).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            "base_failed",
            "kept",
        ),
        "reject_reason",
        *(f"n_{rule}_lines" for rule in LINE_RULES),
        "lost_chars",
        md5("clean_text").alias("clean_md5"),
    )


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context length."""
    return count_tokens(
        table(spark, data_dir, "documents"), tokenizer_file(COUNTING_TOKENIZER)
    ).select(
        "doc_id",
        zeroifnull(octet_length("text")).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus to size-balanced shards and read back each document's shard and slot."""
    sharded_df = write_shards(
        table(spark, data_dir, "documents"), f"{scratch_folder(spark)}/shards", SHARDS
    )
    return sharded_df.select(
        "doc_id",
        text_size().alias("size"),
        zeroifnull(crc32(col("text").cast("binary"))).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark contamination metrics and a hash of the matched item ids."""
    contamination_df = find_contamination(
        table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark")
    )
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(
            array_join(sort_array(col("item_ids").cast("array<string>")), ","), 256
        ).alias("items_sha256"),
        "contaminated",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on a 75% split. The rest are flagged ``held_out``."""
    fold = crc32(col("doc_id").cast("string").cast("binary")) % 4
    docs = table(spark, data_dir, "documents").withColumn(
        "held_out", fold.eqNullSafe(2)
    )
    model = train_language_model(docs.filter(fold != 2))
    return identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def pseudonymous_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII in each document with surrogate values keyed by ``spark.tapledger.surrogateSecret``."""
    secret = spark.conf.get(SURROGATE_KEY_SETTING, _DEMO_SURROGATE_KEY)
    return replace_personal_data(table(spark, data_dir, "documents"), secret).select(
        "doc_id",
        "text",
        size("replacements").cast("long").alias("n_replaced"),
        array_join(sort_array(array_distinct("replacements.kind")), ",").alias("kinds"),
    )


def training_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as shuffled training sequences and return the index of each document's token locations."""
    docs = table(spark, data_dir, "documents")
    return write_training_order(
        docs, scratch_folder(spark), tokenizer_file(TRAINING_TOKENIZER), SHUFFLE_KEY
    )


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and the number of documents it matches."""
    return find_similarity_groups(
        table(spark, data_dir, "documents"), NEAR_DUPLICATE_SIMILARITY
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the corpus to rebalance its sources at the same total size, with one row per document occurrence."""
    return mix_sources(table(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC files and read each page's record back through the index."""
    folder = scratch_folder(spark)
    records_df = read_records(
        write_warc(table(spark, data_dir, "pages"), folder), folder
    )
    return records_df.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
