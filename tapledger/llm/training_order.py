"""Write a corpus as pre-shuffled token sequences that training can read sequentially.

Texts are tokenized once and shuffled once. A keyed permutation assigns each sequence its slot, so no
global sort is needed, and each task writes a contiguous range of slots in order.
"""

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    concat,
    explode,
    expr,
    get,
    greatest,
    inline,
    least,
    lit,
    struct,
    substr,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema

from tapledger.errors import BadArgument
from tapledger.llm.batches import RaggedArray, lengths_to_offsets, iter_text_chunks
from tapledger.llm.columns import (
    constant_array,
    make_struct,
    text_or_empty,
    with_struct_fields,
)
from tapledger.llm.feistel import FeistelPermutation
from tapledger.llm.token_store import INDEX_DIR, MANIFEST_FILE, Manifest, shard_name
from tapledger.llm.tokenizer import Vocabulary
from tapledger.llm.workers import (
    AtomicFileWriter,
    rows_to_batches,
    create_output_folder,
    batches_to_rows,
    ship_library,
)
from tapledger.llm.working_space import shuffles_released
from tapledger.operators.scaling import materialize
from tapledger.sources.files import FileSystem
from tapledger.sources.scratch import scratch_scope


@dataclass(frozen=True)
class SequenceLayout:
    """Sequence packing and sharding settings. Shards shrink below ``max_shard_bytes`` to reach ``min_shards``.

    Shards are written in ``waves`` passes, so executor disks hold only one pass's share of the corpus at a time.
    """

    sequence_length: int = 2048
    end_token: str = "<|endoftext|>"
    min_shards: int = 64
    max_shard_bytes: int = 256 << 20
    waves: int = 3

    def __post_init__(self) -> None:
        if (
            min(self.sequence_length, self.min_shards, self.max_shard_bytes, self.waves)
            < 1
        ):
            raise BadArgument(
                "sequence_length, min_shards, max_shard_bytes and waves must be at least 1"
            )

    def sequences_per_shard(self, n_tokens: int, token_bytes: int) -> int:
        tokens_per_shard = min(
            n_tokens // self.min_shards, self.max_shard_bytes // token_bytes
        )
        return max(tokens_per_shard // self.sequence_length, 1)


def _encode_documents(
    docs: DataFrame, vocabulary: Vocabulary, end_id: int, dtype: str
) -> DataFrame:
    """Encode each document as binary ``tokens``, with their ``count`` and ``start`` offset in partition ``run``."""
    broadcast_vocabulary = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        token_offset = 0
        for batch in batches:
            row_offset = 0
            for texts in iter_text_chunks(batch["text"]):
                ids = broadcast_vocabulary.value.encoder.encode(texts)
                terminated_ids = RaggedArray(
                    np.insert(ids.values.astype(dtype), ids.bounds[1:], end_id),
                    lengths_to_offsets(ids.sizes + 1),
                )
                new_columns = {
                    "run": np.full(len(texts), partition_id),
                    "start": token_offset + terminated_ids.bounds[:-1],
                    "count": terminated_ids.sizes,
                }
                output_batch = batch.slice(row_offset, len(texts)).drop_columns("text")
                for name, values in new_columns.items():
                    output_batch = output_batch.append_column(name, pa.array(values))
                yield output_batch.append_column(
                    "tokens", terminated_ids.as_binary().cast(pa.binary())
                )
                token_offset = token_offset + len(terminated_ids.values)
                row_offset = row_offset + len(texts)

    texts_df = docs.select("doc_id", text_or_empty().alias("text"))
    id_ddl = texts_df.drop("text").schema.toDDL()
    return texts_df.mapInArrow(
        encode_partition, f"{id_ddl}, run long, start long, count long, tokens binary"
    )


def _compute_partition_offsets(encoded_df: DataFrame) -> list[int]:
    """Return each partition's start offset in the global token stream, followed by the total token count."""
    token_counts = dict(encoded_df.groupBy("run").agg(F.sum("count")).collect())
    return [
        0,
        *accumulate(
            token_counts.get(partition_id, 0)
            for partition_id in range(max(token_counts, default=-1) + 1)
        ),
    ]


def _split_at_sequence_boundaries(
    encoded_df: DataFrame, partition_offsets: list[int], manifest: Manifest
) -> DataFrame:
    """Split documents at sequence boundaries, assign each segment a shard and offset, and pad the final segment."""
    seq_len = manifest.sequence_length
    token_bytes = manifest.token_bytes
    permutation = FeistelPermutation(manifest.n_sequences, manifest.shuffle_key)

    @arrow_udf("long")
    def assign_slots_udf(sequence_ids: pa.Array) -> pa.Array:
        return pa.array(permutation.forward(sequence_ids.to_numpy()))

    doc_start = col("start")
    sequence_start = col("sequence") * seq_len
    segment_start = greatest(doc_start, sequence_start)
    segment_end = least(doc_start + col("count"), sequence_start + seq_len)
    tokens = substr(
        "tokens",
        ((segment_start - doc_start) * token_bytes + 1).cast("int"),
        ((segment_end - segment_start) * token_bytes).cast("int"),
    )
    padding = np.full(
        -manifest.n_tokens % seq_len, manifest.end_id, manifest.dtype
    ).tobytes()
    segments_df = (
        encoded_df.withColumn(
            "start",
            doc_start + get(constant_array(partition_offsets, "bigint"), col("run")),
        )
        .withColumn(
            "sequence",
            explode(
                expr(
                    f"sequence(start DIV {seq_len}, (start + count - 1) DIV {seq_len})"
                )
            ),
        )
        .select(
            "doc_id",
            (segment_start - doc_start).alias("first_token"),
            (segment_end - segment_start).alias("n_tokens"),
            "sequence",
            (segment_start - sequence_start).alias("position"),
            when(segment_end == manifest.n_tokens, concat(tokens, lit(padding)))
            .otherwise(tokens)
            .alias("tokens"),
        )
        # The generator forces slicing before the Python UDF, which would otherwise buffer a full document per segment.
        .select(inline(array(struct("*"))))
    )
    slot = col("slot")
    slots_per_shard = manifest.sequences_per_shard
    return with_struct_fields(
        segments_df, make_struct(slot=assign_slots_udf("sequence"))
    ).withColumns(
        {
            "shard": expr(f"slot DIV {slots_per_shard}").cast("int"),
            "byte_offset": (slot % slots_per_shard * seq_len + col("position"))
            * token_bytes,
        }
    )


def _write_token_shards(
    segments_df: DataFrame, shards: range, folder: str, manifest: Manifest
) -> DataFrame:
    """Return the index rows for ``shards``. Evaluating them writes the shard files; task retries are idempotent."""
    schema = (
        segments_df.drop("tokens").withColumn("crc32", lit(None).cast("long")).schema
    )

    def write_partition(rows: Iterator[dict]) -> Iterator[dict]:
        for shard, shard_segments in groupby(rows, itemgetter("shard")):
            with AtomicFileWriter(folder) as file:
                for segment in shard_segments:
                    tokens = segment.pop("tokens")
                    file.write(tokens)
                    yield {**segment, "crc32": zlib.crc32(tokens)}
                if file.size != len(manifest.slots_of(shard)) * manifest.stride:
                    raise OSError(f"the pieces of shard {shard} do not fill its slots")
                file.publish(shard_name(shard))

    filtered_df = segments_df.where(col("shard").between(shards.start, shards.stop - 1))
    sorted_df = filtered_df.repartitionById(
        max(len(shards), 1), "shard"
    ).sortWithinPartitions("slot", "position")
    return sorted_df.mapInArrow(
        lambda batches: rows_to_batches(
            write_partition(batches_to_rows(batches)), to_arrow_schema(schema)
        ),
        schema,
    )


def write_training_order(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    shuffle_key: str,
    layout: SequenceLayout = SequenceLayout(),
) -> DataFrame:
    """Tokenize ``text``, pack it into sequences, and write them shuffled to fixed-stride shards in a new directory.

    Documents are concatenated in input order, each followed by the end token. The end token's string is
    treated as ordinary text if it appears in a document. The last sequence is padded with end tokens.
    Use :mod:`tapledger.llm.token_store` to read the output.

    Returns the index, which is stored with the shards and has one row per document segment within a
    sequence: ``doc_id``, ``first_token`` and ``n_tokens`` within the document, the ``sequence`` and the
    ``position`` in it, and the segment's ``slot``, ``shard``, ``byte_offset`` and ``crc32`` (including padding).

    A null or empty text produces only an end token, and a long text may span multiple sequences.
    Rows are not deduplicated, and ids may be null. Empty input produces a manifest with no
    shards. All other columns are ignored, regardless of name.
    """
    spark = docs.sparkSession
    vocabulary = Vocabulary.load(tokenizer_path, special_strings_are_text=True)
    end_id = vocabulary.encoder.tokenizer.token_to_id(layout.end_token)
    if end_id is None:
        raise BadArgument(f"{tokenizer_path} has no token {layout.end_token!r}")
    dtype = "<u2" if vocabulary.encoder.n_ids <= 1 << 16 else "<u4"

    ship_library(spark)
    folder_uri = create_output_folder(spark, folder)
    with scratch_scope(spark):
        encoded_df = materialize(_encode_documents(docs, vocabulary, end_id, dtype))
        partition_offsets = _compute_partition_offsets(encoded_df)
        manifest = Manifest(
            n_tokens=partition_offsets[-1],
            sequence_length=layout.sequence_length,
            sequences_per_shard=layout.sequences_per_shard(
                partition_offsets[-1], np.dtype(dtype).itemsize
            ),
            dtype=dtype,
            end_id=end_id,
            shuffle_key=shuffle_key,
            tokenizer_sha256=vocabulary.sha256,
        )
        segments_df = _split_at_sequence_boundaries(
            encoded_df, partition_offsets, manifest
        )
        with shuffles_released(spark):
            for start, stop in pairwise(
                manifest.n_shards * wave // layout.waves
                for wave in range(layout.waves + 1)
            ):
                index_df = _write_token_shards(
                    segments_df, range(start, stop), folder_uri, manifest
                )
                index_df.write.parquet(f"{folder}/{INDEX_DIR}", mode="append")
    FileSystem(spark, folder).write_text(
        f"{folder}/{MANIFEST_FILE}", manifest.to_json()
    )
    return spark.read.schema(index_df.schema).parquet(f"{folder}/{INDEX_DIR}")
