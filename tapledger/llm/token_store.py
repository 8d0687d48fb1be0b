"""Storage format for token shards, with readers that can resume from any slot."""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tapledger.llm.workers import open_file, ship_library

MANIFEST_FILE = "manifest.json"
INDEX_DIR = "index"

_READ_BYTES = 4 << 20


@dataclass(frozen=True)
class Manifest:
    """Metadata needed to read the shards. It is written last, so a directory without it is incomplete.

    The sequence in slot s is stored in shard ``s // sequences_per_shard``, at a byte offset of the remainder
    times :attr:`stride`. Shards are headerless arrays of little-endian token ids of type ``dtype``.
    """

    n_tokens: int
    sequence_length: int
    sequences_per_shard: int
    dtype: str
    end_id: int
    shuffle_key: str
    tokenizer_sha256: str

    @classmethod
    def read(cls, folder: str) -> Manifest:
        with open_file(f"{folder}/{MANIFEST_FILE}") as file:
            return cls(**json.loads(file.read()))

    def to_json(self) -> str:
        return json.dumps(asdict(self), indent=2)

    @property
    def n_sequences(self) -> int:
        return -(-self.n_tokens // self.sequence_length)

    @property
    def n_shards(self) -> int:
        return -(-self.n_sequences // self.sequences_per_shard)

    @property
    def token_bytes(self) -> int:
        return np.dtype(self.dtype).itemsize

    @property
    def stride(self) -> int:
        return self.sequence_length * self.token_bytes

    def slots_of(self, shard: int) -> range:
        return range(
            shard * self.sequences_per_shard,
            min((shard + 1) * self.sequences_per_shard, self.n_sequences),
        )


def shard_name(shard: int) -> str:
    return f"shard-{shard:06d}.bin"


def _read_blocks(
    folder: str, manifest: Manifest, shard: int, first_slot: int
) -> Iterator[tuple[range, np.ndarray]]:
    """Seek once to ``first_slot``, then yield the shard's slots and sequences in blocks of a few megabytes."""
    slots = manifest.slots_of(shard)
    n_skipped = min(max(first_slot - slots.start, 0), len(slots))
    slots_per_block = max(_READ_BYTES // manifest.stride, 1)
    with open_file(f"{folder}/{shard_name(shard)}") as file:
        file.seek(n_skipped * manifest.stride)
        for start in range(n_skipped, len(slots), slots_per_block):
            block_slots = slots[start : start + slots_per_block]
            tokens = np.frombuffer(
                file.read(len(block_slots) * manifest.stride), manifest.dtype
            )
            yield block_slots, tokens.reshape(
                len(block_slots), manifest.sequence_length
            )


def stream_sequences(folder: str, first_slot: int = 0) -> Iterator[np.ndarray]:
    """Yield sequences in training order without Spark. To resume, set ``first_slot`` to the number already consumed."""
    manifest = Manifest.read(folder)
    for shard in range(first_slot // manifest.sequences_per_shard, manifest.n_shards):
        for _, sequences in _read_blocks(folder, manifest, shard, first_slot):
            yield from sequences


def read_sequences(spark: SparkSession, folder: str, first_slot: int = 0) -> DataFrame:
    """Read each ``slot`` and its ``token_ids``, starting at ``first_slot`` and using one task per shard."""
    ship_library(spark)
    manifest = Manifest.read(folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (
            shard_id for batch in batches for shard_id in batch["id"].to_pylist()
        ):
            for slots, sequences in _read_blocks(folder, manifest, shard, first_slot):
                ids = pa.FixedSizeListArray.from_arrays(
                    sequences.ravel().astype(np.int32), manifest.sequence_length
                )
                yield pa.record_batch(
                    [pa.array(slots), ids.cast(pa.list_(pa.int32()))],
                    ["slot", "token_ids"],
                )

    shards = range(first_slot // manifest.sequences_per_shard, manifest.n_shards)
    shard_ids_df = spark.range(
        shards.start, shards.stop, numPartitions=max(len(shards), 1)
    )
    return shard_ids_df.mapInArrow(read_partition, "slot long, token_ids array<int>")
