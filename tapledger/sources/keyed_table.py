"""A merge-on-read table with upserts by key, whose cost is proportional to the size of the update."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by, struct
from pyspark.sql.types import StructType

from tapledger.sources.datasets import Dataset, Partition
from tapledger.sources.series import find_last_sequence_number, serial

_UPDATE_NUMBER_COLUMN = "update_no"
_CHANGES, _SNAPSHOT = "changes", "snapshot"


class KeyedTable:
    """A table with one row per key. Updates are appended, merged on read and periodically compacted into a snapshot.

    For each key, the row with the greatest ``ordering_columns`` values is kept, with ties broken by
    the latest update. If ``schema`` is given, the table reads as empty before its first update.
    Only the latest snapshot and subsequent updates are listed, regardless of history length.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        ordering_columns: Sequence[str] = (),
        *,
        schema: StructType | None = None,
        snapshot_every: int = 16,
    ):
        self._schema = schema
        self._parts = Dataset(spark, path, ("update", "kind"))
        self._keys = list(keys)
        self._newest_by = [*ordering_columns, _UPDATE_NUMBER_COLUMN]
        self._snapshot_every = snapshot_every
        self._last_seen = 0

    def exists(self) -> bool:
        return self._last_update() > 0

    def upsert(self, df: DataFrame) -> None:
        """Upsert rows atomically. Reapplying the latest update is idempotent."""
        update_number = self._last_update() + 1
        self._store(df, update_number, _CHANGES)
        if update_number % self._snapshot_every == 0:
            self._store(self.read(), update_number, _SNAPSHOT)

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        partitions = self._live_parts()
        if self._schema and not partitions:
            return self._parts.spark.createDataFrame([], self._schema)
        df = self._parts.read(partitions)
        columns = [name for name in df.columns if name != _UPDATE_NUMBER_COLUMN]
        values = struct(*(name for name in columns if name not in self._keys))
        latest_df = df.groupBy(*self._keys).agg(
            max_by(values, struct(*self._newest_by)).alias("current")
        )
        return latest_df.select(*self._keys, "current.*").select(*columns)

    def _store(self, df: DataFrame, update_number: int, kind: str) -> None:
        self._parts.write(
            df.withColumn(_UPDATE_NUMBER_COLUMN, lit(update_number).cast("long")),
            (serial(update_number), kind),
        )
        self._last_seen = update_number

    def _last_update(self) -> int:
        self._last_seen = find_last_sequence_number(
            lambda number: self._parts.has((serial(number), _CHANGES)), self._last_seen
        )
        return self._last_seen

    def _live_parts(self) -> list[Partition]:
        last_update = self._last_update()
        snapshot_candidates = range(
            last_update - last_update % self._snapshot_every, 0, -self._snapshot_every
        )
        last_snapshot = next(
            (
                number
                for number in snapshot_candidates
                if self._parts.has((serial(number), _SNAPSHOT))
            ),
            0,
        )
        changes = [
            (serial(number), _CHANGES)
            for number in range(last_snapshot + 1, last_update + 1)
        ]
        return (
            [(serial(last_snapshot), _SNAPSHOT), *changes] if last_snapshot else changes
        )
