"""File stream sources that read Parquet files as they arrive in a directory."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tapledger.sources.schemas import SCHEMAS
from tapledger.sources.scratch import scratch_folder
from tapledger.sources.tables import Tables


@dataclass(frozen=True)
class FileStreamSource:
    """A directory read as a stream, with at most ``files_per_batch`` files per micro-batch.

    With a trigger ``interval`` such as '5 minutes', the query keeps polling the directory. Without one,
    it processes the available files and stops, and the next run resumes from the checkpoint.
    """

    spark: SparkSession
    folder: str
    files_per_batch: int = 1000
    interval: str | None = None

    def read(self, table_name: str) -> DataFrame:
        """Return a streaming DataFrame with the declared schema of the given input table."""
        reader = self.spark.readStream.schema(SCHEMAS[table_name]).option(
            "maxFilesPerTrigger", self.files_per_batch
        )
        return reader.parquet(self.folder)

    def start(
        self,
        stream_df: DataFrame,
        output_mode: str,
        output_dir: str,
        write_batch: Callable[[DataFrame, int], None],
    ) -> StreamingQuery:
        """Start a query that passes each micro-batch to ``write_batch``. A restart may replay the last batch.

        The checkpoint is stored under ``output_dir`` to keep it with the output.
        """
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = stream_df.writeStream.outputMode(output_mode).option(
            "checkpointLocation", f"{output_dir}/_stream"
        )
        return writer.trigger(**trigger).foreachBatch(write_batch).start()


def create_replay_source(
    tables: Tables, table_name: str, num_batches: int = 3
) -> FileStreamSource:
    """Create a source that replays a stored table in several batches, to backfill a stream's metrics.

    The table's files are read in place. If there are too few, the table is first split into more files in scratch space.
    """
    df = tables[table_name]
    source_dir = tables.path(table_name)
    if len(df.inputFiles()) < num_batches:
        source_dir = f"{scratch_folder(tables.spark)}/inbox"
        df.write.option(
            "maxRecordsPerFile", math.ceil(df.count() / num_batches)
        ).parquet(source_dir)
        df = tables.spark.read.schema(df.schema).parquet(source_dir)
    return FileStreamSource(
        tables.spark, source_dir, math.ceil(len(df.inputFiles()) / num_batches)
    )
