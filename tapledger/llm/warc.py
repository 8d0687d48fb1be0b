"""Write indexed WARC archives and read selected records with byte-range requests."""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote, unquote

from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, coalesce, col, floor, lit, sha2, unhex
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tapledger import __version__
from tapledger.llm.warc_format import (
    IDENTICAL_PAYLOAD_PROFILE,
    RESPONSE,
    REVISIT,
    CorruptRecordError,
    WarcRecord,
    escape_header_value,
    build_http_header,
    serialize_record,
    payload_digest,
)
from tapledger.llm.workers import (
    AtomicFileWriter,
    rows_to_batches,
    create_output_folder,
    open_file,
    batches_to_rows,
    ship_library,
)
from tapledger.operators.ranking import first_per_key
from tapledger.operators.scaling import (
    prepare_lookup,
    materialize,
    repartition_by_keys,
    union_by_name,
)
from tapledger.sources.files import FileSystem
from tapledger.sources.scratch import scratch_scope

INDEX_DIR = "index"

_NO_URL = "about:blank"
_MAX_RECORDS = 100_000  # Limit per archive: its index rows are buffered in memory until its file name is known.
_LOCATION_SCHEMA = (
    "record_type string, record_id string, file string, offset long, length long"
)
_RECORD_SCHEMA = (
    "page_id string, url string, record_type string, payload_bytes long, payload_digest string, "
    "refers_to string, payload binary"
)


@dataclass(frozen=True)
class ReadPlan:
    """Settings for coalescing range reads and splitting them across tasks.

    Records at most ``max_gap`` bytes apart are merged into one request, up to ``max_request`` bytes.
    Each archive is divided into splits of ``split_bytes``, and each split is read by one task.
    """

    max_gap: int = 64 << 10
    max_request: int = 8 << 20
    split_bytes: int = 8 << 20


def _serialize_page(page: dict, date: str) -> bytes:
    def encode_id(name: str) -> str | None:
        return None if page[name] is None else quote(str(page[name]))

    fields = {
        "WARC-Type": page["record_type"],
        "WARC-Record-ID": page["record_id"],
        "WARC-Date": date,
        "WARC-Target-URI": escape_header_value(page["url"] or _NO_URL),
        "WARC-Payload-Digest": f"sha1:{page['payload_digest']}",
        "Page-ID": encode_id("page_id"),
        "Content-Type": "application/http; msgtype=response",
    }
    if page["record_type"] == REVISIT:
        fields |= {
            "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": page["original_record_id"],
            "WARC-Refers-To-Target-URI": escape_header_value(
                page["original_url"] or _NO_URL
            ),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": encode_id("refers_to"),
        }
    return serialize_record(
        fields, build_http_header(page["payload_bytes"]) + page.pop("payload", b"")
    )


@dataclass(frozen=True)
class _ArchiveWriter:
    """Writes a partition's pages to archives of about ``archive_bytes`` and yields their index rows.

    File names include a hash of the records. A retried task therefore writes either an identical file
    or one with a different name, and never invalidates the index rows of a completed task.
    """

    folder: str
    date: str
    archive_bytes: int

    def record_id(self, *parts: object) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr((self.folder, self.date, *parts))).urn}>"

    def _opening(self, first_record_id: str) -> bytes:
        fields = {
            "WARC-Type": "warcinfo",
            "WARC-Record-ID": self.record_id(first_record_id),
            "WARC-Date": self.date,
            "Content-Type": "application/warc-fields",
        }
        return serialize_record(
            fields,
            f"software: tapledger/{__version__}\r\nformat: WARC File Format 1.1\r\n".encode(),
        )

    def _described(
        self, pages: Iterable[dict], record_type: str, partition_id: int
    ) -> Iterator[dict]:
        for row_index, page in enumerate(pages):
            if record_type == RESPONSE:
                page |= {
                    "payload_bytes": len(page["payload"]),
                    "payload_digest": payload_digest(page["payload"]),
                }
            record_id = self.record_id(
                record_type, partition_id, row_index, page["content"]
            )
            yield page | {"record_type": record_type, "record_id": record_id}

    def write(self, pages: Iterable[dict], record_type: str) -> Iterator[dict]:
        partition_id = TaskContext.get().partitionId()
        pages = self._described(pages, record_type, partition_id)
        for first_page in pages:
            index_rows, archive_hash = [], hashlib.sha1()
            with AtomicFileWriter(self.folder) as archive:
                archive.write(self._opening(first_page["record_id"]))
                for page in chain([first_page], pages):
                    gzip_member = _serialize_page(page, self.date)
                    index_rows.append(
                        page | {"offset": archive.size, "length": len(gzip_member)}
                    )
                    archive.write(gzip_member)
                    archive_hash.update(gzip_member)
                    if (
                        archive.size >= self.archive_bytes
                        or len(index_rows) >= _MAX_RECORDS
                    ):
                        break
                file_name = f"{record_type}s-{partition_id:05d}-{archive_hash.hexdigest()[:20]}.warc.gz"
                archive.publish(file_name)
            yield from (page | {"file": file_name} for page in index_rows)


def _map_partitions(
    df: DataFrame, func: Callable[[Iterator[dict]], Iterable[dict]], schema_ddl: str
) -> DataFrame:
    schema = StructType.fromDDL(schema_ddl)
    return df.mapInArrow(
        lambda batches: rows_to_batches(
            func(batches_to_rows(batches)), to_arrow_schema(schema)
        ),
        schema,
    )


def write_warc(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    archive_bytes: int = 1 << 30,
) -> DataFrame:
    """Write pages (``page_id``, ``url``, ``html``) to ``.warc.gz`` files in a new folder and return their index.

    Payloads are deduplicated: the page with the smallest id is written as a response, and its duplicates
    as revisit records that refer to it. The index is written last and serves as the completion
    marker. It contains each page's ``page_id``, ``url``, ``payload_bytes``, ``payload_digest``,
    ``record_type``, ``record_id``, ``file``, ``offset``, ``length`` and, for a revisit, ``refers_to``.

    Every input row produces one record. Null HTML becomes an empty payload, and payloads are never
    truncated. Null ids sort last and the smallest URL breaks ties; among identical rows, only one can be
    the response. In the records, but not in the index, URLs are percent-encoded and default to
    ``about:blank``. Empty input produces an empty index. Extra columns are ignored regardless of name.
    """
    spark = pages.sparkSession
    ship_library(spark)
    date = (
        (captured_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    writer = _ArchiveWriter(create_output_folder(spark, folder), date, archive_bytes)

    payload = coalesce(col("html").cast("binary"), lit(b""))
    content_hash = unhex(sha2(payload, 256))
    pages = pages.select(
        "page_id",
        col("url").cast("string"),
        content_hash.alias("content"),
        payload.alias("payload"),
    )
    id_type = pages.schema["page_id"].dataType.simpleString()
    index_ddl = f"page_id {id_type}, url string, payload_bytes long, payload_digest string, {_LOCATION_SCHEMA}"

    with scratch_scope(spark):
        deduplicated = first_per_key(
            pages, ["content"], [asc_nulls_last("page_id"), asc_nulls_last("url")]
        )
        responses = materialize(
            _map_partitions(
                deduplicated,
                lambda rows: writer.write(rows, RESPONSE),
                f"{index_ddl}, content binary",
            )
        )
        duplicates = materialize(
            pages.drop("payload").exceptAll(
                responses.select("page_id", "url", "content")
            )
        )
        revisit_targets = responses.join(
            duplicates.select("content").distinct(), "content"
        ).select(
            "content",
            "payload_bytes",
            "payload_digest",
            col("page_id").alias("refers_to"),
            col("url").alias("original_url"),
            col("record_id").alias("original_record_id"),
        )
        revisit_pages = duplicates.join(prepare_lookup(revisit_targets), "content")
        revisits = _map_partitions(
            revisit_pages,
            lambda rows: writer.write(rows, REVISIT),
            f"{index_ddl}, refers_to {id_type}",
        )
        union_by_name(responses.drop("content"), revisits).write.parquet(
            f"{folder}/{INDEX_DIR}"
        )
    return read_index(spark, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index written by :func:`write_warc`."""
    return spark.read.parquet(f"{folder}/{INDEX_DIR}")


def coalesce_reads(locations: Iterable[dict], plan: ReadPlan) -> Iterator[list[dict]]:
    """Group one file's record locations (``offset``, ``length``) into range requests. Input must be sorted by offset."""
    group: list[dict] = []
    for location in locations:
        if group:
            gap = location["offset"] - group[-1]["offset"] - group[-1]["length"]
            if (
                gap > plan.max_gap
                or location["offset"] + location["length"] - group[0]["offset"]
                > plan.max_request
            ):
                yield group
                group = []
        group.append(location)
    if group:
        yield group


def _parse_record_row(gzip_member: bytes, location: dict) -> dict:
    try:
        record = WarcRecord.unpack(gzip_member)
        if record.digest != location["payload_digest"]:
            raise CorruptRecordError("the index names another digest")
    except CorruptRecordError as error:
        raise CorruptRecordError(
            f"{location['file']} at {location['offset']}: {error}"
        ) from error

    def decode_id(name: str) -> str | None:
        return unquote(record.fields[name]) if name in record.fields else None

    return {
        "page_id": decode_id("page-id"),
        "url": record.fields["warc-target-uri"],
        "record_type": record.fields["warc-type"],
        "payload_bytes": int(record.http["content-length"]),
        "payload_digest": record.digest,
        "refers_to": decode_id("refers-to-page-id"),
        "payload": record.payload if record.fields["warc-type"] == RESPONSE else None,
    }


def _fetch_records(
    locations: Iterable[dict], folder: str, plan: ReadPlan
) -> Iterator[dict]:
    for file_name, file_locations in groupby(locations, itemgetter("file")):
        with open_file(f"{folder}/{file_name}") as archive:
            for group in coalesce_reads(file_locations, plan):
                start, stop = (
                    group[0]["offset"],
                    group[-1]["offset"] + group[-1]["length"],
                )
                buffer = archive.read_at(stop - start, start)
                for location in group:
                    buffer_offset = location["offset"] - start
                    yield _parse_record_row(
                        buffer[buffer_offset : buffer_offset + location["length"]],
                        location,
                    )


def read_records(
    index_df: DataFrame, folder: str, plan: ReadPlan = ReadPlan()
) -> DataFrame:
    """Read the records referenced by the given index rows, without scanning the full archives.

    All columns are parsed from the records: ``page_id``, ``url``, ``record_type``,
    ``payload_bytes``, ``payload_digest``, and either ``payload`` (responses) or ``refers_to``
    (revisits). Duplicate index rows produce duplicate output rows. A corrupt record, or one whose
    digest does not match the index, fails the job.
    """
    spark = index_df.sparkSession
    ship_library(spark)
    folder_uri = FileSystem(spark, folder).qualified(folder)
    locations = index_df.select("file", "offset", "length", "payload_digest")
    splits = repartition_by_keys(
        locations.withColumn("split", floor(col("offset") / plan.split_bytes)),
        "file",
        "split",
    )
    sorted_locations = splits.sortWithinPartitions("file", "offset")
    records = _map_partitions(
        sorted_locations,
        lambda rows: _fetch_records(rows, folder_uri, plan),
        _RECORD_SCHEMA,
    )
    id_type = index_df.schema["page_id"].dataType
    return records.withColumns(
        {name: col(name).cast(id_type) for name in ("page_id", "refers_to")}
    )
