"""Read and write indexed WARC archives, which allow random access to records without a full scan.

Each task writes its own archive and emits every record's offset, length, URL and digest. These rows form the
index, a Parquet table stored alongside the archives. To read, filter the index; the selected byte ranges are
sorted, and nearby ranges are coalesced into a single read.

The index also acts as the commit manifest. A failed task attempt may leave an orphaned file, but no index row
references it. Executors access the folder through ``pyarrow.fs``.
"""

import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain, groupby
from operator import attrgetter, itemgetter

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from phenoloom.llm.batches import rows_to_batches, batches_to_rows
from phenoloom.llm.columns import null_to_empty
from phenoloom.llm.warc_records import (
    Capture,
    Record,
    parse_record,
    build_response_record,
    build_revisit_record,
)
from phenoloom.operators.joins import (
    lookup_join,
    materialize_for_size_estimate,
    get_shuffle_partitions,
)
from phenoloom.sources import files
from phenoloom.sources.scratch import materialize

# Records are partitioned across read tasks by archive splits of this size.
BYTES_PER_READER = 16 << 20

_METADATA_FIELDS = {
    "page_id": pa.int64(),
    "url": pa.string(),
    "record_type": pa.string(),
    "refers_to": pa.int64(),
    "payload_bytes": pa.int64(),
    "payload_digest": pa.string(),
}
_INDEX_SCHEMA = pa.schema(
    {
        **_METADATA_FIELDS,
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
_RECORD_SCHEMA = pa.schema({**_METADATA_FIELDS, "payload": pa.binary()})

ByteRange = tuple[int, int]


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 1000,
    captured_at: datetime | None = None,
    level: int = 1,
) -> DataFrame:
    """Write one WARC record per ``(page_id, url, html)`` row to a new folder and return the index.

    The payload is the UTF-8 encoded HTML, or empty if the HTML is null. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the highest ``page_id`` is written as a response record and the rest
    as revisit records that refer to it. Null IDs sort lowest, and rows tied for the highest ID are all responses.
    Duplicate rows each get their own record. ``level`` is the gzip compression level.
    """
    spark = pages.sparkSession
    files.make_folder(spark, folder)
    folder_uri = files.get_qualified_uri(spark, folder)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return rows_to_batches(
            _write_archive(batches_to_rows(batches), folder_uri, date, level),
            _INDEX_SCHEMA,
        )

    index_rows = _plan_records(pages, min_revisit_bytes).mapInArrow(
        write_partition, from_arrow_schema(_INDEX_SCHEMA)
    )
    index_rows.write.parquet(f"{folder}/index")
    return read_index(spark, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index: one row per record, with its location and the :func:`read_records` columns except ``payload``."""
    return spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
        f"{folder}/index"
    )


def read_records(
    index_rows: DataFrame, folder: str, max_gap: int = 64 << 10, max_read: int = 4 << 20
) -> DataFrame:
    """Read ``(page_id, url, record_type, refers_to, payload_bytes, payload_digest, payload)`` for each index row.

    All columns are read from the archive. Revisit records have a null payload; use :func:`read_pages` to fetch it.
    Records up to ``max_gap`` bytes apart are coalesced into one read, provided it does not exceed ``max_read``.
    """
    folder_uri = files.get_qualified_uri(index_rows.sparkSession, folder)

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = _read_ranges(batches_to_rows(batches), folder_uri, max_gap, max_read)
        return rows_to_batches(
            records, _RECORD_SCHEMA, size=attrgetter("payload_bytes")
        )

    # Set the partition count explicitly so Spark does not size tasks by index rows, which are far smaller than records.
    return (
        index_rows.select("archive", "offset", "length")
        .repartition(
            get_shuffle_partitions(index_rows),
            "archive",
            F.floor(F.col("offset") / BYTES_PER_READER),
        )
        .sortWithinPartitions("archive", "offset")
        .mapInArrow(read_partition, from_arrow_schema(_RECORD_SCHEMA))
    )


def read_pages(index_rows: DataFrame, folder: str) -> DataFrame:
    """Read the original ``(page_id, url, html)`` for each index row. Null HTML is returned as an empty string.

    Revisit records resolve to their response's payload, even if that response is not in ``index_rows``.
    Each payload is fetched only once.
    """
    responses = read_index(index_rows.sparkSession, folder).where(
        "record_type = 'response'"
    )
    digests = materialize_for_size_estimate(
        index_rows.select("payload_digest").distinct()
    )
    locations = (
        lookup_join(responses, digests, "payload_digest", "left_semi")
        .groupBy("payload_digest")
        .agg(F.min(F.struct("archive", "offset", "length")).alias("place"))
    )
    # Materialize the payloads, or Spark underestimates their size from the much smaller index rows.
    payloads = materialize(
        read_records(locations.select("place.*"), folder).select(
            "payload_digest", "payload"
        )
    )
    pages = lookup_join(
        index_rows.select("page_id", "url", "payload_digest"),
        payloads,
        "payload_digest",
    )
    return pages.select("page_id", "url", F.col("payload").cast("string").alias("html"))


def coalesce_ranges(
    ranges: Iterable[ByteRange], max_gap: int, max_read: int
) -> Iterator[list[ByteRange]]:
    """Group sorted ``(start, end)`` byte ranges so that each group can be fetched in a single read."""
    group: list[ByteRange] = []
    for start, end in ranges:
        if group and (start - group[-1][1] > max_gap or end - group[0][0] > max_read):
            yield group
            group = []
        group.append((start, end))
    if group:
        yield group


def _plan_records(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return each page with either its payload (response) or a reference to the original page (revisit)."""
    hashed_pages = pages.select(
        "page_id", "url", null_to_empty("html").cast("binary").alias("payload")
    ).withColumns({"size": F.octet_length("payload"), "digest": F.sha1("payload")})
    originals = (
        hashed_pages.where(F.col("size") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(
            F.max(F.struct("page_id", "url")).alias("original"),
            F.count("*").alias("copies"),
        )
        .where("copies > 1")
        .drop("copies")
    )
    is_revisit = F.col("original").isNotNull() & ~F.col("page_id").eqNullSafe(
        F.col("original.page_id")
    )
    return lookup_join(hashed_pages, materialize(originals), "digest", "left").select(
        "page_id",
        "url",
        "digest",
        "size",
        F.when(~is_revisit, F.col("payload")).alias("payload"),
        F.when(is_revisit, F.col("original")).alias("original"),
    )


def _write_archive(
    rows: Iterator[tuple], folder_uri: str, date: str, level: int
) -> Iterator[tuple]:
    """Write the planned records to a file unique to this task attempt and yield their index entries."""
    first_row = next(rows, None)
    if first_row is None:
        return
    fs, folder = FileSystem.from_uri(folder_uri)
    archive, offset = f"{uuid.uuid4().hex}.warc.gz", 0
    with fs.open_output_stream(
        f"{folder}/{archive}", compression=None, buffer_size=1 << 20
    ) as stream:
        for page_id, url, digest, size, payload, original in chain([first_row], rows):
            capture = Capture(page_id, url, digest)
            if original is None:
                record_type, refers_to, record = (
                    "response",
                    None,
                    build_response_record(capture, date, payload, level),
                )
            else:
                record_type, refers_to = "revisit", original["page_id"]
                record = build_revisit_record(
                    capture,
                    date,
                    Capture(refers_to, original["url"], digest),
                    size,
                    level,
                )
            stream.write(record)
            yield page_id, url, record_type, refers_to, size, digest, archive, offset, len(
                record
            )
            offset += len(record)


def _read_ranges(
    entries: Iterable[tuple], folder_uri: str, max_gap: int, max_read: int
) -> Iterator[Record]:
    fs, folder = FileSystem.from_uri(folder_uri)
    for archive, archive_entries in groupby(entries, itemgetter(0)):
        ranges = ((offset, offset + length) for _, offset, length in archive_entries)
        with fs.open_input_file(f"{folder}/{archive}") as file:
            for group in coalesce_ranges(ranges, max_gap, max_read):
                base_offset = group[0][0]
                buffer = memoryview(
                    file.read_at(group[-1][1] - base_offset, base_offset)
                )
                yield from (
                    parse_record(buffer[start - base_offset : end - base_offset])
                    for start, end in group
                )
