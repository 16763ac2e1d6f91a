"""Write pages to deduplicated WARC archives and read archives back, one file at a time per task.

File I/O uses PyArrow filesystems, so the location may be a shared mount, HDFS or an object store.
"""

import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shoal.functions.sql import aliased_columns, quote
from shoal.llm.batches import SLICE_BYTES, split_text_batches
from shoal.llm.expressions import sanitize_text
from shoal.llm.warc_records import read_records, serialize_record
from shoal.operators.joins import lookup_join
from shoal.operators.staging import materialize

MANIFEST = "manifest.parquet"
STREAM_BUFFER_BYTES = 1 << 20

_MANIFEST_SCHEMA = "file string, records bigint, bytes bigint"
_CAPTURE_SCHEMA = """page_id bigint, url string, date string, record_type string, payload_bytes bigint,
    payload_digest string, refers_to bigint, file string, offset bigint, length bigint"""
_DATE_FORMAT = "\"yyyy-MM-dd'T'HH:mm:ss'Z'\""


def write_archives(
    pages: DataFrame,
    location: str,
    *,
    min_revisit_bytes: int = 1000,
    file_bytes: int = 1 << 30,
    compression: int = 4,
    crawl_time: datetime = datetime(1970, 1, 1, tzinfo=UTC),
    time_column: str | None = None,
    id_column: str = "page_id",
    url_column: str = "url",
    text_column: str = "html",
) -> None:
    """Write one record per page into `.warc.gz` files of about `file_bytes` at a new location.

    The payload is the UTF-8 encoded text. Identical payloads of at least `min_revisit_bytes` are deduplicated:
    the page with the largest integer id becomes the response record and the others become revisit records that
    refer to it. The date comes from `time_column`, falling back to `crawl_time`. Spark commits a manifest that
    is the authoritative file list, so orphan files from failed task attempts are never included.

    A null text becomes an empty payload, and a null or empty URL becomes `about:blank`. Null ids sort lowest.
    Duplicate rows produce duplicate records, and all rows tied for the largest id are responses. Other columns
    are ignored, and empty input gives an empty manifest.
    """
    date_expr = f"'{crawl_time.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}'"
    if time_column is not None:
        utc_timestamp = (
            f"convert_timezone('UTC', CAST({quote(time_column)} AS timestamp_ntz))"
        )
        date_expr = (
            f"coalesce(date_format({utc_timestamp}, {_DATE_FORMAT}), {date_expr})"
        )
    captures = pages.select(
        *aliased_columns(
            page_id=f"bigint({quote(id_column)})",
            url=sanitize_text(url_column),
            date=date_expr,
            payload=f"binary(coalesce(string({quote(text_column)}), ''))",
        )
    )
    captures = captures.selectExpr(
        "*", "sha1(payload) AS digest", "length(payload) AS payload_bytes"
    )

    originals = captures.where(f"payload_bytes >= {min_revisit_bytes}").groupBy(
        "digest"
    )
    originals = originals.agg(
        *aliased_columns(copies="count(*)", original="max(struct(page_id, url, date))")
    ).where("copies > 1")
    originals = originals.select("digest", "original.*").toDF(
        "digest", "original_id", "original_url", "original_date"
    )
    records = lookup_join(
        captures, materialize(originals), ["digest"], "left"
    ).selectExpr(
        "* EXCEPT (payload)",
        "if(original_id IS NULL OR original_id <=> page_id, payload, null) AS payload",
    )
    base_uri = _qualified(pages.sparkSession, location)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sub_batches = split_text_batches(batches, column="payload")
        serialized_records = (
            serialize_record(capture, compression)
            for batch in sub_batches
            for capture in batch.to_pylist()
        )
        filesystem, path = _open_folder(base_uri)
        for first_record in serialized_records:
            filesystem.create_dir(path)
            filename = f"{uuid.uuid4().hex}.warc.gz"
            record_count = 0
            bytes_written = 0
            with filesystem.open_output_stream(
                f"{path}/{filename}", None, STREAM_BUFFER_BYTES
            ) as archive:
                for record in chain([first_record], serialized_records):
                    record_count, bytes_written = (
                        record_count + 1,
                        bytes_written + archive.write(record),
                    )
                    if bytes_written >= file_bytes:
                        break
            yield pa.record_batch(
                {
                    "file": [filename],
                    "records": [record_count],
                    "bytes": [bytes_written],
                }
            )

    records.mapInArrow(write_partition, _MANIFEST_SCHEMA).write.parquet(
        f"{location}/{MANIFEST}"
    )


def read_archives(
    spark: SparkSession, location: str, *, payloads: bool = False
) -> DataFrame:
    """Read the archives listed in the manifest, one row per record, verifying each payload against its digest.

    The columns are `page_id`, `url`, `date`, `record_type`, `payload_bytes` and `payload_digest` (hex SHA-1;
    both describe the full payload, even for revisits), `refers_to` (a revisit's original page), and the `file`,
    `offset` and `length` for random access to the record. Setting `payloads` adds a `payload` column, which is
    null for revisits. A corrupt archive raises an error.
    """
    schema = StructType.fromDDL(_CAPTURE_SCHEMA + ", payload binary" * payloads)
    base_uri = _qualified(spark, location)
    arrow_schema = to_arrow_schema(schema)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (filesystem, path), buffer, buffer_bytes = _open_folder(base_uri), [], 0
        for filename in (
            name for batch in batches for name in batch["file"].to_pylist()
        ):
            with filesystem.open_input_stream(
                f"{path}/{filename}", None, STREAM_BUFFER_BYTES
            ) as archive:
                for capture in read_records(archive):
                    buffer.append({**capture, "file": filename})
                    buffer_bytes += (
                        len(capture["payload"] or b"") + len(capture["url"]) + 1000
                    )
                    if buffer_bytes >= SLICE_BYTES:
                        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                        buffer, buffer_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    manifest = (
        spark.read.schema(_MANIFEST_SCHEMA)
        .parquet(f"{location}/{MANIFEST}")
        .select("file")
    )
    return manifest.repartitionByRange(max(manifest.count(), 1), "file").mapInArrow(
        read_partition, schema
    )


def _qualified(spark: SparkSession, location: str) -> str:
    """Return the location as a fully qualified URI, so that tasks resolve it the same way Spark does."""
    path = spark._jvm.org.apache.hadoop.fs.Path(str(location))
    return (
        path.getFileSystem(spark._jsc.hadoopConfiguration())
        .makeQualified(path)
        .toUri()
        .toASCIIString()
    )


def _open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
