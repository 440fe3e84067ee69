"""Write web archives (WARC 1.1), make them splittable, and read them by index.

An archive stored as a single gzip stream must be read sequentially by one task. `normalize_archives` does this once
per file, rewriting each record as a separate gzip member and recording its location in a sidecar index. Any subset
of records can then be read in parallel.

Normalization and reads open files through PyArrow, so those folders must be on a file system that both Spark and
PyArrow can access at the same URI from every executor, such as HDFS or a shared mount.
"""

from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    left,
    lit,
    md5,
    nullif,
    octet_length,
    regexp_extract,
    regexp_replace,
    sha1,
    substring,
    substring_index,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tremorlake.llm.frames import Workspace, eager_shuffle_cleanup, store
from tremorlake.llm.warc_members import (
    INDEX_SUFFIX,
    normalize_file,
    open_archive,
    read_member,
)
from tremorlake.session import shuffle_partitions
from tremorlake.storage import has_data, make_folder, qualified_uri

RESPONSE, REVISIT = "response", "revisit"

_PAGE_URN = "urn:tremorlake:page:"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_INDEX_SCHEMA = (
    "offset bigint, length bigint, record_type string, record_id string, url string"
)
_REPORT_SCHEMA = pa.schema(
    {
        "source": pa.string(),
        "archive": pa.string(),
        "n_records": pa.int64(),
        "damage": pa.string(),
    }
)
_MEMBER_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "header": pa.string(),
        "http_header": pa.string(),
        "payload": pa.binary(),
    }
)
_SPLIT_BYTES = 1 << 20
_BATCH_BYTES = 8 << 20


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: str = "1970-01-01T00:00:00Z",
    min_revisit_bytes: int = 1000,
) -> None:
    """Write one record per row of `pages` (`page_id`, `url`, `html`) into a new folder, one gzip stream per file.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest id is the response,
    and the others are revisit records that reference it and have no payload. HTML may have any length, and null HTML
    is written as empty. A null URL becomes `about:blank`, and line breaks in URLs are percent-encoded. Duplicate rows
    produce duplicate records, rows with a null `page_id` are dropped, other columns are ignored, and empty input
    produces no records.
    """
    payload = coalesce(col("html").cast("string"), lit(""))
    payloads = pages.dropna(subset="page_id").select(
        "page_id",
        "url",
        payload.alias("payload"),
        sha1(payload).alias("sha1"),
        octet_length(payload).alias("size"),
    )
    with Workspace() as workspace, eager_shuffle_cleanup(pages.sparkSession):
        # The format records SHA-1, which is vulnerable to collision attacks, so a second hash must also match.
        large_payloads = payloads.where(col("size") >= min_revisit_bytes)
        digests = workspace.store(
            large_payloads.select("page_id", "sha1", xxhash64("payload").alias("check"))
        )
        canonical_pages = workspace.store(
            digests.groupBy("sha1", "check").agg(F.max("page_id").alias("refers_to"))
        )
        revisits = (
            digests.join(canonical_pages, ["sha1", "check"])
            .where("page_id < refers_to")
            .drop("check")
            .distinct()
        )
        records = payloads.join(
            workspace.store(revisits), ["page_id", "sha1"], "left"
        ).select(_format_record(captured_at))
        # These are intermediate files, so compression speed matters more than size.
        writer = records.write.option("zlib.compress.level", "BEST_SPEED")
        writer.text(folder, compression="gzip", lineSep="\r\n\r\n")


def normalize_archives(
    spark: SparkSession, source: str, target: str, level: int = 6
) -> DataFrame:
    """Rewrite every file under `source` into the new folder `target`, one gzip member per record, and index it.

    Inputs may be uncompressed, single-member gzip or multi-member gzip. Each is decompressed once by a single task,
    and record bytes are preserved. Returns one row per file: `source`, the new `archive`, `n_records`, and `damage`
    (the corruption error that stopped processing, if any). Output names are prefixed with a hash of the source path
    to avoid collisions between subfolders.
    """
    if has_data(spark, target):
        raise FileExistsError(f"{target} is not empty.")
    make_folder(spark, target)
    listing = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(source)
    )
    stem = regexp_replace(
        substring_index("_metadata.file_name", ".", 1), r"[^\w-]", "_"
    )
    file_name = concat(
        substring(md5("_metadata.file_path"), 1, 16), lit("-"), stem, lit(".warc.gz")
    )
    archive_uri = concat(lit(f"{qualified_uri(spark, target).rstrip('/')}/"), file_name)
    files = listing.select(
        col("_metadata.file_path").alias("source"), archive_uri.alias("archive")
    )

    def normalize_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for file in (file for batch in batches for file in batch.to_pylist()):
            n_records, error = normalize_file(file["source"], file["archive"], level)
            yield pa.RecordBatch.from_pylist(
                [{**file, "n_records": n_records, "damage": error}], _REPORT_SCHEMA
            )

    # The listing's partitions are already roughly balanced by file size, with each large file in its own partition.
    return store(
        files.mapInArrow(normalize_partition, from_arrow_schema(_REPORT_SCHEMA))
    )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read a normalized folder's index: `archive`, `offset`, `length`, `record_type`, `record_id` and `url`."""
    entries = spark.read.schema(_INDEX_SCHEMA).json(
        folder, mode="FAILFAST", pathGlobFilter=f"*{INDEX_SUFFIX}"
    )
    path = col("_metadata.file_path")
    return entries.select(
        left(path, F.length(path) - len(INDEX_SUFFIX)).alias("archive"), "*"
    )


def read_records(index: DataFrame) -> DataFrame:
    """Fetch the records listed in `index`, reading only their byte ranges. Large archives are split across tasks.

    Returns `archive`, `offset`, `record_type`, `record_id`, `url`, `refers_to`, the full WARC `header`, the
    `http_header` if the record contains an HTTP message, and the `payload`.
    """
    byte_ranges = index.select("archive", "offset", "length")
    partitioned = byte_ranges.repartition(
        shuffle_partitions(index.sparkSession),
        "archive",
        expr(f"offset div {_SPLIT_BYTES}"),
    )
    members = partitioned.sortWithinPartitions("archive", "offset").mapInArrow(
        _fetch_members, from_arrow_schema(_MEMBER_SCHEMA)
    )
    fields = {
        "record_type": "Type",
        "record_id": "Record-ID",
        "url": "Target-URI",
        "refers_to": "Refers-To",
    }
    header_columns = [
        header_field("header", f"WARC-{field}").alias(name)
        for name, field in fields.items()
    ]
    return members.select(
        "archive", "offset", *header_columns, "header", "http_header", "payload"
    )


def extract_page_captures(records: DataFrame) -> DataFrame:
    """Extract page capture metadata from records written by `write_archives`.

    Returns `page_id`, `payload_bytes`, `payload_digest` (SHA-1 in hex), `record_type`, `refers_to` and `url`.
    Size and digest are computed from the payload for responses and read from the headers for revisits.
    """
    is_revisit = col("record_type") == REVISIT
    declared_size = header_field("http_header", "Content-Length").try_cast("bigint")
    declared_digest = substring_index(
        header_field("header", "WARC-Payload-Digest"), ":", -1
    )

    def parse_page_id(column: str) -> Column:
        return regexp_extract(column, f"^<{_PAGE_URN}(.*)>$", 1).try_cast("bigint")

    return records.select(
        parse_page_id("record_id").alias("page_id"),
        when(is_revisit, declared_size)
        .otherwise(F.length("payload"))
        .alias("payload_bytes"),
        when(is_revisit, declared_digest)
        .otherwise(sha1("payload"))
        .alias("payload_digest"),
        "record_type",
        parse_page_id("refers_to").alias("refers_to"),
        "url",
    )


def header_field(header: str, name: str) -> Column:
    """Extract a field value from a column of WARC or HTTP headers; null if it is missing or empty."""
    return nullif(
        regexp_extract(header, rf"\n(?i:{name}):[ \t]*([^\r\n]*)", 1), lit("")
    )


def _format_record(captured_at: str) -> Column:
    """Serialize a WARC record without its two trailing line breaks."""

    def join_lines(*lines: Column | str) -> Column:
        return concat_ws("\r\n", *map(lit, lines))

    def format_field(name: str, *value_parts: Column | str) -> Column:
        return concat(lit(f"{name}: "), *map(lit, value_parts))

    is_revisit = col("refers_to").isNotNull()
    url = coalesce(col("url").cast("string"), lit("about:blank"))
    content_length_field = format_field("Content-Length", col("size"))
    http_header = join_lines(
        "HTTP/1.1 200 OK",
        "Content-Type: text/html; charset=utf-8",
        content_length_field,
        "",
        "",
    )
    return join_lines(
        "WARC/1.1",
        format_field("WARC-Type", when(is_revisit, REVISIT).otherwise(RESPONSE)),
        format_field("WARC-Record-ID", f"<{_PAGE_URN}", col("page_id"), ">"),
        format_field("WARC-Date", captured_at),
        format_field(
            "WARC-Target-URI",
            regexp_replace(regexp_replace(url, "\r", "%0D"), "\n", "%0A"),
        ),
        format_field("WARC-Payload-Digest", "sha1:", col("sha1")),
        format_field("WARC-Profile", when(is_revisit, _REVISIT_PROFILE)),
        format_field("WARC-Refers-To", f"<{_PAGE_URN}", col("refers_to"), ">"),
        "Content-Type: application/http; msgtype=response",
        format_field(
            "Content-Length",
            F.length(http_header) + when(is_revisit, 0).otherwise(col("size")),
        ),
        "",
        concat(http_header, when(is_revisit, "").otherwise(col("payload"))),
    )


def _fetch_members(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    byte_ranges = (
        byte_range
        for batch in batches
        for byte_range in zip(*batch.to_pydict().values())
    )
    members, n_bytes = [], 0
    for uri, archive_ranges in groupby(
        byte_ranges, key=lambda byte_range: byte_range[0]
    ):
        with open_archive(uri) as archive:
            for _, offset, length in archive_ranges:
                members.append((uri, offset, *read_member(archive, offset, length)))
                n_bytes += length + len(members[-1][-1])
                if n_bytes >= _BATCH_BYTES:
                    yield pa.record_batch(list(zip(*members)), _MEMBER_SCHEMA)
                    members, n_bytes = [], 0
    if members:
        yield pa.record_batch(list(zip(*members)), _MEMBER_SCHEMA)
