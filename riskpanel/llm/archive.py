"""Content-addressed web archive that stores deduplicated payloads and verbatim headers separately.

The archive is two Parquet tables joined on ``content_key``, the SHA-256 of a payload. Writing
shuffles the payloads once, after map-side deduplication. All other steps shuffle only headers,
and adaptive query execution handles the join skew when many records share a payload.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    raise_error,
    sha2,
    struct,
    unhex,
    when,
)

from riskpanel.checks import require_empty
from riskpanel.llm import warc
from riskpanel.llm.joins import join_aggregate
from riskpanel.sources.folder import Folder
from riskpanel.sources.workspace import scratch_folder

_HEADER_SCHEMA = "content_key binary, header binary, is_revisit boolean"
_PAYLOAD_SCHEMA = "content_key binary, payload binary"


def _to_binary(column: str) -> Column:
    return coalesce(col(column).cast("binary"), lit(b""))


def _content_key(payload: Column) -> Column:
    return unhex(sha2(payload, 256)).alias("content_key")


def _write_archive(headers_df: DataFrame, payloads_df: DataFrame, path: str) -> None:
    """Write the deduplicated payloads, then the headers.

    Payloads are deduplicated on their bytes, so any remaining duplicate key is a hash collision.
    """
    archive = Folder(headers_df.sparkSession, path)
    distinct_df = payloads_df.distinct().select(_content_key(col("payload")), "payload")
    options = {"compression": "zstd", "parquet.enable.dictionary": "false"}
    distinct_df.write.options(**options).parquet(archive.path_of("payloads"))
    key_counts_df = (
        archive.read("payloads", _PAYLOAD_SCHEMA, "parquet")
        .groupBy("content_key")
        .count()
    )
    require_empty(
        key_counts_df.filter("count > 1"), "different payloads have the same SHA-256"
    )
    # Write headers last so that a partially written archive exposes no records.
    headers_df.write.options(**options).parquet(archive.path_of("headers"))


def archive_records(records_df: DataFrame, path: str) -> None:
    """Write ``header`` and ``payload`` rows unchanged to a new archive, treating null as empty."""
    binary_df = records_df.select(
        _to_binary("header").alias("header"), _to_binary("payload").alias("payload")
    )
    headers_df = binary_df.select(
        _content_key(binary_df["payload"]), "header", lit(False).alias("is_revisit")
    )
    _write_archive(headers_df, binary_df.select("payload"), path)


def _build_page_headers(
    captures_df: DataFrame, fetched_at: str, min_revisit_bytes: int
) -> DataFrame:
    sort_key = struct(isnull("page_id").alias("no_id"), "page_id", "uri", "row")
    originals_df = captures_df.groupBy("content_key").agg(
        F.min(sort_key).alias("original")
    )
    is_revisit = (col("row") != col("original.row")) & (
        col("size") >= min_revisit_bytes
    )

    def build_record_id(prefix: str) -> Column:
        id_cols = (col(prefix + name) for name in ("page_id", "uri", "row"))
        return warc.record_id(lit(fetched_at), col("digest"), *id_cols)

    http_header = warc.build_header_block(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": col("size")},
    )
    revisit_fields = {
        "WARC-Profile": warc.REVISIT_PROFILE,
        "WARC-Refers-To": build_record_id("original."),
        "WARC-Refers-To-Target-URI": col("original.uri"),
        "WARC-Refers-To-Date": fetched_at,
        warc.REFERS_TO_PAGE_ID: col("original.page_id"),
    }
    warc_fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": build_record_id(""),
        "WARC-Date": fetched_at,
        "WARC-Target-URI": col("uri"),
        "WARC-Payload-Digest": concat(lit("sha1:"), "digest"),
        warc.PAGE_ID: col("page_id"),
        **{name: when(is_revisit, value) for name, value in revisit_fields.items()},
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": octet_length(http_header)
        + when(is_revisit, 0).otherwise(col("size")),
    }
    header = concat(warc.build_header_block("WARC/1.1", warc_fields), http_header).cast(
        "binary"
    )
    return join_aggregate(captures_df, originals_df, "content_key").select(
        "content_key", header.alias("header"), is_revisit.alias("is_revisit")
    )


def archive_pages(
    pages_df: DataFrame,
    path: str,
    fetched_at: str = "1970-01-01T00:00:00Z",
    min_revisit_bytes: int = 0,
) -> None:
    """Write one record per row of ``page_id``, ``url`` and ``html`` to a new archive.

    Among pages with identical payloads of at least ``min_revisit_bytes``, the one with the smallest
    id becomes a ``response`` record and the rest become ``revisit`` records that refer to it. Null
    ids sort last, and duplicate rows yield exactly one response. Null html becomes an empty payload
    and a null URL becomes ``about:blank``. Other columns are ignored, and empty input gives an
    empty archive.
    """
    payload = _to_binary("html")
    captures_df = pages_df.select(
        pages_df["page_id"].cast("bigint"),
        warc.target_uri(pages_df["url"]).alias("uri"),
        monotonically_increasing_id().alias("row"),
        _content_key(payload),
        warc.payload_digest(payload).alias("digest"),
        octet_length(payload).alias("size"),
    )
    with scratch_folder(pages_df.sparkSession, "captures") as scratch:
        headers_df = _build_page_headers(
            scratch.store("rows", captures_df), fetched_at, min_revisit_bytes
        )
        _write_archive(headers_df, pages_df.select(payload.alias("payload")), path)


def restore_records(spark: SparkSession, path: str) -> DataFrame:
    """Restore an archive's records by joining headers to their payloads.

    ``header`` and ``payload`` are the record as it was written. ``content`` is the full payload,
    which a revisit record written by :func:`archive_pages` only references; ``content_bytes`` and
    ``content_digest`` are computed from its stored bytes. The job fails if a payload is missing
    or no longer matches its key.
    """
    archive = Folder(spark, path)
    payload = col("payload")
    key = col("content_key")

    def raise_payload_error(reason: str) -> Column:
        return raise_error(concat(lit(f"{reason} payload "), F.hex(key)))

    size = when(_content_key(payload) == key, octet_length(payload)).otherwise(
        raise_payload_error("damaged")
    )
    contents_df = archive.read("payloads", _PAYLOAD_SCHEMA, "parquet").select(
        key,
        payload.alias("content"),
        size.cast("bigint").alias("content_bytes"),
        warc.payload_digest(payload).alias("content_digest"),
    )
    records_df = archive.read("headers", _HEADER_SCHEMA, "parquet").join(
        contents_df, "content_key", "left"
    )
    columns = {
        "header": col("header"),
        "payload": when(col("is_revisit"), lit(b"")).otherwise(col("content")),
        **{name: col(name) for name in ("content", "content_bytes", "content_digest")},
    }
    has_payload = isnotnull("content_bytes")
    return records_df.select(
        *(
            when(has_payload, c).otherwise(raise_payload_error("missing")).alias(n)
            for n, c in columns.items()
        )
    )
