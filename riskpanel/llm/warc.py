"""Read and write WARC 1.1 files as rows of ``header`` and ``payload``.

The header is everything before the payload: the WARC fields and any HTTP fields. Concatenating the
header and payload gives the record's exact bytes.
"""

from __future__ import annotations

import gzip
import io
import re
from collections.abc import Iterator, Mapping
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    concat,
    concat_ws,
    conv,
    lit,
    lpad,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    sha1,
    sha2,
    to_json,
    transform,
    translate,
)

from riskpanel.checks import require

RECORD_END = "\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE_ID = "WARC-Page-ID"
REFERS_TO_PAGE_ID = "WARC-Refers-To-Page-ID"

# Spark's conv() and RFC 4648 use different base32 alphabets.
_SPARK_BASE32_ALPHABET = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_RFC_BASE32_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_BATCH_BYTES = 16 << 20


def payload_digest(payload: Column) -> Column:
    """Return the payload's SHA-1 digest in upper-case base32, as used in WARC headers."""
    hex_chunks = regexp_extract_all(sha1(payload), lit(".{10}"), 0)
    base32_chunks = transform(
        hex_chunks, lambda chunk: lpad(conv(chunk, 16, 32), 8, "0")
    )
    return translate(
        array_join(base32_chunks, ""), _SPARK_BASE32_ALPHABET, _RFC_BASE32_ALPHABET
    )


def record_id(*parts: Column) -> Column:
    """Build a deterministic, name-based UUID so that reruns and task retries write the same id."""
    digest = sha2(to_json(array(*(part.cast("string") for part in parts))), 256)
    uuid_pattern = r"^(.{8})(.{4}).(.{3}).(.{3})(.{12}).*$"
    return regexp_replace(digest, uuid_pattern, "<urn:uuid:$1-$2-8$3-8$4-$5>")


def target_uri(url: Column) -> Column:
    """Sanitise a URL for a header: percent-encode whitespace and map null to ``about:blank``."""
    for char in " \t\r\n":
        url = replace(url, lit(char), lit(f"%{ord(char):02X}"))
    return coalesce(url, lit("about:blank"))


def build_header_block(first_line: str, fields: Mapping[str, Column | str]) -> Column:
    """Build a header block from ``first_line``, the non-null fields and a trailing blank line."""
    lines = [
        concat(lit(f"{name}: "), lit(v).cast("string")) for name, v in fields.items()
    ]
    return concat(concat_ws("\r\n", lit(first_line), *lines), lit(RECORD_END))


def get_header_field(header: Column, name: str) -> Column:
    """Return the value of the first field called ``name``, or null if it is missing or empty."""
    value = regexp_extract(header.cast("string"), rf"(?i)\r\n{name}:[ \t]*([^\r]*)", 1)
    return nullif(value, lit(""))


def write_warc(records: DataFrame, path: str, compress: bool = False) -> None:
    """Write records to a new directory, one WARC file per partition.

    ``compress`` gzips each file as a whole, which supports streaming but not random access.
    """
    lines = records.select(concat("header", "payload").cast("string"))
    lines.write.text(
        path, compression="gzip" if compress else "none", lineSep=RECORD_END
    )


def _parse_records(stream: BinaryIO, path: str) -> Iterator[tuple[bytes, bytes]]:
    while line := stream.readline():
        if not line.strip():
            continue
        require(
            line.startswith(b"WARC/"), f"{path} has something other than a WARC record"
        )
        header_lines = [line]
        while header_lines[-1].strip():
            header_lines.append(stream.readline())
        header = b"".join(header_lines)
        length_match = re.search(rb"(?im)^Content-Length:[ \t]*(\d+)", header)
        require(length_match, f"{path} has a record without a length")
        block = stream.read(int(length_match[1]))
        require(len(block) == int(length_match[1]), f"{path} ends inside a record")
        if re.search(rb"(?im)^Content-Type:[ \t]*application/http", header):
            http_header, separator, block = block.partition(RECORD_END.encode())
            header += http_header + separator
        yield header, block


def _parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, num_bytes = [], 0
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            stream = io.BufferedReader(pa.BufferReader(content.as_buffer()))
            is_gzip = stream.peek(2).startswith(b"\x1f\x8b")
            for header, payload in _parse_records(
                gzip.open(stream) if is_gzip else stream, path
            ):
                buffer.append({"header": header, "payload": payload})
                num_bytes += len(header) + len(payload)
                if num_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(buffer)
                    buffer, num_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read records from a directory of plain or gzipped WARC files, each under 2 GB.

    A truncated or non-WARC file fails the job with an error that names the file.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(_parse_files, "header binary, payload binary")
