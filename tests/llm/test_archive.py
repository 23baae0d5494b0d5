import base64
import gzip
import hashlib
import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from riskpanel.checks import DataCheckError
from riskpanel.llm import archive, warc
from tests.llm.corpus import to_sorted_tuples, make_random_text, table

PAGES_SCHEMA = "page_id bigint, url string, html string"
# Synthetic pages. Page 7 tries to inject a header field via its URL and a record via its HTML.
ROWS = [
    (5, "http://a.example/1", "<p>sämé</p>"),
    (2, "http://a.example/2", "<p>sämé</p>"),
    (2, "http://a.example/2", "<p>sämé</p>"),
    (None, None, "<p>sämé</p>"),
    (
        7,
        "http://a.example/ \r\nWARC-Type: revisit",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n",
    ),
    (8, "http://a.example/none", None),
    (9, "http://a.example/empty", ""),
    (10, "http://a.example/long", make_random_text(100_000, 1)),
]


def parse_header_fields(header):
    return dict(
        re.findall(r"\r\n([\w-]+): ([^\r]*)", header.decode().partition("\r\n\r\n")[0])
    )


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("archive"))
    archive.archive_pages(table(spark, PAGES_SCHEMA, ROWS), path)
    return path


def test_deduplicates_payloads_and_revisits_refer_to_min_page_id(spark, stored):
    assert spark.read.parquet(f"{stored}/payloads").count() == 4
    records = archive.restore_records(spark, stored).collect()
    headers = [parse_header_fields(record.header) for record in records]
    field_names = (warc.PAGE_ID, "WARC-Type", warc.REFERS_TO_PAGE_ID)
    assert to_sorted_tuples(map(fields.get, field_names) for fields in headers) == [
        (None, "revisit", "2"),
        ("10", "response", None),
        ("2", "response", None),
        ("2", "revisit", "2"),
        ("5", "revisit", "2"),
        ("7", "response", None),
        ("8", "response", None),
        ("9", "revisit", "8"),
    ]
    records_by_id = {
        fields["WARC-Record-ID"]: record for fields, record in zip(headers, records)
    }
    html_by_page_id = {str(page_id): (text or "").encode() for page_id, _, text in ROWS}
    assert len(records_by_id) == len(ROWS)
    for fields, record in zip(headers, records):
        content = html_by_page_id[str(fields.get(warc.PAGE_ID))]
        digest = base64.b32encode(hashlib.sha1(content).digest()).decode()
        assert record[2:] == (content, len(content), digest)
        assert fields["WARC-Payload-Digest"] == f"sha1:{digest}"
        assert (
            records_by_id[
                fields.get("WARC-Refers-To", fields["WARC-Record-ID"])
            ].payload
            == content
        )


@pytest.mark.parametrize("compress", [False, True])
def test_records_round_trip_through_warc_files_and_archive(
    spark, stored, tmp_path, compress
):
    records_df = archive.restore_records(spark, stored).select("header", "payload")
    warc.write_warc(records_df, str(tmp_path / "files"), compress)
    archive.archive_records(
        warc.read_warc(spark, str(tmp_path / "files")), str(tmp_path / "again")
    )
    restored_df = archive.restore_records(spark, str(tmp_path / "again"))
    assert to_sorted_tuples(
        restored_df.select("header", "payload")
    ) == to_sorted_tuples(records_df)


def test_external_warc_round_trips_exactly_and_truncated_warc_raises(spark, tmp_path):
    record = b"WARC/1.0\r\nwarc-type:  resource\r\ncontent-length: 4\r\n\r\n\xff\x00\r\n\r\n\r\n"
    (tmp_path / "whole.warc.gz").write_bytes(gzip.compress(record) * 2)
    archive.archive_records(
        warc.read_warc(spark, f"{tmp_path}/whole.warc.gz"), f"{tmp_path}/kept"
    )
    warc.write_warc(
        archive.restore_records(spark, f"{tmp_path}/kept"), f"{tmp_path}/out"
    )
    assert (
        b"".join(file.read_bytes() for file in (tmp_path / "out").glob("part*"))
        == record * 2
    )
    (tmp_path / "cut.warc").write_bytes(record[:-6])
    with pytest.raises(Exception, match="cut.warc ends inside a record"):
        warc.read_warc(spark, f"{tmp_path}/cut.warc").collect()


def test_small_payloads_are_stored_as_responses_and_empty_input_returns_no_records(
    spark, tmp_path
):
    archive.archive_pages(
        table(spark, PAGES_SCHEMA, ROWS[5:7]), f"{tmp_path}/a", min_revisit_bytes=1
    )
    records = archive.restore_records(spark, f"{tmp_path}/a").collect()
    assert [parse_header_fields(record.header)["WARC-Type"] for record in records] == [
        "response"
    ] * 2
    archive.archive_pages(table(spark, PAGES_SCHEMA, []), f"{tmp_path}/b")
    assert archive.restore_records(spark, f"{tmp_path}/b").isEmpty()


@pytest.mark.parametrize("problem", ["damaged", "missing"])
def test_restore_raises_on_corrupt_or_missing_payload(spark, stored, tmp_path, problem):
    # Write a deliberately corrupted copy of the archive.
    tables = {
        name: pq.read_table(f"{stored}/{name}") for name in ("headers", "payloads")
    }
    corrupt_payloads = tables["payloads"].set_column(
        1, "payload", pa.array([b"other"] * 4)
    )
    tables["payloads"] = (
        corrupt_payloads if problem == "damaged" else tables["payloads"].slice(1)
    )
    for name, arrow_table in tables.items():
        pq.write_table(arrow_table, tmp_path / name)
    with pytest.raises(Exception, match=f"{problem} payload"):
        archive.restore_records(spark, str(tmp_path)).select("header").collect()


def test_detects_hash_collision(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        archive, "_content_key", lambda payload: lit(b"k").alias("content_key")
    )
    with pytest.raises(DataCheckError, match="same SHA-256"):
        archive.archive_pages(table(spark, PAGES_SCHEMA, ROWS), str(tmp_path))
