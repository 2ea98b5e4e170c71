"""Tests for the WARC format, data source and page archives. All pages and corrupt files are synthetic."""

import gzip
import hashlib
import io
import random

import pyarrow as pa
import pytest
from pyspark.sql import datasource
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barcast.llm.page_archive import archive_pages, index_archive
from barcast.llm.warc_format import encode_record, read_records
from barcast.llm.warc_source import WarcReader, WarcWriter, read_warc
from barcast.session import create_small_dataframe
from tests.llm.corpus import add_conflicting_columns
from tests.support import assert_same_rows

HTTP_CONTENT_TYPE = "application/http; msgtype=response"
NESTED_WARC_PAYLOAD = (
    b"\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 0\r\n\r\n"
)
LARGE_PAYLOAD = random.Random(1).randbytes(3_000_000)


def response(uri, status, payload):
    headers = {
        "WARC-Type": "response",
        "WARC-Target-URI": uri,
        "Content-Type": HTTP_CONTENT_TYPE,
    }
    return headers, b"HTTP/1.1 %d X\r\nServer: none\r\n\r\n" % status + payload


RECORDS = [
    ({"WARC-Type": "warcinfo"}, b"software: none\r\n"),
    response("https://a.example/1", 200, NESTED_WARC_PAYLOAD),
    response("https://a.example/2", 404, LARGE_PAYLOAD),
    response("https://b.example/3", 200, b""),
    ({"WARC-Type": "metadata", "WARC-Target-URI": "https://b.example/3"}, b""),
]
PAYLOADS = [b"software: none\r\n", NESTED_WARC_PAYLOAD, LARGE_PAYLOAD, b"", b""]
PLAIN = [encode_record(*record, None) for record in RECORDS]
LAYOUTS = {
    "plain": b"".join(PLAIN),
    "one member": gzip.compress(b"".join(PLAIN), 1),
    "a member per record": b"".join(gzip.compress(record, 1) for record in PLAIN),
    "members with lengths": b"".join(encode_record(*record, 1) for record in RECORDS),
}


def read(path, *filters, columns="payload binary"):
    reader = WarcReader(
        str(path),
        StructType.fromDDL(columns),
        partition_bytes=1 << 30,
        min_partitions=1,
    )
    assert not list(reader.pushFilters(list(filters)))
    return [
        row
        for partition in reader.partitions()
        for batch in reader.read(partition)
        for row in batch.to_pylist()
    ]


@pytest.mark.parametrize("layout", LAYOUTS)
@pytest.mark.parametrize(
    ("condition", "wanted"),
    [
        (datasource.IsNotNull(("record_type",)), [0, 1, 2, 3, 4]),
        (datasource.In(("record_type",), ("metadata", "warcinfo")), [0, 4]),
        (
            datasource.Not(datasource.StringStartsWith(("target_uri",), "https://a.")),
            [3, 4],
        ),
        (datasource.EqualTo(("http_status",), 200), [1, 3]),
        (datasource.GreaterThan(("content_length",), 1000), [2]),
    ],
)
def test_filters_are_consistent_across_layouts(tmp_path, layout, condition, wanted):
    (tmp_path / "crawl.warc").write_bytes(LAYOUTS[layout])
    assert [row["payload"] for row in read(tmp_path, condition)] == [
        PAYLOADS[index] for index in wanted
    ]


def test_encoded_members_are_valid_gzip():
    assert gzip.decompress(LAYOUTS["members with lengths"]) == LAYOUTS["plain"]


def test_filtered_or_pruned_payloads_are_not_decompressed(tmp_path):
    corrupt_data = bytearray(LAYOUTS["members with lengths"])
    corrupt_data[100_000:200_000] = bytes(100_000)
    (tmp_path / "crawl.warc.gz").write_bytes(corrupt_data)
    assert len(read(tmp_path, datasource.EqualTo(("http_status",), 200))) == 2
    assert len(read(tmp_path, columns="target_uri string")) == 5
    with pytest.raises(ValueError, match="crawl.warc.gz is damaged"):
        read(tmp_path)


@pytest.mark.parametrize("layout", LAYOUTS)
@pytest.mark.parametrize("columns", ["payload binary", "file string"])
def test_truncated_file_raises(tmp_path, layout, columns):
    (tmp_path / "crawl.warc").write_bytes(LAYOUTS[layout][:1_000_000])
    with pytest.raises(ValueError, match="ends within"):
        read(tmp_path, columns=columns)


def test_parses_folded_and_mixed_case_headers():
    data = (
        b"WARC/1.0\nwarc-type:resource\nX-Note: one\n\ttwo\nCONTENT-LENGTH: 2\n\nhi\n\n"
    )
    (record,) = read_records(io.BufferedReader(io.BytesIO(data)))
    assert record.headers == {
        "warc-type": "resource",
        "x-note": "one two",
        "content-length": "2",
    }


def test_file_rollover_commit_visibility_and_partition_packing(tmp_path):
    batch = pa.record_batch(
        {"record_type": ["resource"] * 20, "payload": [b"x" * 1000] * 20}
    )
    writer = WarcWriter(str(tmp_path), compress=False, file_bytes=2000)
    _ = writer.write(iter([batch]))
    retry_message = writer.write(iter([batch]))
    assert read(tmp_path) == []
    writer.commit([retry_message])
    assert len(read(tmp_path)) == 20
    reader = WarcReader(
        str(tmp_path), StructType(), partition_bytes=7000, min_partitions=1
    )
    assert [len(partition.paths) for partition in reader.partitions()] == [3, 3, 3, 1]


def test_filters_are_pushed_down_without_leaking_between_queries(
    spark, tmp_path, capsys
):
    (tmp_path / "crawl.warc.gz").write_bytes(LAYOUTS["a member per record"])
    (tmp_path / "empty.warc").touch()
    records_df = read_warc(spark, str(tmp_path))
    filtered_df = records_df.where(
        (F.col("record_type") == "response") & F.col("target_uri").endswith("/1")
    )
    (row,) = filtered_df.collect()
    assert (row.payload, row.http_status, row.headers["content-type"]) == (
        NESTED_WARC_PAYLOAD,
        200,
        HTTP_CONTENT_TYPE,
    )
    filtered_df.explain()
    assert "Filter (" not in capsys.readouterr().out
    assert records_df.count() == 5


def test_archive_round_trip_stores_duplicate_payloads_as_revisits(
    spark, tmp_path, without_broadcasts
):
    duplicate_html = "\xe9" * 50
    small_html = "x" * 99
    large_html = NESTED_WARC_PAYLOAD.decode() * 50_000
    cases = [
        (7, "https://a.example/\r\nWARC-Type: forged", duplicate_html, "revisit", -3),
        (-3, None, duplicate_html, "response", None),
        (-3, None, duplicate_html, "response", None),
        (8, "", duplicate_html, "revisit", -3),
        (None, "", duplicate_html, "response", None),
        (1, "", small_html, "response", None),
        (2, "", small_html, "response", None),
        (4, "", None, "response", None),
        (5, "", "", "response", None),
        (6, "", large_html, "response", None),
    ]
    pages_df = create_small_dataframe(
        spark, [case[:3] for case in cases], "page_id long, url string, html string"
    )
    archive_pages(add_conflicting_columns(pages_df, "payload", "digest"), str(tmp_path))
    payloads = [(case[2] or "").encode() for case in cases]
    expected_df = create_small_dataframe(
        spark,
        [
            (case[0], len(data), hashlib.sha256(data).hexdigest(), *case[3:])
            for case, data in zip(cases, payloads)
        ],
        "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long",
    )
    assert_same_rows(index_archive(spark, str(tmp_path)).drop("url"), expected_df)
    archive_data = b"".join(
        gzip.decompress(path.read_bytes()) for path in tmp_path.glob("*.warc.gz")
    )
    assert (
        archive_data.count(duplicate_html.encode()) == 3
        and b"\r\nWARC-Type: forged" not in archive_data
    )
