import gzip
import hashlib
import io
import random

import pytest
from pyspark.sql.functions import length

from tallylake.llm.page_archive import archive_pages, build_inventory
from tallylake.llm.warc import read_warc, write_warc
from tallylake.llm.warc_records import build_gzip_member, read_records, serialize_record
from tests.llm.support import EDGE_CASE_TEXTS, with_colliding_columns
from tests.support import to_multiset, get_physical_plan

RECORD_SCHEMA = "record_type string, target_uri string, payload binary"
PAGE_SCHEMA = "page_id long, url string, html string"
# Synthetic records that mimic the output of third-party WARC writers.
EXTERNAL_WARC_RECORDS = [
    b"WARC/1.0\r\nWARC-Type: warcinfo\r\nContent-Length: 0\r\n\r\n\r\n\r\n",
    b"WARC/1.0\r\nwarc-type:response\r\nX-Note: one\r\n two\r\n"
    b"content-length: 4\r\n\r\nbody\r\n\r\n",
]


def make_sample_records(count=60):
    rng = random.Random(8)
    payloads = [
        b"",
        b"\r\n\r\n" + EXTERNAL_WARC_RECORDS[1],
        *[rng.randbytes(900) for _ in range(count - 2)],
    ]
    record_types = ["response", "request", "metadata"]
    return [
        (
            record_types[index % 3],
            f"http://site.test/{index}" if index % 4 else None,
            payload,
        )
        for index, payload in enumerate(payloads)
    ]


@pytest.mark.parametrize("compression", ["gzip", "none"])
def test_large_files_are_split_into_partitions_without_data_loss(
    spark, tmp_path, compression
):
    records_df = spark.createDataFrame(make_sample_records(), RECORD_SCHEMA)
    output_dir = str(tmp_path / "a b%20é")
    write_warc(
        records_df.coalesce(1),
        output_dir,
        compression=compression,
        file_bytes=40_000,
        split_bytes=2000,
    )
    result_df = read_warc(
        spark, output_dir, [*records_df.columns, "file"], partition_bytes=10_000
    )
    assert to_multiset(result_df.select(records_df.columns)) == to_multiset(
        make_sample_records()
    )
    assert (
        len(to_multiset(result_df.select("file"))) == 2
        and result_df.rdd.getNumPartitions() > 4
    )


def test_header_filters_are_pushed_down_with_sql_null_semantics(spark, tmp_path):
    records_df = spark.createDataFrame(make_sample_records(), RECORD_SCHEMA)
    write_warc(records_df, str(tmp_path))
    records_df = records_df.withColumn("content_length", length("payload"))
    for condition in [
        "record_type = 'response' AND content_length > 0",
        "record_type IN ('request', 'metadata') AND NOT contains(target_uri, 'test/1')",
        "target_uri IS NULL",
    ]:
        result_df = read_warc(spark, str(tmp_path), records_df.columns, condition)
        assert to_multiset(result_df) == to_multiset(
            records_df.filter(condition)
        ) and " Filter " not in get_physical_plan(result_df)
    condition = "length(payload) < 5 OR record_type = 'request'"
    result_df = read_warc(spark, str(tmp_path), records_df.columns, condition)
    assert to_multiset(result_df) == to_multiset(records_df.filter(condition))


def test_filters_on_same_dataframe_are_independent(spark, tmp_path):
    write_warc(
        spark.createDataFrame(make_sample_records(), RECORD_SCHEMA), str(tmp_path)
    )
    records_df = read_warc(spark, str(tmp_path), ["record_type", "target_uri"])
    requests_df = records_df.filter("record_type = 'request'")
    null_uri_df = records_df.filter("target_uri IS NULL")
    assert [df.count() for df in (requests_df, null_uri_df, records_df)] == [20, 15, 60]
    assert requests_df.union(null_uri_df).union(records_df).count() == 95


@pytest.mark.parametrize("stored", [lambda record: record, build_gzip_member])
def test_payloads_are_read_lazily(stored):
    class ByteCountingStream(io.BytesIO):
        taken = 0

        def read(self, size):
            self.taken += size
            return super().read(size)

    payload = random.Random(9).randbytes(1 << 20)
    content = stored(serialize_record({"WARC-Type": "response"}, payload)) * 3
    stream = ByteCountingStream(content)
    assert (
        len(list(read_records(stream, 0, len(content)))) == 3 and stream.taken < 20_000
    )
    assert [record.block() for record in read_records(stream, 0, len(content))] == [
        payload
    ] * 3


def test_reads_third_party_warc_files(spark, tmp_path):
    (tmp_path / "plain.warc").write_bytes(b"".join(EXTERNAL_WARC_RECORDS))
    (tmp_path / "members.warc.gz").write_bytes(
        b"".join(map(gzip.compress, EXTERNAL_WARC_RECORDS))
    )
    (tmp_path / "whole.warc.gz").write_bytes(
        gzip.compress(b"".join(EXTERNAL_WARC_RECORDS))
    )
    (tmp_path / "empty.warc").touch()
    result_df = read_warc(spark, str(tmp_path), ["record_type", "x_note", "payload"])
    assert to_multiset(result_df) == to_multiset(
        [("warcinfo", None, b""), ("response", "one two", b"body")] * 3
    )
    assert gzip.decompress(
        b"".join(map(build_gzip_member, EXTERNAL_WARC_RECORDS))
    ) == b"".join(EXTERNAL_WARC_RECORDS)


# Each input is intentionally corrupt.
@pytest.mark.parametrize(
    "content",
    [
        EXTERNAL_WARC_RECORDS[1][:-6],
        build_gzip_member(EXTERNAL_WARC_RECORDS[1])[:-12],
        build_gzip_member(EXTERNAL_WARC_RECORDS[1])[:-8] + bytes(8),
        b"<p>\r\n\r\n",
    ],
)
def test_corrupt_record_raises_instead_of_being_skipped(content):
    with pytest.raises(ValueError, match="byte 0"):
        [
            record.block()
            for record in read_records(io.BytesIO(content), 0, len(content))
        ]


def test_deduplicates_payloads_of_at_least_100_bytes(spark, tmp_path, either_join):
    shared_html, short_html = "é" * 50, "x" * 99
    pages = [
        (9, shared_html, 3),
        (3, shared_html, None),
        (5, shared_html, 3),
        (5, shared_html, 3),
        (None, shared_html, 3),
    ]
    pages += [
        (3, shared_html, None),
        (1, short_html, None),
        (2, short_html, None),
        (4, "\r\n\r\nx", None),
    ]
    pages += [(100 + index, text, None) for index, text in enumerate(EDGE_CASE_TEXTS)]
    urls = [None, "http://site.test/\r\nWARC-Type: forged"]
    pages_df = spark.createDataFrame(
        [(page_id, urls[i % 2], html) for i, (page_id, html, _) in enumerate(pages)],
        PAGE_SCHEMA,
    )
    archive_pages(with_colliding_columns(pages_df), str(tmp_path))

    payloads = [
        (page_id, (html or "").encode(), original_id)
        for page_id, html, original_id in pages
    ]
    assert to_multiset(build_inventory(spark, str(tmp_path))) == to_multiset(
        (
            page_id,
            len(payload),
            hashlib.sha256(payload).hexdigest(),
            "revisit" if original_id else "response",
            original_id,
            True,
        )
        for page_id, payload, original_id in payloads
    )
    revisits_df = read_warc(spark, str(tmp_path)).filter("record_type = 'revisit'")
    http_messages = {(row.http_head[:12], row.payload) for row in revisits_df.collect()}
    assert http_messages == {("HTTP/1.1 200", b"")}


def test_empty_table(spark, tmp_path):
    archive_pages(spark.createDataFrame([], PAGE_SCHEMA), str(tmp_path / "archive"))
    assert build_inventory(spark, str(tmp_path / "archive")).isEmpty()
