import gzip
import hashlib
import json
import random

import pytest

from tests.comparing import assert_matches_sql, collect_rows, collect_values
from tests.llm.corpora import with_extra_columns
from tremorlake.llm import queries, queries_sql
from tremorlake.llm.warc import (
    normalize_archives,
    extract_page_captures,
    read_index,
    read_records,
    write_archives,
)
from tremorlake.llm.warc_members import INDEX_SUFFIX, normalize_file
from tremorlake.session import create_local_dataframe

PAGE_SCHEMA = "page_id bigint, url string, html string"


def resource(block: bytes) -> bytes:
    return (
        b"WARC/1.0\r\nwarc-type: resource\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n"
        % (len(block), block)
    )


def round_trip_pages(spark, pages_df, base_dir):
    write_archives(pages_df, f"{base_dir}/whole")
    assert set(
        collect_values(
            normalize_archives(spark, f"{base_dir}/whole", f"{base_dir}/split"),
            "damage",
        )
    ) <= {None}
    return read_records(read_index(spark, f"{base_dir}/split"))


def test_pages_round_trip_as_response_and_revisit_records(spark, tmp_path):
    large_html = "é" * 500
    small_html = "x" * 999
    warc_like_html = "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n\0😀"
    payloads = [
        large_html,
        large_html,
        small_html,
        small_html,
        large_html,
        None,
        "",
        warc_like_html,
        "long " * 1_000_000,
    ]
    rows = [
        (page_id, "http://a.example/\r\nWARC-Type: x" if page_id else None, html)
        for page_id, html in enumerate(payloads)
    ]
    pages_df = with_extra_columns(
        create_local_dataframe(spark, [*rows, rows[0], (None, "u", "h")], PAGE_SCHEMA),
        "payload",
        "refers_to",
        "size",
    )
    records_df = round_trip_pages(
        spark, pages_df.repartition(3), tmp_path / "with space"
    )
    contents = [
        (page_id, (html or "").encode()) for page_id, _, html in [rows[0], *rows]
    ]
    assert collect_rows(extract_page_captures(records_df).drop("url")) == [
        (
            page_id,
            len(content),
            hashlib.sha1(content).hexdigest(),
            *(("revisit", 4) if page_id < 2 else ("response", None)),
        )
        for page_id, content in contents
    ]
    assert collect_values(records_df, "payload") == sorted(
        b"" if page_id < 2 else content for page_id, content in contents
    )
    assert set(collect_values(records_df, "url")) == {
        "about:blank",
        "http://a.example/%0D%0AWARC-Type: x",
    }


def test_empty_input_produces_no_records(spark, tmp_path):
    assert (
        collect_rows(
            extract_page_captures(
                round_trip_pages(
                    spark, create_local_dataframe(spark, [], PAGE_SCHEMA), tmp_path
                )
            )
        )
        == []
    )


def in_two_streams(data: bytes) -> bytes:
    return gzip.compress(data[:99]) + gzip.compress(data[99:])


@pytest.mark.parametrize("pack", [bytes, gzip.compress, in_two_streams])
def test_writes_one_gzip_member_per_record_at_indexed_offset(tmp_path, pack):
    records = [
        resource(b""),
        resource(random.Random(0).randbytes(3_000_000)),
        resource(resource(b"nested")),
    ]
    (tmp_path / "in").write_bytes(pack(b"".join(records)))
    assert normalize_file(
        (tmp_path / "in").as_uri(), (tmp_path / "out").as_uri(), 1
    ) == (3, None)
    archive = (tmp_path / "out").read_bytes()
    index = (tmp_path / f"out{INDEX_SUFFIX}").read_text().splitlines()
    members = [
        archive[entry["offset"] :][: entry["length"]]
        for entry in map(json.loads, index)
    ]
    assert (
        list(map(gzip.decompress, members)) == records and b"".join(members) == archive
    )


def test_reports_corrupt_files_and_recovers_complete_records(spark, tmp_path):
    # These files are corrupted on purpose.
    valid_record = resource(b"good")
    random_record = resource(random.Random(0).randbytes(100_000))
    files = {
        "a/cut.warc.gz": gzip.compress(valid_record + random_record)[:-5_000],
        "b/cut.warc.gz": valid_record + random_record[:-50],
        "header": valid_record + b"WARC/1.0\r\nContent-",
        "length": valid_record + b"WARC/1.0\r\nContent-Length: -1\r\n\r\n",
        "text": valid_record + b"no record",
    }
    for name, content in files.items():
        (tmp_path / "in" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in" / name).write_bytes(content)
    report_df = normalize_archives(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    assert [
        (n_records, bool(error))
        for n_records, error in collect_rows(report_df, "n_records", "damage")
    ] == [(1, True)] * 5
    records_df = read_records(read_index(spark, f"{tmp_path}/out"))
    assert (
        collect_rows(records_df, "record_type", "payload")
        == [("resource", b"good")] * 5
    )
    with pytest.raises(FileExistsError):
        normalize_archives(spark, f"{tmp_path}/in", f"{tmp_path}/out")


def test_warc_round_trip_matches_sql(spark, data_dir):
    assert_matches_sql(
        queries.warc_round_trip(spark, data_dir), queries_sql.WARC_ROUND_TRIP, data_dir
    )
