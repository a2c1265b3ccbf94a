"""Test WARC parsing, URL canonicalisation and revisit resolution. All records are synthetic."""

import gzip
import random

import pytest

from gapscope.execution import create_small_dataframe
from gapscope.llm import jobs, revisits
from gapscope.llm.revisits import resolve_revisits
from gapscope.llm.warc import canonical_url, parse_records, read_warc
from tests.llm.corpus import sort_rows, collect_sorted_rows, with_conflicting_columns

NOT_MODIFIED = (
    "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/server-not-modified"
)


def record(record_id, url, day, status, headers=(), payload=b"", fields=()):
    block = (
        "\r\n".join([f"HTTP/1.1 {status} Reason", *headers, "", ""]).encode() + payload
    )
    warc_headers = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if status == 304 else 'response'}",
        f"WARC-Record-ID: {record_id}",
    ]
    warc_headers += [
        f"WARC-Target-URI: {url}",
        f"WARC-Date: 2025-01-{day:02d}T00:00:00Z",
        f"Content-Length: {len(block)}",
    ]
    return (
        "\r\n".join(
            [*warc_headers, *(fields or [NOT_MODIFIED] * (status == 304)), "", ""]
        ).encode()
        + block
        + b"\r\n\r\n"
    )


def resolve(spark, records):
    raw_df = create_small_dataframe(
        spark, [(raw,) for raw in records], "record binary"
    ).repartition(3)
    return resolve_revisits(with_conflicting_columns(parse_records(raw_df)))


@pytest.mark.parametrize(
    "url, expected",
    [
        ("HTTPS://me@WWW.Example.COM.:443", "example.com/"),
        (
            "http://a.test:8080/a/./b/../%7Ec%2f/?b=2&utm_source=x&a=2&a=1#top",
            "a.test:8080/a/~c%2F/?a=2&a=1&b=2",
        ),
        ("<http://[::1]:80/Case/..>", "[::1]/"),
        ("mailto:someone@example.com", None),
        ("", None),
        (None, None),
    ],
)
def test_canonical_urls(url, expected):
    assert canonical_url(url) == expected


def test_reads_uncompressed_and_gzipped_files(spark, tmp_path):
    payload = b"\xff\r\n\r\nWARC/1.1\r\n" * 20_000
    records = [
        record("a", "http://a.example", 1, 200, ["X-Long: one", "\ttwo"], payload)
    ]
    records.append(record("b", "http://a.example", 2, 304))
    (tmp_path / "one.warc").write_bytes(b"".join(records))
    (tmp_path / "two.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    rows = collect_sorted_rows(
        read_warc(spark, str(tmp_path)),
        "record_id",
        "status",
        "headers.value",
        "payload",
    )
    assert rows == [("a", 200, ["one two"], payload)] * 2 + [("b", 304, [], b"")] * 2
    assert (
        collect_sorted_rows(
            jobs.warc_revisits(spark, str(tmp_path)), "record_id", "payload"
        )
        == [("b", payload)] * 2
    )


def test_truncated_files_yield_complete_records_and_flag_partial_record(
    spark, tmp_path
):
    # These files are deliberately corrupted for the test.
    payload = random.Random(0).randbytes(50_000)
    complete, to_truncate = (
        record(record_id, "http://a.example", 1, 200, payload=payload)
        for record_id in ("whole", "cut")
    )
    bad_length_record = b"WARC/1.1\r\nWARC-Record-ID: cut\r\nContent-Length: 999999999999999\r\n\r\nshort"
    (tmp_path / "plain.warc").write_bytes(complete + to_truncate[:-100])
    (tmp_path / "packed.warc.gz").write_bytes(
        gzip.compress(complete) + gzip.compress(to_truncate)[:-100]
    )
    (tmp_path / "overstated.warc.gz").write_bytes(
        gzip.compress(complete + bad_length_record)
    )
    records = read_warc(spark, str(tmp_path))
    assert (
        collect_sorted_rows(records, "record_id", "is_truncated")
        == [("cut", True)] * 3 + [("whole", False)] * 3
    )
    assert (
        collect_sorted_rows(records.filter("NOT is_truncated"), "payload")
        == [(payload,)] * 3
    )


def test_streams_file_exceeding_binary_file_max_length(spark, tmp_path):
    records = [
        record(str(n), "http://a.example", 1, 200, payload=bytes([n]) * 3_000_000)
        for n in range(7)
    ]
    (tmp_path / "crawl 100% für #1.warc").write_bytes(b"".join(records))
    spark.conf.set("spark.sql.sources.binaryFile.maxLength", 1000)
    try:
        payload_lengths = read_warc(spark, str(tmp_path)).selectExpr(
            "record_id", "length(payload)"
        )
        assert collect_sorted_rows(payload_lengths) == [
            (str(n), 3_000_000) for n in range(7)
        ]
    finally:
        spark.conf.unset("spark.sql.sources.binaryFile.maxLength")


def test_reads_files_from_viewfs_mount_defined_in_spark_conf(spark, tmp_path):
    (tmp_path / "one.warc.gz").write_bytes(
        gzip.compress(record("a", "http://a.example", 1, 200, payload=b"body"))
    )
    spark.conf.set("fs.viewfs.mounttable.archive.link./crawl", tmp_path.as_uri())
    try:
        assert collect_sorted_rows(
            read_warc(spark, "viewfs://archive/crawl"), "record_id", "payload"
        ) == [("a", b"body")]
    finally:
        spark.conf.unset("fs.viewfs.mounttable.archive.link./crawl")


def test_empty_directories_and_files_yield_no_records(spark, tmp_path):
    assert read_warc(spark, str(tmp_path)).count() == 0
    (tmp_path / "empty.warc").touch()
    (tmp_path / "empty.warc.gz").write_bytes(gzip.compress(b""))
    assert read_warc(spark, str(tmp_path)).count() == 0


def test_outcomes_and_merged_headers(spark):
    original_headers = [
        'ETag: "1"',
        "Last-Modified: Monday",
        "Content-Length: 4",
        "Vary: a",
        "Vary: b",
        "Server: old",
    ]
    revisit_headers = [
        'etag: W/"1"',
        "Content-Length: 0",
        "Connection: close, X-Hop",
        "X-Hop: 1",
        "VARY: c",
    ]
    url = "http://www.a.example/page"
    records = [
        record("too early", url, 1, 304),
        record("first", url, 2, 200, original_headers, b"body"),
        record("simultaneous", url, 2, 304),
        record("error", url, 3, 500, ['ETag: "1"']),
        record("cut", url, 4, 200, ['ETag: "2"'], b"bo", ["WARC-Truncated: length"]),
        record("short", url, 4, 200, ['ETag: "2"'], b"body")[:-6],
        record("weak", "https://A.example/page#top", 5, 304, revisit_headers),
        record("other tag", url, 5, 304, ['ETag: "2"', "Last-Modified: Monday"]),
        record("by date", url, 5, 304, ["Last-Modified: Monday"]),
        record("other date", url, 5, 304, ["Last-Modified: Tuesday"]),
        record("second", url, 6, 200, ['ETag: W/"3"']),
        record("strong against weak", url, 7, 304, ['ETag: "3"']),
        record("nothing in common", url, 7, 304, ["Last-Modified: Monday"]),
        *[record("bare", url, 7, 304)] * 2,
        record("no url", "nonsense", 7, 304),
        record("no date", url, 99, 304),
        record(
            "other profile",
            url,
            7,
            304,
            fields=["WARC-Profile: identical-payload-digest"],
        ),
        *(None, b"", b"WARC/1.1", b"\xff junk"),
    ]
    result = resolve(spark, records).collect()
    assert sort_rows(
        (r.record_id, r.outcome, r.original_record_id, r.payload) for r in result
    ) == sort_rows(
        [
            ("too early", "no_earlier_response", None, None),
            ("simultaneous", "no_earlier_response", None, None),
            ("weak", "resolved", "first", b"body"),
            ("other tag", "validator_mismatch", "first", None),
            ("by date", "resolved", "first", b"body"),
            ("other date", "validator_mismatch", "first", None),
            ("strong against weak", "validator_mismatch", "second", None),
            ("nothing in common", "unverifiable", "second", None),
            *[("bare", "resolved", "second", b"")] * 2,
            ("no url", "invalid_record", None, None),
            ("no date", "invalid_record", None, None),
        ]
    )
    (merged_headers,) = (
        [": ".join(field) for field in row.headers]
        for row in result
        if row.record_id == "weak"
    )
    assert merged_headers == [
        "Last-Modified: Monday",
        "Content-Length: 4",
        "Server: old",
        'etag: W/"1"',
        "VARY: c",
    ]


def test_skewed_url_across_partitions_matches_brute_force(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(revisits, "PORTION_REVISITS", 3)
    rng = random.Random(1)
    urls = ["http://hot.example"] * 20 + [f"http://site{n}.example" for n in range(20)]
    captures = [
        (f"r{n:03d}", rng.choice(urls), rng.randint(1, 20), rng.choice([200, 304, 304]))
        for n in range(600)
    ]

    def find_original_id(url, day):
        earlier_responses = [
            (d, n)
            for n, u, d, status in captures
            if (u, status) == (url, 200) and d < day
        ]
        return max(earlier_responses)[1] if earlier_responses else None

    result = resolve(
        spark, [record(*capture, payload=capture[0].encode()) for capture in captures]
    )
    expected = [
        (record_id, find_original_id(url, day))
        for record_id, url, day, status in captures
        if status == 304
    ]
    assert collect_sorted_rows(
        result.selectExpr("record_id", "string(payload)")
    ) == sort_rows(expected)


def test_empty_table(spark):
    assert resolve(spark, []).count() == 0
