"""Tests for WARC reading and revisit resolution. All archives, URLs and headers are synthetic."""

from __future__ import annotations

import gzip
import random

import pytest

from gradeloom.distributed.windows import SKEW_THRESHOLD_SETTING
from gradeloom.llm.revisits import canonicalize_url, resolve_revisits
from gradeloom.llm.warc import parse_records, read_warc
from tests.llm.corpora import collect_by_id, documents, with_clashing_columns


def record(record_id, url, seconds, status, headers=(), payload=b"") -> bytes:
    """Build a WARC response record (a revisit for status 304) captured `seconds` after midnight."""
    message = (
        "\r\n".join([f"HTTP/1.1 {status} Said", *headers, "", ""]).encode() + payload
    )
    date = (
        "unknown"
        if seconds is None
        else f"2025-03-01T00:{seconds // 60:02}:{seconds % 60:02}Z"
    )
    fields = {
        "WARC-Type": "revisit" if status == 304 else "response",
        "WARC-Record-ID": record_id,
        "WARC-Target-URI": url,
        "WARC-Date": date,
        "Content-Length": len(message),
    }
    lines = [
        "WARC/1.1",
        *(f"{field}: {value}" for field, value in fields.items()),
        "",
        "",
    ]
    return "\r\n".join(lines).encode() + message + b"\r\n\r\n"


def resolved(spark, records):
    raw_df = documents(spark, [(record,) for record in records], "record binary")
    return resolve_revisits(
        with_clashing_columns(parse_records(with_clashing_columns(raw_df)))
    )


def test_canonicalize_url(spark):
    expected = {
        "HTTP://Site.TEST:80": "http://site.test/",
        " https://site.test.:443/A/b?z=1&utm_source=x&a=2#top ": "https://site.test/A/b?a=2&z=1",
        "https://site.test:80/?fbclid=1": "https://site.test:80/",
        "http://site.test:8080?": "http://site.test:8080/",
        "http://site.test/%7eana/%41%2fb%c3%b1?q=%61%26": "http://site.test/~ana/A%2Fb%C3%B1?q=a%26",
        "http://site.test/100%/%zz%2541%4": "http://site.test/100%/%zz%2541%4",
        "http://site.test/a/b/./../c//d/..": "http://site.test/a/c//",
        "http://site.test/../a/%2E%2e/.b/...?to=/../x": "http://site.test/.b/...?to=/../x",
        "site.test/page": None,
        None: None,
    }
    urls = documents(spark, [(url,) for url in expected], "url string")
    assert dict(urls.select("url", canonicalize_url("url")).collect()) == expected


def test_cache_validators_determine_outcome(spark):
    monday = "Last-Modified: Mon"
    tuesday = "Last-Modified: Tue"
    cases = {
        "same_tag": (['ETag: "a"', monday], ['etag: "a"', tuesday], "resolved"),
        "other_tag": (['ETag: "a"', monday], ['ETag: "b"', monday], "mismatch"),
        "weak_for_strong": (['ETag: "a"'], ['ETag: W/"a"'], "resolved"),
        "strong_for_weak": (['ETag: W/"a"'], ['ETag: "a"'], "mismatch"),
        "same_time": ([monday], ['ETag: "new"', monday], "resolved"),
        "other_time": ([monday], [tuesday], "mismatch"),
        "nothing_in_common": ([monday], [], "assumed"),
    }
    records = []
    for name, (original_headers, revisit_headers, _) in cases.items():
        records.append(
            record(
                f"full {name}",
                f"http://a.test/{name}",
                1,
                200,
                original_headers,
                b"\xff!",
            )
        )
        records.append(
            record(name, f"HTTP://A.test/{name}#part", 2, 304, revisit_headers)
        )
    actual = collect_by_id(resolved(spark, records), "record_id")
    for name, (_, _, outcome) in cases.items():
        payload = None if outcome == "mismatch" else b"\xff!"
        row = actual[name]
        assert (row.outcome, row.original_id, row.payload) == (
            outcome,
            f"full {name}",
            payload,
        )


def test_payload_digest_takes_precedence_over_headers(spark):
    def with_digest(raw: bytes, digest: bytes) -> bytes:
        return raw.replace(
            b"WARC-Type", b"WARC-Payload-Digest: " + digest + b"\r\nWARC-Type"
        )

    url, headers = "http://a.test/", ['ETag: "a"']
    records = [with_digest(record("full", url, 1, 200, headers), b"sha1:AAAA")]
    empty_payload_digest = "sha1:3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"
    for digest in ("sha1:aaaa", "sha1:BBBB", "sha256:CCCC", empty_payload_digest):
        records.append(
            with_digest(record(digest, url, 2, 304, headers), digest.encode())
        )
    outcomes = dict(resolved(spark, records).select("record_id", "outcome").collect())
    assert outcomes.pop(empty_payload_digest) == "resolved"
    assert outcomes == {
        "sha1:aaaa": "resolved",
        "sha1:BBBB": "mismatch",
        "sha256:CCCC": "resolved",
    }


def test_only_permitted_headers_are_merged(spark):
    original_headers = [
        "Content-Length: 4",
        "Set-Cookie: old=1",
        "Server: one,\r\n two",
        "Expires: never",
    ]
    revisit_headers = ["Content-Length: 0", "Set-Cookie: a=1", "SET-COOKIE: b=2"]
    revisit_headers += [
        "Connection: close, Expires",
        "Expires: now",
        "Transfer-Encoding: chunked",
        "Age: 5",
    ]
    url = "http://a.test/"
    records = [
        record("full", url, 1, 200, original_headers, b"body"),
        record("again", url, 2, 304, revisit_headers),
    ]
    assert list(map(tuple, resolved(spark, records).first().headers)) == [
        ("content-length", "4"),
        ("server", "one, two"),
        ("expires", "never"),
        ("set-cookie", "a=1"),
        ("set-cookie", "b=2"),
        ("age", "5"),
    ]


@pytest.mark.parametrize("hot_rows", [100_000, 40])
def test_latest_prior_response_matches_brute_force(spark, configure, hot_rows):
    configure({SKEW_THRESHOLD_SETTING: hot_rows})
    rng = random.Random(6)
    urls = ["http://hot.test/"] * 10 + [f"http://cold.test/{i}" for i in range(10)]
    statuses = [200, 404, 206] + [304] * 7
    captures = [
        (f"r{i:03}", rng.choice(urls), rng.randrange(150), rng.choice(statuses))
        for i in range(600)
    ]
    records = [record(*capture, payload=capture[0].encode()) for capture in captures]
    actual = collect_by_id(resolved(spark, records), "record_id")
    revisits = [capture for capture in captures if capture[3] == 304]
    assert len(actual) == len(revisits)
    for record_id, url, seconds, _ in revisits:
        candidates = [
            (ts, rid)
            for rid, u, ts, code in captures
            if (u, code) == (url, 200) and ts < seconds
        ]
        original_id = max(candidates)[1] if candidates else None
        assert actual[record_id].original_id == original_id
        assert actual[record_id].payload == (original_id and original_id.encode())


def test_handles_duplicate_and_malformed_records(spark):
    url = "http://a.test/"
    body = b"\r\n\r\n" + b"long " * 500_000
    original = record("full", url, 1, 200, payload=body)
    revisit = record("again", url, 2, 304)
    unmatched = [record("undated", url, None, 304), record("nowhere", "", 2, 304)]
    result = resolved(
        spark,
        [
            original,
            original,
            revisit,
            revisit,
            *unmatched,
            None,
            b"",
            b"junk",
            b"WARC/1.1",
        ],
    )
    assert sorted(result.select("record_id", "outcome", "payload").collect()) == [
        ("again", "assumed", body),
        ("again", "assumed", body),
        ("nowhere", "no_original", None),
        ("undated", "no_original", None),
    ]
    assert resolved(spark, []).count() == 0


def test_read_warc_round_trips_plain_and_gzip_archives(spark, tmp_path):
    nested_header = b"WARC/1.1\r\nContent-Length: 3\r\n\r\n"
    records = [
        record(f"r{n}", "http://a.test/", n, 200, payload=nested_header * n)
        for n in range(6)
    ]
    (tmp_path / "plain.warc").write_bytes(b"".join(records[:3]))
    (tmp_path / "packed.warc.gz").write_bytes(b"".join(map(gzip.compress, records[3:])))
    actual = [
        bytes(row.record) + b"\r\n\r\n"
        for row in read_warc(spark, str(tmp_path)).collect()
    ]
    assert sorted(actual) == sorted(records)


def test_read_warc_reports_corruption_and_skips_only_corrupt_gzip_members(
    spark, tmp_path
):
    rng = random.Random(3)
    records = [
        record(n, "http://a.test/", n, 200, payload=rng.randbytes(40_000))
        for n in range(3)
    ]
    first, second, third = map(gzip.compress, records)
    joined = b"".join(records)
    # Deliberately corrupted synthetic archives, each with the indexes of its recoverable records.
    archives = {
        "flipped": (
            first + second[:999] + bytes([second[999] ^ 1]) + second[1000:] + third,
            "0-2",
        ),
        "cut": (first + second + third[:-9], "01-"),
        "spliced": (first[:500] + second[:40] + third, "-2"),
        "padded": (first + bytes(9) + second + third + bytes(512), "012"),
        "in_blocks": (
            gzip.compress(joined[:50_000]) + gzip.compress(joined[50_000:]),
            "012",
        ),
    }
    for name, (content, _) in archives.items():
        (tmp_path / name).write_bytes(content)
    label_by_record = {raw[:-4]: str(i) for i, raw in enumerate(records)} | {None: "-"}
    actual = dict.fromkeys(archives, "")
    for row in read_warc(spark, str(tmp_path)).toArrow().to_pylist():
        actual[row["file"].rpartition("/")[2]] += label_by_record[row["record"]]
    assert actual == {name: expected for name, (_, expected) in archives.items()}
