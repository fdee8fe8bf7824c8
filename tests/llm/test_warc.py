"""Tests for WARC archives and their capture index, using synthetic pages."""

import gzip
import hashlib
from datetime import UTC, datetime

import duckdb
import pytest

from stallbook.llm import plain_sql, queries, warc
from stallbook.llm.capture_index import with_url_key
from tests.comparing import assert_same_rows, collect_sorted_tuples
from tests.llm.corpus import make_df, with_clashing_columns

CRAWL_TIME = datetime(2026, 1, 2, 3, 4, 5, tzinfo=UTC)
BODY = "é" * 50
NESTED = "WARC/1.1\r\nContent-Length: 3\r\n\r\n" * 9
PAGES = [
    (7, "http://a.example/copy", BODY),
    (3, "https://www.A.example/", BODY),
    (3, "https://www.A.example/", BODY),
    (8, "http://a.example:8080/x y\r\nInjected: 1", BODY),
    (None, "http://m.a.example/no-id", BODY),
    (10, None, None),
    (11, "", ""),
    (12, "http://ab.example/", "x" * 99),
    (13, "http://a-b.example/", "x" * 99),
    (14, "not a url   東京", NESTED),
    (15, "http://b.example/long", "long " * 400_000),
    *((100 + n, "http://hot.example/", NESTED) for n in range(40)),
]


def make_pages_df(spark, rows):
    return make_df(spark, rows, page_id="int64", url="string", html="string")


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    session = spark.newSession()
    archive_dir = tmp_path_factory.mktemp("archive")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    warc.write_archives(
        with_clashing_columns(make_pages_df(session, PAGES), "key", "digest"),
        str(archive_dir),
        CRAWL_TIME,
        block_lines=3,
    )
    return archive_dir


def test_url_key_reverses_host_and_canonicalizes_url(spark):
    expected_keys = {
        "https://user@WWW.Shop.example:443/A?y=1&x=2#top": "example,shop)/a?x=2&y=1",
        "http://m.shop.example:8080": "example,shop,m:8080)/",
        "shop.example/a b": "example,shop)/a%20b",
        None: ")/",
    }
    assert (
        dict(
            collect_sorted_tuples(
                with_url_key(make_df(spark, zip(expected_keys), url="string"))
            )
        )
        == expected_keys
    )


def test_all_rows_round_trip_with_full_payload(spark, archive):
    original_id_by_revisit = {7: 3, 8: 3} | {100 + n: 14 for n in range(40)}
    expected = [
        (
            page_id,
            "revisit" if page_id in original_id_by_revisit else "response",
            original_id_by_revisit.get(page_id),
            (html or "").encode(),
        )
        for page_id, _, html in sorted(PAGES, key=lambda page: page[0] or 0)
    ]
    fetched_df = warc.fetch_urls(make_pages_df(spark, PAGES), str(archive))
    assert (
        collect_sorted_tuples(
            fetched_df, "page_id", "record_type", "refers_to", "payload"
        )
        == expected
    )


def test_lookups_by_url_and_by_domain(spark, archive):
    urls_df = make_df(
        spark,
        [("HTTP://a.example#top",), ("http://absent.example/",), ("http://zz.zz/",)],
        url="string",
    )
    assert collect_sorted_tuples(warc.fetch_urls(urls_df, str(archive)), "page_id") == [
        (3,),
        (3,),
    ]
    fetched_df = warc.fetch_domains(
        make_df(spark, [("a.example",)], domain="string"), str(archive)
    )
    assert collect_sorted_tuples(fetched_df, "page_id") == [
        (None,),
        (3,),
        (3,),
        (7,),
        (8,),
    ]


def test_domain_and_subdomain_lookup_returns_each_capture_once(spark, tmp_path):
    rows = [
        (1, "http://a.example/", "top"),
        (2, "http://shop.a.example/", "below"),
        (3, "http://b.example/", "other"),
    ]
    warc.write_archives(make_pages_df(spark, rows), str(tmp_path), CRAWL_TIME)
    domains_df = make_df(spark, [("a.example",), ("shop.a.example",)], domain="string")
    assert collect_sorted_tuples(
        warc.fetch_domains(domains_df, str(tmp_path)), "page_id"
    ) == [(1,), (2,)]


def test_files_parse_as_standard_warc(archive):
    record_types = []
    for path in archive.glob("*.warc.gz"):
        with gzip.open(path) as stream:
            while version := stream.readline():
                headers = dict(
                    line.decode()[:-2].split(": ", 1)
                    for line in iter(stream.readline, b"\r\n")
                )
                payload = stream.read(int(headers["Content-Length"])).partition(
                    b"\r\n\r\n"
                )[2]
                assert (version, stream.read(4)) == (b"WARC/1.1\r\n", b"\r\n\r\n")
                assert (
                    headers["WARC-Date"] == "2026-01-02T03:04:05Z"
                    and "Injected" not in headers
                )
                record_types.append(headers["WARC-Type"])
                if record_types[-1] == "response":
                    assert (
                        headers["WARC-Payload-Digest"]
                        == f"sha256:{hashlib.sha256(payload).hexdigest()}"
                    )
                else:
                    assert payload == b""
    assert (record_types.count("response"), record_types.count("revisit")) == (9, 42)


def test_index_is_sorted_in_bounded_blocks_and_hot_url_spans_files(archive):
    keys, files_with_hot_url = [], set()
    for index_path in sorted((archive / "index").glob("*.idx")):
        compressed_blocks = index_path.with_suffix(".cdx.gz").read_bytes()
        for first_key, last_key, offset, length in map(
            bytes.split, index_path.read_bytes().splitlines()
        ):
            block_keys = [
                line.split()[0]
                for line in gzip.decompress(
                    compressed_blocks[int(offset) :][: int(length)]
                ).splitlines()
            ]
            assert len(block_keys) <= 3 and (block_keys[0], block_keys[-1]) == (
                first_key,
                last_key,
            )
            keys += block_keys
            files_with_hot_url |= {
                index_path for key in block_keys if key == b"example,hot)/"
            }
    assert (
        keys == sorted(keys) and len(keys) == len(PAGES) and len(files_with_hot_url) > 1
    )


def test_empty_archive_returns_no_captures(spark, tmp_path):
    warc.write_archives(make_pages_df(spark, []), str(tmp_path), CRAWL_TIME)
    assert warc.fetch_urls(make_pages_df(spark, PAGES[:1]), str(tmp_path)).count() == 0


def test_query_matches_reference_sql(spark, sample_dir):
    expected = duckdb.read_parquet(f"{sample_dir}/pages.parquet").query(
        "pages", plain_sql.ARCHIVED_PAGES_SQL
    )
    assert_same_rows(
        queries.indexed_web_archive(spark, sample_dir).toArrow(),
        expected.to_arrow_table(),
    )
