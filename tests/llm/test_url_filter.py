"""Tests for URL filtering. The URLs in this file are synthetic test data."""

import random

import duckdb

from kerbside.llm import queries
from kerbside.llm.url_filter import drop_blocked, classify_urls
from tests.comparing import assert_same_rows
from tests.llm.samples import collect_sorted_rows, uses_python_udf, table

PAGES = "page_id bigint, url string"
RULES = "host string, path string, verdict string"


def test_url_verdicts_match_reference_sql(spark, corpus):
    connection = duckdb.connect()
    connection.read_parquet(f"{corpus}/pages.parquet").create_view("pages")

    verdicts_df = queries.url_verdicts(spark, corpus)

    assert not uses_python_udf(verdicts_df)
    assert_same_rows(
        verdicts_df, connection.sql(queries.URL_VERDICTS_SQL).to_arrow_table()
    )


def test_classifies_edge_case_urls(spark):
    long_host = "a." * 20_000 + "net"
    long_path = "/es/" + "x/" * 20_000
    expected = {
        None: ("", "", None, "allow"),
        "example.com/en/": ("", "", None, "allow"),
        "http://example.com": ("example.com", "", None, "allow"),
        "http://example.com?/en/": ("example.com", "", None, "allow"),
        "x://É.EXAMPLE.com/en/A#b": (
            "É.example.com",
            "/en/A",
            "example.com/en/",
            "block",
        ),
        "://m.www.example.com/en/": (
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://net/ES/://net/es/": ("net", "/ES/://net/es/", None, "allow"),
        "http://net:80/es/": ("net:80", "/es/", None, "allow"),
        f"http://{long_host}{long_path}": (long_host, long_path, "net/es/", "block"),
    }
    pages_df = table(PAGES, [(None, url) for url in expected] * 2)

    verdicts = classify_urls(pages_df, table(RULES, list(queries.URL_RULES))).collect()

    assert len(verdicts) == len(expected)
    assert {row.url: tuple(row[2:]) for row in verdicts} == expected


def test_verdicts_match_brute_force_with_hash_collisions_and_tied_rules(spark):
    rng = random.Random(4)

    def generate_host_and_path() -> tuple[str, str]:
        host = ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(1, 4)))
        return host, ("/" + "".join(rng.choices("xy/", k=4)))[: rng.randint(0, 5)]

    rules = [
        (*generate_host_and_path(), rng.choice(["allow", "block"])) for _ in range(300)
    ]
    urls = [generate_host_and_path() for _ in range(400)]

    def compute_expected_verdict(host: str, path: str) -> tuple:
        matching_rules = [
            (len(h + p), len(h), v == "block", h + p, v)
            for h, p, v in rules
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        return max(matching_rules)[3:] if matching_rules else (None, "block")

    pages_df = table(
        PAGES, [(n, f"http://{host}{path}") for n, (host, path) in enumerate(urls)]
    )
    actual_df = classify_urls(
        pages_df, table(RULES, rules), default="block", prefix_bytes=1
    )

    assert collect_sorted_rows(actual_df, "page_id", "rule", "verdict") == [
        (n, *compute_expected_verdict(*url)) for n, url in enumerate(urls)
    ]


def test_drop_blocked_preserves_allowed_rows_and_ignores_incomplete_rules(spark):
    pages_df = table(
        PAGES, [(1, "x://bad.org"), (2, "x://ok.org/"), (2, "x://ok.org/"), (3, None)]
    )
    rules_df = table(
        RULES, [("BAD.org", None, "block"), (None, "/", "block"), ("ok.org", "/", None)]
    )

    assert_same_rows(drop_blocked(pages_df, rules_df), pages_df.filter("page_id > 1"))
    assert_same_rows(drop_blocked(pages_df, table(RULES, [])), pages_df)
    assert classify_urls(table(PAGES, []), rules_df).isEmpty()
