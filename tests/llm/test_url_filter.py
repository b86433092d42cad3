"""Tests for URL filtering, using brute-force rule matching as the reference."""

import random

import pytest

from rowtide.llm import jobs, sql
from rowtide.llm.url_filter import apply_url_rules
from tests.builders import create_df, collect_sorted
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    assert_clashing_columns_kept,
    run_reference_sql,
    with_clashing_columns,
)

PAGES = "page_id bigint, url string"
RULES = "rule string, verdict string"

EXPECTED_OUTCOMES = {
    "https://WWW.Example.NET/en/1?q=/de/#x": (
        "www.example.net",
        "/en/1",
        "example.net/en/",
        "allow",
    ),
    "http://example.net/EN/1": ("example.net", "/EN/1", "net/", "block"),
    "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
    "http://example.net/en": ("example.net", "/en", "net/", "block"),
    "http://example.net": ("example.net", "", None, "allow"),
    "http://example.net?next=http://a.net/": ("example.net", "", None, "allow"),
    "http://example.net:80/": ("example.net:80", "/", None, "allow"),
    "://net/": ("net", "/", "net/", "block"),
    "http://É.org/fr/\n": ("É.org", "/fr/\n", "org/fr/", "allow"),
    f"http://{'a.' * 5000}net{'/b' * 5000}": (
        f"{'a.' * 5000}net",
        "/b" * 5000,
        "net/",
        "block",
    ),
    "example.net/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def test_sample_matches_reference_sql(spark, sample_dir):
    assert_same_rows(
        jobs.url_verdicts(spark, sample_dir),
        run_reference_sql(sql.URL_VERDICTS, sample_dir),
    )


def test_handles_edge_case_urls(spark):
    pages_df = with_clashing_columns(
        create_df(spark, PAGES, enumerate(EXPECTED_OUTCOMES))
    )
    verdicts_df = apply_url_rules(pages_df, create_df(spark, RULES, jobs.URL_RULES))
    assert [
        row[1:]
        for row in collect_sorted(
            verdicts_df, "page_id", "host", "path", "rule", "verdict"
        )
    ] == list(EXPECTED_OUTCOMES.values())
    assert_clashing_columns_kept(verdicts_df)


@pytest.mark.parametrize("max_broadcast_bytes", [0, 1 << 20])
def test_full_digest_resolves_hash_prefix_collisions(
    spark, tiny_slices, max_broadcast_bytes
):
    rng = random.Random(1)

    def generate_url_parts():
        labels = rng.choices("abcde", k=rng.randint(1, 3))
        path = rng.choices("xy/", k=rng.randint(1, 4))
        return ".".join(labels), "/" + "".join(path)

    rules = [
        (*generate_url_parts(), rng.choice(["allow", "block"])) for _ in range(150)
    ]
    urls = [generate_url_parts() for _ in range(400)]

    def get_expected_outcome(host, path):
        matching_rules = [
            (
                len(rule_host + rule_path),
                verdict == "block",
                len(rule_host),
                rule_host + rule_path,
                verdict,
            )
            for rule_host, rule_path, verdict in rules
            if f".{host}".endswith(f".{rule_host}") and path.startswith(rule_path)
        ]
        return max(matching_rules, default=(None, "block"))[-2:]

    verdicts_df = apply_url_rules(
        create_df(
            spark,
            PAGES,
            [
                (page_id, f"http://{host}{path}")
                for page_id, (host, path) in enumerate(urls)
            ],
        ),
        create_df(
            spark, RULES, [(host + path, verdict) for host, path, verdict in rules]
        ),
        default="block",
        prefix_bytes=1,
        max_broadcast_bytes=max_broadcast_bytes,
    )
    assert collect_sorted(verdicts_df, "page_id", "rule", "verdict") == [
        (page_id, *get_expected_outcome(*url_parts))
        for page_id, url_parts in enumerate(urls)
    ]


def test_handles_duplicate_rows_and_invalid_rules(spark):
    pages_df = create_df(
        spark, PAGES, [(1, "http://a.org"), (1, "http://a.org"), (None, "http://b.org")]
    )
    rules_df = create_df(
        spark,
        RULES,
        [("A.org", "block"), (None, "block"), ("", "block"), ("b.org", None)],
    )
    assert collect_sorted(
        apply_url_rules(pages_df, rules_df), "page_id", "verdict"
    ) == [(None, "allow"), (1, "block"), (1, "block")]
    assert set(
        collect_sorted(apply_url_rules(pages_df, create_df(spark, RULES)), "verdict")
    ) == {("allow",)}
    assert apply_url_rules(create_df(spark, PAGES), rules_df).isEmpty()
