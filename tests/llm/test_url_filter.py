"""Test URL filtering against brute-force rule matching. All URLs are synthetic."""

import random
import re

import pytest

from orderloom.llm import queries, sql
from orderloom.llm.url_filter import build_url_index, classify_urls
from tests.llm.corpus import table, with_conflicting_columns
from tests.support import assert_matches_sql, assert_rows, get_physical_plan

RULES_SCHEMA = "host string, path string, verdict string"
PAGES_SCHEMA = "page_id bigint, url string"


def brute_force_rule_match(url, rules):
    host, path = re.search("://([^/?#]*)([^?#]*)", url).groups()
    matching_rules = [
        rule
        for rule in rules
        if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
    ]
    best_rule = max(
        matching_rules,
        key=lambda rule: (len(rule[0] + rule[1]), len(rule[0]), rule[2]),
        default=None,
    )
    return (
        (host, path, best_rule[0] + best_rule[1], best_rule[2])
        if best_rule
        else (host, path, None, "allow")
    )


def test_query_matches_reference_sql_without_shuffle(spark, sample_folder):
    result_df = queries.url_verdicts(spark, sample_folder)
    assert_matches_sql(result_df, sql.URL_VERDICTS_SQL, sample_folder)
    assert "Exchange" not in get_physical_plan(result_df)


@pytest.mark.parametrize("digest_bits", [64, 3])
def test_index_sharding_and_hash_collisions_do_not_affect_verdicts(
    spark, tmp_path, digest_bits
):
    rng = random.Random(digest_bits)

    def generate_host_and_path(num_labels, num_path_chars):
        path = "/" + "".join(rng.choices("xü/", k=num_path_chars))
        return ".".join(rng.choices(["a", "b", "ab", "é"], k=num_labels)), rng.choice(
            ["", path, path, path]
        )

    rules = [
        (
            *generate_host_and_path(rng.randint(2, 3), rng.randint(0, 3)),
            rng.choice(["allow", "block"]),
        )
        for _ in range(120)
    ]
    urls = [
        "http://{}{}?to=a.b/x".format(
            *generate_host_and_path(rng.randint(1, 5), rng.randint(0, 5))
        )
        for _ in range(900)
    ]
    build_url_index(
        table(spark, rules, RULES_SCHEMA),
        str(tmp_path),
        file_rules=20,
        digest_bits=digest_bits,
    )
    assert len(list(tmp_path.glob("digests/*.idx"))) > 2
    result_df = classify_urls(
        table(spark, enumerate(urls), PAGES_SCHEMA), str(tmp_path)
    )
    assert_rows(
        result_df,
        [
            (page_id, *brute_force_rule_match(url, rules))
            for page_id, url in enumerate(urls)
        ],
    )


def test_edge_case_rows(spark, tmp_path):
    rules = [*queries.URL_RULES, (None, "/", "block"), ("Whole.TEST", None, "allow")]
    build_url_index(table(spark, rules, RULES_SCHEMA), str(tmp_path))
    long_host = f"{'a.' * 50_000}example.org"
    long_path = f"/es/{'x' * 500_000}"
    cases = [
        (None, "", "", None, "block"),
        ("", "", "", None, "block"),
        ("example.org/es/", "", "", None, "block"),
        ("https://example.org", "example.org", "", None, "block"),
        ("https://example.org?x=/es/", "example.org", "", None, "block"),
        ("HTTP://É.EXAMPLE.org/ES/#/es/", "É.example.org", "/ES/", "org/", "allow"),
        (
            "http://notexample.org/es/a\nb",
            "notexample.org",
            "/es/a\nb",
            "org/",
            "allow",
        ),
        ("x://whole.test#://com/de/", "whole.test", "", "whole.test", "allow"),
        *[
            (
                f"http://{long_host}{long_path}",
                long_host,
                long_path,
                "example.org/es/",
                "block",
            )
        ]
        * 2,
    ]
    pages_df = with_conflicting_columns(
        table(spark, [(None, case[0]) for case in cases], PAGES_SCHEMA)
    )
    result_df = classify_urls(
        pages_df, str(tmp_path), default="block", keep=("page_id", "found", "host")
    )
    assert_rows(result_df, [(None, "mine", *case[1:]) for case in cases])
    assert classify_urls(table(spark, [], PAGES_SCHEMA), str(tmp_path)).count() == 0


def test_index_accepts_empty_input_but_rejects_invalid_rules_and_overwrites(
    spark, tmp_path
):
    for rule in [
        ("a.test", "/", "deny"),
        ("a.test", "x", "block"),
        ("a.test", "/", None),
    ]:
        with pytest.raises(ValueError, match="not a valid rule"):
            build_url_index(table(spark, [rule], RULES_SCHEMA), str(tmp_path))
    build_url_index(table(spark, [], RULES_SCHEMA), str(tmp_path))
    assert_rows(
        classify_urls(table(spark, [(1, "x://a/b")], PAGES_SCHEMA), str(tmp_path)),
        [(1, "a", "/b", None, "allow")],
    )
    with pytest.raises(FileExistsError):
        build_url_index(table(spark, [], RULES_SCHEMA), str(tmp_path))
