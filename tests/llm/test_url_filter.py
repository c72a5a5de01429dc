import pytest

from riskloom.llm import bloom_cascade
from riskloom.llm.url_filter import filter_urls
from riskloom.session import create_small_df
from tests.llm.corpus import (
    preserves_extra_columns,
    get_executed_plan,
    uses_python_udf,
    table,
)
from tests.support import to_records

RULES_SCHEMA = "verdict STRING, host STRING, path STRING"


def test_deep_bloom_cascade_is_exact_on_its_universe_without_join(spark, monkeypatch):
    monkeypatch.setattr(bloom_cascade, "MIN_HASHES", 4)
    listed_df = spark.range(0, 9000, 7).selectExpr("id AS key")
    universe_df = spark.range(3000).selectExpr("array(id, id + 3000, 0L) AS keys")
    cascade = bloom_cascade.build_cascade(listed_df, universe_df)
    matched_df = cascade.keep_listed(universe_df)
    assert len(cascade.levels) > 3
    assert {key for row in matched_df.collect() for key in row.keys} == set(
        range(0, 6000, 7)
    )
    assert "Join" not in get_executed_plan(
        matched_df
    ) and " AS bits" not in get_executed_plan(matched_df)


def test_build_cascade_raises_when_size_limit_is_exceeded(spark, monkeypatch):
    monkeypatch.setattr(bloom_cascade, "MAX_BYTES", 64)
    keys_df = spark.range(1000).selectExpr("id AS key", "array(id) AS keys")
    with pytest.raises(ValueError, match="in parts"):
        bloom_cascade.build_cascade(keys_df, keys_df)


def test_longest_matching_rule_takes_precedence_over_host_blocklist(spark):
    rules = [
        ("allow", "org", "/"),
        ("allow", "org", "/"),
        ("block", "Example.org", "/en/1"),
        ("allow", "a.net", "/x"),
        ("block", "a.net", "/x"),
        ("allow", "net", "/xyz"),
        ("block", "io", None),
        ("block", None, "/"),
    ]
    long_host = "a." * 5000 + "org"
    expected = {
        "https://WWW.EXAMPLE.org/en/12?a#b": (
            "www.example.org",
            "/en/12",
            "example.org/en/1",
            1,
        ),
        "https://example.org/EN/1": ("example.org", "/EN/1", "org/", 0),
        "https://notexample.org/en/1": ("notexample.org", "/en/1", "org/", 0),
        "https://example.org?/en/1": ("example.org", "", None, 0),
        "https://example.org:80/en/1": ("example.org:80", "/en/1", None, 0),
        "x://É.io#y://example.org/": ("É.io", "", "io", 1),
        "http://a.net/xyz": ("a.net", "/xyz", "a.net/x", 1),
        "http://m.bad.com/a": ("m.bad.com", "/a", None, 1),
        "http://bad.org/a": ("bad.org", "/a", "org/", 0),
        f"http://{long_host}/\n": (long_host, "/\n", "org/", 0),
        "example.org/en/1": ("", "", None, 0),
        "": ("", "", None, 0),
        None: ("", "", None, 0),
    }
    pages_df = table(
        spark, [(url, "old") for url in expected] * 2, "url STRING, HOST STRING"
    )
    blocklist_df = create_small_df(
        spark, [("bad.com",), ("bad.org",), (None,)], "host STRING"
    )
    result_df = filter_urls(pages_df, table(spark, rules, RULES_SCHEMA), blocklist_df)
    rows = to_records(result_df)
    assert (
        len(rows) == 2 * len(expected)
        and preserves_extra_columns(rows)
        and not uses_python_udf(result_df)
    )
    for row in rows:
        is_blocked = ["allow", "block"].index(row["verdict"])
        assert (row["host"], row["path"], row["rule"], is_blocked) == expected[
            row["url"]
        ]


def test_handles_empty_inputs_and_rejects_unknown_verdicts(spark):
    pages_df = table(spark, [("http://a.org/",)], "url STRING")
    rules_df = table(spark, [], RULES_SCHEMA)
    assert filter_urls(pages_df, rules_df).first().verdict == "allow"
    assert filter_urls(
        pages_df.limit(0), table(spark, [("block", "org", "")], RULES_SCHEMA)
    ).isEmpty()
    with pytest.raises(ValueError, match="verdict"):
        filter_urls(pages_df, table(spark, [("deny", "org", "")], RULES_SCHEMA))
