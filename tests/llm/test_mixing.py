from collections import Counter

import pytest

from riskloom.llm import mixing
from riskloom.llm.mixing import sample_mixture, profile_documents
from tests.llm.corpus import (
    make_documents,
    preserves_extra_columns,
    uses_python_udf,
    table,
)
from tests.support import assert_rows_equal, to_records


def compute_token_shares(rows, column, weight_fn):
    token_counts = Counter()
    for row in rows:
        token_counts[row[column]] += row["n_tokens"] * weight_fn(row)
    return {
        value: count / token_counts.total() for value, count in token_counts.items()
    }


def test_all_marginals_match_targets(spark):
    docs_df = spark.range(30_000).selectExpr(
        "id AS doc_id",
        "10 + id % 17 AS n_tokens",
        "CASE WHEN id % 10 < 6 THEN 'web' WHEN id % 10 < 8 THEN 'books' END AS source",
        "IF(id % 7 < 2 OR id % 20 = 6, 'de', 'en') AS lang",
        "least(id % 11, id % 3) AS topic",
    )
    targets = {
        "source": {"web": 2, "books": 1, None: 1, "absent": 9},
        "lang": 0,
        "topic": 1,
    }
    mixture_df = sample_mixture(docs_df, targets, token_share=0.3)
    rows = to_records(mixture_df)
    expected_shares = {
        "source": {"web": 0.5, "books": 0.25, None: 0.25},
        "lang": {"de": 0.5, "en": 0.5},
        "topic": compute_token_shares(rows, "topic", lambda row: 1),
    }
    for column, target in expected_shares.items():
        assert compute_token_shares(
            rows, column, lambda r: r["probability"]
        ) == pytest.approx(target, abs=1e-5)
        assert compute_token_shares(
            rows, column, lambda r: r["selected"]
        ) == pytest.approx(target, abs=0.02)
    assert compute_token_shares(rows, "selected", lambda row: 1)[True] == pytest.approx(
        0.3, abs=0.01
    )
    assert not uses_python_udf(mixture_df)


def test_distributed_raking_matches_single_task_raking(
    spark, monkeypatch, large_data_paths
):
    docs_df = spark.range(900).selectExpr(
        "id AS doc_id",
        "1 + id % 7 AS n_tokens",
        "id % 100 AS source",
        "IF(id % 9 > 0, 'en', NULL) AS lang",
        "map('a', id) AS notes",
    )
    kwargs = {"targets": {"source": 0.5, "lang": 0.5}, "max_sweeps": 1}
    monkeypatch.setattr(mixing, "_SWEEPS_PER_JOB", 1)
    single_task_df = sample_mixture(docs_df, **kwargs).drop("notes")
    monkeypatch.setattr(mixing, "CELLS_PER_TASK", 0)
    assert_rows_equal(sample_mixture(docs_df, **kwargs).drop("notes"), single_task_df)


def test_fully_samples_rare_strata_and_handles_edge_cases(spark, monkeypatch):
    monkeypatch.setattr(mixing, "CELLS_PER_TASK", 0)
    cases = [
        (1, "large", 400, 0.25),
        (1, "large", 400, 0.25),
        (None, "large", 200, 0.25),
        (2, "scarce", 10, 1.0),
        (3, "unlisted", 990, 0.0),
        (4, "large", 0, 0.0),
        (5, None, None, 0.0),
    ]
    docs_df = table(
        spark, cases, "doc_id BIGINT, source STRING, n_tokens BIGINT, expected DOUBLE"
    )
    rows = to_records(
        sample_mixture(docs_df, {"source": {"large": 1, "scarce": 1}}, token_share=0.25)
    )
    assert [row["probability"] for row in rows] == pytest.approx(
        [row["expected"] for row in rows]
    )
    assert all(
        row["selected"] == row["expected"] for row in rows if row["expected"] in (0, 1)
    )
    assert len(rows) == len(cases) and preserves_extra_columns(rows)


def test_profile_counts_tokens_and_assigns_topics(spark):
    cases = {
        "The API key, and a license.": (6, "technical"),
        "Tax court": (2, "legal"),
        "déjà vu " * 50_000: (100_000, "general"),
        "": (0, "general"),
        None: (0, "general"),
    }
    rows = to_records(profile_documents(make_documents(spark, enumerate(cases))))
    assert {row["text"]: (row["n_tokens"], row["topic"]) for row in rows} == cases
    assert preserves_extra_columns(rows)
