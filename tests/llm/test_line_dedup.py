import random
from fractions import Fraction

import pytest

from riskloom.llm import line_dedup
from riskloom.llm.line_dedup import dedup_lines
from tests.llm.corpus import (
    make_documents,
    apply_random_edits,
    generate_words,
    preserves_extra_columns,
    uses_python_udf,
)
from tests.support import to_records


def all_pairs_dedup(docs, threshold):
    seen, deduped_texts = [], {}
    for doc_id, text in sorted(docs):
        retained_lines = []
        for line in text.split("\n"):
            words = set(line.lower().split())
            if not (
                words
                and any(len(words & s) >= threshold * len(words | s) for s in seen)
            ):
                retained_lines.append(line)
            seen.append(words)
        deduped_texts[doc_id] = "\n".join(retained_lines)
    return deduped_texts


def make_near_duplicate_lines():
    """Build documents from lines of varied length, with variants above and below the threshold."""
    rng, lines = random.Random(5), []
    for size in (1, 2, 4, 5, 5, 9, 10, 20, 60, 85, 95, 105, 200, 230, 1500):
        base = generate_words(rng, size)
        lines += [
            apply_random_edits(rng, base, rng.randrange(2 + size // 3))
            for _ in range(24)
        ]
    lines += [generate_words(rng, rng.randrange(12), 12) for _ in range(240)]
    rng.shuffle(lines)
    return [(50 - n, "\n".join(map(" ".join, lines[n::100]))) for n in range(100)]


@pytest.mark.parametrize("threshold, crowded", [("0.8", False), ("0.6", True)])
def test_similarity_join_matches_brute_force(
    spark, monkeypatch, request, threshold, crowded
):
    if crowded:
        request.getfixturevalue("large_data_paths")
        monkeypatch.setattr(line_dedup, "CROWD", 8)
        monkeypatch.setattr(line_dedup, "CROWD_BLOCK", 16)
    docs = make_near_duplicate_lines()
    actual = to_records(dedup_lines(make_documents(spark, docs), float(threshold)))
    assert {r["doc_id"]: r["text"] for r in actual} == all_pairs_dedup(
        docs, Fraction(threshold)
    )
    assert 200 < sum(row["n_removed"] for row in actual) < 550


@pytest.fixture
def verified(monkeypatch):
    """Record the number of candidate pairs verified in each step."""
    original_verify = line_dedup._verified
    pair_counts = []

    def verify_spy(texts_df, pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_verify(texts_df, pairs_df, *args)

    monkeypatch.setattr(line_dedup, "_verified", verify_spy)
    return pair_counts


def test_large_near_duplicate_group_avoids_all_pairs_comparison(spark, verified):
    common_prefix = " ".join(f"c{n}" for n in range(30))
    docs_df = spark.range(3000).selectExpr(
        "id AS doc_id", f"'{common_prefix} ' || id AS text"
    )
    assert [
        row.doc_id for row in dedup_lines(docs_df).filter("n_removed = 0").collect()
    ] == [0]
    assert verified == [2999, 0]


def test_avoids_all_pairs_comparison_when_earliest_candidate_is_below_threshold(
    spark, verified
):
    common_prefix = " ".join(f"c{n}" for n in range(30))
    suffix_expr = "IF(id = 0, 'a b c d e f g', string(id))"
    docs_df = spark.range(3000).selectExpr(
        "id AS doc_id", f"'{common_prefix} ' || {suffix_expr} AS text"
    )
    assert {
        row.doc_id for row in dedup_lines(docs_df).filter("n_removed = 0").collect()
    } == {0, 1}
    assert sum(verified) < 3 * 3000


def test_handles_edge_cases(spark):
    long_line = " ".join(f"x{n}" for n in range(60_000))
    cases = [
        (
            1,
            "a b c d\n\n \t\nA\tb  c d\r\nd c b a e\nlast",
            "a b c d\n\n \t\nlast",
            4,
            2,
        ),
        (2, "a b c d e f\n", "", 1, 1),
        (3, "twice", "twice", 1, 0),
        (3, "twice", "twice", 1, 0),
        (4, None, None, 0, 0),
        (5, "", "", 0, 0),
        (6, f"{long_line}\n{long_line} more", long_line, 2, 1),
        (7, "again\n" * 20_000, "again\n", 20_000, 19_999),
        (8, "p q r s t", "p q r s t", 1, 0),
        (8, "p q r s t u", "p q r s t u", 1, 0),
        (None, "last\nlast", "last\nlast", 2, 0),
    ]
    deduped_df = dedup_lines(make_documents(spark, [case[:2] for case in cases]))
    rows = sorted(
        to_records(deduped_df), key=lambda row: (row["doc_id"] or 99, row["text"])
    )
    assert [(r["text"], r["n_lines"], r["n_removed"]) for r in rows] == [
        c[2:] for c in cases
    ]
    assert preserves_extra_columns(rows) and not uses_python_udf(deduped_df)
