import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.llm import seeds, substring_dedup
from riskloom.llm.substring_dedup import find_repeats, remove_repeats
from riskloom.llm.words import WHITE_SPACE, TokenizedTexts
from tests.llm.corpus import (
    make_documents,
    apply_random_edits,
    generate_words,
    preserves_extra_columns,
)
from tests.support import to_records


def find_first_occurrences(texts, window):
    """Map each word window that also appears in an earlier text to its first (doc_id, offset)."""
    first_seen, sources = {}, {}
    for doc_id, words in enumerate(map(str.split, texts)):
        for start in range(len(words) - window + 1):
            source = first_seen.setdefault(
                tuple(words[start : start + window]), (doc_id, start)
            )
            if source[0] < doc_id:
                sources[doc_id, start] = source
    return sources


def expand_repeats_to_windows(repeats, window):
    return {
        (doc_id, offset): (source_id, source_start + offset - start)
        for doc_id, start, stop, source_id, source_start in repeats
        for offset in range(start, stop - window + 1)
    }


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.text("ab", max_size=30), max_size=8),
    st.integers(1, 4),
    st.integers(0, 6),
)
def test_seed_extension_finds_first_occurrence_of_each_window(
    letters, anchor_words, extra_words
):
    texts = list(map(" ".join, letters))
    window = anchor_words + extra_words
    repeats = []
    tokenized = TokenizedTexts(pa.array(texts, pa.string()), WHITE_SPACE)
    seed_sites = seeds.winnow(tokenized, np.arange(len(texts)), window, anchor_words)
    while len(seed_sites):
        matches, seed_sites = seeds.extend_seeds(tokenized, seed_sites, window)
        repeats += matches.T.tolist()
    assert expand_repeats_to_windows(repeats, window) == find_first_occurrences(
        texts, window
    )


@pytest.mark.parametrize("crowded", [False, True])
def test_repeats_are_complete_and_maximal(spark, monkeypatch, request, crowded):
    if crowded:
        request.getfixturevalue("large_data_paths")
        monkeypatch.setattr(substring_dedup, "SITES_PER_SEED", 12)
    rng = random.Random(6)
    passages = [generate_words(rng, size, 30) for size in (11, 12, 13, 40, 90)] + [
        ["la"] * 20
    ]

    def make_segment():
        return generate_words(rng, 5, 9) + apply_random_edits(
            rng, rng.choice(passages), rng.randrange(3)
        )

    texts = [" ".join(make_segment() + make_segment()) for _ in range(120)]
    repeats = find_repeats(make_documents(spark, enumerate(texts)), 12).collect()
    expected = find_first_occurrences(texts, 12)
    assert expand_repeats_to_windows(repeats, 12) == expected
    expected_starts = [
        (doc_id, offset)
        for (doc_id, offset), (source_id, source_offset) in expected.items()
        if expected.get((doc_id, offset - 1)) != (source_id, source_offset - 1)
    ]
    assert sorted(row[:2] for row in repeats) == sorted(expected_starts)


def test_remove_repeats_handles_edge_cases(spark):
    passage = " ".join(f"é{n}" for n in range(50))
    long_text = " ".join(f"y{n}" for n in range(90_000))
    truncated = passage.rpartition(" ")[0]
    cases = [
        (
            1,
            f"{passage} {passage} {long_text}",
            f"{passage} {passage} {long_text}",
            90_100,
            0,
        ),
        *[(2, f" a\n{passage.replace(' ', '\t')}\n b\n", " a\nb\n", 52, 50)] * 2,
        (3, f"{truncated} other", f"{truncated} other", 50, 0),
        (4, passage.upper(), passage.upper(), 50, 0),
        (5, long_text, "", 90_000, 90_000),
        (6, None, None, 0, 0),
        (7, "", "", 0, 0),
        (None, passage, passage, 50, 0),
    ]
    docs_df = make_documents(spark, [case[:2] for case in cases])
    rows = sorted(
        to_records(remove_repeats(docs_df)), key=lambda row: row["doc_id"] or 99
    )
    assert [(r["text"], r["n_words"], r["n_removed"]) for r in rows] == [
        c[2:] for c in cases
    ]
    assert preserves_extra_columns(rows) and remove_repeats(docs_df.limit(0)).isEmpty()
