import random
from os.path import commonprefix

import pytest

from riskloom.llm import decontamination
from riskloom.llm.decontamination import (
    contamination,
    decontaminate,
    find_longest_matches,
)
from tests.llm.corpus import tokenize_alphanumeric, make_documents, table
from tests.support import to_records

ITEMS_SCHEMA = "item_id BIGINT, text STRING"


def random_texts(seed, count, max_words):
    rng = random.Random(seed)
    words = ["a", "A,", "b", "é", "É", "c-d", "\n"]
    return [
        (n, " ".join(rng.choices(words, k=rng.randrange(max_words))))
        for n in range(count)
    ]


def expected_hits(text, items, window):
    words = tokenize_alphanumeric(text)
    hit_positions = set()
    item_ids = set()
    longest = 0
    for item_id, item in items:
        item_words = tokenize_alphanumeric(item)
        for item_start in range(len(item_words)):
            for start in range(len(words)):
                length = len(
                    commonprefix(
                        [
                            item_words[item_start:],
                            words[start : start + len(item_words)],
                        ]
                    )
                )
                if length >= min(window, len(item_words)):
                    hit_positions |= set(range(start, start + length))
                    item_ids = item_ids | {str(item_id)}
                    longest = max(longest, length)
    return len(words), sorted(hit_positions), sorted(item_ids - {"None"}), longest


@pytest.mark.parametrize("bytes_per_pass", [10**6, 1000])
def test_hits_match_brute_force_search(
    spark, large_data_paths, monkeypatch, bytes_per_pass
):
    monkeypatch.setattr(decontamination, "ITEM_BYTES_PER_PASS", bytes_per_pass)
    items = [item for item in random_texts(1, 30, 16) if len(item[1]) > 6]
    items += [items[0], (40, None), (41, "?"), (None, "b b b")]
    docs = [*random_texts(2, 120, 50), (200, None), (None, "b b b"), (201, "a " * 500)]
    docs.append(docs[3])
    actual = to_records(
        contamination(
            make_documents(spark, docs), table(spark, items, ITEMS_SCHEMA), 6, 30
        )
    )
    assert (
        len(actual) == len(docs)
        and 10 < sum(row["contaminated"] for row in actual) < 110
    )
    for row in actual:
        hit_positions = [
            pos for span in row["spans"] for pos in range(span["start"], span["stop"])
        ]
        expected = expected_hits(dict(docs)[row["doc_id"]], items, 6)
        assert (
            row["n_words"],
            hit_positions,
            row["item_ids"],
            row["longest"],
        ) == expected
        assert row["n_hit"] == len(hit_positions)
        assert row["contaminated"] == (
            0 < 10 * len(hit_positions) >= 3 * row["n_words"]
        )


def test_finds_longest_matches_at_earliest_position(spark, large_data_paths):
    docs = random_texts(3, 80, 40)
    items = [*random_texts(4, 9, 14), (9, "zz a")]
    expected = []
    suffixes = [
        (doc_id, start, tokenize_alphanumeric(text)[start:])
        for doc_id, text in docs
        for start in range(len(tokenize_alphanumeric(text)))
    ]
    for item_id, text in items:
        words = tokenize_alphanumeric(text)
        for item_start in range(len(words)):
            best = min(
                (-len(commonprefix([words[item_start:], s])), *location)
                for *location, s in suffixes
            )
            expected += [(str(item_id), item_start, -best[0], *best[1:])] * (
                best[0] < 0
            )
    matches_df = find_longest_matches(
        make_documents(spark, docs), table(spark, items, ITEMS_SCHEMA)
    )
    assert sorted(matches_df.collect()) == sorted(expected)


def test_drops_documents_with_at_least_five_percent_overlap(spark):
    item = " ".join(f"q{n}" for n in range(13))
    texts = [
        item + " x" * 247,
        item + " x" * 248,
        item[:-4],
        item[-4:],
        "x " * 200_000,
        None,
    ]
    docs_df = make_documents(spark, enumerate(texts))
    items_df = table(spark, [(1, item)], ITEMS_SCHEMA)
    clean_df = decontaminate(docs_df, items_df)
    assert clean_df.columns == docs_df.columns and {
        r.doc_id for r in clean_df.collect()
    } == {1, 2, 3, 4, 5}
    assert decontaminate(docs_df, items_df.limit(0)).count() == 6
    assert contamination(docs_df.limit(0), items_df).isEmpty()
