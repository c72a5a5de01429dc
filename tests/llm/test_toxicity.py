import random

import numpy as np
import pytest

from riskloom.llm.kneser_ney import DISCOUNT, fit_class_models
from riskloom.llm.toxicity import TOXICITY_THRESHOLD, drop_toxic, fit_toxicity
from riskloom.session import create_small_df
from tests.llm.corpus import (
    make_documents,
    generate_words,
    preserves_extra_columns,
    table,
)
from tests.support import to_records

LABELS_SCHEMA = "doc_id BIGINT, toxic INT"
COUNTS = [(0, 0, 90, 20), (0, 1, 1, 6), (1, 0, 1, 5), (1, 2, 0, 1), (2, 0, 0, 1)]


def make_class_models(spark, max_pairs):
    counts_df = create_small_df(
        spark, COUNTS, "previous LONG, symbol LONG, ordinary LONG, toxic LONG"
    )
    return fit_class_models(counts_df, 4, max_pairs)


def test_probabilities_match_kneser_ney_formula(spark):
    pooled_unigram = (1 + 1) / (5 + 4)
    toxic_unigram = (1 - DISCOUNT) / 5 + DISCOUNT * 3 / 5 * pooled_unigram
    ordinary_unigram = DISCOUNT * 2 / 3 * pooled_unigram
    expected = [
        DISCOUNT * ordinary_unigram,
        (1 - DISCOUNT) / 6 + DISCOUNT * 2 / 6 * toxic_unigram,
    ]
    actual = make_class_models(spark, 100).probabilities(np.array([1]), np.array([2]))
    assert actual.ravel() == pytest.approx(expected)


@pytest.mark.parametrize("max_pairs", [2, 100])
def test_probabilities_sum_to_one_for_each_context(spark, max_pairs):
    probs = make_class_models(spark, max_pairs).probabilities(
        *np.divmod(np.arange(16), 4)
    )
    assert probs.min() > 0 and probs.reshape(8, 4).sum(axis=1) == pytest.approx(1)


def test_detects_unseen_variants_without_overfitting_to_duplicates(spark):
    rng = random.Random(1)

    # "grobl" is an insult made up for the test.
    def make_text(num_insults, suffix=None, length=150):
        words = generate_words(rng, length)
        for index in rng.sample(range(length), num_insults):
            words[index] = f"Grobl{suffix or rng.randrange(1000)}!"
        return " ".join(words)

    duplicate_text = make_text(3) + " tulip meadow lantern"
    rows = [(n, make_text(3 * (n % 8 == 0))) for n in range(400)] + [
        (n, duplicate_text) for n in range(400, 500)
    ]
    labels = [(n, int(n % 8 == 0 or n >= 400)) for n in range(500)]
    labels += [(0, 0), (8, 1), (1, None), (2, -1), (None, 1)]
    model = fit_toxicity(
        make_documents(spark, [*rows, (1, None)]), table(spark, labels, LABELS_SCHEMA)
    )

    clean = [
        None,
        "",
        "?!",
        "tulip meadow lantern",
        make_text(0),
        make_text(0, length=200_000),
    ]
    toxic = [
        make_text(3, "ix"),
        make_text(2, "Ü", 20),
        make_text(0, length=30_000) + " " + make_text(900, length=900),
    ]
    docs_df = make_documents(spark, [(None, text) for text in (clean + toxic) * 2])
    scored = to_records(model.score(docs_df))
    assert all(
        (row["score"] >= TOXICITY_THRESHOLD) == (row["text"] in toxic) for row in scored
    )
    assert all(0 <= row["score"] <= 1 for row in scored) and preserves_extra_columns(
        scored
    )
    filtered_df = drop_toxic(docs_df, model)
    assert filtered_df.columns == docs_df.columns and filtered_df.count() == 2 * len(
        clean
    )


def test_learns_word_order_when_unigram_frequencies_match(spark):
    rng = random.Random(2)

    # "zib zab" is an insult made up for the test, and "zab zib" is harmless.
    def make_text(is_toxic):
        phrase = "zib zab" if is_toxic else "zab zib"
        return " ".join(
            f"{' '.join(generate_words(rng, 12))} {phrase}" for _ in range(4)
        )

    labels = [(n, int(n % 4 == 0)) for n in range(300)]
    train_df = make_documents(spark, [(n, make_text(label)) for n, label in labels])
    model = fit_toxicity(train_df, table(spark, labels, LABELS_SCHEMA))
    test_df = make_documents(spark, [(n, make_text(n % 2)) for n in range(20)])
    assert sorted(row.doc_id for row in drop_toxic(test_df, model).collect()) == [
        *range(0, 20, 2)
    ]


def test_model_fitted_without_labels_scores_zero(spark):
    docs_df = make_documents(spark, [(1, "some words")])
    model = fit_toxicity(docs_df, table(spark, [], LABELS_SCHEMA))
    assert (
        model.score(docs_df).first().score == 0
        and model.score(docs_df.limit(0)).isEmpty()
    )
