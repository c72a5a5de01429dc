"""Toxicity scoring that compares a language model of toxic text with one of non-toxic text.

Both are Kneser-Ney bigram models over a shared vocabulary, which is built without using the
labels. Every word that occurs in enough distinct contexts has its own symbol. Rare and unseen words
fall back to the symbol of their stem, and then to the unknown-word symbol.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.batches import batch_to_matrix
from riskloom.functions.sql import aggregate, literal
from riskloom.llm.kneser_ney import ClassModels, fit_class_models
from riskloom.llm.tables import MaterializeFn, scratch
from riskloom.llm.words import (
    NON_ALPHANUMERIC,
    TokenizedTexts,
    iter_chunk_slices,
    iter_chunks,
    is_run_start,
)
from riskloom.operators.lookup import with_join_hint
from riskloom.session import broadcast_value

TOXICITY_THRESHOLD = 0.3
STEM_LENGTH = 4
# Minimum distinct contexts for a word or stem to get a symbol, and a bigram to get its own term.
MIN_WORD_CONTEXTS = 5
MIN_BIGRAM_CONTEXTS = 10
# Smooths the shared backoff distribution, so that the weight of a word seen in only one class
# grows with its frequency.
PSEUDO_COUNT = 100
# Mixture weight of the toxic model. Toxic text is mostly ordinary words, so its likelihood mixes
# both models. This dampens incidental differences, such as each class's mix of languages.
TOXIC_FRACTION = 0.01
# Cap on a single word's log ratio, so that the best-attested insults do not dominate the score.
MAX_WORD_RATIO = 1.0
# Texts are scored as if padded with this many neutral words, which stabilizes very short ones.
PADDING_WORDS = 50

# Symbol 0 marks the start of a text; vocabulary symbols are numbered after the unknown symbol.
_UNKNOWN_SYMBOL = 1
# Three symbols and a class label must fit in one 64-bit key.
_MAX_SYMBOLS = 1_600_000
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class ToxicityModel:
    """Vocabulary, per-class language models, and the calibration from log ratio to score."""

    vocabulary: pa.Array
    models: ClassModels
    slope: float = 0.0
    intercept: float = -math.inf

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``log_ratio`` and ``score``, the probability that ``text`` as a whole is toxic.

        ``log_ratio`` is the toxic minus the non-toxic log-likelihood, per word. Null and empty
        texts have a ratio of zero, and identical texts get identical scores.
        """
        broadcast_model = broadcast_value(docs.sparkSession, self)

        @F.arrow_udf("double")
        def log_ratio(texts: pa.Array) -> pa.Array:
            chunk_ratios = (
                broadcast_model.value._log_ratios(texts[rows])
                for rows in iter_chunk_slices(texts)
            )
            return pa.array(np.concatenate([[], *chunk_ratios]))

        logit_expr = f"{literal(self.slope)} * log_ratio + {literal(self.intercept)}"
        ratios_df = docs.withColumn("log_ratio", log_ratio("text"))
        return ratios_df.withColumn("score", F.expr(f"1 / (1 + exp(-({logit_expr})))"))

    def _log_ratios(self, texts: pa.Array) -> np.ndarray:
        words = TokenizedTexts(texts, NON_ALPHANUMERIC, lower=True)
        symbols = _encode_words(words, self.vocabulary)
        non_toxic_probs, toxic_probs = self.models.probabilities(
            words.previous(symbols), symbols
        )
        ratios = np.minimum(
            np.log1p(TOXIC_FRACTION * (toxic_probs / non_toxic_probs - 1)),
            MAX_WORD_RATIO,
        )
        return np.bincount(words.owners, ratios, len(texts)) / (
            words.counts + PADDING_WORDS
        )


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_entries: int = 500_000
) -> ToxicityModel:
    """Train a model on all documents whose ``toxic`` value in ``labels`` is 0 or 1.

    A document with both labels counts as toxic; other labels and null ids are ignored. The model
    is broadcast, so it is capped at ``max_entries`` symbols and as many bigrams. If the labels are
    uninformative, every text scores close to the toxic base rate, or 0 with no toxic examples.
    """
    with scratch(docs.sparkSession) as materialize:
        valid_labels_df = labels.filter("int(toxic) IN (0, 1)")
        doc_labels_df = materialize(
            aggregate(valid_labels_df, ["doc_id"], {"is_toxic": "max(int(toxic)) = 1"})
        )
        train_df = materialize(
            docs.select("doc_id", "text")
            .join(with_join_hint(doc_labels_df), "doc_id")
            .drop("doc_id")
        )
        vocabulary = _vocabulary(train_df, min(max_entries, _MAX_SYMBOLS))
        counts_df = materialize(_count_bigrams(train_df, vocabulary))
        n_symbols = _symbol_count(vocabulary)
        models = fit_class_models(
            counts_df,
            n_symbols,
            max_entries,
            _UNKNOWN_SYMBOL,
            MIN_BIGRAM_CONTEXTS,
            PSEUDO_COUNT,
        )
        return _calibrate(ToxicityModel(vocabulary, models), train_df)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return the documents that score below ``threshold``, with their columns unchanged."""
    scored_df = model.score(docs.selectExpr("struct(*) AS original", "text"))
    return scored_df.filter(F.col("score") < threshold).select("original.*")


def _normalize_vocabulary(words: TokenizedTexts) -> pa.Array:
    """Lowercase the vocabulary, strip non-alphanumerics and append a space as end-of-word marker."""
    lowercased = pc.utf8_lower(words.vocabulary.cast(pa.string()))
    stripped = pc.replace_substring_regex(lowercased, r"[^\pL\pM\pN]+", "")
    return pc.binary_join_element_wise(stripped, " ", "")


def _symbol_count(vocabulary: pa.Array) -> int:
    return _UNKNOWN_SYMBOL + 1 + len(vocabulary)


def _encode_words(words: TokenizedTexts, vocabulary: pa.Array) -> np.ndarray:
    """Map each word to its symbol, falling back to its stem's and then to the unknown symbol."""
    normalized = _normalize_vocabulary(words)
    forms = pa.concat_arrays(
        [normalized, pc.utf8_slice_codeunits(normalized, 0, STEM_LENGTH)]
    )
    form_indices = pc.index_in(forms, vocabulary)
    vocab_indices = pc.coalesce(
        form_indices[: len(normalized)], form_indices[len(normalized) :]
    ).fill_null(-1)
    return (vocab_indices.to_numpy().astype(np.int64) + _UNKNOWN_SYMBOL + 1)[words.ids]


def _vocabulary(train_df: DataFrame, limit: int) -> pa.Array:
    """Return the words, and stems of rarer words, that have enough contexts, most frequent first.

    A context is the two words before an occurrence, so duplicate pages add none. Contexts are
    hashed into a 64-bit bitmap, which is enough to distinguish a few from many.
    """

    def compute_word_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            words = TokenizedTexts(chunk["text"], NON_ALPHANUMERIC, lower=True)
            normalized = _normalize_vocabulary(words)
            prev_hashes = words.previous(words.hashes)
            bits = np.uint64(1) << (
                (prev_hashes + _HASH_MULTIPLIER * words.previous(prev_hashes)) >> 58
            )
            context_bitmaps = np.zeros(len(normalized), np.uint64)
            np.bitwise_or.at(context_bitmaps, words.ids, bits)
            columns = [
                normalized,
                context_bitmaps.view(np.int64),
                np.bincount(words.ids),
            ]
            yield pa.record_batch(columns, ["word", "contexts", "uses"])

    word_stats_df = train_df.mapInArrow(
        compute_word_stats, "word STRING, contexts BIGINT, uses BIGINT"
    )
    aggs = {"contexts": "bit_or(contexts)", "uses": "sum(uses)"}
    is_common = f"bit_count(contexts) >= {MIN_WORD_CONTEXTS}"
    form_expr = f"IF({is_common}, word, left(word, {STEM_LENGTH})) AS form"
    forms_df = aggregate(
        aggregate(word_stats_df, ["word"], aggs).selectExpr("*", form_expr),
        ["form"],
        aggs,
    )
    top_forms_df = (
        forms_df.filter(is_common).orderBy(F.desc("uses"), "form").limit(limit)
    )
    return top_forms_df.select("form").toArrow()["form"].combine_chunks()


def _count_bigrams(train_df: DataFrame, vocabulary: pa.Array) -> DataFrame:
    """Count the distinct symbols that precede each bigram, per class.

    These are Kneser-Ney continuation counts, which duplicate pages cannot inflate.
    """
    broadcast_vocab = broadcast_value(train_df.sparkSession, vocabulary)
    n_symbols = _symbol_count(vocabulary)

    def encode_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            words = TokenizedTexts(chunk["text"], NON_ALPHANUMERIC, lower=True)
            is_toxic = chunk["is_toxic"].to_numpy(zero_copy_only=False)[words.owners]
            symbols = _encode_words(words, broadcast_vocab.value)
            previous = words.previous(symbols)
            keys = (
                2
                * (
                    (previous * n_symbols + symbols) * n_symbols
                    + words.previous(previous)
                )
                + is_toxic
            )
            keys.sort()
            yield pa.record_batch([keys[is_run_start(keys)]], ["key"])

    # Shuffle one packed key per trigram and class, partitioned by bigram, for both aggregations.
    bigram_key = F.expr(f"key DIV {2 * n_symbols}L")
    trigrams_df = (
        train_df.mapInArrow(encode_trigrams, "key BIGINT")
        .repartition(bigram_key)
        .withColumn("pair", bigram_key)
    )
    class_aggs = {"ordinary": "count_if(key % 2 = 0)", "toxic": "count_if(key % 2 = 1)"}
    counts_df = aggregate(trigrams_df.distinct(), ["pair"], class_aggs)
    return counts_df.selectExpr(
        f"pair DIV {n_symbols} AS previous",
        f"pair % {n_symbols} AS symbol",
        *class_aggs,
    )


def _calibrate(model: ToxicityModel, train_df: DataFrame) -> ToxicityModel:
    """Fit Platt scaling to a histogram of the log ratios of all training examples."""
    binned_df = model.score(train_df).selectExpr(
        "round(log_ratio, 5) AS ratio", "is_toxic"
    )
    histogram_df = aggregate(
        binned_df, ["ratio"], {"rows": "count(*)", "toxic": "count_if(is_toxic)"}
    )
    ratios, n_rows, n_toxic = batch_to_matrix(
        histogram_df.toArrow().sort_by("ratio"), range(3)
    )
    if not n_toxic.sum():
        return model
    n_non_toxic = n_rows - n_toxic
    # Smooth the targets away from 0 and 1, so the fit stays finite when the classes are separable.
    targets = n_toxic * (n_toxic.sum() + 1) / (n_toxic.sum() + 2) + n_non_toxic / (
        n_non_toxic.sum() + 2
    )
    features, weights = np.stack([ratios, np.ones_like(ratios)]), np.zeros(2)

    def loss(weights: np.ndarray) -> float:
        logits = weights @ features
        return n_rows @ np.logaddexp(0, logits) - targets @ logits

    for _ in range(50):
        probs = 0.5 + 0.5 * np.tanh(weights @ features / 2)
        hessian = (features * n_rows * probs * (1 - probs)) @ features.T
        step = np.linalg.pinv(hessian) @ features @ (targets - n_rows * probs)
        weights = min(
            (weights + step / 2**halvings for halvings in range(20)), key=loss
        )
    return replace(model, slope=float(weights[0]), intercept=float(weights[1]))
