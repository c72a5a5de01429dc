"""Two interpolated Kneser-Ney bigram models, one per class, with a shared final backoff distribution.

    P(w | v) = max(c(v, w) - D, 0) / c(v) + weight(v) * P(w)
    P(w)     = max(n(w) - D, 0) / n       + weight    * shared(w)

``c`` is the bigram count within a class and ``n(w)`` is the continuation count: the number of
distinct symbols that precede ``w`` in that class. ``shared`` is estimated from continuation counts
over both classes, so a symbol that is rare or unseen in one class backs off to the same counts as
in the other.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.batches import batch_to_matrix
from riskloom.functions.sql import aggregate, literal

DISCOUNT = 0.75
CLASSES = ("ordinary", "toxic")


@dataclass(frozen=True)
class ClassModels:
    """Fitted terms of the formula above. All arrays except the sorted ``pairs`` have one row per class."""

    pairs: np.ndarray
    discounted: np.ndarray
    weights: np.ndarray
    unigrams: np.ndarray

    def probabilities(self, previous: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Return the probability of each symbol given the previous one, for each class."""
        pairs = previous * self.unigrams.shape[1] + symbols
        indices = np.searchsorted(self.pairs, pairs)
        discounted = self.discounted[:, indices] * (self.pairs[indices] == pairs)
        return discounted + self.weights[:, previous] * self.unigrams[:, symbols]


def fit_class_models(
    counts: DataFrame,
    symbol_count: int,
    max_pairs: int,
    oov_symbol: int | None = None,
    min_count: int = 1,
    pseudo_count: float = 1,
) -> ClassModels:
    """Fit the models from materialized ``(previous, symbol, ordinary, toxic)`` bigram counts.

    Totals and continuation counts use all bigrams. Only the ``max_pairs`` most frequent bigrams
    seen at least ``min_count`` times get their own term. The probability mass of pruned bigrams
    goes to the backoff, so probabilities still sum to one. The shared backoff is smoothed by adding
    ``pseudo_count`` to every symbol.

    ``oov_symbol`` represents any number of out-of-vocabulary words, so within a class each
    occurrence counts as a new continuation. Treated as a single word, it would be no more likely
    than the rarest one.
    """

    def aggregate_by_symbol(key: str, aggregations: dict[str, str]) -> np.ndarray:
        table = aggregate(counts, [key], aggregations).toArrow()
        values = np.zeros((len(aggregations), symbol_count))
        values[:, table[key].to_numpy()] = batch_to_matrix(table, aggregations)
        return values

    totals = aggregate_by_symbol("previous", {name: f"sum({name})" for name in CLASSES})
    is_oov = f"symbol <=> {literal(oov_symbol)}"
    continuation_exprs = {
        name: f"sum(IF({is_oov}, {name}, least({name}, 1)))" for name in CLASSES
    }
    continuations = aggregate_by_symbol(
        "symbol", continuation_exprs | {"either": "count(*)"}
    )
    per_class = continuations[:-1]
    shared = continuations[-1] + pseudo_count
    unigrams = _discounted_probabilities(
        per_class, per_class.sum(axis=1, keepdims=True)
    )
    unigrams += (1 - unigrams.sum(axis=1, keepdims=True)) * shared / shared.sum()

    total = F.expr("ordinary + toxic")
    ranked = counts.filter(total >= min_count).orderBy(
        total.desc(), "previous", "symbol"
    )
    top_bigrams = ranked.limit(max_pairs).toArrow()
    top_bigrams = top_bigrams.sort_by(
        [("previous", "ascending"), ("symbol", "ascending")]
    )
    previous = top_bigrams["previous"].to_numpy()
    symbols = top_bigrams["symbol"].to_numpy()
    discounted = _discounted_probabilities(
        batch_to_matrix(top_bigrams, CLASSES), totals[:, previous]
    )
    weights = 1.0 - np.array(
        [np.bincount(previous, row, symbol_count) for row in discounted]
    )
    # Append a sentinel larger than any pair so that searchsorted indices stay in bounds.
    pairs = np.append(previous * symbol_count + symbols, symbol_count**2)
    return ClassModels(pairs, np.pad(discounted, ((0, 0), (0, 1))), weights, unigrams)


def _discounted_probabilities(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    return np.maximum(counts - DISCOUNT, 0) / np.maximum(totals, 1)
