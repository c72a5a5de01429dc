"""Detect benchmark contamination in training text using one suffix array per document shard.

Each task builds a word-level suffix array over a few megabytes of documents at a time and
binary-searches it for every suffix of every benchmark item, so the corpus is never shuffled. Words
are runs of ASCII letters, digits and non-ASCII characters, with A to Z lower-cased.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from riskloom.functions.sql import aggregate, with_columns
from riskloom.llm.suffix_array import NO_WORD, SuffixMatches, SuffixArray
from riskloom.llm.tables import stored, exclude_documents
from riskloom.llm.words import (
    NON_ALPHANUMERIC,
    TokenizedTexts,
    iter_chunks,
    expand_ranges,
    group_into_lists,
)
from riskloom.operators.lookup import estimate_table_bytes
from riskloom.session import broadcast_value

WINDOW = 13
MIN_OVERLAP_PERCENT = 5
# Items are broadcast in partitions of about this size; each needs one pass over the corpus.
ITEM_BYTES_PER_PASS = 16 << 20

_HITS_SCHEMA = """doc_id BIGINT, n_words BIGINT, longest BIGINT, item_ids ARRAY<STRING>,
    spans ARRAY<STRUCT<start: BIGINT, stop: BIGINT>>"""
_LONGEST_MATCH_SCHEMA = (
    "item_id STRING, item_word BIGINT, length BIGINT, doc_id BIGINT, doc_word BIGINT"
)


def contamination(
    docs: DataFrame,
    items: DataFrame,
    window: int = WINDOW,
    min_percent: float = MIN_OVERLAP_PERCENT,
) -> DataFrame:
    """Measure each document's overlap with benchmark ``items`` (columns ``item_id`` and ``text``).

    A window is ``window`` consecutive words of an item, or the entire item if it is shorter. The
    result has these columns for each ``doc_id``:

    - ``n_words``: the number of words in the document.
    - ``spans``: the word ranges covered by matching windows.
    - ``n_hit``: the number of words in ``spans``.
    - ``item_ids``: the sorted, distinct ids of the matching items, as strings.
    - ``longest``: the length of the longest exact match that contains a window.
    - ``contaminated``: whether ``n_hit`` is positive and at least ``min_percent`` percent of ``n_words``.

    Null texts have no words. Items with a null id still match but are omitted from ``item_ids``.
    Duplicate items count once. Duplicate documents and those with a null id each keep their row.
    """
    passes = _passes(docs, items, partial(_find_window_hits, window), _HITS_SCHEMA)
    hits = passes[0] if len(passes) == 1 else _merge_pass_hits(passes)
    hit_counts = with_columns(
        hits, {"n_hit": "aggregate(spans, 0L, (n, s) -> n + s.stop - s.start)"}
    )
    is_contaminated = f"n_hit > 0 AND 100 * n_hit >= {min_percent} * n_words"
    return with_columns(hit_counts, {"contaminated": is_contaminated})


def decontaminate(
    docs: DataFrame,
    items: DataFrame,
    window: int = WINDOW,
    min_percent: float = MIN_OVERLAP_PERCENT,
) -> DataFrame:
    """Drop documents whose id is flagged by ``contamination`` and return the rest unchanged."""
    return exclude_documents(
        docs, contamination(docs, items, window, min_percent).filter("contaminated")
    )


def find_longest_matches(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Find the longest exact match in the corpus for every suffix of every item.

    Each row has the ``item_id``, the suffix's zero-based offset ``item_word``, the match ``length``
    and its first occurrence (``doc_id``, ``doc_word``). Suffixes with no match are omitted, and
    documents with a null id are not searched.
    """
    passes = _passes(
        docs.filter("doc_id IS NOT NULL"),
        items,
        _find_shard_matches,
        _LONGEST_MATCH_SCHEMA,
    )
    best_match = (
        "min_by(struct(length, doc_id, doc_word), struct(-length, doc_id, doc_word))"
    )
    matches = aggregate(
        reduce(DataFrame.union, passes), ["item_id", "item_word"], {"best": best_match}
    )
    return matches.select("item_id", "item_word", "best.*")


class _BenchmarkItems:
    """Benchmark items concatenated into one word sequence, with a separator after each item."""

    def __init__(self, table: pa.Table):
        words = TokenizedTexts(
            table["text"].combine_chunks(), NON_ALPHANUMERIC, lower=True
        )
        self.ids = table["item_id"].combine_chunks()
        self.lengths = words.counts
        self.owners, self.word_numbers = expand_ranges(
            np.zeros_like(words.counts), words.counts + 1
        )
        self._vocabulary = words.vocabulary
        self._words = np.insert(words.ids, words.bounds[1:], len(words.vocabulary))

    def search(
        self, words: TokenizedTexts
    ) -> tuple[SuffixArray, Iterator[SuffixMatches]]:
        """Build a suffix array over a shard and search it for all item suffixes."""
        shard_word_ids = (
            pc.index_in(self._vocabulary, words.vocabulary)
            .fill_null(NO_WORD)
            .to_numpy()
        )
        index = SuffixArray(words, self.lengths.max(initial=0))
        return index, index.search(np.append(shard_word_ids, NO_WORD)[self._words])


def _passes(
    docs: DataFrame,
    items: DataFrame,
    search_fn: Callable[[pa.RecordBatch, _BenchmarkItems], pa.RecordBatch],
    schema: str,
) -> list[DataFrame]:
    """Apply ``search_fn`` to every shard, returning one DataFrame per hash partition of the items."""
    texts = docs.selectExpr("bigint(doc_id) AS doc_id", "text")
    items = items.selectExpr("string(item_id) AS item_id", "text")
    n_passes = max(1, math.ceil(estimate_table_bytes(items) / ITEM_BYTES_PER_PASS))

    def run_pass(pass_id: int) -> DataFrame:
        table = (
            items.filter(f"pmod(xxhash64(item_id, text), {n_passes}) = {pass_id}")
            .distinct()
            .toArrow()
        )
        broadcast_items = broadcast_value(docs.sparkSession, _BenchmarkItems(table))

        def search_shards(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                search_fn(shard, broadcast_items.value)
                for shard in iter_chunks(batches)
            )

        result = texts.mapInArrow(search_shards, schema)
        if n_passes > 1:
            result = stored(result)
            broadcast_items.destroy()
        return result

    return [run_pass(pass_id) for pass_id in range(n_passes)]


def _find_window_hits(
    window: int, shard: pa.RecordBatch, items: _BenchmarkItems
) -> pa.RecordBatch:
    words = TokenizedTexts(shard["text"], NON_ALPHANUMERIC, lower=True)
    index, matches = items.search(words)
    min_lengths = np.where(
        items.word_numbers == 0, items.lengths.clip(max=window)[items.owners], window
    )
    match_lengths = np.zeros(len(index.order), np.int64)
    doc_item_pairs = [np.zeros((2, 0), np.int64)]
    for length, suffixes, low, high in matches:
        is_hit = min_lengths[suffixes] <= length
        # Identical item suffixes share a suffix array range, so expand each range only once.
        lows, first_idx, range_ids = np.unique(
            low[is_hit], return_index=True, return_inverse=True
        )
        range_idx, ranks = expand_ranges(lows, high[is_hit][first_idx] - lows)
        match_lengths[index.order[ranks]] = length
        if (is_window := min_lengths[suffixes[is_hit]] == length).any():
            range_idx, doc_idx = np.unique(
                [range_idx, index.locate(index.order[ranks])[0]], axis=1
            )
            sizes = np.bincount(range_idx)
            range_ids = range_ids[is_window]
            window_idx, offsets = expand_ranges(
                (sizes.cumsum() - sizes)[range_ids], sizes[range_ids]
            )
            doc_item_pairs.append(
                [
                    doc_idx[offsets],
                    items.owners[suffixes[is_hit][is_window]][window_idx],
                ]
            )

    hit_docs, hit_items = np.unique(np.hstack(doc_item_pairs), axis=1)
    hit_ids = pa.table({"text": hit_docs, "id": items.ids.take(hit_items)}).drop_null()
    hit_ids = hit_ids.group_by(["text", "id"], use_threads=False).aggregate([])
    hit_ids = hit_ids.sort_by([("text", "ascending"), ("id", "ascending")])

    starts = np.flatnonzero(match_lengths)
    longest = np.zeros(shard.num_rows, np.int64)
    np.maximum.at(longest, index.locate(starts)[0], match_lengths[starts])
    columns = {
        "doc_id": shard["doc_id"],
        "n_words": words.counts,
        "longest": longest,
        "item_ids": group_into_lists(
            hit_ids["id"].combine_chunks(), hit_ids["text"].to_numpy(), len(shard)
        ),
        "spans": _merge_spans(
            index, starts, starts + match_lengths[starts], len(shard)
        ),
    }
    return pa.record_batch(columns)


def _merge_spans(
    index: SuffixArray, starts: np.ndarray, stops: np.ndarray, n_docs: int
) -> pa.ListArray:
    """Merge overlapping or adjacent matches into spans per document. ``starts`` must be sorted."""
    stops = np.maximum.accumulate(stops)
    is_span_start = starts > np.append(-1, stops)[:-1]
    doc_idx, offsets = index.locate(starts[is_span_start])
    lengths = stops[np.roll(is_span_start, -1)] - starts[is_span_start]
    spans = pa.StructArray.from_arrays([offsets, offsets + lengths], ["start", "stop"])
    return group_into_lists(spans, doc_idx, n_docs)


def _find_shard_matches(
    shard: pa.RecordBatch, items: _BenchmarkItems
) -> pa.RecordBatch:
    shard = shard.sort_by("doc_id")
    index, matches = items.search(
        TokenizedTexts(shard["text"], NON_ALPHANUMERIC, lower=True)
    )
    lengths = np.zeros_like(items.owners)
    ranges = np.zeros((len(items.owners), 2), np.int64)
    for length, suffixes, low, high in matches:
        lengths[suffixes], ranges[suffixes] = length, np.column_stack([low, high])
    matched = np.flatnonzero(lengths)
    unique_ranges, inverse = np.unique(ranges[matched], axis=0, return_inverse=True)
    first_positions = np.minimum.reduceat(
        np.append(index.order, 0), unique_ranges.ravel()
    )[::2]
    doc_idx, doc_offsets = index.locate(first_positions[inverse.ravel()])
    columns = {
        "item_id": items.ids.take(items.owners[matched]),
        "item_word": items.word_numbers[matched],
        "length": lengths[matched],
        "doc_id": shard["doc_id"].take(doc_idx),
        "doc_word": doc_offsets,
    }
    return pa.record_batch(columns)


def _merge_pass_hits(passes: list[DataFrame]) -> DataFrame:
    """Merge the hits from multiple passes into the result a single pass would produce."""
    last_span = "try_element_at(joined, -1)"
    extended_span = f"named_struct('start', {last_span}.start, 'stop', greatest({last_span}.stop, s.stop))"
    aggregations = {
        "all_longest": "max(longest)",
        "all_item_ids": "sort_array(array_distinct(flatten(collect_set(item_ids))))",
        "all_spans": f"""aggregate(
            sort_array(flatten(collect_set(spans))),
            CAST(array() AS ARRAY<STRUCT<start: BIGINT, stop: BIGINT>>),
            (joined, s) -> IF(
                s.start <= {last_span}.stop,
                array_append(slice(joined, 1, size(joined) - 1), {extended_span}),
                array_append(joined, s)))""",
    }
    keyed = [with_columns(hits, {"doc": "struct(doc_id, n_words)"}) for hits in passes]
    merged = aggregate(
        reduce(DataFrame.union, keyed).filter("longest > 0"), ["doc"], aggregations
    )
    columns = (
        f"coalesce(all_{c}, {c}) AS {c}" for c in ("longest", "item_ids", "spans")
    )
    return (
        keyed[0].join(merged, "doc", "left").selectExpr("doc_id", "n_words", *columns)
    )
