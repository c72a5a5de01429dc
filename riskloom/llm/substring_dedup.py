"""Substring deduplication: remove long passages repeated from an earlier document.

Uses seed-and-extend, joining documents on winnowed anchors. A site is one occurrence of an anchor
with its surrounding words. Sites of anchors shared by several documents are shuffled to the same
task, where matches are extended word by word in both directions and then merged into maximal
repeats. Words are split on ASCII whitespace and compared without normalization.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from riskloom.functions.sql import aggregate, with_columns
from riskloom.llm import seeds
from riskloom.llm.tables import MaterializeFn, pack_rows, scratch, stored, unpack_rows
from riskloom.llm.words import (
    WHITE_SPACE,
    TokenizedTexts,
    iter_chunk_slices,
    iter_chunks,
)
from riskloom.operators.lookup import lookup_join_materialized

MIN_WORDS = 50
# Skew threshold: seeds with more sites than this are salted across several tasks.
SITES_PER_SEED = 2000

# One row per site. ``text`` begins at word index ``start``, and ``lead`` words precede the anchor.
_SITE_SCHEMA = pa.schema(
    dict.fromkeys(("seed", "doc_id", "start", "lead"), pa.int64())
    | {"text": pa.binary()}
)
# Output of seed extension: each row is either a match (non-null source) or an unresolved site.
_RESULT_SCHEMA = pa.unify_schemas(
    [_SITE_SCHEMA, pa.schema(dict.fromkeys(seeds.MATCH_FIELDS, pa.int64()))]
)


def find_repeats(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Return maximal repeats as ``doc_id``, ``start``, ``stop``, ``source_id``, ``source_start``.

    The words in the zero-based range ``[start, stop)`` match the source from ``source_start`` on,
    and the source is the earliest occurrence of every ``min_words``-word window in that range. Only
    documents with a smaller id can be sources. Repeats from different sources may overlap.

    Rows with a null text or id are ignored. Duplicate rows do not produce duplicate repeats.
    """
    if min_words < 1:
        raise ValueError("a repeat must have at least one word")
    texts_df = docs.selectExpr("bigint(doc_id) AS doc_id", "text").dropna()
    with scratch(docs.sparkSession) as materialize:
        matches = _extend_sites(
            materialize(_find_shared_sites(texts_df, min_words, materialize)),
            min_words,
            materialize,
        )
        return stored(_merge_adjacent_matches(matches, min_words))


def remove_repeats(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Remove the ``find_repeats`` spans from ``text``, and add ``n_words`` and ``n_removed``.

    Each word is removed with its trailing whitespace; everything else is preserved. Null texts stay
    null, rows with a null id keep their text, and rows that share an id lose the same word indices.
    """
    span_aggs = {"spans": "sort_array(collect_list(struct(start, stop)))"}
    spans_df = stored(aggregate(find_repeats(docs, min_words), ["doc_id"], span_aggs))

    @F.arrow_udf("text STRING, n_words BIGINT, n_removed BIGINT")
    def remove_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _remove_spans(texts[rows], spans[rows])
                for rows in iter_chunk_slices(texts)
            ]
        )

    joined_df = pack_rows(docs, "doc_id").join(spans_df.hint("merge"), "doc_id", "left")
    output_exprs = {name: f"rest.{name}" for name in ("text", "n_words", "n_removed")}
    return unpack_rows(
        joined_df.withColumn("rest", remove_spans_udf("original.text", "spans")),
        output_exprs,
    )


def _find_shared_sites(
    texts_df: DataFrame, window: int, materialize: MaterializeFn
) -> DataFrame:
    """Return the sites, including their text, of anchors that occur in more than one document."""

    def winnow_chunk(chunk: pa.RecordBatch) -> tuple[TokenizedTexts, np.ndarray]:
        words = TokenizedTexts(chunk["text"], WHITE_SPACE)
        return words, seeds.winnow(
            words, chunk["doc_id"].to_numpy(), window, -(-window // 3)
        )

    def extract_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, sites in map(winnow_chunk, iter_chunks(batches)):
            positions = (sites["pivot"] + sites["shift"]).astype(np.int32)
            yield pa.record_batch(
                {"seed": sites["seed"], "doc_id": sites["doc"], "at": positions}
            )

    def extract_sites(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            words, sites = winnow_chunk(chunk)
            doc_starts = words.bounds[:-1].repeat(
                chunk["pivots"].value_lengths().to_numpy()
            )
            shared_pivots = doc_starts + chunk["pivots"].flatten().to_numpy()
            yield _sites_to_batch(
                words, sites[np.isin(sites["pivot"], shared_pivots)], window
            )

    anchors_df = materialize(
        texts_df.mapInArrow(extract_anchors, "seed BIGINT, doc_id BIGINT, at INT")
    )
    seeds_df = aggregate(
        anchors_df, ["seed"], {"is_shared": "min(doc_id) < max(doc_id)"}
    )
    shared_df = lookup_join_materialized(
        anchors_df, materialize(seeds_df.where("is_shared")), ["seed"]
    ).where("is_shared")
    pivots_df = materialize(
        aggregate(shared_df, ["doc_id"], {"pivots": "collect_set(at)"})
    )
    candidates_df = texts_df.join(pivots_df.hint("merge"), "doc_id")
    return candidates_df.mapInArrow(extract_sites, from_arrow_schema(_SITE_SCHEMA))


def _sites_to_batch(
    words: TokenizedTexts, sites: np.ndarray, window: int
) -> pa.RecordBatch:
    starts = words.starts[sites["first"]]
    ends = words.ends[sites["last"] + window - 1]
    texts = [
        words.data[start:end] for start, end in zip(starts.tolist(), ends.tolist())
    ]
    start = sites["first"] + sites["shift"]
    lead = sites["pivot"] - sites["first"]
    return pa.record_batch(
        [sites["seed"], sites["doc"], start, lead, texts], _SITE_SCHEMA
    )


def _batch_to_sites(
    rows: pa.RecordBatch, window: int
) -> tuple[TokenizedTexts, np.ndarray]:
    words = TokenizedTexts(rows["text"], WHITE_SPACE)
    sites = np.zeros(len(rows), seeds.SITE_DTYPE)
    sites["seed"], sites["doc"] = rows["seed"].to_numpy(), rows["doc_id"].to_numpy()
    sites["first"], sites["last"] = words.bounds[:-1], words.bounds[1:] - window
    sites["shift"] = rows["start"].to_numpy() - sites["first"]
    sites["pivot"] = rows["lead"].to_numpy() + sites["first"]
    return words, sites


def _extend_sites(
    sites_df: DataFrame, window: int, materialize: MaterializeFn
) -> DataFrame:
    """Extend all sites and return their matches.

    The sites of a hot seed are salted into partitions, and its earliest site is replicated to each.
    Sites still unresolved after one step have longer seeds, and are repartitioned until no hot seed
    remains.
    """
    extend_groups = partial(_extend_groups, window)
    result_dfs = []
    while True:
        salt_counts_df = aggregate(
            sites_df, ["seed"], {"parts": f"ceil(count(*) / {SITES_PER_SEED})"}
        )
        hot_seeds_df = materialize(salt_counts_df.where("parts > 1"))
        joined_df = lookup_join_materialized(sites_df, hot_seeds_df, ["seed"])
        earliest_agg = {"site": f"min(struct({', '.join(_SITE_SCHEMA.names[1:])}))"}
        earliest_df = aggregate(joined_df.dropna(), ["seed", "parts"], earliest_agg)
        salted_df = joined_df.selectExpr(
            *_SITE_SCHEMA.names, "pmod(hash(doc_id, start), parts) AS part"
        ).union(
            earliest_df.selectExpr("seed", "site.*", "explode(sequence(0, parts - 1))")
        )
        partitioned_df = with_columns(
            salted_df, {"group": "xxhash64(seed, part)"}
        ).repartition("group")
        sorted_df = partitioned_df.sortWithinPartitions("group")
        result_dfs.append(
            materialize(
                sorted_df.mapInArrow(extend_groups, from_arrow_schema(_RESULT_SCHEMA))
            )
        )
        if hot_seeds_df.isEmpty():
            return (
                reduce(DataFrame.union, result_dfs).select(*seeds.MATCH_FIELDS).dropna()
            )
        sites_df = result_dfs[-1].where("source_id IS NULL").select(*_SITE_SCHEMA.names)


def _extend_groups(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Extend unsalted seeds to completion, and salted (hot) seeds by a single step."""
    for rows in _iter_complete_groups(batches):
        words, sites = _batch_to_sites(rows.filter(rows["part"].is_null()), window)
        while len(sites):
            matches, sites = seeds.extend_seeds(words, sites, window)
            yield _to_result_batch(pa.record_batch(list(matches), seeds.MATCH_FIELDS))
        words, sites = _batch_to_sites(rows.filter(rows["part"].is_valid()), window)
        matches, sites = seeds.extend_seeds(words, sites, window)
        yield _to_result_batch(pa.record_batch(list(matches), seeds.MATCH_FIELDS))
        yield _to_result_batch(_sites_to_batch(words, sites, window))


def _iter_complete_groups(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Re-chunk batches sorted by ``group`` so that no group is split across chunks."""
    pending = []
    for chunk in iter_chunks(batches):
        rows = pa.concat_batches([*pending, chunk])
        last_group_start = int(
            rows["group"].to_numpy().searchsorted(rows["group"][-1].as_py())
        )
        yield rows[:last_group_start]
        pending = [rows[last_group_start:]]
    yield from pending


def _to_result_batch(rows: pa.RecordBatch) -> pa.RecordBatch:
    columns_by_name = dict(zip(rows.schema.names, rows.columns))
    columns = [
        columns_by_name.get(field.name, pa.nulls(len(rows), field.type))
        for field in _RESULT_SCHEMA
    ]
    return pa.record_batch(columns, _RESULT_SCHEMA)


def _merge_adjacent_matches(matches: DataFrame, window: int) -> DataFrame:
    """Merge matches whose windows are consecutive in both the document and the source."""
    partition_cols = ["doc_id", "source_id", "offset"]
    over_clause = (
        f"OVER (PARTITION BY {', '.join(partition_cols)} ORDER BY start, stop)"
    )
    offsets_df = with_columns(matches, {"offset": "source_start - start"})
    flagged_df = with_columns(
        offsets_df, {"is_break": f"start > lag(stop) {over_clause} - {window - 1}"}
    )
    chained_df = with_columns(
        flagged_df, {"chain": f"count_if(is_break) {over_clause}"}
    )
    merged_df = aggregate(
        chained_df,
        [*partition_cols, "chain"],
        {"start": "min(start)", "stop": "max(stop)"},
    )
    return with_columns(merged_df, {"source_start": "start + offset"}).select(
        *seeds.MATCH_FIELDS
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.StructArray:
    words = TokenizedTexts(texts, WHITE_SPACE)
    cleaned_texts = texts.cast(pa.binary()).to_numpy(zero_copy_only=False)
    n_removed = np.zeros(len(texts), np.int64)
    for row in np.flatnonzero(
        spans.is_valid().to_numpy(zero_copy_only=False) & (words.counts > 0)
    ):
        text, n_words = cleaned_texts[row], words.counts[row]
        word_starts = (
            words.starts[words.bounds[row] : words.bounds[row + 1]] - words.offsets[row]
        )
        boundaries, segments, cursor = (
            np.append(word_starts, len(text)),
            [text[: word_starts[0]]],
            0,
        )
        for span in spans[row].as_py():
            start, stop = (
                min(max(span[field], cursor), n_words) for field in ("start", "stop")
            )
            segments.append(text[boundaries[cursor] : boundaries[start]])
            n_removed[row], cursor = n_removed[row] + stop - start, stop
        cleaned_texts[row] = b"".join([*segments, text[boundaries[cursor] :]])
    columns = [
        pa.array(cleaned_texts, pa.binary()).view(pa.string()),
        words.counts,
        n_removed,
    ]
    return pa.StructArray.from_arrays(columns, ["text", "n_words", "n_removed"])
