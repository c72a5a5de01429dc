"""Near-duplicate line removal using an exact set-similarity join in Spark SQL.

The join is PPJoin (Xiao et al. 2008). Each line's words are sorted rarest first, and candidate
pairs must pass the prefix, length and positional filters. The remaining pairs are verified against
the actual words. Four optimizations reduce the cost without losing any matches:

* Identical word sets are deduplicated before the join, keeping the first occurrence.
* A 64-bit signature bounds the difference of two sets inside the join (Sandes et al. 2020). To keep
  it selective, long lines are split into segments by word hash: if two lines meet the threshold, so
  does at least one pair of corresponding segments.
* Similar lines share a second word at most one position past their prefixes (Wang et al. 2012). If
  a word occurs in many prefixes, as most do in a large corpus, both words form the join key.
* One earlier match is enough to mark a line as a duplicate. Each line is first compared with its
  earliest candidate and, for skewed keys, with the preceding line. This resolves large groups of
  near-duplicates without an all-pairs comparison. Only unmatched lines are checked against all of
  their candidates.
"""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.sql import aggregate, with_columns, format_identifiers, literal
from riskloom.llm.tables import (
    MaterializeFn,
    pack_rows,
    scratch,
    setting,
    build_shared_array,
    stored,
    unpack_rows,
)
from riskloom.operators.lookup import lookup_join_materialized, with_join_hint

JACCARD_THRESHOLD = 0.8
# Number of hash buckets for word counts. Collisions are safe: the join is exact for any word order.
COUNTERS = 1 << 20
# A key (a word or word pair) is considered skewed if it occurs in more prefixes than this.
CROWD = 256
# Lines with a skewed word-pair key are salted across tasks in blocks of this size.
CROWD_BLOCK = 1024

_LINE_KEY = ["doc_id", "line_no"]
_ENTRY_COLUMNS = [*_LINE_KEY, "size", "rest", "signature"]
_EARLIER_ENTRY_COLUMNS = [f"earlier_{name}" for name in _ENTRY_COLUMNS]
_PAIR_KEY = [*_LINE_KEY, "earlier_doc_id", "earlier_line_no"]
_WHITESPACE_CHARS = "\t\v\f\r"
# Segments are sized so that similar ones differ by at most roughly this many words.
_SEGMENT_DIFFERENCE = 16
# Lines are split on this many hash bits per step, so each word is scanned only a few times.
_CUT_BITS, _CUT_STEPS = 3, 3
_SIGNATURE_BITS = 64
_LEVELS_PER_DOUBLING = 3
# Increased while counting words so that all counters fit in the codegen hash map.
_FAST_MAP_BITS_CONF = "spark.sql.codegen.aggregate.fastHashMap.capacityBit"


def dedup_lines(docs: DataFrame, threshold: float = JACCARD_THRESHOLD) -> DataFrame:
    """Remove every line of ``text`` that is a near-duplicate of an earlier line.

    Lines are near-duplicates if their sets of lowercased, whitespace-separated words have a Jaccard
    similarity of at least ``threshold``. Lines are ordered by ``doc_id`` and line number, and are
    compared against the original input, so a removed line can still cause later ones to be removed.
    Adds ``n_lines`` (the number of non-blank lines) and ``n_removed``.

    Blank lines and null text are preserved. Rows with a null ID are neither compared nor modified.
    Rows that share an ID are treated as one document and retain the same line numbers.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    limit = Fraction(threshold).limit_denominator(10**6)
    texts = docs.select("doc_id", "text").filter("doc_id IS NOT NULL")
    with scratch(docs.sparkSession) as store:
        lines = _hash_lines(texts).persist()
        try:
            segments = store(
                _build_distinct_segments(_sort_tokens_by_frequency(lines, store), limit)
            )
        finally:
            lines.unpersist()
        unique_lines = _exclude_matched(
            segments.select(*_LINE_KEY),
            _find_duplicate_lines(texts, segments, limit, store),
        )
        # A document's lines are spread across all tasks, so map-side aggregation would not help.
        repartitioned = unique_lines.repartition("doc_id")
        kept = stored(
            aggregate(repartitioned, ["doc_id"], {"kept": "collect_set(line_no)"})
        )
    return _rebuild_documents(docs, kept)


def _normalize_text(text: str) -> str:
    """Build SQL that lowercases text and replaces ``_WHITESPACE_CHARS`` with spaces.

    Splitting on a space is much faster than splitting on a regex.
    """
    replaced = text
    needs_replace = " OR ".join(
        f"contains({text}, {literal(char)})" for char in _WHITESPACE_CHARS
    )
    for char in _WHITESPACE_CHARS:
        replaced = f"replace({replaced}, {literal(char)}, ' ')"
    return f"lower(IF({needs_replace}, {replaced}, {text}))"


def _hash_lines(texts: DataFrame) -> DataFrame:
    """Return one row per non-blank line, with the ``hashes`` of its distinct words."""
    lines = texts.selectExpr(
        "doc_id",
        f"posexplode(split({_normalize_text('text')}, '\\n')) AS (line_no, line)",
    ).filter("trim(line) != ''")
    hashes = "array_distinct(transform(split(line, ' '), word -> xxhash64(word)))"
    return lines.selectExpr(
        *_LINE_KEY, f"array_remove({hashes}, xxhash64('')) AS hashes"
    )


def _sort_tokens_by_frequency(lines: DataFrame, store: MaterializeFn) -> DataFrame:
    """Return each line's ``tokens``, sorted rarest first.

    A token packs the word's log-scaled count into its high byte and the word's hash into the rest.
    """
    buckets = lines.selectExpr("explode(hashes) AS h").selectExpr(
        f"h & {COUNTERS - 1} AS slot"
    )
    bucket_counts = aggregate(buckets, ["slot"], {"value": "count(*)"})
    log_count = f"tinyint({_LEVELS_PER_DOUBLING} * least(log2(1 + sum(value)), 42))"
    with setting(lines.sparkSession, _FAST_MAP_BITS_CONF, int(math.log2(COUNTERS))):
        counts = build_shared_array(bucket_counts, COUNTERS, log_count, store)

    count = f"bigint(coalesce(counts[int(h & {COUNTERS - 1})], 0Y))"
    tokens = (
        f"transform(hashes, h -> shiftleft({count}, 56) | shiftrightunsigned(h, 8))"
    )
    return lines.withColumn("counts", counts).selectExpr(
        *_LINE_KEY, f"sort_array({tokens}) AS tokens"
    )


def _build_distinct_segments(lines: DataFrame, limit: Fraction) -> DataFrame:
    """Split lines into segments and compute each segment's size, signature and prefix.

    Identical lines are deduplicated, keeping the first occurrence. ``spare`` is the key of the word
    after the prefix, or null if one shared word is enough for a match.
    """
    numerator, denominator = limit.as_integer_ratio()
    segment_size = (
        _SEGMENT_DIFFERENCE
        * (denominator + numerator)
        / max(2 * (denominator - numerator), 0.001)
    )

    def min_match_size(size: str) -> str:
        return f"int(({numerator}L * {size} + {denominator - 1}) DIV {denominator})"

    def split_depth(size: str) -> str:
        required_depth = f"int(ceil(log2({size} / {literal(segment_size)})))"
        return f"least(greatest({required_depth}, 0), {_CUT_BITS * _CUT_STEPS})"

    # Two lines are compared at the split depth of the shorter one.
    depths = f"sequence({split_depth(min_match_size('size(tokens)'))}, {split_depth('size(tokens)')})"
    segments = lines.selectExpr(
        "*", "xxhash64(tokens) AS digest", f"explode({depths}) AS depth"
    )
    parts, when_clauses = "array(tokens)", ""
    for bit_offset in range(0, _CUT_BITS * _CUT_STEPS, _CUT_BITS):
        mask = f"mask_{bit_offset}"
        unit = f"{_SIGNATURE_BITS << bit_offset}L"
        bits = f"least(greatest(depth - {bit_offset}, 0), {_CUT_BITS})"
        segments = with_columns(segments, {mask: f"shiftleft({unit}, {bits}) - {unit}"})
        split_expr = f"transform(sequence(0L, {mask}, {unit}), n -> filter(part, t -> t & {mask} = n))"
        when_clauses += f"WHEN depth <= {bit_offset} THEN {parts} "
        parts = f"flatten(transform({parts}, part -> {split_expr}))"
    tokens = f"explode(CASE {when_clauses}ELSE {parts} END) AS tokens"
    segments = segments.selectExpr(*_LINE_KEY, "digest", "depth", tokens)

    # The low bit of a key flags words that are frequent enough to cause skew.
    min_frequent_token = _LEVELS_PER_DOUBLING * int(math.log2(CROWD)) << 56
    key_expr = f"hash({{0}}, depth) & -2 | int({{0}} >= {min_frequent_token}L)".format
    prefix_length = f"size(tokens) - {min_match_size('size(tokens)')} + 1"
    signature_bit = f"shiftleft(1L, int(t & {_SIGNATURE_BITS - 1}))"
    summaries = segments.selectExpr(
        "struct(doc_id, line_no) AS place",
        "digest",
        "size(tokens) AS size",
        f"aggregate(tokens, 0L, (bits, t) -> bits ^ {signature_bit}) AS signature",
        f"transform(slice(tokens, 1, {prefix_length}), t -> {key_expr('t')}) AS prefix",
        f"{key_expr(f'get(tokens, {prefix_length})')} AS spare",
    )
    dedup_key = ["digest", "size", "signature", "prefix", "spare"]
    return aggregate(summaries, dedup_key, {"place": "min(place)"}).select(
        "place.*", *dedup_key[1:]
    )


def _build_prefix_index(
    segments: DataFrame, store: MaterializeFn
) -> tuple[DataFrame, DataFrame]:
    """Return the prefix index entries for non-skewed keys and for skewed word-pair keys."""
    words = segments.selectExpr("*", "posexplode(prefix) AS (position, key)")
    by_word, skewed_words = _split_by_key_skew(
        with_columns(words, {"rest": "size - position"}), store
    )
    second_word = (
        "explode(array_append(slice(prefix, position + 2, size), spare)) AS second"
    )
    pairs = skewed_words.selectExpr("*", second_word).selectExpr(
        "xxhash64(key, second) | 1 AS key", *_ENTRY_COLUMNS
    )
    by_pair, skewed_pairs = _split_by_key_skew(pairs, store)
    return by_word.select(*pairs.columns).union(by_pair.drop("blocks")), skewed_pairs


def _split_by_key_skew(
    entries: DataFrame, store: MaterializeFn
) -> tuple[DataFrame, DataFrame]:
    """Split entries into non-skewed and skewed, with each skewed key's salt count in ``blocks``."""
    frequent = entries.filter("key & 1 = 1")
    key_counts = aggregate(frequent, ["key"], {"lines": "count(*)"}).filter(
        f"lines > {CROWD}"
    )
    skewed_keys = store(
        key_counts.selectExpr("key", f"int(ceil(lines / {CROWD_BLOCK})) AS blocks")
    )
    skewed = store(
        lookup_join_materialized(frequent, skewed_keys, ["key"]).filter(
            "blocks IS NOT NULL"
        )
    )
    return (
        lookup_join_materialized(entries, skewed_keys, ["key"]).filter(
            "blocks IS NULL"
        ),
        skewed,
    )


def _find_duplicate_lines(
    texts: DataFrame, segments: DataFrame, limit: Fraction, store: MaterializeFn
) -> list[DataFrame]:
    """Find lines that match an earlier line, returning one DataFrame per verification pass.

    The passes check the earliest candidate, the preceding line within a skewed key, and finally all
    remaining candidates.
    """
    (non_skewed, skewed), matches = _build_prefix_index(segments, store), []

    def add_verified_matches(pairs: DataFrame) -> None:
        matches.append(with_join_hint(store(_verified(texts, pairs, limit, store))))

    entry = f"struct({', '.join(_ENTRY_COLUMNS)})"
    first_per_key = aggregate(skewed, ["key"], {"entry": f"min({entry})"})
    paired_with_first = lookup_join_materialized(
        skewed,
        store(_alias_as_earlier(first_per_key.select("key", "entry.*"))),
        ["key"],
    )
    candidates = store(
        _self_join(non_skewed, limit)
        .union(_filter_candidate_pairs(paired_with_first, limit))
        .distinct()
    )
    earliest_agg = {"earliest": "min(struct(earlier_doc_id, earlier_line_no))"}
    add_verified_matches(
        store(
            aggregate(candidates, _LINE_KEY, earliest_agg).select(
                *_LINE_KEY, "earliest.*"
            )
        )
    )

    salted = skewed.selectExpr("*", "pmod(hash(doc_id, line_no), blocks) AS block")
    previous_entry = {
        "before": f"lag({entry}) OVER (PARTITION BY key, block ORDER BY doc_id, line_no)"
    }
    adjacent = with_columns(_exclude_matched(salted, matches), previous_entry).select(
        *_ENTRY_COLUMNS, "before.*"
    )
    adjacent_pairs = store(
        _filter_candidate_pairs(
            adjacent.toDF(*_ENTRY_COLUMNS, *_EARLIER_ENTRY_COLUMNS), limit
        ).distinct()
    )
    # Few pairs means there is no large duplicate group to justify an extra scan of the texts.
    if adjacent_pairs.count() > CROWD:
        add_verified_matches(adjacent_pairs)

    probes = _exclude_matched(skewed, matches).selectExpr(
        "*", "explode(sequence(0, blocks - 1)) block"
    )
    paired = probes.join(
        _alias_as_earlier(salted, "block").hint("merge"), ["key", "block"]
    )
    add_verified_matches(
        store(
            _exclude_matched(candidates, matches)
            .union(_filter_candidate_pairs(paired, limit))
            .distinct()
        )
    )
    return matches


def _self_join(entries: DataFrame, limit: Fraction) -> DataFrame:
    """Self-join entries on ``key`` to generate candidate pairs.

    Longer lines probe shorter ones, so only about half of each prefix needs to be indexed.
    """
    numerator, denominator = limit.as_integer_ratio()
    # This always-true filter blocks predicate pushdown, so both sides reuse the same shuffle.
    probes = entries.repartition("key").filter("spark_partition_id() >= 0")
    index = probes.filter(
        f"{numerator + denominator}L * rest >= {2 * numerator}L * size"
    )
    paired = probes.join(index.hint("merge"), "key").toDF(
        *probes.columns, *_EARLIER_ENTRY_COLUMNS
    )
    return _filter_candidate_pairs(paired, limit, ["size", *_LINE_KEY])


def _exclude_matched(rows: DataFrame, matches: list[DataFrame]) -> DataFrame:
    for matched in matches:
        rows = rows.join(matched, _LINE_KEY, "left_anti")
    return rows


def _alias_as_earlier(entries: DataFrame, *keys: str) -> DataFrame:
    return entries.select("key", *keys, *_ENTRY_COLUMNS).toDF(
        "key", *keys, *_EARLIER_ENTRY_COLUMNS
    )


def _filter_candidate_pairs(
    pairs: DataFrame, limit: Fraction, order_by: list[str] = _LINE_KEY
) -> DataFrame:
    """Apply the signature, length and positional filters and return (later, earlier) line keys.

    Only pairs whose ``earlier_*`` side sorts first by ``order_by`` are kept. Spark pushes these
    predicates into the join that produces the pairs.
    """
    numerator, denominator = limit.as_integer_ratio()
    total_size = "(size + earlier_size)"
    signature_distance = (
        f"{numerator + denominator}L * bit_count(signature ^ earlier_signature)"
    )
    filters = (
        f"{signature_distance} <= {denominator - numerator}L * {total_size}",
        f"{denominator}L * least(size, earlier_size) >= {numerator}L * greatest(size, earlier_size)",
        f"{numerator + denominator}L * least(rest, earlier_rest) >= {numerator}L * {total_size}",
        f"array({format_identifiers(f'earlier_{name}' for name in order_by)}) < array({format_identifiers(order_by)})",
    )
    line_keys = "struct(doc_id, line_no), struct(earlier_doc_id AS doc_id, earlier_line_no AS line_no)"
    filtered = pairs.filter(" AND ".join(filters))
    ordered = filtered.selectExpr(
        f"greatest({line_keys}) AS later", f"least({line_keys}) AS earlier"
    )
    return (
        ordered.filter("later != earlier")
        .select("later.*", "earlier.*")
        .toDF(*_PAIR_KEY)
    )


def _verified(
    texts: DataFrame, pairs: DataFrame, limit: Fraction, store: MaterializeFn
) -> DataFrame:
    """Return the later line of each of the materialized ``pairs`` that meets the Jaccard threshold."""
    line_keys = pairs.select(*_LINE_KEY).union(pairs.drop(*_LINE_KEY))
    line_nos_by_doc = store(
        aggregate(line_keys, ["doc_id"], {"line_nos": "collect_set(line_no)"})
    )
    lines = store(
        with_columns(
            texts.join(with_join_hint(line_nos_by_doc), "doc_id"),
            {"lines": "split(text, '\\n')"},
        )
        .selectExpr("doc_id", "lines", "explode(line_nos) AS line_no")
        .selectExpr(*_LINE_KEY, f"{_normalize_text('get(lines, line_no)')} AS line")
    )
    earlier_lines = lines.toDF(*(f"earlier_{name}" for name in lines.columns))
    joined = lookup_join_materialized(
        lookup_join_materialized(pairs, earlier_lines, _PAIR_KEY[2:]), lines, _LINE_KEY
    )
    distinct_words = "array_distinct(array_remove(split({}, ' '), ''))".format
    numerator, denominator = limit.as_integer_ratio()
    is_similar = f"""{numerator + denominator}L * size(array_intersect(p.a, p.b))
        >= {numerator}L * (size(p.a) + size(p.b))"""
    # Bind the word sets to a lambda variable so that each line is split only once.
    word_sets = f"array(struct({distinct_words('line')} AS a, {distinct_words('earlier_line')} AS b))"
    return joined.filter(f"exists({word_sets}, p -> {is_similar})").select(*_LINE_KEY)


def _rebuild_documents(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """Rebuild each document's text from its retained and blank lines, and add line counts.

    Uses a sort-merge join: ``kept`` has a row for nearly every document, so it is never worth
    broadcasting.
    """
    rows = pack_rows(docs, "doc_id").join(kept.hint("merge"), "doc_id", "left")
    rows = rows.withColumn("lines", F.split("original.text", "\n"))
    all_line_nos = "sequence(0, size(lines) - 1)"
    blank_line_nos = f"filter({all_line_nos}, n -> btrim(lines[n], {literal(_WHITESPACE_CHARS + ' ')}) = '')"
    retained_line_nos = (
        "array_union(blank, filter(coalesce(kept, array()), n -> n < size(lines)))"
    )
    output_line_nos = (
        f"IF(doc_id IS NULL, {all_line_nos}, sort_array({retained_line_nos}))"
    )
    return unpack_rows(
        with_columns(
            with_columns(rows, {"blank": blank_line_nos}), {"staying": output_line_nos}
        ),
        {
            "text": "array_join(transform(staying, n -> lines[n]), '\\n')",
            "n_lines": "bigint(coalesce(array_size(lines) - array_size(blank), 0))",
            "n_removed": "bigint(coalesce(array_size(lines) - array_size(staying), 0))",
        },
    )
