"""License notice detection using an exact set-containment join in Spark SQL.

Documents are split into overlapping blocks of words. A block matches a template if it contains
enough of the template's distinct words. The join uses prefix filtering: with words sorted by corpus
frequency, a matching pair must share a prefix word, so each block is only compared with the
templates indexed under its rarest words.
"""

import math
import re
from collections.abc import Mapping, Sequence
from fractions import Fraction
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.sql import aggregate, with_columns, literal, format_literals
from riskloom.llm.tables import stored
from riskloom.operators.lookup import with_join_hint

CONTAINMENT_THRESHOLD = 0.9
# Exact phrases that identify a license, mapped to their labels.
LICENSE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
# Standard notice text for common licenses, mapped to their labels.
LICENSE_TEMPLATES = {
    "Released under the MIT License": "mit",
    "Licensed under the MIT License": "mit",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
    "and associated documentation files": "mit",
    "Licensed under the Apache License, Version 2.0": "apache-2",
    "SPDX-License-Identifier: Apache-2.0": "apache-2",
    "GNU General Public License, version 2": "gpl-2",
    "GNU General Public License, version 3": "gpl-3",
    "GNU Lesser General Public License": "lgpl",
    "GNU Affero General Public License": "agpl",
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0": "mpl-2",
    "Redistribution and use in source and binary forms, with or without modification, are "
    "permitted provided that the following conditions are met": "bsd",
    "This is free and unencumbered software released into the public domain": "unlicense",
    "Licensed under CC BY-NC": "cc-by-nc",
    "Creative Commons Attribution-NonCommercial": "cc-by-nc",
    "Licensed under CC BY-SA": "cc-by-sa",
    "Creative Commons Attribution-ShareAlike": "cc-by-sa",
    "CC0 1.0 Universal": "cc0",
    "All rights reserved": "all-rights-reserved",
}
# Templates are embedded in the query plan, so their total word count is capped.
MAX_TEMPLATE_WORDS = 100_000

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_ROW_KEY = ["doc_id", "digest"]


def scan_licenses(
    docs: DataFrame,
    templates: Mapping[str, str] = LICENSE_TEMPLATES,
    phrases: Mapping[str, str] = LICENSE_PHRASES,
    threshold: float = CONTAINMENT_THRESHOLD,
) -> DataFrame:
    """Scan documents for licenses and return ``doc_id``, ``n_words``, ``places`` and ``matches``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. Word
    offsets are zero-based. ``places`` holds the ``start`` and ``label`` of every exact phrase match.
    ``matches`` holds the ``start``, ``label`` and ``containment`` of every block that contains at
    least a ``threshold`` fraction of a template's distinct words. Blocks are twice as long as the
    longest template and overlap by half, so a notice always fits in one regardless of line wrapping.

    Null text has zero words. Duplicate rows and rows with a null ID each get their own result.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    words_by_text = {text: _words(text) for text in (*templates, *phrases)}
    if not (templates and all(words_by_text.values())):
        raise ValueError(
            "there must be a template, and every template and phrase must have words"
        )
    if sum(map(len, words_by_text.values())) > MAX_TEMPLATE_WORDS:
        raise ValueError(
            f"scan for at most {MAX_TEMPLATE_WORDS} words of templates at a time"
        )
    vocabulary = sorted({word for words in words_by_text.values() for word in words})
    token_ids = {word: token_id for token_id, word in enumerate(vocabulary, start=1)}

    def encode(labels: Mapping[str, str]) -> list[tuple[str, list[int]]]:
        return [
            (label, [token_ids[word] for word in words_by_text[text]])
            for text, label in labels.items()
        ]

    stride = max(len(words_by_text[text]) for text in templates)
    scanned = stored(_scan_documents(docs, vocabulary, encode(phrases), stride))
    blocks = scanned.selectExpr(*_ROW_KEY, "posexplode(blocks) AS (block, tokens)")
    block_matches = _containment_join(
        blocks, encode(templates), len(vocabulary), threshold
    )
    match_expr = f"struct({stride}L * block AS start, label, containment)"
    matches = aggregate(
        block_matches, _ROW_KEY, {"matches": f"sort_array(collect_set({match_expr}))"}
    )
    join_key = f"struct({', '.join(_ROW_KEY)}) AS row"
    matches_by_row = with_join_hint(stored(matches.selectExpr(join_key, "matches")))
    joined = scanned.selectExpr(join_key, "n_words", "places").join(
        matches_by_row, "row", "left"
    )
    return joined.selectExpr(
        "row.doc_id", "n_words", "places", "coalesce(matches, array()) AS matches"
    )


def _words(text: str) -> list[str]:
    return re.findall(
        _WORD_PATTERN, text.translate(str.maketrans(ascii_uppercase, ascii_lowercase))
    )


def _scan_documents(
    docs: DataFrame,
    vocabulary: Sequence[str],
    phrases: Sequence[tuple[str, list[int]]],
    stride: int,
) -> DataFrame:
    """Extract phrase matches and each block's in-vocabulary token IDs in a single pass."""
    # lower() is fast, but would also change non-ASCII letters.
    ascii_lower = f"translate(w, '{ascii_uppercase}', '{ascii_lowercase}')"
    non_ascii_expr = "w" if all(map(str.isascii, vocabulary)) else ascii_lower
    words = f"""transform(regexp_extract_all(coalesce(text, ''), r'{_WORD_PATTERN}', 0),
        w -> IF(octet_length(w) = length(w), lower(w), {non_ascii_expr}))"""
    vocab_literals = format_literals(vocabulary)
    token_id_expr = f"IF(w IN ({vocab_literals}), int(array_position(array({vocab_literals}), w)), 0)"
    token_ids = f"transform({words}, w -> {token_id_expr})"
    phrase_matches = ["CAST(array() AS ARRAY<STRUCT<start: BIGINT, label: STRING>>)"]
    for label, phrase in phrases:
        has_all_tokens = " AND ".join(
            f"array_contains(codes, {token_id})" for token_id in phrase
        )
        is_start = (
            f"slice(codes, i + 1, {len(phrase)}) = array({format_literals(phrase)})"
        )
        candidate_starts = (
            f"IF({has_all_tokens}, sequence(0, size(codes) - 1), array())"
        )
        starts = f"filter({candidate_starts}, i -> {is_start})"
        match_expr = f"struct(bigint(i) AS start, {literal(label)} AS label)"
        phrase_matches.append(f"transform({starts}, i -> {match_expr})")
    block = f"array_distinct(array_remove(slice(codes, i, {2 * stride}), 0))"
    block_starts = f"sequence(1, greatest(size(codes) - {stride}, 1), {stride})"
    return docs.selectExpr(
        "doc_id", "xxhash64(text) AS digest", f"{token_ids} AS codes"
    ).selectExpr(
        *_ROW_KEY,
        "bigint(size(codes)) AS n_words",
        f"sort_array(concat({', '.join(phrase_matches)})) AS places",
        f"transform({block_starts}, i -> {block}) AS blocks",
    )


def _containment_join(
    blocks: DataFrame,
    templates: Sequence[tuple[str, list[int]]],
    vocab_size: int,
    threshold: float,
) -> DataFrame:
    """Join blocks to the templates they contain. A pair appears once per shared prefix token."""
    token_counts = (
        blocks.selectExpr("explode(tokens) AS token").groupBy("token").count()
    )
    counts = dict.fromkeys(range(1, vocab_size + 1), 0) | dict(token_counts.collect())
    ranks = {
        token_id: rank for rank, token_id in enumerate(sorted(counts, key=counts.get))
    }

    template_rows, min_overlaps = [], []
    for label, token_ids in templates:
        template_ranks = sorted({ranks[token_id] for token_id in token_ids})
        min_overlaps.append(
            math.ceil(
                Fraction(threshold).limit_denominator(10**6) * len(template_ranks)
            )
        )
        template_rows.append(
            f"({literal(label)}, {min_overlaps[-1]}, array({format_literals(template_ranks)}))"
        )
    index = blocks.sparkSession.sql(f"""
        SELECT *, posexplode(slice(wanted, 1, size(wanted) - needed + 1)) AS (wanted_at, token)
        FROM VALUES {", ".join(template_rows)} AS templates(label, needed, wanted)""")

    rank_lookup = f"array({format_literals(ranks[token_id] for token_id in counts)})"
    ranked_blocks = with_columns(
        blocks.filter(f"size(tokens) >= {min(min_overlaps)}"),
        {
            "tokens": f"sort_array(transform(tokens, code -> element_at({rank_lookup}, code)))"
        },
    )
    prefix = f"slice(tokens, 1, size(tokens) - {min(min_overlaps) - 1})"
    probes = ranked_blocks.selectExpr("*", f"posexplode({prefix}) AS (at, token)")
    length_filter = "size(tokens) >= needed"
    position_filter = "least(size(tokens) - at, size(wanted) - wanted_at) >= needed"
    candidates = probes.join(F.broadcast(index), "token").filter(
        f"{length_filter} AND {position_filter}"
    )
    overlap = "size(array_intersect(tokens, wanted))"
    return candidates.filter(f"{overlap} >= needed").selectExpr(
        *_ROW_KEY, "block", "label", f"{overlap} / size(wanted) AS containment"
    )
