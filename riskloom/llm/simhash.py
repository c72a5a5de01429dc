"""Near-duplicate document detection using SimHash (Charikar 2002).

Texts are read once and never shuffled. Fingerprints are deduplicated, similar ones are linked using
a Gray-order index, and the resulting edges are grouped into connected components.
"""

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh64_intdigest

from riskloom.functions.sql import aggregate
from riskloom.llm.components import connected_components
from riskloom.llm.gray_index import find_near_duplicate_edges
from riskloom.llm.tables import pack_rows, scratch, stored, exclude_documents
from riskloom.operators.lookup import lookup_join_materialized, with_join_hint

SHINGLE_WORDS = 4
MAX_DISTANCE = 4

_SEED = 42
_SHINGLES_PER_STEP = 60_000


def compute_fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the 64-bit SimHash fingerprint of a UTF-8 text.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. Words are split on
    ASCII whitespace, with A to Z lowercased. A text with fewer than ``shingle_words`` words forms a
    single shingle. Returns zero if the text is null or has no words.
    """
    words = (text or b"").lower().split()
    shifted = (
        islice(words, skip, None) for skip in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for offset in range(0, len(hashes), _SHINGLES_PER_STEP):
        bits = np.unpackbits(
            hashes[offset : offset + _SHINGLES_PER_STEP].view(np.uint8)
        )
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)), "little", signed=True
    )


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each document's ``doc_id``, signed ``fingerprint`` and ``component_id``.

    Fingerprints are linked if their Hamming distance is at most ``max_distance``, and each
    component is identified by its smallest document ID. Texts with no words have fingerprint zero
    and are linked like any others. Duplicate rows are preserved. Rows with a null ID create no
    links and have a null component.
    """
    if shingle_words < 1 or not 0 <= max_distance < 64:
        raise ValueError("shingles need a word, and the distance must be from 0 to 63")

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].cast(pa.large_binary())
            fingerprints = pa.array(
                (compute_fingerprint(t.as_py(), shingle_words) for t in texts),
                pa.int64(),
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "fingerprint": fingerprints}
            )

    texts = docs.selectExpr("bigint(doc_id) AS doc_id", "text")
    fingerprinted = stored(
        texts.mapInArrow(fingerprint_batches, "doc_id BIGINT, fingerprint BIGINT")
    )
    with scratch(docs.sparkSession) as store:
        nodes = store(
            aggregate(fingerprinted.dropna(), ["fingerprint"], {"node": "min(doc_id)"})
        )
        components = connected_components(
            find_near_duplicate_edges(nodes, max_distance, store)
        )
        labeled_nodes = nodes.join(with_join_hint(components), "node", "left")
        component_lookup = stored(
            labeled_nodes.selectExpr(
                "fingerprint", "coalesce(component, node) AS component"
            )
        )
    return lookup_join_materialized(
        fingerprinted, component_lookup, ["fingerprint"]
    ).selectExpr(
        "doc_id", "fingerprint", "IF(doc_id IS NULL, NULL, component) AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Drop near-duplicates, keeping the document with the smallest ID in each component.

    If several rows share that ID, one with the lexicographically smallest text is kept. Rows with a
    null ID are always kept. Retained rows are returned unchanged.
    """
    assignments = find_near_duplicates(docs, shingle_words, max_distance).dropna()
    row_counts = aggregate(
        assignments, ["doc_id", "component_id"], {"copies": "count(*)"}
    )
    duplicates = stored(row_counts.filter("doc_id != component_id OR copies > 1"))
    unique_docs = exclude_documents(docs, duplicates)
    repeated_ids = duplicates.filter("doc_id = component_id")
    if repeated_ids.isEmpty():
        return unique_docs
    rows = pack_rows(docs, "doc_id").join(
        with_join_hint(repeated_ids), "doc_id", "left_semi"
    )
    min_text_agg = {"original": "min_by(original, coalesce(original.text, ''))"}
    return unique_docs.union(
        aggregate(rows, ["doc_id"], min_text_agg).select("original.*")
    )
