"""Executor-side seed-and-extend matching of duplicate passages, with anchors chosen by winnowing.

Each window of words has one anchor: its n-gram of ``anchor_words`` words with the minimum hash
(Schleimer et al. 2003). Identical windows have the same anchor at the same offset, and adjacent
windows usually share an anchor, so a few anchors cover all windows of a text.
"""

import numpy as np

from riskloom.llm.words import TokenizedTexts, is_run_start

# A site is a run of windows in one document that share an anchor. The windows start at positions
# ``first`` to ``last`` of a ``TokenizedTexts``, and the anchor at ``pivot``. Adding ``shift`` gives
# the word offset within the document. Identical windows always belong to sites with equal ``seed``.
SITE_DTYPE = np.dtype(
    [(name, "i8") for name in ("seed", "doc", "shift", "first", "last", "pivot")]
)
MATCH_FIELDS = ("doc_id", "start", "stop", "source_id", "source_start")

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BITS_MASK = np.uint64(2**32 - 1)


def winnow(
    words: TokenizedTexts, doc_ids: np.ndarray, window: int, anchor_words: int
) -> np.ndarray:
    """Group windows by anchor and return sites that cover every window exactly once."""
    window_starts = np.flatnonzero(
        words.owners[: 1 - window or None] == words.owners[window - 1 :]
    )
    if not len(window_starts):
        return np.zeros(0, SITE_DTYPE)
    hashes = np.zeros(len(words.hashes) - anchor_words + 1, np.uint64)
    for offset in range(anchor_words):
        hashes += words.hashes[offset : offset + len(hashes)]
        hashes *= _HASH_MULTIPLIER
    # Pack the position into the low bits so the sliding minimum picks the leftmost minimum hash.
    minima = hashes & ~_LOW_BITS_MASK | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    ngrams_per_window = window - anchor_words + 1
    while step := min(covered, ngrams_per_window - covered):
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    pivots = (minima[window_starts] & _LOW_BITS_MASK).view(np.int64)
    is_site_start = is_run_start(pivots)
    sites = np.zeros(is_site_start.sum(), SITE_DTYPE)
    sites["pivot"] = pivots[is_site_start]
    sites["first"], sites["last"] = (
        window_starts[is_site_start],
        window_starts[np.roll(is_site_start, -1)],
    )
    text_indices = words.owners[sites["pivot"]]
    sites["doc"], sites["shift"] = doc_ids[text_indices], -words.bounds[text_indices]
    sites["seed"] = hashes[sites["pivot"]].view(np.int64)
    return sites


def extend_seeds(
    words: TokenizedTexts, sites: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Extend each site in both directions against the earliest site with the same seed.

    Returns the spans that duplicate an earlier document, as an array with one row per field in
    ``MATCH_FIELDS``, and the sites of the windows that contain a mismatch. Such a window can only
    equal another with the same mismatch, so the mismatch is hashed into its seed. Repeating the
    call until no sites remain finds the earliest source of every window without an all-pairs
    comparison within a seed.
    """
    sites = sites[
        np.lexsort((sites["first"] + sites["shift"], sites["doc"], sites["seed"]))
    ]
    is_first = is_run_start(sites["seed"])
    sources = sites[is_first][is_first.cumsum() - 1][~is_first]
    sites = sites[~is_first]
    pivots = sites["pivot"]
    source_pivots = sources["pivot"]
    max_left = np.minimum(pivots - sites["first"], source_pivots - sources["first"])
    max_right = window - np.maximum(
        pivots - sites["last"], source_pivots - sources["last"]
    )
    start = pivots - _match_lengths(
        words.ids, pivots - 1, source_pivots - 1, max_left, -1
    )
    stop = pivots + _match_lengths(words.ids, pivots, source_pivots, max_right, 1)

    source_start = start - pivots + source_pivots + sources["shift"]
    matches = np.array(
        [
            sites["doc"],
            start + sites["shift"],
            stop + sites["shift"],
            sources["doc"],
            source_start,
        ]
    )
    is_duplicate = (stop - start >= window) & (sources["doc"] < sites["doc"])

    left_sites = sites.copy()
    right_sites = sites.copy()
    left_sites["last"] = np.minimum(sites["last"], start - 1)
    right_sites["first"] = np.maximum(start, stop - window + 1)
    remaining = [
        _reseed_sites(words, left_sites, start - 1),
        _reseed_sites(words, right_sites, stop),
    ]
    return matches[:, is_duplicate], np.concatenate(remaining)


def _match_lengths(
    ids: np.ndarray,
    positions: np.ndarray,
    source_positions: np.ndarray,
    max_lengths: np.ndarray,
    direction: int,
) -> np.ndarray:
    """Count consecutive matching words from each pair of positions, up to ``max_lengths``."""
    lengths = np.zeros_like(max_lengths)
    active = np.flatnonzero(max_lengths > 0)
    for step in range(max_lengths.max(initial=0)):
        offset = direction * step
        active = active[
            ids[positions[active] + offset] == ids[source_positions[active] + offset]
        ]
        lengths[active] = step + 1
        active = active[max_lengths[active] > step + 1]
    return lengths


def _reseed_sites(
    words: TokenizedTexts, sites: np.ndarray, mismatches: np.ndarray
) -> np.ndarray:
    has_windows = sites["first"] <= sites["last"]
    sites = sites[has_windows]
    mismatches = mismatches[has_windows]
    offset_hashes = (sites["seed"] + mismatches - sites["pivot"]).view(
        np.uint64
    ) * _HASH_MULTIPLIER
    sites["seed"] = (offset_hashes ^ words.hashes[mismatches]).view(np.int64)
    return sites
