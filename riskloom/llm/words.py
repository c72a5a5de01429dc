"""Vectorized tokenization of a batch of texts within a task, without a Python object per word."""

import re
from collections.abc import Iterable, Iterator
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

# Word separators: ASCII whitespace, or any non-alphanumeric ASCII character.
WHITE_SPACE = b" \t\n\v\f\r"
NON_ALPHANUMERIC = re.sub(rb"[0-9A-Za-z]", b"", bytes(range(128)))

# Tasks process about this much text at a time, which bounds their memory use.
CHUNK_BYTES = 4 << 20


class TokenizedTexts:
    """The words of a batch of texts, indexed across the whole batch. Null texts have no words.

    Word ``i`` is ``data[starts[i]:ends[i]]``, and text ``t`` spans the word indices
    ``[bounds[t], bounds[t + 1])``. If ``lower`` is set, ASCII letters are lowercased.
    """

    def __init__(self, texts: pa.Array, separators: bytes, lower: bool = False):
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        offsets = np.frombuffer(
            texts.buffers()[1], np.int64, len(texts) + 1, 8 * texts.offset
        )
        data = texts.buffers()[2][offsets[0] : offsets[-1]].to_pybytes()
        self.data = data.lower() if lower else data
        self.offsets = offsets - offsets[0]
        self._separators = separators

        word_byte_table = bytes(byte not in separators for byte in range(256))
        in_word = np.frombuffer(data.translate(word_byte_table), np.bool_)
        is_continuation = np.zeros(len(in_word) + 1, np.bool_)
        is_continuation[1:-1] = in_word[1:] & in_word[:-1]
        is_continuation[self.offsets] = False
        self.starts = np.flatnonzero(in_word & ~is_continuation[:-1])
        self.ends = np.flatnonzero(in_word & ~is_continuation[1:]) + 1
        self.bounds = np.searchsorted(self.starts, self.offsets)
        self.counts = np.diff(self.bounds)

    @cached_property
    def _encoded(self) -> pa.DictionaryArray:
        word_bytes = self.data.translate(None, self._separators)
        offsets = np.concatenate([[0], np.cumsum(self.ends - self.starts)])
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(word_bytes)]
        words = pa.Array.from_buffers(pa.large_binary(), len(self.starts), buffers)
        return words.dictionary_encode()

    @property
    def vocabulary(self) -> pa.Array:
        """The distinct words, as bytes."""
        return self._encoded.dictionary

    @property
    def ids(self) -> np.ndarray:
        """The vocabulary index of each word."""
        return self._encoded.indices.to_numpy()

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, deterministic across tasks."""
        distinct_words = self.vocabulary.to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxh3_64_intdigest, distinct_words), np.uint64, len(distinct_words)
        )[self.ids]

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def previous(self, values: np.ndarray) -> np.ndarray:
        """Lag per-word ``values`` by one word, with zero for the first word of each text."""
        shifted = np.roll(values, 1)
        shifted[self.bounds[:-1][self.counts > 0]] = 0
        return shifted


def iter_chunk_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield slices of consecutive whole texts, each covering about ``CHUNK_BYTES``."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    chunk_starts = np.flatnonzero(is_run_start((sizes.cumsum() - sizes) // CHUNK_BYTES))
    return (
        slice(start, stop)
        for start, stop in pairwise([*chunk_starts.tolist(), len(texts)])
    )


def iter_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split each batch into chunks by applying ``iter_chunk_slices`` to its ``text`` column."""
    for batch in batches:
        yield from (batch[rows] for rows in iter_chunk_slices(batch["text"]))


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask of the values that differ from their predecessor; the first is always true."""
    mask = np.ones(len(values), np.bool_)
    mask[1:] = values[1:] != values[:-1]
    return mask


def expand_ranges(
    starts: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Explode ranges into two parallel arrays: each element's range index and its value."""
    range_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        range_indices,
        np.arange(len(range_indices))
        + (starts + counts - counts.cumsum())[range_indices],
    )


def group_into_lists(
    values: pa.Array, list_indices: np.ndarray, n_lists: int
) -> pa.ListArray:
    """Group ``values`` into ``n_lists`` lists by ``list_indices``, which must be ascending."""
    offsets = np.searchsorted(list_indices, np.arange(n_lists + 1))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)
