"""Vectorized word tokenization for batches of texts. Words are delimited by ASCII whitespace."""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

WHITE_SPACE = " \t\n\v\f\r"
# Words up to this length are hashed with vectorized operations, eight bytes at a time.
SHORT_WORD_BYTES = 32
# The odd multipliers of the SplitMix64 generator.
STEP, FIRST_MIXER, SECOND_MIXER = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to 64-bit values."""
    values = (values ^ (values >> 30)) * FIRST_MIXER
    values ^= values >> 27
    values *= SECOND_MIXER
    values ^= values >> 31
    return values


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of ``values``. Empty segments sum to 0."""
    totals = np.zeros(
        len(offsets) - 1,
        np.result_type(values, np.int64) if values.dtype != np.uint64 else np.uint64,
    )
    non_empty = np.flatnonzero(np.diff(offsets))
    totals[non_empty] = np.add.reduceat(
        values[: offsets[-1]], offsets[non_empty], dtype=totals.dtype
    )
    return totals


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the contiguous bytes of a string or binary array and the offsets of its values."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def as_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array with one element per segment of ``values``."""
    buffers = [
        None,
        pa.py_buffer((offsets * values.itemsize).astype(np.int32)),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    windows = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    hashes = mix64(
        (windows[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.astype(np.uint64) * STEP
    )
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, SHORT_WORD_BYTES, 8):
        chunks = (
            windows[starts[pending] + offset]
            & _LOW_BYTE_MASKS[np.minimum(lengths[pending] - offset, 8)]
        )
        hashes[pending] = mix64(hashes[pending] ^ chunks)
        pending = pending[lengths[pending] > offset + 8]
    for span in pending:
        hashes[span] = xxhash.xxh3_64_intdigest(
            data[starts[span] : starts[span] + lengths[span]]
        )
    return hashes


class Words:
    """The words of all ``texts``, flattened in order. Text ``i`` spans words ``bounds[i]`` to ``bounds[i + 1]``."""

    def __init__(self, texts: pa.Array):
        empty = pa.scalar("", texts.type)
        space = pa.scalar(" ", texts.type)
        self.data, text_offsets = get_bytes_and_offsets(
            pc.binary_join_element_wise(texts, empty, space)
        )
        self._inside = (self.data != ord(" ")) & (
            self.data - np.uint8(ord("\t")) > ord("\r") - ord("\t")
        )
        edges = np.flatnonzero(np.diff(self._inside, prepend=False))
        self.starts = edges[::2].copy()
        self.lengths = edges[1::2] - edges[::2]
        self.bounds = np.searchsorted(self.starts, text_offsets)
        self.counts = np.diff(self.bounds)

    @cached_property
    def text_numbers(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def remaining(self) -> np.ndarray:
        """The number of words from each word to the end of its text, inclusive."""
        return np.repeat(self.bounds[1:], self.counts) - np.arange(len(self.starts))

    @cached_property
    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.lengths)

    @cached_property
    def encoded(self) -> pa.DictionaryArray:
        """The words as a dictionary-encoded array."""
        return (
            as_binary(self.data[self._inside], counts_to_offsets(self.lengths))
            .view(pa.string())
            .dictionary_encode()
        )


class WordCache:
    """Caches the result of ``compute`` for each distinct word, and resets once it exceeds ``capacity`` bytes."""

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], capacity: int = 64 * 1024**2
    ):
        self._compute, self._capacity = compute, capacity
        self._reset()

    def _reset(self) -> None:
        self._words = pa.array([""])
        self._values = self._compute(self._words)
        self._hashes, self._rows = np.array(
            [np.iinfo(np.uint64).max], np.uint64
        ), np.zeros(1, np.int32)

    def look_up(self, words: Words) -> pa.Array:
        """Return the value for each word. Entries are located by hash, then compared by word to handle collisions."""
        if self._words.nbytes + self._values.nbytes > self._capacity:
            self._reset()
        vocabulary = words.encoded.dictionary
        data, offsets = get_bytes_and_offsets(vocabulary)
        hashes = hash_spans(data, offsets[:-1], np.diff(offsets))
        sort_order = np.argsort(hashes)
        hashes = hashes[sort_order]
        vocabulary = vocabulary.take(sort_order)
        positions = np.searchsorted(self._hashes, hashes)
        rows = self._rows[positions]
        misses = np.flatnonzero(pc.not_equal(self._words.take(rows), vocabulary))
        if len(misses):
            rows[misses] = len(self._words) + np.arange(len(misses))
            self._values = pa.concat_arrays(
                [self._values, self._compute(vocabulary.take(misses))]
            )
            self._words = pa.concat_arrays([self._words, vocabulary.take(misses)])
            self._hashes = np.insert(self._hashes, positions[misses], hashes[misses])
            self._rows = np.insert(self._rows, positions[misses], rows[misses])
        row_by_word_id = np.empty_like(rows)
        row_by_word_id[sort_order] = rows
        return self._values.take(row_by_word_id).take(words.encoded.indices)
