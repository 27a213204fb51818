"""Word splitting, hashing and shingling for batches of texts, using flat NumPy arrays."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from gangway.llm.batches import (
    to_list_array,
    to_python_list,
    flatten_text_bytes,
    sizes_to_offsets,
    ranges,
)

# Lookup table indexed by byte value: true for all but ASCII whitespace (space, and tab through carriage return).
IS_NON_SPACE_BYTE = np.array(
    [byte != 0x20 and not 0x09 <= byte <= 0x0D for byte in range(256)]
)

# Odd multipliers with good bit dispersion: the golden ratio constant and the first multiplier of SplitMix64's finalizer.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)


def combine_hashes(first: np.ndarray, second: np.ndarray | int) -> np.ndarray:
    """Return a 64-bit hash of each ordered pair of unsigned 64-bit values."""
    mixed = first * GOLDEN_RATIO_64 + second
    mixed ^= mixed >> 32
    mixed *= MIX_MULTIPLIER
    mixed ^= mixed >> 29
    return mixed


def sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``width`` values."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def minimizer_positions(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the position of the minimum in each window of ``width`` hashes, comparing only the upper 32 bits.

    The leftmost wins ties. Selection depends only on the window's content, so identical spans select the same minimizer.
    """
    packed = (hashes >> 32 << 32) | np.arange(len(hashes), dtype=np.uint64)
    return (sliding_minima(packed, width) & 0xFFFFFFFF).view(np.int64)


@dataclass(frozen=True)
class Words:
    """The flattened words of a batch of texts. ``offsets`` delimit each text's words, and ``ids`` index ``vocabulary``.

    ``starts`` and ``ends`` are byte offsets into the concatenated texts.
    """

    vocabulary: pa.Array
    ids: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def split(
        cls, texts: pa.Array, word_byte_mask: np.ndarray = IS_NON_SPACE_BYTE
    ) -> "Words":
        """Split each text into words: maximal runs of the bytes selected by ``word_byte_mask``."""
        data, text_offsets = flatten_text_bytes(texts)
        in_word = word_byte_mask[data]
        prev_in_word = np.concatenate([[False], in_word])
        prev_in_word[text_offsets] = False
        is_word_start = in_word & ~prev_in_word[:-1]
        word_data = data[in_word]
        word_offsets = np.append(np.flatnonzero(is_word_start[in_word]), len(word_data))
        words = pa.LargeStringArray.from_buffers(
            len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(word_data)
        )
        encoded = words.dictionary_encode()
        starts = np.flatnonzero(is_word_start)
        offsets = np.searchsorted(starts, text_offsets)
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            offsets,
            starts,
            starts + np.diff(word_offsets),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of every word."""
        distinct_words = to_python_list(self.vocabulary.cast(pa.large_binary()))
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, distinct_words),
            np.uint64,
            len(distinct_words),
        )[self.ids]


def hash_ngrams(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash every n-gram of ``size`` words, indexed by start position. N-grams may cross text boundaries."""
    ngrams = hashes
    for step in range(1, size):
        ngrams = combine_hashes(ngrams[:-1], hashes[step:])
    return ngrams


def hash_shingles(
    hashes: np.ndarray, offsets: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the shingle hashes of each segment delimited by ``offsets``, and the offsets into those hashes.

    A segment with fewer than ``size`` words yields one shingle, and an empty segment yields none.
    """
    word_counts = np.diff(offsets)
    starts = offsets[:-1]
    ngrams = np.resize(hash_ngrams(hashes, size), len(hashes))
    for length in range(1, size):
        short_starts = starts[word_counts == length]
        ngrams[short_starts] = hash_ngrams(
            hashes[(short_starts[:, None] + np.arange(length)).ravel()], length
        )[::length]
    shingle_counts = np.maximum(word_counts - size + 1, word_counts > 0)
    return ngrams[ranges(starts, shingle_counts)], sizes_to_offsets(shingle_counts)


@dataclass(frozen=True)
class ShingleSets:
    """Sets of 64-bit shingle hashes, each sorted in ascending order and concatenated into one flat array."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, size: int) -> "ShingleSets":
        """Build the set of distinct ``size``-word shingles of each ASCII-lowercased text.

        A text with fewer than ``size`` words yields one shingle, and a text without words yields none.
        """
        words = Words.split(pc.ascii_lower(texts))
        values, offsets = hash_shingles(words.hashes(), words.offsets, size)
        for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            values[start:end].sort()
        is_first_occurrence = np.ones(len(values) + 1, bool)
        is_first_occurrence[1:-1] = values[1:] != values[:-1]
        is_first_occurrence[offsets] = True
        distinct_indices = np.flatnonzero(is_first_occurrence[:-1])
        return cls(values[distinct_indices], np.searchsorted(distinct_indices, offsets))

    @property
    def sizes(self) -> np.ndarray:
        """The number of shingles in each set."""
        return np.diff(self.offsets)

    def ids(self) -> pa.Array:
        """Return a 16-byte fingerprint of each set's contents, or null for an empty set."""
        bounds = zip(self.offsets[:-1].tolist(), self.offsets[1:].tolist())
        digests = [
            xxhash.xxh3_128_digest(self.values[start:end]) if end > start else None
            for start, end in bounds
        ]
        return pa.array(digests, pa.binary())

    def lists(self) -> pa.Array:
        """Return the sets as Arrow lists of signed integers."""
        return to_list_array(self.values.view(np.int64), self.offsets)
