"""Represent any subset of a set of context trees so that code lengths are additive across subsets.

A node is a byte string encoded as an integer with a leading 1. A *key* is either a node or a negated context. Each byte
of a text looks up one of each per order, and its cost in a language is the sum of those keys' bit costs.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from gangway.llm.batches import flatten_text_bytes

# Pads the context before the first byte of a text. This value never occurs in UTF-8.
_START_SYMBOL = 0xFF


def encode_byte_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Pack each byte and its ``order`` preceding bytes into an integer. Return these n-grams and the text offsets."""
    data, offsets = flatten_text_bytes(texts)
    padded = np.concatenate(
        [
            np.zeros(8, np.uint8),
            np.insert(data, np.repeat(offsets[:-1], order), _START_SYMBOL),
        ]
    )
    byte_windows = np.ndarray(len(padded) - 8, ">i8", padded, offset=1, strides=(1,))
    return (byte_windows & (1 << 8 * (order + 1)) - 1)[
        padded[8:] != _START_SYMBOL
    ], offsets


def get_context_keys(ngrams: np.ndarray, order: int) -> np.ndarray:
    """Return a matrix with one column per n-gram, holding its node and context lookup keys."""
    sentinel_bits = 1 << 8 * np.arange(1, order + 2)[:, None]
    nodes = ngrams & (sentinel_bits - 1) | sentinel_bits
    return np.vstack([nodes, -(nodes >> 8)])


@dataclass(frozen=True)
class ContextCosts:
    """A sparse table of sorted ``keys`` and their cost in ``bits`` for each language that contains them.

    ``offsets`` delimits each language's entries, and ``places`` holds each entry's index into ``keys``.
    """

    keys: np.ndarray
    places: np.ndarray
    bits: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, entries: pa.Table, num_languages: int) -> "ContextCosts":
        """Build the cost table from rows of ``key``, ``bits`` and ``language`` index."""
        entries = entries.select(["language", "key", "bits"]).sort_by("language")
        language_ids, keys, bits = (column.to_numpy() for column in entries.columns)
        # Append a zero-cost sentinel key that no n-gram produces. All unknown keys map to it.
        keys, key_indices = np.unique(
            np.append(keys, np.iinfo(np.int64).max), return_inverse=True
        )
        return cls(
            keys,
            key_indices[:-1].astype(np.int32),
            bits,
            np.searchsorted(language_ids, np.arange(num_languages + 1)),
        )

    @property
    def unknown(self) -> int:
        """The sentinel index that ``find`` returns for a missing key."""
        return len(self.keys) - 1

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return the index of each key, or ``unknown`` if it is missing."""
        indices = np.searchsorted(self.keys, keys)
        return np.where(self.keys[indices] == keys, indices, self.unknown)

    def totals(
        self, key_indices: np.ndarray, ngram_ids: np.ndarray, text_offsets: np.ndarray
    ) -> np.ndarray:
        """Return the total code length in bits per text and language.

        ``ngram_ids`` selects columns of ``key_indices``, and ``text_offsets`` delimits each text's n-grams.
        """
        non_empty = np.flatnonzero(np.diff(text_offsets))
        bits_by_key = np.zeros(len(self.keys))
        totals = np.zeros((len(text_offsets) - 1, len(self.offsets) - 1))
        for language_id, (start, end) in enumerate(pairwise(self.offsets)):
            bits_by_key[self.places[start:end]] = self.bits[start:end]
            totals[non_empty, language_id] = np.add.reduceat(
                bits_by_key[key_indices].sum(axis=0)[ngram_ids], text_offsets[non_empty]
            )
            bits_by_key[self.places[start:end]] = 0
        return totals
