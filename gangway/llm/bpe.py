"""Linear-time byte-level BPE using longest-match backtracking (van Antwerpen and Neubeck, 2024).

A token sequence equals the result of rank-ordered merging if and only if every adjacent pair is *compatible*, meaning
that running BPE on the pair's bytes alone reproduces the same two tokens. The encoder therefore picks the longest token
compatible with the previous one and backtracks when there is none. No position is visited twice.
"""

import math
from array import array
from collections.abc import Callable, Mapping
from functools import partial
from pathlib import Path
from typing import Any

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from gangway.functions.columns import as_column
from gangway.llm.batches import (
    Kernel,
    to_list_array,
    to_python_list,
    sizes_to_offsets,
    with_kernel_columns,
)
from gangway.llm.rows import sanitize_text
from gangway.llm.vocabularies import (
    SPLIT_PATTERN,
    parse_ranks,
    pin_unicode_version,
    read_vocabulary,
)

# Per-task caches of encoded pieces and token-pair checks are cleared at this size. Long pieces are not cached.
MAX_CACHE_ENTRIES = 500_000
MAX_CACHED_PIECE_LENGTH = 48


def encode_texts(
    docs: DataFrame,
    ranks_path: str | Path,
    pattern: str = SPLIT_PATTERN,
    text_col: str = "text",
) -> DataFrame:
    """Add ``token_ids`` by encoding each match of ``pattern`` separately with the ``.tiktoken`` file ``ranks_path``.

    Special tokens are treated as ordinary text. Null and empty texts produce an empty list, and there is no limit on
    text or word length. Rows are encoded independently, so duplicates and other columns have no effect. An existing
    ``token_ids`` column is overwritten, and empty input returns an empty DataFrame.
    """
    return with_kernel_columns(
        docs,
        [sanitize_text(text_col)],
        "token_ids array<int>",
        make_encoder_factory(read_vocabulary(ranks_path), pattern),
    )


def decode_ids(
    docs: DataFrame, ranks_path: str | Path, ids_col: str = "token_ids"
) -> DataFrame:
    """Decode token ids into a binary ``decoded`` column, which is null if the list is null or has an unknown id."""
    return with_kernel_columns(
        docs,
        [as_column(ids_col)],
        "decoded binary",
        partial(_make_decoder, read_vocabulary(ranks_path)),
    )


def encode_and_decode(
    docs: DataFrame,
    ranks_path: str | Path,
    pattern: str = SPLIT_PATTERN,
    text_col: str = "text",
) -> DataFrame:
    """Apply ``encode_texts`` and then ``decode_ids``, using one Python worker per task instead of two."""
    content = read_vocabulary(ranks_path)
    encoder_factory = make_encoder_factory(content, pattern)

    def make_kernel() -> Kernel:
        encode = encoder_factory()
        decode = _make_decoder(content)
        return lambda texts: [*(ids := encode(texts)), *decode(*ids)]

    return with_kernel_columns(
        docs,
        [sanitize_text(text_col)],
        "token_ids array<int>, decoded binary",
        make_kernel,
    )


def make_encoder_factory(content: bytes, pattern: str) -> Callable[[], Kernel]:
    """Return a factory for text-to-id kernels. The vocabulary is validated eagerly; each task builds the automaton."""
    if missing_bytes := set(range(256)) - {
        token[0] for token in parse_ranks(content) if len(token) == 1
    }:
        raise ValueError(
            f"the vocabulary has no token for the byte {min(missing_bytes)}"
        )
    if regex.compile(pattern).groups:
        raise ValueError("the split pattern must have no capturing group")
    pinned_pattern, version_sensitive_chars = pin_unicode_version(pattern)

    def make_kernel() -> Kernel:
        encode_piece = _PieceEncodingCache(
            BacktrackingEncoder(parse_ranks(content))
        ).__getitem__
        splitters = [
            partial(regex.compile(split_pattern).findall, concurrent=False)
            for split_pattern in (pattern, pinned_pattern)
        ]

        def encode(texts: pa.Array) -> list:
            row_splitters = map(
                splitters.__getitem__,
                to_python_list(
                    pc.match_substring_regex(texts, version_sensitive_chars)
                ),
            )
            packed_ids = [
                b"".join(map(encode_piece, split(text)))
                for split, text in zip(row_splitters, to_python_list(texts))
            ]
            ids = np.frombuffer(b"".join(packed_ids), np.intc)
            return [
                to_list_array(
                    ids,
                    sizes_to_offsets(np.fromiter(map(len, packed_ids), np.int64))
                    // ids.itemsize,
                )
            ]

        return encode

    return make_kernel


def _make_decoder(content: bytes) -> Kernel:
    ranks = parse_ranks(content)
    vocab_ids = pa.array(ranks.values(), pa.int32())
    vocab_bytes = pa.array(ranks.keys(), pa.binary())

    def decode(id_lists: pa.Array) -> list:
        token_bytes = vocab_bytes.take(pc.index_in(id_lists.flatten(), vocab_ids))
        offsets = pa.array(
            sizes_to_offsets(pc.list_value_length(id_lists).fill_null(0).to_numpy()),
            pa.int32(),
        )
        return [
            pc.binary_join(
                pa.ListArray.from_arrays(offsets, token_bytes, mask=id_lists.is_null()),
                b"",
            )
        ]

    return decode


class BacktrackingEncoder:
    """BPE encoder for single pieces. Bytes are represented as Latin-1 because the automaton matches strings."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        self._ranks = {
            token.decode("latin-1"): rank for token, rank in ranks.items() if token
        }
        # When run over a reversed piece, the automaton reports the tokens that start at each byte, longest first.
        self._automaton = ahocorasick.Automaton()
        # Skip single bytes, which match everywhere. Add a never-matching sentinel, as an empty automaton is an error.
        for token in [*(token for token in self._ranks if len(token) > 1), "\u0100"]:
            self._automaton.add_word(token[::-1], token)
        self._automaton.make_automaton()
        self._shorter = _BoundedCache(self._longest_proper_prefix)
        self._history = _BoundedCache(self._merge_history)
        self._followers = _BoundedCache(
            lambda left: _BoundedCache(partial(self._stay_apart, left))
        )
        self._judged_pairs = 0

    def encode(self, piece: bytes) -> list[int]:
        """Return the ranks produced by repeatedly merging the lowest-ranked, leftmost pair.

        A piece that is already in the vocabulary is encoded as that single token.
        """
        chars = piece.decode("latin-1")
        if chars in self._ranks or not chars:
            return [self._ranks[chars]] if chars else []
        # Positions index the reversed piece, so they count down to 0 at the last byte.
        reversed_chars = chars[::-1]
        longest_match = dict(reversed(list(self._automaton.iter(reversed_chars)))).get
        longest_prefix = self._shorter
        compatibility = self._followers
        token_stack = [""]
        dead_ends = set()
        position = len(chars) - 1
        token = longest_match(position) or reversed_chars[position]
        is_compatible = compatibility[""]
        while True:
            if not token:
                dead_ends.add(position)
                position += len(token_stack[-1])
                token = longest_prefix[token_stack.pop()]
                is_compatible = compatibility[token_stack[-1]]
            elif (
                not is_compatible[token]
                or (next_position := position - len(token)) in dead_ends
            ):
                token = longest_prefix[token]
            elif next_position < 0:
                return [
                    *map(self._ranks.__getitem__, token_stack[1:]),
                    self._ranks[token],
                ]
            else:
                token_stack.append(token)
                position, token, is_compatible = (
                    next_position,
                    longest_match(next_position) or reversed_chars[next_position],
                    compatibility[token],
                )

    def _longest_proper_prefix(self, token: str) -> str:
        return next(
            (
                token[:end]
                for end in range(len(token) - 1, 0, -1)
                if token[:end] in self._ranks
            ),
            "",
        )

    def _merge_history(self, token: str) -> list[tuple[float, str, str]]:
        """Return ``(rank, first part, last part)`` before each merge building ``token``, or ``[]`` if unreachable."""
        parts, history = list(token), []
        while len(parts) > 1:
            rank, index = min(
                (self._ranks.get(parts[i] + parts[i + 1], math.inf), i)
                for i in range(len(parts) - 1)
            )
            if rank == math.inf:
                return []
            history.append((rank, parts[0], parts[-1]))
            parts[index : index + 2] = [parts[index] + parts[index + 1]]
        return [*history, (math.inf, token, token)]

    def _stay_apart(self, left_token: str, right_token: str) -> bool:
        """Check compatibility by replaying both tokens' merges in rank order. No merge may cross their boundary."""
        self._judged_pairs += 1
        if self._judged_pairs % MAX_CACHE_ENTRIES == 0:
            self._followers.clear()
        right_history = self._history[right_token]
        if not left_token or not right_history:
            return bool(right_history)
        left_history = self._history[left_token]
        i = 0
        j = 0
        while True:
            (left_rank, _, last_part), (right_rank, first_part, _) = (
                left_history[i],
                right_history[j],
            )
            boundary_rank = self._ranks.get(last_part + first_part, math.inf)
            if boundary_rank < left_rank and boundary_rank <= right_rank:
                return False
            if left_rank == right_rank == math.inf:
                return True
            i, j = (i + 1, j) if left_rank <= right_rank else (i, j + 1)


class _BoundedCache(dict):
    """Memoization cache for a single-argument function. It is cleared when full to bound memory use."""

    def __init__(self, function: Callable[[Any], Any]) -> None:
        self._function = function

    def __missing__(self, key: Any) -> Any:
        if len(self) >= MAX_CACHE_ENTRIES:
            self.clear()
        value = self[key] = self._function(key)
        return value


class _PieceEncodingCache(dict):
    """Mapping from text pieces to packed token ids, computed on demand. Only short pieces are cached."""

    def __init__(self, encoder: BacktrackingEncoder) -> None:
        self._encode = encoder.encode

    def __missing__(self, piece: str) -> bytes:
        packed_ids = array("i", self._encode(piece.encode())).tobytes()
        if len(self) >= MAX_CACHE_ENTRIES:
            self.clear()
        if len(piece) <= MAX_CACHED_PIECE_LENGTH:
            self[piece] = packed_ids
        return packed_ids
