"""Batched local alignment: find the similar spans in pairs of text excerpts.

A *run* is a sequence of matching shingles that are consecutive in both excerpts, and a *chain* is a sequence of runs
separated by small gaps. A single-run chain is an exact match. Other chains are verified using the Jaccard similarity
of the two spans' shingle sets.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from gangway.llm.batches import (
    to_list_array,
    flatten_text_bytes,
    sizes_to_offsets,
    sizes_to_segment_ids,
    ranges,
    find_run_starts,
)
from gangway.llm.linking import SimilarityConfig
from gangway.llm.words import Words, combine_hashes, hash_ngrams

# This many shingles past a boundary always produce extension keys, which bridges any edit of fewer words.
GUARANTEED_EXTENSION_MATCHES = 3


class Alignments:
    """Pairwise alignments of each excerpt in ``left`` with the excerpt at the same index in ``right``.

    Word indices are global across all excerpts. A match is a row ``(left_start, left_end, right_start, right_end)``
    with exclusive ends. A passage has at least ``min_words`` words, and a gap of that many unmatched words ends it.
    """

    def __init__(
        self,
        left: pa.Array,
        right: pa.Array,
        similarity: SimilarityConfig,
        min_words: int,
    ) -> None:
        texts = pc.ascii_lower(pa.concat_arrays([left, right]))
        self._pairs = len(left)
        self._min_words = min_words
        self._size = similarity.shingle_words
        self._ratio = similarity.ratio
        self._words = Words.split(texts)
        self._first_bytes = flatten_text_bytes(texts)[1]
        self._hashes, self._excerpt = self._words.hashes(), sizes_to_segment_ids(
            self._words.counts
        )
        self._shingles = hash_ngrams(self._hashes, self._size)
        self.runs = self._runs()
        self.passages = self._passages()

    def locate(self, spans: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each word span's excerpt index and its start and end byte offsets within that excerpt."""
        starts, ends = spans.T
        byte_offsets = self._first_bytes[excerpt_ids := self._excerpt[starts]]
        return (
            excerpt_ids,
            self._words.starts[starts] - byte_offsets,
            self._words.ends[ends - 1] - byte_offsets,
        )

    def digests(self, spans: np.ndarray) -> list[bytes]:
        """Return a 128-bit fingerprint of the word sequence in each span."""
        return [
            xxhash.xxh3_128_digest(self._hashes[start:end])
            for start, end in spans.tolist()
        ]

    def edges(
        self, min_run_words: int, margin: int
    ) -> tuple[np.ndarray, np.ndarray, pa.Array]:
        """Find boundaries where a left excerpt continues past a passage or another run of at least ``min_run_words``.

        For each boundary, return the span of the adjacent word, a context span of ``margin`` words around it, and a
        list of *extension keys*. Each key combines the outermost matching shingle with one further out: the nearest
        few, plus every shingle whose hash is a running minimum. Two texts with the same continuation therefore select
        the same keys, regardless of how long that continuation is.
        """
        in_passage = np.zeros(len(self._hashes), bool)
        in_passage[
            ranges(self.passages[:, 0], self.passages[:, 1] - self.passages[:, 0])
        ] = True
        starts, ends = self.runs[:, :2].T
        is_uncovered_run = (ends - starts >= min_run_words) & ~(
            in_passage[starts] & in_passage[ends - 1]
        )
        starts, ends = np.vstack([self.passages, self.runs[is_uncovered_run]])[:, :2].T

        boundaries = np.append(starts, ends - self._size)
        directions = np.repeat([-1, 1], len(starts))
        excerpt_ids = self._excerpt[boundaries, None]
        steps = np.arange(self._min_words)
        positions = boundaries[:, None] + directions[:, None] * (self._size + steps)
        in_bounds = (positions >= self._words.offsets[excerpt_ids]) & (
            positions + self._size <= self._words.offsets[excerpt_ids + 1]
        )
        candidates = self._shingles.take(positions, mode="clip")
        is_selected = in_bounds & (
            (steps < GUARANTEED_EXTENSION_MATCHES)
            | (candidates == np.minimum.accumulate(candidates, axis=1))
        )
        extension_keys = combine_hashes(self._shingles[boundaries, None], candidates)[
            is_selected
        ].view(np.int64)
        can_extend = in_bounds[:, 0]
        next_words = np.append(starts - 1, ends)[can_extend, None]
        excerpt_ids = excerpt_ids[can_extend]
        context_spans = np.clip(
            next_words + (-margin, margin),
            self._words.offsets[excerpt_ids],
            self._words.offsets[excerpt_ids + 1],
        )
        return (
            next_words + (0, 1),
            context_spans,
            to_list_array(
                extension_keys, sizes_to_offsets(is_selected[can_extend].sum(axis=1))
            ),
        )

    def _runs(self) -> np.ndarray:
        left, right = self._equal_shingles()
        is_run_start = (np.diff(left, prepend=-2) != 1) | (
            np.diff(right, prepend=0) != 1
        )
        starts = np.flatnonzero(
            is_run_start | (np.diff(self._excerpt[left], prepend=0) != 0)
        )
        lengths = np.diff(starts, append=len(left)) + self._size - 1
        return np.column_stack(
            [
                left[starts],
                left[starts] + lengths,
                right[starts],
                right[starts] + lengths,
            ]
        )

    def _equal_shingles(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the left and right positions of matching shingles, ordered by left position.

        The n-th occurrence on the left is paired with the n-th on the right, wrapping around if the right has fewer.
        """
        positions = ranges(
            self._words.offsets[:-1], np.maximum(self._words.counts - self._size + 1, 0)
        )
        keys = combine_hashes(
            self._shingles[positions],
            (self._excerpt[positions] % self._pairs).view(np.uint64),
        ).view(np.int64)
        position_bits = len(self._hashes).bit_length()
        sorted_keys = np.sort(keys >> position_bits << position_bits | positions)
        group_starts = find_run_starts(sorted_keys >> position_bits)
        positions = sorted_keys & (1 << position_bits) - 1
        group_sizes = np.diff(group_starts, append=len(positions))
        is_right = positions >= self._words.offsets[self._pairs]
        group_ids = sizes_to_segment_ids(group_sizes)
        right_counts = np.add.reduceat(is_right, group_starts, dtype=np.int64)
        matched = np.flatnonzero(~is_right & (right_counts[group_ids] > 0))
        group_ids = group_ids[matched]
        left_to_right = np.zeros(len(self._hashes), np.int64)
        left_to_right[positions[matched]] = positions[
            (group_starts + group_sizes - right_counts)[group_ids]
            + (matched - group_starts[group_ids]) % right_counts[group_ids]
        ]
        right = left_to_right[left := np.flatnonzero(left_to_right)]
        # Grouping used only the high bits of each key, so filter out hash collisions.
        is_same_pair = self._excerpt[right] - self._excerpt[left] == self._pairs
        is_match = is_same_pair & (self._shingles[left] == self._shingles[right])
        return left[is_match], right[is_match]

    def _passages(self) -> np.ndarray:
        starts, ends = self.runs[:, :2].T
        is_chain_start = (starts - np.roll(ends, 1) >= self._min_words) | (
            np.diff(self._excerpt[starts], prepend=-1) != 0
        )
        first_runs = np.flatnonzero(is_chain_start)
        last_runs = first_runs + np.diff(first_runs, append=len(starts)) - 1
        is_long_enough = ends[last_runs] - starts[first_runs] >= self._min_words
        chains = np.column_stack([first_runs, last_runs + 1])[
            is_long_enough & (last_runs > first_runs)
        ].tolist()
        fuzzy_matches = [
            match
            for start, stop in chains
            for match in self._verified(self.runs[start:stop])
        ]
        return np.vstack(
            [
                self.runs[first_runs[is_long_enough & (last_runs == first_runs)]],
                np.array(fuzzy_matches, np.int64).reshape(-1, 4),
            ]
        )

    def _verified(self, chain: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """Yield the whole chain if it meets the similarity threshold, otherwise its longest subchains that do."""
        left_starts, left_ends, right_starts, right_ends = chain.T
        (numerator, denominator), overlap, length = (
            self._ratio,
            self._size - 1,
            left_ends[-1] - left_starts[0],
        )
        prefix_sums = sizes_to_offsets(left_ends - left_starts - overlap)
        if denominator * prefix_sums[-1] >= numerator * (length - overlap):
            # A repeated shingle may be paired with the wrong occurrence, so try several candidate spans on the right.
            candidate_spans = [
                (right_starts[0], right_ends[-1]),
                (right_starts.min(), right_ends.max()),
            ]
            candidate_spans += [
                (right_starts[0], right_starts[0] + length),
                (right_ends[-1] - length, right_ends[-1]),
            ]
            for span in dict.fromkeys(candidate_spans):
                if self._is_similar(left_starts[0], left_ends[-1], *span):
                    yield left_starts[0], left_ends[-1], *span
                    return
        # Estimate the similarity of every subchain, indexed by (first run, last run), assuming no shingle repeats.
        intersection_sizes = prefix_sums[1:] - prefix_sums[:-1, None]
        total_sizes = (
            left_ends + right_ends - (left_starts + right_starts + 2 * overlap)[:, None]
        )
        offsets_from_end = (
            denominator * intersection_sizes
            >= numerator * (total_sizes - intersection_sizes)
        )[:, ::-1].argmax(axis=1)
        last_covered_run = -1
        runs = chain.tolist()
        for first_run, offset_from_end in enumerate(offsets_from_end.tolist()):
            for last_run in len(runs) - 1 - offset_from_end, first_run:
                match = (
                    runs[first_run][0],
                    runs[last_run][1],
                    runs[first_run][2],
                    runs[last_run][3],
                )
                if last_run > last_covered_run and self._is_similar(*match):
                    last_covered_run = last_run
                    yield match

    def _is_similar(
        self, left_start: int, left_end: int, right_start: int, right_end: int
    ) -> bool:
        if min(left_end - left_start, right_end - right_start) < self._min_words:
            return False
        excerpt_start, excerpt_end = self._words.offsets[
            self._excerpt[left_start] + self._pairs :
        ][:2]
        if right_start < excerpt_start or right_end > excerpt_end:
            return False
        (numerator, denominator), spans = self._ratio, (
            (left_start, left_end),
            (right_start, right_end),
        )
        left_set, right_set = (
            set(self._shingles[start : stop - self._size + 1].tolist())
            for start, stop in spans
        )
        return (numerator + denominator) * len(left_set & right_set) >= numerator * (
            len(left_set) + len(right_set)
        )
