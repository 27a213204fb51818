"""FTRL-proximal logistic regression (McMahan et al., 2013) for text classification, such as toxicity detection.

Features are hashed word n-grams and skip-grams. Per-coordinate learning rates let the model learn a rare insult from a
few examples, and L1 regularisation drives nearly all weights to exactly zero. Examples are hashed once and stored in
shards. In each epoch, every shard trains online from the same broadcast state, and Spark averages the updates.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from gangway.functions.columns import as_column
from gangway.llm.batches import (
    Kernel,
    to_list_array,
    flat_map_batches,
    sizes_to_segment_ids,
    count_unique,
    with_kernel_columns,
)
from gangway.llm.rows import sanitize_text
from gangway.llm.words import Words, combine_hashes, hash_ngrams
from gangway.runtime import checkpoint
from gangway.scratch import scratch_space

EXAMPLES_PER_SHARD = 8000
COORDINATES_PER_BLOCK = 1024

# Lookup table of word bytes. Assumes that non-ASCII punctuation has already been replaced with spaces.
_IS_WORD_BYTE = np.array([byte >= 0x80 or chr(byte).isalnum() for byte in range(256)])
_NON_ASCII_SEPARATOR_PATTERN = r"[^\x00-\x7F\pL\pM\pN]"
# Keep the intercept on a similar scale to the other features, so that one learning rate suits them all.
_INTERCEPT_VALUE = 0.1
# Added to a text's feature count during normalisation, to avoid overfitting to the words of short texts.
_DAMPING = 500

_HASHED_EXAMPLES_SCHEMA = "labels array<double>, offsets array<bigint>, steps binary"
_CODEC = "zstd"


@dataclass(frozen=True)
class NgramHasher:
    """Hashes lower-cased word n-grams and skip-grams into 2^``bits`` buckets.

    N-grams have up to ``longest`` words, and skip-grams are word pairs with up to ``skips`` words between them. The
    first ``stem_letters`` characters of a word are also a feature, so that rare inflections share its stem's weight.
    """

    bits: int = 20
    longest: int = 2
    skips: int = 1
    stem_letters: int = 5

    @property
    def size(self) -> int:
        """The dimension of the feature space. The last coordinate is the intercept."""
        return (1 << self.bits) + 1

    def vectors(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the sparse feature vectors of ``texts`` in CSR form: coordinates, values and row offsets.

        Repeated features count once. All features of a text have the same value, scaled so that the vector of a long
        text has an L2 norm close to 1.
        """
        words = Words.split(
            pc.replace_substring_regex(
                pc.utf8_lower(texts), _NON_ASCII_SEPARATOR_PATTERN, " "
            ),
            _IS_WORD_BYTE,
        )
        stems = replace(
            words,
            vocabulary=pc.utf8_slice_codeunits(words.vocabulary, 0, self.stem_letters),
        )
        hashes = words.hashes()
        row_bits = sizes_to_segment_ids(words.counts) << 32
        ngrams = [
            (0, stems.hashes()),
            *((span, hash_ngrams(hashes, span + 1)) for span in range(self.longest)),
        ]
        ngrams += [
            (span, combine_hashes(hashes[:-span] + span, hashes[span:]))
            for span in range(2, self.skips + 2)
        ]
        entries = [np.arange(len(texts)) << 32 | self.size - 1]
        for span, ngram_hashes in ngrams:
            start_rows = row_bits[: len(ngram_hashes)]
            entries.append(
                (start_rows | (ngram_hashes >> 64 - self.bits).view(np.int64))[
                    start_rows == row_bits[span:]
                ]
            )
        unique_entries, _ = count_unique(np.concatenate(entries))
        offsets = np.searchsorted(unique_entries, np.arange(len(texts) + 1) << 32)
        return unique_entries & 0xFFFFFFFF, _feature_values(offsets), offsets


@dataclass(frozen=True)
class FtrlConfig:
    """FTRL hyperparameters. The per-coordinate learning rate is ``alpha / (beta + sqrt(sum of squared gradients))``.

    Training uses at most ``max_examples`` labels, sampled by the hash of their key.
    """

    alpha: float = 120.0
    beta: float = 0.1
    l1: float = 0.12
    l2: float = 0.0
    epochs: int = 6
    max_examples: int = 500_000

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Return the weights that minimise the regularised objective.

        As in the paper, ``z`` accumulates each coordinate's adjusted gradients and ``n`` its squared gradients.
        """
        return (np.clip(z, -self.l1, self.l1) - z) / (
            (self.beta + np.sqrt(n)) / self.alpha + self.l2
        )

    def update(
        self, state: np.ndarray, coordinates: np.ndarray, values: np.ndarray, label: int
    ) -> None:
        """Update ``state`` in place with one example. It has one row of ``(z, n)`` accumulators per coordinate."""
        active_state = state.take(coordinates, axis=0)
        z, n = active_state.T
        weights = self.weights(z, n)
        gradient = (_sigmoid((weights * values).sum()) - label) * values
        new_n = n + gradient**2
        z += gradient - (np.sqrt(new_n) - np.sqrt(n)) / self.alpha * weights
        n[:] = new_n
        state[coordinates] = active_state


@dataclass(frozen=True)
class TextClassifier:
    """A fitted sparse model, stored as its non-zero weights and their coordinates."""

    features: NgramHasher
    coordinates: np.ndarray
    weights: np.ndarray

    def score(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add ``score``, the probability of label 1, and ``predicted``, which is 1 if ``score >= 0.5`` and else 0.

        Null texts and texts without words are scored by the intercept alone. Texts are never truncated. Rows are scored
        independently, existing columns with the output names are overwritten, and empty input gives empty output.
        """

        def build_kernel() -> Kernel:
            dense_weights = np.zeros(self.features.size, np.float32)
            dense_weights[self.coordinates] = self.weights

            def score_batch(texts: pa.Array) -> list:
                coordinates, values, offsets = self.features.vectors(texts)
                scores = _sigmoid(
                    np.add.reduceat(dense_weights[coordinates] * values, offsets[:-1])
                )
                return [scores, (scores >= 0.5).astype(np.int32)]

            return score_batch

        return with_kernel_columns(
            docs, [sanitize_text(text)], "score double, predicted int", build_kernel
        )


def fit_text_classifier(
    docs: DataFrame,
    labels: DataFrame,
    label: str,
    learner: FtrlConfig = FtrlConfig(),
    features: NgramHasher = NgramHasher(),
    key: str = "doc_id",
    text: str = "text",
) -> TextClassifier:
    """Fit a classifier for the binary ``label`` column of ``labels``, joined to ``docs`` on ``key``.

    Null keys and labels other than 0 and 1 are ignored. A key with conflicting labels is treated as 1, and duplicate
    rows count once. With no training examples, all weights are zero and every text scores 0.5.
    """
    sc = docs.sparkSession.sparkContext
    state = np.zeros((features.size, 2), np.float32)
    with scratch_space(docs.sparkSession) as scratch:
        sampled = scratch.keep(
            _sample_labels(
                labels.select(as_column(key), as_column(label)), learner.max_examples
            )
        )
        texts = docs.select(
            as_column(key).alias("id"), sanitize_text(text).alias("text")
        ).join(broadcast(sampled), "id")
        partitioned = texts.repartition(
            max(1, math.ceil(sampled.count() / EXAMPLES_PER_SHARD)), "id"
        ).distinct()
        examples = partitioned.sortWithinPartitions(xxhash64("id", "text")).select(
            "text", "label"
        )
        shards = checkpoint(
            flat_map_batches(
                examples, _HASHED_EXAMPLES_SCHEMA, partial(_pack_examples, features)
            )
        )
        for _ in range(learner.epochs):
            broadcast_state = sc.broadcast(state)
            train_fn = partial(_train_shard, learner=learner, shared=broadcast_state)
            deltas = shards.mapInArrow(
                train_fn, "block int, places array<int>, changes array<float>"
            )
            means = (
                deltas.groupBy("block")
                .applyInArrow(_average_block, "block int, change array<float>")
                .toArrow()
            )
            broadcast_state.destroy()
            if len(means):
                state += (
                    pc.list_flatten(means.sort_by("block")["change"])
                    .to_numpy()
                    .reshape(-1, 2)[: len(state)]
                )
    weights = learner.weights(*state.T)
    return TextClassifier(features, np.flatnonzero(weights), weights[weights != 0])


def _sample_labels(labels: DataFrame, limit: int) -> DataFrame:
    parsed = labels.toDF("id", "label").withColumn(
        "label", col("label").try_cast("double")
    )
    deduped = (
        parsed.filter("id IS NOT NULL AND label IN (0, 1)")
        .groupBy("id")
        .agg(F.max("label").alias("label"))
    )
    unit_hash = xxhash64("id") / 2.0**64 + 0.5
    # Downsample first, so that the final sort sees on the order of `limit` rows however many labels there are.
    return (
        deduped.filter(unit_hash * deduped.count() <= 2 * limit)
        .orderBy(unit_hash, "id")
        .limit(limit)
    )


def _feature_values(offsets: np.ndarray) -> np.ndarray:
    values = np.repeat((np.diff(offsets) + _DAMPING) ** -0.5, np.diff(offsets))
    values[offsets[1:] - 1] = _INTERCEPT_VALUE
    return values


def _pack_examples(features: NgramHasher, texts: pa.Array, labels: pa.Array) -> list:
    """Pack a batch of examples into one row, with the coordinates delta-encoded and split into byte planes.

    A text's coordinates are sorted, so the deltas are small and their high bytes compress well.
    """
    coordinates, _, offsets = features.vectors(texts)
    byte_planes = (
        np.diff(coordinates, prepend=0).astype("<u4").view(np.uint8).reshape(-1, 4).T
    )
    return [
        [labels.to_numpy()],
        [offsets],
        [pa.compress(byte_planes.tobytes(), _CODEC, asbytes=True)],
    ]


def _unpack_examples(
    row: pa.StructScalar,
) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """Yield the coordinates, values and label of each example in a packed row.

    Decoding the negative delta between two texts relies on uint32 wraparound.
    """
    offsets = row["offsets"].values.to_numpy()
    byte_planes = np.frombuffer(
        pa.decompress(row["steps"].as_buffer(), 4 * offsets[-1], _CODEC), np.uint8
    ).reshape(4, -1)
    coordinates = (
        np.column_stack(byte_planes)
        .view("<u4")
        .cumsum(dtype=np.uint32)
        .astype(np.int64)
    )
    values = _feature_values(offsets)
    for (start, end), label in zip(pairwise(offsets.tolist()), row["labels"].as_py()):
        yield coordinates[start:end], values[start:end], label


def _train_shard(
    batches: Iterator[pa.RecordBatch], learner: FtrlConfig, shared: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Train on a shard for one epoch and yield the sparse state deltas, one row per block of coordinates."""
    state = shared.value.copy()
    for batch in batches:
        for row in batch.to_struct_array():
            for example in _unpack_examples(row):
                learner.update(state, *example)
    state -= shared.value
    if len(changed := np.flatnonzero(state.any(axis=1))):
        offsets = np.searchsorted(
            changed,
            np.arange(0, len(state) + COORDINATES_PER_BLOCK, COORDINATES_PER_BLOCK),
        )
        yield pa.record_batch(
            {
                "block": np.arange(len(offsets) - 1, dtype=np.int32),
                "places": to_list_array(
                    (changed % COORDINATES_PER_BLOCK).astype(np.int32), offsets
                ),
                "changes": to_list_array(state[changed].ravel(), 2 * offsets),
            }
        )


def _average_block(shards: pa.Table) -> pa.Table:
    indices, deltas = (
        pc.list_flatten(shards[name]).to_numpy() for name in ("places", "changes")
    )
    total = np.bincount(
        (2 * indices[:, None] + (0, 1)).ravel(), deltas, 2 * COORDINATES_PER_BLOCK
    )
    return pa.table(
        {
            "block": shards["block"][:1],
            "change": [(total / len(shards)).astype(np.float32)],
        }
    )


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)
