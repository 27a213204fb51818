"""Sharded training data for multi-pass algorithms, with tree aggregation of per-shard vectors."""

import math
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import ArrayType

from gangway.functions.columns import as_column
from gangway.models.network import add_bias_column
from gangway.operators.feature_encoder import FEATURES
from gangway.operators.folds import FOLD
from gangway.runtime import checkpoint

# Optional column that distinguishes multiple encodings of the same rows.
VIEW = "view"

# The shard count depends on data size, not cluster size, so the same rows produce the same model on any cluster.
MIN_SHARDS = 8
ROWS_PER_SHARD = 100_000
ROWS_PER_SEGMENT = 10_000
# Maximum vectors per key sent to any task or collected to the driver. Must be a power of two; see ``_pairwise_sum``.
FAN_IN = 64
# A task may process several shards, since launching it and sending its sums costs about half as much as one shard.
SHARDS_PER_TASK = range(1, 17)
TASK_OVERHEAD = 0.5

# Chunks are compressed once and decompressed every round. This LZ4 level is slow to write but compact and fast to read.
_CODEC, _CODEC_LEVEL = "lz4_raw", 4
_CHUNK_SCHEMA = pa.schema(
    {
        **dict.fromkeys([VIEW, FOLD, "positives", "rows", "width"], pa.int32()),
        "packed": pa.binary(),
    }
)
_VECTOR_SCHEMA = pa.schema(
    [("key", pa.int32()), ("shard", pa.int64()), ("vector", pa.binary())]
)


class Chunk(NamedTuple):
    """The rows of one view and fold within a shard segment, stored as a single compressed float32 buffer.

    This avoids per-row conversion on each pass, and sparse indicator features take almost no memory.
    """

    view: int
    fold: int
    positives: int
    rows: int
    width: int
    packed: bytes

    def unpack(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the labels and the feature matrix."""
        labels, inputs = self.unpack_inputs()
        return labels, inputs[:, :-1]

    def unpack_inputs(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the labels and the features with their bias column, which is stored to avoid a copy every round."""
        values = np.frombuffer(
            pa.decompress(self.packed, 4 * self.rows * (2 + self.width), _CODEC),
            np.float32,
        )
        return values[: self.rows], values[self.rows :].reshape(
            self.rows, self.width + 1
        )


def to_feature_matrix(column: pa.Array) -> np.ndarray:
    """Convert an Arrow column of equal-length lists to a network input matrix, replacing null features with 0.

    Robust scaling does not bound outliers: a group size can grow with the table and would dominate all other inputs.
    Applying ``arcsinh`` leaves small values nearly unchanged and scales large ones logarithmically.
    """
    values = column.flatten().to_numpy(zero_copy_only=False)
    # Skip ``nan_to_num`` when possible: it costs a copy and several passes, and encoded features are usually finite.
    return np.arcsinh(
        values if np.isfinite(values).all() else np.nan_to_num(values)
    ).reshape(len(column), -1)


@dataclass(frozen=True)
class ShardedDataset:
    """Labelled rows, shuffled into evenly sized partitions and packed as matrices.

    ``stored`` is a checkpoint of the chunks and their row keys that survives executor loss; ``chunks`` caches them
    without keys, with ``per_task`` consecutive shards per partition. ``widths`` maps each view to its feature count,
    and ``sizes`` maps each ``(view, fold)`` to its row counts for labels 0 and 1.
    """

    stored: DataFrame
    chunks: DataFrame
    count: int
    widths: dict[int, int]
    sizes: dict[tuple[int, int], tuple[int, int]]
    per_task: int = 1

    @property
    def folds(self) -> set[int]:
        """The non-empty folds."""
        return {fold for _, fold in self.sizes}

    def class_sizes(self, view: int, outside: int | None) -> dict[int, int]:
        """Return the row count for each label present in ``view``, excluding the fold given by ``outside``."""
        counts = [
            sizes
            for (view_id, fold), sizes in self.sizes.items()
            if view_id == view and fold != outside
        ]
        return {
            label: total for label, total in enumerate(map(sum, zip(*counts))) if total
        }

    def sum(
        self, map_fn: Callable[[int, Iterator[Chunk]], Iterable[np.ndarray]]
    ) -> list[np.ndarray]:
        """Run ``map_fn(shard, chunks)`` on every shard and sum the returned vectors across shards, by position.

        The reduction tree is fixed, so the result does not depend on task retries or cluster size.
        """
        count, shards_per_task = self.count, self.per_task

        def get_shard_ids(partition_id: int) -> range:
            return range(
                partition_id * shards_per_task,
                min((partition_id + 1) * shards_per_task, count),
            )

        def aggregate_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            shard_ids = get_shard_ids(TaskContext.get().partitionId())
            vectors_by_shard = {
                shard: list(map_fn(shard, chunks))
                for shard, chunks in _iter_shards(batches, shard_ids)
            }
            for subtree in _split_into_subtrees(shard_ids):
                for key in range(len(vectors_by_shard[subtree.start])):
                    total = _pairwise_sum(
                        {
                            shard: vectors_by_shard[shard][key].astype(np.float64)
                            for shard in subtree
                        }
                    )
                    yield _vector_row(key, subtree.start, total)

        def merge_partials(group: pa.Table) -> pa.Table:
            return pa.table(
                _vector_row(
                    group["key"][0].as_py(),
                    group["parent"][0].as_py(),
                    _sum_shard_vectors(group),
                )
            )

        schema = from_arrow_schema(_VECTOR_SCHEMA)
        partials_df = self.chunks.mapInArrow(aggregate_partition, schema)
        num_nodes = count
        num_partials = sum(
            len(_split_into_subtrees(get_shard_ids(task)))
            for task in range(math.ceil(count / shards_per_task))
        )
        while num_partials > FAN_IN:
            grouped = partials_df.withColumn(
                "parent", expr(f"shard DIV {FAN_IN}")
            ).groupBy("key", "parent")
            partials_df = grouped.applyInArrow(merge_partials, schema)
            num_partials = num_nodes = math.ceil(num_nodes / FAN_IN)
        partials = partials_df.toArrow()
        return [
            _sum_shard_vectors(partials.filter(pc.equal(partials["key"], key)))
            for key in range(len(partials["key"].unique()))
        ]

    def score(
        self,
        predict_proba: Callable[[int, np.ndarray], np.ndarray],
        fold: int | None = None,
    ) -> DataFrame:
        """Return ``(key, fold, label, probability)`` for all rows or one fold, using ``predict_proba(fold, features)``."""

        def score_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for chunk, keys in zip(_iter_chunks([batch]), batch["keys"]):
                    labels, features = chunk.unpack()
                    columns = {
                        "key": keys.values,
                        FOLD: np.full(chunk.rows, chunk.fold, np.int32),
                        "label": labels,
                    }
                    yield pa.record_batch(
                        {**columns, "probability": predict_proba(chunk.fold, features)}
                    )

        key_type = self.stored.schema["keys"].dataType.elementType.simpleString()
        input_df = self.stored if fold is None else self.stored.where(col(FOLD) == fold)
        scored_df = input_df.mapInArrow(
            score_partition,
            f"key {key_type}, {FOLD} int, label float, probability double",
        )
        return scored_df.withColumn("label", col("label").cast("int"))

    def expand(
        self,
        map_fn: Callable[[Iterator[Chunk]], Iterator[pa.RecordBatch]],
        schema: str,
        max_tasks: int,
    ) -> DataFrame:
        """Flat-map all chunks to rows with ``map_fn``, using at most ``max_tasks`` tasks that each process whole shards."""
        return self.chunks.coalesce(max_tasks).mapInArrow(
            lambda batches: map_fn(_iter_chunks(batches)), schema
        )

    def first_features(self, num_chunks: int) -> np.ndarray:
        """Return the feature matrix of the first ``num_chunks`` chunks, each with at most ``ROWS_PER_SEGMENT`` rows."""
        return np.vstack(
            [
                Chunk(*row).unpack()[1]
                for row in self.chunks.select(*Chunk._fields).take(num_chunks)
            ]
        )


@contextmanager
def sharded(
    df: DataFrame, key: str, label: str, seed: int, rows_per_shard: int = ROWS_PER_SHARD
) -> Iterator[ShardedDataset]:
    """Shard the labelled rows of ``df`` and keep them cached until the context exits."""
    labelled_df = df.where(as_column(label).isNotNull())
    row_count, invalid_count = labelled_df.agg(
        F.count("*"), count_if(~as_column(label).isin(0, 1))
    ).first()
    if not row_count:
        raise ValueError("there are no labelled rows to train on")
    if invalid_count:
        raise ValueError(
            f"{label} must be 0 or 1, but is something else in {invalid_count} rows"
        )
    count = MIN_SHARDS * math.ceil(row_count / (MIN_SHARDS * rows_per_shard))
    selected_df = labelled_df.withColumns(
        {name: lit(0) for name in (VIEW, FOLD) if name not in df.columns}
    ).select(
        xxhash64(as_column(key), lit(seed)).alias("draw"),
        as_column(key).alias("key"),
        VIEW,
        coalesce(FOLD, lit(0)).alias(FOLD),
        as_column(label).alias("label"),
        col(FEATURES).cast("array<float>"),
    )
    shuffled_df = (
        selected_df.repartition(count, "draw")
        .sortWithinPartitions(VIEW, "draw")
        .drop("draw")
    )
    schema = from_arrow_schema(_CHUNK_SCHEMA).add(
        "keys", ArrayType(selected_df.schema["key"].dataType)
    )
    position_columns = {
        "shard": spark_partition_id(),
        "place": monotonically_increasing_id(),
    }
    checkpointed_df = checkpoint(
        shuffled_df.mapInArrow(_pack_chunks, schema).withColumns(position_columns)
    )
    chunks_df = checkpointed_df.drop("keys")
    shards_per_task = _shards_per_task(
        count, df.sparkSession.sparkContext.defaultParallelism
    )
    if shards_per_task > 1:
        repartitioned_df = chunks_df.repartitionById(
            math.ceil(count / shards_per_task),
            expr(f"int(shard DIV {shards_per_task})"),
        )
        chunks_df = repartitioned_df.sortWithinPartitions("place")
    chunks_df = chunks_df.drop("place").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        stats = (
            chunks_df.groupBy(VIEW, FOLD, "width").sum("rows", "positives").collect()
        )
        sizes = {
            (view, fold): (total - positives, positives)
            for view, fold, _, total, positives in stats
        }
        yield ShardedDataset(
            checkpointed_df,
            chunks_df,
            count,
            {row[VIEW]: row.width for row in stats},
            sizes,
            shards_per_task,
        )
    finally:
        chunks_df.unpersist()


def _shards_per_task(count: int, num_cores: int) -> int:
    """Return the number of shards per task that minimises the estimated runtime of one pass."""
    return min(
        SHARDS_PER_TASK,
        key=lambda size: math.ceil(count / (size * num_cores)) * (size + TASK_OVERHEAD),
    )


def _pack_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    codec = pa.Codec(_CODEC, _CODEC_LEVEL)
    segments = (
        segment
        for batch in batches
        for segment in pa.table(batch).to_batches(ROWS_PER_SEGMENT)
    )
    for segment in segments:
        chunks, keys = [], []
        for (view, fold), row_indices in (
            segment.select([VIEW, FOLD])
            .to_pandas()
            .groupby([VIEW, FOLD])
            .indices.items()
        ):
            # Views may have different feature counts, so build a separate matrix for each.
            rows = segment.take(row_indices)
            labels = rows["label"].to_numpy()
            features = to_feature_matrix(rows[FEATURES])
            values = np.concatenate(
                [labels, add_bias_column(features).ravel()], dtype=np.float32
            )
            compressed = codec.compress(values, asbytes=True)
            chunks.append(
                Chunk(view, fold, int(labels.sum()), *features.shape, compressed)
            )
            keys.append(rows["key"])
        keys_by_chunk = pa.ListArray.from_arrays(
            np.cumsum([0, *map(len, keys)]), pa.concat_arrays(keys)
        )
        yield pa.record_batch(list(zip(*chunks)), schema=_CHUNK_SCHEMA).append_column(
            "keys", keys_by_chunk
        )


def _iter_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[Chunk]:
    return (
        Chunk(**fields)
        for batch in batches
        for fields in batch.select(Chunk._fields).to_pylist()
    )


def _iter_shards(
    batches: Iterable[pa.RecordBatch], shard_ids: range
) -> Iterator[tuple[int, Iterator[Chunk]]]:
    """Yield ``(shard, chunks)`` for every shard ID, including empty shards. The batches must be sorted by shard."""
    keyed_chunks = (
        pair
        for batch in batches
        for pair in zip(batch["shard"].to_pylist(), _iter_chunks([batch]))
    )
    groups = groupby(keyed_chunks, itemgetter(0))
    group_shard, pairs = next(groups, (None, ()))
    for shard in shard_ids:
        yield shard, map(itemgetter(1), pairs if shard == group_shard else ())
        if shard == group_shard:
            group_shard, pairs = next(groups, (None, ()))


def _vector_row(key: int, shard: int, vector: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        [[key], [shard], [vector.astype(np.float64).tobytes()]], schema=_VECTOR_SCHEMA
    )


def _split_into_subtrees(shard_ids: range) -> list[range]:
    """Split the shards into the fewest complete reduction subtrees: power-of-two ranges aligned to their size."""
    subtrees, start = [], shard_ids.start
    while start < shard_ids.stop:
        size = 1
        while start % (2 * size) == 0 and start + 2 * size <= shard_ids.stop:
            size *= 2
        subtrees.append(range(start, start + size))
        start += size
    return subtrees


def _sum_shard_vectors(vectors: pa.Table) -> np.ndarray:
    pairs = zip(vectors["shard"].to_pylist(), vectors["vector"])
    return _pairwise_sum(
        {shard: np.frombuffer(vector.as_buffer()) for shard, vector in pairs}
    )


def _pairwise_sum(vectors_by_index: dict[int, np.ndarray]) -> np.ndarray:
    """Sum the vectors pairwise. Rounding is identical if a complete subtree is passed pre-summed at its first index."""
    while len(vectors_by_index) > 1:
        parents = {}
        for idx, vector in vectors_by_index.items():
            parents[idx // 2] = (
                parents[idx // 2] + vector if idx // 2 in parents else vector
            )
        vectors_by_index = parents
    (total,) = vectors_by_index.values()
    return total
