"""A fixed-size, exactly mergeable per-class histogram of numeric features.

Each feature is split into approximately equal-frequency cells. A cell counts all its rows by class, and tracks separate
counts for its smallest distinct values to capture the feature's local distribution. A value that is among a cell's
smallest globally is also among the smallest in every partition that contains it, so those counts merge losslessly.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    dense_rank,
    percentile_approx,
    when,
)

from gangway.functions.columns import NamedColumns, as_column, resolve_named_columns
from gangway.functions.numeric import finite_or_null, double_array_literal
from gangway.runtime import coalesce_for_sketch

# Number of Arrow batches added per sketch update, to amortize the cost of re-sorting the tracked values.
BATCHES_PER_STEP = 16

_SCHEMA = "feature bigint, cell bigint, label bigint, value double, n bigint"


@dataclass(frozen=True)
class ClassSketch:
    """A sketch with ``cells`` cells per feature, each tracking up to ``kept_values`` distinct values individually."""

    cells: int = 256
    kept_values: int = 256

    def __post_init__(self) -> None:
        if min(self.cells, self.kept_values) < 2:
            raise ValueError(
                "a sketch needs at least two cells, and two values in each"
            )

    def of(self, df: DataFrame, features: NamedColumns, label: str) -> DataFrame:
        """Compute the row count ``n`` per ``feature`` index, ``cell``, binary ``label`` and ``value``, in two scans.

        A cell's untracked values are aggregated under a null ``value``. Missing values, infinite values and null labels
        are excluded. Each task's shuffle output is bounded by the maximum result size, regardless of input cardinality.
        """
        feature_cols = [
            finite_or_null(column).alias(f"_{i}")
            for i, column in enumerate(resolve_named_columns(features).values())
        ]
        labelled_df = coalesce_for_sketch(
            df.select((as_column(label) == 1).alias("label"), *feature_cols).filter(
                "label IS NOT NULL"
            )
        )
        fractions = double_array_literal([i / self.cells for i in range(1, self.cells)])
        quantiles_df = labelled_df.agg(
            *(
                percentile_approx(name, fractions, 4 * self.cells)
                for name in labelled_df.columns[1:]
            )
        )
        cuts = [np.unique(quantiles or []) for quantiles in quantiles_df.first()]

        partials_df = labelled_df.mapInArrow(
            partial(_sketch_partition, cuts, self.kept_values), _SCHEMA
        )
        value_rank = dense_rank().over(
            Window.partitionBy("feature", "cell").orderBy(asc_nulls_last("value"))
        )
        truncated_df = partials_df.withColumn(
            "value", when(value_rank <= self.kept_values, col("value"))
        )
        counts_df = truncated_df.groupBy("feature", "cell", "label", "value").agg(
            F.sum("n").alias("n")
        )
        return counts_df.withColumn("feature", col("feature").cast("int"))


class _FeatureSketch:
    """One feature's partition-local sketch. Cells are left-closed, so a very common value is its cell's smallest."""

    def __init__(self, cuts: np.ndarray, kept_values: int) -> None:
        self.cuts, self.kept_values = cuts, kept_values
        self.values = np.empty(0)
        self.counts = np.empty((0, 2), np.int64)
        self.beyond = np.zeros((len(cuts) + 1, 2), np.int64)

    def add(self, values: np.ndarray, labels: np.ndarray) -> None:
        is_present = ~np.isnan(values)
        distinct_values, inverse = np.unique(
            np.append(self.values, values[is_present]), return_inverse=True
        )
        old_indices, new_indices = np.split(inverse, [len(self.values)])
        counts = np.bincount(
            2 * new_indices + labels[is_present], minlength=2 * len(distinct_values)
        ).reshape(-1, 2)
        counts[old_indices] += self.counts
        cells = self.cuts.searchsorted(distinct_values, "right")
        is_tracked = (
            np.arange(len(cells)) - cells.searchsorted(cells) < self.kept_values
        )
        np.add.at(self.beyond, cells[~is_tracked], counts[~is_tracked])
        self.values, self.counts = distinct_values[is_tracked], counts[is_tracked]

    def rows(self, feature_index: int) -> pa.RecordBatch:
        cells = np.append(
            self.cuts.searchsorted(self.values, "right"), np.arange(len(self.beyond))
        )
        values = pa.concat_arrays(
            [pa.array(self.values), pa.nulls(len(self.beyond), pa.float64())]
        )
        indices, labels = np.nonzero(counts := np.vstack([self.counts, self.beyond]))
        columns = (
            np.full(len(indices), feature_index),
            cells[indices],
            labels,
            values.take(indices),
            counts[indices, labels],
        )
        return pa.record_batch(
            list(columns), names=["feature", "cell", "label", "value", "n"]
        )


def _sketch_partition(
    cuts: list[np.ndarray], kept: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    sketches = [_FeatureSketch(feature_cuts, kept) for feature_cuts in cuts]
    while batch_group := list(islice(batches, BATCHES_PER_STEP)):
        labels, *features = (
            column.to_numpy() for column in pa.Table.from_batches(batch_group).columns
        )
        for sketch, values in zip(sketches, features):
            sketch.add(values, labels)
    for feature_index, sketch in enumerate(sketches):
        yield sketch.rows(feature_index)
