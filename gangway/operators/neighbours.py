"""Exact k-nearest-neighbour estimates of a missing value, without an all-pairs comparison.

A row's coordinates are a few low-cardinality columns, whose combinations are called cells, and one high-cardinality
axis. The distance between two rows is the mean squared difference over the coordinates present in both, rounded to eight
decimals; ties go to the lower key. Rows that have the value are donors, and points where it is missing are queries.

1. Rows at the same point are deduplicated to one query and at most ``k`` donors before the first shuffle.
2. Points are ranked along the axis and partitioned into blocks of bounded size. Each block also receives copies of
   every cell's few donors just beyond its boundaries, so each of its queries finds its true ``k``-th distance.
3. Within a block, a query binary-searches its own cell, then only the cells that can still improve on that distance.
4. In dense regions, donors tied at that distance may extend into other blocks. The query is then also searched against
   the block where the ties end, along with the lowest-key donors of the intermediate blocks.

The result is exact for any input. With few cells the cost is close to linear, regardless of how many donors tie.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    col,
    collect_list,
    explode,
    flatten,
    isnotnull,
    lit,
    row_number,
    sequence,
    sort_array,
    struct,
    try_divide,
)

from gangway.functions.columns import as_column
from gangway.functions.numeric import nan_to_null
from gangway.operators.frames import union_all
from gangway.operators.ordering import (
    BLOCK_COLUMN,
    Blocks,
    replicate_boundary_rows,
    running_totals,
)
from gangway.runtime import checkpoint, checkpoint_with_sums

DISTANCE_DECIMALS = 8
# Each block is searched in memory, so its size is capped regardless of the cluster configuration.
POINTS_PER_BLOCK = 100_000
# Block ID for queries with a null axis value.
_NULL_AXIS_BLOCK = -1


def find_nearest_donors(
    df: DataFrame, key: str, target: str, cells: Sequence[str], axis: str, k: int = 5
) -> DataFrame:
    """Return one ``(*cells, axis, estimate, donor_ids)`` row per distinct point where ``target`` is missing.

    ``donor_ids`` lists the keys of up to ``k`` donors, nearest first, and ``estimate`` is the mean of their values.
    """
    if k < 1 or not cells:
        raise ValueError("the search needs at least one neighbour and one cell column")
    cell_cols = [f"cell_{i}" for i in range(len(cells))]
    rows = df.select(as_column(key), *map(nan_to_null, [*cells, axis, target])).toDF(
        "key", *cell_cols, "axis", "value"
    )
    is_donor = col("value").isNotNull()
    # Spark's prefix sort compares the first column without reading the rows, so put the highest-cardinality one first.
    deduplicated = (
        _limit_per_group(rows, ["axis", *cell_cols, is_donor], k)
        .where(is_donor | (col("_rank") == 1))
        .drop("_rank")
    )
    points, sums = checkpoint_with_sums(
        deduplicated, on_axis=isnotnull("axis").cast("int")
    )
    last_block = max(sums["on_axis"] - 1, 0) // POINTS_PER_BLOCK

    donor_type = f"struct<distance: double, key: {rows.schema['key'].dataType.simpleString()}, value: double>"
    schema = (
        "".join(f"{name} double, " for name in (*cell_cols, "axis"))
        + f"nearest array<{donor_type}>, ends array<double>"
    )

    def search_blocks(blocks: GroupedData, with_ends: bool = False) -> DataFrame:
        return blocks.applyInArrow(
            lambda block: _search(block, cell_cols, k, with_ends), schema
        )

    block_points = _assign_blocks(points.where("axis IS NOT NULL"), sums["on_axis"])
    neighbours = search_blocks(
        _replicate_boundary_donors(
            points, block_points, cell_cols, k, last_block
        ).groupBy(BLOCK_COLUMN),
        with_ends=last_block > 0,
    )
    if last_block:
        neighbours, sums = checkpoint_with_sums(neighbours, ends=F.size("ends"))
        if sums["ends"]:
            tie_break_results = search_blocks(
                _build_tie_break_requests(
                    neighbours, block_points, cell_cols, k
                ).groupBy("home", BLOCK_COLUMN)
            )
            top_k = F.slice(
                sort_array(array_distinct(flatten(collect_list("nearest")))), 1, k
            )
            neighbours = (
                neighbours.unionByName(tie_break_results)
                .groupBy(*cell_cols, "axis")
                .agg(top_k.alias("nearest"))
            )
    total = aggregate("nearest.value", lit(0.0), lambda acc, value: acc + value)
    estimates = neighbours.select(
        *cell_cols, "axis", try_divide(total, F.size("nearest")), "nearest.key"
    )
    return estimates.toDF(*cells, axis, "estimate", "donor_ids")


def _limit_per_group(rows: DataFrame, by: Sequence, k: int) -> DataFrame:
    """Keep the ``k`` lowest keys per group. Spark also limits map-side, so a group shuffles at most ``k`` rows per task."""
    return rows.withColumn(
        "_rank", row_number().over(Window.partitionBy(*by).orderBy("key"))
    ).where(f"_rank <= {k}")


def _assign_blocks(on_axis: DataFrame, count: int) -> DataFrame:
    """Assign each point to a block by rank, so that even the densest ranges of the axis can be split."""
    if count <= POINTS_PER_BLOCK:
        return on_axis.withColumn(BLOCK_COLUMN, lit(0))
    ranges = Blocks.fit(on_axis, "axis", rows=count)
    ranked = running_totals(
        on_axis.withColumn("one", lit(1)), [], ["axis", "key"], ["one"], ranges
    )
    return checkpoint(
        ranked.selectExpr(
            *on_axis.columns,
            f"int((one_so_far - 1) DIV {POINTS_PER_BLOCK}) AS {BLOCK_COLUMN}",
        )
    )


def _replicate_boundary_donors(
    points: DataFrame,
    block_points: DataFrame,
    cell: Sequence[str],
    k: int,
    last_block: int,
) -> DataFrame:
    """Assign each query to one block, and replicate each donor to every block where it may set a ``k``-th distance."""
    donors = points.where("value IS NOT NULL")
    dfs = [
        block_points,
        # A donor with a null axis value is equidistant from every axis position, so every block needs it.
        donors.where("axis IS NULL").withColumn(
            BLOCK_COLUMN, explode(sequence(lit(0), lit(last_block)))
        ),
        # For a query with a null axis value, all donors in a cell tie, so only the lowest keys matter.
        points.where("value IS NULL AND axis IS NULL").withColumn(
            BLOCK_COLUMN, lit(_NULL_AXIS_BLOCK)
        ),
        _limit_per_group(donors, cell, k)
        .drop("axis", "_rank")
        .withColumn(BLOCK_COLUMN, lit(_NULL_AXIS_BLOCK)),
    ]
    if last_block:
        # The nearest k positions supply k donors, and one more shows whether ties extend further.
        dfs.append(
            replicate_boundary_rows(
                block_points.where("value IS NOT NULL"), cell, "axis", k + 1, last_block
            )
        )
    return union_all(dfs)


def _build_tie_break_requests(
    neighbours: DataFrame, block_points: DataFrame, cell: Sequence[str], k: int
) -> DataFrame:
    """Return, per ``home`` and target block, the queries whose ties end there and the donors left to compare."""
    point = struct(*cell, "axis").alias("point")
    query_blocks = block_points.where("value IS NULL").select(
        point, col(BLOCK_COLUMN).alias("home")
    )
    tie_ends = neighbours.select(point, explode("ends").alias("position")).join(
        query_blocks, "point"
    )
    block_starts = (
        block_points.where(col(BLOCK_COLUMN) > 0)
        .groupBy(BLOCK_COLUMN)
        .agg(F.min("axis").alias("position"))
        .drop(BLOCK_COLUMN)
    )
    boundaries = checkpoint(
        union_all(
            [block_starts.withColumn("cut", lit(1)), tie_ends.withColumn("cut", lit(0))]
        )
    )
    ranked_boundaries = running_totals(
        boundaries,
        [],
        ["position", -col("cut")],
        ["cut"],
        Blocks.fit(boundaries, "position"),
    )
    cross_block_queries = ranked_boundaries.select(
        "point.*", "home", col("cut_so_far").cast("int").alias(BLOCK_COLUMN)
    ).where(f"home != {BLOCK_COLUMN}")
    cross_block_queries = checkpoint(cross_block_queries.distinct())

    block_pairs = cross_block_queries.select("home", BLOCK_COLUMN).distinct()
    donors = block_points.where("value IS NOT NULL")
    intermediate_blocks = block_pairs.withColumn(
        "passed", explode(sequence("home", BLOCK_COLUMN))
    ).where(f"passed NOT IN (home, {BLOCK_COLUMN})")
    lowest_key_donors = _limit_per_group(
        donors, [BLOCK_COLUMN, *cell], k
    ).withColumnRenamed(BLOCK_COLUMN, "passed")
    intermediate_donors = _limit_per_group(
        intermediate_blocks.join(lowest_key_donors, "passed"),
        ["home", BLOCK_COLUMN, *cell],
        k,
    ).drop("passed", "_rank")
    return union_all(
        [
            cross_block_queries,
            block_pairs.join(donors, BLOCK_COLUMN),
            intermediate_donors,
        ]
    )


def _search(block: pa.Table, cell: Sequence[str], k: int, with_ends: bool) -> pa.Table:
    """Return each query in a block with its ``nearest`` donors and, optionally, the ``ends`` of unresolved ties."""
    queries = block.filter(pc.is_null(block["value"])).select([*cell, "axis"])
    donors = block.filter(pc.is_valid(block["value"])).sort_by("key")
    candidates = _NeighbourCandidates(
        queries.to_pandas(), donors.select(queries.column_names).to_pandas(), k
    )
    nearest = candidates.fill()

    found_mask = nearest >= 0
    neighbours = (
        donors.select(["key", "value"])
        .take(nearest[found_mask])
        .add_column(0, "distance", [candidates.distance[found_mask]])
    )
    entries = pa.StructArray.from_arrays(
        [column.combine_chunks() for column in neighbours.columns],
        neighbours.column_names,
    )
    query_idx, ends = (
        candidates.open_ends() if with_ends else (np.empty(0, int), np.empty(0))
    )
    nearest_by_query = pa.ListArray.from_arrays(
        np.append(0, found_mask.sum(axis=1).cumsum()), entries
    )
    ends = pa.ListArray.from_arrays(
        np.searchsorted(query_idx, np.arange(len(queries) + 1)), ends
    )
    return queries.append_column("nearest", nearest_by_query).append_column(
        "ends", ends
    )


def _factorize_cells(points: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct cells and each point's cell index."""
    coordinates = points.drop(columns="axis")
    cell_idx = (
        coordinates.groupby(list(coordinates), dropna=False, sort=False)
        .ngroup()
        .to_numpy()
    )
    return coordinates.drop_duplicates().to_numpy(), cell_idx


class _NeighbourCandidates:
    """The current top-k donors for each query in ``questions``. Donors are indexed in key order, which breaks ties."""

    def __init__(self, queries: pd.DataFrame, donors: pd.DataFrame, k: int) -> None:
        self.k = k
        # One row per coordinate; the last is the axis.
        self.questions, self.donors = (
            np.ascontiguousarray(points.to_numpy().T) for points in (queries, donors)
        )
        self.question_cells, self.question_home = _factorize_cells(queries)
        self.donor_cells, cell_idx = _factorize_cells(donors)
        # Donor indices for each cell, sorted by axis value.
        self.members = np.split(
            np.lexsort((self.donors[-1], cell_idx)),
            np.cumsum(np.bincount(cell_idx))[:-1],
        )
        self.nearest = np.full((len(queries), k), -1)
        self.distance = np.full((len(queries), k), np.inf)

    def fill(self) -> np.ndarray:
        """Search all cells that cannot be pruned and return each query's donors, nearest first, padded with -1."""
        largest_first = sorted(
            zip(self.donor_cells, self.members), key=lambda pair: -len(pair[1])
        )
        for same_cell in (True, False):
            for cell, donors in largest_first:
                squared_diffs = (self.question_cells - cell) ** 2
                sum_squares = np.nansum(squared_diffs, axis=1)
                num_shared = np.isfinite(squared_diffs).sum(axis=1)
                lower_bound = np.where(
                    (sum_squares == 0) == same_cell,
                    sum_squares / (num_shared + 1),
                    np.nan,
                ).round(DISTANCE_DECIMALS)
                query_idx = np.flatnonzero(
                    lower_bound[self.question_home] <= self.distance[:, -1]
                )
                if len(query_idx):
                    self._search_cell(query_idx, donors)
        return self.nearest

    def open_ends(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted queries for which a cell's outermost local donor still ties, and where those ties end.

        Rounding makes an endpoint inexact, so two axis positions are returned: one just inside and one just outside.
        """
        queries = [np.empty(0, int)]
        ends = [np.empty(0)]
        axis = self.questions[-1]
        for cell, donors in zip(self.donor_cells, self.members):
            sorted_donors = donors[~np.isnan(self.donors[-1, donors])]
            for direction, scan_order in (
                ((1, sorted_donors), (-1, sorted_donors[::-1]))
                if len(sorted_donors) > self.k
                else ()
            ):
                query_idx = np.flatnonzero(
                    direction * (self.donors[-1, scan_order[-self.k - 1]] - axis) >= 0
                )
                query_idx = query_idx[
                    self._measure(query_idx, np.full(len(query_idx), scan_order[-1]))
                    <= self.distance[query_idx, -1]
                ]
                squared_diffs = (self.questions[:-1, query_idx].T - cell) ** 2
                num_shared = np.isfinite(squared_diffs).sum(axis=1) + 1
                limit = (
                    self.distance[query_idx, -1] + 0.5 * 10.0**-DISTANCE_DECIMALS
                ) * num_shared
                for tolerance_factor in (1 - 1e-14, 1 + 1e-14):
                    end = axis[query_idx] + direction * np.sqrt(
                        np.maximum(
                            limit * tolerance_factor - np.nansum(squared_diffs, axis=1),
                            0,
                        )
                    )
                    queries.append(query_idx)
                    ends.append(
                        np.nextafter(end, direction * (tolerance_factor - 1) * np.inf)
                    )
        order = np.argsort(np.concatenate(queries))
        return np.concatenate(queries)[order], np.concatenate(ends)[order]

    def _search_cell(self, query_idx: np.ndarray, donors: np.ndarray) -> None:
        """Add candidates from a cell's sorted donors: those with a null axis, the ``k`` nearest on each side, and ties."""
        sorted_donors, null_axis_donors = np.split(
            donors, [np.count_nonzero(~np.isnan(self.donors[-1, donors]))]
        )
        insertion_idx = np.searchsorted(
            self.donors[-1, sorted_donors], self.questions[-1, query_idx]
        )
        candidate_idx = insertion_idx[:, None] + np.arange(-self.k, self.k)
        in_bounds = (candidate_idx >= 0) & (candidate_idx < len(sorted_donors))
        self._offer(
            np.concatenate(
                [
                    np.repeat(query_idx, in_bounds.sum(axis=1)),
                    np.repeat(query_idx, len(null_axis_donors)),
                ]
            ),
            np.concatenate(
                [
                    sorted_donors[candidate_idx[in_bounds]],
                    np.tile(null_axis_donors, len(query_idx)),
                ]
            ),
        )
        if len(sorted_donors) > self.k:
            self._offer_ties(query_idx, sorted_donors, insertion_idx + self.k)
            self._offer_ties(
                query_idx,
                sorted_donors[::-1],
                len(sorted_donors) - insertion_idx + self.k,
            )

    def _offer_ties(
        self, query_idx: np.ndarray, line: np.ndarray, start: np.ndarray
    ) -> None:
        """Add the lowest-index donors in ``line``, from ``start`` onward, that are within a query's ``k``-th distance.

        The run of ties can be very long, so its length is found by binary search. It is then split into segments with
        power-of-two sizes, and only the ``k`` lowest indices in each segment become candidates.
        """

        def is_tied(question: np.ndarray, index: np.ndarray) -> np.ndarray:
            distance = self._measure(question, line.take(index, mode="clip"))
            return (index < len(line)) & (distance <= self.distance[question, -1])

        tie_mask = is_tied(query_idx, start)
        if not tie_mask.any():
            return
        query_idx = query_idx[tie_mask]
        start = start[tie_mask]
        run_length = np.ones(tie_mask.sum(), np.intp)
        for power in reversed(range(len(line).bit_length())):
            run_length += 2**power * is_tied(
                query_idx, start + run_length - 1 + 2**power
            )

        segment_top_k, size = line[:, None], 1
        while size <= run_length.max():
            active_idx = np.flatnonzero(run_length & size)
            self._offer(
                np.repeat(query_idx[active_idx], segment_top_k.shape[1]),
                segment_top_k[
                    start[active_idx] + run_length[active_idx] % size
                ].ravel(),
            )
            segment_top_k = np.sort(
                np.hstack([segment_top_k[:-size], segment_top_k[size:]])
            )[:, : self.k]
            size = 2 * size

    def _offer(self, question: np.ndarray, donor: np.ndarray) -> None:
        """Merge candidate (query, donor) pairs into the top-k lists."""
        distance = self._measure(question, donor)
        is_candidate = distance <= self.distance[question, -1]
        affected_queries = np.unique(question[is_candidate])
        question = np.concatenate(
            [np.repeat(affected_queries, self.k), question[is_candidate]]
        )
        donor = np.concatenate(
            [self.nearest[affected_queries].ravel(), donor[is_candidate]]
        )
        distance = np.concatenate(
            [self.distance[affected_queries].ravel(), distance[is_candidate]]
        )
        order = np.lexsort((donor, distance, question))
        top_k = order[
            np.searchsorted(question[order], affected_queries)[:, None]
            + np.arange(self.k)
        ]
        self.nearest[affected_queries], self.distance[affected_queries] = (
            donor[top_k],
            distance[top_k],
        )

    def _measure(self, question: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Compute each (query, donor) distance. Pairs with no shared coordinate get NaN and are never selected."""
        squared_diffs = (
            self.questions.take(question, axis=1) - self.donors.take(donor, axis=1)
        ) ** 2
        with np.errstate(invalid="ignore"):
            return (
                np.nansum(squared_diffs, axis=0)
                / (~np.isnan(squared_diffs)).sum(axis=0)
            ).round(DISTANCE_DECIMALS)
