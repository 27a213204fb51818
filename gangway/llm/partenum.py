"""Exact Jaccard similarity join of documents using PartEnum signatures (Arasu, Ganti and Kaushik, 2006).

Similar sets of about the same size differ in few shingles. For each size band, the shingle hash range is partitioned
into enough groups that at least one must contain almost no differences, and each group is split into a few parts.
A signature hashes a set's shingles in one subset of a group's parts, so similar sets always share a signature.
"""

import math
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    isnull,
    lit,
    sort_array,
    struct,
)

from gangway.functions.columns import as_column
from gangway.llm.batches import (
    to_list_array,
    flat_map_batches,
    sizes_to_offsets,
    ranges,
)
from gangway.llm.linking import SimilarityConfig, link_buckets
from gangway.llm.rows import (
    row_fingerprint,
    prefilter_rows,
    sanitize_text,
    unique_column_name,
)
from gangway.llm.words import ShingleSets, combine_hashes
from gangway.operators.components import with_component_root
from gangway.operators.frames import union_all
from gangway.operators.lookup import broadcast_if_small
from gangway.runtime import checkpoint
from gangway.scratch import ScratchFolder, scratch_space

# Wider bands need more signatures per set; narrower ones put more sets into two bands.
BAND_GROWTH = 1.4
MAX_SET_SIZE = 2**31
# Bands are independent, so they are processed in enough passes to limit each shuffle to this many signatures per shingle.
SIGNATURES_PER_PASS = 0.5


@dataclass(frozen=True)
class PartEnum:
    """Signature scheme that splits each group into ``parts`` parts, with one signature per way to omit ``omitted`` of them."""

    similarity: SimilarityConfig = SimilarityConfig()
    parts: int = 3
    omitted: int = 1

    def __post_init__(self) -> None:
        if not 0 <= self.omitted < self.parts:
            raise ValueError("a signature must cover at least one part")

    def band_tops(self) -> np.ndarray:
        """Return the maximum set size of each band. A set's larger matches fall in its own band or the next one."""
        numerator, denominator = self.similarity.ratio
        upper_bounds = [1]
        while upper_bounds[-1] < MAX_SET_SIZE * denominator // numerator:
            lower_bound = upper_bounds[-1] + 1
            upper_bounds.append(
                max(
                    int(lower_bound * BAND_GROWTH),
                    lower_bound * denominator // numerator,
                )
            )
        return np.array(upper_bounds)

    @property
    def turns(self) -> int:
        """Number of passes the bands are split across. A lower threshold needs more signatures, and so more passes."""
        threshold = self.similarity.threshold
        signatures_per_diff = math.comb(self.parts, self.omitted) / (self.omitted + 1)
        # The upper bounds of a set's bands sum to about 2.5 times its size.
        return max(
            1,
            math.ceil(
                2.5
                * 2
                * (1 - threshold)
                / (1 + threshold)
                * signatures_per_diff
                / SIGNATURES_PER_PASS
            ),
        )

    def signatures(
        self, sets: ShingleSets, pass_index: int | None = None
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]:
        """Return, per set and band, the set index, the band, the minimum signature overlap with any match, and the signatures.

        A matching pair collides in the band of its larger set. If ``pass_index`` is given, only the bands of that pass
        are included.
        """
        numerator, denominator = self.similarity.ratio
        upper_bounds = self.band_tops()
        non_empty = np.flatnonzero(sets.sizes)
        own_band, max_band = (
            np.searchsorted(upper_bounds, size)
            for size in (
                sets.sizes[non_empty],
                sets.sizes[non_empty] * denominator // numerator,
            )
        )
        set_index, band = np.append(
            non_empty, non_empty[max_band > own_band]
        ), np.append(own_band, max_band[max_band > own_band])
        if pass_index is not None:
            set_index, band = (
                values[band % self.turns == pass_index] for values in (set_index, band)
            )
        size = sets.sizes[set_index]
        upper_bound = upper_bounds[band]

        def max_hamming_distance(total_size: np.ndarray) -> np.ndarray:
            return total_size * (denominator - numerator) // (denominator + numerator)

        # Use 1/8 more groups than required so that even the band's largest sets can skip their most frequent signatures.
        num_groups = (
            max_hamming_distance(2 * upper_bound) * 9 // 8 // (self.omitted + 1) + 1
        )
        min_overlap = num_groups * (self.omitted + 1) - max_hamming_distance(
            size + np.minimum(upper_bound, size * denominator // numerator)
        )

        values = sets.values[ranges(sets.offsets[set_index], size)]
        part_offsets = sizes_to_offsets(num_groups * self.parts)
        part_index = np.repeat(part_offsets[:-1], size) + (
            (values >> 33).view(np.int64) * np.repeat(np.diff(part_offsets), size) >> 31
        )
        part_hashes = np.diff(
            np.append(np.uint64(0), values.cumsum())[
                sizes_to_offsets(np.bincount(part_index, minlength=part_offsets[-1]))
            ]
        )
        subsets = np.array(
            list(combinations(range(self.parts), self.parts - self.omitted))
        )
        projections = (
            part_hashes.reshape(-1, self.parts)[:, subsets].sum(axis=2).ravel()
        )
        projection_ids = ranges(band << 40, num_groups * len(subsets)).view(np.uint64)
        signatures = combine_hashes(projection_ids, projections).view(np.int64)
        return (
            set_index,
            band,
            min_overlap,
            to_list_array(signatures, sizes_to_offsets(num_groups * len(subsets))),
        )


@dataclass(frozen=True)
class JaccardJoinResult:
    """Connected components of similar documents and the links that connect them.

    ``members`` has one row per document: its key, ``row`` (see ``rows.row_fingerprint``), ``n_shingles``, ``set_id``,
    ``component_id`` and ``is_first``. ``links`` has ``left``, ``right`` and ``jaccard`` for pairs of distinct ``set_id``.
    """

    members: DataFrame
    links: DataFrame


def jaccard_join(
    docs: DataFrame,
    scheme: PartEnum = PartEnum(),
    key: str = "doc_id",
    text: str = "text",
    every_link: bool = False,
) -> JaccardJoinResult:
    """Group documents into connected components by shingle set similarity. ``component_id`` is a component's minimum key.

    The result is exact, up to collisions of 64-bit shingle hashes. By default, only enough links to connect each
    component are returned; ``every_link`` returns all of them, which is quadratic in the size of a near-duplicate cluster.

    Texts are compared in full, regardless of length. A null text or one without words matches nothing, and a text
    shorter than a shingle counts as one shingle. Every input row produces an output row, including duplicate rows and
    keys. Null keys sort last. Other columns are ignored, and empty input produces empty DataFrames.
    """
    shingle_size = scheme.similarity.shingle_words
    rows = docs.select(
        sanitize_text(text).alias("text"),
        row_fingerprint(key, text).alias("row"),
        as_column(key).alias("id"),
    )

    def compute_set_metadata(
        texts: pa.Array, fingerprints: pa.Array, ids: pa.Array
    ) -> list:
        sets = ShingleSets.of(texts, shingle_size)
        return [ids, fingerprints, sets.sizes, sets.ids()]

    with scratch_space(docs.sparkSession) as scratch:
        schema = f"id {rows.schema['id'].dataType.simpleString()}, row binary, n_shingles bigint, set_id binary"
        members = scratch.keep(flat_map_batches(rows, schema, compute_set_metadata))
        representatives = scratch.keep(
            members.groupBy("set_id").agg(F.min("row").alias("example"))
        )
        duplicates = (
            members.join(representatives, "set_id")
            .filter("row != example")
            .select("row")
            .distinct()
        )
        deduplicated = rows.join(broadcast_if_small(duplicates), "row", "anti")

        def fetch_texts(set_ids: DataFrame) -> DataFrame:
            requested_rows = scratch.keep(
                representatives.join(set_ids, "set_id").withColumnRenamed(
                    "example", "row"
                )
            )
            return (
                prefilter_rows(rows, requested_rows)
                .join(requested_rows.hint("shuffle_hash"), "row")
                .dropDuplicates(["set_id"])
            )

        def build_pass_postings(pass_index: int) -> DataFrame:
            with scratch_space(docs.sparkSession) as pass_scratch:
                return scratch.keep(
                    _build_postings(deduplicated, scheme, pass_index, pass_scratch)
                )

        postings = union_all(map(build_pass_postings, range(scheme.turns)))
        links, roots = link_buckets(
            postings, fetch_texts, scheme.similarity, scratch, every_link
        )
        grouped = _with_components(members, roots, scratch).withColumnRenamed("id", key)
        return JaccardJoinResult(checkpoint(grouped), checkpoint(links))


def drop_near_duplicates(
    docs: DataFrame,
    scheme: PartEnum = PartEnum(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep the row with the minimum key in each ``jaccard_join`` component, preserving all columns.

    Texts without words are all kept, except that rows with the same key and text are deduplicated.
    """
    fingerprint_col = unique_column_name()
    members = (
        jaccard_join(docs, scheme, key, text)
        .members.groupBy(col("row").alias(fingerprint_col), "is_first")
        .count()
    )
    duplicates = checkpoint(members.filter("NOT is_first OR count > 1"))
    fingerprinted = docs.withColumn(fingerprint_col, row_fingerprint(key, text))
    unique_rows = fingerprinted.join(
        broadcast_if_small(duplicates.select(fingerprint_col)), fingerprint_col, "anti"
    )
    repeated_rows = fingerprinted.join(
        broadcast_if_small(duplicates.filter("is_first").select(fingerprint_col)),
        fingerprint_col,
        "semi",
    )
    return unique_rows.union(repeated_rows.dropDuplicates([fingerprint_col])).drop(
        fingerprint_col
    )


def _build_postings(
    rows: DataFrame, scheme: PartEnum, pass_index: int, scratch: ScratchFolder
) -> DataFrame:
    """Index each distinct set by the signatures that survive prefix filtering.

    Matching sets share at least ``assured`` signatures, so the rarest shared one is never among either set's
    ``assured - 1`` most frequent. Dropping those empties the buckets caused by boilerplate and by parts with no shingles.
    """

    def compute_signatures(batch: pa.Array) -> list:
        sets = ShingleSets.of(batch, scheme.similarity.shingle_words)
        set_index, *rest = scheme.signatures(sets, pass_index)
        return [sets.ids().take(set_index), *rest]

    signatures = flat_map_batches(
        rows.select("text"),
        "set_id binary, band int, assured int, signatures array<bigint>",
        compute_signatures,
    )
    entries = scratch.keep(signatures).select(
        "set_id", "band", "assured", explode("signatures").alias("bucket")
    )
    rarest_first = sort_array(collect_set(struct("frequency", "bucket"))).alias(
        "shared"
    )
    sets = (
        scratch.shared(entries, "bucket")
        .groupBy("set_id", "band", "assured")
        .agg(rarest_first)
    )
    prefix_buckets = F.slice(
        "shared.bucket", 1, greatest(F.size("shared") - col("assured") + 1, lit(0))
    )
    centrality = aggregate(
        "shared.frequency", lit(0).cast("bigint"), lambda total, count: total + count
    )
    scored = sets.select(
        "set_id", centrality.alias("centrality"), prefix_buckets.alias("buckets")
    )
    return scored.select("set_id", "centrality", explode("buckets").alias("bucket"))


def _with_components(
    members: DataFrame, roots: DataFrame, scratch: ScratchFolder
) -> DataFrame:
    with_roots = scratch.keep(
        with_component_root(
            members.withColumn("own", coalesce("set_id", "row")), "own", roots, "group"
        )
    )
    representatives = with_roots.groupBy("group").agg(
        F.min(struct(isnull("id").alias("unnamed"), "id", "row")).alias("first")
    )
    component_cols = col("first.id").alias("component_id"), (
        col("row") == col("first.row")
    ).alias("is_first")
    return with_roots.join(scratch.keep(representatives), "group").select(
        "id", "row", "n_shingles", "set_id", *component_cols
    )
