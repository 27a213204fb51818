"""Exact connected components from candidate buckets of shingle sets, without all-pairs comparison within a bucket.

Each member of a bucket is first compared with the bucket's most central member. This resolves buckets of two, and
buckets of any size whose members all end up in one component. The sets of the remaining buckets go through a
similarity join that prefix-filters on their rarest shingles, compares only sets from different components, and uses one
representative for all variants of a text that differ only in even rarer shingles.
"""

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    bit_xor,
    bool_or,
    col,
    count,
    desc,
    explode,
    floor,
    greatest,
    least,
    row_number,
    struct,
    when,
    xxhash64,
)

from gangway.llm.batches import flat_map_batches
from gangway.llm.words import ShingleSets
from gangway.operators.components import connected_components, with_component_root
from gangway.scratch import ScratchFolder


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts are similar if the Jaccard index of their ``shingle_words``-word shingles is at least ``threshold``."""

    shingle_words: int = 5
    threshold: float = 0.8

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingles need at least one word, and the threshold must be above 0 and at most 1"
            )

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as (numerator, denominator), so that rounding cannot drop a pair exactly at the threshold."""
        return Fraction(self.threshold).limit_denominator(1_000_000).as_integer_ratio()


def link_buckets(
    postings: DataFrame,
    lookup_texts: Callable[[DataFrame], DataFrame],
    similarity: SimilarityConfig,
    scratch: ScratchFolder,
    every_link: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Return the verified links (``left``, ``right``, ``jaccard``) and their roots from ``connected_components``.

    ``postings`` is a materialised DataFrame of distinct ``bucket`` and ``set_id`` pairs, with each set's
    ``centrality``. ``lookup_texts`` takes a DataFrame of ``set_id`` and adds one ``text`` that has that shingle set.
    Two similar sets that share a bucket always get the same root. Their direct link is omitted if they are already
    connected transitively, unless ``every_link`` is set.
    """
    star_edges = scratch.keep(_build_star_edges(postings, scratch))
    texts = lookup_texts(_distinct_endpoints(star_edges)).select("text", "set_id")
    size = similarity.shingle_words
    schema = "set_id binary, shingles array<bigint>"
    sets = scratch.keep(
        flat_map_batches(
            texts,
            schema,
            lambda text, set_id: [set_id, ShingleSets.of(text, size).lists()],
        )
    )

    links = scratch.keep(_verified(star_edges, sets, similarity))
    roots = connected_components(links, scratch)
    known_roots = roots.limit(0) if every_link else roots
    unresolved = with_component_root(
        _find_unresolved_sets(star_edges, known_roots, scratch),
        "set_id",
        known_roots,
        "component",
    )
    prefix_index = _build_prefix_index(
        scratch.keep(sets.join(unresolved, "set_id")), similarity, scratch, every_link
    )
    extra_links = _link_via_representatives(
        scratch.keep(prefix_index), sets, similarity, scratch
    )
    if extra_links.isEmpty():
        return links, roots
    links = scratch.keep(links.unionByName(extra_links).distinct())
    return links, connected_components(links, scratch)


def _build_star_edges(postings: DataFrame, scratch: ScratchFolder) -> DataFrame:
    """Return an edge from each bucket's centre (``left``) to each of its other members (``right``)."""
    centre = F.max(struct("centrality", "set_id"))["set_id"].alias("left")
    centres = (
        postings.groupBy("bucket")
        .agg(centre, count("*").alias("members"))
        .filter("members > 1")
    )
    edges = postings.join(scratch.keep(centres.drop("members")), "bucket").filter(
        "set_id != left"
    )
    return edges.select("left", col("set_id").alias("right")).distinct()


def _distinct_endpoints(pairs: DataFrame) -> DataFrame:
    return pairs.select(explode(array("left", "right")).alias("set_id")).distinct()


def _order_pair(one: str, other: str) -> tuple[Column, Column]:
    return least(one, other).alias("left"), greatest(one, other).alias("right")


def _verified(
    pairs: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    numerator, denominator = similarity.ratio
    joined = pairs.join(sets.toDF("right", "other"), "right").join(
        sets.toDF("left", "one"), "left"
    )
    intersection = F.size(array_intersect("one", "other")).cast("bigint")
    union = F.size("one") + F.size("other") - intersection
    similar = joined.filter(denominator * intersection >= numerator * union)
    return similar.select(
        *_order_pair("left", "right"), (intersection / union).alias("jaccard")
    )


def _find_unresolved_sets(
    star_edges: DataFrame, roots: DataFrame, scratch: ScratchFolder
) -> DataFrame:
    """Return the sets of the star graphs in which a link between two leaves could still merge two components."""
    edges = with_component_root(
        with_component_root(star_edges, "left", roots, "inner"), "right", roots, "outer"
    )
    is_unresolved = (count("*") > 1) & bool_or(col("inner") != col("outer"))
    centres = (
        edges.groupBy("left")
        .agg(is_unresolved.alias("open"))
        .filter("open")
        .select("left")
    )
    return _distinct_endpoints(star_edges.join(scratch.keep(centres), "left"))


def _build_prefix_index(
    sets: DataFrame,
    similarity: SimilarityConfig,
    scratch: ScratchFolder,
    every_link: bool,
) -> DataFrame:
    """Index each set by the shingles that could be its first match with a similar set from another component.

    With shingles ordered by ascending frequency, the overlap of two sets is bounded by either set's suffix from their
    first common shingle. This limits the size of the sets that can first match at each shingle (Xiao et al., 2008).
    ``tail`` is a hash of the set's size and that suffix; with ``every_link``, no two sets share a ``tail``.
    """
    numerator, denominator = similarity.ratio
    size = F.size("shingles").cast("bigint").alias("size")
    shingle = explode("shingles").alias("shingle")
    entries = scratch.shared(
        sets.select("set_id", "component", size, shingle), "shingle"
    )
    by_frequency_desc = Window.partitionBy("set_id").orderBy(
        desc("frequency"), "shingle"
    )
    suffix = by_frequency_desc.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    max_match_size = floor(
        row_number().over(suffix).cast("bigint") * (numerator + denominator) / numerator
    ) - col("size")
    suffix_hash = xxhash64(
        "size",
        "shingle",
        col("set_id") if every_link else bit_xor("shingle").over(suffix),
    )
    bounded = entries.withColumns({"largest": max_match_size, "tail": suffix_hash})
    prefixes = scratch.keep(
        bounded.filter(denominator * col("largest") >= numerator * col("size")).drop(
            "frequency"
        )
    )

    groups = prefixes.groupBy("shingle", "component").agg(
        count("*").alias("members"), F.min("size").alias("size")
    )
    largest_component = F.max(struct("members", "component"))["component"].alias(
        "leader"
    )
    stats = groups.groupBy("shingle").agg(
        largest_component,
        F.min("size").alias("smallest"),
        count("*").alias("components"),
    )
    return prefixes.join(
        scratch.keep(stats.filter("components > 1")), "shingle"
    ).filter("largest >= smallest")


def _link_via_representatives(
    prefix_index: DataFrame,
    sets: DataFrame,
    similarity: SimilarityConfig,
    scratch: ScratchFolder,
) -> DataFrame:
    """Return enough verified links to connect all similar sets in ``prefix_index``.

    If two similar sets first match at a given pair of suffixes (``tail``), every set with one suffix is similar to
    every set with the other. So only one representative per suffix is paired, and the remaining sets are compared with
    that representative's matches.
    """
    candidates = scratch.keep(_find_candidate_pairs(prefix_index, scratch))
    direct = scratch.keep(
        _verified(candidates.select("left", "right").distinct(), sets, similarity)
    )
    if direct.isEmpty():
        return direct
    group_matches = (
        candidates.filter("referral IS NOT NULL")
        .join(direct, ["left", "right"])
        .select("referral.*")
    )
    member_pairs = prefix_index.join(scratch.keep(group_matches), "tail").filter(
        "set_id != delegate"
    )
    indirect = _verified(
        member_pairs.select(*_order_pair("set_id", "partner")).distinct(),
        sets,
        similarity,
    )
    return direct.unionByName(scratch.keep(indirect)).filter("left != right")


def _find_candidate_pairs(prefix_index: DataFrame, scratch: ScratchFolder) -> DataFrame:
    """Return candidate pairs of representatives, with a ``referral`` for each side that represents multiple sets.

    A representative of sets from several components has a null component. It is also paired with itself, since those
    sets may be similar to each other.
    """
    component = when(
        F.min("component") == F.max("component"), F.min("component")
    ).alias("component")
    by_suffix = prefix_index.groupBy("shingle", "tail", "size", "largest", "leader")
    representatives = scratch.keep(
        by_suffix.agg(
            F.min("set_id").alias("set_id"), component, count("*").alias("members")
        )
    )

    # Each shingle's largest component may be huge, so keep it on one side of the self-join only.
    outside_largest = representatives.filter("component IS DISTINCT FROM leader").alias(
        "a"
    )
    is_candidate = "(a.component = b.component) IS NOT TRUE AND a.size <= b.largest AND b.size <= a.largest"
    is_canonical_order = "b.component <=> b.leader OR a.set_id <= b.set_id"
    pairs = (
        outside_largest.join(representatives.alias("b"), "shingle")
        .filter(is_candidate)
        .filter(is_canonical_order)
    )

    def build_referral(side: str, other_side: str) -> Column:
        endpoints = col(f"{side}.set_id").alias("delegate"), col(
            f"{other_side}.set_id"
        ).alias("partner")
        return when(
            col(f"{side}.members") > 1,
            struct(col(f"{side}.tail").alias("tail"), *endpoints),
        )

    referrals = explode(
        array(build_referral("a", "b"), build_referral("b", "a"))
    ).alias("referral")
    return pairs.select(*_order_pair("a.set_id", "b.set_id"), referrals).distinct()
