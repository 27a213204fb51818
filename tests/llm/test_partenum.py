"""Test the PartEnum similarity join and connected components against brute-force pairwise comparison."""

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from gangway.llm import linking
from gangway.llm.linking import SimilarityConfig
from gangway.llm.partenum import PartEnum, jaccard_join
from gangway.llm.words import ShingleSets
from gangway.operators import components
from gangway.scratch import scratch_space
from tests.llm import brute_force
from tests.llm.brute_force import replace_words, generate_text, shingles, similar_pairs
from tests.support import assert_rows


def families(seed: int) -> list[str]:
    """Generate a shuffled list of base texts of various lengths and progressively mutated variants of each."""
    rng, texts = random.Random(seed), []
    for size in (1, 2, 4, 9, 12, 21, 40, 75, 140, 300):
        variants = [generate_text((seed, size), size)]
        for i in range(14):
            parent = rng.choice(variants)
            mutated = replace_words(
                parent, rng.sample(range(size), rng.randint(1, 1 + size // 60)), i
            )
            variants.append(
                rng.choice(
                    [
                        mutated,
                        f"{parent} {generate_text(i, 1 + size // 12)}",
                        parent.partition(" ")[2],
                    ]
                )
            )
        texts += variants
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.9, 1.0])
@pytest.mark.parametrize(("parts", "omitted"), [(3, 1), (4, 2), (1, 0)])
def test_similar_sets_share_guaranteed_number_of_signatures(threshold, parts, omitted):
    texts = families(parts)
    text_indices, bands, min_shared_counts, signature_lists = PartEnum(
        SimilarityConfig(1, threshold), parts, omitted
    ).signatures(ShingleSets.of(pa.array(texts), 1))
    bands_by_text = [{} for _ in texts]
    for text_idx, band, min_shared, signatures in zip(
        text_indices, bands, min_shared_counts, signature_lists.to_pylist()
    ):
        bands_by_text[text_idx][band] = min_shared, set(signatures)
    for a, b in similar_pairs([shingles(text, 1) for text in texts], threshold):
        shared_band = max(min(bands_by_text[a]), min(bands_by_text[b]))
        (min_a, signatures_a), (min_b, signatures_b) = (
            bands_by_text[a][shared_band],
            bands_by_text[b][shared_band],
        )
        assert (
            len(signatures_a & signatures_b)
            >= max(min_a, min_b)
            >= min(min_a, min_b)
            >= 1
        )


def expected_members(rows: list[tuple], similarity: SimilarityConfig) -> list[tuple]:
    shingle_sets = [shingles(text, similarity.shingle_words) for _, text in rows]
    roots = brute_force.components(
        list(range(len(rows))), similar_pairs(shingle_sets, similarity.threshold)
    )
    component_keys = [
        [
            key
            for other, (key, _) in enumerate(rows)
            if roots[other] == roots[node] and key is not None
        ]
        for node in roots
    ]
    return [
        (key, len(shingle_set), min(keys, default=None))
        for (key, _), shingle_set, keys in zip(rows, shingle_sets, component_keys)
    ]


def test_components_match_brute_force_with_edge_case_rows(documents, odd_rows):
    boundary_texts = [
        generate_text("edge", 12),
        generate_text("edge", 11),
        "Two\vWords",
        "two words",
        "TWO WÖRDS",
        "two wörds",
    ]
    rows = [*enumerate([*families(0), *boundary_texts]), *odd_rows]
    similarity = SimilarityConfig(3, 0.9)
    members_df = jaccard_join(documents(rows), PartEnum(similarity)).members
    assert_rows(
        members_df.select("doc_id", "n_shingles", "component_id"),
        expected_members(rows, similarity),
    )


def test_every_link_returns_all_similar_pairs_of_distinct_sets(documents):
    texts = families(1)
    result = jaccard_join(documents(list(enumerate(texts))), every_link=True)
    shingle_sets = [shingles(text, 5) for text in texts]
    set_ids = dict(result.members.select("doc_id", "set_id").collect())
    pairs = [
        (a, b)
        for a, b in similar_pairs(shingle_sets, 0.8)
        if shingle_sets[a] != shingle_sets[b]
    ]
    expected = {
        (
            *sorted([set_ids[a], set_ids[b]]),
            len(shingle_sets[a] & shingle_sets[b])
            / len(shingle_sets[a] | shingle_sets[b]),
        )
        for a, b in pairs
    }
    assert_rows(result.links, list(expected))


@pytest.fixture
def compared(monkeypatch) -> list[int]:
    """Record the number of candidate pairs passed to each exact verification call."""
    pair_counts = []
    original_verify = linking._verified

    def verify_spy(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(linking, "_verified", verify_spy)
    return pair_counts


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(documents, compared):
    rng = random.Random(0)
    original = generate_text("popular", 150)
    rows = [
        (key, replace_words(original, rng.sample(range(150), key % 7), key))
        for key in range(500)
    ]
    members_df = jaccard_join(documents(rows)).members
    assert_rows(
        members_df.select("doc_id", "n_shingles", "component_id"),
        expected_members(rows, SimilarityConfig()),
    )
    # Comparing all pairs would take about 250 comparisons per text.
    assert sum(compared) < 10 * len(rows)


@pytest.mark.parametrize(
    ("length", "places"), [(63, (10, 11, 12, 25, 40, 41)), (60, (0, 10, 25, 40))]
)
def test_templated_texts_just_below_threshold_avoid_all_pairs_comparison(
    documents, compared, length, places
):
    # Each synthetic text has a unique word at one of a few positions. The template itself is not in the input.
    template = generate_text("form", length).split()

    def fill_template(key: int) -> str:
        position = places[key % len(places)]
        return " ".join(
            [*template[:position], f"entry{key}", *template[position + 1 :]]
        )

    rows = [(key, fill_template(key)) for key in range(400)]
    members_df = jaccard_join(documents(rows)).members
    assert_rows(
        members_df.select("doc_id", "n_shingles", "component_id"),
        expected_members(rows, SimilarityConfig()),
    )
    assert sum(compared) < 10 * len(rows)


def test_link_buckets_finds_all_components_when_centre_has_no_matches(spark, frame):
    rng = random.Random(0)
    similarity = SimilarityConfig(1, 0.8)
    words = [f"w{i}" for i in range(13)]
    texts = {"unrelated"}
    for group_id in range(60):
        base_word_lists = [rng.sample(words, rng.randint(8, 12)) for _ in range(3)]
        for _ in range(10):
            extra_words = [f"x{i}" for i in rng.sample(range(12), rng.randint(0, 2))]
            texts.add(
                " ".join(
                    sorted(
                        f"{group_id}{word}"
                        for word in [*rng.choice(base_word_lists), *extra_words]
                    )
                )
            )
    ids = sorted(text.encode() for text in texts)
    texts_df = frame("set_id binary", ids).withColumn(
        "text", col("set_id").cast("string")
    )
    postings_df = texts_df.selectExpr(
        "set_id", "0 AS bucket", "int(text = 'unrelated') AS centrality"
    )
    pairs = similar_pairs(
        [shingles(set_id.decode(), 1) for set_id in ids], similarity.threshold
    )
    expected = brute_force.components(ids, [(ids[a], ids[b]) for a, b in pairs])
    with scratch_space(spark) as scratch:
        _, roots_df = linking.link_buckets(
            postings_df,
            lambda ids_df: texts_df.join(ids_df, "set_id"),
            similarity,
            scratch,
        )
        assert_rows(roots_df, [pair for pair in expected.items() if pair[0] != pair[1]])


def test_connected_components_across_multiple_blocks(spark, frame, monkeypatch):
    monkeypatch.setattr(components, "LINKS_PER_BLOCK", 40)
    nodes = random.Random(0).sample(range(200), 200)
    edges = [
        *zip(nodes[:60], nodes[1:61]),
        *((nodes[70], node) for node in nodes[70:150]),
        *zip(nodes[150::2], nodes[151::2]),
    ]
    with scratch_space(spark) as scratch:
        roots_df = components.connected_components(
            frame("left int, right int", edges).repartition(4, F.hash("right")), scratch
        )
        assert_rows(
            roots_df,
            [
                pair
                for pair in brute_force.components(nodes, edges).items()
                if pair[0] != pair[1]
            ],
        )


def test_empty_input(documents):
    result = jaccard_join(documents([]))
    assert result.members.isEmpty() and result.links.isEmpty()
