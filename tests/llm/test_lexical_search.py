"""Tests that dual-tree search prunes most pairs while producing the same rankings as exhaustive scoring."""

import random

import numpy as np
import pytest

from gangway.llm import lexical_search
from gangway.llm.dual_tree import DocumentTree, ItemTree, Vectors
from gangway.llm.lexical_search import Bm25, rank_documents
from tests.llm.brute_force import SYLLABLES, bm25_top_k, generate_text
from tests.support import assert_rows

ITEMS_SCHEMA = "item_id bigint, text string"


def sparse(matrix: np.ndarray) -> Vectors:
    rows, terms = np.nonzero(matrix)
    return Vectors(
        terms, matrix[rows, terms], np.searchsorted(rows, np.arange(len(matrix) + 1))
    )


def test_search_prunes_batches_without_losing_top_scores(monkeypatch):
    rng = np.random.default_rng(0)

    def generate_topic_matrix(num_rows: int) -> np.ndarray:
        topic_mask = (
            np.arange(num_rows)[:, None] * 8 // num_rows == np.arange(1600) // 200
        )
        return rng.integers(1, 100, (num_rows, 1600)) * (
            rng.random((num_rows, 1600)) < np.where(topic_mask, 0.1, 0.001)
        )

    item_matrix = generate_topic_matrix(70)
    doc_matrix = generate_topic_matrix(1001)
    node_counts = []
    scores = item_matrix @ doc_matrix.T
    original_bounds = DocumentTree.bounds
    thresholds = np.sort(scores)[:, -5]

    def spy_bounds(tree, level, nodes, *vector):
        node_counts.append(len(nodes))
        return original_bounds(tree, level, nodes, *vector)

    monkeypatch.setattr(DocumentTree, "bounds", spy_bounds)
    actual = np.zeros_like(scores)
    for item, rows, item_scores in ItemTree(sparse(item_matrix)).search(
        DocumentTree(sparse(doc_matrix), 1600), thresholds
    ):
        actual[item, rows] = item_scores
    assert (actual == scores * (scores >= thresholds[:, None])).all()
    assert sum(node_counts) < 0.2 * scores.size


@pytest.mark.parametrize(
    ("k", "block_bytes", "cells"), [(3, 1500, 2000), (20, 1 << 20, 1 << 20)]
)
def test_rankings_match_brute_force_for_any_block_size(
    documents, frame, monkeypatch, k, block_bytes, cells
):
    monkeypatch.setattr(lexical_search, "CELLS_PER_TREE", cells)
    rng = random.Random(0)
    languages = list(SYLLABLES) * 200
    keys = rng.sample(range(-1000, 1000), 600)
    texts = [
        generate_text(key, rng.randint(1, 150), language)
        for key, language in zip(keys, languages)
    ]
    docs = [(key, texts[0] if key % 3 == 0 else text) for key, text in zip(keys, texts)]
    items = [
        (key, generate_text(("item", key), 12, languages[key])) for key in range(30)
    ] + [(30, texts[0].upper() * 2)]
    ranked_df = rank_documents(
        documents(docs), frame(ITEMS_SCHEMA, items), k, max_block_bytes=block_bytes
    )
    assert_rows(ranked_df, bm25_top_k(docs, items, k))


def test_handles_edge_cases_in_documents_and_items(documents, frame, odd_rows):
    docs = [
        *odd_rows,
        (1, "Ünï_code—X 4x4"),
        (2, "ünï code"),
        (3, generate_text("no id", 60)),
    ]
    items = [*odd_rows, (1, "Ünï"), (2, "code—x, 4X4!"), (3, "?!"), (4, "unheard")]
    assert_rows(
        rank_documents(documents(docs), frame(ITEMS_SCHEMA, items), 4),
        bm25_top_k(docs, items, 4),
    )


def test_supports_string_keys_and_custom_column_names(frame):
    docs_df = frame("rank string, id string", [("b", "x"), ("a", "x")])
    items_df = frame("n string, q string", [("i", "x")])
    ranked_df = rank_documents(
        docs_df.toDF("name", "id"),
        items_df,
        key="name",
        text="id",
        item_key="n",
        item_text="q",
    )
    assert_rows(ranked_df.drop("score"), [("i", 1, "a"), ("i", 2, "b")])


def test_length_normalization_does_not_overflow_on_large_corpus(frame):
    damping_df = frame("n bigint", [10**9]).select(
        Bm25().damping("n", 10**11, 3 * 10**13)
    )
    assert_rows(damping_df, [(12 * (75 + 25 * 10**20 // (3 * 10**13)),)])


@pytest.mark.parametrize(
    ("docs", "items"), [([], [(1, "a")]), ([(1, "a")], []), ([(1, "...")], [(1, "a")])]
)
def test_handles_empty_input(documents, frame, docs, items):
    ranked_df = rank_documents(documents(docs), frame(ITEMS_SCHEMA, items))
    assert ranked_df.collect() == []
    assert ranked_df.dtypes == [
        ("item_id", "bigint"),
        ("rank", "int"),
        ("doc_id", "bigint"),
        ("score", "bigint"),
    ]
