"""Test prediction by partial matching (PPM) code lengths and language identification."""

import numpy as np
import pyarrow as pa
import pytest

from gangway.llm import ppm
from gangway.llm.context_costs import get_context_keys
from gangway.llm.ppm import fit_language_model
from tests.llm.brute_force import SYLLABLES, ppm_bits, generate_text
from tests.support import assert_rows

TRAINING_DOCS = [
    (key, generate_text(key, 40, language), language)
    for key, language in enumerate(list(SYLLABLES) * 5)
]


@pytest.mark.parametrize("order", [0, 3, 6])
def test_code_lengths_match_brute_force(documents, order):
    model = fit_language_model(
        documents([*TRAINING_DOCS, (98, None, "aa"), (99, "not learned", None)]), order
    )
    texts = [
        "",
        "k",
        "\0never seen: €",
        *(generate_text("new", 20, language) for language in SYLLABLES),
        "",
    ]
    examples = {
        language: [text for _, text, label in TRAINING_DOCS if label == language]
        for language in SYLLABLES
    }
    expected = [
        [ppm_bits(examples[language], text, order) for language in SYLLABLES]
        for text in texts
    ]
    assert model.code_lengths(pa.array(texts)) == pytest.approx(np.array(expected))


def test_next_byte_probabilities_sum_to_one(documents):
    model = fit_language_model(documents(TRAINING_DOCS))
    for context in (b" ka", b"sch", b"???"):
        indices = model.common.find(
            get_context_keys(
                (int.from_bytes(context) << 8) + np.arange(256), model.order
            )
        )
        bits = model.common.totals(indices, np.arange(256), np.arange(257))
        assert np.exp2(-bits).sum(axis=0) == pytest.approx([1] * len(SYLLABLES))


@pytest.mark.parametrize("order", [3, 6])
def test_sharded_model_scores_match_brute_force(documents, monkeypatch, order):
    monkeypatch.setattr(ppm, "WORK_PER_TASK", 150)
    texts = [
        "k",
        "\0never seen: €",
        *(generate_text("new", 20, language) for language in SYLLABLES),
    ] * 2
    expected = [(text, "und", 0.0, None) for text in (None, "", "12")]
    for text in texts:
        bits = {
            lang: ppm_bits(
                [row[1] for row in TRAINING_DOCS if row[2] == lang], text, order
            )
            for lang in SYLLABLES
        }
        best_lang = min(bits, key=bits.get)
        score = 1 / sum(
            2 ** (bits[best_lang] - code_length) for code_length in bits.values()
        )
        expected.append(
            (
                text,
                best_lang,
                pytest.approx(score),
                pytest.approx(bits[best_lang] / len(text.encode())),
            )
        )
    model = fit_language_model(documents(TRAINING_DOCS), order, max_nodes=300)
    assert (
        150 < len(model.common.bits) <= 300 < model.rare.count() <= 300 * model.shards
    )
    scored_df = model.identify(
        documents([(key, row[0]) for key, row in enumerate(expected)])
    ).orderBy("doc_id")
    assert (
        list(
            map(
                tuple,
                scored_df.select(
                    "text", "lang_pred", "score", "bits_per_byte"
                ).collect(),
            )
        )
        == expected
    )


@pytest.mark.parametrize("max_nodes", [500, 10**6], ids=["sharded", "whole"])
def test_identifies_language_of_unseen_and_edge_case_texts(
    documents, odd_rows, max_nodes
):
    unseen_rows = [
        (key, generate_text(-key, 6, language), language)
        for key, language in enumerate(list(SYLLABLES) * 20, 1)
    ]
    model = fit_language_model(documents(TRAINING_DOCS), max_nodes=max_nodes)
    assert model.identify(documents([])).collect() == []
    rows = model.identify(
        documents([*unseen_rows, (0, "12 + 3 = ½?"), *odd_rows])
    ).collect()
    assert len(rows) == 61 + len(odd_rows)
    for row in rows:
        if not any(map(str.isalpha, row.text or "")):
            assert (row.lang_pred, row.score, row.bits_per_byte) == ("und", 0, None)
        elif row.text != "one":
            assert (row.lang_pred, row.score, row.id) == (
                row.lang or "aa",
                pytest.approx(1),
                "mine",
            )


@pytest.mark.parametrize("max_nodes", [1, 10**6], ids=["sharded", "whole"])
def test_language_ties_are_broken_alphabetically(documents, max_nodes):
    duplicates_df = documents([(1, "same", "y"), (2, "same", "x")])
    model = fit_language_model(duplicates_df, max_nodes=max_nodes)
    assert_rows(
        model.identify(duplicates_df).select("lang_pred", "score"), [("x", 0.5)] * 2
    )


def test_model_fit_on_empty_input_predicts_undetermined(documents):
    model = fit_language_model(documents([]))
    assert model.identify(documents([])).collect() == []
    assert_rows(
        model.identify(documents([(1, "text")])).select("lang_pred", "score"),
        [("und", 0.0)],
    )
