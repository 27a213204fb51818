"""Tests for word counts, tokenizer metrics, and the per-language quality bounds that reject outliers."""

import math
from collections import Counter

import numpy as np
import pytest
import sentencepiece
import tiktoken

from gangway.llm import vocabularies
from gangway.llm.fertility import (
    COUNT_COLUMNS,
    QUALITY_METRICS,
    fit_quality_bounds,
    evaluate_quality,
    compute_text_metrics,
)
from tests.llm.brute_force import WORD_PATTERN, generate_text, word_counts

SAMPLES = [
    "a b c a b c d\n\n \nx\nx\n x\n#*$%&|<> é\x1c\xa0é\vend",
    "so so so so",
    "Grüße 世界 👩‍👩‍👧 ᚠᚢᚦ",
]
# Synthetic low-quality texts. Each has enough distinct words to pass the base rules.
JUNK_TEXTS = {
    "byte_chars_per_token": " ".join(f"{i * 7919:x}#{i}q" for i in range(120)),
    "piece_byte_fallback_share": " ".join(
        f"{word}ᚠ" for word in generate_text("runes", 120).split()
    ),
    "piece_token_entropy": " ".join(f"{i:b}" for i in range(120)),
}


@pytest.fixture(scope="module")
def files():
    filenames = {
        "piece": vocabularies.BYTE_FALLBACK_MODEL_FILE,
        "byte": vocabularies.MULTILINGUAL_RANKS_FILE,
    }
    return {
        name: vocabularies.vocabulary_path(filename)
        for name, filename in filenames.items()
    }


@pytest.fixture(scope="module")
def judged(documents, odd_rows, files):
    typical_docs = [
        (key, generate_text(key, 80 + key, language), language)
        for key, language in enumerate(["aa", "cc"] * 30)
    ]
    outlier_docs = [
        (100 + key, text, "aa")
        for key, text in enumerate([*JUNK_TEXTS.values(), *SAMPLES])
    ]
    script_fallback_docs = [
        (200, generate_text(200, 99, "cc"), "rare"),
        (201, JUNK_TEXTS["piece_byte_fallback_share"], None),
    ]
    rows = evaluate_quality(
        documents([*typical_docs, *outlier_docs, *script_fallback_docs, *odd_rows]),
        files,
    ).collect()
    assert len(rows) == 68 + len(odd_rows)
    texts = [
        (key, text)
        for key, text, *_ in (
            *typical_docs,
            *outlier_docs,
            *script_fallback_docs,
            *odd_rows,
        )
    ]
    return rows, texts


def test_counts_and_base_rules_match_brute_force(judged):
    rows, texts = judged
    assert Counter(
        (row.doc_id, *(row[name] for name in COUNT_COLUMNS)) for row in rows
    ) == Counter((key, *word_counts(text)) for key, text in texts)
    for row in rows:
        assert row.base_failed == (
            row.n_words < 50 or 2 * row.n_repeat_words > row.n_words
        )
        assert row.kept == (not row.base_failed and not row.outside_bands)
        assert (row.piece_token_entropy is None) == (row.n_words == 0)


@pytest.mark.parametrize("key", [0, 1, 101, 105])
def test_metrics_match_reference_tokenizers_on_full_text(judged, files, key):
    row = next(row for row in judged[0] if row.doc_id == key)
    words = WORD_PATTERN.findall(dict(judged[1])[key])
    sp_model = sentencepiece.SentencePieceProcessor(model_file=str(files["piece"]))
    ranks = vocabularies.parse_ranks(files["byte"].read_bytes())
    bpe = tiktoken.Encoding(
        "test",
        pat_str=vocabularies.SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )
    for name, ids, is_byte_fallback in (
        ("piece", sp_model.encode(" ".join(words)), sp_model.is_byte),
        (
            "byte",
            bpe.encode_ordinary(" " + " ".join(words)),
            lambda token: "\ufffd" in bpe.decode([token]),
        ),
    ):
        entropy = -sum(
            n / len(ids) * math.log2(n / len(ids)) for n in Counter(ids).values()
        )
        expected = [
            len(ids),
            len("".join(words)) / len(ids),
            sum(map(is_byte_fallback, ids)) / len(ids),
            entropy,
        ]
        assert [
            row[f"{name}_{metric}"] for metric in ("n_tokens", *QUALITY_METRICS)
        ] == pytest.approx(expected)


def test_quality_bounds_keep_prose_and_report_failed_metrics(judged):
    rows_by_id = {row.doc_id: row for row in judged[0]}
    assert all(rows_by_id[key].kept for key in (*range(60), 200, 9005))
    for key, metric in enumerate(JUNK_TEXTS, 100):
        assert (
            not rows_by_id[key].base_failed and metric in rows_by_id[key].outside_bands
        )
    assert (rows_by_id[200].script, rows_by_id[201].script, rows_by_id[201].kept) == (
        "Cyrillic",
        "Latin",
        False,
    )


def test_quality_bounds_are_three_iqrs_beyond_quartiles(frame):
    values = np.arange(101) / 10
    schema = "lang string, script string, " + ", ".join(
        f"v_{metric} double" for metric in QUALITY_METRICS
    )
    bounds_df = fit_quality_bounds(
        frame(schema, [(None, "Latin", value, 0.0, value) for value in values]), ["v"]
    )
    assert {
        row.measure: (row.group, row.low, row.high) for row in bounds_df.collect()
    } == {
        "v_chars_per_token": ("script Latin", -12.5, 22.5),
        "v_byte_fallback_share": ("script Latin", None, 0.05),
        "v_token_entropy": ("script Latin", -12.5, None),
    }


def test_handles_empty_input(documents, files):
    assert evaluate_quality(documents([]), files).collect() == []


def test_metrics_match_reference_tokenizers_on_very_long_words(documents, files):
    ranks = vocabularies.parse_ranks(files["byte"].read_bytes())
    bpe = tiktoken.Encoding(
        "test",
        pat_str=vocabularies.SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )
    sp_model = sentencepiece.SentencePieceProcessor(model_file=str(files["piece"]))
    words = [
        generate_text("long", 2000, "bb").replace(" ", sep)[:10_000]
        for sep in ("", "/7")
    ] + ["a" * 10_000]
    for row in compute_text_metrics(documents(list(enumerate(words))), files).collect():
        for name, ids in ("piece", sp_model.encode(row.text)), (
            "byte",
            bpe.encode_ordinary(f" {row.text}"),
        ):
            entropy = -sum(
                n / len(ids) * math.log2(n / len(ids)) for n in Counter(ids).values()
            )
            actual = [
                row[f"{name}_{metric}"]
                for metric in ("n_tokens", "chars_per_token", "token_entropy")
            ]
            assert actual == pytest.approx([len(ids), 10_000 / len(ids), entropy])
