"""Test spelling variant grouping against brute-force pairwise comparison. All words and misspellings are synthetic."""

import random
import re

import pytest
from pyspark.sql.functions import lit

from gangway.llm import spelling
from gangway.llm.spelling import VariantConfig, group_variants, extract_words
from tests.llm.brute_force import spelling_groups
from tests.support import assert_rows


def expand_word_counts(counts: dict) -> list:
    return [word for word, count in counts.items() for _ in range(count)]


@pytest.mark.parametrize("filter_bytes", [800, 1 << 20], ids=["in turns", "at once"])
def test_dense_neighbourhoods_match_brute_force(frame, filter_bytes):
    rng = random.Random(0)
    spellings = (
        "".join(rng.choices("aéÉ😀", k=rng.randint(1, 6))) for _ in range(1200)
    )
    words = (
        expand_word_counts(
            {word: rng.choice([1, 2, 2, 3, 7, 7, 20, 60]) for word in spellings}
        )
        + [None, ""] * 2
    )
    words_df = frame("word string", words).withColumns(
        dict.fromkeys(["n", "id", "form"], lit("mine"))
    )
    grouped_df = group_variants(
        words_df, VariantConfig(min_length=1, ratio=2, max_filter_bytes=filter_bytes)
    )
    assert_rows(grouped_df, spelling_groups(words, min_length=1, ratio=2))


def test_variant_chains_ties_and_ratio_boundary(frame):
    chain_counts = {
        "harbours": 20_000,
        "harbour": 2000,
        "harbout": 200,
        "harboat": 20,
        "carboat": 2,
    }
    other_counts = {
        "lanterns": 2,
        "lanterné": 20,
        "lanternz": 20,
        "gangways": 19,
        "gangway": 2,
        "gangwa": 9,
        "gangwax": 1,
    }
    assert_rows(
        group_variants(
            frame("word string", expand_word_counts(chain_counts | other_counts))
        ),
        [
            ("harbours", None, "harbours", 20_000, 1, None),
            ("harbour", "harbours", "harbours", 2000, 2, 20_000),
            ("harbout", "harbour", "harbours", 200, 2, 2000),
            ("harboat", "harbout", "harbours", 20, 2, 200),
            ("carboat", "harboat", "harbours", 2, 1, 20),
            ("lanterns", "lanternz", "lanternz", 2, 2, 20),
            ("lanternz", None, "lanternz", 20, 2, None),
            ("lanterné", None, "lanterné", 20, 2, None),
            ("gangways", None, "gangways", 19, 1, None),
            ("gangway", None, "gangway", 2, 1, None),
        ],
    )


def test_long_words_are_compared_without_truncation(frame):
    long_word = "".join(random.Random(1).choices("abcde", k=30_000))
    variants = [
        long_word[:-1],
        long_word[1:],
        long_word[:20_000] + "z" + long_word[20_001:],
        long_word[:63],
        long_word[:64],
        long_word[:65],
    ]
    words = [long_word] * 20 + variants * 2
    assert_rows(
        group_variants(frame("word string", words)),
        spelling_groups(words, min_length=7),
    )


def test_shuffles_only_small_fraction_of_candidate_edits(spark, monkeypatch):
    words_df = spark.range(40_000).selectExpr("left(md5(string(id DIV 2)), 12) AS word")
    original_positives = spelling._positives
    shuffled_counts = []

    def positives_spy(*args):
        shuffled_counts.append((candidates_df := original_positives(*args)).count())
        return candidates_df

    monkeypatch.setattr(spelling, "_positives", positives_spy)
    assert group_variants(words_df).filter("n_near = 0").count() == 20_000
    assert 0 < shuffled_counts[0] < 0.002 * 20_000 * 12 * 8.5


def test_extract_words_handles_edge_case_rows(documents, odd_rows):
    rows = [*odd_rows, (1, "ÀB×c'Straße Āb ab9cd")]
    lowercased = [(key, (text or "").encode().lower().decode()) for key, text in rows]
    expected = [
        (key, word)
        for key, text in lowercased
        for word in re.findall("[a-zÀ-ÿ]+", text)
        if len(word) > 1
    ]
    assert_rows(extract_words(documents(rows), min_length=2), expected)


def test_empty_input(documents):
    assert group_variants(extract_words(documents([]))).collect() == []
