"""Tests that paragraph deduplication removes near-duplicates of earlier paragraphs and preserves all other text."""

import random

import numpy as np
import pyarrow as pa
import pytest

from gangway.llm import passages
from gangway.llm.banding import Banding
from gangway.llm.paragraphs import ParagraphDedupConfig, dedup_paragraphs
from gangway.llm.words import ShingleSets
from tests.llm import brute_force
from tests.llm.brute_force import replace_words, generate_text, shingles


def test_tuned_lsh_bands_reach_target_recall_at_threshold():
    banding = Banding.tuned(0.8, 0.99, 64)
    texts = [
        " ".join(f"{pair}-{word}" for word in range(shift, shift + 45))
        for pair in range(3000)
        for shift in (0, 5)
    ]
    shingle_sets = ShingleSets.of(pa.array(texts), 1)
    keys = banding.keys(
        shingle_sets.values, shingle_sets.offsets, np.zeros(len(texts), np.uint64)
    )
    assert banding == Banding(bands=12, rows=5)
    assert (keys[::2] == keys[1::2]).any(axis=1).mean() == pytest.approx(
        banding.collision_chance(0.8), abs=0.006
    )
    assert not (keys[:-2] == keys[2:]).any()
    with pytest.raises(ValueError, match="cannot reach"):
        Banding.tuned(0.1, 0.99, 8)


def test_line_clusters_match_brute_force(documents):
    lines = [
        replace_words(generate_text(i % 12, 90), list(range(i % 7 * 3)), i % 5)
        for i in range(90)
    ]
    root = brute_force.components(
        list(range(90)),
        brute_force.similar_pairs([shingles(line, 5) for line in lines], 0.8),
    )
    expected_lines = [
        "" if root[i] // 3 < i // 3 else line for i, line in enumerate(lines)
    ]
    rows = [(key, "\n".join(lines[3 * key : 3 * key + 3])) for key in range(30)]
    result_df = dedup_paragraphs(
        documents(rows), ParagraphDedupConfig(passage_words=10_000)
    )
    assert 20 < expected_lines.count("") < 78
    assert dict(result_df.select("doc_id", "kept_text").collect()) == {
        key: "\n".join(expected_lines[3 * key : 3 * key + 3]) for key in range(30)
    }


def test_removes_duplicate_passages_and_preserves_clean_and_edge_case_rows(
    documents, odd_rows
):
    shared_passages = [generate_text(("passage", i), 50, "bb") for i in range(20)]
    footer = generate_text("footer", 12)
    passage_docs = [
        (
            key,
            f"{generate_text(key, 100 + key)} {shared_passages[key % 20]} {generate_text(-key - 1, 100)}",
        )
        for key in range(60)
    ]
    clean_docs = [
        (key, f"{generate_text(key, 200)}\n{footer}") for key in range(100, 110)
    ] + [(110, f"{generate_text('own', 60)}\n" * 2)]
    null_id_duplicate = (None, clean_docs[0][1].upper())
    rows = dedup_paragraphs(
        documents([*passage_docs, *clean_docs, *odd_rows, null_id_duplicate])
    ).collect()
    assert len(rows) == len(passage_docs) + len(clean_docs) + len(odd_rows) + 1
    for row in rows:
        removed = [
            row.text.encode()[start:end].decode() for start, end in row.removed_spans
        ]
        if row.text == null_id_duplicate[1]:
            assert len(row.kept_text) <= len(footer) + 1
        elif row.doc_id in range(101, 110):
            assert (removed, row.kept_text) == ([footer], row.text.removesuffix(footer))
        elif row.doc_id in range(20, 60):
            # Documents 13 and 53 also happen to share the word after the passage.
            shared_text = shared_passages[row.doc_id % 20] + (
                f" {generate_text(-14, 1)}" if row.doc_id == 53 else ""
            )
            assert (removed, row.kept_text) == (
                [shared_text],
                row.text.replace(shared_text, ""),
            )
        else:
            assert (removed, row.kept_text, row.set_id) == ([], row.text, "mine")


def test_removes_short_duplicate_lines_and_documents(documents):
    originals = [
        f"{generate_text('upper', 21)}\n{generate_text('lower', 16)}",
        generate_text("line", 29),
        generate_text("few", 3),
        "one",
    ]
    near_duplicate = replace_words(originals[1], [28])
    embedded_duplicate = f"{generate_text('before', 40)}\n{generate_text('lower', 16)}\n{generate_text('after', 40)}"
    result_df = dedup_paragraphs(
        documents(
            list(
                enumerate(
                    [
                        *originals,
                        *originals,
                        near_duplicate,
                        embedded_duplicate,
                        "one more",
                    ]
                )
            )
        )
    )
    expected = [
        *originals,
        "",
        "",
        "",
        "",
        "",
        embedded_duplicate.replace(generate_text("lower", 16), ""),
        "one more",
    ]
    assert dict(result_df.select("doc_id", "kept_text").collect()) == dict(
        enumerate(expected)
    )


def test_removes_near_duplicate_passages_in_full(documents):
    # The passages and their edits are synthetic.
    passage = generate_text("passage", 60, "bb")
    split_passage = generate_text("halves", 55, "bb")
    boilerplate = generate_text("form", 60, "bb")
    words = passage.split()
    retained = [passage, replace_words(passage, [27, 40]), " ".join(words[:29])]
    # The earliest documents containing these seeds have only part of the passage that later documents share.
    retained += [
        " ".join(split_passage.split()[:27]),
        " ".join(split_passage.split()[28:]),
        split_passage,
        " ".join(boilerplate.split()[:44]),
    ]
    duplicates = [replace_words(passage, [pos], pos) for pos in (5, 20, 30, 54)]
    duplicates += [
        " ".join(words[:29] + words[31:]),
        " ".join([*words[:30], "added", *words[30:]]),
        " ".join(words[9:39]),
    ]
    duplicates += [
        replace_words(split_passage, [27]),
        replace_words(boilerplate, [44]),
        passage.replace(" ", "\n", 3),
    ]
    variants = [*retained, boilerplate, *duplicates]
    expected_removed = [
        *([] for _ in retained),
        [retained[-1]],
        *([text] for text in duplicates),
    ]
    rows = [
        (key, f"{generate_text(key, 4, 'cc')} {text} {generate_text(-key - 1, 70)}")
        for key, text in enumerate(variants)
    ]
    result = dedup_paragraphs(documents(rows)).orderBy("doc_id").collect()
    assert [
        [row.text.encode()[start:end].decode() for start, end in row.removed_spans]
        for row in result
    ] == expected_removed


def test_near_duplicate_passage_recall_against_brute_force(documents):
    # Later documents copy part of an earlier variant, so a window's first document is often not the closest match.
    rng = random.Random(0)
    variants = [generate_text(("source", i), 120, "bb").split() for i in range(12)]
    while len(variants) < 200:
        words = rng.choice([variant for variant in variants if len(variant) > 50])
        words = words[rng.randrange(12) :][: rng.randint(28, 120)]
        for _ in range(rng.randrange(4)):
            pos = rng.randrange(len(words))
            words[pos : pos + rng.randrange(3)] = generate_text(
                (len(variants), pos), rng.randrange(3)
            ).split()
        variants.append(words)
    texts = [
        f"{generate_text(key, 60, 'cc')} {' '.join(words)} {generate_text(-key, 60)}"
        for key, words in enumerate(variants)
    ]
    expected = {
        (key, word_pos)
        for key, positions in enumerate(brute_force.repeated_words(texts))
        for word_pos in positions
    }

    removed = set()
    for row in dedup_paragraphs(documents(list(enumerate(texts)))).collect():
        for span in row.removed_spans:
            first, last = (row.text.encode()[:offset].count(b" ") for offset in span)
            removed |= {(row.doc_id, word_pos) for word_pos in range(first, last + 1)}
    assert len(expected) > 5000
    assert len(removed & expected) >= 0.95 * len(expected)
    assert len(removed - expected) <= 0.03 * len(expected)


def test_comparison_count_is_linear_when_all_documents_share_a_sentence(
    documents, monkeypatch
):
    sentence = generate_text("notice", 27, "bb")
    original_aligned = passages._aligned
    comparison_counts = []

    def spy_aligned(comparisons_df, *args):
        comparison_counts.append(comparisons_df.count())
        return original_aligned(comparisons_df, *args)

    monkeypatch.setattr(passages, "_aligned", spy_aligned)
    rows = [
        (
            key,
            f"{generate_text(key, 40)} before{key} {sentence} after{key} {generate_text(-key, 40, 'cc')}",
        )
        for key in range(2000)
    ]
    assert dedup_paragraphs(documents(rows)).filter("kept_text = text").count() == 2000
    assert 1999 <= sum(comparison_counts) <= 3 * 1999


def test_deduplicates_long_near_duplicates_and_periodic_texts(documents):
    long_text = generate_text("long", 30_000)
    periodic_text = "la di da " * 3000
    near_duplicate = replace_words(long_text, set(range(150, 29_900, 200)))
    rows = [
        (1, long_text),
        (2, f"{generate_text(2, 20_000, 'cc')} {near_duplicate}"),
        (3, periodic_text),
        (4, f"{generate_text(4, 40)} {periodic_text}"),
    ]
    expected = {
        1: long_text,
        2: f"{generate_text(2, 20_000, 'cc')} ",
        3: periodic_text,
        4: f"{generate_text(4, 40)}  ",
    }
    assert (
        dict(dedup_paragraphs(documents(rows)).select("doc_id", "kept_text").collect())
        == expected
    )


def test_handles_empty_input(documents):
    assert dedup_paragraphs(documents([])).isEmpty()
