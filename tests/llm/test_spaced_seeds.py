"""Test that spaced seeds find the same overlaps as a brute-force comparison of all alignments."""

import random
import re
from itertools import combinations

import pytest

from gangway.llm import spaced_seeds
from gangway.llm.spaced_seeds import OverlapConfig, find_overlaps, flag_contamination
from gangway.scratch import ScratchFolder
from tests.llm.brute_force import replace_words, has_matching_window, generate_text
from tests.support import assert_rows, physical_plan

ITEMS_SCHEMA = "item_id bigint, text string"


def test_tolerates_any_two_substitutions_at_varying_offsets(documents, frame):
    item = generate_text("item", 13)
    substitutions = [
        *combinations(range(13), 2),
        *random.Random(0).sample(list(combinations(range(13), 3)), 20),
    ]
    rows = [
        (key, f"{generate_text(key, 200 + key)} {replace_words(item, positions)}")
        for key, positions in enumerate(substitutions)
    ]
    flagged_df = flag_contamination(documents(rows), frame(ITEMS_SCHEMA, [(7, item)]))
    expected = [
        (key, True, [7], 11) if len(positions) == 2 else (key, False, [], 0)
        for key, positions in enumerate(substitutions)
    ]
    assert_rows(
        flagged_df.select("doc_id", "contaminated", "item_ids", "most_matched_words"),
        expected,
    )
    assert not re.search("Python|Arrow|Pandas", physical_plan(flagged_df))


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize(
    "holders", [0, spaced_seeds.MAX_HOLDERS], ids=["all seeds common", "all seeds rare"]
)
def test_three_word_vocabulary_matches_brute_force_without_broadcast(
    documents, frame, monkeypatch, holders
):
    monkeypatch.setattr(spaced_seeds, "MAX_HOLDERS", holders)
    rng = random.Random(1)
    texts, items = (
        [" ".join(rng.choices("abc", k=size)) for size in sizes]
        for sizes in (range(70), range(5, 25))
    )
    expected = [
        (a, b)
        for a, text in enumerate(texts)
        for b, item in enumerate(items)
        if has_matching_window(text, item)
    ]
    overlaps_df = find_overlaps(
        documents(list(enumerate(texts))), frame(ITEMS_SCHEMA, list(enumerate(items)))
    )
    assert 20 < len(expected) < 500
    assert_rows(overlaps_df.select("doc_id", "item_id").distinct(), expected)


def test_reports_overlap_position_ignoring_case_and_punctuation(documents, frame):
    item = generate_text("item", 30, "bb").replace("ß", "ss")
    text = f"{generate_text(1, 10)} “{replace_words(item, [0, 15]).title().replace(' ', ',  ')}” {generate_text(2, 10)}"
    overlaps_df = find_overlaps(
        documents([(1, text)]), frame(ITEMS_SCHEMA, [(7, item), (7, item)])
    )
    assert_rows(overlaps_df.drop("row"), [(1, 7, 11, 40, 28, 30)])


def test_short_items_require_exact_match_and_cjk_is_tokenised_by_character(
    documents, frame
):
    # The question is synthetic test data.
    short_item = generate_text("short", 7)
    question = "请问这艘𠮷船上一共有多少名乘客和船员？"
    texts = [
        f"{generate_text(0, 9)} {short_item}.",
        replace_words(short_item, [3]),
        f"他说{question.replace('共', '起')}然后走了",
        question[:9],
    ]
    flagged_df = flag_contamination(
        documents(list(enumerate(texts))),
        frame(ITEMS_SCHEMA, [(1, short_item), (2, question)]),
    )
    assert_rows(
        flagged_df.select("doc_id", "item_ids"), [(0, [1]), (1, []), (2, [2]), (3, [])]
    )


def test_shared_item_prefix_does_not_cause_join_explosion(
    documents, frame, monkeypatch
):
    prefix = generate_text("opening", 7, "bb")
    original_keep = ScratchFolder.keep
    row_counts = []
    items = [(key, f"{prefix} {generate_text(key, 12, 'cc')}") for key in range(300)]
    rows = [
        (key, f"{generate_text(key, 9)} {prefix} {generate_text(-key, 9)}")
        for key in range(1000)
    ]
    contaminated_text = " ".join(replace_words(items[5][1], [7, 9]).split()[:13])

    def keep_spy(scratch, df):
        stored_df = original_keep(scratch, df)
        row_counts.append(stored_df.count() if "shift" in stored_df.columns else 0)
        return stored_df

    monkeypatch.setattr(ScratchFolder, "keep", keep_spy)
    overlaps_df = find_overlaps(
        documents([*rows, (1000, contaminated_text)]), frame(ITEMS_SCHEMA, items)
    )
    assert_rows(overlaps_df.select("doc_id", "item_id", "n_matched"), [(1000, 5, 11)])
    assert 1000 < max(row_counts) < 1100


def test_edge_case_rows_in_documents_and_benchmark(documents, frame, odd_rows):
    items = [
        (1, None),
        (2, ""),
        (3, "one"),
        (4, odd_rows[4][1][-200:]),
        (5, odd_rows[5][1]),
        (None, odd_rows[7][1]),
        (6, odd_rows[9][1]),
    ]
    flagged_df = flag_contamination(documents(odd_rows), frame(ITEMS_SCHEMA, items))
    assert flagged_df.where("row = 'mine'").count() == len(odd_rows)
    expected = [
        (9004, [3]),
        (9005, [4]),
        (9006, [5]),
        (9006, [5]),
        (9007, []),
        (None, [6]),
    ]
    assert_rows(flagged_df.where("contaminated").select("doc_id", "item_ids"), expected)


def test_empty_inputs(documents, frame):
    assert (
        flag_contamination(
            documents([]), frame(ITEMS_SCHEMA, [(1, generate_text(1, 20))])
        ).collect()
        == []
    )
    assert_rows(
        flag_contamination(
            documents([(1, generate_text(1, 20))]), frame(ITEMS_SCHEMA, [])
        ).select("contaminated"),
        [(False,)],
    )


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss a window"):
        OverlapConfig(masks=("1111111", "111010111"))
