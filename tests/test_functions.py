"""Tests for column expressions against hand-computed values."""

import math

import pytest

from gangway.functions import categories, losses, numeric, text
from gangway.functions.columns import as_column
from gangway.plans import passengers
from tests import brute_force


@pytest.fixture
def evaluate(frame):
    return lambda expression, schema, rows: [
        row[0] for row in frame(schema, rows).select(expression).collect()
    ]


def test_dots_and_backticks_in_column_names_are_escaped(frame):
    assert frame("a int", [4]).toDF("x.`y").select(as_column("x.`y")).first()[0] == 4


def test_ticket_numbers_and_prefixes(evaluate):
    tickets = ["A/5 10020", "0010007", "LINE", "9" * 25, "٣", None]
    assert evaluate(passengers.ticket_number(), "ticket string", tickets) == [
        5,
        10007,
        None,
        1e25,
        None,
        None,
    ]
    assert evaluate(passengers.ticket_prefix(), "ticket string", tickets) == [
        "A",
        "NUM",
        "LINE",
        "NUM",
        "NUM",
        "NUM",
    ]


def test_titles_and_surnames(evaluate):
    # The names are synthetic.
    names = [
        "Vald, Mr. O. Ren",
        " Kest , the Countess. of X",
        "Nova, Dona. Ix",
        "Hob DR. Loud",
        ",Mr. Tight",
        None,
    ]
    assert evaluate(passengers.title(), "full_name string", names) == [
        "Mr",
        "Rare",
        "Dona",
        "DR",
        None,
        None,
    ]
    assert evaluate(passengers.surname(), "full_name string", names) == [
        "Vald",
        "Kest",
        "Nova",
        None,
        None,
        None,
    ]


def test_decks(evaluate):
    cabins = ["B7", "F E1", "T3", "b7", " B7", "Unknown", "", None]
    assert evaluate(passengers.deck(), "cabin string", cabins) == [
        "ABC",
        "FG",
        *[None] * 6,
    ]
    assert evaluate(text.first_char("cabin"), "cabin string", cabins) == [
        "B",
        "F",
        "T",
        "b",
        " ",
        "U",
        None,
        None,
    ]


def test_bins_include_their_upper_edge(evaluate):
    ages = [0.0, 12.0, 12.5, 20.0, 30.0, 50.0, 50.5, math.nan, None]
    groups = [
        None,
        "Child",
        "Teen",
        "Teen",
        "Young_Adult",
        "Adult",
        "Senior",
        None,
        None,
    ]
    assert evaluate(passengers.AGE_GROUPS.label("age"), "age double", ages) == groups
    assert evaluate(categories.bin_fixed("x", [0, 1], ["in"]), "x int", [0, 1, 2]) == [
        None,
        "in",
        None,
    ]


def test_duplicate_edges_resolve_to_lowest_matching_bin(evaluate):
    bins = categories.Bins((1, 1, 1, 3), ("a", "b", "c"), include_lowest=True)
    assert evaluate(bins.label("x"), "x int", [0, 1, 2]) == [None, "a", "c"]


def test_bins_need_one_more_edge_than_labels():
    with pytest.raises(ValueError, match="need 3 edges"):
        categories.Bins((0, 1), ("a", "b"))


def test_feature_cross_is_null_if_any_input_is_null(evaluate):
    rows = [(3, "male"), (1, None), (None, "x")]
    assert evaluate(categories.cross_features(["a", "b"]), "a int, b string", rows) == [
        "3_male",
        None,
        None,
    ]


def test_flags_and_recoding(evaluate):
    values = ["a", "b", None]
    assert evaluate(categories.flag_equals("x", "a"), "x string", values) == [1, 0, 0]
    assert evaluate(categories.level_indicator("x", "missing"), "x string", values) == [
        0,
        0,
        1,
    ]
    assert evaluate(
        categories.collapse_values("x", ["b"], "z"), "x string", values
    ) == ["a", "z", None]
    assert evaluate(categories.map_values("x", {"a": 1}), "x string", values) == [
        1,
        None,
        None,
    ]


def test_missing_probabilities_do_not_exceed_threshold(evaluate):
    values = [0.5, 0.51, math.nan, None]
    assert evaluate(numeric.threshold("p"), "p double", values) == [0, 1, 0, 0]
    assert evaluate(numeric.fill_null_or_nan("p", 0.25), "p double", values) == [
        0.5,
        0.51,
        0.25,
        0.25,
    ]


def test_sums_and_ratios(evaluate):
    rows = [(3, 2), (1, 0), (None, 1)]
    assert evaluate(numeric.row_sum(["a", "b"], 1), "a int, b int", rows) == [
        6,
        2,
        None,
    ]
    assert evaluate(numeric.ratio("a", "b"), "a int, b int", rows) == [1.5, None, None]


def test_digamma_matches_harmonic_number_formula(evaluate):
    counts = [*range(1, 40), 1000, 123_456]
    expected = pytest.approx([brute_force.digamma(n) for n in counts], abs=1e-13)
    assert evaluate(numeric.digamma("n"), "n bigint", counts) == expected
    assert evaluate(numeric.digamma("n"), "n bigint", [0, 10**15]) == [
        None,
        pytest.approx(math.log(1e15)),
    ]


def test_losses_are_finite_for_fully_confident_wrong_predictions(evaluate):
    rows = [(1, 0.0), (0, 1.0)]
    cross_entropy = evaluate(
        losses.cross_entropy_loss("y", "p"), "y int, p double", rows
    )
    focal = evaluate(losses.focal("y", "p", 2.0, 0.25), "y int, p double", rows)
    assert cross_entropy == pytest.approx([-0.95 * math.log(1e-7)] * 2)
    assert focal == pytest.approx([-0.25 * math.log(1e-9), -0.75 * math.log(1e-9)])
