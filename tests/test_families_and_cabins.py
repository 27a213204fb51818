"""Tests for extended families and shared cabins. All names, tickets and cabins are synthetic."""

import random

import pandas as pd
import pytest
from gangway.operators import components, sharing
from gangway.plans.cabins import cabin_locations
from gangway.plans.kinship import family_report
from tests.support import assert_rows, collect_by_key

# Columns: ID, label, name, age, ticket and cabin.
LABELLED = [
    (1, 1, "Vald, Mr. Oren", 40, "11", None),
    (2, 1, "Vald, Mrs. Oren (Ina  Pell ) (Other)", 38, "11", "C1"),
    (4, 0, "Kest, Mrs. Ub (Ode Pell)", 12, "22", None),
    (5, 0, "Vald, Mr. Stranger", 0, "C1", "11"),
    (6, 0, "Brume, Mr. Tol (unclosed", 0.5, "33", None),
    (7, 0, "Brume, Mr. Tol ( )", None, "33", None),
    (8, 1, "brume, Mr. Lower", 3, "33", None),
    (9, 1, "No Comma (Wen)", 3, None, "D2"),
    (10, 1, "Wen, Miss. Ea", 13, None, "D2"),
]
UNLABELLED = [
    (3, None, "Pell, Miss. Ada", 9, "22", "C1"),
    (6, None, "Wen, Mr. Same Id", 30, None, None),
]


@pytest.mark.usefixtures("as_if_huge")
def test_family_report_handles_long_chain_and_large_component(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(components, "LINKS_PER_BLOCK", 2000)
    df = spark.range(9000).selectExpr(
        "id AS passenger_id",
        "0 AS survived",
        "'Vald, Mr. Oren' AS full_name",
        "30D AS age",
        "CASE WHEN id < 300 THEN string(id DIV 2) WHEN id >= 6000 THEN 'agency' END AS ticket",
        "if(id < 300, string((id + 1) DIV 2), '') AS cabin",
    )
    report_df = family_report(
        df.where("passenger_id % 5 > 0"),
        df.where("passenger_id % 5 = 0"),
        str(tmp_path),
    )
    sizes_df = (
        report_df.where("members > 1")
        .groupBy("family_id", "members", "labelled_members")
        .count()
    )
    assert_rows(sizes_df, [(0, 300, 240, 300), (6000, 3000, 2400, 3000)])
    assert report_df.count() == 9000


def test_cabins_are_parsed_strictly_and_cabin_mates_are_counted_once(frame):
    cabins = [
        "F G173",
        "C23  C025 C25",
        "C25 C23 C4",
        "c1 C1a CC1 C1\t C1234567890",
        "C999999999",
        None,
    ]
    assert_rows(
        cabin_locations(
            frame("passenger_id bigint, cabin string", list(enumerate(cabins)))
        ),
        [
            (0, 1, "G", 173, "odd", 0.0, 0),
            (1, 2, "C", 23, "odd", 0.25, 1),
            (2, 3, "C", 25, "odd", 0.5, 1),
            (3, 0, *[None] * 5),
            (4, 1, "C", 999_999_999, "odd", 0.75, 0),
            (5, 0, *[None] * 5),
        ],
    )


def test_overlap_counts_match_brute_force_for_small_and_large_sets(frame):
    rng = random.Random(0)
    sets = [
        rng.choices(range(400), k=rng.choice([0, 1, 1, 2, 3, 8, 12, 70]))
        for _ in range(200)
    ]
    sets += [[7, 1000 + i] for i in range(100)] + sets[:30] + [[5000], [5000], None]
    df = frame("key int, held array<int>", list(enumerate(sets)))
    assert collect_by_key(
        sharing.count_sharers(df, "key", "held", "mates"), "key", "mates"
    ) == {
        key: (
            sum(not set(items).isdisjoint(other or ()) for other in sets) - 1
            if items
            else None
        )
        for key, items in enumerate(sets)
    }
