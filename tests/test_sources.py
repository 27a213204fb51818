"""Tests for reading and writing CSV files. All records and corrupted lines are synthetic."""

import csv
import math
import random
from pathlib import Path

import pytest
from pyspark.sql.functions import count, expr, spark_partition_id

from gangway.operators.impute import Medians
from gangway.queries import ingest
from gangway.runtime import store
from gangway.sources import files, manifests
from gangway.sources.tables import LABELLED_PASSENGERS, SCHEMAS, to_ddl, read_table
from tests.awkward_tables import LABELLED_HEADER
from tests.support import assert_rows, assert_same_rows, settings

EDGE_CASE_TEXTS = [
    "a,b",
    'say "hi"',
    '"',
    " outer ",
    "back\\",
    '\\"',
    "two\nlines",
    "cr\rlf\r\n",
    "007",
    "Ørn 😀",
    "#x",
    "NaN",
]


def read_with_python(folder: Path) -> list[list[list[str]]]:
    tables = []
    for path in sorted(folder.glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            tables.append(list(csv.reader(file, strict=True)))
    return tables


@pytest.mark.parametrize("write", [store, lambda _, path: Medians({}).save_over(path)])
def test_unrelated_files_are_never_overwritten(spark, tmp_path, write):
    (tmp_path / "notes.txt").write_text("keep me")
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError, match="left alone"):
            write(spark.range(1), str(path))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    folder = tmp_path / "raw"
    folder.mkdir()
    labelled = [
        f'{line_no},1,3,"Vald, Mr. Ørn",male,22,1,0,007,7.25,,S'
        for line_no in range(2, 401)
    ]
    labelled[98], labelled[198] = "", '200,1,3,"Unclosed'
    (folder / "a.csv").write_bytes(
        "\r\n".join([LABELLED_HEADER, *labelled, ""]).encode()
    )
    (folder / "b c.csv").write_text(
        LABELLED_HEADER.replace("Survived,", "") + "\n2,1,Name,female,,0,0,1,,,"
    )

    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "1000",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        lines = manifests.read_manifest_folder(spark, str(folder))
        assert lines.select(spark_partition_id()).distinct().count() > 10
    # Restoring the settings changes the file splits, as happens when a cluster loses an executor.
    loaded = manifests.load_manifests(lines, str(tmp_path / "out"))

    by_file = loaded.passengers.groupBy("file_id", "survived")
    summary = by_file.agg(count("*"), expr("every(passenger_id = line_no)"))
    assert_rows(summary.drop("file_id"), [(1, 397, True), (None, 1, True)])
    (bad_row,) = loaded.quarantine.collect()
    assert bad_row.file_path.endswith("a.csv")
    assert (bad_row.line_no, bad_row.line_text, bad_row.reason) == (
        200,
        '200,1,3,"Unclosed\r',
        "wrong quoting",
    )


def test_every_line_is_skipped_loaded_or_quarantined(spark, awkward_tables, tmp_path):
    valid_df = ingest.load_manifest_csv(spark, awkward_tables, str(tmp_path))
    quarantine_df = spark.read.parquet(str(tmp_path / "quarantine"))
    lines = read_table(spark, awkward_tables, "manifest_lines")
    records = lines.filter(
        "line_text NOT IN ('', '\\r') AND line_text NOT LIKE 'PassengerId,%'"
    )
    key_columns = ["file_id", "line_no"]
    assert quarantine_df.columns == [*key_columns, "line_text", "reason"]
    assert_same_rows(
        valid_df.select(*key_columns).union(quarantine_df.select(*key_columns)),
        records.select(*key_columns),
    )


def test_fast_path_validation_never_accepts_malformed_lines(frame):
    # Generate deliberately corrupted copies of one synthetic record.
    rng = random.Random(0)
    record = '12,1,3,"Vald, Mr. ""Ørn""",male,22.5,1,0,007,7.25,,S'
    fragments = [
        '"',
        ",",
        "\r",
        "\n",
        "-",
        ".",
        " ",
        "x",
        "",
        "9" * 9,
        "9" * 18,
        "9" * 400,
    ]

    def corrupt(text: str) -> str:
        offset = rng.randrange(len(text) + 1)
        return text[:offset] + rng.choice(fragments) + text[offset + rng.randrange(3) :]

    records = {True: record, False: record.replace("1,", "", 1)}
    rows = [
        (1, line_no, line_no % 2 == 0, corrupt(corrupt(records[line_no % 2 == 0])))
        for line_no in range(6000)
    ]
    lines = frame(to_ddl(SCHEMAS["manifest_lines"]), rows)
    malformed_df = manifests.bad_lines(lines)
    assert 1000 < malformed_df.count() < 5500
    assert_same_rows(
        malformed_df,
        manifests.classify_lines(lines)
        .filter("status = 'bad'")
        .select(*malformed_df.columns),
    )


def test_passengers_with_outcomes_are_written_as_training_table(
    spark, awkward_tables, tmp_path
):
    joined_df = ingest.attach_outcomes(spark, awkward_tables, str(tmp_path))
    labelled_df = spark.read.parquet(str(tmp_path / "labelled"))
    assert dict(labelled_df.dtypes) == LABELLED_PASSENGERS
    assert_same_rows(
        labelled_df.select("passenger_id", "survived"),
        joined_df.select("passenger_id", "survived").dropna(),
    )


def test_read_json_treats_truncated_file_as_missing(spark, tmp_path):
    path = tmp_path / "note.json"
    assert files.read_json(spark, str(path)) is None
    files.write_json(spark, str(path), {"port": "Ø"})
    assert files.read_json(spark, str(path)) == {"port": "Ø"}
    (tmp_path / "cut.json").write_text('{"po')
    assert files.read_json(spark, str(tmp_path / "cut.json")) is None
