"""Tests for scalers and encoders: hand-computed values, persistence and target leakage."""

import numpy as np
import pytest
from pyspark.sql.functions import col, expr

from gangway.operators.encoders import (
    OneHotLevels,
    RobustScaler,
    TargetCodes,
    target_encode_out_of_fold,
)
from gangway.operators.feature_encoder import (
    ColumnRoles,
    FeatureEncoder,
    FeatureEncoderModel,
)
from gangway.operators.frames import (
    make_names_unique,
    preview,
    rename_features,
    drop_raw_columns,
)
from tests.support import (
    assert_rows,
    assert_same_rows,
    collect_by_key,
    column,
    physical_plan,
)

ROLES = ColumnRoles(
    "key", "y", numeric=["x"], one_hot=["colour"], target=["shop"], passthrough=["flag"]
)


@pytest.fixture
def table(frame):
    colours = ["red", "Red", "a.b`c", None]
    rows = [
        (key, key % 2, float(key), colours[key % 4], key % 3 or None, key % 2, "unused")
        for key in range(12)
    ]
    return frame(
        "key int, y int, x double, colour string, shop int, flag int, note string", rows
    )


@pytest.mark.parametrize(
    ("values", "scaled"),
    [
        ([1, 2, 3, 10], [-1 / 2, -1 / 6, 1 / 6, 5 / 2]),
        ([1, 1, 1, 1, 9], [0, 0, 0, 0, 8]),
        ([None, None], [None, None]),
    ],
)
def test_robust_scaling(frame, values, scaled):
    df = frame("x int", values)
    assert column(RobustScaler.fit(df, ["x"]).transform(df), "x") == pytest.approx(
        scaled
    )


def test_iqr_uses_median_imputed_values_for_any_null_count(frame):
    columns = {
        f"c{n_nulls}": [None] * n_nulls + [1.7**rank for rank in range(11 - n_nulls)]
        for n_nulls in range(11)
    }
    df = frame(
        ", ".join(f"{name} double" for name in columns), list(zip(*columns.values()))
    )
    scaler = RobustScaler.fit(df, df.columns)
    for name, values in columns.items():
        raw = np.array(values, dtype=float)
        q1, q3 = np.quantile(np.nan_to_num(raw, nan=np.nanmedian(raw)), [0.25, 0.75])
        assert (scaler.medians[name], scaler.ranges[name]) == pytest.approx(
            (np.nanmedian(raw), q3 - q1 or 1)
        )


def test_unseen_level_sets_no_indicator(frame):
    encoder = OneHotLevels.fit(frame("x string", ["b", "a"]), ["x"])
    encoded_df = encoder.transform(frame("x string", ["a", "z", None]))
    assert_rows(encoded_df, [("a", [1, 0], 0), ("z", [0, 0], 1), (None, [0, 0], 1)])


def test_one_hot_rejects_too_many_levels(spark):
    with pytest.raises(ValueError, match="more than 5 levels"):
        OneHotLevels.fit(spark.range(6), ["id"], max_levels=5)


def test_target_encoder_save_load_round_trip(frame, tmp_path):
    outcomes = [("A", 1)] * 15 + [("A", 0)] * 5 + [("B", 1)] * 5 + [("B", 0)] * 25
    train_df = frame(
        "key int, x string, y int", [(key, *row) for key, row in enumerate(outcomes)]
    )
    TargetCodes.fit(train_df, "key", "x", "y", "code").save_over(
        str(tmp_path / "codes")
    )
    encoded_df = TargetCodes.load(str(tmp_path / "codes")).transform(
        frame("key int, x string", list(enumerate("ABC")))
    )
    assert collect_by_key(encoded_df, "x", "code") == pytest.approx(
        {"A": 0.575, "B": 0.229420, "C": 0.4}, abs=1e-6
    )


def test_out_of_fold_encoding_does_not_leak_labels(table):
    def encode(df):
        return collect_by_key(
            target_encode_out_of_fold(df, "key", "colour", "y", "fold", "code"),
            "key",
            "code",
        )

    folds_df = table.withColumn("fold", col("key") % 3)
    before = encode(folds_df)
    after = encode(folds_df.withColumn("y", expr("if(fold = 0, 1, y)")))
    assert [key for key in sorted(before) if before[key] == after[key]] == [0, 3, 6, 9]
    assert set(encode(folds_df.filter("fold = 0")).values()) == {None}


def test_feature_representations_are_consistent(spark, table):
    encoder = FeatureEncoder(ROLES).fit(table)
    indicators = [
        f"cat_onehot__colour_{level}" for level in ("Red", "a.b`c", "missing", "red")
    ]
    assert column(encoder.catalog(spark), "feature") == [
        "num__x",
        *indicators,
        "cat_target__shop",
        "bin__flag",
    ]

    encoded_df = encoder.transform(table)
    wide_by_key = {row[0]: list(row[2:]) for row in encoder.wide(encoded_df).collect()}
    for row in encoded_df.collect():
        flags = [int(name in row.indicators) for name in indicators]
        assert (
            row.features
            == wide_by_key[row.key]
            == [row.num__x, *flags, row.cat_target__shop, row.bin__flag]
        )


def test_feature_encoder_save_load_round_trip(table, tmp_path):
    encoder = FeatureEncoder(ROLES).fit(table)
    encoder.save_over(str(tmp_path / "encoder"))
    unlabelled_df = table.drop("y")
    loaded = FeatureEncoderModel.load(str(tmp_path / "encoder"))
    assert_same_rows(loaded.transform(unlabelled_df), encoder.transform(unlabelled_df))


def test_error_lists_missing_columns(table):
    with pytest.raises(ValueError, match=r"lacks the column\(s\) y, shop"):
        FeatureEncoder(ROLES).fit(table.drop("y", "shop"))


def test_selecting_renaming_and_previewing(table):
    selected_df = drop_raw_columns(
        table, "key", "y", ["key", "y", "note", "shop", "flag", "absent"]
    )
    renamed_df = rename_features(
        selected_df, {"x": "Size, in m.", "COLOUR": "wrong case", "absent": "unused"}
    )
    assert renamed_df.columns == ["key", "y", "Size, in m.", "colour"]
    assert column(preview(table.repartition(3), "key"), "key") == [0, 1, 2, 3, 4]


def test_make_names_unique_is_case_insensitive():
    assert make_names_unique(["a", "A", "a~2", "b"]) == ["a", "A~2", "a~2~2", "b"]


@pytest.mark.parametrize(("size", "copied"), [(1, False), (64, False), (65, True)])
def test_low_cardinality_one_hot_avoids_extra_array_copy(spark, size, copied):
    encoder = OneHotLevels({"id": [str(level) for level in range(size)]})
    encoded_df = encoder.transform(spark.range(size + 1))
    assert collect_by_key(encoded_df, "id", "indicators") == dict(
        enumerate(np.eye(size + 1, size, dtype=int).tolist())
    )
    assert ("slice(" in physical_plan(encoded_df)) == copied
