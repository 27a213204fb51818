"""End-to-end tests for command-line jobs and the side outputs written by queries."""

import json

import pandas as pd
import pytest
from pyspark.sql.functions import col

from gangway import queries
from gangway.plans import features
from gangway.queries import encoding
from gangway.queries.inputs import labelled
from gangway.sources.tables import read_table
from tests.support import column


def test_colliding_display_names_produce_unique_columns(
    spark, awkward_tables, tmp_path
):
    catalog_df = encoding.feature_catalog(spark, awkward_tables, str(tmp_path))
    columns = list(pd.read_parquet(tmp_path / "readable").columns)
    assert [name.split("~")[0] for name in columns[2:]] == column(
        catalog_df.orderBy("feature_no"), "display_name"
    )
    assert columns[:4] + columns[-1:] == [
        "passenger_id",
        "survived",
        "Years, lived.",
        "years, LIVED.~2",
        "survived~2",
    ]


def test_rejects_fares_with_too_many_equal_values(spark, small_tables):
    with pytest.raises(ValueError, match="fare has too many equal values"):
        features.engineer_features(
            labelled(spark, small_tables).withColumn("fare", col("pclass") * 1.0)
        )
