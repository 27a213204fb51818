"""Shared pytest fixtures for the Spark session and test data."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pandas as pd
import pytest
from pyspark.sql import DataFrame, SparkSession

from gangway.operators import neighbours, ordering, selection
from gangway.operators.lookup import BROADCAST_BYTES_CONF_KEY
from gangway.runtime import get_shared_folder, create_small_df
from gangway.session import build_session
from tests.awkward_tables import write_edge_case_tables
from tests.support import settings


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = build_session(
        "local[*]", {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "6g"}
    )
    session.sparkContext.setLogLevel("ERROR")
    get_shared_folder(session)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_tables(data_root: Path) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_tables(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def train(small_tables: str) -> pd.DataFrame:
    return (
        pd.read_parquet(f"{small_tables}/passengers_train.parquet")
        .set_index("passenger_id")
        .sort_index()
    )


@pytest.fixture(scope="session")
def score(small_tables: str) -> pd.DataFrame:
    return (
        pd.read_parquet(f"{small_tables}/passengers_score.parquet")
        .set_index("passenger_id")
        .sort_index()
    )


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def frame(spark: SparkSession) -> Callable[[str, list], DataFrame]:
    """Return a factory that builds a DataFrame from a schema and rows. Single-column rows may be scalars."""
    return lambda schema, rows: create_small_df(
        spark, [row if isinstance(row, tuple) else (row,) for row in rows], schema
    )


@pytest.fixture
def as_if_huge(spark: SparkSession, monkeypatch: pytest.MonkeyPatch) -> Iterator[None]:
    """Lower all size thresholds so that small tables exercise the code paths for very large ones."""
    monkeypatch.setattr(ordering, "MIN_ROWS_PER_BLOCK", 5)
    monkeypatch.setattr(ordering, "FAN_IN", 8)
    monkeypatch.setattr(neighbours, "POINTS_PER_BLOCK", 15)
    monkeypatch.setattr(selection, "BUCKETS_PER_LOG_UNIT", 1)
    monkeypatch.setattr(selection, "BUCKETS_PER_DIVISION", 20)
    no_broadcast_conf = {
        BROADCAST_BYTES_CONF_KEY: "-1",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(
        spark,
        {**no_broadcast_conf, "spark.sql.adaptive.coalescePartitions.enabled": "false"},
    ):
        yield
