"""Input table schemas and Parquet readers that enforce them."""

from pyspark.sql import DataFrame, SparkSession

from gangway.operators.frames import require_columns

# Ordered mapping of column name to Spark SQL type.
Schema = dict[str, str]

KEY = "passenger_id"
LABEL = "survived"

PASSENGER_RECORD: Schema = {
    "pclass": "int",
    "full_name": "string",
    "sex": "string",
    "age": "double",
    "sibsp": "int",
    "parch": "int",
    "ticket": "string",
    "fare": "double",
    "cabin": "string",
    "embarked": "string",
}
PASSENGERS: Schema = {KEY: "bigint", **PASSENGER_RECORD}
LABELLED_PASSENGERS: Schema = {KEY: "bigint", LABEL: "int", **PASSENGER_RECORD}

# Timestamps are timezone-naive and represent UTC, so results do not depend on the session time zone.
SCHEMAS: dict[str, Schema] = {
    "passengers_train": LABELLED_PASSENGERS,
    "passengers_score": PASSENGERS,
    "passengers_past": PASSENGERS,
    "passenger_feed": {
        "message_id": "bigint",
        **PASSENGERS,
        "changed_at": "timestamp_ntz",
    },
    "manifest_lines": {
        "file_id": "bigint",
        "line_no": "bigint",
        "labelled": "boolean",
        "line_text": "string",
    },
    "holdout_scores": {
        "run_id": "bigint",
        "fold": "int",
        KEY: "bigint",
        LABEL: "int",
        "probability": "double",
    },
    "member_scores": {
        KEY: "bigint",
        "model_id": "bigint",
        "probability": "double",
        "scored_at": "timestamp_ntz",
    },
    "outcome_reports": {
        "report_id": "bigint",
        KEY: "bigint",
        LABEL: "int",
        "reported_at": "timestamp_ntz",
    },
    "training_logs": {
        "model_id": "bigint",
        "run_id": "bigint",
        "fold": "int",
        "metric": "string",
        "epoch_values": "array<double>",
    },
    "display_names": {"feature": "string", "display_name": "string"},
    "orders": {
        "o_orderkey": "bigint",
        "o_custkey": "bigint",
        "o_orderstatus": "string",
        "o_totalprice": "double",
        "o_orderpriority": "string",
    },
    "embeddings": {"vec_id": "bigint", "embedding": "array<double>", "label": "int"},
}


def to_ddl(schema: Schema) -> str:
    """Convert the schema to a DDL string for Spark readers."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in schema.items())


def conform_to_schema(df: DataFrame, schema: Schema, source_name: str) -> DataFrame:
    """Select and cast the columns in ``schema``. A missing column raises an error instead of being null-filled."""
    require_columns(df, schema, source_name)
    return df.selectExpr(
        *(f"CAST(`{name}` AS {dtype}) AS `{name}`" for name, dtype in schema.items())
    )


def table_path(folder: str, table_name: str) -> str:
    """Return the path of a table under ``folder``. The table may be a single Parquet file or a directory."""
    return f"{folder.rstrip('/')}/{table_name}.parquet"


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read a table from ``folder`` and conform it to its schema in ``SCHEMAS``."""
    return conform_to_schema(
        spark.read.parquet(table_path(folder, table_name)),
        SCHEMAS[table_name],
        table_name,
    )
