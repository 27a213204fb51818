"""Queries that ingest and export passenger records and labels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from gangway.plans import outcomes
from gangway.queries.inputs import resolve_output_folder
from gangway.runtime import store
from gangway.sources import manifests
from gangway.sources.passengers import read_passenger_csv, write_passenger_csv
from gangway.sources.tables import KEY, LABEL, LABELLED_PASSENGERS, read_table


def load_manifest_csv(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Parse raw CSV lines into a typed table and quarantine malformed lines."""
    lines_df = read_table(spark, tables, "manifest_lines")
    return manifests.load_manifests(
        lines_df, resolve_output_folder(spark, output)
    ).passengers


def quarantine_reasons(spark: SparkSession, tables: str) -> DataFrame:
    """Count malformed lines by file and reason, with the first line number to help the sender fix them."""
    malformed_df = manifests.bad_lines(read_table(spark, tables, "manifest_lines"))
    return malformed_df.groupBy("file_id", "reason").agg(
        count("*").alias("bad_lines"), F.min("line_no").alias("first_line_no")
    )


def infer_manifest_schema(spark: SparkSession, tables: str) -> DataFrame:
    """Infer each raw CSV file's column names and types from all of its records."""
    return manifests.infer_schemas(read_table(spark, tables, "manifest_lines"))


def export_passengers_csv(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    single_file: bool = False,
) -> DataFrame:
    """Write the labelled passengers as standard CSV files and return the rows read back from them."""
    path = f"{resolve_output_folder(spark, output)}/passengers"
    write_passenger_csv(
        read_table(spark, tables, "passengers_train"), path, single_file
    )
    return read_passenger_csv(spark, path, LABELLED_PASSENGERS, multiline=True)


def attach_outcomes(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Join past passengers to their latest reported outcome and write the matched rows as a new labelled table."""
    passengers_df, reports_df = (
        read_table(spark, tables, name)
        for name in ("passengers_past", "outcome_reports")
    )
    joined_df = store(outcomes.join_outcomes(passengers_df, reports_df))
    store(
        outcomes.select_labelled_passengers(joined_df),
        f"{resolve_output_folder(spark, output)}/labelled",
    )
    return joined_df.select(KEY, "pclass", "sex", LABEL, "reports", "conflicting")
