"""Feature encoding queries. Encoders are fitted on labelled rows and saved for reuse on other tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod

from gangway.functions.categories import as_level, flag_equals
from gangway.operators import encoders
from gangway.operators.feature_encoder import ColumnRoles, FeatureEncoder
from gangway.operators.folds import FOLD, DEFAULT_NUM_FOLDS
from gangway.operators.frames import union_with_source
from gangway.plans import features, passengers
from gangway.queries.inputs import (
    labelled,
    resolve_output_folder,
    load_training_data,
    unlabelled,
)
from gangway.runtime import store
from gangway.sources.tables import KEY, LABEL, read_table

ORDER_ROLES = ColumnRoles(
    key="o_orderkey",
    label="label",
    numeric=("o_totalprice",),
    one_hot=("o_orderpriority",),
    target=("o_custkey",),
)


def robust_scale(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Scale numeric columns by the training median and interquartile range to limit the influence of outliers."""
    columns = ["age", "fare", "sibsp", "parch", "fare_per_person"]
    train_df, combined_df = _load_train_and_combined(
        spark, tables, fare_per_person=passengers.fare_per_person()
    )
    scaler = encoders.RobustScaler.fit(train_df, columns)
    scaler.save_over(f"{resolve_output_folder(spark, output)}/scaler")
    return scaler.transform(combined_df).select("source", KEY, *columns)


def one_hot_encode(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """One-hot encode categorical columns using the levels seen in training."""
    train_df, combined_df = _load_train_and_combined(
        spark, tables, cabin_letter=passengers.cabin_letter()
    )
    encoder = encoders.OneHotLevels.fit(
        train_df, ["sex", "embarked", "cabin_letter", "pclass"]
    )
    encoder.save_over(f"{resolve_output_folder(spark, output)}/levels")
    return encoder.transform(combined_df).select(
        "source", KEY, "indicators", "unseen_columns"
    )


def target_encode(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Target-encode ``title`` and ``pclass_sex`` with their smoothed survival rates from training."""
    level_columns = {
        "title": as_level(passengers.title()),
        "pclass_sex": as_level(passengers.pclass_sex()),
    }
    train_df, combined_df = _load_train_and_combined(spark, tables, **level_columns)
    encoder = FeatureEncoder(ColumnRoles(KEY, LABEL, target=list(level_columns))).fit(
        train_df
    )
    encoder.save_over(f"{resolve_output_folder(spark, output)}/encoder")
    encoded_df = encoder.transform(combined_df).withColumnsRenamed(
        {f"cat_target__{name}": f"{name}_code" for name in level_columns}
    )
    return encoded_df.select(
        "source", KEY, "title", "title_code", "pclass_sex", "pclass_sex_code"
    )


def target_encode_tickets(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Target-encode the ticket number, a skewed, high-cardinality column, with its smoothed survival rate."""
    train_df, combined_df = _load_train_and_combined(
        spark, tables, ticket_number=passengers.ticket_number()
    )
    encoder = encoders.TargetCodes.fit(
        train_df, KEY, "ticket_number", LABEL, "ticket_code", rows_output="train_rows"
    )
    encoder.save_over(f"{resolve_output_folder(spark, output)}/ticket_codes")
    return encoder.transform(combined_df.select("source", KEY, "ticket_number"))


def target_encode_out_of_fold(spark: SparkSession, tables: str) -> DataFrame:
    """Target-encode titles out of fold to prevent label leakage. Folds are assigned by passenger ID."""
    fold = (pmod(KEY, lit(DEFAULT_NUM_FOLDS)) + 1).cast("int")
    train_df = labelled(spark, tables).select(
        KEY, fold.alias(FOLD), as_level(passengers.title()).alias("title"), LABEL
    )
    return encoders.target_encode_out_of_fold(
        train_df, KEY, "title", LABEL, FOLD, "title_code"
    ).drop(LABEL)


def encode_by_column_roles(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Encode the orders table using only its column roles, with no passenger-specific logic."""
    orders_df = read_table(spark, tables, "orders").withColumn(
        "label", flag_equals("o_orderstatus", "F")
    )
    encoder = FeatureEncoder(ORDER_ROLES).fit(orders_df)
    encoder.save_over(f"{resolve_output_folder(spark, output)}/encoder")
    encoded_df = encoder.levels.transform(encoder.transform(orders_df))
    return encoded_df.select(
        ORDER_ROLES.key, ORDER_ROLES.label, *encoder.readable_columns
    )


def preprocess_features(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Clean both passenger tables, derive and encode features, and save the wide-format tables and the encoder."""
    result = features.preprocess(labelled(spark, tables), unlabelled(spark, tables))
    result.write(resolve_output_folder(spark, output))
    combined_df = union_with_source(train=result.train, score=result.score)
    return combined_df.select("source", KEY, LABEL, *result.encoder.readable_columns)


def feature_catalog(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """List each encoded feature's source column and display name, and write the training table with display names."""
    training_data = load_training_data(spark, tables)
    display_names = features.get_display_names(
        training_data.encoder, read_table(spark, tables, "display_names")
    )
    store(
        training_data.encoder.wide(training_data.encoded(), display_names),
        f"{resolve_output_folder(spark, output)}/readable",
    )
    return training_data.encoder.catalog(spark, display_names)


def _load_train_and_combined(
    spark: SparkSession, tables: str, **derived_columns: Column
) -> tuple[DataFrame, DataFrame]:
    """Return the training table and its union with the scoring table, both with the derived columns added."""
    train_df, score_df = (
        read(spark, tables).withColumns(derived_columns)
        for read in (labelled, unlabelled)
    )
    return train_df, union_with_source(train=train_df, score=score_df)
