"""Feature pipeline: clean raw passenger data, derive features and encode them.

Cleaning and feature engineering use each table's own statistics. Scaling, category levels and target encodings are
fitted on the labelled table only, so scoring data never leaks into training.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from gangway.functions.categories import Bins
from gangway.operators.binning import quantile_bins
from gangway.operators.feature_encoder import FeatureEncoder, FeatureEncoderModel
from gangway.operators.folds import DEFAULT_NUM_FOLDS, SEED, assign_folds
from gangway.operators.frames import require_columns, drop_raw_columns, nans_to_nulls
from gangway.operators.groups import group_size_lookup
from gangway.operators.impute import impute_constant, most_frequent, build_knn_lookup
from gangway.operators.lookup import Lookup, join_lookups
from gangway.operators.quantiles import MEDIAN, group_quantiles
from gangway.plans import passengers
from gangway.runtime import (
    checkpoint_with_sums,
    run_in_parallel,
    repartition_if_needed,
    store,
)
from gangway.sources.tables import KEY, LABEL, LABELLED_PASSENGERS, PASSENGERS

# Source columns that are no longer needed after feature engineering.
RAW_COLUMNS = (
    "pclass",
    "full_name",
    "ticket",
    "ticket_number",
    "sibsp",
    "parch",
    "cabin",
)


def clean_missing(raw: DataFrame) -> DataFrame:
    """Impute age (KNN), fare (class median), cabin (constant) and port (mode), and add ``deck``.

    KNN distances use the original fares, before imputation.
    """
    rows = _validate_raw_input(raw)
    age_lookup, fare_lookup, port_mode = run_in_parallel(
        rows.sparkSession,
        partial(_build_age_lookup, rows),
        lambda: _build_median_fare_lookup(*_fare_counts(rows)),
        partial(_most_frequent_port, rows),
    )
    return _fill_missing_values(
        join_lookups(rows, age_lookup, fare_lookup, row_key=KEY), port_mode
    ).withColumn("deck", passengers.deck())


def engineer_features(raw: DataFrame) -> DataFrame:
    """Clean as in ``clean_missing``, and add the family, fare, age, title, ticket-group and crossed features.

    Raises a ``ValueError`` if the fares vary too little to form five quantile bins.
    """
    rows = _validate_raw_input(raw).withColumn(
        "ticket_number", passengers.ticket_number()
    )
    age_lookup, (fare_lookup, fare_bins), port_mode, ticket_lookup = run_in_parallel(
        rows.sparkSession,
        *(
            partial(fit_fn, rows)
            for fit_fn in (
                _build_age_lookup,
                _build_fare_lookup_and_bins,
                _most_frequent_port,
                _build_ticket_size_lookup,
            )
        ),
    )
    cleaned = _fill_missing_values(
        join_lookups(
            passengers.add_text_features(repartition_if_needed(rows)),
            age_lookup,
            fare_lookup,
            ticket_lookup,
            row_key=KEY,
        ),
        port_mode,
    )
    return passengers.add_derived_features(cleaned).withColumn(
        "fare_range", fare_bins.label("fare")
    )


def _validate_raw_input(raw: DataFrame) -> DataFrame:
    require_columns(raw, PASSENGERS, "the passenger table")
    return nans_to_nulls(raw)


def _build_age_lookup(rows: DataFrame) -> Lookup:
    return build_knn_lookup(
        rows, KEY, "age", passengers.SIMILARITY_CELLS, passengers.SIMILARITY_AXIS
    )


def _build_median_fare_lookup(counts: DataFrame, num_rows: int) -> Lookup:
    non_null_counts = counts.dropna().withColumnRenamed("fare", "value")
    return Lookup.build(
        group_quantiles(
            non_null_counts, ["pclass"], {"group_median": MEDIAN}, num_rows
        ),
        ["pclass"],
    )


def _fare_counts(rows: DataFrame) -> tuple[DataFrame, int]:
    """Return counts ``n`` by class and fare, and that table's row count. All fare statistics derive from it."""
    counts, sums = checkpoint_with_sums(
        rows.groupBy("pclass", "fare").agg(count("*").alias("n"))
    )
    return counts, sums["rows"]


def _build_fare_lookup_and_bins(rows: DataFrame) -> tuple[Lookup, Bins]:
    counts, num_rows = _fare_counts(rows)
    fare_lookup = _build_median_fare_lookup(counts, num_rows)
    imputed = join_lookups(counts, fare_lookup, row_key="fare").withColumn(
        "fare", coalesce("fare", "group_median")
    )
    return fare_lookup, quantile_bins(
        imputed, "fare", passengers.FARE_RANGES, weight="n"
    )


def _most_frequent_port(rows: DataFrame) -> str | None:
    return most_frequent(rows, "embarked")


def _build_ticket_size_lookup(rows: DataFrame) -> Lookup:
    return group_size_lookup(rows, "ticket_number", "ticket_group_size")


def _fill_missing_values(joined: DataFrame, port_mode: str | None) -> DataFrame:
    imputed = joined.withColumns(
        {"age": coalesce("age", "estimate"), "fare": coalesce("fare", "group_median")}
    )
    imputed = impute_constant(
        impute_constant(imputed, ["cabin"], passengers.UNKNOWN_CABIN),
        ["embarked"],
        port_mode,
    )
    return imputed.drop("estimate", "group_median")


def stored_features(raw: DataFrame) -> DataFrame:
    """Run ``engineer_features``, drop the raw columns and materialize the result for reuse by later passes."""
    return store(drop_raw_columns(engineer_features(raw), KEY, LABEL, RAW_COLUMNS))


@dataclass(frozen=True)
class TrainingData:
    """Labelled rows, such as engineered passenger features, and the encoder fitted on them."""

    engineered: DataFrame
    encoder: FeatureEncoderModel

    @classmethod
    def prepare(cls, labelled: DataFrame) -> "TrainingData":
        """Engineer features from raw labelled passengers and fit the encoder."""
        require_columns(labelled, LABELLED_PASSENGERS, "the labelled passenger table")
        engineered = stored_features(labelled)
        return cls(engineered, FeatureEncoder(passengers.MODEL_ROLES).fit(engineered))

    def encoded(self) -> DataFrame:
        """Return the encoded rows."""
        return self.encoder.transform(self.engineered)

    def encoded_in_folds(
        self, num_folds: int = DEFAULT_NUM_FOLDS, seed: int = SEED
    ) -> DataFrame:
        """Return the encoded rows with a ``fold`` column for cross-validation."""
        return self.encoder.transform(
            assign_folds(self.engineered, self.encoder.roles.key, num_folds, seed)
        )


@dataclass(frozen=True)
class PreprocessedData:
    """The training and scoring tables, transformed by the same encoder."""

    encoder: FeatureEncoderModel
    train: DataFrame
    score: DataFrame

    def write(self, folder: str) -> None:
        """Write ``train`` and ``score`` (one column per feature) and the ``encoder`` to ``folder``."""
        run_in_parallel(
            self.train.sparkSession,
            lambda: store(self.encoder.wide(self.train), f"{folder}/train"),
            lambda: store(self.encoder.wide(self.score), f"{folder}/score"),
            lambda: self.encoder.save_over(f"{folder}/encoder"),
        )


def preprocess(labelled: DataFrame, unlabelled: DataFrame) -> PreprocessedData:
    """Run cleaning, feature engineering and encoding on both raw tables."""
    training_data, scoring_features = run_in_parallel(
        labelled.sparkSession,
        partial(TrainingData.prepare, labelled),
        partial(stored_features, unlabelled),
    )
    return PreprocessedData(
        training_data.encoder,
        training_data.encoded(),
        training_data.encoder.transform(scoring_features),
    )


def get_display_names(
    encoder: FeatureEncoderModel, display_names: DataFrame | None
) -> dict[str, str]:
    """Look up display names for the encoder's features in a ``(feature, display_name)`` table."""
    if display_names is None:
        return {}
    matched = display_names.filter(col("feature").isin(encoder.feature_names)).dropna(
        subset=["display_name"]
    )
    return dict(matched.groupBy("feature").agg(F.min("display_name")).collect())
