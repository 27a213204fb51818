"""A Spark ML stage that encodes a labelled DataFrame as model features, based on the role of each column."""

from collections import Counter
from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import partial
from typing import NamedTuple, Self

from pyspark.ml import Estimator
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, concat, lit

from gangway.functions.categories import level_indicator
from gangway.functions.columns import as_column
from gangway.functions.numeric import fill_null_or_nan
from gangway.operators.encoders import (
    MAX_ONE_HOT_LEVELS,
    OneHotLevels,
    RobustScaler,
    TargetCodes,
)
from gangway.operators.frames import rename_features, require_columns
from gangway.operators.summaries import Histogram
from gangway.persistence import PersistableModel, State, TableReader
from gangway.runtime import run_in_parallel, create_small_df

FEATURES = "features"

# Feature kinds, in model order. Each feature name is prefixed with its kind and two underscores.
NUMERIC = "num"
ONE_HOT = "cat_onehot"
TARGET = "cat_target"
PASSTHROUGH = "bin"


@dataclass(frozen=True)
class ColumnRoles:
    """The row key, the 0/1 label and the input columns for each type of encoding."""

    key: str
    label: str
    numeric: Sequence[str] = ()
    one_hot: Sequence[str] = ()
    target: Sequence[str] = ()
    passthrough: Sequence[str] = ()

    @property
    def inputs(self) -> list[str]:
        """The distinct feature input columns."""
        return list(
            dict.fromkeys(
                [*self.numeric, *self.one_hot, *self.target, *self.passthrough]
            )
        )


class Feature(NamedTuple):
    """An encoded feature and its source column. ``level`` is set only for one-hot indicators."""

    kind: str
    source_column: str
    level: str | None = None

    @property
    def name(self) -> str:
        """The encoded feature name, such as ``num__age`` or ``cat_onehot__sex_male``."""
        return f"{self.kind}__{self.source_column}" + (
            "" if self.level is None else f"_{self.level}"
        )


class FeatureEncoder(Estimator):
    """Fits the scaler, one-hot encoder and target encoders on a labelled DataFrame.

    Fitting fails if there are more than ``max_levels`` one-hot levels.
    """

    def __init__(
        self, roles: ColumnRoles, max_levels: int = MAX_ONE_HOT_LEVELS
    ) -> None:
        super().__init__()
        self.roles = roles
        self.max_levels = max_levels

    def _fit(self, dataset: DataFrame) -> "FeatureEncoderModel":
        roles = self.roles
        require_columns(
            dataset, [roles.key, roles.label, *roles.inputs], "the table to learn from"
        )
        scaler, levels, *target_encoders = run_in_parallel(
            dataset.sparkSession,
            partial(RobustScaler.fit, dataset, roles.numeric),
            partial(OneHotLevels.fit, dataset, roles.one_hot, self.max_levels),
            *(
                partial(
                    TargetCodes.fit,
                    dataset,
                    roles.key,
                    column,
                    roles.label,
                    Feature(TARGET, column).name,
                )
                for column in roles.target
            ),
        )
        model = FeatureEncoderModel(roles, scaler, levels, target_encoders)
        if duplicates := [
            name for name, count in Counter(model.feature_names).items() if count > 1
        ]:
            raise ValueError(
                f"several features would be named {', '.join(duplicates)}; rename one of their columns"
            )
        return model


@dataclass
class FeatureEncoderModel(PersistableModel):
    """Encodes batch or streaming DataFrames using the fitted statistics.

    ``transform`` adds the model input ``features``: an array of all features in model order, with missing values set
    to 0. It also adds a human-readable representation: one column per non-indicator feature, plus ``indicators``, the
    names of the active indicators. Spark prunes whichever representation is unused.
    """

    roles: ColumnRoles
    scaler: RobustScaler
    levels: OneHotLevels
    codes: Sequence[TargetCodes]

    @property
    def features(self) -> list[Feature]:
        """The features in model order."""
        return [
            *(Feature(NUMERIC, column) for column in self.roles.numeric),
            *(Feature(ONE_HOT, column, level) for column, level in self.levels.pairs),
            *(Feature(TARGET, column) for column in self.roles.target),
            *(Feature(PASSTHROUGH, column) for column in self.roles.passthrough),
        ]

    @property
    def feature_names(self) -> list[str]:
        """The feature names in model order."""
        return [feature.name for feature in self.features]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        roles = self.roles
        require_columns(dataset, [roles.key, *roles.inputs], "the table to encode")
        scaled_cols = {
            Feature(NUMERIC, column).name: self.scaler.scale(column)
            for column in roles.numeric
        }
        indicators = self.levels.active_names(
            lambda column, level: Feature(ONE_HOT, column, level).name
        )
        encoded = dataset.withColumns({**scaled_cols, "indicators": indicators})
        for target_encoder in self.codes:
            encoded = target_encoder.transform(encoded)
        encoded = encoded.withColumns(
            {
                Feature(PASSTHROUGH, name).name: as_column(name)
                for name in roles.passthrough
            }
        )
        vectors = (
            self._vector_of(NUMERIC),
            self.levels.indicators("double"),
            self._vector_of(TARGET, PASSTHROUGH),
        )
        return encoded.withColumn(FEATURES, concat(*vectors))

    def _vector_of(self, *kinds: str) -> Column:
        # Only passthrough columns can be NaN. Skipping the check for the others keeps the generated code small.
        values = (
            (
                fill_null_or_nan(feat.name, 0.0)
                if feat.kind == PASSTHROUGH
                else coalesce(as_column(feat.name), lit(0.0))
            )
            for feat in self.features
            if feat.kind in kinds
        )
        return array(*values).cast("array<double>")

    @property
    def readable_columns(self) -> list[str]:
        """The columns of the human-readable representation, in model order."""
        names = [feat.name for feat in self.features if feat.kind != ONE_HOT]
        names.insert(len(self.roles.numeric), "indicators")
        return names

    def feature_columns(
        self, subset: Collection[str] | None = None
    ) -> dict[str, Column]:
        """Map feature names to expressions over a transformed DataFrame, in model order.

        If ``subset`` is given, only those features are included.
        """
        return {
            feat.name: (
                level_indicator(feat.source_column, feat.level)
                if feat.kind == ONE_HOT
                else as_column(feat.name)
            )
            for feat in self.features
            if subset is None or feat.name in subset
        }

    def wide(
        self, encoded: DataFrame, display_names: Mapping[str, str] | None = None
    ) -> DataFrame:
        """Select the key, the label (if present) and one column per feature from a transformed DataFrame."""
        base_cols = [
            name
            for name in (self.roles.key, self.roles.label)
            if name in encoded.columns
        ]
        wide_df = encoded.select(
            *map(as_column, base_cols), *self.feature_columns().values()
        )
        return rename_features(
            wide_df.toDF(*base_cols, *self.feature_names), display_names or {}
        )

    def histogram(self, encoded: DataFrame) -> Histogram:
        """Build a histogram of all feature values by label from a transformed DataFrame."""
        indicators = {
            feat.name: (feat.source_column, feat.level)
            for feat in self.features
            if feat.kind == ONE_HOT
        }
        non_indicator_cols = [
            name for name in self.feature_names if name not in indicators
        ]
        return Histogram.of(encoded, non_indicator_cols, self.roles.label, indicators)

    def catalog(
        self, spark: SparkSession, display_names: Mapping[str, str] | None = None
    ) -> DataFrame:
        """Return feature metadata in model order, numbered from 1. The display name defaults to the feature name."""
        name_map = display_names or {}
        rows = [
            (
                feature_no,
                feat.name,
                feat.kind,
                feat.source_column,
                feat.level,
                name_map.get(feat.name, feat.name),
            )
            for feature_no, feat in enumerate(self.features, 1)
        ]
        schema = "feature_no int, feature string, kind string, source_column string, level string, display_name string"
        return create_small_df(spark, rows, schema)

    def to_state(self) -> tuple[State, dict[str, DataFrame]]:
        target_states = [encoder.to_state() for encoder in self.codes]
        state = {
            "roles": asdict(self.roles),
            "scaler": asdict(self.scaler),
            "levels": asdict(self.levels),
            "codes": [encoder_state for encoder_state, _ in target_states],
            "feature_order": self.feature_names,
        }
        return state, {
            f"{name}-{i}": df
            for i, (_, tables) in enumerate(target_states)
            for name, df in tables.items()
        }

    @classmethod
    def from_state(cls, state: State, read_table: TableReader) -> Self:
        target_encoders = [
            TargetCodes.from_state(
                encoder_state, lambda name, i=i: read_table(f"{name}-{i}")
            )
            for i, encoder_state in enumerate(state["codes"])
        ]
        scaler = RobustScaler(**state["scaler"])
        levels = OneHotLevels(**state["levels"])
        return cls(ColumnRoles(**state["roles"]), scaler, levels, target_encoders)
