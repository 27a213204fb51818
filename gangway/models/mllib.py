"""Spark ML classifiers over the same ``features`` array as the networks, used standalone or ensembled with a network."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml.classification import (
    LogisticRegression,
    ProbabilisticClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    expr,
    get,
    lit,
    posexplode,
    when,
)

from gangway.functions.columns import as_column, name_at
from gangway.functions.losses import LABEL_SMOOTHING
from gangway.models.classifier import (
    NetworkClassifier,
    NetworkEnsemble,
    with_prediction,
)
from gangway.models.training import TrainingSchedule
from gangway.operators.ensemble import member_mean
from gangway.operators.feature_encoder import FEATURES
from gangway.operators.metrics import accuracy
from gangway.runtime import run_in_parallel

_VECTOR_COLUMN = "_vector"
_COLUMN_PARAMS = {
    "featuresCol": _VECTOR_COLUMN,
    "probabilityCol": "_classes",
    "rawPredictionCol": "_raw",
    "predictionCol": "_class",
}


def fit_weighted_logistic_regression(
    df: DataFrame,
    label: str,
    weight: str,
    smoothing: float = LABEL_SMOOTHING,
    l1: float = 0.01,
    l2: float = 0.01,
) -> ProbabilisticClassificationModel:
    """Fit a logistic regression with sample weights, label smoothing and the elastic net penalty ``l1 * |w| + l2 * w^2``.

    Smoothing duplicates each row: one copy has the true label and most of the weight, the other the opposite label.
    """
    duplicated = _with_vector(df).select(
        _VECTOR_COLUMN, label, weight, expr("explode(array(0, 1)) AS _label")
    )
    label_weight = when(col("_label") == as_column(label), 1 - smoothing / 2).otherwise(
        smoothing / 2
    )
    reg_param = l1 + 2 * l2
    regression = LogisticRegression(
        labelCol="_label",
        weightCol="_weight",
        regParam=reg_param,
        elasticNetParam=l1 / reg_param if reg_param else 0.0,
        standardization=False,
        **_COLUMN_PARAMS,
    )
    return regression.fit(
        duplicated.withColumn("_weight", as_column(weight) * label_weight)
    )


def predict_proba(
    model: ProbabilisticClassificationModel,
    df: DataFrame,
    output_col: str = "probability",
) -> DataFrame:
    """Add the predicted probability of label 1, or 0 if that label was absent from the training data."""
    positive_probability = coalesce(
        get(vector_to_array(col(_COLUMN_PARAMS["probabilityCol"])), 1), lit(0.0)
    )
    return (
        model.transform(_with_vector(df))
        .withColumn(output_col, positive_probability)
        .drop(*_COLUMN_PARAMS.values())
    )


@dataclass(frozen=True)
class DiverseEnsemble:
    """An ensemble of a network, a random forest and a logistic regression. Their errors differ, so averaging reduces variance."""

    network: NetworkEnsemble
    others: Sequence[ProbabilisticClassificationModel]

    KINDS = ("feed-forward network", "random forest", "logistic regression")

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        key: str,
        label: str,
        schedule: TrainingSchedule = TrainingSchedule(),
    ) -> "DiverseEnsemble":
        """Train the three members in parallel."""
        forest = RandomForestClassifier(
            labelCol=label,
            numTrees=20,
            maxDepth=7,
            minInstancesPerNode=5,
            seed=schedule.seed,
            **_COLUMN_PARAMS,
        )
        regression = LogisticRegression(
            labelCol=label, regParam=0.005, tol=1e-4, **_COLUMN_PARAMS
        )
        # Persist to avoid re-encoding the features: the forest and the regression each scan their input several times.
        vectors = (
            _with_vector(df)
            .select(_VECTOR_COLUMN, label)
            .persist(StorageLevel.MEMORY_AND_DISK)
        )
        try:
            network, *mllib_models = run_in_parallel(
                df.sparkSession,
                lambda: NetworkClassifier(key, label, schedule=schedule).fit(df),
                lambda: forest.fit(vectors),
                lambda: regression.fit(vectors),
            )
        finally:
            vectors.unpersist()
        return cls(network, mllib_models)

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``member_probabilities`` in the order of ``KINDS``, their mean ``probability`` and ``prediction``."""
        member_cols = [f"_member_{index}" for index in range(len(self.others))]
        for model, member_col in zip(self.others, member_cols):
            df = predict_proba(model, df, member_col)
        scored = df.withColumn(
            "member_probabilities",
            concat(self.network.member_probabilities(), array(*member_cols)),
        )
        return with_prediction(
            scored.drop(*member_cols), member_mean("member_probabilities")
        )

    def member_accuracy(self, scored: DataFrame, label: str) -> DataFrame:
        """Return each member's ``kind`` and ``accuracy`` on the output of ``transform``."""
        member_scores = scored.select(
            as_column(label).alias("label"),
            posexplode("member_probabilities").alias("place", "probability"),
        )
        return accuracy(member_scores, ["place"]).select(
            (col("place") + 1).alias("member"),
            name_at(self.KINDS, "place").alias("kind"),
            "n",
            "accuracy",
        )


def _with_vector(df: DataFrame) -> DataFrame:
    return df.withColumn(_VECTOR_COLUMN, array_to_vector(col(FEATURES)))
