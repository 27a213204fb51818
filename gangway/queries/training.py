"""Training and validation queries for survival models."""

import logging
from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from gangway.functions.categories import as_level, flag_equals
from gangway.functions.columns import string_array_literal
from gangway.functions.numeric import double_array_literal
from gangway.models import mllib, validation
from gangway.models.classifier import (
    NetworkClassifier,
    NetworkEnsemble,
    with_prediction,
)
from gangway.models.network import DEEP_AND_SHALLOW_ARCHITECTURE, Architecture
from gangway.models.training import TrainingSchedule, Trial, train
from gangway.operators import folds
from gangway.operators.feature_encoder import FEATURES, ColumnRoles
from gangway.operators.feature_selector import FeatureCount
from gangway.operators.frames import union_with_source
from gangway.plans import any_table, families, resumable, training
from gangway.plans.features import TrainingData, preprocess, stored_features
from gangway.plans.passengers import MODEL_ROLES
from gangway.queries.inputs import (
    labelled,
    resolve_output_folder,
    load_training_data,
    unlabelled,
)
from gangway.runtime import run_in_parallel, store
from gangway.sources.tables import KEY, LABEL

log = logging.getLogger(__name__)

# The holdout fold for models that use a single 80/20 train/validation split.
VALIDATION_FOLD = 1
CANDIDATE_HIDDEN_LAYERS = ((64,), (64, 32), (128, 64, 32))
# L1 and L2 regularisation strength for regularised networks.
WEIGHT_PENALTY = 1e-4
# Column roles for predicting whether a passenger is in first class from the other raw columns.
FIRST_CLASS_ROLES = ColumnRoles(
    KEY,
    "label",
    numeric=("age", "fare", "sibsp", "parch"),
    one_hot=("sex", "embarked"),
    target=("cabin",),
)


def assign_folds(
    spark: SparkSession,
    tables: str,
    count: int = folds.DEFAULT_NUM_FOLDS,
    seed: int = folds.SEED,
) -> DataFrame:
    """Assign the labelled passengers to equal-sized folds using a seeded shuffle."""
    return folds.assign_folds(labelled(spark, tables).select(KEY), KEY, count, seed)


def class_weights(spark: SparkSession, tables: str) -> DataFrame:
    """Weight each labelled passenger so that both classes have the same total weight."""
    return folds.class_weights(labelled(spark, tables).select(KEY, LABEL), LABEL)


def train_and_predict(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Build features from raw passengers, train five cross-validated networks, and write predictions to CSV."""
    folder = resolve_output_folder(spark, output)
    predictions = training.train_and_predict(
        labelled(spark, tables), unlabelled(spark, tables), folder
    )
    return predictions.withColumnRenamed("prediction", LABEL)


def predict_with_tuned_threshold(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Tune member weights and the decision threshold by cross-validation, save them with the ensemble, and predict."""
    folder = resolve_output_folder(spark, output)
    settings = training.TrainingSettings(tune_decision=True)
    scored = _validate_then_predict(spark, tables, folder, settings)
    ensemble = training.load_model(spark, f"{folder}/model").stages[-1]
    with_tuned_params = scored.withColumns(
        {
            "member_weights": double_array_literal(ensemble.member_weights),
            "threshold": lit(ensemble.threshold),
        }
    )
    result_columns = (
        "member_probabilities",
        "member_weights",
        "probability",
        "threshold",
        "prediction",
    )
    return with_tuned_params.select("source", KEY, folds.FOLD, LABEL, *result_columns)


def train_balanced_ensemble(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    balanced: bool = True,
    l1: float = WEIGHT_PENALTY,
    l2: float = WEIGHT_PENALTY,
) -> DataFrame:
    """Cross-validate deep-and-shallow networks with balanced class weights and regularisation, then predict."""
    schedule = TrainingSchedule(balanced=balanced, l1=l1, l2=l2)
    settings = training.TrainingSettings(
        architecture=DEEP_AND_SHALLOW_ARCHITECTURE, schedule=schedule
    )
    return _validate_then_predict(
        spark, tables, resolve_output_folder(spark, output), settings
    )


def train_on_selected_features(
    spark: SparkSession, tables: str, output: str | None = None, k: FeatureCount = 10
) -> DataFrame:
    """Train the ensemble on the top ``k`` features, and score with the saved model, which includes the selector."""
    folder = resolve_output_folder(spark, output)
    training.run_cross_validation(
        labelled(spark, tables), folder, training.TrainingSettings(select=k)
    )
    model = training.load_model(spark, f"{folder}/model")
    scored = model.transform(stored_features(unlabelled(spark, tables)))
    inputs = string_array_literal(model.stages[1].kept).alias("features"), col(
        FEATURES
    ).alias("feature_values")
    result = store(
        scored.select(KEY, *inputs, "member_probabilities", "probability", "prediction")
    )
    training.write_predictions(result, folder)
    return result


def train_with_family_rates(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Train with the survival rate of each passenger's relatives as a feature, validate without leakage, and predict."""
    return families.train_and_predict(
        labelled(spark, tables),
        unlabelled(spark, tables),
        resolve_output_folder(spark, output),
    )


def train_by_column_roles(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Train and predict from column roles alone, using first-class travel as an example label."""
    train_df, score_df = (
        read(spark, tables).withColumn("label", flag_equals("pclass", 1))
        for read in (labelled, unlabelled)
    )
    return any_table.train_and_predict(
        train_df, score_df, FIRST_CLASS_ROLES, resolve_output_folder(spark, output)
    )


def cross_validate_network(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Compute an out-of-fold probability for each labelled passenger to estimate model quality."""
    return training.run_cross_validation(
        labelled(spark, tables), resolve_output_folder(spark, output)
    )


def cross_validate_refit(
    spark: SparkSession, tables: str, max_rounds: int = TrainingSchedule.max_rounds
) -> DataFrame:
    """Cross-validate, refitting the encoders within each fold to avoid leakage."""
    with_folds = folds.assign_folds(stored_features(labelled(spark, tables)), KEY)
    return validation.cross_validate_with_refit(
        with_folds, MODEL_ROLES, schedule=TrainingSchedule(max_rounds)
    ).select(
        KEY,
        folds.FOLD,
        LABEL,
        as_level("title").alias("title"),
        col("cat_target__title").alias("title_code"),
        "probability",
        "prediction",
    )


def resume_cross_validation(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Stop cross-validation after two folds, then resume it using only the state in the output folder."""
    train_df = labelled(spark, tables)
    folder = resolve_output_folder(spark, output)
    resumable.resume_cross_validation(train_df, folder, last_fold=2)
    return resumable.resume_cross_validation(train_df, folder).drop("prediction")


def training_history(spark: SparkSession, tables: str) -> DataFrame:
    """Record training and validation loss, accuracy and ROC AUC after each round to detect overfitting."""
    history = training.train_folds(
        load_training_data(spark, tables), training.TrainingSettings(roc_history=True)
    ).history
    return history.select(
        folds.FOLD, "round_no", "split", "n", "loss", "accuracy", "roc_auc"
    )


def weight_importance(spark: SparkSession, tables: str) -> DataFrame:
    """Rank the encoded features by the magnitude of their first-layer weights in the cross-validated networks."""
    data = load_training_data(spark, tables)
    return training.train_folds(data).ensemble.weight_importance(
        spark, data.encoder.feature_names
    )


def tune_network(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    max_rounds: int = TrainingSchedule.max_rounds,
) -> DataFrame:
    """Compare network architectures on the same folds, and save the best ensemble."""
    data = load_training_data(spark, tables)
    candidates = [
        Architecture.sequential(*layer_sizes) for layer_sizes in CANDIDATE_HIDDEN_LAYERS
    ]
    tuning = validation.tune(
        data.encoded_in_folds(),
        KEY,
        LABEL,
        candidates,
        schedule=TrainingSchedule(max_rounds),
    )
    training.save_model(
        data.encoder,
        tuning.best_ensemble,
        f"{resolve_output_folder(spark, output)}/model",
    )
    return tuning.table(spark)


def fit_network(
    spark: SparkSession,
    tables: str,
    hidden: Sequence[int] = (64, 32),
    max_rounds: int = TrainingSchedule.max_rounds,
) -> DataFrame:
    """Train one network on all labelled passengers, and score the unlabelled passengers."""
    encoded = preprocess(labelled(spark, tables), unlabelled(spark, tables))
    model = NetworkClassifier(
        KEY, LABEL, Architecture.sequential(*hidden), TrainingSchedule(max_rounds)
    ).fit(encoded.train)
    return model.transform(encoded.score).select(KEY, "probability", "prediction")


def fit_early_stopping(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    patience: int = 15,
    max_rounds: int = 100,
) -> DataFrame:
    """Train with early stopping on validation loss, save the best network, and return a per-round report."""
    data = load_training_data(spark, tables)
    schedule = TrainingSchedule(max_rounds=max_rounds, patience=patience)
    (run,) = train(
        data.encoded_in_folds(), KEY, LABEL, [Trial(holdout=VALIDATION_FOLD)], schedule
    )
    training.save_model(
        data.encoder,
        NetworkEnsemble([run.network]),
        f"{resolve_output_folder(spark, output)}/model",
    )
    return validation.early_stopping_report(spark, run)


def fit_deep_shallow(
    spark: SparkSession, tables: str, max_rounds: int = TrainingSchedule.max_rounds
) -> DataFrame:
    """Jointly train deep and shallow branches and the layers that merge them, and validate on a 20% holdout."""
    encoded, train_df = _with_split(load_training_data(spark, tables))
    model = NetworkClassifier(
        KEY, LABEL, DEEP_AND_SHALLOW_ARCHITECTURE, TrainingSchedule(max_rounds)
    ).fit(train_df)
    return model.transform(encoded).select(
        KEY, "split", LABEL, "probability", "prediction"
    )


def fit_diverse_ensemble(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    max_rounds: int = TrainingSchedule.max_rounds,
) -> DataFrame:
    """Train an averaging ensemble of three classifier types, and write each member's accuracy on a 20% holdout."""
    folder = resolve_output_folder(spark, output)
    encoded, train_df = _with_split(load_training_data(spark, tables))
    model = mllib.DiverseEnsemble.fit(
        train_df, KEY, LABEL, TrainingSchedule(max_rounds)
    )
    columns = (KEY, "split", LABEL, "member_probabilities", "probability", "prediction")
    scored = store(model.transform(encoded).select(*columns), f"{folder}/scores")
    member_metrics = store(
        model.member_accuracy(scored.filter("split = 'valid'"), LABEL),
        f"{folder}/members",
    )
    log.info(
        "held-out accuracy: %s",
        {row.kind: row.accuracy for row in member_metrics.collect()},
    )
    return scored


def fit_class_weighted(spark: SparkSession, tables: str) -> DataFrame:
    """Fit logistic regression on imbalanced data with balanced class weights, label smoothing and regularisation."""
    data = load_training_data(spark, tables)
    weighted = data.encoder.transform(folds.class_weights(data.engineered, LABEL))
    scored = mllib.predict_proba(
        mllib.fit_weighted_logistic_regression(weighted, LABEL, "weight"), weighted
    )
    return with_prediction(scored, col("probability")).select(
        KEY, LABEL, "weight", "probability", "prediction"
    )


def fit_weighted_network(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    balanced: bool = True,
    penalty: float = WEIGHT_PENALTY,
) -> DataFrame:
    """Train a regularised deep-and-shallow network with balanced class weights and early stopping on a 20% holdout."""
    data = load_training_data(spark, tables)
    encoded, _ = _with_split(data)
    schedule = TrainingSchedule(patience=10, l1=penalty, l2=penalty, balanced=balanced)
    (run,) = train(
        encoded,
        KEY,
        LABEL,
        [Trial(DEEP_AND_SHALLOW_ARCHITECTURE, VALIDATION_FOLD)],
        schedule,
    )
    model = NetworkEnsemble([run.network])
    training.save_model(
        data.encoder, model, f"{resolve_output_folder(spark, output)}/model"
    )
    return model.transform(encoded).select(
        KEY, "split", LABEL, "probability", "prediction"
    )


def score_with_saved_ensemble(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Train, save and reload an ensemble, and return probabilities from both the reloaded and in-memory models."""
    path = f"{resolve_output_folder(spark, output)}/model"
    data, score_df = run_in_parallel(
        spark,
        lambda: load_training_data(spark, tables),
        lambda: stored_features(unlabelled(spark, tables)),
    )
    ensemble = training.train_folds(data).ensemble
    training.save_model(data.encoder, ensemble, path)
    original_scores = PipelineModel([data.encoder, ensemble]).transform(score_df)
    baseline = original_scores.select(
        *score_df.columns, col("probability").alias("probability_before_saving")
    )
    scored = training.load_model(spark, path).transform(baseline)
    return scored.select(KEY, "probability", "probability_before_saving", "prediction")


def _validate_then_predict(
    spark: SparkSession, tables: str, folder: str, settings: training.TrainingSettings
) -> DataFrame:
    """Union out-of-fold scores for labelled passengers with the saved model's scores for unlabelled passengers."""
    oof_scores = training.run_cross_validation(
        labelled(spark, tables), folder, settings
    )
    scored = union_with_source(
        train=oof_scores,
        score=training.predict(unlabelled(spark, tables), f"{folder}/model", folder),
    )
    return scored.select(
        "source",
        KEY,
        folds.FOLD,
        LABEL,
        "member_probabilities",
        "probability",
        "prediction",
    )


def _with_split(data: TrainingData) -> tuple[DataFrame, DataFrame]:
    """Return all encoded passengers with a ``split`` column, and the ``train`` subset."""
    split = when(col(folds.FOLD) == VALIDATION_FOLD, "valid").otherwise("train")
    encoded = data.encoded_in_folds().withColumn("split", split)
    return encoded, encoded.filter("split = 'train'")
