"""Report queries match pandas reference implementations that are independent of the library's code and SQL."""

import csv
import re

import numpy as np
import pandas as pd
import pytest

from gangway.queries import analysis, ensembles, evaluation, ingest, profiling
from tests.brute_force import roc_auc
from tests.support import assert_rows

KEY = "passenger_id"
RARE_TITLES = [
    "Lady",
    "Countess",
    "Capt",
    "Col",
    "Don",
    "Dr",
    "Major",
    "Rev",
    "Sir",
    "Jonkheer",
]


@pytest.fixture
def table(small_tables):
    return lambda name: pd.read_parquet(f"{small_tables}/{name}.parquet")


@pytest.fixture
def expect(spark, small_tables):
    """Return a function that asserts a query's output matches rows of NumPy values, treating NaN as null."""

    def to_python_value(value):
        return (
            None
            if pd.isna(value)
            else value.item() if isinstance(value, np.generic) else value
        )

    def assert_query_matches(query, rows):
        expected = [tuple(map(to_python_value, row)) for row in rows]
        assert expected
        assert_rows(query(spark, small_tables), expected)

    return assert_query_matches


@pytest.fixture
def held_out(table) -> pd.DataFrame:
    df = table("holdout_scores").fillna({"probability": 0.5})
    return df.assign(
        predicted=(df.probability > 0.5).astype(int),
        correct=(df.probability > 0.5) == df.survived,
    )


@pytest.fixture
def members(table) -> pd.DataFrame:
    return table("member_scores").drop_duplicates([KEY, "model_id"])


def aggregate_per_passenger(members: pd.DataFrame, agg_func) -> pd.Series:
    return members.groupby(KEY).probability.agg(
        lambda scores: agg_func(scores.to_numpy())
    )


def levels(values: pd.Series) -> pd.Series:
    return values.astype(object).map(
        lambda value: "missing" if pd.isna(value) else str(value)
    )


def titles(df: pd.DataFrame) -> pd.Series:
    return df.full_name.str.extract(r" ([A-Za-z]+)\.")[0].replace(RARE_TITLES, "Rare")


def precision_recall_points(df: pd.DataFrame) -> list[tuple]:
    """Return (threshold, true positives, false positives, precision, recall) for each distinct probability."""
    predicted_positives = [
        (threshold, df.survived[df.probability >= threshold])
        for threshold in sorted(set(df.probability), reverse=True)
    ]
    num_survivors = df.survived.sum() or np.nan
    return [
        (threshold, y.sum(), len(y) - y.sum(), y.mean(), y.sum() / num_survivors)
        for threshold, y in predicted_positives
    ]


def roc_and_pr_auc(df: pd.DataFrame) -> tuple[float, float]:
    *_, precision, recall = zip(*precision_recall_points(df))
    auroc = (
        roc_auc(df.survived, df.probability) if df.survived.nunique() == 2 else np.nan
    )
    return auroc, np.trapezoid([1, *precision], [0, *recall])


def test_classification_report(expect, held_out):
    expected = []
    for fold_key, df in held_out.groupby(["run_id", "fold"]):
        metrics = {}
        for label in set(df.survived) | set(df.predicted):
            precision, recall = np.nan_to_num(
                [
                    df.correct[df[name] == label].mean()
                    for name in ("predicted", "survived")
                ]
            )
            f1 = (
                2 * precision * recall / (precision + recall)
                if precision + recall
                else 0.0
            )
            metrics[str(label)] = (precision, recall, f1, (df.survived == label).sum())
        class_metrics = np.array(list(metrics.values()))
        for name, weights in (
            ("macro avg", None),
            ("weighted avg", class_metrics[:, 3]),
        ):
            metrics[name] = (
                *np.average(class_metrics[:, :3], axis=0, weights=weights),
                len(df),
            )
        expected += [
            (*fold_key, name, *values, df.correct.mean())
            for name, values in metrics.items()
        ]
    expect(evaluation.classification_report, expected)


def test_precision_recall_curves(expect, held_out):
    folds = held_out.groupby(["run_id", "fold"])
    expect(
        evaluation.pr_curve,
        [
            (*fold_key, n, *point)
            for fold_key, df in folds
            for n, point in enumerate(precision_recall_points(df), 1)
        ],
    )


def test_cv_summary_and_pooled_auc(expect, held_out):
    summaries, pooled = [], []
    for run_id, df in held_out.groupby("run_id"):
        folds = pd.DataFrame(
            [
                (fold_df.correct.mean(), *roc_and_pr_auc(fold_df))
                for _, fold_df in df.groupby("fold")
            ]
        )
        summaries.append(
            (
                run_id,
                len(folds),
                folds[0].mean(),
                folds[0].std(ddof=0),
                folds[1].mean(),
                folds[2].mean(),
            )
        )
        pooled.append((run_id, len(df), df.survived.sum(), *roc_and_pr_auc(df)))
    expect(evaluation.cv_summary, summaries)
    ranked = sorted(pooled, key=lambda row: np.nan_to_num(-round(row[3], 6), nan=1))
    expect(
        evaluation.pooled_curve_areas,
        [(*row, rank) for rank, row in enumerate(ranked, 1)],
    )


def test_threshold_sweep(expect, held_out):
    expected = []
    for run_id, df in held_out.groupby("run_id"):
        confusion_counts = {
            step: np.bincount(
                2 * df.survived + (df.probability > step / 100), minlength=4
            )
            for step in range(1, 100)
        }
        best_step = max(
            confusion_counts, key=lambda step: confusion_counts[step][[0, 3]].sum()
        )
        for step, (tn, fp, fn, tp) in confusion_counts.items():
            metrics = (tp + tn) / len(df), 2 * tp / max(2 * tp + fp + fn, 1)
            expected.append(
                (run_id, step, step / 100, tp, fp, fn, tn, *metrics, step == best_step)
            )
    expect(evaluation.threshold_sweep, expected)


def test_segment_metrics(expect, held_out, table):
    joined_df = held_out.merge(
        table("passengers_past").astype({"pclass": str}), on=KEY, how="left"
    )
    expected = [
        (
            run_id,
            name,
            level,
            len(df),
            df.survived.mean(),
            df.predicted.mean(),
            df.correct.mean(),
            roc_and_pr_auc(df)[0],
        )
        for name in ("pclass", "sex", "embarked")
        for (run_id, level), df in joined_df.groupby(
            ["run_id", levels(joined_df[name])]
        )
    ]
    expect(evaluation.segment_metrics, expected)


def test_segment_rates(expect, train):
    df = train.assign(
        age_group=pd.cut(
            train.age,
            [0, 12, 20, 30, 50, np.inf],
            labels=["Child", "Teen", "Young_Adult", "Adult", "Senior"],
        ),
        fare_range=pd.qcut(
            train.fare, 5, labels=["Very_Low", "Low", "Medium", "High", "Very_High"]
        ),
    )
    expected = [
        (name, level, len(outcomes), outcomes.sum(), outcomes.mean())
        for name in ("sex", "pclass", "age_group", "embarked", "fare_range")
        for level, outcomes in df.survived.groupby(levels(df[name]))
    ]
    expect(profiling.segment_rates, expected)


def test_class_sex_summary(expect, train):
    fare_per_person = train.fare.fillna(
        train.groupby("pclass").fare.transform("median")
    ) / (train.sibsp + train.parch + 1)
    groups = train.survived.groupby(levels(train.pclass.astype(str) + "_" + train.sex))
    expect(
        profiling.class_sex_summary,
        [
            (name, len(y), y.sum(), y.mean(), fare_per_person[y.index].mean())
            for name, y in groups
        ],
    )


def test_value_counts(expect, train):
    expected = [
        (name, str(value), n, n / train[name].count())
        for name in ("pclass", "sex", "sibsp", "parch", "ticket", "cabin", "embarked")
        for value, n in train[name].value_counts().items()
    ]
    expect(profiling.value_counts, expected)


def test_level_coverage(expect, train, score):
    dfs = [
        df.assign(cabin_letter=df.cabin.str[0], title=titles(df))
        for df in (train, score)
    ]
    expected = []
    for name in ("sex", "embarked", "pclass", "cabin_letter", "title"):
        train_levels, score_levels = (levels(df[name]) for df in dfs)
        for level in {*train_levels, *score_levels}:
            train_mask = train_levels == level
            score_mask = score_levels == level
            expected.append(
                (
                    name,
                    level,
                    train_mask.sum(),
                    score_mask.sum(),
                    train_mask.mean(),
                    score_mask.mean(),
                    not train_mask.any(),
                )
            )
    expect(profiling.level_coverage, expected)


def test_level_correlations(expect, train):
    prefix = train.ticket.str.extract("([A-Za-z]+)")[0].fillna("NUM")
    columns = {
        "sex": train.sex,
        "title": titles(train),
        "pclass_sex": train.pclass.astype(str) + "_" + train.sex,
    }
    indicators = pd.get_dummies(
        pd.DataFrame({**columns, "ticket_prefix": prefix}).apply(levels), dtype=int
    )
    ranked = sorted(
        indicators.corrwith(train.survived).items(),
        key=lambda entry: (-round(abs(entry[1]), 6), entry[0]),
    )
    expected = [
        (rank, name, indicators[name].sum(), r)
        for rank, (name, r) in enumerate(ranked[:10], 1)
    ]
    expect(analysis.level_correlations, expected)


def test_top_correlations_wide(expect, table):
    df = table("embeddings").dropna(subset=["label", "embedding"])
    expected = []
    matrix = pd.DataFrame(df.embedding.to_list(), df.index, dtype=float).replace(
        [np.inf, -np.inf], np.nan
    )
    for label in set(df.label):
        ranked = sorted(
            matrix.corrwith(df.label == label).dropna().items(),
            key=lambda entry: -round(abs(entry[1]), 6),
        )
        expected += [
            (label, rank, i + 1, matrix[i].count(), r)
            for rank, (i, r) in enumerate(ranked[:10], 1)
        ]
    expect(analysis.top_correlations_wide, expected)


def test_infer_manifest_schema(expect, table):
    field_pattern = r'(?:"(?:[^"]|"")*"|[^",]*)'
    lines = table("manifest_lines").dropna()
    lines = lines.assign(text=lines.line_text.str.removesuffix("\r"))
    expected = []
    for file_id, file_lines in lines[
        (lines.text != "")
        & lines.text.str.fullmatch(f"{field_pattern}(?:,{field_pattern})*")
    ].groupby("file_id"):
        for header_line in file_lines.text[file_lines.line_no == 1]:
            (header,) = csv.reader([header_line])
            records = [
                record
                for record in csv.reader(
                    file_lines.text[file_lines.text != header_line]
                )
                if len(record) == len(header)
            ]
            for index, name in enumerate(header):
                values = [record[index] for record in records]
                patterns = (
                    {"bigint": r"-?[0-9]{1,18}", "double": r"(-?[0-9]+(\.[0-9]+)?)?"}
                    if values
                    else {}
                )
                matching_types = [
                    dtype
                    for dtype in patterns
                    if all(re.fullmatch(patterns[dtype], value) for value in values)
                ]
                expected.append(
                    (
                        file_id,
                        index + 1,
                        name,
                        [*matching_types, "string"][0],
                        len(values),
                        values.count(""),
                    )
                )
    expect(ingest.infer_manifest_schema, expected)


def test_weighted_ensemble(expect, members, table):
    logs, expected = table("training_logs"), []
    val_accuracies = (
        logs[logs.metric == "val_accuracy"]
        .set_index("model_id")
        .epoch_values.explode()
        .astype(float)
    )
    model_weights = (
        val_accuracies.groupby("model_id")
        .max()
        .reindex(logs.model_id.unique())
        .fillna(0)
    )
    for key, scores in members.groupby(KEY):
        weights = model_weights.reindex(scores.model_id).fillna(1).to_numpy()
        mean = (
            np.average(scores.probability, weights=weights) if weights.any() else np.nan
        )
        expected.append((key, len(scores), weights.sum(), mean, int(mean > 0.3)))
    expect(ensembles.ensemble_weighted, expected)


def test_probability_summary(expect, members):
    mean = aggregate_per_passenger(members, np.mean)
    uncertain = aggregate_per_passenger(members, np.std) > 0.15
    counts = (
        len(mean),
        mean.isna().sum(),
        (mean > 0.5).sum(),
        (mean > 0.5).mean(),
        uncertain.sum(),
        uncertain.mean(),
    )
    expect(
        ensembles.probability_summary,
        [(*counts, mean.mean(), mean.std(ddof=0), mean.min(), mean.max())],
    )


def test_ensemble_vs_members(expect, members, table):
    outcomes = (
        table("outcome_reports")
        .dropna()
        .sort_values(["reported_at", "report_id"])
        .groupby(KEY)
        .survived.last()
    )
    predictions = aggregate_per_passenger(members, np.mean) > 0.5
    expected = []
    for model_id, scores in (
        members[members[KEY].isin(outcomes.index)].set_index(KEY).groupby("model_id")
    ):
        member_pred = scores.probability > 0.5
        ensemble_pred = predictions[scores.index]
        y = outcomes[scores.index]
        expected.append(
            (
                model_id,
                len(scores),
                (member_pred == y).mean(),
                (ensemble_pred == y).mean(),
                (member_pred == ensemble_pred).mean(),
            )
        )
    expect(ensembles.ensemble_vs_members, expected)


def test_predicted_vs_observed_rates(expect, members, table, train):
    predictions = (aggregate_per_passenger(members, np.mean) > 0.5).rename("survived")
    dfs = [
        df.assign(all="all")
        for df in (table("passengers_past").merge(predictions, on=KEY), train)
    ]
    expected = []
    for name in ("all", "pclass", "sex", "embarked"):
        for level in {level for df in dfs for level in levels(df[name])}:
            predicted, observed = (df.survived[levels(df[name]) == level] for df in dfs)
            expected.append(
                (
                    name,
                    level,
                    len(predicted),
                    predicted.mean(),
                    len(observed),
                    observed.mean(),
                    predicted.mean() - observed.mean(),
                )
            )
    expect(ensembles.predicted_vs_observed_rates, expected)
