"""Spark ML stages that train neural networks and score batch and streaming DataFrames."""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import cached_property
from typing import Any, Self

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import arrow_udf, desc, row_number

from gangway.functions.columns import ColumnLike, as_column
from gangway.functions.numeric import DECISION_THRESHOLD, threshold
from gangway.models.network import (
    STANDARD_ARCHITECTURE,
    Architecture,
    Network,
    Workspace,
    sigmoid,
    add_bias_column,
    allocate_workspaces,
)
from gangway.models.shards import ShardedDataset, to_feature_matrix
from gangway.models.training import TrainingSchedule, Trial, train
from gangway.operators.ensemble import unrolled_member_mean
from gangway.operators.feature_encoder import FEATURES
from gangway.operators.metrics import DEFAULT_PROBABILITY
from gangway.persistence import PersistableModel, State, TableReader
from gangway.runtime import create_small_df

MEAN, WEIGHTED = COMBINATIONS = ("mean", "weighted")


class NetworkClassifier(Estimator):
    """Trains one network on the ``features`` of all labelled rows, stopping early when its validation model stops improving."""

    def __init__(
        self,
        key: str,
        label: str,
        architecture: Architecture = STANDARD_ARCHITECTURE,
        schedule: TrainingSchedule = TrainingSchedule(),
    ) -> None:
        super().__init__()
        self.key = key
        self.label = label
        self.architecture = architecture
        self.schedule = schedule

    def _fit(self, dataset: DataFrame) -> "NetworkEnsemble":
        (run,) = train(
            dataset, self.key, self.label, [Trial(self.architecture)], self.schedule
        )
        return NetworkEnsemble([run.network])


@dataclass
class NetworkEnsemble(PersistableModel):
    """An ensemble of one or more trained networks.

    ``transform`` adds ``member_probabilities``, the combined ``probability``, and a ``prediction`` that is 1 strictly
    above ``threshold``. The probability is the unweighted mean, or the mean weighted by ``member_weights`` when
    ``combination`` is ``weighted``. ``trained_with`` records the training job's options as metadata.
    """

    networks: Sequence[Network]
    member_weights: Sequence[float] | None = None
    combination: str = MEAN
    threshold: float = DECISION_THRESHOLD
    trained_with: Mapping[str, Any] = field(default_factory=dict)

    def __post_init__(self) -> None:
        super().__post_init__()
        if not self.networks:
            raise ValueError("there are no trained models to predict with")
        if self.combination not in COMBINATIONS:
            raise ValueError(
                f"members are combined by {' or '.join(COMBINATIONS)}, not by {self.combination!r}"
            )
        weights = self.member_weights or ()
        has_valid_weights = (
            len(weights) == len(self.networks) and min(weights) >= 0 and any(weights)
        )
        if self.combination == WEIGHTED and not has_valid_weights:
            raise ValueError(
                "a weighted mean needs a weight for each network; train with a tuned decision"
            )
        if not 0 <= self.threshold <= 1:
            raise ValueError(
                f"the threshold must be between 0 and 1, not {self.threshold}"
            )

    def deciding_by(
        self, combination: str | None = None, decision_threshold: float | None = None
    ) -> Self:
        """Return a copy that overrides the combination method, the decision threshold, or both."""
        overrides = {"combination": combination, "threshold": decision_threshold}
        return replace(
            self,
            **{name: value for name, value in overrides.items() if value is not None},
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        scored = dataset.withColumn("member_probabilities", self.member_probabilities())
        weights = (
            self.member_weights
            if self.combination == WEIGHTED
            else [1.0] * len(self.networks)
        )
        return with_prediction(
            scored,
            unrolled_member_mean("member_probabilities", weights),
            self.threshold,
        )

    def member_probabilities(self, features: ColumnLike = FEATURES) -> Column:
        """Return an array of each network's probability. One UDF scores all networks, so features are transferred once."""
        scorer = _EnsembleScorer(self.networks)
        n_networks = len(self.networks)

        @arrow_udf("array<double>")
        def score_all_members(batch: pa.Array) -> pa.Array:
            inputs = add_bias_column(to_feature_matrix(batch))
            scores = np.column_stack(
                [scorer.probabilities(index, inputs) for index in range(n_networks)]
            )
            return pa.ListArray.from_arrays(
                np.arange(0, scores.size + 1, n_networks), scores.ravel()
            )

        return score_all_members(as_column(features).cast("array<float>"))

    def member_probability(
        self, member: ColumnLike, features: ColumnLike = FEATURES
    ) -> Column:
        """Return the probability from the network selected by the 1-based ``member`` column."""
        networks = self.networks

        @arrow_udf("double")
        def score_selected_member(member_ids: pa.Array, batch: pa.Array) -> pa.Array:
            scores = np.full(len(batch), DEFAULT_PROBABILITY)
            for member_id, network in enumerate(networks, 1):
                if len(
                    row_indices := np.flatnonzero(member_ids.to_numpy() == member_id)
                ):
                    scores[row_indices] = predict_probabilities(
                        network,
                        to_feature_matrix(batch.take(row_indices)).astype(np.float64),
                    )
            return pa.array(scores)

        return score_selected_member(
            as_column(member), as_column(features).cast("array<float>")
        )

    def score_held_out(self, shards: ShardedDataset) -> DataFrame:
        """Return out-of-fold predictions as ``(key, fold, label, probability)``, scoring each row with its fold's network."""
        scorer = _EnsembleScorer(self.networks)
        return shards.score(
            lambda fold, features: scorer.probabilities(
                fold - 1, add_bias_column(features)
            )
        )

    def weight_importance(
        self, spark: SparkSession, feature_names: Sequence[str]
    ) -> DataFrame:
        """Return each feature's first-layer ``weights`` per network, their mean magnitude (``importance``) and its rank (``place``)."""
        weights = np.stack(
            [network.input_weights() for network in self.networks], axis=1
        ).astype(np.float64)
        rows = zip(
            feature_names,
            weights.tolist(),
            np.abs(weights).mean(axis=(1, 2)).tolist(),
            strict=True,
        )
        importances = create_small_df(
            spark,
            rows,
            "feature string, weights array<array<double>>, importance double",
        )
        return importances.withColumn(
            "place", row_number().over(Window.orderBy(desc("importance"), "feature"))
        )

    def to_state(self) -> tuple[State, dict[str, DataFrame]]:
        networks = [
            {**asdict(network), "weights": network.weights.tolist()}
            for network in self.networks
        ]
        return {**asdict(self), "networks": networks}, {}

    @classmethod
    def from_state(cls, state: State, read_table: TableReader) -> Self:
        def restore_network(
            architecture: dict[str, list], inputs: int, weights: list[float]
        ) -> Network:
            parsed_architecture = Architecture(
                tuple(map(tuple, architecture["paths"])), tuple(architecture["head"])
            )
            return Network(parsed_architecture, inputs, np.float32(weights))

        return cls(
            **{
                **state,
                "networks": [
                    restore_network(**network_state)
                    for network_state in state["networks"]
                ],
            }
        )


@dataclass
class _EnsembleScorer:
    """Scores networks using buffers that are allocated once per task and reused for all its rows."""

    networks: Sequence[Network]

    @cached_property
    def _workspaces(self) -> list[Workspace]:
        return allocate_workspaces(self.networks, np.float64)

    def probabilities(self, index: int, inputs: np.ndarray) -> np.ndarray:
        """Like ``predict_probabilities``, for the network at 0-based ``index`` and ``inputs`` from ``add_bias_column``."""
        workspace = self._workspaces[index]
        workspace.weights[:] = self.networks[index].weights
        return logits_to_probabilities(workspace.logits(inputs)).astype(np.float64)


def with_prediction(
    df: DataFrame, probability: Column, decision_threshold: float = DECISION_THRESHOLD
) -> DataFrame:
    """Add ``probability`` and its thresholded 0/1 ``prediction``."""
    return df.withColumn("probability", probability).withColumn(
        "prediction", threshold("probability", decision_threshold)
    )


def predict_probabilities(network: Network, features: np.ndarray) -> np.ndarray:
    """Compute probabilities in float64 and round to float32, so results do not depend on a row's position in its batch."""
    return logits_to_probabilities(network.logits(features)).astype(np.float64)


def logits_to_probabilities(logits: np.ndarray) -> np.ndarray:
    """Convert logits to float32 probabilities, mapping NaN to ``DEFAULT_PROBABILITY``."""
    return np.where(np.isnan(logits), DEFAULT_PROBABILITY, sigmoid(logits)).astype(
        np.float32
    )
