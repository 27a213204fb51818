"""Data-parallel training of feed-forward networks by model averaging (McMahan et al., 2017).

A round is one Spark job and one full epoch, regardless of table size: each shard updates its own replica of the
weights with mini-batch steps, and the replicas are averaged. Only weights are transferred; rows are never shuffled.
All folds and candidate architectures train in the same job, which also evaluates the weights it started from, so an
entire cross-validation scans the data once per round.

Spark ML's perceptron is not used because it has no label smoothing, class weights, penalties or validation hook, and
needs several passes per iteration for each network.
"""

import logging
import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import partial
from itertools import pairwise
from typing import Any, NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from gangway.functions.losses import LABEL_SMOOTHING
from gangway.models.monitoring import (
    METRIC_TOTALS_SIZE,
    SplitMetrics,
    read_tally,
    compute_metric_totals,
)
from gangway.models.network import (
    STANDARD_ARCHITECTURE,
    Architecture,
    Network,
    Workspace,
    aligned_zeros,
    run_operations,
)
from gangway.models.shards import (
    ROWS_PER_SHARD,
    ROWS_PER_SEGMENT,
    Chunk,
    ShardedDataset,
    sharded,
)
from gangway.operators.folds import SEED, class_weights_from_counts
from gangway.runtime import create_small_df

log = logging.getLogger(__name__)

# Fraction of the training rows that the auxiliary early-stopping model holds out for validation.
VALIDATION_FRACTION = 0.2
# Server momentum applied to the averaged weights (Hsu et al., 2019), which reduces the number of rounds needed.
MOMENTUM = 0.7
# Adam's decay rates for the first and second moments, and its epsilon to avoid division by zero.
ADAM_BETA_1 = 0.9
ADAM_BETA_2 = 0.999
ADAM_EPSILON = 1e-7
# Maximum total weight count of networks stacked for vectorized updates. More would not fit in the CPU cache.
MAX_STACKED_WEIGHTS = 30_000


@dataclass(frozen=True)
class TrainingSchedule:
    """Training hyperparameters and early-stopping criteria.

    A round counts as an improvement only if its validation loss is below all earlier ones. The step size is halved
    after every ``halve_after`` consecutive rounds without improvement, and training stops after ``patience`` such
    rounds or ``max_rounds`` rounds in total.

    ``balanced`` overrides ``class_weights`` so that both classes in a network's training rows have equal total weight.
    A smaller ``rows_per_shard`` gives more tasks, and fewer local steps between averaging rounds.
    """

    max_rounds: int = 100
    patience: int = 15
    step_size: float = 0.01
    halve_after: int = 5
    min_step_size: float = 1e-6
    smoothing: float = LABEL_SMOOTHING
    l1: float = 0.0
    l2: float = 0.0
    class_weights: Mapping[int, float] = field(default_factory=dict)
    balanced: bool = False
    seed: int = SEED
    batch_size: int = 256
    rows_per_shard: int = ROWS_PER_SHARD

    def __post_init__(self) -> None:
        counts = (
            self.max_rounds,
            self.patience,
            self.halve_after,
            self.batch_size,
            self.rows_per_shard,
        )
        if min(counts) < 1 or self.step_size <= 0:
            raise ValueError(
                "the numbers of rounds and of rows, and the step size, must be positive"
            )
        if min(self.l1, self.l2) < 0:
            raise ValueError("penalties must not be negative")


@dataclass(frozen=True)
class Trial:
    """Specification of one network to train on all rows of ``view`` outside the ``holdout`` fold.

    With ``blind`` or without a holdout, held-out labels have no influence on training. Early stopping then relies on
    an *auxiliary model*: a copy that trains alongside on a subset of the training rows, and whose loss on the
    remaining rows serves as the validation loss.
    """

    architecture: Architecture = STANDARD_ARCHITECTURE
    holdout: int | None = None
    blind: bool = False
    view: int = 0

    @property
    def scouted(self) -> bool:
        """Whether an auxiliary model, rather than the ``holdout`` fold, drives step size decay and early stopping."""
        return self.holdout is None or self.blind


class RoundResult(NamedTuple):
    """The step size used in a round, and the metrics after it.

    ``loss`` is the monitored loss: the validation loss of the auxiliary model or the holdout fold, falling back to
    the training loss if there are no validation rows.
    """

    number: int
    step_size: float
    loss: float
    train: SplitMetrics
    valid: SplitMetrics | None


class _ShardTask(NamedTuple):
    """The work sent to the shards for one run: evaluate ``weights`` if they are new, and train them for one round."""

    # One row for the main network, and a second for the auxiliary model if there is one.
    weights: np.ndarray
    # The weight update from the round that produced these weights.
    last_move: np.ndarray
    round_no: int
    step_size: float
    # The step size of that round, if the round has not been recorded yet.
    unrecorded_step: float | None = None
    # False if the run would end should these weights not improve the loss; they are then only evaluated.
    learns: bool = True


@dataclass
class Run:
    """The training state of one trial. ``network`` comes from the ``best`` round, the first with the lowest loss."""

    trial: Trial
    schedule: TrainingSchedule
    class_weights: Mapping[int, float]
    network: Network
    order: _ShardTask
    history: list[RoundResult] = field(default_factory=list)

    @classmethod
    def start(
        cls, trial: Trial, schedule: TrainingSchedule, dataset: ShardedDataset
    ) -> "Run":
        """Create a run with randomly initialized weights and an empty history."""
        rng = np.random.default_rng([schedule.seed, trial.holdout or 0])
        network = Network.initial(trial.architecture, dataset.widths[trial.view], rng)
        weights = np.tile(network.weights, (1 + trial.scouted, 1))
        class_counts = dataset.class_sizes(trial.view, outside=trial.holdout)
        class_weights = (
            class_weights_from_counts(class_counts)
            if schedule.balanced
            else schedule.class_weights
        )
        return cls(
            trial,
            schedule,
            class_weights,
            network,
            _ShardTask(weights, 0 * weights, 1, schedule.step_size),
        )

    def __str__(self) -> str:
        scope = (
            "all rows"
            if self.trial.holdout is None
            else f"all but fold {self.trial.holdout}"
        )
        status = (
            f"loss {self.best.loss:.4f} after {self.best.number} of {self.rounds} passes"
            if self.best
            else "new"
        )
        return f"network {self.trial.architecture.name} on {scope}: {status}"

    @property
    def best(self) -> RoundResult | None:
        """The first round with the lowest loss."""
        return min(self.history, key=lambda result: result.loss, default=None)

    @property
    def rounds(self) -> int:
        """The number of recorded rounds."""
        return len(self.history)

    @property
    def stalls(self) -> int:
        """The number of consecutive rounds without improvement."""
        return self.rounds - self.best.number if self.best else 0

    @property
    def finished(self) -> bool:
        """Whether the run has stopped early or reached the round limit."""
        return self.ends_after(self.rounds, self.stalls)

    def ends_after(self, num_rounds: int, stalled_rounds: int) -> bool:
        """Return whether training stops after ``num_rounds``, of which the last ``stalled_rounds`` did not improve."""
        return (
            stalled_rounds >= self.schedule.patience
            or num_rounds >= self.schedule.max_rounds
        )

    def step_after(self, step_size: float, stalled_rounds: int) -> float:
        """Return the step size that follows ``step_size`` after ``stalled_rounds`` rounds without improvement."""
        if stalled_rounds and stalled_rounds % self.schedule.halve_after == 0:
            return min(step_size, max(step_size / 2, self.schedule.min_step_size))
        return step_size

    def progress(self) -> dict[str, Any]:
        """Return a JSON-serializable checkpoint that ``restore`` can resume from."""
        weights, last_update, *rest = self.order
        task_state = [weights.tolist(), last_update.tolist(), *rest]
        return {
            "history": self.history,
            "kept": self.network.weights.tolist(),
            "order": task_state,
        }

    def restore(self, checkpoint: Mapping[str, Any]) -> None:
        """Resume from the checkpoint of a run with the same trial, schedule and data."""
        weights, last_update, *rest = checkpoint["order"]
        self.order = _ShardTask(np.float32(weights), np.float32(last_update), *rest)
        self.network = replace(self.network, weights=np.float32(checkpoint["kept"]))
        self.history = [
            RoundResult(
                *head,
                SplitMetrics(*train_metrics),
                valid_metrics and SplitMetrics(*valid_metrics),
            )
            for *head, train_metrics, valid_metrics in checkpoint["history"]
        ]


def train(
    df: DataFrame,
    key: str,
    label: str,
    trials: Sequence[Trial],
    schedule: TrainingSchedule = TrainingSchedule(),
) -> list[Run]:
    """Train one network per trial on the ``features`` of the labelled rows; holdouts require a ``fold`` column.

    A run's result is independent of the other runs that share its Spark jobs.
    """
    with sharded(df, key, label, schedule.seed, schedule.rows_per_shard) as dataset:
        return train_to_completion(
            [Run.start(trial, schedule, dataset) for trial in trials], dataset
        )


def train_to_completion(
    runs: list[Run],
    dataset: ShardedDataset,
    on_round: Callable[[Run, Network], None] | None = None,
) -> list[Run]:
    """Train new or restored runs until they finish, calling ``on_round`` with the run and network after each round."""
    while active_runs := [run for run in runs if not run.finished]:
        train_shard = partial(
            _train_on_shard,
            [replace(run, history=[]) for run in active_runs],
            stacks={},
        )
        for run, totals in zip(active_runs, dataset.sum(train_shard)):
            previous_rounds = run.rounds
            network = replace(run.network, weights=run.order.weights[0])
            run.order = (
                _advance(run, network, totals)
                if run.order.learns
                else _record_round(run, network, totals)
            )
            if on_round and run.rounds > previous_rounds:
                on_round(run, network)
            if run.finished:
                log.info("trained %s", run)
    return runs


def _record_round(run: Run, measured: Network, totals: np.ndarray) -> _ShardTask:
    """Append the round that produced ``measured`` to the history, and return the task for the following round."""
    task, (train_metrics, valid_metrics, aux_metrics) = run.order, map(
        read_tally, totals[: 3 * METRIC_TOTALS_SIZE].reshape(3, -1)
    )
    monitored = (aux_metrics if run.trial.scouted else valid_metrics) or train_metrics
    run.history.append(
        RoundResult(
            task.round_no - 1,
            task.unrecorded_step,
            monitored.loss,
            train_metrics,
            valid_metrics,
        )
    )
    if not run.stalls:
        run.network = measured
    next_step_size = run.step_after(task.unrecorded_step, run.stalls)
    return task._replace(step_size=next_step_size, unrecorded_step=None, learns=True)


def _advance(run: Run, measured: Network, totals: np.ndarray) -> _ShardTask:
    """Apply the aggregated shard results and return the run's next task.

    Each round is trained speculatively, assuming that the previous one did not improve: it uses the step size that
    would result, or is skipped if the run would end. In the rare case that this changes the outcome, it is rerun.
    """
    task = run.order
    replica_sums = totals[3 * METRIC_TOTALS_SIZE :]
    if task.unrecorded_step is not None:
        expected_task = _record_round(run, measured, totals)
        if run.finished or expected_task.step_size != task.step_size:
            return expected_task
    row_counts, weight_sums = np.split(
        replica_sums.reshape(len(task.weights), -1), [1], axis=1
    )
    if not row_counts.all():
        raise ValueError(
            f"no rows are left to train on outside fold {run.trial.holdout}"
        )
    new_weights = (weight_sums / row_counts + MOMENTUM * task.last_move).astype(
        np.float32
    )
    # Exclude the first update from momentum, since it mostly corrects the random initialization.
    last_update = (new_weights - task.weights) * (task.round_no > 1)
    next_step_size = run.step_after(task.step_size, run.stalls + 1)
    should_train = not run.ends_after(task.round_no, run.stalls + 1)
    return _ShardTask(
        new_weights,
        last_update,
        task.round_no + 1,
        next_step_size,
        unrecorded_step=task.step_size,
        learns=should_train,
    )


class _Rows(NamedTuple):
    """The labels, smoothed targets and inputs (as returned by ``add_bias_column``) of a set of rows."""

    labels: np.ndarray
    targets: np.ndarray
    inputs: np.ndarray

    def part(self, start: int, stop: int | None) -> "_Rows":
        """Return the slice of rows from ``start`` up to ``stop``."""
        return _Rows(*(column[start:stop] for column in self))


class _ShardReplica:
    """A shard-local replica of one network for one round, with Adam's moment estimates ``mean`` and ``square``."""

    def __init__(self, run: Run, weights: np.ndarray, shard: int) -> None:
        self.step_size = run.order.step_size
        self.class_weights = np.float32(
            [run.class_weights.get(label, 1.0) for label in (0, 1)]
        )
        self.received = weights
        self.weights = weights.copy()
        self.rng = np.random.default_rng(
            [run.schedule.seed, run.trial.holdout or 0, run.order.round_no, shard]
        )
        self.mean, self.square = np.zeros((2, len(weights)), np.float32)
        self.rows = self.steps = 0

    def next_sizes(self, num_steps: int) -> list[float]:
        """Return the step sizes for the next ``num_steps`` steps, with Adam's bias correction applied."""
        timesteps = range(self.steps + 1, self.steps + num_steps + 1)
        return [
            self.step_size * math.sqrt(1 - ADAM_BETA_2**t) / (1 - ADAM_BETA_1**t)
            for t in timesteps
        ]

    def sums(self) -> np.ndarray:
        """Return the training row count, followed by the updated weights multiplied by that count."""
        return np.append(self.rows, self.rows * self.weights)


class _ReplicaStack:
    """Vectorized evaluation and Adam updates (Kingma and Ba, 2015) for replicas that share an architecture."""

    def __init__(self, network: Network, num_replicas: int, rows: int) -> None:
        self.workspace = Workspace(network, np.float32, rows, num_replicas)
        weights = self.workspace.weights
        gradients = self.workspace.slopes
        first_moment, second_moment, buffer = (
            aligned_zeros(weights.shape, np.float32) for _ in range(3)
        )
        self.places = list(zip(weights, first_moment, second_moment))
        self.sizes = np.zeros((num_replicas, 1), np.float32)
        self.step = [
            partial(np.subtract, gradients, first_moment, buffer),
            partial(np.multiply, buffer, np.array(1 - ADAM_BETA_1, np.float32), buffer),
            partial(np.add, first_moment, buffer, first_moment),
            partial(np.multiply, gradients, gradients, gradients),
            partial(np.subtract, gradients, second_moment, gradients),
            partial(
                np.multiply, gradients, np.array(1 - ADAM_BETA_2, np.float32), gradients
            ),
            partial(np.add, second_moment, gradients, second_moment),
            partial(np.sqrt, second_moment, buffer),
            partial(np.add, buffer, np.array(ADAM_EPSILON, np.float32), buffer),
            partial(np.multiply, first_moment, self.sizes, gradients),
            partial(np.divide, gradients, buffer, gradients),
            partial(np.subtract, weights, gradients, weights),
        ]

    def measure(self, replicas: Sequence[_ShardReplica], rows: _Rows) -> np.ndarray:
        """Return each replica's metric totals, using its weights from the start of the round."""
        for replica, (weights, _, _) in zip(replicas, self.places):
            weights[:] = replica.received
        return compute_metric_totals(
            self.workspace.logits(rows.inputs), rows.labels, rows.targets
        )

    def learn(
        self, replicas: Sequence[_ShardReplica], rows: _Rows, schedule: TrainingSchedule
    ) -> None:
        """Run one Adam step per mini-batch for each replica, shuffling the rows independently for each."""
        workspace = self.workspace
        num_rows = len(rows.labels)
        class_ids = rows.labels.astype(np.intp)
        permutations = np.array(
            [replica.rng.permutation(num_rows) for replica in replicas]
        )
        targets = rows.targets.take(permutations)
        sample_weights = np.array(
            [
                replica.class_weights.take(ids)
                for replica, ids in zip(replicas, class_ids.take(permutations))
            ]
        )
        num_batches = math.ceil(num_rows / schedule.batch_size)
        base_size, remainder = divmod(num_rows, num_batches)
        batch_bounds = pairwise(
            i * base_size + min(i, remainder) for i in range(num_batches + 1)
        )
        step_sizes = np.float32(
            [replica.next_sizes(num_batches) for replica in replicas]
        ).T[..., None]
        for replica, (weights, first_moment, second_moment) in zip(
            replicas, self.places
        ):
            weights[:], first_moment[:], second_moment[:] = (
                replica.weights,
                replica.mean,
                replica.square,
            )
        for (start, stop), batch_step_sizes in zip(batch_bounds, step_sizes):
            # Indices are always in range; "clip" only avoids the temporary array ``take`` uses in its default mode.
            batch = rows.inputs.take(
                permutations[:, start:stop], 0, workspace.room_for(stop - start), "clip"
            )
            loss_weights = sample_weights[:, start:stop] / (stop - start)
            gradients = workspace.gradient(
                batch, targets[:, start:stop], loss_weights, schedule.l1, schedule.l2
            )
            # Scale the gradient so that a partial batch carries less weight than a full one.
            gradients *= (stop - start) / schedule.batch_size
            self.sizes[...] = batch_step_sizes
            run_operations(self.step)
        for replica, state in zip(replicas, self.places):
            replica.weights[:], replica.mean[:], replica.square[:] = state
            replica.rows, replica.steps = (
                replica.rows + num_rows,
                replica.steps + num_batches,
            )


class _RunEpoch:
    """The state of one run during one epoch on one shard."""

    def __init__(self, run: Run, shard: int) -> None:
        self.trial = run.trial
        self.measures = run.order.unrecorded_step is not None
        self.learns = run.order.learns
        self.learner, *self.scouts = (
            _ShardReplica(run, weights, shard) for weights in run.order.weights
        )
        self.fitted, self.valid, self.scouted = np.zeros((3, METRIC_TOTALS_SIZE))

    def sums(self) -> np.ndarray:
        """Concatenate the train, validation and auxiliary metric totals with the main and auxiliary replica sums."""
        replica_sums = (replica.sums() for replica in (self.learner, *self.scouts))
        return np.concatenate([self.fitted, self.valid, self.scouted, *replica_sums])


@dataclass
class _RunGroup:
    """The epochs of runs that are compatible with ``first`` and are trained together in one stack."""

    first: Run
    stacks: dict[tuple, _ReplicaStack]
    passes: list[_RunEpoch] = field(default_factory=list)

    def admits(self, run: Run) -> bool:
        """Return whether the run has the same architecture, view and schedule, and fits within the stack limit."""
        group_config, run_config = (
            (r.trial.architecture, r.trial.view, r.schedule) for r in (self.first, run)
        )
        return (
            group_config == run_config
            and (len(self.passes) + 1) * len(run.network.weights) <= MAX_STACKED_WEIGHTS
        )

    def visit(self, fold: int, labels: np.ndarray, inputs: np.ndarray) -> None:
        """Evaluate each task's weights on a chunk of shuffled rows, and train the runs that do not hold it out."""
        schedule = self.first.schedule
        rows = _Rows(
            labels, labels * (1 - schedule.smoothing) + schedule.smoothing / 2, inputs
        )
        if eval_epochs := [epoch for epoch in self.passes if epoch.measures]:
            for epoch, totals in zip(
                eval_epochs,
                self._stack(eval_epochs).measure(
                    [epoch.learner for epoch in eval_epochs], rows
                ),
            ):
                split_totals = (
                    epoch.valid if fold == epoch.trial.holdout else epoch.fitted
                )
                split_totals += totals
        eligible_epochs = [
            epoch for epoch in self.passes if fold != epoch.trial.holdout
        ]
        num_valid = int(VALIDATION_FRACTION * len(labels))
        if train_epochs := [epoch for epoch in eligible_epochs if epoch.learns]:
            self._stack(train_epochs).learn(
                [epoch.learner for epoch in train_epochs], rows, schedule
            )
        if aux_epochs := [epoch for epoch in eligible_epochs if epoch.scouts]:
            aux_replicas = [epoch.scouts[0] for epoch in aux_epochs]
            for epoch, totals in zip(
                aux_epochs,
                self._stack(aux_epochs).measure(aux_replicas, rows.part(0, num_valid)),
            ):
                epoch.scouted += totals
        if aux_train_epochs := [epoch for epoch in aux_epochs if epoch.learns]:
            self._stack(aux_train_epochs).learn(
                [epoch.scouts[0] for epoch in aux_train_epochs],
                rows.part(num_valid, None),
                schedule,
            )

    def _stack(self, epochs: Sequence[_RunEpoch]) -> _ReplicaStack:
        network = self.first.network
        num_rows = min(self.first.schedule.batch_size, ROWS_PER_SEGMENT)
        if (
            cache_key := (network.architecture, network.inputs, len(epochs), num_rows)
        ) not in self.stacks:
            self.stacks[cache_key] = _ReplicaStack(network, len(epochs), num_rows)
        return self.stacks[cache_key]


def _train_on_shard(
    runs: Sequence[Run],
    shard: int,
    chunks: Iterator[Chunk],
    stacks: dict[tuple, _ReplicaStack] | None = None,
) -> list[np.ndarray]:
    """Execute every run's task on one shard, unpacking each chunk only once.

    Stacks retain no state between uses, so ``stacks`` can cache them across the shards of a Spark task.
    """
    epochs = [_RunEpoch(run, shard) for run in runs]
    groups = []
    stacks = {} if stacks is None else stacks
    for run, epoch in zip(runs, epochs):
        if not (groups and groups[-1].admits(run)):
            groups.append(_RunGroup(run, stacks))
        groups[-1].passes.append(epoch)
    for chunk in chunks:
        if matching_groups := [
            group for group in groups if group.first.trial.view == chunk.view
        ]:
            labels, inputs = chunk.unpack_inputs()
            for group in matching_groups:
                group.visit(chunk.fold, labels, inputs)
    return [epoch.sums() for epoch in epochs]


def history_table(spark: SparkSession, runs: Sequence[Run]) -> DataFrame:
    """Return one row per run, round and split (``train`` or ``valid``), with metrics over the entire split."""
    rows = [
        (
            run.trial.holdout,
            result.number,
            split,
            result.step_size,
            result is run.best,
            *metrics,
        )
        for run in runs
        for result in run.history
        for split, metrics in (("train", result.train), ("valid", result.valid))
        if metrics is not None
    ]
    schema = """fold int, round_no int, split string, step_size double, is_best boolean, n bigint, positives bigint,
        loss double, accuracy double, precision double, recall double, f1 double"""
    return create_small_df(spark, rows, schema)
