"""Persist fitted models in Spark ML's native layout, so they load standalone or as stages of a ``PipelineModel``."""

from collections.abc import Callable
from dataclasses import asdict, dataclass
from typing import Any, Self

from pyspark.ml import Model
from pyspark.ml.util import (
    DefaultParamsReader,
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import DataFrame

from gangway.sources import files

# A model's small JSON-serializable state, and a function that reads one of its tables by name.
State = dict[str, Any]
TableReader = Callable[[str], DataFrame]


@dataclass
class PersistableModel(Model, MLWritable, MLReadable):
    """Dataclass base for fitted Spark ML stages. Override ``to_state`` and ``from_state`` for non-JSON fields."""

    def __post_init__(self) -> None:
        Model.__init__(self)

    def to_state(self) -> tuple[State, dict[str, DataFrame]]:
        """Return the model's JSON-serializable state and its tables, keyed by name."""
        return asdict(self), {}

    @classmethod
    def from_state(cls, state: State, read_table: TableReader) -> Self:
        """Restore a model from its saved state."""
        return cls(**state)

    def save_over(self, path: str) -> None:
        """Save to ``path``, overwriting any existing model. Use ``load(path)`` to read it back."""
        save_over(self, path)

    def write(self) -> MLWriter:
        return _ModelWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _ModelReader(cls)


def save_over(model: MLWritable, path: str) -> None:
    """Save a Spark ML model, overwriting any existing one, then mark its directory as complete."""
    writer = model.write()
    files.require_safe_to_overwrite(
        writer.sparkSession, path, ["metadata", "stages", "tables"]
    )
    writer.overwrite().save(path)
    files.mark_complete(writer.sparkSession, path)


class _ModelWriter(MLWriter):
    def __init__(self, model: PersistableModel) -> None:
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        state, tables = self.model.to_state()
        for name, table in tables.items():
            table.write.parquet(f"{path}/tables/{name}")
        # Write the metadata last so that a partially saved model cannot be loaded.
        DefaultParamsWriter.saveMetadata(
            self.model, path, self.sparkSession, extraMetadata={"state": state}
        )


class _ModelReader(MLReader):
    def __init__(self, model_class: type[PersistableModel]) -> None:
        super().__init__()
        self.model_class = model_class

    def load(self, path: str) -> PersistableModel:
        spark = self.sparkSession
        state = DefaultParamsReader.loadMetadata(path, spark)["state"]
        return self.model_class.from_state(
            state, lambda name: spark.read.parquet(f"{path}/tables/{name}")
        )
