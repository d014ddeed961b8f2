"""Model persistence. Trained models have only a few parameters, so they are stored as JSON."""

from __future__ import annotations

from dataclasses import asdict, dataclass
from typing import TypeVar

from pyspark.sql import SparkSession

from tallylake.sources.files import Folder

Model = TypeVar("Model", bound="StoredModel")


@dataclass(frozen=True)
class StoredModel:
    """Base class for models whose entire state is held in their dataclass fields."""

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to the directory ``path``, which must not already contain one."""
        Folder(spark, path).write_json("model.json", asdict(self))

    @classmethod
    def load(cls: type[Model], spark: SparkSession, path: str) -> Model:
        """Load a model written by ``save``."""
        return cls(**Folder(spark, path).read_json("model.json"))
