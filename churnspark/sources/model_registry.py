"""A file-based model registry that tracks the active model and promotion decisions."""

from typing import Any

from pyspark.sql import SparkSession

from churnspark.model import ChurnModel
from churnspark.sources import files
from churnspark.sources.model_store import (
    FEATURES_FILE,
    MODEL_FILE,
    find_model_file,
    load_model,
    save_model,
)
from churnspark.sources.progress import CommitLog

DECISIONS_FOLDER = "decisions"


class ModelRegistry:
    """Stores models under ``models/`` and logs which one is active and why. Models are never deleted.

    A model is fully saved before a commit references it, and commits are atomic, so the active model is
    complete even if a job is interrupted.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark, self._folder = spark, folder
        self._record = CommitLog(spark, f"{folder}/{DECISIONS_FOLDER}")

    @property
    def in_use(self) -> str | None:
        """The name of the active model, or ``None`` for a new registry."""
        return self._record.get("in_use")

    def folder_of(self, name: str) -> str:
        """Return the folder where the named model is saved."""
        return f"{self._folder}/models/{name}"

    def start_with(self, name: str, model: ChurnModel) -> None:
        """Initialize the registry with its first active model."""
        save_model(self._spark, model, self.folder_of(name))
        self._record.record(in_use=name, decisions={})

    def decision_on(self, name: str) -> dict[str, Any] | None:
        """Return the promotion decision for a challenger, or ``None`` if it has not been evaluated."""
        return self._record.get("decisions", {}).get(name)

    def decide(
        self, name: str, model: ChurnModel, *, promoted: bool, **evaluation: Any
    ) -> None:
        """Save a challenger, then atomically commit its evaluation results and, if promoted, make it the active model."""
        save_model(self._spark, model, self.folder_of(name))
        decision = evaluation | {"promoted": promoted, "compared_with": self.in_use}
        decisions = self._record.get("decisions", {}) | {name: decision}
        self._record.record(
            in_use=name if promoted else self.in_use, decisions=decisions
        )
