"""A commit log that checkpoints a job's progress so it can resume after an interruption."""

from typing import Any

from pyspark.sql import SparkSession

from churnspark.sources import files


class CommitLog:
    """A folder of versioned JSON commits, the latest of which holds the current state.

    Commits are atomic. Only one writer is supported at a time; a concurrent writer fails on its next commit.
    A writer deletes its own commits once they are superseded, so each run leaves a single commit file.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark, self._folder = spark, folder
        self._number = self._last_number()
        self._facts = (
            files.read_json(spark, self._path(self._number)) if self._number else {}
        )
        self._wrote_last = False

    def get(self, key: str, default: Any = None) -> Any:
        """Return the last committed value of ``key``, or ``default`` if there is none."""
        return self._facts.get(key, default)

    def record(self, **facts: Any) -> None:
        """Atomically commit the given key-value pairs. Other keys keep their values."""
        new_state = self._facts | facts
        if self._last_number() != self._number:
            raise FileExistsError(f"Another job has written to {self._folder}")
        files.write_json_atomic(self._spark, self._path(self._number + 1), new_state)
        if self._wrote_last:
            files.remove(self._spark, self._path(self._number))
        self._number, self._facts, self._wrote_last = self._number + 1, new_state, True

    def _last_number(self) -> int:
        names = files.list_names(self._spark, self._folder)
        return int(names[-1].removesuffix(".json")) if names else 0

    def _path(self, version: int) -> str:
        return f"{self._folder}/{version:012d}.json"
