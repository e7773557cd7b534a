"""A stored table that is kept up to date by appending small changes.

Change ``n`` lies in its own folder and is never altered once the next one is
written. Readers merge the changes. Every so many changes the writer folds all
of them into a new base, so a read touches one base and a bounded number of
changes, however many there were. Writing a change again replaces it, which
makes a retry harmless. Older bases and changes are left in place; they may be
deleted by hand once nobody reads them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from reviewscope.sources.publish import hadoop_path, path_exists

FOLD_EVERY = 16


class MergeLog:
    """``merge`` turns rows of ``schema``, from any number of changes, into the merged rows of the same schema."""

    def __init__(self, spark: SparkSession, path: str, schema: str, merge: Callable[[DataFrame], DataFrame], fold_every: int = FOLD_EVERY):
        self.spark, self.path, self.schema, self.merge, self.fold_every = spark, path.rstrip("/"), schema, merge, fold_every

    def _complete(self, name: str) -> bool:
        return path_exists(self.spark, f"{self.path}/{name}/_SUCCESS")

    def parts(self, number: int) -> list[str]:
        """The folders that together hold all changes before change ``number``."""
        base = number - number % self.fold_every
        while base and not self._complete(f"base={base}"):
            base -= self.fold_every
        return [f"{self.path}/base={base}"] * bool(base) + [f"{self.path}/change={n}" for n in range(base, number)]

    def before(self, number: int) -> DataFrame:
        """The table as it stood before change ``number``."""
        parts = self.parts(number)
        return self.merge(self.spark.read.schema(self.schema).parquet(*parts)) if parts else self.spark.createDataFrame([], self.schema)

    def write(self, number: int, rows: DataFrame) -> None:
        """Store change ``number``; all earlier ones must be stored already."""
        if number and number % self.fold_every == 0 and not self._complete(f"base={number}"):
            self.before(number).write.mode("overwrite").parquet(f"{self.path}/base={number}")
        rows.write.mode("overwrite").parquet(f"{self.path}/change={number}")

    def changes(self) -> int:
        """How many changes are stored completely."""
        if not path_exists(self.spark, self.path):
            return 0
        fs, folder = hadoop_path(self.spark, self.path)
        names = [entry.getPath().getName() for entry in fs.listStatus(folder)]
        numbers = sorted((int(n.removeprefix("change=")) for n in names if n.startswith("change=")), reverse=True)
        return next((n + 1 for n in numbers if self._complete(f"change={n}")), 0)
