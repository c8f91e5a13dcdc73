"""Folders that a job finds again: the same inputs and parameters lead to the same place."""

from __future__ import annotations

import json
import posixpath
from collections.abc import Sequence
from hashlib import sha256

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blightcast.session import checkpoint_dir
from blightcast.sinks import write_table
from blightcast.sources.tables import table_path


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder itself, which outlives a session (each makes its own folder inside)."""
    current = checkpoint_dir(spark)
    if not current:
        raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    return posixpath.dirname(current.rstrip("/"))


def fingerprint(spark: SparkSession, root: str, tables: Sequence[str], parameters: dict) -> str:
    """Changes whenever a file of ``tables`` is replaced or added, or a parameter has another value."""
    paths = [table_path(root, name) for name in tables]
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
             .agg(F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")), F.count("*")).first())
    return sha256(json.dumps([root, list(tables), [str(v) for v in files], parameters], sort_keys=True).encode()).hexdigest()[:24]


class Ledger:
    """Remembers which tasks of a job are finished, so that a job that was stopped goes on where it was.

    A task's result is written first and listed afterwards; only listed results
    are read, so half-written ones are done again.
    """

    def __init__(self, spark: SparkSession, job: str, root: str, tables: Sequence[str], **parameters):
        self.spark = spark
        self.folder = f"{shared_folder(spark)}/{job}-{fingerprint(spark, root, tables, parameters)}"

    def path(self, name: str) -> str:
        """Where the result ``name`` belongs."""
        return f"{self.folder}/{name}"

    def finished(self) -> set[str]:
        """Names of the tasks that are done."""
        try:
            return {r["task"] for r in self.spark.read.schema("task string").json(self.path("finished")).collect()}
        except AnalysisException as error:
            if error.getCondition() == "PATH_NOT_FOUND":
                return set()
            raise

    def record(self, task: str, result: DataFrame) -> None:
        """Write the result of ``task`` and list the task as finished."""
        write_table(result, self.path(f"tasks/{sha256(task.encode()).hexdigest()[:16]}"))
        self.spark.createDataFrame([(task,)], "task string").coalesce(1).write.mode("append").json(self.path("finished"))

    def results(self, schema: str) -> DataFrame:
        """The results of all finished tasks together."""
        paths = [self.path(f"tasks/{sha256(task.encode()).hexdigest()[:16]}") for task in sorted(self.finished())]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def saved(self, name: str, table: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Write ``table`` under ``name``, replacing an earlier one, and return it as read back."""
        write_table(table, self.path(name), partition_by)
        return self.spark.read.schema(table.schema).parquet(self.path(name))
