"""Table sinks: writes that replace a whole table, and CSV files that other programs read."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Quotes are doubled inside quotes, nothing is trimmed, and an empty text is quoted while a missing one is not.
CSV = {"header": True, "quote": '"', "escape": '"', "nullValue": "", "emptyValue": '""',
       "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "encoding": "UTF-8"}
ROWS_PER_FILE = 1_000_000
#: Stands for a quoted empty text while a file is read, as the reader would take it for a missing one.
EMPTY = "\ue000empty text\ue000"


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (),
                file_format: str = "parquet") -> None:
    """Replace the whole table at ``path`` with ``df``, partitions that no longer occur included."""
    writer = df.write.mode("overwrite").format(file_format)
    if partition_by:
        writer = writer.option("partitionOverwriteMode", "static").partitionBy(*partition_by)
    writer.save(path)


def table_exists(spark, path: str) -> bool:
    """True when ``path`` exists; a table that exists and can't be read is an error."""
    try:
        spark.read.parquet(path)
        return True
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return False
        raise


def write_csv(df: DataFrame, path: str, name: str) -> None:
    """Write ``df`` as the CSV dataset ``name`` below ``path``, with a header in each file.

    Its folder is the partition ``dataset=<name>``, which Spark replaces once all
    new files are complete: a write that stops leaves the earlier files.
    """
    (df.select("*", F.lit(name).alias("dataset")).write.mode("overwrite").options(**CSV)
     .option("partitionOverwriteMode", "dynamic").option("maxRecordsPerFile", ROWS_PER_FILE)
     .partitionBy("dataset").csv(path))


def read_csv(spark: SparkSession, path: str, name: str, schema: str | T.StructType) -> DataFrame:
    """The dataset ``name`` as ``write_csv`` wrote it: line breaks, quotes, blanks, empty and missing texts as they were."""
    rows = spark.read.schema(schema).options(**CSV | {"emptyValue": EMPTY}).option("multiLine", True).csv(f"{path}/dataset={name}")
    return rows.select(*[F.when(F.col(f.name) != EMPTY, F.col(f.name)).when(F.col(f.name) == EMPTY, "").alias(f.name)
                         if isinstance(f.dataType, T.StringType) else F.col(f.name) for f in rows.schema.fields])
