"""CSV datasets keep every value, and a stopped write keeps the earlier files."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from blightcast.plans import exports
from blightcast.sinks import read_csv, write_csv
from tests.oracle import assert_matches

SCHEMA = "id long, text string, number double"
TEXTS = [None, "", " ", "a,b", 'say "hi"', '"', '""', "two\nlines", "win\r\nlines", "old\rline", "back\\slash\\", "\\\"", " padded\t",
         "Ängsö \U0001f33e", "null", "#note", "'", "\n", "a\\,b"]


def test_texts_survive_csv(spark, scratch_dir):
    rows = spark.createDataFrame([(i, t, 0.1 + i / 3) for i, t in enumerate(TEXTS)] + [(None, None, None)], SCHEMA)
    write_csv(rows, scratch_dir, "odd")
    assert sorted(map(tuple, read_csv(spark, scratch_dir, "odd", SCHEMA).collect()), key=str) == sorted(map(tuple, rows.collect()), key=str)


def test_only_a_complete_write_replaces_files(spark, scratch_dir):
    first = spark.range(20).select("id", F.lit("old").alias("text"), F.rand().alias("number"))
    write_csv(first, scratch_dir, "one")
    write_csv(first.limit(3), scratch_dir, "two")
    broken = first.repartition(4).select("id", F.when(F.col("id") == 7, F.raise_error(F.lit("stopped"))).otherwise("new").alias("text"), "number")
    with pytest.raises(PySparkException):
        write_csv(broken, scratch_dir, "one")
    assert read_csv(spark, scratch_dir, "one", SCHEMA).where("text = 'old'").count() == 20
    write_csv(first.limit(5), scratch_dir, "one")
    assert [read_csv(spark, scratch_dir, n, SCHEMA).count() for n in ("one", "two")] == [5, 3]


def test_datasets_match_reference_sql(spark, odd):
    rows = assert_matches(exports.export_crop_datasets(spark, odd), odd, exports.EXPORT_CROP_DATASETS_SQL,
                          ["crop", "doc_id", "obs_date", "feature"])
    assert rows > 0
