"""Cross-validation and the ledger that lets a stopped comparison go on."""

from __future__ import annotations

import pytest

from blightcast.ledger import Ledger


def test_ledger_skips_what_is_done_and_notices_new_files(spark, scratch_dir):
    spark.range(3).write.parquet(f"{scratch_dir}/landed.parquet")
    first = Ledger(spark, "job", scratch_dir, ["landed"], folds=3)
    assert first.finished() == set() and first.results("id long").count() == 0
    first.record("one", spark.range(2))
    first.record("two", spark.range(5))
    again = Ledger(spark, "job", scratch_dir, ["landed"], folds=3)
    assert again.finished() == {"one", "two"} and again.results("id long").count() == 7
    assert Ledger(spark, "job", scratch_dir, ["landed"], folds=4).finished() == set()
    spark.range(1).write.mode("append").parquet(f"{scratch_dir}/landed.parquet")
    assert Ledger(spark, "job", scratch_dir, ["landed"], folds=3).finished() == set()
