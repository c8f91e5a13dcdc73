"""Train/test splits and folds that keep every series whole.

Series are ranked by a seeded md5 of their key with the bucketed global rank
of ``functions.ranking``; the same rank drives the hold-out and the folds, so
a series is tested exactly once across k folds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blightcast.functions import ranking


def series_ranks(df: DataFrame, key: str, seed: int | str) -> DataFrame:
    """``key, rank, n_keys`` with rank 0.. by md5('<seed>:' || key)."""
    return ranking.rank_by_digest(df, key, ranking.seeded_md5(seed, F.col(key)))


def group_holdout(df: DataFrame, key: str, test_size: float = 0.2, seed: int | str = 42,
                  flag: str = "is_test") -> DataFrame:
    """``floor(test_size * n)`` series of smallest seeded hash go to test."""
    ranks = series_ranks(df, key, seed)
    test = F.col("rank") < F.floor(F.lit(test_size) * F.col("n_keys"))
    return df.join(ranks.select(key, test.alias(flag)), key)


def group_kfold(df: DataFrame, key: str, k: int = 10, seed: int | str = 42,
                fold_col: str = "fold", drop_remainder: bool = False) -> DataFrame:
    """fold = seeded rank mod k; with ``drop_remainder`` the last n mod k series get no fold."""
    ranks = series_ranks(df, key, seed)
    fold = F.pmod(F.col("rank"), F.lit(k)).cast("int")
    if drop_remainder:
        fold = F.when(F.col("rank") < F.col("n_keys") - F.pmod(F.col("n_keys"), F.lit(k)), fold)
    return df.join(ranks.select(key, fold.alias(fold_col)), key)


def contiguous_fold(pos, n, k: int):
    """Fold of 0-based position ``pos`` among ``n`` rows cut into k contiguous blocks.

    The first ``n mod k`` folds hold ``n // k + 1`` rows, the rest ``n // k``.
    """
    q = F.floor(n / k)
    r = n - q * k
    big = r * (q + 1)
    return F.when(pos < big, F.floor(pos / (q + 1))).otherwise(
        r + F.floor((pos - big) / F.greatest(q, F.lit(1)))).cast("int")
