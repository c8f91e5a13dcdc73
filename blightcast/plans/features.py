"""Model-ready feature table and its splits.

The feature table derives from the weather-enriched pest panel: season-to-date
weather per (series, year), the previous visit's pest values, the target, and
a grouped 80/20 hold-out.  All splits rank whole series by a seeded md5.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blightcast.functions import ranking
from blightcast.ledger import Ledger
from blightcast.operators import features as feat
from blightcast.operators import splits
from blightcast.plans import params as P
from blightcast.plans.panels import pest_weather_panel
from blightcast.session import cut_lineage

SEASON_SUMS = {"rain_std": "rain_sum", "sun_std": "sun_sum"}
SEASON_MEANS = {"dew_std": "dew_mean", "humidity_std": "humidity_mean", "tmax_std": "temp_max"}
FEATURE_COLUMNS = ("week", "rain_std", "sun_std", "dew_std", "humidity_std", "tmax_std",
                   "prev_brown_rust", "prev_yellow_rust", "prev_septoria_leaf_blotch",
                   "prev_powdery_mildew", "prev_tan_spot")
#: What the table is made from, and the edition of the rules that make it; raise it when they change.
INPUTS = ("survey_docs", "station_catalog", "station_readings", "station_backfill")
RULES = 1
TABLE_COLUMNS = ("doc_id", "obs_date", *FEATURE_COLUMNS, "target", "is_test")


def feature_rows(panel: DataFrame, pests=P.WHEAT_PESTS, target: str = "brown rust",
                 test_size: float = 0.2, seed: int = P.SPLIT_SEED, also: tuple[str, ...] = ()) -> DataFrame:
    """Feature rows from a pest panel: season-to-date weather, lags, target, hold-out.

    Columns of the panel named in ``also`` are kept as well.
    """
    pest_cols = [p.replace(" ", "_") for p in pests]
    t = feat.season_to_date(panel, "doc_id", "obs_date", SEASON_SUMS, SEASON_MEANS)
    t = feat.lag_columns(t, "doc_id", "obs_date", pest_cols)
    t = t.withColumn("target", F.col(target.replace(" ", "_")))
    lags = [f"prev_{c}" for c in pest_cols]
    cols = ["doc_id", "obs_date", "week", *SEASON_SUMS, *SEASON_MEANS, *lags, "target", *also]
    t = t.select(*cols).na.drop()
    return splits.group_holdout(t, "doc_id", test_size, seed).select(*cols, "is_test")


def feature_table(spark: SparkSession, root: str, crop: str = "winter wheat",
                  pests=P.WHEAT_PESTS, target: str = "brown rust") -> DataFrame:
    # Both the panel and the feature rows feed several later plans (splits,
    # folds, metrics); materialising them once keeps those plans short.
    panel = cut_lineage(pest_weather_panel(spark, root, crop=crop, pests=pests))
    return cut_lineage(feature_rows(panel, pests, target))


def feature_ledger(spark: SparkSession, root: str) -> Ledger:
    """Where the feature table of these landed files belongs."""
    return Ledger(spark, "feature_table", root, INPUTS, rules=RULES)


def build_feature_table(spark: SparkSession, root: str) -> DataFrame:
    """Winter-wheat feature table with brown rust as target and a grouped hold-out.

    Written to the shared folder, with the row shares of both sides in ``shares``.
    """
    ledger = feature_ledger(spark, root)
    table = ledger.saved("table", feature_table(spark, root).select(*TABLE_COLUMNS))
    ledger.record("shares", split_shares(table, "is_test"))
    return table


def stored_feature_table(spark: SparkSession, root: str) -> DataFrame:
    """The feature table that was written for the same landed files, or else a new one."""
    ledger = feature_ledger(spark, root)
    if "shares" in ledger.finished():
        return spark.read.parquet(ledger.path("table"))
    return build_feature_table(spark, root)


def split_shares(df: DataFrame, flag: str) -> DataFrame:
    """Row counts and shares of the train and test sides."""
    # Two rows at most, so a window over all of them is tiny.
    every = Window.partitionBy(F.lit(1))
    return (df.groupBy(F.col(flag).alias("is_test")).agg(F.count(F.lit(1)).alias("rows"))
            .withColumn("share", F.col("rows") / F.sum("rows").over(every)))


def group_kfold_assign(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Each series's cross-validation fold (seeded rank mod 10) and its row count."""
    table = stored_feature_table(spark, root)
    counts = table.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n_rows"))
    folds = splits.group_kfold(counts, "doc_id", k, P.SPLIT_SEED)
    return folds.select("doc_id", "fold", "n_rows")


def year_holdout(spark: SparkSession, root: str, test_year: int = 2022) -> DataFrame:
    """Rows of one calendar year are test, all other years train; with the test share."""
    table = stored_feature_table(spark, root)
    flagged = table.select("doc_id", "obs_date",
                           (F.year("obs_date") == F.lit(test_year)).alias("is_test"))
    share = flagged.agg(F.avg(F.col("is_test").cast("double")).alias("test_share"))
    return _with_scalar(flagged, share)


def _with_scalar(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the single row of ``one_row`` to every row of ``df`` (broadcast, 1 row)."""
    keyed = one_row.withColumn("_one", F.lit(1))
    return df.withColumn("_one", F.lit(1)).join(F.broadcast(keyed), "_one").drop("_one")


def row_split(spark: SparkSession, root: str, test_size: float = 0.2, k: int = 5) -> DataFrame:
    """Seeded random fifth, last fifth in (doc_id, obs_date) order, and 5 contiguous folds."""
    table = stored_feature_table(spark, root).select("doc_id", "obs_date")
    pos = ranking.ordered_position(table, ["doc_id", "obs_date"], "_i")
    digest = ranking.seeded_md5(P.SPLIT_SEED, F.concat(
        F.col("doc_id").cast("string"), F.lit(":"), F.date_format("obs_date", "yyyy-MM-dd")))
    return pos.select(
        "doc_id", "obs_date",
        (ranking.hash_unit_interval(digest) < F.lit(test_size)).alias("random_test"),
        (F.col("_i") >= F.col("n_rows") - F.floor(F.lit(test_size) * F.col("n_rows"))).alias(
            "tail_test"),
        splits.contiguous_fold(F.col("_i"), F.col("n_rows"), k).alias("fold5"))


def binarize_labels(spark: SparkSession, root: str) -> DataFrame:
    """Three-way change class of brown rust since the previous visit and its increase label."""
    table = stored_feature_table(spark, root)
    return label_rows(table).select("doc_id", "obs_date", "change_class", "label")


def label_rows(table: DataFrame) -> DataFrame:
    change = F.signum(F.col("target") - F.col("prev_brown_rust")).cast("int")
    return (table.withColumn("change_class", change)
            .withColumn("label", F.when(F.col("change_class") == 1, 1).otherwise(0)))
