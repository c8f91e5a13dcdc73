"""MLlib models on distributed rows, with features and target scaled by training rows.

Rows never leave the executors; only models and bounds reach the Spark driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blightcast.operators import features as feat

FEATURES = "features"


def assemble(df: DataFrame, cols: Sequence[str], out: str = FEATURES) -> DataFrame:
    return VectorAssembler(inputCols=list(cols), outputCol=out, handleInvalid="keep").transform(df)


@dataclass
class Scaler:
    """Min-max bounds fitted on training rows; constant columns scale to 0."""

    bounds: dict[str, tuple[float, float]]

    @classmethod
    def fit(cls, df: DataFrame, cols: Sequence[str]) -> "Scaler":
        return cls(feat.minmax_bounds(df, cols))

    def apply(self, df: DataFrame) -> DataFrame:
        return feat.apply_minmax(df, self.bounds)

    def unscale(self, c, col: str):
        lo, hi = self.bounds[col]
        return feat.minmax_unscale(c, lo, hi)
