"""Planted-signal feature tables built inside the tests (all values are made up)."""

from __future__ import annotations

import datetime as dt

import numpy as np

from blightcast.plans.features import FEATURE_COLUMNS


def planted_feature_rows(n_series: int = 60, visits: int = 12, seed: int = 3):
    """Rows of a feature table whose target follows the lag and rain, plus noise.

    Two features (``dew_std`` and ``humidity_std``) are pure noise; the target
    is clipped at 0 so many rows are exact zeros, as in real severity data.
    """
    rng = np.random.default_rng(seed)
    rows = []
    for s in range(n_series):
        doc_id = 1000 + s
        prev = float(rng.uniform(0, 5))
        start = dt.date(2020 + s % 3, 4, 20)
        test = (s % 5) == 0
        for v in range(visits):
            day = start + dt.timedelta(days=7 * v)
            rain = float(rng.uniform(0, 40))
            feats = {
                "week": int(day.isocalendar()[1]),
                "rain_std": rain,
                "sun_std": float(rng.uniform(0, 100)),
                "dew_std": float(rng.normal(10, 3)),
                "humidity_std": float(rng.normal(70, 10)),
                "tmax_std": float(rng.normal(18, 4)),
                "prev_brown_rust": prev,
                "prev_yellow_rust": float(rng.uniform(0, 3)),
                "prev_septoria_leaf_blotch": float(rng.uniform(0, 3)),
                "prev_powdery_mildew": float(rng.uniform(0, 3)),
                "prev_tan_spot": float(rng.uniform(0, 3)),
            }
            target = max(0.0, 1.3 * prev + 0.15 * rain - 3.0 + float(rng.normal(0, 0.5)))
            rows.append((doc_id, day, *[feats[c] for c in FEATURE_COLUMNS], target, test))
            prev = target
    return rows


FEATURE_SCHEMA = ("doc_id bigint, obs_date date, week int, "
                  + ", ".join(f"{c} double" for c in FEATURE_COLUMNS[1:])
                  + ", target double, is_test boolean")


def planted_feature_table(spark, **kw):
    return spark.createDataFrame(planted_feature_rows(**kw), FEATURE_SCHEMA)
