"""Pairwise-complete correlations of many columns from sums of products.

Each task adds up the products of its rows with numpy and returns one row per
pair of columns, so the plan stays small however many columns there are.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import workers_can_import

#: Rows whose values are compared pair by pair at a time.
STEP = 1000


def pair_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(var_x, var_y, n, corr) for each two columns and each column with itself; var_x is the later one.

    n counts the rows where both are given.  corr is null for fewer than two
    such rows and where a column is constant on them.  df is read twice.
    """
    workers_can_import(df.sparkSession)
    columns, k = list(columns), len(columns)
    # Values are taken relative to their mean, which keeps the sums of squares exact enough.
    means = np.array([m or 0.0 for m in df.agg(*[F.avg(c) for c in columns]).first()])
    i, j = np.tril_indices(k)

    def sums(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        n, x, xx, xy = (np.zeros((k, k)) for _ in range(4))
        low, high = np.full((k, k), np.inf), np.full((k, k), -np.inf)
        for frame in frames:
            for at in range(0, len(frame), STEP):
                values = frame.iloc[at : at + STEP].to_numpy(float)
                given = ~np.isnan(values)
                v, g = np.where(given, values - means, 0.0), given.astype(float)
                n += g.T @ g
                x += v.T @ g
                xx += (v * v).T @ g
                xy += v.T @ v
                both = given[:, :, None] & given[:, None, :]
                low = np.minimum(low, np.where(both, values[:, :, None], np.inf).min(axis=0))
                high = np.maximum(high, np.where(both, values[:, :, None], -np.inf).max(axis=0))
        yield pd.DataFrame({"i": i, "j": j, "n": n[i, j], "x": x[i, j], "y": x[j, i], "xx": xx[i, j], "yy": xx[j, i], "xy": xy[i, j],
                            "x_low": low[i, j], "x_high": high[i, j], "y_low": low[j, i], "y_high": high[j, i]})

    schema = "i int, j int, n double, x double, y double, xx double, yy double, xy double, x_low double, x_high double, y_low double, y_high double"
    parts = df.select(*[F.col(c).cast("double") for c in columns]).mapInPandas(sums, schema)
    total = parts.groupBy("i", "j").agg(*[F.sum(c).alias(c) for c in ("n", "x", "y", "xx", "yy", "xy")],
                                        *[F.min(c).alias(c) for c in ("x_low", "y_low")], *[F.max(c).alias(c) for c in ("x_high", "y_high")])
    spread = lambda a, b, ab: F.col(ab) - F.try_divide(F.col(a) * F.col(b), F.col("n"))
    corr = F.try_divide(spread("x", "y", "xy"), F.sqrt(spread("x", "x", "xx")) * F.sqrt(spread("y", "y", "yy")))
    name = lambda at: F.element_at(F.array(*[F.lit(c) for c in columns]), F.col(at) + 1)
    varies = (F.col("x_low") < F.col("x_high")) & (F.col("y_low") < F.col("y_high"))
    return total.select(name("i").alias("var_x"), name("j").alias("var_y"), F.col("n").cast("long").alias("n"), F.when(varies, corr).alias("corr"))
