"""Series statistics per boat: autocorrelation, cross-correlation, partial
autocorrelation and the augmented Dickey-Fuller unit-root test.

All of them work on a dense index t of the non-null values of each boat's
series.  Lagged products are summed inside (boat, block of t) groups that also
hold the last rows of the block before, and the sums of all blocks are added up:
no lag needs a sort of a whole boat or a copy of the series.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import workers_can_import
from ..schema import BOAT, POS
from .ordered import POS_BLOCK, position, with_block


def dense_series(minutes: DataFrame, cols: list[str], block_size: int = POS_BLOCK) -> DataFrame:
    """Rows of the boat with all `cols` non-null, renumbered t = 0.. by pos."""
    rows = minutes.select(BOAT, POS, *cols).dropna(subset=cols)
    rows = rows.withColumn("_pb", F.floor(F.col(POS) / block_size).cast("long"))
    return position(rows, [BOAT], [POS], "_pb", "t", total="n").drop("_pb")


def _lagged_products(series: DataFrame, x: str, y: str, max_lag: int, block_size: int) -> DataFrame:
    """Sum over t >= k of x_t * y_{t-k} per boat and k, for k = 0..min(max_lag, n - 1).

    A block gets the last max_lag rows of the block before it, and finds its sums for
    all lags at once by a fast Fourier transform.
    """
    size = max(block_size, max_lag, 1)
    own = with_block(series.select(BOAT, "t", "n", F.col(x).alias("x"), F.col(y).alias("y")), "t", size, "block")
    last_block = F.floor((F.col("n") - 1) / size)
    halo = own.where((F.col("t") % size >= size - max_lag) & (F.col("block") < last_block)).withColumns({"block": F.col("block") + 1, "x": F.lit(0.0)})

    def sums(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("t")
        room = len(pdf) + max_lag  # so that no product wraps around
        product = np.fft.rfft(pdf["x"].to_numpy(), room) * np.conj(np.fft.rfft(pdf["y"].to_numpy(), room))
        lags = np.arange(min(max_lag, int(pdf["n"].iloc[0]) - 1) + 1)
        return pd.DataFrame({BOAT: pdf[BOAT].iloc[0], "lag": lags, "s": np.fft.irfft(product, room)[lags]})

    workers_can_import(series.sparkSession)
    parts = own.unionByName(halo).groupBy(BOAT, "block").applyInPandas(sums, f"{BOAT} long, lag int, s double")
    return parts.groupBy(BOAT, "lag").agg(F.sum("s").alias("s"))


def _deviations(series: DataFrame, columns: list[str]) -> DataFrame:
    """Each column minus its mean over the boat; null throughout if the column never changes."""
    stats = series.groupBy(BOAT).agg(*[F.when(F.min(c) < F.max(c), F.avg(c)).alias(f"_mean_{c}") for c in columns])
    return series.join(stats, BOAT).select(BOAT, "t", "n", *[(F.col(c) - F.col(f"_mean_{c}")).alias(c) for c in columns])


def acf(minutes: DataFrame, column: str, max_lag: int = 200, block_size: int = POS_BLOCK) -> DataFrame:
    """acf_k = sum_{t>=k} (x_t - m)(x_{t-k} - m) / sum_t (x_t - m)^2, k = 0..min(max_lag, n-1); null for a constant."""
    moved = _deviations(dense_series(minutes, [column], block_size), [column])
    sums = _lagged_products(moved, column, column, max_lag, block_size)
    whole = moved.groupBy(BOAT).agg(F.sum(F.col(column) * F.col(column)).alias("_whole"))
    return sums.join(whole, BOAT).select(BOAT, F.lit(column).alias("column_name"), "lag", F.when(F.col("_whole") > 0, F.col("s") / F.col("_whole")).alias("acf"))


def ccf(minutes: DataFrame, x: str, y: str, max_lag: int = 100, block_size: int = POS_BLOCK) -> DataFrame:
    """ccf_k = (1/n) sum_{t>=k} (x_t - mx)(y_{t-k} - my) / (sx sy), population deviations; null if x or y is constant."""
    moved = _deviations(dense_series(minutes, [x, y], block_size), [x, y])
    sums = _lagged_products(moved, x, y, max_lag, block_size)
    size = moved.groupBy(BOAT).agg(F.sqrt(F.sum(F.col(x) * F.col(x)) * F.sum(F.col(y) * F.col(y))).alias("_size"))
    return sums.join(size, BOAT).select(BOAT, "lag", F.when(F.col("_size") > 0, F.col("s") / F.col("_size")).alias("ccf"))


def durbin_levinson(r: np.ndarray, k_max: int) -> np.ndarray:
    """Partial autocorrelations 0..k_max from autocorrelations r[0..k_max] (Yule-Walker)."""
    out = np.full(k_max + 1, np.nan)
    out[0] = 1.0
    phi = np.zeros(k_max + 1)
    v = 1.0
    for k in range(1, k_max + 1):
        a = (r[k] - np.dot(phi[1:k], r[k - 1:0:-1])) / v
        new = phi.copy()
        new[k] = a
        new[1:k] = phi[1:k] - a * phi[k - 1:0:-1]
        phi = new
        v *= 1 - a * a
        out[k] = a
    return out


def pacf(minutes: DataFrame, column: str, max_lag: int = 20, block_size: int = POS_BLOCK) -> DataFrame:
    """PACF lags 0..min(max_lag, n/2 - 1) from the sample autocorrelations (divisor n)."""
    a = acf(minutes, column, max_lag, block_size)
    n = dense_series(minutes, [column], block_size).groupBy(BOAT).agg(F.count(F.lit(1)).alias("n"))
    small = a.join(n, BOAT).select(BOAT, "lag", "acf", "n")

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        boat = pdf[BOAT].iloc[0]
        n_rows = int(pdf["n"].iloc[0])
        k_max = int(min(max_lag, n_rows // 2 - 1))
        if k_max < 0:
            return pd.DataFrame({BOAT: pd.Series([], dtype="int64"), "lag": pd.Series([], dtype="int32"),
                                 "pacf": pd.Series([], dtype="float64")})
        r = pdf.sort_values("lag")["acf"].to_numpy(dtype=float)
        if r.size <= k_max or np.isnan(r[: k_max + 1]).any():
            vals = np.full(k_max + 1, np.nan)
            vals[0] = 1.0 if r.size and not np.isnan(r[0]) else np.nan
        else:
            vals = durbin_levinson(r, k_max)
        return pd.DataFrame({BOAT: boat, "lag": np.arange(k_max + 1, dtype=np.int32), "pacf": vals})

    workers_can_import(small.sparkSession)
    return small.groupBy(BOAT).applyInPandas(solve, f"{BOAT} long, lag int, pacf double")


# MacKinnon (1994) response-surface coefficients for the ADF test with a
# constant and one series: bounds of the statistic, the switch point, and the
# polynomials for small and large p-values.
ADF_TAU_MAX = 2.74
ADF_TAU_MIN = -18.83
ADF_TAU_STAR = -1.61
ADF_SMALL_P = [2.1659, 1.4412, 0.038269]
ADF_LARGE_P = [1.7339, 0.93202, -0.12745, -0.010368]


def mackinnon_p(stat: float) -> float:
    """Approximate p-value of an ADF statistic (constant, no trend)."""
    if stat > ADF_TAU_MAX:
        return 1.0
    if stat < ADF_TAU_MIN:
        return 0.0
    coefs = ADF_SMALL_P if stat <= ADF_TAU_STAR else ADF_LARGE_P
    z = sum(c * stat ** i for i, c in enumerate(coefs))
    return 0.5 * (1.0 + math.erf(z / math.sqrt(2.0)))


def adf_max_lag(n: int) -> int:
    return int(math.ceil(12.0 * (n / 100.0) ** 0.25))


def _gram_rows(y: np.ndarray, t0: int, own_from: int, lags: int, t_min: int):
    """Design rows [1, y_{t-1}, dy_{t-1}..dy_{t-lags}] and targets dy_t for owned t >= t_min.

    y holds the values at t = t0, t0+1, ...; rows with t < own_from are halo.
    """
    t = np.arange(t0, t0 + y.size)
    dy = np.full(y.size, np.nan)
    dy[1:] = np.diff(y)
    keep = (t >= max(t_min, own_from)) & (t - t0 >= lags + 1)
    idx = np.nonzero(keep)[0]
    if idx.size == 0:
        return np.zeros((0, lags + 2)), np.zeros(0)
    cols = [np.ones(idx.size), y[idx - 1]] + [dy[idx - j] for j in range(1, lags + 1)]
    return np.column_stack(cols), dy[idx]


def adf(minutes: DataFrame, column: str, block_size: int = POS_BLOCK, min_n: int = 20) -> DataFrame:
    """ADF test per boat: lag chosen by AIC on the common sample, then refitted; MacKinnon p-value.

    Each (boat, block) group forms its design rows locally (its block plus the
    previous block's last lags) and returns partial X'X, X'y, y'y; per-boat sums
    of those small matrices give every nested model at once.
    """
    s = dense_series(minutes, [column], block_size)
    stats = s.groupBy(BOAT).agg(F.count(F.lit(1)).alias("n"), F.min(column).alias("_lo"), F.max(column).alias("_hi"))
    lag_of = F.ceil(12.0 * F.pow(F.col("n") / 100.0, 0.25)).cast("int")
    stats = stats.withColumn("maxlag", lag_of)
    halo = stats.agg(F.max("maxlag")).first()[0] or 0
    size = max(block_size, halo + 2)
    rows = s.join(stats.select(BOAT, "maxlag"), BOAT).withColumn("_b", F.floor(F.col("t") / size).cast("long"))
    copies = rows.where(F.col("t") % size >= size - (halo + 1)).withColumn("_b", F.col("_b") + 1)
    blocks = rows.withColumn("_own", F.lit(True)).unionByName(copies.withColumn("_own", F.lit(False)))

    def partial(lags_col: str, tmin_offset: int):
        def fn(pdf: pd.DataFrame) -> pd.DataFrame:
            pdf = pdf.sort_values("t")
            lags = int(pdf[lags_col].iloc[0])
            y = pdf[column].to_numpy(dtype=float)
            t0 = int(pdf["t"].iloc[0])
            owned = pdf.loc[pdf["_own"], "t"]
            own_from = int(owned.min()) if len(owned) else t0 + y.size
            X, z = _gram_rows(y, t0, own_from, lags, lags + tmin_offset)
            return pd.DataFrame({
                BOAT: [int(pdf[BOAT].iloc[0])],
                "xtx": [(X.T @ X).ravel().tolist()],
                "xty": [(X.T @ z).tolist()],
                "yty": [float(z @ z)],
                "m": [int(z.size)],
            })
        return fn

    schema = f"{BOAT} long, xtx array<double>, xty array<double>, yty double, m long"

    def summed(parts: DataFrame) -> DataFrame:
        return parts.groupBy(BOAT).agg(
            F.collect_list(F.struct("xtx", "xty", "yty", "m")).alias("parts")
        )

    workers_can_import(blocks.sparkSession)
    common = blocks.groupBy(BOAT, "_b").applyInPandas(partial("maxlag", 1), schema)

    def choose(pdf: pd.DataFrame) -> pd.DataFrame:
        out = []
        for _, r in pdf.iterrows():
            parts = r["parts"]
            k = int(round(math.sqrt(len(parts[0]["xtx"]))))
            xtx = sum(np.array(p["xtx"]).reshape(k, k) for p in parts)
            xty = sum(np.array(p["xty"]) for p in parts)
            yty = sum(p["yty"] for p in parts)
            m = sum(p["m"] for p in parts)
            best, best_aic = None, None
            for lag in range(0, k - 1):
                q = lag + 2
                try:
                    b = np.linalg.solve(xtx[:q, :q], xty[:q])
                except np.linalg.LinAlgError:
                    continue
                ssr = yty - b @ xty[:q]
                if m <= 0 or ssr <= 0:
                    continue
                aic = m * math.log(ssr / m) + 2 * q
                if best_aic is None or aic < best_aic - 1e-12:
                    best, best_aic = lag, aic
            out.append((int(r[BOAT]), best))
        return pd.DataFrame(out, columns=[BOAT, "used_lag"]).astype({"used_lag": "Int32"})

    chosen = summed(common).groupBy(BOAT).applyInPandas(choose, f"{BOAT} long, used_lag int")
    refit_rows = blocks.drop("maxlag").join(chosen.where(F.col("used_lag").isNotNull()), BOAT)
    refit = refit_rows.groupBy(BOAT, "_b").applyInPandas(partial("used_lag", 1), schema)

    def test(pdf: pd.DataFrame) -> pd.DataFrame:
        out = []
        for _, r in pdf.iterrows():
            parts = r["parts"]
            k = int(round(math.sqrt(len(parts[0]["xtx"]))))
            xtx = sum(np.array(p["xtx"]).reshape(k, k) for p in parts)
            xty = sum(np.array(p["xty"]) for p in parts)
            yty = sum(p["yty"] for p in parts)
            m = int(sum(p["m"] for p in parts))
            try:
                inv = np.linalg.inv(xtx)
            except np.linalg.LinAlgError:
                out.append((int(r[BOAT]), m, None, None))
                continue
            b = inv @ xty
            ssr = yty - b @ xty
            sigma2 = ssr / (m - k) if m > k else float("nan")
            se = math.sqrt(sigma2 * inv[1, 1]) if sigma2 > 0 and inv[1, 1] > 0 else float("nan")
            stat = float(b[1] / se) if se and not math.isnan(se) else None
            out.append((int(r[BOAT]), m, stat, mackinnon_p(stat) if stat is not None else None))
        return pd.DataFrame(out, columns=[BOAT, "nobs", "statistic", "p_value"])

    tested = summed(refit).groupBy(BOAT).applyInPandas(test, f"{BOAT} long, nobs long, statistic double, p_value double")
    ok = (F.col("n") >= min_n) & (F.col("_hi") > F.col("_lo"))
    res = stats.join(chosen, BOAT, "left").join(tested, BOAT, "left")
    return res.select(
        BOAT,
        F.col("n").cast("long").alias("n"),
        F.when(ok, F.col("used_lag")).cast("int").alias("used_lag"),
        F.when(ok, F.col("nobs")).cast("long").alias("nobs"),
        F.when(ok, F.col("statistic")).alias("statistic"),
        F.when(ok, F.col("p_value")).alias("p_value"),
    )
