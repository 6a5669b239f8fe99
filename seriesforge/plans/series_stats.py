"""Series statistics of each boat's minute table: ACF, PACF, CCF and the ADF test."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import tsa
from ..schema import BOAT, LABEL, POS
from .minutes import MINUTE_TABLE_SQL, shared_minute_table


def acf(spark: SparkSession, root: str, max_lag: int = 200) -> DataFrame:
    """Autocorrelation of the tacking label and of speed over surface per boat, lags 0..200."""
    m = shared_minute_table(spark, root, [BOAT, POS, LABEL, "sos"])
    return tsa.acf(m, LABEL, max_lag).unionByName(tsa.acf(m, "sos", max_lag))


def pacf(spark: SparkSession, root: str, max_lag: int = 20) -> DataFrame:
    """Partial autocorrelation (Yule-Walker) of the tacking label per boat, lags 0..20."""
    m = shared_minute_table(spark, root, [BOAT, POS, LABEL])
    return tsa.pacf(m, LABEL, max_lag)


def ccf(spark: SparkSession, root: str, max_lag: int = 100) -> DataFrame:
    """Cross-correlation of the one-minute average speed with the tacking label per boat, lags 0..100."""
    m = shared_minute_table(spark, root, [BOAT, POS, LABEL, "avg_sos"])
    return tsa.ccf(m, "avg_sos", LABEL, max_lag)


def adf_test(spark: SparkSession, root: str) -> DataFrame:
    """Augmented Dickey-Fuller test of each boat's minute tacking label."""
    m = shared_minute_table(spark, root, [BOAT, POS, LABEL])
    return tsa.adf(m, LABEL)


# Reference SQL (DuckDB dialect) stating what the jobs return.

ACF_SQL = f"""
WITH m AS ({MINUTE_TABLE_SQL}),
x AS (SELECT boat_id, 'tacking' AS column_name, pos, tacking AS v FROM m WHERE tacking IS NOT NULL
      UNION ALL SELECT boat_id, 'sos', pos, sos FROM m WHERE sos IS NOT NULL),
d AS (SELECT boat_id, column_name, row_number() OVER w AS t, v - avg(v) OVER b AS d, min(v) OVER b < max(v) OVER b AS moves
      FROM x WINDOW b AS (PARTITION BY boat_id, column_name), w AS (PARTITION BY boat_id, column_name ORDER BY pos)),
s AS (SELECT a.boat_id, a.column_name, CAST(a.t - e.t AS INTEGER) AS lag, sum(a.d * e.d) AS s FROM d a JOIN d e
      ON a.boat_id = e.boat_id AND a.column_name = e.column_name AND a.t - e.t BETWEEN 0 AND 200 GROUP BY ALL)
SELECT s.boat_id, s.column_name, lag, CASE WHEN any_value(moves) THEN any_value(s) / sum(d * d) END AS acf FROM s JOIN d USING (boat_id, column_name) GROUP BY ALL
"""

CCF_SQL = f"""
WITH m AS ({MINUTE_TABLE_SQL}),
x AS (SELECT *, row_number() OVER (PARTITION BY boat_id ORDER BY pos) AS t FROM m WHERE avg_sos IS NOT NULL AND tacking IS NOT NULL),
g AS (SELECT boat_id, count(*) AS n, avg(avg_sos) AS mx, avg(tacking) AS my, stddev_pop(avg_sos) AS sx, stddev_pop(tacking) AS sy,
             min(avg_sos) < max(avg_sos) AND min(tacking) < max(tacking) AS moves FROM x GROUP BY boat_id)
SELECT boat_id, CAST(a.t - e.t AS INTEGER) AS lag, CASE WHEN any_value(moves) THEN sum((a.avg_sos - mx) * (e.tacking - my)) / any_value(n * sx * sy) END AS ccf
FROM g JOIN x a USING (boat_id) JOIN x e USING (boat_id) WHERE a.t - e.t BETWEEN 0 AND 100 GROUP BY ALL
"""
