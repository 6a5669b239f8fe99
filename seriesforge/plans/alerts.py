"""Jobs over the alerts the on-board model sends: clean-up, latency and accuracy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import classification_metrics, confusion_counts, fbeta, micros_between, safe_ratio
from ..operators.ordered import running_sum
from ..operators.quantiles import sorted_blocks
from ..schema import BOAT, LABEL, MINUTE
from ..session import cut_lineage, new_folder
from ..sources import tables
from .minutes import MINUTE_TABLE_SQL, minute_table

ALERT_COLUMNS = ["alert_id", "boat_id", "minute_ts", "issued_at", "model_version", "score", "alert"]


def dedup_alerts(alerts: DataFrame) -> DataFrame:
    """One row per alert_id; resent copies are identical rows."""
    return alerts.select(*ALERT_COLUMNS).dropDuplicates(["alert_id"])


def deduplicated_alerts(spark: SparkSession, root: str) -> DataFrame:
    return dedup_alerts(tables.alerts(spark, root))


def stored_alerts(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Write the clean alerts table, replacing an earlier one at path, and read it from there."""
    clean = deduplicated_alerts(spark, root)
    path = path or new_folder(spark, "alerts")
    clean.write.mode("overwrite").parquet(path)
    return spark.read.schema(clean.schema).parquet(path)


def alert_latency(spark: SparkSession, root: str) -> DataFrame:
    """Lead of each alert (minute start minus issue time, seconds) per boat, model version and day."""
    a = deduplicated_alerts(spark, root).withColumn(
        "lead", micros_between(F.col("issued_at"), F.col("minute_ts")) / 1e6
    )
    return a.groupBy(BOAT, "model_version", F.to_date("minute_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("lead").alias("mean_lead"),
        F.min("lead").alias("min_lead"),
        F.max("lead").alias("max_lead"),
        F.count_if(F.col("lead") < 0).alias("n_late"),
    )


def _with_label(spark: SparkSession, root: str, alerts: DataFrame) -> DataFrame:
    m = minute_table(spark, root).select(BOAT, F.col(MINUTE).alias("minute_ts"), LABEL).where(F.col(LABEL).isNotNull())
    return alerts.join(m, [BOAT, "minute_ts"], "inner")


def alert_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Confusion counts and metrics of alerts against the tacking label of the forecast minute, per version."""
    j = _with_label(spark, root, deduplicated_alerts(spark, root))
    g = j.groupBy("model_version").agg(*confusion_counts(LABEL, "alert"))
    return g.select("model_version", "n", "tn", "fp", "fn", "tp", *classification_metrics())


def rounded_score_error(spark: SparkSession, root: str) -> DataFrame:
    """1 - F1 and 1 - F2 of scores rounded half-to-even to 0/1, per model version."""
    a = deduplicated_alerts(spark, root).where(F.col("score").isNotNull())
    j = _with_label(spark, root, a).withColumn("p", F.bround("score", 0))
    g = j.groupBy("model_version").agg(
        F.count_if((F.col(LABEL) == 1) & (F.col("p") == 1)).alias("tp"),
        F.count_if((F.col(LABEL) == 0) & (F.col("p") == 1)).alias("fp"),
        F.count_if((F.col(LABEL) == 1) & (F.col("p") == 0)).alias("fn"),
    )
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return g.select(
        "model_version", "tp", "fp", "fn",
        (1 - fbeta(tp, fp, fn, 1.0)).alias("f1_error"),
        (1 - fbeta(tp, fp, fn, 2.0)).alias("f2_error"),
    )


def threshold_curve(scored: DataFrame) -> DataFrame:
    """Confusion counts, precision, recall and F2 at every score that a model version gave.

    scored has (model_version, score, tacking), without nulls.  An alert is
    raised where the score reaches the threshold.  `best` marks the highest F2 of
    a version, at a tie the highest threshold.
    """
    by, step = ["model_version"], "_step"
    counts = scored.groupBy(*by, F.col("score").alias("threshold")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col(LABEL) == 1).alias("n_tacking"))
    falling = sorted_blocks(counts.withColumn("_down", -F.col("threshold")), [*by, "_down"], step)
    hits = running_sum(falling, by, ["_down"], step, F.col("n_tacking"), "tp", total="all_tacking")
    curve = running_sum(hits, by, ["_down"], step, F.col("n"), "raised", total="all")
    tp, fp, fn = F.col("tp"), F.col("raised") - F.col("tp"), F.col("all_tacking") - F.col("tp")
    curve = curve.select(*by, "threshold", (F.col("all") - F.col("raised") - fn).alias("tn"), fp.alias("fp"), fn.alias("fn"), "tp",
                         safe_ratio(tp, tp + fp).alias("precision"), safe_ratio(tp, tp + fn).alias("recall"), fbeta(tp, fp, fn, 2.0).alias("f2"))
    top = curve.groupBy(*by).agg(F.max(F.struct("f2", "threshold")).alias("_top"))
    return curve.join(top, by).withColumn("best", F.col("threshold") == F.col("_top.threshold")).drop("_top")


def alert_threshold_curve(spark: SparkSession, root: str) -> DataFrame:
    """How precision, recall and F2 of the on-board models change with the alert threshold."""
    a = deduplicated_alerts(spark, root).where(F.col("score").isNotNull() & ~F.isnan("score"))
    return threshold_curve(_with_label(spark, root, a))


def rank_quality(scored: DataFrame, keys: list[str], score: str = "score", label: str = LABEL) -> DataFrame:
    """How well scores rank positive rows above others, per group: n_tacking, n_other and auc.

    auc is the share of pairs of a positive and another row in which the positive
    one has the higher score; equal scores count half.  It is null without
    pairs.  Keys may be null; score and label may not.
    """
    by, step = ["_key"], "_step"
    counts = scored.groupBy(F.struct(*keys).alias("_key"), F.col(score).alias("_score")).agg(
        F.count_if(F.col(label) == 1).alias("_ones"), F.count_if(F.col(label) != 1).alias("_others"))
    rising = running_sum(sorted_blocks(counts, [*by, "_score"], step), by, ["_score"], step, F.col("_others"), "_upto")
    won = F.sum(F.col("_ones") * (F.col("_upto") - F.col("_others") / 2))
    sums = rising.groupBy(*by).agg(F.sum("_ones").alias("n_tacking"), F.sum("_others").alias("n_other"), won.alias("_won"))
    return sums.select("_key.*", "n_tacking", "n_other", F.try_divide("_won", F.col("n_tacking").cast("double") * F.col("n_other")).alias("auc"))


def alert_auc(spark: SparkSession, root: str) -> DataFrame:
    """Ranking quality of the on-board models' scores per model version and boat, and per version over all boats (boat_id null)."""
    a = deduplicated_alerts(spark, root).where(F.col("score").isNotNull() & ~F.isnan("score"))
    scored = cut_lineage(_with_label(spark, root, a).select("model_version", BOAT, "score", LABEL))
    fleet = scored.withColumn(BOAT, F.lit(None).cast("long"))
    return rank_quality(scored.unionByName(fleet), ["model_version", BOAT])


# Reference SQL (DuckDB dialect) stating what the jobs return.

DEDUPLICATED_ALERTS_SQL = """
SELECT DISTINCT alert_id, boat_id, minute_ts, issued_at, model_version, score, alert FROM alerts
"""

ALERT_LATENCY_SQL = """
WITH a AS (SELECT DISTINCT * FROM alerts),
l AS (SELECT boat_id, model_version, CAST(minute_ts AS DATE) AS day,
             (epoch_us(minute_ts) - epoch_us(issued_at)) / 1e6 AS lead FROM a)
SELECT boat_id, model_version, day, count(*) AS n, avg(lead) AS mean_lead, min(lead) AS min_lead,
       max(lead) AS max_lead, count(*) FILTER (WHERE lead < 0) AS n_late
FROM l GROUP BY boat_id, model_version, day
"""

ALERT_THRESHOLD_CURVE_SQL = f"""
WITH m AS ({MINUTE_TABLE_SQL}),
a AS (SELECT model_version, score, tacking FROM (SELECT DISTINCT * FROM alerts) x JOIN m ON m.boat_id = x.boat_id AND m.minute = x.minute_ts
      WHERE score IS NOT NULL AND NOT isnan(score) AND tacking IS NOT NULL),
t AS (SELECT DISTINCT model_version, score AS threshold FROM a),
c AS (SELECT t.model_version, threshold, count(*) FILTER (WHERE score < threshold AND tacking = 0) AS tn, count(*) FILTER (WHERE score >= threshold AND tacking = 0) AS fp,
             count(*) FILTER (WHERE score < threshold AND tacking = 1) AS fn, count(*) FILTER (WHERE score >= threshold AND tacking = 1) AS tp
      FROM t JOIN a USING (model_version) GROUP BY ALL),
r AS (SELECT *, tp / (tp + fp) AS precision, CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS recall,
             CASE WHEN 5 * tp + 4 * fn + fp > 0 THEN 5 * tp / (5 * tp + 4 * fn + fp) ELSE 0 END AS f2 FROM c)
SELECT *, row_number() OVER (PARTITION BY model_version ORDER BY f2 DESC, threshold DESC) = 1 AS best FROM r
"""

ALERT_AUC_SQL = f"""
WITH m AS ({MINUTE_TABLE_SQL}),
a AS (SELECT model_version, x.boat_id, score, tacking FROM (SELECT DISTINCT * FROM alerts) x JOIN m ON m.boat_id = x.boat_id AND m.minute = x.minute_ts
      WHERE score IS NOT NULL AND NOT isnan(score) AND tacking IS NOT NULL),
g AS (SELECT model_version, boat_id, score, tacking FROM a UNION ALL SELECT model_version, NULL, score, tacking FROM a),
n AS (SELECT model_version, boat_id, count(*) FILTER (WHERE tacking = 1) AS n_tacking, count(*) FILTER (WHERE tacking <> 1) AS n_other FROM g GROUP BY ALL),
p AS (SELECT t.model_version, t.boat_id, avg(CASE WHEN t.score > o.score THEN 1 WHEN t.score = o.score THEN 0.5 ELSE 0 END) AS auc
      FROM g t JOIN g o ON t.model_version = o.model_version AND t.boat_id IS NOT DISTINCT FROM o.boat_id WHERE t.tacking = 1 AND o.tacking <> 1 GROUP BY ALL)
SELECT n.*, auc FROM n LEFT JOIN p ON n.model_version = p.model_version AND n.boat_id IS NOT DISTINCT FROM p.boat_id
"""
