"""Tacking episodes: maximal runs of consecutive minute rows with tacking = 1.

Runs are found without a per-boat sort: a row starts a run when the row before
it (positional lag via halo blocks) is not tacking; forward-filling the start
position over tacking rows labels each run, and a groupBy measures it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schema import BOAT, LABEL, MINUTE, POS
from .ordered import POS_BLOCK, forward_fill, position, positional_lags


def episodes(minutes: DataFrame, block_size: int = POS_BLOCK) -> DataFrame:
    """boat_id, episode_id, start_pos, end_pos (exclusive), duration, start/end minute, open_start/open_end."""
    m = minutes.select(BOAT, POS, MINUTE, LABEL)
    lagged = positional_lags(m, [BOAT], POS, [LABEL], 1, block_size, name="_prev")
    ones = lagged.where(F.col(LABEL) == 1).select(
        BOAT, POS, MINUTE,
        F.when(F.coalesce(F.col("_prev") != 1, F.lit(True)), F.col(POS)).alias("_start"),
        F.floor(F.col(POS) / block_size).cast("long").alias("_pb"),
    )
    runs = forward_fill(ones, [BOAT], [POS], "_pb", ["_start"])
    ep = runs.groupBy(BOAT, "_start").agg(
        (F.max(POS) + 1).alias("end_pos"),
        F.min(MINUTE).alias("start_minute"),
        F.max(MINUTE).alias("end_minute"),
    ).withColumnRenamed("_start", "start_pos")
    n_rows = minutes.groupBy(BOAT).agg((F.max(POS) + 1).alias("_n"))
    ep = ep.withColumn("_eb", F.floor(F.col("start_pos") / block_size).cast("long"))
    ranked = position(ep, [BOAT], ["start_pos"], "_eb", "episode_id")
    return ranked.join(n_rows, BOAT, "left").select(
        BOAT,
        (F.col("episode_id") + 1).alias("episode_id"),
        "start_pos",
        "end_pos",
        (F.col("end_pos") - F.col("start_pos")).alias("duration"),
        "start_minute",
        "end_minute",
        (F.col("start_pos") == 0).alias("open_start"),
        (F.col("end_pos") == F.col("_n")).alias("open_end"),
    )


#: Widths of the position ranges in which episodes and minute rows meet, as powers of two: for short and for long contexts.
NARROW, WIDE = 6, 14


def context_rows(minutes: DataFrame, eps: DataFrame, before: int = 2, after: int = 2) -> DataFrame:
    """Minute rows with pos in [max(0, start - before*d), end + after*d) for each episode.

    Rows near two episodes appear twice.  Episodes and minute rows meet by
    ranges of positions: a context takes one row for each range that it touches,
    and long contexts use wide ranges, so an episode as long as the series needs
    few rows.  Within a range, the exact bounds decide.
    """
    d = F.col("duration")
    low, high = F.greatest(F.lit(0).cast("long"), F.col("start_pos") - before * d), F.col("end_pos") + after * d
    spans = eps.select(BOAT, "episode_id", "start_pos", "end_pos", low.alias("_low"), high.alias("_high"),
                       F.when(high - low > 1 << (NARROW + 4), WIDE).otherwise(NARROW).alias("_width"))
    spans = spans.withColumn("_range", F.explode(F.expr("sequence(shiftright(_low, _width), shiftright(_high - 1, _width))")))
    placed = minutes.withColumn("_width", F.explode(F.array(F.lit(NARROW), F.lit(WIDE)))).withColumn("_range", F.expr(f"shiftright({POS}, _width)"))
    met = placed.join(spans, [BOAT, "_width", "_range"]).where((F.col(POS) >= F.col("_low")) & (F.col(POS) < F.col("_high")))
    return met.select(BOAT, POS, "episode_id", "start_pos", "end_pos", *[c for c in minutes.columns if c not in (BOAT, POS)],
                      (F.col(POS) - F.col("start_pos")).alias("rel_pos"))
