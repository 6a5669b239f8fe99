"""Ordered operations on very long series without a one-task sort.

A window `partitionBy(boat).orderBy(seq)` sends a whole boat to one task.  One
boat may hold a third of all readings, so every ordered job here cuts each
series into blocks (a range of the order key), does the ordered work inside
(key, block) partitions, and stitches blocks together through a small table
with one row per block:

* running sums / positions: local running sum plus the sum of earlier blocks;
* forward fill: local fill plus the last value carried from earlier blocks;
* previous row: local lag plus the last row of the previous non-empty block;
* positional lags: each block also receives the last n rows of the block
  before it (a halo), so lags inside the block are exact.

The block table has one row per block, so its own window per series stays
small.  Results do not depend on the block size; tests check that.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import shuffle_partitions

# Readings per block of logger record numbers: large enough that per-block
# overhead is negligible, small enough that a hot boat spreads over many tasks.
SEQ_BLOCK = 1 << 16
# Minute rows per block of a boat's minute series.
POS_BLOCK = 1 << 14
# Seconds per block of a time-ordered series.
TIME_BLOCK_SECONDS = 6 * 3600

_B = "_blk"


def q(name: str) -> str:
    """Quote a column name for a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def _over(keys: Sequence[str], order: Sequence[str], frame: str = "") -> str:
    part = ", ".join(q(k) for k in keys)
    ords = ", ".join(q(o) for o in order)
    return f"OVER (PARTITION BY {part} ORDER BY {ords} {frame})"


def with_block(df: DataFrame, order_col: str, size: int, name: str = _B) -> DataFrame:
    """Add block number floor(order / size) for an integer order column."""
    return df.withColumn(name, F.floor(F.col(order_col) / F.lit(size)).cast("long"))


def _placed(df: DataFrame, keys: Sequence[str], block: str) -> DataFrame:
    """Rows whose key and block are known, as only these meet their block's row.

    Said before the rows are used twice, so that Spark reads and shuffles them once.
    """
    return df.where(" AND ".join(f"{q(k)} IS NOT NULL" for k in [*keys, block]))


def _prev_blocks(keys: Sequence[str], block: str):
    return Window.partitionBy(*keys).orderBy(block).rowsBetween(Window.unboundedPreceding, -1)


def running_sum(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    block: str,
    value: Column,
    out: str,
    total: str | None = None,
) -> DataFrame:
    """Inclusive running sum of `value` per key in `order`, computed block-wise.

    `block` must be a column of df that never decreases along `order` within a key.
    If `total` is given, the key's grand total is added as that column.
    """
    keys, order = list(keys), list(order)
    w = Window.partitionBy(*keys, block).orderBy(*order)
    local = (
        _placed(df, keys, block).withColumn("_v", value)
        .withColumn("_local", F.sum("_v").over(w.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("_last", F.lead(F.lit(1)).over(w).isNull())
    )
    # The last row of each block carries the block's total; taking it from the
    # window output keeps a single shuffle of the data.
    sizes = local.where("_last").select(*keys, block, F.col("_local").alias("_bsum"))
    cols = [*keys, block, F.coalesce(F.sum("_bsum").over(_prev_blocks(keys, block)), F.lit(0)).alias("_off")]
    if total:
        cols.append(F.sum("_bsum").over(Window.partitionBy(*keys)).alias(total))
    offsets = sizes.select(*cols)
    return (
        local.join(offsets, [*keys, block], "inner")
        .withColumn(out, F.col("_off") + F.col("_local"))
        .drop("_v", "_local", "_off", "_last")
    )


def position(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    block: str,
    out: str = "pos",
    total: str | None = None,
) -> DataFrame:
    """0-based dense position of each row within its key, in `order` (ties broken by `order` fully)."""
    r = running_sum(df, keys, order, block, F.lit(1).cast("long"), out, total)
    return r.withColumn(out, F.col(out) - 1)


def forward_fill(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    block: str,
    cols: Sequence[str],
) -> DataFrame:
    """Each null in `cols` takes the last earlier non-null value of its key in `order`.

    Leading nulls stay null.  Filling never crosses keys.
    """
    keys, order, cols = list(keys), list(order), list(cols)
    wk = [*keys, block]
    frame = _over(wk, order, "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW")
    colset = set(cols)
    local = _placed(df, keys, block).selectExpr(
        *[f"last({q(c)}, true) {frame} AS {q(c)}" if c in colset else q(c) for c in df.columns],
        f"lead(1) {_over(wk, order)} IS NULL AS _last",
    )
    # After the local fill, a block's last row holds its last non-null values.
    tails = local.where("_last")
    prev = _over(keys, [block], "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING")
    carry = tails.selectExpr(*[q(k) for k in wk], *[f"last({q(c)}, true) {prev} AS {q('_carry_' + c)}" for c in cols])
    joined = local.join(carry, wk, "inner")
    return joined.selectExpr(
        *[f"coalesce({q(c)}, {q('_carry_' + c)}) AS {q(c)}" if c in colset else q(c) for c in df.columns]
    )


def previous_row(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    block: str,
    cols: Sequence[str],
    prefix: str = "prev_",
) -> DataFrame:
    """Add prefix+c = value of c on the previous row of the same key in `order`.

    `has_prev` tells a first row apart from a previous row holding nulls.
    """
    keys, order, cols = list(keys), list(order), list(cols)
    w = Window.partitionBy(*keys, block).orderBy(*order)
    row = F.struct(F.lit(True).alias("_x"), *[F.col(c) for c in cols])
    local = _placed(df, keys, block).select("*", F.lag(row).over(w).alias("_lag"), F.lead(F.lit(1)).over(w).isNull().alias("_last"))
    tails = local.where("_last").select(*keys, block, F.struct(F.lit(True).alias("_x"), *[F.col(c) for c in cols]).alias("_tail"))
    carry = tails.select(*keys, block, F.lag("_tail").over(Window.partitionBy(*keys).orderBy(block)).alias("_carry"))
    joined = local.join(carry, [*keys, block], "inner").withColumn("_p", F.coalesce("_lag", "_carry"))
    return joined.select(
        *df.columns,
        F.col("_p._x").isNotNull().alias("has_prev"),
        *[F.col(f"_p.{c}").alias(prefix + c) for c in cols],
    )


def _with_halo(df: DataFrame, block: Column, reaches: Column) -> DataFrame:
    """Each row in its block, and once more in the next block if it reaches there; `_own` tells the two apart.

    The rows are copied as they pass, so what they are made from is worked out once.
    """
    places = F.when(reaches, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))
    copied = df.withColumn(_B, block).withColumn("_ahead", F.explode(places))
    return copied.withColumn(_B, F.col(_B) + F.col("_ahead")).withColumn("_own", F.col("_ahead") == 0).drop("_ahead")


def positional_lags(
    df: DataFrame,
    keys: Sequence[str],
    pos: str,
    cols: Sequence[str],
    n: int,
    block_size: int = POS_BLOCK,
    name: str = "{c}_lag_{k}",
) -> DataFrame:
    """Add lags 1..n of `cols` by dense position `pos` (value at pos - k, null when absent).

    Each block of `block_size` positions also receives the last n rows of the
    previous block, so the lags are exact at block edges.
    """
    if n <= 0:
        return df
    size = max(block_size, n)
    keys = list(keys)
    both = _with_halo(df, F.floor(F.col(pos) / F.lit(size)).cast("long"), F.col(pos) % size >= size - n)
    over = _over([*keys, _B], [pos])
    lagged = [
        f"CASE WHEN {q(pos)} - lag({q(pos)}, {k}) {over} = {k} THEN lag({q(c)}, {k}) {over} END AS {q(name.format(c=c, k=k))}"
        for c in cols
        for k in range(1, n + 1)
    ]
    return both.selectExpr(*[q(c) for c in df.columns], "_own", *lagged).where("_own").drop("_own")


def trailing_time_mean(
    df: DataFrame,
    keys: Sequence[str],
    micros: str,
    value: str,
    seconds: int,
    out: str,
    block_seconds: int = TIME_BLOCK_SECONDS,
) -> DataFrame:
    """Mean of non-null `value` over the key's rows with time in [t - seconds, t].

    `micros` is the row time in microseconds.  Rows within `seconds` of the next
    time block are copied into it, so every window is complete inside one block.
    """
    keys = list(keys)
    width = max(block_seconds, seconds + 1) * 1_000_000
    span = seconds * 1_000_000
    block = F.floor(F.col(micros) / width).cast("long")
    w = Window.partitionBy(*keys, _B).orderBy(micros).rangeBetween(-span, 0)
    both = _with_halo(df, block, F.col(micros) >= (block + 1) * width - span).repartition(shuffle_partitions(df.sparkSession), *keys, _B)
    return both.select(*df.columns, "_own", F.avg(value).over(w).alias(out)).where("_own").drop("_own")
