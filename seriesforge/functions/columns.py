"""Column expressions shared by the jobs: all built-in Spark functions, so they
stay inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

def epoch() -> Column:
    """Midnight 1970-01-01 as a wall-clock (zone-less) timestamp."""
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")

# Mean earth radius in nautical miles, used for great-circle distances.
EARTH_RADIUS_NM = 3440.065


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN is an error code of some instruments; read it as missing."""
    x = col(c)
    return F.when(~F.isnan(x), x)


def trunc_minute(c: str | Column) -> Column:
    """Minute start of a wall-clock timestamp, without any time-zone round trip."""
    x = col(c)
    return F.make_timestamp_ntz(F.year(x), F.month(x), F.dayofmonth(x), F.hour(x), F.minute(x), F.lit(0))


def seconds_since_epoch(c: str | Column) -> Column:
    """Whole seconds of a wall-clock timestamp since 1970-01-01 00:00 (no zone)."""
    return F.timestamp_diff("SECOND", epoch(), col(c))


def micros_between(a: str | Column, b: str | Column) -> Column:
    """b - a in microseconds for wall-clock timestamps."""
    return F.timestamp_diff("MICROSECOND", col(a), col(b))


def trunc_seconds(c: str | Column, width: int) -> Column:
    """Start of the width-second bucket holding a wall-clock timestamp."""
    if width == 60:
        return trunc_minute(c)
    s = F.floor(seconds_since_epoch(c) / width) * width
    return F.timestamp_add("SECOND", s, epoch())


def principal_angle(c: str | Column) -> Column:
    """Principal value in degrees, [-180, 180]: 190 reads -170, 540 reads 180."""
    r = F.radians(col(c))
    return F.degrees(F.atan2(F.sin(r), F.cos(r)))


def sin_raw(c: str | Column) -> Column:
    """Sine of the value taken as radians (the historical encoding of direction columns)."""
    return F.sin(col(c))


def cos_raw(c: str | Column) -> Column:
    return F.cos(col(c))


def sin_deg(c: str | Column) -> Column:
    return F.sin(F.radians(col(c)))


def cos_deg(c: str | Column) -> Column:
    return F.cos(F.radians(col(c)))


def circular_mean(c: str | Column, signed: bool) -> Column:
    """Aggregate: angle of the mean unit vector in degrees; null for no values or a zero vector.

    signed=True gives (-180, 180], otherwise [0, 360).
    """
    s = F.avg(sin_deg(c))
    k = F.avg(cos_deg(c))
    a = F.degrees(F.atan2(s, k))
    if not signed:
        a = F.when(a < 0, a + 360.0).otherwise(a)
        a = F.when(a >= 360.0, 0.0).otherwise(a)  # a tiny negative angle rounds up to 360
    return F.when(~((s == 0) & (k == 0)), a)


def haversine_nm(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in nautical miles between two positions in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp = p2 - p1
    dl = F.radians(lon2 - lon1)
    h = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return 2 * EARTH_RADIUS_NM * F.asin(F.sqrt(F.least(F.lit(1.0), h)))


def fbeta(tp: Column, fp: Column, fn: Column, beta: float) -> Column:
    """F-beta from counts; 0 when the denominator is 0."""
    b2 = beta * beta
    num = (1 + b2) * tp
    den = (1 + b2) * tp + b2 * fn + fp
    return F.when(den == 0, F.lit(0.0)).otherwise(num / den)


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den, 0 when den is 0 (the usual precision/recall convention)."""
    return F.when(den == 0, F.lit(0.0)).otherwise(num / den)


def hard_auc(tn: Column, fp: Column, fn: Column, tp: Column) -> Column:
    """ROC AUC of hard 0/1 predictions, (TPR + TNR) / 2; null when a class is absent."""
    return F.when((tp + fn > 0) & (tn + fp > 0), (tp / (tp + fn) + tn / (tn + fp)) / 2)


def classification_metrics(tn: str = "tn", fp: str = "fp", fn: str = "fn", tp: str = "tp") -> list[Column]:
    """precision, recall, f1, f2, f0_5 and auc_hard from confusion-count columns."""
    TN, FP, FN, TP = (F.col(x) for x in (tn, fp, fn, tp))
    return [
        safe_ratio(TP, TP + FP).alias("precision"),
        safe_ratio(TP, TP + FN).alias("recall"),
        fbeta(TP, FP, FN, 1.0).alias("f1"),
        fbeta(TP, FP, FN, 2.0).alias("f2"),
        fbeta(TP, FP, FN, 0.5).alias("f0_5"),
        hard_auc(TN, FP, FN, TP).alias("auc_hard"),
    ]


def confusion_counts(label: str | Column, prediction: str | Column) -> list[Column]:
    """Aggregates tn, fp, fn, tp and n over rows with a non-null label."""
    y, p = col(label), col(prediction)
    tn = F.count_if((y == 0) & (p == 0))
    fp = F.count_if((y == 0) & (p == 1))
    fn = F.count_if((y == 1) & (p == 0))
    tp = F.count_if((y == 1) & (p == 1))
    return [(tn + fp + fn + tp).alias("n"), tn.alias("tn"), fp.alias("fp"), fn.alias("fn"), tp.alias("tp")]


def parse_range(c: str | Column) -> tuple[Column, Column]:
    """Bounds of a text range '[lo, hi]' (white space ignored); nulls when not of that form."""
    s = F.regexp_replace(col(c), r"\s+", "")
    pat = r"^\[([-+]?[0-9]*\.?[0-9]+(?:[eE][-+]?[0-9]+)?),([-+]?[0-9]*\.?[0-9]+(?:[eE][-+]?[0-9]+)?)\]$"
    ok = s.rlike(pat)
    lo = F.when(ok, F.regexp_extract(s, pat, 1).cast("double"))
    hi = F.when(ok, F.regexp_extract(s, pat, 2).cast("double"))
    return lo, hi


def angle_out_of_range(direction: list[str], signed: list[str]) -> Column:
    """True when any direction angle is outside [0, 360) or signed angle outside [-180, 180]."""
    conds = [(F.col(c) < 0) | (F.col(c) >= 360) for c in direction]
    conds += [(F.col(c) < -180) | (F.col(c) > 180) for c in signed]
    return any_true(conds)


def any_true(conds: list[Column]) -> Column:
    """OR of conditions where a null condition counts as false."""
    out = F.coalesce(conds[0], F.lit(False))
    for c in conds[1:]:
        out = out | F.coalesce(c, F.lit(False))
    return out
