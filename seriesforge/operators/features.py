"""Model features from the minute table: angle encodings, positional lags, label horizon.

The feature table keeps boat_id, minute, pos and first_ts beside the label and
the features, so forecast times always come from the same row.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import cos_deg, cos_raw, principal_angle, sin_deg, sin_raw
from ..schema import BOAT, CATEGORICAL, EXTRA_MINUTE, LABEL, MINUTE, NUMERIC, POS, PRINCIPAL, TRIG
from .ordered import POS_BLOCK, position, positional_lags


@dataclass(frozen=True)
class FeatureSpec:
    """Which minute-table columns feed a model and how angles are encoded.

    trig_unit='raw' takes direction values as radians (the historical encoding);
    'degrees' converts them first.
    """

    numeric: tuple[str, ...] = tuple(c for c in NUMERIC if c not in TRIG and c not in PRINCIPAL)
    principal: tuple[str, ...] = tuple(PRINCIPAL)
    trig: tuple[str, ...] = tuple(TRIG)
    categorical: tuple[str, ...] = ("mode_pilote",)
    label: str = LABEL
    trig_unit: str = "raw"

    def minute_numeric(self) -> list[str]:
        """Columns the minute table must average for this spec."""
        need = set(self.numeric) | set(self.principal) | set(self.trig)
        return [c for c in NUMERIC + EXTRA_MINUTE if c in need]

    def base_features(self) -> list[str]:
        """Encoded feature names before lags, in a fixed order."""
        plain = set(self.numeric) | set(self.principal)
        out = [c for c in NUMERIC + EXTRA_MINUTE if c in plain]
        out += [c for c in CATEGORICAL if c in self.categorical]
        for c in TRIG:
            if c in self.trig:
                out += [f"{c}_sin", f"{c}_cos"]
        return out

    def feature_names(self, n_lags: int) -> list[str]:
        base = self.base_features()
        return base + [f"{c}_lag_{k}" for c in base for k in range(1, n_lags + 1)]


def spec_from_roles(roles: list[tuple[str, str]]) -> FeatureSpec:
    """Build a spec from (column_name, role) pairs of one feature set; time roles are not features."""
    by = {}
    for c, r in roles:
        by.setdefault(r, []).append(c)
    order = NUMERIC + EXTRA_MINUTE + CATEGORICAL

    def pick(role: str) -> tuple[str, ...]:
        return tuple(c for c in order if c in by.get(role, []))

    labels = by.get("label", [LABEL])
    return FeatureSpec(
        numeric=pick("numeric"),
        principal=pick("principal"),
        trig=pick("trig"),
        categorical=pick("categorical"),
        label=labels[0],
    )


def encode(minutes: DataFrame, spec: FeatureSpec, with_label: bool = True) -> DataFrame:
    """Key columns, label and encoded base features of each minute row."""
    sin_f, cos_f = (sin_raw, cos_raw) if spec.trig_unit == "raw" else (sin_deg, cos_deg)
    plain = set(spec.numeric) | set(spec.principal)
    cols = [F.col(BOAT), F.col(MINUTE), F.col(POS), F.col("first_ts")]
    if with_label:
        cols.append(F.col(spec.label).alias(LABEL))
    for c in NUMERIC + EXTRA_MINUTE:
        if c in plain:
            cols.append(principal_angle(c).alias(c) if c in spec.principal else F.col(c))
    cols += [F.col(c) for c in CATEGORICAL if c in spec.categorical]
    for c in TRIG:
        if c in spec.trig:
            cols += [sin_f(c).alias(f"{c}_sin"), cos_f(c).alias(f"{c}_cos")]
    return minutes.select(*cols)


def label_ahead(minutes: DataFrame, h: int, label: str = LABEL, out: str = "tacking_ahead") -> DataFrame:
    """Add the label of the same boat's row at pos + h (null when absent); an equi-join on (boat, pos)."""
    if h == 0:
        return minutes.withColumn(out, F.col(label))
    ahead = minutes.select(BOAT, (F.col(POS) - h).alias(POS), F.col(label).alias(out))
    return minutes.join(ahead, [BOAT, POS], "left")


def feature_table(
    minutes: DataFrame,
    spec: FeatureSpec,
    n_lags: int,
    with_label: bool = True,
    horizon: int = 0,
    block_size: int = POS_BLOCK,
) -> DataFrame:
    """Encoded features plus lags 1..n_lags of every feature (never of the label), rows with
    any missing value dropped, numbered r = 0.. per boat by pos.

    Columns: boat_id, minute, pos, first_ts, r, n (feature rows of the boat), [tacking], features.
    With horizon h > 0 the label of each row is the one h positions ahead.
    """
    src = minutes
    if with_label and horizon:
        src = label_ahead(minutes, horizon, spec.label, "_ahead").drop(spec.label).withColumnRenamed("_ahead", spec.label)
    enc = encode(src, spec, with_label)
    base = spec.base_features()
    keep = [BOAT, MINUTE, POS, "first_ts"] + ([LABEL] if with_label else [])
    # All base features travel as one array, so each lag is a single window
    # expression and the completeness test a single predicate, whatever the width.
    packed = enc.select(*keep, F.array(*[F.col(c).cast("double") for c in base]).alias("_x"))
    lagged = positional_lags(packed, [BOAT], POS, ["_x"], n_lags, block_size, name="_x_lag_{k}")
    arrays = ["_x"] + [f"_x_lag_{k}" for k in range(1, n_lags + 1)]
    ok = [F.col(a).isNotNull() & ~F.exists(a, lambda x: x.isNull() | F.isnan(x)) for a in arrays]
    if with_label:
        ok.append(F.col(LABEL).isNotNull() & ~F.isnan(LABEL))
    complete = lagged.where(reduce(lambda a, b: a & b, ok))
    blk = F.floor(F.col(POS) / F.lit(block_size)).cast("long")
    numbered = position(complete.withColumn("_pb", blk), [BOAT], [POS], "_pb", "r", total="n").drop("_pb")
    unpacked = [F.col("_x")[i].alias(c) for i, c in enumerate(base)]
    unpacked += [F.col(f"_x_lag_{k}")[i].alias(f"{c}_lag_{k}") for i, c in enumerate(base) for k in range(1, n_lags + 1)]
    return numbered.select(BOAT, MINUTE, POS, "first_ts", "r", "n", *([LABEL] if with_label else []), *unpacked)


def lag_columns(minutes: DataFrame, cols: Sequence[str], n: int, block_size: int = POS_BLOCK) -> DataFrame:
    """Positional lags 1..n of chosen minute-table columns, every row kept."""
    return positional_lags(minutes, [BOAT], POS, list(cols), n, block_size)
