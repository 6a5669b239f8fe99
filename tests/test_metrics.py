"""Classification metrics from confusion counts, checked against published result rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from seriesforge.functions.columns import classification_metrics, confusion_counts

# (TN, FP, FN, TP) and the published F1, F2, F0.5, hard AUC, precision, recall of that matrix.
PUBLISHED = [
    ((2046, 42, 16, 145), (0.833333, 0.872443, 0.797580, 0.940253, 0.775401, 0.900621)),
]


@pytest.mark.parametrize("counts,expected", PUBLISHED)
def test_metrics_from_counts(spark, counts, expected):
    tn, fp, fn, tp = counts
    rows = [(0.0, 0.0)] * tn + [(0.0, 1.0)] * fp + [(1.0, 0.0)] * fn + [(1.0, 1.0)] * tp
    df = spark.createDataFrame(rows, "y double, p double")
    got = df.agg(*confusion_counts("y", "p")).select("n", "tn", "fp", "fn", "tp", *classification_metrics()).first()
    assert (got["tn"], got["fp"], got["fn"], got["tp"]) == counts
    assert got["n"] == sum(counts)
    f1, f2, f05, auc, prec, rec = expected
    for name, value in [("f1", f1), ("f2", f2), ("f0_5", f05), ("auc_hard", auc), ("precision", prec), ("recall", rec)]:
        assert got[name] == pytest.approx(value, abs=1e-6), name


def test_empty_denominators_give_zero_and_null_auc(spark):
    df = spark.createDataFrame([(0.0, 0.0), (0.0, 0.0)], "y double, p double")
    got = df.agg(*confusion_counts("y", "p")).select(*classification_metrics()).first()
    assert got["precision"] == 0.0 and got["recall"] == 0.0 and got["f1"] == 0.0
    assert got["auc_hard"] is None


def test_null_labels_are_not_counted(spark):
    df = spark.createDataFrame([(None, 1.0), (1.0, 1.0)], "y double, p double")
    assert df.agg(*confusion_counts(F.col("y"), "p")).first()["n"] == 1
