"""Jobs that train through time or without a target."""

from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabwright.plans.experiments import backtest
from tabwright.plans.unsupervised import segment_applicants

SCHEMA = "id long, x double, y string, at timestamp, known timestamp"


def test_backtest_learns_only_from_what_was_known(spark):
    # made-up rows: x tells the class; the last quarter's rows become known late
    rng = np.random.default_rng(2)
    rows = []
    for i in range(360):
        x, at = float(rng.normal()), datetime(2024, 1, 1, 12) + timedelta(days=i % 360)
        rows.append((i, x, "yes" if x + 0.2 * rng.normal() > 0.5 else "no", at, at + timedelta(days=100 if i % 2 else 1)))
    df = spark.createDataFrame(rows, SCHEMA)
    got = backtest(df, "y", "yes", ["x"], ["id"], "at", "known")
    starts = [datetime(2024, m, 1) for m in (4, 7, 10)]
    assert [r["quarter"] for r in got] == [s.date() for s in starts]
    assert [r["n_train"] for r in got] == [sum(r[3] < s and r[4] < s for r in rows) for s in starts]
    assert all(r["pr_auc"] > 0.8 and r["balanced_accuracy"] > 0.7 for r in got)
    later = df.withColumn("y", F.when(F.col("at") >= F.lit(starts[2]), "no").otherwise(F.col("y")))
    changed = backtest(later, "y", "yes", ["x"], ["id"], "at", "known")
    assert [r["pr_auc"] for r in changed[:2]] == pytest.approx([r["pr_auc"] for r in got[:2]]) and changed[2]["pr_auc"] is None


def test_segments_cover_all_applicants_and_are_profiled(spark, small, tmp_path):
    got = segment_applicants(spark, small, out_dir=str(tmp_path))
    profile = {r["segment"]: r["n"] for r in spark.read.parquet(f"{tmp_path}/profile").collect()}
    assert set(profile) == set(range(5)) and sum(profile.values()) == got.count() == got.select("application_id", "received_at").distinct().count()
