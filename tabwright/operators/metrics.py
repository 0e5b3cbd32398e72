"""Evaluation metrics computed as Spark aggregates.

Classification metrics derive from the confusion counts (one grouped count
bounded by classes squared). Average precision walks distinct scores with
running sums computed per score bucket plus bucket offsets, so no single
task sees every row. Cluster separation uses grouped sums.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabwright.functions.columns import q


# ---------------------------------------------------------------- classification

def confusion_counts(df: DataFrame, actual: str = "actual", predicted: str = "predicted") -> dict:
    """{(actual, predicted): n} over rows; bounded by the number of classes squared."""
    rows = df.groupBy(q(actual).alias("a"), q(predicted).alias("p")).count().collect()
    return {(r["a"], r["p"]): int(r["count"]) for r in rows}


def confusion_frame(spark, counts: dict) -> DataFrame:
    classes = sorted({a for a, _ in counts} | {p for _, p in counts}, key=lambda v: (v is None, v))
    rows = [(a, p, counts.get((a, p), 0)) for a in classes for p in classes]
    return spark.createDataFrame(rows, "actual string, predicted string, n bigint")


def per_class(counts: dict) -> list[dict]:
    classes = sorted({a for a, _ in counts} | {p for _, p in counts})
    out = []
    for c in classes:
        tp = counts.get((c, c), 0)
        sup = sum(v for (a, _), v in counts.items() if a == c)
        pred = sum(v for (_, p), v in counts.items() if p == c)
        prec = tp / pred if pred else 0.0
        rec = tp / sup if sup else 0.0
        f1 = 2 * prec * rec / (prec + rec) if prec + rec else 0.0
        out.append({"label": c, "precision": prec, "recall": rec, "f1": f1, "support": sup, "predicted": pred})
    return out


def scores_from_counts(counts: dict) -> dict:
    """accuracy, macro F1 (classes in actual or predicted), balanced accuracy (classes in actual)."""
    n = sum(counts.values())
    pc = per_class(counts)
    acc = sum(v for (a, p), v in counts.items() if a == p) / n if n else None
    f1 = sum(r["f1"] for r in pc) / len(pc) if pc else None
    act = [r for r in pc if r["support"] > 0]
    bal = sum(r["recall"] for r in act) / len(act) if act else None
    return {"accuracy": acc, "f1_macro": f1, "balanced_accuracy": bal}


def classification_scores(df: DataFrame, actual: str = "actual", predicted: str = "predicted") -> dict:
    return scores_from_counts(confusion_counts(df, actual, predicted))


def report_rows(counts: dict, places: int = 3) -> list[tuple]:
    from tabwright.operators.profile import round_even
    pc = per_class(counts)
    n = sum(counts.values())
    rows = [(r["label"], round_even(r["precision"], places), round_even(r["recall"], places),
             round_even(r["f1"], places), r["support"]) for r in pc]
    acc = sum(v for (a, p), v in counts.items() if a == p) / n if n else 0.0
    rows.append(("accuracy", None, None, round_even(acc, places), n))
    k = len(pc)
    macro = [sum(r[m] for r in pc) / k for m in ("precision", "recall", "f1")]
    rows.append(("macro avg", *[round_even(v, places) for v in macro], n))
    wt = [sum(r[m] * r["support"] for r in pc) / n for m in ("precision", "recall", "f1")]
    rows.append(("weighted avg", *[round_even(v, places) for v in wt], n))
    return rows


def running_desc(df: DataFrame, order: str, sums: list[str], buckets: int = 256) -> DataFrame:
    """Add ``cum_<s>``: sum of ``s`` over rows with ``order`` >= this row's (ties together).

    ``df`` holds one row per distinct ``order`` value. Rows are bucketed by
    score range (sketch boundaries); each bucket computes its own running
    sums and adds the totals of the higher buckets, so the work is spread
    over ``buckets`` tasks.
    """
    qs = [i / buckets for i in range(1, buckets)]
    bounds = df.agg(F.percentile_approx(order, qs, 10_000).alias("b")).first()["b"] or []
    bounds = sorted(set(bounds))
    barr = F.array(*[F.lit(float(b)) for b in bounds]) if bounds else F.array().cast("array<double>")
    bucket = F.size(F.filter(barr, lambda b: b < F.col(order)))
    d = df.withColumn("__bk", bucket)
    tot = d.groupBy("__bk").agg(*[F.sum(s).alias(f"__t_{s}") for s in sums])
    wo = Window.orderBy(F.desc("__bk")).rowsBetween(Window.unboundedPreceding, -1)
    off = tot.select("__bk", *[F.coalesce(F.sum(f"__t_{s}").over(wo), F.lit(0)).alias(f"__o_{s}") for s in sums])
    w = Window.partitionBy("__bk").orderBy(F.desc(order)).rowsBetween(Window.unboundedPreceding, 0)
    d = d.join(F.broadcast(off), "__bk")
    for s in sums:
        d = d.withColumn(f"cum_{s}", F.sum(s).over(w) + F.col(f"__o_{s}"))
    return d.drop("__bk", *[f"__o_{s}" for s in sums])


def average_precision(df: DataFrame, label: str, score: str, positive: str) -> float | None:
    """Sum over distinct scores (high to low) of (R_i - R_(i-1)) * P_i; ties enter together."""
    per = (df.groupBy(q(score).cast("double").alias("s"))
           .agg(F.count(F.lit(1)).alias("n"), F.count_if(q(label) == F.lit(positive)).alias("tp")))
    total_pos = per.agg(F.sum("tp")).first()[0] or 0
    if not total_pos:
        return None
    cum = running_desc(per, "s", ["n", "tp"])
    ap = cum.agg(F.sum((F.col("tp") / F.lit(float(total_pos))) * (F.col("cum_tp") / F.col("cum_n")))).first()[0]
    return float(ap)


# ---------------------------------------------------------------- regression

def regression_scores(df: DataFrame, actual: str = "actual", predicted: str = "predicted") -> dict:
    a, p = q(actual).cast("double"), q(predicted).cast("double")
    r = df.agg(F.count(F.lit(1)).alias("n"), F.sum((a - p) * (a - p)).alias("sse"),
               F.var_pop(a).alias("va"), F.sum(F.abs(a - p)).alias("sae")).first()
    n = int(r["n"])
    if n == 0:
        return {"n": 0, "r2": None, "rmse": None, "mae": None}
    sse, sst = r["sse"], (r["va"] or 0.0) * n
    if sst == 0:
        r2 = 1.0 if sse == 0 else 0.0
    else:
        r2 = 1 - sse / sst
    return {"n": n, "r2": r2, "rmse": math.sqrt(sse / n), "mae": r["sae"] / n}


# ---------------------------------------------------------------- clustering

def cluster_separation(df: DataFrame, cols: list[str], label: str) -> dict:
    """Davies-Bouldin and Calinski-Harabasz from grouped sums (noise label -1 excluded)."""
    d = df.filter(q(label) != F.lit(-1)) if isinstance(df.schema[label].dataType, T.NumericType) else df
    g = d.groupBy(q(label).alias("lab")).agg(F.count(F.lit(1)).alias("n"), *[F.avg(q(c)).alias(c) for c in cols])
    cents = {r["lab"]: (int(r["n"]), np.array([r[c] for c in cols], dtype=float)) for r in g.collect()}
    k = len(cents)
    n = sum(v[0] for v in cents.values())
    if k < 2 or n <= k:
        return {"davies_bouldin": None, "calinski_harabasz": None, "k": k, "n": n}
    labs = list(cents)
    # mean distance to own centroid and within sum of squares, one pass
    cent_map = F.create_map(*[x for lab in labs for x in (F.lit(lab), F.array(*[F.lit(float(v)) for v in cents[lab][1]]))])
    cvec = F.element_at(cent_map, q(label))
    sq = sum(((q(c) - cvec[i]) * (q(c) - cvec[i]) for i, c in enumerate(cols)), F.lit(0.0))
    st = d.groupBy(q(label).alias("lab")).agg(F.avg(F.sqrt(sq)).alias("s"), F.sum(sq).alias("w")).collect()
    s = {r["lab"]: r["s"] for r in st}
    W = sum(r["w"] for r in st)
    overall = sum(cents[lab][0] * cents[lab][1] for lab in labs) / n
    B = sum(cents[lab][0] * float(np.sum((cents[lab][1] - overall) ** 2)) for lab in labs)
    db = 0.0
    for a in labs:
        worst = 0.0
        for b in labs:
            if a == b:
                continue
            dist = float(np.linalg.norm(cents[a][1] - cents[b][1]))
            worst = max(worst, (s[a] + s[b]) / dist if dist > 0 else float("inf"))
        db += worst
    ch = (B / (k - 1)) / (W / (n - k)) if W > 0 else None
    return {"davies_bouldin": db / k, "calinski_harabasz": ch, "k": k, "n": n}
