"""Outlier fences and the actions that use them.

Fences are learned with one aggregate over all requested columns and then
embedded as literals, so applying them is a single projection or filter.
A NULL is never an outlier and comparisons are strict.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwright.functions.columns import q
from tabwright.operators.quantiles import exact_quantiles

QUARTILES = (0.25, 0.75)


@dataclass(frozen=True)
class Fence:
    column: str
    lo: float | None
    hi: float | None
    q1: float | None = None
    q3: float | None = None
    mean: float | None = None
    sd: float | None = None
    median: float | None = None


def quantiles(df: DataFrame, columns: list[str], probs: tuple[float, ...],
              approx_accuracy: int | None = None) -> dict[str, list[float | None]]:
    """Quantiles of each column's non-null values.

    Exact (linear interpolation between order statistics) by default; with
    ``approx_accuracy`` Spark's bounded-error sketch is used instead, whose
    rank error is at most ``n / approx_accuracy``, in a single pass.
    """
    if not columns:
        return {}
    if not approx_accuracy:
        return exact_quantiles(df, {c: q(c) for c in columns}, probs)
    r = df.agg(*[F.percentile_approx(q(c).cast("double"), list(probs), approx_accuracy).alias(f"c{i}")
                 for i, c in enumerate(columns)]).first()
    return {c: (list(r[f"c{i}"]) if r[f"c{i}"] is not None else [None] * len(probs))
            for i, c in enumerate(columns)}


def fit_iqr(df: DataFrame, columns: list[str], k: float = 1.5, with_median: bool = False,
            approx_accuracy: int | None = None) -> dict[str, Fence]:
    probs = (0.25, 0.5, 0.75) if with_median else QUARTILES
    qs = quantiles(df, columns, probs, approx_accuracy)
    out = {}
    for c in columns:
        v = qs[c]
        q1, q3 = v[0], v[-1]
        med = v[1] if with_median else None
        if q1 is None:
            out[c] = Fence(c, None, None, None, None, median=med)
        else:
            iqr = q3 - q1
            out[c] = Fence(c, q1 - k * iqr, q3 + k * iqr, q1, q3, median=med)
    return out


def fit_zscore(df: DataFrame, columns: list[str], z: float = 3.0) -> dict[str, Fence]:
    aggs = []
    for i, c in enumerate(columns):
        aggs += [F.avg(q(c)).alias(f"m{i}"), F.stddev_samp(q(c)).alias(f"s{i}")]
    r = df.agg(*aggs).first() if columns else None
    out = {}
    for i, c in enumerate(columns):
        m, s = r[f"m{i}"], r[f"s{i}"]
        if s is None or s != s or s == 0:
            out[c] = Fence(c, None, None, mean=m, sd=s)
        else:
            out[c] = Fence(c, m - z * s, m + z * s, mean=m, sd=s)
    return out


def fit_fences(df: DataFrame, columns: list[str], method: str = "iqr", k: float = 1.5,
               z: float = 3.0, with_median: bool = False) -> dict[str, Fence]:
    """IQR fences, or z-score fences for ``method='zscore'``; unknown methods mean IQR."""
    if method == "zscore":
        fences = fit_zscore(df, columns, z)
        if with_median:
            meds = quantiles(df, columns, (0.5,))
            fences = {c: Fence(**{**f.__dict__, "median": meds[c][0]}) for c, f in fences.items()}
        return fences
    return fit_iqr(df, columns, k, with_median)


def is_out(c: Column, fence: Fence) -> Column:
    """Strictly outside the fence; NULL values and missing fences give False."""
    if fence.lo is None or fence.hi is None:
        return F.lit(False)
    return F.coalesce((c < F.lit(fence.lo)) | (c > F.lit(fence.hi)), F.lit(False))


def count_outliers(df: DataFrame, fences: dict[str, Fence]) -> tuple[int, dict[str, int]]:
    """Total rows and per-column outlier counts, one aggregate."""
    cols = list(fences)
    aggs = [F.count(F.lit(1)).alias("__rows")]
    aggs += [F.count_if(is_out(q(c), fences[c])).alias(f"o{i}") for i, c in enumerate(cols)]
    r = df.agg(*aggs).first()
    return int(r["__rows"]), {c: int(r[f"o{i}"]) for i, c in enumerate(cols)}


def clip_expr(c: Column, fence: Fence) -> Column:
    if fence.lo is None or fence.hi is None:
        return c.cast("double")
    x = c.cast("double")
    return F.when(x < F.lit(fence.lo), F.lit(fence.lo)).when(x > F.lit(fence.hi), F.lit(fence.hi)).otherwise(x)


def apply_action(df: DataFrame, fences: dict[str, Fence], action: str) -> DataFrame:
    """``clip``, ``median``, ``nan`` (to NULL) or ``remove``.

    Fenced columns come back as double; ``median`` needs fences fitted with
    ``with_median=True``.
    """
    if action == "remove":
        cond = F.lit(False)
        for c, f in fences.items():
            cond = cond | is_out(q(c), f)
        return df.filter(~cond)
    cols = []
    for fld in df.schema.fields:
        name = fld.name
        if name not in fences:
            cols.append(q(name))
            continue
        f = fences[name]
        x = q(name).cast("double")
        if action == "clip":
            e = clip_expr(q(name), f)
        elif action == "median":
            e = F.when(is_out(x, f), F.lit(f.median).cast("double")).otherwise(x)
        elif action == "nan":
            e = F.when(is_out(x, f), F.lit(None).cast("double")).otherwise(x)
        else:
            raise ValueError(f"unknown outlier action {action!r}")
        cols.append(e.alias(name))
    return df.select(*cols)


def handle_outliers(df: DataFrame, columns: list[str], method: str = "iqr", action: str = "clip",
                    k: float = 1.5, z: float = 3.0) -> tuple[DataFrame, dict[str, Fence]]:
    """Apply one outlier method and action to ``df`` with fences learned on ``df`` itself.

    ``method`` is ``iqr`` or ``zscore`` (anything else means IQR); ``action``
    is ``clip``, ``median``, ``nan`` or ``remove``. All fences come from the
    same input, before any row is removed.
    """
    fences = fit_fences(df, columns, method, k, z, with_median=(action == "median"))
    return apply_action(df, fences, action), fences


def train_only(train: DataFrame, test: DataFrame, columns: list[str], method: str = "iqr",
               action: str = "clip", k: float = 1.5, z: float = 3.0) -> tuple[DataFrame, DataFrame, dict]:
    """Fences (and medians) learned on ``train`` only.

    Value actions (clip, median, nan) change both sides with the training
    fences; ``remove`` drops training rows only, so test rows are never
    discarded.
    """
    fences = fit_fences(train, columns, method, k, z, with_median=(action == "median"))
    if action == "remove":
        return apply_action(train, fences, "remove"), test, fences
    return apply_action(train, fences, action), apply_action(test, fences, action), fences
