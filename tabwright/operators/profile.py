"""Profiling: summaries, descriptive statistics, distributions.

Column-level figures come from one aggregate over all columns, distinct values
from one per column; per-value
figures (top values, histogram bins) come from an unpivot followed by a
grouped count, which Spark combines map-side before shuffling.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabwright.functions.columns import (
    category_text,
    is_numeric_type,
    kind_of,
    q,
    type_name,
)
from tabwright.operators import outliers as O
from tabwright.operators.quantiles import exact_quantiles

IMBALANCE_SHARE = 0.2


def _spark(df: DataFrame) -> SparkSession:
    return df.sparkSession


def missing_pct(nulls: int, rows: int) -> float | None:
    return None if rows == 0 else round_even(100.0 * nulls / rows, 2)


def round_even(x: float | None, places: int) -> float | None:
    """Round half to even on the decimal value, as Spark's ``bround`` does."""
    if x is None or x != x:
        return x
    from decimal import ROUND_HALF_EVEN, Decimal
    return float(Decimal(repr(x)).quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_EVEN))


# ---------------------------------------------------------------- whole-table figures

def dataset_summary(df: DataFrame) -> DataFrame:
    """Rows, columns, repeated rows, missing cells and column kinds (one row)."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    aggs += [F.count_if(q(c).isNull()).alias(f"z{i}") for i, c in enumerate(df.columns)]
    r = df.agg(*aggs).first()
    rows = int(r["rows"])
    distinct = df.distinct().count()
    n_num = sum(1 for f in df.schema.fields if is_numeric_type(f.dataType))
    row = (rows, len(df.columns), rows - distinct, sum(int(r[f"z{i}"]) for i in range(len(df.columns))),
           n_num, len(df.columns) - n_num)
    return _spark(df).createDataFrame([row], "rows bigint, columns bigint, duplicate_rows bigint, "
                                             "missing_cells bigint, numeric_columns bigint, "
                                             "categorical_columns bigint")


def distinct_counts(df: DataFrame, columns: list[str]) -> dict[str, int]:
    """Exact number of distinct non-null values per column.

    Each column is counted by itself. Counted together, every row would be held once per column, with all columns in it.
    """
    counts = [df.select(q(c).alias("v")).distinct().agg(F.lit(i).alias("i"), F.count("v").alias("n")) for i, c in enumerate(columns)]
    return {columns[r["i"]]: int(r["n"]) for r in reduce(DataFrame.unionByName, counts).collect()} if columns else {}


def column_stats(df: DataFrame, exact_distinct: bool = True, rsd: float = 0.01) -> tuple[int, dict]:
    """Rows, and per column (nulls, distinct non-null)."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, c in enumerate(df.columns):
        aggs.append(F.count_if(q(c).isNull()).alias(f"z{i}"))
        if not exact_distinct:
            aggs.append(F.approx_count_distinct(q(c), rsd).alias(f"d{i}"))
    r = df.agg(*aggs).first()
    distinct = distinct_counts(df, df.columns) if exact_distinct else {c: int(r[f"d{i}"]) for i, c in enumerate(df.columns)}
    return int(r["rows"]), {c: (int(r[f"z{i}"]), distinct[c]) for i, c in enumerate(df.columns)}


def column_summary(df: DataFrame) -> DataFrame:
    rows, st = column_stats(df)
    out = [(c, type_name(df.schema[c].dataType), kind_of(df.schema[c].dataType), st[c][0],
            missing_pct(st[c][0], rows), st[c][1]) for c in df.columns]
    return _spark(df).createDataFrame(out, "column string, data_type string, kind string, missing bigint, "
                                           "missing_pct double, n_distinct bigint")


def approx_column_summary(df: DataFrame, rsd: float = 0.02, exact_below: int = 100) -> DataFrame:
    """Missing counts and approximate distinct counts for very large tables.

    Distinct counts come from HyperLogLog++ sketches (fixed memory per
    column). Columns whose estimate is small enough that the exact answer is
    cheap (at most ``2 * exact_below`` values) are recounted exactly in a
    second aggregate over just those columns.
    """
    rows, st = column_stats(df, exact_distinct=False, rsd=rsd)
    small = [c for c in df.columns if st[c][1] <= 2 * exact_below]
    exact = {}
    if small:
        r = df.agg(*[F.count_distinct(q(c)).alias(f"d{i}") for i, c in enumerate(small)]).first()
        exact = {c: int(r[f"d{i}"]) for i, c in enumerate(small)}
    out = [(c, rows, st[c][0], missing_pct(st[c][0], rows), exact.get(c, st[c][1])) for c in df.columns]
    return _spark(df).createDataFrame(out, "column string, rows bigint, missing bigint, missing_pct double, "
                                           "n_distinct_approx bigint")


def null_stats(df: DataFrame) -> tuple[int, dict[str, int]]:
    """Rows and NULL count per column, one aggregate."""
    aggs = [F.count(F.lit(1)).alias("rows")] + [F.count_if(q(c).isNull()).alias(f"z{i}") for i, c in enumerate(df.columns)]
    r = df.agg(*aggs).first()
    return int(r["rows"]), {c: int(r[f"z{i}"]) for i, c in enumerate(df.columns)}


def missing_ranking(df: DataFrame, top: int = 25) -> DataFrame:
    rows, nulls = null_stats(df)
    cols = [(c, z) for c, z in nulls.items() if z > 0]
    cols.sort(key=lambda t: (-t[1] / rows, t[0]))
    out = [(i + 1, c, z, missing_pct(z, rows)) for i, (c, z) in enumerate(cols[:top])]
    return _spark(df).createDataFrame(out, "rank int, column string, missing bigint, missing_pct double")


# ---------------------------------------------------------------- descriptive statistics

def describe_numeric(df: DataFrame) -> DataFrame:
    cols = [f.name for f in df.schema.fields if is_numeric_type(f.dataType)]
    aggs = []
    for i, c in enumerate(cols):
        x = q(c).cast("double")
        aggs += [F.count(x).alias(f"n{i}"), F.avg(x).alias(f"m{i}"), F.stddev_samp(x).alias(f"s{i}"),
                 F.min(x).alias(f"lo{i}"), F.max(x).alias(f"hi{i}")]
    r = df.agg(*aggs).first() if cols else None
    quartiles = exact_quantiles(df, {c: q(c) for c in cols}, (0.25, 0.5, 0.75))
    out = []
    for i, c in enumerate(cols):
        p = quartiles[c]
        sd = r[f"s{i}"]
        sd = None if sd is None or sd != sd else sd
        out.append((c, int(r[f"n{i}"]), r[f"m{i}"], sd, r[f"lo{i}"], p[0], p[1], p[2], r[f"hi{i}"]))
    return _spark(df).createDataFrame(out, "column string, count bigint, mean double, std double, min double, "
                                           "q25 double, q50 double, q75 double, max double")


def _unpivot_text(df: DataFrame, cols: list[str]) -> DataFrame:
    """Long form (column, value) with values as category text."""
    exprs = [F.struct(F.lit(c).alias("column"),
                      category_text(q(c), df.schema[c].dataType).alias("value")) for c in cols]
    return df.select(F.explode(F.array(*exprs)).alias("kv")).select("kv.column", "kv.value")


def value_counts(df: DataFrame, cols: list[str]) -> DataFrame:
    """(column, value, n) for every value, NULL included as a value."""
    return _unpivot_text(df, cols).groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))


def describe_categorical(df: DataFrame) -> DataFrame:
    """count, unique, top (ties to the smallest value) and freq per text/boolean column."""
    cols = [f.name for f in df.schema.fields if isinstance(f.dataType, (T.StringType, T.BooleanType))]
    vc = value_counts(df, cols)
    nn = F.col("value").isNotNull()
    order = F.when(nn, F.struct((-F.col("n")).alias("neg"), F.col("value").alias("v")))
    agg = vc.groupBy("column").agg(
        F.sum(F.when(nn, F.col("n")).otherwise(0)).cast("long").alias("count"),
        F.count("value").cast("long").alias("unique"),
        F.min_by(F.col("value"), order).alias("top"),
        F.max(F.when(nn, F.col("n"))).cast("long").alias("freq"))
    pos = _spark(df).createDataFrame([(c, i) for i, c in enumerate(cols)], "column string, pos int")
    return (F.broadcast(pos).join(agg, "column", "left").orderBy("pos")
            .select("column", F.coalesce("count", F.lit(0)).alias("count"),
                    F.coalesce("unique", F.lit(0)).alias("unique"), "top", "freq"))


def category_counts(df: DataFrame, max_levels: int = 30, top: int = 8, max_columns: int | None = None) -> DataFrame:
    """Top values (NULL read as ``nan``) of low-cardinality text/boolean columns."""
    cand = [f.name for f in df.schema.fields if isinstance(f.dataType, (T.StringType, T.BooleanType))]
    if cand:
        r = df.agg(*[F.count_distinct(q(c)).alias(f"d{i}") for i, c in enumerate(cand)]).first()
        cols = [c for i, c in enumerate(cand) if int(r[f"d{i}"]) <= max_levels]
    else:
        cols = []
    if max_columns is not None:
        cols = cols[:max_columns]
    if not cols:
        return _spark(df).createDataFrame([], "column string, rank int, value string, count bigint")
    vc = value_counts(df, cols).select("column", F.coalesce("value", F.lit("nan")).alias("value"), "n")
    vc = vc.groupBy("column", "value").agg(F.sum("n").alias("n"))
    # At most max_levels + 1 values per column, so each window partition is tiny.
    from pyspark.sql import Window
    w = Window.partitionBy("column").orderBy(F.desc("n"), F.asc("value"))
    return (vc.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= top)
            .select("column", F.col("rank").cast("int"), "value", F.col("n").cast("long").alias("count")))


def skewness(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    cols = columns if columns is not None else [f.name for f in df.schema.fields if is_numeric_type(f.dataType)]
    st = skew_stats(df, cols)
    return _spark(df).createDataFrame([(c, st[c][0], st[c][1]) for c in cols], "column string, n bigint, skew double")


def skew_stats(df: DataFrame, cols: list[str]) -> dict[str, tuple[int, float | None]]:
    """(n, bias-corrected sample skewness G1) per column, one aggregate."""
    if not cols:
        return {}
    aggs = []
    for i, c in enumerate(cols):
        x = q(c).cast("double")
        aggs += [F.count(x).alias(f"n{i}"), F.skewness(x).alias(f"g{i}"),
                 F.min(x).alias(f"a{i}"), F.max(x).alias(f"b{i}")]
    r = df.agg(*aggs).first()
    out = {}
    for i, c in enumerate(cols):
        n, g = int(r[f"n{i}"]), r[f"g{i}"]
        if n <= 2:
            out[c] = (n, None)
        elif r[f"a{i}"] == r[f"b{i}"] or g is None or g != g:
            out[c] = (n, 0.0)
        else:
            out[c] = (n, g * math.sqrt(n * (n - 1)) / (n - 2))
    return out


# ---------------------------------------------------------------- distributions

def histograms(df: DataFrame, columns: list[str], bins: int = 25) -> DataFrame:
    """Equal-width bin counts per column; the last bin is closed; empty bins kept."""
    aggs = []
    for i, c in enumerate(columns):
        aggs += [F.min(q(c).cast("double")).alias(f"a{i}"), F.max(q(c).cast("double")).alias(f"b{i}")]
    r = df.agg(*aggs).first()
    spans = {}
    for i, c in enumerate(columns):
        a, b = r[f"a{i}"], r[f"b{i}"]
        if a is None:
            continue
        if a == b:
            a, b = a - 0.5, b + 0.5
        spans[c] = (a, b)
    spark = _spark(df)
    schema = "column string, bin int, lo double, hi double, count bigint"
    if not spans:
        return spark.createDataFrame([], schema)
    grid = []
    for c, (a, b) in spans.items():
        w = (b - a) / bins
        for k in range(bins):
            grid.append((c, k, a + k * w, b if k == bins - 1 else a + (k + 1) * w))
    exprs = []
    for c, (a, b) in spans.items():
        w = (b - a) / bins
        x = q(c).cast("double")
        # least() skips NULLs, so guard it: a missing value has no bin
        bucket = F.when(x.isNotNull(), F.least(F.floor((x - F.lit(a)) / F.lit(w)).cast("int"), F.lit(bins - 1)))
        exprs.append(F.struct(F.lit(c).alias("column"), bucket.alias("bin")))
    long = df.select(F.explode(F.array(*exprs)).alias("kv")).select("kv.column", "kv.bin").filter(F.col("bin").isNotNull())
    counts = long.groupBy("column", "bin").agg(F.count(F.lit(1)).alias("n"))
    g = spark.createDataFrame(grid, "column string, bin int, lo double, hi double")
    return (F.broadcast(g).join(counts, ["column", "bin"], "left")
            .select("column", "bin", "lo", "hi", F.coalesce("n", F.lit(0)).cast("long").alias("count"))
            .orderBy("column", "bin"))


def box_stats(df: DataFrame, columns: list[str], k: float = 1.5) -> list[tuple]:
    """(column, q1, median, q3, whisker_lo, whisker_hi, n_out) per column; two aggregates."""
    qs = O.quantiles(df, columns, (0.25, 0.5, 0.75))
    aggs = []
    lims = {}
    for i, c in enumerate(columns):
        q1, med, q3 = qs[c]
        if q1 is None:
            continue
        lo, hi = q1 - k * (q3 - q1), q3 + k * (q3 - q1)
        lims[c] = (lo, hi)
        x = q(c).cast("double")
        aggs += [F.min(F.when(x >= lo, x)).alias(f"wl{i}"), F.max(F.when(x <= hi, x)).alias(f"wh{i}"),
                 F.count_if((x < lo) | (x > hi)).alias(f"o{i}")]
    r = df.agg(*aggs).first() if aggs else None
    out = []
    for i, c in enumerate(columns):
        q1, med, q3 = qs[c]
        if c not in lims:
            out.append((c, None, None, None, None, None, 0))
        else:
            out.append((c, q1, med, q3, r[f"wl{i}"], r[f"wh{i}"], int(r[f"o{i}"])))
    return out


# ---------------------------------------------------------------- correlation

def correlation_pairs(df: DataFrame, columns: list[str], ordered: bool = True) -> list[tuple]:
    """Pearson r over pairwise-complete rows for every pair, one aggregate.

    ``r`` is NULL with fewer than 2 shared rows or a constant column.
    """
    pairs = [(a, b) for i, a in enumerate(columns) for b in columns[i:]]
    aggs = []
    for j, (a, b) in enumerate(pairs):
        x, y = q(a).cast("double"), q(b).cast("double")
        aggs += [F.regr_count(y, x).alias(f"n{j}"), F.regr_sxy(y, x).alias(f"xy{j}"),
                 F.regr_sxx(y, x).alias(f"xx{j}"), F.regr_syy(y, x).alias(f"yy{j}")]
    r = df.agg(*aggs).first() if pairs else None
    res = {}
    for j, (a, b) in enumerate(pairs):
        n = int(r[f"n{j}"] or 0)
        sxx, syy, sxy = r[f"xx{j}"], r[f"yy{j}"], r[f"xy{j}"]
        if n < 2 or not sxx or not syy or sxx <= 0 or syy <= 0:
            v = None
        else:
            v = max(-1.0, min(1.0, sxy / math.sqrt(sxx * syy)))
            if a == b:
                v = 1.0
        res[(a, b)] = (v, n)
        res[(b, a)] = (v, n)
    if ordered:
        return [(a, b, res[(a, b)][0], res[(a, b)][1]) for a in columns for b in columns]
    return [(a, b, res[(a, b)][0], res[(a, b)][1]) for i, a in enumerate(columns) for b in columns[i + 1:]]


def correlation_matrix(df: DataFrame, columns: list[str]) -> DataFrame:
    return _spark(df).createDataFrame(correlation_pairs(df, columns),
                                      "col_a string, col_b string, r double, n bigint")


def top_correlations(df: DataFrame, max_columns: int = 60, top: int = 10) -> DataFrame:
    cols = [f.name for f in df.schema.fields if is_numeric_type(f.dataType)][:max_columns]
    pairs = [p for p in correlation_pairs(df, cols, ordered=False) if p[2] is not None]
    pos = {c: i for i, c in enumerate(cols)}
    pairs.sort(key=lambda p: (-abs(p[2]), pos[p[0]], pos[p[1]]))
    out = [(i + 1, a, b, r) for i, (a, b, r, _) in enumerate(pairs[:top])]
    return _spark(df).createDataFrame(out, "rank int, col_a string, col_b string, r double")


# ---------------------------------------------------------------- target

def class_counts(df: DataFrame, target: str) -> list[tuple[str, int]]:
    """Class text and count, sorted by class; bounded by the number of classes."""
    rows = (df.filter(q(target).isNotNull())
            .groupBy(category_text(q(target), df.schema[target].dataType).alias("c"))
            .count().collect())
    return sorted((r["c"], int(r["count"])) for r in rows)


def balance_verdict(counts: list[tuple[str, int]]) -> dict:
    n = sum(c for _, c in counts)
    shares = [c / n for _, c in counts] if n else []
    imb = len(counts) >= 2 and min(shares) < IMBALANCE_SHARE
    return {"n": n, "imbalanced": imb, "default_metric": "F1 (macro)" if imb else "Accuracy",
            "weighting": "class_weight" if imb else "none", "pr_auc_offered": len(counts) == 2}


def class_balance(df: DataFrame, target: str) -> DataFrame:
    counts = class_counts(df, target)
    v = balance_verdict(counts)
    out = [(c, k, k / v["n"], v["imbalanced"], v["default_metric"], v["weighting"], v["pr_auc_offered"])
           for c, k in counts]
    return _spark(df).createDataFrame(out, "class string, n bigint, share double, imbalanced boolean, "
                                           "default_metric string, weighting string, pr_auc_offered boolean")


def guess_task_of(dt: T.DataType, n_distinct: int) -> str:
    return "regression" if is_numeric_type(dt) and n_distinct > 15 else "classification"


def guess_task(df: DataFrame) -> DataFrame:
    _, st = column_stats(df)
    out = [(c, st[c][1], guess_task_of(df.schema[c].dataType, st[c][1])) for c in df.columns]
    return _spark(df).createDataFrame(out, "column string, n_distinct bigint, task string")
