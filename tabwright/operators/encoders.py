"""Stand-alone imputers, encoders and scalers.

Fills, one-hot levels and scales are plain numbers and texts, applied as
literals in a projection. Ordinal and target encodings are tables with a row
per level, written once and joined to the rows. Spark broadcasts such a table
where its measured size allows and shuffles it otherwise, so a column may have
any number of levels.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabwright.functions.columns import category_text, q, to_number
from tabwright.operators.quantiles import exact_quantiles
from tabwright.session import materialize

MAX_LEVELS = 100_000


def fit_impute(df: DataFrame, spec: dict[str, str]) -> dict[str, object]:
    """Fill value per column: ``median``, ``mean``, ``most_frequent`` (ties to the smallest),
    ``constant`` (0 for numbers) or ``missing`` (the text ``missing``)."""
    aggs, medians = [], {}
    for i, (c, how) in enumerate(spec.items()):
        dt = df.schema[c].dataType
        if how == "missing":
            aggs.append(F.lit("missing").alias(f"f{i}"))
            continue
        if how == "most_frequent":
            x = category_text(q(c), dt) if dt.simpleString() in ("string", "boolean") else to_number(q(c), dt)
            aggs.append(F.mode(x, True).alias(f"f{i}"))
            continue
        x = to_number(q(c), dt)
        if how == "median":
            medians[c] = x
        elif how == "mean":
            aggs.append(F.avg(x).alias(f"f{i}"))
        elif how == "constant":
            aggs.append(F.lit(0.0).alias(f"f{i}"))
        else:
            raise ValueError(f"unknown imputation {how!r}")
    r = df.agg(*aggs).first() if aggs else None
    middle = exact_quantiles(df, medians, (0.5,))
    return {c: middle[c][0] if c in middle else r[f"f{i}"] for i, c in enumerate(spec)}


def apply_impute(df: DataFrame, fills: dict[str, object], keep: list[str]) -> DataFrame:
    cols = []
    for c, v in fills.items():
        dt = df.schema[c].dataType
        if isinstance(v, str):
            cols.append(F.coalesce(category_text(q(c), dt), F.lit(v)).alias(c))
        else:
            cols.append(F.coalesce(to_number(q(c), dt), F.lit(v).cast("double")).alias(c))
    return df.select(*[q(k) for k in keep], *cols)


def fit_null_presence(df: DataFrame, cols: list[str]) -> list[str]:
    """Columns that had at least one NULL in training (these get indicators)."""
    r = df.agg(*[F.count_if(q(c).isNull()).alias(f"z{i}") for i, c in enumerate(cols)]).first()
    return [c for i, c in enumerate(cols) if int(r[f"z{i}"]) > 0]


def apply_indicators(df: DataFrame, cols: list[str], keep: list[str]) -> DataFrame:
    return df.select(*[q(k) for k in keep], *[q(c).isNull().cast("double").alias(f"{c}_missing") for c in cols])


def fit_levels(df: DataFrame, cols: list[str]) -> dict[str, list[str]]:
    """Sorted distinct non-null text values per column (code-point order).

    Levels are found by a distributed distinct and collected under a limit
    that bounds their number.
    """
    long = (df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("c"),
                                                    category_text(q(c), df.schema[c].dataType).alias("v"))
                                          for c in cols])).alias("kv"))
            .select("kv.c", "kv.v").filter(F.col("v").isNotNull()).distinct())
    bound = MAX_LEVELS * len(cols)
    found = long.limit(bound + 1).collect()  # the limit proves the size before anything large moves
    out = {c: [] for c in cols}
    for r in found:
        out[r["c"]].append(r["v"])
    if len(found) > bound or any(len(v) > MAX_LEVELS for v in out.values()):
        raise ValueError("too many levels to hold as literals")
    return {c: sorted(v) for c, v in out.items()}


def onehot(df: DataFrame, levels: dict[str, list[str]], keep: list[str]) -> DataFrame:
    """One 0/1 column ``<column>_<level>`` per level; NULL and unseen levels give all zeros."""
    cols = []
    for c, lv in levels.items():
        x = category_text(q(c), df.schema[c].dataType)
        cols += [F.coalesce((x == F.lit(v)).cast("double"), F.lit(0.0)).alias(f"{c}_{v}") for v in lv]
    return df.select(*[q(k) for k in keep], *cols)


def _with_level(df: DataFrame, col: str, table: DataFrame, name: str) -> DataFrame:
    """``df`` with the ``value`` of its level as column ``name``; NULL where the table lacks the level."""
    known = table.select(F.col("level").alias("__level"), F.col("value").alias(name))
    return df.join(known, category_text(q(col), df.schema[col].dataType).eqNullSafe(F.col("__level")), "left").drop("__level")


def fit_ordinal(df: DataFrame, col: str) -> DataFrame:
    """Level and value, its zero-based position among the sorted non-null levels (code-point order)."""
    levels = df.select(category_text(q(col), df.schema[col].dataType).alias("level")).filter("level IS NOT NULL").distinct()
    # each part holds one range of levels, so a position is the one in the part plus all levels in earlier parts
    ranges = materialize(levels.repartitionByRange("level").withColumn("part", F.spark_partition_id()))
    before, starts = 0, []
    for r in ranges.groupBy("part").count().orderBy("part").collect():
        starts.append((r["part"], before))
        before += r["count"]
    start = df.sparkSession.createDataFrame(starts, "part int, start long")
    place = F.row_number().over(Window.partitionBy("part").orderBy("level"))
    return materialize(ranges.withColumn("place", place).join(start, "part")
                       .select("level", (F.col("start") + F.col("place") - 1).cast("double").alias("value")))


def ordinal(df: DataFrame, codes: dict[str, DataFrame], keep: list[str], suffix: str = "_code") -> DataFrame:
    """Positions from ``fit_ordinal`` per column; unseen levels give -1, NULL stays NULL."""
    out = df
    for i, (c, table) in enumerate(codes.items()):
        out = _with_level(out, c, table, f"__code_{i}")
    return out.select(*[q(k) for k in keep], *[
        F.when(category_text(q(c), df.schema[c].dataType).isNotNull(), F.coalesce(f"__code_{i}", F.lit(-1.0))).alias(f"{c}{suffix}")
        for i, c in enumerate(codes)])


def fit_target_encoding(df: DataFrame, col: str, y: Column) -> tuple[DataFrame, float | None]:
    """Smoothed mean of ``y`` per level (level, value) and over all rows; NULL is a level of its own.

    lam = n_c * v / (n_c * v + var_c) with population variances; lam = 1 when
    that denominator is 0. The mean is null for an empty table.
    """
    n, s, ss = F.col("n"), F.col("s"), F.col("ss")
    stats = materialize(df.select(category_text(q(col), df.schema[col].dataType).alias("level"), y.cast("double").alias("y"))
                        .groupBy("level").agg(F.count(F.lit(1)).alias("n"), F.sum("y").alias("s"), F.sum(F.col("y") * F.col("y")).alias("ss")))
    rows, total, squares = stats.agg(F.sum("n"), F.sum("s"), F.sum("ss")).first()
    if not rows:
        return stats.select("level", F.lit(None).cast("double").alias("value")), None
    m = total / rows
    v = max(squares / rows - m * m, 0.0)
    spread = n * F.lit(v) + F.greatest(ss / n - (s / n) * (s / n), F.lit(0.0))
    lam = F.when(spread == 0, 1.0).otherwise(n * F.lit(v) / F.when(spread != 0, spread))
    return stats.select("level", (lam * s / n + (1 - lam) * F.lit(m)).alias("value")), m


def apply_target_encoding(df: DataFrame, col: str, table: DataFrame, m: float | None, keep: list[str], name: str) -> DataFrame:
    """``keep`` and the encoding of ``col`` as ``name``; levels that training lacks, NULL too, get ``m``."""
    return _with_level(df, col, table, "__encoded").select(
        *[q(k) for k in keep], F.coalesce("__encoded", F.lit(m).cast("double")).alias(name))


def fit_scaler(df: DataFrame, cols: list[str], kind: str) -> dict[str, tuple[float, float]]:
    """(shift, divisor) per column; a zero spread gives divisor 1."""
    if kind == "Robust":
        quartiles = exact_quantiles(df, {c: to_number(q(c), df.schema[c].dataType) for c in cols}, (0.25, 0.5, 0.75))
        return {c: (med, (q3 - q1) if q3 != q1 else 1.0) for c, (q1, med, q3) in quartiles.items()}
    aggs = []
    for i, c in enumerate(cols):
        x = to_number(q(c), df.schema[c].dataType)
        if kind == "Standard":
            aggs += [F.avg(x).alias(f"a{i}"), F.stddev_pop(x).alias(f"b{i}")]
        elif kind == "MinMax":
            aggs += [F.min(x).alias(f"a{i}"), F.max(x).alias(f"b{i}")]
        elif kind == "MaxAbs":
            aggs += [F.max(F.abs(x)).alias(f"a{i}")]
        else:
            raise ValueError(f"unknown scaler {kind!r}")
    r = df.agg(*aggs).first()
    out = {}
    for i, c in enumerate(cols):
        if kind == "Standard":
            out[c] = (r[f"a{i}"], r[f"b{i}"] or 1.0)
        elif kind == "MinMax":
            lo, hi = r[f"a{i}"], r[f"b{i}"]
            out[c] = (lo, (hi - lo) if hi != lo else 1.0)
        else:
            mx = r[f"a{i}"]
            out[c] = (0.0, mx if mx else 1.0)
    return out


def apply_scaler(df: DataFrame, params: dict[str, tuple[float, float]], keep: list[str]) -> DataFrame:
    cols = [((to_number(q(c), df.schema[c].dataType) - F.lit(a)) / F.lit(b)).alias(c) for c, (a, b) in params.items()]
    return df.select(*[q(k) for k in keep], *cols)
