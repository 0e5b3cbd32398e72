"""Row choice: exact stratified splits, folds, caps and class weights.

Rows are ordered by a salted hash of their key, so choices repeat for the
same input however it is partitioned. Exact per-class sizes need each row's
rank inside its class. A window over a whole class would put that class in
one task, so ranks are computed inside (class, hash bucket) groups and
shifted by the sizes of the earlier buckets, which a small aggregate gives.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabwright.functions.columns import category_text, q, row_hash

ROWS_PER_BUCKET = 200_000


def _bucket_bits(n: int) -> int:
    return max(0, min(20, math.ceil(math.log2(max(1, n / ROWS_PER_BUCKET)))))


def rank_within(df: DataFrame, group: str | None, key_cols: list[str], salt: str) -> tuple[DataFrame, dict]:
    """Add ``__h`` (salted hash) and ``__rank`` (0-based rank by hash within group).

    Returns the frame and the group sizes. Ties on the hash fall back to the
    key columns, so ranks are a total order.
    """
    g = F.col(group) if group else F.lit("")
    df = df.withColumn("__h", row_hash(salt, key_cols)).withColumn("__g", g.cast("string"))
    sizes = {r["__g"]: int(r["n"]) for r in df.groupBy("__g").agg(F.count(F.lit(1)).alias("n")).collect()}
    bits = _bucket_bits(max(sizes.values()) if sizes else 0)
    df = df.withColumn("__b", F.shiftright(F.col("__h"), 63 - bits) if bits else F.lit(0).cast("long"))
    w = Window.partitionBy("__g", "__b").orderBy("__h", *[q(c) for c in key_cols])
    ranked = df.withColumn("__rn", F.row_number().over(w) - 1)
    if bits == 0:
        return ranked.withColumnRenamed("__rn", "__rank").drop("__b"), sizes
    counts = df.groupBy("__g", "__b").agg(F.count(F.lit(1)).alias("__c"))
    wo = Window.partitionBy("__g").orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("__off", F.coalesce(F.sum("__c").over(wo), F.lit(0))).drop("__c")
    offsets = offsets.withColumnsRenamed({"__g": "__og", "__b": "__ob"})
    # null is a class too, so classes are matched null-safely
    out = (ranked.join(offsets, F.col("__g").eqNullSafe(F.col("__og")) & (F.col("__b") == F.col("__ob")))
           .drop("__og", "__ob"))
    return out.withColumn("__rank", F.col("__off") + F.col("__rn")).drop("__b", "__off", "__rn"), sizes


def quotas(sizes: dict[str, int], frac: float) -> dict[str, int]:
    """Per-group test counts summing to ceil(frac * n), each within 1 of frac * n_g.

    Largest remainder; ties go to the group that sorts first.
    """
    n = sum(sizes.values())
    total = math.ceil(frac * n - 1e-9)
    base = {g: math.floor(frac * s) for g, s in sizes.items()}
    rest = total - sum(base.values())
    order = sorted(sizes, key=lambda g: (-(frac * sizes[g] - base[g]), g is None, g or ""))
    for g in order[:max(0, rest)]:
        base[g] += 1
    return base


def train_test_split(df: DataFrame, key_cols: list[str], stratify: str | None = None,
                     test_frac: float = 0.2, salt: str = "split") -> DataFrame:
    """Add ``part`` = train/test; test has ceil(test_frac * n) rows.

    Stratified by ``stratify`` when every class has at least 2 rows.
    """
    grp = None
    if stratify is not None:
        df = df.withColumn("__strat", category_text(q(stratify), df.schema[stratify].dataType))
        grp = "__strat"
    ranked, sizes = rank_within(df, grp, key_cols, salt)
    if grp is not None and sizes and min(sizes.values()) < 2:
        ranked, sizes = rank_within(df, None, key_cols, salt)
    qt = quotas(sizes, test_frac)
    cond = F.lit(False)
    for g, k in qt.items():
        cond = cond | (F.col("__g").eqNullSafe(F.lit(g)) & (F.col("__rank") < F.lit(k)))
    out = ranked.withColumn("part", F.when(cond, F.lit("test")).otherwise(F.lit("train")))
    return out.drop("__h", "__g", "__rank", "__strat")


def fold_count(class_sizes: list[int], max_folds: int = 5) -> int:
    return max(2, min(max_folds, min(class_sizes))) if class_sizes else max_folds


def assign_folds(df: DataFrame, key_cols: list[str], stratify: str | None = None, k: int | None = None,
                 salt: str = "folds") -> tuple[DataFrame, int]:
    """Add ``fold`` in 0..k-1; each fold holds within 1 of n_c / k rows of each class."""
    grp = None
    if stratify is not None:
        df = df.withColumn("__strat", category_text(q(stratify), df.schema[stratify].dataType))
        grp = "__strat"
    ranked, sizes = rank_within(df, grp, key_cols, salt)
    if k is None:
        k = fold_count(list(sizes.values())) if grp else 5
    out = ranked.withColumn("fold", (F.col("__rank") % F.lit(k)).cast("int"))
    return out.drop("__h", "__g", "__rank", "__strat"), k


def cap_rows(df: DataFrame, key_cols: list[str], max_rows: int, salt: str = "cap") -> DataFrame:
    """Exactly ``max_rows`` distinct rows chosen by hash, or all rows if fewer."""
    ranked, sizes = rank_within(df, None, key_cols, salt)
    if sum(sizes.values()) <= max_rows:
        return ranked.drop("__h", "__g", "__rank")
    return ranked.filter(F.col("__rank") < F.lit(max_rows)).drop("__h", "__g", "__rank")


def balanced_weights(counts: list[tuple[str, int]]) -> dict[str, float]:
    """n / (k * n_c) per class."""
    n = sum(c for _, c in counts)
    k = len(counts)
    return {cls: n / (k * c) for cls, c in counts}
