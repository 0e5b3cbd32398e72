"""Cleaning: type repair, duplicates, sparse columns, missing targets.

Each step is a DataFrame-to-DataFrame function. Steps that must look at the
data first (parse rates, null shares, distinct counts) do so with one
aggregate over all columns, never one job per column.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabwright.session import materialize as write_once
from tabwright.functions.columns import (
    category_text,
    is_integer_type,
    is_numeric_type,
    kind_of,
    parse_decimal,
    parses_as_decimal,
    q,
    to_number,
    type_name,
)

COERCE_RATE = 0.9
ID_MIN_VALUES = 20


def column_kinds(spark: SparkSession, df: DataFrame) -> DataFrame:
    """One row per column: name, 1-based position, Spark type name, kind."""
    rows = [(f.name, i + 1, type_name(f.dataType), kind_of(f.dataType))
            for i, f in enumerate(df.schema.fields)]
    schema = "column string, position int, data_type string, kind string"
    return spark.createDataFrame(rows, schema)


def numeric_columns(df: DataFrame, exclude: tuple[str, ...] = ()) -> list[str]:
    return [f.name for f in df.schema.fields if is_numeric_type(f.dataType) and f.name not in exclude]


def text_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


# ---------------------------------------------------------------- coercion

def coercion_stats(df: DataFrame, columns: list[str] | None = None) -> list[dict]:
    """Parse rate of each text column, in one aggregate.

    Returns dicts with column, non_null, parsed, rate and converted.
    """
    cols = columns if columns is not None else text_columns(df)
    if not cols:
        return []
    aggs = []
    for i, c in enumerate(cols):
        aggs.append(F.count(q(c)).alias(f"n{i}"))
        aggs.append(F.count(F.when(parses_as_decimal(q(c)), 1)).alias(f"p{i}"))
    r = df.agg(*aggs).first()
    out = []
    for i, c in enumerate(cols):
        nn, p = int(r[f"n{i}"]), int(r[f"p{i}"])
        rate = p / nn if nn else None
        out.append({"column": c, "non_null": nn, "parsed": p, "rate": rate,
                    "converted": bool(rate is not None and rate >= COERCE_RATE)})
    return out


def apply_numeric(df: DataFrame, columns: list[str]) -> DataFrame:
    """Turn the named text columns into doubles; failures become NULL."""
    conv = set(columns)
    return df.select(*[parse_decimal(q(f.name)).alias(f.name) if f.name in conv else q(f.name)
                       for f in df.schema.fields])


# ---------------------------------------------------------------- kinds

def override_kinds(df: DataFrame, overrides: dict[str, str]) -> DataFrame:
    """Force columns numeric, categorical or dropped.

    ``overrides`` maps an exact column name to ``auto``, ``numeric``,
    ``categorical`` or ``drop``; unknown names are ignored.
    """
    cols = []
    for f in df.schema.fields:
        kind = overrides.get(f.name, "auto")
        if kind == "drop":
            continue
        if kind == "numeric":
            cols.append(to_number(q(f.name), f.dataType).alias(f.name))
        elif kind == "categorical":
            cols.append(category_text(q(f.name), f.dataType).alias(f.name))
        else:
            cols.append(q(f.name))
    return df.select(*cols)


# ---------------------------------------------------------------- rows and columns

def drop_duplicate_rows(df: DataFrame) -> DataFrame:
    """Whole-row distinct; NULL equals NULL and NaN equals NaN.

    Spark's hash aggregate combines copies map-side before the shuffle, so
    a row repeated millions of times costs one shuffled record per task.
    """
    return df.dropDuplicates()


def drop_named_columns(df: DataFrame, names: list[str], target: str | None = None) -> DataFrame:
    """Drop columns named exactly; unknown names are ignored; never the target."""
    present = set(df.columns)
    drop = [n for n in names if n in present and n != target]
    return df.drop(*drop) if drop else df


def null_counts(df: DataFrame, extra: list | None = None) -> dict:
    """Row count and null count of every column, in one aggregate."""
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, c in enumerate(df.columns):
        aggs.append(F.count_if(q(c).isNull()).alias(f"z{i}"))
    aggs += extra or []
    r = df.agg(*aggs).first()
    return {"rows": int(r["__rows"]),
            "nulls": {c: int(r[f"z{i}"]) for i, c in enumerate(df.columns)},
            "row": r}


def sparse_columns(nulls: dict, rows: int, max_missing_pct: float, target: str | None) -> list[str]:
    """Columns whose missing share is strictly above the threshold (not the target)."""
    if max_missing_pct >= 100 or rows == 0:
        return []
    return [c for c, z in nulls.items() if c != target and 100.0 * z / rows > max_missing_pct]


def drop_missing_target(df: DataFrame, target: str, task: str = "classification") -> DataFrame:
    """Keep rows whose target is present; for regression also parseable."""
    dt = df.schema[target].dataType
    if task == "regression" and not is_numeric_type(dt):
        return df.filter(to_number(q(target), dt).isNotNull())
    return df.filter(q(target).isNotNull())


# ---------------------------------------------------------------- useless columns

def distinct_profile(df: DataFrame, columns: list[str] | None = None) -> dict[str, tuple[int, int]]:
    """Exact (non-null count, distinct non-null count) per column, one aggregate."""
    cols = columns if columns is not None else df.columns
    if not cols:
        return {}
    aggs = []
    for i, c in enumerate(cols):
        aggs.append(F.count(q(c)).alias(f"n{i}"))
        aggs.append(F.count_distinct(q(c)).alias(f"d{i}"))
    r = df.agg(*aggs).first()
    return {c: (int(r[f"n{i}"]), int(r[f"d{i}"])) for i, c in enumerate(cols)}


def useless_reason(dt: T.DataType, n_non_null: int, n_distinct: int) -> str | None:
    """``id`` for identifier-like columns, ``constant`` for at most one value."""
    id_type = (not is_numeric_type(dt)) or is_integer_type(dt)
    if n_non_null > ID_MIN_VALUES and n_distinct == n_non_null and id_type:
        return "id"
    if n_distinct <= 1:
        return "constant"
    return None


def detect_useless_columns(df: DataFrame, target: str | None = None) -> list[dict]:
    cols = [c for c in df.columns if c != target]
    prof = distinct_profile(df, cols)
    out = []
    for c in cols:
        nn, nd = prof[c]
        reason = useless_reason(df.schema[c].dataType, nn, nd)
        if reason:
            out.append({"column": c, "reason": reason, "n_non_null": nn, "n_distinct": nd})
    return out


def select_features(df: DataFrame, target: str, explicit: list[str] | None = None,
                    drop_kinds: dict[str, str] | None = None) -> list[dict]:
    """Candidate features with the reason each is left out (None = included)."""
    drop_kinds = drop_kinds or {}
    cands = [c for c in df.columns if c != target and drop_kinds.get(c) != "drop"]
    useless = {} if explicit is not None else {r["column"]: r["reason"]
                                               for r in detect_useless_columns(df.select(*[q(c) for c in cands]))}
    out = []
    for i, c in enumerate(df.columns):
        if c == target:
            continue
        if c not in cands:
            reason = "drop"
        elif explicit is not None:
            reason = None if c in explicit else "not_chosen"
        else:
            reason = useless.get(c)
        out.append({"column": c, "position": i + 1, "kind": kind_of(df.schema[c].dataType),
                    "included": reason is None, "reason": reason})
    return out


# ---------------------------------------------------------------- the whole cleaning pass

@dataclass(frozen=True)
class CleanConfig:
    fix_types: bool = True
    drop_dupes: bool = True
    drop_cols: tuple[str, ...] = ()
    max_missing_pct: float = 60.0
    task: str = "classification"
    outlier_method: str = "none"
    outlier_action: str = "clip"
    iqr_k: float = 1.5
    z_thr: float = 3.0
    outlier_cols: tuple[str, ...] | None = None


@dataclass
class CleanResult:
    table: DataFrame
    audit: list[tuple[str, str | None, int]]
    before: dict
    after: dict
    converted: list[str] = field(default_factory=list)
    dropped: list[str] = field(default_factory=list)

    def audit_frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.audit, "step string, column string, affected bigint")

    def summary_frame(self, spark: SparkSession) -> DataFrame:
        rows = [(stage, d["rows"], d["columns"], d["missing_cells"])
                for stage, d in (("before", self.before), ("after", self.after))]
        return spark.createDataFrame(rows, "stage string, rows bigint, columns bigint, missing_cells bigint")


def clean_table(df: DataFrame, target: str | None, cfg: CleanConfig = CleanConfig(),
                materialize: bool = True) -> CleanResult:
    """Coerce text numbers, drop repeats, drop named and sparse columns, drop missing targets.

    Input NaNs must already be NULL (``read_table`` does this). Three
    aggregates run: parse rates on the raw rows, then null counts on the
    deduplicated rows, which also yield the row and cell counts after the
    target filter. With ``materialize`` the deduplicated rows are
    checkpointed once to the shared checkpoint folder, so the dedupe shuffle
    runs once however many consumers follow.
    """
    audit: list[tuple[str, str | None, int]] = []
    text = text_columns(df) if cfg.fix_types else []
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, c in enumerate(df.columns):
        aggs.append(F.count_if(q(c).isNull()).alias(f"z{i}"))
    for i, c in enumerate(text):
        aggs.append(F.count(q(c)).alias(f"n{i}"))
        aggs.append(F.count(F.when(parses_as_decimal(q(c)), 1)).alias(f"p{i}"))
    r = df.agg(*aggs).first()
    before = {"rows": int(r["rows"]), "columns": len(df.columns),
              "missing_cells": sum(int(r[f"z{i}"]) for i in range(len(df.columns)))}
    converted = []
    for i, c in enumerate(text):
        nn, p = int(r[f"n{i}"]), int(r[f"p{i}"])
        if nn and p / nn >= COERCE_RATE:
            converted.append(c)
            audit.append(("coerce", c, nn - p))
    cur = apply_numeric(df, converted) if converted else df

    if cfg.drop_dupes:
        cur = drop_duplicate_rows(cur)
    if materialize:
        cur = write_once(cur)
    cur = drop_named_columns(cur, list(cfg.drop_cols), target)
    for c in cfg.drop_cols:
        if c in df.columns and c != target:
            audit.append(("drop_columns", c, 0))

    has_target = target is not None and target in cur.columns
    if has_target:
        if cfg.task == "regression" and not is_numeric_type(cur.schema[target].dataType):
            keep = to_number(q(target), cur.schema[target].dataType).isNotNull()
        else:
            keep = q(target).isNotNull()
    else:
        keep = F.lit(True)
    extra = [F.count_if(keep).alias("__kept")]
    for i, c in enumerate(cur.columns):
        extra.append(F.count_if(keep & q(c).isNull()).alias(f"k{i}"))
    nc = null_counts(cur, extra)
    rows_dedup = nc["rows"]
    if cfg.drop_dupes and rows_dedup != before["rows"]:
        audit.insert(len([a for a in audit if a[0] == "coerce"]),
                     ("dedupe", None, before["rows"] - rows_dedup))
    dropped = sparse_columns(nc["nulls"], rows_dedup, cfg.max_missing_pct, target)
    for c in dropped:
        audit.append(("drop_sparse", c, nc["nulls"][c]))
    if dropped:
        cur = cur.drop(*dropped)
    kept = int(nc["row"]["__kept"])
    if has_target:
        if kept != rows_dedup:
            audit.append(("drop_missing_target", None, rows_dedup - kept))
        cur = cur.filter(keep)
    after_missing = sum(int(nc["row"][f"k{i}"]) for i, c in enumerate(nc["nulls"]) if c not in dropped)
    if cfg.outlier_method != "none":
        from tabwright.operators.outliers import count_outliers, handle_outliers
        cols = [c for c in (cfg.outlier_cols or numeric_columns(cur, (target,) if target else ()))
                if c in cur.columns and c != target]
        if cols:
            handled, fences = handle_outliers(cur, cols, cfg.outlier_method, cfg.outlier_action, cfg.iqr_k, cfg.z_thr)
            if cfg.outlier_action == "remove":
                n_after = handled.count()
                if n_after != kept:
                    audit.append(("outliers", None, kept - n_after))
                kept = n_after
            else:
                _, counts = count_outliers(cur, fences)
                audit += [("outliers", c, n) for c, n in counts.items() if n]
            cur = handled
            after_missing = null_counts(cur)["nulls"]
            after_missing = sum(after_missing.values())
    after = {"rows": kept, "columns": len(cur.columns), "missing_cells": after_missing}
    return CleanResult(cur, audit, before, after, converted, dropped)
