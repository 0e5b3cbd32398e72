"""Cleaning jobs over the application table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.functions.columns import is_numeric_type, q
from tabwright.operators import clean as C
from tabwright.operators.profile import missing_pct
from tabwright.plans.common import APPLICATION_KEY, applications, cleaned_applications
from tabwright.session import work_path
from tabwright.sources.tables import read_table

TARGET = "defaulted"


def column_kinds(spark: SparkSession, base: str) -> DataFrame:
    """Kind (numeric or categorical) of every application column, from its type."""
    return C.column_kinds(spark, applications(spark, base))


def coerce_numeric_text(spark: SparkSession, base: str) -> DataFrame:
    """Parse rate of each text column and whether it becomes numeric (rate >= 0.9)."""
    st = C.coercion_stats(applications(spark, base))
    rows = [(s["column"], s["non_null"], s["parsed"], s["rate"], s["converted"]) for s in st]
    return spark.createDataFrame(rows, "column string, non_null bigint, parsed bigint, rate double, converted boolean")


def user_overrides(spark: SparkSession, base: str, dataset: str) -> list[dict]:
    """The user's stored per-column preparation choices for one dataset (a small table)."""
    ov = read_table(spark, base, "prep_overrides").filter(F.col("dataset") == dataset).orderBy("override_id")
    return [r.asDict() for r in ov.collect()]


def override_kinds(spark: SparkSession, base: str) -> DataFrame:
    """Apply the stored kind overrides; show the key and every column they convert."""
    df = applications(spark, base)
    present = set(df.columns)
    kinds = {o["column_name"]: o["kind"] for o in user_overrides(spark, base, "applications")
             if o["kind"] is not None and o["column_name"] in present}
    out = C.override_kinds(df, kinds)
    pos = {c: i for i, c in enumerate(df.columns)}
    to_num = sorted((c for c, k in kinds.items() if k == "numeric" and not is_numeric_type(df.schema[c].dataType)),
                    key=pos.get)
    to_cat = sorted((c for c, k in kinds.items() if k == "categorical"), key=pos.get, reverse=True)
    return out.select(*APPLICATION_KEY, *to_num, *to_cat)


def drop_duplicate_rows(spark: SparkSession, base: str) -> DataFrame:
    """Exact repeated rows removed; values (NaN included) unchanged."""
    return C.drop_duplicate_rows(read_table(spark, base, "applications", nan_as_null=False))


def drop_sparse_columns(spark: SparkSession, base: str, max_missing_pct: float = 60.0) -> DataFrame:
    """Missing share of each column after dedupe and whether it is dropped."""
    df = C.drop_duplicate_rows(applications(spark, base))
    nc = C.null_counts(df)
    rows = nc["rows"]
    dropped = set(C.sparse_columns(nc["nulls"], rows, max_missing_pct, TARGET))
    out = [(c, missing_pct(z, rows), c in dropped) for c, z in nc["nulls"].items()]
    return spark.createDataFrame(out, "column string, missing_pct double, dropped boolean")


def drop_missing_target(spark: SparkSession, base: str) -> DataFrame:
    """Rows whose classification target is present, repeats kept."""
    return C.drop_missing_target(applications(spark, base), TARGET).select(*APPLICATION_KEY, TARGET)


def detect_useless_columns(spark: SparkSession, base: str) -> DataFrame:
    """Identifier-like and constant columns of the deduplicated table."""
    df = C.drop_duplicate_rows(applications(spark, base))
    rows = [(r["column"], r["reason"], r["n_non_null"], r["n_distinct"]) for r in C.detect_useless_columns(df, TARGET)]
    return spark.createDataFrame(rows, "column string, reason string, n_non_null bigint, n_distinct bigint")


def select_features(spark: SparkSession, base: str) -> DataFrame:
    """Default feature choice on the cleaned table, with the reason for each exclusion."""
    cr = cleaned_applications(spark, base)
    rows = [(r["column"], r["position"], r["kind"], r["included"], r["reason"])
            for r in C.select_features(cr.table, TARGET)]
    return spark.createDataFrame(rows, "column string, position int, kind string, included boolean, reason string")


def drop_named_columns(spark: SparkSession, base: str,
                       names: tuple[str, ...] = ("notes", "Notes", "defaulted", "no_such_column")) -> DataFrame:
    """Columns left after dropping user-named ones (unknown names ignored, target kept)."""
    df = C.drop_named_columns(applications(spark, base), list(names), TARGET)
    return spark.createDataFrame([(c, i + 1) for i, c in enumerate(df.columns)], "column string, position int")


def clean_applications(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Clean with default settings; write the table, the audit and the before/after counts.

    Returns the audit: one row per change that happened.
    """
    cr = cleaned_applications(spark, base)
    out = out_dir or work_path(spark, "clean_applications")
    cr.table.write.mode("overwrite").parquet(f"{out}/table")
    audit = cr.audit_frame(spark)
    audit.write.mode("overwrite").parquet(f"{out}/audit")
    cr.summary_frame(spark).write.mode("overwrite").parquet(f"{out}/summary")
    return spark.read.parquet(f"{out}/audit")


def cleaned_key_frame(spark: SparkSession, base: str) -> DataFrame:
    return cleaned_applications(spark, base).table.select(*[q(c) for c in APPLICATION_KEY])
