"""What to mend in a table before modelling it.

Facts about the table and each of its columns are gathered into one small
frame. Findings are SQL conditions over those facts, so a new one is a new
line in ``FINDINGS``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwright.functions.columns import is_integer_type, is_numeric_type
from tabwright.operators import outliers, profile
from tabwright.operators.clean import useless_reason

FACTS = ("name string, role string, type string, rows long, missing long, levels long, repeated long, looks_id boolean, "
         "skew double, outliers long, twin string, twin_r double, rarest double")

#: finding, how much it matters (3: results are wrong without a remedy, 1: worth knowing), condition, figure, remedy
FINDINGS = (
    ("repeated rows", 3, "role = 'table' AND repeated > 0", "repeated / rows", "drop_duplicate_rows"),
    ("few rows", 3, "role = 'table' AND rows < 100", "rows", "judge models by cross-validation"),
    ("many rows", 1, "role = 'table' AND rows > 20000", "rows", "compare models on a cap_rows sample first"),
    ("one value", 3, "role != 'table' AND levels <= 1", "levels", "leave the column out"),
    ("one value for each row", 3, "role = 'feature' AND levels > 1 AND looks_id", "levels", "leave the column out"),
    ("mostly or often missing", 2, "role != 'table' AND missing > 0.2 * rows", "missing / rows", "impute with an indicator"),
    ("many levels", 2, "role = 'feature' AND NOT looks_id AND type = 'text' AND levels > 50", "levels", "target_encode"),
    ("numbers that may be codes", 1, "role = 'feature' AND NOT looks_id AND type = 'integer' AND levels BETWEEN 3 AND 6 AND rows > 50",
     "levels", "override_kinds"),
    ("long tail", 1, "abs(skew) > 2", "skew", "scale_robust"),
    ("outliers", 2, "outliers > 0", "outliers / rows", "outlier_clip"),
    ("nearly the same as another column", 2, "abs(twin_r) > 0.9", "twin_r", "leave one of the two out"),
    ("rare class", 3, "role = 'target' AND rarest < 0.2", "rarest", "class_weights"),
)


def table_facts(df: DataFrame, target: str | None = None) -> DataFrame:
    """One row for the table and one for each column; figures that do not apply are null."""
    rows, counts = profile.column_stats(df)
    numbers = [f.name for f in df.schema.fields if is_numeric_type(f.dataType)]
    skews = profile.skew_stats(df, numbers)
    _, beyond = outliers.count_outliers(df, outliers.fit_iqr(df, numbers)) if numbers else (0, {})
    twins: dict[str, tuple[str, float]] = {}
    for a, b, r, _ in profile.correlation_pairs(df, numbers, ordered=False) if len(numbers) > 1 else []:
        if r is not None and abs(r) > abs(twins.get(b, ("", 0.0))[1]):
            twins[b] = (a, r)
    rarest = None
    if target in counts and (target not in numbers or counts[target][1] <= 15):
        classes = [n for _, n in profile.class_counts(df, target)]
        rarest = min(classes) / sum(classes) if len(classes) > 1 else None
    facts = [(None, "table", None, rows, None, None, rows - df.distinct().count(), None, None, None, None, None, None)]
    for f in df.schema.fields:
        missing, levels = counts[f.name]
        kind = "integer" if is_integer_type(f.dataType) else "number" if f.name in numbers else "text"
        facts.append((f.name, "target" if f.name == target else "feature", kind, rows, missing, levels, None,
                      useless_reason(f.dataType, rows - missing, levels) == "id", skews.get(f.name, (0, None))[1],
                      beyond.get(f.name), *twins.get(f.name, (None, None)), rarest if f.name == target else None))
    return df.sparkSession.createDataFrame(facts, FACTS)


def advise(df: DataFrame, target: str | None = None) -> DataFrame:
    """Findings about ``df``, the weightiest first: ``weight, finding, name, figure, other, remedy``.

    ``name`` is the column (null: the whole table) and ``other`` the column it resembles.
    A table without findings gives a single row that says so.
    """
    found = [F.when(F.expr(condition), F.struct(
        F.lit(weight).alias("weight"), F.lit(finding).alias("finding"), "name",
        F.expr(f"CAST({figure} AS DOUBLE)").alias("figure"), F.when(F.lit("twin" in figure), F.col("twin")).alias("other"),
        F.lit(remedy).alias("remedy"))) for finding, weight, condition, figure, remedy in FINDINGS]
    findings = table_facts(df, target).select(F.inline(F.array_compact(F.array(*found))))
    if findings.isEmpty():
        return df.sparkSession.createDataFrame(
            [(0, "nothing to mend", None, None, None, None)],
            "weight int, finding string, name string, figure double, other string, remedy string")
    return findings.orderBy(F.desc("weight"), "finding", F.desc(F.abs("figure")), "name")
