"""Inputs shared by the query plans: tables, keys, cleaned tables, features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.functions.columns import q
from tabwright.operators.clean import CleanConfig, CleanResult, clean_table, drop_duplicate_rows
from tabwright.sources.tables import read_table

APPLICATION_KEY = ["application_id", "received_at"]
MEASUREMENT_KEY = ["sample_id"]
MAIN_NUMERIC = ["age", "annual_income", "debt_ratio", "loan_amount"]
# The default feature list of the application models.
APPLICATION_FEATURES = ["branch_code", "channel", "age", "annual_income", "credit_score_txt", "employment",
                        "employer_sector", "home_owner", "n_dependents", "debt_ratio", "term_months"]
READINGS = [f"f{i:02d}" for i in range(1, 11)]


def applications(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "applications")


def cleaned_applications(spark: SparkSession, base: str, target: str = "defaulted", task: str = "classification",
                         columns: list[str] | None = None, stored: bool = True) -> CleanResult:
    """The application table cleaned with default settings for ``target``.

    With ``columns`` only these, the key and the target are read, shuffled and
    kept: rows with the same key are copies, so fewer columns find the same
    repeats. ``stored=False`` writes nothing, for jobs that read the rows once.
    """
    df = applications(spark, base)
    if columns is not None:
        df = df.select(*[q(c) for c in dict.fromkeys([*APPLICATION_KEY, *columns, target])])
    return clean_table(df, target, CleanConfig(task=task), materialize=stored)


def measurements_dedup(spark: SparkSession, base: str) -> DataFrame:
    """Measurements with exact repeated rows removed."""
    return drop_duplicate_rows(read_table(spark, base, "measurements"))


def complete_readings(df: DataFrame) -> DataFrame:
    cond = F.lit(True)
    for c in READINGS:
        cond = cond & q(c).isNotNull()
    return df.filter(cond)


def standardized(df: DataFrame, cols: list[str], keep: list[str]) -> DataFrame:
    """Columns standardised by population mean and sd of ``df`` (one aggregate)."""
    aggs = []
    for i, c in enumerate(cols):
        aggs += [F.avg(q(c)).alias(f"m{i}"), F.stddev_pop(q(c)).alias(f"s{i}")]
    r = df.agg(*aggs).first()
    exprs = []
    for i, c in enumerate(cols):
        sd = r[f"s{i}"] or 1.0
        exprs.append(((q(c) - F.lit(r[f"m{i}"])) / F.lit(sd)).alias(c))
    return df.select(*[q(k) for k in keep], *exprs)
