"""Feature preparation jobs: settings, imputers, encoders, scalers, layout, labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.functions.columns import category_text, is_numeric_type, q
from tabwright.operators import clean as C
from tabwright.operators import encoders as E
from tabwright.operators import prep as PR
from tabwright.operators.drift import column_drift
from tabwright.plans.cleaning import user_overrides
from tabwright.plans.common import APPLICATION_FEATURES, cleaned_applications
from tabwright.sources.tables import read_table

TARGET = "defaulted"
SCALED = ["age", "annual_income", "debt_ratio", "term_months"]


def _default_features(df: DataFrame) -> list[str]:
    return [r["column"] for r in C.select_features(df, TARGET) if r["included"]]


def auto_prep_config(spark: SparkSession, base: str) -> DataFrame:
    """Automatic per-column settings for the default features of the cleaned table."""
    df = cleaned_applications(spark, base).table
    cfg = PR.auto_config(df, _default_features(df), supervised=True)
    return spark.createDataFrame([p.row() for p in cfg], PR.CONFIG_SCHEMA)


def manual_prep_config(spark: SparkSession, base: str) -> DataFrame:
    """The automatic settings with the user's stored overrides merged in."""
    df = cleaned_applications(spark, base).table
    cfg = PR.auto_config(df, _default_features(df), supervised=True)
    merged = PR.manual_config(cfg, user_overrides(spark, base, "applications"), supervised=True)
    return spark.createDataFrame([p.row() for p in merged], PR.CONFIG_SCHEMA)


def _train_and_new(spark: SparkSession, base: str, columns: list[str]) -> tuple[DataFrame, DataFrame]:
    """The cleaned training rows and the new ones, of which only ``columns`` are read."""
    return cleaned_applications(spark, base, columns=columns).table, read_table(spark, base, "new_applications")


def impute_numeric(spark: SparkSession, base: str) -> DataFrame:
    """Median, mean, most frequent and zero fills learned on the cleaned table, applied to new rows."""
    spec = {"age": "median", "annual_income": "mean", "n_dependents": "most_frequent", "debt_ratio": "constant"}
    train, new = _train_and_new(spark, base, list(spec))
    fills = E.fit_impute(train, spec)
    return E.apply_impute(new, {c: float(v) for c, v in fills.items()}, ["application_id"])


def impute_categorical(spark: SparkSession, base: str) -> DataFrame:
    """'missing' for employment, training mode for channel and employer_sector, on new rows."""
    spec = {"employment": "missing", "channel": "most_frequent", "employer_sector": "most_frequent"}
    train, new = _train_and_new(spark, base, list(spec))
    fills = E.fit_impute(train, spec)
    return E.apply_impute(new, fills, ["application_id"])


def missing_indicators(spark: SparkSession, base: str) -> DataFrame:
    """0/1 missing flags on new rows for the columns that had NULLs in training."""
    looked_at = ["age", "annual_income", "debt_ratio", "n_dependents", "term_months"]
    train, new = _train_and_new(spark, base, looked_at)
    cols = E.fit_null_presence(train, looked_at)
    return E.apply_indicators(new, cols, ["application_id"])


def onehot_encode(spark: SparkSession, base: str) -> DataFrame:
    """employment and home_owner one-hot columns from training levels, on new rows."""
    train, new = _train_and_new(spark, base, ["employment", "home_owner"])
    return E.onehot(new, E.fit_levels(train, ["employment", "home_owner"]), ["application_id"])


def ordinal_encode(spark: SparkSession, base: str) -> DataFrame:
    """employer_sector as its rank among training levels (unseen -1), on new rows."""
    train, new = _train_and_new(spark, base, ["employer_sector"])
    return E.ordinal(new, {"employer_sector": E.fit_ordinal(train, "employer_sector")}, ["application_id"])


def target_encode(spark: SparkSession, base: str) -> DataFrame:
    """employer_sector as its smoothed default rate learned on training, on new rows."""
    train, new = _train_and_new(spark, base, ["employer_sector"])
    y = (q(TARGET) == F.lit("yes")).cast("double")
    table, mean = E.fit_target_encoding(train, "employer_sector", y)
    return E.apply_target_encoding(new, "employer_sector", table, mean, ["application_id"], "employer_sector_te")


def _scaled(spark: SparkSession, base: str, kind: str) -> DataFrame:
    train, new = _train_and_new(spark, base, SCALED)
    return E.apply_scaler(new, E.fit_scaler(train, SCALED, kind), ["application_id"])


def scale_standard(spark: SparkSession, base: str) -> DataFrame:
    """(x - mean) / population sd with training statistics, on new rows."""
    return _scaled(spark, base, "Standard")


def scale_minmax(spark: SparkSession, base: str) -> DataFrame:
    """(x - min) / (max - min) with training statistics, unclipped, on new rows."""
    return _scaled(spark, base, "MinMax")


def scale_robust(spark: SparkSession, base: str) -> DataFrame:
    """(x - median) / IQR with training statistics, on new rows."""
    return _scaled(spark, base, "Robust")


def scale_maxabs(spark: SparkSession, base: str) -> DataFrame:
    """x / max |x| with training statistics, on new rows."""
    return _scaled(spark, base, "MaxAbs")


def prepare_matrix(spark: SparkSession, base: str) -> DataFrame:
    """Layout of the prepared matrix for the model features: position, name, source, role, width."""
    df = cleaned_applications(spark, base, columns=APPLICATION_FEATURES).table
    cfg = PR.auto_config(df, APPLICATION_FEATURES, supervised=True)
    classes = sorted(r[0] for r in df.select(category_text(q(TARGET), df.schema[TARGET].dataType))
                     .distinct().collect() if r[0] is not None)
    model = PR.fit_prep(df, cfg, TARGET, "binary", classes, ["application_id", "received_at"], fit_scale=False)
    return spark.createDataFrame(model.layout(), "position int, name string, source string, role string, width int")


def scoring_drift_report(spark: SparkSession, base: str) -> DataFrame:
    """Where new applications differ from the training rows: missing values, shifts and unknown levels per model feature."""
    before = cleaned_applications(spark, base, columns=APPLICATION_FEATURES).table
    now = C.drop_duplicate_rows(read_table(spark, base, "new_applications"))
    used = [c for c in APPLICATION_FEATURES if c in before.columns]
    numeric = [c for c in used if is_numeric_type(before.schema[c].dataType)]
    return column_drift(before, now, numeric, [c for c in used if c not in numeric])


def encode_label(spark: SparkSession, base: str) -> DataFrame:
    """Class text to zero-based index (code-point order) for defaulted and grade."""
    rows = []
    for target, table in (("defaulted", "applications"), ("grade", "measurements")):
        df = read_table(spark, base, table)
        vals = sorted(r[0] for r in df.select(category_text(q(target), df.schema[target].dataType).alias("c"))
                      .filter(F.col("c").isNotNull()).distinct().collect())
        rows += [(target, v, i) for i, v in enumerate(vals)]
    return spark.createDataFrame(rows, "target string, class string, index int")
