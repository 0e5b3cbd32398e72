"""Column expressions shared by every operator.

All helpers return ``pyspark.sql.Column`` objects built from built-in
functions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A decimal number as text: optional sign, digits with an optional fraction
# (or a leading-dot fraction), optional exponent; white space around it is
# allowed. Thousands separators, underscores, hex and type suffixes are not.
DECIMAL_TEXT = r"^\s*([+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?)\s*$"

INTEGER_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
FLOAT_TYPES = (T.FloatType, T.DoubleType)
NUMERIC_TYPES = INTEGER_TYPES + FLOAT_TYPES + (T.DecimalType,)


def is_numeric_type(dt: T.DataType) -> bool:
    return isinstance(dt, NUMERIC_TYPES)


def is_integer_type(dt: T.DataType) -> bool:
    return isinstance(dt, INTEGER_TYPES)


def is_float_type(dt: T.DataType) -> bool:
    return isinstance(dt, FLOAT_TYPES)


def kind_of(dt: T.DataType) -> str:
    """``numeric`` for integer, floating and decimal types, else ``categorical``."""
    return "numeric" if is_numeric_type(dt) else "categorical"


def type_name(dt: T.DataType) -> str:
    """Spark SQL type name, e.g. ``bigint`` or ``timestamp``."""
    return dt.simpleString()


def q(name: str) -> Column:
    """Column reference that tolerates dots and spaces in the name."""
    return F.col("`" + name.replace("`", "``") + "`")


def nan_to_null(c: Column) -> Column:
    """NaN becomes SQL NULL; everything else is unchanged."""
    return F.nanvl(c, F.lit(None).cast("double"))


def normalize_missing(df: DataFrame) -> DataFrame:
    """Turn NaN into NULL in every float and double column, keeping order."""
    cols = []
    for f in df.schema.fields:
        if is_float_type(f.dataType):
            cols.append(nan_to_null(q(f.name)).cast(f.dataType).alias(f.name))
        else:
            cols.append(q(f.name))
    return df.select(*cols)


def parses_as_decimal(c: Column) -> Column:
    """True when text is a plain decimal number (see ``DECIMAL_TEXT``)."""
    return c.rlike(DECIMAL_TEXT)


def parse_decimal(c: Column) -> Column:
    """Text to double under ``DECIMAL_TEXT``; anything else becomes NULL."""
    return F.when(parses_as_decimal(c), F.regexp_extract(c, DECIMAL_TEXT, 1).cast("double"))


def to_number(c: Column, dt: T.DataType) -> Column:
    """Force a column of any type to double; unparseable text becomes NULL."""
    if is_numeric_type(dt):
        return c.cast("double")
    if isinstance(dt, T.BooleanType):
        return c.cast("double")
    if isinstance(dt, T.StringType):
        return parse_decimal(c)
    return F.lit(None).cast("double")


def category_text(c: Column, dt: T.DataType) -> Column:
    """Value as category text.

    Booleans read ``True``/``False``; whole numbers print without a fraction
    (``3.0`` gives ``3``); other numbers use Spark's shortest decimal form;
    NULL stays NULL.
    """
    if isinstance(dt, T.BooleanType):
        return F.when(c, F.lit("True")).when(~c, F.lit("False"))
    if is_integer_type(dt):
        return c.cast("long").cast("string")
    if is_numeric_type(dt):
        d = c.cast("double")
        whole = (d == F.floor(d)) & (F.abs(d) < F.lit(9.0e18))
        return F.when(whole, d.cast("long").cast("string")).otherwise(d.cast("string"))
    return c.cast("string")


def round_half_even(c: Column, places: int) -> Column:
    return F.bround(c, places)


def row_hash(salt: str, cols: list[str]) -> Column:
    """Non-negative 63-bit hash of the key columns, salted per use.

    Deterministic for a given row however the data is partitioned, so every
    row-choosing operator (splits, folds, caps, shuffles) is repeatable.
    """
    return F.xxhash64(F.lit(salt), *[q(c) for c in cols]).bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF))
