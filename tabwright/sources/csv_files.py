"""CSV files on shared storage, read with a sniffed dialect.

All lines decide on the charset and the header on the delimiter; the files
are then read by Spark's CSV source in parallel, with the missing-value
tokens turned into NULL and the header names cleaned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.sources.uploads import NULL_TOKENS, clean_headers, sniff_delimiter


def sniff(spark: SparkSession, path: str, encoding: str | None = None) -> tuple[str, str, list[str]]:
    """(charset, delimiter, raw header fields); files in which any line is not valid UTF-8 count as Windows-1256."""
    chosen = encoding
    if chosen is None:
        foreign = spark.read.text(path).filter(~F.is_valid_utf8("value"))
        chosen = "UTF-8" if foreign.isEmpty() else "windows-1256"
    first = [r[0] for r in spark.read.option("encoding", chosen).csv(path, sep="\u0001", quote="\u0000")
             .limit(1).collect()]
    header = (first[0] or "").lstrip("\ufeff").rstrip("\r") if first else ""
    delim = sniff_delimiter(header)
    from tabwright.sources.uploads import split_fields
    return chosen, delim, split_fields(header, delim) if header else []


def read_csv(spark: SparkSession, path: str, encoding: str | None = None) -> DataFrame:
    """Read CSV file(s) at ``path``: sniffed charset and delimiter, inferred types, clean headers."""
    spark.conf.set("spark.sql.legacy.javaCharsets", "true")
    charset, delim, raw = sniff(spark, path, encoding)
    df = (spark.read.option("header", True).option("encoding", charset).option("sep", delim)
          .option("quote", '"').option("escape", '"').option("inferSchema", False).csv(path))
    names = clean_headers([n.lstrip("\ufeff") for n in raw]) if raw else clean_headers(df.columns)
    df = df.toDF(*[f"_c{i}" for i in range(len(df.columns))])
    nulls = F.array(*[F.lit(t) for t in NULL_TOKENS])
    cols = []
    for i, name in enumerate(names):
        c = F.col(f"_c{i}")
        cols.append(F.when(F.array_contains(nulls, F.coalesce(c, F.lit(""))), None).otherwise(c).alias(name))
    typed = df.select(*cols)
    return _infer_types(typed)


def _infer_types(df: DataFrame) -> DataFrame:
    """long, then double, else text per column, from one aggregate over all cells."""
    from tabwright.sources.uploads import DOUBLE_TEXT, LONG_TEXT
    aggs = []
    for i, c in enumerate(df.columns):
        x = F.col(f"`{c}`")
        aggs += [F.bool_and(F.when(x.isNotNull(), x.rlike(LONG_TEXT) & x.try_cast("long").isNotNull())).alias(f"l{i}"),
                 F.bool_and(F.when(x.isNotNull(), x.rlike(DOUBLE_TEXT))).alias(f"d{i}")]
    r = df.agg(*aggs).first()
    out = []
    for i, c in enumerate(df.columns):
        x = F.col(f"`{c}`")
        if r[f"l{i}"]:
            out.append(x.try_cast("long").alias(c))
        elif r[f"d{i}"]:
            out.append(x.try_cast("double").alias(c))
        else:
            out.append(x)
    return df.select(*out)
