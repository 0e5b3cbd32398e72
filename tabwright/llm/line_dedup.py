"""Removing lines that many sites share: menus, notices and other boilerplate.

For every different line (by hash, white space at its ends left out) Spark
merges HyperLogLog sketches of the sites it stands on. Lines whose estimate is
clearly above or below the limit are settled; those within the sketch's error
of it get an exact count of their sites. Lines that reach the limit are removed from all texts.

Blank lines are never boilerplate. Null texts stay null, a null site counts as
no site, and rows with equal texts are cleaned alike. All columns are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tabwright.session import materialize

#: A line on so many different sites is boilerplate.
MIN_SITES = 10
#: Size of the sketches (log2 of their registers) and three times their relative error.
SKETCH_BITS = 12
SKETCH_ERROR = 0.05


def _lines(docs: DataFrame, text: str) -> DataFrame:
    line = F.trim(F.col("line"), F.lit(" \t\v\f\r"))
    return (docs.select("*", F.posexplode(F.split(text, "\n")).alias("at", "line"))
            .select("*", F.xxhash64(line).alias("hash")).where(line != "").drop("line", text))


def shared_lines(docs: DataFrame, *, text: str = "text", site: str = "source", min_sites: int = MIN_SITES) -> DataFrame:
    """Hashes of the lines that stand on at least ``min_sites`` sites."""
    lines = _lines(docs.select(F.col(text).alias("text"), F.col(site).alias("site")).where(F.col(site).isNotNull()), "text")
    spread = lines.groupBy("hash").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(SKETCH_BITS))).alias("sites"))
    margin = max(1.0, SKETCH_ERROR * min_sites)
    spread = materialize(spread.where(F.col("sites") >= min_sites - margin))
    unsure = spread.where(F.col("sites") <= min_sites + margin).select("hash")
    exact = (lines.join(unsure, "hash", "left_semi").groupBy("hash", "site").agg(F.lit(1).alias("one"))
             .groupBy("hash").agg(F.count("*").alias("sites")).where(F.col("sites") >= min_sites))
    return spread.where(F.col("sites") > min_sites + margin).select("hash").union(exact.select("hash"))


def remove_shared_lines(docs: DataFrame, *, text: str = "text", site: str = "source", min_sites: int = MIN_SITES,
                        removed: str = "n_removed") -> DataFrame:
    """``docs`` without the lines that ``min_sites`` sites share; ``removed`` counts them (replacing such a column)."""
    known = [F.xxhash64(text).alias("#a"), F.xxhash64(F.lit(1), F.col(text)).alias("#b")]
    shared = shared_lines(docs, text=text, site=site, min_sites=min_sites)
    gone = (_lines(docs.select(*known, F.col(text).alias("text")), "text").join(shared, "hash")
            .groupBy("#a", "#b").agg(F.collect_set("at").alias("#gone")))
    found = docs.drop(removed).select("*", *known).join(gone, ["#a", "#b"], "left")
    rest = F.filter(F.split(text, "\n"), lambda line, at: ~F.array_contains("#gone", at))
    return found.select(*[F.when(F.col("#gone").isNull(), F.col(text)).otherwise(F.array_join(rest, "\n")).alias(c)
                          if c == text else F.col(c) for c in docs.columns if c != removed],
                        F.when(F.col("#gone").isNull(), 0).otherwise(F.size("#gone")).alias(removed))
