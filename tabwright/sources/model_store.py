"""Saving and loading fitted pipelines, and the saved-model catalog.

A saved pipeline is a folder holding the fitted preparation (JSON text),
the MLlib model (its own writer) and the metadata record (JSON text). All
writes go through Spark, so the folder can live on any shared file system.
"""

from __future__ import annotations

import json
import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabwright.operators import prep as PR

NAME_JUNK = re.compile(r"[^\w-]+", re.UNICODE)


def clean_model_name(name: str) -> str:
    """Runs of characters other than letters, digits, '_' and '-' become one '_'; ends stripped."""
    return NAME_JUNK.sub("_", name).strip("_")


def prep_to_json(prep: PR.PreparedModel) -> str:
    return json.dumps(prep.to_dict())


def prep_from_json(text: str) -> PR.PreparedModel:
    d = json.loads(text)
    cfg = [PR.ColumnPrep(**c) for c in d["config"]]
    dtypes = {k: T._parse_datatype_string(v) for k, v in d["dtypes"].items()}
    outs = [PR.OutputColumn(**o) for o in d["outputs"]]
    scale = {k: tuple(v) for k, v in d["scale_params"].items()}
    return PR.PreparedModel(cfg, dtypes, d["fill"], d["indicators"], d["levels"], d["target_tables"],
                            d["target_classes"], scale, outs, d["key_cols"])


def write_text(spark: SparkSession, text: str, path: str) -> None:
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.mode("overwrite").text(path)


def read_text(spark: SparkSession, path: str) -> str:
    return "\n".join(r["value"] for r in spark.read.text(path).collect())


def save_pipeline(spark: SparkSession, path: str, prep: PR.PreparedModel, model, meta: dict,
                  classes: list[str] | None) -> None:
    """Write preparation, model, label coding and metadata under ``path`` (replacing it)."""
    write_text(spark, prep_to_json(prep), f"{path}/prep")
    model.write().overwrite().save(f"{path}/model")
    write_text(spark, json.dumps({"classes": classes, "model_class": type(model).__name__,
                                   "features": meta.get("features"), "task": meta.get("task")}), f"{path}/coding")
    write_text(spark, json.dumps(meta, ensure_ascii=False), f"{path}/meta")


def load_pipeline(spark: SparkSession, path: str) -> tuple[PR.PreparedModel, object, dict, dict]:
    from pyspark.ml import classification as MC
    from pyspark.ml import regression as MR
    prep = prep_from_json(read_text(spark, f"{path}/prep"))
    coding = json.loads(read_text(spark, f"{path}/coding"))
    cls = getattr(MC, coding["model_class"], None) or getattr(MR, coding["model_class"])
    model = cls.load(f"{path}/model")
    meta = json.loads(read_text(spark, f"{path}/meta"))
    return prep, model, coding, meta


META_SCHEMA = T.StructType([
    T.StructField("model_name", T.StringType()), T.StructField("algorithm", T.StringType()),
    T.StructField("task", T.StringType()), T.StructField("features", T.ArrayType(T.StringType())),
    T.StructField("main_metric", T.StringType()),
    T.StructField("metrics", T.MapType(T.StringType(), T.StringType())),
])


def latest_records(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(latest, rejected) from metadata records (record_id, saved_at, meta_json); ``m`` holds the parsed record.

    Records that do not parse or lack model_name are rejected. The latest
    save per exact name wins (ties to the larger record_id).
    """
    parsed = records.withColumn("m", F.from_json("meta_json", META_SCHEMA, {"mode": "PERMISSIVE"}))
    ok = F.col("m").isNotNull() & F.col("m.model_name").isNotNull()
    rejected = parsed.filter(~ok).select("record_id", "saved_at")
    good = parsed.filter(ok)
    w = Window.partitionBy("m.model_name").orderBy(F.desc("saved_at"), F.desc("record_id"))
    return good.withColumn("__r", F.row_number().over(w)).filter(F.col("__r") == 1).drop("__r"), rejected


def catalog(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(catalog, rejected): one row per saved model name with its main score."""
    latest, rejected = latest_records(records)
    score = F.when(F.col("m.main_metric").isNotNull(),
                   F.try_element_at(F.col("m.metrics"), F.col("m.main_metric")).try_cast("double"))
    out = latest.select(F.col("m.model_name").alias("model_name"), F.col("m.algorithm").alias("algorithm"),
                        F.col("m.task").alias("task"), F.size(F.coalesce("m.features", F.array())).cast("long")
                        .alias("n_features"), F.col("m.main_metric").alias("main_metric"),
                        score.alias("main_score"), "saved_at").orderBy("model_name")
    return out, rejected
