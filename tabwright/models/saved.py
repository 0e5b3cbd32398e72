"""Keeping fitted pipelines: preparation, class names and any learner's model in one folder.

A folder holds ``prep`` and ``fitted`` (JSON text), and beside them what JSON
cannot carry: MLlib models in their own format and tables as Parquet. All
writes go through Spark, so the folder can lie on any shared file system.
"""

from __future__ import annotations

import dataclasses
import importlib
import json
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

import numpy as np
from pyspark.ml.util import MLWritable
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.models.base import SupervisedSplit
from tabwright.operators.outliers import Fence, apply_action
from tabwright.operators.prep import PreparedModel
from tabwright.session import ship_package, work_path
from tabwright.sources.model_store import prep_from_json, prep_to_json, read_text, write_text

MODELS_SETTING = "tabwright.models.dir"
WRITERS = 8  # parts written at once: an ensemble may hold a hundred small models


@dataclass
class Pipeline:
    """A reloaded pipeline that scores rows with the original feature columns."""

    prep: PreparedModel
    fitted: object
    classes: list[str] | None
    fences: dict[str, list[float]] = field(default_factory=dict)  # columns that were clipped in training

    def score(self, rows: DataFrame, keep: list[str]) -> DataFrame:
        """``keep`` columns, ``predicted`` (class text or value) and, for classifiers, ``score``."""
        if self.fences:
            rows = apply_action(rows, {c: Fence(c, *f) for c, f in self.fences.items()}, "clip")
        out = self.fitted.predict(self.prep.transform(rows, keep=list(dict.fromkeys([*keep, *self.prep.key_cols]))))
        if self.classes is None:
            return out.select(*keep, F.col("prediction").alias("predicted"))
        names = F.array(*[F.lit(c) for c in self.classes])
        return out.select(*keep, F.element_at(names, F.col("prediction").cast("int") + 1).alias("predicted"), "score")


def _pack(value, parts: list):
    """JSON form of a fitted value; models and tables are appended to ``parts`` and referred to by position."""
    if isinstance(value, np.ndarray):
        return {"array": value.tolist(), "type": str(value.dtype), "shape": value.shape}
    if isinstance(value, np.generic):
        return value.item()
    if isinstance(value, (MLWritable, DataFrame)):
        parts.append(value)
        kind = "table" if isinstance(value, DataFrame) else f"{type(value).__module__}:{type(value).__name__}"
        return {"part": len(parts) - 1, "kind": kind}
    if dataclasses.is_dataclass(value):
        fields = {f.name: _pack(getattr(value, f.name), parts) for f in dataclasses.fields(value)}
        return {"object": f"{type(value).__module__}:{type(value).__name__}", "fields": fields}
    if isinstance(value, dict):
        return {"pairs": [[_pack(k, parts), _pack(v, parts)] for k, v in value.items()]}
    if isinstance(value, tuple):
        return {"tuple": [_pack(v, parts) for v in value]}
    if isinstance(value, list):
        return [_pack(v, parts) for v in value]
    return value


def _class(name: str) -> type:
    module, cls = name.split(":")
    if not module.startswith(("tabwright.models.", "pyspark.ml.")):
        raise ValueError(f"not a model class: {name}")
    return getattr(importlib.import_module(module), cls)


def _unpack(value, spark: SparkSession, path: str):
    def back(v):
        return _unpack(v, spark, path)

    if isinstance(value, list):
        return [back(v) for v in value]
    if not isinstance(value, dict):
        return value
    if "array" in value:
        return np.array(value["array"], dtype=value["type"]).reshape(value["shape"])
    if "part" in value:
        part = f"{path}/parts/{value['part']}"
        return spark.read.parquet(part) if value["kind"] == "table" else _class(value["kind"]).load(part)
    if "object" in value:
        return _class(value["object"])(**{k: back(v) for k, v in value["fields"].items()})
    if "tuple" in value:
        return tuple(back(v) for v in value["tuple"])
    return {back(k): back(v) for k, v in value["pairs"]}


def save_pipeline(split: SupervisedSplit, fitted, path: str) -> None:
    """Write the preparation, the class names and the fitted model of any learner to a new folder."""
    spark, parts = split.train.sparkSession, []
    text = json.dumps({"classes": split.classes, "fitted": _pack(fitted, parts), "fences": getattr(split, "fences", {})})

    def write(i: int) -> None:
        (parts[i].write.parquet if isinstance(parts[i], DataFrame) else parts[i].save)(f"{path}/parts/{i}")

    with ThreadPoolExecutor(WRITERS) as pool:
        list(pool.map(write, range(len(parts))))
    write_text(spark, prep_to_json(split.prep), f"{path}/prep")
    write_text(spark, text, f"{path}/fitted")


def load_pipeline(spark: SparkSession, path: str) -> Pipeline:
    """Read a pipeline written by ``save_pipeline``."""
    ship_package(spark)
    saved = json.loads(read_text(spark, f"{path}/fitted"))
    return Pipeline(prep_from_json(read_text(spark, f"{path}/prep")), _unpack(saved["fitted"], spark, path),
                    saved["classes"], saved.get("fences", {}))


def keep(split: SupervisedSplit, fitted, name: str):
    """Save a pipeline under ``name`` for later scoring and hand the fitted model back.

    Each call writes a new folder ``<name>/<id>`` below the session setting
    ``tabwright.models.dir``, or below the work folder where that is unset.
    """
    spark = split.train.sparkSession
    fresh = work_path(spark, "pipelines", name)
    root = spark.conf.get(MODELS_SETTING, None)
    save_pipeline(split, fitted, f"{root.rstrip('/')}/{name}/{fresh.rsplit('/', 1)[1]}" if root else fresh)
    return fitted
