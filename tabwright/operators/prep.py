"""Feature preparation: impute, encode, scale, fitted on training rows only.

Each feature runs impute -> encode (categoricals) -> scale; the scaler comes
last, so it also scales indicators and encoded columns. Fitting takes three
aggregates (imputation statistics, levels and target statistics, scaling
statistics); transforming is one projection with the fitted numbers as
literals, so scoring never joins or shuffles.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass, replace

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwright.functions.columns import category_text, is_numeric_type, kind_of, q, row_hash, to_number
from tabwright.operators.profile import skew_stats
from tabwright.operators.quantiles import exact_quantiles

ONEHOT_MAX_LEVELS = 10
MISSING_SHARE = 0.05
ROBUST_SKEW = 1.5
MAX_LEVELS = 100_000
TARGET_FOLDS = 5
MISSING_TOKEN = "missing"
ENCODERS = ("onehot", "ordinal", "target")


@dataclass(frozen=True)
class ColumnPrep:
    column: str
    kind: str
    impute: str
    scale: str
    encode: str | None
    indicator: bool

    def row(self) -> tuple:
        return (self.column, self.kind, self.impute, self.scale, self.encode, self.indicator)


CONFIG_SCHEMA = "column string, kind string, impute string, scale string, encode string, indicator boolean"


def auto_config(df: DataFrame, features: list[str], supervised: bool = True,
                kinds: dict[str, str] | None = None) -> list[ColumnPrep]:
    """Automatic settings from one profile of ``df`` (normally the training rows)."""
    kinds = kinds or {}
    kind = {c: kinds.get(c) or kind_of(df.schema[c].dataType) for c in features}
    nums = [c for c in features if kind[c] == "numeric"]
    cats = [c for c in features if kind[c] == "categorical"]
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, c in enumerate(features):
        aggs.append(F.count_if(q(c).isNull()).alias(f"z{i}"))
    for i, c in enumerate(cats):
        aggs.append(F.count_distinct(category_text(q(c), df.schema[c].dataType)).alias(f"d{i}"))
    r = df.agg(*aggs).first()
    rows = int(r["rows"])
    sk = skew_stats(df.select(*[to_number(q(c), df.schema[c].dataType).alias(c) for c in nums]), nums) if nums else {}
    out = []
    for i, c in enumerate(features):
        miss = int(r[f"z{i}"]) / rows if rows else 0.0
        if kind[c] == "numeric":
            s = sk[c][1] or 0.0
            out.append(ColumnPrep(c, "numeric", "median", "Robust" if abs(s) > ROBUST_SKEW else "Standard",
                                  None, miss > MISSING_SHARE))
        else:
            nd = int(r[f"d{cats.index(c)}"])
            if nd <= ONEHOT_MAX_LEVELS:
                enc = "onehot"
            else:
                enc = "target" if supervised else "ordinal"
            out.append(ColumnPrep(c, "categorical", "constant" if miss > MISSING_SHARE else "most_frequent",
                                  "Standard" if enc == "ordinal" else "None", enc, False))
    return out


def manual_config(auto: list[ColumnPrep], overrides: list[dict], supervised: bool = True) -> list[ColumnPrep]:
    """Merge per-column overrides into the automatic settings.

    Non-null fields replace automatic ones and ``encode`` is taken even when
    null; numerics never encode; an invalid encoder on a categorical becomes
    one-hot; ``target`` becomes ``ordinal`` when unsupervised; kind ``drop``
    removes the feature.
    """
    by_col = {o["column_name"]: o for o in overrides}
    out = []
    for p in auto:
        o = by_col.get(p.column)
        if o is not None:
            upd = {k: o[k] for k in ("kind", "impute", "scale", "indicator") if o.get(k) is not None}
            upd["encode"] = o.get("encode")
            if upd.get("kind") == "auto":
                upd.pop("kind")
            p = replace(p, **upd)
        if p.kind == "drop":
            continue
        if p.kind == "numeric":
            p = replace(p, encode=None)
        else:
            enc = p.encode if p.encode in ENCODERS else "onehot"
            if enc == "target" and not supervised:
                enc = "ordinal"
            p = replace(p, encode=enc)
        out.append(p)
    return out


# ---------------------------------------------------------------- fitted model

@dataclass
class OutputColumn:
    name: str
    source: str
    role: str


@dataclass
class PreparedModel:
    """Fitted preparation: literal statistics plus the output layout."""

    config: list[ColumnPrep]
    dtypes: dict
    fill: dict
    indicators: list[str]
    levels: dict
    target_tables: dict
    target_classes: list | None
    scale_params: dict
    outputs: list[OutputColumn]
    key_cols: list[str]

    @property
    def names(self) -> list[str]:
        return [o.name for o in self.outputs]

    def _base(self, df: DataFrame) -> dict[str, Column]:
        """Imputed value of every feature: double for numerics, text for categoricals."""
        vals = {}
        for p in self.config:
            c = p.column
            # the input's own type: raw rows (numbers as text) are coerced the same way
            dt = df.schema[c].dataType
            if p.kind == "numeric":
                x = to_number(q(c), dt)
                vals[c] = F.coalesce(x, F.lit(self.fill[c]).cast("double"))
            else:
                x = category_text(q(c), dt)
                vals[c] = F.coalesce(x, F.lit(self.fill[c]).cast("string"))
        return vals

    def _unscaled(self, df: DataFrame, oof_fold: Column | None) -> list[tuple[OutputColumn, Column]]:
        base = self._base(df)
        out = []
        for p in self.config:
            c = p.column
            if p.kind == "numeric":
                out.append((OutputColumn(c, c, "value"), base[c]))
                if c in self.indicators:
                    out.append((OutputColumn(f"missingindicator_{c}", c, "indicator"),
                                to_number(q(c), df.schema[c].dataType).isNull().cast("double")))
                continue
            if p.encode == "onehot":
                for lv in self.levels[c]:
                    out.append((OutputColumn(f"{c}_{lv}", c, "onehot"),
                                (base[c] == F.lit(lv)).cast("double")))
            elif p.encode == "ordinal":
                m = F.create_map(*[x for i, lv in enumerate(self.levels[c]) for x in (F.lit(lv), F.lit(float(i)))])
                out.append((OutputColumn(c, c, "ordinal"),
                            F.coalesce(F.try_element_at(m, base[c]), F.lit(-1.0)) if self.levels[c] else F.lit(-1.0)))
            else:
                tab = self.target_tables[c]
                for j, cls_name in enumerate(self.target_classes or [None]):
                    name = c if cls_name is None else f"{c}_{cls_name}"
                    full, glob = tab["full"][j], tab["global"][j]
                    if oof_fold is None:
                        e = _lookup(full, base[c], glob)
                    else:
                        e = F.lit(None).cast("double")
                        for f in range(TARGET_FOLDS):
                            ef = _lookup(tab["oof"][f][j], base[c], tab["oof_global"][f][j])
                            e = F.when(oof_fold == F.lit(f), ef).otherwise(e)
                    out.append((OutputColumn(name, c, "target"), e))
        return out

    def transform(self, df: DataFrame, keep: list[str] | None = None, oof: bool = False,
                  vector: str | None = "features", array: str | None = None) -> DataFrame:
        """Prepared columns (doubles) after the ``keep`` columns.

        ``oof`` gives training rows out-of-fold target encodings, as during fit.
        """
        keep = keep if keep is not None else []
        fold = _fold_expr(self.key_cols) if oof else None
        cols = []
        for i, (oc, e) in enumerate(self._unscaled(df, fold)):
            sp = self.scale_params.get(oc.name)
            if sp is not None:
                e = (e - F.lit(sp[0])) / F.lit(sp[1])
            cols.append(e.cast("double").alias(self.column_id(i)))
        out = df.select(*[q(c) for c in keep], *cols)
        ids = [self.column_id(i) for i in range(len(cols))]
        if array:
            out = out.withColumn(array, F.array(*[F.col(n) for n in ids]))
        if vector:
            out = VectorAssembler(inputCols=ids, outputCol=vector, handleInvalid="keep").transform(out)
        return out

    @staticmethod
    def column_id(i: int) -> str:
        """Internal name of the i-th prepared column (readable names may collide ignoring case)."""
        return f"__prep_{i}"

    def layout(self) -> list[tuple[int, str, str, str, int]]:
        w = len(self.outputs)
        return [(i + 1, o.name, o.source, o.role, w) for i, o in enumerate(self.outputs)]

    def to_dict(self) -> dict:
        d = asdict(self)
        d["dtypes"] = {k: v.simpleString() for k, v in self.dtypes.items()}
        return d


def _lookup(table: dict, key: Column, default: float) -> Column:
    if not table:
        return F.lit(default)
    m = F.create_map(*[x for k, v in table.items() for x in (F.lit(k), F.lit(float(v)))])
    return F.coalesce(F.try_element_at(m, key), F.lit(float(default)))


def _fold_expr(key_cols: list[str]) -> Column:
    return (row_hash("target-folds", key_cols) % F.lit(TARGET_FOLDS)).cast("int")


def _te_value(n: float, s: float, ss: float, m: float, v: float) -> float:
    """Smoothed mean: lam * mean_c + (1 - lam) * m with lam = n v / (n v + var_c)."""
    mean_c = s / n
    var_c = max(ss / n - mean_c * mean_c, 0.0)
    den = n * v + var_c
    lam = 1.0 if den == 0 else n * v / den
    return lam * mean_c + (1 - lam) * m


def fit_prep(df: DataFrame, config: list[ColumnPrep], target: str | None = None,
             target_kind: str = "binary", classes: list[str] | None = None,
             key_cols: list[str] | None = None, fit_scale: bool = True) -> PreparedModel:
    """Fit preparation on ``df`` (the training rows).

    ``target_kind`` is ``binary`` (``classes[1]`` is the positive level),
    ``multiclass`` (one target column per class) or ``continuous``.
    """
    key_cols = key_cols or []
    dtypes = {p.column: df.schema[p.column].dataType for p in config}
    # Pass 1: imputation values and null counts.
    aggs, medians = [F.count(F.lit(1)).alias("__rows")], {}
    for i, p in enumerate(config):
        c, dt = p.column, dtypes[p.column]
        aggs.append(F.count_if(q(c).isNull()).alias(f"z{i}"))
        if p.kind == "numeric":
            x = to_number(q(c), dt)
            if p.impute == "mean":
                aggs.append(F.avg(x).alias(f"f{i}"))
            elif p.impute == "most_frequent":
                aggs.append(F.mode(x, True).alias(f"f{i}"))
            elif p.impute == "constant":
                aggs.append(F.lit(0.0).alias(f"f{i}"))
            else:
                medians[p.column] = x
            aggs.append(F.count(x).alias(f"n{i}"))
        else:
            x = category_text(q(c), dt)
            if p.impute == "constant":
                aggs.append(F.lit(MISSING_TOKEN).alias(f"f{i}"))
            else:
                aggs.append(F.mode(x, True).alias(f"f{i}"))
            aggs.append(F.count(x).alias(f"n{i}"))
    r = df.agg(*aggs).first()
    middle = exact_quantiles(df, medians, (0.5,))
    fill, indicators, kept = {}, [], []
    for i, p in enumerate(config):
        if int(r[f"n{i}"]) == 0:
            continue  # all missing in training: no information, so the feature is left out
        fill[p.column] = middle[p.column][0] if p.column in middle else r[f"f{i}"]
        kept.append(p)
        if p.kind == "numeric" and p.indicator and int(r[f"z{i}"]) > 0:
            indicators.append(p.column)
    config = kept
    model = PreparedModel(config, dtypes, fill, indicators, {}, {}, None, {}, [], key_cols)
    base = model._base(df)

    # Pass 2: levels of one-hot and ordinal columns, target statistics.
    lev_cols = [p.column for p in config if p.kind == "categorical" and p.encode in ("onehot", "ordinal")]
    te_cols = [p.column for p in config if p.kind == "categorical" and p.encode == "target"]
    if lev_cols:
        long = df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("c"), base[c].alias("v"))
                                             for c in lev_cols])).alias("kv")).select("kv.c", "kv.v").distinct()
        bound = MAX_LEVELS * len(lev_cols)
        found = long.limit(bound + 1).collect()
        levels = {c: [] for c in lev_cols}
        for x in found:
            levels[x["c"]].append(x["v"])
        too_many = [c for c, v in levels.items() if len(v) > MAX_LEVELS] or (["?"] if len(found) > bound else [])
        if too_many:
            raise ValueError(f"too many levels to encode by position: {too_many}; use target encoding")
        model.levels = {c: sorted(v) for c, v in levels.items()}
    if te_cols:
        if target is None:
            raise ValueError("target encoding needs a target")
        model.target_tables, model.target_classes = _fit_target_tables(
            df, base, te_cols, target, target_kind, classes, key_cols)

    model.outputs = [oc for oc, _ in model._unscaled(df, None)]
    # Pass 3: scaling statistics over the encoded training values.
    scale_of = {}
    for oc in model.outputs:
        p = next(p for p in config if p.column == oc.source)
        if p.scale and p.scale != "None":
            scale_of[oc.name] = p.scale
    if fit_scale and scale_of:
        fold = _fold_expr(key_cols) if te_cols else None
        enc = dict((oc.name, e) for oc, e in model._unscaled(df, fold))
        aggs, robust = [], {}
        names = list(scale_of)
        for i, n in enumerate(names):
            e, s = enc[n], scale_of[n]
            if s == "Standard":
                aggs += [F.avg(e).alias(f"a{i}"), F.stddev_pop(e).alias(f"b{i}")]
            elif s == "MinMax":
                aggs += [F.min(e).alias(f"a{i}"), F.max(e).alias(f"b{i}")]
            elif s == "Robust":
                robust[n] = e
            elif s == "MaxAbs":
                aggs += [F.max(F.abs(e)).alias(f"a{i}")]
        r = df.agg(*aggs).first() if aggs else None
        quartiles = exact_quantiles(df, robust, (0.25, 0.5, 0.75))
        params = {}
        for i, n in enumerate(names):
            s = scale_of[n]
            if s == "Standard":
                m, sd = r[f"a{i}"], r[f"b{i}"]
                params[n] = (m or 0.0, sd if sd else 1.0)
            elif s == "MinMax":
                lo, hi = r[f"a{i}"], r[f"b{i}"]
                params[n] = (lo or 0.0, (hi - lo) if hi is not None and hi != lo else 1.0)
            elif s == "Robust":
                q1, med, q3 = (v or 0.0 for v in quartiles[n])
                params[n] = (med, (q3 - q1) or 1.0)
            elif s == "MaxAbs":
                mx = r[f"a{i}"]
                params[n] = (0.0, mx if mx else 1.0)
        model.scale_params = params
    return model


def _fit_target_tables(df, base, te_cols, target, target_kind, classes, key_cols):
    if target_kind == "continuous":
        ys = [to_number(q(target), df.schema[target].dataType)]
        cls_names = None
    elif target_kind == "binary":
        ys = [(category_text(q(target), df.schema[target].dataType) == F.lit(classes[1])).cast("double")]
        cls_names = None
    else:
        ys = [(category_text(q(target), df.schema[target].dataType) == F.lit(c)).cast("double") for c in classes]
        cls_names = list(classes)
    fold = _fold_expr(key_cols)
    y_struct = F.array(*ys)
    long = df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("c"), base[c].alias("v")) for c in te_cols])).alias("kv"),
                     fold.alias("fold"), y_struct.alias("y")).select("kv.c", "kv.v", "fold", "y")
    k = len(ys)
    sums = [F.count(F.lit(1)).alias("n")]
    for j in range(k):
        sums += [F.sum(F.col("y")[j]).alias(f"s{j}"), F.sum(F.col("y")[j] * F.col("y")[j]).alias(f"ss{j}")]
    stats = long.groupBy("c", "v", "fold").agg(*sums)
    bound = MAX_LEVELS * TARGET_FOLDS * len(te_cols)
    rows = stats.limit(bound + 1).collect()  # the limit proves the size before anything large moves
    if len(rows) > bound:
        raise ValueError("too many levels for a literal target-encoding table")
    tables = {}
    for c in te_cols:
        per = {}
        for x in rows:
            if x["c"] != c:
                continue
            per.setdefault(x["v"], {})[x["fold"]] = (x["n"], [x[f"s{j}"] for j in range(k)],
                                                     [x[f"ss{j}"] for j in range(k)])
        tables[c] = _te_tables(per, k)
    return tables, cls_names


def _te_tables(per: dict, k: int) -> dict:
    """Full and per-fold (out-of-fold) encodings for one column."""
    def totals(skip=None):
        n = 0
        s = [0.0] * k
        ss = [0.0] * k
        lv = {}
        for v, folds in per.items():
            ln, ls, lss = 0, [0.0] * k, [0.0] * k
            for f, (fn, fs, fss) in folds.items():
                if f == skip:
                    continue
                ln += fn
                for j in range(k):
                    ls[j] += fs[j]
                    lss[j] += fss[j]
            if ln:
                lv[v] = (ln, ls, lss)
            n += ln
            for j in range(k):
                s[j] += ls[j]
                ss[j] += lss[j]
        return n, s, ss, lv

    def encode(skip=None):
        n, s, ss, lv = totals(skip)
        glob, tabs = [], []
        for j in range(k):
            m = s[j] / n if n else 0.0
            var = max(ss[j] / n - m * m, 0.0) if n else 0.0
            glob.append(m)
            tabs.append({v: _te_value(ln, ls[j], lss[j], m, var) for v, (ln, ls, lss) in lv.items()})
        return tabs, glob

    full, glob = encode()
    oof, oof_glob = [], []
    for f in range(TARGET_FOLDS):
        t, g = encode(f)
        oof.append(t)
        oof_glob.append(g)
    return {"full": full, "global": glob, "oof": oof, "oof_global": oof_glob}


def fit_transform(df: DataFrame, config: list[ColumnPrep], keep: list[str], target: str | None = None,
                  target_kind: str = "binary", classes: list[str] | None = None,
                  key_cols: list[str] | None = None, **kw) -> tuple[PreparedModel, DataFrame]:
    """Fit on ``df`` and return its prepared rows (out-of-fold target encodings)."""
    m = fit_prep(df, config, target, target_kind, classes, key_cols)
    return m, m.transform(df, keep=keep, oof=True, **kw)


def numeric_only(df: DataFrame, cols: list[str]) -> bool:
    return all(is_numeric_type(df.schema[c].dataType) for c in cols)
