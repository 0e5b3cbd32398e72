"""Exact nearest-neighbour and radius search over space cells.

Reference rows are dealt to cells by the cuts of a k-d tree. A query first
looks through the cell it lies in, and then only through cells whose bounding
box is nearer than its k-th neighbour so far. Rows meet in shuffled blocks of
bounded size, so a crowded cell spreads over many tasks. Cells are as large as a task can hold, since
every cell that a query reaches costs a copy of it; a task cuts its block into leaves and
skips those too far away. The driver holds the cuts and the boxes, at most ``MAX_CELLS`` of them.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from tabwright.session import materialize, ship_package

CELL_ROWS = 262_144       # most rows of either side in a block, and most aimed at per cell
CELL_VALUES = 2_097_152   # coordinates aimed at per cell
QUERY_ROWS = 4_096        # least queries per block where there are more
BLOCKS = 24               # blocks of queries that small tables are cut into
LEAF_ROWS = 1_024         # reference rows in a leaf inside a task
CHAIN_ROWS = 32_768       # rows aimed at per cell where chains are followed
MAX_CELLS = 8_192
SAMPLE_PER_CELL = 16      # rows that place the cuts; they only shape cells, results stay exact
GROUP_ROWS = 16_384       # groups aimed at per cell where each is compared with all of its cell
PAIRS = 4_194_304         # pairs of groups compared at once inside a task
STRIPE = 256              # queries compared at once inside a task
HASH_BITS = (1 << 52) - 1


def _matrix(col: pd.Series) -> np.ndarray:
    return np.stack(col.to_numpy()).astype(float)


def _squares(X: np.ndarray, R: np.ndarray) -> np.ndarray:
    return np.maximum((X * X).sum(1)[:, None] + (R * R).sum(1)[None, :] - 2.0 * X @ R.T, 0.0)


def _plan_cuts(X: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Median cuts across the widest dimension, as a complete binary tree in level order."""
    dims, cuts = np.zeros(2 ** depth - 1, dtype=int), np.zeros(2 ** depth - 1)
    rows = {0: np.arange(len(X))}
    for node in range(len(dims)):
        part = rows.pop(node)
        if len(part):
            dims[node] = np.ptp(X[part], axis=0).argmax()
            cuts[node] = np.median(X[part, dims[node]])
        right = X[part, dims[node]] > cuts[node]
        rows[2 * node + 1], rows[2 * node + 2] = part[~right], part[right]
    return dims, cuts


def _leaves(X: np.ndarray, size: int) -> list[np.ndarray]:
    """Row numbers of compact groups of at most ``size`` rows, halved across the widest dimension."""
    done, todo = [], [np.arange(len(X))]
    while todo:
        rows = todo.pop()
        if len(rows) <= size:
            done.append(rows)
            continue
        part = X[rows]
        rows = rows[np.argpartition(part[:, np.ptp(part, axis=0).argmax()], len(rows) // 2)]
        todo += [rows[len(rows) // 2:], rows[:len(rows) // 2]]
    return done


def _box_gaps(X: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Squared distance from each point to each box, 0 inside it."""
    out = np.zeros((len(X), len(low)))
    for i in range(X.shape[1]):
        out += np.maximum(np.maximum(low[:, i] - X[:, i:i + 1], X[:, i:i + 1] - high[:, i]), 0.0) ** 2
    return out


class Leaves:
    """Points of one block, held in leaves with their bounding boxes."""

    def __init__(self, X: np.ndarray, size: int | None = None):
        self.rows = _leaves(X, size or LEAF_ROWS)
        self.points = [X[r] for r in self.rows]
        self.low, self.high = (np.array([f(p, axis=0) for p in self.points]) for f in (np.min, np.max))
        self.middle = X.mean(0)
        centred = [p - self.middle for p in self.points]
        squares = [(p * p).sum(1) for p in centred]
        self.far = np.array([v.max() for v in squares])
        self.sides = [np.hstack([-2.0 * p, np.ones((len(p), 1)), v[:, None]]).T.astype(np.float32, order="C")
                      for p, v in zip(centred, squares)]

    def rough(self, X: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
        """What gives rough squared distances to a leaf when multiplied by its side; and their error, as ``unit * (squares + far)``."""
        centred = X - self.middle
        squares = (centred * centred).sum(1)
        return (np.hstack([centred, squares[:, None], np.ones((len(X), 1))]).astype(np.float32), squares,
                4.0 * (X.shape[1] + 4) * float(np.finfo(np.float32).eps))

    def gaps(self, X: np.ndarray) -> np.ndarray:
        return _box_gaps(X, self.low, self.high)


@dataclass
class PointCells:
    """Stored reference rows (rid, x, payload, cell) with the size and bounding box of each cell."""

    rows: DataFrame
    ids: np.ndarray
    sizes: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def build(cls, refs: DataFrame, cell_rows: int | None = None) -> PointCells:
        ship_package(refs.sparkSession)
        n, width = refs.agg(F.count(F.lit(1)), F.max(F.size("x"))).first()
        cell_rows = cell_rows or min(CELL_ROWS, CELL_VALUES // max(width or 1, 1))
        depth = min(math.ceil(math.log2(max(n / cell_rows, 1))), int(math.log2(MAX_CELLS)))
        cell: Column = F.lit(0)
        if depth:
            share = min(1.0, SAMPLE_PER_CELL * 2 ** depth / n)
            mark = F.xxhash64(F.lit("cells"), "rid").bitwiseAND(F.lit(HASH_BITS))
            sample = refs.filter(mark <= F.lit(int(share * HASH_BITS))).select("x").limit(2 * SAMPLE_PER_CELL * MAX_CELLS)
            points = [r["x"] for r in sample.collect()]
            dims, cuts = _plan_cuts(np.array(points, dtype=float).reshape(len(points), width), depth)

            @pandas_udf("int")
            def place(x: pd.Series) -> pd.Series:
                X, node = _matrix(x), np.zeros(len(x), dtype=int)
                for _ in range(depth):
                    node = 2 * node + 1 + (X[np.arange(len(X)), dims[node]] > cuts[node])
                return pd.Series(node)

            cell = place("x")
        rows = materialize(refs.withColumn("cell", cell))
        ends = [f(F.col("x")[i]).alias(f"{name}{i}") for i in range(width or 0) for name, f in (("lo", F.min), ("hi", F.max))]
        boxes = rows.groupBy("cell").agg(F.count(F.lit(1)).alias("size"), *ends).orderBy("cell").collect()
        return cls(rows, np.array([b["cell"] for b in boxes], dtype=int), np.array([b["size"] for b in boxes]),
                   *(np.array([[b[f"{name}{i}"] for i in range(width or 0)] for b in boxes], dtype=float)
                     for name in ("lo", "hi")))

    def _gaps(self, X: np.ndarray) -> np.ndarray:
        """Distance from each point to each cell's box, 0 inside it."""
        return np.sqrt(_box_gaps(X, self.low, self.high))

    def _stripes(self, X: np.ndarray):
        step = 4_000_000 // max(1, len(self.ids))
        for at in range(0, len(X), step):
            yield slice(at, at + step), self._gaps(X[at:at + step])

    def _without_rows(self) -> PointCells:
        return PointCells(None, self.ids, self.sizes, self.low, self.high)

    def home(self) -> Callable:
        """Column function: the cell nearest to a point."""
        boxes = self._without_rows()

        @pandas_udf("int")
        def home(x: pd.Series) -> pd.Series:
            return pd.Series(np.concatenate([boxes.ids[g.argmin(1)] for _, g in boxes._stripes(_matrix(x))] or [[]]))
        return home

    def reached(self) -> Callable:
        """Column function of (x, distance, home): other cells that may hold points within the distance."""
        boxes = self._without_rows()

        @pandas_udf("array<int>")
        def reached(x: pd.Series, distance: pd.Series, home: pd.Series) -> pd.Series:
            D, H, out = distance.fillna(np.inf).to_numpy(), home.to_numpy(), []
            for part, gaps in boxes._stripes(_matrix(x)):
                near = (gaps <= D[part, None] * (1 + 1e-9) + 1e-9) & (boxes.ids[None, :] != H[part, None])
                out += [boxes.ids[row] for row in near]
            return pd.Series(out)
        return reached

    def within(self, queries: DataFrame, distance: float) -> DataFrame:
        """Queries (qid, x), once for every cell that may hold points within ``distance``."""
        cells = self.reached()("x", F.lit(float(distance)), F.lit(-1))
        return materialize(queries.select("qid", "x", F.explode(cells).alias("cell")))

    def meet(self, queries: DataFrame, work: Callable, schema: str | T.StructType) -> DataFrame:
        """``work(queries, references)`` for every block of queries (qid, x, cell) and of rows of their cell."""
        sizes = dict(zip(self.ids.tolist(), self.sizes.tolist()))
        counts = {r["cell"]: r["count"] for r in queries.groupBy("cell").count().collect()}
        most = min(CELL_ROWS, max(QUERY_ROWS, sum(counts.values()) // BLOCKS))
        blocks = [(cell, -(-n // most), -(-sizes[cell] // CELL_ROWS)) for cell, n in counts.items()]
        plan = F.broadcast(queries.sparkSession.createDataFrame(blocks, "cell int, q_blocks int, r_blocks int"))

        def deal(rows: DataFrame, key: str, own: str, other: str) -> DataFrame:
            rows = rows.join(plan, "cell").withColumn(own, F.pmod(F.xxhash64(key), F.col(own + "s")).cast("int"))
            return rows.withColumn(other, F.explode(F.sequence(F.lit(0), F.col(other + "s") - 1))).drop("q_blocks", "r_blocks")

        keys = ["cell", "q_block", "r_block"]
        left, right = deal(queries, "qid", "q_block", "r_block"), deal(self.rows, "rid", "r_block", "q_block")
        return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(work, schema)


def _nearest(X: np.ndarray, ids: np.ndarray, reach: np.ndarray, R: np.ndarray, rids: np.ndarray, leaves: Leaves, k: int,
             exclude_self: bool, with_ties: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query, reference, distance): the k nearest of R for a compact group of queries, none beyond ``reach``.

    Leaves are searched from the nearest on. Each one can only lower the distance within which the next ones matter.
    """
    bound, gaps = reach * reach * (1 + 1e-9), leaves.gaps(X)
    side, squares, unit = leaves.rough(X)
    i, j, dist, fresh, waiting = np.zeros(0, int), np.zeros(0, int), np.zeros(0), [], 0

    def settle():
        nonlocal i, j, dist, fresh, waiting
        new_i, new_j = (np.concatenate([f[at] for f in fresh]) for at in (0, 1))
        new = np.sqrt(((X[new_i] - R[new_j]) ** 2).sum(1))
        i, j, dist = np.concatenate([i, new_i]), np.concatenate([j, new_j]), np.concatenate([dist, new])
        order = np.lexsort((rids[j], dist, i))
        i, j, dist = i[order], j[order], dist[order]
        start = np.searchsorted(i, np.arange(len(X) + 1))
        full = np.flatnonzero(np.diff(start) >= k)
        last = np.full(len(X), np.inf)
        last[full] = dist[start[full] + k - 1]
        bound[full] = np.minimum(bound[full], last[full] ** 2 * (1 + 1e-9))
        keep = np.arange(len(i)) - start[i] < k
        if with_ties:
            keep |= dist <= last[i] * (1 + 1e-9)
        i, j, dist, fresh, waiting = i[keep], j[keep], dist[keep], [], 0

    for leaf in gaps.min(0).argsort(kind="stable"):
        near = np.flatnonzero(gaps[:, leaf] <= bound)
        if not len(near):
            continue
        d, rows = side[near] @ leaves.sides[leaf], leaves.rows[leaf]
        error = unit * (squares[near] + leaves.far[leaf])
        limit = bound[near] + error
        if np.isinf(limit).any() and len(rows) > k:
            # one more than k, since the query itself may be among them
            limit = np.minimum(limit, np.partition(d, k, axis=1)[:, k] + 2 * error)
        a, b = np.divmod(np.flatnonzero(d <= limit[:, None].astype(np.float32)), len(rows))
        a, b = near[a], rows[b]
        if exclude_self:
            other = ids[a] != rids[b]
            a, b = a[other], b[other]
        fresh.append((a, b))
        waiting += len(a)
        if waiting > k * len(X) // 2:
            settle()
    if fresh:
        settle()
    return i, j, dist


def _top(k: int, exclude_self: bool, with_ties: bool) -> Callable:
    """Block function that keeps each query's k nearest rows, ties to the smaller key (or all of them).

    Queries may bring a ``reach`` beyond which no row counts.
    """
    def top(q: pd.DataFrame, r: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(q) and len(r):
            X, R, ids, rids = _matrix(q["x"]), _matrix(r["x"]), q["qid"].to_numpy(), r["rid"].to_numpy()
            reach = q["reach"].fillna(np.inf).to_numpy() if "reach" in q else np.full(len(q), np.inf)
            payload, leaves = r["payload"].to_numpy(), Leaves(R)
            for own in _leaves(X, STRIPE):
                i, j, dist = _nearest(X[own], ids[own], reach[own], R, rids, leaves, k, exclude_self, with_ties)
                found.append(pd.DataFrame({"qid": ids[own][i], "rid": rids[j], "dist": dist, "payload": payload[j]}))
        return pd.concat(found) if found else pd.DataFrame({"qid": [], "rid": [], "dist": [], "payload": []})
    return top


def knn(queries: DataFrame, qid: str, qx: str, refs: DataFrame, rid: str, rx: str, k: int,
        payload: str | None = None, exclude_self: bool = False, with_ties: bool = False,
        cell_rows: int | None = None) -> DataFrame:
    """Rows (qid, rid, dist, payload) for the k nearest references of every query.

    ``qid`` and ``rid`` are unique long keys; with ``exclude_self`` a reference
    with the query's own key is skipped. With ``with_ties`` every reference at
    the k-th distance is kept as well. Ties in distance otherwise go to the
    smaller reference key. No references give no rows.
    """
    kept = F.col(payload) if payload else F.lit(None).cast("double")
    cells = PointCells.build(refs.select(F.col(rid).cast("long").alias("rid"), F.col(rx).alias("x"),
                                         kept.alias("payload")), cell_rows)
    schema = T.StructType([T.StructField("qid", T.LongType()), T.StructField("rid", T.LongType()),
                           T.StructField("dist", T.DoubleType()), cells.rows.schema["payload"]])
    if not len(cells.ids):
        return queries.sparkSession.createDataFrame([], schema)
    top = _top(k, exclude_self, with_ties)
    rank = F.row_number().over(Window.partitionBy("qid").orderBy("dist", "rid"))
    q = materialize(queries.select(F.col(qid).cast("long").alias("qid"), F.col(qx).alias("x"))
                    .withColumn("cell", cells.home()("x")))
    near = cells.meet(q, top, schema)
    if len(cells.ids) > 1:
        near = materialize(near)
        # the k nearest lie within the farthest of any k rows
        reach = near.groupBy("qid").agg(F.when(F.count(F.lit(1)) >= k, F.max("dist")).alias("reach"))
        further = q.join(reach, "qid", "left").select(
            "qid", "x", "reach", F.explode(cells.reached()("x", "reach", "cell")).alias("cell"))
        near = near.unionByName(cells.meet(materialize(further), top, schema))
    if not with_ties:
        return near.withColumn("rank", rank).filter(F.col("rank") <= k).drop("rank")
    # the k-th distance of each query, carried to all its rows
    last = F.max(F.when(F.col("rank") == k, F.col("dist"))).over(Window.partitionBy("qid"))
    return (near.withColumn("rank", rank).withColumn("last", last)
            .filter(F.col("last").isNull() | (F.col("dist") <= F.col("last") * F.lit(1 + 1e-9))).drop("rank", "last"))


def _points(df: DataFrame, key: str, x: str) -> tuple[DataFrame, DataFrame]:
    """The same rows as queries and as references."""
    key_col, x_col = F.col(key).cast("long"), F.col(x).alias("x")
    return df.select(key_col.alias("qid"), x_col), df.select(key_col.alias("rid"), x_col)


def radius_counts(points: DataFrame, pid: str, px: str, eps: float, cell_rows: int | None = None,
                  enough: int | None = None) -> DataFrame:
    """(pid, n) with n = points within ``eps`` (the point itself included).

    Counting a point may end once it has ``enough``; smaller numbers are exact.
    """
    queries, refs = _points(points, pid, px)
    cells, limit, most = PointCells.build(refs, cell_rows), eps * eps + 1e-9, enough or np.inf

    def count(q: pd.DataFrame, r: pd.DataFrame) -> pd.DataFrame:
        n = np.zeros(len(q), dtype=np.int64)
        if len(q) and len(r):
            X, leaves = _matrix(q["x"]), Leaves(_matrix(r["x"]))
            for own in _leaves(X, STRIPE):
                gaps = leaves.gaps(X[own])
                for leaf in gaps.min(0).argsort(kind="stable"):
                    near = own[(gaps[:, leaf] <= limit) & (n[own] < most)]
                    if len(near):
                        n[near] += (_squares(X[near], leaves.points[leaf]) <= limit).sum(1)
        return pd.DataFrame({"pid": q["qid"], "n": n})

    schema, total = "pid long, n long", F.sum("n").alias("n")
    if enough is None:
        return cells.meet(cells.within(queries, eps), count, schema).groupBy("pid").agg(total)
    queries = materialize(queries.withColumn("cell", cells.home()("x")))
    found = materialize(cells.meet(queries, count, schema).groupBy("pid").agg(total))
    few = queries.join(found.filter(F.col("n") < enough).select(F.col("pid").alias("qid")), "qid")
    further = few.select("qid", "x", F.explode(cells.reached()("x", F.lit(float(eps)), "cell")).alias("cell"))
    return found.unionByName(cells.meet(materialize(further), count, schema)).groupBy("pid").agg(total)


def nearest_within(points: DataFrame, refs: DataFrame, eps: float, cell_rows: int | None = None) -> DataFrame:
    """(pid, rid): the nearest of ``refs`` (pid, x) for each of ``points`` (pid, x) that has one within ``eps``."""
    cells = PointCells.build(_points(refs, "pid", "x")[1].withColumn("payload", F.lit(None).cast("double")), cell_rows)
    schema = "qid long, rid long, dist double, payload double"
    queries = cells.within(_points(points, "pid", "x")[0], eps).withColumn("reach", F.lit(math.sqrt(eps * eps + 1e-9)))
    best = cells.meet(queries, _top(1, False, False), schema)
    return (best.filter(F.col("dist") * F.col("dist") <= eps * eps + 1e-9).groupBy(F.col("qid").alias("pid"))
            .agg(F.min_by("rid", F.struct("dist", "rid")).alias("rid")))


def _cheapest(q: pd.DataFrame, r: pd.DataFrame) -> pd.DataFrame:
    """The row of ``r`` whose merge with each row of ``q`` costs least; equal costs go by a hash of the pair."""
    found = []
    if len(q) and len(r):
        X, R, ids, rids = _matrix(q["x"]), _matrix(r["x"]), q["qid"].to_numpy(), r["rid"].to_numpy()
        n, m = q["n"].to_numpy(dtype=float), r["payload"].to_numpy(dtype=float)
        slack = 1e-12 * (1.0 + max((R * R).sum(1).max(), (X * X).sum(1).max()))
        step = max(1, PAIRS // len(R))
        for at in range(0, len(X), step):
            x, own, size = X[at:at + step], ids[at:at + step], n[at:at + step, None]
            d, w = _squares(x, R), size * m / (size + m)
            d[own[:, None] == rids[None, :]] = np.inf
            i, j = np.nonzero(((d - slack) * w <= ((d + slack) * w).min(1, keepdims=True)) & np.isfinite(d))
            # both sides of a pair get the very same cost and hash
            cost, tie = w[i, j] * ((x[i] - R[j]) ** 2).sum(1), (own[i] ^ rids[j]) * np.int64(0x1E3779B97F4A7C15)
            order = np.lexsort((tie, cost, i))
            first = order[np.unique(i[order], return_index=True)[1]]
            found.append(pd.DataFrame({"qid": own[i[first]], "rid": rids[j[first]], "cost": cost[first], "tie": tie[first]}))
    return pd.concat(found) if found else pd.DataFrame({"qid": [], "rid": [], "cost": [], "tie": []})


def ward_partners(groups: DataFrame, cell_rows: int | None = None) -> DataFrame:
    """(qid, rid, cost): for each of ``groups`` (gid, n, x: size and mean) the one that Ward's rule would merge it with.

    The cost is the growth of the squared distances to the mean, n m / (n + m) times the squared distance of the means.
    """
    schema = "qid long, rid long, cost double, tie long"
    cells = PointCells.build(groups.select(F.col("gid").alias("rid"), F.col("x").alias("x"), F.col("n").alias("payload")), cell_rows or GROUP_ROWS)
    q = materialize(groups.select(F.col("gid").alias("qid"), F.col("n").alias("n"), F.col("x").alias("x"))
                    .withColumn("cell", cells.home()("x")))
    near = cells.meet(q, _cheapest, schema)
    if len(cells.ids) > 1:
        near = materialize(near)
        lightest = groups.agg(F.min("n")).first()[0]
        # no group is lighter, so a cheaper partner lies within this distance
        reach = F.sqrt(F.col("cost") * (1 / F.col("n") + 1 / F.lit(lightest)))
        further = q.join(near.groupBy("qid").agg(F.min("cost").alias("cost")), "qid", "left")
        further = further.select("qid", "n", "x", F.explode(cells.reached()("x", reach, "cell")).alias("cell"))
        near = near.unionByName(cells.meet(materialize(further), _cheapest, schema))
    best = F.min_by(F.struct("rid", "cost"), F.struct("cost", "tie"))
    return near.groupBy("qid").agg(best.alias("best")).select("qid", "best.rid", "best.cost")


def _chains(ids: np.ndarray, X: np.ndarray, eps: float) -> np.ndarray:
    """Smallest id that each point reaches by steps of at most ``eps``; ``ids`` ascend."""
    root, leaves, limit = ids.copy(), Leaves(X, STRIPE), eps * eps + 1e-9
    todo, left = np.ones(len(ids), dtype=bool), np.array([len(r) for r in leaves.rows])
    home = np.zeros(len(ids), dtype=int)
    for leaf, rows in enumerate(leaves.rows):
        home[rows] = leaf
    for start in range(len(ids)):
        if not todo[start]:
            continue
        todo[start], fronts = False, [np.array([start])]
        left[home[start]] -= 1
        while fronts:
            front = X[fronts.pop()]
            apart = np.maximum(np.maximum(leaves.low - front.max(0), front.min(0) - leaves.high), 0.0)
            for leaf in np.flatnonzero(((apart * apart).sum(1) <= limit) & (left > 0)):
                rows = leaves.rows[leaf][todo[leaves.rows[leaf]]]
                found = rows[(_squares(front, X[rows]) <= limit).any(0)]
                if len(found):
                    todo[found], root[found] = False, ids[start]
                    left[leaf] -= len(found)
                    fronts.append(found)
    return root


def _links(eps: float) -> Callable:
    """Block function: pairs of different labels (a, b) with points within ``eps`` of each other, each pair once."""
    limit = eps * eps + 1e-9

    def links(q: pd.DataFrame, r: pd.DataFrame) -> pd.DataFrame:
        known = set()
        if len(q) and len(r):
            X, leaves = _matrix(q["x"]), Leaves(_matrix(r["x"]))
            left, right = q["label"].to_numpy(), r["label"].to_numpy()
            there = [np.unique(right[rows]) for rows in leaves.rows]
            for own in _leaves(X, STRIPE):
                here, gaps = np.unique(left[own]), leaves.gaps(X[own]).min(0)
                for leaf in np.flatnonzero(gaps <= limit):
                    if len(here) * len(there[leaf]) <= 64 and all(a == b or (a, b) in known for a in here for b in there[leaf]):
                        continue
                    i, j = np.nonzero(_squares(X[own], leaves.points[leaf]) <= limit)
                    pairs = pd.DataFrame({"a": left[own][i], "b": right[leaves.rows[leaf]][j]}).drop_duplicates()
                    known.update(pairs[pairs["a"] != pairs["b"]].itertuples(index=False, name=None))
        return pd.DataFrame(list(known), columns=["a", "b"], dtype="int64")
    return links


def chained(points: DataFrame, eps: float, cell_rows: int | None = None) -> DataFrame:
    """(pid, label): points (pid, x) joined by steps of at most ``eps`` share the smallest pid as label.

    Chains are followed inside each cell first. A few points of every cell then look for links to other cells,
    which ties most chains together. What remains is looked for by the points whose label differs from
    the most frequent one of their own cell or of the other cell: of two points with different labels, at least one does.
    """
    cells = PointCells.build(_points(points, "pid", "x")[1], cell_rows or CHAIN_ROWS)
    blocks = F.broadcast(points.sparkSession.createDataFrame(
        [(int(c), -(-int(n) // CELL_ROWS)) for c, n in zip(cells.ids, cells.sizes)], "cell int, blocks int"))

    def follow(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("rid")
        return rows[["rid", "x", "cell"]].assign(label=_chains(rows["rid"].to_numpy(), _matrix(rows["x"]), eps))

    rows = cells.rows.join(blocks, "cell").withColumn("block", F.pmod(F.xxhash64("rid"), "blocks"))
    rows = materialize(rows.groupBy("cell", "block").applyInPandas(follow, "rid long, x array<double>, cell int, label long"))

    def tie(rows: DataFrame, queries: DataFrame) -> DataFrame:
        refs = rows.select("rid", *[F.col(c).alias(c) for c in ("x", "cell", "label")])
        links = connected(replace(cells, rows=refs).meet(materialize(queries), _links(eps), "a long, b long"))
        new = links.select(F.col("pid").alias("label"), F.col("label").alias("least"))
        return materialize(rows.join(new, "label", "left").select("rid", "x", "cell", F.coalesce("least", "label").alias("label")))

    # a cell of several blocks has links inside as well
    own = F.when(F.col("blocks") > 1, -1).otherwise(F.col("cell"))
    reached = F.explode(cells.reached()("x", F.lit(float(eps)), own)).alias("to")

    def ask(rows: DataFrame) -> DataFrame:
        return rows.join(blocks, "cell").select(F.col("rid").alias("qid"), "x", "label", F.col("cell").alias("own"), reached)

    if len(cells.ids) > 1 or (cells.sizes > CELL_ROWS).any():
        few = rows.filter(F.pmod(F.xxhash64(F.lit("few"), "rid"), F.lit(64)) == 0)
        rows = tie(rows, ask(few).select("qid", "x", "label", F.col("to").alias("cell")))
        most = rows.groupBy("cell", "label").count().groupBy("cell").agg(F.max_by("label", F.struct("count", "label")).alias("most"))
        most = materialize(most)
        asked = (ask(rows).join(F.broadcast(most.select(F.col("cell").alias("own"), F.col("most").alias("here"))), "own")
                 .join(F.broadcast(most.select(F.col("cell").alias("to"), F.col("most").alias("there"))), "to")
                 .filter((F.col("label") != F.col("here")) | (F.col("label") != F.col("there"))))
        rows = tie(rows, asked.select("qid", "x", "label", F.col("to").alias("cell")))
    return rows.select(F.col("rid").alias("pid"), "label")


def connected(links: DataFrame) -> DataFrame:
    """(pid, label): the smallest id of the component of every id in ``links`` (a, b) that is not the smallest.

    Each round ties larger neighbours, then smaller ones, to the smallest
    neighbour of a node, until the links no longer change.
    """
    a, b = F.col("a"), F.col("b")

    def store(df: DataFrame) -> tuple[DataFrame, tuple]:
        df = materialize(df.filter(a != b).distinct())
        return df, tuple(df.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())

    links, mark = store(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    while True:
        both = links.unionByName(links.select(b.alias("a"), a.alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        up = both.filter(b > a).join(least, "a").select(b.alias("a"), F.col("m").alias("b")).distinct()
        least = up.groupBy("a").agg(F.min("b").alias("m"))
        down = up.join(least, "a").select(b.alias("a"), F.col("m").alias("b"))
        links, new = store(down.unionByName(least.select("a", F.col("m").alias("b"))))
        if new == mark:
            return links.select(a.alias("pid"), b.alias("label"))
        mark = new
