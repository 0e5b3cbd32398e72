"""Exact quantiles whose memory does not grow with the data.

Spark's ``percentile`` keeps every distinct value of a column in one task.
Here a sketch proposes a value for each wanted rank and a count over all rows
tells how far off it is, so each further pair of passes looks only between
two known values. Columns share the passes; the driver sees a few numbers
per quantile.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ACCURACY = 10_000


@dataclass
class _Search:
    """Looks for the values at 0-based ranks ``rank`` and ``upper`` of one column."""

    column: str
    prob: float
    rank: int = 0
    upper: int = 0
    lo: float | None = None      # the wanted values lie in [lo, hi]; None is open
    hi: float | None = None
    below: int = 0               # values smaller than lo
    upto: int = 0                # values up to hi
    result: float | None = None

    def inside(self, x: Column) -> Column:
        if self.lo is not None:
            x = F.when(x >= F.lit(self.lo), x)
        if self.hi is not None:
            x = F.when(x <= F.lit(self.hi), x)
        return x

    def guesses(self, accuracy: int) -> list[float]:
        """Shares to ask the sketch for: the wanted one, and one safely to each side."""
        share = (self.rank - self.below + 0.5) / (self.upto - self.below)
        return [max(0.0, share - 2 / accuracy), share, min(1.0, share + 2 / accuracy)]

    def settle(self, value: float, r: dict) -> None:
        """Take the result from counts around ``value``, or narrow the bounds."""
        def at(k: int) -> float | None:
            if r["lt"] <= k < r["le"]:
                return value
            return r["prev"] if k == r["lt"] - 1 else r["next"] if k == r["le"] else None

        low, high = at(self.rank), at(self.upper)
        if low is not None and high is not None:
            part = self.position - self.rank
            self.result = low if low == high or part == 0 else (1 - part) * low + part * high
        elif self.rank < r["lt"]:
            self.hi, self.upto = r["prev"], r["lt"]
        else:
            self.lo, self.below = r["next"], r["le"]

    def start(self, n: int) -> None:
        self.upto = n
        self.position = (n - 1) * self.prob
        self.rank, self.upper = math.floor(self.position), math.ceil(self.position)


def exact_quantiles(df: DataFrame, columns: dict[str, Column], probs: tuple[float, ...],
                    accuracy: int = ACCURACY) -> dict[str, list[float | None]]:
    """Quantiles of each expression's non-null values, interpolated between neighbouring ranks.

    A column without values gives None for every quantile. ``accuracy`` is the
    size of the sketches: a larger one needs fewer passes on long tables.
    ``df`` is read several times, so pass a stored table where rows are costly.
    """
    if not columns:
        return {}
    x = {c: e.cast("double") for c, e in columns.items()}
    first = df.agg(*[e for i, c in enumerate(x) for e in (
        F.count(x[c]).alias(f"n{i}"),
        F.percentile_approx(x[c], [s for p in probs for s in (max(0.0, p - 2 / accuracy), p, min(1.0, p + 2 / accuracy))],
                            accuracy).alias(f"v{i}"))]).first()
    searches, found = [], []
    for i, c in enumerate(x):
        for j, p in enumerate(probs):
            s = _Search(c, p)
            searches.append(s)
            if first[f"n{i}"]:
                s.start(first[f"n{i}"])
                found.append((s, first[f"v{i}"][3 * j:3 * j + 3]))
    while found:
        _count_around(df, x, found, accuracy)
        todo = [s for s, _ in found if s.result is None]
        if not todo:
            break
        r = df.agg(*[F.percentile_approx(s.inside(x[s.column]), s.guesses(accuracy), accuracy).alias(f"v{i}")
                     for i, s in enumerate(todo)]).first()
        found = [(s, r[f"v{i}"]) for i, s in enumerate(todo)]
    out: dict[str, list[float | None]] = {c: [] for c in columns}
    for s in searches:
        out[s.column].append(s.result)
    return out


def _count_around(df: DataFrame, x: dict[str, Column], found: list[tuple[_Search, list[float]]],
                  accuracy: int) -> None:
    """One pass that ranks every proposed value, then settles or narrows each search."""
    aggs = []
    for i, (s, (left, value, right)) in enumerate(found):
        e, v = x[s.column], F.lit(value)
        aggs += [F.count_if(e < v).alias(f"lt{i}"), F.count_if(e <= v).alias(f"le{i}"),
                 F.max(F.when(e < v, e)).alias(f"prev{i}"), F.min(F.when(e > v, e)).alias(f"next{i}")]
        if s.upto - s.below > accuracy // 2:  # below that the sketch is exact and the middle value settles it
            aggs += [F.count_if(e < F.lit(left)).alias(f"left{i}"), F.count_if(e <= F.lit(right)).alias(f"right{i}")]
    r = df.agg(*aggs).first().asDict()
    for i, (s, (left, value, right)) in enumerate(found):
        s.settle(value, {k: r[f"{k}{i}"] for k in ("lt", "le", "prev", "next")})
        if f"left{i}" in r and s.below < r[f"left{i}"] <= s.rank:
            s.lo, s.below = left, r[f"left{i}"]
        if f"right{i}" in r and s.upper < r[f"right{i}"] < s.upto:
            s.hi, s.upto = right, r[f"right{i}"]


def quantile(df: DataFrame, column: str, prob: float) -> float | None:
    """One exact quantile of one column."""
    return exact_quantiles(df, {column: F.col(column)}, (prob,))[column][0]
