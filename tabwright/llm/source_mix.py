"""Mixing sources to target weights by a low-discrepancy schedule of equal-word blocks.

Each source's documents are shuffled and laid end to end as one stream of
words, cut into blocks of equal size. Golden-ratio points, mapped through the
cumulative target shares, deal the slots of the schedule to the sources, so any stretch of it
holds the sources in nearly their target shares. The k-th slot of a source takes its
k-th block, starting over when the stream ends; its last slot is cut so that
the source gives its target to the word.

Sizes count runs of characters other than space and ``\\t\\n\\v\\f\\r``. Null texts and texts without
words have size 0 and are never taken. A null source is a source of its own,
last in order. Rows that repeat a key are separate documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from tabwright.session import materialize

#: Words in a block.
BLOCK_WORDS = 4096
#: A source gives each of its words so many times, at most.
MAX_REPEATS = 3
#: Weights of the sources in order, repeating.
WEIGHTS = (1, 2, 3)
#: Rows over which a single window runs, on average.
CHUNK_ROWS = 100_000
#: Golden-ratio steps on a circle of 2^31 points.
CIRCLE, STEP = 1 << 31, 1_327_217_885
#: Equal parts of the unit interval by which points and sources meet.
CELLS = 1024


def word_count(text: str) -> Column:
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def running_total(rows: DataFrame, group: str, chunk: str, order: list[str], value: Column, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows of the same group that come before.

    ``chunk`` numbers consecutive stretches of the order. Windows run within
    one chunk of one group and over the totals of chunks, so a group may hold any share of the rows.
    """
    rows = rows.withColumn("#v", value)
    before = Window.partitionBy(group).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    inside = Window.partitionBy(group, chunk).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (rows.groupBy(group, chunk).agg(F.sum("#v").alias("#n"))
               .select(group, chunk, F.coalesce(F.sum("#n").over(before), F.lit(0)).alias("#before")))
    return (rows.withColumn("#inside", F.coalesce(F.sum("#v").over(inside), F.lit(0))).join(offsets, [group, chunk])
            .withColumn(name, F.col("#before") + F.col("#inside")).drop("#v", "#inside", "#before"))


def source_targets(sized: DataFrame, *, weights: tuple[int, ...] = WEIGHTS, repeats: int = MAX_REPEATS) -> DataFrame:
    """One row per source of ``sized`` (columns source, size): its number, ``source_size`` and ``target`` words.

    The targets share all words by weight; none is above ``repeats`` times its
    source's size. What a source cannot give goes to the others by weight. So a target is
    the smaller of that limit and weight times one common level; the level is
    found by settling the sources in the order in which they reach their limit.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    order = Window.orderBy("full_at", "s")
    earlier, later = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(F.col("s") - 1, F.lit(len(weights))) + 1).cast("int"))
    return (sized.groupBy("source").agg(F.sum("size").alias("source_size"))
            .withColumn("s", F.row_number().over(by_name)).withColumn("weight", weight)
            .withColumn("full_at", repeats * F.col("source_size") / F.col("weight"))
            .withColumn("left", F.sum("source_size").over(Window.partitionBy())
                        - repeats * F.coalesce(F.sum("source_size").over(earlier), F.lit(0)))
            .withColumn("level", F.col("left") / F.sum("weight").over(later))
            # the first source that stays below its limit sets the level for all after it
            .withColumn("level", F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", "s", "level")))
                        .over(Window.partitionBy())["level"])
            .select("s", "source", "source_size",
                    F.least(repeats * F.col("source_size").cast("double"),
                            F.col("weight") * F.col("level")).alias("target")))


def lay_out(docs: DataFrame, *, key: str = "doc_id", text: str = "text", source: str = "source", seed: int = 1,
            weights: tuple[int, ...] = WEIGHTS, repeats: int = MAX_REPEATS) -> DataFrame:
    """Every document's size, its source's target and its place in the shuffled stream of its source.

    Columns: key, mark (a hash of the text), s, size, source_size, target, at (words of the source before it).
    """
    sized = materialize(docs.select(F.col(key).alias("key"), F.xxhash64(text).alias("mark"),
                                    F.col(source).alias("source"), word_count(text).alias("size")))
    chunks = max(1, -(-sized.count() // CHUNK_ROWS))
    targets = source_targets(sized, weights=weights, repeats=repeats)
    rows = (sized.join(targets, sized["source"].eqNullSafe(targets["source"])).drop("source")
            .withColumn("turn", F.xxhash64(F.lit(seed), "key", "mark")))
    # the upper bits of the shuffled order number its chunks
    rows = rows.withColumn("chunk", F.floor(F.shiftrightunsigned("turn", 33) * F.lit(chunks) / F.lit(CIRCLE)))
    rows = rows.withColumn("turn", F.shiftrightunsigned("turn", 1))
    return materialize(running_total(rows, "s", "chunk", ["turn", "key", "mark"], F.col("size"), "at")
                       .select("key", "mark", "s", "size", "source_size", "target", "at"))


def schedule(laid: DataFrame, *, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The slots of the mix in order: ``slot, s, block, words`` (words of the block that the slot takes)."""
    size, quota, b = F.col("source_size"), F.round("target").cast("long"), F.lit(block_words)
    sources = (laid.where("size > 0").select("s", "source_size", "target").distinct().withColumn("quota", quota)
               .withColumn("blocks", F.ceil(size / b)).withColumn("rounds", F.floor(F.col("quota") / size))
               .withColumn("slots", F.col("rounds") * F.col("blocks") + F.ceil((F.col("quota") % size) / b))
               .where("slots > 0"))
    by_number = Window.orderBy("s").rowsBetween(Window.unboundedPreceding, 0)
    sources = materialize(sources.withColumn("high", F.sum("slots").over(by_number)))
    total = sources.agg(F.max("high")).first()[0] or 0

    low, high = (F.col("high") - F.col("slots")) / F.lit(total), F.col("high") / F.lit(total)
    ranges = sources.select("s", low.alias("low"), high.alias("high"), F.explode(F.sequence(
        F.floor(low * CELLS), F.least(F.floor(high * CELLS), F.lit(CELLS - 1)))).alias("cell"))
    point = F.pmod(F.pmod("id", F.lit(CIRCLE)) * F.lit(STEP), F.lit(CIRCLE)) / F.lit(CIRCLE)
    points = laid.sparkSession.range(total).select(F.col("id").alias("slot"), point.alias("point"))
    dealt = (points.withColumn("cell", F.floor(F.col("point") * CELLS)).join(ranges, "cell")
             .where("point >= low and point < high").withColumn("chunk", F.floor(F.col("slot") / CHUNK_ROWS)))
    dealt = running_total(dealt, "s", "chunk", ["slot"], F.lit(1), "rank").select("s", "rank", "slot")

    # points miss a source's number of slots by a few; those left over come last
    wanted = sources.withColumn("rank", F.explode(F.sequence(F.lit(0), F.col("slots") - 1)))
    block = F.pmod("rank", F.col("blocks"))
    taken = F.floor(F.col("rank") / F.col("blocks")) * size + block * b
    return (wanted.join(dealt, ["s", "rank"], "left")
            .select(F.coalesce("slot", F.lit(total) + F.col("rank")).alias("slot"), "s", block.alias("block"),
                    F.least(b, size - block * b, F.col("quota") - taken).alias("words")))


def mix(laid: DataFrame, *, block_words: int = BLOCK_WORDS) -> DataFrame:
    """What the mix reads, by slot: ``slot, s, at`` (the document), ``first`` and ``words`` (a stretch of its words)."""
    b, end = F.lit(block_words), F.col("at") + F.col("size")
    pieces = (laid.where("size > 0")
              .select("s", "at", "size", F.explode(F.sequence(F.floor(F.col("at") / b), F.floor((end - 1) / b))).alias("block")))
    start = F.greatest("at", F.col("block") * b)
    stop = F.least(end, F.col("block") * b + F.col("words"))
    return (pieces.join(schedule(laid, block_words=block_words), ["s", "block"])
            .select("slot", "s", "at", (start - F.col("at")).alias("first"), (stop - start).alias("words"))
            .where("words > 0"))


def taken_words(laid: DataFrame, *, block_words: int = BLOCK_WORDS) -> DataFrame:
    """``laid`` with ``taken``: the words of each document in the mix, repeats counted."""
    taken = mix(laid, block_words=block_words).groupBy("s", "at").agg(F.sum("words").alias("taken"))
    some = laid.where("size > 0").join(taken, ["s", "at"], "left")
    none = laid.where("size = 0").withColumn("taken", F.lit(0).cast("long"))
    return some.withColumn("taken", F.coalesce("taken", F.lit(0))).unionByName(none)


def mixed_documents(docs: DataFrame, *, key: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """``docs`` as often as the mix takes them.

    A document cut by the end of a target counts by its larger part; the first of
    its source counts once at least, so that no source with a target is left out.
    """
    taken = taken_words(lay_out(docs, key=key, text=text, source=source))
    first = ((F.col("at") == 0) & (F.col("taken") > 0)).cast("int")
    copies = F.greatest(F.round(F.col("taken") / F.col("size")).cast("int"), first)
    times = (taken.where("size > 0").groupBy("key", "mark").agg(F.max(copies).alias("#times"))
             .where(F.col("#times") > 0).select(F.col("key").alias("#key"), F.col("mark").alias("#mark"), "#times"))
    found = docs.join(times, docs[key].eqNullSafe(times["#key"]) & (F.xxhash64(docs[text]) == times["#mark"]))
    return found.withColumn("#copy", F.explode(F.sequence(F.lit(1), "#times"))).select(docs.columns)
