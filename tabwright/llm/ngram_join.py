"""Joining documents whose word n-grams overlap: MinHash bands find them, full n-gram sets decide.

Two documents are linked when the Jaccard similarity of their sets of word
n-grams reaches a threshold; linked documents, directly or through others,
form a class. The work goes in four steps:

1. Documents with the same set of n-grams are folded into one, before anything is compared.
2. Every other set gets a MinHash signature, cut into bands. The number of
   bands and their rows follow from the threshold and the recall asked for. Sets that share a
   band are shuffled together; where their whole signatures agree well
   enough, they go into one cluster.
3. The full n-gram sets of a cluster are compared, each pair once, by matrix
   products over the n-grams that several of them hold.
4. The links found decide the classes.

No step emits pairs: tasks compare blocks of documents and return a row for each
document. Crowded bands and clusters are dealt to tasks in blocks, each pair of blocks being a
task's work, so no task holds a whole crowd.

A text with fewer words than an n-gram has its words as its only n-gram; texts
without words have none and link to nothing. Null texts count as empty. Rows
that repeat a key count as documents of their own, but share their class.
Columns other than key and text are not returned.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tabwright.llm import text_arrays as ta
from tabwright.session import materialize, ship_package

WORDS, SIMILARITY, RECALL = 5, 0.8, 0.999
#: Hash functions of a signature, at most.
MAX_HASHES = 128
#: Documents of a crowd that are compared with each other, or with as many others, at once.
BLOCK_DOCS = 512


def choose_bands(similarity: float, recall: float, hashes: int = MAX_HASHES) -> tuple[int, int]:
    """Bands and rows: the longest bands, so the fewest chance meetings, that still find pairs at ``similarity``."""
    for rows in range(hashes, 0, -1):
        bands = hashes // rows
        if 1 - (1 - similarity ** rows) ** bands >= recall:
            while bands > 1 and 1 - (1 - similarity ** rows) ** (bands - 1) >= recall:
                bands -= 1
            return bands, rows
    raise ValueError(f"{hashes} hashes cannot find pairs of similarity {similarity} with recall {recall}")


def ngram_sets(block: ta.Block, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the n-grams of every text, each once and in order, and the bounds of each text's hashes."""
    found = ta.find_words(block.data, block.bounds)
    hashes = ta.SpanHasher(block.data)(found.start, found.end)
    runs, at = ta.windows(hashes, found.first, words)
    owner = ta.text_of(found.first)[at]
    counts = np.diff(found.first)
    for text in np.flatnonzero((counts > 0) & (counts < words)).tolist():
        own = hashes[found.first[text]:found.first[text + 1]]
        whole, _ = ta.windows(own, np.array([0, len(own)]), len(own))
        runs, owner = np.append(runs, whole), np.append(owner, text)
    order = np.lexsort((runs, owner))
    runs, owner = runs[order], owner[order]
    if len(runs):
        new = np.append(True, (runs[1:] != runs[:-1]) | (owner[1:] != owner[:-1]))
        runs, owner = runs[new], owner[new]
    return runs, np.searchsorted(owner, np.arange(len(counts) + 1))


def signatures(sets: np.ndarray, bounds: np.ndarray, hashes: int) -> np.ndarray:
    """MinHash signatures (32 bits a hash) of all sets that are not empty."""
    first = bounds[:-1][bounds[:-1] < bounds[1:]]
    factors = np.random.default_rng(7).integers(1, 1 << 63, hashes, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    out = np.empty((len(first), hashes), np.uint32)
    for i, factor in enumerate(factors):
        out[:, i] = np.minimum.reduceat(sets * factor, first) >> np.uint64(32) if len(first) else 0
    return out


def sketch(docs: DataFrame, key: str, text: str, words: int, bands: int, rows: int) -> DataFrame:
    """Per document with words: its key, a hash of its n-gram set, a hash of each band, and a byte of each MinHash."""
    kind = docs.schema[key].dataType.simpleString()

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for b in ta.blocks(batch.column("t")):
                sets, bounds = ngram_sets(b, words)
                n = len(bounds) - 1
                total = np.append(np.uint64(0), np.cumsum(ta.mix(sets + np.uint64(1))))
                some = np.flatnonzero(np.diff(bounds))
                marks = signatures(sets, bounds, bands * rows)
                band = np.zeros((len(marks), bands), np.uint64)
                for i in range(rows):
                    band = ta.mix(band + marks[:, i::rows] + np.arange(bands, dtype=np.uint64))
                found = pa.ListArray.from_arrays(np.arange(0, band.size + 1, bands, dtype=np.int32), band.view(np.int64).ravel())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("k").slice(b.first, n).take(pa.array(some)),
                     pa.array((total[bounds[1:]] - total[bounds[:-1]]).view(np.int64)[some]), found,
                     pa.array([m.tobytes() for m in marks.astype(np.uint8)], pa.binary())], ["k", "set", "bands", "signature"])

    return docs.select(F.col(key).alias("k"), F.col(text).alias("t")).mapInArrow(
        make, f"k {kind}, set long, bands array<long>, signature binary")


def deal_blocks(rows: DataFrame, crowd: str, member: str, block_docs: int) -> DataFrame:
    """Send every row to the tasks in which its crowd is compared: one for each pair of blocks that its block is in.

    Adds ``low`` and ``high`` (the pair of blocks) and ``mine`` (the row's own). Crowds of one are left out.
    """
    sizes = rows.groupBy(crowd).agg(F.count("*").alias("#n")).where("`#n` > 1")
    blocks = F.ceil(F.col("#n") / F.lit(block_docs)).cast("int")
    mine = F.pmod(F.xxhash64(F.lit(3), member), F.col("#blocks")).cast("int")
    return (rows.join(sizes.select(crowd, blocks.alias("#blocks")), crowd).withColumn("mine", mine)
            .withColumn("#other", F.explode(F.sequence(F.lit(0), F.col("#blocks") - 1)))
            .withColumn("low", F.least("mine", "#other")).withColumn("high", F.greatest("mine", "#other"))
            .drop("#blocks", "#other"))


def _joined(pairs: np.ndarray) -> np.ndarray:
    """For a symmetric matrix of links, the first row that each row is connected to."""
    label = np.arange(len(pairs))
    while True:
        near = np.where(pairs, label[None, :], len(pairs)).min(axis=1)
        new = np.minimum(label, near)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def connected(edges: DataFrame) -> DataFrame:
    """``id, root``: the smallest id that each id of ``edges`` (columns a, b) is connected to.

    Every round takes the smallest root around and then the root's own root, so chains
    shrink by half; it ends when nothing changes.
    """
    both = materialize(edges.where("a != b").select("a", "b").union(edges.where("a != b").select("b", "a")).distinct())
    roots = materialize(both.groupBy(F.col("a").alias("id")).agg(F.least("id", F.min("b")).alias("root")))
    while True:
        around = (both.join(roots, both["b"] == roots["id"]).groupBy("a").agg(F.min("root").alias("near")))
        lower = (roots.join(around, roots["id"] == around["a"])
                 .select("id", F.least("root", "near").alias("next"), F.col("root").alias("old")))
        above = roots.select(F.col("id").alias("up"), F.col("root").alias("top"))
        new = materialize(lower.join(above, lower["next"] == above["up"], "left")
                          .select("id", F.least("next", F.coalesce("top", "next")).alias("root"), "old"))
        if new.where("root != old").isEmpty():
            return new.select("id", "root")
        roots = new.select("id", "root")


def cluster(sets: DataFrame, similarity: float, bands: int, rows: int, block_docs: int) -> DataFrame:
    """Edges (a, b) that connect all sets which share a band and whose signatures agree nearly as ``similarity`` asks.

    Signatures go only to the bands that more than one set has.
    """
    hashes = bands * rows
    # four standard errors below the threshold: one linked pair in 30,000 is missed
    least = int(hashes * similarity - 4 * np.sqrt(hashes * similarity * (1 - similarity)))
    dealt = (deal_blocks(sets.select("id", F.explode("bands").alias("band")), "band", "id", block_docs)
             .select("id", "band", "low", "high").join(sets.select("id", "signature"), "id"))

    def compare(table: pa.Table) -> pa.Table:
        ids = table.column("id").to_numpy()
        marks = np.frombuffer(b"".join(table.column("signature").to_pylist()), np.uint8).reshape(len(ids), -1)
        order = np.argsort(ids)
        ids, marks = ids[order], marks[order]
        agree = np.zeros((len(ids), len(ids)), np.uint8)
        for column in marks.T:
            agree += column[:, None] == column[None, :]  # by chance in 1 of 256 cases
        label = _joined(agree >= least)
        apart = label != np.arange(len(ids))
        return pa.table({"a": ids[apart], "b": ids[label[apart]]})

    return dealt.groupBy("band", "low", "high").applyInArrow(compare, "a long, b long").distinct()


def count_links(ids: np.ndarray, mine: np.ndarray, sets: list[np.ndarray], similarity: float,
                same_block: bool) -> tuple[np.ndarray, np.ndarray]:
    """Links of every document within the pair of blocks, and the smallest id it is connected to there."""
    size = np.array([len(s) for s in sets], np.int64)
    owner = np.repeat(np.arange(len(sets)), size)
    grams, column = np.unique(np.concatenate(sets), return_inverse=True)
    often = np.flatnonzero(np.bincount(column, minlength=len(grams)) > 1)
    place = np.full(len(grams), -1)
    place[often] = np.arange(len(often))
    column = place[column]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    for low in range(0, len(often), 4096):
        inside = (column >= low) & (column < low + 4096)
        held = np.zeros((len(sets), min(4096, len(often) - low)), np.float32)
        held[owner[inside], column[inside] - low] = 1
        shared += held @ held.T
    union = size[:, None] + size[None, :] - shared
    linked = shared >= similarity * union - 1e-6 * union
    np.fill_diagonal(linked, False)
    if not same_block:  # pairs within one block are counted where that block meets itself
        linked &= mine[:, None] != mine[None, :]
    return linked.sum(axis=1), ids[_joined(linked)]


def join_similar(docs: DataFrame, *, key: str = "doc_id", text: str = "text", words: int = WORDS,
                 similarity: float = SIMILARITY, recall: float = RECALL, block_docs: int = BLOCK_DOCS) -> DataFrame:
    """One row per document: key, ``class_id``, ``same_id``, ``n_links``.

    ``class_id`` is the smallest key of the document's class, ``same_id`` the smallest key with the same set of
    n-grams, and ``n_links`` the number of other n-gram sets it is linked to. Keys must be whole numbers.
    """
    spark = docs.sparkSession
    ship_package(spark)
    bands, rows = choose_bands(similarity, recall)
    marked = materialize(sketch(docs, key, text, words, bands, rows))
    # a set's id is its hash: unlike a key it is never null and never stands for two sets
    sets = marked.groupBy(F.col("set").alias("id")).agg(
        F.min("k").alias("same_id"), F.first("bands").alias("bands"), F.first("signature").alias("signature"))
    clusters = connected(cluster(sets, similarity, bands, rows, block_docs))

    members = (marked.select("set", "k").join(clusters, F.col("set") == F.col("id"))
               .groupBy("id", "root").agg(F.min("k").alias("k")))
    chosen = docs.select(F.col(key).alias("key"), F.col(text).alias("t")).join(members, F.col("key").eqNullSafe(F.col("k")))

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for b in ta.blocks(batch.column("t")):
                found, bounds = ngram_sets(b, words)
                part = batch.slice(b.first, len(bounds) - 1)
                total = np.append(np.uint64(0), np.cumsum(ta.mix(found + np.uint64(1))))
                right = (total[bounds[1:]] - total[bounds[:-1]]).view(np.int64) == part.column("id").to_numpy()
                held = [found[i:j].tobytes() for i, j in zip(bounds.tolist(), bounds[1:].tolist())]
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), part.column("root"), pa.array(held, pa.binary())], ["id", "root", "grams"]
                ).filter(pa.array(right))  # a repeated key brings texts of other sets along

    full = (chosen.select("id", "root", "t").mapInArrow(gather, "id long, root long, grams binary"))
    dealt = deal_blocks(full, "root", "id", block_docs)

    def verify(group: tuple, table: pa.Table) -> pa.Table:
        ids, first = np.unique(table.column("id").to_numpy(), return_index=True)  # rows of equal sets may come twice
        table = table.take(pa.array(first))
        grams = [np.frombuffer(x, np.uint64) for x in table.column("grams").to_pylist()]
        links, near = count_links(ids, table.column("mine").to_numpy(), grams, similarity,
                                  group[1].as_py() == group[2].as_py())
        return pa.table({"id": ids, "links": links, "near": near})

    links = materialize(dealt.groupBy("root", "low", "high").applyInArrow(verify, "id long, links long, near long"))
    classes = connected(links.select(F.col("id").alias("a"), F.col("near").alias("b")))
    counts = links.groupBy("id").agg(F.sum("links").alias("n_links"))
    found = (sets.select("id", "same_id").join(classes, "id", "left").join(counts, "id", "left")
             .withColumn("root", F.coalesce("root", "id")))
    smallest = found.groupBy("root").agg(F.min("same_id").alias("class_id"))
    found = found.join(smallest, "root").select("id", "same_id", "class_id", F.coalesce("n_links", F.lit(0)).alias("n_links"))
    with_words = marked.select("k", "set").join(found, F.col("set") == F.col("id")).select("k", "class_id", "same_id", "n_links")
    empty = docs.where(F.col(text).isNull() | (F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]")) == 0))
    return with_words.union(empty.select(key, key, key, F.lit(0).cast("long"))).withColumnRenamed("k", key)


def keep_one(docs: DataFrame, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with the smallest key of every class of similar documents; keys must be unique."""
    kept = join_similar(docs, key=key, text=text).where(F.col(key).eqNullSafe(F.col("class_id"))).select(F.col(key).alias("#k"))
    return docs.join(kept.distinct(), F.col(key).eqNullSafe(F.col("#k")), "left_semi")
