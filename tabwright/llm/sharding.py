"""Dealing documents to shards through a permutation-filled lookup table.

Every shard has its own preference order of the slots of a table of prime
size. The shards take turns, each claiming the free slot it prefers most, until
all slots are taken: shares differ by one slot at most, and when a shard is
added or removed few slots change hands. A document's key picks its slot, the broadcast
table its shard, in constant time and without a shuffle.

A null key picks a slot like any other, so documents without a key share a shard;
rows that repeat a key do too, unless more columns are given as key.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, functions as F

from tabwright.llm.lookup import lookup_table

#: Slots of the table; a prime well above the number of shards.
TABLE_SIZE = 65_537


def fill_table(shards: list[str], size: int = TABLE_SIZE) -> list[int]:
    """The shard (its place in ``shards``) that holds each slot. ``size`` must be prime."""
    if not 0 < len(shards) <= size:
        raise ValueError(f"between 1 and {size} shards fit the table, not {len(shards)}")
    orders = []
    for name in shards:
        digest = hashlib.sha256(name.encode()).digest()
        orders.append([int.from_bytes(digest[:8]) % size, int.from_bytes(digest[8:16]) % (size - 1) + 1])
    table, taken = [-1] * size, 0
    while True:
        for shard, order in enumerate(orders):
            while table[order[0]] >= 0:
                order[0] = (order[0] + order[1]) % size
            table[order[0]] = shard
            taken += 1
            if taken == size:
                return table


def place(docs: DataFrame, shards: list[str], *, key: str | list[str] = "doc_id", slot: str = "slot",
          shard: str = "shard") -> DataFrame:
    """``docs`` with the slot and the shard number of every row; columns of these names are replaced."""
    keys = [key] if isinstance(key, str) else key
    table = lookup_table(docs.sparkSession, fill_table(shards), slot, shard)
    chosen = docs.withColumn("#slot", F.pmod(F.xxhash64(*keys), F.lit(TABLE_SIZE)).cast("int")).drop(slot, shard)
    return chosen.join(F.broadcast(table), chosen["#slot"] == table[slot]).drop("#slot")


def write_shards(docs: DataFrame, shards: list[str], folder: str, *, key: str | list[str] = "doc_id") -> None:
    """Write ``docs`` as Parquet, one subfolder ``shard=<number>`` for each shard.

    Rows are dealt to tasks by ranges of shard and slot, so a large shard is
    written by many tasks and a task writes to few shards.
    """
    placed = place(docs, shards, key=key)
    placed.repartitionByRange("shard", "slot").write.partitionBy("shard").parquet(folder)
