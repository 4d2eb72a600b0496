"""A reproducible shuffle of a table into shards.

Every row has a number from 0 to N-1. A Feistel network permutes the numbers, and the
permuted number gives the shard and the place in it. Both can be computed for any row
number without the table, and the inverse needs no stored order either.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.numbering import numbered

ROUNDS = 6


def grid(total: int) -> tuple[int, int]:
    """Two factors whose product is ``total`` or little more, both near its square root."""
    root = max(1, math.isqrt(max(total, 1)))
    return min(((a, -(-total // a)) for a in range(root, root + min(root, 500) + 1)), key=lambda f: f[0] * f[1])


def permuted(number: Column, total: int, seed: int = 0) -> Column:
    """Where ``number`` goes in a permutation of 0 to ``total`` - 1.

    The network permutes a grid of a little over ``total`` cells, changing row and column
    in turn by a hash of the other. A number that lands in one of the few cells beyond
    ``total`` walks on along its cycle until it comes back inside, which takes at most
    one step for each such cell.
    """
    rows, columns = grid(total)

    def network(x: Column) -> Column:
        start = F.struct(F.floor(x / F.lit(columns)).cast("long").alias("r"), F.pmod(x, F.lit(columns)).cast("long").alias("c"))

        def turn(cell: Column, k: Column) -> Column:
            row, column = cell["r"], cell["c"]
            moved_row = F.pmod(row + F.pmod(F.xxhash64(column, k, F.lit(seed)), F.lit(rows)), F.lit(rows))
            moved_column = F.pmod(column + F.pmod(F.xxhash64(row, k, F.lit(seed)), F.lit(columns)), F.lit(columns))
            even = k % 2 == 0
            return F.struct(F.when(even, moved_row).otherwise(row).alias("r"), F.when(even, column).otherwise(moved_column).alias("c"))

        return F.aggregate(F.array(*[F.lit(k) for k in range(ROUNDS)]), start, turn, lambda cell: cell["r"] * columns + cell["c"])

    beyond = rows * columns - total
    once = network(number.cast("long"))
    if beyond == 0:
        return once
    return F.aggregate(F.sequence(F.lit(1), F.lit(beyond)), once, lambda x, _: F.when(x < total, x).otherwise(network(x)))


def shuffled_into_shards(rows: DataFrame, identity: list[str], shards: int = 16, seed: int = 0) -> DataFrame:
    """``rows`` with ``shard`` (0 to ``shards`` - 1) and ``slot`` (0, 1, 2 ... in each shard).

    Shard sizes differ by one row at most. The result depends on the values of
    ``identity`` alone; rows equal in all of them are interchangeable. An empty table
    gives an empty result. Columns already named shard or slot are replaced.
    """
    rows = rows.drop("shard", "slot")
    total = rows.count()
    placed = numbered(rows, identity, "_number", total=total)
    placed = placed.withColumn("_place", permuted(F.col("_number"), total, seed))
    shard, slot = F.pmod("_place", F.lit(shards)).cast("int"), F.floor(F.col("_place") / shards).cast("long")
    return placed.withColumns({"shard": shard, "slot": slot}).drop("_number", "_place")


def document_shards(docs: DataFrame, shards: int = 16, seed: int = 0) -> DataFrame:
    """The shard and slot of every document, with the size and checksum of its text.

    ``size`` is the UTF-8 length of the text plus 1, NULL counting as empty. Rows are
    dealt so that shards hold equal numbers of rows (law ``rows``).
    """
    text = F.coalesce("text", F.lit(""))
    digest = docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32")).checkpoint()
    placed = shuffled_into_shards(digest, ["doc_id", "size", "text_crc32"], shards, seed)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
