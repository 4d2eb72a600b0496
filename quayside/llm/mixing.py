"""Mixing sources to target weights by systematic sampling.

Each source gets a target size. Target over size is the number of copies expected of
every document of the source. Laid end to end in order of size, the expected copies form
a line; a document is emitted once for every whole number that its stretch of the line
crosses, counted from one random offset. The words taken then miss the target by little
more than one document. In a small source one document may be much, so of a few evenly
spaced offsets from a random start, the one whose total comes nearest the target is used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.llm.numbering import numbered, words_in

WEIGHTS = (5, 2, 1)
MOST_COPIES = 3
OFFSETS = 16


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """Target size of each source; ``sizes`` has one row per source: no_source, source_name, source_size.

    Sources in order of their name, NULL last, weigh ``weights`` in turn and share the
    size of the whole corpus. No target exceeds ``most`` times the source's own size;
    what is cut off goes to the other sources by weight. Sources fill up in the order of
    ``most * size / weight``, so one running sum finds those that are full.
    """
    by_name = Window.orderBy("no_source", "source_name")
    order = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))).cast("int")
    weighed = sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), order + 1))
    weighed = weighed.withColumn("most", F.col("source_size") * float(most)).withColumn("level", F.col("most") / F.col("weight"))
    before = Window.orderBy("level", "no_source", "source_name").rowsBetween(Window.unboundedPreceding, -1)
    rest = Window.orderBy("level", "no_source", "source_name").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    shared = weighed.withColumn("share", left / F.sum("weight").over(rest))
    # The first source that its share does not fill fixes the share of all later ones.
    level = F.min(F.when(F.col("share") < F.col("level"), F.struct("level", "no_source", "source_name", "share"))).over(everything)["share"]
    target = F.least(F.col("most"), F.coalesce(level * F.col("weight"), F.col("most")))
    return shared.withColumn("target", target).select("no_source", "source_name", "source_size", "target")


def planned_copies(docs: DataFrame, identity: list[str], weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES, seed: int = 0) -> DataFrame:
    """``docs`` (with ``source`` and ``size``) plus ``source_size``, ``target`` and ``copies``.

    ``copies`` is 0 to ``most``. The same rows always give the same copies. A source
    whose documents are all empty has the target 0 and its documents 0 copies.
    """
    keys = ["no_source", "source_name"]
    docs = docs.withColumns({"no_source": F.col("source").isNull(), "source_name": F.coalesce("source", F.lit(""))})
    targets = source_targets(docs.groupBy(*keys).agg(F.sum("size").alias("source_size")), weights, most)
    # Classes of size about 4 % wide put documents in order of size; the number of classes is bounded.
    docs = docs.withColumn("size_class", F.floor(16 * F.log2(F.col("size") + 1)).cast("int"))
    placed = numbered(docs, ["size", *identity], "place", within=keys, by=["size_class"]).join(targets, keys)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    start = F.pmod(F.xxhash64("no_source", "source_name", F.lit(seed)), F.lit(1 << 20)) / float(1 << 20)

    def copies(offset: Column) -> Column:
        crossed = F.floor((F.col("place") + 1) * rate + offset) - F.floor(F.col("place") * rate + offset)
        return F.least(crossed, F.lit(most)).cast("int")

    totals = placed.groupBy(*keys).agg(F.first("target").alias("wanted"), *[F.sum(F.col("size") * copies(start + i / OFFSETS)).alias(f"_{i}") for i in range(OFFSETS)])
    nearest = F.array_min(F.array(*[F.struct(F.abs(F.col(f"_{i}") - F.col("wanted")), F.lit(i / OFFSETS).alias("shift")) for i in range(OFFSETS)]))
    placed = placed.join(totals.select(*keys, nearest["shift"].alias("shift")), keys)
    return placed.withColumn("copies", copies(start + F.col("shift"))).drop("size_class", "place", "shift", *keys)


def mixture(docs: DataFrame) -> DataFrame:
    """What the mix takes of every document: its size in words, its source's size and target, and the words taken."""
    digest = docs.select("doc_id", "source", words_in(F.col("text")).alias("size")).checkpoint()
    planned = planned_copies(digest, ["doc_id"])
    return planned.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).cast("long").alias("taken"), "copies")


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mixed corpus: every document as often as the mix takes it, with the columns of ``docs``."""
    whole = docs.select(F.struct("*").alias("row"), "doc_id", "source", F.xxhash64("text").alias("text_hash"), words_in(F.col("text")).alias("size"))
    planned = planned_copies(whole, ["doc_id", "text_hash"]).where("copies > 0")
    return planned.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")
