"""How far the sources of a corpus diverge in the words they use, per language.

For every two sources of a language a symmetric chi-square distance is summed over all
terms. Most terms miss in most sources, so the sum starts from what it would be if no term
occurred anywhere, and is corrected for the counts that are not zero:

1. for each source and count, how often it occurs, against the zeros of every other source;
2. for each two sources that both have a term, the rest, from a frequent-pattern tree.

The tree takes each term's counts, ordered by source, as a path from the root. Terms whose
counts begin alike share nodes, and a node knows how many terms pass it. The correction for
two sources is computed once for each node and each of its ancestors, times the node's
terms. Rows are dealt by ranges of their paths, so that those which share a beginning meet;
each batch of sorted rows grows a tree of its own, and the sums are added up.

All arithmetic is exact. The rate of a count is a whole number of billionths.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DOCUMENTS_PER_TERM = 10
TOP_TERMS = 10
TERMS_IN_MEMORY = 500_000
SOURCES_TO_BROADCAST = 100_000
# Bytes of UTF-8 text as the term splitter sees them: A-Z in lower case, other ASCII but a-z as spaces.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def term_counts(docs: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``term``, its occurrences ``n`` and the ``docs`` that hold it, counted within tasks.

    A term is a run of letters, any character beyond ASCII being one. A task may return
    several rows for one term, so the counts have to be summed.
    """
    fields = pa.schema([("lang", pa.string()), ("source", pa.string()), ("term", pa.string()), ("n", pa.int64()), ("docs", pa.int64())])

    def counted(found: dict[tuple, tuple[Counter, Counter]]) -> Iterator[pa.RecordBatch]:
        for (lang, source), (n, holding) in found.items():
            terms = list(n)
            for at in range(0, len(terms), 50_000):
                some = terms[at : at + 50_000]
                columns = [pa.array([lang] * len(some)), pa.array([source] * len(some)), pa.array(some, pa.binary()).cast(pa.string()),
                           pa.array([n[t] for t in some], pa.int64()), pa.array([holding[t] for t in some], pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, schema=fields)
        found.clear()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[tuple, tuple[Counter, Counter]] = defaultdict(lambda: (Counter(), Counter()))
        for batch in batches:
            for lang, source, text in zip(*(batch.column(c).to_pylist() for c in ("lang", "source", "text")), strict=True):
                terms = text.encode().translate(LETTERS).split()
                n, holding = found[lang, source]
                n.update(terms)
                holding.update(set(terms))
            if sum(len(n) for n, _ in found.values()) > TERMS_IN_MEMORY:
                yield from counted(found)
        yield from counted(found)

    return docs.select("lang", "source", "text").mapInArrow(count, "lang string, source string, term string, n long, docs long")


def _div(a: Column, b: Column) -> Column:
    return F.call_function("div", a, b)


def rate(n: Column, size: Column) -> Column:
    """``1 + floor(10**9 * (n + 2) / size)`` by long division, exact while ``size`` is below 10**14."""
    size = F.greatest(size, F.lit(1))
    high = (n + 2) * 31_250
    return _div(high, size) * 32_000 + _div((high % size) * 32_000, size) + 1


def gap(p: Column, q: Column) -> Column:
    """The distance that one term adds between two rates."""
    return _div((p - q) * (p - q), p + q)


def _gap(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def tree_corrections(lang: np.ndarray, terms: np.ndarray, lengths: np.ndarray, items: pd.DataFrame) -> pd.DataFrame:
    """What two sources that share terms add to their distance: ``lang``, ``a``, ``b``, ``value``.

    Path ``i`` has ``lengths[i]`` items and stands for ``terms[i]`` terms of language
    ``lang[i]``. ``items`` holds the items of all paths one after the other: ``source``,
    ``n``, and the source's ``rate`` at that count and at ``zero``. The tree grows by depth;
    a node is its item and the number of its parent.
    """
    source, n, p, zero = (items[c].to_numpy() for c in ("source", "n", "rate", "zero"))
    first = np.cumsum(lengths) - lengths
    node = lang.astype(np.int64)  # each path's deepest node so far, at first the root of its language
    levels: list[tuple[np.ndarray, np.ndarray]] = []
    found = []
    for depth in range(int(lengths.max(initial=0))):
        paths = np.flatnonzero(lengths > depth)
        at = first[paths] + depth
        order = np.lexsort((n[at], source[at], node[paths]))
        at, parent = at[order], node[paths[order]]
        new = np.append(True, (np.diff([n[at], source[at], parent]) != 0).any(axis=0))
        own, up, passing = at[new], parent[new], np.add.reduceat(terms[paths[order]], np.flatnonzero(new))
        node[paths[order]] = np.cumsum(new) - 1
        levels.append((own, up))
        pairs = []
        for item, above in reversed(levels[:-1]):
            other = item[up]
            both = _gap(p[own], p[other]) - _gap(p[own], zero[other]) - _gap(zero[own], p[other]) + _gap(zero[own], zero[other])
            pairs.append((source[other], both * passing))
            up = above[up]
        found += [pd.DataFrame({"lang": up, "a": a, "b": source[own], "value": value}) for a, value in pairs]
    if not found:
        return pd.DataFrame({c: np.zeros(0, np.int64) for c in ("lang", "a", "b", "value")})
    return pd.concat(found).groupby(["lang", "a", "b"], as_index=False).sum()


def _shared_terms(paths: DataFrame) -> DataFrame:
    """Tree corrections of all paths: ``lang``, sources ``a`` < ``b`` and ``value``, in partial sums."""

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch.column("lang").dictionary_encode()
            path = batch.column("path")
            items = pd.DataFrame({f.name: path.flatten().field(i).to_numpy() for i, f in enumerate(path.type.value_type)})
            lengths = np.diff(path.offsets.to_numpy()).astype(np.int64)
            sums = tree_corrections(names.indices.to_numpy(), batch.column("terms").to_numpy(), lengths, items)
            lang = names.dictionary.take(pa.array(sums["lang"].to_numpy()))
            yield pa.RecordBatch.from_arrays([lang, *(pa.array(sums[c].to_numpy(), pa.int64()) for c in ("a", "b", "value"))], names=["lang", "a", "b", "value"])

    dealt = paths.repartitionByRange("lang", "path").sortWithinPartitions("lang", "path")
    return dealt.mapInArrow(grow, "lang string, a long, b long, value long")


def divergence(docs: DataFrame, documents_per_term: int = DOCUMENTS_PER_TERM, top_terms: int = TOP_TERMS) -> DataFrame:
    """Distances between the sources of each language, and the terms that set a source apart.

    Only ``text``, ``lang`` and ``source`` are read; NULL counts as ''. A language keeps the
    terms of at least ``documents_per_term`` of its documents, repeated rows counting each.
    With ``n`` occurrences, a source's rate of a term is ``1 + floor(10**9 * (n + 2) / (N + 2 * V))``,
    ``N`` being its occurrences of all V kept terms; a language has rates in the same way.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``. Part `pair` has
    a row for each other source of the language, with the sum over all kept terms of
    ``(p - q) ** 2 // (p + q)``. Part `term` has the ``top_terms`` terms that the source uses
    more than its language does. Ranks fall with the value; ties go by the item's UTF-8 bytes.
    A language without kept terms has distances of 0 and no terms; one source alone has no
    pairs. An empty table gives an empty result.
    """
    docs = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("text", "lang", "source")))
    numbered = F.row_number().over(Window.partitionBy("lang").orderBy("source")).cast("long") - 1
    sources = docs.select("lang", "source").distinct().withColumn("number", numbered).checkpoint()
    # Tables with an entry per source go to all tasks while they are small; beyond that, joins shuffle.
    small = F.broadcast if sources.count() <= SOURCES_TO_BROADCAST else lambda table: table

    counts = term_counts(docs).join(small(sources), ["lang", "source"]).repartition("lang", "term")
    counts = counts.groupBy("lang", "term", "number").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    path = F.array_sort(F.collect_list(F.struct(F.col("number").alias("source"), "n")))
    terms = counts.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("n"), path.alias("path"))
    terms = terms.where(F.col("docs") >= documents_per_term).drop("docs").checkpoint()

    # How many terms of a language occur so often in a source; from it follow the sizes N + 2 * V.
    spread = terms.select("lang", F.explode("path").alias("i")).groupBy("lang", F.col("i.source").alias("number"), F.col("i.n").alias("n"))
    spread = spread.agg(F.count("*").alias("terms")).checkpoint()
    langs = terms.groupBy("lang").agg(F.count("*").alias("v"), F.sum("n").alias("lang_n"))
    sizes = spread.groupBy("lang", "number").agg(F.sum(F.col("n") * F.col("terms")).alias("n"))
    sizes = sources.join(sizes, ["lang", "number"], "left").join(langs, "lang", "left").na.fill(0, ["n", "v", "lang_n"])
    sizes = sizes.select("lang", "source", "number", "v", (F.col("n") + 2 * F.col("v")).alias("size"), (F.col("lang_n") + 2 * F.col("v")).alias("lang_size"))
    sizes = sizes.withColumn("zero", rate(F.lit(0), F.col("size"))).checkpoint()
    by_lang = small(sizes.groupBy("lang", "lang_size").agg(F.array_sort(F.collect_list(F.struct("number", "size"))).alias("sizes")))

    # Each item of a path with its rates. Sources are numbered from 0, so a number is a place in the list of sizes.
    def rates(i: Column) -> Column:
        size = F.get("sizes", i["source"].cast("int"))["size"]
        return F.struct(i["source"].alias("source"), i["n"].alias("n"), rate(i["n"], size).alias("rate"), rate(F.lit(0), size).alias("zero"))

    paths = terms.groupBy("lang", "path").agg(F.count("*").alias("terms")).join(by_lang, "lang")
    shared = _shared_terms(paths.select("lang", F.transform("path", rates).alias("path"), "terms"))

    a, b = sizes.select("lang", F.col("number").alias("a"), "v", "size", "zero"), sizes.select("lang", F.col("number").alias("b"), F.col("zero").alias("other"))
    nowhere = a.join(b, "lang").where("a != b").select("lang", "a", "b", (F.col("v") * gap(F.col("zero"), F.col("other"))).alias("value"))
    alone = spread.withColumnRenamed("number", "a").join(a.drop("v"), ["lang", "a"]).join(b, "lang").where("a != b")
    added = gap(rate(F.col("n"), F.col("size")), F.col("other")) - gap(F.col("zero"), F.col("other"))
    alone = alone.groupBy("lang", "a", "b").agg(F.sum(F.col("terms") * added).alias("value"))
    one_way = alone.union(shared)
    pairs = nowhere.union(one_way).union(one_way.select("lang", "b", "a", "value"))
    pairs = pairs.groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))
    names = sizes.select("lang", F.col("number").alias("a"), "source")
    pairs = pairs.join(names, ["lang", "a"]).join(names.select("lang", F.col("a").alias("b"), F.col("source").alias("item")), ["lang", "b"])
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", "value").withColumn("rank", _rank())

    used = terms.join(by_lang, "lang").select("lang", "term", F.explode(F.transform("path", rates)).alias("i"), rate(F.col("n"), F.col("lang_size")).alias("q"))
    used = used.where("i.rate > q").select("lang", F.col("i.source").alias("a"), F.col("term").alias("item"), gap(F.col("i.rate"), F.col("q")).alias("value"))
    used = used.withColumn("rank", _rank("a")).where(F.col("rank") <= top_terms)
    used = used.join(names, ["lang", "a"]).select("lang", "source", F.lit("term").alias("part"), "item", "value", "rank")
    return pairs.union(used)


def _rank(source: str = "source") -> Column:
    return F.row_number().over(Window.partitionBy("lang", source).orderBy(F.desc("value"), "item"))
