"""Near-duplicate documents: a set similarity join on word shingles.

A document is the set of its runs of five words. Two documents link if the Jaccard
similarity of their sets is 0.8 or more. The join works on *keys*, hashes of shingles in a
global order from rare to frequent, and finds candidates by prefixes:

1. Documents with equal sets form one class and are compared once.
2. Shingles found in one class only cannot be shared. A class with a partner shares at
   least 80 % of its shingles, so all others leave here.
3. Of the rest, the rarest keys of a class form its prefix. It is long enough that a partner
   must have a signature in common with it: one rare key, or a combination of two frequent
   keys of the same token class. A prefix is extended until that holds in spite of combinations.
4. Classes that share signatures form clusters, and each cluster is verified exactly. Tasks
   get tiles of bounded size and return one component label per class, never pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.numbering import map_exactly
from quayside.llm.words import Words, chunks, mixed, words
from quayside.operators.components import components
from quayside.session import run_folder
from quayside.sources.store import TableStore

WIDTH = 5
SHINGLES_PER_BLOCK = 3_000_000
FREQUENT = 16  # classes that hold a shingle, from which on it is indexed in combinations
TILE = 1_500
COMMON_SHARE = 0.01
_TOKEN_BITS = 47
_MOST = (1 << 15) - 1


def shingles(found: Words) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text and the text of each, ordered by text. A text of under five words has one."""
    n = np.diff(found.first)
    counts = np.where(n >= WIDTH, n - WIDTH + 1, (n > 0).astype(np.int64))
    text = np.repeat(np.arange(len(n)), counts)
    at = np.arange(counts.sum()) + np.repeat(found.first[:-1] - (np.cumsum(counts) - counts), counts)
    length = np.minimum(n, WIDTH)[text]
    total = length.astype(np.uint64)
    for k in range(WIDTH):
        inside = k < length
        total[inside] = total[inside] * np.uint64(0x9E3779B97F4A7C15) + found.hashes[at[inside] + k]
    total = mixed(total)
    order = np.lexsort((total, text))
    total, text = total[order], text[order]
    new = np.ones(len(total), bool)
    new[1:] = (total[1:] != total[:-1]) | (text[1:] != text[:-1])
    return total[new], text[new]


def _sets(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Shingles, their texts, and the size and fingerprint of each text's set."""
    shingle, text = shingles(words(texts))
    size = np.bincount(text, minlength=len(texts))
    sums = np.concatenate(([np.uint64(0)], np.cumsum(mixed(shingle ^ np.uint64(0xA5A5A5A5)), dtype=np.uint64)))
    ends = np.cumsum(size)
    return shingle, text, size, mixed(sums[ends] - sums[ends - size] + size.astype(np.uint64))


def document_sets(docs: DataFrame) -> DataFrame:
    """One row per document, ``doc_id``, ``n`` (set size) and ``print``, and rows for shingles common in a chunk of texts.

    The latter have a ``common`` shingle and its number of texts ``n``.
    """

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].tolist()
            for part in chunks(texts):
                shingle, _, size, prints = _sets(texts[part])
                yield pd.DataFrame({"doc_id": batch["doc_id"].array[part], "n": size, "print": prints.view(np.int64), "common": pd.array([None] * len(size), "Int64")})
                common, count = np.unique(shingle, return_counts=True)
                often = count >= max(8, COMMON_SHARE * len(size))
                yield pd.DataFrame({"doc_id": [None] * int(often.sum()), "n": count[often], "print": 0, "common": pd.array(common[often].view(np.int64), "Int64")})

    return map_exactly(docs.select("doc_id", "text"), describe, "doc_id long, n long, print long, common long")


def shared_keys(docs: DataFrame, blocks: int, common: np.ndarray, similarity: float) -> DataFrame:
    """``print``, ``n`` and ``keys`` of each class that shares at least ``similarity`` of its shingles with other classes.

    A key holds the number of classes that have the shingle in its upper bits, so that
    keys sort from rare to frequent. Shingles are dealt to ``blocks`` groups by hash.
    Those in ``common`` are known to be shared and need no counting; they go to groups of
    their own by chunk of texts, so that no group holds all texts with one of them. The
    keys then return to their classes, which are dealt to as many groups again.
    """

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].tolist()
            for part in chunks(texts, 8_000_000):
                shingle, text, size, prints = _sets(texts[part])
                _, one = np.unique(prints, return_index=True)  # equal sets once
                keep = np.zeros(len(size), bool)
                keep[one] = True
                shingle, text = shingle[keep[text]], text[keep[text]]
                block = (shingle >> np.uint64(32)).astype(np.int64) % blocks
                if len(common):
                    at = np.minimum(np.searchsorted(common, shingle), len(common) - 1)
                    block = np.where(common[at] == shingle, -1 - int(prints[0] % np.uint64(max(blocks, 64))), block)
                order = np.argsort(block, kind="stable")
                for b, rows in zip(*_grouped(block[order], order), strict=True):
                    holder = text[rows]
                    starts = np.flatnonzero(np.diff(holder, prepend=-1))
                    yield pd.DataFrame(
                        {
                            "block": [b],
                            "prints": [prints[holder[starts]].tobytes()],
                            "sizes": [size[holder[starts]].astype(np.int32).tobytes()],
                            "counts": [np.diff(starts, append=len(holder)).astype(np.int32).tobytes()],
                            "low": [shingle[rows].astype(np.uint32).tobytes()],
                        }
                    )

    def count(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        prints, sizes, counts, low = (np.frombuffer(b"".join(rows[c]), t) for c, t in (("prints", np.int64), ("sizes", np.int32), ("counts", np.int32), ("low", np.uint32)))
        holder = np.repeat(np.arange(len(prints), dtype=np.int32), counts)
        _, first, same = np.unique(prints, return_index=True, return_inverse=True)
        once = first[same] == np.arange(len(prints))  # the same set may come from several chunks
        keep = once[holder]
        holder, low = holder[keep], low[keep]
        if key[0] >= 0:
            order = np.argsort(low, kind="stable")
            starts = np.flatnonzero(np.diff(low[order].astype(np.int64), prepend=-1))
            number = np.empty(len(low), np.int64)
            number[order] = np.repeat(np.diff(starts, append=len(low)), np.diff(starts, append=len(low)))
            holder, low, number = holder[number > 1], low[number > 1], number[number > 1]
            keys = (np.minimum(number, _MOST) << _TOKEN_BITS) | (low.astype(np.int64) + ((key[0] & 0x7FFF) << 32))
        else:
            keys = (np.int64(_MOST) << _TOKEN_BITS) | low.astype(np.int64)
        starts = np.flatnonzero(np.diff(holder, prepend=-1))
        held, number = holder[starts], np.diff(starts, append=len(holder))
        home = mixed(prints[held].view(np.uint64)).astype(np.int64) % blocks
        order = np.argsort(home, kind="stable")
        out = []
        for b, rows in zip(*_grouped(home[order], order), strict=True):
            own = np.concatenate([keys[i : i + k] for i, k in zip(starts[rows], number[rows], strict=True)])
            out.append((b, prints[held[rows]].tobytes(), sizes[held[rows]].tobytes(), number[rows].astype(np.int32).tobytes(), own.tobytes()))
        return pd.DataFrame(out, columns=["home", "prints", "sizes", "counts", "keys"])

    def gather(rows: pd.DataFrame) -> pd.DataFrame:
        prints, sizes, counts, keys = (np.frombuffer(b"".join(rows[c]), t) for c, t in (("prints", np.int64), ("sizes", np.int32), ("counts", np.int32), ("keys", np.int64)))
        holder = np.repeat(prints, counts)
        order = np.lexsort((keys, holder))
        keys, holder = keys[order], holder[order]
        new = np.ones(len(keys), bool)
        new[1:] = (keys[1:] != keys[:-1]) | (holder[1:] != holder[:-1])
        keys, holder = keys[new], holder[new]
        print_, first = np.unique(prints, return_index=True)
        begin, end = np.searchsorted(holder, print_), np.searchsorted(holder, print_, side="right")
        enough = np.flatnonzero(end - begin >= np.ceil(similarity * sizes[first] - 1e-9))
        return pd.DataFrame({"print": print_[enough], "n": sizes[first[enough]], "keys": pd.Series([keys[begin[i] : end[i]] for i in enough], dtype=object)})

    binaries = "prints binary, sizes binary, counts binary"
    dealt = docs.select("text").mapInPandas(deal, f"block long, {binaries}, low binary")
    found = dealt.groupBy("block").applyInPandas(count, f"home long, {binaries}, keys binary")
    return found.groupBy("home").applyInPandas(gather, "print long, n int, keys array<long>")


def _grouped(values: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Distinct values of a sorted array, and the rows of each."""
    starts = np.flatnonzero(np.diff(values, prepend=values[0] - 1)) if len(values) else np.zeros(0, int)
    return values[starts], np.split(rows, starts[1:]) if len(starts) else []


def signatures(keys: np.ndarray, n: int, similarity: float = 0.8) -> np.ndarray:
    """Signatures of a set of ``n`` shingles, ``keys`` being those that it shares with others.

    If t shingles of the set may be missing in a partner, a prefix is long enough once
    t + 1 signature places are covered: each rare key covers one, and of the frequent keys
    of a token class all but the first do, since two of them make a combination. The number
    of token classes follows the size of the set; partners may differ in size by one level,
    so combinations are made for two levels.
    """
    keys = np.sort(keys)
    places = n - math.ceil(similarity * n - 1e-9) + 1 - (n - len(keys))
    rare = (keys >> _TOKEN_BITS) < FREQUENT
    level = math.floor(math.log(n) / -math.log(similarity) + 1e-9)
    found = []
    for scheme in (level, level + 1):
        token_classes = int(0.2 * similarity**-scheme)
        if token_classes < 2:  # small sets have single keys only
            found.append(keys[:places])
            continue
        kind = (mixed(keys.view(np.uint64)) % np.uint64(token_classes)).astype(np.int64)
        kind[rare] = -1
        order = np.argsort(kind, kind="stable")
        first = np.ones(len(keys), bool)
        first[order[1:]] = kind[order][1:] != kind[order][:-1]
        covered = np.cumsum(rare | ~first)
        end = int(np.searchsorted(covered, places)) + 1
        found.append(keys[:end][rare[:end]])
        frequent, of = keys[:end][~rare[:end]], kind[:end][~rare[:end]]
        order = np.argsort(of, kind="stable")
        frequent, of = frequent[order], of[order]
        for gap in range(1, len(of)):
            pair = np.flatnonzero(of[gap:] == of[:-gap])
            if not len(pair):
                break
            both = mixed(frequent[pair].view(np.uint64) * np.uint64(3) + mixed(frequent[pair + gap].view(np.uint64)) + np.uint64(scheme))
            found.append(both.view(np.int64))
    return np.unique(np.concatenate(found))


def tile_labels(sets: list[np.ndarray], sizes: np.ndarray, split: int, similarity: float) -> np.ndarray:
    """Component labels among sets by their links; with ``split`` only between the first ``split`` sets and the others."""
    holder = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    values, number, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    number, holder = number[count[number] > 1], holder[count[number] > 1]
    used, number = np.unique(number, return_inverse=True)
    order = np.argsort(number, kind="stable")
    number, holder = number[order], holder[order]
    left, right = (slice(0, split), slice(split, None)) if split else (slice(None), slice(None))
    overlap = np.zeros((len(sizes[left]), len(sizes[right])), np.float32)
    for begin in range(0, len(used), 2_048):
        part = slice(*np.searchsorted(number, [begin, begin + 2_048]))
        held = np.zeros((len(sets), 2_048), np.float32)
        held[holder[part], number[part] - begin] = 1
        overlap += held[left] @ held[right].T
    union = sizes[left][:, None] + sizes[right][None] - overlap
    links = 100 * overlap.astype(float) >= 100 * similarity * union - 1e-6
    label = np.arange(len(sets))
    for row in np.flatnonzero(links.any(axis=1)):
        members = np.append(np.flatnonzero(links[row]) + split, row)
        labels = label[members]
        if labels.min() != labels.max():
            label[np.isin(label, labels)] = labels.min()
    return label


def linked(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` (the smallest ``doc_id`` reachable by links) for every document.

    Only ``doc_id`` and ``text`` are read, A to Z in lower case. Documents without words
    have no shingles and no links. Repeated rows are copies of each other. A row without
    ``doc_id`` takes part, and has the component of its group.
    """
    rows = document_sets(docs).checkpoint()
    sets = rows.where("common is null").select("doc_id", "n", "print")
    total = sets.agg(F.count("*").alias("docs"), F.coalesce(F.sum("n"), F.lit(0)).alias("n")).first()
    often = rows.where("common is not null").groupBy("common").agg(F.sum("n").alias("n")).where(F.col("n") >= max(64, COMMON_SHARE * total["docs"]))
    # Shingles of one document in a hundred or more: at most a hundred times the mean set size.
    common = np.sort(often.select("common").toPandas()["common"].to_numpy(np.int64).view(np.uint64))
    classes = sets.where("n > 0").groupBy("print").agg(F.min("doc_id").alias("class"))

    blocks = 1 + total["n"] // SHINGLES_PER_BLOCK
    candidates = shared_keys(docs, blocks, common, similarity)
    candidates = candidates.join(classes.where("class is not null"), "print").select("class", "n", "keys").checkpoint()

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for begin in range(0, len(batch), 500):
                part = batch.iloc[begin : begin + 500]
                each = [signatures(k, n, similarity) for k, n in zip(part["keys"], part["n"], strict=True)]
                yield pd.DataFrame({"class": np.repeat(part["class"].to_numpy(), [len(s) for s in each]), "signature": np.concatenate(each)})

    signed = candidates.mapInPandas(sign, "class long, signature long").checkpoint()
    first = signed.groupBy("signature").agg(F.min("class").alias("b"), F.max("class").alias("last")).where("b < last").select("signature", "b")
    clusters = components(signed.join(first, "signature").select(F.col("class").alias("a"), "b"))
    members = candidates.join(clusters.withColumnRenamed("id", "class"), "class").withColumnRenamed("component", "cluster")
    joined = components(verified(members, similarity))

    found = classes.join(joined.withColumnRenamed("id", "class"), "class", "left").select("print", F.coalesce("component", "class").alias("component"))
    result = sets.withColumn("key", F.when(F.col("n") > 0, F.col("print"))).join(found.withColumnRenamed("print", "key"), "key", "left")
    return result.select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id"))


def verified(members: DataFrame, similarity: float) -> DataFrame:
    """Edges ``a``, ``b`` that connect what links inside each cluster; ``members`` has class, n, keys and cluster.

    Small clusters share groups. A cluster of more than ``TILE`` classes is cut into tiles,
    and every two tiles form a group.
    """
    tiles = members.groupBy("cluster").agg(F.ceil(F.count("*") / TILE).cast("int").alias("tiles"), F.count("*").alias("size"))
    groups = 1 + (tiles.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0] // TILE)
    members = members.join(tiles, "cluster").withColumn("tile", F.pmod(F.xxhash64("class"), "tiles").cast("int"))
    pairs = F.transform(F.sequence(F.lit(0), F.col("tiles") - 1), lambda j: F.struct(F.least("tile", j).alias("i"), F.greatest("tile", j).alias("j")))
    members = members.withColumn("pair", F.explode(pairs)).select("cluster", "class", "n", "keys", "tile", "pair.i", "pair.j", "tiles")
    group = F.when(F.col("tiles") > 1, F.xxhash64("cluster", "i", "j")).otherwise(F.pmod(F.xxhash64("cluster"), F.lit(groups)))

    def verify(rows: pd.DataFrame) -> pd.DataFrame:
        edges = []
        for (_, i, j), part in rows.groupby(["cluster", "i", "j"], sort=False):
            part = part.sort_values(["tile", "class"])
            split = int((part["tile"] == i).sum()) if i != j else 0
            if len(part) < 2 or split == len(part):
                continue
            label = tile_labels(part["keys"].to_list(), part["n"].to_numpy(), split, similarity)
            ids = part["class"].to_numpy()
            moved = label != np.arange(len(label))
            edges.append(pd.DataFrame({"a": ids[moved], "b": ids[label[moved]]}))
        return pd.concat(edges) if edges else pd.DataFrame({"a": [], "b": []}, dtype="int64")

    return members.withColumn("group", group).groupBy("group").applyInPandas(verify, "a long, b long")


def without_near_duplicates(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """``docs`` with one row of each group of near-duplicates, the one with the smallest ``doc_id``, NULL last.

    Of rows that share that ``doc_id`` the one with the smallest text stays, and of repeated
    rows any one. Documents without words are no duplicates of each other and all stay, as
    do all columns.
    """
    store = TableStore(docs.sparkSession, run_folder(docs.sparkSession, "near-duplicates"))
    # Row numbers differ from one evaluation to the next, so they are stored with their rows.
    rows = store.write("rows", docs.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("id")))
    found = linked(rows.select(F.col("id").alias("doc_id"), "row.text"), similarity)
    # Stored tables have a known size, so that a small one is broadcast and no text is shuffled.
    others = store.write("others", found.where("n_shingles > 0 and doc_id != component_id").select(F.col("doc_id").alias("id"), F.col("component_id").alias("component")))
    members = others.union(others.select(F.col("component").alias("id"), "component").distinct())
    order = F.struct(F.col("row.doc_id").isNull().alias("no_id"), "row.doc_id", "row.text", "id")
    first = rows.join(members, "id").groupBy("component").agg(F.min(order).alias("first")).select("first.id")
    removed = store.write("removed", members.join(first, "id", "left_anti").select("id"))
    return rows.join(removed, "id", "left_anti").select("row.*")
