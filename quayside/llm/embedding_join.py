"""Near-duplicate vectors by a pigeonhole join over subspaces.

Unit vectors with a cosine of at least c differ by a squared distance of at most 2 - 2c.
After a rotation the coordinates are split into blocks. If two vectors are that close, then
in one block at least their squared distance is within the block's share of the budget.
Each block is range-joined on its own and the pairs found are checked in full, so no pair is missed.

The range join of a block deals vectors into strips along its first coordinate, as wide
as the range: partners lie in the same or the next strip. Strips are cut into tiles of
bounded size and every pair of tiles is one task group. A group returns a number of links
and one component label per vector, never the pairs themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.operators.components import components

BLOCKS = 4
TILE = 6_000


def rotation(size: int) -> np.ndarray:
    """A fixed random rotation, which spreads what vectors differ in over all blocks."""
    return np.linalg.qr(np.random.default_rng(11).standard_normal((size, size)))[0]


def unit(vectors: np.ndarray) -> np.ndarray:
    """Rows at length 1, scaled by their largest component first so that squares neither overflow nor vanish."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    return (x * x).sum(axis=1)[:, None] + (y * y).sum(axis=1)[None] - 2 * (x @ y.T)


def tile_links(x: np.ndarray, y: np.ndarray, block: int, cosine: float, same: bool) -> Iterator[tuple[int, np.ndarray]]:
    """For each row of ``x`` with links: its index and the rows of ``y`` that this block is the first to find."""
    size = x.shape[1]
    edges = np.linspace(0, size, min(BLOCKS, size) + 1).astype(int)
    budget = (2 - 2 * cosine) / (len(edges) - 1) + 1e-9
    turn = rotation(size)
    x_turned, y_turned = x @ turn, y @ turn
    part = slice(edges[block], edges[block + 1])
    for i in range(0, len(x), 256):
        near = _distances(x_turned[i : i + 256, part], y_turned[:, part]) <= budget
        if same:
            near &= np.arange(len(y))[None] > np.arange(i, i + len(near))[:, None]
        rows, columns = np.flatnonzero(near.any(axis=1)), np.flatnonzero(near.any(axis=0))
        if not len(rows):
            continue
        found = near[np.ix_(rows, columns)] & (x[i + rows] @ y[columns].T >= cosine)
        for earlier in range(block):
            part_before = slice(edges[earlier], edges[earlier + 1])
            found &= _distances(x_turned[i + rows, part_before], y_turned[columns, part_before]) > budget
        for row, hits in zip(rows, found, strict=True):
            if hits.any():
                yield i + row, columns[hits]


def linked(vectors: DataFrame, cosine: float = 0.9) -> DataFrame:
    """Links of all rows of ``vectors`` (``vec_id``, ``embedding``) with a cosine of ``cosine`` or more.

    Returns ``vec_id``, ``n_links``, ``component_id`` (the smallest id reachable) and
    ``kept`` (true for that one). Vectors that are NULL, empty, zero, or hold NULL, NaN or
    infinite components have no links. Equal vectors are compared once and count as
    linked with each other. Vectors of different lengths are never linked.
    """
    bad = F.exists("embedding", lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    valid = F.coalesce(F.exists("embedding", lambda v: v != 0) & ~bad, F.lit(False))
    rows = vectors.select("vec_id", F.when(valid, F.col("embedding").cast("array<double>")).alias("v"))
    rows = rows.select("vec_id", "v", F.when(F.col("v").isNotNull(), F.struct(F.xxhash64("v"), F.xxhash64("v", F.lit(1)))).alias("key"))
    classes = rows.where("key is not null").groupBy("key").agg(F.min("vec_id").alias("class"), F.count("*").alias("copies"), F.first("v").alias("v")).checkpoint()

    def strips(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, same in batch.groupby(batch["v"].map(len)):
                turned = unit(np.stack(same["v"].to_list())) @ rotation(size)
                edges = np.linspace(0, size, min(BLOCKS, size) + 1).astype(int)
                width = np.sqrt((2 - 2 * cosine) / (len(edges) - 1) + 1e-9) * (1 + 1e-6)
                for block, at in enumerate(edges[:-1]):
                    yield pd.DataFrame({"class": same["class"], "size": size, "block": block, "strip": np.floor(turned[:, at] / width).astype(int)})

    placed = classes.select("class", "v").mapInPandas(strips, "class long, size int, block int, strip int").checkpoint()
    place = ["size", "block", "strip"]
    tiles = placed.groupBy(*place).agg(F.ceil(F.count("*") / TILE).cast("int").alias("tiles"))
    following = tiles.select("size", "block", (F.col("strip") - 1).alias("strip"), F.col("tiles").alias("next_tiles"))
    previous = tiles.select("size", "block", (F.col("strip") + 1).alias("strip"), F.col("tiles").alias("last_tiles"))
    tiles = tiles.join(following, place, "left").join(previous, place, "left")
    placed = placed.join(tiles, place).withColumn("tile", F.pmod(F.xxhash64("class"), "tiles").cast("int"))

    def numbers(count: str) -> Column:
        return F.when(F.col(count) > 0, F.sequence(F.lit(0), F.col(count) - 1)).otherwise(F.array().cast("array<int>"))

    # Groups: a strip's tiles with each other, and with each tile of the next strip.
    def group(strip: Column, first: Column, second: Column, next_strip: bool, guest: Column) -> Column:
        return F.struct(strip.alias("strip"), first.alias("i"), second.alias("j"), F.lit(next_strip).alias("next"), guest.alias("guest"))

    tile, strip = F.col("tile"), F.col("strip")
    inside = F.transform(numbers("tiles"), lambda j: group(strip, F.least(tile, j), F.greatest(tile, j), False, tile > j))
    host = F.transform(numbers("next_tiles"), lambda j: group(strip, tile, j, True, F.lit(False)))
    guest = F.transform(numbers("last_tiles"), lambda i: group(strip - 1, i, tile, True, F.lit(True)))
    dealt = placed.select("class", "size", "block", F.explode(F.concat(inside, host, guest)).alias("g")).select("class", "size", "block", "g.*")
    dealt = dealt.join(classes.select("class", "copies", F.col("v").cast("array<float>").alias("v")) if _is_float(vectors) else classes.select("class", "copies", "v"), "class")

    def compare(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        _, block, _, i, j, next_strip = key
        same = not next_strip and i == j
        hosts, guests = (group, group) if same else (group[~group["guest"]], group[group["guest"]])
        ids = np.concatenate([hosts["class"], guests["class"]] if not same else [hosts["class"]])
        links, label = np.zeros(len(ids), np.int64), np.arange(len(ids))
        if len(hosts) and len(guests):
            x, y = (unit(np.stack(g["v"].to_list()).astype(float)) for g in (hosts, guests))
            copies = np.concatenate([hosts["copies"], guests["copies"]] if not same else [hosts["copies"]])
            shift = 0 if same else len(hosts)
            for row, columns in tile_links(x, y, block, cosine, same):
                links[row] += copies[columns + shift].sum()
                links[columns + shift] += copies[row]
                labels = np.append(label[columns + shift], label[row])
                if labels.min() != labels.max():
                    label[np.isin(label, labels)] = labels.min()
        hit = links > 0
        return pd.DataFrame({"class": ids[hit], "links": links[hit], "root": ids[label[hit]]})

    keys = ["size", "block", "strip", "i", "j", "next"]
    found = dealt.groupBy(*keys).applyInPandas(compare, "class long, links long, root long").checkpoint()
    joined = components(found.select(F.col("class").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("class").agg(F.sum("links").alias("links"))
    classes = classes.select("key", "class", "copies").join(links, "class", "left").join(joined.withColumnRenamed("id", "class"), "class", "left")
    result = rows.select("vec_id", "key").join(classes, "key", "left")
    component = F.coalesce("component", "class", "vec_id")
    n_links = F.coalesce(F.col("copies") - 1 + F.coalesce("links", F.lit(0)), F.lit(0))
    return result.select("vec_id", n_links.alias("n_links"), component.alias("component_id"), (F.col("vec_id") == component).alias("kept"))


def _is_float(vectors: DataFrame) -> bool:
    return dict(vectors.dtypes)["embedding"] == "array<float>"
