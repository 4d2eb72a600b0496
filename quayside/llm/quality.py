"""Quality rules and an isolation forest on their statistics.

Two fixed rules reject texts that are very short or mostly repetition. For the rest, the
statistics behind such rules (word length, symbols, repeated lines and words, capitals
and the like) form one point per document. Trees of random splits isolate unusual points
in few steps, so a short mean path marks an anomaly. Every document is a point of one of
the trees, and all labelled rows set how short is too short.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.numbering import map_exactly
from quayside.llm.words import chunks, windows, words

WINDOW = 8
TREES = 128
LEAST_ROWS_PER_TREE = 32
DEPTH = 8
STATISTICS = ("word_length", "symbols", "marks", "digits", "capitals", "dup_lines", "repeat_words", "common_word")
_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_MARK = np.isin(np.arange(256), list(b"!?.,;:"))


def _per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    total = np.concatenate(([0], np.cumsum(flags)))
    return total[offsets[1:]] - total[offsets[:-1]]


def _duplicate_lines(text: str) -> int:
    if "\n" not in text:
        return 0
    seen: set[str] = set()
    lines = [line for line in text.split("\n") if line.strip("\t\n\v\f\r ")]
    return sum(line in seen or seen.add(line) is not None for line in lines)


def text_statistics(texts: list[str | None]) -> dict[str, np.ndarray]:
    """Counts for each text: the four fixed ones, and shares that describe its form."""
    found = words(texts, fold=False)
    data, first = found.data, found.first
    n = np.diff(first)
    offsets = np.concatenate(([0], np.cumsum([len((t or "").encode("utf-8", "replace")) + 1 for t in texts])))
    characters = (data & 0xC0) != 0x80  # first bytes of code points
    space = (data == 32) | ((data >= 9) & (data <= 13))
    word_chars = _per_text(characters & ~space, offsets)

    repeated = np.zeros(len(found.hashes) + WINDOW, np.int64)
    keys, text = windows(found.hashes, first, WINDOW)
    order = np.lexsort((keys, text))
    same = (keys[order][1:] == keys[order][:-1]) & (text[order][1:] == text[order][:-1])
    twice = np.zeros(len(keys), bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    if twice.any():
        counts = np.maximum(n - WINDOW + 1, 0)
        at = np.arange(len(keys)) + np.repeat(first[:-1] - (np.cumsum(counts) - counts), counts)
        np.add.at(repeated, at[twice], 1)
        np.add.at(repeated, at[twice] + WINDOW, -1)
    n_repeat = _per_text(np.cumsum(repeated)[: len(found.hashes)] > 0, first)

    owner = np.repeat(np.arange(len(n)), n)
    order = np.lexsort((found.hashes, owner))
    new = np.ones(len(order), bool)
    new[1:] = (found.hashes[order][1:] != found.hashes[order][:-1]) | (owner[order][1:] != owner[order][:-1])
    starts = np.flatnonzero(new)
    most = np.zeros(len(n))
    np.maximum.at(most, owner[order][starts], np.diff(starts, append=len(order)))

    lines = np.array([_duplicate_lines(t or "") for t in texts], np.int64)
    n_lines = np.array([(t or "").count("\n") + 1 for t in texts])
    symbols = _per_text(_SYMBOL[data], offsets)
    per_word, per_char = np.maximum(n, 1), np.maximum(word_chars, 1)
    return {
        "n_words": n, "word_chars": word_chars, "n_symbols": symbols, "n_dup_lines": lines, "n_repeat_words": n_repeat,
        "word_length": np.minimum(word_chars / per_word, 30.0),
        "symbols": np.minimum(symbols / per_word, 3.0),
        "marks": np.minimum(_per_text(_MARK[data], offsets) / per_word, 3.0),
        "digits": _per_text((data >= 48) & (data <= 57), offsets) / per_char,
        "capitals": _per_text((data >= 65) & (data <= 90), offsets) / per_char,
        "dup_lines": lines / n_lines,
        "repeat_words": n_repeat / per_word,
        "common_word": np.where(n >= 20, most / per_word, 0.0),
    }


class Forest(NamedTuple):
    """Trees as arrays [tree, node]: a node's children are 2i + 1 and 2i + 2, a leaf has feature -1."""

    feature: np.ndarray
    split: np.ndarray
    path: np.ndarray  # at a leaf: its depth plus what the rows left in it would still take
    usual: float  # the mean path of a random tree over as many rows


def _rest(n: float) -> float:
    """Mean path length of a random tree over ``n`` rows."""
    return 0.0 if n < 2 else 2 * (np.log(n - 1) + 0.5772156649) - 2 * (n - 1) / n


def grown(points: np.ndarray, seed: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``feature``, ``split`` and ``path`` of one tree, split at random places of random features."""
    nodes = 2 ** (DEPTH + 1) - 1
    features, splits, paths = np.full(nodes, -1), np.zeros(nodes), np.zeros(nodes)
    draw = np.random.default_rng(seed)
    todo = [(0, 0, points)]
    while todo:
        node, level, rows = todo.pop()
        spread = np.flatnonzero(np.ptp(rows, axis=0) > 0) if len(rows) > 1 and level < DEPTH else []
        if not len(spread):
            paths[node] = level + _rest(len(rows))
            continue
        feature = draw.choice(spread)
        at = draw.uniform(rows[:, feature].min(), rows[:, feature].max())
        features[node], splits[node] = feature, at
        below = rows[:, feature] <= at
        todo += [(2 * node + 1, level + 1, rows[below]), (2 * node + 2, level + 1, rows[~below])]
    return features, splits, paths


def forest_of(rows: DataFrame) -> Forest | None:
    """A forest over every ``point`` of ``rows``, dealt evenly to its trees; None without rows.

    A tree takes 64 bytes for each of its rows while it grows, and its size is fixed.
    """
    total = rows.count()
    trees = min(TREES, max(1, total // LEAST_ROWS_PER_TREE))

    def grow(key: tuple, table: pa.Table) -> pa.Table:
        points = table["point"].combine_chunks().flatten().to_numpy().reshape(-1, len(STATISTICS))
        tree = key[0].as_py()
        return pa.table({"tree": pa.array([tree], pa.int64()), **{k: [v] for k, v in zip(("feature", "split", "path"), grown(points, tree), strict=True)}})

    dealt = rows.select(F.pmod(F.xxhash64("doc_id", "point"), F.lit(trees)).alias("tree"), "point")
    found = dealt.groupBy("tree").applyInArrow(grow, "tree long, feature array<long>, split array<double>, path array<double>")
    found = found.toPandas().sort_values("tree")
    if not len(found):
        return None
    return Forest(*[np.stack(found[c].to_list()) for c in ("feature", "split", "path")], usual=max(_rest(total / trees), 1.0))


def anomaly(forest: Forest, rows: np.ndarray) -> np.ndarray:
    """Isolation score of each row: near 1 for rows that few splits isolate, below 0.5 for ordinary ones.

    Scores have four decimals, so a table of any size has few different ones.
    """
    total = np.zeros(len(rows))
    index = np.arange(len(rows))
    for feature, split, path in zip(forest.feature, forest.split, forest.path, strict=True):
        node = np.zeros(len(rows), np.int64)
        for _ in range(DEPTH):
            inner = feature[node] >= 0
            node = np.where(inner, 2 * node + 1 + (rows[index, feature[node]] > split[node]), node)
        total += path[node]
    return np.round(2.0 ** (-total / len(forest.path) / forest.usual), 4)


def calibrated(limits: np.ndarray, good: np.ndarray, bad: np.ndarray, most_good_lost: float = 0.01) -> float:
    """The limit that separates labelled rows best while it rejects at most ``most_good_lost`` of the good ones.

    ``limits`` are the different scores in ascending order, ``good`` and ``bad`` how many rows have each.
    """
    if not good.sum():
        return 1.0
    lost = 1 - np.cumsum(good) / good.sum()
    caught = 1 - np.cumsum(bad) / max(bad.sum(), 1)
    value = np.where(lost <= most_good_lost, caught - lost, -1.0)
    best = np.flatnonzero(value == value.max())
    return float(limits[best[-1]])


def judged(docs: DataFrame, labels: DataFrame, least_words: int = 20, most_repeated: int = 30) -> DataFrame:
    """Statistics and verdict for every document; only ``doc_id`` and ``text`` are read.

    ``base_failed``: fewer than ``least_words`` words, or more than ``most_repeated``
    percent of them in repeated windows of 8. ``kept`` is false for these and for
    anomalies. NULL and empty texts have no words and fail. The forest grows on all
    documents that pass the two rules, and all labelled ones among them set the limit;
    without labels of good rows it rejects nothing.
    """
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].tolist()
            for part in chunks(texts):
                found = text_statistics(texts[part])
                points = np.stack([found[s] for s in STATISTICS], axis=1)
                yield pd.DataFrame({"doc_id": batch["doc_id"].array[part], **{c: found[c] for c in counts}, "point": list(points)})

    schema = "doc_id long, " + ", ".join(f"{c} long" for c in counts) + ", point array<double>"
    rows = map_exactly(docs.select("doc_id", "text"), measure, schema).checkpoint()
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    rows = rows.withColumn("base_failed", failed)

    passed = rows.where(~failed)
    forest = forest_of(passed)

    @F.pandas_udf("double")
    def score(column: pd.Series) -> pd.Series:
        return pd.Series(anomaly(forest, np.stack(column.to_list())) if len(column) and forest else np.zeros(len(column)))

    known = labels.where("quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    known = passed.join(known, "doc_id").select(score("point").alias("anomaly"), "quality").groupBy("anomaly")
    known = known.agg(F.count_if(F.col("quality") == 1).alias("good"), F.count_if(F.col("quality") != 1).alias("bad")).toPandas().sort_values("anomaly")
    limit = calibrated(*[known[c].to_numpy() for c in ("anomaly", "good", "bad")])

    scored = rows.withColumn("anomaly", score("point"))
    return scored.select("doc_id", *counts, "base_failed", (~F.col("base_failed") & (F.col("anomaly") <= limit)).alias("kept"), "anomaly")
