"""Toxicity scores that see through disguised spelling.

Writers hide words by digits and signs for letters, by spaces between letters and by
repeated letters. Such strings are read as the output of a noisy channel: each character
offers the letters it may stand for, and a Viterbi search finds the likeliest string under
a character model of the corpus. The restored words join the words of the text, and a
logistic model scores them all.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.language_model import held_out
from quayside.llm.words import chunks, span_hashes, words

# Letters that a digit or sign may stand for.
STANDS_FOR = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s", "!": "il", "|": "il", "+": "t"}
_SIGNS = "0-9@$!|+"
SWAPPED = re.compile(rf"(?<![\w@$!|+])[A-Za-z]*[{_SIGNS}]+[A-Za-z][\w@$!|+]*")
SWAPPED_END = re.compile(rf"(?<![\w@$!|+])[A-Za-z]+[{_SIGNS}]+(?![\w@$!|+])")
SPACED = re.compile(rf"(?<!\w)(?:[A-Za-z{_SIGNS}][ .*_-]){{3,}}[A-Za-z{_SIGNS}](?!\w)")
REPEATED = re.compile(r"(?<!\w)[A-Za-z]*?([A-Za-z])\1\1[A-Za-z]*")
PREFIX_BYTES = 4
ROWS_PER_LABEL = 15_000
_LETTER, _SIGN = np.zeros(256, bool), np.zeros(256, bool)
_LETTER[97:123] = True
_SIGN[list(b"0123456789@$!|+")] = True
_GAP = np.isin(np.arange(256), list(b" .*_-"))
_PUNCTUATION = np.isin(np.arange(256), list(b".,;:!?\"'()*$%&#"))


def letter_model(docs: DataFrame) -> np.ndarray:
    """Log-probability of each byte after each other, over all texts in lower case."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(1 << 16, np.int64)
        for batch in batches:
            texts = batch["text"].tolist()
            for part in chunks(texts):
                data = words(texts[part]).data.astype(np.int32)
                total += np.bincount(data[:-1] * 256 + data[1:], minlength=1 << 16)
        pair = np.flatnonzero(total)
        yield pd.DataFrame({"pair": pair.astype(np.int32), "n": total[pair]})

    # At most 65,536 pairs, whatever the size of the corpus.
    pairs = docs.select("text").mapInPandas(count, "pair int, n long").groupBy("pair").agg(F.sum("n").alias("n")).toPandas()
    counts = np.full(1 << 16, 0.5)
    counts[pairs["pair"].to_numpy(np.int64)] += pairs["n"].to_numpy(float)
    counts = counts.reshape(256, 256)
    return np.log(counts / counts.sum(axis=1, keepdims=True))


def restored(observed: str, model: np.ndarray, shrink: bool = True) -> str:
    """The likeliest word behind a disguised string.

    Every character becomes a letter it may stand for. With ``shrink``, a character equal to
    the one before it may also repeat that letter, at no cost, so that long runs shrink.
    """
    shown = [c for c in observed.lower() if c not in " .*_-"]
    best: dict[str, tuple[float, str]] = {" ": (0.0, "")}
    links: list[dict[str, tuple[str, bool]]] = []
    for i, c in enumerate(shown):
        following: dict[str, tuple[float, str]] = {}
        came: dict[str, tuple[str, bool]] = {}
        for letter in STANDS_FOR.get(c, c):
            options = [(cost + model[ord(last) & 255, ord(letter) & 255], last, True) for last, (cost, _) in best.items()]
            if shrink and i and shown[i - 1] == c and letter in best:
                options.append((best[letter][0], letter, False))
            cost, last, new = max(options)
            following[letter], came[letter] = (cost, last), (last, new)
        best = following
        links.append(came)
    at = max(best, key=lambda k: best[k][0] + model[ord(k) & 255, 32])
    letters = []
    for came in reversed(links):
        last, new = came[at]
        if new:
            letters.append(at)
        at = last
    return "".join(reversed(letters))


def likelihood(word: str, model: np.ndarray) -> float:
    """Log-probability of a word between spaces."""
    data = np.frombuffer(f" {word.lower()} ".encode(), np.uint8)
    return float(model[data[:-1], data[1:]].sum())


def restored_words(text: str, model: np.ndarray) -> str:
    """All words behind disguised strings.

    Signs at the end of a word may be just what they are, as in "room5" or "word!"; it is
    restored if that reading is the likelier one. Its double signs may be double letters.
    """
    found = [restored(m[0], model) for pattern in (SWAPPED, SPACED, REPEATED) for m in pattern.finditer(text)]
    for m in SWAPPED_END.finditer(text):
        full = restored(m[0], model, shrink=False)
        if likelihood(full, model) > likelihood(m[0], model):
            found += {full, restored(m[0], model)}
    return " ".join(found)


def _disguised(data: np.ndarray, found) -> np.ndarray:
    """Texts that may hold a disguised word, no fewer than the patterns match.

    They have a sign beside a letter, a letter three times in a row, or four single
    characters with a gap between each two.
    """
    letter, sign = _LETTER[data], _SIGN[data]
    beside = np.flatnonzero((sign[:-1] & letter[1:]) | (letter[:-1] & sign[1:]))
    runs = np.flatnonzero(letter[2:] & (data[2:] == data[1:-1]) & (data[1:-1] == data[:-2]))
    one, gap = letter | sign, _GAP[data]
    spaced = np.flatnonzero(one[:-6] & gap[1:-5] & one[2:-4] & gap[3:-3] & one[4:-2] & gap[5:-1] & one[6:])
    word = np.searchsorted(found.start, np.concatenate([beside, runs, spaced]), side="right") - 1
    return np.unique(np.searchsorted(found.first, word, side="right") - 1)


def _text_features(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words and word beginnings of each text, and the text each comes from."""
    found = words(texts)
    start, end = found.start, found.end
    if not len(start):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    for _ in range(4):  # signs at the end, as in "word!!"
        end = np.where(_PUNCTUATION[found.data[end - 1]] & (end - 1 > start), end - 1, end)
    text = np.repeat(np.arange(len(found.first) - 1), np.diff(found.first))
    long = end - start > PREFIX_BYTES
    prefix = span_hashes(found.data, start[long], start[long] + PREFIX_BYTES) ^ np.uint64(1)
    return np.concatenate([span_hashes(found.data, start, end), prefix]), np.concatenate([text, text[long]])


def features(texts: list[str | None], model: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Features of the texts together with the words restored from them."""
    found = words(texts)
    hidden = _disguised(found.data, found)
    own, text = _text_features(texts)
    more, at = _text_features([restored_words(texts[i] or "", model) for i in hidden])
    return np.concatenate([own, more]), np.concatenate([text, hidden[at] if len(at) else at])


def labelled_sample(docs: DataFrame, labels: DataFrame, rows_per_label: int) -> tuple[DataFrame, float]:
    """Texts of at most ``rows_per_label`` rows of each label, in the order of a hash, and the log-odds that sampling adds."""
    labels = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.max("toxic").alias("toxic")).where(~held_out(5))
    sizes = {r["toxic"]: r["count"] for r in labels.groupBy("toxic").count().collect()}
    parts = [labels.where(F.col("toxic") == v).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows_per_label) for v in (0, 1)]
    shares = [min(1.0, rows_per_label / sizes[v]) if v in sizes else 1.0 for v in (0, 1)]
    # At most two times rows_per_label ids.
    return docs.select("doc_id", "text").join(F.broadcast(parts[0].union(parts[1])), "doc_id"), float(np.log(shares[1] / shares[0]))


def fitted(rows: np.ndarray, columns: np.ndarray, y: np.ndarray, width: int, penalty: float = 0.1, steps: int = 600) -> tuple[np.ndarray, float]:
    """Logistic regression on 0/1 features given as (row, column) pairs, by accelerated gradient descent."""
    weights, bias = np.zeros(width), float(np.log((y.sum() + 1) / (len(y) - y.sum() + 1)))
    ahead, ahead_bias = weights.copy(), bias
    most = np.bincount(rows, minlength=len(y)).max(initial=1) + 1
    rate = 4.0 / (most * np.bincount(columns, minlength=width).max(initial=1) ** 0.5 * len(y) ** 0.5 + penalty)
    for step in range(steps):
        score = ahead_bias + np.bincount(rows, ahead[columns], minlength=len(y))
        error = y - 1 / (1 + np.exp(-np.clip(score, -30, 30)))
        new = ahead + rate * (np.bincount(columns, error[rows], minlength=width) - penalty * ahead)
        new_bias = ahead_bias + rate * error.sum()
        pull = step / (step + 3)
        ahead, ahead_bias = new + pull * (new - weights), new_bias + pull * (new_bias - bias)
        weights, bias = new, new_bias
    return weights, bias


def toxicity_model(docs: DataFrame, labels: DataFrame, letters: np.ndarray, rows_per_label: int = ROWS_PER_LABEL) -> tuple[np.ndarray, np.ndarray, float]:
    """Feature hashes in order, their weights, and the bias."""
    sample, shift = labelled_sample(docs, labels, rows_per_label)

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].tolist()
            for part in chunks(texts):
                found, text = features(texts[part], letters)
                each = [np.unique(f).view(np.int64) for f in np.split(found[np.argsort(text, kind="stable")], np.cumsum(np.bincount(text, minlength=part.stop - part.start))[:-1])]
                yield pd.DataFrame({"toxic": batch["toxic"].array[part], "features": each})

    rows = sample.mapInPandas(describe, "toxic int, features array<long>").checkpoint()
    sizes = rows.agg(F.count("*").alias("n"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic")).first()
    if sizes["toxic"] == 0 or sizes["toxic"] == sizes["n"]:
        return np.zeros(0, np.int64), np.zeros(0), -30.0 if sizes["toxic"] == 0 else 30.0
    counted = rows.select("toxic", F.explode("features").alias("feature")).groupBy("feature").agg(F.sum("toxic").alias("t"), F.count("*").alias("n"))
    rate, clean_rate = F.col("t") / sizes["toxic"], (F.col("n") - F.col("t")) / (sizes["n"] - sizes["toxic"])
    # How far the feature's share among toxic texts lies above that among clean ones, in standard errors.
    gain = (rate - clean_rate) / F.sqrt((rate + 0.001) / sizes["toxic"] + (clean_rate + 0.001) / (sizes["n"] - sizes["toxic"]))
    # At most as many features as rows. Written first: collected as it is, each partition would send that many.
    chosen = counted.where("t >= 2").withColumn("gain", gain).where("gain > 1.5").orderBy(F.desc("gain"), "feature").limit(sizes["n"])
    table = np.sort(np.array([r["feature"] for r in chosen.select("feature").checkpoint().collect()], np.int64))
    shared = docs.sparkSession.sparkContext.broadcast(table)

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Each batch as one row of bytes: labels, and the numbers of all features by row."""
        for batch in batches:
            each = [np.flatnonzero(np.isin(shared.value, np.asarray(f, np.int64), assume_unique=True)) for f in batch["features"]]
            parts = batch["toxic"].to_numpy(np.uint8), np.array([len(f) for f in each], "<i4"), np.concatenate(each).astype("<i4")
            yield pd.DataFrame([[part.tobytes() for part in parts]], columns=["toxic", "lengths", "columns"])

    # At most two times rows_per_label rows, four bytes for each feature of one.
    data = rows.mapInPandas(pack, "toxic binary, lengths binary, columns binary").collect()
    toxic, lengths, column = (np.frombuffer(b"".join(bytes(r[i]) for r in data), kind) for i, kind in enumerate(("u1", "<i4", "<i4")))
    row = np.repeat(np.arange(len(toxic)), lengths)
    weights, bias = fitted(row, column.astype(np.intp), toxic.astype(float), len(table))
    return table, weights, bias - shift


def toxicity_scores(docs: DataFrame, labels: DataFrame, rows_per_label: int = ROWS_PER_LABEL) -> DataFrame:
    """``docs`` with ``score`` (0 to 1) and ``predicted`` (1 from 0.5 up).

    The model learns from labelled rows outside the held-out fifth, at most
    ``rows_per_label`` of each label; the character model covers all texts. Only ``text``
    enters a score. NULL and empty texts get the score of a text without words. Without
    toxic examples all scores are about 0. Columns named score or predicted are replaced.
    """
    docs = docs.drop("score", "predicted")
    letters = letter_model(docs)
    table, weights, bias = toxicity_model(docs, labels, letters, rows_per_label)
    shared = docs.sparkSession.sparkContext.broadcast((letters, table, weights))

    @F.pandas_udf("double")
    def score(column: pd.Series) -> pd.Series:
        model, known, weight = shared.value
        texts, found = column.tolist(), []
        for part in chunks(texts):
            total = np.full(part.stop - part.start, bias)
            if len(known):
                feature, text = features(texts[part], model)
                feature = feature.view(np.int64)
                at = np.minimum(np.searchsorted(known, feature), len(known) - 1)
                hit = known[at] == feature
                pairs = np.unique(text[hit] * len(known) + at[hit])
                total += np.bincount(pairs // len(known), weight[pairs % len(known)], minlength=len(total))
            found.append(1 / (1 + np.exp(-np.clip(total, -30, 30))))
        return pd.Series(np.concatenate(found) if found else [], dtype=float)

    scored = docs.withColumn("score", score(F.col("text")))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The toxicity of every document, and whether its label was held out from training."""
    found = toxicity_scores(docs.select("doc_id", "text"), labels)
    return found.select("doc_id", held_out(5).alias("held_out"), "score", "predicted")
