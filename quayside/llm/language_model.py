"""A hashed maximum-entropy language model with a class-factored softmax.

The probability of a word is that of its class, given the words before it, times that of
the word within its class. The class comes from a softmax over hashed features: the last
word, the word before it (a skip), and both together. Within a class, words follow their
smoothed counts, with one share kept for words never seen. A word's class is a hash of
its ending, so unseen words have one too and all probabilities sum to 1.

Training is by distributed gradient updates: in each round every task runs through its
share of the documents in small steps from the common weights, and the changes of all
tasks are averaged. Counts and weights come from all training documents.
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

CLASSES = 32
FEATURE_BITS = 13
FEATURES = 3
COMMON_WORDS = 400_000
HELD_TOKENS = 500_000  # different tokens that a task counts before it passes them on
END = np.uint64(0x5D0C0DE0FEED0E4D)  # stands for the end of a text, whose class is 0
_PUNCTUATION = np.isin(np.arange(256), list(b".,;:!?"))


def tokens(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes and classes of all words, an end after each text, and the first token of each text."""
    found: Words = words(texts)
    last = found.end - 1
    last = np.where(_PUNCTUATION[found.data[last]] & (last > found.start), last - 1, last) if len(last) else last
    ending = found.data[last].astype(np.uint64) * np.uint64(256) + np.where(last > found.start, found.data[last - 1], 0).astype(np.uint64)
    classes = (1 + mixed(ending) % np.uint64(CLASSES - 1)).astype(np.int64)
    hashes = np.insert(found.hashes, found.first[1:], END)
    return hashes, np.insert(classes, found.first[1:], 0), found.first + np.arange(len(found.first))


def features(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Rows of the weight table that describe what stands before each token, ``FEATURES`` for each."""
    before = np.concatenate(([END], hashes[:-1]))
    before[first[:-1]] = END
    skip = np.concatenate(([END], before[:-1]))
    skip[first[:-1]] = END
    shift = np.uint64(64 - FEATURE_BITS)
    keys = (mixed(before), mixed(skip + np.uint64(1)), mixed(before * np.uint64(3) + skip))
    return np.stack([(k >> shift).astype(np.int64) + (i << FEATURE_BITS) for i, k in enumerate(keys)])


def class_scores(weights: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Sums of the weight rows, the greatest of each token moved to 0."""
    scores = np.take(weights, rows[0], axis=0)
    for r in rows[1:]:
        scores += np.take(weights, r, axis=0)
    scores -= scores.max(axis=1, keepdims=True)
    return scores


def class_log_probabilities(weights: np.ndarray, rows: np.ndarray) -> np.ndarray:
    scores = class_scores(weights, rows)
    scores -= np.log(np.exp(scores).sum(axis=1, keepdims=True))
    return scores


def train_step(weights: np.ndarray, rows: np.ndarray, classes: np.ndarray, rate: float) -> None:
    """One gradient step on the log-likelihood of ``classes``, each weight row moving by the mean over its uses."""
    gradient = class_scores(weights, rows)
    np.exp(gradient, out=gradient)
    gradient /= -gradient.sum(axis=1, keepdims=True)
    gradient[np.arange(len(classes)), classes] += 1
    gradient, size = gradient.astype(float).ravel(), 1 << FEATURE_BITS
    for i, r in enumerate(rows):
        own = r - i * size
        cells = (own[:, None] * CLASSES + np.arange(CLASSES)).ravel()
        sums = np.bincount(cells, gradient, size * CLASSES).reshape(size, CLASSES)
        uses = np.bincount(own, minlength=size)[:, None]
        weights[i * size : (i + 1) * size] += (rate * sums / np.sqrt(uses + 1.0)).astype(np.float32)


def trained(docs: DataFrame, rounds: int = 2, rate: float = 0.15, step: int = 32_768) -> np.ndarray:
    """Weights after ``rounds`` rounds, each over another share of ``docs``."""
    spark = docs.sparkSession
    shape = (FEATURES << FEATURE_BITS, CLASSES)
    weights = np.zeros(shape, np.float32)
    for turn in range(rounds):
        shared = spark.sparkContext.broadcast(weights)

        def learn(batches: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            own, seen = shared.value.copy(), 0
            for batch in batches:
                texts = batch["text"].tolist()
                for part in chunks(texts):
                    hashes, classes, first = tokens(texts[part])
                    rows = features(hashes, first)
                    for i in range(0, len(hashes), step):
                        train_step(own, rows[:, i : i + step], classes[i : i + step], rate)
                    seen += len(hashes)
            if seen:
                change = (own - shared.value) * np.float32(seen)
                blocks = np.split(change, FEATURES * 8)
                yield pd.DataFrame({"block": range(len(blocks)), "tokens": float(seen), "change": [b.astype(np.float32).tobytes() for b in blocks]})

        def add(changes: pd.DataFrame) -> pd.DataFrame:
            total = sum(np.frombuffer(c, np.float32).astype(float) for c in changes["change"])
            return pd.DataFrame({"block": [changes["block"].iloc[0]], "change": [(total / changes["tokens"].sum()).astype(np.float32).tobytes()]})

        share = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(rounds)) == turn).select("text")
        changes = share.mapInPandas(learn, "block int, tokens double, change binary")
        # As many rows as there are blocks of weights, whatever the size of the corpus.
        for row in changes.groupBy("block").applyInPandas(add, "block int, change binary").collect():
            size = shape[0] // (FEATURES * 8)
            weights[row["block"] * size : (row["block"] + 1) * size] += np.frombuffer(row["change"], np.float32).reshape(size, CLASSES)
        shared.unpersist()
    return weights


def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Tokens of the texts in ``batches`` with their counts, added up over many small chunks of text."""
    parts, size = [], 0
    for batch in batches:
        texts = batch["text"].tolist()
        for part in chunks(texts):
            hashes, classes, _ = tokens(texts[part])
            token, at, n = np.unique(hashes, return_index=True, return_counts=True)
            parts.append(pd.DataFrame({"token": token.view(np.int64), "class": classes[at].astype(np.int32), "n": n}))
            size += len(token)
            if size > 2 * HELD_TOKENS:
                parts = [pd.concat(parts).groupby("token", as_index=False).agg({"class": "max", "n": "sum"})]
                size = len(parts[0])
                if size > HELD_TOKENS:
                    yield parts[0]
                    parts, size = [], 0
    if parts:
        yield pd.concat(parts).groupby("token", as_index=False).agg({"class": "max", "n": "sum"})


def token_counts(docs: DataFrame) -> DataFrame:
    """How often each token occurs: ``token`` (hash), ``class`` and ``n``."""
    found = docs.select("text").mapInPandas(counted, "token long, class int, n long")
    return found.groupBy("token").agg(F.max("class").alias("class"), F.sum("n").alias("n"))


def scored(docs: DataFrame, training: DataFrame, smoothing: float = 0.1) -> DataFrame:
    """Log10 probabilities of every text in ``docs`` under what ``training`` teaches.

    Columns: ``doc_id``, ``n_tokens`` (words and the end), ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` (smoothed counts of single tokens) and
    ``score`` (the model). NULL and empty texts consist of the end alone. Repeated rows
    are scored one by one. Without training rows every token is unseen.

    The most common tokens, at most ``COMMON_WORDS``, go to all tasks; all others are
    looked up by a join.
    """
    spark = docs.sparkSession
    counts = token_counts(training).checkpoint()
    classes = {r["class"]: r for r in counts.groupBy("class").agg(F.sum("n").alias("n"), F.count("*").alias("v")).collect()}
    total, distinct = sum(r["n"] for r in classes.values()), sum(r["v"] for r in classes.values())
    norm = math.log10(total + smoothing * (distinct + 1))
    class_norm = np.array([math.log10(classes[c]["n"] + smoothing * (classes[c]["v"] + 1)) if c in classes else math.log10(smoothing) for c in range(CLASSES)])
    weights = trained(training)

    # Tokens by the size of their counts: the steps from the top that hold no more than COMMON_WORDS.
    step = F.floor(F.log2("n") * 6)
    sizes = sorted(((r["step"], r["count"]) for r in counts.groupBy(step.alias("step")).count().collect()), reverse=True)
    held = np.cumsum([size for _, size in sizes])
    least = next((at for (at, _), n in zip(reversed(sizes), held[::-1]) if n <= COMMON_WORDS), None)
    common = counts.where(step >= least if least is not None else F.lit(False)).select("token", "n").toPandas().sort_values("token")
    table = spark.sparkContext.broadcast((common["token"].to_numpy(np.int64), common["n"].to_numpy(np.int64), weights))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, known_n, own = table.value
        logs = np.log10(known_n + smoothing)
        for batch in batches:
            texts = batch["text"].tolist()
            for part in chunks(texts):
                hashes, classes, first = tokens(texts[part])
                rows = features(hashes, first)
                model = np.empty(len(hashes))
                for i in range(0, len(hashes), 32_768):
                    found = class_log_probabilities(own, rows[:, i : i + 32_768])
                    model[i : i + 32_768] = found[np.arange(len(found)), classes[i : i + 32_768]]
                model = model / math.log(10) - class_norm[classes]
                token = hashes.view(np.int64)
                at = np.minimum(np.searchsorted(known, token), max(len(known) - 1, 0))
                is_common = known[at] == token if len(known) else np.zeros(len(token), bool)
                single = np.where(is_common, logs[at], 0.0) if len(known) else np.zeros(len(token))
                text = np.repeat(np.arange(len(first) - 1), np.diff(first))
                rare = ~is_common
                pairs = pd.DataFrame({"text": text[rare], "token": token[rare]})
                yield pd.DataFrame(
                    {
                        "row": batch["row"].to_numpy()[part],
                        "doc_id": batch["doc_id"].array[part],
                        "n_tokens": np.diff(first),
                        "n_common": np.add.reduceat(is_common.astype(np.int64), first[:-1]),
                        "single": np.add.reduceat(single, first[:-1]),
                        "model": np.add.reduceat(model, first[:-1]),
                        "rare": [r.to_numpy() for r in np.split(pairs["token"], np.cumsum(np.bincount(pairs["text"], minlength=len(first) - 1))[:-1])],
                    }
                )

    # A number for each row keeps rows with the same doc_id apart; stored, so that it stays the same.
    schema = "row long, doc_id long, n_tokens long, n_common long, single double, model double, rare array<long>"
    partial = map_exactly(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text"), score, schema).checkpoint()
    looked_up = partial.select("row", F.explode("rare").alias("token")).join(counts.select("token", "n"), "token")
    rare = looked_up.groupBy("row").agg(F.count("*").alias("n_rare"), F.sum(F.log10(F.col("n") + smoothing) - math.log10(smoothing)).alias("gain"))
    whole = partial.drop("rare").withColumn("unseen", (F.col("n_tokens") - F.col("n_common")) * math.log10(smoothing)).join(rare, "row", "left")
    single = F.col("single") + F.col("unseen") + F.coalesce("gain", F.lit(0.0))
    return whole.select(
        "doc_id",
        "n_tokens",
        (F.col("n_common") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (single - F.col("n_tokens") * norm).alias("base_score"),
        (single + F.col("model")).alias("score"),
    )


def held_out(parts: int):
    """True for one document in ``parts``, by a checksum of its id; a NULL id counts as empty text."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % parts == 0


def held_out_scores(docs: DataFrame) -> DataFrame:
    """Scores of all documents by a model that learns from nine in ten of them."""
    found = scored(docs, docs.where(~held_out(10)))
    return found.select("doc_id", held_out(10).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
