"""Packing tokenised documents into training sequences of a fixed length.

Every document becomes token ids and an end id. Longer documents are cut into pieces of
a whole sequence; what is left is packed by vector best fit. A sequence offers three
capacities: tokens, documents, and attention cost (the sum of squared lengths, which is
what attention restricted to each document costs). A piece goes to the open sequence
that has room in all three and where the weighted norm of what stays free is smallest.

Pieces are dealt into groups by a hash and every group is packed on its own, so a group
wastes at most about one sequence in a thousand and its size does not follow the corpus.
"""

from __future__ import annotations

import os
import re
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache
from string import punctuation

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.words import chunks

DOCUMENTS_PER_GROUP = 6_000
CHARACTERS_PER_GROUP = 20_000_000
END_ID = 0
_PYTHON_ONLY_SPACES = re.compile("[\x1c-\x1f]")
_SPACES = re.compile(r"[^\S\x1c-\x1f]+")
_LATIN_LETTERS = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+").fullmatch


def _as_bytes(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class WordIds:
    """Token ids of words, as little-endian bytes, computed when first met.

    The tokenizer never joins what white space parts, so the ids of a text are those of
    its words in a row. Nor does it join letters and signs, so a word that ends in signs
    takes its ids from both parts. Memory is bounded: a full table starts anew.
    """

    def __init__(self, path: str, entries: int = 900_000):
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a worker for each core
        self.tokenizer = Tokenizer.from_file(path)
        self.entries = entries
        self.known: dict[str, bytes] = {}
        # The model sees UTF-8 bytes as characters of their own.
        bytes_shown = ByteLevel(add_prefix_space=False, use_regex=False)
        self.shown = {c: bytes_shown.pre_tokenize_str(chr(c))[0][0] for c in range(192, 256)}

    def encode(self, texts: list[str]) -> list[bytes]:
        split = [[w for w in _SPACES.split(text) if w] if _PYTHON_ONLY_SPACES.search(text) else text.split() for text in texts]
        self.learn(set().union(*split))
        return [b"".join(map(self.known.__getitem__, words)) for words in split]

    def learn(self, words: set[str]) -> None:
        """Make sure that ``known`` has all of these words."""
        if len(self.known) >= self.entries:
            self.known.clear()
        new = words.difference(self.known)
        ends = {}  # words that end in signs, and their letters
        for word in new:
            letters = word.rstrip(punctuation)
            if letters != word and letters.lower().isalpha():
                ends[word] = letters
        signs = {word[len(letters) :] for word, letters in ends.items()}
        parts = new.difference(ends).union(ends.values(), signs).difference(self.known)
        plain = {part: part.lower() for part in parts if _LATIN_LETTERS(part)}
        for part in set(plain.values()).difference(self.known):
            shown = part if part.isascii() else part.translate(self.shown)
            self.known[part] = _as_bytes([token.id for token in self.tokenizer.model.tokenize(shown)])
        for part, lower in plain.items():
            self.known[part] = self.known[lower]
        others = list(parts.difference(plain))
        for part, found in zip(others, self.tokenizer.encode_batch_fast(others, add_special_tokens=False), strict=True):
            self.known[part] = _as_bytes(found.ids)
        for word, letters in ends.items():
            self.known[word] = self.known[letters] + self.known[word[len(letters) :]]


@lru_cache(maxsize=2)
def word_ids(path: str) -> WordIds:
    """One table for each tokenizer file and worker process."""
    return WordIds(path)


def best_fit(lengths: np.ndarray, capacities: tuple[float, float, float], weights: tuple[float, float, float]) -> tuple[np.ndarray, np.ndarray]:
    """The bin of every piece and its place there. Longest pieces go first; ties keep their order."""
    n = len(lengths)
    limits = np.array(capacities, float)
    bins, offsets = np.zeros(n, np.int64), np.zeros(n, np.int64)
    free = np.empty((n, 3))
    used = np.zeros(n, np.int64)
    full = lengths >= capacities[0]
    opened = int(full.sum())
    bins[full] = np.arange(opened)
    live = np.zeros(0, np.int64)  # open bins with room left
    for i in np.argsort(-lengths, kind="stable")[opened:]:
        need = np.array([lengths[i], 1.0, float(lengths[i]) ** 2])
        left = free[live] - need
        fits = (left >= 0).all(axis=1)
        if fits.any():
            norm = ((left / limits) ** 2 @ np.array(weights)) + np.where(fits, 0.0, np.inf)
            at = live[int(norm.argmin())]
        else:
            at = opened
            free[at] = limits
            live = np.append(live, at)
            opened += 1
        bins[i], offsets[i] = at, used[at]
        free[at] -= need
        used[at] += lengths[i]
        if free[at].min() <= 0:
            live = live[live != at]
    return bins, offsets


def packed(
    docs: DataFrame,
    tokenizer: str | None = None,
    length: int = 2048,
    most_documents: int | None = None,
    most_attention: float | None = None,
    weights: tuple[float, float, float] = (1.0, 0.0, 0.0),
    with_ids: bool = False,
) -> DataFrame:
    """Where each piece of every document goes; only ``doc_id`` and ``text`` are read.

    ``tokenizer`` is the tokenizer file, by default word_bpe_49k.json in the folder that
    TOKENIZER_DIR names. ``most_documents`` and ``most_attention`` limit a sequence
    further. ``weights`` of the three capacities steer the choice; by default the fewest
    free tokens win. ``with_ids`` adds the token ids themselves, as little-endian bytes.

    A NULL or empty text is a document of one id, the end. An empty table gives an
    empty result; repeated rows are packed as documents of their own.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    documents, characters = docs.agg(F.count("*"), F.coalesce(F.sum(F.length("text")), F.lit(0))).first()
    groups = 1 + max(documents // DOCUMENTS_PER_GROUP, characters // CHARACTERS_PER_GROUP)
    capacities = (float(length), float(most_documents or length), float(most_attention or length**2))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = word_ids(path)
        end = np.array([END_ID], "<u4").tobytes()
        for batch in batches:
            texts = [text or "" for text in batch["text"]]
            for some in chunks(texts):
                rows = []
                for doc_id, ids in zip(batch["doc_id"].array[some], table.encode(texts[some]), strict=True):
                    ids += end
                    for piece, at in enumerate(range(0, len(ids), 4 * length)):
                        part = ids[at : at + 4 * length]
                        rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part), part if with_ids else None))
                yield pd.DataFrame(rows, columns=columns)

    def place(key: tuple, pieces: pd.DataFrame) -> pd.DataFrame:
        pieces = pieces.sort_values(["length", "doc_id", "piece", "ids_crc32"], ascending=[False, True, True, True])
        bins, offsets = best_fit(pieces["length"].to_numpy(), capacities, weights)
        return pieces.drop(columns="_group").assign(doc_id=pieces["doc_id"].astype(object), sequence_id=(int(key[0]) << 32) + bins, offset=offsets)

    columns = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"]
    schema = "doc_id string, piece int, start long, length long, ids_crc32 long, ids binary"
    # Ids pass as text: pandas would turn whole numbers beside a NULL into floating point.
    pieces = docs.select(F.col("doc_id").cast("string"), "text").mapInPandas(cut, schema)
    pieces = pieces.withColumn("_group", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups)))
    placed = pieces.groupBy("_group").applyInPandas(place, f"{schema}, sequence_id long, offset long")
    placed = placed.withColumn("doc_id", F.col("doc_id").cast("long"))
    return placed if with_ids else placed.drop("ids")
