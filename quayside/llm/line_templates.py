"""Removal of lines and passages that recur across documents, found by their templates.

Lines are cut into sentences. These go down a tree of fixed depth, as log lines do in
template mining: by their number of words, then by their leading words, with digits masked.
At a leaf the words after the leading ones are compared, in quarters. All but one quarter
must recur together in one earlier sentence; the one that differs is a variable field. In a
short sentence three quarters are a common phrase at most, so it has no variable field and
must recur as a whole.

A sentence that recurs may be chance. What goes is a run of such sentences that holds enough
words, over the ends of lines too, or a whole line that recurs so often that its repeated
words are as many: length times occurrences after the first. The first document that has a
passage keeps it. A near-duplicate of one earlier document keeps what it has from there, so
that near-duplicate removal finds the two alike and takes out the copy as a whole.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.operators.components import components
from quayside.operators.joins import may_be_in
from quayside.session import run_folder
from quayside.sources.store import TableStore

PARTS = 4
LEADING_WORDS = 2
FIELD_WORDS = 8  # words after the leading ones from which on a quarter may differ
SHINGLE_WORDS = 5
# After the space that follows a full stop, or after a full-width one. The parts joined give the line again.
SENTENCE_ENDS = r"(?<=[.!?][\x09-\x0D ])|(?<=[\u3002\uFF01\uFF1F])"
_LAST = (1 << 63) - 1  # stands for a NULL doc_id


def _place(line: Column, sentence: Column) -> Column:
    """One number for a sentence's place, in the order of the text."""
    return F.shiftleft(line.cast("long"), 31) + sentence


def _replaced(text: Column, found: list[str], new: Callable[[Column], Column]) -> Column:
    """``text`` with ``new`` for each string of ``found``. Looking for one takes less time than replacing none."""
    change = lambda so_far, old: F.when(F.contains(so_far, old), F.replace(so_far, old, new(old))).otherwise(so_far)
    return F.reduce(F.array(*map(F.lit, found)), text, change)


def _masked(text: Column) -> Column:
    """``text`` with each number as 0 and single spaces for all white space but the ends of lines."""
    text = _replaced(F.regexp_replace(text, "[0-9]+", "0"), ["\t", "\x0b", "\x0c", "\r"], lambda _: F.lit(" "))
    return F.when(F.contains(text, F.lit("  ")), F.regexp_replace(text, " {2,}", " ")).otherwise(text)


def _sentences(line: Column) -> Column:
    """The sentences of a masked line, cut where SENTENCE_ENDS cuts the line itself, only faster."""
    return F.split(_replaced(line, [". ", "! ", "? ", "\u3002", "\uff01", "\uff1f"], lambda end: F.concat(end, F.lit("\n"))), "\n")


def sentence_keys(docs: DataFrame) -> DataFrame:
    """One row per sentence of 3 words or more: ``doc``, ``doc_hash``, ``place``, ``number``, ``of_line``, ``of_doc``, ``words`` and ``keys``.

    ``number`` counts these sentences through the document; ``of_line`` and ``of_doc`` are how
    many its line and its document have. There is one key for each quarter that may differ.
    """

    def of_line(line: Column, i: Column) -> Column:
        split = F.transform(_sentences(line), lambda sentence, j: F.struct(_place(i, j).alias("place"), F.trim(sentence).alias("text")))
        # Three words have two spaces between them.
        second_space = lambda text: F.call_function("locate", F.lit(" "), text, F.locate(" ", text) + 1)
        return F.filter(split, lambda x: second_space(x["text"]) > 0)

    def with_size(line: Column) -> Column:
        return F.transform(line, lambda x: F.struct(x["place"].alias("place"), F.size(line).alias("of_line"), x["text"].alias("text")))

    rows = docs.select(F.coalesce("doc_id", F.lit(_LAST)).alias("doc"), F.xxhash64("text").alias("doc_hash"), _masked(F.col("text")).alias("text"))
    rows = rows.select("doc", "doc_hash", F.transform(F.split("text", "\n"), of_line).alias("lines"))
    rows = rows.select("doc", "doc_hash", F.flatten(F.transform("lines", with_size)).alias("sentences"))
    # The outer form: for the plain one Spark computes the sentences twice, first to see whether there are any.
    rows = rows.select("doc", "doc_hash", F.size("sentences").alias("of_doc"), F.posexplode_outer("sentences").alias("number", "at")).where("at is not null")
    spaces = F.octet_length("at.text") - F.octet_length(F.replace("at.text", F.lit(" ")))
    rows = rows.select("doc", "doc_hash", "at.place", "number", "at.of_line", "of_doc", (spaces + 1).alias("words"), "at.text")
    rest = F.col("words") - LEADING_WORDS
    edges = [LEADING_WORDS + F.floor(rest * i / PARTS).cast("int") for i in range(1, PARTS)]
    # Words are the text between single spaces, so the words before and after a quarter are taken as they stand.
    up_to = lambda n: F.call_function("substring_index", F.col("text"), F.lit(" "), n)
    before, after = [up_to(n) for n in (F.lit(LEADING_WORDS), *edges)], [up_to(n - F.col("words")) for n in edges]
    # The leading words are in every key, also where the first quarter may differ.
    others = [F.xxhash64("words", F.lit(i), before[i], *after[i : i + 1]) for i in range(PARTS)]
    keys = F.when(rest >= FIELD_WORDS, F.array(*others)).otherwise(F.array(F.xxhash64("words", "text")))
    return rows.select("doc", "doc_hash", "place", "number", "of_line", "of_doc", "words", keys.alias("keys"))


def sentence_templates(sentences: DataFrame) -> DataFrame:
    """Keys that several documents share: ``key``, ``source``, the first document that has it, and ``n``, how often it occurs."""
    counted = sentences.select("doc", F.explode_outer("keys").alias("key")).groupBy("key").agg(F.min("doc").alias("source"), F.max("doc").alias("last"), F.count("*").alias("n"))
    return counted.where("source < last").select("key", "source", "n")


def recurring_sentences(sentences: DataFrame, templates: DataFrame, repeated_words: int) -> DataFrame:
    """Sentences that repeat a template of an earlier document, with their ``source``, the first one that has it.

    ``often`` says that the sentence's length times its further occurrences reaches
    ``repeated_words``. Documents are in order of ``doc_id``, NULL last.
    """
    places = [c for c in sentences.columns if c != "keys"]
    # Most sentences stand in one document only and need not be moved.
    keyed = sentences.select(*places, F.explode_outer("keys").alias("key")).where(may_be_in("key", templates))
    repeats = keyed.join(templates, "key").where("doc > source")
    often = (F.col("n") - 1) * F.col("words") >= repeated_words
    return repeats.groupBy(places).agg(F.min("source").alias("source"), F.max(often).alias("often"))


def passages(found: DataFrame, repeated_words: int) -> DataFrame:
    """``doc``, ``doc_hash`` and ``cuts``, the first and last places of what is to go from each document."""
    # A window holds one document's sentences at most.
    document, line = ["doc", "doc_hash"], F.shiftright("place", 31)
    found = found.withColumn("run", F.col("number") - F.row_number().over(Window.partitionBy(document).orderBy("number")))
    long_run = F.sum("words").over(Window.partitionBy(*document, "run")) >= repeated_words
    whole_line = F.count_if("often").over(Window.partitionBy(*document, line)) == F.col("of_line")
    entire = F.count("*").over(Window.partitionBy(*document, "run", line)) == F.col("of_line")
    # Sentences of one or two words go with a run around them, or with their line.
    first, last = F.when(entire, _place(line, F.lit(0))).otherwise(F.col("place")), F.when(entire, _place(line + 1, F.lit(-1))).otherwise(F.col("place"))
    cuts = found.select(*document, F.when(long_run, F.col("run")).when(whole_line, -2 - line).alias("cut"), first.alias("first"), last.alias("last"))
    cuts = cuts.where("cut is not null").groupBy(*document, "cut").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    return cuts.groupBy(document).agg(F.collect_list(F.struct("first", "last")).alias("cuts"))


def _shingles(text: Column) -> Column:
    """Hashes of the distinct runs of five words, A to Z in lower case; 32 bits are enough to compare two texts."""
    lower = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    split = F.split(F.trim(F.regexp_replace(lower, r"[\x09-\x0D ]+", " ")), " ")

    def runs(words: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(words) - SHINGLE_WORDS + 1, F.lit(1)))
        return F.array_distinct(F.transform(starts, lambda i: F.hash(F.slice(words, i, SHINGLE_WORDS))))

    return F.transform(F.array(split), runs)[0]


def nearest_sources(found: DataFrame) -> DataFrame:
    """The ``sources`` of each document that shares half of its sentences or more, and so may be a copy.

    These are the one it shares most words with and the latest one it shares a sentence
    with, which is the link before it in a chain of changed copies.
    """
    shared = found.groupBy("doc", "doc_hash", "of_doc", "source").agg(F.sum("words").alias("words"), F.count("*").alias("n"))
    nearest = F.array_distinct(F.array(F.max_by("source", F.struct("words", -F.col("source"))), F.max("source")))
    return shared.groupBy("doc", "doc_hash", "of_doc").agg(nearest.alias("sources"), F.sum("n").alias("n")).where("2 * n >= of_doc").select("doc", "doc_hash", "sources")


def copies(docs: DataFrame, pairs: DataFrame, similarity: float) -> DataFrame:
    """Near-duplicates of one of their ``sources``: ``doc``, ``doc_hash`` and ``source``."""
    texts = docs.select(F.coalesce("doc_id", F.lit(_LAST)).alias("doc"), F.xxhash64("text").alias("doc_hash"), "text")
    # Few documents are compared. The texts of most others are not moved.
    own = texts.where(may_be_in("doc", pairs)).join(pairs, ["doc", "doc_hash"]).select("doc", "doc_hash", "sources", _shingles(F.col("text")).alias("own"))
    wanted = pairs.select(F.explode("sources").alias("doc")).distinct()
    sources = texts.where(may_be_in("doc", wanted)).join(wanted, "doc").select(F.col("doc").alias("source"), _shingles(F.col("text")).alias("other"))
    both = F.size(F.array_intersect("own", "other"))
    alike = both >= similarity * (F.size("own") + F.size("other") - both)
    return own.withColumn("source", F.explode("sources")).join(sources, "source").where(alike).select("doc", "doc_hash", "source").distinct()


def without_recurring_lines(docs: DataFrame, repeated_words: int = 50, similarity: float = 0.8) -> DataFrame:
    """``docs`` without recurring passages in ``text``, plus ``dropped`` and ``whole_copy``.

    ``dropped`` has the numbers of the lines of which nothing is left, in order. Other lines
    may have lost sentences. ``whole_copy`` is true for a document whose word shingles have a
    Jaccard similarity of ``similarity`` or more with those of one earlier document. It keeps
    what comes from there. Rows never go, even if no line is left. NULL and empty texts stay
    as they are. Rows equal in id and text are treated alike.
    """
    store = TableStore(docs.sparkSession, run_folder(docs.sparkSession, "recurring-lines"))
    # Stored tables have a known size, so that a small one is broadcast and no text is shuffled.
    sentences = store.write("sentences", sentence_keys(docs))
    templates = store.write("templates", sentence_templates(sentences))
    found = store.write("found", recurring_sentences(sentences, templates, repeated_words))
    pairs = store.write("pairs", nearest_sources(found))
    copied = store.write("copies", copies(docs, pairs, similarity))
    # Near-duplicate removal leaves one document of each group, so what comes from the own group stays.
    groups = store.write("groups", components(copied.select(F.col("doc").alias("a"), F.col("source").alias("b"))))
    of_copy = copied.select("doc", "doc_hash").distinct().join(groups.select(F.col("id").alias("doc"), "component"), "doc")
    of_source = groups.select(F.col("id").alias("source"), F.col("component").alias("source_component"))
    others = found.join(of_copy, ["doc", "doc_hash"], "left").join(of_source, "source", "left").where("component is null or not component <=> source_component")
    by_document = passages(others, repeated_words).join(of_copy.select("doc", "doc_hash", F.lit(True).alias("_copy")), ["doc", "doc_hash"], "full")
    by_document = store.write("documents", by_document.withColumnsRenamed({"doc": "_doc", "doc_hash": "_hash", "cuts": "_cuts"}))
    rows = docs.select(F.struct("*").alias("row"), F.coalesce("doc_id", F.lit(_LAST)).alias("doc"))
    found_in = may_be_in("doc", by_document.select(F.col("_doc").alias("doc")))
    # Only documents that may have cuts are joined with them, and they carry their text once.
    matched = (F.col("doc") == F.col("_doc")) & (F.col("hash") == F.col("_hash"))
    changed = rows.where(found_in).withColumn("hash", F.xxhash64("row.text")).join(by_document, matched, "left").select("row", "_cuts", "_copy")
    rows = changed.unionByName(rows.where(~found_in).select("row"), allowMissingColumns=True).withColumn("text", F.col("row.text"))

    def left(line: Column, i: Column) -> Column:
        inside = lambda j: F.exists("_cuts", lambda c: _place(i, j).between(c["first"], c["last"]))
        return F.filter(F.split(line, SENTENCE_ENDS), lambda _, j: ~inside(j))

    # The sentences left of each line; stays NULL for a text without cuts.
    rows = rows.withColumn("_left", F.when(F.col("_cuts").isNotNull(), F.transform(F.split("text", "\n"), left)))
    numbered = F.transform("_left", lambda line, i: F.when(F.size(line) == 0, i))
    dropped = F.coalesce(F.filter(numbered, lambda i: i.isNotNull()), F.array().cast("array<int>"))
    text = F.array_join(F.transform(F.filter("_left", lambda line: F.size(line) > 0), lambda line: F.array_join(line, "")), "\n")
    others = [F.col("row")[c].alias(c) for c in docs.columns if c not in ("text", "dropped", "whole_copy")]
    return rows.select(*others, F.coalesce(text, "text").alias("text"), dropped.alias("dropped"), F.coalesce("_copy", F.lit(False)).alias("whole_copy"))


def line_report(docs: DataFrame) -> DataFrame:
    """What is left of each document, with the numbers of the lines dropped from it."""
    cleaned = without_recurring_lines(docs.select("doc_id", "text"))
    return cleaned.select("doc_id", "text", "dropped", F.size("dropped").cast("long").alias("n_dropped"), "whole_copy")
