"""Distances between sources, against a plain Python version."""

import collections
import random
import re

import numpy as np
import pandas as pd
import pytest

from quayside.llm import source_divergence

TERM = re.compile("[^\x00-\x40\x5b-\x60\x7b-\x7f]+")
LOWER = {c: c + 32 for c in range(65, 91)}
SCHEMA = "doc_id long, text string, lang string, source string, n long, value string"


def plain(docs, least, top):
    """All rows that the audit should return for ``(text, lang, source)``."""
    holding, counts = collections.defaultdict(collections.Counter), collections.defaultdict(collections.Counter)
    for text, lang, source in docs:
        terms = [t.translate(LOWER) for t in TERM.findall(text)]
        holding[lang].update(set(terms))
        counts[lang, source].update(terms)
    rows = []
    for lang in holding:
        kept = [t for t, n in holding[lang].items() if n >= least]
        own = {source: n for (where, source), n in counts.items() if where == lang}

        def rates(n):
            size = sum(n[t] for t in kept) + 2 * len(kept)
            return [1 + 10**9 * (n[t] + 2) // size for t in kept]

        rate, everywhere = {s: rates(n) for s, n in own.items()}, rates(sum(own.values(), collections.Counter()))
        for s in own:
            pairs = [(-sum((p - q) ** 2 // (p + q) for p, q in zip(rate[s], rate[o], strict=True)), o.encode()) for o in own if o != s]
            terms = [(-((p - q) ** 2 // (p + q)), t.encode()) for t, p, q in zip(kept, rate[s], everywhere, strict=True) if own[s][t] and p > q]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                rows += [(lang, s, part, item.decode(), -value, i + 1) for i, (value, item) in enumerate(found)]
    return sorted(rows)


def test_equals_plain_sums(spark):
    """Sources of unequal size, NULLs, texts without terms, repeated rows, letters beyond ASCII and clashing columns."""
    draw = random.Random(4)
    words = [f"{a}{b}" for a in ("Sea", "ø", "día", "rock", "日") for b in ("", "s", "ly", "ÉR", "x")]
    rows = []
    for i in range(400):
        lang, source = draw.choice(["en", "en", "en", "de", None]), draw.choice(["a", "a", "a", "b", "c", "Ä", None])
        favourite = draw.sample(words, 4)
        rows.append((i, " ".join(draw.choice(favourite + words) + draw.choice(["", ".", "7"]) for _ in range(draw.randint(0, 40))), lang, source, 1, "v"))
    rows += [rows[5], (None, None, "en", "only empty", 1, None), (900, "word", "fr", "alone", 1, None), (901, "", "fr", "beside", 1, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    expected = plain([tuple(v or "" for v in r[1:4]) for r in rows], 10, 3)
    assert sorted(tuple(r) for r in source_divergence.divergence(docs, top_terms=3).collect()) == expected


def test_no_documents_give_no_rows(spark):
    assert source_divergence.divergence(spark.createDataFrame([], SCHEMA)).count() == 0


def test_shared_beginnings_meet_in_one_node():
    """Paths that begin alike share nodes; the sum is that over all terms one by one."""
    draw = np.random.default_rng(6)
    zero = np.array([40, 70, 90, 20])
    paths = [tuple(sorted((int(s), int(draw.integers(1, 3))) for s in draw.choice(4, draw.integers(1, 5), replace=False))) for _ in range(60)]
    counted = collections.Counter(paths)
    items = pd.DataFrame([(s, n, 100 * n + s, zero[s]) for path in counted for s, n in path], columns=["source", "n", "rate", "zero"])
    sums = source_divergence.tree_corrections(np.zeros(len(counted), int), np.array(list(counted.values())), np.array([len(p) for p in counted]), items)

    def gap(p, q):
        return (p - q) ** 2 // (p + q)

    expected = collections.Counter()
    for path in paths:
        for i, (b, m) in enumerate(path):
            for a, n in path[:i]:
                p, q = 100 * n + a, 100 * m + b
                expected[a, b] += int(gap(p, q) - gap(p, zero[b]) - gap(zero[a], q) + gap(zero[a], zero[b]))
    assert {(r.a, r.b): r.value for r in sums.itertuples()} == expected


@pytest.mark.parametrize("n,size", [(0, 1), (5, 7), (10**12, 10**12 + 3), (3 * 10**13, 9 * 10**13)])
def test_rates_are_exact(spark, n, size):
    rows = spark.createDataFrame([(n, size)], "n long, size long")
    assert rows.select(source_divergence.rate(rows["n"], rows["size"])).first()[0] == 1 + 10**9 * (n + 2) // size
