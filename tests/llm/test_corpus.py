"""Corpus operators against plain Python versions, on small rows made up here."""

import collections
import hashlib
import math
import os
import random
import re
import time
import tracemalloc
import zlib

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from quayside.llm import embedding_join, jaccard_join, language_model, line_templates, mixing, numbering, packing, quality, secret_scan, sharding, toxicity
from quayside.llm.words import words
from quayside.operators import components, joins

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size long, score double, copies int"


def sentence(draw, n):
    return " ".join(draw.choice(["north", "river", "Stone", "été", "of", "the", "light", "paper", "ñandú", "seven", "x1"]) + draw.choice(["", "s", "er,", "ing."]) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Random texts with exact and near copies, a repeated line, NULLs, empty and long texts, repeated rows and clashing columns."""
    draw = random.Random(5)
    texts = [sentence(draw, draw.randint(1, 120)) for _ in range(120)]
    for i in range(12):
        words = sentence(draw, 90).split()
        texts += [" ".join(words), " ".join(words)]
        for _ in range(4):
            words[draw.randrange(90)] = "changed"
            texts.append(" ".join(words))
    texts = [t + "\nThis line stands under every letter we send to you." if i % 3 == 0 else t for i, t in enumerate(texts)]
    texts += [None, "", " \n\t", "one", "one", sentence(draw, 9_000), "a b c d e"]
    rows = [(i, t, "en", None if i % 11 == 0 else f"s{i % 4}", len(t or ""), 1, 0.5, 2) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[3], (None, "no id here at all", None, None, 0, 0, 0.0, 0)], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def pairs(docs):
    return [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()]


def shingle_set(text):
    words = WORD.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def roots(ids, linked):
    root = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def test_secrets(spark, empty):
    # Credentials made up for the test.
    key = "AKIA" + "Q7" * 9
    text = f'é token=abc password: "hunter22" secret=token:abcdef1 {key} {"0af3" * 7} and Zx9Kq2Lm7Vt4Rb8Wn3Yc6 or example-Zx9Kq2Lm7Vt4Rb8Wn3'
    rows = spark.createDataFrame([(1, text), (2, None), (3, "")], "doc_id long, text string")
    found = {r.doc_id: r for r in secret_scan.find_secrets(rows).collect()}
    spans = [s.split(":") for s in found[1].spans.split(",")]
    assert [(k, text[int(a) : int(b)]) for k, a, b in spans] == [
        ("assign", 'password: "hunter22'), ("access", key), ("hex", "0af3" * 7), ("entropy", "Zx9Kq2Lm7Vt4Rb8Wn3Yc6"),
    ]
    base = ",".join(s for s in found[1].spans.split(",") if not s.startswith("entropy"))
    assert found[1].base_sha256 == hashlib.sha256(base.encode()).hexdigest()
    assert found[2].spans == found[3].spans == ""
    assert secret_scan.find_secrets(empty).count() == 0


def test_random_letters_count_and_names_do_not():
    allowed = [re.compile(p) for p in secret_scan.ALLOWED]
    draw = random.Random(7)  # keys made up for the test
    keys = ["".join(draw.choice("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ") for _ in range(32)) for _ in range(200)]
    assert sum(len(secret_scan.secret_spans(f"use {k} here", allowed=allowed)) for k in keys) > 190
    for name in ("getCurrentUserAccountStateFromSession", "internationalisation_of_names", "=" * 40, "0123 " * 9):
        assert secret_scan.secret_spans(name, allowed=allowed) == []


def test_spans_do_not_overlap_known_ones():
    """Against each known span in turn, on texts made up here."""
    draw = random.Random(2)
    for _ in range(300):
        text = "".join(draw.choice(["token=", "0af3" * 6, "Zx9Kq2Lm7Vt4Rb8Wn3Yc6", " ", "/", "AKIA" + "Q7" * 9, "Hs"]) for _ in range(8))
        found = secret_scan.secret_spans(text)
        known = [(s, e) for s, k, e in found if k < 3]
        random_ones = [(m.start(), m.end()) for m in secret_scan.CANDIDATE.finditer(text) if secret_scan.is_random(m[0], 20, [])]
        assert [(s, e) for s, k, e in found if k == 3] == [(s, e) for s, e in random_ones if not any(a < e and s < b for a, b in known)]


def test_many_hashes_in_one_text_take_linear_time():
    text = " ".join(hashlib.sha256(str(i).encode()).hexdigest() for i in range(100_000))
    began = time.process_time()
    assert len(secret_scan.secret_spans(text)) == 100_000
    assert time.process_time() - began < 20


def test_sliding_entropy_equals_direct_entropy():
    draw = random.Random(1)
    for _ in range(50):
        text = "".join(draw.choice("abcdef012") for _ in range(draw.randint(1, 60)))
        width = min(12, len(text))
        direct = max(-sum(n / width * math.log2(n / width) for n in collections.Counter(text[i : i + width]).values()) for i in range(len(text) - width + 1))
        assert secret_scan.highest_entropy(text, 12) == pytest.approx(direct)


@pytest.mark.parametrize("total", [1, 2, 7, 100, 1009])
def test_permutation_is_complete(spark, total):
    found = [r[0] for r in spark.range(total).select(sharding.permuted(F.col("id"), total)).collect()]
    assert sorted(found) == list(range(total))


def test_shards(docs, empty):
    found = sharding.document_shards(docs).collect()
    slots = collections.defaultdict(list)
    for r in found:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert sorted((r.size, r.text_crc32) for r in found) == sorted((len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for _, t in pairs(docs))
    assert sorted(map(str, found)) == sorted(map(str, sharding.document_shards(docs.repartition(7)).collect()))
    assert sharding.document_shards(empty).count() == 0


def test_recurring_lines_go_and_copies_stay(docs, empty):
    line = "This line stands under every letter we send to you."
    found = line_templates.line_report(docs).collect()
    assert len(found) == docs.count()
    with_line = [r for r in found if line in (r.text or "") and not r.whole_copy]
    assert len(with_line) <= 2
    texts = dict(pairs(docs))
    for r in found:
        lines = (texts[r.doc_id] or "").split("\n")
        assert (r.text or "") == "\n".join(x for i, x in enumerate(lines) if i not in r.dropped)
    assert line_templates.line_report(empty).count() == 0


def test_lines_with_a_common_beginning_stay(spark):
    nouns = "night house story winter letter garden summer morning village journey question mistake pleasure promise".split()
    order = "Dear reader, your order {} has left our house today and will be with you before the end of this week."
    texts = [f"It was my {n}\nIt was a long and cold {n} for {n} and others\n{order.format(n)}" for n in nouns]
    found = line_templates.line_report(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")).collect()
    assert {r.doc_id: r.dropped for r in found} == {i: [2] if i else [] for i in range(len(nouns))}


def test_masked_lines_are_cut_where_the_lines_are(spark):
    # Places found in masked lines are cut from the lines themselves, so both must have the same sentences.
    draw = random.Random(8)
    signs = [".", "!", "?", "\u3002", "\uff01", "\uff1f", " ", " ", "  ", "\t", "\r", "\x0b", "\x0c", "7", "42", "a", "word", "\u00e9t\u00e9"]
    rows = spark.createDataFrame([("".join(draw.choices(signs, k=draw.randint(0, 30))),) for _ in range(400)], "line string")
    plain = F.transform(F.split("line", line_templates.SENTENCE_ENDS), lambda x: F.trim(line_templates._masked(x)))
    masked = F.transform(line_templates._sentences(line_templates._masked(F.col("line"))), lambda x: F.trim(x))
    assert rows.select("line", plain.alias("plain"), masked.alias("masked")).where("plain != masked").collect() == []


def test_only_near_duplicates_of_one_document_keep_its_lines(spark):
    draw = random.Random(6)
    lines = [sentence(draw, 60) for _ in range(12)]
    texts = ["\n".join(lines[:6]), "\n".join(lines[6:]), "\n".join([lines[0], lines[7]]), "\n".join([*lines[:6], "The end."]), lines[8]]
    found = {r.doc_id: r for r in line_templates.line_report(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")).collect()}
    assert {i: (r.dropped, r.whole_copy) for i, r in found.items()} == {0: ([], False), 1: ([], False), 2: ([0, 1], False), 3: ([], True), 4: ([0], False)}


def test_values_of_a_join_pass_its_filter(spark):
    ids = spark.range(0, 60_000, 3).withColumn("id", F.when(F.col("id") > 0, F.col("id")))
    for most_words in (1 << 21, 300):
        assert ids.where(~joins.may_be_in("id", ids, most_words)).count() == 0
    others = spark.range(100_000, 200_000)
    assert others.where(joins.may_be_in("id", ids)).count() < 20_000
    assert others.where(joins.may_be_in("id", ids.limit(0))).count() == 0


def test_texts_without_cuts_pass_beside_the_join(spark, tmp_path):
    draw = random.Random(3)
    texts = [" ".join("".join(draw.choices("abcdefghijklmnop", k=9)) for _ in range(40)) for _ in range(300)]
    spark.createDataFrame([*enumerate(texts)], "doc_id long, text string").write.parquet(str(tmp_path / "docs"))
    found = line_templates.without_recurring_lines(spark.read.parquet(str(tmp_path / "docs")))
    assert sorted(r.text for r in found.collect()) == sorted(texts)
    assert "getbit" in found._jdf.queryExecution().optimizedPlan().toString()


def test_passages_over_several_lines_and_inside_lines_go(spark):
    draw = random.Random(9)
    own = [" ".join(f"{draw.choice('abcdefgh')}{draw.randrange(10**6):06x}".translate(str.maketrans("0123456789", "ghijklmnop")) for _ in range(12)) + "." for _ in range(40)]
    passage = own[:5]
    texts = [" ".join(own[:12]), "\n".join([own[12], *passage, own[13]]), " ".join([own[14], *passage[:2], "Yes.", *passage[2:], own[15]]), " ".join([own[16], *passage[:3], own[17]])]
    found = {r.doc_id: r for r in line_templates.line_report(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")).collect()}
    assert [found[i].text for i in range(4)] == [texts[0], f"{own[12]}\n{own[13]}", f"{own[14]} {own[15]}", texts[3]]
    assert [found[i].dropped for i in range(4)] == [[], [1, 2, 3, 4, 5], [], []]
    rows = spark.createDataFrame([(i, t, len(t)) for i, t in enumerate(texts)], "doc_id long, text string, n_chars long")
    assert all(r.n_chars == len(r.text) for r in corpus_pipeline.drop_recurring_lines(spark, rows, "").collect())


def test_language_model(docs, empty):
    texts = [(i, [*WORD.findall((t or "").translate({c: c + 32 for c in range(65, 91)})), None]) for i, t in pairs(docs)]
    counts = collections.Counter(w for i, ws in texts if zlib.crc32(str("" if i is None else i).encode()) % 10 for w in ws)
    total = sum(counts.values())
    norm = math.log10(total + 0.1 * (len(counts) + 1))
    wanted = sorted((len(ws), sum(counts[w] > 0 for w in ws), round(sum(math.log10(counts[w] + 0.1) - norm for w in ws), 6)) for _, ws in texts)
    found = language_model.held_out_scores(docs).collect()
    assert sorted((r.n_tokens, r.n_known, round(r.base_score, 6)) for r in found) == wanted
    assert {r.train_tokens for r in found} == {total}
    assert language_model.held_out_scores(empty).count() == 0


def test_language_model_beats_single_words_on_held_out_text(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    found = [r for r in language_model.held_out_scores(docs).collect() if r.held_out]
    assert sum(r.score for r in found) > sum(r.base_score for r in found)


def test_only_shared_sentences_are_templates(spark):
    rows = [(1, "The north river runs by. Nobody else says this here."), (2, "The north river runs by."), (3, "Only this one has it."), (3, "Only this one has it.")]
    keys = line_templates.sentence_keys(spark.createDataFrame(rows, "doc_id long, text string"))
    assert [(r.source, r.n) for r in line_templates.sentence_templates(keys).collect()] == [(1, 2)]


def test_sentences_share_a_key_if_all_but_one_quarter_agree(spark):
    draw = random.Random(12)
    rows = []
    for i in range(150):
        words = [draw.choice(["river", "\u00e9t\u00e9", "of"]) for _ in range(draw.choice([3, 9, 10, 13]))] if i % 5 == 0 else list(words)
        words[draw.randrange(len(words))] = draw.choice(["north", "stone"])
        rows.append((i, " ".join(words)))

    def templates(words):
        edges = [0, *(2 + (len(words) - 2) * i // 4 for i in (1, 2, 3)), len(words)]
        quarters = [tuple(words[a:b]) for a, b in zip(edges, edges[1:])]
        return {(len(words), i, *words[:2], *quarters[:i], *quarters[i + 1 :]) for i in range(4)} if len(words) >= 10 else {tuple(words)}

    keys = line_templates.sentence_keys(spark.createDataFrame(rows, "doc_id long, text string"))
    found, wanted = {r.doc: set(r["keys"]) for r in keys.collect()}, {i: templates(text.split()) for i, text in rows}
    assert {(i, j) for i in found for j in found if found[i] & found[j]} == {(i, j) for i in wanted for j in wanted if wanted[i] & wanted[j]}
    # Arrays of words, cut into quarters, took most of the time that keys need.
    assert "slice(" not in keys._jdf.queryExecution().optimizedPlan().toString()


def test_counting_tokens_needs_little_memory():
    draw = random.Random(8)
    texts = [sentence(draw, 300) for _ in range(400)] * 16
    batch = pd.DataFrame({"text": texts})
    tracemalloc.start()
    found = pd.concat(language_model.counted(iter([batch])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found["token"].is_unique and found["n"].sum() == 301 * len(texts)
    assert peak < 200_000_000


def test_disguised_toxic_words_count(spark, empty):
    draw = random.Random(3)
    texts = [sentence(draw, 30) + (" you idiot" if i % 4 == 0 else "") for i in range(400)]
    docs = spark.createDataFrame([*enumerate(texts), (900, "you 1d10t there"), (901, None), (902, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)], "doc_id long, toxic int")
    found = {r.doc_id: r for r in toxicity.document_toxicity(docs, labels).collect()}
    assert all(found[i].predicted == int(i % 4 == 0) for i in range(400) if found[i].held_out)
    assert found[900].predicted == 1 and found[901].predicted == found[902].predicted == 0
    assert toxicity.document_toxicity(empty, labels).count() == 0
    assert toxicity.document_toxicity(docs, labels.limit(0)).where("predicted = 1").count() == 0


def test_words_disguised_at_their_end_are_restored():
    text = "they kill and hate the ass on the hill, all pass the gate at room5 and room5 " * 20
    counts = np.full((256, 256), 0.5)
    data = np.frombuffer(text.encode(), np.uint8)
    np.add.at(counts, (data[:-1], data[1:]), 1)
    model = np.log(counts / counts.sum(axis=1, keepdims=True))
    for shown, word in [("a55", "ass"), ("a$$", "ass"), ("ki11", "kill"), ("hat3", "hate")]:
        assert word in toxicity.restored_words(f"the {shown}.", model).split()
        assert toxicity.features([word], model)[0][0] in toxicity.features([f"the {shown} there"], model)[0]
    assert toxicity.restored_words("the room5 there", model) == ""


def test_every_disguise_reaches_the_decoder():
    """Strings made up at random; a text that any pattern matches must not be passed over."""
    draw = random.Random(12)
    texts = ["k.1.l.l", "f*0*0*l", "1 d 1 0 t", "a55", "x", "", "k i.l-l"]
    texts += ["".join(draw.choice("kilKL10@$ .*_-\n") for _ in range(draw.randint(1, 12))) for _ in range(4_000)]
    found = words(texts)
    seen = set(toxicity._disguised(found.data, found).tolist())
    patterns = (toxicity.SWAPPED, toxicity.SWAPPED_END, toxicity.SPACED, toxicity.REPEATED)
    matched = {i for i, t in enumerate(texts) if any(p.search(t) for p in patterns)}
    assert matched <= seen and {0, 1, 2, 3, 6} <= matched and len(seen) < len(texts)


def test_mixture(docs, empty):
    found = mixing.mixture(docs).collect()
    targets = {(r.source_size, r.target) for r in found}
    assert sum(t for _, t in targets) == pytest.approx(sum(r.size for r in found))
    assert all(r.taken <= 3 * r.size and r.target <= 3 * r.source_size for r in found)
    assert sorted(map(str, found)) == sorted(map(str, mixing.mixture(docs.repartition(5)).collect()))
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert mixing.mixture(empty).count() == mixing.mixed_documents(empty).count() == 0


def test_small_sources_come_near_their_targets(spark):
    """Sources of few documents, one of them with a fifth of the words: half of it is the most to miss by."""
    draw = random.Random(3)
    rows = [(100 * s + i, " ".join(["w"] * (300 if i == 0 else draw.randint(5, 60))), f"s{s}") for s in range(12) for i in range(40)]
    taken = collections.defaultdict(int)
    found = mixing.mixture(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    source = {i: s for i, _, s in rows}
    for r in found:
        taken[source[r.doc_id], r.target] += r.taken
    assert len(taken) == 12 and all(abs(n - target) <= 150 for (_, target), n in taken.items())


def test_capped_targets(spark):
    sizes = spark.createDataFrame([(False, "a", 10), (False, "b", 100), (False, "c", 890), (True, "", 0)], "no_source boolean, source_name string, source_size long")
    found = {r.source_name: r.target for r in mixing.source_targets(sizes).collect()}
    assert found == {"a": 30.0, "b": 300.0, "c": pytest.approx(670.0), "": 0.0}


def test_quality_statistics(spark, docs, empty):
    labels = spark.createDataFrame([(i, 1) for i in range(100)], "doc_id long, quality int")
    texts = dict(pairs(docs))
    for r in quality.judged(docs, labels).collect():
        text = texts[r.doc_id] or ""
        words = WORD.findall(text)
        seen = collections.Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
        repeated = {i + k for i in range(len(words) - 7) if seen[tuple(words[i : i + 8])] > 1 for k in range(8)}
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
        assert r.base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
        assert not (r.kept and r.base_failed)
    assert quality.judged(empty, labels).count() == 0


def test_every_row_takes_part_in_the_quality_limit(spark):
    """One unusual row among 40,000 still widens the forest, and every labelled row counts towards the limit."""
    for unusual in range(0, 40_000, 4_000):
        last = F.when(F.col("id") == unusual, 1.0).otherwise(0.0)
        rows = spark.range(40_000).select(F.col("id").alias("doc_id"), F.array(*[F.lit(0.0)] * 7, last).alias("point"))
        assert (quality.forest_of(rows).feature[:, 0] >= 0).sum() == 1
    scores = np.array([0.4, 0.5, 0.6])
    assert quality.calibrated(scores, np.array([99_000, 900, 100]), np.array([0, 10, 90])) == 0.5
    assert quality.calibrated(scores, np.array([98_000, 900, 1_100]), np.array([0, 10, 90])) == 0.6


@pytest.mark.parametrize("tile", [1_500, 5])
def test_near_duplicates_equal_brute_force(docs, empty, monkeypatch, tile):
    monkeypatch.setattr(jaccard_join, "TILE", tile)
    monkeypatch.setattr(jaccard_join, "FREQUENT", 3)
    sets = {i: shingle_set(t) for i, t in pairs(docs) if i is not None}
    ids = sorted(sets)
    linked = [(a, b) for a in ids for b in ids if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    root = roots(ids, linked)
    found = [r for r in jaccard_join.linked(docs).collect() if r.doc_id is not None]
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in found} == {(i, len(sets[i]), root[i]) for i in ids}
    assert jaccard_join.linked(empty).count() == 0
    assert jaccard_join.without_near_duplicates(docs).columns == docs.columns


def test_one_row_of_each_group_of_near_duplicates_stays(spark):
    draw = random.Random(8)
    one, two, three, clean = (sentence(draw, 60) for _ in range(4))
    rows = [(1, one), (1, one), (2, one + " end"), (2, clean), (None, two), (None, two), (None, three), (5, three), (7, ""), (7, ""), (8, None)]
    found = jaccard_join.without_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(3))
    wanted = [(1, one), (2, clean), (None, two), (5, three), (7, ""), (7, ""), (8, None)]
    assert sorted(map(str, pairs(found))) == sorted(map(str, wanted))


@pytest.mark.parametrize("tile", [6_000, 7])
def test_embedding_links_equal_brute_force(spark, monkeypatch, tile):
    monkeypatch.setattr(embedding_join, "TILE", tile)
    draw = np.random.default_rng(2)
    centres = draw.standard_normal((12, 16))
    rows = [(i, [float(np.float32(v)) for v in centres[i % 12] + draw.standard_normal(16) * 0.25]) for i in range(90)]
    rows += [(90, rows[0][1]), (91, rows[0][1])]
    odd = [(100, None), (101, []), (102, [0.0] * 16), (103, [float("nan")] + [1.0] * 15), (104, [None] + [1.0] * 15)]
    vectors = np.array([v for _, v in rows])
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    close = vectors @ vectors.T >= 0.9
    root = roots(range(92), [(a, b) for a in range(92) for b in range(a) if close[a, b]])
    found = {r.vec_id: r for r in embedding_join.linked(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")).collect()}
    assert {i: (r.n_links, r.component_id) for i, r in found.items()} == {i: (int(close[i].sum()) - 1, root[i]) for i in range(92)} | {i: (0, i) for i, _ in odd}


def test_large_ids_stay_exact_beside_null(spark):
    ids = [2**60 + 1, 2**60 + 3, None, 2**53 + 1]
    docs = spark.createDataFrame([(i, f"some words of text number {n} that differ") for n, i in enumerate(ids)], "doc_id long, text string").coalesce(1)
    labels = spark.createDataFrame([(2**60 + 1, 1)], "doc_id long, quality int")
    results = [
        secret_scan.find_secrets(docs), quality.judged(docs, labels), language_model.held_out_scores(docs), jaccard_join.linked(docs),
        packing.packed(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")),
    ]
    for found in results:
        assert found.schema["doc_id"].dataType.simpleString() == "bigint"
        assert {r.doc_id for r in found.collect()} == set(ids)


def test_lowest_rows_by_hash(spark):
    rows = spark.range(20_000).withColumn("h", F.xxhash64("id"))
    for count in (5, 1_000, 19_999, 30_000):
        found = sorted(r.h for r in numbering.lowest(rows, F.col("h"), count).collect())
        assert found == sorted(r.h for r in rows.collect())[:count]


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 90), (90, 95)], "a long, b long")
    found = {r.id: r.component for r in components.components(edges).collect()}
    assert found == {**{i: 0 for i in range(41)}, 90: 90, 95: 90, 100: 90}


def test_packing_round_trip(docs, empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    found = packing.packed(docs, path, length=256, with_ids=True).collect()
    texts = sorted(tokenizer.encode(t or "", add_special_tokens=False).ids + [0] for i, t in pairs(docs) if i not in (3, None))
    by_document = collections.defaultdict(list)
    for r in sorted((r for r in found if r.doc_id not in (3, None)), key=lambda r: (r.doc_id, r.piece)):
        assert r.start == len(by_document[r.doc_id]) and zlib.crc32(r.ids) == r.ids_crc32
        by_document[r.doc_id] += np.frombuffer(r.ids, "<u4").tolist()
    assert sorted(by_document.values()) == texts
    sequences = collections.defaultdict(list)
    for r in found:
        sequences[r.sequence_id].append((r.offset, r.length))
    for pieces in sequences.values():
        assert all(o == sum(n for p, n in pieces if p < o) for o, _ in pieces) and sum(n for _, n in pieces) <= 256
    assert len(sequences) <= 1.05 * sum(r.length for r in found) / 256 + 1
    assert packing.packed(empty, path).count() == 0


def test_packing_keeps_every_capacity():
    lengths = np.random.default_rng(4).integers(1, 60, 300)
    bins, _ = packing.best_fit(lengths, (100.0, 4.0, 4_000.0), (1.0, 0.5, 0.5))
    for b in set(bins):
        own = lengths[bins == b]
        assert own.sum() <= 100 and len(own) <= 4 and (own**2).sum() <= 4_000


def test_words_split_like_the_tokenizer():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, table = Tokenizer.from_file(path), packing.WordIds(path)
    texts = ["x y z\x1cq\x85w", "İI ſ ΑΣ Σ", "don't 's", "a​b﻿c", "\x00 a\x01b", "<|endoftext|> a", "ÉTÉ été 12,5", "İ|> Σ. ΑΣ!!", "a.'s a's' ½.", "", " ".join(map(chr, range(160, 400))), "Straße, ÑANDÚ! naïve naïve ÿ Ÿ ªº"]
    for text, ids in zip(texts, table.encode(texts), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids
