"""Token files: round trips through the written files, and random access."""

import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quayside.llm import token_files
from quayside.session import run_folder

SCHEMA = "doc_id long, text string, start long, ids string"


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_any_token_is_found_by_its_position(tmp_path):
    """Ids of one to four bytes, documents of any length, and a size on both sides of whole blocks."""
    draw = np.random.default_rng(3)
    for size in (1, 511, 512, 513, 1024, 5_000):
        ids = (draw.integers(0, 2**32, size, dtype=np.uint64) >> draw.integers(0, 32, size, dtype=np.uint64)).astype("<u4")
        writer = token_files.TokenFileWriter()
        cut = size // 3
        writer.add([7, None], np.array([cut, 0]), ids[:cut])
        writer.add([2**60 + 1], np.array([size - cut]), ids[cut:])
        writer.write(str(tmp_path / f"{size}.tokens"))
        file = token_files.TokenFile(str(tmp_path / f"{size}.tokens"))
        assert file.size == size and file.tokens(0, size).tolist() == ids.tolist()
        for at in {0, size - 1, *draw.integers(0, size, 60).tolist()}:
            assert file[at] == ids[at]
            assert file.tokens(at, min(size, at + 70)).tolist() == ids[at : at + 70].tolist()
        doc_ids, ends = file.documents_table()
        assert doc_ids.to_pylist() == [7, None, 2**60 + 1] and ends.tolist() == [cut, cut, size]
        with pytest.raises(IndexError):
            file[size]


def test_every_document_comes_back_in_order(spark, tokenizer):
    draw = random.Random(8)
    texts = [" ".join(draw.choice(["the", "Straße", "añb12", "zebra!", "x-y", "日本", "\x1c"]) for _ in range(draw.randint(0, 60))) for _ in range(150)]
    texts += [None, "", " \n", *(" ".join([word] * 500_000) for word in ("long", "text"))]
    ids = [*draw.sample(range(-500, 2**61), len(texts) - 1), None]
    rows = [(i, t, 5, "x") for i, t in zip(ids, texts, strict=True)]
    docs = spark.createDataFrame([*rows, rows[0]], SCHEMA).repartition(5)
    files = token_files.write_token_files(docs, run_folder(spark, "tokens"), tokenizer, end_id=2, ids_per_file=3_000)
    assert files.count() >= 3
    found = token_files.read_token_files(files).withColumn("crc", F.crc32("ids")).orderBy("start").collect()
    plain, start, tokens = Tokenizer.from_file(tokenizer), 0, {}
    for i, text in zip(ids, texts, strict=True):
        tokens[i] = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
    assert [r.doc_id for r in found] == [None, *sorted([*ids[:-1], ids[0]])]
    for r in found:
        assert (r.start, r.n_tokens, r.crc) == (start, len(tokens[r.doc_id]), zlib.crc32(tokens[r.doc_id].tobytes()))
        start += r.n_tokens


def test_an_empty_table_writes_no_file(spark, tokenizer):
    files = token_files.write_token_files(spark.createDataFrame([], SCHEMA), run_folder(spark, "tokens"), tokenizer, end_id=2)
    assert files.count() == 0 and token_files.read_token_files(files).count() == 0
