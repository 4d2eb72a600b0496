"""Token ids of a corpus in binary files that give access to any token by its position.

The files use directly addressable codes. An id is split into chunks of eight bits, lowest
first. The first chunk of every id stands in level 0; a bitmap says which ids have more,
and their next chunks stand in level 1, and so on, so small ids take one byte. To follow an
id to the next level its rank is needed, the number of set bits before it: a directory
holds that number for every 512 bits, and at most 64 bytes are counted beyond it. Reading a
token thus costs a few short reads, and no block is ever decoded.

A file holds, all little-endian: the magic text, the numbers of documents, ids and levels
(int64), and the length of each level; per document its id, the position after its last
token (int64 each) and whether it has no id (a byte); then per level the chunks, the bitmap
padded to whole blocks, and the directory.

Files are written by tasks under names of their own, and a table of files lists those whose
task ended well. What a lost executor leaves behind is not in the table and never read.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.llm.packing import WordIds, word_ids

MAGIC = b"QTOKENS1"
BLOCK_BITS = 512
IDS_PER_FILE = 32_000_000
IDS_PER_READ = 2_000_000
WORDS_PER_STEP = 500_000


class TokenFileWriter:
    """Collects documents and writes them as one file. Memory follows the encoded size."""

    def __init__(self):
        self.doc_ids: list[int | None] = []
        self.ends = [0]
        self.levels: list[list[tuple[np.ndarray, np.ndarray]]] = []

    def add(self, doc_ids: list[int | None], lengths: np.ndarray, ids: np.ndarray) -> None:
        """Append documents: their ids, their numbers of tokens, and all tokens in a row."""
        self.doc_ids += doc_ids
        self.ends += (self.ends[-1] + np.cumsum(lengths)).tolist()
        level = 0
        while len(ids):
            rest = ids >> 8
            more = rest > 0
            if level == len(self.levels):
                self.levels.append([])
            self.levels[level].append((ids.astype(np.uint8), more))
            ids, level = rest[more], level + 1

    def write(self, path: str) -> None:
        system, name = fs.FileSystem.from_uri(path)
        lengths = [sum(len(part) for part, _ in level) for level in self.levels]
        with system.open_output_stream(name) as out:
            out.write(MAGIC + struct.pack(f"<{3 + len(lengths)}q", len(self.doc_ids), self.ends[-1], len(lengths), *lengths))
            out.write(np.array([i or 0 for i in self.doc_ids], "<i8").tobytes())
            out.write(np.array(self.ends[1:], "<i8").tobytes())
            out.write(np.array([i is None for i in self.doc_ids], np.uint8).tobytes())
            for level in self.levels:
                for part, _ in level:
                    out.write(part.tobytes())
                bits = np.concatenate([more for _, more in level])
                bits = np.pad(bits, (0, -len(bits) % BLOCK_BITS)).reshape(-1, BLOCK_BITS)
                out.write(np.packbits(bits, bitorder="little").tobytes())
                counts = bits.sum(axis=1)
                out.write((np.cumsum(counts) - counts).astype("<i8").tobytes())


class TokenFile:
    """One written file. ``file[i]`` is the token at position ``i``; ``tokens`` reads a run of them."""

    def __init__(self, path: str):
        system, name = fs.FileSystem.from_uri(path)
        self.file = system.open_input_file(name)
        if self.file.read_at(len(MAGIC), 0) != MAGIC:
            raise ValueError(f"{path} is not a token file")
        self.documents, self.size, levels = struct.unpack("<3q", self.file.read_at(24, 8))
        self.directory = 32 + 8 * levels
        at = self.directory + 17 * self.documents
        self.levels = []  # where each level's chunks, bitmap and directory begin
        for length in struct.unpack(f"<{levels}q", self.file.read_at(8 * levels, 32)):
            blocks = -(-length // BLOCK_BITS)
            self.levels.append((at, at + length, at + length + blocks * BLOCK_BITS // 8))
            at += length + blocks * (BLOCK_BITS // 8 + 8)

    def _array(self, kind: str, count: int, at: int) -> np.ndarray:
        return np.frombuffer(self.file.read_at(count * np.dtype(kind).itemsize, at), kind)

    def _bits(self, level: int, start: int, stop: int) -> np.ndarray:
        first = start // 8
        packed = self._array("u1", -(-stop // 8) - first, self.levels[level][1] + first)
        return np.unpackbits(packed, bitorder="little")[start - 8 * first : stop - 8 * first].view(bool)

    def _rank(self, level: int, at: int) -> int:
        """Set bits of a level's bitmap before ``at``."""
        if not at:
            return 0
        block = (at - 1) // BLOCK_BITS  # the end of the bitmap has no block of its own
        before = int(self._array("<i8", 1, self.levels[level][2] + 8 * block)[0])
        return before + int(self._bits(level, block * BLOCK_BITS, at).sum())

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """Tokens ``start`` to ``stop`` (exclusive), as unsigned 32-bit integers."""
        out = np.zeros(stop - start, "<u4")
        at = np.arange(len(out))  # tokens that reach the level
        for level, (first, _, _) in enumerate(self.levels):
            if not len(at):
                break
            out[at] |= self._array("u1", stop - start, first + start).astype("<u4") << (8 * level)
            at = at[self._bits(level, start, stop)]
            start = self._rank(level, start)
            stop = start + len(at)
        return out

    def __getitem__(self, position: int) -> int:
        if not 0 <= position < self.size:
            raise IndexError(position)
        return int(self.tokens(position, position + 1)[0])

    def documents_table(self) -> tuple[pa.Array, np.ndarray]:
        """The ids of all documents, and the position after each one's last token."""
        n = self.documents
        missing = self._array("u1", n, self.directory + 16 * n).astype(bool)
        return pa.array(self._array("<i8", n, self.directory), mask=missing), self._array("<i8", n, self.directory + 8 * n)


def token_runs(table: WordIds, texts: pa.Array, end: bytes) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """The tokens of ``texts``, ``end`` after each, in runs: which texts, their numbers of tokens, and all tokens.

    The tokenizer never joins what white space parts, so each different word is looked up
    once. A run has about half a million words, or one longer text.
    """
    split = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    words = split.flatten().dictionary_encode()
    distinct = words.dictionary.to_numpy(zero_copy_only=False).tolist()
    table.learn(set(distinct))
    parts = [*map(table.known.__getitem__, distinct), end]
    ids = np.frombuffer(b"".join(parts), "<u4")
    length = np.array([len(part) // 4 for part in parts])
    first = np.cumsum(length) - length
    offsets = split.offsets.to_numpy() - split.offsets[0].as_py()
    i = 0
    while i < len(texts):
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + WORDS_PER_STEP, "right")) - 1)
        ends = offsets[i + 1 : j + 1] - offsets[i]
        word = np.insert(words.indices[offsets[i] : offsets[j]].to_numpy(), ends, len(distinct))
        n = length[word]
        before = np.append(0, np.cumsum(n))
        at = np.repeat(first[word] - before[:-1], n) + np.arange(before[-1])
        yield slice(i, j), np.diff(before[ends + np.arange(1, j - i + 1)], prepend=0), ids[at]
        i = j


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int, ids_per_file: int = IDS_PER_FILE) -> DataFrame:
    """Tokenise all documents and write them in ascending order of ``doc_id``; returns the table of files.

    Only ``doc_id`` and ``text`` are read. Every document ends with ``end_id``, so a NULL or
    empty text is that id alone. Documents without an id come first; those that share an id
    follow each other in the order of a hash of their text. An empty table writes no file.
    ``folder`` must be new and shared by all executors, as a path or a URI that pyarrow opens.

    Documents are dealt by ranges of their ids, so each task writes a run of the corpus, as
    one or several files. The table has a row per file: ``part`` and ``number``, which order
    the files, ``file``, ``documents``, ``ids``, and ``first``, the ids in all files before it.
    """
    spark = docs.sparkSession
    fields = pa.schema([("part", pa.int32()), ("number", pa.int32()), ("file", pa.string()), ("documents", pa.int64()), ("ids", pa.int64())])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, end, number, writer = word_ids(tokenizer), np.array([end_id], "<u4").tobytes(), 0, TokenFileWriter()

        def written() -> pa.RecordBatch:
            path = f"{folder}/tokens/{uuid.uuid4().hex}.tokens"
            writer.write(path)
            row = [TaskContext.get().partitionId(), number, path, len(writer.doc_ids), writer.ends[-1]]
            return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, fields, strict=True)], schema=fields)

        for batch in batches:
            doc_ids = batch.column("doc_id").to_pylist()
            for some, lengths, ids in token_runs(table, batch.column("text"), end):
                writer.add(doc_ids[some], lengths, ids)
                if writer.ends[-1] >= ids_per_file:
                    yield written()
                    number, writer = number + 1, TokenFileWriter()
        if writer.doc_ids:
            yield written()

    system, name = fs.FileSystem.from_uri(folder)
    system.create_dir(f"{name}/tokens", recursive=True)
    order = [F.col("doc_id").asc_nulls_first(), F.xxhash64("text")]
    rows = docs.select("doc_id", "text").repartitionByRange(*order).sortWithinPartitions(*order)
    rows.mapInArrow(encode, "part int, number int, file string, documents long, ids long").write.parquet(f"{folder}/files")
    return token_file_table(spark, folder)


def token_file_table(spark: SparkSession, folder: str) -> DataFrame:
    """The files of a written folder, with the number of ids before each; one row per file."""
    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    files = spark.read.parquet(f"{folder}/files")
    return files.withColumn("first", F.coalesce(F.sum("ids").over(before), F.lit(0)))


def read_token_files(files: DataFrame) -> DataFrame:
    """Every document of a table of files: ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` counts the ids of all documents before it; ``ids`` are little-endian unsigned
    32-bit integers. Each task reads whole files, in runs of about two million ids.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            file = TokenFile(row["file"])
            doc_ids, ends = file.documents_table()
            starts = np.concatenate([[0], ends[:-1]])
            i = 0
            while i < len(ends):
                j = max(i + 1, int(np.searchsorted(ends, starts[i] + IDS_PER_READ, "right")))
                ids = file.tokens(int(starts[i]), int(ends[j - 1])).tobytes()
                offsets = 4 * np.append(starts[i:j], ends[j - 1]) - 4 * starts[i]
                column = pa.Array.from_buffers(pa.binary(), j - i, [None, pa.py_buffer(offsets.astype("<i4").tobytes()), pa.py_buffer(ids)])
                columns = [doc_ids[i:j], pa.array(row["first"] + starts[i:j]), pa.array(ends[i:j] - starts[i:j]), column]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "start", "n_tokens", "ids"])
                i = j

    dealt = files.select("file", "first").repartition(max(1, files.count()), "file")
    return dealt.mapInArrow(decode, "doc_id long, start long, n_tokens long, ids binary")
