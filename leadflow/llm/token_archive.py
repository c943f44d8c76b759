"""Token ids on disk, readable document by document.

A corpus becomes a folder of files, each with consecutive document ids. A document's
ids are one array of 16- or 32-bit little-endian integers, compressed alone with
zstandard, so a short document can be read without its neighbours. A dictionary
trained on a sample of such arrays is shared by all documents, since small frames
compress poorly without one.

Layout of a file (integers are little-endian)::

    "TOKZIDS1"
    frames                              one zstandard frame per document
    index                               per document: id, valid, ids, end offset (4 columns)
    header                              JSON: width, documents, dictionary (SHA-256), index offset
    length of the header, "TOKZIDS1"

``dictionary-<SHA-256>`` lies beside the files. Each file names its dictionary, and a
reader refuses another one.
"""

from __future__ import annotations

import hashlib
import io
import json
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadflow.llm.batches import map_batches
from leadflow.llm.files import locate, new_file
from leadflow.llm.tokens import MAX_WORDS, encoder
from leadflow.session import checkpoint_root

MAGIC = b"TOKZIDS1"
DICTIONARY_BYTES = 1 << 16
SAMPLE_DOCS = 1000  # expected number of documents that the dictionary is trained on
SAMPLE_IDS = 4096  # of each
LEVEL = 3
_INDEX = (("id", "<i8"), ("valid", "<u1"), ("ids", "<u4"), ("end", "<u8"))
_FILES = "file string, part int, documents long, tokens long"


def train_dictionary(samples: list[bytes], size: int = DICTIONARY_BYTES) -> bytes:
    """A dictionary for such arrays; of few or tiny ones, their own bytes."""
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:size]


def _dictionary(data: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(data) if len(data) >= 8 else None


class Writer:
    """Writes documents' ids to one open file."""

    def __init__(self, out, dictionary: bytes, wide: bool):
        self.out, self.kind, self.at = out, "<u4" if wide else "<u2", len(MAGIC)
        self.hash = hashlib.sha256(dictionary).hexdigest()
        self.zstd = zstandard.ZstdCompressor(level=LEVEL, dict_data=_dictionary(dictionary))
        self.index: tuple[list, ...] = ([], [], [], [])
        out.write(MAGIC)

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        frame = self.zstd.compress(ids.astype(self.kind).tobytes())
        self.out.write(frame)
        self.at += len(frame)
        for column, value in zip(self.index, (doc_id or 0, doc_id is not None, ids.size, self.at), strict=True):
            column.append(value)

    def close(self) -> tuple[int, int]:
        """Write the index; return the numbers of documents and ids."""
        for (_, kind), column in zip(_INDEX, self.index, strict=True):
            self.out.write(np.array(column, kind).tobytes())
        header = {"width": int(self.kind[-1]), "documents": len(self.index[0]), "dictionary": self.hash, "index": self.at}
        header = json.dumps(header).encode()
        self.out.write(header + struct.pack("<I", len(header)) + MAGIC)
        return len(self.index[0]), sum(self.index[2])


class Reader:
    """Reads single documents of a file by position, or all of them in order."""

    def __init__(self, file, dictionary: bytes):
        self.file = file
        size = file.seek(0, io.SEEK_END)
        file.seek(size - 12)
        length, magic = struct.unpack("<I8s", file.read(12))
        if magic != MAGIC:
            raise ValueError("not a token file, or cut short")
        file.seek(size - 12 - length)
        header = json.loads(file.read(length))
        if header["dictionary"] != hashlib.sha256(dictionary).hexdigest():
            raise ValueError("the file was written with another dictionary")
        self.kind = f"<u{header['width']}"
        self.zstd = zstandard.ZstdDecompressor(dict_data=_dictionary(dictionary))
        file.seek(header["index"])
        self.index = {name: np.frombuffer(file.read(header["documents"] * np.dtype(kind).itemsize), kind) for name, kind in _INDEX}
        self.starts = np.concatenate(([len(MAGIC)], self.index["end"][:-1])).astype(np.int64)

    def __len__(self) -> int:
        return len(self.index["id"])

    def __getitem__(self, k: int) -> np.ndarray:
        self.file.seek(int(self.starts[k]))
        frame = self.file.read(int(self.index["end"][k]) - int(self.starts[k]))
        return np.frombuffer(self.zstd.decompress(frame), self.kind)


def write_tokens(
    docs: DataFrame,
    folder: str,
    tokenizer: str,
    end_id: int | None = None,
    order: list[str] | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    max_words: int = MAX_WORDS,
) -> DataFrame:
    """Encode every whole text and write the ids to ``folder``; return one row per file.

    Documents follow one another in the order of the columns ``order`` (by default their
    id), also from file to file (``part``). ``end_id`` is appended to each document. Null
    and empty texts have no other ids; null and repeated ids are kept. An empty table
    writes no file. Each process remembers the ids of ``max_words`` words; fewer take less
    memory and more time. A lost or repeated task writes its file again under the same name.
    """
    checkpoint_root(docs.sparkSession)
    ending = np.array([] if end_id is None else [end_id], "<u4")
    given = docs.select(
        F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"), *(F.col(c).alias(f"order{k}") for k, c in enumerate(order or [id_col]))
    )

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer, max_words)
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([encode(t.as_py())[: 4 * SAMPLE_IDS] for t in batch.column(0)], pa.binary())], ["ids"])

    share = SAMPLE_DOCS / max(1, docs.count())
    chosen = given.select("text").sample(min(1.0, share), seed=7)
    arrays = [np.frombuffer(r[0], "<u4") for r in chosen.transform(map_batches, sample, "ids binary").collect() if r[0]]
    highest = max([*(int(a.max()) for a in arrays), end_id or 0])
    wide = max(highest, encoder(tokenizer, max_words).tokenizer.get_vocab_size(with_added_tokens=True) - 1) >= 1 << 16
    dictionary = train_dictionary([a.astype("<u4" if wide else "<u2").tobytes() for a in arrays])
    with new_file(f"{folder}/dictionary-{hashlib.sha256(dictionary).hexdigest()}") as out:
        out.write(dictionary)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part = encoder(tokenizer, max_words), TaskContext.get().partitionId()
        batches = (b for b in batches if b.num_rows)
        if (batch := next(batches, None)) is None:
            return
        name = f"{folder}/tokens-{part:06d}"
        with new_file(name) as out:
            writer = Writer(out, dictionary, wide)
            while batch is not None:
                for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                    writer.add(doc_id, np.concatenate((np.frombuffer(encode(text.as_py()), "<u4"), ending)))
                batch = next(batches, None)
            documents, tokens = writer.close()
        yield pa.RecordBatch.from_arrays(
            [pa.array([name]), pa.array([part], pa.int32()), pa.array([documents]), pa.array([tokens])], ["file", "part", "documents", "tokens"]
        )

    # The reading order spreads documents that are equal in all other keys over several files.
    keys = [*(c for c in given.columns if c.startswith("order")), "read"]
    return given.withColumn("read", F.monotonically_increasing_id()).repartitionByRange(*keys).sortWithinPartitions(*keys).transform(map_batches, write, _FILES).checkpoint()


def read_tokens(files: DataFrame) -> DataFrame:
    """Every document of the files that ``write_tokens`` lists, read back from them.

    Columns: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids``
    (little-endian unsigned 32-bit integers).
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, before in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                store, path = locate(name)
                with store.open_input_file(path) as file:
                    yield from _documents(file, f"{name.rpartition('/')[0]}/", before)

    # One row per file; the window runs over file totals only.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    begins = files.select("file", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).cast("long").alias("before"))
    spread = begins.repartition(max(1, files.count()), "file")
    return spread.transform(map_batches, run, "doc_id long, start long, n_tokens long, ids binary")


def _documents(file, folder: str, before: int) -> Iterator[pa.RecordBatch]:
    size = file.size()
    file.seek(size - 12)
    length = struct.unpack("<I", file.read(4))[0]
    file.seek(size - 12 - length)
    store, path = locate(f"{folder}dictionary-{json.loads(file.read(length))['dictionary']}")
    with store.open_input_file(path) as kept:
        reader = Reader(file, kept.read())
    counts = reader.index["ids"].astype(np.int64)
    starts = before + np.cumsum(counts) - counts
    at = 0
    while at < len(reader):
        end = max(at + 1, int(np.searchsorted(np.cumsum(counts[at : at + 5000]), 1 << 20)) + at)  # up to a million ids, or one document
        ids = [reader[k].astype("<u4").tobytes() for k in range(at, end)]
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(reader.index["id"][at:end], pa.int64(), mask=reader.index["valid"][at:end] == 0),
                pa.array(starts[at:end]),
                pa.array([len(x) // 4 for x in ids], pa.int64()),
                pa.array(ids, pa.binary()),
            ],
            ["doc_id", "start", "n_tokens", "ids"],
        )
        at = end
