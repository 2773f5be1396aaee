"""Token sequences in Arrow files for training.

Documents are encoded, ended by an id of their own and laid end to end in order of their ids. Each Arrow file
holds one range of documents as record batches of fixed-size lists: sequences of equal length with a mask of
the places that hold tokens. A sequence is found by its number alone and read from the mapped file without
copying. The column ``documents`` tells which documents begin in a sequence and where.
"""

from __future__ import annotations

import os
import re
import uuid
import zlib
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.tables import written
from marquee.llm.tokenizer import Words, drops_white_space, encode_all, vocabulary_size

SEQUENCE = 2048
SEQUENCES_A_BATCH = 256
END_ID = 2


def _place(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a folder's or file's address."""
    uri = re.sub(r"^file:/+", "/", uri)
    return (fs.LocalFileSystem(), uri) if uri.startswith("/") else fs.FileSystem.from_uri(uri)


class SequenceWriter:
    """Writes documents' ids to one Arrow file as sequences of ``length``, in the integer type ``ids``."""

    def __init__(self, sink, ids: np.dtype, length: int = SEQUENCE):
        self.length, self.size = length, length * SEQUENCES_A_BATCH
        begins = pa.list_(pa.struct([("doc_id", pa.int64()), ("at", pa.int32())]))
        self.ids = ids
        self.schema = pa.schema(
            [("input_ids", pa.list_(pa.from_numpy_dtype(ids), length)), ("mask", pa.list_(pa.bool_(), length)), ("documents", begins)]
        )
        self.file = pa.ipc.new_file(sink, self.schema)
        self.waiting, self.filled, self.begins = [], 0, []

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.begins.append((doc_id, self.filled))
        self.waiting.append(ids)
        self.filled += len(ids)
        if self.filled >= self.size:
            ids = np.concatenate(self.waiting)
            while len(ids) >= self.size:
                self._write(ids[: self.size])
                ids = ids[self.size :]
            self.waiting, self.filled = [ids], len(ids)

    def _write(self, ids: np.ndarray) -> None:
        """Write one batch; only a file's last batch may be shorter and have its last sequence filled up."""
        sequences = -(-len(ids) // self.length)
        filled = np.zeros(sequences * self.length, dtype=self.ids)
        filled[: len(ids)] = ids
        at = [[] for _ in range(sequences)]
        later = []
        for doc_id, begin in self.begins:
            if begin < len(filled):
                at[begin // self.length].append({"doc_id": doc_id, "at": begin % self.length})
            else:
                later.append((doc_id, begin - len(filled)))
        self.begins = later
        mask = np.arange(len(filled)) < len(ids)
        columns = [
            pa.FixedSizeListArray.from_arrays(pa.array(filled), self.length),
            pa.FixedSizeListArray.from_arrays(pa.array(mask), self.length),
            pa.array(at, type=self.schema.field("documents").type),
        ]
        self.file.write_batch(pa.record_batch(columns, schema=self.schema))

    def close(self) -> None:
        if self.filled:
            self._write(np.concatenate(self.waiting))
        self.file.close()


def read_documents(source):
    """(doc_id, position in the file, ids) of each document of an open Arrow file, in order, in parts.

    A document that reaches over several batches comes as several parts, all but the first with the id ``...``.
    """
    file, before = pa.ipc.open_file(source), 0
    for number in range(file.num_record_batches):
        batch = file.get_batch(number)
        ids = batch.column("input_ids").flatten().to_numpy()
        length = batch.schema.field("input_ids").type.list_size
        ids = ids[: batch.column("mask").flatten().true_count]
        begins = [(d["doc_id"], row * length + d["at"]) for row, docs in enumerate(batch.column("documents").to_pylist()) for d in docs]
        cuts = [b for _, b in begins] + [len(ids)]
        if cuts[0] > 0:
            yield ..., before, ids[: cuts[0]]
        for (doc_id, begin), end in zip(begins, cuts[1:]):
            yield doc_id, before + begin, ids[begin:end]
        before += len(ids)


@lru_cache(maxsize=2)
def _words(path: str) -> Words:
    return Words(path, bytes)


def encode_documents(path: str, texts: list[str]) -> list[np.ndarray]:
    """Token ids of each whole text."""
    if drops_white_space(path):
        return [np.frombuffer(ids, dtype=np.uint32) for ids in _words(path).of_texts(texts, b"".join)]
    return [np.array(ids, dtype=np.uint32) for ids in encode_all(path, texts)]


def write_token_files(
    docs: DataFrame, folder: str, tokenizer: str | None = None, id_col: str = "doc_id", text_col: str = "text", end_id: int = END_ID
) -> DataFrame:
    """Write all documents' tokens to ``folder``; return (number, file, tokens), one row a file, in order.

    A missing text is an empty one, which leaves the end id alone. Rows with equal ids are all written. A
    repeated task writes a new file, and only files in the returned table count.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

    def write(frames):
        place, target = _place(f"{folder}/{uuid.uuid4().hex}.arrow")
        writer, total = None, 0
        for frame in frames:
            if writer is None:
                place.create_dir(os.path.dirname(target), recursive=True)
                sink = place.open_output_stream(target)
                writer = SequenceWriter(sink, np.min_scalar_type(max(vocabulary_size(path) - 1, end_id)))
            for doc_id, ids in zip(frame["id"], encode_documents(path, frame["text"].tolist())):
                writer.add(None if pd.isna(doc_id) else int(doc_id), np.append(ids, np.uint32(end_id)))
                total += len(ids) + 1
        if writer is not None:
            writer.close()
            sink.close()
            yield pd.DataFrame({"number": [TaskContext.get().partitionId()], "file": [target], "tokens": [total]})

    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    ordered = rows.repartitionByRange("id").sortWithinPartitions("id")
    return written(ordered.mapInPandas(write, "number int, file string, tokens long"), "token-files")


def document_digests(spark: SparkSession, folder: str, files: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Per document of the token files: its id, start among all tokens, n_tokens and ids_crc32.

    The checksum is that of the ids as little-endian unsigned 32-bit integers.
    """
    listed = files.orderBy("number").collect()
    starts = accumulate([f.tokens for f in listed], initial=0)
    listed = [(f.file, start) for f, start in zip(listed, starts)]

    def digest(frames):
        for frame in frames:
            for file, start in zip(frame["file"], frame["start"]):
                place, target = _place(folder)[0], file
                local = isinstance(place, fs.LocalFileSystem)
                with pa.memory_map(target) if local else place.open_input_file(target) as source:
                    yield from _digests(source, start)

    def _digests(source, start):
        rows = []
        for doc_id, at, ids in read_documents(source):
            data = ids.astype("<u4", copy=False).tobytes()
            if doc_id is ...:
                rows[-1][2] += len(ids)
                rows[-1][3] = zlib.crc32(data, rows[-1][3])
            else:
                if len(rows) > 50_000:
                    yield _frame(rows)
                    rows = []
                rows.append([doc_id, start + at, len(ids), zlib.crc32(data)])
        if rows:
            yield _frame(rows)

    def _frame(rows):
        return pd.DataFrame(rows, columns=["id", "start", "n_tokens", "ids_crc32"]).astype({"id": "Int64"})

    table = spark.createDataFrame(listed, "file string, start long").repartition(max(1, len(listed)))
    found = table.mapInPandas(digest, "id long, start long, n_tokens long, ids_crc32 long")
    return found.withColumnRenamed("id", id_col)
