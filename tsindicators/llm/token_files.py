"""Token ids in Arrow files of equal-length sequences.

Documents follow each other in ascending ``doc_id`` order, each closed by an
end id. A file row holds ``length`` ids, a mask that tells ids from padding, and
the documents that begin in it. Equal lengths put every sequence at a known
place, so a reader maps the file and takes any sequence without copying it.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tsindicators.llm.bpe import load, tokenizer_path
from tsindicators.llm.corpus import folder, read_corpus
from tsindicators.session import scratch_path

STARTS = pa.list_(pa.struct([("doc_id", pa.int64()), ("at", pa.int32())]))


class SequenceWriter:
    """Writes a stream of documents as rows of ``length`` ids, ``rows`` to a batch."""

    def __init__(self, sink: pa.NativeFile, dtype: np.dtype, length: int, rows: int = 256):
        self.length, self.full, self.dtype = length, length * rows, dtype
        self.schema = pa.schema(
            [
                ("ids", pa.list_(pa.from_numpy_dtype(dtype), length)),
                ("mask", pa.list_(pa.bool_(), length)),
                ("documents", STARTS),
            ]
        )
        self.file = pa.ipc.new_file(sink, self.schema)
        self.waiting: list[np.ndarray] = []
        self.starts: list[tuple[int | None, int]] = []
        self.size = self.written = 0

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.starts.append((doc_id, self.size))
        self.waiting.append(ids)
        self.size += len(ids)
        if self.size >= self.full:
            # Only the last batch of a file may be shorter, so that every sequence has a known place.
            self._flush(self.size - self.size % self.full)

    def _flush(self, end: int) -> None:
        """Write the first ``end`` ids, padded to whole rows; the rest waits."""
        ids = np.concatenate(self.waiting) if self.waiting else np.empty(0, self.dtype)
        for at in range(0, end, self.full):
            self._write(ids[at : min(end, at + self.full)], at)
        self.starts = [(d, at - end) for d, at in self.starts if at >= end]
        self.waiting = [ids[end:].copy()]
        self.size -= end
        self.written += end

    def _write(self, ids: np.ndarray, begin: int) -> None:
        n = -(-len(ids) // self.length)
        padded = np.zeros(n * self.length, self.dtype)
        padded[: len(ids)] = ids
        here: list[list[dict]] = [[] for _ in range(n)]
        for doc_id, at in self.starts:
            if begin <= at < begin + len(ids):
                row, offset = divmod(at - begin, self.length)
                here[row].append({"doc_id": doc_id, "at": offset})
        columns = [
            pa.FixedSizeListArray.from_arrays(pa.array(padded), self.length),
            pa.FixedSizeListArray.from_arrays(pa.array(np.arange(len(padded)) < len(ids)), self.length),
            pa.array(here, STARTS),
        ]
        self.file.write_batch(pa.record_batch(columns, schema=self.schema))

    def close(self) -> int:
        """Write what waits and return the number of ids in the file."""
        self._flush(self.size)
        self.file.close()
        return self.written


def read_documents(source: pa.NativeFile) -> Iterator[tuple[int | None, int, int, int]]:
    """Each document of a file: id, place of its first id in the file, number and crc32 of its ids."""
    reader = pa.ipc.open_file(source)
    current, start, check, place = None, -1, 0, 0
    for k in range(reader.num_record_batches):
        batch = reader.get_batch(k)
        ids = batch.column("ids").flatten().to_numpy()
        size = batch.column("mask").flatten().true_count
        words = ids[:size].astype("<u4")
        documents = batch.column("documents")
        length = batch.schema.field("ids").type.list_size
        rows = np.repeat(np.arange(len(documents)), documents.value_lengths().to_numpy(zero_copy_only=False))
        begun = documents.flatten()
        begins = rows * length + begun.field("at").to_numpy(zero_copy_only=False)
        at = 0
        for doc_id, begin in zip(begun.field("doc_id").to_pylist(), begins.tolist(), strict=True):
            check = zlib.crc32(words[at:begin], check)
            if start >= 0:
                yield current, start, place + begin - start, check
            current, start, check, at = doc_id, place + begin, 0, begin
        check = zlib.crc32(words[at:], check)
        place += size
    if start >= 0:
        yield current, start, place - start, check


def sequence(path: str, number: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and mask of one sequence of a local file; the ids are a view of the mapped file."""
    reader = pa.ipc.open_file(pa.memory_map(path))
    rows = reader.get_batch(0).num_rows
    batch = reader.get_batch(number // rows)
    ids, mask = batch.column("ids"), batch.column("mask")
    row = number % rows
    return ids[row].values.to_numpy(), mask[row].values.to_numpy(zero_copy_only=False)


def write_token_files(
    docs: DataFrame, target: str, path: str | None = None, end_id: int = 2, length: int = 2048
) -> list[tuple[str, int]]:
    """Encode every text and write the ids; the names of the files and their numbers of ids, in order.

    A null text counts as empty and still gets its end id. Null ids come first;
    rows of one id stand side by side, ordered by text. Each file holds one range
    of ids. A repeated task writes a new file, and only the files that are
    returned count. An empty table gives files without sequences.
    """
    file = tokenizer_path(path)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bpe = load(file)
        store, place = folder(target)
        store.create_dir(place, recursive=True)
        name = f"tokens-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}.arrow"
        with store.open_output_stream(f"{place}/{name}") as sink:
            writer = SequenceWriter(sink, bpe.dtype, length)
            end = np.array([end_id], bpe.dtype)
            for batch in batches:
                ids = batch["doc_id"].astype(object).where(batch["doc_id"].notna(), None)
                for doc_id, text in zip(ids, batch["text"], strict=True):
                    writer.add(None if doc_id is None else int(doc_id), np.concatenate([bpe.encode(text), end]))
            total = writer.close()
        yield pd.DataFrame({"name": [name], "n_ids": [total]})

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    ordered = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return sorted((r.name, r.n_ids) for r in ordered.mapInPandas(write, "name string, n_ids long").collect())


def read_token_files(spark: SparkSession, target: str, files: list[tuple[str, int]]) -> DataFrame:
    """Every document of the files: its place in the whole stream, number and crc32 of its ids."""
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long"

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, place = folder(target)
        for batch in batches:
            for name, before in zip(batch["name"], batch["before"], strict=True):
                with store.open_input_file(f"{place}/{name}") as source:
                    rows = [(d, before + start, n, check) for d, start, n, check in read_documents(source)]
                out = pd.DataFrame(rows, columns=["doc_id", "start", "n_tokens", "ids_crc32"])
                yield out.astype({"doc_id": "Int64"})

    before = accumulate((n for _, n in files), initial=0)
    rows = [(name, b) for (name, n), b in zip(files, before, strict=False) if n]
    if not rows:
        return spark.createDataFrame([], schema)
    return spark.createDataFrame(rows, "name string, before long").repartition(len(rows)).mapInPandas(read, schema)


def document_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the stored documents as token files in the shared folder and list what the files hold."""
    target = scratch_path(spark, "token-files")
    return read_token_files(spark, target, write_token_files(read_corpus(spark, base_dir, "documents"), target))
