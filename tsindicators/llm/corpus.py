"""Shared helpers of the corpus operators: stored tables, words and hashes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from xxhash import xxh3_64_intdigest

# White space that separates words: space, tab, line feed, vertical tab, form
# feed, carriage return. bytes.split() uses the same six characters.
WORD_BREAKS = " \\t\\n\\x0B\\f\\r"

# Odd constant (the golden ratio scaled to 64 bits) that mixes hashes.
MIX = np.uint64(0x9E3779B97F4A7C15)


def read_corpus(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    """A stored corpus table: documents, pages, benchmark or labels."""
    return spark.read.parquet(f"{base_dir}/{table}.parquet")


def byte_words(text: str | None) -> list[bytes]:
    """The words of a text as UTF-8 with A-Z in lower case."""
    return (text or "").encode("utf-8", "surrogatepass").lower().split()


class WordHashes(dict):
    """64-bit hash of each word, remembered up to ``limit`` distinct words."""

    def __init__(self, limit: int = 500_000):
        super().__init__()
        self.limit = limit

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.limit:
            self.clear()
        value = self[word] = xxh3_64_intdigest(word)
        return value


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any of them can be masked or compared."""
    values = values ^ (values >> np.uint64(32))
    values = values * MIX
    return values ^ (values >> np.uint64(29))


def shingles(words: list[bytes], hashes: WordHashes, size: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the word n-grams; the whole sequence if it is shorter."""
    if not words:
        return np.empty(0, np.uint64)
    codes = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    size = min(size, len(words))
    grams = codes[: len(codes) - size + 1].copy()
    for i in range(1, size):
        grams *= MIX
        grams += codes[i : len(codes) - size + 1 + i]
    return np.unique(mix(grams + np.uint64(size)))


def slices(batches: Iterator, rows: int) -> Iterator:
    """Batches of at most ``rows`` rows, so that what is built from a batch stays small."""
    for batch in batches:
        for at in range(0, len(batch), rows):
            yield batch.iloc[at : at + rows]


def folder(uri: str) -> tuple[FileSystem, str]:
    """The Arrow file system of a folder and the folder's path in it."""
    if uri.startswith("file:"):
        uri = "/" + uri[5:].lstrip("/")
    return FileSystem.from_uri(uri)
