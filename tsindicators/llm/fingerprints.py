"""Groups of documents with nearly equal fingerprints.

A fingerprint has one bit for each bit of a 64-bit hash: set if it is set for
more than half of the document's 3-word sequences. Similar texts get
fingerprints that differ in few bits.

Fingerprints are compared in quarters of 16 bits. Of two that differ in at most
3 bits, some quarter is equal and the next one, in a circle, differs in one bit
at most. The next quarter is decoded with the Golay code, which has a codeword
within 3 bits of every word of 23 bits. Words that differ in one bit decode to
the same codeword or to neighbours, so a few codewords for each quarter are keys
under which all such fingerprints meet. Those that meet are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, combinations, groupby, islice
from operator import itemgetter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tsindicators.llm.corpus import byte_words, read_corpus
from tsindicators.llm.near_copies import components
from tsindicators.session import shared_dir

# Generator polynomial of the binary Golay code, and the length of its check bits.
GOLAY, CHECK_BITS, CODE_BITS = 0xC75, 11, 23

# Differing bits up to which two fingerprints are linked; the keys rely on it.
NEAR = 3

# Fingerprints that are compared with each other at once.
CROWD = 4096

# The bits of every byte value.
BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def golay_syndromes(words: np.ndarray) -> np.ndarray:
    """Remainders of 23-bit words divided by the generator polynomial."""
    words = words.copy()
    for bit in range(CODE_BITS - 1, CHECK_BITS - 1, -1):
        words ^= np.where(words >> bit & 1, GOLAY << (bit - CHECK_BITS), 0)
    return words


def golay_keys(bits: int = 16) -> tuple[np.ndarray, np.ndarray]:
    """Codeword numbers of each word of ``bits`` bits: where its numbers start, and all numbers.

    The first is the codeword within 3 bits. A word that is 3 bits away from it
    has five more codewords at 4 bits; those with smaller numbers are added. Any
    two words that differ in one bit then have a number in common.
    """
    patterns = {n: np.array([sum(1 << b for b in c) for c in combinations(range(CODE_BITS), n)]) for n in range(5)}
    errors = np.concatenate([patterns[n] for n in range(4)])
    nearest = np.zeros(1 << CHECK_BITS, np.int64)
    nearest[golay_syndromes(errors)] = errors
    further = patterns[4][np.argsort(golay_syndromes(patterns[4]), kind="stable")]
    places = np.searchsorted(np.sort(golay_syndromes(patterns[4])), np.arange((1 << CHECK_BITS) + 1))
    words = np.arange(1 << bits)
    syndromes = golay_syndromes(words)
    own = (words ^ nearest[syndromes]) >> CHECK_BITS
    found = [own[:, None]]
    at_edge = places[syndromes + 1] > places[syndromes]
    for k in range(5):
        other = (words ^ further[np.where(at_edge, places[syndromes] + k, 0)]) >> CHECK_BITS
        found.append(np.where(at_edge & (other < own), other, -1)[:, None])
    table = np.concatenate(found, axis=1)
    chosen = table >= 0
    return np.concatenate([[0], np.cumsum(chosen.sum(1))]), table[chosen]


def fingerprint(text: str | None, size: int = 3, seed: int = 42) -> int:
    """The fingerprint of a text; 0 without words.

    The hashed sequences have ``size`` words, A-Z in lower case, with one space
    between them, and count as often as they occur. A shorter text is one sequence.
    """
    words = byte_words(text)
    if not words:
        return 0
    size = min(size, len(words))
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = [0, *ends[: len(words) - size].tolist()]
    hashes = [xxh64_intdigest(joined[a:b], seed) for a, b in zip(starts, (ends[size - 1 :] - 1).tolist(), strict=True)]
    octets = np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8) + np.arange(0, 2048, 256)
    counts = np.bincount(octets.ravel(), minlength=2048).reshape(8, 256) @ BYTE_BITS
    return int(np.packbits(2 * counts.ravel() > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, size: int = 3, seed: int = 42) -> DataFrame:
    """``doc_id`` and fingerprint, as a signed number, of every row."""

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = np.array([fingerprint(t, size, seed) for t in batch["text"]], np.uint64)
            yield pd.DataFrame({"doc_id": batch["doc_id"].array, "bits": found.view(np.int64)})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(describe, "doc_id long, bits long")


def meeting_keys(marks: DataFrame) -> DataFrame:
    """The keys under which each fingerprint meets all that are near it.

    ``agreed`` marks the bits that fingerprints of one key have in common.
    """

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        starts, codes = golay_keys()
        for batch in batches:
            bits = batch["bits"].to_numpy(np.int64).view(np.uint64)
            quarters = [(bits >> np.uint64(16 * q) & np.uint64(0xFFFF)).astype(np.int64) for q in range(4)]
            for q in range(4):
                after = quarters[(q + 1) % 4]
                counts = starts[after + 1] - starts[after]
                rows = np.repeat(np.arange(len(batch)), counts)
                within = np.arange(len(rows)) - np.repeat(np.cumsum(counts) - counts, counts)
                code = codes[starts[after][rows] + within]
                agreed = np.array([0xFFFF << 16 * q], np.uint64).view(np.int64)[0]
                key = (q << 28) | (quarters[q][rows] << 12) | code
                yield pd.DataFrame({"key": key, "agreed": agreed, "node": batch["node"].to_numpy()[rows], "bits": bits.view(np.int64)[rows]})

    return marks.select("node", "bits").mapInPandas(place, "key long, agreed long, node long, bits long")


def near_pairs(members: list[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """Links that connect all (node, fingerprint) pairs that near ones connect, one for each node at most."""
    nodes = np.array([n for n, _ in members])
    bits = np.array([b for _, b in members]).view(np.uint64)
    while len(nodes):
        first, reached = nodes[0], [bits[0]]
        nodes, bits = nodes[1:], bits[1:]
        while reached and len(nodes):
            near = np.bitwise_count(bits ^ reached.pop()) <= NEAR
            if near.any():
                yield from ((first, n) for n in nodes[near].tolist())
                reached.extend(bits[near])
                nodes, bits = nodes[~near], bits[~near]


def finer(agreed: int) -> list[int]:
    """Sets of bits that larger crowds are divided by: those agreed on and a fourth of the others each.

    Of two fingerprints that differ in 3 bits at most, at least one fourth is equal.
    """
    free = [b for b in range(64) if not agreed >> b & 1]
    return [(agreed & (1 << 64) - 1) | sum(1 << b for b in free[part::4]) for part in range(4)]


def near_links(marks: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints that differ in at most ``NEAR`` bits.

    ``marks`` has a ``node`` for each distinct fingerprint ``bits``. Keys that more
    than ``CROWD`` share are replaced by finer ones, until so few bits are left
    that no more fingerprints fit.
    """

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = chain.from_iterable(zip(*(b[c].tolist() for c in ("key", "agreed", "node", "bits")), strict=True) for b in batches)
        found: list[tuple[int, int, int | None]] = []
        for _, group in groupby(rows, key=itemgetter(0)):
            members = list(islice(group, CROWD + 1))
            if len(members) > CROWD:
                for _, agreed, node, bits in chain(members, group):
                    found.extend((node, bits, int(np.uint64(m).view(np.int64))) for m in finer(agreed))
                    if len(found) > 50_000:
                        yield table(found)
                        found = []
            elif len(members) > 1:
                found.extend((a, b, None) for a, b in near_pairs([m[2:] for m in members]))
            if len(found) > 50_000:
                yield table(found)
                found = []
        yield table(found)

    def table(found: list) -> pd.DataFrame:
        return pd.DataFrame(found, columns=["a", "b", "agreed"]).astype({"agreed": "Int64"})

    places, links = meeting_keys(marks), None
    while links is None or not places.isEmpty():
        gathered = places.repartition("key").sortWithinPartitions("key")
        found = gathered.mapInPandas(compare, "a long, b long, agreed long").checkpoint()
        near = found.where("agreed is null").select("a", "b")
        links = near if links is None else links.unionAll(near)
        crowded = found.where("agreed is not null").select("agreed", F.col("a").alias("node"), F.col("b").alias("bits"))
        key = F.xxhash64("agreed", F.col("bits").bitwiseAND(F.col("agreed")))
        places = crowded.distinct().select(key.alias("key"), "agreed", "node", "bits")
    return links


def fingerprint_groups(docs: DataFrame) -> DataFrame:
    """Fingerprint and group of every document.

    Documents are linked when their fingerprints differ in at most 3 bits;
    ``component_id`` is the smallest ``doc_id`` that links reach. Texts that are
    null or without words have fingerprint 0 and are linked like others. One row
    per input row, repeated ones included. Rows without ``doc_id`` link nothing; they
    get the group of the other rows with their fingerprint, if there are any.
    Columns other than ``doc_id`` and ``text`` are ignored.
    """
    shared_dir(docs.sparkSession)
    marked = fingerprints(docs).checkpoint()
    marks = marked.where("doc_id is not null").groupBy("bits").agg(F.min("doc_id").alias("node"))
    groups = marks.join(components(near_links(marks)), "node", "left")
    groups = groups.select("bits", F.coalesce("root", "node").alias("component_id"))
    return marked.join(groups, "bits", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )


def document_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint groups of the stored documents."""
    return fingerprint_groups(read_corpus(spark, base_dir, "documents"))
