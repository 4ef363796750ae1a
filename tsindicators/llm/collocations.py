"""Phrases whose words occur together more often than by themselves.

The words of a language form a weighted graph. Its nodes are pairs of words, and
each place in a text gives one edge, the three words that begin there, which lead
from their first two to their last two. Only these edges are counted and
exchanged. A pair occurs as often as the edges out of its node weigh together,
those that a piece of text ends on included, and a word as often as the pairs
that begin with it. A node whose weight passes mostly through one edge only
repeats the longer phrase, and is merged into it.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest
from zstandard import compress, decompress

from tsindicators.llm.corpus import MIX, mix, read_corpus
from tsindicators.llm.shared_passages import packed, unpacked
from tsindicators.session import shared_dir

# Punctuation and line breaks that phrases do not cross.
BREAKS = b".,;:!?\x0A\x0B\x0C\x0D"

# Bytes as texts are read: small letters, spaces for tabs, and 255, which UTF-8 never has, for breaks.
READ = bytes(255 if b in BREAKS else 32 if b == 9 else b + 32 if 65 <= b <= 90 else b for b in range(256))

# Text whose edges are counted together before they are exchanged, and text for each group that they are added up in.
CHUNK_BYTES = 12_000_000
GROUP_BYTES = 16_000_000

# Text that is split into words at once.
SLICE_BYTES = 4_000_000


class Numbers(dict):
    """Numbers of words in order of their first use; 0 is the break between pieces."""

    def __init__(self):
        super().__init__({b"\xff": 0})

    def __missing__(self, word: bytes) -> int:
        value = self[word] = len(self)
        return value


def read_words(text: bytes, numbers: Numbers) -> Iterator[np.ndarray]:
    """The numbers of the words and breaks of a text."""
    text, at = text.translate(READ).replace(b"\xff", b" \xff "), 0
    while at < len(text):
        end = text.find(b" ", at + SLICE_BYTES)
        words = text[at : end if end >= 0 else len(text)].split(b" ")
        yield np.fromiter((numbers[w] for w in words if w), np.int64)
        at = end if end >= 0 else len(text)


def added(keys: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, and the sum of the weights of each."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    new = np.flatnonzero(np.diff(keys, prepend=keys[:1] - 1))
    return keys[new], np.add.reduceat(weights[order], new) if len(new) else weights[:0]


def edges(first: np.ndarray, second: np.ndarray, third: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct edges by node: both words of the node, the next word, and the weight of each edge."""
    nodes, place = np.unique(first << 32 | second, return_inverse=True)
    keys, weights = added(place << 32 | third, weights)
    node = nodes[keys >> 32]
    return node >> 32, node & 0xFFFFFFFF, keys & 0xFFFFFFFF, weights


def packed_edges(parts: list[np.ndarray], numbers: Numbers, groups: int) -> Iterator[tuple]:
    """The edges of some texts for each group of nodes: group, words, and packed edges."""
    words = np.concatenate([*parts, [0, 0]])
    first, second, third = words[:-2], words[1:-1], words[2:]
    begins = first > 0
    first, second, third = first[begins], second[begins], np.where(second > 0, third, 0)[begins]
    first, second, third, weights = edges(first, second, third, np.ones(len(first), np.int64))
    names = list(numbers)
    hashes = np.fromiter(map(xxh3_64_intdigest, names), np.uint64, len(names))
    group = (mix(hashes[first] * MIX + hashes[second]) % np.uint64(groups)).astype(np.int64)
    order = np.argsort(group, kind="stable")
    ends = np.searchsorted(group[order], np.arange(groups + 1))
    for g in np.flatnonzero(np.diff(ends)):
        rows = order[ends[g] : ends[g + 1]]
        used, places = np.unique(np.concatenate([first[rows], second[rows], third[rows], [0]]), return_inverse=True)
        columns = np.concatenate([places[:-1], weights[rows]]).astype(np.uint32)
        yield g, compress(b" ".join(names[n] for n in used[1:].tolist()), 1), packed(columns)


def frequent(rows: list[tuple[bytes, bytes]], at_least: int) -> Iterator[tuple[str, int, int]]:
    """Phrases of a group with their number of words and places.

    Phrases of two and three words are all there, and are given if they occur
    ``at_least`` times. Single words have further places in other groups.
    """
    numbers, parts = Numbers(), []
    for words, columns in rows:
        own = np.array([0, *map(numbers.__getitem__, decompress(words).split(b" "))])
        *places, weights = unpacked(columns, np.uint32).astype(np.int64).reshape(4, -1)
        parts.append((*(own[p] for p in places), weights))
    first, second, third, weights = edges(*map(np.concatenate, zip(*parts, strict=True)))
    names = [w.decode("utf-8", "surrogatepass") for w in list(numbers)[1:]]
    names.insert(0, "")
    for k in np.flatnonzero((third > 0) & (weights >= at_least)).tolist():
        yield f"{names[first[k]]} {names[second[k]]} {names[third[k]]}", 3, int(weights[k])
    nodes, through = added(first << 32 | second, weights)
    for k in np.flatnonzero((nodes & 0xFFFFFFFF > 0) & (through >= at_least)).tolist():
        yield f"{names[nodes[k] >> 32]} {names[nodes[k] & 0xFFFFFFFF]}", 2, int(through[k])
    for word, n in zip(*(x.tolist() for x in added(first, weights)), strict=True):
        yield names[word], 1, n


def phrase_counts(docs: DataFrame, at_least: int = 10) -> DataFrame:
    """Phrases of one to three words (``size``) that occur ``at_least`` times, and all words of each language as size 0."""
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    groups = 1 + (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // GROUP_BYTES

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = defaultdict(list), 0
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"], strict=True):
                held[lang].append(text.encode("utf-8", "surrogatepass"))
                size += len(held[lang][-1])
                if size >= CHUNK_BYTES:
                    yield from tables(held)
                    held, size = defaultdict(list), 0
        yield from tables(held)

    def tables(held: dict[str, list[bytes]]) -> Iterator[pd.DataFrame]:
        for lang, parts in held.items():
            numbers = Numbers()
            found = packed_edges(list(read_words(b"\n".join(parts), numbers)), numbers, groups)
            yield pd.DataFrame(found, columns=["group", "words", "edges"]).assign(lang=lang)

    def merge(group: pd.DataFrame) -> pd.DataFrame:
        found = []
        for lang, rows in group.groupby("lang"):
            counted = frequent(list(zip(rows["words"], rows["edges"], strict=True)), at_least)
            found.append(pd.DataFrame(counted, columns=["phrase", "size", "n"]).assign(lang=lang))
        return pd.concat(found)

    listed = texts.mapInPandas(count, "lang string, group long, words binary, edges binary")
    found = listed.groupBy("group").applyInPandas(merge, "lang string, phrase string, size int, n long").checkpoint()
    columns = ["lang", "phrase", "size", "n"]
    words = found.where("size = 1").groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n"))
    totals = found.where("size = 1").groupBy("lang").agg(F.sum("n").alias("n"))
    totals = totals.select("lang", F.lit("").alias("phrase"), F.lit(0).alias("size"), "n")
    return found.where("size > 1").select(columns).unionAll(words.where(F.col("n") >= at_least)).unionAll(totals)


def collocations(docs: DataFrame, at_least: int = 10, share: int = 50, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language by how strongly their parts attract each other.

    A phrase of two or three words that occurs ``a`` times is cut into two parts
    that occur ``l`` and ``r`` times; its score is a million times ``a * a / (l * r)``,
    rounded down, for the cut where that is lowest. Phrases that lie within a longer
    one in at least ``share`` percent of their places are left out. Ties go to the
    more frequent phrase, then to the first in byte order. A-Z count as a-z. Texts
    without a language share the code ``und``; null and empty texts add nothing.
    Repeated rows count each time. Columns other than ``text`` and ``lang`` are ignored.
    """
    shared_dir(docs.sparkSession)
    counts = phrase_counts(docs, at_least).checkpoint()
    phrases = counts.where("size > 1").withColumnRenamed("n", "a")
    cut = F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut")
    parts = phrases.select("lang", "phrase", "size", "a", cut).select(
        "*",
        F.expr("substring_index(phrase, ' ', cut)").alias("first"),
        F.expr("substring_index(phrase, ' ', cut - size)").alias("rest"),
    )
    first = counts.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l"))
    rest = counts.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r"))
    exact = {c: F.col(c).cast("decimal(38,0)") for c in "alr"}
    product, base = F.lit(1_000_000) * exact["a"] * exact["a"], exact["l"] * exact["r"]
    scored = (
        parts.join(first, ["lang", "first"])
        .join(rest, ["lang", "rest"])
        .withColumns({"product": product, "base": base})
        .groupBy("lang", "phrase", "a")
        .agg(F.min(F.struct(F.expr("product div base").alias("score"), "cut", "l", "r")).alias("best"))
    )
    within = F.explode(
        F.array(F.expr("substring_index(phrase, ' ', size - 1)"), F.expr("substring_index(phrase, ' ', 1 - size)"))
    )
    longer = phrases.where("size > 2").select("lang", within.alias("phrase"), F.col("a").alias("through"))
    merged = longer.groupBy("lang", "phrase").agg(F.max("through").alias("through"))
    own = scored.join(merged, ["lang", "phrase"], "left").where(
        F.col("through").isNull() | (100 * F.col("through") < share * F.col("a"))
    )
    order = Window.partitionBy("lang").orderBy(F.desc("best.score"), F.desc("a"), "phrase")
    ranked = own.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(counts.where("size = 0").select("lang", "n"), "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "best.l", "best.r", "n", "best.score"
    )


def document_collocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Collocations of the stored documents."""
    return collocations(read_corpus(spark, base_dir, "documents"))
