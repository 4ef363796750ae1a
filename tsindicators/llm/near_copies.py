"""Groups of near copies: documents whose sets of word n-grams overlap enough.

Equal sets are compared once. Two sets that overlap enough share one of the
rarest n-grams of either, so only sets under a common rare n-gram meet. All of
them gather at the smallest such document, in blocks. Counts of their n-grams by hash already tell
most sets apart. The rest are described by how they differ from one of them: how
much two sets share then follows from two short differences instead of two long
sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from tsindicators.llm.corpus import WordHashes, byte_words, read_corpus, shingles, slices
from tsindicators.session import shared_dir

# Cells of the table that counts n-grams approximately; its size is fixed.
CELLS = 1 << 24

# Up to so many ids are sent to all tasks at once.
MAX_SENT = 2_000_000


def frequent_cells(docs: DataFrame, size: int, at_least: int = 32) -> np.ndarray:
    """How frequent the n-grams of each cell are: 0, or one more for every doubling from ``at_least``.

    The counts only choose an order in which sets are compared. They may be
    rough: tasks report cells that they met more than once, and cells hold
    several n-grams. Cells near the mean of a large corpus stay 0.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for batch in slices(batches, 5000):
            found = [shingles(byte_words(t), hashes, size) for t in batch["text"]]
            cells = (np.concatenate(found) & np.uint64(CELLS - 1)).astype(np.int32)
            values, counts = np.unique(cells, return_counts=True)
            yield pd.DataFrame({"cell": values, "n": counts})[counts > 2]

    counted = docs.select("text").mapInPandas(count, "cell int, n long").groupBy("cell").agg(F.sum("n").alias("n"))
    counted = counted.where(F.col("n") >= at_least).checkpoint()
    mean = (counted.agg(F.sum("n")).first()[0] or 0) / CELLS
    level = F.floor(F.log2(F.col("n") / F.lit(max(at_least, 4 * mean)))) + 1
    table = np.zeros(CELLS, np.uint8)
    common = counted.select("cell", F.least(level, F.lit(15)).cast("int").alias("level")).where("level > 0").toPandas()
    table[common["cell"].to_numpy(np.int64)] = common["level"].to_numpy(np.uint8)
    return table


def rarest(grams: np.ndarray, levels: np.ndarray, percent: int) -> np.ndarray:
    """The n-grams of a set of which a similar set must share at least one."""
    n = len(grams)
    needed = n - -(-percent * n // 100) + 1
    level = levels[(grams & np.uint64(CELLS - 1)).astype(np.int64)].astype(np.uint64)
    order = np.argsort(level << np.uint64(60) | grams >> np.uint64(4))
    return grams[order[:needed]]


def profile(grams: np.ndarray, bits: int = 8) -> np.ndarray:
    """How many n-grams of a set have each value of their first ``bits`` bits, 255 at most.

    Two sets differ in at least as many n-grams as their profiles add up to.
    """
    counts = np.bincount((grams >> np.uint64(64 - bits)).astype(np.int64), minlength=1 << bits)
    return np.minimum(counts, 255).astype(np.uint8)


def promising(sizes: np.ndarray, profiles: list[np.ndarray], percent: int) -> np.ndarray:
    """Which sets may be similar to another one, judged by their profiles.

    Larger sets may have profiles twice as long; these are added up in pairs
    where they are compared with a shorter one.
    """
    found = np.zeros(len(sizes), bool)
    order = np.argsort(sizes, kind="stable")
    lengths = np.array([len(p) for p in profiles])[order]
    for length in np.unique(lengths):
        rows = order[(lengths == length) | (lengths == 2 * length)]
        own = np.count_nonzero(lengths == length)
        size = sizes[rows]
        table = np.stack([profiles[r] if len(profiles[r]) == length else profiles[r].reshape(length, 2).sum(1) for r in rows])
        table, hit = table.astype(np.int16), np.zeros(len(rows), bool)
        for k in range(1, len(rows)):
            first, last = np.searchsorted(size, -(-percent * size[k] // 100)), min(k, own)
            if first < last:
                apart = np.abs(table[first:last] - table[k]).sum(1, dtype=np.int64)
                near = (100 + percent) * apart <= (100 - percent) * (size[first:last] + size[k])
                hit[first:last] |= near
                hit[k] |= near.any()
        found[rows] |= hit
    return np.flatnonzero(found)


def by_key(batches: Iterator[pd.DataFrame], *columns: str) -> Iterator[tuple[str, list[tuple]]]:
    """Each key of rows sorted by ``key`` with the rows' values; keys may span batches."""
    rows = chain.from_iterable(zip(b["key"], *(b[c] for c in columns), strict=True) for b in batches)
    for key, group in groupby(rows, key=itemgetter(0)):
        yield key, [row[1:] for row in group]


def linked(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Pairs (k, first of its group) for similar sets among those given; sets are sorted arrays."""
    if len(sets) == 2:
        shared = len(np.intersect1d(*sets, assume_unique=True))
        return [(1, 0)] if 100 * shared >= percent * (len(sets[0]) + len(sets[1]) - shared) else []
    sizes = np.array([len(s) for s in sets])
    order = np.argsort(sizes, kind="stable")
    parent = list(range(len(sets)))

    def root(k: int) -> int:
        while parent[k] != k:
            parent[k] = k = parent[parent[k]]
        return k

    def link(a: int, b: int) -> None:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)

    pivot = sets[order[len(order) // 2]]
    missing = [np.setdiff1d(pivot, s, assume_unique=True) for s in sets]
    added = [np.setdiff1d(s, pivot, assume_unique=True) for s in sets]
    lost = np.array([len(m) for m in missing])
    grams = np.concatenate([np.concatenate(d) for d in zip(missing, added, strict=True)])
    owners = np.repeat(np.arange(len(sets)), [len(m) + len(a) for m, a in zip(missing, added, strict=True)])
    codes = np.unique(grams, return_inverse=True)[1]
    ends = np.cumsum(np.bincount(owners, minlength=len(sets)))
    by_code = np.argsort(codes, kind="stable")
    holders = owners[by_code]
    code_ends = np.cumsum(np.bincount(codes)) if len(codes) else np.empty(0, np.int64)
    for place, k in enumerate(order):
        # Smaller sets before this block cannot reach the overlap.
        first = np.searchsorted(sizes[order], -(-percent * sizes[k] // 100))
        block = order[first:place]
        if not len(block):
            continue
        own = codes[ends[k - 1] if k else 0 : ends[k]]
        lists = [holders[code_ends[c - 1] if c else 0 : code_ends[c]] for c in own]
        both = np.bincount(np.concatenate(lists), minlength=len(sets)) if lists else np.zeros(len(sets), int)
        shared = len(pivot) - lost[k] - lost[block] + both[block]
        for other in block[100 * shared >= percent * (sizes[k] + sizes[block] - shared)]:
            link(int(k), int(other))
    return [(k, root(k)) for k in range(len(sets)) if root(k) != k]


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node reaches: columns ``node`` and ``root``.

    ``links`` has columns ``a`` and ``b``. Every round joins each node to its
    smallest neighbour and goes on with the links between the joined nodes.
    """
    both = links.select("a", "b").unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    edges = both.where("a != b").distinct().checkpoint()
    roots = edges.select(F.col("a").alias("node"), F.col("a").alias("root")).distinct()
    while not edges.isEmpty():
        nearest = edges.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("to")).checkpoint()
        moved = nearest.select(F.col("a").alias("root"), "to")
        roots = roots.join(moved, "root", "left").select("node", F.coalesce("to", "root").alias("root")).checkpoint()
        other = nearest.select(F.col("a").alias("b"), F.col("to").alias("to_b"))
        edges = edges.join(nearest, "a").join(other, "b").select(F.col("to").alias("a"), F.col("to_b").alias("b"))
        edges = edges.where("a != b").distinct().checkpoint()
    return roots


def _meeting(classes: DataFrame, block: int) -> DataFrame:
    """Where sets meet: each node with the keys, of a hub and a pair of blocks, under which it is compared."""

    def tokens(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in slices(batches, 2000):
            rare = [np.frombuffer(r, np.int64) for r in batch["rare"]]
            nodes = np.repeat(batch["node"].to_numpy(), [len(r) for r in rare])
            yield pd.DataFrame({"gram": np.concatenate(rare), "node": nodes})

    listed = classes.select("node", "rare").mapInPandas(tokens, "gram long, node long")
    hubs = listed.select("node", F.min("node").over(Window.partitionBy("gram")).alias("hub"))
    pairs = hubs.where("node != hub").distinct().checkpoint()
    counts = pairs.groupBy("hub").agg(F.ceil((F.count("*") + 1) / block).cast("int").alias("blocks"))
    members = pairs.unionAll(counts.select(F.col("hub").alias("node"), "hub")).join(counts, "hub")
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    pairs = members.withColumn("own", own).select(
        "node",
        "hub",
        F.explode(
            F.transform(
                F.sequence(F.lit(0), F.col("blocks") - 1),
                lambda x: F.struct(F.least(x, "own").alias("low"), F.greatest(x, "own").alias("high")),
            )
        ).alias("pair"),
    )
    return pairs.select("node", F.concat_ws(":", "hub", "pair.low", "pair.high").alias("key"))


def _without_repeats(places: DataFrame) -> DataFrame:
    """Leave out keys whose nodes all meet under one other key as well."""
    first = F.min("key").over(Window.partitionBy("node"))
    ranges = places.withColumn("first", first).groupBy("key").agg(F.min("first").alias("a"), F.max("first").alias("b"))
    return places.join(ranges.where("a != b or a = key").select("key"), "key")


def _own_links(sets: DataFrame, classes: DataFrame) -> DataFrame:
    """Links between the different texts of one ``doc_id``."""
    several = sets.groupBy("doc_id").agg(F.min("content").alias("low"), F.max("content").alias("high"))
    several = several.where("low != high").select("doc_id")
    owned = sets.select("doc_id", "content").join(several, "doc_id", "left_semi")
    return owned.join(classes.select("content", "node"), "content").select(F.col("doc_id").alias("a"), F.col("node").alias("b"))


def near_copy_groups(docs: DataFrame, size: int = 5, percent: int = 80, block: int = 1000) -> DataFrame:
    """Set size and group of every document.

    Texts are compared as sets of their distinct ``size``-word sequences, A-Z in
    lower case; shorter texts are one sequence. Two sets are linked when they
    share at least ``percent`` percent of their union, and ``component_id`` is the
    smallest ``doc_id`` that links reach. Texts that are null or without words
    are linked with nothing. One row per input row; rows of one ``doc_id`` count
    as one document. Rows without ``doc_id`` have no component. Columns other
    than ``doc_id`` and ``text`` are ignored.
    """
    shared_dir(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    levels = docs.sparkSession.sparkContext.broadcast(frequent_cells(texts, size))

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for batch in slices(batches, 2000):
            found = [shingles(byte_words(t), hashes, size) for t in batch["text"]]
            yield pd.DataFrame(
                {
                    "doc_id": batch["doc_id"].array,
                    "n_shingles": [len(s) for s in found],
                    "content": [xxh3_128_digest(s.tobytes()) if len(s) else None for s in found],
                    "rare": [rarest(s, levels.value, percent).tobytes() for s in found],
                    "profile": [profile(s).tobytes() for s in found],
                    # About three n-grams a cell tell large sets apart that have much in common.
                    "detail": [profile(s, len(s).bit_length() - 2).tobytes() if len(s) >= 1024 else None for s in found],
                }
            )

    # As numbers, large ids would lose digits in pandas where others are null.
    named = texts.withColumn("doc_id", F.col("doc_id").cast("string"))
    schema = "doc_id string, n_shingles long, content binary, rare binary, profile binary, detail binary"
    sets = named.mapInPandas(describe, schema).withColumn("doc_id", F.col("doc_id").cast("long")).checkpoint()
    classes = (
        sets.where("content is not null and doc_id is not null")
        .groupBy("content")
        .agg(F.min("doc_id").alias("node"), *(F.any_value(c).alias(c) for c in ("n_shingles", "rare", "profile")))
    )

    def sift(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for key, group in by_key(batches, "node", "n_shingles", "profile"):
            nodes, sizes, profiles = zip(*group, strict=True)
            kept = promising(np.array(sizes), [np.frombuffer(p, np.uint8) for p in profiles], percent)
            if len(kept):
                yield pd.DataFrame({"key": key, "node": np.array(nodes)[kept]})

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for _, group in by_key(batches, "node", "text"):
            nodes = [node for node, _ in group]
            pairs = linked([shingles(byte_words(text), hashes, size) for _, text in group], percent)
            yield pd.DataFrame({"a": [nodes[k] for k, _ in pairs], "b": [nodes[r] for _, r in pairs]})

    def sifted(places: DataFrame) -> DataFrame:
        by_place = places.repartition("key").sortWithinPartitions("key")
        return by_place.mapInPandas(sift, "key string, node long").checkpoint()

    def only(rows: DataFrame, places: DataFrame) -> DataFrame:
        """Rows of the nodes in ``places``; if there are too many to send, the next join drops the others."""
        nodes = places.select("node").distinct()
        return rows.join(F.broadcast(nodes), "node", "left_semi") if nodes.count() <= MAX_SENT else rows

    near = sifted(_meeting(classes, block).join(classes.select("node", "n_shingles", "profile"), "node"))
    details = sets.select(F.col("doc_id").alias("node"), "n_shingles", F.coalesce("detail", "profile").alias("profile"))
    near = _without_repeats(sifted(near.join(only(details, near), "node"))).checkpoint()
    texts = only(texts.withColumnRenamed("doc_id", "node"), near)
    gathered = near.join(texts, "node")
    links = gathered.repartition("key").sortWithinPartitions("key").mapInPandas(compare, "a long, b long")
    groups = components(links.unionAll(_own_links(sets, classes)))
    known = classes.select("content", "node").join(groups, "node", "left")
    return (
        sets.select("doc_id", "n_shingles", "content")
        .join(known, "content", "left")
        .select("doc_id", "n_shingles", F.coalesce("root", "node", "doc_id").alias("component_id"))
    )


def document_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-copy groups of the stored documents."""
    return near_copy_groups(read_corpus(spark, base_dir, "documents"))
