"""Finding passages of evaluation sets in documents, small edits included.

A test item that occurs in a text with at most k edits leaves at least one of
k + 1 pieces of it untouched. The pieces of many items are searched at once;
around each piece found, the edit distance decides. Short items are searched as
they are, between word borders, since a few edits turn them into other texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tsindicators.llm.corpus import read_corpus

GAPS = re.compile(r"[\W_]+")
# Scripts that put no spaces between words: Thai, Lao, Myanmar, Khmer, Kana and Han.
UNSPACED = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3005-\u3007\u3040-\u30ff\u31f0-\u31ff\u3400-\u9fff\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff"
WITHIN_WORD = re.compile(f"[^ {UNSPACED}]{{2}}")


def normal(text: str | None) -> str:
    """Lower-case letters and digits with single spaces between words."""
    return GAPS.sub(" ", (text or "").lower()).strip()


def pieces(item: str, error_rate: float) -> list[tuple[int, str]]:
    """Offset and text of the pieces, one more than the edits allowed."""
    n = int(len(item) * error_rate) + 1
    cuts = [len(item) * i // n for i in range(n + 1)]
    return [(a, item[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)]


def best_match(item: str, text: str) -> tuple[int, int]:
    """Least edit distance of the item to any part of the text, and where that part ends.

    Bit-parallel dynamic programming: one integer holds a column of the table.
    """
    masks: dict[str, int] = {}
    for i, c in enumerate(item):
        masks[c] = masks.get(c, 0) | 1 << i
    full, top = (1 << len(item)) - 1, 1 << (len(item) - 1)
    up, down, distance = full, 0, len(item)
    best, end = distance, 0
    for at, c in enumerate(text, 1):
        same = masks.get(c, 0)
        diagonal = (((same & up) + up) ^ up) | same | down
        rise = (down | ~(diagonal | up)) & full
        fall = up & diagonal
        if rise & top:
            distance += 1
        elif fall & top:
            distance -= 1
        rise, fall = rise << 1 & full, fall << 1 & full
        up = (fall | ~(same | down | rise)) & full
        down = rise & (same | down)
        if distance < best:
            best, end = distance, at
    return best, end


def at_borders(text: str, start: int, end: int) -> bool:
    """Whether a part of a normalised text neither begins nor ends within a word."""
    return not any(at and WITHIN_WORD.fullmatch(text[at - 1 : at + 1]) for at in (start, end))


class PieceIndex:
    """Search structure over the pieces of a block of test items.

    Items under ``min_chars`` characters are one piece.
    """

    def __init__(self, items: list[tuple[int, str]], error_rate: float, min_chars: int):
        self.error_rate = error_rate
        self.min_chars = min_chars
        self.items = items
        places: dict[str, list[tuple[int, int]]] = {}
        for k, (_, item) in enumerate(items):
            for offset, piece in pieces(item, error_rate if len(item) >= min_chars else 0):
                places.setdefault(piece, []).append((k, offset))
        self.found = ahocorasick.Automaton()
        for piece, where in places.items():
            self.found.add_word(piece, (len(piece), where))
        self.found.make_automaton()

    def matches(self, text: str) -> list[tuple[int, int]]:
        """Items that the text holds within their error budget, with the least distance."""
        around: dict[int, list[list[int]]] = {}
        exact: set[int] = set()
        for last, (length, where) in self.found.iter(text):
            for k, offset in where:
                size = len(self.items[k][1])
                if size < self.min_chars:
                    if k not in exact and at_borders(text, last + 1 - length, last + 1):
                        exact.add(k)
                    continue
                slack = int(size * self.error_rate)
                start = last + 1 - length - offset
                a, b = max(0, start - slack), start + size + slack
                spans = around.setdefault(k, [])
                if spans and a <= spans[-1][1] and b >= spans[-1][0]:
                    spans[-1] = [min(a, spans[-1][0]), max(b, spans[-1][1])]
                else:
                    spans.append([a, b])
        result = [(self.items[k][0], 0) for k in exact]
        for k, spans in around.items():
            item_id, item = self.items[k]
            distance = 0 if item in text else min(best_match(item, text[a:b])[0] for a, b in spans)
            if distance <= int(len(item) * self.error_rate):
                result.append((item_id, distance))
        return result


def benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, error_rate: float = 0.08, min_chars: int = 40, block: int = 20_000
) -> DataFrame:
    """Documents that hold a test item, with the item and its edit distance.

    One row per distinct pair of ``doc_id`` and ``item_id``. Texts are compared
    by their letters and digits; an item matches where at most ``error_rate`` of
    its characters are edited. Items under ``min_chars`` characters match only
    as whole words without any edit. Items without letters and digits match
    nothing, nor do null and empty texts.
    Test items are sent to the tasks in blocks of about ``block``, so any
    number of them can be used; each block reads the documents once.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("text is not null")
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").where("text is not null")
    blocks = max(1, -(-items.count() // block))
    found = None
    for b in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == b).distinct().collect()
        chosen = sorted((r.item_id, n) for r in rows if r.item_id is not None and (n := normal(r.text)))
        if not chosen:
            continue
        sent = spark.sparkContext.broadcast(chosen)

        def search(batches: Iterator[pd.DataFrame], sent=sent) -> Iterator[pd.DataFrame]:
            index = PieceIndex(sent.value, error_rate, min_chars)
            for batch in batches:
                rows = [
                    (doc_id, *match)
                    for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True)
                    for match in index.matches(normal(text))
                ]
                yield pd.DataFrame(rows, columns=["doc_id", "item_id", "distance"])

        part = texts.mapInPandas(search, "doc_id long, item_id long, distance long")
        found = part if found is None else found.unionAll(part)
    if found is None:
        return spark.createDataFrame([], "doc_id long, item_id long, distance long")
    return found.groupBy("doc_id", "item_id").agg(F.min("distance").alias("distance"))


def leaked_benchmark(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored documents that hold items of the stored benchmark."""
    return benchmark_matches(read_corpus(spark, base_dir, "documents"), read_corpus(spark, base_dir, "benchmark"))
