"""Toxicity scores from the strongest passages of a text.

Words get log-odds of occurring in toxic rather than other texts, smoothed by a
Dirichlet prior that follows the word's frequency. A linear scan finds all
passages whose summed log-odds cannot be made larger by moving their ends. How
high the best passage of a harmless text of some length may score by chance is
an extreme-value distribution; a logistic curve fitted on the labelled texts
turns the distance from it into a probability.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator
from itertools import chain

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tsindicators.llm.corpus import read_corpus
from tsindicators.session import shared_dir

# Lengths of the first letters that stand for the inflected forms of a word.
STEMS = (4, 5)


def features(token: str) -> tuple[str, ...]:
    """The word of a token without punctuation, and the stems that are shorter than it."""
    word = token if token.isalpha() else "".join(c for c in token if c.isalpha())
    return (word, *[word[:n] + "*" for n in STEMS if len(word) > n]) if word else ()


class Remembered(dict):
    """Results of a function of one token, kept for up to ``limit`` tokens."""

    def __init__(self, function: Callable[[str], object], limit: int = 300_000):
        super().__init__()
        self.function, self.limit = function, limit

    def __missing__(self, token: str) -> object:
        if len(self) >= self.limit:
            self.clear()
        found = self[token] = self.function(token)
        return found


def feature_counts(labelled: DataFrame) -> DataFrame:
    """How many toxic and other texts hold each feature, and in the row '' how many there are."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = Remembered(features)
        sums = (Counter(), Counter())
        for batch in batches:
            for text, toxic in zip(batch["text"], batch["toxic"], strict=True):
                tokens = set((text or "").lower().split())
                sums[int(toxic)].update({"", *chain.from_iterable(map(known.__getitem__, tokens))})
                if len(sums[0]) + len(sums[1]) > 1_000_000:
                    yield table(sums)
                    sums = (Counter(), Counter())
        yield table(sums)

    def table(sums: tuple[Counter, Counter]) -> pd.DataFrame:
        names = list(sums[0] | sums[1])
        return pd.DataFrame(
            {"feature": names, "clean": [sums[0][f] for f in names], "toxic": [sums[1][f] for f in names]}
        )

    counted = labelled.select("text", "toxic").mapInPandas(count, "feature string, clean long, toxic long")
    return counted.groupBy("feature").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))


def lexicon(counts: DataFrame, prior: float = 10.0, min_z: float = 3.0, min_odds: float = 2.5) -> dict[str, float]:
    """Log-odds of the features that mark toxic texts.

    Common words lean to either class by no more than ``min_odds`` and stay out.
    The features come from a bounded number of texts.
    """
    total = counts.where("feature = ''").select(F.col("clean").alias("all_clean"), F.col("toxic").alias("all_toxic"))
    share = (F.col("clean") + F.col("toxic")) / (F.col("all_clean") + F.col("all_toxic"))
    in_toxic, in_clean = F.col("toxic") + prior * share, F.col("clean") + prior * share
    odds = F.log(in_toxic / (F.col("all_toxic") + prior)) - F.log(in_clean / (F.col("all_clean") + prior))
    scored = (
        counts.where("feature != '' and toxic > 1")
        .join(F.broadcast(total))
        .select("feature", odds.alias("odds"), (odds / F.sqrt(1 / in_toxic + 1 / in_clean)).alias("z"))
        .where((F.col("z") >= min_z) & (F.col("odds") >= min_odds))
    )
    return {r.feature: r.odds for r in scored.collect()}


def maximal_segments(scores: list[tuple[int, float]], gap: float) -> list[tuple[int, int, float]]:
    """All maximal-scoring passages (first word, last word, score) in linear time.

    ``scores`` lists positions and scores of the marked words; every other word
    scores ``-gap``. Candidates are kept with the summed score before and after
    them, and with the place of the latest candidate that starts lower. A new one
    is merged with that if it ends lower; those between the two are never looked at again.
    """
    found: list[tuple[int, int, float, float, int]] = []
    total, last = 0.0, -1
    for at, score in scores:
        total -= gap * (at - last - 1)
        last = at
        if score <= 0:
            total += score
            continue
        first, low, high = at, total, total + score
        total = high
        k = len(found) - 1
        while k >= 0:
            if found[k][2] >= low:
                k = found[k][4]
            elif found[k][3] < high:
                first, _, low, _, lower = found[k]
                del found[k:]
                k = lower
            else:
                break
        found.append((first, at, low, high, k))
    return [(a, b, high - low) for a, b, low, high, _ in found]


def passages(docs: DataFrame, words: dict[str, float], gap: float = 0.05) -> DataFrame:
    """Word count, best passage score and number of passages of every document."""
    sent = docs.sparkSession.sparkContext.broadcast(words)

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        odds = sent.value
        scores = Remembered(lambda token: max([odds[f] for f in features(token) if f in odds], default=0.0))
        for batch in batches:
            rows = []
            for text in batch["text"]:
                tokens = (text or "").lower().split()
                marked = [(at, s) for at, s in enumerate(map(scores.__getitem__, tokens)) if s]
                found = maximal_segments(marked, gap)
                rows.append((len(tokens), max((s for *_, s in found), default=0.0), len(found)))
            out = pd.DataFrame(rows, columns=["n_tokens", "best", "n_passages"])
            out.insert(0, "doc_id", batch["doc_id"].array)
            yield out

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return texts.mapInPandas(scan, "doc_id long, n_tokens long, best double, n_passages long")


def logistic(points: list[tuple[float, float, float]], steps: int = 50, ridge: float = 1e-3) -> tuple[float, float]:
    """Slope and offset of a logistic curve through (value, others, toxic) counts."""
    slope, offset = 1.0, 0.0
    for _ in range(steps):
        g0 = g1 = 0.0
        h00, h01, h11 = ridge, 0.0, ridge
        for x, others, toxic in points:
            p = 1 / (1 + math.exp(-max(-30.0, min(30.0, slope * x + offset))))
            n = others + toxic
            g0, g1 = g0 + toxic - n * p, g1 + (toxic - n * p) * x
            w = n * p * (1 - p)
            h00, h01, h11 = h00 + w, h01 + w * x, h11 + w * x * x
        g0, g1 = g0 - ridge * offset, g1 - ridge * slope
        det = h00 * h11 - h01 * h01
        step0, step1 = (h11 * g0 - h01 * g1) / det, (h00 * g1 - h01 * g0) / det
        size = max(1.0, abs(step0), abs(step1))
        offset, slope = offset + step0 / size, slope + step1 / size
    return slope, offset


def toxicity_scores(docs: DataFrame, labels: DataFrame, cutoff: float = 0.7, sample: int = 20_000) -> DataFrame:
    """Score (0 to 1) of every document, learned from a part of the labels.

    Of the toxic and of the other labelled documents, up to ``sample`` each are learned
    from, chosen by a hash of their ids; that keeps what is learned from small
    enough to send to all tasks. Labels of documents whose ``crc32`` of the id leaves 1 modulo 3 are held
    out; null labels and ids are not used. One row per input row. Null and
    empty texts hold no passage and score as such. With no toxic label at all
    every score is 0.
    """
    shared_dir(docs.sparkSession)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    known = labels.where(~held_out & F.col("toxic").isin(0, 1)).select("doc_id", "toxic").distinct()
    order = (F.xxhash64("doc_id"), "doc_id")
    chosen = [known.where(F.col("toxic") == t).orderBy(*order).limit(sample) for t in (0, 1)]
    chosen = chosen[0].unionAll(chosen[1]).checkpoint()
    training = docs.where(~held_out).select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    words = lexicon(feature_counts(training).checkpoint())
    found = passages(docs, words).checkpoint()
    # n words of harmless text reach a score of s by chance about n * exp(-s) times,
    # up to a factor that the curve's offset takes in; log-odds need no other scale.
    excess = F.col("best") - F.log(F.col("n_tokens") + F.lit(math.e))
    rated = found.withColumn("excess", F.round(excess * 2) / 2)
    counts = rated.join(F.broadcast(chosen), "doc_id").groupBy("excess").agg(
        F.count_if(F.col("toxic") == 0).alias("c"), F.sum("toxic").alias("t")
    )
    # Each class weighs as much as it does among all labels.
    labelled, learned = (dict(t.groupBy("toxic").count().collect()) for t in (known, chosen))
    weights = [labelled.get(t, 0) / learned.get(t, 1) for t in (0, 1)]
    points = sorted((r.excess, r.c * weights[0], r.t * weights[1]) for r in counts.collect())
    slope, offset = logistic(points) if any(t for *_, t in points) else (0.0, -50.0)
    score = 1 / (1 + F.exp(-(slope * excess + offset)))
    return found.select(
        "doc_id",
        held_out.alias("held_out"),
        score.alias("score"),
        (score >= cutoff).cast("int").alias("predicted"),
        "n_passages",
    )


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity score of every stored document."""
    return toxicity_scores(read_corpus(spark, base_dir, "documents"), read_corpus(spark, base_dir, "labels"))
