"""Quality rules whose thresholds follow each language and source.

Each document gets a few ratios. Quantile sketches of these ratios, one per
language and source, are small, mergeable summaries; the thresholds are read
from them and joined back to the documents. A cutoff therefore adapts to what
is usual for a source instead of being fixed for the whole corpus. Everything
is built from DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tsindicators.llm.corpus import WORD_BREAKS, read_corpus
from tsindicators.session import shared_dir

# Characters that count as symbols.
SYMBOLS = "#*$%&|<>"

# Ratio -> least distance above a group's upper quartile that can be an outlier.
# It keeps groups whose usual ratio is constant from rejecting small deviations.
RATIOS = {"symbol_ratio": 0.05, "shout_ratio": 0.2, "repeat_ratio": 0.3, "dup_line_ratio": 0.5}

WINDOW = 8


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and use it several times in ``body``."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _joined(codes: Column, step: int) -> Column:
    """Hash of each element with the one ``step`` places later."""
    later = F.slice(codes, step + 1, F.greatest(F.size(codes) - step, F.lit(0)))
    return F.zip_with(codes, later, lambda a, b: F.xxhash64(a, b))


def _covered(windows: Column) -> Column:
    """Words inside windows that occur at least twice, each word counted once."""

    def flagged(s: Column) -> Column:
        def at_repeat(x: Column, k: Column) -> Column:
            before = F.get(s, k - 1)["h"] == x["h"]
            after = F.get(s, k + 1)["h"] == x["h"]
            return F.when(F.coalesce(before, F.lit(False)) | F.coalesce(after, F.lit(False)), x["i"])

        return F.sort_array(F.filter(F.transform(s, at_repeat), lambda i: i.isNotNull()))

    ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    return F.aggregate(
        _let(ordered, flagged),
        F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("n")),
        lambda a, i: F.struct(i.alias("last"), (a["n"] + F.least(F.lit(WINDOW), i - a["last"])).alias("n")),
        lambda a: a["n"],
    )


def repeated_words(words: Column) -> Column:
    """Words in 8-word windows that a text holds twice or more, the first included.

    Windows are compared by 64-bit hash. Only texts with a repeated window pay
    for sorting them.
    """

    def count(windows: Column) -> Column:
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0)).otherwise(_covered(windows))

    codes = F.transform(words, lambda w: F.xxhash64(w))
    eights = _let(_let(_let(codes, lambda c: _joined(c, 1)), lambda c: _joined(c, 2)), lambda c: _joined(c, 4))
    return _let(F.slice(eights, 1, F.greatest(F.size(words) - (WINDOW - 1), F.lit(0))), count)


def _count_of(text: Column, characters: str) -> Column:
    return F.length(text) - F.length(F.translate(text, characters, ""))


def measures(docs: DataFrame) -> DataFrame:
    """Counts and ratios of every document: one row per input row.

    A null text counts as empty. Null languages and sources are groups of
    their own. Other columns are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    breaks = f"[{WORD_BREAKS}]+"
    split = docs.select(
        "doc_id",
        "lang",
        "source",
        text.alias("text"),
        F.filter(F.split(text, breaks), lambda w: w != "").alias("words"),
        F.filter(F.split(text, "\n"), lambda line: F.length(F.translate(line, " \t\x0b\f\r", "")) > 0).alias("lines"),
    )
    counted = split.select(
        "doc_id",
        "lang",
        "source",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.translate("text", " \t\n\x0b\f\r", "")).cast("long").alias("word_chars"),
        _count_of(F.col("text"), SYMBOLS).cast("long").alias("n_symbols"),
        _count_of(F.col("text"), "!").alias("n_shouts"),
        F.size("lines").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("words")).cast("long").alias("n_repeat_words"),
    )
    share = lambda part, whole: F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))
    return counted.withColumns(
        {
            "symbol_ratio": share("n_symbols", "word_chars"),
            "shout_ratio": share("n_shouts", "n_words"),
            "repeat_ratio": share("n_repeat_words", "n_words"),
            "dup_line_ratio": share("n_dup_lines", "n_lines"),
        }
    )


def thresholds(measured: DataFrame, lang_weight: int = 200, reach: float = 3.0) -> DataFrame:
    """Upper fence of every ratio per language and source.

    A fence lies ``reach`` interquartile ranges above the upper quartile, and
    at least the ratio's own tolerance above it. Each source's own fence is
    averaged with that of its language, whose sketch is merged from those of its
    sources. The source's fence weighs as much as the source has documents, the
    language's as much as ``lang_weight`` documents, so small sources lean on
    their language and large ones on themselves.
    """
    sketch = {r: F.kll_sketch_agg_double(r).alias(r) for r in RATIOS}
    by_source = measured.groupBy("lang", "source").agg(F.count("*").alias("n"), *sketch.values())
    by_lang = by_source.groupBy(F.col("lang").alias("of_lang")).agg(
        *(F.kll_merge_agg_double(r).alias(f"lang_{r}") for r in RATIOS)
    )
    both = by_source.join(by_lang, F.col("lang").eqNullSafe(F.col("of_lang")))

    def above(sketched: str, tolerance: float) -> Column:
        low = F.kll_sketch_get_quantile_double(sketched, F.lit(0.25))
        high = F.kll_sketch_get_quantile_double(sketched, F.lit(0.75))
        return high + F.greatest(reach * (high - low), F.lit(tolerance))

    def fence(ratio: str) -> Column:
        own, shared = above(ratio, RATIOS[ratio]), above(f"lang_{ratio}", RATIOS[ratio])
        return ((F.col("n") * own + lang_weight * shared) / (F.col("n") + lang_weight)).alias(f"max_{ratio}")

    return both.select(F.col("lang").alias("t_lang"), F.col("source").alias("t_source"), *map(fence, RATIOS))


def quality_verdicts(docs: DataFrame, min_words: int = 20, max_repeat_percent: int = 30) -> DataFrame:
    """Counts, base rule and verdict of every document.

    ``base_failed`` marks texts under ``min_words`` words and those with more
    than ``max_repeat_percent`` percent of their words in repeated windows.
    ``kept`` is false for them and for documents beyond a fence of their
    language and source. Repeated rows are judged alike; an empty table gives
    an empty result. The counts are checkpointed, so texts are read once.
    """
    shared_dir(docs.sparkSession)
    measured = measures(docs).checkpoint()
    fences = thresholds(measured)
    joined = measured.join(
        fences,
        F.col("lang").eqNullSafe(F.col("t_lang")) & F.col("source").eqNullSafe(F.col("t_source")),
        "left",
    )
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    inside = F.lit(True)
    for ratio in RATIOS:
        inside = inside & F.coalesce(F.col(ratio) <= F.col(f"max_{ratio}"), F.lit(True))
    return joined.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & inside).alias("kept"),
        *RATIOS,
    )


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality counts and verdict of every stored document."""
    return quality_verdicts(read_corpus(spark, base_dir, "documents"))
