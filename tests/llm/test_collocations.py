"""Collocations against plain counting over small made-up texts."""

import random
import re
from collections import Counter

from tsindicators.llm.collocations import collocations


def expected(rows, at_least, share, top):
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        text = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", text):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            for size in (1, 2, 3):
                counts.update((lang, tuple(words[i : i + size])) for i in range(len(words) - size + 1))
    chosen = {k: a for k, a in counts.items() if len(k[1]) > 1 and a >= at_least}
    found = {}
    for (lang, words), a in chosen.items():
        cuts = [(counts[lang, words[:k]], counts[lang, words[k:]]) for k in range(1, len(words))]
        score, k = min((1_000_000 * a * a // (l * r), k) for k, (l, r) in enumerate(cuts))
        inside = [b for (other, w), b in chosen.items() if other == lang and len(w) > len(words) and words in (w[:2], w[1:])]
        if not any(100 * b >= share * a for b in inside):
            found.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), *cuts[k], totals[lang]))
    return {
        (lang, rank, phrase.decode(), -a, l, r, n, -score)
        for lang, group in found.items()
        for rank, (score, a, phrase, l, r, n) in enumerate(sorted(group)[:top], 1)
    }


def test_equal_plain_counting(spark):
    rng = random.Random(4)
    words = ["New", "york", "city", "the", "a", "of", "état", "état", "x y", "中文", "\U0001f600"]
    breaks = [" ", " ", " ", " ", "\t", "  ", ", ", ".", "\n", " ! ", "\x0b"]
    rows = [
        (rng.choice(["en", "de", None]), "".join(rng.choice(words) + rng.choice(breaks) for _ in range(rng.randrange(60))))
        for _ in range(150)
    ]
    rows += [("en", None), ("en", ""), (None, " ,. "), ("en", "the new york city " * 500), ("fr", "seul")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, n int")
    for share, top in ((50, 2000), (90, 7)):
        got = collocations(docs, share=share, top=top)
        assert {tuple(r) for r in got.collect()} == expected(rows, 10, share, top)
    assert got.dtypes == [(c, "string" if c in ("lang", "phrase") else "bigint") for c in ("lang", "rank", "phrase", "a", "l", "r", "n", "score")]
    assert collocations(docs.limit(0)).count() == 0


def test_counts_whose_products_pass_64_bits(spark):
    text = "so called " * 50_000
    docs = spark.range(40).selectExpr(f"'{text}' as text", "'en' as lang")
    first = {r.phrase: r for r in collocations(docs).collect()}["called so called"]
    # Each word stands 2,000,000 times; the last one of each text begins no phrase.
    assert (first.a, first.l, first.r) == (49_999 * 40, 2_000_000, 2_000_000)
    assert first.score == 1_000_000 * first.a**2 // (first.l * first.r)
