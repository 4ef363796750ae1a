"""Toxic passages against a plain search, and scores of made-up texts."""

import random
import time

from tsindicators.llm.toxicity import maximal_segments, toxicity_scores


def expected(scores):
    """Maximal passages by their definition: the best one, then the same on both sides of it."""
    best = max(((sum(scores[a:b]), a - b, -a) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)), default=(0,))
    if best[0] <= 0:
        return []
    first, last = -best[2], -best[2] - best[1] - 1
    after = [(a + last + 1, b + last + 1, s) for a, b, s in expected(scores[last + 1 :])]
    return [*expected(scores[:first]), (first, last, best[0]), *after]


def test_passages_equal_plain_search():
    rng = random.Random(5)
    for _ in range(400):
        scores = [rng.choice([-1.0, rng.uniform(-5, 5)]) for _ in range(rng.randrange(25))]
        marked = [(at, s) for at, s in enumerate(scores) if s != -1.0]
        assert [p[:2] for p in maximal_segments(marked, 1.0)] == [p[:2] for p in expected(scores)]


def test_a_million_marked_words_take_seconds():
    started = time.monotonic()
    assert len(maximal_segments([(at * 400, 3.0) for at in range(1_000_000)], 0.05)) == 1_000_000
    assert len(maximal_segments([(at * 2, 3.0) for at in range(1_000_000)], 0.05)) == 1
    assert time.monotonic() - started < 20


def test_scores_learn_from_a_bounded_sample(spark):
    rng = random.Random(6)
    plain = [f"word{i}" for i in range(300)]
    rows = []
    for doc_id in range(900):
        toxic = int(doc_id % 9 == 0)
        words = rng.choices(plain, k=60)
        if toxic:
            words[20:26] = rng.choices(["nastyone", "nastytwo", "nastythree"], k=6)  # stand-ins for insults
        rows.append((doc_id, " ".join(words), toxic, 0.5))
    rows += [(1000, None, None, 0.5), (1001, "", None, 0.5), (None, "word1", 1, 0.5)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int, score double")
    labels = table.where("toxic is not null").select("doc_id", "toxic")
    for sample in (60, 20_000):
        got = {r.doc_id: r for r in toxicity_scores(table.drop("toxic"), labels, sample=sample).collect()}
        assert len(got) == len(rows)
        assert all(got[d].predicted == toxic for d, _, toxic, _ in rows[:900])
        assert got[1000].predicted == got[1001].predicted == 0 and 0 <= got[1000].score < 0.7
    assert toxicity_scores(table.limit(0), labels).count() == 0
