"""Thresholds of the quality rules lean on the language as far as a source is small."""

import math

from tsindicators.llm import quality


def test_small_sources_lean_on_their_language(spark):
    def rows(source, n, ratio):
        return [("en", source, *[ratio] * len(quality.RATIOS))] * n

    columns = ["lang", "source", *quality.RATIOS]
    measured = spark.createDataFrame(rows("large", 3500, 0.0) + rows("small", 50, 0.5) + rows(None, 200, 0.5), columns)
    found = {r.t_source: r for r in quality.thresholds(measured, lang_weight=200).collect()}
    assert found.keys() == {"large", "small", None}
    for ratio, tolerance in quality.RATIOS.items():
        assert math.isclose(found["large"][f"max_{ratio}"], tolerance)
        assert math.isclose(found["small"][f"max_{ratio}"], tolerance + 0.5 * 50 / 250)
        assert math.isclose(found[None][f"max_{ratio}"], tolerance + 0.5 * 200 / 400)
