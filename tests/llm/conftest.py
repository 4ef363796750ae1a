import pytest

from tests.conftest import spark  # the session fixture of the other tests

__all__ = ["spark"]


@pytest.fixture()
def corpus(spark):
    """Rows made up for the tests: copies, empty, null and long texts, and columns that operators ignore."""
    base = " ".join(f"word{i}" for i in range(120))
    rows = [
        (1, base),
        (2, base),
        (3, base.replace("word60 ", "other ")),
        (4, None),
        (5, ""),
        (6, "three short words"),
        (7, "three short words"),
        (8, "UPPER " + base[:300] + "\nnew line\nnew line"),
        (9, "x" * 5000),
        (9, "x" * 5000),
        (10, " \n\t "),
        (None, base),
    ]
    extra = [(*r, "en", "s", len(r[1] or ""), -1) for r in rows]
    return spark.createDataFrame(extra, "doc_id long, text string, lang string, source string, n_chars long, n_tokens int")
