"""Parts of made-up pages that are kept or left out, and broken markup."""

import time

import pytest

from tsindicators.llm.main_text import blocks, extract_main_text


@pytest.mark.parametrize(
    "html, kept",
    [
        ("<article>A<ol class='commentlist'><li class='comment'>x</ol><p class='advert'>y<p>Z</article>", ["A", "Z"]),
        ("<article><ul><li class=comment>x<li>A</ul><dl><dt>B<dd class='ad-box'>y<dt>C</dl></article>", ["A", "B", "C"]),
        ("<article><p>A<span class='ad'> x </span>B <a title='1 > 0'>C</a></article>", ["AB C"]),
        ("<article><div class='related-posts'>x</div><div id='newsletter-signup-form'>A</div></article>", ["A"]),
        ("A <b title='unclosed>B</b> C<p>1 < 2 <3", ["A B C", "1 < 2 <3"]),
        ("A<!-- x <p> -->B<script>'<p>'</script>C<![CDATA[x > y]]><style>x", ["ABC"]),
    ],
)
def test_blocks(html, kept):
    assert [text for text, _ in blocks(html)] == kept


@pytest.mark.parametrize("broken", ["<a ", '<a "', "<a x='", "<script ", "<!-- ", "</p ", "<", "<![CDATA[", "<p><a 'b"])
def test_broken_markup_takes_linear_time(broken):
    started = time.monotonic()
    blocks(broken * (1_000_000 // len(broken)))
    assert time.monotonic() - started < 5


def test_other_pages_decide_about_parts_with_telling_names(spark):
    layout = "Subscribe today and never miss one of the many fine stories of this house"
    own = lambda i: " ".join(f"own{i}x{k}" for k in range(12))
    rows = [
        (i, "http://h/x", f"<article><p>A{i}<section id='search-methods'>{own(i)}</section><div class='share-offer'>{layout}</div></article>", -1)
        for i in range(6)
    ]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, n_chars int")
    got = {r.page_id: r.text for r in extract_main_text(pages).collect()}
    assert got == {i: f"A{i}\n{own(i)}" for i in range(6)}
    assert extract_main_text(pages.limit(0)).count() == 0
