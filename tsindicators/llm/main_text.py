"""Main text of web pages.

The markup tells what cannot be content, such as menus, forms and adverts, and
often where the article is. What lies outside an article is judged by the other
pages of its host: suffix arrays over the words of many pages count what these
share, the counts are added up over all pages, and text that several pages
repeat is taken for part of the layout.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tsindicators.llm.corpus import MIX, WordHashes, mix, read_corpus

# Elements whose content is never text of the page.
SKIPPED = frozenset("script style noscript template svg iframe object canvas textarea select math head".split())

# A tag whose quoted values may hold '>', and one that ends at the next '>' in any case.
TAG = re.compile(r"""<(/?)([a-zA-Z][\w:-]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>""")
BROKEN_TAG = re.compile(r"<(/?)([a-zA-Z][\w:-]*+)([^>]*+)>")
MARKUP = re.compile(r"<(?=[a-zA-Z!?]|/[a-zA-Z])")
ATTRIBUTE = re.compile(r"""([^\s"'>/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")

# Runs of words fall into 2**22 cells by the top bits of their hash.
CELL_SHIFT = np.uint64(42)

# Elements that run within a line; all others end the block before them.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small "
    "span strike strong sub sup time tt u var wbr".split()
)
# Elements whose ends matter, as they may be parts around the content or hold such parts.
HOLDERS = frozenset(
    "address article aside blockquote body button dd details dialog div dl dt fieldset figure footer form h1 h2 h3 h4 h5 "
    "h6 header html li main menu nav ol p pre section span summary table tbody td tr ul".split()
)
# Elements that end where one of the given ones begins, if their own end is left out.
ENDED_BY = {"li": frozenset(["li"]), "dt": frozenset(["dt", "dd"]), "dd": frozenset(["dt", "dd"])}
NOISE_TAGS = frozenset("aside button dialog footer form menu nav".split())
# Elements around the content itself: words in their class or id tell of the page's features.
CONTENT_TAGS = frozenset("html body main article".split())
# Words in class, id or role that name parts around the content.
NOISE_WORDS = frozenset(
    "ad ads adv advert advertisement adverts alert banner breadcrumb breadcrumbs comment commentlist comments consent "
    "contentinfo cookie cookies disclaimer disqus footer gdpr menu modal nav navbar navigation newsletter notice notices "
    "notification pagination popup promo promotion related reply replies search share sharing sidebar social sponsor "
    "sponsored subscribe subscription toolbar widget".split()
)
# Words that only tell the form or the place of a part.
FORM_WORDS = frozenset(
    "area article articles bar block body bottom box button buttons card container content first form group header icon "
    "icons inner item items last left link links list main media module outer page post posts right row section site "
    "slot text thread title top unit wrap wrapper".split()
)

# How sure it is that an element is a part around the content.
CONTENT, PERHAPS, NOISE = range(3)


def _judge(tag: str, attributes: str, in_article: bool) -> int:
    """``NOISE`` if the names of an element say nothing else, ``PERHAPS`` if they have other words as well."""
    if tag in NOISE_TAGS or (tag == "header" and not in_article):
        return NOISE
    found = CONTENT
    if not attributes or "=" not in attributes and "hidden" not in attributes.lower():
        return found
    naming = ("role",) if tag in CONTENT_TAGS else ("role", "class", "id")
    for name, *values in ATTRIBUTE.findall(attributes):
        name, value = name.lower(), "".join(values).lower()
        if name == "hidden" or (name == "aria-hidden" and value == "true"):
            return NOISE
        for part in value.split() if name in naming else ():
            words = set(filter(None, re.split(r"[^a-z]+", part)))
            if not NOISE_WORDS.isdisjoint(words):
                if words <= NOISE_WORDS | FORM_WORDS:
                    return NOISE
                found = PERHAPS
    return found


def tags(html: str) -> Iterator[tuple[int, int, bool, str, str]]:
    """Start and end of each piece of markup, whether it ends an element, and its name and attributes.

    Comments, declarations and elements whose content is never text are one piece without a
    name. The scan only moves forward: where a quote is never closed, tags end at the next
    '>' from there on, and text without a further '>' has no more tags.
    """
    tag, at = TAG, 0
    while found := MARKUP.search(html, at):
        start = found.start()
        if html.startswith("<!--", start):
            end = html.find("-->", start + 4)
            at = end + 3 if end >= 0 else len(html)
            yield start, at, False, "", ""
            continue
        if html[start + 1] in "!?":
            close = "]]>" if html.startswith("<![CDATA[", start) else ">"
            end = html.find(close, start)
            if end < 0:
                return
            at = end + len(close)
            yield start, at, False, "", ""
            continue
        m = tag.match(html, start)
        if not m:
            tag = BROKEN_TAG
            m = tag.match(html, start)
            if not m:
                return
        at, name = m.end(), m[2].lower()
        if name in SKIPPED and not m[1]:
            end = re.compile(rf"</{name}\s*+>", re.IGNORECASE).search(html, at)
            at, name = end.end() if end else len(html), ""
        yield start, at, bool(m[1]), name, m[3]


def blocks(html: str | None) -> list[tuple[str, bool]]:
    """The blocks of text that the markup does not rule out, and whether they surely are part of an article."""
    found: list[tuple[str, bool]] = []
    parts: list[str] = []
    # Open elements: name, how sure it is that they are noise, whether they are or lie in an article.
    open_: list[tuple[str, int, bool]] = [("", CONTENT, False)]
    html = html or ""
    at = 0

    def end_block() -> None:
        text = " ".join(unescape("".join(parts)).split())
        if text:
            found.append((text, open_[-1][2] and open_[-1][1] == CONTENT))
        parts.clear()

    for start, end, ends, tag, attributes in tags(html):
        if start > at and open_[-1][1] != NOISE:
            parts.append(html[at:start])
        at = end
        if not tag:
            continue
        if tag not in INLINE:
            end_block()
            if not ends and (open_[-1][0] == "p" or tag in ENDED_BY.get(open_[-1][0], ())):
                open_.pop()
                if tag in ENDED_BY.get(open_[-1][0], ()):
                    open_.pop()
        elif tag == "br":
            parts.append(" ")
        if tag not in HOLDERS or attributes.endswith("/"):
            continue
        if not ends:
            _, noise, article = open_[-1]
            if noise != NOISE:
                judged = _judge(tag, attributes, article)
                # Other pages judge whole blocks, so a hint within a line does not count.
                noise = noise if judged == PERHAPS and tag in INLINE else max(noise, judged)
            open_.append((tag, noise, article or tag in ("article", "main")))
        elif any(name == tag for name, *_ in open_):
            while open_.pop()[0] != tag:
                pass
    if open_[-1][1] != NOISE:
        parts.append(html[at:])
    end_block()
    return found


def run_codes(tokens: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of each run of ``length`` tokens, a power of two."""
    codes, size = mix(tokens), 1
    while size < length:
        codes = mix(codes[:-size] * MIX + codes[size:])
        size *= 2
    return codes


def shared_runs(tokens: np.ndarray, pages: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """A place of each distinct run of ``length`` tokens, and how many pages hold the run.

    ``pages`` names the page of each token, in ascending order. The suffix array
    is built by doubling: suffixes ranked by their first k tokens are ranked by
    2k from pairs of ranks, up to ``length``, a power of two. Runs do not cross pages.
    """
    n = len(tokens)
    rank = np.unique(tokens, return_inverse=True)[1].astype(np.int64)
    size = 1
    while size < length:
        later = np.full(n, -1, np.int64)
        later[: max(0, n - size)] = rank[size:]
        rank = np.unique(rank * (n + 1) + later + 1, return_inverse=True)[1].astype(np.int64)
        size *= 2
    places = np.flatnonzero(pages[: max(0, n - length + 1)] == pages[length - 1 :])
    order = places[np.argsort(rank[places], kind="stable")]
    ranks, held = rank[order], pages[order]
    new_rank = np.diff(ranks, prepend=-1) != 0
    new_page = new_rank | (np.diff(held, prepend=-1) != 0)
    counts = np.bincount(np.cumsum(new_rank) - 1, weights=new_page).astype(np.int64) if len(order) else order
    return order[new_rank], counts


class PageWords:
    """The words of some pages as hashes that differ between hosts, with their pages and runs."""

    def __init__(self, batch: pd.DataFrame, hashes: WordHashes, length: int):
        texts = [t.encode("utf-8", "surrogatepass") for t in batch["text"]]
        words = [t.split() for t in texts]
        sizes = np.array([len(w) for w in words], np.int64)
        hosts = np.array([hashes[h.encode("utf-8", "surrogatepass")] for h in batch["host"]], np.uint64)
        self.pages = np.repeat(np.arange(len(words)), sizes)
        self.tokens = np.fromiter((hashes[w] for page in words for w in page), np.uint64, int(sizes.sum()))
        self.tokens += mix(hosts)[self.pages]
        # Words in each block, in page order, and whether the block lies outside articles.
        self.blocks = [np.array([len(b.split()) for b in t.split(b"\n")], np.int64) for t in texts]
        flags = [np.frombuffer(o, bool) if o else np.zeros(len(b), bool) for o, b in zip(batch["outside"], self.blocks, strict=True)]
        outside = np.repeat(np.concatenate(flags), np.concatenate(self.blocks))
        self.codes = run_codes(self.tokens, length)
        inside = self.pages[: len(self.codes)] == self.pages[length - 1 :]
        before = np.concatenate([[0], np.cumsum(outside)])
        #: Places of the runs that do not cross pages, and of those that hold words outside articles.
        self.places = np.flatnonzero(inside)
        self.judged = np.flatnonzero(inside & (before[length:] > before[:-length])) if len(inside) else self.places


def in_groups(batches: Iterator[pd.DataFrame], at_once: int, max_chars: int) -> Iterator[pd.DataFrame]:
    """Pages in groups that fit into memory."""
    for batch in batches:
        group = np.cumsum(batch["text"].str.len().to_numpy(np.int64)) // max_chars + np.arange(len(batch)) // at_once
        for _, rows in batch.groupby(group, sort=False):
            yield rows


def kept_text(text: str, outside: bytes, sizes: np.ndarray, covered: np.ndarray) -> str:
    """A page's text without the blocks outside articles that repeated runs cover by more than half."""
    ends = np.cumsum(sizes)
    total = np.concatenate([[0], np.cumsum(covered)])
    layout = np.frombuffer(outside, bool) & (2 * (total[ends] - total[ends - sizes]) > sizes)
    return "\n".join(block for block, drop in zip(text.split("\n"), layout, strict=True) if not drop)


def extract_main_text(
    pages: DataFrame, length: int = 8, min_pages: int = 5, at_once: int = 1000, max_chars: int = 8_000_000
) -> DataFrame:
    """Main text of every page and its number of characters.

    White space within a block becomes one space, and blocks are joined by line
    feeds in page order. Text inside an article is kept; blocks outside, and those in
    parts whose class or id only hints at something else than content,
    are dropped if runs of ``length`` words that ``min_pages`` pages of the host
    share cover more than half of them. All pages of a host count, wherever they
    are stored: tasks count the runs of up to ``at_once`` pages at a time, and
    the counts are added up. Only runs that may occur outside an article are
    counted. One row per input row; null and empty pages have an empty text.
    """
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[a-zA-Z][\w+.-]*://([^/?#]*)", 1))
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string"), "html")
    rows = rows.withColumns({"host": host, "row": F.xxhash64("page_id", "url", "html")})

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [blocks(h) for h in batch["html"]]
            # One byte a block; null where all text is kept.
            outside = [bytes(not a for _, a in page) if not all(a for _, a in page) else None for page in found]
            texts = ["\n".join(text for text, _ in page) for page in found]
            yield batch[["page_id", "url", "host", "row"]].assign(text=texts, outside=outside)

    def judged_cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for group in in_groups(parse(batches), at_once, max_chars):
            group = group[group["outside"].notna()]
            if len(group):
                words = PageWords(group, hashes, length)
                yield pd.DataFrame({"cell": np.unique(words.codes[words.judged] >> CELL_SHIFT).astype(np.int64)})

    parsed = rows.mapInPandas(parse, "page_id long, url string, host string, row long, text string, outside binary")
    bits = F.bit_or(F.expr("shiftleft(1L, cast(cell % 64 as int))")).alias("bits")
    cells = rows.mapInPandas(judged_cells, "cell long").groupBy(F.expr("cell div 64").alias("at")).agg(bits).collect()
    if not cells:
        return parsed.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
    words_of_bits = np.zeros(2 ** (64 - int(CELL_SHIFT)) // 64, "<i8")
    words_of_bits[[c["at"] for c in cells]] = [c["bits"] for c in cells]
    sent = pages.sparkSession.sparkContext.broadcast(words_of_bits.tobytes())

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes, wanted = WordHashes(), np.unpackbits(np.frombuffer(sent.value, np.uint8), bitorder="little").view(bool)
        for group in in_groups(batches, at_once, max_chars):
            words = PageWords(group, hashes, length)
            hits = words.places[wanted[words.codes[words.places] >> CELL_SHIFT]]
            if len(hits):
                chosen = np.isin(words.pages, words.pages[hits])
                at, held = shared_runs(words.tokens[chosen], words.pages[chosen], length)
                runs = words.codes[np.flatnonzero(chosen)[at]]
                some = wanted[runs >> CELL_SHIFT]
                yield pd.DataFrame({"run": runs[some].view(np.int64), "n": held[some]})

    def judged(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for batch in in_groups(batches, at_once, max_chars):
            group = batch[batch["outside"].notna()]
            if len(group):
                words = PageWords(group, hashes, length)
                keys = group["row"].to_numpy(np.int64)[words.pages[words.judged]]
                yield pd.DataFrame({"run": words.codes[words.judged].view(np.int64), "row": keys}).drop_duplicates()

    def finish(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for batch in in_groups(batches, at_once, max_chars):
            texts = batch["text"].tolist()
            for k in np.flatnonzero(batch["runs"].notna()):
                page = batch.iloc[k : k + 1]
                words = PageWords(page, hashes, length)
                runs = np.asarray(page["runs"].iloc[0], np.int64).view(np.uint64)
                starts = words.judged[np.isin(words.codes[words.judged], runs)]
                change = np.zeros(len(words.tokens) + 1, np.int64)
                change[starts] += 1
                change[starts + length] -= 1
                texts[k] = kept_text(texts[k], page["outside"].iloc[0], words.blocks[0], np.cumsum(change[:-1]) > 0)
            yield batch[["page_id", "url"]].assign(text=texts, n_chars=[len(t) for t in texts])

    # All three readers take every column, so they share one exchange of the texts.
    parsed = parsed.repartition("row")
    common = parsed.mapInPandas(count, "run long, n long").groupBy("run").agg(F.sum("n").alias("n"))
    common = common.where(F.col("n") >= min_pages).select("run")
    found = parsed.mapInPandas(judged, "run long, row long").join(common, "run")
    found = found.groupBy("row").agg(F.collect_set("run").alias("runs"))
    return parsed.join(found, "row", "left").mapInPandas(finish, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of every stored page."""
    return extract_main_text(read_corpus(spark, base_dir, "pages"))
