"""Extract the main text of web pages by removing each site's template.

The markup of every block element is hashed, inside articles as well, and
Spark counts on how many different pages of a host it recurs. Elements that
recur on many pages are the site's template and are deleted. Elements that say
what they are (menus, footers, adverts, forms, comments and the like) go in any
case, which covers hosts with few pages. Of the blocks that remain, those in
article elements are the main text unless most of the text is elsewhere.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retentio.llm.decontamination import small_enough
from retentio.sources.tables import checkpointed

#: A subtree is template if it is on at least this many different pages of the host ...
TEMPLATE_PAGES = 3
#: ... and on at least this share of them ...
TEMPLATE_SHARE = 0.2
#: ... or on this many, however large the host is.
MANY_PAGES = 50
#: Articles are the main text if they hold at least one in this many characters.
ARTICLE_ONE_IN = 3

#: Elements whose text never belongs to the article.
DROPPED_TAGS = frozenset("""
    head nav footer aside form button select option textarea script style noscript template
    iframe object svg canvas audio video dialog menu title""".split())
#: Whole class names, ids and roles that mark an element as something else than the article.
DROPPED_NAMES = frozenset("""
    ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies disqus footer gdpr menu modal nav navbar
    navigation newsletter notice notices popup promo promoted recommended related reply replies
    search share sharing sidebar social sponsor sponsored subscribe toolbar widget""".split())
#: Elements that begin and end a block of text.
BLOCK_TAGS = frozenset("""
    address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html li main menu nav ol p pre section
    summary table tbody td tfoot th thead tr ul""".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta source track wbr".split())
_ARTICLE_TAGS = frozenset(("article", "main"))

_MARKUP = re.compile(r"""
    <!--.*?(?:-->|\Z)
  | <(?P<raw>script|style|title|textarea|noscript|iframe)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)
  | <(?P<close>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>"']|"[^"]*"|'[^']*')*)>
  | <[!?/][^>]*>
  | <[!?/a-z][^>]*\Z
""", re.IGNORECASE | re.DOTALL | re.VERBOSE)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)


def _is_named(tag: str, attributes: str) -> bool:
    """Whether the element says of itself that it is something else than the article."""
    if "=" not in attributes or tag in ("html", "body"):
        return False
    names = {name for found in _NAMES.findall(attributes) for name in "".join(found).lower().split()}
    return not names.isdisjoint(DROPPED_NAMES)


class _Element:
    __slots__ = ("tag", "start", "dropped", "article", "first_block", "named", "articles_before")

    def __init__(self, tag: str, start: int, dropped: bool, article: int, first_block: int,
                 named: bool = False, articles_before: int = 0) -> None:
        self.tag, self.start, self.dropped = tag, start, dropped
        self.article, self.first_block = article, first_block
        self.named, self.articles_before = named, articles_before


def _without_named(blocks: list[tuple[str, int]], subtrees: list[tuple[int, int, int]],
                   named: list[tuple[int, int, bool]]) -> tuple[list, list]:
    """Delete named elements (first block, last block + 1, whether all articles are in it).

    One with all articles, or with most of the page's text, is the frame of the
    page, whatever its name says.
    """
    total = sum(len(text) for text, _ in blocks)
    gone = {i for first, last, frame in named if not frame
            and 2 * sum(len(text) for text, _ in blocks[first:last]) <= total for i in range(first, last)}
    if not gone:
        return blocks, subtrees
    place = [0]
    for i in range(len(blocks)):
        place.append(place[-1] + (i not in gone))
    return ([block for i, block in enumerate(blocks) if i not in gone],
            [(code, place[first], place[last]) for code, first, last in subtrees])


def read_page(page: str) -> tuple[list[tuple[str, int]], list[tuple[int, int, int]]]:
    """Blocks of text (text, article) and subtrees (hash, first block, last block + 1).

    Articles count from 1, and blocks outside them have 0. Subtrees are the
    block elements below the body. Deleted elements have no blocks.
    """
    blocks: list[tuple[str, int]] = []
    subtrees: list[tuple[int, int, int]] = []
    stack = [_Element("", 0, False, 0, 0)]
    named: list[tuple[int, int, int, int]] = []
    articles = 0
    words: list[str] = []

    def end_block() -> None:
        text = " ".join(html.unescape("".join(words)).split())
        if text:
            blocks.append((text, stack[-1].article))
        words.clear()

    def close(end: int) -> None:
        element = stack.pop()
        if element.tag in BLOCK_TAGS and element.tag != "body":
            markup = page[element.start:end]
            subtrees.append((xxhash.xxh64_intdigest(markup) - 2**63, element.first_block, len(blocks)))
        if element.named:
            named.append((element.first_block, len(blocks), element.articles_before, articles))

    at = 0
    for found in _MARKUP.finditer(page):
        if found.start() > at and not stack[-1].dropped:
            words.append(page[at:found.start()])
        at = found.end()
        tag = found["tag"]
        if tag is None:
            continue
        tag = tag.lower()
        if tag in BLOCK_TAGS:
            end_block()
        elif tag == "br" and not stack[-1].dropped:
            words.append(" ")
        if found["close"]:
            if any(e.tag == tag for e in stack):
                while stack[-1].tag != tag:
                    close(found.start())
                close(at)
            continue
        if tag in BLOCK_TAGS and any(e.tag == "p" for e in stack):
            while stack[-1].tag != "p":  # a paragraph ends where the next block begins
                close(found.start())
            close(found.start())
        if tag not in VOID_TAGS and not found["attributes"].endswith("/"):
            parent = stack[-1]
            is_named = _is_named(tag, found["attributes"])
            dropped = (parent.dropped or tag in DROPPED_TAGS or tag == "header" and not parent.article
                       or is_named and tag not in BLOCK_TAGS)
            article, before = parent.article, articles
            if not article and tag in _ARTICLE_TAGS and not dropped and not is_named:
                article = articles = articles + 1
            stack.append(_Element(tag, found.start(), dropped, article, len(blocks), is_named, before))
    if not stack[-1].dropped:
        words.append(page[at:])
    end_block()
    while len(stack) > 1:
        close(len(page))
    return _without_named(blocks, subtrees, [
        (first, last, before == 0 < after == articles) for first, last, before, after in named])


def main_text(page: str, template: set[int]) -> str:
    """The page's main text: what is left without the template, and of that rather the articles.

    An article that recurs for the most part and is longer than the rest of
    the page is a copy of another page's main text and stays whole. Several
    articles with little of the text are cards that lead to other pages.
    """
    blocks, subtrees = read_page(page)
    gone = {i for code, first, last in subtrees if code in template for i in range(first, last)}
    size, left = Counter(), Counter()
    for i, (text, article) in enumerate(blocks):
        size[article] += len(text)
        left[article] += len(text) * (i not in gone)
    for article in size:
        if article and 2 * left[article] < size[article] > left.total() - left[article]:
            gone -= {i for i, (_, owner) in enumerate(blocks) if owner == article}
    kept = [block for i, block in enumerate(blocks) if i not in gone]
    inside = sum(len(text) for text, article in kept if article)
    if inside * ARTICLE_ONE_IN >= sum(len(text) for text, _ in kept):
        kept = [block for block in kept if block[1]] or kept
    elif len({article for _, article in kept if article}) > 1:
        kept = [block for block in kept if not block[1]]
    return "\n".join(text for text, _ in kept)


def page_subtrees(pages: DataFrame) -> DataFrame:
    """Rows (page, host, content, codes): every page's subtrees and a hash of its text.

    `pages` has page, host and html.
    """
    def subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            contents, codes = [], []
            for page in batch.column(2).to_pylist():
                blocks, found = read_page(page or "")
                contents.append(xxhash.xxh64_intdigest("\n".join(text for text, _ in blocks)) - 2**63)
                codes.append(list({code for code, first, last in found if last > first}))
            yield pa.RecordBatch.from_pydict({
                "page": batch.column(0), "host": batch.column(1), "content": pa.array(contents, pa.int64()),
                "codes": pa.array(codes, pa.list_(pa.int64()))})

    return (pages.where(F.col("host") != "").select("page", "host", "html")
            .mapInArrow(subtrees, "page bigint, host string, content bigint, codes array<bigint>"))


def site_templates(subtrees: DataFrame) -> DataFrame:
    """Rows (host, code): the subtrees that recur on many different pages of a host.

    Pages with the same text count as one, so copies of a page make no template.
    """
    different = subtrees.groupBy("host", "content").agg(F.min_by("codes", "page").alias("codes"))
    sizes = different.groupBy("host").agg(F.count(F.lit(1)).alias("pages"))
    if small_enough(sizes):
        sizes = F.broadcast(sizes)
    return (different.select("host", F.explode("codes").alias("code"))
            .groupBy("host", "code").agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") >= TEMPLATE_PAGES).join(sizes, "host")
            .where(F.col("n") >= F.least(F.lit(MANY_PAGES), TEMPLATE_SHARE * F.col("pages")))
            .select("host", "code"))


def extract_pages(pages: DataFrame) -> DataFrame:
    """Main text of every page: page_id, url, text and n_chars.

    `pages` has page_id, url and html (null: empty). Character references are
    decoded, white space inside a block becomes one space, and blocks are
    joined by line feeds in page order. A page without text has an empty one.
    Pages without a host in their url have no template. Repeated pages have a
    row each; other columns are not read.
    """
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][\w+.-]*://([^/?#]+)", 1))
    pages = (pages.select("page_id", "url", "html", host.alias("host"))
             .withColumn("page", F.xxhash64("host", "html")))
    subtrees = checkpointed(page_subtrees(pages))
    templates = checkpointed(site_templates(subtrees))
    if small_enough(templates):
        templates = F.broadcast(templates)
    found = checkpointed(subtrees.select("page", "host", F.explode("codes").alias("code"))
                         .join(templates, ["host", "code"])
                         .groupBy("page").agg(F.collect_set("code").alias("template")))
    if small_enough(found):
        found = F.broadcast(found)

    @F.arrow_udf("string")
    def text(htmls: pa.Array, found: pa.Array) -> pa.Array:
        return pa.array([main_text(page or "", set(template or ()))
                         for page, template in zip(htmls.to_pylist(), found.to_pylist())], pa.string())

    return (pages.join(found, "page", "left")
            .select("page_id", "url", text("html", "template").alias("text"))
            .withColumn("n_chars", F.char_length("text").cast("bigint")))
