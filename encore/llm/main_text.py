"""The main text of web pages, by the ratios of their tag paths.

A page is a list of blocks of text, each at the end of a path of tags from the
root. Blocks of an article share few paths and hold much text and punctuation;
menus, notices and adverts hold little. Text and punctuation are averaged over
each path, smoothed towards the section around it, fused into one score and
held against the best path of the page.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from encore.sources.tables import read_table

#: Paths are content if they score at least this share of the page's best path.
LEAST_SHARE = 0.3
#: How much more a path counts inside an article or another section named for content.
SECTION_WEIGHT = 10.0
#: Characters inside links count for so much: menus are made of links.
LINK_WEIGHT = 0.1
#: Bytes of text in a batch of results.
BATCH_BYTES = 8 << 20

#: Elements that begin and end a block of text.
BLOCKS = frozenset(
    "html body address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 head header hgroup hr li main menu nav ol p pre search section summary table tbody td "
    "tfoot th thead tr ul".split())
#: Elements without content and end tag.
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that never hold text of the article.
DROPPED = frozenset(
    "head nav footer aside form dialog menu search noscript template iframe object svg math canvas audio video button "
    "select".split())
#: Elements whose content is not markup.
RAW = {tag: re.compile(rf"</{tag}(?=[\s/>])", re.I) for tag in ("script", "style", "textarea", "title", "xmp")}
#: An open element that the start of another ends, where no other block lies between them.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "tbody", "tfoot"}, "td": {"td", "th", "tr", "tbody", "tfoot"},
            "th": {"td", "th", "tr", "tbody", "tfoot"}, "p": BLOCKS, "head": BLOCKS}

#: Words in classes, ids and roles of what surrounds an article.
SURROUNDING = frozenset(
    "ad ads adsense advert advertisement adverts alert banner breadcrumb breadcrumbs captcha comment comments consent "
    "contentinfo cookie cookies copyright disclaimer disqus footer gdpr login menu modal nav navbar navigation "
    "newsletter notice notices notification pagination paywall popup promo promotion related replies respond share "
    "sharing sidebar signup social sponsor sponsored subscribe subscription teaser toolbar widget".split())
#: Words in classes, ids and roles of the article itself.
CONTENT = frozenset("article content entry main post story".split())

TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+'|(?!["'])))*+)>""")
SIMPLE_TAG = re.compile(r"<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)>")
NAMES = re.compile(r"""(?<![^\s"'/])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
NO_NAMES: tuple[frozenset[str], frozenset[str]] = frozenset(), frozenset()
PUNCTUATION = re.compile(r"[.,;:!?、。！，？]")


class _Element:
    """An open element: the path it ends, whether its text is dropped, and the section around it."""

    __slots__ = ("tag", "path", "dropped", "section")

    def __init__(self, tag: str, path: int, dropped: bool, section: int | None) -> None:
        self.tag, self.path, self.dropped, self.section = tag, path, dropped, section


def _named(attributes: str) -> tuple[frozenset[str], frozenset[str]]:
    """Whole class names, ids and roles in lower case, and the words in them."""
    whole = frozenset(name.lower() for m in NAMES.finditer(attributes) for name in unescape(m[1] or m[2] or m[3] or "").split())
    return whole, frozenset(word for name in whole for word in re.split(r"[-_:]+", name)) if whole else whole


def blocks(html: str) -> Iterator[tuple[int, int, bool, str, int]]:
    """Path, section, text and number of characters in links for every block that may belong to an article.

    The third value tells whether the section is named for content; if not, it
    is the element around the block.

    Unclosed and stray tags are read as browsers read them, but an attribute
    whose quote never ends stops at the next ``>``.
    """
    paths: dict[tuple, int] = {}
    parents = [0]
    counts: Counter[str] = Counter()
    articles: set[int] = set()
    open_ = [_Element("", 0, False, None)]
    parts: list[str] = []
    links, in_link, at, tag_form = 0, False, 0, TAG

    def block():
        nonlocal links
        text = " ".join("".join(parts).split())
        path, section = open_[-1].path, open_[-1].section
        found = (path, parents[path] if section is None else section, section is not None, text, min(links, len(text)))
        parts.clear()
        links = 0
        return found

    def close(depth: int) -> None:
        while len(open_) > depth:
            counts[open_.pop().tag] -= 1

    def add(text: str) -> None:
        nonlocal links
        if text and not open_[-1].dropped:
            text = unescape(text)
            parts.append(text)
            if in_link:
                links += len(text)

    while at < len(html):
        start = html.find("<", at)
        if start < 0:
            add(html[at:])
            break
        add(html[at:start])
        found = tag_form.match(html, start)
        if not found:
            after = html[start + 1: start + 2]
            if html.startswith("<!--", start):
                end = html.find("-->", start + 2)
                at = end + 3 if end >= 0 else len(html)
            elif after in ("!", "?") or after == "/" and not html[start + 2: start + 3].isalpha():
                end = html.find(">", start)
                at = end + 1 if end >= 0 else len(html)
            elif after != "/" and not (after.isascii() and after.isalpha()):
                add("<")
                at = start + 1
            elif tag_form is TAG:  # a quote or the tag itself never ends
                tag_form, at = SIMPLE_TAG, start
            else:
                break
            continue
        at, (closing, tag, attributes) = found.end(), found.groups()
        tag = tag.lower()
        if tag in BLOCKS:
            if parts:
                yield block()
            in_link = False
        if closing:
            if tag == "a":
                in_link = False
            depth = len(open_) - 1
            while tag in BLOCKS and counts[tag] and open_[depth].tag != tag:
                depth -= 1
            if open_[depth].tag == tag:
                close(depth)
            continue
        if tag in RAW:
            end = RAW[tag].search(html, at)
            at = end.start() if end else len(html)
            continue
        if tag in EMPTY:
            add(" " if tag == "br" else "")
            continue
        if tag in BLOCKS:
            depth = len(open_) - 1
            while depth and open_[depth].tag not in BLOCKS:
                depth -= 1
            if tag in ENDED_BY.get(open_[depth].tag, ()):
                close(depth)
        elif tag == "a":
            in_link = True
        around = open_[-1]
        whole, words = _named(attributes) if "=" in attributes else NO_NAMES
        strong = tag in ("article", "main", "body", "html")
        dropped = (around.dropped or tag in DROPPED or bool((whole if strong else words) & SURROUNDING)
                   or around.section is None and (tag == "header" or not strong and "header" in words))
        path, section = around.path, around.section
        if tag not in BLOCKS and (not dropped or around.dropped and tag != around.tag):
            continue  # only what is dropped needs an end
        if tag in BLOCKS:
            path = paths.setdefault((path, tag, attributes if whole else ""), len(parents))
            if path == len(parents):
                parents.append(around.path)
            if tag == "article" and section not in articles:
                section = path
                articles.add(path)
            elif section is None and (tag == "main" or not strong and words & CONTENT):
                section = path
        open_.append(_Element(tag, path, dropped, section))
        counts[tag] += 1
    if parts:
        yield block()


def main_text(html: str | None) -> str:
    """The article's blocks in page order, one on each line; empty for null or if there are none."""
    found = [b for b in blocks(html or "") if b[3]]
    of_path: dict[tuple, list[float]] = {}
    of_section: dict[int, list[float]] = {}
    for path, section, named, text, links in found:
        shown = len(text) - links + LINK_WEIGHT * links
        marks = len(PUNCTUATION.findall(text)) * shown / len(text)
        for sums in (of_path.setdefault((path, section, named), [0, 0.0, 0.0]), of_section.setdefault(section, [0, 0.0, 0.0])):
            sums[0] += 1
            sums[1] += shown
            sums[2] += marks
    scores = {}
    for (path, section, named), own in of_path.items():
        near = of_section[section]  # a heading or a short list belongs to the long paragraphs around it
        length, marks = ((own[k] / own[0] + 2 * near[k] / near[0]) / 3 for k in (1, 2))
        scores[path] = (length * (1 + marks)) ** 0.5 * (SECTION_WEIGHT if named else 1)
    least = LEAST_SHARE * max(scores.values(), default=0)
    return "\n".join(text for path, _, _, text, _ in found if scores[path] >= least)


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def ready() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.concat_arrays(rows), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                                          names=["row", "text", "n_chars"])

    for batch in batches:
        rows, texts, size = [], [], 0
        for k, html in enumerate(batch.column("html")):
            rows.append(batch.column("row").slice(k, 1))
            texts.append(main_text(html.as_py()))
            size += len(texts[-1])
            if size > BATCH_BYTES:
                yield ready()
                rows, texts, size = [], [], 0
        if rows:
            yield ready()


def main_texts(pages: DataFrame) -> DataFrame:
    """Extract the main text of every row of ``pages(page_id, url, html)``.

    Returns ``page_id``, ``url``, ``text`` and ``n_chars``, the number of
    characters of the text. Character references are decoded, white space
    within a block becomes one space, and blocks stand on a line each. A null
    or empty page, or one without an article, has an empty text. Repeated rows
    stay. Every page is read on its own and whole, without a shuffle.
    """
    types = dict(pages.dtypes)
    found = pages.selectExpr("struct(page_id, url) AS row", "html").mapInArrow(
        _texts, f"row struct<page_id:{types['page_id']},url:{types['url']}>, text string, n_chars long")
    return found.select("row.*", "text", "n_chars")


def main_text_of_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every row of ``pages``."""
    return main_texts(read_table(spark, folder, "pages"))
