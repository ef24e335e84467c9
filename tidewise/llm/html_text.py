"""The main text of web pages, without site templates.

Every element's subtree has a hash over its tags, attributes and text. Spark counts
the hashes per host; subtrees that recur on many pages of a host are its template and
are deleted from each page. Elements that say what they are (navigation, footers,
forms, adverts, comments and so on) go as well, so a host with a single page loses
its template too. If a page marks its article or main part, and that holds most of the
text, only that counts.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b
from html import unescape
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tidewise.llm.storage import stored
from tidewise.sources.tables import read_table

# A subtree is template if it is on so many pages of a host.
MIN_PAGES = 5

BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre search section summary table "
    "tbody td tfoot th thead tr ul".split()
)
CONTAINERS = frozenset("aside details div dl fieldset figure footer form header menu nav ol section table ul".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Their content is not markup.
RAW = frozenset("iframe noembed noframes noscript script style textarea title xmp".split())
NEVER_TEXT = frozenset(
    "aside button canvas dialog footer head menu nav noscript object search select svg template video audio".split()
)
NOT_CONTENT_ROLES = frozenset("alert banner complementary contentinfo dialog form menu menubar navigation search".split())
NOT_CONTENT_NAMES = frozenset(
    "ad ads adsense advert advertisement advertising advertorial adverts banner breadcrumb breadcrumbs comment comments "
    "commentlist consent cookie cookies disqus footer gdpr masthead menu modal nav navbar navigation newsletter notice notices "
    "pager pagination popup promo promoted promotion recommended related respond share sharing sidebar signup skip social "
    "sponsor sponsored subscribe toolbar widget".split()
)
# Of these, the words that articles are also about. A part of an article needs more than such a name to go.
TOPICS = frozenset(
    "banner cookie cookies menu navigation notice notices promotion recommended related respond share sharing skip social "
    "subscribe toolbar widget".split()
)
# So much text with few links is no box of links, notices or fields.
MIN_TEXT = 200
# An element of the first kind ends one of the second kind that is still open.
ENDS_OPEN = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th")}
ENDS_OPEN |= {"option": ("option",), "tbody": ("thead", "tbody", "tr", "td", "th"), "tfoot": ("tbody", "tr", "td", "th")}
# Open elements outside of these stay open.
SCOPES = frozenset("article aside body div footer html main nav ol section table td th ul".split())

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^"'>]|"[^"]*"|'[^']*')*+)>|<[!?/][^>]*>""", re.S)
_ATTRIBUTE = re.compile(r"""([^\s"'>/=]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""")
_TELLING = re.compile("class|id|role|hidden|style", re.I)
_WORDS = re.compile(r"[a-z]+")
_CAMEL = re.compile(r"(?<=[a-z])(?=[A-Z])")


def _attributes(written: str) -> dict[str, str]:
    """Names and values of an element's attributes; none if no name can tell what the element is."""
    if not _TELLING.search(written):
        return {}
    return {name.lower(): value.strip("\"'") for name, value in _ATTRIBUTE.findall(written)}


def _is_content(tag: str, attributes: dict[str, str], in_article: bool) -> bool:
    if tag in NEVER_TEXT or (tag == "header" and not in_article):
        return False
    if tag in ("html", "body", "article", "main") or not attributes:
        return True
    return not (
        "hidden" in attributes
        or attributes.get("aria-hidden", "").lower() == "true"
        or attributes.get("role", "").lower() in NOT_CONTENT_ROLES
        or re.search(r"display\s*:\s*none", attributes.get("style", ""), re.I)
    )


def _unwanted_names(attributes: dict[str, str]) -> set[str]:
    """Words in an element's class and id that don't speak of content."""
    names = f"{attributes.get('class', '')} {attributes.get('id', '')}"
    return NOT_CONTENT_NAMES.intersection(_WORDS.findall(_CAMEL.sub(" ", names).lower()))


class _Place(NamedTuple):
    """Where a text stands: its outermost article and main part (0 for none), and the boxes around it whose names reject it."""

    article: int = 0
    main: int = 0
    boxes: frozenset[int] = frozenset()


class _Page:
    """One pass over a page: its blocks of text, and the hashes of the subtrees that may be template."""

    def __init__(self, html: str, template: frozenset[int] = frozenset()):
        self.template = template
        self.subtrees: set[int] = set()
        # Place, is a main heading, text, how much of it is links.
        self.blocks: list[tuple[_Place, bool, str, int]] = []
        self.inline: list[str] = []
        self.open_links = self.linked = 0
        # Per open element: tag, is content, place, blocks before it, hash so far.
        self.open: list[tuple[str, bool, _Place, int, object]] = []
        self.n_places = 0
        # The boxes around each article and main part.
        self.around: dict[int, frozenset[int]] = {}
        # Boxes that may be content after all: parts of an article with a topic for a name, and forms.
        self.topics: set[int] = set()
        self.forms: set[int] = set()
        self._read(html)

    def _read(self, html: str) -> None:
        at = 0
        while match := _TAG.search(html, at):
            self._text(html[at : match.start()])
            at = match.end()
            if not match[2]:
                continue
            tag = match[2].lower()
            if match[1]:
                self._end(tag)
            elif tag in RAW:
                close = re.compile(rf"</{re.escape(tag)}\b[^>]*>", re.I).search(html, at)
                at = close.end() if close else len(html)
            elif tag == "br":
                self._text(" ")
            elif tag in VOID:
                if tag == "hr":
                    self._flush()
            else:
                self._start(tag, match[3])
        self._text(html[at:])
        while self.open:
            self._close()
        self._flush()

    def _text(self, raw: str) -> None:
        if not raw:
            return
        text = unescape(raw) if "&" in raw else raw
        if self.open:
            self.open[-1][4].update(text.encode("utf-8", "surrogatepass"))
            if not self.open[-1][1]:
                return
        self.inline.append(text)
        self.linked += len(text) if self.open_links else 0

    def _flush(self) -> None:
        text = " ".join("".join(self.inline).split())
        linked, self.inline, self.linked = self.linked, [], 0
        if text:
            tag, _, place, *_ = self.open[-1] if self.open else ("", True, _Place())
            self.blocks.append((place, tag == "h1", text, linked))

    def _start(self, tag: str, written: str) -> None:
        attributes = _attributes(written)
        self.open_links += tag == "a"
        if tag in BLOCKS:
            self._end_open(("p",), outermost=True)
        if tag in ENDS_OPEN:
            self._end_open(ENDS_OPEN[tag])
        if tag in BLOCKS:
            self._flush()
        content, place = (self.open[-1][1], self.open[-1][2]) if self.open else (True, _Place())
        content = content and _is_content(tag, attributes, place.article > 0)
        if content and tag in BLOCKS and tag not in ("html", "body", "article", "main"):
            names = _unwanted_names(attributes) if attributes else set()
            if names or tag == "form":  # it may hold the article
                self.n_places += 1
                if tag == "form":
                    self.forms.add(self.n_places)
                elif names <= TOPICS and (place.article or place.main):
                    self.topics.add(self.n_places)
                place = place._replace(boxes=place.boxes | {self.n_places})
        kind = "article" if tag == "article" else "main" if tag == "main" or attributes.get("role") == "main" else ""
        if kind and not getattr(place, kind):
            self.n_places += 1
            self.around[self.n_places] = place.boxes
            place = place._replace(**{kind: self.n_places})
        start = blake2b(f"<{tag} {' '.join(written.split())}>".encode("utf-8", "surrogatepass"), digest_size=8)
        self.open.append((tag, content, place, len(self.blocks), start))

    def _end_open(self, tags: tuple[str, ...], outermost: bool = False) -> None:
        """Close open elements of these kinds, up to the next enclosing scope."""
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] in tags:
                while len(self.open) > i:
                    self._close()
                if outermost:
                    return
            elif self.open[i][0] in SCOPES:
                return

    def _end(self, tag: str) -> None:
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                while len(self.open) > i:
                    self._close()
                return
            if tag not in BLOCKS and self.open[i][0] in SCOPES:
                return  # a stray end of an inline element

    def _close(self) -> None:
        tag, content, place, before, digest = self.open[-1]
        if tag in BLOCKS:
            self._flush()
        self.open.pop()
        self.open_links -= tag == "a"
        value = digest.digest()
        if self.open:
            self.open[-1][4].update(value)
        # Paragraphs and headings of an article may repeat on other pages; its boxes and lists may be template.
        if content and (tag in CONTAINERS or (not (place.article or place.main) and tag in BLOCKS and tag not in ("html", "body"))):
            if len(self.blocks) > before:
                key = int.from_bytes(value, "little", signed=True)
                self.subtrees.add(key)
                if key in self.template:
                    del self.blocks[before:]

    def text(self) -> str:
        sizes: Counter[int] = Counter()
        boxes: Counter[int] = Counter()
        links: Counter[int] = Counter()
        for place, _, text, linked in self.blocks:
            for box in place.boxes:
                boxes[box] += len(text)
                links[box] += linked
            for part in (place.article, place.main):
                if part and place.boxes <= self.around[part]:
                    sizes[part] += len(text)
        # A box stays in spite of its name if it holds the longest article or main part.
        longest = [
            max(parts, key=lambda p: (sizes[p], -p))
            for parts in ({b[0].article for b in self.blocks} - {0}, {b[0].main for b in self.blocks} - {0})
            if parts
        ]
        stays = frozenset().union(*[self.around[p] for p in longest])
        # So does a part of an article that is a text of its own, and a form around most of the page.
        whole = sum(len(text) for _, _, text, _ in self.blocks)
        stays |= {b for b in self.topics if boxes[b] >= MIN_TEXT and 3 * links[b] <= boxes[b]}
        stays |= {b for b in self.forms if boxes[b] >= MIN_TEXT and 2 * boxes[b] > whole}
        blocks = [b for b in self.blocks if b[0].boxes <= stays]
        for kind in ("article", "main"):
            inside = [i for i, b in enumerate(blocks) if getattr(b[0], kind)]
            rest = sum(len(b[2]) for b in blocks if not getattr(b[0], kind))
            # One article must outweigh the rest: many cards beside a text don't make it less of a text.
            if inside and max(sizes[getattr(blocks[i][0], kind)] for i in inside) >= rest:
                if not any(blocks[i][1] for i in inside):  # its heading may stand before it
                    inside = [i for i in range(inside[0]) if blocks[i][1]][-1:] + inside
                blocks = [blocks[i] for i in inside]
                break
        return "\n\n".join(text for _, _, text, _ in blocks)


def main_text(html: str | None, template: frozenset[int] = frozenset()) -> str:
    """A page's main text: blocks in page order, parted by an empty line."""
    return _Page(html, template).text() if html else ""


def _subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows, hashes = [], []
        for row, html in enumerate(batch.column(2)):
            found = _Page(html.as_py()).subtrees
            rows += [row] * len(found)
            hashes += found
        at = pa.array(rows, pa.int64())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0).take(at), batch.column(1).take(at), pa.array(hashes, pa.int64())], ["host", "page_key", "subtree"]
        )


@F.pandas_udf(StringType())
def _main_text(html: pd.Series, template: pd.Series) -> pd.Series:
    return pd.Series(
        [main_text(h, frozenset() if t is None else frozenset(t.tolist())) for h, t in zip(html, template)], dtype=object
    )


def site_templates(pages: DataFrame, min_pages: int = MIN_PAGES) -> DataFrame:
    """``(host, page_key, template)``: for each of ``pages(host, page_key, html)``, its subtrees that recur on many pages of the host.

    Pages without any are left out. Pages of a host with the same key must be equal.
    """
    subtrees = pages.where("host IS NOT NULL AND html IS NOT NULL").select("host", "page_key", "html")
    subtrees = stored(subtrees.mapInArrow(_subtrees, "host string, page_key bigint, subtree bigint"))
    common = subtrees.groupBy("host", "subtree").agg(F.countDistinct("page_key").alias("pages")).where(F.col("pages") >= min_pages)
    found = subtrees.join(stored(common.select("host", "subtree")), ["host", "subtree"])
    return found.groupBy("host", "page_key").agg(F.collect_set("subtree").alias("template"))


def extracted(pages: DataFrame, id_col: str = "page_id") -> DataFrame:
    """Per page: id, url, main ``text`` and ``n_chars``.

    Null and empty pages give an empty text; pages without a host are cleaned by what
    their elements say alone. Repeated rows stay repeated; copies of a page count as one page of its host.
    """
    host = F.lower(F.nullif(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1), F.lit("")))
    keyed = pages.select(id_col, "url", host.alias("host"), F.xxhash64("html").alias("page_key"), "html")
    templates = stored(site_templates(keyed))
    text = F.coalesce(_main_text("html", "template"), F.lit(""))
    return (
        keyed.join(templates, ["host", "page_key"], "left")
        .select(id_col, "url", text.alias("text"))
        .withColumn("n_chars", F.char_length("text").cast("bigint"))
    )


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return extracted(read_table(spark, tables_dir, "pages", ["page_id", "url", "html"]))
