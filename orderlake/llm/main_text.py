"""Main text of web pages through wrappers inferred for each host.

A wrapper is what the pages of a host have in common: its elements, in which
siblings of one kind are a repeated group, and for each the text blocks that every
page with such an element has.  It starts as one page and is aligned with the next
ones.  A block that some page lacks or words differently is a slot and leaves the
wrapper, so a wrapper stays as small as the host's template.

Wrappers of parts of a host align like pages, so each task folds its own pages
and only wrappers are shuffled.  The main text is what a page has in its article
or main elements, or else anywhere, without what the wrapper knows as template.
"""

from __future__ import annotations

import html
import json
import re
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.tables import read_table, saved

TOKEN = re.compile(r"<!--.*?(?:-->|$)|<!\[CDATA\[.*?\]\]>|<[!?][^>]*>|<(/?)([a-zA-Z][\w:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|([^<]+|<)", re.S)
ATTRIBUTE = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
# Elements whose content is not markup.
RAW = {"script", "style", "noscript", "template", "textarea", "title", "svg", "iframe", "xmp"}
VOID = {"area", "base", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
# Elements within a line of text; all others begin a new block.
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label", "mark", "q",
          "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "br", "wbr", "img"}
# Elements that an opening tag of the same kind ends.
SIBLINGS = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
# Elements and names in class, id and role that mark what is not the article.
ASIDE = {"nav", "header", "footer", "aside", "form", "button", "select", "menu", "dialog", "head"}
NAMES = {"ad", "ads", "advert", "advertisement", "adsbygoogle", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "complementary", "contentinfo",
         "cookie", "cookies", "consent", "disqus", "footer", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "notices", "popup", "promo",
         "related", "respond", "search", "share", "sharing", "sidebar", "signup", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget"}
CONTENT = {"article", "main"}
WHOLE = CONTENT | {"html", "body"}
DIFFERENT = 3  # different pages that must share a text before it counts as template


class Element:
    """An element of one page: its label, its children and text in page order."""

    __slots__ = ("label", "children")

    def __init__(self, label: str):
        self.label, self.children = label, []


def label_of(tag: str, attributes: str) -> str:
    """Tag and the known names among its class, id and role, so that running numbers do not tell elements apart.

    Names on the page as a whole or on its article describe the layout, not what the element is.
    """
    if not attributes or tag in WHOLE:
        return tag
    names = {n for found in ATTRIBUTE.findall(attributes) for n in "".join(found).lower().split() if n in NAMES}
    return ".".join([tag, *sorted(names)])


def parse(page: str | None) -> Element:
    """The blocks of a page.  Tags that are never closed end with their parent."""
    root = Element("")
    stack, raw = [root], None
    for found in TOKEN.finditer(page or ""):
        closing, tag, attributes, text = found.groups()
        if text is not None:
            if raw is None:
                stack[-1].children.append(text)
            continue
        if tag is None:
            continue
        tag = tag.lower()
        if raw is not None:
            if closing and tag == raw:
                raw = None
        elif tag in RAW:
            if not closing and not attributes.endswith("/"):
                raw = tag
        elif tag in INLINE:
            if tag == "br":
                stack[-1].children.append(" ")
        elif closing:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].label.partition(".")[0] == tag), 0)
            if depth:
                del stack[depth:]
        else:
            if stack[-1].label.partition(".")[0] in SIBLINGS.get(tag, ()) or stack[-1].label == "p":
                stack.pop()
            new = Element(label_of(tag, attributes))
            stack[-1].children.append(new)
            if tag not in VOID:
                stack.append(new)
    return root


def pieces(element: Element) -> Iterator[str | Element]:
    """Text blocks and elements of an element in page order, without what is aside."""
    line: list[str] = []
    for child in [*element.children, None]:
        if isinstance(child, str):
            line.append(child)
            continue
        if block := " ".join(html.unescape("".join(line)).split()):
            yield block
        line = []
        if child is not None and not aside(child.label):
            yield child


def print_of(block: str) -> int:
    return zlib.crc32(block.encode("utf-8", "surrogatepass"))


def wrapper_of(page: Element) -> dict:
    """One page as a wrapper, with the prints of its blocks; siblings of one kind fold into one part."""
    prints = []

    def fold(element: Element, wrapper: dict) -> None:
        for piece in pieces(element):
            if isinstance(piece, str):
                prints.append(print_of(piece))
                wrapper["same"].append(prints[-1])
            else:
                fold(piece, wrapper["parts"].setdefault(piece.label, {"pages": whole, "same": [], "parts": {}}))

    whole: list[int] = []
    wrapper = {"pages": whole, "same": [], "parts": {}}
    fold(page, wrapper)
    whole.append(zlib.crc32(repr(prints).encode()))
    return wrapper


def align(a: dict, b: dict) -> dict:
    """The wrapper of everything that ``a`` and ``b`` match; ``pages`` tells up to ``DIFFERENT`` pages apart."""
    parts = a["parts"] | b["parts"]
    for label in a["parts"].keys() & b["parts"].keys():
        parts[label] = align(a["parts"][label], b["parts"][label])
    return {"pages": sorted({*a["pages"], *b["pages"]})[:DIFFERENT], "same": sorted({*a["same"]} & {*b["same"]}), "parts": parts}


def template_of(wrapper: dict) -> dict:
    """The parts of a wrapper with text that enough different pages share."""
    parts = {label: found for label, part in wrapper["parts"].items() if (found := template_of(part))}
    same = wrapper["same"] if len(wrapper["pages"]) >= DIFFERENT else []
    return {"same": same, "parts": parts} if same or parts else {}


def aside(label: str) -> bool:
    tag, *names = label.split(".")
    return tag in ASIDE or bool(names)


def extract(page: str | None, template: dict) -> str:
    """The text blocks of a page that are not template text, with two line ends between them."""
    everything: list[str] = []
    content: list[str] = []

    def read(element: Element, known: dict, within: bool) -> bool:
        has_content = within
        for piece in pieces(element):
            if not isinstance(piece, str):
                inside = within or piece.label in CONTENT
                has_content |= read(piece, known.get("parts", {}).get(piece.label, {}), inside)
            elif print_of(piece) not in known.get("same", ()):
                everything.append(piece)
                if within:
                    content.append(piece)
        return has_content

    return "\n\n".join(content if read(parse(page), template, False) else everything)


def infer_wrappers(pages: DataFrame, hosts_in_memory: int = 2_000, spread: int = 64) -> DataFrame:
    """``host, template``: the text that the pages of each host share, by place, as JSON."""
    schema = "host string, part int, wrapper string"

    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known: dict[str, dict] = {}
        part = 0

        def done() -> pd.DataFrame:
            return pd.DataFrame({"host": list(known), "part": part % spread, "wrapper": [json.dumps(w) for w in known.values()]}).astype(object)

        for batch in batches:
            part = part or zlib.crc32("".join(batch["host"]).encode())
            for host, page in zip(batch["host"], batch["html"]):
                new = wrapper_of(parse(page))
                known[host] = align(known[host], new) if host in known else new
                if len(known) > hosts_in_memory:
                    yield done()
                    known.clear()
        if known:
            yield done()

    def join(key: tuple, found: pd.DataFrame) -> pd.DataFrame:
        first, *rest = map(json.loads, found["wrapper"])
        for other in rest:
            first = align(first, other)
        return pd.DataFrame({"host": [key[0]], "part": [0], "wrapper": [json.dumps(first)]}).astype(object)

    def locate(wrappers: pd.Series) -> pd.Series:
        return wrappers.map(lambda w: json.dumps(template_of(json.loads(w))))

    folded = pages.select("host", "html").mapInPandas(fold, schema)
    # A host with very many pages has its wrappers joined in two steps.
    joined = folded.groupBy("host", "part").applyInPandas(join, schema).groupBy("host").applyInPandas(join, schema)
    return joined.select("host", F.pandas_udf(locate, "string")("wrapper").alias("template"))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``pages(url, html)`` with ``text``, the main text of each page; empty for null and empty pages.

    White space inside a block becomes one space, and blocks are joined by an
    empty line.  Pages without a url share one wrapper.  A column ``text`` of
    ``pages`` is replaced.
    """
    columns = [c for c in pages.columns if c != "text"]
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[a-zA-Z][\w+.-]*://([^/?#]*)", 1)), F.lit(""))
    pages = pages.withColumn("host", host) if "host" not in columns else pages.withColumn("__host", F.col("host")).withColumn("host", host)
    wrappers = saved(infer_wrappers(pages), "main_text")

    @F.pandas_udf("string")
    def text(html_: pd.Series, templates: pd.Series) -> pd.Series:
        known = {t: json.loads(t) for t in templates.unique()}
        return pd.Series([extract(h, known[t]) for h, t in zip(html_, templates)], dtype="object")

    found = pages.join(wrappers, "host").withColumn("text", text("html", "template"))
    return found.select(*(F.col("__host").alias(c) if c == "host" else F.col(c) for c in columns), "text")


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """``page_id, url, text, n_chars`` for every page."""
    pages = extract_main_text(read_table(spark, base, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
