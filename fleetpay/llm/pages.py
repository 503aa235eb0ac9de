"""Main text of web pages, from the structure of their markup.

The article is what stands inside ``article`` elements (else ``main``, else the
body) and outside menus, headers, footers, sidebars, notices, adverts, forms,
scripts and comments, which are known by element, role or class.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame

_RAW = "script|style|noscript|template|iframe|svg|textarea|select"
_TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({_RAW})\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][^\s/>]*)((?:[^<>"']|"[^"]*"|'[^']*')*+)(?:>|(?=<)|\Z)|<[!?][^>]*>""", re.I | re.S)
_ATTRIBUTE = re.compile(r"""\b(class|id|role|hidden|aria-hidden)\b(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""", re.I)

ASIDE_ELEMENTS = frozenset("head title nav header footer aside form menu dialog button".split())
ASIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies disqus footer header menu modal nav navbar navigation newsletter notice popup promo "
    "related search share sharing sidebar social sponsored subscribe toolbar".split())
COMMENT_NAMES = frozenset("comment comments".split())
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub "
    "sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# An element of these kinds ends where the next of its kind begins.
SELF_CLOSING = frozenset("dd dt li option p td th tr".split())
BODY, MAIN, ARTICLE = range(3)


def _is_aside(tag: str, attributes: str) -> bool:
    if tag in ASIDE_ELEMENTS:
        return True
    if tag in ("html", "body", "main") or not attributes:
        return False
    for name, *value in _ATTRIBUTE.findall(attributes):
        value, name = "".join(value).lower(), name.lower()
        if name == "hidden" or name == "aria-hidden" and value == "true":
            return True
        if not (COMMENT_NAMES if tag == "article" else ASIDE_NAMES).isdisjoint(value.split()):
            return True
    return False


def main_text(page: str | None) -> str:
    """The article of one page as a single line."""
    page = page or ""
    found: dict[int, list[str]] = {BODY: [], MAIN: [], ARTICLE: []}
    # Open elements: the name, the region inside, and whether it is aside.
    open_ = [("", BODY, False)]
    at = 0
    for m in _TOKEN.finditer(page):
        _, region, aside = open_[-1]
        if not aside and m.start() > at:
            found[region].append(html.unescape(page[at:m.start()]))
        at = m.end()
        tag = (m[3] or "").lower()
        if tag not in INLINE:
            found[region].append(" ")
        if not tag or tag in VOID:
            continue
        if m[2]:
            depth = next((k for k in range(len(open_) - 1, 0, -1) if open_[k][0] == tag), 0)
            if depth:
                del open_[depth:]
            continue
        if tag in SELF_CLOSING and open_[-1][0] == tag:
            open_.pop()
            _, region, aside = open_[-1]
        region = ARTICLE if tag == "article" else max(region, MAIN) if tag == "main" else region
        open_.append((tag, region, aside or _is_aside(tag, m[4])))
    if not open_[-1][2]:
        found[open_[-1][1]].append(html.unescape(page[at:]))
    texts = (" ".join("".join(found[region]).split()) for region in (ARTICLE, MAIN, BODY))
    return next((t for t in texts if t), "")


def extract(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for every row of ``pages``: the article
    as one line, with character references decoded and white space made
    single, and its length in code points.

    Null and empty pages, and pages without an article, give an empty text.
    Repeated rows give repeated results; null ids and addresses stay null;
    columns other than ``page_id``, ``url`` and ``html`` are ignored.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [main_text(page) for page in batch["html"]]
            yield pd.DataFrame({"page_id": batch["page_id"], "url": batch["url"], "text": texts, "n_chars": [len(t) for t in texts]})

    return pages.select("page_id", "url", "html").mapInPandas(run, "page_id bigint, url string, text string, n_chars bigint")
