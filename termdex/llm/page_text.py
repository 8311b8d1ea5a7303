"""Main text of web pages, by differencing pages that lie next to each other on a host.

Pages of one site come from one template.  Each page is compared with the
page of its host whose URL path is nearest, copies of itself aside; what both have in the same order is
the template's, and is deleted.

Menus, adverts and footers change from page to page, so comparing their words
would miss them.  A page part whose markup declares it to be such furniture is
therefore one line of its own, which is the same on all pages.  On the other
hand, sentences inside a declared article are the author's, also when the next
page quotes them; a check after the comparison restores them.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_left

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(script|style|noscript|template|iframe|svg|textarea|select|title)\b(?:"[^"]*"|'[^']*'|[^'">])*>.*?(?:</\1\s*>|\Z)"""
    r"""|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^'">])*)>|<[!?][^>]*>""",
    re.S | re.I,
)
FURNITURE = {"nav", "aside", "footer", "form", "dialog", "menu", "button", "head"}
# A header inside an article holds its heading; elsewhere it is the site's.
HEADER = "header"
NAMES = (
    r"(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|popup|modal|newsletter|subscribe|share|social|related"
    r"|recommend\w*|breadcrumbs?|pagination|pager|menu|navbar|navigation|nav|sidebar|side-bar|comments?|footer|complementary"
    r"|contentinfo|disqus|replies)"
)
FURNITURE_NAMES = re.compile(rf"""\b(?:class|id|role)\s*=\s*["']?[^"'>]*(?<![a-z]){NAMES}(?![a-z])""", re.I)
# Inside an article only whole names count: a chapter may well be called "related-work".
WHOLE_NAMES = re.compile(rf"""\b(?:class|id|role)\s*=\s*(?:"(?:[^">]*\s)?|'(?:[^'>]*\s)?)?{NAMES}(?=["'\s>/]|\Z)""", re.I)
MAIN = {"article", "main"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img",
    "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt",
    "u", "var", "wbr",
}


def _holds_main(source: str, name: str, start: int, mains: list[int]) -> bool:
    """Whether the element ``name`` whose content starts at ``start`` holds all that the page declares as its main part."""
    if not mains or mains[0] < start:
        return False
    depth = 1
    for mark in MARKUP.finditer(source, start):
        if (mark[3] or "").lower() == name:
            depth += -1 if mark[2] else 1
            if depth == 0:
                return mark.start() > mains[-1]
    return True


def page_lines(source: str) -> list[tuple[str, str, bool]]:
    """Lines of a page: ``(what to compare, text, in a declared article)``.

    A part of the template is one line with no text.
    """
    lines: list[tuple[str, str, bool]] = []
    words: list[str] = []
    # Open elements that matter: (name, whether it is furniture).
    stack: list[tuple[str, bool]] = []
    furniture = articles = at = 0
    mains = [m.start() for m in MARKUP.finditer(source) if not m[2] and (m[3] or "").lower() in MAIN]

    def end_line() -> None:
        text = " ".join(html.unescape("".join(words)).split()) if words else ""
        words.clear()
        if text:
            lines.append((text, text, articles > 0))

    for mark in MARKUP.finditer(source):
        if not furniture and mark.start() > at:
            words.append(source[at : mark.start()])
        at = mark.end()
        name = (mark[3] or "").lower()
        if not name:
            continue
        if name not in INLINE:
            end_line()
        if mark[2]:
            # An end tag also closes what was left open inside its element.
            for k in range(len(stack) - 1, -1, -1):
                if stack[k][0] == name:
                    for _, is_furniture in stack[k:]:
                        furniture, articles = furniture - is_furniture, articles - (not is_furniture)
                    del stack[k:]
                    break
            continue
        if name in VOID or mark[4].endswith("/"):
            continue
        is_furniture = (
            name in FURNITURE or name == HEADER and not articles
            or name not in MAIN and name not in ("body", "html")
            and (WHOLE_NAMES if articles else FURNITURE_NAMES).search(mark[4]) is not None
        )
        # A form or a styled frame around the whole page isn't furniture.
        if is_furniture and not furniture and (name == "form" or name not in FURNITURE) and _holds_main(source, name, at, mains):
            is_furniture = False
        if is_furniture:
            end_line()
            if not furniture:
                lines.append((f"<{name}>", "", False))
            furniture += 1
            stack.append((name, True))
        elif name in MAIN and not furniture:
            articles += 1
            stack.append((name, False))
        elif furniture and any(s[0] == name for s in stack):
            # Nested elements of the same name: each end tag must close its own.
            furniture += 1
            stack.append((name, True))
    if not furniture:
        words.append(source[at:])
    end_line()
    return lines


def common_lines(page: list[str], other: list[str]) -> set[int]:
    """Indexes in ``page`` of a longest common subsequence with ``other``."""
    places: dict[str, list[int]] = {}
    for k, line in enumerate(other):
        places.setdefault(line, []).append(k)
    # Lowest end in ``other`` of a common subsequence of each length, and its last link.
    ends: list[int] = []
    links: list[tuple] = []
    for i, line in enumerate(page):
        for k in reversed(places.get(line, ())):
            at = bisect_left(ends, k)
            link = (i, links[at - 1] if at else None)
            if at == len(ends):
                ends.append(k)
                links.append(link)
            elif k < ends[at]:
                ends[at], links[at] = k, link
    found, link = set(), links[-1] if links else None
    while link:
        found.add(link[0])
        link = link[1]
    return found


def main_text(lines: list[tuple[str, str, bool]], neighbour: list[tuple[str, str, bool]]) -> str:
    """Text of a page without the lines it shares with its neighbour.

    On a page that declares an article, that is its text: shared lines in it
    are restored, and unshared ones around it left out.
    """
    shared = common_lines([x[0] for x in lines], [x[0] for x in neighbour])
    declared = any(x[2] for x in lines)
    return " ".join(text for k, (_, text, inside) in enumerate(lines) if text and (inside if declared else k not in shared))


def _nearness(path: str, other: str) -> int:
    n = 0
    for a, b in zip(path, other):
        if a != b:
            break
        n += 1
    return n


def _rows(batches):
    """Pages sorted by host and path, each compared with the nearer of the different pages before and after it."""

    def groups():
        """Neighbouring pages with the same lines: (host, path, lines, [(page_id, url)])."""
        group = None
        for batch in batches:
            for page_id, url, host, path, source in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                lines = page_lines(source or "")
                if group and group[0] == host and group[2] == lines:
                    group[3].append((page_id, url))
                else:
                    if group:
                        yield group
                    group = host, path, lines, [(page_id, url)]
        if group:
            yield group
        yield None

    def result(rows):
        ids, urls, texts = zip(*rows, strict=True)
        return pa.record_batch({"page_id": pa.array(ids), "url": pa.array(urls, pa.string()), "text": pa.array(texts, pa.string())})

    before = page = None
    done, size = [], 0
    for after in groups():
        if page:
            near = [p for p in (before, after) if p and p[0] == page[0]]
            neighbour = max(near, key=lambda p: _nearness(page[1], p[1]))[2] if near else []
            text = main_text(page[2], neighbour)
            for page_id, url in page[3]:
                done.append((page_id, url, text))
                size += len(text)
                if size > 4_000_000 or len(done) >= 5000:
                    yield result(done)
                    done, size = [], 0
        before, page = page, after
    if done:
        yield result(done)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text)`` of every row of ``pages (page_id, url, html)``.

    Blocks of the text are joined by one space, as is white space inside them.
    A page without main text, or without source, has an empty text.  Pages are
    dealt out in ranges of host and path, so a host of any size is spread over
    many tasks; a page at the edge of a range has one neighbour only.  Pages
    without a URL count as one host.  Other columns are ignored.
    """
    id_type = pages.schema["page_id"].dataType.simpleString()
    address = F.regexp_extract(F.lower(F.coalesce("url", F.lit(""))), r"^(?:[a-z][a-z0-9+.-]*:)?(?://)?([^/?#]*)([^?#]*)", 0)
    parts = r"^(?:[a-z][a-z0-9+.-]*:)?(?://)?([^/?#]*)([^?#]*)"
    keyed = pages.select(
        "page_id", "url", F.regexp_extract(address, parts, 1).alias("host"), F.regexp_extract(address, parts, 2).alias("path"), "html"
    )
    order = ("host", "path", "page_id")
    return keyed.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_rows, f"page_id {id_type}, url string, text string")
