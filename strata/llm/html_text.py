"""Main text of web pages, found by differencing against the nearest page of the same host.

Pages are paired by URL path within each host, and the text lines of both are
aligned by their longest common subsequence: what they share comes from the
site's template. The main text is the article with the most text of its own,
kept whole, or, where text outside of articles outweighs them all, that text
less the shared lines. Menus, notices and other furniture that the markup names go first.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator
from html import unescape
from itertools import chain
from os.path import commonprefix

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.session import read_table

#: Elements whose content is never main text.
FURNITURE = frozenset("head nav footer aside script style title noscript template iframe select textarea button svg menu dialog object".split())
#: Elements whose content is text up to their end tag, whatever it looks like.
RAW = frozenset("script style title textarea iframe svg".split())
#: A class, id or role that names furniture; ``has-sidebar`` or ``no-header`` do not.
NAMED = re.compile(
    r"(?:(?:site|page|global|main|top|bottom|left|right|primary|secondary|cookie|user|reader)[-_])?"
    r"(?:ads?|advert\w*|sponsor(?:ed|s)?|promo(?:tion)?s?|sidebar|nav(?:bar|igation)?|menu|breadcrumbs?|comments?|replies|cookies?|consent|notice"
    r"|banner|popup|modal|newsletter|subscribe|share|social|related|footer|header)"
    r"(?:[-_](?:area|banner|bar|block|bottom|box|container|content|inner|item|left|links?|list|menu|right|section|slot|text|top|unit|widget|wrap|wrapper|[0-9]+))*",
    re.I,
)
#: Elements that do not end a block of text.
INLINE = frozenset(
    "a abbr area b bdi bdo big br button cite code data del dfn em embed font i iframe img input ins kbd label link mark meta noscript object"
    " optgroup option q s samp script select small source span strike strong style sub sup svg template textarea time track tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that may stand in a page's head; any other one ends it.
HEAD = frozenset("base link meta noscript script style template title".split())
#: Elements that may lack an end tag, and those whose start ends them, unless a list or table lies between.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "option": {"option"}}
NESTING = frozenset("ul ol dl table select".split())
#: Elements that a paragraph around them outlasts.
ENCLOSED = frozenset("td th button noscript object template".split())

_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|<[!?][^>]*(?:>|\Z)|<[/a-zA-Z][^<>]*\Z", re.S)
_NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)


def _is_named(attributes: str, inside: int) -> bool:
    """Whether a class, id or role names furniture; ``inside`` an article a header belongs to it."""
    words = (word for found in _NAMES.findall(attributes) for word in "".join(found).split())
    return any(NAMED.fullmatch(word) and not (inside and "header" in word.lower()) for word in words)


def page_lines(html: str) -> list[tuple[int, str]]:
    """Text lines of a page in order, each with the number of its article, or 0 outside of any.

    A line is the text of one block, with character references decoded and white
    space as one space. Furniture is left out. Elements end where HTML ends
    them, so one that is never closed takes nothing else with it. An article inside furniture
    (a form around the page, a menu left open) counts if there is no other.
    """
    lines: list[tuple[int, bool, dict | None, str]] = []
    block: list[str] = []
    stack: list[tuple[str, str]] = []
    names: Counter = Counter()
    forms: list[dict] = []
    articles = article = depth = inner = outer = at = 0

    def close_block() -> None:
        line = " ".join(unescape("".join(block)).split())
        if line:
            lines.append((article, bool(article and outer), forms[0] if forms and not article else None, line))
        block.clear()

    def end(place: int) -> None:
        """Close the open elements from ``place`` on."""
        nonlocal article, depth, inner, outer
        while len(stack) > place:
            name, kind = stack.pop()
            names[name] -= 1
            if kind == "article":
                depth -= 1
                article = article if depth else 0
            elif kind == "inner":
                inner -= 1
            elif kind == "outer":
                outer -= 1
            elif kind == "form":
                forms.pop()

    def end_last(wanted: str, stop: frozenset[str] = frozenset(), inline: bool = False) -> None:
        """Close the innermost open element called ``wanted``, but none beyond a ``stop`` (or, if ``inline``, beyond a block)."""
        for place in range(len(stack) - 1, -1, -1) if names[wanted] else ():
            name = stack[place][0]
            if name == wanted:
                return end(place)
            if name in stop or inline and name != "p" and name not in INLINE:
                return None

    while at < len(html):
        found = _TOKEN.search(html, at)
        text = html[at : found.start() if found else len(html)]
        if text.strip():
            end_last("head")
        if not inner and (article or not outer):
            block.append(text)
        if not found:
            break
        at = found.end()
        name, attributes = (found[2] or "").lower(), found[3] or ""
        if not name:
            continue
        if name == "br":
            block.append(" ")
        elif name not in INLINE:
            close_block()
        if found[1]:
            end_last(name, frozenset({"table"}), name in INLINE)
            continue
        if name not in HEAD:
            end_last("head")
        if name not in INLINE:
            end_last("p", ENCLOSED)
        for ended, by in ENDED_BY.items():
            if name in by:
                end_last(ended, NESTING)
        if name in RAW and not (name == "svg" and attributes.endswith("/")):
            closing = re.compile(rf"</{name}\b[^>]*>?", re.I).search(html, at)
            at = closing.end() if closing else len(html)
            continue
        if name in VOID or name in ("html", "body", "svg"):
            continue
        kind = ""
        if name in FURNITURE or name == "header" and not article or _is_named(attributes, article):
            kind = "inner" if article else "outer"
        elif name in ("article", "main"):
            kind = "article"
            articles, article = (articles, article) if depth else (articles + 1, articles + 1)
            depth += 1
        elif name == "form":
            kind = "inner" if article else "form"
        inner += kind == "inner"
        outer += kind == "outer"
        if kind == "form":
            forms.append({"page": False})
        if name in ("article", "main", "h1"):
            for form in forms:
                form["page"] = True
        stack.append((name, kind))
        names[name] += 1
    close_block()
    free = any(a and not hidden for a, hidden, _, _ in lines)
    return [(a, line) for a, hidden, form, line in lines if not (hidden and free) and (form is None or form["page"])]


def shared_places(lines: list[str], other: list[str]) -> set[int]:
    """Places in ``lines`` of a longest common subsequence with ``other``."""
    first, least = 0, min(len(lines), len(other))
    while first < least and lines[first] == other[first]:
        first += 1
    tail = 0
    while tail < least - first and lines[-1 - tail] == other[-1 - tail]:
        tail += 1
    places = defaultdict(list)
    for j in reversed(range(first, len(other) - tail)):
        places[other[j]].append(j)
    ends: list[int] = []
    chains: list[tuple] = []
    for i in range(first, len(lines) - tail):
        for j in places.get(lines[i], ()):
            k = bisect_left(ends, j)
            ends[k : k + 1], chains[k : k + 1] = [j], [(i, chains[k - 1] if k else None)]
    shared, link = {*range(first), *range(len(lines) - tail, len(lines))}, chains[-1] if chains else None
    while link:
        shared.add(link[0])
        link = link[1]
    return shared


def own_text(page: list[tuple[int, str]], other: list[tuple[int, str]] | None, shared_weight: float = 0.05) -> str:
    """Main text of ``page``, given the nearest page with other content (both as of :func:`page_lines`).

    The article with the most text wins, where shared text counts ``shared_weight``,
    and keeps all its lines. Text outside of articles competes with them only if there is a page
    to compare with, and loses its shared lines.
    """
    shared = shared_places([x for _, x in page], [x for _, x in other]) if other else set()
    sizes: dict[int, float] = defaultdict(float)
    for i, (article, line) in enumerate(page):
        sizes[article] += len(line) * (shared_weight if i in shared else 1)
    if not other and len(sizes) > 1:
        sizes.pop(0, None)
    main = max(sizes, key=lambda a: (sizes[a], a > 0, -a), default=0)
    return "\n".join(x for i, (a, x) in enumerate(page) if a == main and (a or i not in shared))


def _difference(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Main texts of pages that come in order of host and path.

    Pages in a row with equal lines are held as one, so each is compared with content other than its own.
    """

    def runs() -> Iterator[tuple[str, list, list]]:
        """Host, lines and ``(page_id, url, path)`` of pages in a row that have equal lines."""
        host, lines, pages = None, [], []
        for batch in batches:
            for page in batch.itertuples(index=False):
                parsed = page_lines(page.html or "")
                if pages and (page.host != host or parsed != lines):
                    yield host, lines, pages
                    pages = []
                host, lines = page.host, parsed
                pages.append((page.page_id, page.url, page.path))
        if pages:
            yield host, lines, pages

    def texts() -> Iterator[tuple]:
        before = run = None
        for after in chain(runs(), [None]):
            if run is not None:
                near = [r for r in (before, after) if r is not None and r[0] == run[0] and r[1]]
                made: dict[int, str] = {}
                for page_id, url, path in run[2]:
                    side = max(range(len(near)), key=lambda s: len(commonprefix([path, near[s][2][-1 if near[s] is before else 0][2]])), default=-1)
                    if side not in made:
                        made[side] = own_text(run[1], near[side][1] if near else None)
                    yield page_id, url, made[side]
            before, run = run, after

    rows, size = [], 0
    for row in texts():
        rows.append(row)
        size += len(row[2])
        if size > 4 << 20 or len(rows) == 10_000:
            yield pd.DataFrame(rows, columns=["page_id", "url", "text"])
            rows, size = [], 0
    if rows:
        yield pd.DataFrame(rows, columns=["page_id", "url", "text"])


def main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` of every row of ``pages`` (``page_id, url, html``).

    Lines are joined by a line feed. A null, empty or textless page has an empty text.
    A page without a URL, or alone on its host, is compared with none: it keeps its largest
    article, or all its lines if it has none. Copies are compared with the nearest page that differs,
    and repeated rows give repeated rows. Neighbours are found by sorting, so a host of any size is
    spread over tasks; a page at the edge of a task has the neighbour on its other side.
    """
    kinds = pages.select("page_id", "url").schema
    ids = f"page_id {kinds['page_id'].dataType.simpleString()}, url {kinds['url'].dataType.simpleString()}"
    host = F.coalesce(F.lower(F.nullif(F.regexp_extract("url", r"^[a-zA-Z]+://([^/?#]*)", 1), F.lit(""))), F.concat(F.lit("no host "), F.col("page_id").cast("string")), F.lit(""))
    path = F.coalesce(F.regexp_extract("url", r"^[a-zA-Z]+://[^/?#]*([^?#]*)", 1), F.lit(""))
    order = ["host", "path", "page_id"]
    placed = pages.select("page_id", "url", "html", host.alias("host"), path.alias("path"))
    return placed.repartitionByRange(*order).sortWithinPartitions(*order).mapInPandas(_difference, f"{ids}, text string")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page of ``pages``: ``page_id, url, text, n_chars``."""
    return main_text(read_table(spark, root, "pages")).withColumn("n_chars", F.length("text").cast("bigint"))
