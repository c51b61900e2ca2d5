"""Main text of web pages, by comparing each page with its nearest neighbour.

Pages of one site share their menus, notices and footers. Every page is paired
with the page whose URL path is closest to its own on the same host, the text
lines of the two are aligned by their longest common subsequence, and lines that
both have are deleted. The markup corrects what a comparison cannot know: menus,
adverts or comments go though no other page has them, and where an article element
outweighs the text around it, the articles' lines are the main text as they stand.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from itertools import chain, groupby
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from threadlens.llm.neighbours import with_neighbours

# Elements whose content is no markup; without an end tag they go on to the end of the page.
_RAW = "script|style|noscript|textarea|title|iframe"
# A quote opens a value only after "=", and only if the page has its counterpart. Nothing here is
# ever tried a second way, so the time for a page grows with its length.
_ATTRIBUTES = r"(?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')?+){0,999}+"
_TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?P<raw>{_RAW})\b{_ATTRIBUTES}(?<!/)>.*?(?:</(?P=raw)\s*>|\Z)"
    rf"|<(?P<close>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<rest>{_ATTRIBUTES})>|<[!?/a-zA-Z][^>]*+>|(?P<text>[^<]++|<)",
    re.S | re.I)
_VOID = set("area base br col embed hr img input link meta source track wbr".split())
_INLINE = set("a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp small span strike "
              "strong sub sup time tt u var wbr img".split())
_UNSEEN_TAGS = set("select svg object template".split())
_ASIDE_TAGS = set("nav footer aside form button dialog menu".split())
_ASIDE_ROLES = set("navigation banner contentinfo complementary search form dialog alert alertdialog menu".split())
# Words that name a part of a page which is not its article. A class or id such as comment-list
# names one if its other words only say which or where; social-history does not.
_ASIDE_NAMES = set("ad ads advert adverts advertisement banner sponsor sponsored promo promotion cookie cookies consent "
                   "gdpr notice popup modal overlay newsletter subscribe signup login search sidebar nav navbar "
                   "navigation menu breadcrumb breadcrumbs footer masthead comment comments disqus respond reply "
                   "replies share sharing social related recommended widget pagination pager alert topbar toolbar "
                   "copyright commentlist".split())
_WHICH = set("site page global main primary secondary top bottom left right upper lower inner outer header head bar box "
             "block panel section area list item items links link button buttons icon icons wrapper wrap container content "
             "post posts article articles story stories form title heading text body row col column columns group slot unit "
             "mobile desktop sticky fixed the".split())
_TITLE_NAMES = set("article entry post story page content".split())  # whose headers are titles
# Names such as has-sidebar or with-banner speak of what stands beside or inside the element.
_BESIDE = re.compile(r"\b(?:has|with|without|no)[-_]+[\w-]+", re.I)
_NAMED = re.compile(r"\b(class|id|role|itemprop)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s\"'>]+)", re.I)
_HIDDEN = re.compile(r"^(?:[^\"']|\"[^\"]*\"|'[^']*')*?\shidden(?=[\s=/]|$)|display\s*:\s*none", re.I)
_NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Articles have numbers of their own: above MAIN within a main element, below TEXT elsewhere.
TEXT, ASIDE, MAIN = 0, 1, 2
_UNSEEN = -1 << 30  # not shown on the page


def _in_article(part: int) -> bool:
    return part < TEXT or part > MAIN


def _names(names: str, parts: set[str]) -> bool:
    """Whether one of some classes or ids names one of ``parts``."""
    for name in names.split():
        words = {w.lower() for w in _NAME_WORDS.findall(name)}
        if words & parts and words <= parts | _ASIDE_NAMES | _WHICH:
            return True
    return False


def _part(tag: str, attributes: str, inside: int, articles: int) -> int:
    """Which part of the page an element opens, given the one around it and how many articles came before."""
    if inside == _UNSEEN or tag in _UNSEEN_TAGS:
        return _UNSEEN
    if inside == ASIDE or tag in ("html", "body"):
        return inside
    names = {k.lower(): v.strip("\"'") for k, v in _NAMED.findall(attributes)} if "=" in attributes else {}
    article = tag == "article" or names.get("itemprop") == "articleBody"
    if article or tag == "main" or names.get("role") == "main":
        if _names(names.get("class", ""), {"comment", "comments", "reply", "related"}):
            return ASIDE
        if _in_article(inside):
            return inside
        if not article:
            return MAIN
        return MAIN + 1 + articles if inside == MAIN else TEXT - 1 - articles
    named = _BESIDE.sub(" ", f"{names.get('class', '')} {names.get('id', '')}")
    header = tag == "header" or any(_names(n, {"header"}) and not _TITLE_NAMES & set(map(str.lower, _NAME_WORDS.findall(n)))
                                    for n in named.split())
    if (tag in _ASIDE_TAGS or header and inside == TEXT or names.get("role", "").lower() in _ASIDE_ROLES
            or _names(named, _ASIDE_NAMES) or "hidden" in named.split() or _HIDDEN.search(attributes)):
        return ASIDE
    return inside


def page_lines(page: str | None) -> list[tuple[str, int]]:
    """The visible lines of a page in order, each with the part it stands in.

    A line is a block's text with character references decoded and white space
    turned into single spaces. Unclosed and unmatched tags are tolerated. As in browsers, a
    quoted value goes on to the next such quote; if there is none, the tag ends at the next ``>``.
    """
    lines, text, open_, part, articles = [], [], [], TEXT, 0

    def flush() -> None:
        line = " ".join(html.unescape("".join(text)).split())
        if line and part != _UNSEEN:
            lines.append((line, part))
        text.clear()

    for token in _TOKEN.finditer(f"{page or ''}</>"):  # what ends an unfinished tag
        if token["text"]:
            text.append(token["text"])
            continue
        tag = (token["tag"] or "").lower()
        if not tag or tag in _INLINE and "=" not in token["rest"] and not token["close"]:
            continue
        if token["close"]:
            if any(t == tag for t, _ in open_):
                if tag not in _INLINE:
                    flush()
                while open_.pop()[0] != tag:
                    pass
                after = open_[-1][1] if open_ else TEXT
                if after != part:
                    flush()
                part = after
            elif tag not in _INLINE:
                flush()
            continue
        if tag not in _INLINE and tag not in _UNSEEN_TAGS:
            flush()
            if open_ and open_[-1][0] == "p" and tag not in _VOID:
                open_.pop()
                part = open_[-1][1] if open_ else TEXT
        if tag not in _VOID and not token["rest"].endswith("/"):
            inner = _part(tag, token["rest"], part, articles)
            if inner != part:
                flush()
                articles += inner != _UNSEEN and _in_article(inner)
            open_.append((tag, inner))
            part = inner
    flush()
    return lines


def common_lines(a: list[str], b: list[str]) -> set[int]:
    """Positions in ``a`` of a longest common subsequence of the lines of ``a`` and ``b``."""
    shared = set(a) & set(b)
    rows = [n for n, line in enumerate(a) if line in shared]
    columns = [line for line in b if line in shared]
    where: dict[str, int] = {}
    for n, line in enumerate(columns):
        where[line] = where.get(line, 0) | 1 << n
    # one bit for each line of b; a cleared bit marks where the subsequence grows
    full = (1 << len(columns)) - 1
    steps = [full]
    for n in rows:
        hit = steps[-1] & where[a[n]]
        steps.append(((steps[-1] + hit) | (steps[-1] - hit)) & full)
    found, row, column = set(), len(rows), len(columns)
    while row and column:
        if steps[row] >> (column - 1) & 1:
            column -= 1
        elif not steps[row - 1] >> (column - 1) & 1:
            row -= 1
        else:
            row, column = row - 1, column - 1
            found.add(rows[row])
    return found


def main_text(lines: list[str], parts: list[int], neighbour: list[str]) -> str:
    """A page's main text, given the lines of the page nearest to it.

    Lines that both pages have are deleted. If the pages are copies of each other,
    sharing over half of a page's text and of its articles, the comparison says
    nothing and deletes nothing. Text outside a main element counts only if it is
    longer than the element and the other page lacks it. If what then remains
    outside the articles is no longer than the largest of them, the articles are
    the main text, shared lines included; otherwise they are cards beside it.
    """
    shared = common_lines(lines, neighbour)

    def size(places) -> int:
        return sum(len(lines[n]) for n in places)

    own = [n for n, part in enumerate(parts) if part != ASIDE]
    main = [n for n in own if parts[n] >= MAIN]
    if main and size(n for n in own if parts[n] < MAIN and n not in shared) <= size(main):
        own = main
    articles = [n for n in own if _in_article(parts[n])]
    kept = [n for n in own if n not in shared]
    if 2 * size(kept) < size(own) and 2 * size(n for n in articles if n not in shared) <= size(articles):
        kept = own
    weights = Counter()
    for n in kept:
        weights[parts[n] if _in_article(parts[n]) else TEXT] += len(lines[n])
    if articles and weights.pop(TEXT, 0) <= max(weights.values(), default=0):
        kept = articles
    return " ".join(lines[n] for n in kept)


def extract_pages(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``(id_col, url_col, text)`` with the main text of every page.

    The nearest page is the one before or after in the order of host, path and id
    that shares the longer start of the path; a host's only page is compared with
    nothing. Pages without text, null ones included, give an empty text. A null
    URL counts as a host of its own. Repeated rows give as many results.
    """
    url = F.coalesce(F.col(url_col), F.lit(""))
    placed = pages.select(
        F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"),
        F.regexp_extract(url, r"^\w+://([^/?#]*)", 1).alias("host"),
        F.regexp_extract(url, r"^\w+://[^/?#]*([^?#]*)", 1).alias("path"))
    id_type = pages.schema[id_col].dataType
    order = ["host", "path", "id"]
    cut = with_neighbours(placed, order)

    def lines_of(batches):
        for batch in batches:
            for part in (batch.slice(at, 256) for at in range(0, batch.num_rows, 256)):
                found = [page_lines(page) for page in part.column("html").to_pylist()]
                yield pa.record_batch(
                    [part.column(c) for c in ("id", "url", "host", "path", "_range", "_guest")]
                    + [pa.array([[t for t, _ in f] for f in found], pa.list_(pa.string())),
                       pa.array([[p for _, p in f] for f in found], pa.list_(pa.int32()))],
                    ["id", "url", "host", "path", "_range", "_guest", "lines", "parts"])

    def compared(batches):
        """Pages of a range in order; each waits for the page after it."""
        names = ("id", "url", "host", "path", "_range", "_guest", "lines", "parts")
        rows = (dict(zip(names, r)) for b in batches for r in zip(*(b.column(n).to_pylist() for n in names)))
        done = []
        for _, ranged in groupby(rows, lambda r: r["_range"]):
            before, page = None, None
            for after in chain(ranged, [None]):
                if page is not None and page["_guest"] == 0:
                    near = _nearest(page, before, after)
                    done.append((page["id"], page["url"], main_text(page["lines"], page["parts"], near)))
                    if len(done) == 500:
                        yield _texts(done, id_type)
                        done = []
                before, page = page, after
        if done:
            yield _texts(done, id_type)

    lined = cut.mapInArrow(lines_of, f"id {id_type.simpleString()}, url string, host string, path string, "
                                     "_range int, _guest int, lines array<string>, parts array<int>")
    parts = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (lined.repartitionById(parts, F.col("_range") % parts).sortWithinPartitions("_range", "_guest", *order)
            .mapInArrow(compared, f"id {id_type.simpleString()}, url string, text string")
            .withColumnsRenamed({"id": id_col, "url": url_col}))


def _nearest(page: dict, *others: dict | None) -> list[str]:
    """Lines of the neighbour on the same host with the longest common start of the path."""
    same = [o for o in others if o is not None and o["host"] == page["host"]]
    return max(same, key=lambda o: len(commonprefix([o["path"], page["path"]])))["lines"] if same else []


def _texts(rows: list[tuple], id_type) -> pa.RecordBatch:
    ids, urls, texts = zip(*rows)
    return pa.record_batch([pa.array(ids, to_arrow_type(id_type)), pa.array(urls, pa.string()),
                            pa.array(texts, pa.string())], ["id", "url", "text"])
