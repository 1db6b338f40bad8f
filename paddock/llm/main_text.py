"""Main text of web pages by differencing pages that are neighbours in their site.

Pages of one template repeat its menus and notices. Pages are put in order of
host and URL path, each is aligned with its neighbours by the longest common
subsequence of their text lines, and lines that both have are template. Copies of
a page are no neighbours: each is compared with the nearest different page. Lines
inside elements that name their purpose need no guess: what an article element
holds is kept even if another page repeats it, and navigation, forms, adverts
or comments are dropped even if they are unique. All others, in a main element
and around articles too, are kept if no neighbour has them.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterable, Iterator
from html import unescape

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.batches import text_slices

TOKENS = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<end>/?)(?P<name>[a-zA-Z][^\s/>]*)"
    r"(?P<rest>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)",
    re.S,
)
#: Elements whose content is no text of the page.
RAW = {"script", "style", "noscript", "template", "textarea", "title", "iframe", "svg", "head"}
#: Elements that stand around the article.
CHROME = {"nav", "header", "footer", "aside", "button", "select", "dialog", "menu"}
MAIN = {"article", "main"}
#: Words in class, id or role that say that a part is no article text.
PURPOSE = re.compile(
    r"ads?|advert[a-z]*|banner|promo[a-z]*|sponsor[a-z]*|cookies?|consent|notices?|comments?|sidebar"
    r"|menu|nav[a-z]*|breadcrumbs?|footer|header|share|sharing|social|related|newsletter|popup|modal"
)
#: Words that only say what kind of box it is or where it stands; any other word makes the name one of content.
BOX = re.compile(
    r"site|global|box|block|bar|slot|unit|container|wrapper|wrap|inner|outer|area|section|widget|panel|list|items?"
    r"|body|form|posts|articles|stories|links|buttons|icons|signup|subscribe|thread|reply|left|right|top|bottom|[0-9]+"
)
WORDS_OF_NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|[0-9]+|[^\W\d_]+")
ATTRIBUTE = re.compile(
    r"(?<![\w-])(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I
)
#: Elements whose id is often made from a title, so that it says nothing about their purpose.
TITLED = {"h1", "h2", "h3", "h4", "h5", "h6", "section", "p", "li", "dt", "a", "span"}
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img",
    "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strong", "sub", "sup", "time",
    "tt", "u", "var", "wbr",
}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
PAGE, ARTICLE, DROPPED = 0, 1, 2
#: Until the whole page is known: in a form, in a part marked by a name, in an article inside of one.
FORM, WRAPPED, INNER = 3, 4, 5
MAIN_PART = 6
#: Share of a page's text from which on it counts as a copy of the page that has it, too.
COPIED = 0.8
#: Different pages that a task remembers, to find one that a copy of the last can be compared with.
KEPT_PAGES = 4
#: Slices of the order of pages for each shuffle partition, and sampled pages for each slice.
SLICES = 4
SAMPLED = 20


def _purposes(name: str) -> set[str]:
    """The words of a name that mark a part, if all others only describe a box."""
    words = {word.lower() for word in WORDS_OF_NAME.findall(name)}
    purposes = {word for word in words if PURPOSE.fullmatch(word)}
    return purposes if all(BOX.fullmatch(word) for word in words - purposes) else set()


def _marked(name: str, rest: str, at: int) -> bool:
    """Whether the attributes of an element mark it as no article text."""
    if name in {"html", "body"} | MAIN:
        return False
    for attribute, *values in ATTRIBUTE.findall(rest):
        if attribute.lower() == "id" and name in TITLED:
            continue
        for word in "".join(values).split():
            # An article's own header has its title.
            own = {"header"} if at in (ARTICLE, INNER, MAIN_PART) else set()
            if _purposes(word) - own:
                return True
    return False


def _inside(name: str, rest: str, at: int) -> int:
    """Where the content of an element stands if the element itself stands at ``at``."""
    if at == DROPPED:
        return at
    if name in MAIN:
        if at in (ARTICLE, INNER):
            return at
        return MAIN_PART if name == "main" else INNER if at == WRAPPED else ARTICLE
    if name in CHROME and not (name == "header" and at in (ARTICLE, INNER, MAIN_PART)):
        return DROPPED
    if at == WRAPPED:
        return at
    if _marked(name, rest, at):
        return WRAPPED
    if name == "form":
        return FORM if at in (PAGE, FORM, MAIN_PART) else DROPPED
    return at


def _settled(lines: list[tuple[str, int]]) -> list[tuple[str, int]]:
    """Lines in forms and marked parts, once the whole page is known.

    A form with more text than the rest of the page is wrapped around the page.
    An article in a marked part is the page's own if there is none elsewhere;
    otherwise it is a comment or a teaser.
    """
    size = lambda place: sum(len(line) for line, at in lines if at == place)
    settled = {
        FORM: PAGE if size(FORM) > size(PAGE) + size(MAIN_PART) + size(ARTICLE) else DROPPED,
        WRAPPED: DROPPED, INNER: DROPPED if size(ARTICLE) or size(MAIN_PART) else ARTICLE,
    }
    return [(line, settled.get(at, at)) for line, at in lines]


def page_lines(html: str) -> list[tuple[str, int]]:
    """Text lines of a page, each with where it stands: article, main or dropped part, or elsewhere."""
    lines: list[tuple[str, int]] = []
    parts: list[str] = []
    stack: list[tuple[str, int]] = []
    at = position = 0

    def close() -> None:
        line = " ".join(unescape("".join(parts)).split())
        parts.clear()
        if line:
            lines.append((line, at))

    for token in TOKENS.finditer(html):
        if token.start() < position:
            continue  # inside raw text
        parts.append(html[position : token.start()])
        position = token.end()
        name = (token["name"] or "").lower()
        if not name:
            continue
        if name not in INLINE:
            close()
        if token["end"]:
            for depth in range(len(stack) - 1, -1, -1):
                if stack[depth][0] == name:
                    if stack[depth][1] != at:
                        close()
                    at = stack[depth][1]
                    del stack[depth:]
                    break
        elif name in RAW:
            closing = re.compile(rf"</{name}\b[^>]*(?:>|\Z)", re.I).search(html, position)
            position = closing.end() if closing else len(html)
        elif name not in VOID and not token["rest"].endswith("/"):
            inside = _inside(name, token["rest"], at)
            if inside != at:
                close()
            if name not in {"p", "li", "b", "i"} or inside != at:
                stack.append((name, at))
            at = inside
    parts.append(html[position:])
    close()
    return _settled(lines)


def shared_lines(left: list[str], right: list[str]) -> tuple[set[int], set[int]]:
    """Places of a longest common subsequence in both lists of lines.

    Places where lines are equal are chained by strictly increasing place
    (patience sorting), in time near the number of such places.
    """
    places = defaultdict(list)
    for j, line in enumerate(right):
        places[line].append(j)
    tails: list[int] = []
    links: list[tuple[int, int, object]] = []
    for i, line in enumerate(left):
        for j in reversed(places.get(line, ())):
            k = bisect_left(tails, j)
            link = (i, j, links[k - 1] if k else None)
            if k == len(tails):
                tails.append(j)
                links.append(link)
            else:
                tails[k], links[k] = j, link
    ours, theirs = set(), set()
    link = links[-1] if links else None
    while link:
        ours.add(link[0])
        theirs.add(link[1])
        link = link[2]
    return ours, theirs


class Page:
    """A page with its lines, those that its neighbours share and whether it met a different one."""

    def __init__(self, row: dict | None, html: str):
        self.row, self.lines = row, page_lines(html)
        self.doubt = [i for i, (_, at) in enumerate(self.lines) if at in (PAGE, MAIN_PART)]
        self.size = sum(len(line) for line, at in self.lines if at != DROPPED)
        self.shared: set[int] = set()
        self.compared = False

    def text(self) -> str:
        """Lines of articles and those that no neighbour has; without a neighbour, markup decides."""
        kept = set(self.doubt) - self.shared
        if not self.compared and any(at in (ARTICLE, MAIN_PART) for _, at in self.lines):
            kept = {i for i in kept if self.lines[i][1] == MAIN_PART}
        return "\n".join(x for i, (x, at) in enumerate(self.lines) if at == ARTICLE or i in kept)


def compare(a: Page, b: Page) -> bool:
    """Notes the lines that two pages share, unless one is nearly all in the other.

    Such pages are copies, and what they share is their text, not their template.
    """
    if not (a.doubt or b.doubt):
        return True
    if a.lines == b.lines:
        return False
    ours, theirs = shared_lines([line for line, _ in a.lines], [line for line, _ in b.lines])
    for page, places in ((a, ours), (b, theirs)):
        common = sum(len(page.lines[i][0]) for i in places if page.lines[i][1] != DROPPED)
        if page.size and common >= COPIED * page.size:
            return False
    for i, j in zip(sorted(ours), sorted(theirs)):
        if ARTICLE not in (a.lines[i][1], b.lines[j][1]):
            a.shared.add(i)
            b.shared.add(j)
    a.compared = b.compared = True
    return True


def _difference(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pages in order of slice, host and path: each is compared with the nearest different ones around it.

    Guests of a slice are there to be compared with and do not come out.
    """
    site = None
    before: list[Page] = []  # the last pages that differ from each other
    waiting: list[Page] = []  # pages since the last of them, and it
    for rows in text_slices(batches, "html"):
        done = []
        columns = ("row", "guest", "slice", "host", "html")
        for row, guest, number, host, html in zip(*(rows[c].to_pylist() for c in columns)):
            page = Page(None if guest else row, html)
            if host is None or (number, host) != site:
                done += waiting
                site, before, waiting = (number, host), [], []
            if before and not compare(before[-1], page):
                # A copy of the last page: its neighbour is the one before that.
                any(compare(other, page) for other in before[-2::-1])
                waiting.append(page)
                continue
            for other in waiting:
                if other is not before[-1]:
                    compare(other, page)
            done += waiting
            before, waiting = [*before[1 - KEPT_PAGES :], page], [page]
        yield _extracted(done)
    yield _extracted(waiting)


def _extracted(pages: list[Page]) -> pa.RecordBatch:
    pages = [p for p in pages if p.row is not None]
    texts = [p.text() for p in pages]
    return pa.RecordBatch.from_arrays(
        [pa.array([p.row["page_id"] for p in pages], pa.int64()),
         pa.array([p.row["url"] for p in pages], pa.string()), pa.array(texts, pa.string())],
        ["page_id", "url", "text"],
    )


def _slicer(places: DataFrame, count: int):
    """A function that gives each place in the order of pages its slice, then those it is a guest of.

    Slices are cut at sampled pages. A cut between hosts needs no guests; where it
    goes through a host, the sampled pages around it are guests on the other side.
    """
    hashed = F.xxhash64("place")
    sample = sorted({r["place"] for r in places.orderBy(hashed, "place").limit(count * SAMPLED).collect()})
    host = lambda place: place.split("\0", 1)[0]
    cuts: list[str] = []
    guests: dict[str, list[int]] = defaultdict(list)
    for k in range(SAMPLED, len(sample), SAMPLED):
        site = host(sample[k])
        if host(sample[k - 1]) != site:
            cuts.append(f"{site}\0")
            continue
        cuts.append(sample[k])
        for other in sample[k - KEPT_PAGES : k + KEPT_PAGES]:
            if host(other) == site:
                guests[other].append(len(cuts) - (other >= sample[k]))
    guests = dict(guests)

    @F.pandas_udf("array<int>")
    def slices(own: pd.Series) -> pd.Series:
        return own.map(lambda place: [bisect_right(cuts, place), *guests.get(place, ())])

    return slices


def main_text(pages: DataFrame) -> DataFrame:
    """The article text of every page: page_id, url, text, n_chars.

    Blocks are separated by line feeds; inside one, white space is a single
    space and character references are decoded. The order of pages by host and path
    is cut into slices, so a site of any size spreads over many tasks; pages at
    a cut are compared with sampled pages from beyond it.

    Null and empty pages have an empty text. Pages without a URL are not
    compared; repeated rows are kept, each with its text. Other columns are
    ignored.
    """
    url = F.col("url").cast("string")
    rows = (
        pages.select(
            F.struct(F.col("page_id").cast("long").alias("page_id"), url.alias("url")).alias("row"),
            F.lower(F.regexp_extract(url, r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#]*)", 1)).alias("host"),
            F.regexp_extract(url, r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//[^/?#]*([^?#]*)", 1).alias("path"),
            F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"),
        )
        .withColumn("place", F.concat_ws("\0", F.coalesce("host", F.lit("")), "path", "row.url", "row.page_id"))
    )
    count = SLICES * int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    slices = _slicer(rows.select("place"), count)
    ordered = (
        rows.withColumn("slices", slices("place"))
        .select("row", "host", "path", "html", F.posexplode("slices").alias("guest", "slice"))
        .repartition("slice")
        .sortWithinPartitions("slice", "host", "path", "row")
    )
    texts = ordered.mapInArrow(_difference, "page_id bigint, url string, text string")
    return texts.withColumn("n_chars", F.length("text").cast("long"))
