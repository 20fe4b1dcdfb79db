"""The main text of web pages.

A page is read as a sequence of words and tags.  Words score positive and tags
negative: little for tags that labelled pages have inside their articles, much
for those found mostly outside.  One linear scan finds the contiguous region
with the highest sum; if an end of it lies in an article, it reaches on to where
the article begins or ends.  Its text is the result.  Elements that never belong to an
article (menus, forms, adverts, reader comments and the like) are left out
wherever they stand, and count as one cheap tag each.  They end where HTML ends
them, also without an end tag, and stay if the article itself stands in them.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.llm.words import text_slices

# Comments, declarations, then tags: closing mark, name and attributes.
_TAG = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>", re.S)
_NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
# Elements whose content is no markup and no text.
_RAW = {"script", "style", "noscript", "template", "textarea", "title", "iframe", "svg"}
_OUTSIDE = _RAW | {"head", "nav", "footer", "aside", "form", "button", "select", "dialog", "menu"}
_ARTICLE = {"article", "main"}
# Words in class, id or role that name parts around an article.
_AROUND = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|masthead|menu|modal|nav\w*|newsletter"
    r"|notices?|popup|promo\w*|related|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget)(?:$|[\s_-])", re.I
)
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
_INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "mark", "q", "s", "samp",
    "small", "span", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
# Names an article element that is a reader's comment and not the page's article.
_COMMENT = re.compile(r"(?:^|[\s_-])comment(?:$|[\s_-])", re.I)
# End tags may be left out.  A start tag ends the open elements listed for it,
# back to the last element that shuts them in.
_SHUTS = ("table", "td", "th", "caption", "button", "object")
_CELLS = ("td", "th")
_ROWS = ("tr", *_CELLS)
_GROUPS = ("tbody", "thead", "tfoot", "caption", "colgroup", *_ROWS)
_ENDS = {
    "li": (("li",), ("ul", "ol", "menu", *_SHUTS)),
    **dict.fromkeys(("dt", "dd"), (("dt", "dd"), ("dl", *_SHUTS))),
    **dict.fromkeys(_CELLS, (_CELLS, ("table",))),
    "tr": (("caption", "colgroup", *_ROWS), ("table",)),
    **dict.fromkeys(("tbody", "thead", "tfoot"), (_GROUPS, ("table",))),
    "option": (("option",), ("select",)),
    "a": (("a",), _SHUTS),
}
_ENDS_P = {
    "address", "article", "aside", "blockquote", "center", "dd", "details", "dialog", "dir", "div", "dl", "dt", "fieldset", "figcaption",
    "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hgroup", "hr", "li", "main", "menu", "nav", "ol", "p", "pre",
    "search", "section", "summary", "table", "ul",
}
LEAST, MOST = 0.05, 4.0
_FIXED = {"-": LEAST, "|": math.inf}


class _Open:
    """The elements open at a place of a page, and what was read so far."""

    def __init__(self) -> None:
        self.read: list[tuple[str | None, str, bool]] = []
        # Of each element its name and, if it may be left out, where it began.
        self.stack: list[tuple[str, int | None]] = []
        self.places: defaultdict[str, list[int]] = defaultdict(list)
        self.around: list[int] = []

    def last(self, names: tuple[str, ...]) -> int:
        return max((self.places[x][-1] for x in names if self.places[x]), default=-1)

    def inside(self) -> bool:
        return bool(self.places["article"] or self.places["main"])

    def push(self, name: str, begin: int | None) -> None:
        if begin is not None:
            self.around.append(len(self.stack))
        self.places[name].append(len(self.stack))
        self.stack.append((name, begin))

    def cut(self, begin: int) -> None:
        self.read[begin:] = [("-", "", self.read[begin][2])]

    def close(self, place: int) -> None:
        """End the element at ``place`` and all in it."""
        while len(self.stack) > place:
            name, begin = self.stack.pop()
            self.places[name].pop()
            if begin is not None:
                self.around.pop()
                self.cut(begin)

    def text(self, text: str) -> None:
        if not text.isspace():
            self.end_head()
        self.read.append((None, text, self.inside()))

    def end_head(self) -> None:
        if self.stack and self.stack[-1][0] == "head":
            self.close(len(self.stack) - 1)

    def start(self, name: str) -> None:
        """End what a start tag ends."""
        if name not in _VOID:
            self.end_head()
        if self.places["p"] and name in _ENDS_P and (place := self.last(("p",))) > self.last(_SHUTS):
            self.close(place)
        if name in _ENDS:
            ended, shut = _ENDS[name]
            while (place := self.last(ended)) > self.last(tuple(x for x in shut if x not in ended)):
                self.close(place)

    def end(self, name: str) -> bool:
        """Apply an end tag; whether the element it ends was left out."""
        place = self.last((name,))
        if place < 0 or place < self.last(("table",) if name in _GROUPS else tuple(x for x in _SHUTS if x != name)):
            return False
        begin = self.stack[place][1]
        if name not in _INLINE or all(self.stack[i][0] in _INLINE for i in range(len(self.stack) - 1, place, -1)):
            self.close(place)
        elif begin is not None:
            # It ends here, but blocks that began in it go on.
            self.around.remove(place)
            self.stack[place] = name, None
            self.cut(begin)
        return begin is not None

    def keep(self, again: bool) -> None:
        """Leave out none of the open elements, for an article begins in them.
        After an earlier article, they make a region of their own."""
        for place in self.around:
            name, begin = self.stack[place]
            self.stack[place] = name, None
            if again:
                self.read[begin] = "|", "", self.read[begin][2]
        self.around = []


def tokens(page: str) -> list[tuple[str | None, str, bool]]:
    """``(tag, text, inside)`` in page order: a tag's name and no text, or text
    and no tag.  A whole element around an article comes as one tag ``-``, unless
    an article or main element stands in it.  Regions do not cross a tag ``|``.
    ``inside`` tells whether an article or main element is open."""
    at, opened, ended = 0, _Open(), False
    read = opened.read
    for found in _TAG.finditer(page):
        if found.start() < at:
            continue
        if found.start() > at:
            opened.text(page[at : found.start()])
        at = found.end()
        name = (found[2] or "").lower()
        if not name:
            continue
        if found[1]:
            inside = opened.inside()
            ended |= name == "article"
            if not opened.end(name):
                read.append((name, "", inside))
            continue
        if name in _RAW and not found[3].endswith("/"):
            read.append(("-", "", opened.inside()))
            end = re.compile(rf"</{re.escape(name)}\s*>", re.I).search(page, at)
            at = end.end() if end else len(page)
            continue
        opened.start(name)
        if name == "main" or (name == "article" and not opened.places["article"] and not _named(_COMMENT, found[3])):
            opened.keep(ended)
        single = name in _VOID or found[3].endswith("/")
        begin = len(read) if not single and _is_around(name, found[3], opened.inside()) else None
        if not single:
            opened.push(name, begin)
        read.append((name, "", opened.inside()))
    if at < len(page):
        opened.text(page[at:])
    opened.close(0)
    return read


def _named(words: re.Pattern, attributes: str) -> bool:
    return any(words.search(" ".join(filter(None, x))) for x in _NAMED.findall(attributes))


def _is_around(name: str, attributes: str, inside: bool) -> bool:
    if name in _OUTSIDE or (name == "header" and not inside):
        return True
    if name in _ARTICLE or name in ("html", "body") or not attributes:
        return False
    return _named(_AROUND, attributes)


def learn_weights(pages: DataFrame, most_pages: int = 1000) -> dict[str, float]:
    """What each tag costs, from pages that mark their article as such.

    At most ``most_pages`` different ones are read, those whose text has the lowest
    hashes, so that equal tables give equal weights.  A tag costs more the more often it
    stands outside articles rather than inside.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in batches:
            for page in batch.column("html").to_pylist():
                seen.update((tag, inside) for tag, _, inside in tokens(page) if tag and tag != "|")
        keys = list(seen)
        yield pa.RecordBatch.from_arrays(
            [pa.array([k[0] for k in keys], pa.string()), pa.array([k[1] for k in keys], pa.bool_()), pa.array([seen[k] for k in keys], pa.int64())],
            names=["tag", "inside", "n"],
        )

    labelled = pages.select("html", F.xxhash64("html").alias("hash")).where(F.col("html").rlike("(?i)<(article|main)[ >]"))
    last = labelled.select("hash").distinct().orderBy("hash").limit(most_pages).agg(F.max("hash")).first()[0]
    labelled = labelled.where(F.col("hash") <= F.lit(last)).groupBy("hash").agg(F.min("html").alias("html")).select("html")
    counts: dict[str, list[int]] = {}
    for tag, inside, n in labelled.mapInArrow(count, "tag string, inside boolean, n bigint").groupBy("tag", "inside").agg(F.sum("n")).collect():
        counts.setdefault(tag, [1, 1])[inside] += n
    return {tag: min(MOST, max(LEAST, math.log(outside / inside))) for tag, (outside, inside) in counts.items()}


def best_region(page: str, weights: dict[str, float]) -> str:
    """Text of the contiguous region with the highest score, and of the rest of the
    article in which it begins or ends."""
    pieces: list[str] = []
    # Whether each piece continues an article.
    within: list[bool] = []
    score, start, best, region = 0.0, 0, 0.0, (0, 0)
    for tag, text, inside in tokens(page):
        if tag is None:
            pieces.append(text)
            within.append(inside)
            score += len(text.split())
            if score > best:
                best, region = score, (start, len(pieces))
        else:
            if tag not in _INLINE:
                pieces.append(" ")
                within.append(inside and tag != "|" and tag not in _ARTICLE)
            score -= _FIXED[tag] if tag in _FIXED else weights.get(tag, 1.0)
            if score <= 0:
                score, start = 0.0, len(pieces)
    start, end = region
    if start < end:
        while start and within[start] and within[start - 1]:
            start -= 1
        while end < len(pieces) and within[end - 1] and within[end]:
            end += 1
    return " ".join(html.unescape("".join(pieces[start:end])).split())


def main_text(pages: DataFrame, weights: dict[str, float]) -> DataFrame:
    """``page_id, url, text, n_chars`` of each page.

    Character references are decoded and white space becomes one space.  A null
    or empty page has an empty text; repeated rows and null ids are passed on.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "html"):
            texts = [best_region(x or "", weights) for x in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array([len(x) for x in texts], pa.int64())],
                names=["page_id", "url", "text", "n_chars"],
            )

    return pages.selectExpr("cast(page_id as bigint) page_id", "url", "html").mapInArrow(extract, "page_id bigint, url string, text string, n_chars bigint")
