"""Main text of web pages by maximum-scoring subsequence.

A page is read as a sequence of words and tags.  Words score positive where
pages of known layout keep their article, tags score negative, and so do words
in parts that hold menus, notices or adverts.  The contiguous run with the
highest sum, found in one linear scan, is the article.  All of its text is kept
but for parts known not to be article text; those in mid-text cost nothing, so
that a long advert does not cut the article in two.

The weights come from pages that mark their article with an ``<article>``
element: for each kind of part, how often its words lie inside it.
"""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Pages to learn weights from.
TRAINING_PAGES = 2000

TAG_SCORE = -0.1
WORD_SCORE = 1.0

TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:"[^"]*"|'[^']*'|[^'"<>])*+)>|[^<]+|<""",
                   re.DOTALL)
NAME = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
ATTRIBUTE = re.compile(r"""([^\s"'>/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
MAY_HIDE = re.compile("hidden|display", re.IGNORECASE)
NOT_SHOWN = re.compile(r"display\s*:\s*none", re.IGNORECASE)

# Elements whose content is not markup and never text of the page.
RAW = {"script", "style", "noscript", "template", "textarea", "svg", "iframe", "title"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
# Elements that run on inside a line of text.
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img",
          "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time",
          "tt", "u", "var", "wbr"}
# Elements that divide a page into parts, and parts that never hold article text.
INSET = "inset"  # the label of such a part inside an article or main part
NAMED_INSET = "inset.named"  # the same, but only by its class, id or role
PARTS = {"article", "aside", "body", "button", "dialog", "div", "footer", "form", "head", "header", "main", "menu",
         "nav", "section", "select"}
NOT_ARTICLE = {INSET, "aside", "button", "dialog", "footer", "form", "head", "header", "menu", "nav", "select"}
NOT_ARTICLE_NAMES = {"ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
                     "consent", "cookie", "cookies", "footer", "header", "menu", "nav", "navbar", "navigation", "newsletter",
                     "notice", "popup", "promo", "related", "share", "sidebar", "social", "sponsored", "subscribe", "widget"}

# Words that only say where or how a side part is laid out: ``related-posts``, ``ad-slot``.
LAYOUT_WORDS = {"area", "bar", "block", "body", "bottom", "box", "button", "buttons", "container", "content", "form", "group",
                "inner", "item", "items", "left", "link", "links", "list", "main", "outer", "page", "panel", "post", "posts",
                "right", "section", "signup", "site", "slot", "text", "thread", "top", "unit", "wrap", "wrapper"}

# An element written as closed at once: <i class="icon"/>.
EMPTY = re.compile(r"""(?:^|[\s"'])/\s*\Z""")
BLOCKS = PARTS - {"body", "button", "head", "select"} | {
    "address", "blockquote", "details", "dl", "fieldset", "figcaption", "figure", "h1", "h2", "h3", "h4", "h5", "h6", "hr",
    "ol", "p", "pre", "table", "ul"}
CELL_ENDS = {"td", "th", "tr", "tbody", "tfoot"}
# Elements that end without a closing tag where one of these starts.
ENDED_BY = {"head": BLOCKS | {"body"}, "p": BLOCKS, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"},
            "tr": CELL_ENDS - {"td", "th"}, "td": CELL_ENDS, "th": CELL_ENDS}

# Names that say what a page has or lacks.
LAYOUT = re.compile(r"(?:has|no|with|without)[-_]")
# What shows that a part around it is the page itself and not a side part, the surest first.
MARKS = {"article": 0, "main": 0, "p": 1}

Token = tuple[str, str, int, str]  # text or "", label of its part, number of its block, "article", "main" or "" around it


def part_label(tag: str, attributes: str) -> str:
    """The tag with its class, id and role names: ``div.ad``."""
    names = [n for m in NAME.finditer(attributes) for n in (m[1] or m[2] or m[3] or "").lower().split()]
    return ".".join([tag, *names])


def is_hidden(attributes: str) -> bool:
    """Whether an element is not shown, by an attribute of its own rather than a word in some value."""
    if not MAY_HIDE.search(attributes):
        return False
    values = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in ATTRIBUTE.finditer(attributes)}
    return (values.get("hidden", "false").lower() != "false" or values.get("aria-hidden", "").lower() == "true"
            or NOT_SHOWN.search(values.get("style", "")) is not None)


@lru_cache(10_000)
def never_article(label: str) -> bool:
    """Whether a part is a menu, notice or the like; ``no-sidebar`` tells of a layout, not of a sidebar."""
    tag, *names = label.split(".")
    return tag in NOT_ARTICLE or any(w in NOT_ARTICLE_NAMES for n in names if not LAYOUT.match(n)
                                     for w in re.split(r"[-_]+", n))


@lru_cache(10_000)
def never_in_article(label: str) -> bool:
    """Whether a part inside an article is none of its text.

    There a name must say nothing else: ``share-buttons`` does, but ``share-price``
    and ``text-widget-editor`` may well be what the article is about or made with."""
    tag, *names = label.split(".")
    words = [set(re.split(r"[-_]+", n)) for n in names]
    return tag in NOT_ARTICLE or any(w & NOT_ARTICLE_NAMES and w <= NOT_ARTICLE_NAMES | LAYOUT_WORDS for w in words)


class OpenElements:
    """The elements that are open at some place of a page, each with the label of text in it.

    Their places are also kept by tag, so that pages with very many unclosed
    elements take no longer than others."""

    def __init__(self) -> None:
        self.elements: list[tuple[str, str]] = []
        self.places: defaultdict[str, list[int]] = defaultdict(list)
        self.blocks: list[int] = []  # places of those that are not part of a line

    def add(self, tag: str, label: str) -> None:
        self.places[tag].append(len(self.elements))
        if tag not in INLINE:
            self.blocks.append(len(self.elements))
        self.elements.append((tag, label))

    def close_from(self, place: int) -> str:
        """Close the elements from a place on; gives the label of text after them."""
        while len(self.elements) > place:
            tag, _ = self.elements.pop()
            self.places[tag].pop()
            if tag not in INLINE:
                self.blocks.pop()
        return self.elements[-1][1] if self.elements else ""

    def closed_by_end(self, tag: str) -> int | None:
        """Place of the element that a closing tag ends; one inside a line ends nothing around its block."""
        if not self.places[tag]:
            return None
        place = self.places[tag][-1]
        return None if tag in INLINE and self.blocks and place < self.blocks[-1] else place

    def closed_by_start(self, tag: str) -> int | None:
        """Place of the first element that ends because another starts."""
        found = None
        if tag not in INLINE:
            for place in reversed(self.blocks):
                around = self.elements[place][0]
                if tag in ENDED_BY.get(around, ()):
                    found = place
                elif around not in ENDED_BY:
                    break
        return found


def tokens(page: str) -> list[Token]:
    """Runs of text and tags, each with the part of the page that it lies in.

    A part inside one that never holds article text keeps the outer label, so
    that nothing inside a menu counts as article.  If that leaves no article or
    main part at all, the parts around it are wrappers of the page and count as
    plain ones; so does a form around all paragraphs of a page without either."""
    around: dict[int, list[dict[int, str]]] = {0: [], 1: []}
    found = list(read_tokens(page, set(), around))
    marks = around[0] or around[1]
    fewest = min(map(len, marks), default=0)
    wrappers = {at: tag for sides in marks if len(sides) == fewest for at, tag in sides.items()}
    if not wrappers or (not around[0] and set(wrappers.values()) != {"form"}):
        return found
    return list(read_tokens(page, set(wrappers), {0: [], 1: []}))


def read_tokens(page: str, wrappers: set[int], around: dict[int, list[dict[int, str]]]) -> Iterator[Token]:
    """The tokens of a page whose wrappers start at known places.

    Notes in ``around`` the side parts (place and tag) that each mark lies in."""
    opened = OpenElements()
    sides: dict[int, tuple[int, str]] = {}  # open side parts: depth to place and tag
    label, block, at = "", 0, 0

    def content() -> str:
        return "article" if opened.places["article"] else "main" if opened.places["main"] else ""

    def close_from(place: int) -> str:
        while sides and next(reversed(sides)) >= place:
            sides.popitem()
        return opened.close_from(place)

    while match := TOKEN.match(page, at):
        at = match.end()
        tag = (match[2] or "").lower()
        if not tag:
            if match[0][0] != "<" or match[0] == "<":
                yield match[0], label, block, content()
            continue
        if tag not in INLINE:
            block += 1
        elif tag == "br":
            yield " ", label, block, content()
        if tag in RAW and not match[1]:
            end = re.compile(rf"</{tag}\s*>", re.IGNORECASE).search(page, at)
            at = end.end() if end else len(page)
        elif match[1]:
            if (place := opened.closed_by_end(tag)) is not None:
                label = close_from(place)
        else:
            if (place := opened.closed_by_start(tag)) is not None:
                label = close_from(place)
            if tag in VOID:
                yield "", label, block, content()
                continue
            hidden = is_hidden(match[3])
            if tag in PARTS or hidden:
                mine = "nav.hidden" if hidden else part_label(tag, match[3])
                side = never_in_article(mine) if content() else never_article(mine)
                if not side and never_article(mine):
                    mine = tag
                if side and (tag == "body" or match.start() in wrappers):
                    mine, side = "body" if tag in NOT_ARTICLE else tag, False
                if side:
                    sides[len(opened.elements)] = match.start(), tag
                if not never_article(label):
                    label = (INSET if hidden or tag in NOT_ARTICLE else NAMED_INSET) if content() and side else mine
            if tag in MARKS:
                around[MARKS[tag]].append(dict(sides.values()))
            opened.add(tag, label)
            if tag not in PARTS and EMPTY.search(match[3]):
                label = close_from(len(opened.elements) - 1)
        yield "", label, block, content()


def learn_weights(pages: DataFrame, html_col: str = "html", training_pages: int = TRAINING_PAGES) -> dict[str, float]:
    """Score of a word by the label of its part: the share of such words that
    lie in an article, from -1 (none) to 1 (all).

    Learnt from at most ``training_pages`` different pages with an ``<article>`` element."""
    marked = (pages.select(F.col(html_col).alias("html")).where(F.lower("html").contains("<article"))
              .withColumn("hash", F.xxhash64("html")))
    # The lowest hashes tell where to cut, so that only the pages below the cut are moved.
    highest = marked.select("hash").distinct().orderBy("hash").limit(training_pages).agg(F.max("hash")).first()[0]
    sample = marked.where(F.col("hash") <= highest).dropDuplicates(["hash"]).select("html")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        inside, all_words = Counter(), Counter()
        for batch in batches:
            for page in batch["html"]:
                for text, label, _, content in tokens(page):
                    n = len(text.split())
                    all_words[label] += n
                    inside[label] += n * (content == "article")
        yield pd.DataFrame([(k, inside[k], n) for k, n in all_words.items() if n], columns=["label", "inside", "n"])

    found = sample.mapInPandas(count, "label STRING, inside BIGINT, n BIGINT").groupBy("label").agg(
        F.sum("inside").alias("inside"), F.sum("n").alias("n")).collect()
    return {r["label"]: 2 * r["inside"] / r["n"] - 1 for r in found}


def token_scores(found: list[Token], weights: dict[str, float]) -> list[float]:
    """What each token adds to the sum of a run.

    Words in the article, or in the main part of a page without one, count in
    full whatever their part.  Side parts between two texts of one kind of part
    are in mid-text and cost nothing."""
    marked = "article" if any(content == "article" for *_, content in found) else "main"
    scores, before, kind = [], 0, None
    for i, (text, label, _, content) in enumerate(found):
        n = len(text.split())
        if label in (INSET, NAMED_INSET):
            scores.append(0.0)
        elif not text:
            scores.append(TAG_SCORE)
        elif never_article(label):
            scores.append(-WORD_SCORE * n)
        else:
            scores.append(n * (WORD_SCORE if content == marked else weights.get(label, WORD_SCORE)))
            if n:
                if label == kind:
                    for j in range(before + 1, i):
                        if never_article(found[j][1]):
                            scores[j] = 0.0
                before, kind = i, label
    return scores


def main_text(page: str | None, weights: dict[str, float]) -> str:
    """The blocks of the best region of a page, one per line.

    Character references are decoded and white space inside a block becomes
    one space.  An empty page or one without words in article parts gives ''."""
    found = [(html.unescape(text), *rest) for text, *rest in tokens(page or "")]
    text = best_region(found, weights)
    if not text and any(label == NAMED_INSET for _, label, *_ in found):
        # A page may keep its whole article in a part that is named like a side part.
        text = best_region([(t, "div" if label == NAMED_INSET else label, *rest) for t, label, *rest in found], weights)
    return text


def best_region(found: list[Token], weights: dict[str, float]) -> str:
    """The text of the run of tokens with the highest sum, without side parts."""
    best, best_sum, total, begin = (0, 0), 0.0, 0.0, 0
    for i, score in enumerate(token_scores(found, weights)):
        total += score
        if total <= 0:
            total, begin = 0.0, i + 1
        elif total > best_sum:
            best, best_sum = (begin, i + 1), total
    blocks: dict[int, list[str]] = {}
    for text, label, block, _ in found[best[0]:best[1]]:
        if not never_article(label):
            blocks.setdefault(block, []).append(text)
    lines = (" ".join("".join(parts).split()) for parts in blocks.values())
    return "\n".join(line for line in lines if line)


def page_text(html_col: Column | str, weights: dict[str, float]) -> Column:
    """Main text of a page as a string column; '' for null and empty pages."""

    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pd.Series([main_text(p, weights) for p in pages], dtype=object)

    return extract(html_col)
