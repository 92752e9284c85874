"""Main text of web pages by tag-path ratios.

The tag path of a text is the chain of elements from the root to it. For each path a
page is measured: how much text and how much punctuation one text node holds on
average. Prose has long nodes with punctuation, menus and labels have short ones
without. The two ratios are smoothed with the paths next to them and fused into one
score that grows in step with the length; an article or main element adds half to it.
The path with the most text sets the measure, and a container is content if one of its
paths reaches a tenth of that score. It is then taken whole, short cells and captions
included, if it is an article or has prose of its own; a mere frame around other
containers is judged part by part.

Elements that are never content (menus, adverts, forms, comments and so on) are left
out first, unless one of them turns out to be the frame around the page's prose.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements whose content is no text of the page.
RAW = "script|style|title|textarea|noscript|template|svg|iframe|object|select|canvas|math|video|audio"
#: A quote opens a value only after the equals sign, and a value without an end is taken as it stands.
_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+"""
TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({RAW})(?=[\s/>]){_ATTRIBUTES}(?:(?<=/)>|.*?(?:</\1(?=[\s/>])[^>]*>|\Z))|<[!?][^>]*>"
    rf"|<(/?)([a-z][^\s/>]*)({_ATTRIBUTES})>?",
    re.DOTALL | re.IGNORECASE,
)
MARKS = re.compile(r"""(?<![\w-])(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)
PUNCTUATION = re.compile(r"[.,;:!?¿¡。，、；：？！…]")

VOID = frozenset("area base br col embed img input link meta param source track wbr hr".split())
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
CONTAINERS = frozenset("html article main body div section table td".split())
MAIN = frozenset("article main".split())
PAGE = frozenset(["", "html", "body"])
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements and words of class, id and role that mark what surrounds an article.
BOILERPLATE_TAGS = frozenset("aside button dialog footer head label menu nav".split())
BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie "
    "cookies copyright dialog disclaimer disqus footer header login masthead menu modal nav navbar navigation newsletter notice pager "
    "pagination popup promo promoted recommended related replies search share sharing sidebar signup social sponsor sponsored subscribe "
    "teaser toolbar widget".split()
)
#: Those of the words that name a kind of text and not a place on the page.
NO_FRAME = frozenset(
    "ad ads advert advertisement adverts comment comments consent cookie cookies copyright disclaimer disqus promo promoted replies "
    "sponsor sponsored".split()
)
#: Words that don't make a paragraph boilerplate, as the first or last one of an article can have them.
OF_PARAGRAPHS = frozenset("banner header teaser widget".split())
#: Start tags that end an open element of the second kind, unless one of the third kind stands between.
IMPLIED_ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
}
#: Weight of neighbouring paths, part of the leading score that content reaches, factor for articles, and the
#: number of marks from which more say nothing new.
NEAR, SHARE, BONUS, MARKED = 0.25, 0.1, 1.5, 2
#: A frame holds this many times the prose outside it.
FRAME = 4


class _Path:
    """A chain of tags and what its text nodes hold."""

    __slots__ = ("below", "heading", "link", "main", "chars", "marks", "count", "score")

    def __init__(self, tag: str, above: _Path | None):
        self.below: dict[tuple, _Path] = {}
        self.heading = tag in HEADINGS or above is not None and above.heading
        self.link = tag == "a" or above is not None and above.link
        self.main = tag in MAIN or above is not None and above.main
        self.chars = self.marks = self.count = 0
        self.score = 0.0

    @property
    def prose(self) -> float:
        """What one character of the path counts."""
        return 1 + min(self.marks / self.count, MARKED)


class _Box:
    """A container, or an element that is marked as boilerplate."""

    __slots__ = ("tag", "around", "main", "words", "own", "amount", "article", "landmark", "plain", "peak", "own_peak", "state")

    def __init__(self, tag: str, around: _Box | None, main: bool, words: frozenset[str] | None):
        self.tag, self.around, self.main, self.words = tag, around, main, words
        self.own = self.amount = self.article = self.peak = self.own_peak = 0.0
        self.landmark, self.plain = main, False
        self.state = OUT


#: A box is left out, judged part by part, or taken whole.
OUT, OPEN, WHOLE = range(3)


def boilerplate_words(marks: str) -> frozenset[str]:
    """The words of a class, id or role that mark boilerplate; a kind of text also as the start of a longer word (comment-list)."""
    words = marks.split()
    return BOILERPLATE_WORDS.intersection(words) | NO_FRAME.intersection(re.split("[-_]", word, maxsplit=1)[0] for word in words)


class _Element:
    __slots__ = ("tag", "path", "box", "skipped", "inside")

    def __init__(self, tag: str, attributes: str, parent: _Element | None, boxes: list[_Box]):
        marks = {k.lower(): v.strip("\"'").lower() for k, v in MARKS.findall(attributes)} if "=" in attributes else {}
        main = tag in MAIN or marks.get("role") == "main"
        self.tag, self.inside = tag, main or parent is not None and parent.inside
        words = None
        if tag not in ("html", "body"):
            words = boilerplate_words(" ".join(marks.values())) if marks else None
            if tag == "p" and words:
                words = words - OF_PARAGRAPHS
            if self.inside and words:
                words = words - {"header"}  # the head of an article belongs to it
            words = words or (frozenset(["form"]) if tag == "form" else None)
        self.skipped = tag in BOILERPLATE_TAGS or tag == "header" and not self.inside or parent is not None and parent.skipped
        name = (tag, (marks.get("class") or marks.get("id", "")) if tag in CONTAINERS else "", bool(words))
        above = parent.path if parent else None
        self.path = above.below.get(name) if above else None
        if self.path is None:
            self.path = _Path("main" if main else tag, above)
            if above:
                above.below[name] = self.path
        self.box = parent.box if parent else None
        if not self.skipped and (self.box is None or words or main or tag in CONTAINERS):
            self.box = _Box(tag, self.box, main, words)
            boxes.append(self.box)


def _close(stack: list[_Element], tags: set[str], barriers: set[str] | frozenset[str]) -> None:
    """Ends the innermost open element of these tags and all inside it."""
    for i in range(len(stack) - 1, 0, -1):
        if stack[i].tag in tags:
            del stack[i:]
            return
        if stack[i].tag in barriers:
            return


def text_blocks(page: str) -> tuple[list[list[tuple[_Element, str]]], list[_Box]]:
    """The text nodes of a page with the element around each, grouped to blocks in page order, and all boxes from the outside in."""
    boxes: list[_Box] = []
    stack, blocks, at = [_Element("", "", None, boxes)], [[]], 0

    def text(end: int) -> None:
        if end > at and not stack[-1].skipped:
            blocks[-1].append((stack[-1], html.unescape(page[at:end])))

    for token in TOKEN.finditer(page):
        text(token.start())
        at = token.end()
        if not token[3]:
            continue
        tag = token[3].lower()
        if tag in BLOCKS and blocks[-1]:
            blocks.append([])
        if token[2]:
            _close(stack, {tag}, frozenset() if tag in BLOCKS else BLOCKS)
            continue
        if tag == "br":
            blocks[-1].append((stack[-1], " "))
        if tag in BLOCKS:
            _close(stack, {"p"}, {"table", "td", "th"})
        if tag in IMPLIED_ENDS:
            _close(stack, *IMPLIED_ENDS[tag])
        if tag not in VOID:
            stack.append(_Element(tag, token[4], stack[-1], boxes))
    text(len(page))
    return blocks, boxes


def _measure(nodes: list[tuple[_Element, str]], boxes: list[_Box]) -> list[_Element]:
    """Counts the text of each path and box; returns one element for each path and box that has text, in page order."""
    sizes, first = [], {}
    for element, text in nodes:
        if text := text.strip():
            path = element.path
            path.chars += len(text)
            path.marks += len(PUNCTUATION.findall(text))
            path.count += 1
            sizes.append((element, len(text)))
            first.setdefault((path, element.box), element)
    for element, size in sizes:
        path, box = element.path, element.box
        box.own += size * path.prose
        box.article += size * (path.main and not path.heading)
        box.landmark |= path.heading
        box.plain |= not path.link
    for box in reversed(boxes):
        box.amount += box.own
        if box.around:
            box.around.amount += box.amount
            box.around.landmark |= box.landmark
            box.around.plain |= box.plain
    return list(first.values())


def _marked(boxes: list[_Box]) -> set[_Box]:
    """The boxes that are boilerplate by their words, with all inside them; a frame around nearly all prose of the page is none."""
    shown = {box: [box.own, box.article] for box in boxes}  # without the marked boxes inside
    for box in reversed(boxes):
        if box.around and not box.words:
            shown[box.around] = [a + b for a, b in zip(shown[box.around], shown[box])]
    (prose, article), marked = shown[boxes[0]], set()
    for box in boxes:
        if box.around in marked:
            marked.add(box)
        elif box.words:
            if not article and box.amount > FRAME * prose and (box.landmark or not box.words & NO_FRAME):
                prose, article = prose + shown[box][0], shown[box][1]
            else:
                marked.add(box)
    return marked


def _score(found: list[_Element]) -> float:
    """Sets the score of each path; returns the least score of content."""
    paths = list({element.path: element for element in found}.values())
    ratios = [(x.path.chars / x.path.count, x.path.marks / x.path.count) for x in paths]
    for i, element in enumerate(paths):
        near = [ratios[j] for j in (i - 1, i + 1) if 0 <= j < len(paths) and paths[j].box is element.box]
        length, marks = (own + NEAR * sum(x[k] for x in near) for k, own in enumerate(ratios[i]))
        element.path.score = length * (1 + min(marks, MARKED)) * (BONUS if element.path.main else 1)
    leading = max((x.path for x in paths), key=lambda path: path.chars * path.prose * (BONUS if path.main else 1), default=None)
    return SHARE * leading.score if leading else 0.0


def _choose(boxes: list[_Box], least: float) -> None:
    """Sets the state of each box, from the outside in."""
    for box in boxes:
        around = box.around
        if around and (around.state == OUT or around.tag in PAGE and around.plain and not box.plain):  # nothing but links beside the text is a menu
            continue
        part = around and (around.state == WHOLE or box.tag == "table" and around.own_peak >= least)
        if part and box.tag != "article":  # an article inside another text can be a mere pointer to a third
            box.state = WHOLE
        elif box.peak >= least:
            if box.tag in PAGE:  # these hold the whole page, so a stray sentence doesn't make them an article
                whole = 2 * box.own >= box.amount
            else:
                whole = box.main or box.own_peak >= least or box.tag == "table" and box.own > 0
            box.state = WHOLE if whole else OPEN


def content(nodes: list[tuple[_Element, str]], boxes: list[_Box]) -> list[bool]:
    """Whether each text node of a page belongs to its main text."""
    found = _measure(nodes, boxes)
    marked = _marked(boxes)
    found = [element for element in found if element.box not in marked]
    least = _score(found)
    for element in found:
        element.box.own_peak = max(element.box.own_peak, element.path.score)
    for box in reversed(boxes):
        box.peak = max(box.peak, box.own_peak)
        if box.around and box not in marked:
            box.around.peak = max(box.around.peak, box.peak)
    _choose([box for box in boxes if box not in marked], least)
    kept, after = [], False
    for element, text in reversed(nodes):
        box = element.box
        keep = box.state == WHOLE or box.state == OPEN and (element.path.score >= least or element.path.heading and after)
        if box not in marked and text.strip():
            after = keep  # a heading between containers goes with the text under it
        kept.append(keep)
    return kept[::-1]


def main_text(page: str | None) -> str:
    """The article of a page: one line for each block, white space inside it as one space."""
    blocks, boxes = text_blocks(page or "")
    kept = iter(content([node for block in blocks for node in block], boxes))
    lines = (" ".join("".join(text for (_, text), keep in [(node, next(kept)) for node in block] if keep or text == " ").split()) for block in blocks)
    return "\n".join(line for line in lines if line)


def extract_text(pages: DataFrame, page: str = "html", text: str = "text") -> DataFrame:
    """Adds the main text of each page; a column that has the name already is replaced.

    Null, empty and text-free pages give an empty text. Input without any tag is one
    block. Rows are read one by one, repeated ones alike, and whole however long.
    """

    @F.arrow_udf("string")
    def extracted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for raw in batches:
            yield pa.array((main_text(x.as_py()) for x in raw), pa.string())

    return pages.withColumn(text, extracted(F.col(page)))
