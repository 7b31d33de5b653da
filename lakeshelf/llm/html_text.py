"""The main text of web pages.

A page is read as a flat list of text blocks. A decision tree tells article text
from menus, notices and adverts by each block's words and share of linked words,
those of the blocks before and after it, and the kind of element it lies in. The
tree is grown from the small labelled table below.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

from lakeshelf.llm.batches import small_batches, strings

BATCH_BYTES = 8 << 20

INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span strike "
             "strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta source track wbr".split())
UNREAD = set("script style noscript template head title textarea select button svg iframe object".split())
ARTICLE = {"article", "main"}
FURNITURE = set("nav header footer aside form menu dialog".split())
# Words in a class or id that mark page furniture and reader comments.
FURNITURE_NAMES = set("ad ads advert advertisement banner breadcrumb comment comments consent cookie cookies disclaimer "
                      "footer header menu modal nav navbar navigation newsletter notice popup promo related share sidebar "
                      "social sponsored subscribe toolbar widget".split())
# Words that may follow such a word and leave its meaning: "share-buttons", but not "share-prices".
FURNITURE_PARTS = set("area bar block body box btn button buttons container content form group icon icons inner item items left "
                      "link links list main message outer panel post posts right row section slot text title top wrap wrapper".split())
# Before such a word they tell how the page is laid out, as in "no-sidebar".
LAYOUT_WORDS = set("has no with without".split())

# End tags that pages may leave out: which open elements a start tag ends, looked for
# inside the nearest element of SCOPES only.
HEAD_CONTENT = set("base link meta noscript script style template title".split())
ENDS = dict.fromkeys("address article aside blockquote details dialog div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 "
                     "header hr main menu nav ol p pre section table ul".split(), ("p",))
ENDS |= {"li": ("p", "li"), "dt": ("p", "dt", "dd"), "dd": ("p", "dt", "dd"), "td": ("p", "td", "th"), "th": ("p", "td", "th"),
         "tr": ("p", "td", "th", "tr")}
SCOPES = UNREAD | set("dl menu ol table ul".split())

# Blocks of ordinary pages, labelled by hand. Words and percentage of linked words
# of the block, of the one before and of the one after; 1 if it lies in an article
# element; 1 if in page furniture; 1 if it is main text.
LABELLED_BLOCKS = """
  8   0    1 100   12   0  1 0  1
 45   0    8   0   60   0  1 0  1
  3   0   45   0   80   0  1 0  1
  1   0    6   0    2   0  1 0  1
 12   0    9   0    7  10  1 0  1
  6 100   40   0   35   0  1 0  1
120   5   30   0    4   0  1 0  1
  1   0    1 100    9   0  1 0  1
 12   0   45   0    3 100  1 0  1
 30   0   60   0    2 100  1 0  1
  4   0   50   0   25  60  1 0  1
 20   0    3   0    1 100  1 0  1
  6   0    0   0    8  90  1 0  1
  5 100   12   0    6 100  1 0  1
  7 100    5 100    1 100  1 0  1
  2 100   30   0    0   0  1 0  1
  8   0   40   0    2 100  1 0  1
  7   0    1 100    2 100  1 0  1
  3   0    2 100    1 100  1 0  1
  5   0    2 100    4  50  1 0  1
  9   0    0   0    1 100  1 0  1
  3 100    2 100    8   0  1 0  1
  2 100    0   0    2 100  1 1  0
 30   0   50   0    1 100  1 1  0
  9   0    2 100   11   0  1 1  0
  1 100    0   0    1 100  0 1  0
  1 100    1 100    1 100  0 1  0
  8   0    1 100    9   0  0 1  0
 14   0    1 100   12   0  0 1  0
 70   0   20   0   15   0  0 1  0
  9  20   40   0    0   0  0 1  0
 10   0    1 100   60   0  0 1  0
  8   0    0   0   90   0  0 1  0
 40   0   12   0   50   0  0 1  0
 15   0   60   0   45   0  0 1  0
 25   0   60   0    0   0  0 1  0
  1 100    1 100    2 100  0 0  0
  4  75    2 100    3 100  0 0  0
  3   0    1 100    1 100  0 0  0
  5   0    2 100    4  50  0 0  0
 20  80   15  70    9 100  0 0  0
  7   0   30   0    1 100  0 0  0
  2 100    1 100   60   0  0 0  0
  3 100    2 100    8   0  0 0  0
  1 100    3 100    0   0  0 0  0
  6 100   70   0    5 100  0 0  0
  3 100   40   0    2 100  0 0  0
  2 100   60   0    0   0  0 0  0
 12  90   30   0   50   0  0 0  0
  5 100    9   0    8   0  0 0  0
  9   0    0   0    1 100  0 0  0
  9   0    2 100    6 100  0 0  0
  8   0    0   0    3 100  0 0  0
 11   0    2 100    1 100  0 0  0
 60  90   20  80   30   0  0 0  0
  7   0    1 100   60   0  0 0  1
  3   0    1 100   60   0  0 0  1
  2   0   40   0   50   0  0 0  1
  8   0   60   0    0   0  0 0  1
  5   0   40   0   50   0  0 0  1
  9   0   60   0    1   0  0 0  1
  1   0   20   0    1   0  0 0  1
 30   0   50   0    1 100  0 0  1
  5   0    0   0    0   0  0 0  1
  5   0    1 100   15   0  0 0  1
 12   0    1 100    9   0  0 0  1
 40  30   50   0   60   0  0 0  1
 10  40   30   0   20   0  0 0  1
  8   0   12   0   11   0  0 0  1
 10   0   60   0    9   0  0 0  1
  4   0    0   0    6   0  0 0  1
 22   0   60   0    2 100  0 0  1
 15   0   70   0    0   0  0 0  1
 40   0    5   0   60   0  0 0  1
 90   4    1 100   70   0  0 0  1
 25   0   80   0   30   0  0 0  1
 18   0   55   0   45   3  0 0  1
 65   8   40   0    2 100  0 0  1
  8   0   50   0   70   0  0 0  1
  3   0    0   0    3  67  0 0  1
  3  67    3   0    1   0  0 0  1
  4   0    5  40    4  50  0 0  1
  6  50    9   0    7   0  0 0  1
"""


@dataclass(slots=True, eq=False)
class Element:
    """An element that is no mere styling of words."""

    tag: str
    outer: Element | None = None
    unread: bool = False
    article: bool = False
    furniture: bool = False
    marks: int = 0  # how many elements are marked as furniture, from this one outwards
    around_main: bool = False


@dataclass(slots=True)
class Block:
    """A stretch of text between block elements."""

    place: Element
    parts: list[str] = field(default_factory=list)
    linked: int = 0


@lru_cache(maxsize=10_000)
def names_furniture(names: str, whole: bool) -> bool:
    """Whether class, id and role values mark page furniture; ``whole`` if only by undivided names."""
    for name in names.lower().split():
        words = [name] if whole else name.replace("_", "-").split("-")
        marks = [i for i, w in enumerate(words) if w in FURNITURE_NAMES and (i == 0 or words[i - 1] not in LAYOUT_WORDS)]
        if marks and all(w in FURNITURE_PARTS or not w.isalpha() for w in words[marks[-1] + 1:]):
            return True
    return False


class BlockReader(HTMLParser):
    """Cuts a page into blocks; character references are decoded."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.elements = [Element("")]
        self.open = self.elements[:]
        self.open_tags: Counter[str] = Counter()
        self.blocks = [Block(self.open[0])]
        self.links = 0

    def _next_block(self) -> None:
        if self.blocks[-1].parts:
            self.blocks.append(Block(self.open[-1]))
        else:
            self.blocks[-1] = Block(self.open[-1])

    def _close(self, first: int) -> None:
        """Close the open elements from number ``first`` on."""
        self.open_tags.subtract(e.tag for e in self.open[first:])
        del self.open[first:]

    def _end_before(self, tag: str) -> None:
        """Close the elements whose end tags were left out before ``tag``."""
        ended = [t for t in ENDS.get(tag, ()) if self.open_tags[t]]
        last = None
        for i in range(len(self.open) - 1, 0, -1) if ended else ():
            if self.open[i].tag in SCOPES:
                break
            if self.open[i].tag in ended:
                last = i
                if self.open[i].tag == ENDS[tag][-1]:
                    break
        if last:
            self._close(last)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.open[-1].tag == "head" and tag not in HEAD_CONTENT:
            self._close(len(self.open) - 1)
            self._next_block()
        if tag == "a":
            self.links = 1
        if tag == "br":
            self.handle_data(" ")
        if tag in INLINE:
            return
        self._end_before(tag)
        if tag not in VOID:
            outer = self.open[-1]
            names = " ".join([v for k, v in attrs if v and k in ("class", "id", "role")])
            furniture = tag not in ("html", "body") and (
                tag in FURNITURE or bool(names) and names_furniture(names, tag in ARTICLE))
            self.open.append(Element(tag, outer, outer.unread or tag in UNREAD, outer.article or tag in ARTICLE, furniture,
                                     outer.marks + furniture))
            self.elements.append(self.open[-1])
            self.open_tags[tag] += 1
        self._next_block()

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.links = 0
        if tag in INLINE:
            return
        if self.open_tags[tag]:
            self._close(next(i for i in range(len(self.open) - 1, 0, -1) if self.open[i].tag == tag))
        self._next_block()

    def _form_around_all(self) -> list[Element]:
        """The page's first form if no text lies outside it."""
        form = next((e for e in self.elements if e.tag == "form"), None)
        inside = {form} if form else set()
        for element in self.elements if form else ():
            if element.outer in inside:
                inside.add(element)
        return [form] if form and all(b.place in inside for b in self.blocks if "".join(b.parts).strip()) else []

    def close(self) -> None:
        """Read the rest, then pass furniture marks on to all that lies inside.

        An article inside a marked element is either the page's own, and the mark speaks of
        the layout, or a comment or teaser. Those inside the fewest marks are the page's own.
        Pages without an article are judged by ``main``, else by their top heading, else by
        a form around all their text.
        """
        super().close()
        for tag in ("article", "main", "h1"):
            if found := [e for e in self.elements if e.tag == tag and not e.unread]:
                break
        else:
            found = self._form_around_all()
        least = min((e.marks for e in found), default=0)
        for around in [e for e in found if e.marks == least] if least else ():
            while around and not around.around_main:
                around.around_main = True
                around.furniture &= tag == "h1" and around.tag == "header"
                around = around.outer
        for element in self.elements[1:]:
            element.furniture |= element.outer.furniture

    def handle_data(self, data: str) -> None:
        if self.open[-1].unread:
            return
        block = self.blocks[-1]
        block.parts.append(data)
        if self.links:
            block.linked += len(data.split())


def grow_tree(rows: np.ndarray, labels: np.ndarray) -> tuple | bool:
    """A decision tree as nested ``(feature, limit, tree up to the limit, tree above it)``,
    split by Gini impurity until each leaf has one label."""
    if labels.all() or not labels.any():
        return bool(labels[0])
    best = None
    for feature in range(rows.shape[1]):
        values = np.unique(rows[:, feature])
        for limit in (values[:-1] + values[1:]) / 2:
            low = rows[:, feature] <= limit
            impurity = sum(part.sum() * labels[part].mean() * (1 - labels[part].mean()) for part in (low, ~low))
            if best is None or impurity < best[0] - 1e-12:
                best = impurity, feature, limit, low
    if best is None:  # equal rows with different labels
        return bool(labels.mean() >= 0.5)
    _, feature, limit, low = best
    return feature, float(limit), grow_tree(rows[low], labels[low]), grow_tree(rows[~low], labels[~low])


@lru_cache(maxsize=1)
def block_tree() -> tuple | bool:
    """The tree for the labelled blocks."""
    table = np.array([line.split() for line in LABELLED_BLOCKS.strip().splitlines()], float)
    return grow_tree(table[:, :-1], table[:, -1] == 1)


def main_text(html: str) -> str:
    """The article's blocks in page order, white space inside each turned into single
    spaces, with an empty line between them."""
    reader = BlockReader()
    cut = html.rfind("<!--")
    if cut >= 0 and html.find("-->", cut) < 0:  # the page breaks off inside a comment
        html = html[:cut]
    cut = html.rfind("<")
    if cut > html.rfind(">") and html[cut + 1:].lstrip("/")[:1].isalpha():  # or inside a tag
        html = html[:cut]
    reader.feed(html)
    reader.close()
    found = [(words, b) for b in reader.blocks if (words := "".join(b.parts).split())]
    shape = [(0, 0.0), *((len(words), 100 * min(1, b.linked / len(words))) for words, b in found), (0, 0.0)]
    kept = []
    for i, (words, block) in enumerate(found, 1):
        features = (*shape[i], *shape[i - 1], *shape[i + 1], block.place.article, block.place.furniture)
        tree = block_tree()
        while isinstance(tree, tuple):
            feature, limit, low, high = tree
            tree = low if features[feature] <= limit else high
        if tree:
            kept.append(" ".join(words))
    return "\n\n".join(kept)


def extract_text(pages: DataFrame, id_column: str = "page_id", url_column: str = "url",
                 html_column: str = "html") -> DataFrame:
    """``(id_column, url_column, text)``: the main text of every page, one row per input
    row. Pages without one, empty ones and NULL give an empty text. Other columns are
    not read."""
    schema = StructType([pages.schema[id_column], pages.schema[url_column], StructField("text", StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, html_column, BATCH_BYTES):
            text = pa.array([main_text(html) for html in strings(batch[html_column])], pa.string())
            yield pa.RecordBatch.from_arrays([batch[id_column], batch[url_column], text], schema.names)

    return pages.select(id_column, url_column, html_column).mapInArrow(run, schema)
