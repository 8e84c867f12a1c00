"""Article text of web pages, from flat text blocks and a small decision tree.

The markup is flattened into text blocks that end at block-level tags. Each
block is described by its number of words, the share of them inside links, the
same figures of the blocks before and after, whether it reads like a copyright
line, and what the markup around it says: whether it stands in an article, in a
navigation, advert, form, comment or similar region, or in one whose name only
hints at that. A decision tree, trained on the labelled blocks below, tells
article text from the rest.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carewatch.llm.staging import text_session, with_fields

#: A comment, a declaration, or a tag with its attributes. A quote opens a value only right after
#: an equals sign; any other quote is a plain character and cannot carry the tag past its end.
_MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)"
                     r"((?:[^>=]++|=\s*+(?:\"[^\"]*\"|'[^']*')?+)*+)(?:>|\Z)", re.S)
_ATTRIBUTE = re.compile(r"([^\s=/]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'][^\s]*)))?")
_NAMED_BY = frozenset("class id role aria-label".split())
_COPYRIGHT = re.compile(r"(?:copyright\s*)?(?:©|\(c\)\s*\d)|copyright\s+\d{4}|.{0,200}\ball rights reserved\W*$", re.I)
_LABELLED = re.compile(r"([+-])(\d+)(?:\*([\d.]+))?([ANSWC]*)")
_PARTS = re.compile(r"[a-z]+|[A-Z][a-z]*|[A-Z]+")

#: Elements whose content is never text of the page.
SILENT = frozenset("head script style noscript template svg math iframe object canvas audio video select textarea".split())
#: Elements that run inside a line of text; every other tag ends a block.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small "
                   "span strike strong sub sup time tt u var wbr".split())
#: Elements without content.
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
ARTICLE = frozenset("article main".split())
ASIDE = frozenset("nav header footer aside form menu dialog button fieldset".split())
#: Words in class, id and role names that mark what is not article text, wherever it stands.
ASIDE_NAMES = frozenset(
    "ad ads adv advert adverts advertisement advertising sponsor sponsored promo menu nav navbar navigation breadcrumb "
    "breadcrumbs sidebar related recommended share sharing social cookie cookies consent gdpr notice popup modal "
    "newsletter subscribe subscription signup login comment comments reply replies respondent disqus hidden".split())
#: Words that mark such parts of a page, but that sections of an article have too.
WEAK_NAMES = frozenset(
    "promotion banner side aside widget alert overlay search discussion footer header masthead copyright legal "
    "pagination pager toolbar complementary contentinfo dialog form".split())
#: Of these, the ones that also mark an article element as something else.
OTHER_ARTICLES = frozenset("ad ads advert promo promotion sponsored related recommended comment comments reply replies".split())
#: Words in such names that mark the article itself.
ARTICLE_NAMES = frozenset("article content story post entry main body".split())

FEATURES = ("words", "links", "words_before", "links_before", "words_after", "links_after",
            "in_article", "in_aside", "weak_name", "copyright")

#: Labelled blocks of pages built in different ways, one page a line. Each block is + for article text or -
#: for the rest, its number of words, * and the share of them in links, and where it stands: A in an article
#: element, N in a part named like one, S in an aside, W in a part with a weak name. C marks a copyright line.
LABELLED_PAGES = """
-1*1S -1*1S -1*1S -9S +10A +45A +20A +90A +15A -12SC
-2S -2*1S +6A +60A -9AS +40A +2*1A +30A -3*1AW -2*1AW -25AS -8AS -30S -5SC
-1*1S +6A +50A +1AW +45AW +12AW +30A +1A +1A -4*1S
-1*1 -1*1 -2*1 -1 -1*1 +6 +50 +70 +3 +40 +25 -2*1 -3*1 -6C
-1*1 -1 -1*1 -1*1 +40 +2 +35 -1*1 -2 -2*1 -3*1 -4C
-2*1W -2*1W -3W +5N +40N +60N +4N +80N -14NW -3*1NW -6NC
-1*1S -14S +8N +50N -20NS -3*1NS +35N +2*1N +18N -40NW -9W -5WC
+3A +1A +2A +8*0.5A +1A -2*1S
-15*0.9 -12*1 -14*0.9 -16*0.8 +5 +60 +30*0.1 -4*0.9 -12*1
-3 -1*1 -1*1 -1*1 +5 +70 +12 +30 -9C
+4 +60 +50
+12 +40 +8
-1*1 -2*1 +6 +40 +5 +3 +50 -2*1
-16W +6A +50A -9W -30*0.1W -5WC
+50A +4AC +40A
+8N +3N +25N +1N +60N
+1
+20
+100
+1A
+30N
"""
#: The pages are learned with texts of these relative lengths, so that no cut hangs on one exact count.
STRETCHES = (0.5, 1.0, 2.0, 6.0)


class Place(NamedTuple):
    """What holds at a point of a page."""

    silent: bool = False
    article: float = 0.0
    aside: bool = False
    weak: bool = False


class Block(NamedTuple):
    """A flat text block, the share of its words in links, and where it stands."""

    text: str
    links: float
    place: Place


def text_blocks(page: str) -> list[Block]:
    """Blocks of a page in order.

    Character references are decoded, and white space becomes one space.
    Unclosed and stray tags are tolerated: a closing tag ends everything
    opened since its partner, and one without a partner is ignored.
    """
    blocks: list[Block] = []
    run: list[str] = []
    linked: list[str] = []
    open_tags: list[tuple[str, Place]] = []
    state = Place()
    links = at = 0

    def end_block() -> None:
        text = " ".join(html.unescape("".join(run)).split())
        if text:
            share = len(html.unescape(" ".join(linked)).split()) / len(text.split()) if linked else 0.0
            blocks.append(Block(text, min(share, 1.0), state))
        run.clear()
        linked.clear()

    while at < len(page):
        tag = _MARKUP.search(page, at)
        text = page[at:tag.start()] if tag else page[at:]
        if text and not state.silent:
            run.append(text)
            if links:
                linked.append(text)
        if not tag:
            break
        at = tag.end()
        if not tag[2]:
            continue
        name = tag[2].lower()
        if name not in INLINE:
            end_block()
        if tag[1]:
            if _closes(open_tags, name):
                while True:
                    closed = open_tags.pop()
                    links -= closed[0] == "a"
                    if closed[0] == name:
                        break
                new = open_tags[-1][1] if open_tags else Place()
                if new != state:
                    end_block()
                state = new
            continue
        if name in EMPTY or tag[3].endswith("/") and name not in ("a", "p", "div", "span", "script"):
            continue
        if name in ("script", "style", "textarea", "title"):
            close = re.compile(rf"</{name}\b[^>]*>?", re.I).search(page, at)
            at = close.end() if close else len(page)
            continue
        if name == "p" and open_tags and open_tags[-1][0] == "p":
            open_tags.pop()
        new = _inside(name, tag[3], state)
        if new != state:
            end_block()
        links += name == "a"
        open_tags.append((name, new))
        state = new
    end_block()
    return blocks


def _closes(open_tags: list[tuple[str, Place]], name: str) -> bool:
    """Whether a closing tag has a partner; a stray ``</p>`` or ``</b>`` must not close the region around it."""
    weak = name in INLINE or name in ("p", "li", "td", "tr", "dd", "dt")
    for tag in reversed(open_tags):
        if tag[0] == name:
            return True
        if weak and (tag[0] in ARTICLE or tag[0] in ASIDE or tag[0] in ("div", "section", "ul", "ol", "table")):
            return False
    return False


def _inside(name: str, attributes: str, around: Place) -> Place:
    """What holds inside a tag."""
    silent = around.silent or name in SILENT
    words: set[str] = set()
    for found in _ATTRIBUTE.finditer(attributes):
        key, value = found[1].lower(), found[2] or found[3] or found[4] or ""
        if key in _NAMED_BY:
            words.update(w.lower() for w in _PARTS.findall(value))
        silent = (silent or key == "hidden" or key == "aria-hidden" and value.lower() == "true"
                  or key == "style" and "display:none" in "".join(value.lower().split()))
    if name in ("html", "body"):
        return around._replace(silent=silent)
    own = bool(words & ARTICLE_NAMES)
    marks = words & (OTHER_ARTICLES if name in ARTICLE else ASIDE_NAMES)
    weak = name not in ARTICLE and not own and bool(words & WEAK_NAMES)
    # The heading of an article may stand in a header of its own.
    heading = name == "header" and around.article > 0
    return Place(silent, 1.0 if name in ARTICLE else max(around.article, 0.5 * own),
                 around.aside or bool(marks) or name in ASIDE and not heading,
                 name not in ARTICLE and around.weak or weak and not heading)


def features(blocks: list[Block]) -> np.ndarray:
    """The features of each block of a page, one row each."""
    own = np.array([(len(b.text.split()), b.links) for b in blocks], float).reshape(-1, 2)
    padded = np.vstack([np.zeros((1, 2)), own, np.zeros((1, 2))])
    place = np.array([(b.place.article, b.place.aside, b.place.weak, bool(_COPYRIGHT.match(b.text))) for b in blocks],
                     float).reshape(-1, 4)
    return np.hstack([own, padded[:-2], padded[2:], place])


class DecisionTree:
    """A binary tree that splits one feature at a time by Gini impurity."""

    def __init__(self, rows: np.ndarray, labels: np.ndarray, depth: int = 8) -> None:
        self.label = bool(labels.mean() >= 0.5)
        self.feature = None
        if depth == 0 or labels.min() == labels.max():
            return
        splits = [(self._impurity(labels, rows[:, f] <= t), -f, t) for f in range(rows.shape[1])
                  for t in self._cuts(rows[:, f])]
        if not splits:
            return
        _, f, self.cut = min(splits)
        self.feature = -f
        low = rows[:, self.feature] <= self.cut
        self.low = DecisionTree(rows[low], labels[low], depth - 1)
        self.high = DecisionTree(rows[~low], labels[~low], depth - 1)

    @staticmethod
    def _cuts(values: np.ndarray) -> np.ndarray:
        values = np.unique(values)
        return (values[1:] + values[:-1]) / 2

    @staticmethod
    def _impurity(labels: np.ndarray, low: np.ndarray) -> float:
        return sum(len(part) * part.mean() * (1 - part.mean()) for part in (labels[low], labels[~low]))

    def predict(self, rows: np.ndarray) -> np.ndarray:
        if self.feature is None:
            return np.full(len(rows), self.label)
        return np.where(rows[:, self.feature] <= self.cut, self.low.predict(rows), self.high.predict(rows))


def _labelled_block(words: int, links: float, marks: str) -> Block:
    """A block as the labelled pages describe it, with words that mean nothing."""
    text = " ".join((["©"] if "C" in marks else []) + ["word"] * words)
    return Block(text, links, Place(False, 1.0 if "A" in marks else 0.5 * ("N" in marks), "S" in marks, "W" in marks))


def train_tree(pages: str = LABELLED_PAGES) -> DecisionTree:
    """The tree for labelled pages, one a line."""
    rows, labels = [], []
    for page in pages.strip().splitlines():
        found = [_LABELLED.fullmatch(block).groups() for block in page.split()]
        for stretch in STRETCHES:
            rows.append(features([
                _labelled_block(round(int(words) * (stretch if int(words) >= 10 else 1)), float(links or 0), marks)
                for _, words, links, marks in found]))
            labels += [sign == "+" for sign, *_ in found]
    return DecisionTree(np.vstack(rows), np.array(labels, float))


def main_text(page: str | None, tree: DecisionTree) -> str:
    """The article text of a page: its kept blocks in order, joined by spaces."""
    blocks = text_blocks(page or "")
    if not blocks:
        return ""
    return " ".join(block.text for block, kept in zip(blocks, tree.predict(features(blocks))) if kept)


def extract_main_text(pages: DataFrame, html_col: str = "html", tree: DecisionTree | None = None) -> DataFrame:
    """Replace the markup of each page by ``text``, its article text.

    The other columns stay, except one that is named ``text`` already. Null
    and empty pages, and pages without an article, have empty text.
    """
    text_session(pages.sparkSession)
    tree = tree or train_tree()
    pages = pages.drop("text") if html_col != "text" else pages
    names = [c for c in pages.columns if c != html_col]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py(), tree) for page in batch.columns[-1]]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(texts, pa.string())], [*names, "text"])

    return pages.select(*names, F.col(html_col)).mapInArrow(
        run, with_fields(pages.select(*names).schema, "text string"))
