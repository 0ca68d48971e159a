"""Main text of web pages: the best-scoring stretch between markup.

A page becomes a sequence of tags and text blocks.  Words score above zero and tags below, and a
linear scan finds the contiguous stretch with the highest sum.  The weights come from
labelled pages: those whose markup itself names one article, which tells for every word
and tag of the page whether it belongs to the content.  Elements that are never content, such
as menus, forms or comments, are left out wherever they stand.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridbook.llm.tables import read

# A comment, a declaration, or a tag with its attributes; quotes only count after an equals sign.
_MARKUP = re.compile(r"""<(?:!--(?:-?>|.*?(?:--!?>|\Z))|[!?][^>]*(?:>|\Z)|/(?![a-z])[^>]*(?:>|\Z)"""
                     r"""|(/?)([a-z][^\s/>]*)((?:=\s*(?:"[^"]*"|'[^']*')|[^>])*+)(?:>|\Z))""", re.S | re.I)
_ATTRIBUTE = re.compile(r"""([a-z-]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""", re.I)

# Elements that start a new block of text.
BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form
    h1 h2 h3 h4 h5 h6 head header hgroup hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul""".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose content is text without markup.
RAW = frozenset("iframe noembed noframes script style textarea title xmp".split())
_RAW_END = {name: re.compile(f"</{name}(?![a-z0-9-])", re.I) for name in RAW}
SENTENCE_ENDS = frozenset(".!?:\"”»")
# Elements that the start of another one ends.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"td", "th", "tr"}}
# Never content. An article can't be inside the second kind, so one that starts there shows that the element was left open or wraps the page.
NOISE_TAGS = frozenset("aside audio button canvas datalist footer iframe noscript object select svg template textarea video".split())
OPEN_NOISE_TAGS = frozenset("dialog form head header menu nav".split())
NOISE_ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split())
_COMMENTS = re.compile(r"(?:^|[-_])(?:comments?|disqus|respond|repl(?:y|ies)|related|recommend\w*|sidebar)(?:$|[-_])")
_NOISE_NAMES = re.compile(r"""(?:^|[-_])(?:ads?|adv|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|gdpr|notices?|popup|modal|newsletter|subscribe|menu
    |nav|navbar|navigation|breadcrumbs?|pager|pagination|masthead|footer|share|sharing|social|widget|login|signup|search|toolbar)(?:$|[-_])""", re.X)
_PAGE_HEADER = re.compile(r"(?:(?:site|page|top|main)[-_]?)?header")
# Names that describe the article or the layout, not the element.
_DESCRIPTIVE = re.compile(r"(?:category|tag|type|format|has|with|no|is)[-_]")

LABEL_TAGS = ("article", "main")
KINDS = "feature string, inside bigint, outside bigint"


@dataclass(slots=True)
class Item:
    """A tag (``feature`` with a leading ``<``) or a block of text."""

    feature: str
    text: str
    words: int
    noise: bool
    labels: tuple[int, ...]  # numbers of the article and main elements around it


@dataclass(slots=True)
class _Element:
    """An open element with what holds for its content."""

    name: str
    noise: int  # of the element itself; 1: until an article starts in it, 2: always
    noisy: bool
    labels: tuple[int, ...]
    dropped: bool = False  # noise in the middle of a block, whose text is not read at all


class _Page:
    def __init__(self) -> None:
        self.items: list[Item] = []
        self.open = [_Element("", 0, False, ())]
        self.parts: list[str] = []
        self.linked = self.n_labels = 0

    def add_tag(self, feature: str) -> None:
        around = self.open[-1]
        self.items.append(Item(feature, "", 1, around.noisy, around.labels))

    def end_block(self) -> None:
        words = "".join(self.parts).split()
        if words:
            n, text = len(words), " ".join(words)
            size = "short" if n < 4 else "middle" if n < 12 else "long"
            mark = " mark" if "©" in text or "®" in text or "|" in text else ""
            feature = f"{'linked' if 2 * self.linked > n else 'plain'} {size} {'sentence' if text[-1] in SENTENCE_ENDS else 'open'}{mark}"
            self.items.append(Item(feature, text, n, self.open[-1].noisy, self.open[-1].labels))
        self.parts, self.linked = [], 0


def _noise(name: str, attributes: str, in_article: bool) -> int:
    """Whether an element is left out: 0 no, 1 unless an article starts in it, 2 always."""
    found = 2 if name in NOISE_TAGS else 1 if name in OPEN_NOISE_TAGS and not (name == "header" and in_article) else 0
    if "=" not in attributes and "hidden" not in attributes or name in ("html", "body"):
        return found
    a = {m[1].lower(): html.unescape(m[2] or m[3] or m[4] or "").lower() for m in _ATTRIBUTE.finditer(attributes)}
    if "hidden" in a or a.get("aria-hidden") == "true" or re.search(r"display\s*:\s*none", a.get("style", "")):
        return 2
    names = [n for n in f"{a.get('class', '')} {a.get('id', '')}".split() if not _DESCRIPTIVE.match(n)]
    if any(_COMMENTS.search(n) for n in names):
        return 2
    if name in LABEL_TAGS:
        return found
    named = any(_NOISE_NAMES.search(n) or (_PAGE_HEADER.fullmatch(n) and not in_article) for n in names)
    return max(found, int(named or a.get("role") in NOISE_ROLES))


def parse_page(page: str) -> list[Item]:
    """Tags and text blocks of a page in order.  Character references are decoded, white space in a block becomes one space."""
    p, at, link = _Page(), 0, False
    for m in iter(lambda: _MARKUP.search(page, at), None):
        _add_text(p, page[at:m.start()], link)
        at = m.end()
        closing, name, attributes = m.groups()
        if name is None:
            continue
        name = name.lower()
        if name in BLOCKS:
            if p.parts:
                p.end_block()
        elif name == "a":
            link = not closing
        elif name == "br":
            p.parts.append(" ")
        if closing:
            _close(p, name)
        elif name in RAW:
            end = _RAW_END[name].search(page, at)
            at = end.start() if end else len(page)
        else:
            _open(p, name, attributes)
    _add_text(p, page[at:], link)
    p.end_block()
    return p.items


def _add_text(p: _Page, raw: str, link: bool) -> None:
    if raw and not p.open[-1].dropped:
        text = html.unescape(raw)
        p.parts.append(text)
        if link:
            p.linked += len(text.split())


def _close(p: _Page, name: str) -> None:
    for i in range(len(p.open) - 1, 0, -1):
        if p.open[i].name == name:
            del p.open[i:]
            if name in LABEL_TAGS:
                p.add_tag(f"</{name}")
            return
        if name not in BLOCKS and p.open[i].name in BLOCKS:
            return


def _open(p: _Page, name: str, attributes: str) -> None:
    if name in LABEL_TAGS:
        noisy = False
        for e in p.open:
            e.noise = 2 * (e.noise == 2)
            e.noisy = noisy = noisy or e.noise > 0
    block = name in BLOCKS
    if block:
        while p.open[-1].name == "p" or p.open[-1].name in ENDED_BY.get(name, ()):
            p.open.pop()
        p.add_tag(f"<{name}")
    if name in VOID:
        return
    around = p.open[-1]
    noise = _noise(name, attributes, in_article=bool(around.labels))
    noisy = around.noisy or noise > 0
    if block or noisy:
        labels = around.labels
        if name in LABEL_TAGS and not noisy:
            labels, p.n_labels = (*labels, p.n_labels), p.n_labels + 1
        p.open.append(_Element(name, noise, noisy, labels, around.dropped or not (block or around.noisy)))


def label_counts(page: str) -> Counter[tuple[str, bool]]:
    """How often each kind of word and tag is inside and outside the content of a page that names one article; else nothing."""
    items = parse_page(page)
    named = {name: [i for i in items if i.feature == f"</{name}" and not i.noise] for name in LABEL_TAGS}
    inside = Counter(label for i in items for label in i.labels)
    counts: Counter[tuple[str, bool]] = Counter()
    if len(named["article"]) == 1 or (not named["article"] and len(named["main"]) == 1):
        content = max(inside, default=-1)  # the innermost one
        for i in items:
            if i.text or not i.noise:
                counts[i.feature, content in i.labels and not i.noise] += i.words
    return counts


def fit_weights(pages: DataFrame, sample_pages: int = 10_000) -> dict[str, float]:
    """Weights of words and tags, from about ``sample_pages`` rows of ``pages`` (page_id, html), chosen by page_id; all, if there are fewer.

    Those of them count that name one article.

    A word scores its share inside, so between 0 and 1.  A tag costs ``ln(1 + outside / inside)``, and the tags
    at which an article begins or ends cost ``outside / inside``, so that the content hardly ever reaches across.
    What was never seen counts as once on either side; so do all kinds if the table is empty or no page is labelled.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter[tuple[str, bool]] = Counter()
        for batch in batches:
            for page in batch.column(0).to_pylist():
                total.update(label_counts(page or ""))
        kinds = sorted({f for f, _ in total})
        yield pa.RecordBatch.from_arrays([pa.array(kinds, pa.string()), *[pa.array([total[k, side] for k in kinds], pa.int64()) for side in (True, False)]],
                                         ["feature", "inside", "outside"])

    share = sample_pages / max(pages.count(), 1)
    chosen = pages.where(F.pmod(F.xxhash64("page_id"), F.lit(1_000_000)) < int(1_000_000 * share)).select("html")
    # A few dozen kinds, whatever the number of pages.
    rows = chosen.mapInArrow(count, KINDS).groupBy("feature").agg(F.sum("inside"), F.sum("outside")).collect()
    return {f: _weight(f, inside, outside) for f, inside, outside in rows}


def _weight(feature: str, inside: int = 0, outside: int = 0) -> float:
    odds = (outside + 1) / (inside + 1)
    if not feature.startswith("<"):
        return 1 / (1 + odds)
    return -odds if feature.strip("</") in LABEL_TAGS else -math.log1p(odds)


def main_text(page: str, weights: dict[str, float]) -> str:
    """The blocks of the stretch of a page with the highest score, joined by empty lines; empty if there are no words."""
    items = [i for i in parse_page(page) if not i.noise]
    best = (0.0, 0, 0)
    total, start = 0.0, 0
    for at, i in enumerate(items):
        weight = weights.get(i.feature)
        total += i.words * (_weight(i.feature) if weight is None else weight)
        if total <= 0:
            total, start = 0.0, at + 1
        elif total > best[0]:
            best = (total, start, at + 1)
    return "\n\n".join(i.text for i in items[best[1]:best[2]] if i.text)


def extract_text(pages: DataFrame, weights: dict[str, float]) -> DataFrame:
    """page_id, url and ``text`` of every row of ``pages`` (page_id, url, html), from the whole page.

    NULL, empty and wordless pages give an empty text; repeated rows are read each for itself.  Other columns are ignored.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page or "", weights) for page in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    d = pages.select("page_id", "url", "html")
    return d.mapInArrow(extract, f"page_id {d.schema['page_id'].dataType.simpleString()}, url string, text string")


def extract_pages(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Main text and its length of every web page, with weights from pages that name their article."""
    pages = read(spark, snapshot_dir, "pages")
    return extract_text(pages, fit_weights(pages)).withColumn("n_chars", F.length("text").cast("bigint"))
