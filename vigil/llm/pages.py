"""Main text of web pages.

The page is read as a stream of parser events, without a tree. Every block of text becomes a line with its text-to-tag
ratio. The ratios are smoothed with a Gaussian, so that a short paragraph between long ones counts as content, and
split into two clusters. The innermost section that holds all content lines is the article. Boilerplate elements
(menus, forms and the like) never enter it; sections that only their names mark as boilerplate do when they read like
the article, and an article inside them is read as if they were not there.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.llm.common import read_table, text_session

#: Elements whose content is never article text.
BOILERPLATE = frozenset("head nav header footer aside form script style noscript template iframe object svg canvas "
                        "button select option textarea dialog menu title".split())
#: Elements that a head can hold; any other one, and text, ends it even without an end tag.
HEAD = frozenset("head title meta link style script base noscript template basefont bgsound".split())
#: Words in a class, id or role that mark boilerplate.
BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner sponsor sponsored promo cookie cookies consent gdpr notice "
    "notices alert popup modal overlay sidebar menu nav navbar navigation breadcrumb breadcrumbs header footer masthead "
    "comment comments disqus replies reply share sharing social related recommended newsletter subscribe subscription "
    "signup login search widget toolbar pagination pager skip complementary contentinfo".split())
#: Elements that end a block of text where they begin and end.
BLOCKS = frozenset("html body address article aside blockquote center dd details div dl dt fieldset figcaption figure "
                   "footer form h1 h2 h3 h4 h5 h6 header hr li main nav ol p pre section summary table tbody td tfoot "
                   "th thead tr ul caption head title menu dialog".split())
#: Elements that can hold an article; they are followed even where end tags are missing.
SECTIONS = frozenset("body article main section div td blockquote".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())

_UNMARKED = frozenset("html body".split())  # their names tell of the whole page
# hidden by the name of an inline element, in a form, or as another boilerplate element
_INLINE, _FORM, _ELEMENT = 1, 2, 3
HEADINGS = {f"h{k}": k for k in range(1, 7)}

SIGMA = 1.0  # of the Gaussian, in lines
PROSE = 25  # characters per tag of running text, at least


class Lines(HTMLParser):
    """Collects ``(text, tags, section, heading)`` for each block of text outside boilerplate elements.

    Sections form a tree and are numbered as they begin, so that all sections in one follow it without a gap.
    """

    def __init__(self, forms: bool = False) -> None:
        super().__init__(convert_charrefs=True)
        self.forms = forms  # whether text in forms counts
        self.lines: list[tuple[str, int, int, int]] = []
        self.kinds = ["root"]  # of each section
        self.parents = [0]
        self.marks = [0]  # the innermost section around, or itself, that is named like boilerplate
        self.open: list[tuple[str, int, int]] = []  # tag, and the section and hidden state around it
        self.depth: Counter[str] = Counter()  # open elements of each tag
        self.section = 0
        self.hidden = 0  # or what hides the text: _INLINE, _FORM, _ELEMENT
        self.heading = 0  # 1 to 6 in a heading
        self.text: list[str] = []
        self.tags = 0

    def updatepos(self, i, j):
        """Line numbers are of no use here."""
        return j

    def block(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            self.lines.append((text, self.tags, self.section, self.heading))
            self.tags = 0
        self.text = []
        self.heading = 0

    def handle_starttag(self, tag, attrs):
        if tag not in HEAD and self.open and self.open[-1][0] == "head":
            self.leave("head")
        self.tags += 1
        if tag in BLOCKS:
            self.block()
            self.heading = HEADINGS.get(tag, 0)
        elif tag == "br":
            self.text.append(" ")
        if tag in _VOID:
            return
        around = self.marks[self.section]
        article = tag in ("article", "main")
        # the name of an article says something only in a marked part, where it may be a comment or a teaser
        marked = self.hidden != _ELEMENT and tag not in _UNMARKED and (not article or around or self.hidden) and any(
            k in ("class", "id", "role") and v and not BOILERPLATE_WORDS.isdisjoint(re.split(r"[^a-z]+", v.lower()))
            for k, v in attrs)
        if not marked and tag not in BOILERPLATE and tag not in SECTIONS and not (
                (self.hidden or around) and tag in BLOCKS and tag != "p"):
            return
        self.open.append((tag, self.section, self.hidden))
        self.depth[tag] += 1
        if tag == "form":
            self.hidden = self.hidden if self.forms else max(self.hidden, _FORM)
        elif tag in BOILERPLATE:
            self.hidden = _ELEMENT
        elif marked and tag not in BLOCKS:
            self.hidden = self.hidden or _INLINE
        elif article and not marked and self.hidden in (_INLINE, _FORM):
            self.hidden = 0
        if not self.hidden and (marked or tag in SECTIONS):
            section = len(self.kinds)
            self.kinds.append("section" if marked else tag)
            self.parents.append(self.section)
            self.marks.append(section if marked else 0 if article else around)
            self.section = section

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in _VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        self.tags += 1
        if tag in BLOCKS:
            self.block()
        if self.depth[tag]:
            self.leave(tag)

    def leave(self, tag):
        """Close the innermost open element with this tag."""
        closed = None
        while closed != tag:  # what was left open inside ends with it
            closed, section, hidden = self.open.pop()
            self.depth[closed] -= 1
        self.section, self.hidden = section, hidden

    def handle_data(self, data):
        if self.open and self.open[-1][0] == "head" and not data.isspace():
            self.leave("head")
        if not self.hidden:
            self.text.append(data)

    def finish(self) -> "Lines":
        self.close()
        self.block()
        return self


def content_lines(lengths: np.ndarray, tags: np.ndarray, sigma: float = SIGMA) -> np.ndarray:
    """Which lines are content: smoothed text-to-tag ratios above the threshold between their two clusters."""
    ratio = np.log1p(lengths / np.maximum(tags, 1))
    reach = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-reach, reach + 1) / sigma) ** 2)
    smooth = np.convolve(np.pad(ratio, reach, "edge"), kernel / kernel.sum(), "valid")
    threshold = smooth.mean()
    for _ in range(20):  # two-means in one dimension
        high = smooth >= threshold
        if high.all() or not high.any():
            return np.ones(len(ratio), bool)
        middle = (smooth[high].mean() + smooth[~high].mean()) / 2
        if middle == threshold:
            break
        threshold = middle
    return smooth >= threshold


def without_marked(lines: list, marks: list[int]) -> list:
    """``lines`` without those of marked sections that have far less text per tag than the content around them."""
    plain = [x for x in lines if not marks[x[2]]]
    if not plain or len(plain) == len(lines):
        return lines
    lengths, tags = np.array([len(x[0]) for x in plain]), np.array([x[1] for x in plain])
    content = content_lines(lengths, tags)
    least = max(PROSE, lengths[content].sum() / max(1, tags[content].sum()) / 2)
    sums: dict[int, list[int]] = {}
    for text, n, section, _ in lines:
        own = sums.setdefault(marks[section], [0, 0])
        own[0] += len(text)
        own[1] += n
    return [x for x in lines if not (m := marks[x[2]]) or sums[m][0] >= least * max(1, sums[m][1])]


def with_headings(lines: list, content: list[bool], last: list[int]) -> list[bool]:
    """``content`` with the headings of content: an h1 heads all up to the next, others only text of their section."""
    out = list(content)
    for i, (_, _, section, rank) in enumerate(lines):
        if rank and not content[i]:
            for j in range(i + 1, len(lines)):
                if 0 < lines[j][3] <= rank:
                    break
                if content[j] and (rank == 1 or section <= lines[j][2] <= last[section]):
                    out[i] = True
                    break
    return out


def main_text(html: str | None) -> str:
    """Main text of one page, its blocks joined by line feeds; NULL, empty and textless pages give ''."""
    if not html:
        return ""
    for forms in (False, True):  # a form around the whole page counts where nothing else has text
        parser = Lines(forms)
        parser.feed(html)
        lines = without_marked(parser.finish().lines, parser.marks)
        if lines:
            break
    if not lines or forms and sum(len(x[0]) for x in lines) < PROSE * sum(x[1] for x in lines):
        return ""
    content = content_lines(np.array([len(x[0]) for x in lines]), np.array([x[1] for x in lines])).tolist()
    last = list(range(len(parser.kinds)))  # the last section in each
    for s in range(len(last) - 1, 0, -1):
        last[parser.parents[s]] = max(last[parser.parents[s]], last[s])

    def weights(chosen):
        weight = [0] * len(last)
        for (text, _, section, _), c in zip(lines, chosen):
            weight[section] += c * len(text)
        for s in range(len(last) - 1, 0, -1):
            weight[parser.parents[s]] += weight[s]
        return weight

    # articles the author marked come first, all of them; without any, the innermost section with all of the content
    kept = [s for s, w in enumerate(weights([True] * len(lines))) if w and parser.kinds[s] in ("article", "main")]
    if not kept:
        weight = weights(with_headings(lines, content, last))
        kept = [max(s for s, w in enumerate(weight) if w == weight[0])]
    inside = [False] * len(last)
    for s in kept:
        if not inside[s]:
            inside[s:last[s] + 1] = [True] * (last[s] + 1 - s)
    return "\n".join(x[0] for x in lines if inside[x[2]])


def _extract(batches):
    for batch in batches:
        texts = [main_text(h) for h in batch.column("html").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())],
                                         ["page_id", "url", "text"])


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` for each row of ``pages`` (page_id, url, html); other columns are ignored.

    Repeated rows are extracted each for itself.
    """
    text_session(pages.sparkSession)
    return pages.select("page_id", "url", "html").mapInArrow(_extract, "page_id long, url string, text string")


def page_texts(spark, folder: str) -> DataFrame:
    """Main text of every page of a table folder, with its length in code points."""
    return extract_text(read_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))
