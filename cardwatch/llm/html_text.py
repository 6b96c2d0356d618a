"""The main text of web pages: blocks judged by their words and links, then by their neighbours."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame

from cardwatch.session import ship_package

# Function words of these languages; running text is full of them.
STOP_WORD_LANGUAGES = frozenset({"en", "de", "fr", "es"})
STOP_WORDS = frozenset(
    (
        "a an and are as at be by for from had has have he in is it its not of on or that the their they this to was were which will with "
        "aber als am auch auf aus bei das dem den der des die ein eine einen er es für hat ich im ist mit nach nicht noch sich sie sind so um und von war wie wird zu zum zur "
        "au aux avec ce cette dans de des du elle en est et il la le les leur mais ne on ou par pas plus pour que qui sa se ses son sont sur un une "
        "al como con del donde el ella en entre era es esta este ha las lo los más muy no o para pero por que se ser si sin sobre su sus también un una y"
    ).split()
)

_BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hr html legend li main menu nav ol option p pre section summary table tbody td tfoot th thead title tr ul".split()
)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_CLOSED_BY_NEXT = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_NEVER_TEXT = frozenset(
    "aside button canvas datalist dialog footer head iframe math menu nav noscript object script select style svg template textarea title".split()
)
_IN_HEAD = frozenset("base link meta noscript script style template title".split())
_ARTICLE = frozenset({"article", "main"})
_FURNITURE_ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search toolbar".split())
# Names that sites give to what surrounds an article.
_FURNITURE_NAMES = frozenset(
    "ad ads adsense advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer gdpr login menu modal nav navbar "
    "navigation newsletter notice pagination popup promo promoted promotion recommended related replies share sharing sidebar signup skip social sponsor sponsored subscribe toolbar widget".split()
)
# Of these, names that articles also use for parts of their own.
_EVERYDAY_NAMES = frozenset("menu share sharing skip social".split())
# What a class or id may say besides, as in "cookie-bar"; with other words, as in "has-sidebar", it names something else.
_NAME_FILLERS = frozenset(
    "area article bar block bottom box btn button buttons card center column container entry form global header icons inner item items left link links list main mobile module "
    "overlay page panel post posts primary reader right row secondary section site slot sticky stories text title top unit user visitor wrap wrapper".split()
)


@dataclass
class Block:
    text: str
    linked: int  # characters inside links
    inside: bool  # part of an article or main element
    heading: bool


class _Blocks(HTMLParser):
    """Cuts a page into blocks of text, leaving out elements that never hold the article."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self._blocks: list[tuple[list[tuple[str, bool, tuple[int, ...]]], bool, bool]] = []
        self._open: list[tuple[str, bool, tuple[int, ...]]] = []  # element, whether its text is left out, doubtful elements around it
        self._around: tuple[int, ...] = ()  # numbers of the open elements that are left out unless the article is in them
        self._doubtful = 0
        self._everyday: set[int] = set()  # those inside an article whose name says little
        self._holders: dict[str, list[tuple[int, ...]]] = {"main": [], "article": []}
        self._left_out = self._links = self._articles = 0
        self._parts: list[tuple[str, bool, tuple[int, ...]]] = []  # text, whether linked, doubtful elements around it
        self._heading = False
        self.language = ""

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "body" or (self._open and self._open[-1][0] == "head" and tag not in _IN_HEAD):
            self._end("head")
        if tag in _BLOCKS:
            self._end_block()
            self._close_implied(tag)
        elif tag == "br":
            self._parts.append((" ", False, ()))
        if tag in _VOID:
            return
        found = dict(attrs)
        if tag == "html":
            self.language = re.split("[-_]", (found.get("lang") or "").strip().lower())[0]
        out = _is_furniture(tag, found, self._articles > 0)
        self._open.append((tag, out, self._around))
        self._count(tag, out, 1)
        if tag in _ARTICLE and not self._left_out:
            self._holders[tag].append(self._around)
        elif names := _furniture_names(tag, found):
            self._doubtful += 1
            if self._articles and names <= _EVERYDAY_NAMES:
                self._everyday.add(self._doubtful)
            self._around += (self._doubtful,)
        if re.fullmatch("h[1-6]", tag):
            self._heading = True

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCKS:
            self._end_block()
        self._end(tag)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # a slash closes void elements only

    def handle_data(self, data: str) -> None:
        if not self._left_out:
            self._parts.append((data, self._links > 0, self._around))

    def finish(self, long_chars: int) -> list[Block]:
        self.close()
        self._end_block()
        # comments and teasers may be articles too, so only the outermost articles count
        articles = self._holders["article"]
        holders = self._holders["main"] or [x for x in articles if len(x) == min(map(len, articles))]
        kept = {number for around in holders for number in around}
        # buttons to share a page are short or links; a long text is the article's own, whatever it is called
        for parts, _, _ in self._blocks if self._everyday else ():
            if sum(len(data) for data, linked, _ in parts if not linked) >= long_chars:
                kept |= self._everyday.intersection(number for _, _, around in parts for number in around)
        blocks = []
        for parts, inside, heading in self._blocks:
            shown = [(data, linked) for data, linked, around in parts if kept.issuperset(around)]
            if text := " ".join("".join(data for data, _ in shown).split()):
                blocks.append(Block(text, sum(len(data) for data, linked in shown if linked), inside, heading))
        return blocks

    def _end(self, tag: str) -> None:
        """Close the innermost open element of this name, if any, and what is open inside it."""
        if any(opened[0] == tag for opened in self._open):
            while self._pop() != tag:
                pass

    def _close_implied(self, tag: str) -> None:
        """End the paragraph or list item that this start tag ends without saying so."""
        while self._open and (self._open[-1][0] in ("p", "a") or self._open[-1][0] in _CLOSED_BY_NEXT.get(tag, ())):
            if self._open[-1][0] == "a" and not any(opened[0] == "p" for opened in self._open):
                break
            self._pop()
        self._end("p")  # with inline elements left open in the paragraph

    def _pop(self) -> str:
        tag, out, self._around = self._open.pop()
        self._count(tag, out, -1)
        return tag

    def _count(self, tag: str, out: bool, by: int) -> None:
        self._left_out += by * out
        self._links += by * (tag == "a")
        self._articles += by * (tag in _ARTICLE)

    def _end_block(self) -> None:
        if self._parts:
            self._blocks.append((self._parts, self._articles > 0, self._heading))
        self._parts, self._heading = [], False


def _is_furniture(tag: str, attrs: dict[str, str | None], in_article: bool) -> bool:
    if tag in _NEVER_TEXT or (tag == "header" and not in_article):
        return True
    if tag in ("html", "body") or tag in _ARTICLE:
        return False
    hidden = "hidden" in attrs or attrs.get("aria-hidden") == "true" or "display:none" in (attrs.get("style") or "").replace(" ", "")
    return hidden or attrs.get("role") in _FURNITURE_ROLES


def _furniture_names(tag: str, attrs: dict[str, str | None]) -> set[str]:
    """The furniture names in an element's class and id, or that it is a form; some sites put such an element around the whole page."""
    if tag in ("html", "body") or tag in _ARTICLE:
        return set()
    names = re.sub(r"(?<=[a-z])(?=[A-Z])", "-", f"{attrs.get('class') or ''} {attrs.get('id') or ''}").lower().split()
    words = (set(re.findall(r"[^\W\d_]+", name)) for name in names)
    found = {"form"} if tag == "form" else set()
    return found.union(*(w & _FURNITURE_NAMES for w in words if w <= _FURNITURE_NAMES | _NAME_FILLERS))


def _runs(text: str, stop_density: float) -> bool:
    """Whether so many of the words are stop words."""
    words = text.lower().split()
    return sum(w.strip(".,;:!?\"'()") in STOP_WORDS for w in words) >= stop_density * len(words)


def _first_pass(blocks: list[Block], language: str, stop_density: float, link_density: float, long_chars: int) -> list[bool | None]:
    """For each block: text, furniture, or None where it is too short to tell or its language has no stop words here."""
    labels: list[bool | None] = [True if b.inside else False if b.linked > link_density * len(b.text) else None for b in blocks]
    running = {i: _runs(b.text, stop_density) for i, b in enumerate(blocks) if labels[i] is None and len(b.text) >= long_chars}
    if sum(len(b.text) for b in blocks if b.inside) > sum(len(blocks[i].text) for i in running):
        return [None if label is None and b.heading else bool(label) for b, label in zip(blocks, labels, strict=True)]
    # a page may name no language, or a wrong one: then no long block has stop words
    if language in STOP_WORD_LANGUAGES | {""} and any(running.values()):
        for i, label in running.items():
            labels[i] = label
    return labels


def main_text(html: str | None, stop_density: float = 0.15, link_density: float = 0.5, long_chars: int = 80) -> str:
    """The article of a page, one block per line; empty if there is none.

    Navigation, headers, footers, side bars, notices, adverts, forms, comments and
    hidden elements are left out by element, role or name; forms and elements known
    by name alone are not if they contain the article. The other blocks pass
    two rules. First, a block in an ``article`` or ``main`` element is text, and if these hold
    more than the long blocks elsewhere, all others but headings are furniture. If not,
    one mostly of links is furniture, a long one with many stop words is text, and a
    long one without them is furniture if the page's language has a stop-word list.
    Then each block still undecided takes the label of its nearest decided
    neighbours: text if either side is (a heading: if the following one is). A page
    without any decided text keeps its undecided blocks.
    """
    parser = _Blocks()
    parser.feed(html or "")
    blocks = parser.finish(long_chars)
    labels = _first_pass(blocks, parser.language, stop_density, link_density, long_chars)
    before, after = _nearest(labels), _nearest(labels[::-1])[::-1]
    kept = []
    for block, label, left, right in zip(blocks, labels, before, after, strict=True):
        if label is None:
            near = [right] if block.heading else [left, right]
            label = any(near) or True not in labels
        if label:
            kept.append(block.text)
    return "\n".join(kept)


def _nearest(labels: list[bool | None]) -> list[bool | None]:
    """For each block the label of the last decided block before it."""
    found, last = [], None
    for label in labels:
        found.append(last)
        last = last if label is None else label
    return found


def extract_main_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """``pages`` with column ``text``: the main text of each page.

    NULL, empty and article-less pages have an empty text. Rows are neither
    dropped nor merged; a column already named ``text`` is replaced.
    """
    ship_package(pages.sparkSession)
    pages = pages.drop("text") if html != "text" else pages

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(page) for page in batch[html].to_pylist()], pa.string())
            kept = [c for c in batch.schema.names if c not in (html, "text")]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), texts], [*kept, "text"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pages.schema if f.name != html)
    return pages.mapInArrow(rows, f"{schema}, text string" if schema else "text string")
