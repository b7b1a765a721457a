"""Parse HTML into visible text blocks annotated with their position in the DOM."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import dropwhile, takewhile
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

# Block-level elements, which delimit text blocks.
BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table tbody
    td tfoot th thead tr ul""".split()
)
# Elements with no content or end tag.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose content is excluded from the extracted text.
SKIPPED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
# Optional end tags: maps a start tag to the open elements it implicitly closes.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"tr"},
}

# Tags, ARIA roles and class/id keywords that indicate boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav".split())
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
BOILERPLATE_KEYWORDS = frozenset(
    """ad ads adsense adv advert advertisement advertising adverts aside banner breadcrumb breadcrumbs comment comments
    consent cookie cookies copyright crumbs disclaimer discussion disqus foot footer gdpr login masthead menu modal nav
    navbar navigation newsletter notice pager pagination popup promo recommended related replies reply respond share
    sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar trending widget""".split()
)
# Tags (also matched as ARIA roles) and class/id keywords that indicate article content.
ARTICLE_TAGS = frozenset({"article", "main"})
ARTICLE_KEYWORDS = frozenset("article content entry main post story".split())
# Headings that end the article: their following siblings are not article content.
ARTICLE_END_PATTERN = re.compile(
    r"(?i)(\d+ |reader )?(comments|replies|responses)( \(\d+\))?:?"
    r"|leave a (comment|reply)|related (articles|posts|stories)"
)

# Maximum tree distance between the main content element and its title.
_MAX_TITLE_DISTANCE = 4
# Character references with thousands of digits exceed Python's integer string conversion limit.
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#\d{100,};?")
# Modifier classes such as "has-sidebar" and "tag-social" describe an element's contents or topic, not its role.
_MODIFIER_CLASS_PATTERN = re.compile(
    r"(?<![a-z])(has|with|without|no|tag|category)[-_]\S+"
)
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class Block(NamedTuple):
    """A run of text between block boundaries, with whitespace collapsed."""

    text: str
    tag: str
    # Link density: the fraction of the text inside links.
    link_share: float
    # Whether the markup indicates boilerplate (menus, ads, comments, etc.) or article content.
    in_margin: bool
    in_article: bool
    # Whether the block is in the main content, the subtree with the most prose.
    in_core: bool
    # Tree distance from the previous block, and the index of the last similar block with the same parent.
    distance: int
    twin: int | None


_BLOCKS_TYPE = pa.list_(
    pa.struct(
        {
            "text": pa.string(),
            "tag": pa.string(),
            "link_share": pa.float64(),
            "in_margin": pa.bool_(),
            "in_article": pa.bool_(),
            "in_core": pa.bool_(),
            "distance": pa.int32(),
            "twin": pa.int32(),
        }
    )
)


def extract_blocks(html: Column) -> Column:
    """Parse a non-null HTML column into an array of :class:`Block` structs."""

    @F.arrow_udf(from_arrow_type(_BLOCKS_TYPE))
    def parse(pages: pa.Array) -> pa.Array:
        return pa.array(
            (split_blocks(page.as_py()) for page in pages),
            _BLOCKS_TYPE,
            size=len(pages),
        )

    return parse(html)


def split_blocks(html: str) -> list[Block]:
    """Return a page's blocks in document order. Malformed markup is repaired much as in a browser."""
    parser = _BlockParser()
    parser.feed(_OVERLONG_CHARREF_PATTERN.sub("\ufffd", html.removeprefix("\ufeff")))
    parser.close()
    _mark_boilerplate(parser.elements, parser.runs)
    _mark_main_content(parser.elements, parser.runs)
    blocks = []
    last_index_by_key = {}
    previous = parser.elements[0]
    for text, link_density, element in parser.runs:
        key = element.parent, element.tag, element.in_margin
        flags = element.in_margin, element.in_article, element.in_core
        blocks.append(
            Block(
                text,
                element.tag,
                link_density,
                *flags,
                _tree_distance(previous, element),
                last_index_by_key.get(key),
            )
        )
        last_index_by_key[key], previous = len(blocks) - 1, element
    return blocks


@dataclass(eq=False, slots=True)
class _Element:
    tag: str
    parent: "_Element | None" = None
    depth: int = 0
    # Signature shared by elements with the same tag and class path, such as an article's sections.
    style: int = 0
    # The nearest block-level ancestor, or the element itself if it is block-level.
    block: "_Element | None" = None
    is_unread: bool = False
    in_link: bool = False
    in_margin: bool = False
    in_article: bool = False
    in_core: bool = False
    seems_margin: bool = False
    holds_title: bool = False
    chars: int = 0


class _TextRun(NamedTuple):
    text: str
    link_share: float
    element: _Element

    @property
    def prose_chars(self) -> int:
        return round(len(self.text) * (1 - self.link_share))


class _BlockParser(HTMLParser):
    """HTML parser that collects ``elements`` and text ``runs`` in document order."""

    def __init__(self) -> None:
        super().__init__()
        self._top = _Element("")
        self._top.block = self._top
        self._open = Counter()
        self._parts, self._link_parts = [], []
        self.elements, self.runs = [self._top], []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            self._end_run()
            if self._top.block.tag == "p":
                self.handle_endtag("p")
            if tag == "tr" and self._top.block.tag in IMPLIED_END_TAGS["td"]:
                self.handle_endtag(self._top.block.tag)
            if self._top.block.tag in IMPLIED_END_TAGS.get(tag, ()):
                self.handle_endtag(self._top.block.tag)
        elif tag == "a":
            self.handle_endtag(tag)
        elif tag == "br":
            self.handle_data(" ")
        if tag not in VOID_TAGS:
            self._top = _open_element(
                tag, {name: value or "" for name, value in attrs}, self._top
            )
            self._open[tag] += 1
            self.elements.append(self._top)

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_run()
        is_open = self._open[tag]
        while is_open:
            closed = self._top
            if closed.block is closed:
                self._end_run()
            self._open[closed.tag] -= 1
            self._top, is_open = closed.parent, closed.tag != tag

    def handle_data(self, data: str) -> None:
        if not self._top.is_unread:
            self._parts.append(data)
            if self._top.in_link:
                self._link_parts.append(data)

    def parse_marked_section(self, start: int, report: bool = True) -> int:
        """Treat ``<![...`` as a comment, as browsers do. The standard parser raises on most such sections."""
        return self.parse_bogus_comment(start, report)

    def close(self) -> None:
        super().close()
        self._top = self._top.block
        self._top.is_unread = False
        self._end_run()

    def _end_run(self) -> None:
        if self._parts and not self._top.is_unread:
            if words := "".join(self._parts).split():
                link_chars = sum(map(len, "".join(self._link_parts).split()))
                self.runs.append(
                    _TextRun(
                        " ".join(words),
                        link_chars and link_chars / sum(map(len, words)),
                        self._top.block,
                    )
                )
            self._parts, self._link_parts = [], []


def _open_element(tag: str, attrs: dict[str, str], parent: _Element) -> _Element:
    element = _Element(tag, parent, parent.depth + 1)
    element.block = element if tag in BLOCK_TAGS else parent.block
    is_repeatable = tag == "section" or (tag != "article" and attrs.get("class"))
    element.style = (
        hash((parent.style, tag, attrs.get("class"))) if is_repeatable else id(element)
    )
    role = attrs.get("role")
    tokens = set()
    is_hidden = False
    if attrs and tag not in ("html", "body"):
        names = " ".join(attrs.get(name, "") for name in ("class", "id", "itemprop"))
        tokens = {
            token.lower()
            for token in _NAME_TOKEN_PATTERN.findall(
                _MODIFIER_CLASS_PATTERN.sub("", names)
            )
        }
        style = attrs.get("style", "")
        is_hidden = (
            "hidden" in attrs
            or attrs.get("aria-hidden") == "true"
            or bool(_HIDDEN_STYLE_PATTERN.search(style))
        )
    element.is_unread = parent.is_unread or tag in SKIPPED_TAGS or is_hidden
    element.in_link = parent.in_link or (tag == "a" and "href" in attrs)
    element.in_article = parent.in_article or bool(
        {tag, role} & ARTICLE_TAGS or tokens & ARTICLE_KEYWORDS
    )
    # A header inside the article may contain its title, and a keyword match or a form may wrap the whole page.
    is_header = tag == "header" or "header" in tokens
    element.in_margin = role in BOILERPLATE_ROLES or (
        tag in BOILERPLATE_TAGS and not (is_header and parent.in_article)
    )
    element.seems_margin = (
        is_header or tag == "form" or bool(tokens & BOILERPLATE_KEYWORDS)
    )
    return element


def _mark_boilerplate(elements: list[_Element], runs: list[_TextRun]) -> None:
    """Confirm boilerplate candidates using page-level context and propagate the flag to descendants."""
    end_headings = set()
    for run in runs:
        run.element.chars += run.prose_chars
        if (
            run.element.tag in ("h2", "h3", "h4", "h5")
            and not run.link_share
            and ARTICLE_END_PATTERN.fullmatch(run.text)
        ):
            end_headings.add(run.element)
    for element in reversed(elements[1:]):
        element.holds_title |= element.tag in ("h1", "main")
        element.parent.holds_title |= element.holds_title and not element.in_margin
        element.parent.chars += element.chars
    page_chars = elements[0].chars
    ended_parents = set()
    for element in elements[1:]:
        if element in end_headings:
            ended_parents.add(element.parent)
        has_article = element.holds_title and (
            element.in_article or 2 * element.chars > page_chars
        )
        wraps_page = element.chars == page_chars and element.tag == "form"
        is_candidate = element.seems_margin or element.parent in ended_parents
        element.in_margin |= element.parent.in_margin or (
            is_candidate and not (has_article or wraps_page)
        )


def _mark_main_content(elements: list[_Element], runs: list[_TextRun]) -> None:
    """Mark the element with the highest prose score, those sharing its signature, and its title and lead."""
    runs, scores = [run for run in runs if not run.element.in_margin], Counter()
    for run in runs:
        container = (
            run.element
            if run.element.tag in ARTICLE_TAGS
            else run.element.parent or run.element
        )
        for element, weight in ((container, 1), (container.parent or container, 0.5)):
            scores[element] += (
                weight
                * run.prose_chars
                * 3 ** (element.in_article + element.holds_title)
            )
    if not scores:
        return
    content_root = element = max(scores, key=scores.get)
    while element and element.tag != "article":
        element = element.parent
    content_root = element or content_root
    for element in elements:
        element.in_core = element.style == content_root.style or bool(
            element.parent and element.parent.in_core
        )
    leading_runs = list(takewhile(lambda run: not run.element.in_core, runs))
    for run in dropwhile(
        lambda run: run.element.tag != "h1"
        or _tree_distance(run.element, content_root) > _MAX_TITLE_DISTANCE,
        leading_runs,
    ):
        run.element.in_core = not content_root.holds_title


def _tree_distance(left: _Element, right: _Element) -> int:
    """Return the length of the path between two elements."""
    distance = 0
    while left is not right:
        left, right = (
            (left.parent, right) if left.depth >= right.depth else (left, right.parent)
        )
        distance += 1
    return distance
