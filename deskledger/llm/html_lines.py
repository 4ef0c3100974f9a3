"""Split an HTML page into text lines annotated with metadata derived from the markup."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

# Block elements start a new line, void elements have no content, and invisible ones are skipped.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav "
    "ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INVISIBLE_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PROSE_TAGS = _HEADING_TAGS | frozenset(
    "blockquote caption dd dt figcaption li p pre td th".split()
)
# Maps a start tag to the open elements it implicitly closes (HTML optional end tags).
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
}
_IMPLIED_END_TAGS |= {"th": {"td", "th"}, "tr": {"td", "th", "tr"}}

# Boilerplate tags, keywords that indicate boilerplate in a class, id or role, and neutral
# qualifiers that are ignored when matching those keywords.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts banner breadcrumb breadcrumbs "
    "comment comments complementary consent contentinfo cookie cookies dialog footer masthead menu "
    "modal nav navbar navigation newsletter notice pagination popup promo related replies reply "
    "share sharing sidebar social sponsor sponsored subscribe toolbar topbar widget".split()
)
_QUALIFIERS = frozenset(
    "area articles bar block body bottom box button buttons container content form global icons "
    "inner item items left link links list main page panel post posts primary right secondary "
    "section signup site slot stories top unit wrap wrapper".split()
)
_NAME_WORDS = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


class Line(NamedTuple):
    """A block of text. ``is_content`` is False if the markup alone rules it out as main content.

    ``parent`` is the container id of a prose element such as a paragraph or heading; it is 0 for
    other lines and those directly in the body. ``in_article`` flags prose inside article markup.
    """

    text: str
    is_content: bool
    parent: int
    in_article: bool


@dataclass(slots=True)
class _Element:
    """An open element, including the state inherited from its ancestors."""

    tag: str = ""
    block: str = ""
    box: int = 0
    mark: int = 0
    article: int = 0
    is_prose: bool = False
    is_unseen: bool = False
    in_link: bool = False
    in_main: bool = False


@dataclass(slots=True)
class _BoilerplateMarker:
    """An element marked as boilerplate by tag or name, linked to its nearest marked ancestor."""

    tag: str = ""
    parent: int = 0
    depth: int = 0


class _Block(NamedTuple):
    text: str
    element: _Element
    is_mostly_links: bool


def _is_boilerplate_name(name: str, in_content: bool) -> bool:
    """Check if a whole name denotes boilerplate: ``site-footer`` does, ``has-comments`` does not."""
    words = {word.lower() for word in _NAME_WORDS.findall(name)} - _QUALIFIERS
    return bool(words) and words - _BOILERPLATE_WORDS <= (
        set() if in_content else {"header"}
    )


class _Parser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[_Block] = []
        self.marks = [_BoilerplateMarker()]
        self.articles: dict[int, int] = {}
        self._open = [_Element()]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[tuple[str, _Element]] = []
        self._opened = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
        if tag in _BLOCK_TAGS and tag != "br":
            while (
                block := self._open[-1].block
            ) == "p" or block in _IMPLIED_END_TAGS.get(tag, ()):
                self.handle_endtag(block)
        if tag not in _VOID_TAGS:
            self._opened += 1
            self._open.append(self._element(tag, dict(attrs), self._open[-1]))
            self._open_tags[tag] += 1

    def _element(self, tag: str, attrs: dict, parent: _Element) -> _Element:
        names = (
            " ".join(attrs.get(name) or "" for name in ("class", "id", "role"))
            if attrs
            else ""
        )
        if tag in _HEADING_TAGS:
            # Heading ids are generated from the heading text, so only check the class.
            names = attrs.get("class") or ""
        is_root = tag in ("html", "body")
        is_article = tag == "article" or attrs.get("itemprop") == "articleBody"
        in_content = parent.article > 0 or parent.in_main
        is_boilerplate_tag = tag in _BOILERPLATE_TAGS and not (
            tag == "header" and in_content
        )
        marker_id = parent.mark
        if not is_root and (
            is_boilerplate_tag
            or any(_is_boilerplate_name(n, in_content) for n in names.split())
        ):
            marker_id = len(self.marks)
            self.marks.append(
                _BoilerplateMarker(tag, parent.mark, self.marks[parent.mark].depth + 1)
            )
        if is_article:
            self.articles[self._opened] = marker_id
        is_hidden = "hidden" in attrs or bool(
            _HIDDEN_STYLE.search(attrs.get("style") or "")
        )
        return _Element(
            tag=tag,
            block=tag if tag in _BLOCK_TAGS or tag in _INVISIBLE_TAGS else parent.block,
            box=(
                self._opened
                if tag in ("article", "div", "main", "section")
                else parent.box
            ),
            mark=marker_id,
            article=self._opened if is_article else parent.article,
            is_prose=(
                (tag in _PROSE_TAGS or is_article)
                if tag in _BLOCK_TAGS
                else parent.is_prose
            ),
            is_unseen=parent.is_unseen
            or tag in _INVISIBLE_TAGS
            or (is_hidden and not is_root),
            in_link=parent.in_link or (tag == "a" and "href" in attrs),
            in_main=parent.in_main or tag == "main" or attrs.get("role") == "main",
        )

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
        while self._open_tags[tag]:
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1
            if closed_tag == tag:
                break

    def handle_data(self, data: str) -> None:
        if not self._open[-1].is_unseen:
            self._pieces.append((data, self._open[-1]))

    def parse_marked_section(self, start: int, report: bool = True) -> int:
        """Parse ``<![...>`` as a comment, as browsers do; the base class fails on unknown ones."""
        return self.parse_bogus_comment(start, report)

    def end_block(self) -> None:
        """Flush the buffered text as a block, dropping any inline boilerplate."""
        fragments, self._pieces = self._pieces, []
        text_elements = [element for data, element in fragments if data.strip()]
        if text_elements:
            element = min(text_elements, key=lambda e: self.marks[e.mark].depth)
            fragments = [
                fragment for fragment in fragments if fragment[1].mark == element.mark
            ]
            text = " ".join("".join(data for data, _ in fragments).split())
            link_chars = sum(len(data.strip()) for data, e in fragments if e.in_link)
            self.blocks.append(_Block(text, element, 2 * link_chars > len(text)))


def _find_page_wrappers(parser: _Parser) -> set[int]:
    """Find markers that wrap the main heading and most text, and forms that wrap page sections."""
    text_lengths, heading_markers = Counter(), set()
    for block in parser.blocks:
        text_lengths[block.element.mark] += len(block.text)
        if block.element.block == "h1" or block.element.in_main:
            heading_markers.add(block.element.mark)
    section_markers = {
        *parser.articles.values(),
        *(m.parent for m in parser.marks if m.tag == "nav"),
    }
    for marker_id in range(len(parser.marks) - 1, 0, -1):
        parent_id = parser.marks[marker_id].parent
        text_lengths[parent_id] += text_lengths[marker_id]
        for marker_ids in (heading_markers, section_markers):
            if marker_id in marker_ids:
                marker_ids.add(parent_id)
    form_markers = {
        i for i in heading_markers | section_markers if parser.marks[i].tag == "form"
    }
    return form_markers | {
        i for i in heading_markers if 2 * text_lengths[i] > text_lengths[0]
    }


def _find_article_wrappers(parser: _Parser) -> set[int]:
    """Find the markers on and above the main article (lowest marker depth, then longest text).

    Returns an empty set if the page has as much unmarked body text, implying a comment or teaser.
    """
    lengths, unmarked_length = Counter(), 0
    for text, element, is_mostly_links in parser.blocks:
        if element.mark == parser.articles.get(element.article):
            lengths[element.article] += len(text)
        if not (element.mark or is_mostly_links or element.block in _HEADING_TAGS):
            unmarked_length += len(text)
    sort_keys = (
        (parser.marks[m].depth, -lengths[article], m)
        for article, m in parser.articles.items()
    )
    _, neg_length, marker_id = min(sort_keys, default=(0, 0, 0))
    wrappers = set()
    while marker_id and -neg_length > unmarked_length:
        wrappers.add(marker_id)
        marker_id = parser.marks[marker_id].parent
    return wrappers


def extract_lines(html: str) -> list[Line]:
    """Return the visible blocks in document order, with entities decoded and whitespace collapsed.

    Malformed markup is parsed leniently, and a truncated trailing tag or comment is dropped.
    """
    parser = _Parser()
    parser.feed(html)
    if not re.match("<[a-zA-Z/!?]", parser.rawdata):
        parser.close()
    parser.end_block()

    wrappers = _find_page_wrappers(parser) | _find_article_wrappers(parser)
    allows_content = [True]
    for marker_id, marker in enumerate(parser.marks[1:], 1):
        allows_content.append(marker_id in wrappers and allows_content[marker.parent])

    def score_block(block: _Block) -> int:
        """Return 0 for boilerplate and link lists, 1 for body, 2 for main and 3 for article text."""
        element = block.element
        if not allows_content[element.mark]:
            return 0
        return (
            3
            if element.article
            else 0 if block.is_mostly_links else 1 + element.in_main
        )

    best_score = max([1, *map(score_block, parser.blocks)])
    return [
        Line(
            block.text,
            score_block(block) == best_score,
            block.element.box if block.element.is_prose else 0,
            block.element.is_prose and block.element.article > 0,
        )
        for block in parser.blocks
    ]
