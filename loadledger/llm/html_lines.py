"""Extract visible text from HTML as one line per block, classifying each line by its markup."""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

# Zones assigned to a line based on its markup: unclassified, inside the article, article prose,
# or boilerplate.
UNMARKED, IN_ARTICLE, PROSE, FURNITURE = range(4)

# HTML tag categories.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
_PROSE_TAGS = frozenset(
    "blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre td th".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
_CONTAINER_TAGS = frozenset(
    "address article body center details div dl fieldset figure form header hgroup hr html legend main ol section "
    "summary table tbody tfoot thead tr ul".split()
)
_BLOCK_TAGS = _PROSE_TAGS | _BOILERPLATE_TAGS | _CONTAINER_TAGS
# Open blocks that each start tag implicitly closes. Every block tag also closes an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}

# Tokens in a block's class, id or role that indicate boilerplate.
_BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement advertising adverts breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies footer menu modal nav navbar navigation newsletter pagination popup promo related "
    "replies reply share sharing social sponsor sponsored subscribe".split()
)
# Tokens and tags that indicate boilerplate outside an article, but may also wrap one or be part of one.
_LAYOUT_NAMES = frozenset("banner form header masthead notice sidebar widget".split())
_ARTICLE_PART_NAMES = frozenset(["header"])
# Modifier classes such as "has-comments" or "tag-social" do not identify a block's purpose.
_MODIFIER_CLASS_PATTERN = re.compile(r"(?<!\S)(?:category|has|is|no|tag|with)[-_]\S*")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class Line(NamedTuple):
    text: str
    zone: int


class _Element(NamedTuple):
    """Parser state for an open element, including the state inherited from its ancestors."""

    tag: str = ""
    block: str = ""
    zone: int = UNMARKED
    may_hold_article: bool = True
    is_seen: bool = True
    in_link: bool = False


def _attribute_tokens(attributes: dict[str, str | None]) -> set[str]:
    values = " ".join(filter(None, map(attributes.get, ("class", "id", "role"))))
    return (
        set(re.findall("[a-z]+", _MODIFIER_CLASS_PATTERN.sub("", values.lower())))
        if values
        else set()
    )


def _classify_block(
    tag: str, attributes: dict[str, str | None], parent: _Element
) -> tuple[int, bool]:
    """Return the block's zone and whether a nested article can still be the page's main content."""
    if tag == "main" or attributes.get("role") == "main":
        return IN_ARTICLE, True
    tokens = set() if tag in ("html", "body") else _attribute_tokens(attributes) | {tag}
    if tag in _BOILERPLATE_TAGS or tokens & _BOILERPLATE_NAMES:
        return FURNITURE, False
    if tag == "article" and parent.may_hold_article:
        return IN_ARTICLE, True
    in_article = parent.zone in (IN_ARTICLE, PROSE)
    if (tokens - _ARTICLE_PART_NAMES if in_article else tokens) & _LAYOUT_NAMES:
        return FURNITURE, parent.may_hold_article
    return (
        PROSE if in_article and tag in _PROSE_TAGS else parent.zone
    ), parent.may_hold_article


class _LineCollector(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.lines: list[Line] = []
        self._open = [_Element()]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._only_links = True

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            self.end_line()
            while (
                block := self._open[-1].block
            ) == "p" or block in _IMPLIED_END_TAGS.get(tag, ()):
                self.handle_endtag(block)
        if tag == "br":
            self.handle_data(" ")
        if tag in _VOID_TAGS:
            return
        parent, attributes = self._open[-1], dict(attrs)
        is_hidden = (
            tag in _IGNORED_TAGS
            or "hidden" in attributes
            or _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
        )
        if tag in _BLOCK_TAGS:
            block_context = tag, *_classify_block(tag, attributes, parent)
        else:
            block_context = parent.block, parent.zone, parent.may_hold_article
        is_visible = parent.is_seen and not is_hidden
        in_link = parent.in_link or "href" in attributes
        self._open.append(_Element(tag, *block_context, is_visible, in_link))
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_line()
        while self._open_tags[tag]:
            if self._open[-1].tag in _BLOCK_TAGS:
                self.end_line()
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1
            if closed_tag == tag:
                break

    def handle_data(self, data: str) -> None:
        if self._open[-1].is_seen:
            self._pieces.append(data)
            self._only_links = self._only_links and (
                self._open[-1].in_link or data.isspace()
            )

    def parse_marked_section(self, i: int, report: bool = True) -> int:
        """Skip ``<![ ... >`` as browsers do; the base implementation raises on unknown section types."""
        return self.parse_bogus_comment(i, report)

    def end_line(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            zone = self._open[-1].zone
            self.lines.append(
                Line(text, FURNITURE if zone == UNMARKED and self._only_links else zone)
            )
        self._pieces, self._only_links = [], True


def extract_text_lines(html: str) -> list[Line]:
    """Return the text lines in document order, with character references decoded and whitespace collapsed."""
    collector = _LineCollector()
    collector.feed(html)
    # A truncated page may end in an incomplete tag or comment, which must not be flushed as text.
    if not collector.rawdata.startswith("<"):
        collector.close()
    collector.end_line()
    return collector.lines
