"""Split an HTML page into the leaf blocks of its DOM and extract markup and text features for each."""

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

from tickloom.llm.kernels.outline import Box, in_body, in_comment_section

# HTML elements grouped by how they are rendered.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INVISIBLE_TAGS = frozenset(
    "audio canvas iframe noscript object script select style svg template textarea title video".split()
)
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table "
    "tbody td tfoot th thead tr ul".split()
)
# The open elements that each start tag implicitly closes, in addition to a paragraph.
_IMPLIED_END_TAGS = {
    "dd": "dd dt",
    "dt": "dd dt",
    "li": "li",
    "td": "td th",
    "th": "td th",
    "tr": "td th tr",
}

# Tags, and words in a class, id or role, that indicate main content or boilerplate.
_CONTENT_TAGS = frozenset("article main".split())
_CONTENT_HINTS = frozenset("article articlebody content entry main post story".split())
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header label menu nav".split()
)
_ADVERT_HINTS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising promo sponsor sponsored".split()
)
_BOILERPLATE_HINTS = _ADVERT_HINTS | frozenset(
    "alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies copyright "
    "dialog disqus foot footer gdpr header login masthead menu modal nav navbar navigation newsletter notice "
    "pagination popup related replies reply search share sharing side sidebar signup social subscribe toolbar topbar "
    "widget".split()
)
# Modifier and taxonomy classes, such as `has-sidebar` or `tag-social`, which do not describe the element's own role.
_QUALIFIER_PATTERN = re.compile(r"\S*\b(?:category|has|no|tag|with)[-_]\S+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

CONTENT = "content"
FURNITURE = "furniture"
OUTSIDE = "outside"
UNMARKED = "unmarked"


class Element(NamedTuple):
    """An open element and its inherited state. `zoned_by` is the tag of the element that set `zone`."""

    tag: str = ""
    block: str = "body"
    ancestors: frozenset[str] = frozenset()
    zone: str = OUTSIDE
    zoned_by: str = ""
    unseen: bool = False
    link: bool = False

    def child(self, tag: str, attributes: dict[str, str | None]) -> "Element":
        """Create the child element for a start tag inside this element."""
        hidden = "hidden" in attributes or bool(
            _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
        )
        zone = self._zone_set_by(tag, attributes)
        return Element(
            tag,
            *(
                (tag, self.ancestors | {tag})
                if tag in _BLOCK_TAGS
                else (self.block, self.ancestors)
            ),
            *((zone, tag) if zone else (self.zone, self.zoned_by)),
            self.unseen or hidden or tag in _INVISIBLE_TAGS,
            self.link or tag == "a",
        )

    def _zone_set_by(self, tag: str, attributes: dict[str, str | None]) -> str | None:
        if tag == "main" or attributes.get("role") == "main":
            return CONTENT
        hints = frozenset()
        if attributes and tag not in ("html", "body"):
            names = " ".join(
                attributes.get(name) or ""
                for name in ("class", "id", "role", "itemprop")
            )
            hints = {
                word.lower()
                for word in re.findall(
                    r"[A-Z]?[a-z]+|[A-Z]+", _QUALIFIER_PATTERN.sub("", names)
                )
            }
        is_content_header = self.zone == CONTENT and (
            tag == "header" or "header" in hints
        )
        if is_content_header:
            return FURNITURE if "article" not in self.ancestors else None
        if tag in _BOILERPLATE_TAGS or hints & (
            _BOILERPLATE_HINTS if tag in _BLOCK_TAGS else _ADVERT_HINTS
        ):
            return FURNITURE
        # Some frameworks wrap the whole page in a form. Articles nested in any other boilerplate remain boilerplate.
        allows_content = self.zone != FURNITURE or self.zoned_by == "form"
        return (
            CONTENT
            if allows_content
            and (tag in _CONTENT_TAGS or tag in _BLOCK_TAGS and hints & _CONTENT_HINTS)
            else None
        )


class Block(NamedTuple):
    """A contiguous run of text between block-level element boundaries."""

    text: str
    link_share: float
    element: Element
    box: Box


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.blocks: list[Block] = []
        self._path, self._open = [Element()], Counter()
        self._run: list[tuple[str, Element]] = []
        self._box = Box()

    def _end_block(self) -> None:
        if text := " ".join("".join([part for part, _ in self._run]).split()):
            link_chars = sum(
                len(part.strip()) for part, element in self._run if element.link
            )
            self.blocks.append(
                Block(text, min(link_chars / len(text), 1), self._run[0][1], self._box)
            )
        self._run = []

    def _end_box(self) -> None:
        self._end_block()
        self._box.stop = len(self.blocks)
        self._box = self._box.parent

    def close(self) -> None:
        super().close()
        while self._box:
            self._end_box()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS and not self._path[-1].unseen:
            self._end_block()
            while self._path[-1].block in (
                "p",
                *_IMPLIED_END_TAGS.get(tag, "").split(),
            ):
                self.handle_endtag(self._path[-1].block)
        if tag == "br":
            self.handle_data(" ")
        elif tag not in _VOID_TAGS:
            attributes = dict(attrs)
            self._path.append(self._path[-1].child(tag, attributes))
            self._open[tag] += 1
            if tag in _BLOCK_TAGS and not self._path[-1].unseen:
                self._box = Box(
                    tag, attributes.get("class") or "", self._box, len(self.blocks)
                )

    def handle_endtag(self, tag: str) -> None:
        remaining = self._open[tag] - 1
        while self._open[tag] > remaining >= 0:
            closed = self._path.pop()
            self._open[closed.tag] -= 1
            if closed.tag in _BLOCK_TAGS and not closed.unseen:
                self._end_box()

    def handle_data(self, data: str) -> None:
        element = self._path[-1]
        # Skip inline boilerplate, such as a button in a paragraph, without splitting the block.
        if not element.unseen and (
            element.zone != FURNITURE or element.zoned_by in _BLOCK_TAGS
        ):
            self._run.append((data, element))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse `<![...` as a comment, as browsers do. The base class raises on unknown keywords."""
        return self.parse_bogus_comment(i, report)


def leaf_blocks(html: bytes) -> list[Block]:
    """Return a page's visible blocks in order, with character references decoded and whitespace collapsed."""
    parser = _BlockParser()
    # A numeric reference with thousands of digits would exceed Python's integer string conversion limit.
    parser.feed(re.sub(r"&#\d{64,};?", "�", html.decode(errors="replace")))
    parser.close()
    return parser.blocks


def _resolve_zones(blocks: list[Block]) -> list[str]:
    """Resolve each block's zone using the whole page. An article's siblings do not inherit a wrapper's content zone."""
    content = [block.element for block in blocks if block.element.zone == CONTENT]
    has_article = any("article" in element.ancestors for element in content)

    def resolve_zone(element: Element) -> str:
        outside_article = (
            element.zone == CONTENT
            and has_article
            and "article" not in element.ancestors
        )
        return (
            UNMARKED
            if outside_article or element.zone == OUTSIDE and not content
            else element.zone
        )

    comment_mask = in_comment_section(
        [block.box for block in blocks], [block.text for block in blocks]
    )
    return [
        FURNITURE if is_comment else resolve_zone(block.element)
        for block, is_comment in zip(blocks, comment_mask, strict=True)
    ]


def zone_features(blocks: list[Block], zones: list[str]) -> list[list[str]]:
    """Return each block's zone and, for unmarked blocks, whether the page structure puts it in the article body."""
    if UNMARKED not in zones:
        return [[f"zone:{zone}"] for zone in zones]
    non_link_lengths = [len(block.text) * (1 - block.link_share) for block in blocks]
    prose_lengths = [
        0 if zone == FURNITURE else length
        for length, zone in zip(non_link_lengths, zones, strict=True)
    ]
    body_mask = in_body([block.box for block in blocks], prose_lengths)
    return [
        [f"zone:{zone}", f"body:{is_body}"] if zone == UNMARKED else [f"zone:{zone}"]
        for zone, is_body in zip(zones, body_mask, strict=True)
    ]


def markup_features(blocks: list[Block]) -> list[list[str]]:
    """Return each block's `zone_features`, its own tag and the tags of its ancestors."""
    return [
        [
            *zone,
            f"tag:{block.element.block}",
            *(f"in:{tag}" for tag in sorted(block.element.ancestors)),
        ]
        for block, zone in zip(
            blocks, zone_features(blocks, _resolve_zones(blocks)), strict=True
        )
    ]


def text_features(blocks: list[Block]) -> list[list[str]]:
    """Return each block's length, link density, punctuation, headline and page position features."""
    return [
        [
            f"words:{min((text.count(' ') + 1).bit_length(), 7)}",
            f"links:{round(3 * link_density)}",
            f"sentence:{text[-1] in '.!?。'}",
            f"legal:{'©' in text}",
            f"headline:{element.block == 'h1'}",
            f"place:{'first' if index == 0 else 'last' if index == len(blocks) - 1 else 'inner'}",
        ]
        for index, (text, link_density, element, _) in enumerate(blocks)
    ]
