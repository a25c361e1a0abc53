"""Strip HTML markup from a web page and extract its text blocks as a list of lines.

Line breaks in the source are ignored because many pages are minified. Lines follow the element
structure instead: each text block is one line, and multi-line container boundaries become gaps.
"""

import html
import re
from collections import Counter
from enum import IntEnum
from typing import NamedTuple

# HTML tags grouped by role.
_RAW_TEXT_TAGS = "script|style|title|textarea|noscript|iframe"
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_CONTAINER_TAGS = set(
    "article aside body center div footer form header main nav section td".split()
)
_BLOCK_TAGS = (
    _CONTAINER_TAGS
    | _HEADING_TAGS
    | set(
        "address blockquote caption dd details dialog dl dt fieldset figcaption figure".split()
    )
    | set("hgroup hr li menu ol p pre summary table th tr ul".split())
)
_CLOSED_BY_SIBLING = {
    "li": "li",
    "dt": "dt dd",
    "dd": "dt dd",
    "td": "td th",
    "th": "td th",
}
_BOILERPLATE_TAGS = set(
    "aside button dialog footer form label menu nav select svg template".split()
)

_INVISIBLE = "invisible"
# Words in a class, id or role that mark an element as boilerplate.
_BOILERPLATE_NAMES = set(
    """ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies copyright footer masthead menu modal
    nav navbar navigation newsletter notice pagination popup promo related replies reply share
    sharing sidebar signup social sponsor sponsored subscribe toolbar""".split()
    + [_INVISIBLE]
)
_ARTICLE_NAMES = ("article", "entry", "post", "story")
# Modifier classes such as has-sidebar or tag-social do not describe the element's own role.
_MODIFIER_PREFIX = re.compile(r"\b(?:has|with|no|tag|category)-")

_ATTRIBUTES = r"""(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+"""
_MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?P<raw>{_RAW_TEXT_TAGS})(?=[\s>]){_ATTRIBUTES}(?<!/).*?(?:</(?P=raw)\s*>|\Z)"
    rf"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES})>?|<[!?][^>]*+>?",
    re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_NAME_WORD = re.compile("[A-Z]?[a-z0-9]+|[A-Z]+")
_OVERLONG_REFERENCE = re.compile(r"&#0*+(?:([0-9]{0,7})(?![0-9])|[0-9]++)(?<=[0-9]{8})")


class Zone(IntEnum):
    """How strongly the enclosing markup indicates that a line is article content."""

    PAGE = 0
    MAIN = 1
    NAMED_ARTICLE = 2
    ARTICLE = 3


_ZONE_TAGS = {"main": Zone.MAIN, "article": Zone.ARTICLE}
_ZONE_NAMES = (
    (re.compile("main|(?:main-)?content"), Zone.MAIN),
    (
        re.compile(f"(?:{'|'.join(_ARTICLE_NAMES)})(?:-body|-content|-text)?"),
        Zone.NAMED_ARTICLE,
    ),
)


class Line(NamedTuple):
    """A text block with its link density, zone and heading tag, if any."""

    text: str
    link_share: float
    zone: Zone
    heading: str | None


class _OpenElement(NamedTuple):
    """Parser state for an open element, including state inherited from its ancestors."""

    tag: str = ""
    hidden_by: str = ""
    zone: Zone = Zone.PAGE
    heading: str | None = None
    lines_before: int = 0


def extract_page_lines(page: str) -> tuple[list[Line], set[int]]:
    """Return a page's visible text blocks in order, and the indices of those that follow a gap.

    Elements whose markup identifies them as boilerplate are dropped. Runs in linear time on any
    input, and closes unclosed elements much as a browser does.
    """
    parser, pos = _PageParser(), 0
    for match in _MARKUP.finditer(page):
        parser.add_text(page[pos : match.start()])
        pos = match.end()
        if match["end"]:
            parser.close(match["tag"].lower())
        elif match["tag"]:
            parser.open(match["tag"].lower(), match["attributes"])
    parser.add_text(page[pos:])
    parser.finish()
    return parser.lines, parser.gaps


class _PageParser:
    def __init__(self):
        self.lines: list[Line] = []
        self.gaps: set[int] = set()
        self._stack = [_OpenElement()]
        self._open_tags = Counter()
        self._pieces = []
        self._linked = []
        self._after_break = False

    def add_text(self, text: str) -> None:
        if text and not self._stack[-1].hidden_by:
            self._pieces.append(_unescape(text))
            self._linked += self._pieces[-1:] if self._open_tags["a"] else []
            self._after_break &= text.isspace()

    def open(self, tag: str, attributes: str) -> None:
        if tag == "br":
            if self._after_break:
                self._end_line()
            self._pieces.append(" ")
            self._after_break = True
        if tag in _BLOCK_TAGS:
            self.close("p")
            if self._stack[-1].tag in _CLOSED_BY_SIBLING.get(tag, "").split():
                self._pop()
        if tag not in _VOID_TAGS and not (
            attributes.endswith(('"/', "'/", " /")) or attributes == "/"
        ):
            self._stack.append(self._child(tag, attributes))
            self._open_tags[tag] += 1

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_line()
        depth = self._open_tags[tag]
        while depth and self._open_tags[tag] == depth:
            self._pop()

    def finish(self) -> None:
        self._end_line()
        while len(self._stack) > 1:
            self._pop()

    def _end_line(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            link_chars = sum(map(str.isalnum, "".join(self._linked)))
            density = link_chars and link_chars / sum(map(str.isalnum, text))
            self.lines.append(
                Line(text, density, self._stack[-1].zone, self._stack[-1].heading)
            )
        self._pieces, self._linked = [], []

    def _pop(self) -> None:
        """Pop an element, adding gaps around multi-line containers other than article sections."""
        if self._stack[-1].tag in _BLOCK_TAGS:
            self._end_line()
        element = self._stack.pop()
        parent_zone = self._stack[-1].zone
        self._open_tags[element.tag] -= 1
        is_section = parent_zone > Zone.MAIN or (parent_zone, element.tag) == (
            Zone.MAIN,
            "section",
        )
        is_multiline = len(self.lines) - element.lines_before > 1
        if element.tag in _CONTAINER_TAGS and is_multiline and not is_section:
            self.gaps |= {element.lines_before, len(self.lines)}

    def _child(self, tag: str, attributes: str) -> _OpenElement:
        parent = self._stack[-1]
        names = (
            _parse_element_names(tag, attributes)
            if attributes and tag not in ("html", "body")
            else []
        )
        zones = [
            zone
            for name in names
            for pattern, zone in _ZONE_NAMES
            if pattern.fullmatch(name)
        ]
        zone = max(parent.zone, _ZONE_TAGS.get(tag, Zone.PAGE), *zones)
        # Some sites wrap the whole page in a form, or in a container named after its sidebar.
        should_unhide = tag == "main" or (
            zone > parent.zone and parent.hidden_by == "form"
        )
        hidden_by = "" if should_unhide else parent.hidden_by
        if (
            hidden_by in ("", "form")
            and tag != "main"
            and self._is_furniture(tag, names)
        ):
            hidden_by = tag
        heading = tag if tag in _HEADING_TAGS else parent.heading
        return _OpenElement(tag, hidden_by, zone, heading, len(self.lines))

    def _is_furniture(self, tag: str, names: list[str]) -> bool:
        """Return whether an element is boilerplate.

        Nested articles are treated as comments, and headers outside an article as site headers.
        """
        words = {word for name in names for word in name.split("-")}
        if tag == "header" or "header" in words:
            if self._stack[-1].zone == Zone.PAGE and words.isdisjoint(_ARTICLE_NAMES):
                return True
        is_comment = tag == "article" and self._open_tags[tag] > 0
        return (
            tag in _BOILERPLATE_TAGS
            or is_comment
            or not words.isdisjoint(_BOILERPLATE_NAMES)
        )


def _parse_element_names(tag: str, attributes: str) -> list[str]:
    """Return an element's classes, role and id, normalized to kebab-case."""
    values = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }
    if "hidden" in values or "display:none" in values.get("style", "").replace(" ", ""):
        return [_INVISIBLE]
    # Ignore heading ids, which only repeat the heading text.
    name_attributes = (
        ("class", "role") if tag in _HEADING_TAGS else ("class", "role", "id")
    )
    names = " ".join(values.get(attribute, "") for attribute in name_attributes).split()
    names = [
        "-".join(_NAME_WORD.findall(name.rstrip("0123456789"))).lower()
        for name in names
    ]
    return [name for name in names if not _MODIFIER_PREFIX.search(name)]


def _unescape(text: str) -> str:
    """Decode HTML character references, including those with too many digits to parse as an int."""
    if "&#" in text:
        text = _OVERLONG_REFERENCE.sub(lambda match: f"&#{match[1] or 0}", text)
    return html.unescape(text)
