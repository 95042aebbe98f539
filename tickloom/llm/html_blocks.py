"""Parse a possibly malformed HTML page into leaf text blocks, each with its tag path."""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass
from typing import NamedTuple

# Element categories from the HTML standard: non-rendered raw text, embedded content, void elements and block-level
# elements. As in a browser, all other elements are inline, including unknown ones.
_NON_RENDERED_TAGS = "script|style|title|textarea|noscript|noembed|noframes|iframe"
_EMBEDDED_TAGS = frozenset("annotation audio canvas datalist object svg video".split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body button caption center col colgroup dd details dialog dir div dl dt fieldset "
    "figcaption figure footer form frame frameset h1 h2 h3 h4 h5 h6 head header hgroup hr html label legend li listing "
    "main marquee menu nav ol optgroup option p plaintext pre search section select summary table tbody td tfoot th "
    "thead tr ul xmp".split()
)
_DOCUMENT_TAGS = frozenset(("html", "head", "body"))
# Maps a start tag to the open elements it implicitly closes (those with optional end tags).
_IMPLICIT_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
}
_IMPLICIT_END_TAGS |= {"tr": ("td", "th", "tr"), "option": ("option",)}

_MARKUP_PATTERN = re.compile(
    rf"""<(?:!--(?:-?>|.*?(?:--!?>|\Z))
    |(?P<unshown>{_NON_RENDERED_TAGS})(?=[\s/>])[^>]*+(?P<content>.*?)(?:</(?P=unshown)(?=[\s/>])[^>]*+>?|\Z)
    |(?P<slash>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
    |[!?/][^>]*+>?)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAMING_ATTRIBUTES = ("class", "id", "role", "itemprop")
# Splits a name into words. Names like "has-sidebar" are not split, because they describe a neighbouring element.
_NAME_WORD_PATTERN = re.compile(
    r"(?:has|with|no)[-_][a-z]+|[A-Z]?[a-z]+|[A-Z]+(?![a-z])"
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element that contains the blocks with indices `first` to `end - 1`.

    `names` holds its tag and the words in its class, id, role and itemprop attributes.
    """

    tag: str
    names: tuple[str, ...] = ()
    parent: Element | None = None
    box: Element | None = None
    depth: int = 0
    link: bool = False
    hidden: bool = False
    first: int = 0
    end: int = 0


class Block(NamedTuple):
    """A leaf text block. `element` is the outermost element that directly contains some of the text, and `floor` is
    the minimum tree depth reached since the previous block."""

    text: str
    link_share: float
    element: Element
    floor: int


class Page:
    """A parsed page's `title` and text `blocks`, excluding scripts, styles, templates, comments and hidden elements.

    Character references are decoded and whitespace is collapsed to a single space. A single `<br>` counts as
    whitespace; two in a row end the block.
    """

    def __init__(self, source: str) -> None:
        self.title = ""
        self.blocks: list[Block] = []
        self.root = self._current = Element("")
        self.root.box = self.root
        self.elements = [self.root]
        self._open: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._holder: Element | None = None
        self._link_chars = self._floor = 0
        self._after_break = False

        position = template_depth = 0
        for markup in _MARKUP_PATTERN.finditer(source):
            if markup.start() > position and not template_depth:
                self._text(source[position : markup.start()])
            position = markup.end()
            non_rendered_tag, content, closing_slash, tag, attributes = markup.groups()
            if tag and tag.lower() == "template":
                template_depth = (
                    max(template_depth - 1, 0) if closing_slash else template_depth + 1
                )
            elif template_depth:
                continue
            elif tag and closing_slash:
                self._end_tag(tag.lower())
            elif tag:
                self._start_tag(tag.lower(), attributes)
            elif (
                non_rendered_tag
                and non_rendered_tag.lower() == "title"
                and not self.title
            ):
                self.title = " ".join(_unescape_html(content[1:]).split())
        self._text("" if template_depth else source[position:])
        self._end_block()
        self._close(self.root)

    def _text(self, raw_text: str) -> None:
        current = self._current
        if current.hidden:
            return
        text = _unescape_html(raw_text)
        self._pieces.append(text)
        if text and not text.isspace():
            self._after_break = False
            self._link_chars += len(text) * current.link
            if self._holder is None or current.depth < self._holder.depth:
                self._holder = current

    def _start_tag(self, tag: str, attributes: str) -> None:
        if tag == "br":
            if self._after_break:
                self._end_block()
            self._pieces.append(" ")
            self._after_break = True
            return
        if tag in _BLOCK_TAGS and not self._current.hidden:
            self._end_block()
        if tag in _BLOCK_TAGS and not self._open["svg"]:
            while self._current.box.tag in ("p", *_IMPLICIT_END_TAGS.get(tag, ())):
                self._close(self._current.box)
        if (
            tag in _VOID_TAGS
            or tag in _DOCUMENT_TAGS
            or attributes.endswith(('"/', "'/", " /"))
            or attributes == "/"
        ):
            return
        names, hidden = _parse_attributes(attributes) if attributes else ((), False)
        parent = self._current
        element = Element(
            tag,
            (tag, *names),
            parent,
            parent.box,
            parent.depth + 1,
            first=len(self.blocks),
        )
        element.link, element.hidden = (
            parent.link or tag == "a",
            parent.hidden or hidden or tag in _EMBEDDED_TAGS,
        )
        if tag in _BLOCK_TAGS:
            element.box = element
        self._current = element
        self._open[tag] += 1
        self.elements.append(element)

    def _end_tag(self, tag: str) -> None:
        if (
            tag in _BLOCK_TAGS
            and not self._current.hidden
            and (self._open[tag] or tag == "p")
        ):
            self._end_block()
        if self._open[tag]:
            element = self._current
            while element.tag != tag:
                element = element.parent
            self._close(element)

    def _close(self, element: Element) -> None:
        while self._current is not element.parent:
            self._current.end = len(self.blocks)
            self._open[self._current.tag] -= 1
            self._current = self._current.parent
        self._floor = min(self._floor, element.depth - 1)

    def _end_block(self) -> None:
        if self._holder:
            text = " ".join("".join(self._pieces).split())
            self.blocks.append(
                Block(
                    text,
                    min(self._link_chars / len(text), 1.0),
                    self._holder,
                    self._floor,
                )
            )
            self._floor, self._holder, self._link_chars = (
                self._holder.box.depth,
                None,
                0,
            )
        self._pieces.clear()


def _unescape_html(text: str) -> str:
    try:
        return html.unescape(text)
    except ValueError:
        # Python rejects integers with thousands of digits. They are not valid code points anyway.
        return html.unescape(re.sub(r"&#\d{100,};?", "�", text))


def _parse_attributes(attributes: str) -> tuple[list[str], bool]:
    """Return the words in an element's naming attributes and whether the element is hidden."""
    names, hidden = [], False
    for name, value in _ATTRIBUTE_PATTERN.findall(attributes):
        name = name.lower()
        if name in _NAMING_ATTRIBUTES:
            names += [
                f".{word.lower()}"
                for word in _NAME_WORD_PATTERN.findall(value)
                if len(word) > 1
            ]
        hidden = (
            hidden
            or name == "hidden"
            or name == "style"
            and bool(_HIDDEN_STYLE_PATTERN.search(value))
        )
    return names, hidden
