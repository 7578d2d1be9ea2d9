"""Parse an HTML page into text blocks, each linked to its enclosing elements.

Like a browser, the parser tolerates malformed HTML: it closes unclosed elements and ignores
unmatched end tags.
"""

import html
import re
from collections import Counter
from dataclasses import dataclass

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that structure article content.
PROSE_TAGS = HEADINGS | frozenset(
    "blockquote caption dd dl dt figcaption figure hgroup li ol p pre table tbody td tfoot th "
    "thead tr ul".split()
)
# Page layout elements.
_LAYOUT_TAGS = frozenset(
    "address article aside body center details dialog div fieldset footer form header legend main "
    "menu nav section summary".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Elements whose content is never body text.
_IGNORED_TAGS = frozenset(
    "audio button canvas datalist label object select svg template video".split()
)
# Maps each element with an optional end tag to the open elements its start tag implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

_ATTRIBUTES = r"""(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+"""
_MARKUP = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))"
    rf"|<(?P<raw>iframe|noscript|script|style|textarea|title)(?![^\s/>]){_ATTRIBUTES}>?"
    r"(?P<content>.*?)(?:</(?P=raw)(?![^\s/>])[^>]*+>?|\Z)"
    rf"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES})>?"
    r"|<[!?/][^>]*+>?",
    re.ASCII | re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_NUMERIC_CHAR_REF = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False, slots=True)
class Element:
    """A block-level element. `names` holds its classes, id and role; `path` is its tag path's id.

    `kind` holds only the classes and role, which similar elements can share, and omits the id.
    """

    tag: str
    names: str = ""
    parent: "Element | None" = None
    depth: int = 0
    path: int = 0
    kind: str = ""
    n_blocks: int = 0
    n_chars: int = 0


@dataclass(eq=False, slots=True)
class Block:
    """A run of text delimited by block-level tags or line breaks."""

    text: str
    element: Element
    link_share: float


class Page:
    """A parsed HTML page: its `title`, plus its `blocks` and `elements` in document order."""

    def __init__(self, source: str):
        self.title = ""
        self.blocks: list[Block] = []
        self.elements = [Element("html")]
        self._paths: dict[tuple, int] = {}
        # Stack of open tags: (tag name, innermost block-level element, whether text is ignored).
        self._open = [("", self.elements[0], False)]
        self._n_open: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._linked = 0
        self._read(source)
        for element in reversed(self.elements[1:]):
            element.parent.n_blocks += element.n_blocks
            element.parent.n_chars += element.n_chars

    def _read(self, source: str) -> None:
        position = 0
        for markup in _MARKUP.finditer(source):
            self._text(source[position : markup.start()])
            position = markup.end()
            raw_text_tag, content, closing_slash, tag, raw_attributes = markup.groups()
            if raw_text_tag and raw_text_tag.lower() == "title":
                self.title = self.title or " ".join(_unescape_html(content).split())
            elif tag and closing_slash:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), raw_attributes)
        self._text(source[position:])
        self._flush()

    def _text(self, text: str) -> None:
        if text and not self._open[-1][2]:
            self._pieces.append(text := _unescape_html(text))
            self._linked += len(text.strip()) if self._n_open["a"] else 0

    def _flush(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            element = self._open[-1][1]
            element.n_blocks += 1
            element.n_chars += len(text)
            self.blocks.append(Block(text, element, min(self._linked / len(text), 1)))
        self._pieces, self._linked = [], 0

    def _start(self, tag: str, raw_attributes: str) -> None:
        is_block = tag in PROSE_TAGS or tag in _LAYOUT_TAGS
        if is_block or tag in ("br", "hr"):
            self._flush()
        if tag in _VOID_TAGS or (
            tag != "a" and not is_block and raw_attributes.endswith("/")
        ):
            return
        if tag == "a":
            self._end("a")
        while is_block and (open_tag := self._open[-1][1].tag) in {
            "p",
            *_IMPLIED_END_TAGS.get(tag, ()),
        }:
            self._end(open_tag)
        attributes = {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE.findall(raw_attributes)
        }
        if tag == "a" and "href" not in attributes:
            return
        _, element, is_ignored = self._open[-1]
        if is_block:
            element = self._child(element, tag, attributes)
        self._open.append(
            (tag, element, is_ignored or tag in _IGNORED_TAGS or _is_hidden(attributes))
        )
        self._n_open[tag] += 1

    def _end(self, tag: str) -> None:
        if tag in PROSE_TAGS or tag in _LAYOUT_TAGS:
            self._flush()
        closed_tag = None
        while self._n_open[tag] and closed_tag != tag:
            if self._open[-1][1] is not self._open[-2][1]:
                self._flush()
            closed_tag = self._open.pop()[0]
            self._n_open[closed_tag] -= 1

    def _child(self, parent: Element, tag: str, attributes: dict[str, str]) -> Element:
        names = " ".join(
            attributes[key] for key in ("class", "id", "role") if key in attributes
        )
        kind = " ".join(
            attributes[key] for key in ("class", "role") if key in attributes
        )
        path_segment = tag, "" if tag in PROSE_TAGS else attributes.get("class", "")
        path_id = self._paths.setdefault(
            (parent.path, *path_segment), len(self._paths) + 1
        )
        self.elements.append(
            Element(tag, names, parent, parent.depth + 1, path_id, kind)
        )
        return self.elements[-1]


def _unescape_html(text: str) -> str:
    """Unescape HTML character references, including numeric ones with any number of digits."""
    return html.unescape(_NUMERIC_CHAR_REF.sub(r"&#\1", text)) if "&" in text else text


def _is_hidden(attributes: dict[str, str]) -> bool:
    return (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or _HIDDEN_STYLE.search(attributes.get("style", "").lower()) is not None
    )
