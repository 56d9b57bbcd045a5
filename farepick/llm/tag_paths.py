"""Parse an HTML page into text blocks, each labeled with the path of its enclosing block elements."""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass
from typing import NamedTuple

HEADINGS = frozenset(["h1", "h2", "h3", "h4", "h5", "h6"])

# HTML elements, grouped by how they affect text extraction.
_BLOCK_TAGS = HEADINGS | frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer
    form header hgroup legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul""".split()
)
_NON_PROSE_TAGS = frozenset(
    "audio button canvas datalist label noscript object select svg template video".split()
)
_BREAK_TAGS = frozenset(["br", "hr"])
_CONTENTLESS_TAGS = frozenset(
    "area base body col embed head html img input link meta param source track wbr".split()
)
# The open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "tbody": {"td", "th", "tr", "thead", "tbody"},
}

# Every alternative can also terminate at the end of input, so unterminated markup is scanned only once.
_MARKUP_PATTERN = re.compile(
    r"""<(?:
        !--(?:-?>|.*?(?:--!?>|\Z))
      | (?P<raw>script|style|title|textarea|iframe|noembed|noframes)(?=[\s>])(?![^<>]*/>).*?(?:</(?P=raw)\b[^>]*>?|\Z)
      | (?P<end>/)?(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*"[^"]*+"|=\s*'[^']*+'|=)*+)>?
      | [!?/][^>]*>?
    )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|[0-9]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False, slots=True)
class TagPath:
    """A DOM path shared by all elements reached through the same tags with the same class, id and role words.

    Each table ``column`` has its own path, because tables are also used for page layout.
    """

    parent: TagPath | None
    tag: str
    names: frozenset[str]
    column: int = 0


class Block(NamedTuple):
    """The text between two block boundaries, with the number of its characters that are link text."""

    path: TagPath
    text: str
    n_linked: int


class _Element(NamedTuple):
    tag: str
    path: TagPath
    is_block: bool
    is_link: bool
    is_hidden: bool


def _parse_attributes(tag: str, raw_attributes: str) -> tuple[frozenset[str], bool]:
    """Return the words in an element's class, role, itemprop and id attributes, and whether the element is hidden."""
    attributes = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(raw_attributes)
    }
    # Skip heading ids and classes such as has-sidebar or tag-social, which do not indicate an element's purpose.
    names = [
        name
        for name in attributes.get("class", "").split()
        if not re.match("(has|with|no|tag|category)-", name)
    ]
    names += [
        attributes.get(name, "")
        for name in ("role", "itemprop", *([] if tag in HEADINGS else ["id"]))
    ]
    is_hidden = "hidden" in attributes or bool(
        _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
    )
    return (
        frozenset(word.lower() for word in _NAME_WORD_PATTERN.findall(" ".join(names))),
        is_hidden,
    )


class ParsedPage:
    """Parses arbitrary markup into visible ``blocks`` in document order and ``paths`` with parents before children.

    An inline element is excluded from its block if its class, role, itemprop or id contains an ``unwanted`` word.
    """

    def __init__(self, markup: str, unwanted: frozenset[str] = frozenset()):
        self.paths = [TagPath(None, "body", frozenset())]
        self.blocks: list[Block] = []
        self._unwanted = unwanted
        self._open = [_Element("body", self.paths[0], True, False, False)]
        self._n_open: Counter[str] = Counter()
        self._n_cells: Counter[TagPath] = Counter()
        self._pieces: list[str] = []
        self._n_linked = 0

        position = 0
        for match in _MARKUP_PATTERN.finditer(markup):
            self._add_text(markup[position : match.start()])
            position = match.end()
            tag = (match["tag"] or "").lower()
            if tag in _BREAK_TAGS:
                self._end_block()
            elif match["end"]:
                self._close(tag)
            elif tag and tag not in _CONTENTLESS_TAGS:
                self._start(tag, match["attributes"])
        self._add_text(markup[position:])
        while self._open[-1].is_hidden:
            self._open.pop()
        self._end_block()
        self._merge_equal_paths()

    def _add_text(self, text: str) -> None:
        if text and not self._open[-1].is_hidden:
            text = (
                html.unescape(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", text))
                if "&" in text
                else text
            )
            self._pieces.append(text)
            if self._open[-1].is_link:
                self._n_linked += len(" ".join(text.split()))

    def _end_block(self) -> None:
        if self._pieces and not self._open[-1].is_hidden:
            if text := " ".join("".join(self._pieces).split()):
                self.blocks.append(Block(self._open[-1].path, text, self._n_linked))
            self._pieces, self._n_linked = [], 0

    def _start(self, tag: str, attributes: str) -> None:
        names, is_hidden = (
            _parse_attributes(tag, attributes) if attributes else (frozenset(), False)
        )
        is_block = tag in _BLOCK_TAGS and not self._open[-1].is_hidden
        if is_block:
            while (
                innermost := self._open[-1].path.tag
            ) == "p" or innermost in _IMPLIED_END_TAGS.get(tag, ()):
                self._close(innermost)
            self._end_block()
        elif tag == "a":
            self._close(tag)
        elif attributes.endswith("/"):
            return
        parent = self._open[-1]
        is_link = parent.is_link or (tag == "a" and "href" in attributes.lower())
        is_hidden |= (
            parent.is_hidden
            or tag in _NON_PROSE_TAGS
            or not (is_block or names.isdisjoint(self._unwanted))
        )
        # Plain formatting elements are not tracked, so their end tags cannot close misnested blocks.
        if (
            is_block
            or self._n_open[tag]
            or (is_link, is_hidden) != (parent.is_link, parent.is_hidden)
        ):
            path = (
                self._path_below(parent.path, tag, names) if is_block else parent.path
            )
            self._open.append(_Element(tag, path, is_block, is_link, is_hidden))
            self._n_open[tag] += 1

    def _close(self, tag: str) -> None:
        if (
            tag in HEADINGS
            and not self._n_open[tag]
            and self._open[-1].path.tag in HEADINGS
        ):
            tag = self._open[-1].path.tag
        if tag == "p":
            self._end_block()
        while self._n_open[tag]:
            if self._open[-1].is_block:
                self._end_block()
            closed_tag = self._open.pop().tag
            self._n_open[closed_tag] -= 1
            if closed_tag == tag:
                break

    def _path_below(self, parent: TagPath, tag: str, names: frozenset[str]) -> TagPath:
        if tag == "td":
            self._n_cells[parent] += 1
        self.paths.append(
            TagPath(parent, tag, names, self._n_cells[parent] if tag == "td" else 0)
        )
        return self.paths[-1]

    def _merge_equal_paths(self) -> None:
        """Deduplicate the per-element paths created during parsing. A ``div`` containing an ``h1`` is never merged."""
        headline_paths = {path for path in self.paths if path.tag == "h1"}
        for path in reversed(self.paths):
            if path in headline_paths:
                headline_paths.add(path.parent)
        canonical_paths, paths_by_key = {None: None}, {}
        for path in self.paths:
            path.parent, is_headline_div = (
                canonical_paths[path.parent],
                path.tag == "div" and path in headline_paths,
            )
            key = (
                path
                if is_headline_div
                else (path.parent, path.tag, path.names, path.column)
            )
            canonical_paths[path] = paths_by_key.setdefault(key, path)
        self.paths = list(paths_by_key.values())
        self.blocks = [
            Block(canonical_paths[path], text, n_linked)
            for path, text, n_linked in self.blocks
        ]
