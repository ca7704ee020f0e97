"""A lenient HTML parser that extracts tags, text blocks and their nesting."""

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from html import unescape
from typing import NamedTuple

TEXT, LINKS = "#text", "#links"

# HTML elements that contain prose, and those that divide a page into regions.
PROSE_TAGS = frozenset(
    """h1 h2 h3 h4 h5 h6 p pre blockquote address ul ol li dl dt dd figure figcaption caption
    summary details legend hgroup""".split()
)
REGION_TAGS = frozenset(
    """div section article main center header footer nav aside menu dialog form fieldset button
    select table thead tbody tfoot tr td th""".split()
)
BREAKING_TAGS = PROSE_TAGS | REGION_TAGS | {"br", "hr", "body", "option"}

# Tag names, and words in classes, ids and roles, that indicate boilerplate around an article.
BOILERPLATE_NAMES = frozenset(
    """nav navbar navigation menu breadcrumb breadcrumbs pagination toolbar skip
    header masthead banner footer contentinfo copyright aside sidebar complementary widget
    related recommended share sharing social notice cookie cookies consent alert popup modal dialog
    ad ads advert adverts advertisement advertising sponsor sponsored promo
    form button select search login newsletter subscribe signup
    comment comments reply replies respond hidden""".split()
)

# Maps a start tag to the open elements it implicitly closes, since their end tags are optional.
_IMPLICITLY_CLOSED_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Number of tree levels kept below the root and above the leaves, to bound recursion depth.
_MAX_DEPTH = 60

_ATTRIBUTE_LIST_PATTERN = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP_PATTERN = re.compile(
    rf"""<(?:
        !--.*?(?:-->|\Z)
      | (script|style|title|textarea|template|noscript|iframe|svg)(?=[\s>]){_ATTRIBUTE_LIST_PATTERN}(?<!/)>
        (.*?)(?:</\1\s*>|\Z)
      | (/?[a-z][^\s/>]*+)({_ATTRIBUTE_LIST_PATTERN})(?:>|\Z)
      | [!?/][^>]*+(?:>|\Z)
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_LABEL_ATTRIBUTE_PATTERN = re.compile(r"class|\bid\b|role|hidden|style", re.IGNORECASE)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+|[0-9]+")
# Match post and comment serial numbers, but not the digits in class names such as col-8 or box2.
_SERIAL_NUMBER_PATTERNS = {
    "class": re.compile(r"[-_][0-9]{3,}"),
    "id": re.compile(r"[-_][0-9]+|[0-9]{3,}"),
}
_CONTENT_CLASS_PREFIXES = ("tag-", "category-", "has-", "with-", "no-")


class Element(NamedTuple):
    """A tree node: an element with a label such as ``div.post.body``, or an indexed text block."""

    label: str
    children: list["Element"]
    block: int = -1


def tokens(html: str) -> Iterator[tuple[str, str, str]]:
    """Yield each tag's decoded preceding text, name (``/p`` for an end tag) and raw attributes.

    Scripts, styles and similar elements are a single token, with their content in place of
    attributes. Comments and the end of the page have an empty name.
    """
    parts = iter([*_MARKUP_PATTERN.split(html), None, None, None, None])
    for text, opaque_tag, content, tag, raw_attrs in zip(
        parts, parts, parts, parts, parts
    ):
        yield unescape(text), (
            tag or opaque_tag or ""
        ).lower(), raw_attrs or content or ""


def parse_attributes(text: str) -> dict[str, str]:
    """Parse a tag's attributes, keyed by lowercase name. Duplicate names keep their first value."""
    matches = reversed(_ATTRIBUTE_PATTERN.findall(text))
    return {name.lower(): unescape("".join(value)) for name, *value in matches}


def normalize_whitespace(text: str) -> str:
    """Collapse runs of whitespace to single spaces and strip both ends."""
    return " ".join(text.split())


def parse_outline(html: str) -> tuple[Element, list[str]]:
    """Parse a page into a tree of block elements and an ordered list of non-empty text blocks.

    Inline elements are merged into the surrounding text unless they are marked as boilerplate. Tags
    are matched at any depth, but the middle levels of a very deep tree are flattened.
    """
    builder = _OutlineBuilder()
    for text, tag, raw_attrs in tokens(html):
        if text:
            builder.write(text)
        if tag.startswith("/"):
            builder.close(tag[1:])
        elif tag:
            builder.open(tag, raw_attrs)
    builder.end_block()
    if builder.depth > 2 * _MAX_DEPTH:
        _flatten_middle(builder.root)
    return builder.root, builder.blocks


class _OutlineBuilder:
    def __init__(self) -> None:
        self.root = Element("", [])
        self.blocks = []
        self.depth = 0
        self._tags, self._elements, self._open = [""], [self.root], Counter()
        self._pieces = []
        self._linked = 0
        self._in_link = False

    def write(self, text: str) -> None:
        self._pieces.append(text)
        if self._in_link:
            self._linked += len(normalize_whitespace(text))

    def end_block(self) -> None:
        if self._pieces and (text := normalize_whitespace("".join(self._pieces))):
            kind = LINKS if 2 * self._linked > len(text) else TEXT
            self._elements[-1].children.append(Element(kind, [], len(self.blocks)))
            self.blocks.append(text)
        self._pieces, self._linked = [], 0

    def open(self, tag: str, rest: str) -> None:
        if tag == "a":
            self._in_link = "href" in rest.lower()
        if tag in PROSE_TAGS or tag in REGION_TAGS:
            self.end_block()
            while self._tags[-1] == "p" or self._tags[
                -1
            ] in _IMPLICITLY_CLOSED_TAGS.get(tag, ()):
                self._leave()
            self._enter(tag, rest)
        elif tag in BREAKING_TAGS:
            self.end_block()
        elif tag in ("a", "span", "small", "ins") and _LABEL_ATTRIBUTE_PATTERN.search(
            rest
        ):
            if is_boilerplate(_build_label(tag, rest)) and not self._open.get("pre"):
                self.end_block()
                self._enter(tag, rest)

    def close(self, tag: str) -> None:
        self._in_link &= tag != "a"
        if self._open.get(tag):
            self.end_block()
            while self._leave() != tag:
                pass
        elif tag in BREAKING_TAGS:
            self.end_block()

    def _enter(self, tag: str, rest: str) -> None:
        element = Element(_build_label(tag, rest) if rest else tag, [])
        self.depth = max(self.depth, len(self._tags))
        self._elements[-1].children.append(element)
        self._elements.append(element)
        self._tags.append(tag)
        self._open[tag] += 1

    def _leave(self) -> str:
        self._elements.pop()
        self._open[self._tags[-1]] -= 1
        return self._tags.pop()


def _flatten_middle(root: Element) -> None:
    """Unwrap elements far from both the root and leaves, hoisting boilerplate with its content."""
    bfs_order, heights = [(root, 0)], {}
    for element, depth in bfs_order:
        bfs_order += [(child, depth + 1) for child in element.children]
    for element, _ in reversed(bfs_order):
        heights[id(element)] = max(
            (heights[id(c)] + 1 for c in element.children), default=0
        )
    for subtree in (element for element, depth in bfs_order if depth == _MAX_DEPTH):
        stack = [(child, subtree) for child in reversed(subtree.children)]
        subtree.children.clear()
        while stack:
            element, parent = stack.pop()
            if heights[id(element)] <= _MAX_DEPTH:
                parent.children.append(element)
                continue
            if is_boilerplate(element.label):
                subtree.children.append(parent := Element(element.label, []))
            stack += [(child, parent) for child in reversed(element.children)]


def is_boilerplate(label: str) -> bool:
    """Return whether an element's label marks it as a menu, advert, notice, form or comment."""
    return not BOILERPLATE_NAMES.isdisjoint(label.split("."))


@lru_cache(maxsize=4096)
def _build_label(tag: str, rest: str) -> str:
    """Build a label from the tag and the words in its identifying attributes.

    Serial numbers and heading ids are excluded because they vary between pages.
    """
    attrs = parse_attributes(rest)
    attrs |= {
        key: pattern.sub("", attrs.get(key, ""))
        for key, pattern in _SERIAL_NUMBER_PATTERNS.items()
    }
    label_attrs = ("class", "role", "itemprop", *(() if tag[1:].isdigit() else ("id",)))
    names = [name for key in label_attrs for name in attrs.get(key, "").split()]
    if (
        "hidden" in attrs
        or "display:none" in attrs.get("style", "").replace(" ", "").lower()
    ):
        names.append("hidden")
    label_text = " ".join(
        name for name in names if not name.startswith(_CONTENT_CLASS_PREFIXES)
    )
    return ".".join(
        [
            tag,
            *sorted({word.lower() for word in _NAME_WORD_PATTERN.findall(label_text)}),
        ]
    )
