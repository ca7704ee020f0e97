"""Wrapper induction: infer union-free regular expressions that describe a site's pages.

Based on Crescenzi, Mecca and Merialdo, "RoadRunner" (2001). The first page is the initial wrapper,
and each subsequent page is aligned with it. A text mismatch produces a slot (a variable data
field). A tag mismatch produces an optional part or, if the tags recur, a repeated group.

Each element appears only once in its parent's expression, so alignment needs no backtracking.
"""

import json
from collections import Counter, defaultdict
from collections.abc import Container, Iterator, Mapping, Sequence
from functools import lru_cache, reduce
from typing import NamedTuple, Self

from xxhash import xxh3_128_digest, xxh32_intdigest

from hourbook.llm.markup import REGION_TAGS, Element, parse_outline

# This many pages of a site are unlikely to start or end a list with the same text by chance.
_MIN_PAGES_FOR_FIXED_ITEM = 8


class Part(NamedTuple):
    """A sequence of consecutive element keys. If ``loose`` is set, each element is optional.

    ``items`` holds the keys that occurred more than once on a page.
    """

    keys: tuple[str, ...]
    optional: bool = False
    repeated: bool = False
    loose: bool = False
    items: tuple[str, ...] = ()


Pattern = tuple[Part, ...]


class TextStats(NamedTuple):
    """Statistics for one text node, aggregated across pages.

    Attributes:
        constant: Hash of the text if it is identical on all pages, or None if the node is a slot.
        story: Hash of each page's three longest text blocks, or None if it differs between pages.
        edges: Hashes found among a list's first two or last two items on every page.
        blocks: Text block indices for the page being extracted.
    """

    pages: int
    chars: int
    constant: int | None
    story: int | None
    edges: Sequence[int]
    blocks: tuple[int, ...] = ()

    @property
    def is_template(self) -> bool:
        """Whether the text is identical across pages that are not all duplicates."""
        return self.constant is not None and self.story is None

    def is_fixed_item(self, block: str) -> bool:
        """Return whether a block in a slot is boilerplate, such as a notice after every article."""
        has_evidence = (
            self.pages >= _MIN_PAGES_FOR_FIXED_ITEM
            and self.constant is self.story is None
        )
        return (
            has_evidence
            and len(self.edges) in (1, 2)
            and _hash_text(block) in self.edges
        )

    def joined(self, other: Self) -> Self:
        return TextStats(
            self.pages + other.pages,
            self.chars + other.chars,
            self.constant if self.constant == other.constant else None,
            self.story if self.story == other.story else None,
            [edge_hash for edge_hash in self.edges if edge_hash in other.edges],
            self.blocks,
        )


# Maps each element path on a site to (is list item, text stats or None for non-text nodes).
Site = Mapping[bytes, tuple[bool, TextStats | None]]


class Wrapper(NamedTuple):
    """The expression for an element's content: a pattern over its children, or a text node."""

    pattern: Pattern
    children: dict[str, "Wrapper"]
    text: TextStats | None = None

    @classmethod
    def of_page(cls, html: str) -> tuple[Self, list[str]]:
        """Return a page's wrapper and text blocks, collapsing lists into repeated groups."""
        root, blocks = parse_outline(html)
        return (
            _build_wrapper(
                [root], blocks, _hash_text("".join(sorted(blocks, key=len)[-3:]))
            ),
            blocks,
        )

    @classmethod
    def from_json(cls, text: str) -> Self:
        return _deserialize_wrapper(json.loads(text))

    def to_json(self) -> str:
        return json.dumps(_serialize_wrapper(self), separators=(",", ":"))

    def aligned(self, other: Self, *, grow: bool = True) -> Self:
        """Merge this wrapper with ``other``, adding new elements only if ``grow`` is true."""
        if self.text:
            return Wrapper((), {}, self.text.joined(other.text))
        children = dict(self.children)
        pattern = other.pattern
        for key, child in other.children.items():
            if key in children:
                children[key] = children[key].aligned(child, grow=grow)
            elif grow:
                children[key] = child
        if not other.children.keys() <= children.keys():
            pattern = _restrict_pattern(pattern, children)
        return Wrapper(align(self.pattern, pattern), children)

    def shape(self) -> int:
        """Return a hash of the wrapper's structure, ignoring text."""
        return _hash_text(repr([wrapper.pattern for wrapper in self.walk()]))

    def walk(self) -> Iterator[Self]:
        """Yield this wrapper and its descendants, depth first."""
        stack = [self]
        while stack:
            yield (wrapper := stack.pop())
            stack.extend(wrapper.children.values())

    def elements(
        self, path: bytes, is_list_item: bool = False
    ) -> Iterator[tuple[bytes, bool, Self]]:
        """Yield ``(path, is_list_item, wrapper)`` for this wrapper and its descendants."""
        yield path, is_list_item, self
        item_keys = {key for part in self.pattern for key in part.items}
        for key, child in self.children.items():
            yield from child.elements(hash_path(key, path), key in item_keys)

    def on_site(self, path: bytes, site: Site) -> Self:
        """Return this page wrapper with the site's slots and lists applied at matching paths."""
        if self.text:
            return Wrapper((), {}, self.text.joined(site[path][1]))
        children, item_keys = dict(self.children), set()
        for key, child in self.children.items():
            if (child_path := hash_path(key, path)) in site:
                children[key] = child.on_site(child_path, site)
                if site[child_path][0]:
                    item_keys.add(key)
        return Wrapper(
            tuple(_with_items(part, item_keys) for part in self.pattern), children
        )

    def shared(self, path: bytes, site: Site) -> Self:
        """Return this page wrapper pruned to the elements present in ``site``."""
        children = {
            key: child.shared(child_path, site)
            for key, child in self.children.items()
            if (child_path := hash_path(key, path)) in site
        }
        return Wrapper(_restrict_pattern(self.pattern, children), children, self.text)

    def repeats(self, key: str) -> bool:
        """Return whether the child with this key is a list item."""
        return any(key in part.items for part in self.pattern)

    def expression(self) -> str:
        """Render the wrapper, e.g. ``<h1>#slot</h1>(<p>#slot</p>)+(<div.ad>#fixed</div>)?``."""
        if self.text:
            return "#slot" if self.text.constant is None else "#fixed"
        return "".join(map(self._spell_part, self.pattern))

    def _spell_part(self, part: Part) -> str:
        body = "".join(
            ("({})?" if part.loose else "{}").format(self._spell(k)) for k in part.keys
        )
        quantifier = ("", "?", "+", "*")[part.optional + 2 * part.repeated]
        return f"({body}){quantifier}" if quantifier else body

    def _spell(self, key: str) -> str:
        child = self.children[key]
        child_expr = child.expression()
        return (
            child_expr
            if child.text
            else f"<{get_label(key)}>{child_expr}</{tag_of(key)}>"
        )


def hash_path(key: str, parent_path: bytes = b"") -> bytes:
    """Hash the key path from the root to an element. The root key is the hostname."""
    return xxh3_128_digest(parent_path + key.encode())


def get_label(key: str) -> str:
    """Return the label (tag and names) from an element key."""
    return key.partition(">")[0]


def tag_of(key: str) -> str:
    """Return the HTML tag from an element key."""
    return get_label(key).partition(".")[0]


def align(left: Pattern, right: Pattern) -> Pattern:
    """Merge two patterns, left to right, into one that matches everything either matches."""
    if left == right:
        return left
    left_positions, right_positions = (
        {key: index for index, part in enumerate(pattern) for key in part.keys}
        for pattern in (left, right)
    )
    parts, i, j = [], 0, 0
    while i < len(left) or j < len(right):
        if i < len(left) and right_positions.keys().isdisjoint(left[i].keys):
            parts.append(left[i]._replace(optional=True))
            i += 1
        elif j < len(right) and left_positions.keys().isdisjoint(right[j].keys):
            parts.append(right[j]._replace(optional=True))
            j += 1
        else:
            # Extend both spans until neither has a key that appears later in the other pattern.
            ends, prev_ends = (i, j), None
            while ends != prev_ends:
                prev_ends, spans = ends, (left[i : ends[0] + 1], right[j : ends[1] + 1])
                keys = [key for span in spans for part in span for key in part.keys]
                ends = tuple(
                    max(positions.get(k, -1) for k in keys)
                    for positions in (left_positions, right_positions)
                )
            parts.append(_reconcile_parts(spans, tuple(dict.fromkeys(keys))))
            i, j = ends[0] + 1, ends[1] + 1
    return tuple(parts)


def _reconcile_parts(spans: tuple[Pattern, Pattern], keys: tuple[str, ...]) -> Part:
    """Merge two spans that share keys into one part. On conflict, keys may repeat in any order."""
    parts = (*spans[0], *spans[1])
    _, optional, repeated, loose, _ = map(any, zip(*parts))
    items = tuple(sorted({key for part in parts for key in part.items}))
    singleton_parts = tuple(Part((key,)) for key in keys)
    has_conflict = any(
        span != singleton_parts and span[0].keys != keys for span in spans
    )
    return Part(keys, optional, repeated or has_conflict, loose or has_conflict, items)


def _restrict_pattern(pattern: Pattern, keys: Container[str]) -> Pattern:
    filtered_parts = (
        part._replace(keys=tuple(k for k in part.keys if k in keys)) for part in pattern
    )
    return tuple(part for part in filtered_parts if part.keys)


def _with_items(part: Part, item_keys: set[str]) -> Part:
    if item_keys.isdisjoint(part.keys):
        return part
    items = item_keys.intersection(part.keys).union(part.items)
    return part._replace(repeated=True, items=tuple(sorted(items)))


@lru_cache(maxsize=256)
def _infer_pattern(keys: tuple[str, ...]) -> Pattern:
    """Infer a pattern by collapsing each span of recurring keys into a repeated group."""
    last_index = {key: index for index, key in enumerate(keys)}
    parts, start, end = [], 0, 0
    for index, key in enumerate(keys):
        if index == (end := max(end, last_index[key])):
            span, start = keys[start : end + 1], end + 1
            counts = Counter(span)
            unique_keys = tuple(counts)
            items = tuple(item for item in counts if counts[item] > 1)
            is_exact_repeat = span == unique_keys * (len(span) // len(unique_keys))
            parts.append(
                Part(
                    unique_keys,
                    repeated=bool(items),
                    loose=not is_exact_repeat,
                    items=items,
                )
            )
    return tuple(parts)


def _build_wrapper(
    elements: list[Element], blocks: list[str], page_hash: int
) -> Wrapper:
    """Build a wrapper covering all occurrences of one element on a page."""
    if elements[0].block >= 0:
        block_indices = tuple(element.block for element in elements)
        texts = [blocks[index] for index in block_indices]
        text_hash = _hash_text("\n".join(dict.fromkeys(texts)))
        edge_hashes = sorted(set(map(_hash_text, texts[:2] + texts[-2:])))
        return Wrapper(
            (),
            {},
            TextStats(
                1,
                sum(map(len, texts)),
                text_hash,
                page_hash,
                edge_hashes,
                block_indices,
            ),
        )
    occurrences, key_sequences = defaultdict(list), {}
    for element in elements:
        keys = tuple(map(_get_element_key, element.children))
        key_sequences[keys] = None
        for key, child in zip(keys, element.children):
            occurrences[key].append(child)
    children = {
        key: _build_wrapper(group, blocks, page_hash)
        for key, group in occurrences.items()
    }
    return Wrapper(reduce(align, map(_infer_pattern, key_sequences)), children)


def _get_element_key(element: Element) -> str:
    """Return an element's key among its siblings. Unnamed regions add their first child's key."""
    if element.label in REGION_TAGS and element.children:
        return f"{element.label}>{_get_element_key(element.children[0])}"
    return element.label


def _hash_text(text: str) -> int:
    return xxh32_intdigest(text.encode())


def _serialize_wrapper(wrapper: Wrapper) -> list:
    children = {
        key: _serialize_wrapper(child) for key, child in wrapper.children.items()
    }
    return [wrapper.pattern, children, wrapper.text and wrapper.text[:-1]]


def _deserialize_wrapper(fields: list) -> Wrapper:
    pattern, children, text = fields
    return Wrapper(
        tuple(
            Part(tuple(keys), *flags, tuple(items)) for keys, *flags, items in pattern
        ),
        {key: _deserialize_wrapper(child) for key, child in children.items()},
        text and TextStats(*text),
    )
