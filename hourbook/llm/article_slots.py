"""Main content extraction: select the wrapper slots that contain the article.

The article is the region whose slots contain the most text that varies across the site's pages.
Template text, link lists and elements labelled as boilerplate are discounted and excluded.
"""

from collections.abc import Iterator

from hourbook.llm.markup import LINKS, REGION_TAGS, TEXT, is_boilerplate
from hourbook.llm.wrappers import TextStats, Wrapper, get_label, tag_of

Path = tuple[str, ...]

# Text weights for template text, each level of region nesting, and list items, respectively.
_FIXED, _DEEPER, _LISTED = 0.02, 0.6, 0.5
# Score boosts for regions marked up as content, and for regions that contain or follow a title.
_DECLARED, _TITLED = 4, 3
_CONTENT_NAMES = frozenset(("article", "main"))
_ARTICLE_PART_TAGS = frozenset(("section", "h1", "h2", "h3", "pre", "figure", "table"))


def extract_article_text(page: Wrapper, blocks: list[str]) -> str:
    """Extract the article from a page's blocks, given its wrapper aligned with the site wrapper."""
    page = _remove_boilerplate(page, _avg_non_link_chars(page), declared=False)
    candidates: list[tuple[float, Path]] = []
    _score_regions(page, (), 1.0, False, candidates)
    _, best_path = max(candidates, key=lambda candidate: candidate[0])
    path = _expand_to_article(page, best_path)
    region = _remove_trailing_comments(
        _get_at_path(page, path), _get_at_path(page, best_path)
    )
    has_variable_text = any(not text.is_template for _, text in _iter_texts(region))
    slots = _iter_content_texts(region, path[-1] if path else "", has_variable_text)
    block_indices = sorted(
        i for text in slots for i in text.blocks if not text.is_fixed_item(blocks[i])
    )
    if block_indices and not _has_title(region):
        block_indices = [
            *_find_preceding_title(page, path, block_indices[0]),
            *block_indices,
        ]
    return " ".join([blocks[i] for i in block_indices])


def _remove_boilerplate(
    wrapper: Wrapper, total_non_link_chars: float, declared: bool
) -> Wrapper:
    content_children = {}
    for key, child in wrapper.children.items():
        if child.text:
            content_children[key] = child
        elif not is_boilerplate(get_label(key)) or _is_mislabeled_boilerplate(
            key, child, total_non_link_chars
        ):
            content_children[key] = _remove_boilerplate(
                child, total_non_link_chars, declared or _declares_content(key)
            )
        elif "header" in get_label(key).split("."):
            for path, text in _iter_texts(child):
                if _is_title(path) and (declared or text.constant is None):
                    content_children["h1.header"] = Wrapper(
                        (), {TEXT: Wrapper((), {}, text)}
                    )
    return Wrapper(wrapper.pattern, content_children)


def _is_mislabeled_boilerplate(
    key: str, region: Wrapper, total_non_link_chars: float
) -> bool:
    """Return whether a region labelled as boilerplate actually contains the article.

    It must hold most of the page's non-link text and include a title or a ``main`` element.
    """
    if tag_of(key) not in ("div", "form", "main", "article", "section"):
        return False
    return _avg_non_link_chars(region) > total_non_link_chars / 2 and any(
        _is_title(path) or "main" in map(tag_of, path)
        for path, _ in _iter_texts(region, (key,))
    )


def _score_regions(
    region: Wrapper,
    path: Path,
    boost: float,
    follows_title: bool,
    candidates: list[tuple[float, Path]],
) -> float:
    """Score this region and its subregions into ``candidates``, and return its text weight."""
    has_title = any(tag_of(key) == "h1" for key in region.children)
    weight = 0.0
    for key, child in region.children.items():
        if tag_of(key) in REGION_TAGS:
            list_factor = _LISTED if region.repeats(key) else 1
            child_boost = (
                _DECLARED
                if list_factor == 1 and _declares_content(key) and boost <= 1
                else list_factor
            )
            child_weight = _score_regions(
                child, (*path, key), boost * child_boost, has_title, candidates
            )
            weight += _DEEPER * list_factor * child_weight
        else:
            weight += _avg_non_link_chars(child, key)
    candidates.append(
        (weight * boost * (_TITLED if has_title or follows_title else 1), path)
    )
    return weight


def _expand_to_article(page: Wrapper, path: Path) -> Path:
    """Return the path of the enclosing ``article``, or else the nearest region not in a series."""
    for depth in range(len(path), 0, -1):
        if tag_of(path[depth - 1]) == "article":
            return path[:depth]
    while path and _is_series_member(_get_at_path(page, path[:-1]), path[-1]):
        path = path[:-1]
    return path


def _is_series_member(parent: Wrapper, key: str) -> bool:
    is_part = parent.repeats(key) or tag_of(key) == "section"
    return is_part and not _has_title(parent.children[key])


def _remove_trailing_comments(region: Wrapper, best_region: Wrapper) -> Wrapper:
    """Drop item lists without headings that follow the top-scoring region's own paragraphs."""
    paragraph_ends = [
        text.blocks[-1]
        for path, text in _iter_texts(best_region)
        if tag_of(path[0]) == "p"
    ]
    paragraph_chars = sum(
        _avg_non_link_chars(child)
        for key, child in best_region.children.items()
        if tag_of(key) == "p"
    )
    if 3 * paragraph_chars <= _avg_non_link_chars(region):
        return region
    content_children = {
        key: child
        for key, child in region.children.items()
        if not _contains_item_list(region, key)
        or any(t.blocks[0] <= max(paragraph_ends) for _, t in _iter_texts(child))
    }
    return Wrapper(region.pattern, content_children)


def _contains_item_list(parent: Wrapper, key: str) -> bool:
    element = parent.children[key]
    if tag_of(key) not in ("div", "section", "article"):
        return False
    if parent.repeats(key):
        return _ARTICLE_PART_TAGS.isdisjoint(map(tag_of, (key, *element.children)))
    return any(
        _contains_item_list(element, child_key) for child_key in element.children
    )


def _iter_content_texts(
    region: Wrapper, region_key: str, has_variable_text: bool
) -> Iterator[TextStats]:
    """Yield a region's text slots, skipping template text, link menus and nested articles."""
    for key, child in region.children.items():
        if child.text:
            if not (
                has_variable_text
                and child.text.is_template
                and tag_of(region_key)[:1] != "h"
            ):
                yield child.text
        elif (
            not _is_menu(key, child)
            and not tag_of(key) == tag_of(region_key) == "article"
        ):
            yield from _iter_content_texts(child, key, has_variable_text)


def _is_menu(key: str, element: Wrapper) -> bool:
    if tag_of(key) not in ("div", "section", "ul", "ol"):
        return False
    avg_link_chars = sum(
        text.chars / text.pages
        for path, text in _iter_texts(element)
        if path[-1] == LINKS
    )
    return avg_link_chars > 2 * _avg_non_link_chars(element)


def _find_preceding_title(
    page: Wrapper, region_path: Path, first_block: int
) -> list[int]:
    """Find the last title before a region that varies across pages or shares its page section."""
    title_indices = [
        block_index
        for path, text in _iter_texts(page)
        if _is_title(path) and not text.is_template
        if text.constant is None or path[0] == region_path[0] or len(path) == 2
        for block_index in text.blocks
        if block_index < first_block
    ]
    return sorted(title_indices)[-1:]


def _avg_non_link_chars(wrapper: Wrapper, key: str = "") -> float:
    """Return the average number of non-link characters per page, downweighting template text."""
    if text := wrapper.text:
        return (
            (key == TEXT)
            * text.chars
            / text.pages
            * (_FIXED if text.is_template else 1)
        )
    return sum(
        [_avg_non_link_chars(child, key) for key, child in wrapper.children.items()]
    )


def _iter_texts(wrapper: Wrapper, path: Path = ()) -> Iterator[tuple[Path, TextStats]]:
    for key, child in wrapper.children.items():
        if child.text:
            yield (*path, key), child.text
        else:
            yield from _iter_texts(child, (*path, key))


def _get_at_path(wrapper: Wrapper, path: Path) -> Wrapper:
    for key in path:
        wrapper = wrapper.children[key]
    return wrapper


def _is_title(path: Path) -> bool:
    return len(path) > 1 and tag_of(path[-2]) == "h1"


def _has_title(region: Wrapper) -> bool:
    return any(_is_title(path) for path, _ in _iter_texts(region))


def _declares_content(key: str) -> bool:
    return not _CONTENT_NAMES.isdisjoint(get_label(key).split("."))
