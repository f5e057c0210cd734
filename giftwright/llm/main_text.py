"""Extract a page's main text using the statistics in its site's wrapper (learned template).

The article is the container with the most variable, non-link text, averaged over the site's pages.
Lists such as reader comments are scored by their average item. Semantic markup provides an
additional signal, and is the only one available for a host with a single page.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

from giftwright.llm.html_tokens import HEADING_TAGS, PROSE_TAGS, TextBlock
from giftwright.llm.wrappers import GROUP, PROSE, SLOT, Term

# Text seen unchanged this many times is template text. The current page counts twice,
# since it was also merged into the wrapper.
_MIN_TEMPLATE_OCCURRENCES = 3
# Fixed text gets a small but nonzero weight, because all pages may be duplicates.
_FIXED_TEXT_WEIGHT = 0.1
# Score multipliers for text in an <article> element, or in other markup that suggests an article.
_ARTICLE_WEIGHT = 20
_CONTENT_WEIGHT = 3
# A sibling with the same label is included if it exceeds this fraction of the article's score.
_SIBLING_FRACTION = 0.1
# A block above this link density is a menu entry if its slot's overall density exceeds half of it.
_MENU_LINK_DENSITY = 0.6
# Maximum average length, in characters, of the author name and date on a reader comment.
_SIGNATURE_CHARS = 40

# The elements from the root down to a term.
Path = tuple[Term, ...]


def extract_main_text(matched_page: Term, text_blocks: Sequence[TextBlock]) -> str:
    """Return the article text, given the page's expression generalized with its site's wrapper."""
    root = _remove_page_boilerplate(_remove_comments(matched_page))
    path = max(_iter_container_paths((root,)), key=_score_container)
    parts = _find_enclosing_article(path) or _collect_related_parts(path)
    scope = parts[0]
    slots = [entry for part in parts for entry in _iter_slots(part, (scope,))]
    variable_text_score = sum(
        _prose_score(slot) for slot, _ in slots if slot.fixed is None
    )

    block_indices = set()
    for slot, ancestors in slots:
        is_template = (
            slot.fixed is not None
            and slot.seen >= max(_MIN_TEMPLATE_OCCURRENCES, scope.seen / 2)
            and slot.chars < variable_text_score
        )
        is_heading = ancestors[-1].label.tag in HEADING_TAGS
        is_menu = not is_heading and 2 * slot.linked > _MENU_LINK_DENSITY * slot.chars
        if is_heading or not is_template:
            block_indices.update(
                i
                for i in slot.blocks or ()
                if not (is_menu and _is_link_heavy(text_blocks[i]))
            )
    block_indices.difference_update(
        *(_iter_unmarked_comment_texts(part, path[-1]) for part in parts)
    )
    return "\n\n".join(text_blocks[i].content for i in sorted(block_indices))


def _remove_comments(term: Term, in_full_article: bool = False) -> Term:
    """Remove marked comments, and articles nested in one that has its own title and paragraphs."""
    if term.label.tag == "article":
        in_full_article = {"h1", "p"} <= set(_iter_own_tags(term))
    body = (
        _remove_comments(child, in_full_article) if child.body else child
        for child in term.body
        if child.label.role != "comments"
        and not (in_full_article and child.label.tag == "article")
    )
    return term._replace(body=tuple(body))


def _iter_own_tags(term: Term) -> Iterator[str]:
    """Yield descendant tags, skipping nested articles and all boilerplate tags except ``h1``."""
    for child in term.body:
        if child.label.role == "furniture":
            yield from (tag for tag in _iter_own_tags(child) if tag == "h1")
        elif child.label.tag != "article":
            yield child.label.tag
            yield from _iter_own_tags(child)


def _remove_page_boilerplate(page: Term) -> Term:
    """Remove boilerplate, except for elements that contain an article and most of the prose.

    A name such as "post" only indicates an article there if none is detected elsewhere on the page.
    """
    half_score = _prose_score(page) / 2
    cleaned = _remove_boilerplate(
        page, lambda term: _prose_score(term) > half_score and _has_article_tag(term)
    )
    if _has_article_tag(cleaned) or _has_article_name(cleaned):
        return cleaned
    return _remove_boilerplate(
        page, lambda term: _prose_score(term) > half_score and _has_article_name(term)
    )


def _remove_boilerplate(
    term: Term, wraps_article: Callable[[Term], bool], in_article: bool = False
) -> Term:
    """Remove elements marked as boilerplate unless they wrap the article, and flatten groups."""
    in_article = in_article or term.label.role == "content"
    body = []
    for child in term.body:
        tag, name, role = child.label
        if role != "furniture" or wraps_article(child):
            body.append(_remove_boilerplate(child, wraps_article, in_article))
        elif in_article and "header" in tag + name.lower():
            body += _find_elements(child, "h1") or _find_elements(child, "h2", "h3")
    flattened = (
        part for node in body for part in (node.body if node.label == GROUP else [node])
    )
    return term._replace(body=tuple(flattened))


def _has_article_tag(term: Term) -> bool:
    return bool(_find_elements(term, "h1", "main", "article"))


def _has_article_name(term: Term) -> bool:
    return any(node.label.role == "content" and node.blocks for _, node in term.walk())


def _iter_container_paths(path: Path) -> Iterator[Path]:
    """Yield the path to every container element on the page, in pre-order."""
    if _is_container(path[-1]):
        yield path
    for term in path[-1].body:
        if term.blocks is not None:
            yield from _iter_container_paths((*path, term))


def _score_container(path: Path) -> float:
    mean_score = _mean_prose_score(path[-1])
    if any(term.label.tag == "article" for term in path):
        return mean_score * (_CONTENT_WEIGHT if _is_teaser(path) else _ARTICLE_WEIGHT)
    has_content_role = any(term.label.role == "content" for term in path)
    has_title = any(
        part.label.tag == "h1"
        for term in path[-2:]
        for part in _get_direct_content(term)
    )
    return mean_score * _CONTENT_WEIGHT ** (has_content_role + has_title)


def _is_teaser(path: Path) -> bool:
    """Return whether the page has a title but this article does not."""
    article = next(term for term in path if term.label.tag == "article")
    return not _find_elements(article, "h1") and bool(_find_elements(path[0], "h1"))


def _find_enclosing_article(path: Path) -> list[Term]:
    """Return the nearest ``article`` or ``main`` element enclosing a container, if any.

    A ``main`` element often contains more than the article, so it is ignored if the container has
    the title and far more prose than any other container in it.
    """
    enclosing = [term for term in path if term.label.tag in ("main", "article")][-1:]
    if (
        not enclosing
        or enclosing[0].label.tag == "article"
        or not _find_elements(path[-1], "h1")
    ):
        return enclosing
    others = (
        subpath[-1]
        for subpath in _iter_container_paths(tuple(enclosing))
        if subpath[-1] is not path[-1]
    )
    has_comparable = any(
        2 * _mean_prose_score(other) > _mean_prose_score(path[-1]) for other in others
    )
    return enclosing if has_comparable or enclosing[0] is path[-1] else []


def _iter_unmarked_comment_texts(part: Term, container: Term) -> Iterator[int]:
    """Yield block indices of unmarked comments: optional, repeated items with an author signature.

    Only items after the last paragraph of the article's container are considered.
    """
    last_index = max(
        (i for child in _get_direct_content(container) for i in child.blocks or ()),
        default=None,
    )
    for _, term in part.walk() if last_index is not None else ():
        is_list = term.label.tag == "div" and term.repeated and term.optional
        if (
            is_list
            and term.blocks
            and min(term.blocks) > last_index
            and _has_author_signature(term)
        ):
            yield from term.blocks


def _has_author_signature(item: Term) -> bool:
    """Check for a long slot, plus a short one in every item that is not a subheading or cell."""
    slots = [
        (slot, ancestors[-1].label.tag) for slot, ancestors in _iter_slots(item, ())
    ]
    short_slots = [
        (slot, tag) for slot, tag in slots if slot.chars <= _SIGNATURE_CHARS * slot.seen
    ]
    return len(short_slots) < len(slots) and any(
        slot.seen == item.seen and tag not in ("h2", "h3", "th", "td")
        for slot, tag in short_slots
    )


def _collect_related_parts(path: Path) -> list[Term]:
    """Return a container, its similar siblings, the headings between them, and the page title."""
    container = path[-1]
    parts = [container]
    min_score = _SIBLING_FRACTION * _prose_score(container) / container.seen
    parent = path[-2] if len(path) > 1 else Term(GROUP)
    for sibling in parent.body:
        if sibling is not container and sibling.label == container.label:
            is_comparable = _prose_score(sibling) / sibling.seen > min_score
            if sibling.label.tag == "section" or sibling.label.name and is_comparable:
                parts.append(sibling)
    if len(parts) > 1 or container.seen > parent.seen or parent.label.role == "content":
        parts += _get_direct_content(parent)
    titles_by_level = (_find_elements(term, "h1") for term in reversed(path))
    nearest_titles = next((titles for titles in titles_by_level if titles), [])
    return parts + [
        title
        for title in nearest_titles
        if _prose_score(title) >= _count_chars(title) / 2
    ]


def _get_direct_content(container: Term) -> list[Term]:
    """Return the paragraphs, lists and headings directly inside a container."""
    return [term for term in container.body if not _is_container(term)]


def _iter_slots(term: Term, ancestors: Path) -> Iterator[tuple[Term, Path]]:
    if term.label == SLOT:
        yield term, ancestors
    for child in term.body:
        yield from _iter_slots(
            child, ancestors if term.label == PROSE else (*ancestors, term)
        )


def _find_elements(term: Term, *tags: str) -> list[Term]:
    return [node for _, node in term.walk() if node.label.tag in tags and node.blocks]


def _prose_score(term: Term) -> float:
    is_fixed = term.fixed is not None and term.seen >= _MIN_TEMPLATE_OCCURRENCES
    node_score = max(term.chars - term.linked, 0) * (
        _FIXED_TEXT_WEIGHT if is_fixed else 1
    )
    return node_score + sum(map(_prose_score, term.body))


def _mean_prose_score(container: Term) -> float:
    return sum(map(_prose_score, _get_direct_content(container))) / container.seen


def _count_chars(term: Term) -> int:
    return term.chars + sum(map(_count_chars, term.body))


def _is_container(term: Term) -> bool:
    return term.label not in (SLOT, PROSE) and term.label.tag not in PROSE_TAGS


def _is_link_heavy(block: TextBlock) -> bool:
    return block.linked > _MENU_LINK_DENSITY * len(block.content)
