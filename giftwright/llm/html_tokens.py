"""Tokenize HTML into a well-nested stream of block elements and the text between them.

Inline markup is flattened into the text, and non-prose content is skipped. Missing end tags are
inferred as in a browser, and unmatched end tags are ignored.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import cache, lru_cache
from html import unescape
from typing import NamedTuple

# HTML tags grouped by their role in a page.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | frozenset(
    "p ul ol li dl dt dd blockquote pre figure figcaption".split()
)
_BOILERPLATE_TAGS = frozenset("nav menu header footer aside form search dialog".split())
_LAYOUT_TAGS = frozenset(
    """main article section div center hgroup address details summary fieldset
    table caption tr th td""".split()
)
_BLOCK_TAGS = PROSE_TAGS | _BOILERPLATE_TAGS | _LAYOUT_TAGS
_INLINE_TAGS = frozenset("a span ins small b strong i em font label".split())
_CODE_TAGS = frozenset("script style".split())
_SKIPPED_TAGS = _CODE_TAGS | frozenset(
    "title noscript template iframe object canvas svg audio video textarea select button".split()
)
# Maps a start tag to the open tags it implicitly closes and the scope tags that bound the search.
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "th": ({"th", "td"}, {"table"}),
    "td": ({"th", "td"}, {"table"}),
}
# Common class, id and role keywords that identify page sections, with roles in priority order.
_ADVERT_WORDS = """ad ads adv advert adverts advertisement advertising adbox adslot adunit
    adsbygoogle sponsor sponsored promo"""
_ROLE_WORDS = {
    "comments": "comment comments commentlist reply replies respond responses discussion disqus",
    "furniture": f"""nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar
        header masthead topbar banner footer contentinfo copyright legal
        sidebar side aside complementary widget related recommended tags share sharing social
        {_ADVERT_WORDS} cookie cookies consent gdpr notice alert popup modal dialog
        newsletter subscribe signup login search""",
    "content": "main article content post entry story",
}
# Common headings for reader comments and related-link sections.
ASIDE_HEADING_PATTERN = re.compile(
    r"""[\W\d]*((no\s|reader\s|user\s)?comments?|kommentare?|commentaires?|comentarios?
    |(leave|add|post)\sa\s(comment|reply)|related\s(articles|posts|stories)
    |you\s(may|might)\salso\slike|share\sthis(\s\w+)?)[\W\d]*""",
    re.IGNORECASE | re.VERBOSE,
)
# Common advert disclosure labels.
ADVERT_LABEL_PATTERN = re.compile(
    r"\W*(advertisement|sponsored(\s(content|links))?|anzeige|publicité|publicidad)\W*",
    re.IGNORECASE,
)
# To bound recursion, elements beyond MAX_DEPTH act only as text separators unless they have a role
# or are prose. Beyond _MAX_MARKED_DEPTH, they need a role that no ancestor past that depth has.
MAX_DEPTH = 64
_MAX_MARKED_DEPTH = 96

_MARKUP_PATTERN = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)|[!?][^>]*>?
    |(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*)
    (?P<attributes>(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?)""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
# Class names that describe a state or topic rather than the element itself.
_MODIFIER_NAME_PATTERN = re.compile(
    r"(has|with|no|is|category|tag)[-_]|.*[-_](open|closed|allowed|enabled|disabled)$"
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#\d{100,};?")

_RawToken = tuple[str, str | None, str | None]


class ElementLabel(NamedTuple):
    """An element's tag, first class or id (without a numeric suffix), and inferred role."""

    tag: str
    name: str = ""
    role: str = ""


class TextBlock(NamedTuple):
    """A whitespace-normalized text block and its approximate number of characters inside links."""

    content: str
    linked: int


def tokenize(html: str) -> Iterator[ElementLabel | TextBlock | None]:
    """Yield a page's tokens: text blocks, a label at each element's start and None at its end."""
    # Stack of open elements, each paired with its number of emitted ancestors.
    open_tags: list[tuple[str, int]] = []
    depths_by_tag: dict[str, list[int]] = defaultdict(list)
    emitted_stack: list[ElementLabel] = []
    for token in _iter_block_tokens(html):
        if isinstance(token, TextBlock):
            yield token
            continue
        depth = len(open_tags)
        if isinstance(token, ElementLabel):
            if token.tag in _IMPLIED_END_TAGS:
                depth = _depth_after_close(
                    depths_by_tag, *_IMPLIED_END_TAGS[token.tag], depth
                )
            if depth and (parent := open_tags[depth - 1][0]) in {"p", *HEADING_TAGS}:
                depth -= parent == "p" or token.tag in PROSE_TAGS
        else:
            depth = _depth_after_close(
                depths_by_tag,
                HEADING_TAGS if token in HEADING_TAGS else (token,),
                (),
                depth,
            )
        while len(open_tags) > depth:
            tag, emitted_depth = open_tags.pop()
            depths_by_tag[tag].pop()
            if len(emitted_stack) > emitted_depth:
                emitted_stack.pop()
                yield None
        if isinstance(token, ElementLabel):
            open_tags.append((token.tag, len(emitted_stack)))
            depths_by_tag[token.tag].append(depth)
            if depth < MAX_DEPTH or _introduces_new_role(token, emitted_stack):
                emitted_stack.append(token)
                yield token
    yield from [None] * len(emitted_stack)


def _introduces_new_role(label: ElementLabel, ancestors: list[ElementLabel]) -> bool:
    if len(ancestors) < _MAX_MARKED_DEPTH:
        return bool(label.role) or label.tag in PROSE_TAGS
    return label.role not in {
        "",
        *(ancestor.role for ancestor in ancestors[_MAX_MARKED_DEPTH:]),
    }


def _iter_block_tokens(html: str) -> Iterator[ElementLabel | TextBlock | str]:
    """Yield text blocks and block-level start and end tags. A double ``<br>`` also ends a block."""
    parts = []
    link_chars = 0
    in_link = False
    previous_tag = None
    for text, tag, attributes in _strip_inline_boilerplate(_scan(html)):
        if text:
            parts.append(
                unescape(_OVERLONG_CHAR_REF_PATTERN.sub("�", text))
                if "&" in text
                else text
            )
            link_chars += len(" ".join(parts[-1].split())) if in_link else 0
        if tag == "a":
            in_link = "href" in (attributes or "").lower()
        elif tag == "br" and (previous_tag != "br" or text.strip()):
            parts.append(" ")
        elif tag in _BLOCK_TAGS or tag in ("br", "hr", None):
            if content := " ".join("".join(parts).split()):
                yield TextBlock(content, link_chars)
                in_link = False
            parts, link_chars = [], 0
            if tag in _BLOCK_TAGS:
                yield tag if attributes is None else _parse_label(tag, attributes)
        previous_tag = tag


def _strip_inline_boilerplate(raw_tokens: Iterator[_RawToken]) -> Iterator[_RawToken]:
    """Drop the text of hidden or advert inline elements. Any block tag implicitly closes them."""
    stripped_tag, depth = None, 0
    for text, tag, attributes in raw_tokens:
        yield "" if depth else text, tag, attributes
        if tag in _BLOCK_TAGS:
            depth = 0
        elif depth and tag == stripped_tag:
            depth += -1 if attributes is None else 1
        elif (
            not depth
            and attributes
            and tag in _INLINE_TAGS
            and _is_hidden_or_advert(attributes)
        ):
            stripped_tag, depth = tag, 1


def _scan(html: str) -> Iterator[_RawToken]:
    """Yield ``(text, tag, attributes)`` for each run of raw text and the tag that follows it.

    ``tag`` is None at the end of the input, and ``attributes`` is None for end tags.
    """
    position, unclosed_tags = 0, set()
    while match := _MARKUP_PATTERN.search(html, position):
        tag = (match["tag"] or "").lower()
        attributes = match["attributes"]
        yield html[position : match.start()], tag, None if match["end"] else attributes
        position = match.end()
        if tag in _SKIPPED_TAGS and not (match["end"] or attributes.endswith("/")):
            if tag not in unclosed_tags and (
                end_match := _compile_end_tag_pattern(tag).search(html, position)
            ):
                position = end_match.end()
            elif tag in _CODE_TAGS:
                position = len(html)
            else:
                unclosed_tags.add(tag)
    yield html[position:], None, None


def _depth_after_close(
    depths_by_tag: dict[str, list[int]],
    target_tags: Iterable[str],
    scope_tags: Iterable[str],
    current_depth: int,
) -> int:
    """Return the stack depth after closing the innermost target element, if one is in scope."""
    depth = max(
        [depths_by_tag[tag][-1] for tag in target_tags if depths_by_tag[tag]],
        default=current_depth,
    )
    for tag in scope_tags:
        if depths_by_tag[tag] and depths_by_tag[tag][-1] > depth:
            return current_depth
    return depth


@cache
def _compile_end_tag_pattern(tag: str) -> re.Pattern[str]:
    return re.compile(rf"</{tag}(?![^\s/>])[^>]*>?", re.IGNORECASE)


@lru_cache(maxsize=4096)
def _parse_label(tag: str, attributes: str) -> ElementLabel:
    attribute_values = _values(attributes)
    # A heading's class or id reflects its text or styling, not its role in the page.
    name_attributes = () if tag in HEADING_TAGS else ("class", "id", "role")
    raw_names = " ".join(
        attribute_values.get(attribute, "") for attribute in name_attributes
    ).split()
    names = [name for name in raw_names if not _MODIFIER_NAME_PATTERN.match(name)]
    words = {
        word.lower() for word in re.findall("[A-Z]?[a-z]+|[A-Z]+", " ".join(names))
    }
    roles = [
        role
        for role, keywords in _ROLE_WORDS.items()
        if words.intersection(keywords.split())
    ]
    is_advert = ADVERT_LABEL_PATTERN.fullmatch(attribute_values.get("aria-label", ""))
    if "comments" not in roles and (
        is_advert or _is_hidden(attribute_values) or tag in _BOILERPLATE_TAGS
    ):
        roles = ["furniture"]
    roles.append("content" if tag in ("main", "article") else "")
    name = re.sub(r"[-_]\d+$", "", names[0]) if names and tag != "section" else ""
    return ElementLabel(tag, name, roles[0])


@lru_cache(maxsize=4096)
def _is_hidden_or_advert(attributes: str) -> bool:
    attribute_values = _values(attributes)
    words = re.split(r"[-_\s]", attribute_values.get("class", "").lower())
    return _is_hidden(attribute_values) or not set(words).isdisjoint(
        _ADVERT_WORDS.split()
    )


def _is_hidden(attribute_values: dict[str, str]) -> bool:
    has_hidden_attribute = (
        "hidden" in attribute_values or attribute_values.get("aria-hidden") == "true"
    )
    return has_hidden_attribute or bool(
        _HIDDEN_STYLE_PATTERN.search(attribute_values.get("style", ""))
    )


def _values(attributes: str) -> dict[str, str]:
    return {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
