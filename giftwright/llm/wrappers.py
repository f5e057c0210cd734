"""Union-free regular expressions over page tokens, and their generalization for wrapper induction.

This follows Crescenzi, Mecca and Merialdo, "RoadRunner" (2001). Two expressions are aligned term
by term. A text mismatch becomes a *slot*. Terms found in only one expression form a *repeated*
group if they repeat their neighbours, and are *optional* otherwise. Alternation is not supported.
Start and end tags are always balanced, so an expression is stored as a tree.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Hashable, Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from typing import NamedTuple

from xxhash import xxh32_intdigest

from giftwright.llm.html_tokens import (
    ADVERT_LABEL_PATTERN,
    ASIDE_HEADING_PATTERN,
    HEADING_TAGS,
    PROSE_TAGS,
    ElementLabel,
    TextBlock,
)

SLOT = ElementLabel("#text")
GROUP = ElementLabel("#group")
# Paragraphs, lists and the like in any order: a repeated group in which every term is optional.
PROSE = ElementLabel("#prose")

_MAX_GROUP_TERMS = 4
# An element with more text blocks than this has other content besides its leading ad.
_MAX_AD_TEXTS = 3
# Layouts never have this many consecutive similar siblings, so such a run is treated as a list
# without waiting for an alignment mismatch.
_LONG_RUN = 8


class Term(NamedTuple):
    """An expression tree node (element, group or slot) with statistics from the matched pages.

    Attributes:
        seen: Number of occurrences.
        chars, linked: For a slot, the total character count and the count inside links.
        fixed: For a slot, the hash of its text if the text is constant.
        blocks: While matching a page, the indices of its text blocks inside this term; None if the
            term is absent from the page.
    """

    label: ElementLabel
    body: tuple[Term, ...] = ()
    optional: bool = False
    repeated: bool = False
    seen: int = 1
    chars: int = 0
    linked: int = 0
    fixed: int | None = None
    blocks: tuple[int, ...] | None = None

    def walk(self, depth: int = 0) -> Iterator[tuple[int, Term]]:
        """Yield ``(depth, term)`` for this term and its descendants in document order."""
        yield depth, self
        for term in self.body:
            yield from term.walk(depth + 1)

    def pattern(self) -> str:
        """Render the expression as a human-readable pattern."""
        inner = " ".join(term.pattern() for term in self.body)
        quantifier = ["", "?", "+", "*"][self.optional + 2 * self.repeated]
        if self.label == SLOT:
            return ("#text" if self.fixed is None else "#fixed") + quantifier
        if self.label not in (GROUP, PROSE):
            tag, name, _ = self.label
            inner = f"<{tag}{name and '.'}{name}>{inner}</{tag}>"
        return f"({inner}){quantifier}" if quantifier else inner


def build_page_expression(
    tokens: Iterable[ElementLabel | TextBlock | None],
) -> tuple[Term, list[TextBlock]]:
    """Return a page's expression, with obvious lists collapsed, and its text blocks."""
    texts: list[TextBlock] = []
    open_elements: list[tuple[ElementLabel, list[Term]]] = [(ElementLabel("body"), [])]
    for token in tokens:
        if isinstance(token, ElementLabel):
            open_elements.append((token, []))
            continue
        if token is None:
            label, children = open_elements.pop()
            if not label.role and _starts_with_aside_heading(children, texts):
                label = label._replace(role="comments")
            elif not label.role and _is_labelled_ad(children, texts):
                label = label._replace(role="furniture")
            term = _build_element(label, children)
        else:
            text_stats = (
                len(token.content),
                token.linked,
                xxh32_intdigest(token.content),
            )
            term = Term(SLOT, (), False, False, 1, *text_stats, (len(texts),))
            texts.append(token)
        open_elements[-1][1].append(term)
    return _build_element(*open_elements[0]), texts


def generalize(one: Term, other: Term) -> Term:
    """Merge two terms with the same label into an expression that matches whatever either does."""
    merge_bodies = _merge_prose_bodies if one.label == PROSE else _align
    in_page = one.blocks is not None or other.blocks is not None
    return Term(
        one.label,
        merge_bodies(one.body, other.body),
        one.optional or other.optional,
        one.repeated or other.repeated,
        one.seen + other.seen,
        one.chars + other.chars,
        one.linked + other.linked,
        one.fixed if one.fixed == other.fixed else None,
        (one.blocks or ()) + (other.blocks or ()) if in_page else None,
    )


def prune_wrapper(
    wrapper: Term, max_terms: int, rare_below: float | None = None
) -> Term:
    """Prune the least frequent terms from a wrapper that exceeds ``max_terms``.

    Terms seen at least ``rare_below`` times (by default, half the page count) are kept even if the
    wrapper stays over the limit.
    """

    def iter_capped_counts(term: Term, limit: int) -> Iterator[int]:
        yield (limit := min(limit, term.seen))
        for child in term.body:
            yield from iter_capped_counts(child, limit)

    def prune(term: Term) -> Term:
        return term._replace(
            body=tuple(prune(t) for t in term.body if t.seen >= min_count)
        )

    counts = sorted(iter_capped_counts(wrapper, wrapper.seen), reverse=True)
    if len(counts) <= max_terms:
        return wrapper
    min_count = min(
        counts[max_terms] + 1, wrapper.seen / 2 if rare_below is None else rare_below
    )
    return prune(wrapper)


def _starts_with_aside_heading(
    children: Sequence[Term], texts: Sequence[TextBlock]
) -> bool:
    """Check whether an element has no ``h1`` and starts with a heading such as "12 comments"."""
    if not (children and children[0].label.tag in HEADING_TAGS and children[0].blocks):
        return False
    titles = (
        term for child in children for _, term in child.walk() if term.label.tag == "h1"
    )
    return bool(
        ASIDE_HEADING_PATTERN.fullmatch(texts[children[0].blocks[0]].content)
    ) and not any(titles)


def _is_labelled_ad(children: Sequence[Term], texts: Sequence[TextBlock]) -> bool:
    """Check whether a just-closed element is short and starts with a label like "Advertisement"."""
    if (
        len(children) < 2
        or len(children[0].blocks or ()) != 1
        or children[0].label.tag == "h1"
    ):
        return False
    first_idx = children[0].blocks[0]
    is_short = len(texts) - first_idx <= _MAX_AD_TEXTS and not children[0].label.role
    return is_short and bool(ADVERT_LABEL_PATTERN.fullmatch(texts[first_idx].content))


def _build_element(label: ElementLabel, children: list[Term]) -> Term:
    def get_group_label(term: Term) -> ElementLabel:
        is_prose = (
            term.label == SLOT
            or term.label.tag in PROSE_TAGS
            and term.label.tag != "h1"
        )
        return PROSE if is_prose else term.label

    if label.tag in PROSE_TAGS and _labels(children) == [SLOT]:
        return _build_parent_term(label, children)
    body: list[Term] = []
    for group_label, terms in groupby(children, get_group_label):
        run = list(terms)
        if group_label == PROSE:
            body.append(
                _build_parent_term(PROSE, _merge_prose_bodies(run, ()))._replace(
                    repeated=True
                )
            )
        elif len(run) >= _LONG_RUN and all(
            _are_similar(run[0], term) for term in run[1:]
        ):
            body.append(_generalize_all(run)._replace(repeated=True))
        else:
            body += run
    return _build_parent_term(label, body)


def _merge_prose_bodies(one: Sequence[Term], other: Sequence[Term]) -> tuple[Term, ...]:
    groups = defaultdict(list)
    for term in (*one, *other):
        groups[term.label].append(term)
    return tuple(
        _generalize_all(groups[label])._replace(optional=True)
        for label in sorted(groups)
    )


def _align(one: Sequence[Term], other: Sequence[Term]) -> tuple[Term, ...]:
    labels = _labels(one)
    if labels == _labels(other) and len(set(labels)) == len(labels):
        return tuple(map(generalize, one, other))
    merged = list(_pair_terms(_match_groups(one, other), _match_groups(other, one)))
    for width in range(1, _MAX_GROUP_TERMS + 1):
        merged = list(_collapse_repeats(merged, width))
    return tuple(
        term._replace(optional=True) if unmatched else term
        for term, unmatched in merged
    )


def _pair_terms(
    one: Sequence[Term], other: Sequence[Term]
) -> Iterator[tuple[Term, bool]]:
    """Merge two sequences, yielding each term and whether it is unmatched.

    Terms with the same label are paired greedily by similarity, skipping pairs that would cross.
    """
    features, other_features = (
        [_extract_features(t) for t in terms] for terms in (one, other)
    )

    def sort_key(pair: tuple[int, int]) -> tuple[float, int, int]:
        i, j = pair
        return -_jaccard_similarity(features[i], other_features[j]), i, j

    pairs = [(-1, -1), (len(one), len(other))]
    for i, j in sorted(_find_candidate_pairs(one, other), key=sort_key):
        insert_idx = bisect_left(pairs, (i, j))
        (prev_i, prev_j), (next_i, next_j) = pairs[insert_idx - 1 : insert_idx + 1]
        if prev_i < i < next_i and prev_j < j < next_j:
            pairs.insert(insert_idx, (i, j))
    for (prev_i, prev_j), (i, j) in pairwise(pairs):
        yield from (
            (term, True) for term in (*one[prev_i + 1 : i], *other[prev_j + 1 : j])
        )
        if i < len(one):
            yield generalize(one[i], other[j]), False


def _find_candidate_pairs(
    one: Sequence[Term], other: Sequence[Term]
) -> set[tuple[int, int]]:
    """Return index pairs of same-label terms with a similar occurrence rank from either end."""
    indices_by_label: dict[ElementLabel, tuple[list[int], list[int]]] = defaultdict(
        lambda: ([], [])
    )
    for side, terms in enumerate((one, other)):
        for i, term in enumerate(terms):
            indices_by_label[term.label][side].append(i)
    return {
        (i, j)
        for indices, other_indices in indices_by_label.values()
        for rank, i in enumerate(indices)
        for midpoint in (rank, rank + len(other_indices) - len(indices))
        for j in other_indices[
            max(midpoint - _LONG_RUN, 0) : max(midpoint + _LONG_RUN, 0)
        ]
    }


def _collapse_repeats(
    merged: list[tuple[Term, bool]], width: int
) -> Iterator[tuple[Term, bool]]:
    """Collapse runs of similar ``width``-term chunks with at least ``width`` unmatched terms."""
    terms, unmatched = zip(*merged)
    start = 0
    while start < len(terms):
        end = start + width
        while end < len(terms) and _are_similar(terms[end], terms[end - width]):
            end += 1
        chunk_starts = range(start, end - width + 1, width)
        if len(chunk_starts) < 2 or sum(unmatched[start:end]) < width:
            next_start = max(start + 1, end - width)
            yield from merged[start:next_start]
            start = next_start
            continue
        chunks = [terms[i : i + width] for i in chunk_starts]
        repeats = [
            _build_parent_term(GROUP, chunk) if width > 1 else chunk[0]
            for chunk in chunks
        ]
        end = chunk_starts[-1] + width
        yield _generalize_all(repeats)._replace(repeated=True), all(
            unmatched[start:end]
        )
        start = end


def _match_groups(terms: Sequence[Term], reference: Sequence[Term]) -> Sequence[Term]:
    """Group consecutive terms whose labels match a group in ``reference``, so the two can align."""
    for labels in sorted(
        {tuple(_labels(term.body)) for term in reference if term.label == GROUP}
    ):
        grouped: list[Term] = []
        for term in terms:
            grouped.append(term)
            if tuple(_labels(grouped[-len(labels) :])) == labels:
                grouped[-len(labels) :] = [
                    _build_parent_term(GROUP, grouped[-len(labels) :])
                ]
        terms = grouped
    return terms


def _are_similar(one: Term, other: Term) -> bool:
    """Check whether two siblings could be items of the same list.

    Static text is part of the page template, so it requires an exact feature match.
    """
    if one.label != other.label or one.label == PROSE:
        return one.label == other.label
    if _is_static_text(one) or _is_static_text(other):
        return _extract_features(one) == _extract_features(other)
    return (
        _jaccard_similarity(_get_frequent_elements(one), _get_frequent_elements(other))
        > 2 / 3
    )


def _is_static_text(term: Term) -> bool:
    slots = (node for _, node in term.walk() if node.label == SLOT)
    return all(slot.fixed is not None and slot.seen > 1 for slot in slots)


def _generalize_all(terms: Sequence[Term]) -> Term:
    mid = len(terms) // 2
    if not mid:
        return terms[0]
    return generalize(_generalize_all(terms[:mid]), _generalize_all(terms[mid:]))


def _build_parent_term(label: ElementLabel, body: Sequence[Term]) -> Term:
    child_blocks = [term.blocks for term in body if term.blocks is not None]
    blocks = (
        tuple(i for ids in child_blocks for i in ids)
        if child_blocks or not body
        else None
    )
    seen = min(term.seen for term in body) if label == GROUP else 1
    return Term(label, tuple(body), seen=seen, blocks=blocks)


def _labels(terms: Iterable[Term]) -> list[ElementLabel]:
    return [term.label for term in terms]


def _extract_features(term: Term) -> set[Hashable]:
    """Return the ``(depth, label)`` pairs and constant-text hashes in a term's subtree."""
    return {
        feature for depth, t in term.walk() for feature in ((depth, t.label), t.fixed)
    } - {None}


def _get_frequent_elements(term: Term) -> set[Hashable]:
    """Return ``(depth, label)`` for the elements seen at least half as often as the term itself."""
    common = (
        (depth, node.label) for depth, node in term.walk() if 2 * node.seen >= term.seen
    )
    return {
        (depth, label)
        for depth, label in common
        if not depth or label not in (SLOT, PROSE)
    }


def _jaccard_similarity(one: set[Hashable], other: set[Hashable]) -> float:
    return len(one & other) / len(one | other)
