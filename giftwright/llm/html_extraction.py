"""Extract article text from web pages using a wrapper (page template) inferred for each host.

Inference uses every page without ever collecting a host's pages in one place. Pages with the same
token stream, or *shape*, are partially aggregated per token before the shuffle. A host's distinct
shapes are then aligned in two stages: first within merge groups, then across the groups' wrappers.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    length,
    lit,
    lower,
    nullif,
    pmod,
    regexp_extract,
    sort_array,
    struct,
    to_json,
    when,
)
from xxhash import xxh3_128_digest

from giftwright.llm.html_tokens import ElementLabel, tokenize
from giftwright.llm.main_text import extract_main_text
from giftwright.llm.tasks import map_partitions, map_rows
from giftwright.llm.wrappers import (
    Term,
    generalize,
    build_page_expression,
    prune_wrapper,
)
from giftwright.operators.grouping import aggregate
from giftwright.operators.joins import lookup
from giftwright.sources.scratch import materialize

# Each host's shapes are hashed into this many merge groups to limit task skew.
NUM_MERGE_GROUPS = 256
# Rare terms are pruned from wrappers above this size. This is a soft limit: all others are kept.
MAX_WRAPPER_TERMS = 500
# A term is rare if it occurs in less than this fraction of pages.
RARE_TERM_FRACTION = 0.01

# Schema of a flattened expression: one row per term, in page order. Wrappers store these as JSON.
_TERM_FIELDS = {
    "depth": "int",
    "tag": "string",
    "name": "string",
    "role": "string",
    "optional": "boolean",
    "repeated": "boolean",
    "seen": "long",
    "chars": "long",
    "linked": "long",
    "fixed": "long",
}


def infer_wrappers(pages_df: DataFrame) -> DataFrame:
    """Infer one wrapper per host from all pages in a DataFrame with ``url`` and ``html`` columns.

    The result does not depend on row order or partitioning. Pages with no host or no HTML are
    ignored.

    Returns:
        ``host``, its number of ``pages``, the ``wrapper``, and its human-readable ``pattern``.
    """
    host_pages_df = pages_df.select(_extract_host().alias("host"), "html").filter(
        "host != '' AND html != ''"
    )
    term_schema = ", ".join(
        f"{name} {data_type}" for name, data_type in _TERM_FIELDS.items()
    )
    tokens_df = map_rows(
        host_pages_df,
        _page_to_token_rows,
        f"host string, shape binary, position int, {term_schema}",
    )
    aggregations = {name: F.sum(name) for name in ("seen", "chars", "linked")}
    aggregations["fixed"] = when(
        F.min("fixed") == F.max("fixed"), nullif(F.min("fixed"), lit(-1))
    )
    terms_df = aggregate(
        tokens_df,
        [name for name in tokens_df.columns if name not in aggregations],
        **aggregations,
    )

    term = struct("position", struct(*_TERM_FIELDS).alias("term"))
    sorted_terms_json = to_json(sort_array(collect_list(term)).term)
    shapes_df = aggregate(terms_df, ["host", "shape"], wrapper=sorted_terms_json)
    partial_wrappers_df = _merge_wrappers(
        shapes_df, pmod(F.hash("shape"), lit(NUM_MERGE_GROUPS)), "shape"
    )
    return _merge_wrappers(partial_wrappers_df, lit(0), "heat").drop("heat")


def extract_articles(
    pages_df: DataFrame, wrappers_df: DataFrame | None = None
) -> DataFrame:
    """Extract the main text of each full page as blocks in page order, separated by blank lines.

    Menus, headers, footers, sidebars, notices, adverts, forms and reader comments are removed.
    Character references are decoded, and whitespace within a block is collapsed to single spaces.

    Args:
        pages_df: ``page_id``, ``url`` and ``html``; other columns are ignored. Each input row
            produces one output row, including duplicates and rows with a null ID. Null HTML is
            treated as an empty page. A page with a null URL or no wrapper for its host is
            processed using only its own structure.
        wrappers_df: Output of :func:`infer_wrappers`. Inferred from ``pages_df`` by default.

    Returns:
        ``page_id``, ``url``, ``text`` (empty if there is none) and its ``n_chars`` in code points.
    """
    if wrappers_df is None:
        wrappers_df = materialize(
            infer_wrappers(pages_df).filter("pages > 1").select("host", "wrapper")
        )
    host_pages_df = pages_df.select(
        "page_id", "url", "html", _extract_host().alias("host")
    )
    joined_df = lookup(
        host_pages_df, wrappers_df.select("host", "wrapper"), "host"
    ).drop("host")
    articles_df = map_rows(
        joined_df, _extract_article, "page_id long, url string, text string"
    )
    return articles_df.withColumn("n_chars", length("text").cast("long"))


def _extract_host() -> Column:
    return lower(
        regexp_extract("url", r"^\s*(?:[\w+.-]+:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1)
    )


def _merge_wrappers(
    wrappers_df: DataFrame, group_key: Column, sort_col: str
) -> DataFrame:
    """Merge wrappers per host and ``group_key``, streaming them in ``sort_col`` order."""

    def merge_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (host, group_id), group in groupby(rows, itemgetter(0, 1)):
            wrapper = _generalize_expressions(
                _deserialize_wrapper(row[-1]) for row in group
            )
            yield host, group_id, wrapper.seen, _serialize_wrapper(
                wrapper
            ), wrapper.pattern()

    keyed_df = wrappers_df.select(
        "host", group_key.alias("heat"), col(sort_col).alias("turn"), "wrapper"
    )
    sorted_df = keyed_df.repartition("host", "heat").sortWithinPartitions(
        "host", "heat", "turn"
    )
    return map_partitions(
        sorted_df,
        merge_partition,
        "host string, heat int, pages long, wrapper string, pattern string",
    )


def _generalize_expressions(expressions: Iterator[Term]) -> Term:
    """Merge expressions into one wrapper, pruning so page-specific markup does not accumulate.

    Each intermediate pruning threshold counts only the pages since the previous pruning. In total,
    a term is thus undercounted by less than ``RARE_TERM_FRACTION`` of the pages, however late it
    appears in the input.
    """
    wrapper = next(expressions)
    pages_at_last_prune = 0
    for expression in expressions:
        wrapper = generalize(wrapper, expression)
        if (min_count := RARE_TERM_FRACTION * (wrapper.seen - pages_at_last_prune)) > 1:
            wrapper, pages_at_last_prune = (
                prune_wrapper(wrapper, MAX_WRAPPER_TERMS, min_count),
                wrapper.seen,
            )
    return prune_wrapper(wrapper, MAX_WRAPPER_TERMS, RARE_TERM_FRACTION * wrapper.seen)


def _page_to_token_rows(host: str, html: str) -> Iterator[tuple]:
    """Yield one row per term. A slot whose text varies within the page gets sentinel hash -1."""
    terms = list(_flatten_terms(build_page_expression(tokenize(html))[0]))
    shape = xxh3_128_digest(repr([term[:6] for term in terms]))
    for position, (*term, text_hash) in enumerate(terms):
        yield host, shape, position, *term, -1 if text_hash is None else text_hash


def _extract_article(
    page_id: int, url: str, html: str | None, wrapper: str | None
) -> Iterator[tuple]:
    page, texts = build_page_expression(tokenize(html or ""))
    yield page_id, url, extract_main_text(
        generalize(_deserialize_wrapper(wrapper), page) if wrapper else page, texts
    )


def _flatten_terms(expression: Term) -> Iterator[tuple]:
    for depth, (label, _, *stats, _) in expression.walk():
        yield depth, *label, *stats


def _serialize_wrapper(wrapper: Term) -> str:
    rows = [dict(zip(_TERM_FIELDS, row)) for row in _flatten_terms(wrapper)]
    return json.dumps(rows, separators=(",", ":"))


@lru_cache(maxsize=256)
def _deserialize_wrapper(wrapper: str) -> Term:
    terms_by_depth: dict[int, list[Term]] = {}
    for row in reversed(json.loads(wrapper)):
        depth, tag, name, role, *stats = map(row.get, _TERM_FIELDS)
        children = tuple(reversed(terms_by_depth.pop(depth + 1, [])))
        terms_by_depth.setdefault(depth, []).append(
            Term(ElementLabel(tag, name, role), children, *stats)
        )
    return terms_by_depth[0][0]
