"""Find near-duplicate documents with a Chosen Path similarity join on word n-gram sets.

1. Identical shingle sets are deduplicated, so a group of copies costs no more than one document.
2. :mod:`giftwright.llm.chosen_paths` assigns the distinct sets to leaf buckets.
3. Sets in each leaf are compared pairwise using one-byte MinHash sketches, with large leaves split
   into tiles. A pair sharing several leaves is assigned to the first, so it is counted only once.
4. Only sets with a candidate match in a tile are joined to their text and verified exactly.

No step produces one row per pair unless the pairs are explicitly requested.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    first,
    greatest,
    inline,
    isnotnull,
    least,
    max_by,
    struct,
    xxhash64,
)
from xxhash import xxh3_128_digest

from giftwright.llm.arrays import counts_to_offsets, to_utf8_bytes
from giftwright.llm.brute_force import (
    count_pairwise_matches,
    find_connected_components,
    count_pairwise_intersections,
)
from giftwright.llm.chosen_paths import (
    NUM_MINHASH_TOKENS,
    JoinPlan,
    compute_minhash,
    build_leaf_buckets,
)
from giftwright.llm.shingles import build_shingle_sets, hash_words
from giftwright.llm.tasks import map_batches
from giftwright.llm.tiles import assign_tiles
from giftwright.operators.components import component_roots
from giftwright.operators.grouping import aggregate
from giftwright.operators.joins import lookup
from giftwright.sources.scratch import materialize

_PROFILE_SCHEMA = (
    "doc_id long, version long, digest binary, size long, tokens binary, sketch binary"
)


class _TileLinks(NamedTuple):
    """A tile's set ids, document counts per set, and Jaccard matrix (zero for unlinked pairs)."""

    set_ids: np.ndarray
    copies: np.ndarray
    jaccard: np.ndarray


class JaccardJoin:
    """Jaccard self-join of documents with ``doc_id`` and ``text``; other columns are ignored.

    Texts are compared in full. A text shorter than the shingle size forms a single shingle. Null
    or blank texts have no shingles and never match. Rows with a null id are dropped, and rows
    sharing an id are deduplicated deterministically. Empty input produces empty results.
    """

    def __init__(self, docs: DataFrame, plan: JoinPlan = JoinPlan()) -> None:
        self._plan = plan
        self._texts = docs.filter(isnotnull("doc_id")).select(
            "doc_id", "text", xxhash64("text").alias("version")
        )
        profiles = materialize(
            map_batches(self._texts, partial(_compute_profiles, plan), _PROFILE_SCHEMA)
        )
        self._digests = aggregate(
            profiles, ["doc_id"], digest=max_by("digest", "version")
        )
        groups = aggregate(
            self._digests, ["digest"], set_id=F.min("doc_id"), copies=count("*")
        )
        distinct_profiles = profiles.drop("doc_id", "version").dropDuplicates(
            ["digest"]
        )
        self._sets = materialize(groups.join(distinct_profiles, "digest"))

    def membership(self) -> DataFrame:
        """Map each ``doc_id`` to its ``set_id``, the smallest id with the same shingle set."""
        members = lookup(self._digests, self._sets.select("digest", "set_id"), "digest")
        return members.select("doc_id", coalesce("set_id", "doc_id").alias("set_id"))

    def pairs(self) -> DataFrame:
        """Return matching set pairs as ``set_id``, a larger ``other_set_id``, and ``jaccard``."""
        return self._verified(
            _links_to_pairs, "set_id long, other_set_id long, jaccard double"
        )

    def classes(self) -> DataFrame:
        """Cluster documents into connected components, returning one row per ``doc_id``.

        ``class_id`` is the smallest id in the component, or the document's own id if unmatched.
        ``n_links`` counts the other documents it matches directly, including exact duplicates.
        """
        tile_components = materialize(
            self._verified(_links_to_components, "set_id long, hub long, linked long")
        )
        roots = component_roots(tile_components.select("set_id", "hub")).toDF(
            "set_id", "root"
        )
        link_counts = aggregate(tile_components, ["set_id"], linked=F.sum("linked"))
        sets = self._sets.join(roots, "set_id", "left").join(
            link_counts, "set_id", "left"
        )
        return lookup(self._digests, sets, "digest").selectExpr(
            "doc_id",
            "coalesce(root, set_id, doc_id) AS class_id",
            "coalesce(copies - 1, 0) + coalesce(linked, 0) AS n_links",
        )

    def _promising(self) -> DataFrame:
        """Return the members of each tile whose sketch is similar to another in that tile."""
        plan = self._plan
        load_factor = greatest(
            col("members") / plan.tile_sets, col("shingles") / plan.tile_shingles
        )
        leaf = struct("path", least(ceil(load_factor), "members").alias("blocks"))
        leaves_by_set = aggregate(
            build_leaf_buckets(self._sets, plan), ["set_id"], leaves=collect_list(leaf)
        )
        members = (
            leaves_by_set.join(
                self._sets.select("set_id", "copies", "sketch"), "set_id"
            )
            .select("*", inline("leaves"))
            .withColumn(
                "earlier_paths", F.filter("leaves.path", lambda p: p < col("path"))
            )
        )
        tiled = assign_tiles(members, "path", ["set_id"], col("blocks"))
        output_schema = tiled.select(
            "tile", "side", "set_id", "copies", "earlier_paths"
        ).schema
        tiles = _group_by_tile(tiled.select(*output_schema.names, "sketch"))
        return map_batches(
            tiles, partial(_filter_by_sketch_similarity, plan), output_schema.toDDL()
        )

    def _verified(
        self, to_columns: Callable[[_TileLinks], dict], schema: str
    ) -> DataFrame:
        plan = self._plan
        candidates = aggregate(
            self._promising(),
            ["set_id"],
            tiles=collect_list(struct("tile", "side", "copies", "earlier_paths")),
        )
        with_text = aggregate(
            candidates.join(
                self._texts.withColumnRenamed("doc_id", "set_id"), "set_id"
            ),
            ["set_id"],
            text=max_by("text", "version"),
            tiles=first("tiles"),
        )

        def verify_batch(batch: pa.RecordBatch) -> dict:
            results = [to_columns(links) for links in _compute_exact_links(plan, batch)]
            return {
                name: np.concatenate([result[name] for result in results])
                for name in results[0]
            }

        tiles = _group_by_tile(with_text.select("set_id", "text", inline("tiles")))
        return map_batches(tiles, verify_batch, schema)


def _compute_profiles(plan: JoinPlan, batch: pa.RecordBatch) -> dict:
    shingle_sets = build_shingle_sets(*hash_words(batch["text"]), plan.shingle_words)
    signatures = [compute_minhash(shingles) for shingles in shingle_sets]
    return {
        "doc_id": batch["doc_id"],
        "version": batch["version"],
        "digest": [
            xxh3_128_digest(shingles) if len(shingles) else None
            for shingles in shingle_sets
        ],
        "size": [len(shingles) for shingles in shingle_sets],
        "tokens": [signature.tobytes() for signature in signatures],
        "sketch": [
            (signature >> 1).astype(np.uint8).tobytes() for signature in signatures
        ],
    }


def _group_by_tile(members: DataFrame) -> DataFrame:
    """Return one row per tile, with its rows collected into a ``members`` array."""
    return aggregate(members, ["tile"], members=collect_list(struct("*"))).select(
        "members"
    )


def _iter_tiles(batch: pa.RecordBatch) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield each tile's slice of the flattened members and a mask of the pairs assigned to it."""
    members = batch["members"].flatten()
    sides = members.field("side").to_numpy()
    earlier_paths = members.field("earlier_paths").to_numpy(zero_copy_only=False)
    for start, end in pairwise(
        counts_to_offsets(batch["members"].value_lengths().to_numpy()).tolist()
    ):
        pair_mask = (sides[start:end, None] == -sides[start:end]) & ~np.eye(
            end - start, dtype=bool
        )
        yield slice(start, end), pair_mask & (
            count_pairwise_intersections(earlier_paths[start:end]) == 0
        )


def _filter_by_sketch_similarity(plan: JoinPlan, batch: pa.RecordBatch) -> dict:
    members = batch["members"].flatten()
    sketches = to_utf8_bytes(members.field("sketch"))[0].reshape(-1, NUM_MINHASH_TOKENS)
    is_candidate = np.zeros(len(members), bool)
    for tile, pair_mask in _iter_tiles(batch):
        if pair_mask.any():
            is_similar = (
                count_pairwise_matches(sketches[tile]) >= plan.min_shared_tokens
            )
            is_candidate[tile] = (pair_mask & is_similar).any(axis=1)
    return dict(zip(members.type.names, members.filter(is_candidate).flatten()))


def _compute_exact_links(plan: JoinPlan, batch: pa.RecordBatch) -> Iterator[_TileLinks]:
    members = batch["members"].flatten()
    set_ids, copies = (members.field(name).to_numpy() for name in ("set_id", "copies"))
    shingle_sets = build_shingle_sets(
        *hash_words(members.field("text")), plan.shingle_words
    )
    sizes = np.array([len(shingles) for shingles in shingle_sets], np.int32)
    for tile, pair_mask in _iter_tiles(batch):
        intersection_sizes = count_pairwise_intersections(shingle_sets[tile])
        jaccard = intersection_sizes / (
            sizes[tile, None] + sizes[tile] - intersection_sizes
        )
        jaccard[~pair_mask | (jaccard < plan.threshold)] = 0
        yield _TileLinks(set_ids[tile], copies[tile], jaccard)


def _links_to_pairs(links: _TileLinks) -> dict:
    ids = links.set_ids
    left, right = np.nonzero((links.jaccard > 0) & (ids[:, None] < ids))
    return {
        "set_id": ids[left],
        "other_set_id": ids[right],
        "jaccard": links.jaccard[left, right],
    }


def _links_to_components(links: _TileLinks) -> dict:
    """Return each linked set's matching document count and smallest connected id in this tile."""
    adjacency = links.jaccard > 0
    has_links = adjacency.any(axis=1)
    component_labels = find_connected_components(adjacency)
    min_ids = links.set_ids.copy()
    np.minimum.at(min_ids, component_labels, links.set_ids)
    return {
        "set_id": links.set_ids[has_links],
        "hub": min_ids[component_labels[has_links]],
        "linked": (adjacency @ links.copies)[has_links],
    }
