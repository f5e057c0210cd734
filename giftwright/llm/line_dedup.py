"""Remove lines that are exact or near duplicates of an earlier line in the corpus.

Near duplicates are found with a segment-partition join (Li et al., "Pass-Join", 2011). A line's
edit budget k grows with its length, and the line is split into k + 1 segments. At least one segment
must appear unchanged in any near duplicate, at nearly the same offset. Lines of similar length
share a segment size and an index. Each line probes the indexes for compatible lengths with the
substrings that could match a segment. Lines in the same bucket are verified by edit distance, first
against the bucket's earliest line. This resolves most near duplicates, and only the rest need
further comparisons.

Everything runs in the JVM. The join operates on hashes first and fetches text only for candidates.
There is about one probe per character, far too many to shuffle, so the index is processed in
portions that fit a Bloom filter. Each portion reads only the stored lines in its length range.

A line is identified by a marker (``mark``): its line number in the document followed by 32 bits of
its hash. The index refers to it by ``id``, a hash of its document id and marker.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_intersect,
    array_join,
    arrays_overlap,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    expr,
    get,
    greatest,
    inline,
    isnull,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftleft,
    shiftright,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from giftwright.llm.edit_distance import (
    MAX_EDITS,
    bind_once,
    last_byte_per_character,
    count_characters_by_class,
    packed_character_counts,
    passes_count_filter,
    passes_packed_count_filter,
    within_edit_budget,
    within_edit_distance,
)
from giftwright.llm.key_filter import (
    CAPACITY,
    apply_bloom_filter,
    partition_keys_by_shard,
)
from giftwright.operators.grouping import aggregate, union_all
from giftwright.operators.joins import lookup
from giftwright.session import release_driver_memory, temporary_options
from giftwright.sources.scratch import materialize, materialize_result

# A long line's segments are grouped into about this many zones to keep probes linear in its length.
_NUM_ZONES = 16
_LINE_KEY_COLUMNS = ("doc_id", "mark")
# For block sizing, a line gets one unit of weight per this many characters, up to _MAX_WEIGHT.
_CHARS_PER_WEIGHT_UNIT = 32
_MAX_WEIGHT = 32
_MATERIALIZE_OPTIONS = {
    # Every step materializes its result, so its shuffle files are never read again.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Small pages let each index portion skip stored lines outside its length range.
    "parquet.page.row.count.limit": "512",
    # Hashes and distinct lines rarely repeat, so dictionary encoding does not help.
    "parquet.enable.dictionary": "false",
}


@dataclass(frozen=True)
class LineMatchRule:
    """Edit distance thresholds for treating two lines as duplicates.

    Attributes:
        max_edits: Maximum number of insertions, deletions and substitutions, unless
            ``edit_percent`` allows more.
        min_chars: Lines shorter than this get a proportional share of ``max_edits``, rounded down.
            The defaults allow one edit from 16 characters and two from 32.
        tile_lines: Approximate block size for comparing lines that share a segment; blocks of long
            lines are smaller. Affects load balancing only, never the result.
        edit_percent: Edits allowed as a percentage of the shorter line's length.
    """

    max_edits: int = 3
    min_chars: int = 48
    tile_lines: int = 1024
    edit_percent: int = 5

    def __post_init__(self) -> None:
        if not 1 <= self.max_edits <= MAX_EDITS or self.min_chars <= self.max_edits:
            raise ValueError(
                f"max_edits must be from 1 to {MAX_EDITS}, and below min_chars"
            )
        if not 0 <= self.edit_percent < 100:
            raise ValueError("edit_percent must be from 0 to 99")

    @property
    def shortest(self) -> int:
        """The minimum line length with a nonzero edit budget."""
        return -(-self.min_chars // self.max_edits)

    def edits(self, length: Column) -> Column:
        """Return the edit budget for a pair whose shorter line has the given length."""
        full_budget = greatest(
            lit(self.max_edits), _div(length.cast("long") * self.edit_percent, 100)
        )
        prorated_budget = _div(length.cast("long") * self.max_edits, self.min_chars)
        return when(length >= self.min_chars, full_budget).otherwise(prorated_budget)


def dedup_lines(docs: DataFrame, rule: LineMatchRule = LineMatchRule()) -> DataFrame:
    """Drop exact and near duplicates of earlier lines, ordered by ``doc_id`` and line number.

    Text is split on line feeds, and blank lines are always kept. An earlier line counts as a match
    even if it is itself dropped, so no two retained lines match under the rule.

    Args:
        docs: Documents with ``doc_id``, ``text`` and any other columns. Null text is treated as
            empty, and null ids sort first. Identical rows are treated as one document, and each
            copy gets the same result.
        rule: Thresholds for treating two lines as duplicates.

    Returns:
        Every input row with its deduplicated ``text``, which may be empty. Dropped lines are
        counted in ``n_repeated_lines`` and ``n_similar_lines``, which overwrite any existing
        columns with those names.
    """
    with temporary_options(docs.sparkSession, _MATERIALIZE_OPTIONS):
        lines = _explode_non_blank_lines(docs)
        repeated = _materialize_step(lambda: _find_exact_duplicates(lines))
        members = _materialize_step(
            lambda: _build_buckets(_get_distinct_lines(lines, repeated, rule), rule)
        )
        hits = _materialize_step(
            lambda: _match_earliest_in_buckets(lines, members, rule)
        )

    rows = docs.select("doc_id", struct("*").alias("given"))
    with_exact_duplicates = _join_to_documents(
        rows, _collect_by_document(repeated, "mark", "repeated")
    )
    candidates = _fetch_lines(rows, hits.filter("hits IS NOT NULL"), rule)
    near_duplicates = union_all(
        [
            hits.filter("is_settled").select(*_LINE_KEY_COLUMNS),
            _find_near_duplicates(candidates, rule),
        ]
    )
    with_all_duplicates = _join_to_documents(
        with_exact_duplicates, _collect_by_document(near_duplicates, "mark", "similar")
    )

    deduplicated = with_all_duplicates.withColumn(
        "new", explode(array(_remove_duplicate_lines()))
    )
    row = col("given")
    for name in deduplicated.schema["new"].dataType.names:
        row = row.withField(name, col("new")[name])
    return deduplicated.select(row.alias("row")).select("row.*")


def _materialize_step(build: Callable[[], DataFrame]) -> DataFrame:
    """Materialize a step and release its filters and plans so they do not accumulate in memory."""
    rows = materialize_result(build)
    release_driver_memory(rows.sparkSession)
    return rows


def _explode_non_blank_lines(docs: DataFrame) -> DataFrame:
    """Return one row per non-blank line, with columns ``doc_id``, ``mark`` and ``line``."""
    lines = docs.select(
        "doc_id", posexplode(split("text", "\n")).alias("number", "line")
    )
    marker = _encode_line_marker(col("line"), col("number")).alias("mark")
    return lines.filter(_is_non_blank("line")).select("doc_id", marker, "line")


def _find_exact_duplicates(lines: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``mark`` of lines whose 96-bit digest matches an earlier line's."""
    hashed = materialize(
        _with_line_key(lines).select(xxhash64("line").alias("digest"), "place")
    )
    # The marker holds the other 32 bits. Spark sorts numeric columns much faster than structs.
    digests = hashed.withColumn("rest", pmod("place.mark", lit(2**32)))
    groups = aggregate(
        digests, ["digest", "rest"], first=F.min("place"), lines=count("*")
    )
    duplicate_groups = groups.filter("lines > 1").withColumnRenamed(
        "rest", "first_rest"
    )
    repeated = lookup(digests, duplicate_groups, "digest", "inner")
    return repeated.filter("rest = first_rest AND place != first").select("place.*")


def _get_distinct_lines(
    lines: DataFrame, repeated: DataFrame, rule: LineMatchRule
) -> DataFrame:
    """Return first occurrences with a nonzero ``edits`` budget and the length classes to probe."""
    length = col("length")
    first_occurrences = _with_line_key(lines).join(
        _with_line_key(repeated), "place", "left_anti"
    )
    with_length = first_occurrences.select(
        xxhash64("place").alias("id"),
        last_byte_per_character(col("line")).alias("chars"),
        F.length("line").alias("length"),
    )
    min_match_length = greatest(length - rule.edits(length), lit(rule.shortest))
    probe_columns = {
        "edits": rule.edits(length),
        "own_layout": _length_class(length),
        "least_layout": _length_class(min_match_length),
    }
    return with_length.filter(length >= rule.shortest).withColumns(probe_columns)


def _match_earliest_in_buckets(
    lines: DataFrame, members: DataFrame, rule: LineMatchRule
) -> DataFrame:
    """Compare each line with the earliest line in each of its buckets.

    ``is_settled`` is true if the line is a near duplicate of one of them. ``hits`` lists its
    buckets, if any, whose later lines still need pairwise comparison. Lines with ``hits`` also
    carry the character ``counts`` needed for those comparisons.
    """
    member_keys = partition_keys_by_shard(members.selectExpr("id AS key"))
    keyed_lines = _with_line_key(lines).withColumn("key", xxhash64("place"))
    candidate_lines = apply_bloom_filter(
        keyed_lines, member_keys, members.count()
    ).withColumn("length", F.length("line"))
    texts = materialize(
        candidate_lines.select("place", "line", "length", _line_packed_counts(rule))
    )
    line_weights = (
        texts.select("place", _line_weight())
        .distinct()
        .withColumn("id", xxhash64("place"))
    )
    weighted_members = lookup(members, line_weights, "id", "inner")
    hits = materialize(weighted_members.selectExpr("bucket AS key", "place", "weight"))
    leaders = aggregate(hits, ["key"], leader=F.min("place"))
    later_lines = materialize(
        lookup(hits, leaders, "key", "inner").filter("place != leader")
    )

    pairs = later_lines.select("place", "leader").distinct()
    with_leader_text = lookup(
        pairs, texts.withColumnRenamed("place", "leader"), "leader", "inner"
    )
    matches_leader = expr("own.place = other.place") & _are_near_duplicates(rule)
    matched = texts.alias("own").join(
        with_leader_text.alias("other"), matches_leader, "left_semi"
    )
    resolved = materialize(
        matched.select("place", lit(True).alias("is_settled")).distinct()
    )

    with_status = later_lines.join(resolved, "place", "left")
    last_unresolved = F.max(when(isnull("is_settled"), col("place")))
    bucket_stats = aggregate(
        with_status,
        ["key"],
        is_open=last_unresolved > F.min("place"),
        load=F.sum("weight"),
    )
    remaining = lookup(later_lines, bucket_stats.filter("is_open"), "key", "inner")
    hits_by_line = materialize(
        aggregate(remaining, ["place"], hits=collect_set(struct("key", "load")))
    )
    pending_lines = (
        texts.join(hits_by_line, "place", "left_semi")
        .select("place", "line")
        .distinct()
    )
    with_counts = hits_by_line.join(
        count_characters_by_class(pending_lines, "place", "line"), "place"
    )
    result = with_counts.join(resolved, "place", "full")
    return result.selectExpr(
        "place.*", "hits", "counts", "is_settled IS NOT NULL AS is_settled"
    )


def _build_buckets(lines: DataFrame, rule: LineMatchRule) -> DataFrame:
    """Run :func:`_assign_buckets` on each portion of the index and union the results."""
    stored_lines = materialize(lines.sortWithinPartitions("length"))
    zones = materialize(_plan_index_zones(stored_lines, rule))
    portions = aggregate(
        zones,
        ["portion"],
        low=F.min("layout"),
        high=F.max("layout"),
        segments=F.sum("segments"),
    )

    def build_portion_buckets(
        portion: int, min_class: int, max_class: int, num_segments: int
    ) -> DataFrame:
        lines_in_range = stored_lines.filter(
            (col("own_layout") >= min_class) & (col("least_layout") <= max_class)
        )
        portion_zones = zones.filter(col("portion") == portion)
        return _materialize_step(
            lambda: _assign_buckets(
                _find_candidates(lines_in_range, portion_zones, num_segments)
            )
        )

    # With no input lines, fall back to an empty portion so the result still has a schema.
    return union_all(
        build_portion_buckets(*row) for row in portions.collect() or [(0, 0, 0, 0)]
    ).distinct()


def _plan_index_zones(lines: DataFrame, rule: LineMatchRule) -> DataFrame:
    """Split the index into zones, at most a few dozen per length class, and group them in portions.

    A zone holds segments ``first`` to ``last``, counted from one ``end`` of the lines in a class.
    """
    length_class, per_zone, first = map(col, ("layout", "per_zone", "first"))
    min_length = greatest(_min_length_for_class(length_class), lit(rule.shortest))
    capped_max_length = least(
        _min_length_for_class(length_class + 1) - 1, lit(rule.min_chars)
    )
    # The segments must fit every line in the class under both the fixed and percentage budgets.
    segment_size = least(
        _div(min_length, rule.edits(capped_max_length) + 1),
        _div(100 * min_length, min_length * rule.edit_percent + 100),
    )
    size_columns = {
        "size": segment_size,
        "per_zone": _div(rule.edits(min_length), _NUM_ZONES),
    }
    zones_by_budget = (
        lines.groupBy(col("own_layout").alias("layout"), "edits")
        .count()
        .withColumns(
            {name: greatest(value, lit(1)) for name, value in size_columns.items()}
        )
        .withColumn("end", explode(lit([0, 1])))
        .withColumn("first", explode(sequence(lit(0), _last_segment_index(), per_zone)))
        .withColumn("last", first + per_zone - 1)
    )
    num_segments = col("count") * (least("last", _last_segment_index()) - first + 1)
    zones = aggregate(
        zones_by_budget,
        ["layout", "end", "first", "last", "size"],
        segments=F.sum(num_segments),
    )
    running_total = F.sum("segments").over(Window.orderBy("layout", "end", "first"))
    return zones.withColumns(
        {
            "zone": xxhash64("layout", "end", "first"),
            "portion": _div(running_total - 1, CAPACITY),
        }
    )


def _find_candidates(
    lines: DataFrame, zones: DataFrame, num_segments: int
) -> DataFrame:
    """Return the segments and probes that share a key, plus some false positives.

    ``num_segments`` sizes the Bloom filter. Only keys are shuffled to find matches, and the
    segments for a given key are either all kept or all dropped.
    """
    segments = _generate_segment_keys(lines, zones, probing=False)
    keys = partition_keys_by_shard(segments)
    duplicate_keys = (
        keys.groupBy("shard", "key").count().filter("count > 1").select("key")
    )
    probe_hits = apply_bloom_filter(
        _generate_segment_keys(lines, zones, probing=True), keys, num_segments
    ).distinct()
    candidate_keys = materialize(union_all([probe_hits, duplicate_keys]))
    entries = apply_bloom_filter(
        segments, partition_keys_by_shard(candidate_keys), candidate_keys.count()
    )
    indexed = materialize(entries).withColumn("is_indexed", lit(True))
    return union_all([indexed, candidate_keys.filter("id IS NOT NULL")])


def _assign_buckets(candidates: DataFrame) -> DataFrame:
    """Return ``bucket`` and line ``id`` pairs, putting lines that match on a key in one bucket.

    Keys with the same minimum id are merged into one bucket. Near duplicates share dozens of keys,
    each with a slightly different set of lines, and would otherwise be shuffled and paired per key.
    """
    index = aggregate(
        candidates,
        ["key"],
        bucket=F.min("id"),
        last=F.max("id"),
        has_segment=F.max("is_indexed"),
    )
    shared_keys = index.filter("has_segment AND bucket < last")
    return (
        lookup(candidates, shared_keys, "key", "inner")
        .select("bucket", "id")
        .distinct()
    )


def _generate_segment_keys(
    lines: DataFrame, zones: DataFrame, probing: bool
) -> DataFrame:
    """Hash a line's segments or, if ``probing``, other substrings that may match a shorter line's.

    At least one unchanged segment has no more edits than segments before it, and likewise after it.
    This bounds its shift relative to the nearer end of the line, so offsets are measured from there.
    """
    size, first, last, offset = map(col, ("size", "first", "last", "at"))
    # Explode a one-element array; as a plain column, the text would be copied for every substring.
    with_chars = lines.withColumn("chars", explode(array("chars")))
    with_zones = with_chars.withColumn(
        "layout",
        explode(sequence("least_layout" if probing else "own_layout", "own_layout")),
    ).join(broadcast(zones), "layout")
    in_range = with_zones.withColumn("last", least(last, _last_segment_index())).filter(
        first <= last
    )
    if probing:
        probe_offsets = sequence(first * (size - 1), last * (size + 1), lit(1))
        in_segment_range = expr("layout = own_layout") & offset.between(
            first * size, last * size
        )
        with_offsets = in_range.withColumn("at", explode(probe_offsets)).filter(
            ~(in_segment_range & (offset % size == 0))
        )
    else:
        with_offsets = in_range.withColumn(
            "at", explode(sequence(first * size, last * size, size))
        )
    start = when(col("end") == 0, offset + 1).otherwise(-(offset + size))
    return with_offsets.select(
        "id", xxhash64("zone", substring("chars", start, size)).alias("key")
    )


def _last_segment_index() -> Column:
    """Return the last segment index counted from one ``end`` of a line with budget ``edits``."""
    return shiftright(col("edits") - col("end"), 1)


def _length_class(length: Column) -> Column:
    """Return a line's length class: one per 16 characters up to 128, then four per doubling."""
    shift = greatest(F.length(F.bin(length)) - 3, lit(4))
    return 4 * (shift - 4) + call_function("shiftright", length, shift)


def _min_length_for_class(length_class: Column) -> Column:
    doublings = greatest(_div(length_class, 4) - 1, lit(0))
    return call_function(
        "shiftleft", (length_class - 4 * doublings).cast("long"), doublings + 4
    )


def _fetch_lines(docs: DataFrame, hits: DataFrame, rule: LineMatchRule) -> DataFrame:
    """Return one row per hit, with its ``line``, ``length``, ``tally`` and ``lower_keys``."""
    hits_by_doc = _collect_by_document(
        hits, struct("mark", "is_settled", "hits", "counts"), "wanted"
    )
    hits_with_text = _apply_to_lines(
        lambda lines: transform(
            "wanted",
            lambda hit: hit.withField(
                "line", get(lines, _decode_line_number(hit.mark))
            ),
        )
    )
    line, marker = col("line"), col("mark")
    fetched = _join_to_documents(docs, hits_by_doc, "inner").select(
        "doc_id", inline(hits_with_text)
    )
    enriched = (
        fetched.filter(
            (_encode_line_marker(line, _decode_line_number(marker)) == marker)
            & _is_non_blank("line")
        )
        .withColumns({"length": F.length(line), "hits": sort_array("hits")})
        .select("*", _line_packed_counts(rule), col("hits.key").alias("keys"))
    )
    exploded = enriched.select("*", posexplode("hits").alias("rank", "hit"))
    lower_keys = F.slice("keys", 1, col("rank")).alias("lower_keys")
    comparison_columns = ("line", "length", "tally", "counts")
    return exploded.select(
        *_LINE_KEY_COLUMNS, "is_settled", *comparison_columns, "hit.*", lower_keys
    )


def _find_near_duplicates(candidates: DataFrame, rule: LineMatchRule) -> DataFrame:
    """Return unresolved candidates that match an earlier line. Searches stop at the first match.

    Two lines are compared only under their lowest shared key. Large buckets are split into blocks,
    and each line is checked against its own block first. In a cluster of near duplicates, almost
    all lines match there, and only the unmatched ones are replicated to the remaining blocks.
    """
    num_blocks = ceil(col("load") / rule.tile_lines)
    block_columns = {
        "blocks": num_blocks,
        "block": pmod(xxhash64("doc_id", "mark"), num_blocks),
    }
    with_blocks = candidates.withColumns(block_columns).drop("load")
    same_block = expr(
        " AND ".join(f"own.{name} <=> other.{name}" for name in ("key", *block_columns))
    )
    matches_earlier_line = (
        expr(
            "NOT own.is_settled AND (other.doc_id, other.mark) < (own.doc_id, own.mark)"
        )
        & (expr("abs(own.length - other.length)") <= _edit_budget(rule))
        & ~arrays_overlap("own.lower_keys", "other.lower_keys")
        & passes_count_filter(
            col("own.counts"), col("other.counts"), _edit_budget(rule)
        )
        & _are_near_duplicates(rule)
    )

    def join_within_block(lines: DataFrame, is_match: Column, how: str) -> DataFrame:
        # This condition references every column on both sides and implies no null filter,
        # so all join inputs reuse a single shuffle of the lines.
        condition = same_block & coalesce(is_match, isnull("other.is_settled"))
        return lines.alias("own").join(with_blocks.alias("other"), condition, how)

    own_block_only = expr("own.blocks = 1 OR own.is_settled")
    own_block_matches = _with_line_key(
        join_within_block(
            with_blocks, ~own_block_only & matches_earlier_line, "left_semi"
        )
    )
    # Both consumers reuse the shuffle output for these rows, so no pair is compared twice.
    matched = own_block_matches.select("place").distinct()
    # The first condition determines the result. The second only references the columns needed
    # to reuse the shuffle.
    multi_block_lines = _with_line_key(
        join_within_block(
            with_blocks, coalesce(own_block_only, matches_earlier_line), "left_anti"
        )
    )
    unmatched = multi_block_lines.join(matched, "place", "left_anti").select(
        "place.*", "*"
    )
    other_blocks = expr("array_remove(sequence(0, blocks - 1), block)")
    replicated = unmatched.withColumn("block", explode(other_blocks))
    match_dfs = (
        join_within_block(
            with_blocks, own_block_only & matches_earlier_line, "left_semi"
        ),
        matched.select("place.*"),
        join_within_block(replicated, matches_earlier_line, "left_semi"),
    )
    return union_all(lines.select(*_LINE_KEY_COLUMNS) for lines in match_dfs)


def _are_near_duplicates(rule: LineMatchRule) -> Column:
    """Check whether the lines aliased ``own`` and ``other`` are within the rule's edit budget."""
    pair = col("own.line"), col("other.line")
    budget = _edit_budget(rule)
    passes_prefilter = passes_packed_count_filter(
        col("own.tally"), col("other.tally"), rule.max_edits
    )
    return (
        when(expr("abs(own.length - other.length)") > budget, False)
        .when(
            budget == rule.max_edits,
            passes_prefilter & within_edit_distance(*pair, rule.max_edits),
        )
        .otherwise(within_edit_budget(*pair, budget))
    )


def _edit_budget(rule: LineMatchRule) -> Column:
    """Return the maximum edit distance allowed between the lines aliased ``own`` and ``other``."""
    return rule.edits(least("own.length", "other.length"))


def _line_packed_counts(rule: LineMatchRule) -> Column:
    """Pack character counts into ``tally`` if a pair's budget could be ``max_edits``, else 0."""
    is_short = rule.edits(col("length") - rule.max_edits) <= rule.max_edits
    packed_counts = packed_character_counts(col("line"), rule.max_edits)
    return when(is_short, packed_counts).otherwise(0).alias("tally")


def _line_weight() -> Column:
    """Return a line's block ``weight``. Long lines cost more to compare, so fewer share a task."""
    weight_units = greatest(_div(col("length"), _CHARS_PER_WEIGHT_UNIT), lit(1))
    return least(weight_units, lit(_MAX_WEIGHT)).alias("weight")


def _with_line_key(rows: DataFrame) -> DataFrame:
    """Replace ``doc_id`` and ``mark`` with a ``place`` struct that is a null-safe join key."""
    return rows.withColumn("place", struct(*_LINE_KEY_COLUMNS)).drop(*_LINE_KEY_COLUMNS)


def _collect_by_document(rows: DataFrame, value: Column | str, name: str) -> DataFrame:
    """Collect distinct line-level values per document. Group size is bounded by document size."""
    return rows.groupBy(col("doc_id").alias("of_doc_id")).agg(
        collect_set(value).alias(name)
    )


def _join_to_documents(
    docs: DataFrame, values_by_doc: DataFrame, how: str = "left"
) -> DataFrame:
    """Join documents to the arrays from :func:`_collect_by_document`, defaulting to an empty array.

    All of these joins partition the documents the same way, so Spark reuses a single shuffle.
    """
    name = values_by_doc.columns[-1]
    joined = docs.join(values_by_doc, expr("doc_id <=> of_doc_id"), how).drop(
        "of_doc_id"
    )
    return joined.withColumn(name, coalesce(name, array()))


def _remove_duplicate_lines() -> Column:
    """Return a struct of the text minus ``repeated`` and ``similar`` lines, and counts of each."""
    duplicate_markers = concat("repeated", "similar")

    def build_result(text: Column, *counts: Column) -> Column:
        names = ("n_repeated_lines", "n_similar_lines")
        return struct(
            text.alias("text"), *(n.alias(name) for n, name in zip(counts, names))
        )

    def rebuild_text(lines: Column, markers: Column) -> Column:
        retained_lines = transform(
            array_except(markers, duplicate_markers),
            lambda marker: lines[_decode_line_number(marker)],
        )
        counts = (
            F.size(array_intersect(markers, column))
            for column in ("repeated", "similar")
        )
        return build_result(array_join(retained_lines, "\n"), *counts)

    def filter_lines(lines: Column) -> Column:
        return bind_once(
            transform(lines, _encode_line_marker),
            lambda markers: rebuild_text(lines, markers),
        )

    unchanged = build_result(coalesce("given.text", lit("")), lit(0), lit(0))
    return when(F.size(duplicate_markers) == 0, unchanged).otherwise(
        _apply_to_lines(filter_lines)
    )


def _apply_to_lines(body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to a row's lines. Reads all of ``given`` so every step reuses one shuffle."""
    text = bind_once(col("given"), lambda row: coalesce(row["text"], lit("")))
    return bind_once(split(text, "\n"), body)


def _encode_line_marker(line: Column, number: Column) -> Column:
    return shiftleft(number.cast("long"), 32) + pmod(F.hash(line), lit(2**32))


def _decode_line_number(marker: Column) -> Column:
    return shiftright(marker, 32).cast("int")


def _div(value: Column, divisor: Column | int) -> Column:
    return call_function("div", value, lit(divisor)).cast("int")


def _is_non_blank(line: str) -> Column:
    """Check for non-whitespace text. Testing the first character skips the regex for most lines."""
    return F.ascii(line).between(ord("!"), ord("~")) | col(line).rlike(r"(?U)\S")
