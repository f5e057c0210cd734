"""Bounded edit distance as Spark SQL expressions. Characters are Unicode code points."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    array_remove,
    bitwise_not,
    call_function,
    coalesce,
    col,
    decode,
    encode,
    explode,
    expr,
    get,
    getbit,
    greatest,
    least,
    left,
    levenshtein,
    lit,
    log2,
    octet_length,
    position,
    regexp_extract_all,
    regexp_replace,
    right,
    sequence,
    shiftright,
    size,
    split,
    startswith,
    struct,
    substr,
    transform,
    when,
    zip_with,
)

# The band spans 2 * max_edits + 1 diagonals and must fit in a long with room for a carry bit.
MAX_EDITS = 30
# Long texts are first aligned in fixed-length chunks, using each chunk's suffix as an anchor.
_ALIGNMENT_CHUNK_LENGTH = 48
_ANCHOR_LENGTH = 6
# Number of classes for character counts, enough to avoid most collisions within an alphabet.
_NUM_CHARACTER_CLASSES = 47
# At or above this budget, the q-gram filter is cheaper than the prefix distance filter.
_LARGE_BUDGET = 200
_QGRAM_LENGTH = 14
# Matches all but the last byte of a UTF-8 character decoded as Latin-1.
_LEADING_BYTES_PATTERN = r"[\xC0-\xFF][\x80-\xBF]*(?=[\x80-\xBF])"


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` uses it in a loop."""
    return transform(array(value), lambda x: func(x))[0]


def within_edit_distance(source: Column, target: Column, max_edits: int) -> Column:
    """Check whether the Levenshtein distance between two texts is at most ``max_edits``."""

    def compute_distance(*trimmed: Column) -> Column:
        chars = array(*map(_split_characters, trimmed))
        return bind_once(
            chars, lambda pair: _banded_edit_distance(pair[0], pair[1], max_edits)
        )

    close_in_length = F.abs(F.length(source) - F.length(target)) <= max_edits
    return close_in_length & (
        _apply_without_common_affixes(source, target, compute_distance) <= max_edits
    )


def within_edit_budget(source: Column, target: Column, budget: Column) -> Column:
    """Like :func:`within_edit_distance`, but with a per-row edit budget of any size.

    The exact distance takes quadratic time, so it is skipped when too many q-grams are missing,
    the prefixes alone exceed the budget, or an approximate alignment is already within budget.
    """

    def is_within_budget(*trimmed: Column) -> Column:
        is_long = octet_length(trimmed[0]) > 4 * _ALIGNMENT_CHUNK_LENGTH
        alignment_in_budget = is_long & (
            _chunked_alignment_cost(*trimmed, budget) <= budget
        )
        return alignment_in_budget | (
            call_function("levenshtein", *trimmed, budget) >= 0
        )

    # Truncating both texts by the same number of characters never increases their distance.
    trim_length = greatest(
        least(F.length(source), F.length(target)) - 2 * budget - _ANCHOR_LENGTH, lit(0)
    )
    prefixes = (left(text, F.length(text) - trim_length) for text in (source, target))
    passes_prefix_filter = call_function("levenshtein", *prefixes, budget) >= 0
    passes_qgram_filter = count_missing_qgrams(source, target) <= budget
    is_candidate = when(budget < _LARGE_BUDGET, passes_prefix_filter).otherwise(
        passes_qgram_filter
    )
    return is_candidate & _apply_without_common_affixes(
        source, target, is_within_budget
    )


def count_missing_qgrams(source: Column, target: Column) -> Column:
    """Count the distinct non-overlapping q-grams of ``source`` that do not occur in ``target``.

    Each requires at least one edit, so this is a linear-time lower bound on the edit distance.
    """
    source_qgrams = regexp_extract_all(source, lit(f"(?s).{{{_QGRAM_LENGTH}}}"), 0)
    target_qgrams = regexp_extract_all(
        target, lit(f"(?s)(?=(.{{{_QGRAM_LENGTH}}}))."), 1
    )
    return size(array_except(source_qgrams, target_qgrams))


def last_byte_per_character(line: Column) -> Column:
    """Return the last UTF-8 byte of each character, so substrings can be indexed without a scan.

    Equal substrings stay equal, and the letters of any single script remain well distributed.
    """
    encoded = line.cast("binary")
    last_bytes = regexp_replace(
        decode(encoded, "ISO-8859-1"), _LEADING_BYTES_PATTERN, ""
    )
    is_ascii = F.length(line) == octet_length(line)
    return when(is_ascii, encoded).otherwise(encode(last_bytes, "ISO-8859-1"))


def packed_character_counts(text: Column, max_edits: int) -> Column:
    """Count a text's characters by class and pack the counts into bit fields of a single long."""
    width, num_classes = _packed_count_layout(max_edits)

    def add_character(acc: Column, char: Column) -> Column:
        increment = _shift_left(
            lit(1).cast("long"), F.ascii(char) % num_classes * width
        )
        return (acc + increment).bitwiseAND(2 ** (width * num_classes) - 1)

    # Keep the result non-nullable, or Spark evaluates it again for a join's inferred null filter.
    return coalesce(
        aggregate(_split_characters(text), lit(0).cast("long"), add_character), lit(0)
    )


def passes_packed_count_filter(
    source_counts: Column, target_counts: Column, max_edits: int
) -> Column:
    """Return false only if the packed counts prove that the distance exceeds ``max_edits``.

    An edit changes at most two counts. Bit fields overflow into each other, but the overflows
    cancel out for similar texts.
    """
    width, num_classes = _packed_count_layout(max_edits)
    bias = 2 ** (width - 1)
    biased_diff = (
        source_counts
        - target_counts
        + sum(bias << width * class_id for class_id in range(num_classes))
    )
    fields = (
        shiftright(biased_diff, width * class_id) for class_id in range(num_classes)
    )
    return (
        sum(F.abs(field.bitwiseAND(2 * bias - 1) - bias) for field in fields)
        <= 2 * max_edits
    )


def count_characters_by_class(df: DataFrame, key: str, text: str) -> DataFrame:
    """Return per-class character ``counts`` of the ``text`` column. ``key`` must be unique.

    Unlike packed counts, these support a budget of any size. Exploding to one row per character
    would be slow, so characters are counted seven at a time in 3-bit fields, 16 classes per long.
    """
    # As a plain column, the text would be copied again for every chunk.
    bytes_df = df.select(
        key, explode(array(last_byte_per_character(col(text)))).alias("chars")
    )
    chunks_df = bytes_df.selectExpr(
        "*", "explode(sequence(0, length(chars), 7)) AS at"
    ).selectExpr(
        key,
        "length(chars) - at AS filled",
        "nvl(bigint(conv(hex(substr(chars, at + 1, 7)), 16, 10)), 0) AS piece",
    )
    class_template = f"if(filled > {{0}}, (shiftright(piece, 8 * {{0}}) & 255) % {_NUM_CHARACTER_CLASSES}, -1)"
    class_columns = {
        f"kind{i}": expr(class_template.format(i)).cast("int") for i in range(7)
    }
    increment_template = (
        "if(shiftright({0}, 4) = {1}, shiftleft(1L, 3 * ({0} & 15)), 0L)"
    )
    word_exprs = (
        " + ".join(increment_template.format(name, word) for name in class_columns)
        + f" AS word{word}"
        for word in range(-(-_NUM_CHARACTER_CLASSES // 16))
    )
    counts_sql = ", ".join(
        f"int(sum(shiftright(word{class_id // 16}, {class_id % 16 * 3}) & 7))"
        for class_id in range(_NUM_CHARACTER_CLASSES)
    )
    packed_df = chunks_df.withColumns(class_columns).selectExpr(key, *word_exprs)
    return packed_df.groupBy(key).agg(expr(f"array({counts_sql}) AS counts"))


def passes_count_filter(
    source_counts: Column, target_counts: Column, budget: Column
) -> Column:
    """Return false only if the character counts prove that the distance exceeds ``budget``.

    An edit removes at most one character and adds at most one, so the larger of the two texts'
    character surpluses is a lower bound. It is computed as ``max(a, b) = (a + b + |a - b|) / 2``.
    """

    def compute_doubled_bound(diffs: Column) -> Column:
        net_diff = aggregate(diffs, lit(0), lambda acc, diff: acc + diff)
        return aggregate(diffs, F.abs(net_diff), lambda acc, diff: acc + F.abs(diff))

    return (
        bind_once(
            zip_with(source_counts, target_counts, lambda a, b: a - b),
            compute_doubled_bound,
        )
        <= 2 * budget
    )


def _apply_without_common_affixes(
    source: Column, target: Column, func: Callable[[Column, Column], Column]
) -> Column:
    """Apply ``func`` after stripping the common prefix and suffix, which do not affect distance."""

    def strip_prefix(prefix_length: Column) -> Column:
        return bind_once(
            array(*(substr(text, prefix_length + 1) for text in (source, target))),
            strip_suffix,
        )

    def strip_suffix(tails: Column) -> Column:
        trimmed = bind_once(
            _common_affix_length(tails[0], tails[1], right),
            lambda suffix_length: transform(
                tails, lambda t: left(t, F.length(t) - suffix_length)
            ),
        )
        return bind_once(trimmed, lambda pair: func(pair[0], pair[1]))

    return bind_once(_common_affix_length(source, target, left), strip_prefix)


def _chunked_alignment_cost(source: Column, target: Column, budget: Column) -> Column:
    """Compute an upper bound on the distance chunk by chunk, stopping once it exceeds ``budget``.

    The bound holds for any split, since the per-chunk edits transform one text into the other.
    """

    def make_state(consumed: Column, edits: Column) -> Column:
        return struct(consumed.alias("used"), edits.alias("edits"))

    def advance(state: Column, chunk: Column) -> Column:
        def align_chunk(lookahead: Column) -> Column:
            anchor = right(chunk, lit(_ANCHOR_LENGTH))
            near_pos, first_pos = (
                position(anchor, lookahead, lit(start))
                for start in (_ALIGNMENT_CHUNK_LENGTH - 2 * _ANCHOR_LENGTH, 1)
            )
            anchor_pos = when(near_pos > 0, near_pos).otherwise(first_pos)
            match_length = when(
                anchor_pos > 0, anchor_pos + (_ANCHOR_LENGTH - 1)
            ).otherwise(F.length(chunk))
            edits = levenshtein(chunk, left(lookahead, match_length))
            exact_state = make_state(state.used + F.length(chunk), state.edits)
            edited_state = make_state(state.used + match_length, state.edits + edits)
            return when(startswith(lookahead, chunk), exact_state).otherwise(
                edited_state
            )

        next_state = bind_once(
            substr(target, state.used + 1, lit(2 * _ALIGNMENT_CHUNK_LENGTH)),
            align_chunk,
        )
        return when(state.edits > budget, state).otherwise(next_state)

    return aggregate(
        regexp_extract_all(source, lit(f"(?s).{{1,{_ALIGNMENT_CHUNK_LENGTH}}}"), 0),
        make_state(lit(0), lit(0)),
        advance,
        lambda state: state.edits + greatest(F.length(target) - state.used, lit(0)),
    )


def _banded_edit_distance(
    row_chars: Column, column_chars: Column, max_edits: int
) -> Column:
    """Return the distance of two character arrays if within ``max_edits``, else a value above it.

    Uses Hyyrö's diagonal variant (2003) of Myers' bit-parallel algorithm. For each column of the
    distance matrix, only the band around the main diagonal is stored, as two bit vectors of
    positive and negative vertical deltas. The distance is tracked along the diagonal that ends in
    the bottom-right cell, where it never decreases.
    """
    band_mask = 2 ** (2 * max_edits + 1) - 1
    above_matrix_mask = 2**max_edits - 1
    length_diff = size(row_chars) - size(column_chars)

    def bitwise_or(*vectors: Column) -> Column:
        return reduce(Column.bitwiseOR, vectors)

    def bitwise_nor(*vectors: Column) -> Column:
        return bitwise_not(bitwise_or(*vectors)).bitwiseAND(band_mask)

    def make_state(
        vertical_positive: Column,
        vertical_negative: Column,
        distance: Column,
        column: Column,
    ) -> Column:
        fields = {
            "rises": vertical_positive,
            "falls": vertical_negative,
            "distance": distance,
            "column": column,
        }
        return struct(*(value.alias(name) for name, value in fields.items()))

    def advance(state: Column, char: Column) -> Column:
        matches = sum(
            when(
                get(row_chars, state.column + (bit - max_edits)) == char, 2**bit
            ).otherwise(0)
            for bit in range(2 * max_edits + 1)
        )

        def compute_diagonal_zero(match_mask: Column) -> Column:
            carried = (match_mask.bitwiseAND(state.rises) + state.rises).bitwiseXOR(
                state.rises
            )
            return bitwise_or(carried, match_mask, state.falls).bitwiseAND(band_mask)

        def compute_next_state(diagonal_zero: Column) -> Column:
            horizontal_positive = bitwise_or(
                state.falls, bitwise_nor(diagonal_zero, state.rises)
            )
            shifted_diagonal = shiftright(diagonal_zero, 1)
            return make_state(
                bitwise_or(
                    diagonal_zero.bitwiseAND(state.rises),
                    bitwise_nor(shifted_diagonal, horizontal_positive),
                ),
                shifted_diagonal.bitwiseAND(horizontal_positive),
                state.distance + 1 - getbit(diagonal_zero, max_edits + length_diff),
                state.column + 1,
            )

        next_state = bind_once(
            bind_once(matches.cast("long"), compute_diagonal_zero), compute_next_state
        )
        return when(state.distance > max_edits, state).otherwise(next_state)

    initial_vectors = (
        lit(bits).cast("long")
        for bits in (band_mask ^ above_matrix_mask, above_matrix_mask)
    )
    return aggregate(
        column_chars, make_state(*initial_vectors, F.abs(length_diff), lit(0)), advance
    ).distance


def _common_affix_length(
    source: Column, target: Column, take_affix: Callable[[Column, Column], Column]
) -> Column:
    """Find the common prefix (``F.left``) or suffix (``F.right``) length by binary search."""

    def search(max_length: Column) -> Column:
        def extend(length: Column, bit: Column) -> Column:
            candidate = length + _shift_left(lit(1), bit)
            is_match = (candidate <= max_length) & (
                take_affix(source, candidate) == take_affix(target, candidate)
            )
            return when(is_match, candidate).otherwise(length)

        return aggregate(
            sequence(log2(max_length + 1).cast("int"), lit(0)), lit(0), extend
        )

    return bind_once(least(F.length(source), F.length(target)), search)


def _split_characters(text: Column) -> Column:
    return array_remove(split(text, ""), "")


def _shift_left(value: Column, bits: Column) -> Column:
    return call_function("shiftleft", value, bits)


def _packed_count_layout(max_edits: int) -> tuple[int, int]:
    """Return the bit width for a signed difference up to ``max_edits``, and the fields per long."""
    width = max_edits.bit_length() + 1
    return width, 60 // width
