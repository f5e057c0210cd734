"""Tests that line deduplication matches a brute-force comparison against all earlier lines."""

import random
import re
from itertools import product

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, levenshtein, lit

from giftwright.llm import line_dedup
from giftwright.llm.edit_distance import (
    count_characters_by_class,
    packed_character_counts,
    passes_count_filter,
    count_missing_qgrams,
    passes_packed_count_filter,
    within_edit_budget,
    within_edit_distance,
)
from giftwright.llm.line_dedup import LineMatchRule, dedup_lines
from tests.comparing import assert_rows, get_executed_plan
from tests.llm.corpora import documents, make_dissimilar_variants, make_prose


def mutate_text(text, edits, rng, alphabet):
    chars = list(text)
    for _ in range(edits):
        pos = rng.choice(
            [0, len(chars), rng.randint(0, len(chars)), rng.randint(0, len(chars))]
        )
        chars[pos : pos + rng.randint(0, 1)] = rng.choices(
            alphabet, k=rng.randint(0, 1)
        )
    return "".join(chars)


@pytest.mark.parametrize("max_edits", [1, 3, 6])
def test_bit_parallel_edit_distance_matches_levenshtein(spark, max_edits):
    rng = random.Random(max_edits)
    texts = [
        "".join(rng.choices("ab😀é", k=rng.choice([0, 1, 3, 8, 70])))
        for _ in range(3000)
    ]
    pairs = [
        (text, mutate_text(text, rng.randint(0, 3 * max_edits), rng, "ab😀c"))
        for text in texts
    ]
    left, right = col("one"), col("other")
    results = spark.createDataFrame(pairs, "one string, other string").select(
        levenshtein(left, right) <= max_edits,
        within_edit_distance(left, right, max_edits),
        passes_packed_count_filter(
            *(packed_character_counts(text, max_edits) for text in (left, right)),
            max_edits,
        ),
    )
    expected = {(True, True, True), (False, False, True), (False, False, False)}
    assert set(map(tuple, results.collect())) == expected


@pytest.mark.parametrize(
    "rule", [LineMatchRule(), LineMatchRule(2, min_chars=5, tile_lines=3)]
)
@pytest.mark.parametrize(
    "lengths", [range(8, 100), range(100, 900, 9)], ids=["short", "long"]
)
def test_dedup_matches_brute_force(spark, rule, lengths, no_broadcast):
    rng = random.Random(0)
    originals = ["".join(rng.choices("abc", k=length)) for length in lengths]
    sampled = (rng.choice(originals) for _ in range(600))
    lines = [
        mutate_text(
            line, rng.randint(0, 4 if len(line) < 100 else len(line) // 10), rng, "abc"
        )
        for line in sampled
    ]
    min_length_sql = "least(len(l.line), len(e.line))"
    budget_sql = f"""if({min_length_sql} >= {rule.min_chars},
        greatest({rule.max_edits}, {min_length_sql} * {rule.edit_percent} // 100),
        {min_length_sql} * {rule.max_edits} // {rule.min_chars})"""
    lines_table = pa.table({"place": range(600), "line": lines})
    with duckdb.connect() as connection:
        connection.register("lines", lines_table)
        min_distances = connection.sql(f"""
            SELECT l.place, min(levenshtein(l.line, e.line)) AS edits
            FROM lines l JOIN lines e ON e.place < l.place
            WHERE if(abs(len(l.line) - len(e.line)) <= {budget_sql},
                levenshtein(l.line, e.line) <= {budget_sql}, false)
            GROUP BY ALL
        """)
        dropped = dict(min_distances.fetchall())
    rows, expected = [], []
    for key in range(100):
        positions = range(6 * key, 6 * key + 6)
        edits = [dropped[pos] for pos in positions if pos in dropped]
        expected_text = "\n".join(lines[pos] for pos in positions if pos not in dropped)
        rows.append((key, "\n".join(lines[pos] for pos in positions)))
        expected.append(
            (key, expected_text, edits.count(0), len(edits) - edits.count(0))
        )
    assert set(dropped.values()) > set(range(rule.max_edits + 1))
    assert_rows(dedup_lines(documents(spark, rows[::-1]), rule), *expected)


def test_removes_near_duplicate_paragraphs(spark):
    def replace_words(line):
        return " ".join(
            "changed" if i % 40 == 20 else w for i, w in enumerate(line.split())
        )

    lines = [make_prose(count, count) for count in (40, 80, 300, 2000)]
    docs = documents(
        spark, [(0, "\n".join(lines)), (1, "\n".join(map(replace_words, lines)))]
    )
    assert_rows(dedup_lines(docs), (0, "\n".join(lines), 0, 0), (1, "", 0, len(lines)))


def assert_edit_thresholds(spark, budgets):
    """Assert that a line is dropped at its edit budget and retained with one more edit.

    ``budgets`` maps line length to edit budget. Edits are spread evenly across the line.
    """
    rows, expected = [], []
    for (length, budget), extra_edits, replaced_chars in product(
        budgets.items(), (0, 1), (0, 1)
    ):
        line = make_prose(length, len(rows))[:length]
        # The corruption is synthetic test data.
        chars = list(line)
        for edit in reversed(range(budget + extra_edits)):
            pos = edit * length // (budget + 1)
            chars[pos : pos + replaced_chars] = "😀"
        text = f"{''.join(chars)}\n{line}"
        expected.append(
            (len(rows), text if extra_edits else "".join(chars), 0, 1 - extra_edits)
        )
        rows.append((len(rows), text))
    assert_rows(dedup_lines(documents(spark, rows)), *expected)


def test_edit_budget_scales_with_line_length(spark):
    assert_edit_thresholds(
        spark, {48: 3, 79: 3, 80: 4, 127: 6, 255: 12, 620: 31, 1023: 51, 5000: 250}
    )


def test_short_lines_have_smaller_edit_budget(spark):
    assert_edit_thresholds(spark, {16: 1, 31: 1, 32: 2, 47: 2})


def test_handles_edge_case_rows(spark):
    long_line = make_prose(20_000, 0)
    line = make_prose(20, 1)
    dissimilar = "q" * (len(f"wxyz{line}") // 20 + 1) + line
    repeated_text = "\n".join(f"line {n % 20_000}" for n in range(40_000))
    cases = [
        (None, "first\n\n \nfirst", "first\n\n ", 1, 0),
        (1, None, "", 0, 0),
        (2, "", "", 0, 0),
        (
            3,
            f"first\nfirst!\n\n{line}\n{long_line}",
            f"first!\n\n{line}\n{long_line}",
            1,
            0,
        ),
        (4, f"é{long_line}😀\nown", "own", 0, 1),
        (4, f"é{long_line}😀\nown", "own", 0, 1),
        (
            5,
            f"{line}abc\n{line}abcdef\n{line}abcdefghi\nwxyz{line}\n{dissimilar}",
            dissimilar,
            0,
            4,
        ),
        (5, "same id\nother text", "same id\nother text", 0, 0),
        (6, repeated_text, repeated_text[: len(repeated_text) // 2], 20_000, 0),
        (7, f"{' ' * 60}\n{' ' * 61}", f"{' ' * 60}\n{' ' * 61}", 0, 0),
    ]
    docs = documents(
        spark, [case[:2] for case in cases], "mark", "given", "n_repeated_lines"
    )
    assert_rows(
        dedup_lines(docs),
        *((key, text, "extra", "extra", *n) for key, _, text, *n in cases),
    )
    assert_rows(dedup_lines(documents(spark, [])))


def test_plan_is_jvm_only_and_shuffles_documents_and_candidates_once(
    spark, sample_data, no_broadcast
):
    docs = spark.read.parquet(str(sample_data / "sf0.01/documents.parquet"))
    plan = get_executed_plan(dedup_lines(docs))
    assert not re.search("Python|Arrow|Pandas|Cartesian|NestedLoop", plan)
    assert plan.count("- Exchange hashpartitioning(coalesce(doc_id") == 1
    assert plan.count("- Exchange hashpartitioning(coalesce(key") == 1


def test_large_near_duplicate_cluster_is_not_replicated_to_every_block(
    spark, shuffled_rows
):
    line, copies = make_prose(20, 0), 2000
    docs = documents(spark, [(key, line + chr(0x4E00 + key)) for key in range(copies)])
    with shuffled_rows() as counts:
        deduped = dedup_lines(docs, LineMatchRule(tile_lines=50)).collect()
    assert [row.doc_id for row in deduped if row.text] == [0]
    assert max(counts) <= 16 * copies


def test_repetitive_lines_do_not_shuffle_every_probe(spark, shuffled_rows):
    # The repetitive lines are synthetic test data.
    lines = ["again " * count for count in (1000, 1010, 1200)]
    with shuffled_rows() as counts:
        deduped = dedup_lines(documents(spark, list(enumerate(lines))))
        assert_rows(deduped, (0, lines[0], 0, 0), (1, "", 0, 1), (2, lines[2], 0, 0))
    assert max(counts) < sum(map(len, lines)) / 10


def test_splitting_index_does_not_change_results(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "CAPACITY", 300)
    assert_edit_thresholds(spark, {48: 3, 127: 6, 255: 12, 1023: 51})


def test_alignment_fast_path_does_not_change_results(spark):
    rng = random.Random(0)
    texts = [
        rng.choice([make_prose(80, seed), "ab😀 " * 100, "a" * 300, ""])
        for seed in range(400)
    ]
    pairs = [
        (text, mutate_text(text, rng.randint(1, 40), rng, "ab😀\r")) for text in texts
    ]
    left, right = col("one"), col("other")
    distance = levenshtein(left, right)
    differing = spark.createDataFrame(pairs, "one string, other string").where(
        left != right
    )
    results = differing.select(
        *(within_edit_budget(left, right, distance - delta) for delta in (0, 1))
    )
    assert set(map(tuple, results.collect())) == {(True, False)}


def test_lines_are_not_shuffled_once_per_shared_segment(spark, shuffled_rows):
    lines = make_dissimilar_variants(60)
    deduped = dedup_lines(documents(spark, enumerate([*lines, f"{lines[30]}!"])))
    with shuffled_rows() as counts:
        assert_rows(
            deduped, *((*row, 0, 0) for row in enumerate(lines)), (60, "", 0, 1)
        )
    assert max(counts) <= 8 * len(lines)


def test_count_filter_rejects_only_pairs_over_edit_budget(spark):
    # The corruption is synthetic test data.
    rng = random.Random(0)
    texts = [
        mutate_text(make_prose(20, 0), edits, rng, "ab😀é\r") for edits in range(40)
    ]
    docs = documents(spark, enumerate(texts))
    counts_df = docs.join(count_characters_by_class(docs, "doc_id", "text"), "doc_id")
    counts = (col("a.counts"), col("b.counts"))
    distance = levenshtein("a.text", "b.text")
    pairs = counts_df.alias("a").crossJoin(counts_df.alias("b"))
    results = pairs.select(
        passes_count_filter(*counts, distance),
        passes_count_filter(*counts, distance / 2),
    )
    assert set(map(tuple, results.collect())) == {(True, True), (True, False)}


def test_handles_edits_with_mixed_utf8_byte_widths(spark):
    # The lines and their corruption are synthetic test data.
    rng, rows, expected = random.Random(0), [], []
    for alphabet, new_char in product(
        ["abcdef", "абвгде", "日本語の文字", "😀😁😂😃😄😅"], "xé€🙂"
    ):
        line = "".join(rng.choices(alphabet, k=200))
        for edits in (10, 11):
            line = line[::-1]
            edited = "".join(
                new_char + line[pos : pos + 18] for pos in range(0, 18 * edits, 18)
            )
            rows.append((len(rows), text := f"{line}\n{edited}{line[18 * edits :]}"))
            expected.append(
                (len(expected), *((line, 0, 1) if edits == 10 else (text, 0, 0)))
            )
    assert_rows(dedup_lines(documents(spark, rows)), *expected)


def test_counts_whole_characters_without_exploding_text(spark):
    texts = ["a", "a" * 7, "a" * 8, "\x00" * 20, "é😀я" * 30, make_prose(2000, 0)]
    counts_df = count_characters_by_class(
        documents(spark, enumerate(texts)), "doc_id", "text"
    )
    char_classes = [[char.encode()[-1] % 47 for char in text] for text in texts]
    assert dict(counts_df.collect()) == {
        key: [classes.count(i) for i in range(47)]
        for key, classes in enumerate(char_classes)
    }
    assert "split(" not in get_executed_plan(counts_df)


def test_qgram_filter_rejects_only_long_texts_over_edit_budget(spark):
    # The corruption is synthetic test data.
    rng = random.Random(0)
    line = make_prose(1000, 0)[:4200]
    variants = [
        mutate_text(line, edits, rng, "ab😀\r") for edits in (0, 1, 30, 200, 400)
    ]
    candidates = documents(spark, enumerate([*variants, make_prose(1000, 1)[:4200]]))
    pair = lit(line), col("text")
    within_budget = within_edit_budget(*pair, lit(210))
    results = candidates.select(
        count_missing_qgrams(*pair), levenshtein(*pair), within_budget
    ).collect()
    assert all(
        lower_bound <= edits and is_match == (edits <= 210)
        for lower_bound, edits, is_match in results
    )
    assert max(lower_bound for lower_bound, _, _ in results) > 210
