"""Tests that token counts match the reference tokenizer libraries."""

import json
import os
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from giftwright.llm.queries import token_counts
from giftwright.llm.token_counts import count_bpe_tokens, count_tokens
from giftwright.llm.vocabulary import WordCache, split_words, get_tokenizer_path
from tests.comparing import assert_rows, records
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, make_prose

TOKENIZER_DIR = Path(os.environ["TOKENIZER_DIR"])


def make_reference_counter(path):
    if path.suffix == ".model":
        model = SentencePieceProcessor(model_file=str(path))
        return lambda text: len(model.encode(text))
    tokenizer = Tokenizer.from_file(str(path))
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


@pytest.mark.parametrize(
    "name", ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"]
)
def test_counts_match_reference_tokenizer(spark, name):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, make_prose(60_000, 1)]),
        (None, "no id"),
        (4, EDGE_CASE_TEXTS[4]),
    ]
    reference_counter = make_reference_counter(TOKENIZER_DIR / name)
    assert_rows(
        count_tokens(
            documents(spark, rows, "n_tokens", "n_bytes"), get_tokenizer_path(name)
        ),
        *(
            (doc_id, len((text or "").encode()), reference_counter(text or ""))
            for doc_id, text in rows
        ),
    )


def test_multi_word_token_is_counted_once(spark, tmp_path):
    tokenizer = Tokenizer.from_file(str(TOKENIZER_DIR / "byte_bpe_50k.json"))
    tokenizer.add_special_tokens(["<end of turn>"])
    tokenizer.save(str(path := tmp_path / "spanning.json"))
    text = "One <end of turn> two"
    counts_df = count_tokens(documents(spark, [(1, text)]), str(path))
    assert_rows(counts_df, (1, len(text), make_reference_counter(path)(text)))


def test_rejects_tokenizer_with_bpe_dropout(spark, tmp_path):
    config = json.loads((TOKENIZER_DIR / "byte_bpe_50k.json").read_text())
    config["model"]["dropout"] = 0.1
    (path := tmp_path / "dropout.json").write_text(json.dumps(config))
    with pytest.raises(Exception, match="plain byte-level BPE"):
        count_tokens(documents(spark, [(1, "text")]), str(path)).collect()


def test_empty_input_returns_no_rows(spark):
    assert_rows(
        count_tokens(documents(spark, []), get_tokenizer_path("word_bpe_49k.json"))
    )


def test_job_flags_documents_exceeding_context_length(spark, sample_data):
    docs = records(spark.read.parquet(str(sample_data / "sf0.001/documents.parquet")))
    reference_counter = make_reference_counter(TOKENIZER_DIR / "word_bpe_49k.json")
    counts = [
        (doc["doc_id"], len(doc["text"].encode()), reference_counter(doc["text"]))
        for doc in docs
    ]
    expected = [(*row, row[-1] > 2048) for row in counts]
    assert any(row[-1] for row in expected)
    assert_rows(token_counts(spark, str(sample_data / "sf0.001")), *expected)


@given(st.text("ab", max_size=30), st.permutations(range(36)))
def test_heap_based_bpe_matches_naive_implementation(text, merge_order):
    vocab = ["a", "b", "aa", "ab", "ba", "bb"]
    ranks = dict(zip(((left, right) for left in vocab for right in vocab), merge_order))
    symbols = list(text)
    while candidates := [
        (ranks[pair], i)
        for i, pair in enumerate(zip(symbols, symbols[1:]))
        if pair in ranks
    ]:
        _, i = min(candidates)
        symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
    assert count_bpe_tokens(list(text), ranks.get) == len(symbols)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_tokens_do_not_cross_word_boundaries(name):
    reference_counter = make_reference_counter(TOKENIZER_DIR / name)

    @given(st.text("aZs'1., \n\r\t \u0085 　́é", max_size=20))
    def check_word_split(text):
        split = split_words(pa.array([text]))
        words = split.distinct.take(split.indices).to_pylist()
        assert "".join(words) == text
        assert sum(map(reference_counter, words)) == reference_counter(text)

    check_word_split()


def test_full_cache_retains_earliest_words_and_returns_correct_values():
    cache_misses = []

    def compute_lengths(words):
        cache_misses.extend(words)
        return pa.array(map(len, words), pa.int32())

    cache = WordCache(compute_lengths, capacity=100)
    for size in range(1, 20):
        words = pa.array(["the", "x" * size, "y" * size], pa.large_string())
        assert cache(words).to_pylist() == [3, size, size]
    assert cache_misses.count("the") == 1
