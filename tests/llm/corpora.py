"""Small synthetic corpora for tests."""

import random

from pyspark.sql.functions import lit

SYLLABLES = "ba be bi ko ku la le li ma me mi na no nu ra re ri sa so ta te ti vo za é ü".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t ",
    "x",
    "It's  a\ttest,\r\nwith   gaps. \n\n 1,234.5 …",
    "ΟΔΟΣ İstanbul é a   b  c　 d ́ \x00\x1c 😀😀 日本語のテキスト",
    "before<|endoftext|>after <|startoftext|> <|ENDOFTEXT|> <s> </s> <unk>",
    "a" * 3000,
]


def words(count, seed):
    rng = random.Random(seed)
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def make_prose(count, seed):
    """Generate ``count`` random words, grouped into ten-word sentences."""
    tokens = words(count, seed)
    return " ".join(
        " ".join(tokens[i : i + 10]).capitalize() + "." for i in range(0, count, 10)
    )


def make_dissimilar_variants(count):
    """Generate paragraph variants, each with 10% rewritten so that no two are near-duplicates."""
    line = make_prose(400, 0)[:2000]
    starts = enumerate(range(0, 1800, 1800 // count), 1)
    return [
        line[:pos] + make_prose(50, seed)[:200] + line[pos + 200 :]
        for seed, pos in starts
    ]


def documents(spark, rows, *extra_columns):
    """Create a ``(doc_id, text)`` DataFrame in at most three partitions, plus any extra columns."""
    docs = spark.createDataFrame(list(rows), "doc_id long, text string").coalesce(3)
    return docs.withColumns({name: lit("extra") for name in extra_columns})
