"""Jobs that run the corpus operators on a directory of Parquet tables with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from giftwright.llm.html_extraction import extract_articles
from giftwright.llm.jaccard_join import JaccardJoin
from giftwright.llm.line_dedup import dedup_lines
from giftwright.llm.packing import pack_pieces, tokenize_into_pieces
from giftwright.llm.quality import fit_quality_model, with_features
from giftwright.llm.search import quantize_embeddings, top_k_search
from giftwright.llm.segmentations import sample_segmentations
from giftwright.llm.token_counts import count_tokens
from giftwright.llm.vocabulary import get_tokenizer_path
from giftwright.session import configure, scale_shuffle_partitions
from giftwright.sources.files import Location
from giftwright.sources.scratch import materialize

WORD_TOKENIZER_FILE = "word_bpe_49k.json"
SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"
NUM_SEGMENTATIONS = 3
CONTEXT_TOKENS = 2048
SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT_ID = 1
QUALITY_THRESHOLD = 0.3
NUM_FOLDS = 5
EMBEDDING_SCALE = 1024
QUERY_STRIDE = 100
NUM_NEIGHBOURS = 10

NEAREST_EMBEDDINGS_SQL = f"""
WITH vectors AS (
    SELECT vec_id, [floor({EMBEDDING_SCALE} * x::DOUBLE)::BIGINT FOR x IN embedding] AS weights
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id,
        coalesce(list_sum([p[1] * p[2] FOR p IN list_zip(q.weights, c.weights)]), 0) AS score
    FROM vectors q JOIN vectors c ON q.vec_id != c.vec_id
    WHERE q.vec_id % {QUERY_STRIDE} = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
    vec_id, score::BIGINT AS score
FROM scored QUALIFY rank <= {NUM_NEIGHBOURS}
"""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``data_dir`` and scale the shuffle partitions to its size."""
    location = Location(configure(spark), f"{data_dir}/{name}.parquet")
    scale_shuffle_partitions(spark, location.size())
    return spark.read.parquet(location.path)


def read_trusted_doc_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ids marked as high quality in ``labels``, excluding the held-out fold."""
    labels = read_table(spark, data_dir, "labels")
    return labels.filter((col("quality") == 1) & ~_is_held_out()).select("doc_id")


def build_packing_plan(docs: DataFrame) -> DataFrame:
    """Assign each document piece a training sequence and an offset within it."""
    tokenizer_path = get_tokenizer_path(WORD_TOKENIZER_FILE)
    pieces = tokenize_into_pieces(
        docs, tokenizer_path, SEQUENCE_TOKENS, END_OF_DOCUMENT_ID, with_ids=False
    )
    return pack_pieces(pieces, SEQUENCE_TOKENS)


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    return extract_articles(read_table(spark, data_dir, "pages"))


def sampled_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample three distinct SentencePiece encodings per document, each with a round-trip check."""
    docs = read_table(spark, data_dir, "documents")
    return sample_segmentations(
        docs, get_tokenizer_path(SENTENCEPIECE_MODEL_FILE), NUM_SEGMENTATIONS
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of links within the cluster."""
    return JaccardJoin(read_table(spark, data_dir, "documents")).classes()


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact and near duplicates of earlier lines from every document."""
    return dedup_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into as few training sequences as possible, with one row per piece."""
    return build_packing_plan(read_table(spark, data_dir, "documents"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of every hundredth embedding by integer inner product."""
    vectors = quantize_embeddings(
        read_table(spark, data_dir, "embeddings"), EMBEDDING_SCALE
    )
    return top_k_search(
        vectors.filter(col("vec_id") % QUERY_STRIDE == 0), vectors, NUM_NEIGHBOURS
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and prediction, without training on held-out labels.

    Rows with a null id are also scored. They belong to no fold, so their ``held_out`` is null.
    """
    docs = read_table(spark, data_dir, "documents")
    features_df = materialize(with_features(docs).select("doc_id", "features"))
    model = fit_quality_model(features_df, read_trusted_doc_ids(spark, data_dir))
    scored = features_df.select(
        "doc_id", _is_held_out().alias("held_out"), model.score().alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag those that exceed the context window."""
    counts = count_tokens(
        read_table(spark, data_dir, "documents"),
        get_tokenizer_path(WORD_TOKENIZER_FILE),
    )
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % NUM_FOLDS == 0
