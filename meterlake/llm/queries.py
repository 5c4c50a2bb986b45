"""Queries that run the corpus operators with production parameters over a directory of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.llm import encoding, packing, search
from meterlake.llm.jaccard import jaccard_join
from meterlake.llm.quality import QualityModel
from meterlake.llm.repeats import remove_repeats
from meterlake.llm.token_counts import count_tokens
from meterlake.llm.toxicity import ToxicityModel
from meterlake.llm.training import in_fold
from meterlake.llm.vocabulary import tokenizer_file
from meterlake.llm.workers import utf8
from meterlake.sources.readers import read_table

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
CONTEXT_TOKENS = 1024
END_OF_DOCUMENT = 1
# (number of folds, held-out fold) for each classifier.
QUALITY_HOLD_OUT = (3, 1)
TOXICITY_HOLD_OUT = (5, 0)

NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id WHERE q.vec_id % 100 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM scored QUALIFY rank <= 10
"""


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether it was held out from training."""
    scored = quality_model(spark, data_dir).score(
        read_table(spark, data_dir, "documents")
    )
    return scored.select(
        "doc_id", in_fold(*QUALITY_HOLD_OUT).alias("held_out"), "score", "predicted"
    )


def quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the quality classifier on the labels outside the held-out fold."""
    labels = read_table(spark, data_dir, "labels").filter(~in_fold(*QUALITY_HOLD_OUT))
    return QualityModel.fit(read_table(spark, data_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether it was held out from training."""
    scored = toxicity_model(spark, data_dir).score(
        read_table(spark, data_dir, "documents")
    )
    return scored.select(
        "doc_id", in_fold(*TOXICITY_HOLD_OUT).alias("held_out"), "score", "predicted"
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity classifier on the labels outside the held-out fold."""
    labels = read_table(spark, data_dir, "labels").filter(~in_fold(*TOXICITY_HOLD_OUT))
    return ToxicityModel.fit(read_table(spark, data_dir, "documents"), labels)


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component and degree at a Jaccard threshold of 0.9 on three-word shingles."""
    return jaccard_join(
        read_table(spark, data_dir, "documents"), words=3, threshold=0.9
    ).classes()


def repeated_passage_cuts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how much of each document duplicates earlier documents, and a digest of the remaining bytes."""
    deduplicated = remove_repeats(read_table(spark, data_dir, "documents"))
    n_bytes = F.length(utf8("text")).cast("long")
    return deduplicated.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context length."""
    token_counts = count_tokens(
        read_table(spark, data_dir, "documents"), tokenizer_file(BYTE_TOKENIZER)
    )
    return token_counts.select(
        "doc_id",
        F.length(utf8("text")).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def encoding_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each document's token ids and decoded text, for comparing tokenizer builds."""
    round_tripped = encoding.round_trip(
        read_table(spark, data_dir, "documents"), tokenizer_file(WORD_TOKENIZER)
    )
    return round_tripped.select(
        "doc_id",
        (F.length("packed_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``packing_plan`` on all documents."""
    return packing_plan(read_table(spark, data_dir, "documents"))


def packing_plan(documents: DataFrame) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    chunks = packing.tokenize_and_split(
        documents, tokenizer_file(WORD_TOKENIZER), END_OF_DOCUMENT, with_ids=False
    )
    return packing.pack_pieces(chunks)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 other embeddings by inner product for each embedding whose id is divisible by 100."""
    vectors = search.quantise(read_table(spark, data_dir, "embeddings"))
    return search.top_inner_products(
        vectors.filter(F.col("vec_id") % 100 == 0), vectors
    )
