"""Corpus pipeline that filters, deduplicates and packs raw documents into training sequences.

Each stage takes a SparkSession, the previous stage's output and the table directory. Every stage except
the last preserves its input columns. From the near-duplicate stage onward, rows with a null ``doc_id``
are dropped and the rest are deduplicated by ``doc_id``. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.llm import queries
from meterlake.llm.jaccard import jaccard_join
from meterlake.llm.quality import QualityModel
from meterlake.llm.repeats import remove_repeats
from meterlake.llm.tables import join_by_id, deduplicate_by_key, materialize
from meterlake.llm.toxicity import ToxicityModel
from meterlake.sources.readers import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents predicted non-toxic by a classifier trained on the labelled documents in ``sf_dir``."""
    return _filter_by_prediction(docs, queries.toxicity_model(spark, sf_dir), 0)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents predicted high-quality by a classifier trained on the labelled documents in ``sf_dir``."""
    return _filter_by_prediction(docs, queries.quality_model(spark, sf_dir), 1)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest ``doc_id`` per near-duplicate cluster (Jaccard threshold 0.8 on five-word shingles).

    Documents with no words are not clustered and are always kept.
    """
    docs = deduplicate_by_key(docs, "doc_id", "text")
    components = jaccard_join(docs, words=5, threshold=0.8).classes()
    return join_by_id(
        docs,
        materialize(components.filter("doc_id != component_id").select("doc_id")),
        "left_anti",
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated passages of 50+ bytes from all but their first document and recompute ``n_chars``.

    Multi-byte characters are never split. Documents left empty by the removal are dropped; those whose
    text was already null or empty pass through unchanged.
    """
    deduped = remove_repeats(_nest_original_columns(docs), whole_characters=True)
    changed = F.size("removed") > 0
    text = F.col("kept").cast("string")
    updates = {"text": text, "n_chars": F.length(text)}
    original = {name: F.col("own")[name] for name in docs.columns}
    columns = {
        name: F.when(changed, updates[name]).otherwise(original[name])
        for name in original.keys() & updates.keys()
    }
    return deduped.filter(~changed | (text != "")).select(
        *(col.alias(name) for name, col in (original | columns).items())
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and return each chunk's position in the packed 4096-token sequences."""
    return queries.packing_plan(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materialising each result in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir)).read()
    return docs


def _filter_by_prediction(
    docs: DataFrame, model: ToxicityModel | QualityModel, label: int
) -> DataFrame:
    return (
        model.score(_nest_original_columns(docs))
        .filter(F.col("predicted") == label)
        .select("own.*")
    )


def _nest_original_columns(docs: DataFrame) -> DataFrame:
    """Select the operator inputs and nest the original row in a struct so output columns cannot overwrite it."""
    return docs.select("doc_id", "text", F.struct("*").alias("own"))
