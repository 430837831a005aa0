"""Training data pipeline: toxicity filtering, language ID, near-deduplication, decontamination and domain mixing.

Each stage consumes the previous stage's output. Labels and the benchmark are read from the corpus directory.

Texts are never truncated. Extra columns pass through, and empty input produces empty output. Null and empty texts
are never flagged as toxic, duplicate or contaminated; language ID drops them, and mixing never samples them. Identical
rows are treated identically. A row with a null id is never a duplicate, and among identical texts the smallest id is
kept. A null language only excludes a row from training the language ID model.
"""

from pyspark.sql import DataFrame, SparkSession

from ledgermill.llm.decontamination import drop_contaminated, find_contamination
from ledgermill.llm.language_id import train_language_model
from ledgermill.llm.mixing import fit_mixture, resample
from ledgermill.llm.near_duplicates import drop_near_duplicates
from ledgermill.llm.queries import DOMAIN_TARGETS, domain_labels, read_corpus
from ledgermill.llm.toxicity import train_toxicity_model
from ledgermill.session import materialize, configure_session


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop documents scoring 0.7 or higher."""
    return train_toxicity_model(docs, read_corpus(spark, sf_dir, "labels")).drop_toxic(
        docs
    )


def remove_unidentified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain no letters or have no corpus language with a probability above 0.5.

    If no document has a language label, there is no training data and all documents are kept.
    """
    configure_session(spark)
    model = train_language_model(docs)
    return model.keep_identified(docs) if model.languages else docs


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (five-word shingles, similarity of at least 0.8)."""
    configure_session(spark)
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    return drop_contaminated(
        find_contamination(docs, read_corpus(spark, sf_dir, "benchmark"))
    )


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to the target domain weights, preserving corpus size. Adds a ``copy_no`` column."""
    labels = domain_labels(docs, read_corpus(spark, sf_dir, "labels"))
    return resample(docs, fit_mixture(docs, labels, DOMAIN_TARGETS).rates)


PIPELINE_STAGES = [
    ("toxicity", remove_toxic),
    ("language_id", remove_unidentified),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix_domains),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output to shared storage."""
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in PIPELINE_STAGES:
        docs, _ = materialize(stage(spark, docs, sf_dir), name)
    return docs
