"""Queries that run the operators on a corpus directory. Each takes a SparkSession and the directory path.

The directory contains ``<table>.parquet`` for documents (doc_id, text, lang, source, n_chars), labels (doc_id,
quality, toxic), benchmark (item_id, text), pages (page_id, url, html), conversations (conv_id, turn, role, text) and
embeddings (vec_id, embedding, label).
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermill.llm import toxicity
from ledgermill.llm.chat import format_chats
from ledgermill.llm.decontamination import find_contamination
from ledgermill.llm.language_id import train_language_model
from ledgermill.llm.mixing import sample_copy_counts, fit_mixture
from ledgermill.llm.near_duplicates import near_duplicate_groups
from ledgermill.llm.ngram_model import count_corpus_ngrams
from ledgermill.llm.odd_sketch import MinHash
from ledgermill.llm.sampling import assign_fold
from ledgermill.llm.similar_vectors import VectorForest
from ledgermill.llm.warc import WebArchive
from ledgermill.session import new_checkpoint_path, configure_session

__all__ = [
    "archived_pages",
    "contamination_report",
    "embedding_duplicates",
    "formatted_chats",
    "language_predictions",
    "mixing_rates",
    "ngram_scores",
    "text_duplicates",
    "toxicity_scores",
]

# Target shares of training tokens: high-quality text by language, plus a little low-quality text in any language.
LOW_QUALITY = "low_quality"
DOMAIN_TARGETS = {"en": 0.45, "de": 0.18, "fr": 0.18, "es": 0.15, LOW_QUALITY: 0.04}


def read_corpus(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read one table from a corpus directory."""
    return configure_session(spark).read.parquet(f"{data_dir}/{table}.parquet")


def domain_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Assign each quality-labelled document a ``domain``: its language if high quality, else ``LOW_QUALITY``."""
    domain = F.when(F.col("quality") == 1, F.col("lang")).when(
        F.col("quality") == 0, LOW_QUALITY
    )
    labelled_docs = labels.select("doc_id", "quality").join(
        docs.select("doc_id", "lang"), "doc_id"
    )
    return labelled_docs.select("doc_id", domain.alias("domain"))


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format conversations as ChatML with assistant turn spans, dropping snapshots of longer conversations."""
    return format_chats(read_corpus(spark, data_dir, "conversations"))


def ngram_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a trigram model trained on 90% of the corpus."""
    corpus = count_corpus_ngrams(
        read_corpus(spark, data_dir, "documents"), trains=assign_fold("doc_id", 10) != 0
    )
    scores = corpus.score(corpus.learn_weights())
    return scores.withColumn(
        "train_tokens", F.lit(corpus.totals.tokens).cast("long")
    ).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "perplexity",
    )


def mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's domain posteriors, and the sampling rate and copy count needed to meet the targets."""
    docs = read_corpus(spark, data_dir, "documents")
    mixture = fit_mixture(
        docs,
        domain_labels(docs, read_corpus(spark, data_dir, "labels")),
        DOMAIN_TARGETS,
    )
    posterior_cols = (
        F.col("posterior")[i].alias(f"p_{domain}")
        for i, domain in enumerate(DOMAIN_TARGETS)
    )
    return sample_copy_counts(mixture.rates).select(
        "doc_id", "n_tokens", *posterior_cols, "rate", "copies"
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on 80% of the corpus."""
    docs = read_corpus(spark, data_dir, "documents")
    held_out = assign_fold("doc_id", 5) == 0
    predictions = train_language_model(docs.filter(~held_out)).identify(
        docs, "doc_id", held_out.alias("held_out")
    )
    return predictions.selectExpr(
        "doc_id", "held_out", "found.lang AS lang_pred", "found.score AS score"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on two thirds of the labels."""
    docs = read_corpus(spark, data_dir, "documents")
    held_out = assign_fold("doc_id", 3) == 1
    model = toxicity.train_toxicity_model(
        docs, read_corpus(spark, data_dir, "labels").filter(~held_out)
    )
    scores = docs.select(
        "doc_id", held_out.alias("held_out"), model.score("text").alias("score")
    )
    return scores.withColumn(
        "predicted", (F.col("score") >= toxicity.THRESHOLD).cast("int")
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words in each document overlap benchmark passages, with a digest of the matched item ids."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    return find_contamination(
        docs, read_corpus(spark, data_dir, "benchmark")
    ).selectExpr(
        "doc.doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def text_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using four-word shingles and a Jaccard similarity of at least 0.8."""
    return near_duplicate_groups(
        read_corpus(spark, data_dir, "documents"), MinHash(shingle_words=4)
    )


def archived_pages(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Archive all pages, read them back through the capture index, and return metadata for each record.

    If ``archive_dir`` is omitted, the archive is written to a new checkpoint path in shared storage.
    """
    pages = read_corpus(spark, data_dir, "pages")
    archive = WebArchive(spark, archive_dir or new_checkpoint_path(spark, "archive"))
    archive.write(pages)
    return archive.fetch(pages).selectExpr(
        "page_id",
        "bigint(octet_length(payload)) AS payload_bytes",
        "sha2(payload, 256) AS payload_digest",
        "record_type",
        "refers_to",
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's cluster and its number of near duplicates with the same label."""
    return VectorForest(read_corpus(spark, data_dir, "embeddings")).groups()
