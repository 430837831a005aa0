"""Integration tests for the queries and the pipeline on the sample corpus."""

import hashlib
import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ledgermill.llm import queries
from ledgermill.llm.queries import DOMAIN_TARGETS, read_corpus
from ledgermill.session import materialize
from tests.llm.support import frame, run_reference_sql
from tests.support import (
    assert_same_rows,
    read_landing_table,
    get_query_plan,
    collect_sorted_rows,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string"


@pytest.mark.parametrize(
    "name", ["contamination_report", "text_duplicates", "embedding_duplicates"]
)
def test_query_matches_reference_sql(spark, sample_dir, name):
    actual = getattr(queries, name)(spark, sample_dir).toArrow()
    expected = run_reference_sql(name, sample_dir)
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_same_rows(actual, expected)


def test_language_id_accuracy_on_held_out_documents(spark, sample_dir):
    predictions_df = queries.language_predictions(spark, sample_dir).join(
        read_corpus(spark, sample_dir, "documents"), "doc_id"
    )
    assert (
        predictions_df.filter("held_out")
        .agg(F.expr("avg(int(lang_pred = lang))"))
        .first()[0]
        > 0.97
    )


def test_toxicity_precision_and_recall_on_held_out_documents(spark, large_dir):
    predictions_df = queries.toxicity_scores(spark, large_dir).join(
        read_corpus(spark, large_dir, "labels"), "doc_id"
    )
    metrics = [
        "sum(predicted * toxic) / sum(predicted)",
        "sum(predicted * toxic) / sum(toxic)",
    ]
    # Exclude low-quality texts labelled toxic: they contain no toxic words for the model to learn from.
    precision, recall = (
        predictions_df.filter("held_out AND NOT (toxic = 1 AND quality = 0)")
        .selectExpr(*metrics)
        .first()
    )
    assert precision > 0.97 and recall > 0.97


def test_trigram_model_beats_unigram_baseline_on_held_out_documents(spark, sample_dir):
    held_out_df = queries.ngram_scores(spark, sample_dir).filter("held_out")
    assert held_out_df.agg(F.expr("sum(score) > sum(base_score)")).first()[0]


def test_mixing_rates_meet_domain_targets(spark, sample_dir):
    share_exprs = (
        F.expr(f"sum(rate * n_tokens * p_{domain}) / sum(n_tokens)").alias(domain)
        for domain in DOMAIN_TARGETS
    )
    actual_shares = (
        queries.mixing_rates(spark, sample_dir).agg(*share_exprs).first().asDict()
    )
    assert actual_shares == pytest.approx(DOMAIN_TARGETS, abs=1e-3)


def test_archived_page_digests_match_source_html(spark, sample_dir):
    actual = collect_sorted_rows(
        queries.archived_pages(spark, sample_dir),
        "page_id",
        "payload_bytes",
        "payload_digest",
    )
    payloads = [
        (n, html.encode())
        for n, html in collect_sorted_rows(
            read_landing_table(sample_dir, "pages"), "page_id", "html"
        )
    ]
    assert actual == [
        (n, len(payload), hashlib.sha256(payload).hexdigest())
        for n, payload in payloads
    ]


@pytest.mark.parametrize(
    "query", [queries.contamination_report, queries.language_predictions]
)
def test_scan_plans_have_no_shuffle_and_one_python_eval(spark, sample_dir, query):
    assert re.findall(
        r"\n\(\d+\) (\w*Exchange|\w*Python)", get_query_plan(query(spark, sample_dir))
    ) == ["ArrowEvalPython"]


def test_each_stage_drops_its_injected_document_and_keeps_clean_ones(spark, sample_dir):
    labels = dict(
        collect_sorted_rows(read_landing_table(sample_dir, "labels"), "doc_id", "toxic")
    )
    corpus = collect_sorted_rows(
        read_landing_table(sample_dir, "documents"), "doc_id", "text", "lang"
    )
    english_docs = [
        text.split() for n, text, lang in corpus if lang == "en" and labels.get(n) == 0
    ]
    clean_text, other_text = (
        " ".join(words[len(words) // divisor] for words in english_docs)
        for divisor in (2, 3)
    )
    benchmark_text = read_landing_table(sample_dir, "benchmark")["text"][0].as_py()
    # These documents, including the abusive one, are synthetic test data.
    injected_docs = {
        "clean": clean_text,
        "toxicity": "you stupid worthless idiot and pathetic moron",
        "language_id": "12345 !!!",
        "near_dedup": f"{clean_text} and so on",
        "decontamination": f"{other_text} {benchmark_text}",
    }
    names_by_id = {10**6 + index: name for index, name in enumerate(injected_docs)}
    rows = [
        *corpus,
        *((n, injected_docs[name], None) for n, name in names_by_id.items()),
        (None, None, None),
    ]
    docs_df = input_df = frame(spark, rows, DOCUMENTS_SCHEMA)
    expected_remaining = set(injected_docs)
    for name, stage in corpus_pipeline.PIPELINE_STAGES[:-1]:
        docs_df, _ = materialize(stage(spark, docs_df, sample_dir), name)
        expected_remaining.remove(name)
        assert {
            names_by_id[n]
            for (n,) in collect_sorted_rows(docs_df, "doc_id")
            if n in names_by_id
        } == expected_remaining
        assert docs_df.columns == input_df.columns
    assert docs_df.count() > 0.7 * len(corpus)


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("toxicity", [None, -5, -4, -3, -2, -1, -1]),
        ("language_id", [None, -5, -2, -1, -1]),
        ("near_dedup", [None, -5, -4, -3, -2]),
        ("decontamination", [None, -5, -4, -3, -2, -1, -1]),
        ("mixing", [None, -5, -2, -1, -1]),
    ],
)
def test_each_stage_handles_edge_case_rows(spark, sample_dir, name, kept):
    rows = [
        (-1, "a b", "en"),
        (-1, "a b", "en"),
        (-2, "a b", None),
        (None, "a b", None),
    ]
    rows += [(-3, None, "en"), (-4, "", None), (-5, "word " * 500_000, "en")]
    result_df = dict(corpus_pipeline.PIPELINE_STAGES)[name](
        spark, frame(spark, rows, DOCUMENTS_SCHEMA), sample_dir
    )
    assert collect_sorted_rows(result_df.select("doc_id", "row", "rate")) == [
        (doc_id, "extra", "extra") for doc_id in kept
    ]


def test_pipeline_runs_on_empty_tables(spark, sample_dir, tmp_path):
    for table in ("documents", "labels", "benchmark"):
        pq.write_table(
            read_landing_table(sample_dir, table)[:0],
            Path(tmp_path, f"{table}.parquet"),
        )
    result_df = corpus_pipeline.run_pipeline(spark, str(tmp_path))
    assert (result_df.columns, result_df.count()) == (
        ["doc_id", "text", "lang", "source", "n_chars", "copy_no"],
        0,
    )
