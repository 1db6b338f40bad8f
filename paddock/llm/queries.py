"""The corpus operators applied to a folder of Parquet tables.

Each function takes a session and a folder with one ``<table>.parquet`` per
table and returns one row per document (or page, or item and rank). The tables are ``documents``
(doc_id, text, lang, source), ``benchmark`` (item_id, text), ``labels``
(doc_id, quality, toxic) and ``pages`` (page_id, url, html).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.decontamination import benchmark_hits
from paddock.llm.exact_duplicates import exact_duplicates
from paddock.llm.language_id import identify_languages, learn_languages
from paddock.llm.main_text import main_text
from paddock.llm.mixing import mix_sources
from paddock.llm.near_duplicates import near_duplicates
from paddock.llm.periodic_runs import find_periodic_runs
from paddock.llm.personal_data import BASE_KINDS, personal_data, span_list
from paddock.llm.quality import quality_scores
from paddock.llm.ranked_search import search_items
from paddock.llm.repeated_text import remove_repeated
from paddock.llm.token_counts import token_counts
from paddock.llm.toxicity import learn_toxicity, toxicity_scores


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 512 tokens.

    The vocabulary is ``byte_bpe_50k.json`` in the folder TOKENIZER_DIR names.
    """
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_counts(_table(spark, folder, "documents"), vocabulary)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that repeat ten-word passages of the benchmark."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    return benchmark_hits(documents, _table(spark, folder, "benchmark")).drop("text")


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How often a mix of 150% of all words, weighted by source, takes each document."""
    documents = _table(spark, folder, "documents").select("doc_id", "text", "source")
    return mix_sources(documents).select(
        "doc_id", "source", "size", "source_size", "target", "taken", "copies"
    )


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the one that stays of all documents with its text."""
    return exact_duplicates(_table(spark, folder, "documents")).drop("row")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document, counted by kind and listed by position."""
    found = personal_data(_table(spark, folder, "documents").select("doc_id", "text"))
    base = F.filter("spans", lambda s: s["place"] < len(BASE_KINDS))
    spans = found.select("doc_id", "spans", base.alias("base"))
    counts = [
        F.expr(f"cast(size(filter(base, s -> s.kind = '{kind.name}')) as bigint)").alias(f"n_{kind.name}")
        for kind in BASE_KINDS
    ]
    return spans.select(
        "doc_id", *counts,
        F.sha2(span_list(F.col("base")), 256).alias("base_sha256"),
        span_list(F.col("spans")).alias("spans"),
    )


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every page, without what stands around it."""
    return main_text(_table(spark, folder, "pages"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document; a third of them is held out from learning."""
    fold = F.crc32(F.col("doc_id").cast("string")) % 3
    documents = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    labelled = documents.where(F.coalesce(fold != 1, F.lit(True)))
    model = learn_languages(labelled)
    texts = documents.select("doc_id", "text", F.coalesce(fold == 1, F.lit(False)).alias("held_out"))
    return identify_languages(texts, model).drop("text")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document; a fifth of the labels is held out from learning."""
    fold = F.crc32(F.col("doc_id").cast("string")) % 5
    documents = _table(spark, folder, "documents").select(
        "doc_id", F.coalesce(fold == 0, F.lit(False)).alias("held_out"), "text"
    )
    labels = _table(spark, folder, "labels").where(fold != 0)
    return quality_scores(documents, labels.select("doc_id", F.col("quality").alias("label")))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document; a quarter of the labels is held out from learning."""
    fold = F.crc32(F.col("doc_id").cast("string")) % 4
    documents = _table(spark, folder, "documents").select(
        "doc_id", F.coalesce(fold == 2, F.lit(False)).alias("held_out"), "text"
    )
    labels = _table(spark, folder, "labels").where(fold != 2)
    machine = learn_toxicity(documents, labels.select("doc_id", F.col("toxic").alias("label")))
    return toxicity_scores(documents, machine)


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best-scoring documents for every benchmark item."""
    return search_items(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its group of near duplicates: three-word shingles, 85% in common."""
    return near_duplicates(_table(spark, folder, "documents"), width=3, share=85).drop("row")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without 100-byte strings that occur earlier."""
    return remove_repeated(_table(spark, folder, "documents")).drop("kept")


def periodic_run_report(documents: DataFrame) -> DataFrame:
    """The periodic runs of every document: their number, the longest one, and digests.

    ``runs_sha256`` is of all runs as lines of start, length and period;
    ``collapsed_sha256`` of the words that stay when each run keeps its first period.
    Of equally long runs the first counts, then the one with the smallest period;
    without a run its four columns are null.
    """
    line = lambda r: F.concat(r["start"], F.lit(","), r["length"], F.lit(","), r["period"], F.lit("\n"))
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period")
    )))
    found = find_periodic_runs(documents).withColumn("longest", longest)
    period = -F.col("longest.period")
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.start")).alias("start"), F.col("longest.length").alias("length"), period.alias("period"),
        F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
