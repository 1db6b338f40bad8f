"""From raw documents to a training mix, in five stages.

Every stage takes a session, the documents that the stage before has kept and
the folder of tables, and returns the documents it keeps with all their columns.
The last one returns the mix: a row for each copy of a document, numbered in
``copy`` (``copy_`` if the documents have a column of that name).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.decontamination import benchmark_hits
from paddock.llm.exact_duplicates import exact_duplicates
from paddock.llm.language_id import UNKNOWN, identify_languages, learn_languages
from paddock.llm.mixing import mix_sources
from paddock.llm.near_duplicates import near_duplicates
from paddock.llm.selection import free_name, keep_rows, packed, unpacked
from paddock.sources.storage import new_folder


def with_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents written in some language; those without a letter go.

    If no document is labelled, there is no language to tell and letters decide alone.
    """
    model = learn_languages(docs.select("doc_id", "text", "lang"))
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = identify_languages(packed(docs, "doc_id", "text"), model)
    return found.where(F.col("lang_pred") != UNKNOWN).select(unpacked(docs))


def without_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group with equal texts."""
    return keep_rows(docs, exact_duplicates(docs).where("kept"))


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates: five-word shingles, 80% in common."""
    return keep_rows(docs, near_duplicates(docs, width=5, share=80).where("kept"))


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that repeat no passage of the benchmark."""
    benchmark = spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet")
    found = benchmark_hits(packed(docs, "doc_id", "text"), benchmark)
    return found.where("not contaminated").select(unpacked(docs))


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The mix of sources, with a row for each copy that it takes of a document."""
    taken = mix_sources(packed(docs, "doc_id", "text", "source")).where("copies > 0")
    number = F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies")))
    return taken.select(*unpacked(docs), number.alias(free_name(docs, "copy")))


STAGES = [
    ("language id", with_language),
    ("exact duplicates", without_copies),
    ("near duplicates", without_near_copies),
    ("benchmark decontamination", without_benchmark),
    ("source mixing", mixed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a folder; each result is written and read again."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        path = new_folder(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
