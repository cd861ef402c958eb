"""From raw documents to token files: rules, near-duplicates, benchmark text, source mix, tokens.

Every stage is a function of ``(spark, docs, data_dir)``. It works on all rows
the stage before it kept and returns the columns of ``docs``; the last one
describes the documents in the token files. :func:`run` writes each result as a
table in the shared folder and reads it again, so a lost executor never costs
more than its own tasks of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import decontaminate, ngram_join, quality_rules, source_mix, token_files
from tessera.llm.repeated_keys import keep_rows, row_key
from tessera.sources.landing import read_table
from tessera.sources.tables import Workspace


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that the quality rules reject."""
    return keep_rows(docs, quality_rules.judge_documents(docs, Workspace(spark)).filter("kept"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document, the one with the smallest id, of every group of near-duplicates.

    Of rows equal in id and text, one stays.
    """
    groups = ngram_join.similar_documents(docs, Workspace(spark))
    return keep_rows(docs, groups.filter("row_key = first_key"), once=True)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that hold a passage of the benchmark."""
    # Other columns get names of their own meanwhile, so that none is taken for a result of the search.
    aside = {name: f"_doc_{name}" for name in docs.columns if name not in ("doc_id", "text")}
    found = decontaminate.find_benchmark_text(docs.withColumnsRenamed(aside), read_table(spark, data_dir, "benchmark"))
    kept = found.filter(F.size("hits") == 0).select(*[aside.get(name, name) for name in docs.columns])
    return kept.withColumnsRenamed({renamed: name for name, renamed in aside.items()})


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeats or leaves out whole documents so that the sources have their target weights."""
    copies = source_mix.mix_sources(docs, Workspace(spark)).filter("copies > 0")
    copies = copies.select(F.col("row_key").alias("_mixed_key"), F.col("copies").alias("_copies"))
    mixed = docs.withColumn("_key", row_key()).join(copies.dropDuplicates(["_mixed_key"]), F.col("_key") == F.col("_mixed_key"))
    repeated = mixed.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
    return repeated.select(*docs.columns)


def write_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Writes the token files of the final corpus and describes each document in them."""
    return token_files.corpus_token_files(docs)


STAGES = [
    ("quality_rules", drop_low_quality),
    ("ngram_join", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_text),
    ("source_mix", mix_sources),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs all stages over the table ``documents`` of ``data_dir``."""
    workspace = Workspace(spark)
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = workspace.path("corpus", name)
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
