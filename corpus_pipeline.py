"""From raw documents to token files: quality rules, near duplicates, benchmark leaks, source mixing
and token output.

Each stage takes what the one before it kept, written as Parquet and read again, so a stage that
fails can be repeated from its input.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from proxima import storage
from proxima.llm.decontamination import benchmark_matches
from proxima.llm.mixing import mix_sources
from proxima.llm.ngram_join import near_duplicate_groups
from proxima.llm.quality import judge
from proxima.llm.token_files import read_tokens, write_tokens
from proxima.llm.work import documents, noted, numbered, remove, stored


_left: list[str] = []


def _stage(function: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """A stage that first removes what the one before it stored for its own use. Its result must therefore
    be written before another stage begins."""

    @wraps(function)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        remove(spark, _left)
        with noted() as folders:
            found = function(spark, docs, sf_dir)
        _left[:] = folders
        return found

    return run_stage


@_stage
def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the base rules and are no outliers of their language and source."""
    rejected = stored(judge(docs).where(~F.col("kept")).select("doc_id", "text_hash").distinct(), "rejected")
    same = docs["doc_id"].eqNullSafe(rejected["doc_id"]) & (F.xxhash64(docs["text"]) == rejected["text_hash"])
    return docs.join(rejected, same, "left_anti")


@_stage
def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group linked by 80 % similar sets of five-word shingles, the one with the
    smallest doc_id. Documents without words are no duplicates."""
    rows, number = numbered(docs)
    groups = near_duplicate_groups(rows.select(F.col(number).alias("doc_id"), "text"), 5, 80)
    members = groups.select(F.col("doc_id").alias(number), "component_id").join(rows.select(number, "doc_id"), number)
    first = members.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", number)).alias("first"))
    return rows.join(stored(first.select(f"first.{number}"), "firsts"), number, "left_semi").select(*docs.columns)


@_stage
def benchmark_decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark question."""
    benchmark = spark.read.parquet(f"{sf_dir.rstrip('/')}/benchmark.parquet")
    rows, number = numbered(docs)
    leaks = benchmark_matches(rows.select(F.col(number).alias("doc_id"), "text"), benchmark).select(F.col("doc_id").alias(number))
    return rows.join(stored(leaks.distinct(), "leaks"), number, "left_anti").select(*docs.columns)


@_stage
def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """A sample with nine tenths of the tokens, nearer to even shares of sources, languages and topics."""
    return mix_sources(docs, share=0.9).where("sampled").select(*docs.columns)


@_stage
def token_output(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """(doc_id, start, n_tokens) of each document in the token files."""
    path = storage.new_run_dir(spark, "tokens")
    write_tokens(docs, path, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return read_tokens(spark, path).select("doc_id", "start", "n_tokens")


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", benchmark_decontamination),
    ("source mixing", source_mixing),
    ("token output", token_output),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
