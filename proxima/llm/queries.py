"""Corpus queries over a folder with the tables documents, benchmark, pages and labels."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from proxima import storage
from proxima.llm.decontamination import benchmark_matches
from proxima.llm.divergence import audit_sources
from proxima.llm.fingerprints import as_text, compare_edits, n_shingles, resemblance
from proxima.llm.mixing import mix_sources
from proxima.llm.ngram_join import near_duplicate_groups
from proxima.llm.quality import judge
from proxima.llm.sharding import shard_documents
from proxima.llm.substring_dedup import remove_repeated_strings
from proxima.llm.token_alignment import Tokenizers, align_tokenizers
from proxima.llm.token_files import read_tokens, write_tokens
from proxima.llm.toxicity import score_toxicity
from proxima.llm.web_archive import read_archives, write_archives
from proxima.llm.window_dedup import remove_repeated_passages
from proxima.llm.work import documents


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, n_words, n_removed, kept_sha256) after removing passages of 50 words or more that a
    document with a smaller doc_id holds."""
    found = remove_repeated_passages(documents(spark, folder), 50)
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def repeated_string_removal(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept_sha256) after removing every byte of a string of
    400 bytes that occurs more than once."""
    found = remove_repeated_strings(documents(spark, folder), 400)
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, n_shingles, component_id): documents linked when their sets of 3-word shingles are
    90 % similar or more."""
    return near_duplicate_groups(documents(spark, folder), 3, 90)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, n_bytes, shard) with at most 16 MB of text in a shard."""
    return shard_documents(documents(spark, folder), 16 << 20)


def token_files(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) read back from token files of all documents.
    tokenizer_dir defaults to the environment variable TOKENIZER_DIR."""
    path = storage.new_run_dir(spark, "tokens")
    write_tokens(documents(spark, folder), path, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """(page_id, payload_bytes, payload_digest, record_type, refers_to) read back from archives of
    all pages."""
    pages = spark.read.parquet(f"{folder.rstrip('/')}/pages.parquet")
    found = read_archives(write_archives(pages, storage.new_run_dir(spark, "archives")))
    return found.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, item_id, matched_percent, same_values) of documents that hold a benchmark question,
    as it is or with other numbers, names and units."""
    return benchmark_matches(documents(spark, folder), spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, distance,
    kept) of every document."""
    return judge(documents(spark, folder)).drop("text_hash")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, source, lang, topic, n_tokens, probability, sampled) of every document."""
    found = mix_sources(documents(spark, folder))
    return found.select("doc_id", "source", "lang", "topic", "n_tokens", "probability", "sampled")


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, held_out, score, predicted, evidence) of every document. Labels are learned only where
    crc32(doc_id) mod 3 is not 1; the other documents are held out."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    labels = spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet").where(~held_out)
    found = score_toxicity(documents(spark, folder), labels.select("doc_id", F.col("toxic").alias("label")))
    return found.select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"), "evidence"
    )


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """(lang, source, part, item, value, rank): how far each source's words are from those of the other
    sources of its language, and the 50 terms that it uses most above the language."""
    return audit_sources(documents(spark, folder), 30, 50)


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited, near_next, n_shingles)
    of every document and of the same text with its last quarter taken from the next document."""
    own, edited, after = F.col("sketch"), F.col("edited_sketch"), F.col("next_sketch")
    return compare_edits(documents(spark, folder)).select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), as_text(own).alias("fingerprint"),
        as_text(edited).alias("edited_fingerprint"), resemblance(own, edited).alias("near_edited"),
        resemblance(own, after).alias("near_next"), n_shingles(own).alias("n_shingles"),
    )


def token_alignment(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """(doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256) of every document, encoded by
    a byte-level and a piece tokenizer. tokenizer_dir defaults to the environment variable TOKENIZER_DIR."""
    file = lambda name: os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)
    found = align_tokenizers(documents(spark, folder), Tokenizers.read(file("byte_bpe_50k.json"), file("piece_bpe_32k.model")))
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", digest.alias("groups_sha256"))
