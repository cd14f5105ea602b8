"""Jobs that apply the operators to whole tables: each takes (spark, data_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinreg.llm import benchmark_overlap, collocations, conversation_prefixes, embedding_links, html_text, language, length_batches, quality, rules, shingle_join, source_mix, token_counts, toxicity
from clinreg.llm.sampling import bucket_of
from clinreg.session import ensure_checkpoint_dir


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from four fifths of the labelled ones."""
    docs = read(spark, data_dir, "documents").withColumn("held_out", bucket_of("doc_id", 5) == 0)
    model = language.fit(docs.where(~F.col("held_out")))
    return language.identify(docs, model).select("doc_id", "held_out", "lang_pred", "score", "ambiguous")


def document_token_counts(spark: SparkSession, data_dir: str, vocabulary_dir: str | None = None, limit: int = 512) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more than `limit` tokens.

    The vocabulary's folder defaults to the environment variable TOKENIZER_DIR.
    """
    folder = vocabulary_dir or os.environ["TOKENIZER_DIR"]
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    counted = token_counts.count_tokens(docs, os.path.join(folder, "byte_bpe_50k.json"))
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return counted.select("doc_id", size.alias("n_bytes"), "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from two thirds of the labels."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    labels = read(spark, data_dir, "labels").where(bucket_of("doc_id", 3) != 1)
    scored = quality.score(docs, quality.fit(docs, labels))
    return scored.select("doc_id", (bucket_of("doc_id", 3) == 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from four fifths of the labels."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    labels = read(spark, data_dir, "labels").where(bucket_of("doc_id", 5) != 0)
    scored = toxicity.score(docs, toxicity.fit(docs, labels))
    return scored.select("doc_id", (bucket_of("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page and its length in code points."""
    found = html_text.extract(read(spark, data_dir, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def document_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of every document and whether the quality rules keep it."""
    ensure_checkpoint_dir(spark)
    docs = read(spark, data_dir, "documents").select("doc_id", "text", "lang", "source")
    stats = rules.statistics(docs).select("doc_id", "_stats").checkpoint()
    judged = rules.judge(stats, rules.fit(stats))
    return judged.select("doc_id", *(f"_stats.{c}" for c in (*rules.BASE, "base_failed")), F.col("_kept").alias("kept"))


def source_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """The block, slot and place of every document in a mix of sources at target weights."""
    docs = read(spark, data_dir, "documents").select("doc_id", "source")
    return source_mix.interleave(docs).select("doc_id", "source", *(F.col(f"_{c}").alias(c) for c in ("block", "slot", "place")))


def document_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document cut, padded and packed into batches of similar length."""
    return length_batches.pack(read(spark, data_dir, "documents").select("doc_id", "text"))


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups among all embeddings with the same label."""
    ensure_checkpoint_dir(spark)
    return embedding_links.near_duplicates(read(spark, data_dir, "embeddings"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    ensure_checkpoint_dir(spark)
    return shingle_join.similar_groups(read(spark, data_dir, "documents"), words=3, percent=90)


def word_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest collocations of each language."""
    ensure_checkpoint_dir(spark)
    return collocations.mine(read(spark, data_dir, "documents"))


def conversation_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shared prefixes of all rebuilt conversations and the words that sharing them saves."""
    ensure_checkpoint_dir(spark)
    return conversation_prefixes.prefix_tree(read(spark, data_dir, "conversations"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document lies inside passages of ten words from the benchmark."""
    ensure_checkpoint_dir(spark)
    found = benchmark_overlap.contained(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
    named = F.sha2(F.array_join("items", ",").cast("binary"), 256)
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), named.alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
