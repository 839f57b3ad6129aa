"""Corpus jobs over a data folder: each reads whole tables and returns a DataFrame."""

from __future__ import annotations

import os
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rankwise.llm import (byte_network, byte_pairs, credentials, language, lexical_search, mixing, pieces,
                          quality_rules, samples, token_alignment, token_files, toxicity, vector_search)
from rankwise.llm import near_duplicates as near
from rankwise.session import reliable_checkpoint, run_path


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's near-duplicate group and whether it represents the group."""
    return near.near_duplicates(_documents(spark, data_dir))


def training_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a training run takes, and when, in training order."""
    sized = reliable_checkpoint(_documents(spark, data_dir).select(
        "doc_id", "source", mixing.word_count("text").alias("size")))
    return mixing.in_training_order(mixing.mix(sized)).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "positions")


def token_file_digest(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode all documents into token files, read them back and digest each document's ids."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    folder = run_path(spark, "tokens")
    index = token_files.write_token_files(_documents(spark, data_dir), folder, partial(token_files.word_tokenizer, path),
                                          end_id=1)
    rows = token_files.read_token_files(token_files.with_starts(index), folder)
    return rows.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"), "file", "offset")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's secrets: counts of the fixed kinds, a digest of them, and all spans."""
    found = credentials.find_secrets(_documents(spark, data_dir))

    def count(kind: int) -> Column:  # a second parameter of the lambda would get the span's position
        return F.size(F.filter("base", lambda s: s.kind == kind)).cast("long")

    counts = [count(k).alias(f"n_{name}") for k, name in enumerate(credentials.KINDS[:credentials.BASE])]
    owned = F.size(F.filter("spans", credentials.owner_specific)).cast("long")
    return found.select("doc_id", *counts, F.sha2(credentials.span_list(F.col("base")), 256).alias("base_sha256"),
                        credentials.span_list(F.col("spans")).alias("spans"), owned.alias("n_owner_specific"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, learning from three of four hashed folds."""
    docs = _documents(spark, data_dir)
    held_out = samples.remainder("doc_id", 4) == 2
    model = language.learn_languages(docs.where(~held_out))
    return language.identify_languages(docs, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "spans")


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality counts and whether the rules of its language and source keep it."""
    return quality_rules.apply_quality_rules(_documents(spark, data_dir)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def _verdicts(scored: DataFrame, threshold: float) -> DataFrame:
    return scored.select("doc_id", (samples.remainder("doc_id", 5) == 0).alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality by a byte-level network, learned from four of five hashed folds."""
    docs, labels = _documents(spark, data_dir), spark.read.parquet(f"{data_dir}/labels.parquet")
    known = samples.labelled_texts(docs, labels, "quality", byte_network.SAMPLE_DOCS, folds=5)
    return _verdicts(byte_network.score_quality(docs, byte_network.learn_quality(known)), 0.3)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity, learned from four of five hashed folds."""
    docs, labels = _documents(spark, data_dir), spark.read.parquet(f"{data_dir}/labels.parquet")
    known = samples.labelled_texts(docs, labels, "toxic", toxicity.SAMPLE_DOCS, folds=5)
    return _verdicts(toxicity.score_toxicity(docs, toxicity.learn_toxicity(known)), 0.5)


def piece_segmentations(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The best SentencePiece segmentations of every document, and a check that they spell its text."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = _documents(spark, data_dir).select("doc_id", "text", F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"))
    encoded = pieces.encode_pieces(docs, path).drop("text")
    return pieces.decode_pieces(encoded, path).select(
        "doc_id", F.size("piece_ids").cast("long").alias("n_pieces"), "piece_ids", "piece_others",
        (F.crc32("decoded") == F.col("text_crc32")).alias("round_trip"))


def byte_pair_digest(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document by byte pairs, decode its ids again, and digest both."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoded = byte_pairs.encode_bytes(_documents(spark, data_dir).select("doc_id", "text"), path).drop("text")
    ids = F.array_join(F.col("byte_ids").cast("array<string>"), ",")
    return byte_pairs.decode_bytes(encoded, path).select(
        "doc_id", F.size("byte_ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def token_alignment_digest(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Align two tokenizers' tokens in every document and rate the links by how many documents share them."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    paths = os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")
    docs = _documents(spark, data_dir).select("doc_id", "text")
    digest = F.when(F.col("token_groups") == "", "").otherwise(F.sha2("token_groups", 256))
    aligned = token_alignment.align_tokens(docs, *paths).withColumn("groups_sha256", digest)
    return token_alignment.rate_links(aligned.drop("text", "token_groups"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best inner products of every fiftieth embedding with all others."""
    rows = spark.read.parquet(f"{data_dir}/embeddings.parquet").select(
        "vec_id", vector_search.whole_steps("embedding").alias("vector"))
    return vector_search.top_products(rows, F.col("vec_id") % 50 == 0)


def lexical_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifty documents that match each benchmark item best by their words."""
    items = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return lexical_search.search_documents(_documents(spark, data_dir), items, k=50)
