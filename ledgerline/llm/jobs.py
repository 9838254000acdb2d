"""Corpus jobs: each applies one operator of this package to a whole stored table.

Every job takes ``(spark, base)``, where ``base`` holds ``documents.parquet`` and
the other corpus tables, and returns one row per document or page.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.bpe import TextCodec
from ledgerline.llm.class_model import ClassModel
from ledgerline.llm.decontamination import contaminated
from ledgerline.llm.html_text import extract_main_text
from ledgerline.llm.jaccard_join import near_copies
from ledgerline.llm.lines import drop_shared_lines
from ledgerline.llm.language import LanguageModel
from ledgerline.llm.quality import QualityModel
from ledgerline.llm.repeats import drop_repeated_passages
from ledgerline.llm.resampling import draw_like_target
from ledgerline.llm.sharding import shuffle_into_shards
from ledgerline.llm.storage import corpus_table


def shard_documents(spark: SparkSession, base: str, shards: int = 40, seed: int = 1) -> DataFrame:
    """Deal all documents into shards of equal row counts, in a reproducible random order.

    ``law`` says what the shards keep equal: their ``rows``.
    """
    text = F.coalesce("text", F.lit(""))
    rows = corpus_table(spark, base, "documents").select("doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return shuffle_into_shards(rows, shards, seed).select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """The article of every web page, without menus, notices and other text around it."""
    pages = corpus_table(spark, base, "pages").select("page_id", "url", extract_main_text("html").alias("text"))
    return pages.withColumn("n_chars", F.char_length("text").cast("long"))


def near_copy_groups(spark: SparkSession, base: str) -> DataFrame:
    """Groups of documents that share 90 % of their three-word shingles with another of the group."""
    return near_copies(corpus_table(spark, base, "documents"), words=3, percent=90)


def language_scores(spark: SparkSession, base: str) -> DataFrame:
    """How likely every document is under a class model learned from nine tenths of them."""
    docs = corpus_table(spark, base, "documents").select("doc_id", "text")
    docs = docs.withColumn("held_out", F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 10 == 0, F.lit(False)))
    model = ClassModel(docs.where(~F.col("held_out")))
    columns = ("doc_id", "held_out", "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")
    return model.score(docs).select(*columns)


def quality_scores(spark: SparkSession, base: str) -> DataFrame:
    """The quality of every document; a third of the documents is held out, labels and all."""
    docs = corpus_table(spark, base, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = QualityModel(docs, corpus_table(spark, base, "labels").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), model.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def benchmark_leaks(spark: SparkSession, base: str) -> DataFrame:
    """Documents that contain a benchmark item, with the item."""
    return contaminated(corpus_table(spark, base, "documents"), corpus_table(spark, base, "benchmark"))


def repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """What is left of each document without passages of 400 bytes that occur more than once."""
    cut = drop_repeated_passages(corpus_table(spark, base, "documents").select("doc_id", "text"))
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return cut.select("doc_id", size.alias("n_bytes"), "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def shared_lines(spark: SparkSession, base: str) -> DataFrame:
    """What is left of each document once lines found in three documents or more stay in one only."""
    kept = drop_shared_lines(corpus_table(spark, base, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("kept_sha256"))


def token_digests(spark: SparkSession, base: str, tokenizer_file: str | None = None) -> DataFrame:
    """Encode every document and decode it again: token counts, and digests of ids and text.

    ``tokenizer_file`` defaults to ``byte_bpe_50k.json`` in the folder that the
    environment variable TOKENIZER_DIR names.
    """
    codec = TextCodec(spark, tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    coded = corpus_table(spark, base, "documents").select("doc_id", codec.round_trip(F.col("text")).alias("coded"))
    return coded.select("doc_id", "coded.ids", "coded.decoded").select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """The language of every document, learned from three quarters of them; narrow leads count too."""
    docs = corpus_table(spark, base, "documents").select("doc_id", "text", "lang")
    docs = docs.withColumn("held_out", F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False)))
    model = LanguageModel(docs.where(~F.col("held_out")))
    found = docs.select("doc_id", "held_out", model.identify(F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def benchmark_like_documents(spark: SparkSession, base: str) -> DataFrame:
    """Draw a tenth of the documents, those worded like the benchmark's items being likelier."""
    docs = corpus_table(spark, base, "documents").select("doc_id", "text")
    drawn = draw_like_target(docs, corpus_table(spark, base, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")
