"""From raw documents to token ids: the stages of preparing a training corpus.

Each stage takes the documents that the one before it left, as ``docs``, and the
folder of the stored tables. Between stages the documents are written to shared
storage, so a lost executor costs one stage's tasks, not the run.

Stages keep all columns of the documents, whatever they are called. A null text counts
as an empty one and stays null until the last stage; a document is left out only
where its stage says so, and an empty table stays empty.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.bpe import TextCodec
from ledgerline.llm.decontamination import contaminated
from ledgerline.llm.jaccard_join import near_copies
from ledgerline.llm.lines import drop_shared_lines
from ledgerline.llm.quality import QualityModel
from ledgerline.llm.storage import corpus_table, stored


def keep_good_quality(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Leave out documents that the classifier rejects (a probability below one half).

    Null and empty texts are judged like others. Without labels nothing is rejected.
    """
    model = QualityModel(docs, corpus_table(spark, base, "labels"))
    return docs.where(model.score(F.col("text")) >= 0.5)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Take lines that three documents share out of all but one of them; no document goes.

    A text may become empty. ``n_chars``, if there is one, is counted anew.
    """
    # The operator adds counts whose names a column of the documents may have.
    own = {c: f"__own_{c}" for c in docs.columns if c in ("n_lines", "n_dropped")}
    kept = drop_shared_lines(docs.withColumnsRenamed(own)).drop("n_lines", "n_dropped").withColumnsRenamed({new: c for c, new in own.items()})
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return kept.select(*[f"`{c}`" for c in docs.columns])


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Of documents linked by 80 % common five-word shingles, keep the one with the smallest id.

    Documents without words, empty and null ones too, are linked with nothing and all stay.
    """
    groups = near_copies(docs)
    kept = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("__kept")).distinct()
    # Rows that repeat an id with its text are copies too.
    return docs.join(kept, F.col("doc_id").eqNullSafe(F.col("__kept")), "left_semi").dropDuplicates(["doc_id", "text"])


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Leave out documents that contain an item of the benchmark; empty and null texts contain none."""
    leaks = contaminated(docs, corpus_table(spark, base, "benchmark")).select(F.col("doc_id").alias("__leak")).distinct()
    return docs.join(leaks, F.col("doc_id").eqNullSafe(F.col("__leak")), "left_anti")


def encode_tokens(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Add ``token_ids`` (packed 32-bit integers) and ``n_tokens``; ``text`` is what the ids decode to.

    Columns of those two names are replaced. A null text becomes an empty one, without ids.
    """
    codec = TextCodec(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    coded = docs.withColumn("__coded", codec.round_trip(F.col("text")))
    ids = F.col("__coded.ids")
    new = {"text": F.col("__coded.decoded"), "token_ids": ids, "n_tokens": (F.octet_length(ids) / 4).cast("long")}
    return coded.withColumns(new).drop("__coded")


STAGES = [
    ("quality", keep_good_quality),
    ("lines", drop_repeated_lines),
    ("near_copies", keep_one_of_near_copies),
    ("benchmark", drop_benchmark_leaks),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """All stages over the stored documents; returns the last one's rows."""
    docs = corpus_table(spark, base, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base), f"corpus-{name}")
    return docs
