"""Corpus jobs over the stored tables, each ``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tempora.llm import decontamination, licenses, manifest, mixing, near_duplicates, ngram_model, quality, quality_rules
from tempora.llm import repeated_passages, sharding, spelling, token_counts

KEEP_SCORE = 0.3
CONTEXT_TOKENS = 4096


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def _held_out(parts: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == 0


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality with a classifier fitted to the labelled four fifths."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    model = quality.train_quality(docs, labels.where(~_held_out(5)))
    return quality.score_quality(docs.select("doc_id", "text"), model).select(
        "doc_id",
        _held_out(5).alias("held_out"),
        "score",
        (F.col("score") >= KEEP_SCORE).cast("int").alias("predicted"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document benchmark items cover, and which items those are."""
    found = decontamination.find_items(
        _table(spark, data_dir, "documents").select("doc_id", "text"), _table(spark, data_dir, "benchmark")
    )
    return found.select(
        "doc_id",
        "overlap.n_words",
        "overlap.n_hit",
        F.size("overlap.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("overlap.items", ","), 256).alias("items_sha256"),
        (F.col("overlap.n_hit") > 0).alias("contaminated"),
    )


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds the context length.

    ``tokenizer_dir`` holds ``piece_bpe_32k.model``; it defaults to the
    environment variable TOKENIZER_DIR.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    count = token_counts.token_count(token_counts.load_pieces(path))
    counted = _table(spark, data_dir, "documents").select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), count.alias("n_tokens")
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The slot at which each document's block is due when sources mix at their target weights."""
    return mixing.mix_sources(_table(spark, data_dir, "documents").select("doc_id", "source"))


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of every document and the verdict of the calibrated quality rules."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    return quality_rules.apply_rules(docs, labels)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of each document, with no shard over 64 MiB of text."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return sharding.assign_shards(docs.withColumn("n_bytes", F.coalesce(F.octet_length("text"), F.lit(0)))).drop("text")


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose five-word shingles overlap by at least 85 percent."""
    return near_duplicates.near_duplicates(_table(spark, data_dir, "documents"), percent=85)


def repeated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document that repeat 50-word passages of documents with lower ids."""
    return repeated_passages.repeated_passages(_table(spark, data_dir, "documents").select("doc_id", "text"))[0]


def text_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document under a language model of nine tenths of them."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", _held_out(10).alias("held_out"))
    return ngram_model.score_texts(docs, "held_out")


def verify_copies(docs: DataFrame) -> DataFrame:
    """Check a received copy of each document's text against the manifest of the originals.

    ``docs`` has the columns of ``documents`` and ``received``, the text as it
    arrived. A row is ``verified`` if its copy leads to the manifest's root.
    """
    fields = ["doc_id", "source", "lang", "n_chars"]
    rows = docs.select(
        "doc_id", "source", manifest.record_digest(*fields, "text").alias("leaf"), manifest.record_digest(*fields, "received").alias("copy")
    )
    proved = manifest.prove(rows, "source", "doc_id", "leaf")
    proved = proved.withColumns({"proof_sha256": manifest.proof_digest("proof"), "folded_root": manifest.fold("copy", "proof")})
    return proved.select(
        "doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", (F.col("folded_root") == F.col("root")).alias("verified")
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases in each document, and the licenses that these and longer notices name."""
    found = licenses.find_licenses(_table(spark, data_dir, "documents").select("doc_id", "text"))
    phrases = F.filter("found", lambda f: f["phrase"])

    def labels(places: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(places["label"])), ",")

    return found.select(
        "doc_id",
        licenses.word_count("text").alias("n_words"),
        F.size(phrases).cast("long").alias("n_base"),
        F.array_min(phrases["first"]).alias("first_word"),
        F.array_max(phrases["first"]).alias("last_word"),
        labels(phrases).alias("base_labels"),
        labels(F.col("found")).alias("labels"),
        F.coalesce(F.array_max(F.col("found.similarity")), F.lit(0.0)).alias("score"),
    )


def word_forms(docs: DataFrame) -> DataFrame:
    """Words of five letters or more that occur three times or more in ``docs``, each with its usual spelling."""
    return spelling.group_spellings(spelling.count_words(docs))
