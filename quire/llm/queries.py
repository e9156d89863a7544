"""One job per corpus operator: each reads the tables of one folder and returns its result."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from . import (bpe, decontaminate, licenses, line_dedup, neighbours, quality, secrets, simhash, substrings,
               token_counts, toxicity)


def _read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def dedup_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """``documents`` without boilerplate lines, and how many lines each lost."""
    return line_dedup.drop_recurring_lines(_read(spark, data_dir, "documents"), count_col="n_lines_removed")


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: words inside benchmark windows and a digest of the items found."""
    docs = _read(spark, data_dir, "documents").select("doc_id", "text")
    marked = decontaminate.mark(docs, _read(spark, data_dir, "benchmark"))
    hit = F.size("hit").cast("bigint")
    return marked.select("row.doc_id", F.col("n_words").cast("bigint").alias("n_words"), hit.alias("n_hit"),
                         F.size("items").cast("bigint").alias("n_items"),
                         F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (hit > 0).alias("contaminated"))


def link_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its SimHash fingerprint and the smallest id among its near-duplicates."""
    linked = simhash.near_duplicates(_read(spark, data_dir, "documents"))
    return linked.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: a toxicity score.  A fifth of the ids, by checksum, is held out from
    learning."""
    docs = _read(spark, data_dir, "documents").select("doc_id", "text")
    labels = _read(spark, data_dir, "labels").select("doc_id", "toxic").where(~_held_out())
    scored = toxicity.score(docs, toxicity.fit(docs, labels)).select("row.doc_id", "score", "passages")
    return scored.select("doc_id", F.coalesce(_held_out(), F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"), "passages")


def _is(name: str) -> Callable[[Column], Column]:
    return lambda kind: kind == name


def _held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: digests of its token ids and of the text decoded from them."""
    path = _tokenizer("word_bpe_49k.json")
    encoded = bpe.encode(_read(spark, data_dir, "documents").select("doc_id", "text"), path)
    digested = encoded.select("doc_id", "token_ids", (F.octet_length("token_ids") / 4).cast("bigint").alias("n_tokens"),
                              F.sha2("token_ids", 256).alias("ids_sha256"))
    return bpe.decode(digested, path).select("doc_id", "n_tokens", "ids_sha256",
                                             F.sha2("decoded_text", 256).alias("decoded_sha256"))


def drop_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: how many words repeated passages cost it, and a digest of what is left."""
    left = substrings.remove_repeats(_read(spark, data_dir, "documents").select("doc_id", "text"))
    return left.select("row.doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def find_license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: the licences its notices declare, with their similarity to a template."""
    found = licenses.find_licenses(_read(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select("row.doc_id", F.size("licenses").cast("bigint").alias("n_licenses"), "licenses")


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: counts and a digest of direct credential matches, and all spans."""
    found = secrets.find_secrets(_read(spark, data_dir, "documents").select("doc_id", "text"))
    spans = F.transform(F.arrays_zip("kinds", "starts", "ends"), lambda s: F.struct(
        s["kinds"].alias("kind"), F.concat_ws(":", s["kinds"], s["starts"], s["ends"]).alias("span")))
    listed = found.select("row.doc_id", "kinds", spans.alias("s"))
    counts = [F.size(F.filter("kinds", _is(name))).cast("bigint").alias(f"n_{name}")
              for name in ("assign", "access", "hex")]
    direct = F.filter("s", lambda s: s["kind"].isin("assign", "access", "hex"))
    return listed.select("doc_id", *counts, F.sha2(F.array_join(F.transform(direct, lambda s: s["span"]), ","), 256).alias("base_sha256"),
                         F.array_join(F.transform("s", lambda s: s["span"]), ",").alias("spans"))


def count_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its size in bytes and tokens, and whether it exceeds 512 tokens."""
    counted = token_counts.count_tokens(_read(spark, data_dir, "documents").select("doc_id", "text"), _tokenizer("byte_bpe_50k.json"))
    return counted.select("row.doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > 512).alias("over_limit"))


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: word statistics, the fixed limits' verdict, and whether it is kept."""
    return quality.judge(_read(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance")


def find_nearest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest rows of ``embeddings`` for one row in 20."""
    return neighbours.nearest(_read(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)
