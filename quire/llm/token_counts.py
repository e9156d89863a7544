"""Token counts of texts, with a cache of counts by content and tokenizer version.

Only texts whose digest the cache lacks are encoded, each distinct text once; their counts are
appended to the cache.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import map_texts, packed, shared_dir, staged

# White space in the sense of Unicode, as the vocabulary's splitter has it.
OTHER_SPACES = (0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)
SPACE = "\t-\r \x85\xa0" + "".join(map(chr, OTHER_SPACES))
# Tokens never span these pieces: words with one space before them, and other white space.
PIECE = re.compile(f" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
MEMO_PIECES = 300_000


def _counter(spec: str) -> Callable[[list[str]], list[tuple[int]]]:
    """A function from texts to their numbers of tokens under a byte-level BPE vocabulary."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the task has one core
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_str(spec)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
    memo: dict[str, int] = {}

    def count(texts: list[str]) -> list[int]:
        return [len(e.ids) for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def work(texts: list[str]) -> list[tuple[int]]:
        if len(memo) > MEMO_PIECES:
            memo.clear()
        split = [None if any(s in t for s in special) else PIECE.findall(t) for t in texts]
        new = list(set().union(*(p for p in split if p)).difference(memo))
        memo.update(zip(new, count(new)))
        return [(count([t])[0] if p is None else sum(map(memo.__getitem__, p)),) for t, p in zip(texts, split)]

    return work


def count_tokens(docs: DataFrame, tokenizer_path: str, cache_path: str | None = None, text_col: str = "text") -> DataFrame:
    """Columns ``row`` (the input row), ``n_bytes`` (UTF-8) and ``n_tokens``.

    Counts are those of the ``tokenizers`` library for a byte-level BPE vocabulary without added
    special tokens, truncation or padding; null texts count as empty.  ``cache_path`` is a
    Parquet folder (tokenizer, digest, n_tokens) that is created or appended to; without it the
    call uses a new one in the shared folder.  The cache is keyed by SHA-256 of the text and of
    the vocabulary file, so another vocabulary never meets old counts."""
    with open(tokenizer_path, encoding="utf-8") as file:
        spec = file.read()
    if '"ByteLevel"' not in spec or '"normalizer":{' in spec.replace(" ", ""):
        raise ValueError("not a plain byte-level vocabulary")
    version = hashlib.sha256(spec.encode()).hexdigest()
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(spec)
    cache_path = cache_path or shared_dir(spark)
    schema = "tokenizer string, digest binary, n_tokens bigint"
    # An empty append creates the folder on first use.
    spark.createDataFrame([], schema).write.mode("append").parquet(cache_path)

    def cached() -> DataFrame:
        stored = spark.read.schema(schema).parquet(cache_path).where(F.col("tokenizer") == version)
        return stored.groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))

    rows = packed(docs, text_col).withColumn("digest", F.unhex(F.sha2("text", 256)))
    # Grouping first leaves texts where the join needs them: they are shuffled once.
    distinct = rows.groupBy("digest").agg(F.first("text").alias("text"))
    misses = distinct.join(cached(), "digest", "left_anti")
    counted = map_texts(misses, "n_tokens bigint", lambda: _counter(shared.value))
    counted.select(F.lit(version).alias("tokenizer"), "digest", "n_tokens").write.mode("append").parquet(cache_path)
    # Read from files, the counts leave the planner free to split the rows of a much-copied text.
    counts = staged(cached())
    return rows.select("row", "digest", F.octet_length("text").cast("bigint").alias("n_bytes")).join(counts, "digest").select(
        "row", "n_bytes", "n_tokens")
