"""Ready-to-run corpus jobs: each reads the tables of a folder and returns its result.

Operators keep their own interfaces in the modules beside this one; a job applies
one with production parameters to its whole table and gives a compact result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from issueflow.llm import bpe, chat, embeddings, lines, markov, minhash, mixing, phrases, pieces, quality, sharding, urls

#: Host and path rules for crawled pages; the longest that fits decides.
URL_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def tokenizer(spark: SparkSession, folder: str | None = None) -> bpe.Tokenizer:
    """The multilingual byte-level BPE whose rank file lies in a folder, TOKENIZER_DIR by default."""
    return bpe.Tokenizer(spark, bpe.read_ranks(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their five-word shingles."""
    return minhash.near_duplicates(read(spark, tables_dir, "documents"))


def judged_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether to keep each crawled page, by its URL alone."""
    return urls.judge_urls(read(spark, tables_dir, "pages"), URL_RULES)


def judged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts, compression ratios and verdict of each document."""
    return quality.judge(read(spark, tables_dir, "documents").select("doc_id", "text")).select("doc_id", "quality.*")


def scored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probability of each document under a model of four fifths of the corpus."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1
    return markov.score_texts(read(spark, tables_dir, "documents"), held_out)


def rendered_conversations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training text of every logged conversation that no longer one repeats."""
    return chat.render_maximal(read(spark, tables_dir, "conversations"))


def tokenized_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts and digests of each document's ids and of the bytes they decode to."""
    use = tokenizer(spark, tokenizer_dir)
    return read(spark, tables_dir, "documents").select("doc_id", use.summarise(F.col("text")).alias("ids")).select("doc_id", "ids.*")


def collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words keep company most."""
    return phrases.frequent_phrases(read(spark, tables_dir, "documents"))


def piece_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts and digests of each document's SentencePiece ids and of the text they decode to."""
    use = pieces.PieceTokenizer(spark, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return read(spark, tables_dir, "documents").select("doc_id", use.summarise(F.col("text")).alias("ids")).select("doc_id", "ids.*")


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of each document; shards differ by one row at most and hold the source mixture."""
    placed = sharding.assign_shards(read(spark, tables_dir, "documents"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of equally labelled embeddings with a cosine of 0.93 or more."""
    return embeddings.near_duplicates(read(spark, tables_dir, "embeddings"))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often a mixture weighted 1, 2, 3, ... by source takes each document."""
    return mixing.mix_sources(read(spark, tables_dir, "documents"))


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's text without lines that an earlier one has, up to two edits."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    return lines.drop_repeated_lines(docs)
