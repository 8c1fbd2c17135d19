"""From raw documents to token ids, stage by stage.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame, which is
written as Parquet and read again as the next stage's docs. All but the last
keep the columns of docs, extra ones included. Null and empty texts don't pass
the first stage; an empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from issueflow.llm import jobs
from issueflow.llm.lines import drop_repeated_lines
from issueflow.llm.minhash import near_duplicates
from issueflow.llm.mixing import mix_sources, word_count
from issueflow.llm.quality import judge
from issueflow.session import cut_lineage


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality rules accept."""
    return judge(docs.select(F.struct("*").alias("row"), "text")).where("quality.kept").select("row.*")


def drop_known_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without lines that an earlier one has; those that lose all their words go."""
    rest = drop_repeated_lines(docs.select(F.struct("*").alias("row"), "doc_id", "text"))
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        row = row.withField("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return rest.where((F.col("n_dropped") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]")).select(row.alias("row")).select("row.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document, that of the smallest id, of each group with a shingle similarity of 0.8 or more."""
    others = near_duplicates(docs, percent=80).where("not kept").select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Each document as many times as the source mixture takes it, which may be never."""
    copies = mix_sources(docs).groupBy("doc_id", "size").agg(F.max("copies").alias("copies")).where("copies > 0")
    rows = docs.select(F.struct("*").alias("row"), "doc_id", word_count(F.col("text")).alias("size"))
    repeated = F.explode(F.array_repeat(F.lit(0), F.col("copies")))
    return rows.join(copies, ["doc_id", "size"]).select("row", repeated.alias("copy")).select("row.*")


def encode_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """doc_id, source, n_tokens and ids of every row, and whether the ids decode to its text."""
    encoded = docs.select("doc_id", "source", jobs.tokenizer(spark).encode_and_check(F.col("text")).alias("tokens"))
    return encoded.select("doc_id", "source", F.size("tokens.ids").alias("n_tokens"), "tokens.ids", "tokens.round_trip")


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_known_lines),
    ("near-duplicate documents", keep_one_of_each_group),
    ("source mixture", mix_to_weights),
    ("token ids", encode_documents),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table of a folder."""
    docs = jobs.read(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
