"""Turn raw documents into token files for training, in five stages.

Toxic texts go, one document of each group of near copies stays, documents with
benchmark passages go, sources are mixed to their weights, and the rest is written as
token files. Each stage works on what the one before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acctlink.llm.decontamination import find_benchmark
from acctlink.llm.mixing import plan_mix
from acctlink.llm.near_copies import group_near_copies
from acctlink.llm.tables import stored, with_row
from acctlink.llm.token_files import tokenized, tokenizer_text
from acctlink.llm.toxicity import learn, score_texts
from acctlink.session import new_scratch_dir
from acctlink.sources.tables import read_table

TOXIC_FROM = 0.7


def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that a classifier learned from ``labels`` does not call toxic."""
    scored = score_texts(docs, learn(docs, read_table(spark, tables, "labels")), docs.columns)
    return scored.where(F.col("score") < TOXIC_FROM).select("doc.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The document with the smallest id of each group of near copies."""
    whole = with_row(docs, F.struct(*docs.columns).alias("doc"), "text")
    groups = group_near_copies(whole.select("row", "text"), ["row"])
    kept = groups.groupBy("component").agg(F.min("doc.row").alias("row"))
    return whole.select("row", "doc").join(kept, "row", "left_semi").select("doc.*")


def drop_benchmark(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents of which benchmark passages make up less than one word in twenty."""
    found = find_benchmark(docs, read_table(spark, tables, "benchmark"), docs.columns)
    return found.where(~F.col("contaminated")).select("doc.*")


def mix_sources(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents as often as the mix takes them, 0 to 3 times."""
    whole = with_row(docs, F.struct(*docs.columns).alias("doc"), "source", "text")
    plan = plan_mix(whole.select(F.col("row").alias("doc_id"), "source", "text")).where("copies > 0")
    taken = whole.select("row", "doc").join(plan.select(F.col("doc_id").alias("row"), "copies"), "row")
    return taken.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("doc.*")


def write_tokens(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Where each document's ids stand in the token files."""
    return tokenized(docs, new_scratch_dir(spark, "tokens"), tokenizer_text())


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("benchmark", drop_benchmark),
    ("mixing", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the ``documents`` table in the folder ``tables``."""
    docs = read_table(spark, tables, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables), f"stage-{name.replace(' ', '-')}")
    return docs
