"""From raw documents to a tokenized training mix.

Each stage takes (spark, docs, folder) and returns the documents for the next
one, which reads them back from Parquet.  All but the last keep the columns of
`documents`.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm import bpe, jaccard, mixing, pii, toxicity
from tarmac.llm.common import held_out, limit_batches, ship_package
from tarmac.session import run_folder

TOXIC = 0.7


def prepare(spark: SparkSession) -> None:
    """Ready a session for the stages: executors get the package, and whole texts reach Python in small batches."""
    ship_package(spark)
    limit_batches(spark)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that score below TOXIC by a model trained on `labels`."""
    prepare(spark)
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out(F.col("doc_id")))
    scored = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels), score="__toxicity")
    return scored.where(F.col("__toxicity") < TOXIC).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each group of near copies."""
    prepare(spark)
    return jaccard.one_of_each(docs)


def redact_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    prepare(spark)
    return pii.redact_column(docs, pii.fit_spans(spark)).withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The mix: each piece of a document once for each slot that takes it, with its shard, slot and place there."""
    prepare(spark)
    return mixing.mixed_blocks(docs).withColumn("n_chars", F.length("text").cast("long"))


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of each piece of the mix, with its document's id and source and its place in the mix."""
    prepare(spark)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return bpe.encode(docs.select("doc_id", "source", "shard", "slot", "place", "text"), bpe.load_tokenizer(docs, path), starts=False).drop("text")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_each_group),
    ("personal data", redact_personal_data),
    ("source mix", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the `documents` table, each written to the shared folder and read again."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    to = run_folder(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{to}/{i}")
        docs = spark.read.parquet(f"{to}/{i}")
    return docs
