"""Corpus queries over the stored tables: (spark, folder) -> DataFrame."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm import bpe, chat, divergence, jaccard, language, mixing, pii, quality, search, substrings, toxicity, wrappers
from tarmac.llm.common import add_text_columns, held_out, ship_package


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    ship_package(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Which personal data does each document hold, and where?"""
    found = pii.add_spans(table(spark, folder, "documents").select("doc_id", "text"), pii.fit_spans(spark))

    def joined(spans: str) -> F.Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def has_kind(kind: str):
        return lambda s: s["kind"] == kind

    counts = [F.size(F.filter("base_spans", has_kind(k))).cast("long").alias(f"n_{k}")
              for k in pii.KINDS]
    return found.select("doc_id", *counts, F.sha2(joined("base_spans"), 256).alias("base_sha256"),
                        joined("spans").alias("spans"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document does a mix of the sources at their target weights take?"""
    return mixing.mix(table(spark, folder, "documents"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How likely is each document to be toxic?"""
    documents, labels = (table(spark, folder, n) for n in ("documents", "labels"))
    model = toxicity.fit_toxicity(documents, labels.where(~held_out(F.col("doc_id"))))
    scored = toxicity.score_toxicity(documents.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= 0.7).cast("int").alias("predicted"))


def token_digests(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Token counts, and digests of the ids and of the bytes they decode to, for each document.

    `vocabulary` names the rank file; it defaults to the one in TOKENIZER_DIR.
    """
    documents = table(spark, folder, "documents").select("doc_id", "text")
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    model = bpe.load_tokenizer(documents, path)

    def compute(texts):
        codec = bpe.codec(model)
        found = []
        for t in texts:
            ids = codec.encode(t)
            found.append((len(ids), hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest(),
                          hashlib.sha256(codec.decode_bytes(ids)).hexdigest()))
        return {n: [f[i] for f in found] for i, n in enumerate(("n_tokens", "ids_sha256", "decoded_sha256"))}

    return (add_text_columns(documents, "text", compute, "n_tokens long, ids_sha256 string, decoded_sha256 string")
            .drop("text"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Which language is each document written in?"""
    documents = table(spark, folder, "documents")
    model = language.fit_language(documents.where(~held_out(F.col("doc_id"))))
    found = language.identify_language(documents.select("doc_id", "text"), model)
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "ambiguous")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents pass the quality rules?"""
    documents = table(spark, folder, "documents").select("doc_id", "text")
    measured = quality.text_measures(documents)
    base = quality.Rule("base", (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")))
    rules = quality.order_rules(measured, quality.standard_rules())
    return measured.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                           base.fails.alias("base_failed"), quality.passes([base, *rules]).alias("kept"))


def without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the passages that an earlier one has?"""
    def digest(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    return substrings.remove_repeats(table(spark, folder, "documents"), finish=digest, kept="kept string") \
        .withColumnRenamed("kept", "kept_sha256")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are near copies of each other?"""
    return jaccard.near_duplicates(table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """What is the main text of each web page?"""
    return wrappers.extract_pages(table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which ten documents match each hundredth document best?"""
    documents = table(spark, folder, "documents")
    return search.top_k(documents, documents.where("doc_id % 100 = 0"))


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far do the sources of each language differ in their words, and by which words?"""
    return divergence.compare_sources(table(spark, folder, "documents"))


def chat_digests(conversations: DataFrame) -> DataFrame:
    """What do the conversations say when they are read back from their formatted texts?

    Returns counts and digests of all turns and of the texts that a model learns to write.
    """
    ship_package(conversations.sparkSession)
    found = chat.read_chats(chat.format_chats(conversations))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join("learned", "")
    return found.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
                        F.length(learned).cast("long").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"),
                        F.length("text").cast("long").alias("formatted_chars"))
