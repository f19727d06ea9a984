"""The operators of this package applied to the whole tables of a data folder.

Each function takes the session and the folder and returns one row per document (or page)
unless it says otherwise, with digests in place of long texts and lists.
"""

from __future__ import annotations

import hashlib
import os
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.functions.stages import reliable
from stockflow.llm import (
    byte_bpe,
    conversation_repair,
    decontamination,
    hamming_search,
    language_model,
    ngram_join,
    ordered,
    personal_data,
    repeated_passages,
    sharding,
    token_counts,
    toxicity,
    warc,
)
from stockflow.session import checkpoint_dir
from stockflow.sources.tables import table_path

MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
LABELLED_DOCS = 10_000


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def ranks_file(name: str = MULTILINGUAL_RANKS) -> str:
    """A rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(column: str, parts: int) -> F.Column:
    """The part from 0 to ``parts`` - 1 that an id falls into."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % parts


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose sets of 3-word shingles have a Jaccard similarity of 0.9 or more."""
    return ngram_join.similar_documents(table(spark, folder, "documents"), width=3, percent=90)


def toxicity_model(spark: SparkSession, folder: str) -> toxicity.Model:
    """Fit the toxicity labels of at most LABELLED_DOCS documents, leaving out every fourth part."""
    chosen = (table(spark, folder, "labels").where((fold("doc_id", 4) != 2) & F.col("toxic").isNotNull())
              .select("doc_id", F.col("toxic").alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(LABELLED_DOCS))
    # The chosen labels are few whatever the size of the table, so they go to where the texts are.
    docs = table(spark, folder, "documents").select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    return toxicity.fit(docs, most_docs=LABELLED_DOCS)


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's probability of being toxic; ``held_out`` marks those never learned from."""
    scored = toxicity.score(table(spark, folder, "documents").select("doc_id", "text"), toxicity_model(spark, folder))
    return scored.select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.3).cast("int").alias("predicted"), F.size("toxic_sentences").alias("n_toxic_sentences"))


def documents_with_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of strict matches by kind, a digest of their spans, and all spans as text."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    found = personal_data.find(docs, personal_data.fit(docs))

    def written(spans: str) -> F.Column:
        return F.expr(f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')")

    strict = "filter(personal_data, s -> s.strict)"
    return found.select(
        "doc_id", *(F.expr(f"cast(size(filter(personal_data, s -> s.strict and s.kind = '{k}')) as long)").alias(f"n_{k}") for k in personal_data.KINDS),
        F.sha2(written(strict).cast("binary"), 256).alias("base_sha256"), written("personal_data").alias("spans"))


def token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of each document's tokens, and a digest of the bytes they decode to."""
    ranks = ranks_file()
    encoded = byte_bpe.encode(table(spark, folder, "documents").select("doc_id", "text"), ranks, ends=None)
    return byte_bpe.decode(encoded.drop("text"), ranks).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to a new archive in the shared checkpoint folder and list what it holds."""
    archive = f"{checkpoint_dir(spark)}/archive-{uuid4().hex}"
    warc.write_archive(table(spark, folder, "pages"), archive)
    return warc.read_archive(spark, archive).select(
        F.col("record_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("long").alias("refers_to"))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain benchmark items, one row per pair."""
    return decontamination.contained_items(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten rows nearest to every twentieth vector, by Hamming distance of their sign codes."""
    codes = table(spark, folder, "embeddings").select("vec_id", hamming_search.sign_code("embedding").alias("code"))
    return hamming_search.nearest(codes.where("vec_id % 20 = 0"), codes)


def text_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under a model that never saw the held-out fifth."""
    docs = table(spark, folder, "documents").select("doc_id", "text").withColumn("held_out", fold("doc_id", 5) == 1)
    model, pairs = language_model.fit(docs.where(~F.col("held_out")))
    return language_model.score(docs, model, pairs).withColumn("train_tokens", F.lit(model.tokens).cast("long"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts of each document before and after removing passages of 35 words that repeat."""
    docs = repeated_passages.remove_repeated(table(spark, folder, "documents").select("doc_id", "text"), window=35)
    return docs.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def line_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of each document in all, and of each of its lines when the document is encoded whole."""
    docs = token_counts.section_tokens(table(spark, folder, "documents").select("doc_id", "text"), ranks_file())
    total = F.expr("aggregate(section_tokens, 0L, (n, s) -> n + s.n_tokens)")
    return docs.select("doc_id", total.alias("n_tokens"), "section_tokens")


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Deal all documents to 24 shards by id; says where each would go if there were one more."""
    docs = table(spark, folder, "documents").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"), F.lit("key").alias("law"))
    return sharding.assign(docs, "doc_id", 24).select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, cheapest edits and a digest of the repaired turns for every id of ``conversations``."""
    plans = reliable(conversation_repair.plan_repairs(turns))
    repaired = conversation_repair.apply_repairs(turns, plans).withColumn("line", F.concat("role", F.lit(":"), "text"))
    digests = ordered.joined_digests(repaired, "conv_id", "line", "\n", "repaired_sha256")
    empty = {c: 0 for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")}
    return (conversations.select("conv_id").distinct().join(plans, "conv_id", "left").join(digests, "conv_id", "left")
            .fillna(empty | {"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}))
