"""Benchmark passages in training documents, found with spaced seeds.

A seed is a fixed mask over a few consecutive words: some positions count, the others are
ignored, so a window still matches when a word at an ignored position was changed. The masks
cover two changed words at every distance that fits in a window. Seeds of
the benchmark items and of the documents are joined by hash. Around each hit the item is laid
over the document and compared word by word; an item counts as contained when enough of its
words stand in their places, in one piece or in several with words put in or left out between.

Windows start at every word, so an unchanged run of ``SPAN`` words is always found, wherever it
stands. Everything is an ordinary DataFrame expression. Null texts and ids match nothing; items shorter than ``SPAN`` words cannot
be told from chance and match nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MASKS = ("11101101", "11011011", "10110111", "11100111", "11010111", "10111011", "10111101")
SPAN = len(MASKS[0])
#: Seeds of a benchmark that may be sent to every executor; a larger one is joined by shuffle.
SENT_SEEDS = 1_000_000


def words_of(text: str) -> Column:
    """Lower-case words between white space."""
    return F.array_remove(F.split(F.lower(text), r"[ \t\n\x0B\f\r]+"), "")


def seeds(texts: DataFrame, words: str) -> DataFrame:
    """Add the position and hash of every masked window; texts shorter than a window give no row."""
    last = F.size(words) - SPAN
    placed = texts.where(last >= 0).withColumn("at", F.explode(F.sequence(F.lit(0), last)))
    hashes = [F.xxhash64(F.lit(number), *(F.get(words, F.col("at") + k) for k, sign in enumerate(mask) if sign == "1"))
              for number, mask in enumerate(MASKS)]
    return placed.withColumn("seed", F.explode(F.array(*hashes)))


def contained_items(docs: DataFrame, benchmark: DataFrame, doc: str = "doc_id", text: str = "text", item: str = "item_id",
                    item_text: str = "text", share: float = 0.6) -> DataFrame:
    """Return one row per document and benchmark item of which it holds at least ``share``.

    Columns: doc_id, item_id, n_words of the item, n_matched of them found in place, and the
    first and last word position of the match in the document.
    """
    items = (benchmark.select(F.col(item).alias("item_id"), words_of(item_text).alias("item_words"))
             .dropna().dropDuplicates())
    wanted = seeds(items, "item_words").select("seed", "item_id", F.col("at").alias("item_at")).distinct()
    texts = docs.select(F.col(doc).alias("doc_id"), words_of(text).alias("words")).dropna()

    if wanted.count() <= SENT_SEEDS:
        hits = seeds(texts, "words").join(F.broadcast(wanted), "seed")
        starts = hits.select("doc_id", "item_id", (F.col("at") - F.col("item_at")).alias("start"), "words")
    else:
        hits = seeds(texts, "words").drop("words").join(wanted, "seed")
        starts = hits.select("doc_id", "item_id", (F.col("at") - F.col("item_at")).alias("start")).distinct().join(texts, "doc_id")

    longest = items.agg(F.max(F.size("item_words"))).first()[0] or 0
    laid = (starts.withColumn("from", F.greatest("start", F.lit(0)))
            .select("doc_id", "item_id", "start", F.slice("words", F.col("from") + 1, F.lit(longest)).alias("near"), "from")
            .dropDuplicates(["doc_id", "item_id", "start", "near"]).join(items, "item_id"))
    matched = (laid.withColumn("places", F.expr(
        "filter(sequence(0, size(item_words) - 1), k -> get(near, k + start - `from`) = item_words[k])"))
        .where(F.size("places") >= MASKS[0].count("1")))
    by_item = matched.select("doc_id", "item_id", F.size("item_words").alias("n_words"), "start", F.explode("places").alias("place"))
    return (by_item.groupBy("doc_id", "item_id", "n_words").agg(
        F.count_distinct("place").alias("n_matched"), F.min(F.col("start") + F.col("place")).alias("first_word"),
        F.max(F.col("start") + F.col("place")).alias("last_word"))
        .where(F.col("n_matched") >= share * F.col("n_words")))


def clean_documents(docs: DataFrame, benchmark: DataFrame, doc: str = "doc_id", **options) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns; rows without an id stay."""
    found = contained_items(docs, benchmark, doc, **options).select(F.col("doc_id").alias("found_id")).distinct()
    return docs.join(found, docs[doc] == found["found_id"], "left_anti")
