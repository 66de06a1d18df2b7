"""The operators applied to the tables of a data folder, with results in a compact form.

Each function takes the session and the folder that holds ``documents``,
``embeddings``, ``pages``, ``benchmark``, ``labels`` and ``conversations``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.llm import chat, contamination, language, mixture, overlap, passages, quality, records, repair, tokens, urls, vectors
from salescope.llm.order import EMPTY_SHA256, joined_sha256
from salescope.sources.sinks import run_folder
from salescope.sources.tables import read_table

VOCABULARY = "byte_bpe_50k.json"
TOKEN_LIMIT = 512
END_ID = 2
GOOD_SCORE = 0.3
URL_RULES = [
    urls.Rule("org", "/", urls.ALLOW),
    urls.Rule("example.org", "/es/", urls.BLOCK),
    urls.Rule("example.org", "/en/1", urls.BLOCK),
    urls.Rule("com", "/fr/", urls.ALLOW),
    urls.Rule("com", "/de/", urls.BLOCK),
]


def held_out(key: Column) -> Column:
    """A fixed fifth of all ids, which no model learns from."""
    return F.coalesce(F.pmod(F.crc32(key.cast("string")), F.lit(5)) == 0, F.lit(False))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that also stand in benchmark items, and the items."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = contamination.find_leaks(docs, read_table(spark, folder, "benchmark"))
    items = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(items, 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to keep each page, by rules for hosts and paths or by the links between hosts."""
    judged = urls.filter_urls(read_table(spark, folder, "pages"), URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict")


def embedding_links(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate links and groups of all embeddings."""
    return vectors.link_vectors(read_table(spark, folder, "embeddings"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their four-word shingles."""
    return overlap.link_similar(read_table(spark, folder, "documents"), shingle=4, percent=85)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned outside the held-out ids."""
    docs = read_table(spark, folder, "documents")
    filters = language.learn_languages(docs.where(~held_out(F.col("doc_id"))))
    found = language.identify_language(docs.select("doc_id", "text"), filters)
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words that documents repeat from earlier ones, and a digest of what is left."""
    cut = passages.cut_repeats(read_table(spark, folder, "documents").select("doc_id", "text"))
    kept = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of every document; the vocabulary file lies in the folder that ``TOKENIZER_DIR`` names."""
    counted = tokens.count_tokens(read_table(spark, folder, "documents").select("doc_id", "text"), os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))


def digest_conversations(turns: DataFrame) -> DataFrame:
    """Conversations formatted for training and read back from the formatted text."""
    formatted = chat.format_conversations(turns)
    said = F.transform(chat.parse(F.col("formatted")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    trained = F.transform("loss_spans", lambda s: chat.unescape(F.substring(F.col("formatted"), s["start"].cast("int"), s["length"].cast("int"))))
    read = formatted.select("conv_id", said.alias("said"), F.array_join(trained, "").alias("trained"), F.length("formatted").cast("long").alias("formatted_chars"))
    return read.select(
        "conv_id", F.size("said").cast("long").alias("n_turns"), F.sha2(F.array_join("said", ""), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"), "formatted_chars")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned outside the held-out ids."""
    docs, labels = read_table(spark, folder, "documents").select("doc_id", "text"), read_table(spark, folder, "labels")
    trees = quality.learn_quality(docs, labels.where(~held_out(F.col("doc_id"))))
    scored = quality.score_quality(docs, trees)
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """What a mix by source weights takes of every document."""
    sized = mixture.with_sizes(read_table(spark, folder, "documents").select("doc_id", "text", "source")).drop("text")
    return mixture.mix_sources(sized).select("doc_id", "size", "source_size", "target", "taken")


def digest_repairs(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, cheapest edits and a digest of the repaired turns for every id in ``conversations``."""
    mended = repair.repair_conversations(turns)
    said = mended.turns.select(F.col("conv_id").alias("group"), F.col("turn").alias("place"), F.concat("role", F.lit(":"), "text").alias("piece"))
    whole = conversations.join(mended.report, "conv_id", "left").join(joined_sha256(said, "\n").withColumnRenamed("group", "conv_id"), "conv_id", "left")
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    return whole.select("conv_id", *counts, F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("sha256", F.lit(EMPTY_SHA256)).alias("repaired_sha256"))


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """All documents written as token ids to binary files, and what the files hold of each."""
    path = run_folder(spark, "token_files")
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    records.write_sequences(docs, path, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), END_ID)
    return records.read_sequences(spark, path).select(
        F.col("key").alias("doc_id"), "start", F.floor(F.octet_length("ids") / 4).alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
