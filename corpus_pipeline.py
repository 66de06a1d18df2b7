"""Training corpus from raw documents: language, near copies, repeated passages, benchmark leaks, source mix.

Every stage is written as Parquet and read again before the next one starts,
so a lost executor never costs more than the stage that runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.llm import contamination, language, mixture, overlap, passages
from salescope.llm.frames import WorkTables, neutral
from salescope.sources.tables import read_table

# Texts in a language without labelled documents mostly score below 0.43; clean texts of three words and texts half in
# another learned language score above 0.53.
LEAST_LANGUAGE_SCORE = 0.45
# Shorter benchmark items are everyday phrases that documents hold by chance.
LEAST_LEAK_WORDS = 8


def _named(rows: DataFrame, names: dict[str, str], *more: Column) -> DataFrame:
    """The columns of ``neutral`` rows under their own names again."""
    return rows.select(*[F.col(n).alias(c) for c, n in names.items()], *more)


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose text is clearly in a language that the labelled documents are in."""
    rows, names = neutral(docs)
    judged = language.identify_language(rows, language.learn_languages(docs), names["text"])
    kept = judged.where((F.col("lang_pred") != language.UNDETERMINED) & (F.col("score") >= LEAST_LANGUAGE_SCORE))
    return _named(kept, names)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that shares at least 80 % of its five-word shingles."""
    return overlap.drop_similar(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages that an earlier one holds too."""
    rows, names = neutral(docs)
    return _named(passages.cut_repeats(rows, names["doc_id"], names["text"]), names)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item; items of a few words are no evidence."""
    return contamination.drop_leaked(docs, read_table(spark, folder, "benchmark"), least=LEAST_LEAK_WORDS)


def mix_by_source(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that the mix takes, with the number of ``copies`` of each, which replaces a column of this name."""
    rows, names = neutral(docs)
    mixed = mixture.mix_sources(mixture.with_sizes(rows, names["text"]), names["doc_id"], names["source"])
    kept = {c: n for c, n in names.items() if c.lower() != "copies"}
    return _named(mixed.where("taken > 0"), kept, (F.col("taken") / F.col("size")).cast("int").alias("copies"))


STAGES = [
    ("language", keep_known_languages),
    ("similar documents", keep_one_of_similar),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", mix_by_source),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a data folder."""
    tables = WorkTables(spark, "corpus")
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = tables.save(stage(spark, docs, folder))
    return docs
