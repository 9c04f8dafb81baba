"""From raw documents to a training mix, in stages that each read what the one before them wrote."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revline.llm import decontaminate, language_id, line_dedup, mixing, simhash
from revline.settings import materialize

#: A document whose best language has a smaller share of its positions is taken for noise.
MIN_LANGUAGE_SCORE = 0.3


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters or without a clear language. Labels to learn from: docs.lang.

    Without any label no language can be told, so only documents without letters go.
    """
    model = language_id.train_language_model(docs) if "lang" in docs.columns else None
    if model is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    told = language_id.identify_languages(docs, model)
    rejected = told.where((F.col("lang_pred") == language_id.UNKNOWN) | (F.col("score") < MIN_LANGUAGE_SCORE))
    return docs.join(materialize(rejected.select("doc_id").distinct()), "doc_id", "left_anti").select(docs.columns)


def drop_recurring_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut lines that recur across documents; every row stays, also one whose text is null, empty or repeated.

    A column n_chars, if there is one, follows the text.
    """
    cut = line_dedup.drop_recurring_lines(docs)
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else cut


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each SimHash group.

    Null and empty texts are alike, so one of them stays. Ids tell documents apart: rows that share one stay or go together.
    """
    groups = simhash.near_duplicates(docs, shingle_words=4, max_bits=4)
    extra = groups.where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(materialize(extra), "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold ten consecutive words of a benchmark item.

    Items of fewer words, such as "yes", only count against documents that mostly consist of them. Null and empty texts stay.
    """
    long = F.size(decontaminate.item_words(F.col("text"))) >= 10
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet").select(F.when(long, "long").otherwise("short").alias("item_id"), "text")
    hit = decontaminate.benchmark_overlap(docs, items, window_words=10).where(
        F.array_contains("items", "long") | (F.col("n_hit") * 2 > F.col("n_words"))).select("doc_id").distinct()
    return docs.join(materialize(hit), "doc_id", "left_anti").select(docs.columns)


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources reach their weights; a null source is one of them."""
    return mixing.mix_sources(docs)


STAGES = [
    ("language identification", keep_known_languages),
    ("line deduplication", drop_recurring_lines),
    ("near-duplicate removal", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mixing", mix_by_source),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents, each written before the next reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
