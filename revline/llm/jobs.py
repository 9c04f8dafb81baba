"""The corpus operators as jobs over a folder of tables: (spark, source_dir) -> DataFrame."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revline.llm import chat_format
from revline.llm.conversation_repair import repair_conversations, transcript_digests
from revline.llm.decontaminate import benchmark_overlap
from revline.llm.exact_dedup import DigestIndex
from revline.llm.language_id import identify_languages, train_language_model
from revline.llm.license_scan import scan_licenses
from revline.llm.line_dedup import drop_recurring_lines
from revline.llm.lm_score import score_documents
from revline.llm.mixing import mix_sources
from revline.llm.simhash import near_duplicates
from revline.llm.source_divergence import source_divergence
from revline.llm.substring_dedup import remove_repeated
from revline.llm.vector_search import top_matches, whole_numbers
from revline.settings import ensure_checkpoint_dir


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def license_scan(spark, source_dir) -> DataFrame:
    """Licence phrases and notices of every document."""
    return scan_licenses(_table(spark, source_dir, "documents"))


def exact_dedup(spark, source_dir, index_path: str | None = None) -> DataFrame:
    """Which documents stay when equal texts are kept once.

    index_path: an index to check against and extend; by default a new one in the checkpoint folder.
    """
    path = index_path or f"{ensure_checkpoint_dir(spark).rstrip('/')}/digests-{uuid.uuid4().hex}"
    decided = DigestIndex(spark, path).add(_table(spark, source_dir, "documents"))
    return decided.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def formatted_digest(turns: DataFrame) -> DataFrame:
    """What the training examples of conversations hold when read back: turn counts, digests and lengths.

    Turns are read from a conversation's last example and what follows it, or from the whole transcript
    if it has no example. example_chars is the length of all its examples, each with its context.
    """
    written = chat_format.write_turns(turns)
    size = F.col("context_chars") + F.length("target") + F.length("closing")
    learnt = (chat_format.expand_examples(written)
              .groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("example", "target"))).alias("t"),
                                      F.max_by(F.struct("context_chars", "target", "closing"), "example").alias("last"),
                                      F.sum(size).alias("example_chars"))
              .select(F.col("conv_id").alias("learnt_id"), "last.*", "example_chars",
                      F.array_join(F.transform("t", lambda x: chat_format.unescape(x["target"])), "").alias("learnt")))
    last = F.coalesce(F.concat(chat_format.context(), "target", "closing"), F.lit(""))
    after = F.substring("transcript", F.length("last") + 1, F.length("transcript"))
    turn = lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))
    return (chat_format.join_turns(written).join(learnt, F.expr("conv_id <=> learnt_id"), "left")
            .withColumn("last", last)
            .withColumn("turns", chat_format.read_turns(F.concat("last", after)))
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                    F.sha2(F.array_join(F.transform("turns", turn), ""), 256).alias("turns_sha256"),
                    F.coalesce(F.length("learnt"), F.lit(0)).cast("long").alias("loss_chars"),
                    F.sha2(F.coalesce("learnt", F.lit("")), 256).alias("loss_sha256"),
                    F.length("transcript").cast("long").alias("formatted_chars"),
                    F.coalesce("example_chars", F.lit(0)).cast("long").alias("example_chars")))


def simhash_groups(spark, source_dir) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_duplicates(_table(spark, source_dir, "documents"), shingle_words=4, max_bits=4)
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def benchmark_hits(spark, source_dir) -> DataFrame:
    """Words of every document that stand in ten-word windows of the benchmark."""
    found = benchmark_overlap(_table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", "n_items", F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def held_out(doc_id: str = "doc_id") -> Column:
    """The fixed quarter of documents that the language model never learns from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark, source_dir) -> DataFrame:
    """Language of every document, learnt from the labelled ones that aren't held out."""
    docs = _table(spark, source_dir, "documents")
    model = train_language_model(docs.where(~held_out()))
    return identify_languages(docs, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def substring_dedup(spark, source_dir) -> DataFrame:
    """What is left of every document without 13-word sequences that an earlier one holds."""
    return remove_repeated(_table(spark, source_dir, "documents"), 13, digest=True).withColumnRenamed("kept", "kept_sha256")


def document_scores(spark, source_dir) -> DataFrame:
    """Trigram score and perplexity of every document, against all others."""
    return score_documents(_table(spark, source_dir, "documents"))


def line_dedup(spark, source_dir) -> DataFrame:
    """All documents without lines that recur across them."""
    return drop_recurring_lines(_table(spark, source_dir, "documents"))


def source_mix(spark, source_dir) -> DataFrame:
    """The documents to train on, once for each time they are to be read, by source weight."""
    mixed = mix_sources(_table(spark, source_dir, "documents"))
    return mixed.select("doc_id", "source", "n_chars", "mix_pass", "mix_place")


def similar_vectors(spark, source_dir) -> DataFrame:
    """The five vectors with the highest inner product for every fiftieth one, components taken as multiples of 1/256."""
    vectors = _table(spark, source_dir, "embeddings").select("vec_id", whole_numbers("embedding").alias("vector"))
    return top_matches(vectors, F.col("vec_id") % 50 == 0)


def source_wording(spark, source_dir) -> DataFrame:
    """How each source's wording differs from other sources and from its language."""
    return source_divergence(_table(spark, source_dir, "documents"))


def repaired_digest(turns: DataFrame) -> DataFrame:
    """Faults, cheapest edits and the repaired text's digest of every conversation."""
    report, repaired = repair_conversations(turns)
    found = report.join(transcript_digests(repaired), "conv_id", "left")
    return found.withColumn("repaired_sha256", F.coalesce("sha256", F.sha2(F.lit(""), 256))).drop("sha256")
