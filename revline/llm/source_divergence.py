"""How the wording of each source differs from the other sources and the whole of its language.

A source's share of a term is p = 1 + floor(10^9 * (count + 1) / (N + V)), where N counts its kept terms and V is how many
terms the language keeps. Two shares diverge by floor((p - q)^2 / q), summed over all kept terms. Most terms are rare, so
the vocabulary is reordered to bring equal shares together, every source's column is run-length encoded, and a pair of
sources is compared once for each stretch in which neither changes.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revline.settings import materialize

#: Letters and non-ASCII characters, as UTF-8 bytes, and what parts them.
TERM = re.compile(rb"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
GAP = re.compile(rb"[\x00-\x40\x5B-\x60\x7B-\x7F]")

#: Text worked on at once, and terms that a task holds before it sends their counts on.
TEXT_BYTES = 4_000_000
HELD_TERMS = 500_000


def _share(count: Column, total: Column, terms: Column) -> Column:
    exact = (count + 1).cast("decimal(20,0)") * F.lit(10 ** 9).cast("decimal(10,0)")
    return F.call_function("div", exact, (total + terms).cast("decimal(20,0)")) + 1


def _divergence(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), q)


def _terms_of(text: bytes) -> Iterator[list[bytes]]:
    """All terms of a text, in lists of bounded size."""
    start = 0
    while start < len(text):
        gap = GAP.search(text, start + TEXT_BYTES)
        end = gap.start() if gap else len(text)
        yield TERM.findall(text, start, end)
        start = end


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count each source's terms and the documents that hold them, with a row for each stretch of documents."""
    counts, docs, size = defaultdict(Counter), defaultdict(Counter), 0

    def counted() -> pa.RecordBatch:
        rows = [(*key, term.decode(), n, docs[key][term]) for key, found in counts.items() for term, n in found.items()]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["lang", "source", "term", "n", "docs"])

    for batch in batches:
        texts, langs, sources = batch.columns
        for text, lang, source in zip(texts.cast(pa.large_binary()), langs.to_pylist(), sources.to_pylist()):
            found, here = counts[lang, source], set()
            size -= len(found)
            for terms in _terms_of(text.as_py().lower()):  # bytes: only A-Z change
                found.update(terms)
                here.update(terms)
            size += len(found)
            docs[lang, source].update(here)
            if size > HELD_TERMS:
                yield counted()
                counts.clear(), docs.clear()
                size = 0
    if size:
        yield counted()


def _compare_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum the divergence of each pair of sources over rows of (lang, shares, terms that have these shares)."""
    for batch in batches:
        langs = batch.column("lang").dictionary_encode()
        codes, names = langs.indices.to_numpy(), langs.dictionary.to_pylist()
        weights = batch.column("terms").to_numpy()
        edges = [0, *(np.flatnonzero(np.diff(codes)) + 1).tolist(), len(codes)]
        out = []
        for start, end in zip(edges, edges[1:]):
            rows = batch.column("shares").slice(start, end - start)
            shares = rows.flatten().to_numpy().reshape(end - start, -1)
            before = np.concatenate([[0], np.cumsum(weights[start:end])])
            runs = [np.concatenate([[0], np.flatnonzero(np.diff(column)) + 1]) for column in shares.T]
            for a in range(len(runs)):
                for b in range(a):
                    cuts = np.union1d(runs[a], runs[b])
                    length = np.diff(np.append(before[cuts], before[-1]))
                    p, q = shares[cuts, a], shares[cuts, b]
                    square = (p - q) ** 2
                    out += [(names[codes[start]], a, b, int((square // q * length).sum())),
                            (names[codes[start]], b, a, int((square // p * length).sum()))]
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), (pa.string(), pa.int32(), pa.int32(), pa.int64()))],
                                             ["lang", "a", "b", "value"])


def source_divergence(docs: DataFrame, min_docs: int = 3, top_terms: int = 200) -> DataFrame:
    """Ranked divergences of every (lang, source) that occurs: lang, source, part, item, value, rank (from 1).

    Part pair compares it with each other source of the language over all kept terms, part term with the language as a
    whole: the top_terms that it uses more. A language keeps terms that stand in min_docs of its documents. Equal values
    are ranked by item. A null text, lang or source counts as empty; every row counts as a document, repeated ones too. A
    source without kept terms is compared like any other; a language without any gives pairs of value 0. No documents
    give no rows. Only text, lang and source are read.
    """
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("text", "lang", "source")])
    counts = (docs.mapInArrow(_count_terms, "lang string, source string, term string, n long, docs long")
              .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))
    held = counts.groupBy("lang", "term").agg(
        F.sum("docs").alias("docs"), F.sum("n").alias("n"), F.map_from_entries(F.collect_list(F.struct("source", "n"))).alias("by_source"))
    terms = materialize(held.where(F.col("docs") >= min_docs).drop("docs"))

    used = terms.select("lang", F.explode("by_source").alias("source", "n"))
    totals = used.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    sources = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").fillna(0, ["total"])
    # the smallest sources lead the order, as their columns have the longest runs
    langs = materialize(sources.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("total", "source"))).alias("sources"),
                                                    F.sum("total").alias("lang_total"))
                        .join(terms.groupBy("lang").agg(F.count("*").alias("v")), "lang", "left").fillna(0, ["v"]))

    told = terms.join(langs, "lang")
    shares = F.transform("sources", lambda s: _share(F.coalesce(F.try_element_at("by_source", s["source"]), F.lit(0)), s["total"], F.col("v")))
    columns = told.groupBy("lang", shares.alias("shares")).agg(F.count("*").alias("terms"))
    compared = (columns.repartitionByRange("lang", "shares").sortWithinPartitions("lang", "shares")
                .mapInArrow(_compare_runs, "lang string, a int, b int, value long")
                .groupBy("lang", "a", "b").agg(F.sum("value").alias("value")))
    listed = langs.select("lang", "sources", F.posexplode("sources").alias("a", "one")).select(
        "lang", "a", F.col("one.source").alias("source"), F.posexplode("sources").alias("b", "other")).where("a <> b")
    pairs = (listed.join(compared, ["lang", "a", "b"], "left")
             .select("lang", "source", F.lit("pair").alias("part"), F.col("other.source").alias("item"),
                     F.coalesce("value", F.lit(0)).cast("long").alias("value")))

    p, q = _share(F.col("count"), F.col("total"), F.col("v")), _share(F.col("n"), F.col("lang_total"), F.col("v"))
    telling = (told.select("lang", "term", "n", "lang_total", "v", F.explode("by_source").alias("source", "count"))
               .join(totals, ["lang", "source"]).withColumn("p", p).withColumn("q", q).where("p > q")
               .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), _divergence(F.col("p"), F.col("q")).alias("value")))
    order = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", order).unionByName(telling.withColumn("rank", order).where(F.col("rank") <= top_terms))
