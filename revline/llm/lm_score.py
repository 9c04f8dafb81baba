"""Language-model scores of documents by stupid backoff over the corpus's own n-gram counts.

Every slice of documents counts its distinct n-grams. The counts are summed over the corpus in tables
partitioned by the n-gram's hash and joined back, and each document's n-grams are scored and summed.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revline.llm import words as W
from revline.llm.slices import ROWS, Answers, ask, each_slice, key_rows, store_slices, with_answers
from revline.settings import materialize

#: Factor for each step back to a shorter context.
BACKOFF = 0.4


class Grams:
    """The n-grams of a slice that end at each word, by order, inside its document. Orders count from 0, for single words."""

    def __init__(self, texts: pa.Array, order: int):
        self.words = W.split(texts, W.ALPHANUMERIC)
        hashes, self.docs = self.words.hashes(lower=True), self.words.docs()
        place = np.arange(len(hashes)) - self.words.first[self.docs] if len(hashes) else self.docs
        #: By order: the last words that an n-gram can end at, and its key.
        self.ends = [np.flatnonzero(place >= n) for n in range(order)]
        self.keys = [W.mix(W.windows(hashes, n + 1)[end - n] + np.uint64(n)) for n, end in enumerate(self.ends)]

    def counts(self, n: int, shorter: Answers | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Distinct n-grams and how often each stands in the slice; shorter: leave out those that can't stand in another slice.

        No other slice holds an n-gram unless one holds both of the shorter ones that make it up.
        """
        keys = self.keys[n]
        if shorter:
            shared = np.zeros(len(self.docs), bool)
            shared[self.ends[n - 1]] = shorter.has(self.keys[n - 1])
            keys = keys[shared[self.ends[n]] & shared[self.ends[n] - 1]]
        return np.unique(keys, return_counts=True)

    def elsewhere(self, n: int, told: Answers) -> np.ndarray:
        """For each word, how often the n-gram that ends there stands in other documents."""
        distinct, which, own = np.unique(self.keys[n], return_inverse=True, return_counts=True)
        _, pair, in_document = np.unique(which * np.int64(len(self.words.first)) + self.docs[self.ends[n]], return_inverse=True, return_counts=True)
        out = np.zeros(len(self.docs), np.int64)
        out[self.ends[n]] = told.of(distinct, own)[which] - in_document[pair]
        return out


def count_grams(slices: DataFrame, order: int) -> DataFrame:
    """For each slice, the corpus's counts of its n-grams that other slices hold too. Each order asks only for what the one before leaves open."""

    def short(number: int, ids: pa.Array, texts: pa.Array) -> pa.Table:
        grams = Grams(texts, min(order, 2))
        return pa.concat_tables([key_rows(number, *grams.counts(n)) for n in range(min(order, 2))])

    told = [materialize(ask(each_slice(slices, short, ROWS), F.sum))]
    for n in range(2, order):
        longer = lambda number, ids, texts, shorter, n=n: key_rows(number, *Grams(texts, n + 1).counts(n, shorter))
        told.append(materialize(ask(with_answers(slices, told[-1], longer, ROWS), F.sum)))
    return reduce(DataFrame.union, told)


def score_documents(docs: DataFrame, order: int = 3,
                    doc_id: str = "doc_id", text: str = "text", slice_bytes: int = W.SLICE_BYTES) -> DataFrame:
    """doc_id, n_words, log_score (summed over the words) and perplexity of every row's whole text.

    order: words of the longest n-gram, so a word is judged by up to order - 1 words before it.
    A word's score is the count of its n-gram over that of the context, with counts from all other
    documents; if the n-gram is new, it is BACKOFF times the score with one context word less. A word
    that no other document holds counts as seen half a time. Words are runs of ASCII letters, digits
    and non-ASCII characters in lower case. Texts without words score 0 and have no perplexity.
    Repeated rows are documents of their own and so make each other likely. slice_bytes: text worked on at once.
    """
    slices = store_slices(docs, doc_id, text, slice_bytes)
    size = max(1, word_total(slices))

    def score(number: int, ids: pa.Array, texts: pa.Array, told: Answers) -> pa.Table:
        grams = Grams(texts, order)
        context = grams.elsewhere(0, told)
        scores = np.log(np.maximum(context, 0.5) / size)
        for n in range(1, order):
            counts, back = grams.elsewhere(n, told), np.zeros(len(scores))
            back[grams.ends[n]] = np.log(BACKOFF)
            before = np.concatenate([[0], context])[:-1]
            scores = np.where(counts > 0, np.log(np.maximum(counts, 1) / np.maximum(before, 1)), scores + back)
            context = counts
        summed, first = np.concatenate([[0.0], np.cumsum(scores)]), grams.words.first
        sums, n_words = summed[first[1:]] - summed[first[:-1]], grams.words.counts
        return pa.table([ids, pa.array(n_words), pa.array(sums), pa.array(np.exp(-sums / np.maximum(n_words, 1)), mask=n_words == 0)],
                        names=["doc_id", "n_words", "log_score", "perplexity"])

    return with_answers(slices, count_grams(slices, order), score, "doc_id long, n_words long, log_score double, perplexity double")


def word_total(slices: DataFrame) -> int:
    """Words of all stored slices."""
    count = lambda number, ids, texts: pa.table({"n": [len(W.split(texts, W.ALPHANUMERIC).starts)]})
    return each_slice(slices, count, "n long").groupBy().sum("n").first()[0] or 0
