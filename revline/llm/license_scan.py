"""Licence scan: how much of which licence notice a text repeats, and where.

All notices form one suffix automaton over words. Streaming a text through it gives, at every word,
the longest run of words that ends there and stands in some notice (the matching statistics). Runs
that cannot be longer are chained, per notice, in the order of both texts into spans, and a notice
is reported when its span covers enough of it.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from revline.llm import words as W

#: Short names that count as a mention wherever their words stand together, and their labels.
PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}
#: Label and wording of common notices.
NOTICES = (
    ("mit", "Released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files, to deal in the Software without restriction, including without "
            "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
            "copies of the Software"),
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("apache", "you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    ("gpl", "This work is licensed under the GNU General Public License, version 3"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
            "General Public License as published by the Free Software Foundation"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted "
            "provided that the following conditions are met"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0"),
    ("cc-by", "Licensed under CC BY 4.0"),
)

SCHEMA = ("doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, "
          "score double, spans array<struct<label: string, first_word: long, last_word: long, covered: double>>")


class WordAutomaton:
    """Suffix automaton of several word sequences, parted by words that no text holds."""

    def __init__(self, sequences: list[list[int]], long_match: int):
        self.step: list[dict[int, int]] = [{}]
        self.link, self.size, ends, last = [-1], [0], defaultdict(list), 0
        for number, sequence in enumerate(sequences):
            for place, word in enumerate([*sequence, -1 - number]):
                last = self._extend(last, word)
                if place < len(sequence):
                    ends[last].append((number, place + 1))
        #: Where (sequence, words up to the end) the longest run of a state ends, for long runs.
        self.ends = ends
        for state in sorted(range(1, len(self.size)), key=lambda s: -self.size[s]):
            if self.size[self.link[state]] >= long_match:
                ends[self.link[state]] += ends[state]

    def _extend(self, last: int, word: int) -> int:
        new = self._state(self.size[last] + 1, {})
        while last != -1 and word not in self.step[last]:
            self.step[last][word] = new
            last = self.link[last]
        if last == -1:
            self.link[new] = 0
            return new
        after = self.step[last][word]
        if self.size[after] != self.size[last] + 1:
            copy = self._state(self.size[last] + 1, dict(self.step[after]))
            self.link[copy], self.link[after] = self.link[after], copy
            while last != -1 and self.step[last].get(word) == after:
                self.step[last][word] = copy
                last = self.link[last]
            after = copy
        self.link[new] = after
        return new

    def _state(self, size: int, step: dict[int, int]) -> int:
        self.step.append(step)
        self.size.append(size)
        self.link.append(0)
        return len(self.size) - 1

    def stream(self, sequence: list[int]) -> Iterator[tuple[int, int]]:
        """After each word, the state and the length of the longest run that ends there."""
        state = length = 0
        for word in sequence:
            while state and word not in self.step[state]:
                state = self.link[state]
                length = self.size[state]
            if word in self.step[state]:
                state = self.step[state][word]
                length += 1
            yield state, length


class LicenseScanner:
    """Scans texts for notices and phrases; see the module's description.

    long_match: words that a run must have to join a chain. max_gap: words that may stand between two
    chained runs. min_cover: share of a notice that its span must cover.
    """

    def __init__(self, phrases=None, notices=NOTICES, long_match: int = 4, max_gap: int = 20, min_cover: float = 0.8):
        phrases = PHRASES if phrases is None else phrases
        self.max_gap, self.min_cover, self.long_match = max_gap, min_cover, long_match
        self.labels = [*phrases.values(), *(label for label, _ in notices)]
        self.n_phrases = len(phrases)
        known = W.split(pa.array([*phrases, *(text for _, text in notices)]), W.ALPHANUMERIC)
        self.vocabulary, ids = np.unique(known.hashes(lower=True), return_inverse=True)
        sequences = [ids[a:b].tolist() for a, b in zip(known.first, known.first[1:])]
        self.lengths = [len(s) for s in sequences]
        self.automaton = WordAutomaton(sequences, long_match)
        self.pairs = np.zeros((len(self.vocabulary), len(self.vocabulary)), dtype=bool)
        for sequence in sequences:
            self.pairs[sequence[:-1], sequence[1:]] = True
        self.mentions = self._mentions(sequences[:self.n_phrases])

    def _mentions(self, phrases: list[list[int]]) -> list[list[int]]:
        """By state: the phrases that its longest run ends with."""
        at, a = defaultdict(list), self.automaton
        for number, phrase in enumerate(phrases):
            *_, (state, _) = a.stream(phrase)
            at[state].append(number)
        found: list[list[int]] = [[]] * len(a.size)
        for state in sorted(range(1, len(a.size)), key=a.size.__getitem__):
            found[state] = found[a.link[state]] + at[state]
        return found

    def runs(self, text: W.Words) -> Iterator[tuple[int, int, list[int]]]:
        """Document, first word in it and word ids of each stretch whose neighbours all stand in a notice.

        Outside these, no run of two words matches, so nothing is left out.
        """
        hashes = text.hashes(lower=True)
        ids = np.searchsorted(self.vocabulary, hashes)
        ids[ids == len(self.vocabulary)] = 0
        known = self.vocabulary[ids] == hashes
        docs = text.docs()
        pair = known[:-1] & known[1:] & (docs[:-1] == docs[1:])
        pair[pair] = self.pairs[ids[:-1][pair], ids[1:][pair]]
        edge = np.flatnonzero(np.diff(np.concatenate([[False], pair, [False]]).astype(np.int8)))
        for start, end in zip(edge[::2].tolist(), edge[1::2].tolist()):
            yield docs[start], start - text.first[docs[start]], ids[start:end + 1].tolist()

    def scan(self, start: int, run: list[int], places: list, matches: dict) -> None:
        """Add a stretch's phrases to places and its long runs to matches, by notice."""
        a, before = self.automaton, (0, 0)
        for place, (state, length) in enumerate([*a.stream(run), (0, 0)]):
            for number in self.mentions[state]:
                if length >= self.lengths[number]:
                    places.append((start + place + 1 - self.lengths[number], number))
            if before[1] >= self.long_match and length <= before[1]:
                for number, end in a.ends[before[0]]:
                    matches[number].append((start + place - before[1], end - before[1], before[1]))
            before = state, length

    def chain(self, number: int, matches: list[tuple[int, int, int]]) -> tuple[float, int, int]:
        """The best covered share of a notice over chains of its runs, and the span's word bounds."""
        best, open_chains = (0.0, 0, 0), []
        for text_at, notice_at, length in sorted(matches):
            covered, begun = length, text_at
            open_chains = [c for c in open_chains if text_at - c[0] <= self.max_gap]
            for text_end, notice_end, before, first in open_chains:
                overlap = max(0, text_end - text_at, notice_end - notice_at)
                if overlap < length and before + length - overlap > covered:
                    covered, begun = before + length - overlap, first
            open_chains.append((text_at + length, notice_at + length, covered, begun))
            best = max(best, (covered / self.lengths[number], begun, text_at + length - 1), key=lambda x: x[0])
        return best

    def row(self, places: list, matches: dict) -> tuple:
        spans = [(self.labels[n], first, last, share) for n, found in sorted(matches.items())
                 for share, first, last in [self.chain(n, found)] if n >= self.n_phrases]
        best = max([s[3] for s in spans] + [1.0] * bool(places), default=0.0)
        spans = [s for s in spans if s[3] >= self.min_cover]
        base = {self.labels[n] for _, n in places}
        starts = [at for at, _ in places]
        return (len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted(base)),
                ",".join(sorted(base | {s[0] for s in spans})), min(1.0, best),
                [dict(zip(("label", "first_word", "last_word", "covered"), s)) for s in spans])

    def batch(self, batch: pa.RecordBatch, schema: pa.Schema) -> pa.RecordBatch:
        text = W.split(batch.column("text"), W.ALPHANUMERIC)
        found = defaultdict(lambda: ([], defaultdict(list)))
        for doc, start, run in self.runs(text):
            self.scan(start, run, *found[doc])
        none = self.row([], {})
        rows = [self.row(*found[d]) if d in found else none for d in range(batch.num_rows)]
        columns = list(zip(*rows)) if rows else [[]] * len(none)
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(text.counts), *(pa.array(c, f.type) for c, f in zip(columns, list(schema)[2:]))],
            schema=schema)


def scan_licenses(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", scanner: LicenseScanner | None = None) -> DataFrame:
    """Licence mentions and notices of every text; one row per input row, in columns of SCHEMA.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z in lower case, counted
    from 0. n_base counts the phrases' places, first_word and last_word are their smallest and largest
    start. labels adds those of covered notices; score is the largest share of a notice that is
    covered, 1 where a phrase stands. A null or empty text has no words, no labels and score 0.
    Repeated rows give repeated results; other columns are ignored. Memory holds one slice of texts.
    """
    scanner = scanner or LicenseScanner()
    schema = to_arrow_schema(StructType.fromDDL(SCHEMA))

    def run(batches):
        for batch in W.slices(batches):
            yield scanner.batch(batch, schema)

    return docs.selectExpr(f"cast(`{doc_id}` as long) doc_id", f"`{text}` text").mapInArrow(run, SCHEMA)
