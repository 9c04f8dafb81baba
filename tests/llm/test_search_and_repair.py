"""Vector search, source wording and conversation repair against plain one-at-a-time versions.

All texts, chat turns and vectors are made up for the tests.
"""

import hashlib
import heapq
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from revline.llm import conversation_repair, jobs
from revline.llm.source_divergence import source_divergence
from revline.llm.vector_search import top_matches, whole_numbers


def best_of_each(vectors, queries, k):
    """Score every pair of integer vectors, padded with zeros."""
    found = []
    for q in queries:
        scores = sorted((-sum(a * b for a, b in zip(vectors[q], v)), i) for i, v in vectors.items() if i != q)
        found += [(q, rank, i, -score) for rank, (score, i) in enumerate(scores[:k], 1)]
    return sorted(found)


@pytest.mark.parametrize("size,dims,block_rows", [(3, 2, 10), (150, 3, 20), (150, 8, 1000)])
def test_top_matches(spark, size, dims, block_rows):
    draw = random.Random(size + dims)
    vectors = {7 * i: [draw.randint(-40, 40) * (1 + (i % 11 == 0) * 50) for _ in range(dims)] for i in range(size)}
    for i in list(vectors)[size // 2:size // 2 + size // 3]:
        vectors[i] = [5] * dims  # equal vectors, so that scores tie
    vectors[7 * size] = [3]
    odd = [(None, [1] * dims, "x"), (-1, None, "x"), (-2, [1, None], "x")]
    rows = spark.createDataFrame([(i, v, "x") for i, v in vectors.items()] + odd, "vec_id long, vector array<long>, rank string").repartition(3)
    found = top_matches(rows, F.col("vec_id") % 2 == 0, 5, pivots=6, block_rows=block_rows)
    assert found.columns == ["query_id", "rank", "vec_id", "score"]
    assert sorted(map(tuple, found.collect())) == best_of_each(vectors, [i for i in vectors if i % 2 == 0], 5)


def test_top_matches_beyond_doubles_and_without_vectors(spark):
    vectors = {0: [2 ** 30 + 1, 3], 1: [2 ** 30, 5], 2: [2 ** 30, 4]}
    rows = spark.createDataFrame(list(vectors.items()), "vec_id long, vector array<long>")
    assert sorted(map(tuple, top_matches(rows, F.lit(True), 2).collect())) == best_of_each(vectors, vectors, 2)
    assert top_matches(rows.where("false"), F.lit(True)).count() == 0


def test_whole_numbers(spark):
    rows = [([0.5, -0.001],), ([float("nan")],), ([1.0, None],), ([float("inf")],), (None,), ([],)]
    found = spark.createDataFrame(rows, "e array<float>").select(whole_numbers("e")).collect()
    assert [r[0] for r in found] == [[128, -1], None, None, None, None, []]


def plain_divergence(rows, min_docs, top):
    counts, holding = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        lowered = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lowered)
        counts[lang or "", source or ""].update(terms)
        holding[lang or ""].update(set(terms))
    share = lambda count, total, size: 1 + 10 ** 9 * (count + 1) // (total + size)
    found = []
    for lang, docs in holding.items():
        kept = [t for t, n in docs.items() if n >= min_docs]
        sources = [s for l, s in counts if l == lang]
        total = {s: sum(counts[lang, s][t] for t in kept) for s in sources}
        shares = {s: {t: share(counts[lang, s][t], total[s], len(kept)) for t in kept} for s in sources}
        whole = {t: share(sum(counts[lang, s][t] for s in sources), sum(total.values()), len(kept)) for t in kept}
        for s in sources:
            pairs = [(-sum((p - shares[o][t]) ** 2 // shares[o][t] for t, p in shares[s].items()), o.encode(), o) for o in sources if o != s]
            terms = [(-((p - whole[t]) ** 2 // whole[t]), t.encode(), t) for t, p in shares[s].items() if counts[lang, s][t] and p > whole[t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                found += [(lang, s, part, item, -value, rank) for rank, (value, _, item) in enumerate(items, 1)]
    return sorted(found)


def test_source_divergence(spark):
    draw = random.Random(5)
    words = ["The", "the", "é", "Ähre", "x", "don't", "a1b", "z" * 300, "日本"] + [f"w{chr(97 + i)}{chr(97 + i // 26)}" for i in range(90)]
    rows = [(" ".join(draw.choices(words, weights=[9] * 9 + [1] * 90, k=draw.randint(0, 30))), draw.choice(["en", "de", None]), draw.choice(["web", "ß", "a", None]))
            for _ in range(120)]
    rows += [(None, "en", "silent"), ("", "fr", "a"), ("!!", "fr", "b"), ("alone", "it", "a"), rows[0], rows[0], ("word " * 5000, "en", "web")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "text string, lang string, source string, value int").repartition(4)
    found = source_divergence(docs, top_terms=7)
    assert found.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert sorted(map(tuple, found.collect())) == plain_divergence(rows, 3, 7)
    assert source_divergence(docs.where("false")).count() == 0


def cheapest_repair(turns):
    """Try edits in order of cost, then of their letters, until the conversation is sound."""
    seen, faults = set(), []
    for turn in turns:
        blank = not re.search(r"[^\x20\x09-\x0D]", turn[1])
        cut = not re.search(r"[.!?][\x20\x09-\x0D]*\Z", turn[1])
        faults.append("blank" if blank else "duplicate" if turn in seen else "truncated" if cut else "")
        seen.add(turn)
    waiting, known = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, at, said, kept = heapq.heappop(waiting)
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", said):
            return faults, cost, audit, kept
        if (at, said[-1:]) in known:
            continue
        known.add((at, said[-1:]))
        steps = [("I", 2, 0, r, "") for r in ("user", "assistant")]
        if at < len(turns):
            role, text = turns[at]
            waiting.append((cost + 3, audit + "D", at + 1, said, kept))
            if faults[at] not in ("blank", "duplicate"):
                extra = faults[at] == "truncated"
                steps += [("K", extra, 1, role, text)] + [("R", 2 + extra, 1, r, text) for r in ("user", "assistant")]
        waiting += [(cost + c, audit + e, at + taken, said + role[0], (*kept, (role, text)))
                    for e, c, taken, role, text in steps if re.fullmatch("s?(ua)*u?", said + role[:1])]
        heapq.heapify(waiting)


@pytest.mark.parametrize("piece_turns", [4, 1000])
def test_repaired_conversations(spark, piece_turns):
    draw = random.Random(3)
    texts = ["Yes.", "No!", "Why? ", "cut off", "", " \n", "Sure.", None] + [f"Text {i}." for i in range(12)]
    roles = ["user", "assistant"] * 4 + ["system", "tool", "User", None]
    rows = [(c, draw.choice([t, t, t, t + 1, None]), draw.choice(roles), draw.choice(texts)) for c in range(60) for t in range(c % 17)]
    found, repaired = conversation_repair.repair_conversations(
        spark.createDataFrame([(*r, "x") for r in rows + [(None, 1, "user", "Lost.")]], "conv_id long, turn long, role string, text string, piece string"), piece_turns)
    digests = {r[0]: r[1] for r in conversation_repair.transcript_digests(repaired).collect()}
    found = {r.conv_id: r for r in found.collect()}
    assert found.keys() == {r[0] for r in rows}
    for c, got in found.items():
        turns = sorted(((t is not None, t or 0, " " if r is None else r, " " if x is None else x) for i, t, r, x in rows if i == c))
        faults, cost, audit, kept = cheapest_repair([t[2:] for t in turns])
        numbers = [t[1] for t in turns if t[0]]
        assert (got.cost, got.audit) == (cost, audit)
        assert (got.blank, got.duplicate, got.truncated) == tuple(map(faults.count, ("blank", "duplicate", "truncated")))
        assert got.illegal == sum(a[2][:1] + b[2][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
        assert got.gaps == (max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0)
        assert digests.get(c) == (hashlib.sha256("\n".join(map(":".join, kept)).encode()).hexdigest() if kept else None)


def test_repair_of_no_turns(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert jobs.repaired_digest(none).count() == 0
