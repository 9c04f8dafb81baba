"""The corpus operators against plain one-row-at-a-time versions, on small rows with odd ones among them.

All texts are made up for the tests, chat turns and licence lines too.
"""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from revline.llm import chat_format, decontaminate, jobs, language_id, license_scan, line_dedup, lm_score, mixing, simhash, substring_dedup
from revline.llm import words as W
from revline.llm.components import components
from revline.llm.exact_dedup import DigestIndex

SCHEMA = "doc_id long, text string, lang string, source string, n_words string, fingerprint int, row double, place string"
SPACED = re.compile(r"[^\x20\x09-\x0D]+")
ALPHANUMERIC = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def prose(seed, size, alphabet="abcdefgh"):
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(alphabet, k=draw.randint(1, 6))) for _ in range(size))


@pytest.fixture(scope="module")
def texts():
    base = prose(1, 60)
    shared = prose(2, 20)
    odd = [None, "", " \t\n ", "x", "x", "!!! ...", "é ß Ñandú ÉCOLE", "A b\x0bc\x1fd", "Under the MIT License, mit license MIT  License",
           "apache\nlicense general public license", base, base, base.replace(" ", "\n"), base + " tail", "head " + base,
           prose(3, 30) + " " + shared + " " + prose(4, 30), shared + " " + prose(5, 5), prose(6, 9) + " " + shared,
           prose(7, 20000), "word" * 5000]
    return {10 * i + 3: t for i, t in enumerate(odd)} | {7: base, 1000: prose(8, 13), 1001: prose(8, 13)}


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None, None, "clash", 1, 0.5, "clash") for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def none(docs):
    return docs.where("false")


def by_id(frame, *columns):
    rows = frame.select("doc_id", *columns).collect()
    found = {r[0]: tuple(r)[1:] for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.mark.parametrize("kind,pattern", [(W.SPACED, SPACED), (W.ALPHANUMERIC, ALPHANUMERIC)])
def test_words_and_window_hashes(texts, kind, pattern):
    lowered = [lower(t) for t in texts.values()]
    words = W.split(pa.array(["skipped", *lowered])[1:], kind)
    plain = [[w.encode() for w in pattern.findall(t)] for t in lowered]
    assert words.counts.tolist() == [len(p) for p in plain]
    flat = [w for p in plain for w in p]
    assert [words.data[a:b].tobytes() for a, b in zip(words.starts, words.ends)] == flat
    for length in (1, 2, 5, 13):
        hashes = W.windows(words.hashes(), length)
        runs = [tuple(flat[i:i + length]) for i in range(len(flat) - length + 1)]
        assert len(set(runs)) == len(set(hashes.tolist())) == len(set(zip(runs, hashes.tolist())))


def test_license_scan(docs, texts, none):
    got = by_id(license_scan.scan_licenses(docs), "n_words", "n_base", "first_word", "last_word", "base_labels")
    for i, text in texts.items():
        words = ALPHANUMERIC.findall(lower(text))
        places = [(k, label) for phrase, label in license_scan.PHRASES.items() for k in range(len(words))
                  if words[k:k + len(phrase.split())] == phrase.split()]
        starts = [k for k, _ in places]
        assert got[i] == (len(words), len(places), min(starts, default=None), max(starts, default=None),
                          ",".join(sorted({label for _, label in places})))
    assert license_scan.scan_licenses(none).count() == 0


def test_license_notice_with_changed_words_is_one_span(spark):
    label, notice = license_scan.NOTICES[1]
    words = notice.split()
    words[12] = "changed"
    row = license_scan.scan_licenses(spark.createDataFrame([(1, "x y " + " ".join(words) + " z")], "doc_id long, text string")).first()
    assert row.labels == label and 0.8 < row.score < 1
    assert row.spans[0].first_word == 2 and row.spans[0].last_word == row.n_words - 2


def test_exact_dedup_and_a_later_batch(spark, docs, texts, none, scratch):
    groups = defaultdict(list)
    for i, text in texts.items():
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(i)
    index = DigestIndex(spark, scratch + "/index", 4)
    expected = {i: (min(g), len(g), i == min(g), hashlib.sha256(t.encode()).digest()) for t, g in groups.items() for i in g}
    columns = ("keep_id", "group_size", "kept", "digest")
    assert by_id(index.add(docs), *columns) == expected
    assert by_id(index.add(docs), *columns) == expected
    later = by_id(index.add(spark.createDataFrame([(1, "x"), (2, "new")], "doc_id long, text string")), *columns[:3])
    assert later == {1: (33, 1, False), 2: (2, 1, True)}
    assert index.read().count() == len(groups) + 1 and index.add(none).count() == 0


def plain_fingerprint(text, size=4):
    words = SPACED.findall(lower(text))
    shingles = [" ".join(words[k:k + size]) for k in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups(docs, texts, none):
    got = by_id(simhash.near_duplicates(docs), "fingerprint", "component_id")
    prints = {i: plain_fingerprint(t) for i, t in texts.items()}
    group = {i: i for i in prints}
    for _ in prints:
        group = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 4) for i in prints}
    assert {i: (f % (1 << 64), c) for i, (f, c) in got.items()} == {i: (prints[i], group[i]) for i in prints}
    assert simhash.near_duplicates(none).count() == 0


def test_gray_index_finds_the_groups_of_all_pairs():
    draw = np.random.default_rng(3)
    seeds = draw.integers(0, 1 << 63, 60, dtype=np.uint64)
    flips = np.uint64(1) << draw.integers(0, 64, (4, 900), dtype=np.uint64)
    prints = np.unique(np.repeat(seeds, 15) ^ np.bitwise_xor.reduce(flips, axis=0))
    a, b = simhash.GrayIndex(prints, 4, 0).links()
    own = np.arange(len(prints))
    own[a] = b
    near = np.bitwise_count(prints[:, None] ^ prints[None]) <= 4
    label = np.arange(len(prints))
    while (label != (best := np.where(near, label[None], len(prints)).min(axis=1))).any():
        label = best
    assert len(set(zip(own.tolist(), label.tolist()))) == len(set(own.tolist())) == len(set(label.tolist()))


def test_near_fingerprints_agree_in_two_blocks():
    draw = random.Random(4)
    for _ in range(500):
        flips = sum(1 << bit for bit in draw.sample(range(64), 4))
        assert any(flips & mask == 0 for mask in simhash.block_masks(4))


def test_components_of_a_long_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(50, 90)] + [(200, i) for i in range(100, 150)] + [(5, 5), (None, 1)]
    got = {r.node: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 50 for i in range(50, 91)} | {i: 100 for i in [*range(100, 150), 200]}


@pytest.mark.parametrize("slice_bytes", [W.SLICE_BYTES, 300])
def test_substring_removal(docs, texts, none, slice_bytes):
    words = {i: SPACED.findall(t or "") for i, t in texts.items()}
    first = {}
    for i in sorted(words, reverse=True):
        first.update({tuple(words[i][k:k + 13]): i for k in range(len(words[i]) - 12)})
    got = by_id(substring_dedup.remove_repeated(docs, slice_bytes=slice_bytes), "n_words", "n_removed", "kept")
    for i, own in words.items():
        gone = {k + j for k in range(len(own) - 12) if first[tuple(own[k:k + 13])] < i for j in range(13)}
        assert got[i] == (len(own), len(gone), " ".join(w for k, w in enumerate(own) if k not in gone))
    assert substring_dedup.remove_repeated(none).count() == 0


def test_benchmark_overlap(spark, docs, texts, none):
    items = {1: prose(2, 20), 2: "x", 3: "MIT license", 4: None, 5: "", 12: prose(2, 20), 6: prose(99, 40)}
    bench = spark.createDataFrame(list(items.items()), "item_id long, text string")
    windows = defaultdict(set)
    for i, text in items.items():
        words = ALPHANUMERIC.findall(lower(text))
        for k in range(max(1, len(words) - 9) if words else 0):
            windows[tuple(words[k:k + 10])].add(str(i))
    got = by_id(decontaminate.benchmark_overlap(docs, bench), "n_words", "n_hit", "n_items", "items")
    for i, text in texts.items():
        words, hit, found = ALPHANUMERIC.findall(lower(text)), set(), set()
        for size in {len(w) for w in windows}:
            for k in range(len(words) - size + 1):
                if own := windows.get(tuple(words[k:k + size])):
                    hit |= set(range(k, k + size))
                    found |= own
        assert got[i] == (len(words), len(hit), len(found), sorted(found))
    assert decontaminate.benchmark_overlap(none, bench).count() == 0
    assert decontaminate.benchmark_overlap(docs, bench.where("false")).where("n_hit > 0").count() == 0


def test_benchmark_overlap_of_a_long_text_full_of_matches(spark):
    item = prose(31, 30)
    text = " ".join(f"{prose(i, 7)} yes" for i in range(500)) + " " + " ".join([item] * 400)
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    bench = spark.createDataFrame([(1, item), (2, "Yes"), (3, "a b c d e f g h i j k")], "item_id long, text string")
    words = ALPHANUMERIC.findall(text)
    windows = {tuple(item.split()[k:k + 10]) for k in range(21)}
    hit = {k for k, w in enumerate(words) if w == "yes"}
    for k in range(len(words)):
        if tuple(words[k:k + 10]) in windows:
            hit |= set(range(k, k + 10))
    assert by_id(decontaminate.benchmark_overlap(docs, bench), "n_words", "n_hit", "items") == {1: (len(words), len(hit), ["1", "2"])}


def test_digest_index_opened_anew_with_other_partitions(spark, scratch):
    docs = spark.createDataFrame([(i, prose(i, 5)) for i in range(100)], "doc_id long, text string")
    index = DigestIndex(spark, f"{scratch}/index", 3)
    assert index.add(docs).where("kept").count() == 100
    spark.sql(f"DROP TABLE {index.table}")  # as in a new session; the files stay
    reopened = DigestIndex(spark, f"{scratch}/index", 5)
    assert reopened.add(docs.selectExpr("doc_id + 1000 doc_id", "text")).where("kept").count() == 0
    assert reopened.read().count() == 100


@pytest.mark.parametrize("order,given", [(3, {}), (3, {"slice_bytes": 300}), (4, {"order": 4, "slice_bytes": 300}), (1, {"order": 1})])
def test_lm_scores(docs, texts, none, order, given):
    words = {i: ALPHANUMERIC.findall(lower(t)) for i, t in texts.items()}
    grams = {i: Counter(tuple(w[k:k + n]) for n in range(1, order + 1) for k in range(len(w) - n + 1)) for i, w in words.items()}
    total = sum(grams.values(), Counter())
    size = sum(map(len, words.values()))
    got = by_id(lm_score.score_documents(docs, **given), "n_words", "log_score")
    for i, own in words.items():
        left = lambda gram: total[tuple(gram)] - grams[i][tuple(gram)]
        score = 0.0
        for k in range(len(own)):
            word = math.log(max(left(own[k:k + 1]), 0.5) / size)
            for n in range(1, min(order - 1, k) + 1):
                if left(own[k - n:k + 1]):
                    word = math.log(left(own[k - n:k + 1]) / left(own[k - n:k]))
                else:
                    word += math.log(lm_score.BACKOFF)
            score += word
        assert got[i][0] == len(own) and got[i][1] == pytest.approx(score)
    assert lm_score.score_documents(none).count() == 0


def test_language_id_on_held_out_texts(spark, none):
    letters = {"aa": "abcdeé", "bb": "defghi"}
    rows = [(i, prose(i, 12, letters[lang]), lang) for i in range(120) for lang in [("aa", "bb")[i % 2]]]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.train_language_model(frame.where("doc_id < 80"), rounds=60)
    got = by_id(language_id.identify_languages(frame.where("doc_id >= 80"), model), "lang_pred")
    assert sum(got[i] == (lang,) for i, _, lang in rows[80:]) >= 38
    odd = spark.createDataFrame([(1, None), (2, "12 !"), (3, "ж"), (4, "a" * 5000)], "doc_id long, text string")
    assert [v == ("und",) for _, v in sorted(by_id(language_id.identify_languages(odd, model), "lang_pred").items())] == [True, True, False, False]
    assert language_id.train_language_model(none) is None
    assert by_id(language_id.identify_languages(odd, None), "lang_pred", "score")[4] == ("und", 0.0)


def test_language_network_reads_stretches_as_running_text():
    """Wherever a long text is cut, its positions count once, and a short text is read exactly as a whole."""
    model = language_id.LanguageModel(language_id.ByteNetwork(["aa", "bb"]))
    texts = pa.array([None, "", "é" * 3000, "x" + "жш " * 2000, "a b", "版" * 10])
    data, bounds = W.text_bytes(texts)
    sums = model._text_sums(data, bounds).sum(axis=1)
    assert sums == pytest.approx([0, 0, 6000, 8001, 2, 30], rel=1e-4)
    alone = [model._text_sums(*W.text_bytes(texts[i:i + 1]))[0] for i in range(len(texts))]
    assert np.allclose(alone, model._text_sums(data, bounds), rtol=1e-3)


def test_language_gradients_match_differences():
    draw = np.random.default_rng(1)
    steps, live = draw.integers(97, 103, (6, 3)).astype(np.uint8), np.arange(6)[:, None] < [6, 4, 2]
    one = language_id.Direction(draw.standard_normal((256, 12)) * 0.5, draw.standard_normal((4, 12)) * 0.5)
    slopes = draw.standard_normal((6, 3, 4)) * live[:, :, None]
    kept = []
    one.forward(steps, live, kept)
    for parameter, gradient in zip((one.inputs, one.hidden), one.backward(steps, kept, slopes.astype(np.float32))):
        for place in [(0, 1), (2, 6), (3, 11)]:
            place = (place[0] + (97 if parameter is one.inputs else 0), place[1])
            loss = []
            for change in (0.01, -0.02):
                parameter[place] += change
                loss.append((one.forward(steps, live) * slopes).sum())
            parameter[place] += 0.01
            assert gradient[place] == pytest.approx((loss[0] - loss[1]) / 0.02, abs=0.02)


def test_recurring_lines_go_but_for_one_document(spark):
    rows = [(i, f"{prose(i, 8)}\nPage {i} of the daily report\nok\n", i) for i in range(8)] + [(20, None, 0), (21, "", 0), (None, "\n", 0)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, place int")
    got = by_id(line_dedup.drop_recurring_lines(frame), "text", "place")
    assert got[0] == rows[0][1:] and got[20] == (None, 0) and got[21] == ("", 0) and got[None] == ("\n", 0)
    assert all(got[i] == (f"{prose(i, 8)}\n", i) for i in range(1, 8))
    assert line_dedup.drop_recurring_lines(frame.where("false")).count() == 0


def test_lines_with_a_variable_word_share_a_template(spark):
    names = "ada bob cleo dan eve finn".split()
    frame = spark.createDataFrame([(i, f"this report was written by {n} for the daily news") for i, n in enumerate(names)], "doc_id long, text string")
    assert [t for _, (t,) in sorted(by_id(line_dedup.drop_recurring_lines(frame), "text").items())][1:] == [""] * 5


def test_rows_of_numbers_stay_but_numbered_notes_go(spark):
    rows = [f"{i} {i * 7} {i * i + 3}\nTotal {i} {i + 1} {i + 2}\nPage {i} of the daily report\nPage {i} of 90" for i in range(8)]
    frame = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    got = by_id(line_dedup.drop_recurring_lines(frame), "text")
    assert got == {i: (text if i == 0 else "\n".join(text.split("\n")[:2]),) for i, text in enumerate(rows)}


def test_short_lines_and_lines_without_plain_spaces_recur(spark):
    same = ["Of.", "And so", "版权所有，未经许可不得转载。", "สงวนลิขสิทธิ์", "home\tnews\tabout us"]
    frame = spark.createDataFrame([(i, "\n".join([*same, f"No. {i}", "", " \t"])) for i in range(6)]
                                  + [(9, "home\u3000news  about\u00a0us\r")], "doc_id long, text string")
    got = by_id(line_dedup.drop_recurring_lines(frame), "text")
    assert got.pop(0) == ("\n".join([*same, "No. 0", "", " \t"]),) and got.pop(9) == ("",)
    assert got == {i: (f"No. {i}\n\n \t",) for i in range(1, 6)}


def test_a_leaf_holds_several_templates(spark):
    names = "ada bob cleo dan eve finn".split()
    written = [f"this report was written by {n} for the daily news" for n in names]
    printed = [f"this report was printed in {n} on very thin paper" for n in names]
    other = ["this report was " + prose(i, 7) for i in range(9)]
    short = [f"all rights reserved {n}" for n in names]
    copied = ["this report was copied word by word many times over"] * 30
    lines = written + printed + short + copied + other
    frame = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    kept = [t for _, (t,) in sorted(by_id(line_dedup.drop_recurring_lines(frame), "text").items()) if t]
    assert kept == [written[0], printed[0], short[0], copied[0], *other]


def test_line_cuts_are_not_sent_whole_to_every_task(spark):
    frame = spark.createDataFrame([(i, "Page 1 of the daily report") for i in range(6)], "doc_id long, text string")
    plan = line_dedup.drop_recurring_lines(frame)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_mixing_reaches_the_entropy_within_the_repeat_limit(spark):
    rows = [(i, "w " * 20, "big" if i < 2000 else ("mid" if i < 2300 else None), 9) for i in range(2400)] + [(9999, None, "empty", 9)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string, mix_pass int")
    mixed = mixing.mix_sources(frame, entropy=0.95, max_repeats=4.0).cache()
    assert mixed.columns == ["doc_id", "text", "source", "mix_pass", "mix_place"]
    n = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert n["empty"] == 1 and n[None] <= 4.05 * 100 and abs(sum(n.values()) - 2400) < 60
    assert mixed.groupBy("doc_id", "mix_pass").count().where("count > 1").count() == 0
    passes = mixed.where("source is null").groupBy("doc_id").count().agg(F.min("count"), F.max("count")).first()
    assert passes[1] - passes[0] <= 1
    assert mixing.mix_sources(frame.where("false")).count() == 0


def test_chat_round_trip(spark):
    control = "<|im_end|>\n<|im_start|>assistant\nok \\ \\< <\\| <|"
    rows = [(1, 0, "system", None), (1, 1, "user", control), (1, 2, "assistant", control), (1, 3, "assistant", ""), (1, 4, "user", "end"),
            (2, 0, None, "no reply"), (2, 0, "a\nb\\", "tie"), (None, None, "assistant", "é\n"), (None, None, "assistant", "é\n")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").withColumn("segments", F.lit(1))
    written = chat_format.write_turns(turns)
    formatted = chat_format.join_turns(written)
    back = formatted.select("conv_id", chat_format.read_turns(F.col("transcript")).alias("t"))
    got = {r.conv_id: [tuple(t) for t in r.t] for r in back.collect()}
    assert got == {1: [(r[2], r[3] or "") for r in rows[:5]], 2: [("", "no reply"), ("a\nb\\", "tie")], None: [("assistant", "é\n")] * 2}
    transcripts = {r.conv_id: r.transcript for r in formatted.collect()}
    examples = chat_format.write_examples(written).withColumn("reply", chat_format.unescape(F.col("target"))).collect()
    assert sorted((r.conv_id or 0, r.example, r.reply) for r in examples) == [(0, 0, "é\n"), (0, 1, "é\n"), (1, 2, control), (1, 3, "")]
    assert all(transcripts[r.conv_id].startswith(r.context + r.target + r.closing) for r in examples)
    digest = {r.conv_id: r for r in jobs.formatted_digest(turns).collect()}
    assert (digest[1].n_turns, digest[1].loss_chars, digest[2].loss_chars) == (5, len(control), 0)
    for i, own in got.items():
        assert digest[i].turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in own).encode()).hexdigest()
        assert digest[i].example_chars == sum(len(e.context + e.target + e.closing) for e in examples if e.conv_id == i)
    assert digest[1].loss_sha256 == hashlib.sha256(control.encode()).hexdigest()
    assert jobs.formatted_digest(turns.where("false")).count() == 0


def test_a_long_conversation_is_read_back_whole(spark):
    """The turns are made up."""
    size = 4000
    turns = spark.range(size).selectExpr("5L conv_id", "id turn", "if(id % 2 = 0, 'user', 'assistant') role", "repeat(concat('é<|', id, ' '), 100) text")
    texts = [f"é<|{i} " * 100 for i in range(size)]
    got = jobs.formatted_digest(turns).first()
    assert got.n_turns == size and got.loss_sha256 == hashlib.sha256("".join(texts[1::2]).encode()).hexdigest()
    whole = "".join(f"{('user', 'assistant')[i % 2]}\n{t}\n" for i, t in enumerate(texts))
    assert got.turns_sha256 == hashlib.sha256(whole.encode()).hexdigest()
