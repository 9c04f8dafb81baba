"""Language identification with a bidirectional gated recurrent network over bytes.

The network reads running text byte by byte in both directions and gives every position a probability
for each language; a document's probability is the mean over all positions inside words. Texts are read
in stretches that overlap, so that a position always knows what stands around it, and that many stretches
run side by side however long a text is. The network is trained in numpy by backpropagation through time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revline.llm import words as W

UNKNOWN = "und"
#: Bytes that a stretch labels, and bytes that are read before and after them.
STRETCH, MARGIN = 512, 48
#: Bytes of a stretch to learn from.
LESSON = 96
#: Stretches that run side by side.
_ABREAST = 512

_ASCII_LETTERS = np.isin(np.arange(256), [*range(0x41, 0x5B), *range(0x61, 0x7B)])


@dataclass
class Direction:
    """One direction's parameters. The gates are, side by side: update, reset, candidate."""

    inputs: np.ndarray
    hidden: np.ndarray

    def forward(self, steps: np.ndarray, live: np.ndarray, keep: list | None = None) -> np.ndarray:
        """States after each step. steps: bytes by (step, stretch); live: where a step is part of its stretch."""
        size = self.hidden.shape[0]
        # sigmoid(x) is (tanh(x / 2) + 1) / 2, so the gates' parameters are halved once for all steps
        halved = np.repeat(np.array([0.5, 1], np.float32), [2 * size, size])
        inputs, of_gates, of_candidate = self.inputs * halved, self.hidden[:, :2 * size] / 2, self.hidden[:, 2 * size:].copy()
        state = np.zeros((steps.shape[1], size), np.float32)
        states = np.zeros((*steps.shape, size), np.float32)
        everywhere = live.all(axis=1)
        for t in range(len(steps)):
            x = inputs.take(steps[t], axis=0)
            gates = state @ of_gates
            gates += x[:, :2 * size]
            np.tanh(gates, out=gates)
            gates += 1
            gates *= 0.5
            update, reset = gates[:, :size], gates[:, size:]
            if not everywhere[t]:
                update *= live[t][:, None]  # outside its stretch, a state stays as it is
            candidate = (reset * state) @ of_candidate
            candidate += x[:, 2 * size:]
            np.tanh(candidate, out=candidate)
            if keep is not None:
                keep.append((state, update, reset, candidate))
            state = np.add(state, update * (candidate - state), out=states[t])
        return states

    def backward(self, steps: np.ndarray, kept: list, slopes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Gradients of inputs and hidden for the loss's slopes at every state."""
        size = self.hidden.shape[0]
        d_inputs, d_hidden = np.zeros_like(self.inputs), np.zeros_like(self.hidden)
        carried = np.zeros(slopes.shape[1:], np.float32)
        for t in reversed(range(len(steps))):
            state, update, reset, candidate = kept[t]
            d_new = carried + slopes[t]
            d_candidate = d_new * update * (1 - candidate ** 2)
            d_reset_state = d_candidate @ self.hidden[:, 2 * size:].T
            d_gates = np.concatenate([d_new * (candidate - state) * update * (1 - update),
                                      d_reset_state * state * reset * (1 - reset)], axis=1)
            d_hidden[:, :2 * size] += state.T @ d_gates
            d_hidden[:, 2 * size:] += (reset * state).T @ d_candidate
            np.add.at(d_inputs, steps[t], np.concatenate([d_gates, d_candidate], axis=1))
            carried = d_new * (1 - update) + d_reset_state * reset + d_gates @ self.hidden[:, :2 * size].T
        return d_inputs, d_hidden


@dataclass
class ByteNetwork:
    """The two directions and the layer that labels a position from both."""

    languages: list[str]
    size: int = 16
    seed: int = 7
    parameters: list[np.ndarray] = field(init=False)

    def __post_init__(self):
        draw = np.random.default_rng(self.seed)
        shapes = [(256, 3 * self.size), (self.size, 3 * self.size)] * 2 + [(2 * self.size + 1, len(self.languages))]
        self.parameters = [(draw.standard_normal(s) * 0.3).astype(np.float32) for s in shapes]

    def _run(self, steps: np.ndarray, live: np.ndarray, kept: tuple | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """States ahead and back, and the probabilities of the languages at every position."""
        p = self.parameters
        ahead = Direction(*p[:2]).forward(steps, live, kept and kept[0])
        back = Direction(*p[2:4]).forward(steps[::-1], live[::-1], kept and kept[1])[::-1]
        scores = ahead @ p[4][:self.size]
        scores += back @ p[4][self.size:-1]
        scores += p[4][-1]
        np.exp(np.clip(scores, -40, 40, out=scores), out=scores)
        # a product with ones sums over the few languages much faster than sum does
        scores /= scores @ np.ones((scores.shape[2], 1), np.float32)
        return ahead, back, scores

    def position_sums(self, steps: np.ndarray, live: np.ndarray, counted: np.ndarray) -> np.ndarray:
        """By stretch: the sum of the probabilities at the counted positions."""
        return np.einsum("twl,tw->wl", self._run(steps, live)[2], counted.astype(np.float32))

    def train(self, steps: np.ndarray, live: np.ndarray, labels: np.ndarray, rounds: int, batch: int, rate: float) -> None:
        """Fit to stretches whose every position carries the stretch's label, with Adam."""
        draw = np.random.default_rng(self.seed)
        mean = [np.zeros_like(p) for p in self.parameters]
        square = [np.zeros_like(p) for p in self.parameters]
        for r in range(1, rounds + 1):
            chosen = draw.integers(0, len(labels), batch)
            s, a = steps[:, chosen], live[:, chosen]
            longest = int(a.any(axis=1).sum())
            s, a = s[:longest], a[:longest]
            kept: tuple[list, list] = ([], [])
            ahead, back, p = self._run(s, a, kept)
            p[:, np.arange(batch), labels[chosen]] -= 1
            slopes = p * (a / np.float32(a.sum()))[:, :, None]
            both = np.concatenate([ahead, back, np.ones((*s.shape, 1), np.float32)], axis=2)
            last = np.einsum("twh,twl->hl", both, slopes)
            down = slopes @ self.parameters[4].T
            grads = [*Direction(*self.parameters[:2]).backward(s, kept[0], down[:, :, :self.size]),
                     *Direction(*self.parameters[2:4]).backward(s[::-1], kept[1], down[::-1, :, self.size:2 * self.size]), last]
            step = rate * min(1.0, 2 * (1 - r / (rounds + 1)))
            for q, g, m, v in zip(self.parameters, grads, mean, square):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                q -= (step * (m / (1 - 0.9 ** r)) / (np.sqrt(v / (1 - 0.99 ** r)) + 1e-8)).astype(np.float32)


def _starts(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The places, moved on to where a character starts."""
    for _ in range(3):
        inner = at < len(data)
        at = at + (inner & (data[np.where(inner, at, 0)] & 0xC0 == 0x80))
    return at


def _steps(data: np.ndarray, begins: np.ndarray, closes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """By (step, stretch): places in data, whether they are part of the stretch, and what the network reads there.

    That is lower case, and a space for all that isn't part of a word.
    """
    at = begins + np.arange(int((closes - begins).max(initial=0)))[:, None]
    live = at < closes
    found = data[np.where(live, at, 0)] if len(data) else at.astype(np.uint8)
    return at, live, np.where(live & W.ALPHANUMERIC[found], W.LOWER[found], 0x20).astype(np.uint8)


class LanguageModel:
    """A trained network with what documents need: words in, languages and scores out."""

    def __init__(self, network: ByteNetwork):
        self.network = network

    def _text_sums(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """By text: the sum of the probabilities of all positions inside words."""
        pieces = -(-np.diff(bounds) // STRETCH)
        text = np.repeat(np.arange(len(pieces)), pieces)
        starts = bounds[text] + STRETCH * (np.arange(len(text)) - np.repeat(np.cumsum(pieces) - pieces, pieces))
        ends = _starts(data, np.minimum(starts + STRETCH, bounds[text + 1]))
        starts = _starts(data, starts)
        begins = _starts(data, np.maximum(starts - MARGIN, bounds[text]))
        closes = _starts(data, np.minimum(ends + MARGIN, bounds[text + 1]))
        sums = np.zeros((len(pieces), len(self.network.languages)))
        order = np.argsort(closes - begins, kind="stable")  # stretches of like length run together
        for i in range(0, len(order), _ABREAST):
            part = order[i:i + _ABREAST]
            at, live, steps = _steps(data, begins[part], closes[part])
            counted = (at >= starts[part]) & (at < ends[part]) & (steps != 0x20)
            np.add.at(sums, text[part], self.network.position_sums(steps, live, counted))
        return sums

    def predict(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages = self.network.languages
        for batch in W.slices(batches):
            data, bounds = W.text_bytes(batch.column("text"))
            share = self._text_sums(data, bounds)
            share /= np.maximum(share.sum(axis=1, keepdims=True), 1e-9)
            letters = np.concatenate([[0], np.cumsum(_ASCII_LETTERS[data])])[bounds]
            told = letters[1:] > letters[:-1]
            for doc in np.flatnonzero(~told & (np.diff(bounds) > 0)).tolist():
                told[doc] = any(map(str.isalpha, batch.column("text")[doc].as_py()))
            best = share.argmax(axis=1)
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"),
                pa.array([languages[b] if t else UNKNOWN for b, t in zip(best.tolist(), told.tolist())]),
                pa.array(np.where(told, np.clip(share.max(axis=1), 0, 1), 0.0))], ["doc_id", "lang_pred", "score"])


def train_language_model(docs: DataFrame, sample_docs: int = 1000, sample_stretches: int = 4, rounds: int = 150,
                         doc_id: str = "doc_id", text: str = "text", lang: str = "lang") -> LanguageModel | None:
    """Fit a model to labelled documents; None if there are none.

    sample_docs: documents per language to learn from, picked by a hash of their id and text length.
    sample_stretches: short stretches taken from each, evenly over its whole text. Rows without text or language
    are left out. These two and the number of languages bound what reaches the Spark driver.
    """
    labelled = docs.select(F.col(text).alias("text"), F.col(lang).alias("lang"), F.xxhash64(
        F.col(doc_id).cast("string"), F.length(text)).alias("pick")).where("text is not null and lang is not null")
    # Three times the wanted rows are let through by hash, so that ranking sees few rows of a frequent language.
    # counts has a row per language, and the model an output for each, so it is small enough to broadcast.
    counts = labelled.groupBy("lang").agg(F.count("*").alias("n"))
    likely = labelled.select("lang", "pick").join(F.broadcast(counts), "lang").where(
        F.pmod("pick", F.lit(1 << 32)) * F.col("n") <= (3 * sample_docs + 100) * (1 << 32))
    ranked = likely.select("lang", "pick").withColumn(
        "rank", F.row_number().over(Window.partitionBy("lang").orderBy("pick"))).where(F.col("rank") <= sample_docs)
    # At most sample_docs keys per language, so they are broadcast and no text is shuffled.
    chosen = labelled.join(F.broadcast(ranked.select("lang", "pick").distinct()), ["lang", "pick"], "left_semi").select("lang", "text")

    def pick_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in W.slices(batches):
            data, bounds = W.text_bytes(batch.column("text"))
            for doc, (a, b) in enumerate(zip(bounds.tolist(), bounds[1:].tolist())):
                at = np.unique(_starts(data, np.linspace(a, max(a, b - LESSON), sample_stretches).astype(np.int64))) if b > a else np.zeros(0, np.int64)
                picked = [data[i:j].tobytes() for i, j in zip(at, _starts(data, np.minimum(at + LESSON, b)))]
                picked = [p for p in picked if W.ALPHANUMERIC[np.frombuffer(p, np.uint8)].any()]
                yield pa.RecordBatch.from_arrays([
                    pa.array([batch.column("lang")[doc].as_py()] * len(picked), pa.string()), pa.array(picked, pa.binary())], ["lang", "stretch"])

    rows = chosen.mapInArrow(pick_stretches, "lang string, stretch binary").toArrow().sort_by([("lang", "ascending"), ("stretch", "ascending")])
    if not rows.num_rows:
        return None
    languages, labels = np.unique(np.array(rows["lang"].to_pylist(), dtype=object).astype(str), return_inverse=True)
    picked = rows["stretch"].to_pylist()
    ends = np.cumsum([len(p) for p in picked])
    _, live, steps = _steps(np.frombuffer(b"".join(picked), np.uint8), np.concatenate([[0], ends[:-1]]), ends)
    even = np.concatenate([np.resize(np.flatnonzero(labels == i), np.bincount(labels).max()) for i in range(len(languages))])
    network = ByteNetwork(languages.tolist())
    network.train(steps[:, even], live[:, even], labels[even], rounds, 192, 0.02)
    return LanguageModel(network)


def identify_languages(docs: DataFrame, model: LanguageModel | None, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id, lang_pred and score (the language's share of all positions) of every row's whole text.

    Null texts, texts without a letter and all texts without a model are "und" with score 0. Equal
    texts get equal results. Other columns are ignored.
    """
    docs = docs.selectExpr(f"cast(`{doc_id}` as long) doc_id", f"`{text}` text")
    if model is None:
        return docs.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    return docs.mapInArrow(model.predict, "doc_id long, lang_pred string, score double")
