"""Language identification by a small bidirectional gated recurrent network over bytes.

The network reads a text's UTF-8 bytes in both directions and gives every byte a probability for each
language; a text's probabilities are the pooled ones of its bytes. It is trained in numpy, by
backpropagation through time, on a bounded sample of labelled texts, and then labels whole texts, whatever
their length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNKNOWN = "und"
HIDDEN = 12
#: Bytes read from one start of the network: long texts are read in such stretches, all of them.
STRETCH = 256
#: Labelled texts per language that training may use, drawn by a hash of the text, and its other settings.
SAMPLE_PER_LANGUAGE = 400
SAMPLE_CHARS = 4000
TRAIN_STEPS = 300
TRAIN_BATCH = 128
TRAIN_BYTES = 64
LEARNING_RATE = 0.02


#: Least pooled probability of a text's language for the text to be kept.
LEAST_SCORE = 0.35


@dataclass
class Direction:
    """One reading direction. Per step: gate z = s(W[byte] + h U), proposal c = t(V[byte] + h R) and
    h' = h + z (c - h); the logistic function s is computed as (1 + tanh(x/2)) / 2, t is tanh."""

    bytes_in: np.ndarray  # 256 x 2H: gates, then proposals
    state_in: np.ndarray  # H x 2H

    def read(self, text: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """States after each byte: ``text`` is (steps, rows), its rows sorted by falling size."""
        steps, rows = text.shape
        width = self.state_in.shape[0]
        out = np.zeros((steps + 1, rows, width), "f4")
        alive = np.searchsorted(-sizes, -np.arange(steps), side="left")
        for t in range(steps):
            n = alive[t]
            h = out[t, :n]
            gates = h @ self.state_in
            gates += self.bytes_in[text[t, :n]]
            np.tanh(gates, out=gates)
            new = gates[:, width:] - h
            new *= gates[:, :width] * np.float32(0.5) + np.float32(0.5)
            np.add(new, h, out=out[t + 1, :n])
        return out


@dataclass
class LanguageModel:
    languages: list[str]
    forward: Direction
    backward: Direction
    weights: np.ndarray  # 2H x languages
    bias: np.ndarray

    def position_scores(self, text: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Log probabilities of each language for each byte, (steps, rows, languages)."""
        return _log_softmax(self._scores(text, sizes)[0])

    def _scores(self, text: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        turned = _turned(text, sizes)
        ahead = self.forward.read(text, sizes)
        behind = self.backward.read(turned, sizes)
        both = np.concatenate([ahead[1:], _turned(behind[1:], sizes)], axis=2)
        return both @ self.weights + self.bias, both, ahead, behind


def _turned(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Each row's first ``size`` steps in reverse order; the rest stays as it is."""
    steps = np.arange(len(values))[:, None]
    at = np.where(steps < sizes, sizes - 1 - steps, steps)
    return values[at, np.arange(values.shape[1])]


def _log_softmax(scores: np.ndarray) -> np.ndarray:
    scores = scores - scores.max(-1, keepdims=True)
    return scores - np.log(np.exp(scores).sum(-1, keepdims=True))


def _backpropagate(reader: Direction, text: np.ndarray, states: np.ndarray, slope: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of a direction's weights from those of its states, from the last step to the first."""
    width = reader.state_in.shape[0]
    d_bytes, d_state = np.zeros_like(reader.bytes_in), np.zeros_like(reader.state_in)
    carried = np.zeros_like(states[0])
    for t in reversed(range(len(text))):
        h = states[t]
        gates = np.tanh(h @ reader.state_in + reader.bytes_in[text[t]])
        z, c = gates[:, :width] * 0.5 + 0.5, gates[:, width:]
        carried = carried + slope[t]
        d_gates = np.concatenate([carried * (c - h) * 0.5, carried * z], axis=1) * (1 - gates * gates)
        np.add.at(d_bytes, text[t], d_gates)
        d_state += h.T @ d_gates
        carried = carried * (1 - z) + d_gates @ reader.state_in.T
    return d_bytes, d_state


def train(texts: list[bytes], labels: list[str], seed: int = 1) -> LanguageModel:
    """Fit a model to labelled texts with Adam, on stretches that start anywhere in them."""
    rng = np.random.default_rng(seed)
    languages = sorted(set(labels))
    small = lambda *shape: (rng.standard_normal(shape) * 0.1).astype("f4")
    model = LanguageModel(languages, *(Direction(small(256, 2 * HIDDEN), small(HIDDEN, 2 * HIDDEN)) for _ in "ab"), small(2 * HIDDEN, len(languages)), small(len(languages)))
    by_language = [[t for t, label in zip(texts, labels) if label == name and t] for name in languages]
    params = [model.forward.bytes_in, model.forward.state_in, model.backward.bytes_in, model.backward.state_in, model.weights, model.bias]
    mean, square = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
    for step in range(1, TRAIN_STEPS + 1):
        rows, target = [], []
        for label in rng.integers(0, len(languages), TRAIN_BATCH):
            if not by_language[label]:
                continue
            text = by_language[label][rng.integers(len(by_language[label]))]
            start = rng.integers(max(1, len(text) - TRAIN_BYTES + 1))
            piece = text[start : start + TRAIN_BYTES]
            rows.append(np.frombuffer((piece * (TRAIN_BYTES // len(piece) + 1))[:TRAIN_BYTES], "u1"))
            target.append(label)
        text, sizes = np.array(rows).T, np.full(len(rows), TRAIN_BYTES)
        scores, both, ahead, behind = model._scores(text, sizes)
        slope = np.exp(_log_softmax(scores))
        slope[:, np.arange(len(target)), target] -= 1
        slope /= slope.shape[0] * slope.shape[1]
        d_both = slope @ model.weights.T
        grads = [
            *_backpropagate(model.forward, text, ahead, d_both[:, :, :HIDDEN]),
            *_backpropagate(model.backward, _turned(text, sizes), behind, _turned(d_both[:, :, HIDDEN:], sizes)),
            np.einsum("trh,trl->hl", both, slope),
            slope.sum((0, 1)),
        ]
        rate = LEARNING_RATE * (1 - step / (TRAIN_STEPS + 1))
        for p, g, m, s in zip(params, grads, mean, square):
            m += 0.1 * (g - m)
            s += 0.001 * (g * g - s)
            p -= (rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)).astype("f4")
    return model


def pooled_probabilities(model: LanguageModel, texts: list[bytes]) -> np.ndarray:
    """For each text, the probability of each language: the mean over all of its bytes."""
    total = np.zeros((len(texts), len(model.languages)))
    pieces = [(i, at) for i, t in enumerate(texts) for at in range(0, len(t), STRETCH)]
    sizes = np.array([min(STRETCH, len(texts[i]) - at) for i, at in pieces], "i8")
    order = np.argsort(-sizes, kind="stable")
    for start in range(0, len(order), 1024):
        part = order[start : start + 1024]
        block = np.zeros((int(sizes[part[0]]), len(part)), "u1")
        for column, k in enumerate(part):
            i, at = pieces[k]
            block[: sizes[k], column] = np.frombuffer(texts[i], "u1", int(sizes[k]), at)
        scores = model._scores(block, sizes[part])[0]
        np.exp(scores, out=scores)
        scores /= scores @ np.ones((scores.shape[2], 1), "f4")
        scores[np.arange(len(block))[:, None] >= sizes[part]] = 0
        np.add.at(total, [pieces[k][0] for k in part], scores.sum(0))
    return total / np.maximum([[len(t)] for t in texts], 1)


def has_letter(text: Column) -> Column:
    return F.coalesce(text, F.lit("")).rlike("\\p{L}")


def train_on(docs: DataFrame) -> LanguageModel | None:
    """A model from at most ``SAMPLE_PER_LANGUAGE`` texts per ``lang``; None if no text with a letter has one.

    Counting first tells how small a hash has to be for a text to be drawn, so the second reading passes on
    little more than the sample. Of a longer text, training sees ``SAMPLE_CHARS`` characters from anywhere in it.
    """
    usable = docs.where(F.col("lang").isNotNull() & has_letter(F.col("text")))
    share = F.lit(0.0)
    for lang, n in usable.groupBy("lang").count().collect():
        share = F.when(F.col("lang") == lang, F.lit(2.0 * SAMPLE_PER_LANGUAGE / n)).otherwise(share)
    draw = F.xxhash64("text", "doc_id")
    start = F.pmod(draw, F.greatest(F.char_length("text") - SAMPLE_CHARS + 1, F.lit(1))).cast("int") + 1
    drawn = usable.where(F.pmod(draw, F.lit(1 << 30)) < share * (1 << 30)).select("lang", draw.alias("draw"), F.substring("text", start, F.lit(SAMPLE_CHARS)).alias("text"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy("draw", "text"))
    rows = drawn.withColumn("place", place).where(F.col("place") <= SAMPLE_PER_LANGUAGE).orderBy("lang", "place").collect()
    return train([r.text.encode("utf-8", "surrogatepass") for r in rows], [r.lang for r in rows]) if rows else None


def identified(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (its pooled probability) for each whole text.

    A text that is NULL or has no letter gets ``UNKNOWN`` and 0, as do all texts without a model.
    """
    names = docs.columns
    shape = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema) + ", lang_pred string, score double"
    if model is None:
        return docs.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0)})

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                known = batch.column("_letters").to_pylist()
                texts = [(t.as_py().encode("utf-8", "surrogatepass") if k else b"") for t, k in zip(batch.column("text"), known)]
                share = pooled_probabilities(model, texts)
                best = share.argmax(1)
                pred = [model.languages[b] if k else UNKNOWN for b, k in zip(best, known)]
                score = np.where(known, np.clip(share.max(1), 0, 1), 0.0)
                yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in names), pa.array(pred), pa.array(score)], names=[*names, "lang_pred", "score"])

    return docs.withColumn("_letters", has_letter(F.col("text"))).mapInArrow(label, shape)


def is_held_out(doc_id: Column, remainder: int) -> Column:
    """One fifth of the documents, by a checksum of the id; a NULL id is used for learning."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == remainder, F.lit(False))


def document_languages(docs: DataFrame) -> DataFrame:
    """Learn from four fifths of the labelled documents and predict the language of every one.

    Returns ``doc_id``, ``held_out`` (not learned from), ``lang_pred`` and ``score``, a row per row of ``docs``.
    """
    held_out = is_held_out(F.col("doc_id"), 0)
    model = train_on(docs.where(~held_out))
    return identified(docs.select("doc_id", held_out.alias("held_out"), "text"), model).drop("text")


def keep_identified(docs: DataFrame) -> DataFrame:
    """``docs`` without the texts whose language cannot be told: those that are NULL or have no letter, and those for
    which no language reaches ``LEAST_SCORE``. Without any known ``lang``, all texts with letters stay."""
    model = train_on(docs.where(~is_held_out(F.col("doc_id"), 0)))
    if model is None:
        return docs.where(has_letter(F.col("text")))
    apart = docs.toDF(*(c if c == "text" else f"_{i}" for i, c in enumerate(docs.columns)))  # no name can clash
    told = identified(apart, model).where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= LEAST_SCORE))
    return told.select(*apart.columns).toDF(*docs.columns)
