"""A small recurrent network that finds toxic passages in whole documents."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from wafscope.llm.batches import text_slices
from wafscope.llm.words import word_parts

#: Words in a window and between the starts of two; bytes in a character input;
#: sizes of inputs and of each direction's state.
WINDOW, STEP, CHARACTERS = 32, 16, 5
WIDTH, STATE = 8, 8
#: Windows in a training step.
BATCH = 256
_NAMES = ("parts", "ahead_in", "ahead", "back_in", "back", "attention", "out", "bias")


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _run(gates: np.ndarray, u: np.ndarray, mask: np.ndarray, keep: bool) -> tuple[np.ndarray, list]:
    """States of a gated recurrent layer over ``gates`` (steps, windows, 3 * STATE)."""
    h = np.zeros((gates.shape[1], STATE), np.float32)
    states, saved = np.empty((*gates.shape[:2], STATE), np.float32), []
    for t, x in enumerate(gates):
        inner = h @ u
        zr = _sigmoid(x[:, :2 * STATE] + inner[:, :2 * STATE])
        z, r = zr[:, :STATE], zr[:, STATE:]
        new = np.tanh(x[:, 2 * STATE:] + r * inner[:, 2 * STATE:])
        if keep:
            saved.append((h, z, r, new, inner[:, 2 * STATE:]))
        h = (new + z * (h - new)) * mask[t][:, None]
        states[t] = h
    return states, saved


def _run_back(d_states: np.ndarray, saved: list, u: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the gates and of ``u`` for those of the states."""
    d_gates, d_u = np.empty((*d_states.shape[:2], 3 * STATE), np.float32), np.zeros_like(u)
    carried = np.zeros_like(d_states[0])
    for t in range(len(saved) - 1, -1, -1):
        h, z, r, new, inner = saved[t]
        d = (d_states[t] + carried) * mask[t][:, None]
        d_new = d * (1 - z) * (1 - new * new)
        d_inner = np.concatenate([d * (h - new) * z * (1 - z), d_new * inner * r * (1 - r), d_new * r], 1)
        d_gates[t] = np.concatenate([d_inner[:, :2 * STATE], d_new], 1)
        d_u += h.T @ d_inner
        carried = d_inner @ u.T + d * z
    return d_gates, d_u


class ToxicityModel:
    """Scores windows of words: two gated recurrent layers in opposite directions under one attention pool.

    A word's input is the sum of the vectors of its known parts: the word itself
    and its runs of CHARACTERS bytes, so that unseen endings of a known stem count.
    """

    def __init__(self, known: np.ndarray, seed: int = 7):
        draw = np.random.default_rng(seed)
        shapes = {"parts": (len(known) + 1, WIDTH), "ahead_in": (WIDTH, 3 * STATE), "back_in": (WIDTH, 3 * STATE),
                  "ahead": (STATE, 3 * STATE), "back": (STATE, 3 * STATE), "attention": (2 * STATE,),
                  "out": (2 * STATE,), "bias": (1,)}
        self.known = known
        self.values = {n: draw.normal(0, 0.02 if n == "parts" else 0.3, shapes[n]).astype(np.float32) for n in _NAMES}
        self.values["parts"][-1] = self.values["bias"][0] = 0

    def read(self, texts: list[bytes]) -> tuple[tuple[np.ndarray, np.ndarray], np.ndarray, np.ndarray]:
        """The distinct words' parts, windows of word positions (-1: none), and each window's text."""
        words, text, parts, first = word_parts(texts, CHARACTERS)
        at = np.minimum(np.searchsorted(self.known, parts), len(self.known) - 1)
        at = np.where(self.known[at] == parts, at, len(self.known)) if len(self.known) else np.zeros(len(parts), int)
        counts = np.bincount(text, minlength=len(texts))
        windows = np.maximum(-(-(counts - WINDOW) // STEP), 0) + 1
        owner = np.repeat(np.arange(len(texts)), windows)
        turn = np.arange(len(owner)) - np.repeat(np.cumsum(windows) - windows, windows)
        start = (np.cumsum(counts) - counts)[owner] + turn * STEP
        places = start[:, None] + np.arange(WINDOW)
        inside = places < np.cumsum(counts)[owner][:, None]
        padded = np.append(words, -1).astype(np.int32)
        return (at, first), np.where(inside, padded[np.where(inside, places, -1)], -1), owner

    def _inputs(self, parts: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
        at, first = parts
        sums = np.add.reduceat(self.values["parts"][at], first, axis=0) if len(first) else np.zeros((0, WIDTH))
        return np.concatenate([sums, np.zeros((1, WIDTH))]).astype(np.float32)

    def _forward(self, inputs: np.ndarray, windows: np.ndarray, keep: bool = False):
        v, order = self.values, windows.T
        mask = (order >= 0).astype(np.float32)
        ahead, saved = _run((inputs @ v["ahead_in"])[order], v["ahead"], mask, keep)
        back, saved_back = _run((inputs @ v["back_in"])[order[::-1]], v["back"], mask[::-1], keep)
        states = np.concatenate([ahead, back[::-1]], 2)
        weights = np.exp(np.clip(states @ v["attention"], -30, 30)) * mask
        weights /= np.maximum(weights.sum(0), 1e-9)
        pooled = np.einsum("tb,tbh->bh", weights, states)
        return pooled @ v["out"] + v["bias"][0], (mask, states, weights, pooled, saved, saved_back)

    def window_scores(self, parts, windows: np.ndarray) -> np.ndarray:
        inputs = self._inputs(parts)
        found = [self._forward(inputs, windows[i:i + 2048])[0] for i in range(0, len(windows), 2048)]
        return np.concatenate(found) if found else np.zeros(0, np.float32)

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """The highest probability among all windows of each text."""
        parts, windows, owner = self.read(texts)
        best = np.full(len(texts), -np.inf)
        np.maximum.at(best, owner, self.window_scores(parts, windows))
        return _sigmoid(best)

    def gradients(self, parts, windows: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean logistic loss."""
        v, order = self.values, windows.T
        used, position = np.unique(np.append(windows.ravel(), -1), return_inverse=True)  # -1, no word, comes first
        at, first = parts
        ends = np.append(first[1:], len(at))
        lengths = (ends - first)[used[1:]]
        own = np.repeat(first[used[1:]] - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
        own, begins = at[own], np.cumsum(lengths) - lengths
        inputs = self._inputs((own, begins))
        local = position[:-1].reshape(windows.shape) - 1
        logits, (mask, states, weights, pooled, saved, saved_back) = self._forward(inputs, local, keep=True)
        d_logit = ((_sigmoid(logits) - labels) / len(labels)).astype(np.float32)
        out = {"out": pooled.T @ d_logit, "bias": d_logit.sum(keepdims=True)}
        d_pooled = d_logit[:, None] * v["out"]
        d_weight = np.einsum("tbh,bh->tb", states, d_pooled)
        d_weight = weights * (d_weight - (weights * d_weight).sum(0))
        out["attention"] = np.einsum("tb,tbh->h", d_weight, states)
        d_states = weights[:, :, None] * d_pooled + d_weight[:, :, None] * v["attention"]
        d_ahead, out["ahead"] = _run_back(d_states[:, :, :STATE], saved, v["ahead"], mask)
        d_back, out["back"] = _run_back(d_states[::-1, :, STATE:], saved_back, v["back"], mask[::-1])
        order, d_inputs = local.T, np.zeros_like(inputs)
        for name, d_gates in (("ahead_in", d_ahead), ("back_in", d_back[::-1])):
            flat = d_gates.reshape(-1, 3 * STATE)
            out[name] = inputs[order.ravel()].T @ flat
            np.add.at(d_inputs, order.ravel(), flat @ v[name].T)
        out["parts"] = np.zeros_like(v["parts"])
        np.add.at(out["parts"], own, np.repeat(d_inputs[:-1], lengths, axis=0))
        out["parts"][-1] = 0
        return out


def train(texts: list[bytes], labels: np.ndarray, rounds: int = 5, seed: int = 7) -> ToxicityModel:
    """Fit the network to labelled texts whose toxic passages are not marked.

    The first round learns from random windows under their text's label.  Later
    rounds take each text's highest windows, where a toxic text's passage must
    be, and random windows of clean texts.  A fifth of the texts is held back to
    set the bias, so that 0.7 parts the classes with the fewest errors.
    """
    draw = np.random.default_rng(seed)
    words, text, parts, first = word_parts(texts, CHARACTERS)
    owner = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(parts))))
    # A part is known if enough texts hold it.
    in_texts = np.bincount(np.unique(text * len(first) + words) % max(len(first), 1), minlength=len(first))
    values, at = np.unique(parts, return_inverse=True)
    model = ToxicityModel(values[np.bincount(at, in_texts[owner], len(values)) >= 3 + len(texts) // 500], seed)
    del words, text, parts, first, owner, in_texts, values, at
    read, windows, owner = model.read(texts)
    held = draw.random(len(texts)) < 0.2
    moments = {n: [np.zeros_like(v), np.zeros_like(v)] for n, v in model.values.items()}
    step = 0
    for turn in range(rounds):
        rank = draw.random(len(owner)) if turn == 0 else -model.window_scores(read, windows)
        order = np.lexsort((rank, owner))
        order = order[~held[owner[order]]]
        place = np.arange(len(order)) - np.searchsorted(owner[order], owner[order])
        chosen = order[place < (8 if turn == 0 else 2)]
        if turn:
            clean = np.flatnonzero(labels[owner] == 0)
            chosen = np.concatenate([chosen, draw.choice(clean, min(len(clean), len(chosen) // 2), replace=False)])
        # Small samples are gone through several times.
        chosen = np.concatenate([draw.permutation(chosen) for _ in range(1 + 8_000 // (len(chosen) + 1))])
        for part in np.array_split(chosen, max(1, len(chosen) // BATCH)) if len(chosen) else []:
            step += 1
            for name, slope in model.gradients(read, windows[part], labels[owner[part]]).items():
                mean, square = moments[name]
                mean += 0.1 * (slope - mean)
                square += 0.01 * (slope * slope - square)
                size = 0.01 * np.sqrt(1 - 0.99 ** step) / (1 - 0.9 ** step)
                model.values[name] -= size * mean / (np.sqrt(square) + 1e-7)
    best = np.full(len(texts), -np.inf)
    np.maximum.at(best, owner, model.window_scores(read, windows))
    model.values["bias"] += np.log(0.7 / 0.3) - _boundary(best[held], labels[held])
    return model


def _boundary(scores: np.ndarray, labels: np.ndarray) -> float:
    """The middle of the widest gap among those that part the classes with the fewest errors; 0 without both."""
    order = np.argsort(scores)
    scores, labels = scores[order], labels[order]
    if not 0 < labels.sum() < len(labels):
        return 0.0
    errors = np.cumsum(labels)[:-1] + np.cumsum((1 - labels)[::-1])[::-1][1:]
    gaps = np.where(errors == errors.min(), np.diff(scores), -1)
    return float(scores[gaps.argmax():][:2].mean())


def fit(docs: DataFrame, labels: DataFrame, sample: int = 1500, id_column: str = "doc_id", text_column: str = "text",
        label_column: str = "toxic") -> ToxicityModel:
    """Train on at most ``sample`` labelled documents of each class, chosen by a hash of the id.

    Null ids, labels and texts are left out.  With one class or none to learn
    from, every text gets a score near 0.5 or that of the class.
    """
    marked = labels.select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("label")).where(
        "id IS NOT NULL AND label IN (0, 1)").groupBy("id").agg(F.max("label").alias("label"))
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).where("text IS NOT NULL")
    ids = rows.select("id").join(marked, "id")
    drawn = [ids.where(F.col("label") == label).orderBy(F.xxhash64("id"), "id").limit(sample) for label in (0, 1)]
    chosen = rows.join(F.broadcast(drawn[0].unionByName(drawn[1]).distinct()), "id")
    found = sorted((r["id"], r["text"], r["label"]) for r in chosen.collect())
    return train([text.encode() for _, text, _ in found], np.array([label for _, _, label in found], np.int64))


def score(docs: DataFrame, model: ToxicityModel, text_column: str = "text", score_column: str = "score") -> DataFrame:
    """``docs`` with the probability that each whole text holds a toxic passage.

    All columns and rows stay; null and empty texts are scored as a window
    without words.  A column named ``score_column`` is replaced.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, text_column):
            texts = [text or b"" for text in batch[text_column].cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(model.scores(texts).astype(float))],
                                             [*batch.schema.names, score_column])

    from pyspark.sql.types import DoubleType, StructType

    docs = docs.drop(score_column)
    return docs.mapInArrow(run, StructType([*docs.schema.fields]).add(score_column, DoubleType()))
