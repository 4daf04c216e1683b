"""Quality of documents: learned vectors of hashed words and character runs, averaged over each text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from wafscope.llm.batches import text_slices
from wafscope.llm.words import mix, word_hashes

#: Hash buckets, numbers in a bucket's vector, and lengths of character runs in bytes.
BUCKETS, WIDTH, RUNS = 1 << 18, 12, (2, 3, 4)
#: Features of one text that training sees, and bytes of text handled at once.
SEEN, SLICE = 1024, 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_IS_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


def _bucket(hashes: np.ndarray) -> np.ndarray:
    """A bucket other than 0, which stands for a word that follows itself."""
    return (mix(hashes) >> np.uint64(40)).astype(np.int64) % (BUCKETS - 1) + 1


def features(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hash buckets of features and each one's text, one kind of feature after another.

    Features are words and pairs of successive words, with A-Z in lower case, and
    runs of RUNS bytes as they are, which may hold the white space before or after
    a word.  All pairs of a word and itself share a bucket.
    """
    words, text = word_hashes(texts)
    yield _bucket(words), text
    same_text = text[1:] == text[:-1]
    pairs = np.where(words[1:] == words[:-1], 0, _bucket(words[:-1] * _BASE + words[1:]))
    yield pairs[same_text], text[1:][same_text]
    data = np.frombuffer(b" ".join([b"", *texts, b""]), np.uint8)
    owner = np.repeat(np.arange(len(texts)), [len(text) + 1 for text in texts])
    space = _IS_SPACE[data]
    letters = np.where(space, 0x20, data).astype(np.uint64)
    run = letters
    for size in range(2, max(RUNS) + 1):
        run = run[:-1] * _BASE + letters[size - 1:]
        if size in RUNS and len(run):
            inner = sum(space[i:i + len(run)] for i in range(1, size - 1)) if size > 2 else space[1:] & space[:-1]
            at = np.flatnonzero(inner == 0)
            yield _bucket(run[at] + np.uint64(size)), owner[np.minimum(at, len(owner) - 1)]


class QualityModel:
    """A bucket's part in the difference of the two classes' outputs, and the bias."""

    def __init__(self, parts: np.ndarray, bias: float = 0.0):
        self.parts, self.bias = parts, bias

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """Probability of class 1; a text's output is the mean over all its features."""
        total, count = np.zeros(len(texts)), np.zeros(len(texts), np.int64)
        for buckets, text in features(texts):
            total += np.bincount(text, self.parts[buckets], len(texts))
            count += np.bincount(text, minlength=len(texts))
        return 1 / (1 + np.exp(-np.clip(total / np.maximum(count, 1) + self.bias, -30, 30)))


def _parting(outputs: np.ndarray, labels: np.ndarray) -> float:
    """The output that parts the classes with the fewest errors; 0 without both."""
    order = np.argsort(outputs)
    outputs, labels = outputs[order], labels[order]
    if not 0 < labels.sum() < len(labels):
        return 0.0
    cut = int(np.argmin(np.cumsum(labels)[:-1] - np.cumsum(1 - labels)[:-1]))
    return float(outputs[cut:cut + 2].mean())


def train(samples: list[np.ndarray], labels: np.ndarray, rounds: int = 8, boundary: float = 0.3,
          seed: int = 7) -> QualityModel:
    """Stochastic gradient descent over texts given as buckets of their features.

    A text's vector is the mean of its features' vectors; a softmax over two
    outputs gives its class.  A fifth of the texts is held back to set the bias,
    so that ``boundary`` parts the classes with the fewest errors.
    """
    draw = np.random.default_rng(seed)
    vectors = draw.uniform(-1 / WIDTH, 1 / WIDTH, (BUCKETS, WIDTH)).astype(np.float32)
    out = np.zeros((WIDTH, 2), np.float32)
    counted = [np.unique(sample, return_counts=True) for sample in samples]
    texts = [(buckets, (n / max(n.sum(), 1)).astype(np.float32)) for buckets, n in counted]
    held = draw.random(len(texts)) < 0.2
    learned = np.flatnonzero(~held)
    steps, done = rounds * len(learned), 0
    for _ in range(rounds):
        for i in draw.permutation(learned):
            buckets, weight = texts[i]
            rate = 0.5 * (1 - done / steps)
            done += 1
            mean = weight @ vectors[buckets]
            odds = np.exp(mean @ out - (mean @ out).max())
            slope = odds / odds.sum()
            slope[labels[i]] -= 1
            back = out @ slope
            out -= rate * np.outer(mean, slope)
            vectors[buckets] -= rate * np.outer(weight * len(buckets), back)
    model = QualityModel(vectors @ (out[:, 1] - out[:, 0]))
    found = np.array([weight @ model.parts[buckets] for buckets, weight in texts])
    model.bias = float(np.log(boundary / (1 - boundary))) - _parting(found[held], labels[held])
    return model


def fit(docs: DataFrame, labels: DataFrame, sample: int = 1500, boundary: float = 0.3, id_column: str = "doc_id",
        text_column: str = "text", label_column: str = "quality") -> QualityModel:
    """Train on at most ``sample`` labelled documents of each class, chosen by a hash of the id.

    Tasks turn whole texts into features and send ``SEEN`` random ones of each, so
    what reaches the driver does not grow with the texts.  Null ids, labels and
    texts are left out; of rows that share an id one counts, and of its labels
    the highest.  Without labels every text gets the same score.
    """
    marked = labels.select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("label")).where(
        "id IS NOT NULL AND label IN (0, 1)").groupBy("id").agg(F.max("label").alias("label"))
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).where("text IS NOT NULL")
    ids = marked.join(rows.select("id"), "id", "left_semi")
    drawn = [ids.where(F.col("label") == label).orderBy(F.xxhash64("id"), "id").limit(sample) for label in (0, 1)]
    chosen = rows.join(F.broadcast(drawn[0].unionByName(drawn[1])), "id")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", SLICE):
            seen = []
            for text in batch["text"].cast(pa.binary()).to_pylist():
                buckets = np.concatenate([found for found, _ in features([text])])
                if len(buckets) > SEEN:
                    buckets = np.random.default_rng(len(text)).choice(buckets, SEEN, replace=False)
                seen.append(buckets.astype("<i4").tobytes())
            yield pa.RecordBatch.from_arrays([batch["id"], batch["label"], pa.array(seen, pa.binary())],
                                             ["id", "label", "seen"])

    kind = chosen.schema["id"].dataType.simpleString()
    found = (chosen.select("id", "label", "text").mapInArrow(read, f"id {kind}, label int, seen binary")
             .groupBy("id", "label").agg(F.min("seen").alias("seen")).collect())
    found.sort(key=lambda r: r["id"])
    return train([np.frombuffer(r["seen"], "<i4") for r in found], np.array([r["label"] for r in found], np.int64),
                 boundary=boundary)


def score(docs: DataFrame, model: QualityModel, text_column: str = "text", score_column: str = "score") -> DataFrame:
    """``docs`` with the probability that each whole text is of quality.

    All columns and rows stay; null, empty and blank texts have few features or
    none and get what the bias and these say.  Memory grows with the longest text
    of a task.  A column named ``score_column`` is replaced.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, text_column, SLICE):
            texts = [text or b"" for text in batch[text_column].cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(model.scores(texts))],
                                             [*batch.schema.names, score_column])

    from pyspark.sql.types import DoubleType, StructType

    docs = docs.drop(score_column)
    return docs.mapInArrow(run, StructType([*docs.schema.fields]).add(score_column, DoubleType()))
