"""Score documents with a backoff language model learned from a corpus.

The model is a weighted automaton.  Its states are the words (and the start of a
text).  A state has an arc for each word seen after it; any other word takes the
failure arc to the empty context first, at a weight that depends on how often the
state was visited in learning.  Reading a text from left to right follows one arc a
word, or a failure arc and one from the empty context.

The automaton grows with the corpus, so no task holds it whole.  Documents are
dealt into parts.  A part asks for the counts of its own words and word pairs and
so gets the piece of the automaton that its texts can reach.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.pandas.types import to_arrow_type

from wafscope.llm.batches import text_slices
from wafscope.llm.words import mix, word_hashes
from wafscope.operators.common import materialize

#: Bytes of text in a part, and for each bucket of counts.
PART_BYTES, BUCKET_BYTES = 6 << 20, 12 << 20
#: Added to each word's count.
ADDED = 0.1
#: Failure weights to choose from, for each power of 2 of a state's visits.
WEIGHTS, LEVELS = np.array([0.02, 0.1, 0.2, 0.35, 0.5, 0.65, 0.8, 0.9, 0.95, 0.98, 0.995, 1.0]), 48
_END, _PAIR = np.uint64(0x5851F42D4C957F2D), np.uint64(0x9E3779B97F4A7C15)
_SUMMARY = -1
_KEY = np.uint64((1 << 48) - 1)


def _packed(values: np.ndarray) -> list[bytes]:
    """Unsigned 48-bit or shorter integers; each byte of their width is compressed by itself."""
    planes = values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6].T
    return [pa.compress(plane.tobytes(), codec="zstd", asbytes=True) for plane in planes]


def _unpacked(planes: list[bytes], n: int) -> np.ndarray:
    wide = np.zeros((n, 8), np.uint8)
    for i, plane in enumerate(planes):
        wide[:, i] = np.frombuffer(pa.decompress(plane, n, codec="zstd", asbytes=True), np.uint8)
    return wide.view("<u8").ravel()


def _packed_keys(keys: np.ndarray) -> list[bytes]:
    """Nearly ascending 48-bit keys, as their differences."""
    return _packed(np.diff(keys, prepend=np.uint64(0)) & _KEY)


def _unpacked_keys(planes: list[bytes], n: int) -> np.ndarray:
    return np.cumsum(_unpacked(planes, n), dtype=np.uint64) & _KEY


class _Part:
    """The tokens of a part and its questions about the corpus."""

    def __init__(self, row: dict, buckets: int):
        blob = pa.decompress(row["text"], sum(row["sizes"]), codec="zstd", asbytes=True)
        ends = np.cumsum(row["sizes"]).tolist()
        texts = [blob[a:b] for a, b in zip([0, *ends], ends)]
        words, text = word_hashes(texts)
        order = np.argsort(np.concatenate([text, np.arange(len(texts))]), kind="stable")
        self.words = np.concatenate([words, np.full(len(texts), _END)])[order]
        self.text = np.concatenate([text, np.arange(len(texts))])[order]
        self.count = len(texts)
        self.learned = np.array(row["learned"], bool)[self.text]
        # A text begins in the state that follows another one's end.
        self.before = np.concatenate([[len(self.words) - 1], np.arange(len(self.words) - 1)])
        before = self.words[self.before]
        # The last bit tells words from pairs.  A key's bucket is its range; its place there takes 47 more bits.
        keys = np.concatenate([mix(self.words) | np.uint64(1), mix(before * _PAIR + self.words) & ~np.uint64(1)])
        self.keys, self.place = np.unique(keys, return_inverse=True)
        self.edges = np.array([i * (1 << 64) // buckets for i in range(buckets)], np.uint64)
        self.cuts = np.append(np.searchsorted(self.keys, self.edges), len(self.keys))
        self.spare_bits = np.uint64(max(0, 17 - buckets.bit_length()))

    def questions(self) -> Iterator[tuple[int, int, list[bytes], list[bytes]]]:
        """For each bucket, how many keys, the keys, and how often the learned texts here hold them."""
        counts = np.bincount(self.place[np.concatenate([self.learned] * 2)], minlength=len(self.keys))
        for bucket, (a, b) in enumerate(zip(self.cuts[:-1], self.cuts[1:])):
            place = (self.keys[a:b] - self.edges[bucket]) >> self.spare_bits
            keys = place & ~np.uint64(1) | self.keys[a:b] & np.uint64(1)
            yield bucket, int(b - a), _packed_keys(keys), _packed(counts[a:b])

    def counts(self, answers: list[dict]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """How often the corpus holds each token, the pair it ends, and the state it leaves."""
        totals = np.zeros(len(self.keys))
        for answer in answers:
            a, b = self.cuts[answer["bucket"]:answer["bucket"] + 2]
            totals[a:b] = _unpacked(answer["totals"], b - a)
        word, pair = np.split(totals[self.place], 2)
        return word, pair, word[self.before]


def _totals(table: pa.Table) -> pa.Table:
    """Corpus counts of this bucket's keys, for each part in the order it asked; then its learned words and tokens."""
    sizes = table["size"].to_pylist()
    keys = [_unpacked_keys(k, n) for k, n in zip(table["keys"].to_pylist(), sizes)]
    counts = np.concatenate([_unpacked(c, n) for c, n in zip(table["counts"].to_pylist(), sizes)])
    distinct, place = np.unique(np.concatenate(keys), return_inverse=True)
    total = np.bincount(place, counts, len(distinct)).astype(np.uint64)
    answers = [_packed(part) for part in np.split(total[place], np.cumsum([len(k) for k in keys])[:-1])]
    words = total[distinct & np.uint64(1) == 1]
    bucket = table["bucket"][0].as_py()
    return pa.table({"part": pa.array([*table["part"].to_pylist(), _SUMMARY], pa.int64()),
                     "bucket": pa.array([bucket] * (len(keys) + 1), pa.int32()),
                     "words": pa.array([0] * len(keys) + [int((words > 0).sum())], pa.int64()),
                     "tokens": pa.array([0] * len(keys) + [int(words.sum())], pa.int64()),
                     "totals": pa.array([*answers, []], pa.list_(pa.binary()))})


def _level(visits: np.ndarray) -> np.ndarray:
    return np.log2(np.maximum(visits, 1)).astype(np.int64)


def score(docs: DataFrame, learn: Column, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """log10 probability of every row's whole text, learned from the rows where ``learn`` holds.

    Adds to the id: ``learned``, ``n_tokens`` (words and one end), ``n_known``
    (tokens seen in learning), ``train_tokens``, ``base_score`` (words alone, ADDED
    to each count) and ``score`` (the automaton's).  Words are runs of non-space
    bytes with A-Z in lower case.

    The failure weights are those under which the learned texts are likeliest when
    each token is left out of the counts that predict it.

    Null texts are empty and have the end alone; null ids and repeated rows are
    scored like others, and each repeated row counts in learning.  With nothing to
    learn from, every score is 0.
    """
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part = TaskContext.get().partitionId() << 32
        # Parts are written once and shuffled twice, so they are worth a closer packing.
        codec = pa.Codec("zstd", compression_level=9)
        for batch in text_slices(batches, "text", PART_BYTES):
            texts = [text or b"" for text in batch["text"].cast(pa.binary()).to_pylist()]
            sizes = [len(text) for text in texts]
            one = [pa.array([part]), pa.array([sum(sizes)]), pa.array([batch["id"].to_pylist()], pa.list_(kind)),
                   pa.array([batch["learned"].to_pylist()]), pa.array([sizes]),
                   pa.array([codec.compress(b"".join(texts), asbytes=True)])]
            yield pa.RecordBatch.from_arrays(one, ["part", "bytes", "ids", "learned", "sizes", "text"])
            part += 1

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"),
                       F.coalesce(learn, F.lit(False)).alias("learned"))
    name, kind = rows.schema["id"].dataType.simpleString(), to_arrow_type(rows.schema["id"].dataType)
    parts = materialize(rows.mapInArrow(deal, f"part long, bytes long, ids array<{name}>, learned array<boolean>, "
                                              "sizes array<long>, text binary"))
    buckets = 1 + (parts.agg(F.sum("bytes")).first()[0] or 0) // BUCKET_BYTES

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            asked = [list(x) for x in zip(*_Part(row, buckets).questions())]
            yield pa.RecordBatch.from_arrays([pa.array([row["part"]] * len(asked[0])), pa.array(asked[0], pa.int32()),
                                              *map(pa.array, asked[1:])], ["part", "bucket", "size", "keys", "counts"])

    asked = parts.mapInArrow(ask, "part long, bucket int, size long, keys array<binary>, counts array<binary>")
    totals = materialize(asked.groupBy("bucket").applyInArrow(
        _totals, "part long, bucket int, words long, tokens long, totals array<binary>"))
    vocabulary, size = (n or 0 for n in totals.agg(F.sum("words"), F.sum("tokens")).first())
    answers = totals.where(F.col("part") != _SUMMARY).groupBy("part").agg(
        F.collect_list(F.struct("bucket", "totals")).alias("totals"))
    reached = parts.join(answers, "part")
    room = size + ADDED * (vocabulary + 1)

    def try_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((LEVELS, len(WEIGHTS)))
        for row in (row for batch in batches for row in batch.to_pylist()):
            part = _Part(row, buckets)
            word, pair, state = (x[part.learned] - 1 for x in part.counts(row["totals"]))
            single, arc = (word + ADDED) / room, np.where(state > 0, pair / np.maximum(state, 1), 0)
            for i, weight in enumerate(WEIGHTS):
                weight = np.where(state > 0, weight, 1.0)
                sums[:, i] += np.bincount(_level(state), np.log10((1 - weight) * arc + weight * single), LEVELS)
        yield pa.RecordBatch.from_arrays([pa.array([sums.ravel().tolist()])], ["sums"])

    tried = np.zeros(LEVELS * len(WEIGHTS))
    for pos, total in (reached.mapInArrow(try_weights, "sums array<double>").select(F.posexplode("sums"))
                       .groupBy("pos").agg(F.sum("col")).collect()):
        tried[pos] = total
    best = WEIGHTS[tried.reshape(LEVELS, -1).argmax(1)]

    def traverse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            part = _Part(row, buckets)
            word, pair, state = part.counts(row["totals"])
            failure = np.where(state > 0, best[_level(state)], 1.0)
            single = (word + ADDED) / room if size else np.ones(len(word))
            model = (1 - failure) * pair / np.maximum(state, 1) + failure * single
            base, scored = (np.bincount(part.text, np.log10(p), part.count) for p in (single, model))
            yield pa.RecordBatch.from_arrays(
                [pa.array(row["ids"], kind), pa.array(row["learned"]), pa.array(np.bincount(part.text)),
                 pa.array(np.bincount(part.text, word > 0, part.count).astype(np.int64)),
                 pa.array(np.full(part.count, size, np.int64)), pa.array(base), pa.array(scored)],
                ["id", "learned", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return reached.mapInArrow(traverse, f"id {name}, learned boolean, n_tokens long, n_known long, train_tokens long, "
                                        "base_score double, score double").withColumnRenamed("id", id_column)
