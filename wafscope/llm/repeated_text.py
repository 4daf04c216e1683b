"""Cut out passages that already stand in another document, by grouping text suffixes to a limited depth.

Suffixes are grouped, not ordered, by fingerprints that look no deeper than the
length asked for.  A suffix's key is the smallest fingerprint of the short
strings inside its first ``length`` bytes: equal passages have equal ones, and
neighbouring suffixes mostly share theirs, so one key stands for a run of them.
Keys that only one document holds end there.  Suffixes under the others are
grouped by a fingerprint of the whole passage, and these groups are the repeats.

Texts travel in blocks of many documents.  Each pass sends a block's keys or
passages to buckets by the leading bits of the key, once however often a block holds
them, and the answers come back as bits in the same order.  A short string amid
ever differing text makes a new passage at each place, all under one key.  Such
a key's passages are not sent; the fingerprint of every whole string in them is,
to a bucket of its own, so that no bucket grows with a frequent line.

Passages may also be measured in words.  A text is then a sequence of its words'
fingerprints in place of bytes, and all strings under shared keys are spread.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from wafscope.llm.batches import text_slices
from wafscope.llm.words import _BASE, _INVERSE, _IS_SPACE, _powers, mix
from wafscope.operators.common import materialize

#: Bytes (or words) of the short strings whose fingerprints are the keys.
SHORT = 20
#: Bytes of text in a block, and for each bucket.
BLOCK_BYTES, BUCKET_BYTES = 3 << 20, 4 << 20
#: Part of a bucket that the passages under one key may fill before they are spread.
KEY_PART = 16
_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
_NO_ID = np.iinfo(np.int64).max


def _pack(blob: bytes) -> bytes:
    return len(blob).to_bytes(8, "little") + pa.compress(blob, codec="zstd", asbytes=True)


def _unpack(blob: bytes) -> bytes:
    return pa.decompress(blob[8:], int.from_bytes(blob[:8], "little"), codec="zstd", asbytes=True)


class _Hashes:
    """Hashes of any ranges of a sequence of random values, from running sums."""

    def __init__(self, values: np.ndarray):
        self.sums = _powers(_BASE, len(values))
        self.sums[1:] = values * self.sums[:-1]
        self.sums[0] = 0
        np.cumsum(self.sums, dtype=np.uint64, out=self.sums)
        self.scale = _powers(_INVERSE, len(values))

    def every(self, size: int) -> np.ndarray:
        """Of the ``size`` values from each position on."""
        return mix((self.sums[size:] - self.sums[:-size]) * self.scale[:len(self.sums) - size])

    def ranges(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.scale[starts] + (ends - starts).astype(np.uint64))


def _least_ahead(values: np.ndarray, width: int) -> np.ndarray:
    """The least of ``width`` values from each position on."""
    span = 1
    while span * 2 <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions start, start + 1, ... of every range, one after another."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())


def _words(text: np.ndarray, text_starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word begins and ends.

    Spaces part words.  Chinese and Japanese are written without them, so that
    each of their characters (U+3000 to U+9FFF) is a word.
    """
    space, wide = _IS_SPACE[text], (text >= 0xE3) & (text <= 0xE9)
    new = wide.copy()
    new[1:] |= space[:-1]
    new[3:] |= wide[:-3]
    new[text_starts[text_starts < len(text)]] = True
    new &= ~space
    begins, stops = np.flatnonzero(new), np.flatnonzero(new | space)
    return begins, np.append(stops, len(text))[np.searchsorted(stops, begins, side="right")]


class _Block:
    """A block's documents in id order, and the runs of suffixes that share a key.

    ``data`` has the texts' bytes or the fingerprints of their words; ``starts``,
    ``sizes`` and all places count in it.
    """

    def __init__(self, blob: bytes, length: int, buckets: int, words: bool):
        self.rows, self.length = pa.ipc.open_stream(_unpack(blob)).read_all(), length
        self.edges = np.array([i * (1 << 64) // buckets for i in range(1, buckets)], np.uint64)
        texts = [text or b"" for text in self.rows["_text"].to_pylist()]
        self.ids = self.rows["_id"].to_numpy()
        self.text_sizes = self.sizes = np.array([len(text) for text in texts], np.int64)
        self.text = self.data = np.frombuffer(b"".join(texts), np.uint8)
        self.text_starts = self.starts = np.cumsum(self.sizes) - self.sizes
        self.words = words
        if words:
            self.begins, ends = _words(self.text, self.text_starts)
            self.data = _Hashes(_VALUES[self.text]).ranges(self.begins, ends)
            self.starts = np.searchsorted(self.begins, self.text_starts)
            self.sizes = np.diff(np.append(self.starts, len(self.begins)))
        places = _ranges(self.starts, np.maximum(self.sizes - length + 1, 0))
        if not len(places):
            self.run = self.count = self.key = self.doc = self.keys = np.zeros(0, np.int64)
            self.cuts = np.zeros(buckets + 1, np.int64)
            return
        self.hashes = _Hashes(self.data if words else _VALUES[self.data])
        # Least values lie close to 0; spread again, they fill all buckets alike.
        least = mix(_least_ahead(self.hashes.every(SHORT), length - SHORT + 1)[places])
        new = np.flatnonzero(np.concatenate([[True], (least[1:] != least[:-1]) | (np.diff(places) != 1)]))
        self.run, self.count = places[new], np.diff(np.append(new, len(places)))  # first suffix and number of each run
        self.doc = np.searchsorted(self.starts, self.run, side="right") - 1
        self.keys, self.key = np.unique(least[new], return_inverse=True)
        self.cuts = self._cut(self.keys)

    def _cut(self, values: np.ndarray) -> np.ndarray:
        """Where each bucket begins in sorted values, and their end."""
        return np.concatenate([[0], np.searchsorted(values, self.edges), [len(values)]])

    def asked(self) -> Iterator[tuple[int, bytes]]:
        """For each bucket, six bytes for every key: five of its own and one about its passages here.

        That one has a bit for keys that several documents hold, and the power of
        two that the passages' size reaches, in units of two lengths.
        """
        low = np.full(len(self.keys), _NO_ID)
        high = np.full(len(self.keys), np.iinfo(np.int64).min)
        np.minimum.at(low, self.key, self.ids[self.doc])
        np.maximum.at(high, self.key, self.ids[self.doc])
        size = np.bincount(self.key, self.count + self.length - 1, len(self.keys)) / (2 * self.length)
        short = self.keys.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6].copy()
        short[:, 5] = np.ceil(np.log2(np.maximum(size, 1))).astype(np.uint8) | (low < high).astype(np.uint8) << 7
        for bucket, (a, b) in enumerate(zip(self.cuts[:-1], self.cuts[1:])):
            if b > a:
                yield bucket, short[a:b].tobytes()

    def passages(self, shared: dict[int, bytes]) -> None:
        """Find the runs under shared keys, and the places of all suffixes under those that are spread."""
        repeated, spread = np.zeros((2, len(self.keys)), bool)
        for bucket, answer in shared.items():
            a, b = self.cuts[bucket:bucket + 2]
            bits = (b - a + 7) // 8
            repeated[a:b] = np.unpackbits(np.frombuffer(answer[:bits], np.uint8), count=b - a)
            spread[a + np.frombuffer(answer[bits:], "<u4").astype(np.int64)] = True
        if self.words:
            spread = repeated
        self.live = np.flatnonzero((repeated & ~spread)[self.key])
        runs = np.flatnonzero(spread[self.key])
        self.places = _ranges(self.run[runs], self.count[runs])

    def distinct(self) -> None:
        """Find the distinct passages and, under spread keys, strings; each one's first place and bucket."""
        starts, counts = self.run[self.live], self.count[self.live]
        hashes = self._hashes(starts, starts + counts + self.length - 1)
        _, self.first, self.same = np.unique(hashes, return_index=True, return_inverse=True)
        # Buckets in turn; documents are in id order, so a first place has the smallest id.
        bucket = np.searchsorted(self.cuts, self.key[self.live][self.first], side="right") - 1
        order = np.argsort(bucket, kind="stable")
        place = np.empty_like(order)
        place[order] = np.arange(len(order))
        self.first, self.same, self.bucket = self.first[order], place[self.same], bucket[order]
        hashes = self._hashes(self.places, self.places + self.length)
        self.strings, self.string_first, self.string_same = np.unique(hashes, return_index=True, return_inverse=True)
        self.string_cuts = self._cut(self.strings)

    def _hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return self.hashes.ranges(starts, ends) if len(starts) else np.zeros(0, np.uint64)

    def owners(self, places: np.ndarray) -> np.ndarray:
        """Ids of the documents that hold these places."""
        return self.ids[np.searchsorted(self.starts, places, side="right") - 1]

    def in_bytes(self, gone: np.ndarray) -> np.ndarray:
        """Flags of ``data`` as flags of the texts' bytes; a word's go on to the next word."""
        if not self.words:
            return gone
        text_ends = np.repeat(self.text_starts + self.text_sizes, self.sizes)
        stops = np.minimum(np.append(self.begins, len(self.text))[1:], text_ends)
        edges = (np.bincount(self.begins[gone], minlength=len(self.text) + 1)
                 - np.bincount(stops[gone], minlength=len(self.text) + 1))
        return np.cumsum(edges)[:len(self.text)] > 0

    def asked_passages(self) -> Iterator[tuple[int, bytes]]:
        """For each bucket, its passages and its strings' fingerprints, with the smallest id here that holds each."""
        runs, string_ids = self.live[self.first], self.owners(self.places[self.string_first])
        for bucket in np.union1d(self.bucket, np.flatnonzero(np.diff(self.string_cuts))):
            part = runs[slice(*np.searchsorted(self.bucket, [bucket, bucket + 1]))]
            strings = slice(*self.string_cuts[bucket:bucket + 2])
            text = self.data[_ranges(self.run[part], self.count[part] + self.length - 1)]
            numbers = [[len(part), strings.stop - strings.start], self.ids[self.doc[part]], self.count[part],
                       string_ids[strings], self.strings[strings].view(np.int64)]
            yield int(bucket), _pack(np.concatenate(numbers).astype(np.int64).tobytes() + text.tobytes())


def _blocks(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import pyarrow.compute as pc

        from pyspark import TaskContext

        number = TaskContext.get().partitionId() << 32
        for batch in text_slices(batches, text_column, BLOCK_BYTES):
            ids = pc.fill_null(batch[id_column].cast(pa.int64()), _NO_ID)
            texts = batch[text_column].cast(pa.binary())
            rest = [name for name in batch.schema.names if name != text_column]
            table = pa.table([ids, texts, *(batch[name] for name in rest)], ["_id", "_text", *(f"c_{n}" for n in rest)])
            table = table.take(np.argsort(ids.to_numpy(), kind="stable"))
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, table.schema) as out:
                out.write_table(table)
            yield pa.RecordBatch.from_arrays(
                [pa.array([number]), pa.array([sum(len(t or b"") for t in texts.to_pylist())]),
                 pa.array([_pack(sink.getvalue().to_pybytes())])], ["block", "bytes", "rows"])
            number += 1

    return docs.mapInArrow(build, "block long, bytes long, rows binary")


def _answer_keys(most: float, table: pa.Table) -> pa.Table:
    """For each block, bits of the keys in this bucket that more than one document holds, and a list of those to spread.

    These are the shared keys whose passages take more than ``most`` units in all blocks.
    """
    asked = [np.frombuffer(blob, np.uint8).reshape(-1, 6) for blob in table["asked"].to_pylist()]
    ends = np.cumsum([len(part) for part in asked])[:-1]
    asked = np.concatenate(asked)
    wide = np.zeros((len(asked), 8), np.uint8)
    wide[:, :5] = asked[:, :5]
    _, key, counts = np.unique(wide.view("<u8").ravel(), return_inverse=True, return_counts=True)
    shared = counts > 1
    np.logical_or.at(shared, key, asked[:, 5] >> 7 > 0)
    spread = shared & (np.bincount(key, np.exp2(asked[:, 5] & 127), len(counts)) > most)
    bits = [np.packbits(shared[part]).tobytes() + np.flatnonzero(spread[part]).astype("<u4").tobytes()
            for part in np.split(key, ends)]
    return pa.table([table["block"], table["bucket"], pa.array(bits, pa.binary())], ["block", "bucket", "answer"])


def _answer_passages(length: int, table: pa.Table) -> pa.Table:
    """Bits of the suffixes in this bucket whose first ``length`` bytes also stand in a smaller document."""
    hashes, ids, counts = [], [], []
    for blob in table["asked"].to_pylist():
        raw = _unpack(blob)
        n, m = np.frombuffer(raw, np.int64, 2)
        docs, suffixes, string_ids, strings = np.split(np.frombuffer(raw, np.int64, 2 * (n + m), 16), [n, 2 * n, 2 * n + m])
        if n:
            sizes = suffixes + length - 1
            places = _ranges(np.cumsum(sizes) - sizes, suffixes)
            hashes.append(_Hashes(_VALUES[np.frombuffer(raw, np.uint8, offset=16 * (1 + n + m))]).every(length)[places])
            ids.append(np.repeat(docs, suffixes))
        hashes.append(strings.view(np.uint64))
        ids.append(string_ids)
        counts.append(suffixes.sum() + m)
    hashes, ids = np.concatenate(hashes), np.concatenate(ids)
    order = np.argsort(hashes)
    hashes, ids = hashes[order], ids[order]
    groups = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]]))
    least = np.repeat(np.minimum.reduceat(ids, groups), np.diff(np.append(groups, len(ids))))
    repeated = np.empty(len(ids), bool)
    repeated[order] = ids > least
    bits = [_pack(np.packbits(part).tobytes()) for part in np.split(repeated, np.cumsum(counts)[:-1])]
    return pa.table([table["block"], table["bucket"], pa.array(bits, pa.binary())], ["block", "bucket", "answer"])


def _exchange(asked: DataFrame, answer: Callable[[pa.Table], pa.Table], name: str) -> DataFrame:
    """Answer each bucket's questions and gather the answers of each block."""
    answers = asked.groupBy("bucket").applyInArrow(answer, "block long, bucket int, answer binary")
    return answers.groupBy("block").agg(F.collect_list(F.struct("bucket", "answer")).alias(name))


def _one_by_one(batches: Iterator[pa.RecordBatch], work: Callable[[dict], pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``work`` on each row, so that a task holds one block and its arrays at a time."""
    for batch in batches:
        for i in range(batch.num_rows):
            yield work(batch.slice(i, 1).to_pylist()[0])


def _answers(row: dict, name: str) -> dict[int, bytes]:
    return {x["bucket"]: x["answer"] for x in row[name] or []}


def _removed(block: _Block, answers: dict[int, bytes]) -> np.ndarray:
    """Whether each byte of the block belongs to a repeated passage."""
    counts = block.count[block.live]
    sent = counts[block.first]
    offsets = np.cumsum(sent) - sent
    flags, string_flags = np.zeros(sent.sum(), bool), np.zeros(len(block.strings), bool)
    for bucket, bits in answers.items():
        a, b = np.searchsorted(block.bucket, [bucket, bucket + 1])
        n, strings = sent[a:b].sum(), slice(*block.string_cuts[bucket:bucket + 2])
        found = np.unpackbits(np.frombuffer(_unpack(bits), np.uint8), count=n + strings.stop - strings.start)
        if n:
            flags[offsets[a]:offsets[a] + n] = found[:n]
        string_flags[strings] = found[n:]
    # Copies within the block repeat their first place if that has a smaller id, or share its answer.
    docs = block.ids[block.doc[block.live]]
    copy = np.repeat(docs > docs[block.first][block.same], counts)
    hit = flags[_ranges(offsets[block.same], counts)] | copy
    docs = block.owners(block.places)
    string_hit = string_flags[block.string_same] | (docs > docs[block.string_first][block.string_same])
    places = np.concatenate([_ranges(block.run[block.live], counts)[hit], block.places[string_hit]])
    edges = np.bincount(places, minlength=len(block.data) + 1) - np.bincount(places + block.length,
                                                                             minlength=len(block.data) + 1)
    return block.in_bytes(np.cumsum(edges)[:len(block.data)] > 0)


def remove_repeats(docs: DataFrame, length: int = 50, words: bool = False, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """``docs`` without the bytes of any ``length``-byte string that also starts in a document with a smaller id.

    Texts are taken as UTF-8 and judged as they came in, so overlapping strings
    all count.  ``text_column`` becomes the bytes that are left (binary);
    ``n_bytes``, ``n_removed`` and ``n_spans`` (runs of removed bytes) are added
    and replace columns of those names.  With ``words``, ``length`` counts words
    whatever space is between them, and each word goes with the space after it.

    Null texts count as empty.  Rows with a null id come after all others; rows
    with equal ids take nothing from each other.  All rows are returned.
    """
    if length < SHORT:
        raise ValueError(f"length must be at least {SHORT}")
    docs = docs.drop("n_bytes", "n_removed", "n_spans")
    names = docs.columns
    blocks = materialize(_blocks(docs, id_column, text_column))
    buckets = 1 + (blocks.agg(F.sum("bytes")).first()[0] or 0) // BUCKET_BYTES

    def ask_keys(row: dict) -> pa.RecordBatch:
        return _questions(row["block"], list(_Block(row["rows"], length, buckets, words).asked()))

    def found(row: dict) -> _Block:
        block = _Block(row["rows"], length, buckets, words)
        block.passages(_answers(row, "keys"))
        block.distinct()
        return block

    def ask_passages(row: dict) -> pa.RecordBatch:
        return _questions(row["block"], list(found(row).asked_passages()))

    def cut(row: dict) -> pa.RecordBatch:
        block = found(row)
        gone = _removed(block, _answers(row, "passages"))
        starts, sizes = block.text_starts, block.text_sizes
        ends = starts + sizes
        total = np.concatenate([[0], np.cumsum(gone)])
        begins = gone & ~np.concatenate([[False], gone])[:-1]
        begins[starts[sizes > 0]] = gone[starts[sizes > 0]]
        spans = np.concatenate([[0], np.cumsum(begins)])
        kept = block.text[~gone].tobytes()
        at = np.arange(len(block.text) + 1) - total
        texts = [kept[at[a]:at[b]] for a, b in zip(starts, ends)]
        columns = [pa.array(texts, pa.binary()) if name == text_column else block.rows[f"c_{name}"].combine_chunks()
                   for name in names]
        numbers = [sizes, total[ends] - total[starts], spans[ends] - spans[starts]]
        return pa.RecordBatch.from_arrays([*columns, *(pa.array(n) for n in numbers)], out.names)

    most = BUCKET_BYTES / KEY_PART / (2 * length)

    def answer_keys(table: pa.Table) -> pa.Table:
        return _answer_keys(most, table)

    def answer_passages(table: pa.Table) -> pa.Table:
        return _answer_passages(length, table)

    questions = "block long, bucket int, asked binary"
    keys = materialize(_exchange(blocks.select("block", "rows").mapInArrow(lambda rows: _one_by_one(rows, ask_keys), questions), answer_keys, "keys"))
    with_keys = blocks.select("block", "rows").join(keys, "block", "left")
    passages = _exchange(with_keys.mapInArrow(lambda rows: _one_by_one(rows, ask_passages), questions), answer_passages, "passages")
    out = StructType([StructField(f.name, BinaryType()) if f.name == text_column else f for f in docs.schema]
                     + [StructField(name, LongType()) for name in ("n_bytes", "n_removed", "n_spans")])
    return with_keys.join(passages, "block", "left").mapInArrow(lambda rows: _one_by_one(rows, cut), out)


def _questions(block: int, asked: list[tuple[int, bytes]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([block] * len(asked), pa.int64()), pa.array([bucket for bucket, _ in asked], pa.int32()),
         pa.array([blob for _, blob in asked], pa.binary())], ["block", "bucket", "asked"])
