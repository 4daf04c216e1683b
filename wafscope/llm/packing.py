"""Pack tokenised documents into training sequences of equal length and balanced cost."""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from wafscope.llm.batches import text_slices, texts_of

#: How the vocabulary's texts are split before merging.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: The same for texts without two white-space characters in a row; looking
#: ahead costs the matcher a third of its speed.
PLAIN_SPLIT = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s"
SPACES = re.compile(r"\s\s")
SPECIAL = "<|endoftext|>"
#: Tokens that are packed together; bounds a task's memory.
GROUP_TOKENS = 4_000_000


class ByteTokenizer:
    """Byte-level BPE ids of whole texts, as unsigned 32-bit integers."""

    def __init__(self, rank_file: str):
        import tiktoken

        with open(rank_file, "rb") as lines:
            ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}
        self.full, self.plain = (
            tiktoken.Encoding("byte_bpe", pat_str=split, mergeable_ranks=ranks, special_tokens={SPECIAL: len(ranks)})
            for split in (SPLIT, PLAIN_SPLIT))

    def encode(self, text: str) -> np.ndarray:
        bpe = self.full if SPACES.search(text) else self.plain
        return bpe.encode_to_numpy(text, allowed_special="all")


def balance(lengths: list[int], size: int, linear: float, quadratic: float) -> list[tuple[int, int, int, int]]:
    """Place documents in sequences: (document, start, length, sequence), each in its sequence's order.

    Whole sequences are cut off each document first.  What remains goes, longest
    first, to the cheapest sequence that has room; a piece that fits nowhere is
    cut to fill the sequence with the most room.
    """
    placed, rest = [], []
    sequence = 0
    for doc, n in enumerate(lengths):
        for start in range(0, n - size + 1, size):
            placed.append((doc, start, size, sequence))
            sequence += 1
        if n % size:
            rest.append((n % size, doc, n - n % size))
    count = -(-sum(n for n, _, _ in rest) // size)
    room, cost = np.full(count, size), np.zeros(count)
    for n, doc, start in sorted(rest, key=lambda piece: (-piece[0], piece[1])):
        while n:
            fits = room >= n
            at = int(np.where(fits, cost, np.inf).argmin()) if fits.any() else int(room.argmax())
            part = min(n, int(room[at]))
            placed.append((doc, start, part, sequence + at))
            room[at] -= part
            cost[at] += linear * part + quadratic * part * part
            n, start = n - part, start + part
    return placed


def pack(docs: DataFrame, rank_file: str, size: int = 2048, end_id: int = 1, linear: float = 1.0,
         quadratic: float = 1 / 2048, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Cut and place every document's ids (its text's, then ``end_id``) in sequences of ``size`` tokens.

    One row per piece: the id, ``start`` in the document, ``length``, ``ids``
    (little-endian unsigned 32-bit), ``doc_tokens``, ``sequence_id`` and
    ``offset`` in the sequence.  A piece of n tokens costs
    ``linear * n + quadratic * n * n``.  Each task packs its own rows in groups of
    about ``GROUP_TOKENS`` tokens and only the last sequence of a group has
    padding worth the name, so nothing is shuffled.  Null or empty texts give a
    piece of ``end_id`` alone; null ids and repeated rows are kept as they are.
    """
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        tokenizer = ByteTokenizer(rank_file)
        end = np.array([end_id], "<u4").tobytes()
        first = TaskContext.get().partitionId() << 32
        names, ids, held = [], [], 0

        def flush() -> Iterator[pa.RecordBatch]:
            nonlocal first
            placed = sorted(balance([len(x) // 4 for x in ids], size, linear, quadratic), key=lambda p: p[3])
            offset, last = 0, -1
            rows = []
            for doc, start, n, sequence in placed:
                offset = 0 if sequence != last else offset
                rows.append((names[doc], start, n, ids[doc][start * 4:(start + n) * 4], len(ids[doc]) // 4,
                             first + sequence, offset))
                offset, last = offset + n, sequence
            first += last + 1
            for i in range(0, len(rows), 5_000):
                columns = zip(*rows[i:i + 5_000])
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

        schema = None
        for batch in text_slices(batches, "text"):
            schema = schema or pa.schema([("id", batch["id"].type), ("start", pa.int64()), ("length", pa.int64()),
                                          ("ids", pa.binary()), ("doc_tokens", pa.int64()),
                                          ("sequence_id", pa.int64()), ("offset", pa.int64())])
            names += batch["id"].to_pylist()
            encoded = [tokenizer.encode(text).astype("<u4").tobytes() + end for text in texts_of(batch, "text")]
            ids += encoded
            held += sum(map(len, encoded)) // 4
            if held >= GROUP_TOKENS:
                yield from flush()
                names, ids, held = [], [], 0
        if ids:
            yield from flush()

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(place, f"id {kind}, start long, length long, ids binary, doc_tokens long, "
                                  "sequence_id long, offset long").withColumnRenamed("id", id_column)
