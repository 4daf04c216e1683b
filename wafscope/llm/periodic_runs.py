"""Stretches of a text that repeat themselves, found by number-theoretic block convolution at dyadic scales."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from wafscope.llm.batches import text_slices

#: How often a run holds its period at least, and its fewest words.
REPEATS, SHORTEST = 4, 6
#: Numbers transformed or compared at once.
CHUNK = 1 << 19
#: A prime with roots of unity for all sizes up to 2**23, and a generator.
_PRIME, _GENERATOR = 998244353, 3
_P = np.uint64(_PRIME)


def _roots(half: int, inverse: bool) -> np.ndarray:
    root = pow(_GENERATOR, (_PRIME - 1) // (2 * half), _PRIME)
    powers = np.ones(1, np.uint64)
    root = pow(root, -1, _PRIME) if inverse else root
    while len(powers) < half:
        powers = np.concatenate([powers, powers * np.uint64(pow(root, len(powers), _PRIME)) % _P])
    return powers


def _transformed(rows: np.ndarray) -> np.ndarray:
    """Number-theoretic transform of each row, in bit-reversed order."""
    count, size = rows.shape
    half = size // 2
    while half:
        pairs = rows.reshape(count, -1, 2, half)
        a, b = pairs[:, :, 0], pairs[:, :, 1]
        rows = np.stack([(a + b) % _P, (a + _P - b) * _roots(half, False) % _P], 2)
        half //= 2
    return rows.reshape(count, size)


def _restored(rows: np.ndarray) -> np.ndarray:
    """The inverse of :func:`_transformed`."""
    count, size = rows.shape
    half = 1
    while half < size:
        pairs = rows.reshape(count, -1, 2, half)
        a, b = pairs[:, :, 0], pairs[:, :, 1] * _roots(half, True) % _P
        rows = np.stack([(a + b) % _P, (a + _P - b) % _P], 2)
        half *= 2
    return rows.reshape(count, size) * np.uint64(pow(size, -1, _PRIME)) % _P


def recurrences(codes: np.ndarray, blocks: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Where blocks of ``size`` codes come again ``size`` to 2 * ``size`` - 1 places later: starts and distances.

    One convolution per block gives the sums of squared differences to all
    places of the window.  They are exact modulo a prime, so every recurrence is
    found; a sum that is a multiple of the prime would be a false one.
    """
    starts, distances = [], []
    rows = max(1, CHUNK // (2 * size))
    for at in range(0, len(blocks), rows):
        chunk = blocks[at:at + rows]
        block = codes[chunk[:, None] + np.arange(size)].astype(np.uint64) % _P
        window = codes[chunk[:, None] + size + np.arange(2 * size)].astype(np.uint64) % _P
        reversed_block = np.concatenate([block[:, ::-1], np.zeros_like(block)], 1)
        products = _restored(_transformed(reversed_block) * _transformed(window) % _P)[:, size - 1:2 * size - 1]
        squares = np.cumsum(np.concatenate([np.zeros((len(chunk), 1), np.uint64), window * window % _P], 1), 1)
        own = (block * block % _P).sum(1, keepdims=True)
        sums = own + squares[:, size:2 * size] - squares[:, :size] + np.uint64(2) * (_P - products)
        row, place = np.nonzero(sums % _P == 0)
        starts.append(chunk[row])
        distances.append(place + size)
    return np.concatenate(starts), np.concatenate(distances)


def _equal_for(codes: np.ndarray, at: np.ndarray, distance: np.ndarray, step: int) -> np.ndarray:
    """For how many places from ``at`` on, going by ``step``, codes equal those ``distance`` later."""
    length, left, width = np.zeros(len(at), np.int64), np.arange(len(at)), 16
    while len(left):
        found = np.empty(len(left), np.int64)
        rows = max(1, CHUNK // width)
        for start in range(0, len(left), rows):
            part = left[start:start + rows]
            far = distance[part][:, None]
            place = np.clip((at + step * length)[part][:, None] + step * np.arange(width), 0, len(codes) - 1 - far)
            same = codes[place] == codes[place + far]
            found[start:start + rows] = np.where(same.all(1), width, same.argmin(1))
        length[left] += found
        left, width = left[found == width], min(2 * width, CHUNK)
    return length


def periodic_runs(codes: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, lengths and smallest periods of all runs in ``codes``, by start and period.

    A run is a stretch of SHORTEST codes or more, and of REPEATS periods or more,
    that neither neighbour extends.  ``longest`` bounds a run's length.

    A run whose period is at least ``size`` and below twice that holds a whole
    block of ``size`` codes that comes again one period later.  Each such
    distance seeds a run, which grows to both sides while codes stay equal.
    Blocks with a code that does not come again soon enough are left out, as are
    distances that only repeat a shorter period already found.
    """
    edge = int(codes.max(initial=0)) + 1
    codes = np.concatenate([[edge], codes, edge + 1 + np.arange(longest + 2)])  # codes around the text occur once
    order = np.argsort(codes, kind="stable")
    again = np.full(len(codes), len(codes))
    same = codes[order[1:]] == codes[order[:-1]]
    again[order[:-1][same]] = (order[1:] - order[:-1])[same]
    runs = np.zeros((0, 3), np.int64)  # start, end, period
    size = 1
    while REPEATS * size <= longest:
        # Runs of short periods that hold whole blocks cannot hold one another.
        short = runs[(4 * runs[:, 2] <= size) & (runs[:, 1] - runs[:, 0] >= size)]
        short = short[np.argsort(short[:, 0])]

        def reach(place: np.ndarray) -> np.ndarray:
            """The end of the short-period run around each place, -1 without one."""
            if not len(short):
                return np.full(len(place), -1)
            end = short[np.maximum(np.searchsorted(short[:, 0], place, side="right") - 1, 0), 1]
            return np.where((end > place) & (place >= short[0, 0]), end, -1)

        blocks = np.arange(0, len(codes) - longest, size)
        blocks = blocks[np.maximum.reduceat(again, blocks) < 2 * size]
        blocks = blocks[reach(blocks) < blocks + 3 * size]
        if len(blocks):
            start, distance = recurrences(codes, blocks, size)
            end = reach(start)
            fits = (end < start + size) | (reach(start + distance) == end + distance)
            start, distance = start[fits], distance[fits]
            order = np.lexsort((start, distance))
            start, distance = start[order], distance[order]
            first = np.ones(len(start), bool)
            first[1:] = (np.diff(start) != size) | (np.diff(distance) != 0)
            start, distance = start[first], distance[first]
            begin = start - _equal_for(codes, start - 1, distance, -1)
            end = start + _equal_for(codes, start, distance, 1) + distance
            long = end - begin >= np.maximum(SHORTEST, REPEATS * distance)
            found = np.stack([begin, end, distance], 1)[long]
            runs = np.unique(np.concatenate([runs, found]), axis=0)
            # Multiples of a run's period give the same run again.
            runs = runs[np.concatenate([[True], (np.diff(runs[:, :2], axis=0) != 0).any(1)])[:len(runs)]]
        size *= 2
    runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
    return runs[:, 0] - 1, runs[:, 1] - runs[:, 0], runs[:, 2]


def collapse(texts: list[bytes]) -> Iterator[tuple[int, np.ndarray, bytes]]:
    """Each text's number of words, its runs (start, length, period), and its words without the repeats in runs."""
    known: dict[bytes, int] = {}
    words = [text.split() for text in texts]
    codes = [np.fromiter((known.setdefault(word, len(known)) for word in text), np.int64, len(text)) for text in words]
    sizes = np.array([len(text) + 1 for text in words])
    firsts = np.cumsum(sizes) - sizes
    parted = np.concatenate([x for i, code in enumerate(codes) for x in (code, [len(known) + i])])
    start, length, period = periodic_runs(parted, int(sizes.max()) - 1)
    text_of = np.searchsorted(firsts, start, side="right") - 1
    bounds = np.searchsorted(text_of, np.arange(len(texts) + 1))
    for i, text in enumerate(words):
        own = slice(bounds[i], bounds[i + 1])
        runs = np.stack([start[own] - firsts[i], length[own], period[own]], 1)
        if len(runs):
            change = np.zeros(len(text) + 1, np.int64)
            np.add.at(change, runs[:, 0] + runs[:, 2], 1)
            np.add.at(change, runs[:, 0] + runs[:, 1], -1)
            text = [text[k] for k in np.flatnonzero(np.cumsum(change)[:-1] == 0)]
        yield int(sizes[i]) - 1, runs, b" ".join(text)


def collapse_runs(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every row's id, ``n_words``, ``runs`` (start, length, period, in words) and ``text`` without their repeats.

    Words are runs of bytes other than space and 0x09 to 0x0D.  Of each run the
    first period stays.  ``text`` is binary, with one space between words.  Rows
    are neither shuffled nor dropped: null and empty texts have no words and no
    runs, null ids stay, repeated rows each get their result, and other columns
    are ignored.  Memory grows with the longest text of a task.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))
        for batch in text_slices(batches, "text"):
            found = list(collapse([text or b"" for text in batch["text"].cast(pa.binary()).to_pylist()]))
            runs = [[dict(zip(("start", "length", "period"), r)) for r in runs.tolist()] for _, runs, _ in found]
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array([n for n, _, _ in found], pa.int64()), pa.array(runs, kind),
                 pa.array([text for _, _, text in found], pa.binary())], ["id", "n_words", "runs", "text"])

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, n_words long, "
                                "runs array<struct<start: long, length: long, period: long>>, text binary"
                           ).withColumnRenamed("id", id_column)
