"""The best segmentations of whole texts into SentencePiece pieces, and texts from pieces."""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from wafscope.llm.batches import text_slices

SPACE = "▁"
#: Characters whose arcs are in memory at a time.
BLOCK = 1 << 17
#: Stands before every word; no character has this code.
BORDER = 0x110000


def distinct_words(texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The distinct words of all texts, each word of each text as a position among them, and words up to each text's end.

    No piece holds a space after another character, so each run of spaces with
    what follows is a word with a lattice of its own.  As in the model, a space
    stands before every text and U+2581 is one.
    """
    import pyarrow.compute as pc

    texts = pc.replace_substring(pc.fill_null(texts, "").cast(pa.large_string()), SPACE, " ")
    empty, space = pa.scalar("", pa.large_string()), pa.scalar(" ", pa.large_string())
    texts = pc.if_else(pc.equal(texts, empty), empty, pc.binary_join_element_wise(empty, texts, space))
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[:offsets[-1]]
    first = data == ord(" ")
    first[1:] &= data[:-1] != ord(" ")
    first[offsets[:-1][np.diff(offsets) > 0]] = True
    begins = np.flatnonzero(first)
    words = pa.LargeStringArray.from_buffers(
        len(begins), pa.py_buffer(np.append(begins, len(data)).astype(np.int64)), pa.py_buffer(data)).dictionary_encode()
    return words.dictionary.to_numpy(zero_copy_only=False).tolist(), words.indices.to_numpy(), np.searchsorted(begins, offsets[1:])


def _load(model_file: str):
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_file=model_file)


def piece_scores(docs: DataFrame, model_file: str, text_column: str = "text") -> np.ndarray:
    """The natural log probability of every piece of the model, by id.

    A merge model's file ranks its pieces but gives no probabilities.  They are
    estimated from how often the model itself uses each piece in all of ``docs``,
    with 0.1 added to every count.  Tasks send one sum per piece.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _load(model_file)
        sums = np.zeros(model.vocab_size(), np.int64)
        for batch in text_slices(batches, "text"):
            words, at, _ = distinct_words(batch["text"])
            # The model puts a space before a text by itself.
            found = model.encode([word[1:] for word in words], num_threads=1)
            times = np.repeat(np.bincount(at, minlength=len(words)), [len(ids) for ids in found])
            np.add.at(sums, np.fromiter(chain.from_iterable(found), np.int64, len(times)), times)
        used = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(sums[used])], ["piece", "n"])

    counts = np.full(_load(model_file).vocab_size(), 0.1)
    for piece, n in (docs.select(F.col(text_column).alias("text")).mapInArrow(count, "piece long, n long")
                     .groupBy("piece").agg(F.sum("n")).collect()):
        counts[piece] += n
    return np.log(counts / counts.sum())


class PieceLattice:
    """Finds the ``best`` most probable ways to write a text in pieces.

    A way's score is the sum of its pieces' ``scores``.  Characters without a
    piece become their UTF-8 bytes.
    """

    def __init__(self, model_file: str, scores: np.ndarray, best: int):
        model = _load(model_file)
        ids = range(model.vocab_size())
        self.best, self.scores = best, scores
        self.pieces = {model.id_to_piece(i).replace(SPACE, " "): i for i in ids if not (
            model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))}
        self.longest = max(map(len, self.pieces))
        self.byte_ids = np.zeros(256, np.int32)
        for i in filter(model.is_byte, ids):
            self.byte_ids[int(model.id_to_piece(i)[1:-1], 16)] = i
        # A tree of the pieces' characters: (node, character) leads to the next node.
        steps: dict[int, int] = {}
        ends = {}
        for text, i in self.pieces.items():
            node = 0
            for char in text:
                node = steps.setdefault(node << 21 | ord(char), len(steps) + 1)
            ends[node] = i
        self.steps = np.array(sorted(steps), np.int64)
        self.nodes = np.array([steps[step] for step in self.steps.tolist()], np.int64)
        self.goes_on = np.zeros(len(steps) + 1, bool)
        self.goes_on[self.steps >> 21] = True
        self.first_node = np.zeros(BORDER + 1, np.int64)
        roots = self.steps < BORDER  # steps from node 0
        self.first_node[self.steps[roots]] = self.nodes[roots]
        self.steps = np.append(self.steps, np.iinfo(np.int64).max)  # every search ends inside
        self.piece_at = np.full(len(steps) + 1, -1, np.int32)
        self.piece_at[list(ends)] = list(ends.values())
        self.score_of = scores.tolist()

    def _byte_score(self, char: str) -> float:
        return float(self.scores[self.byte_ids[list(char.encode())]].sum())

    def _arcs(self, chars: np.ndarray, low: int, high: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Pieces that end at a character from ``low`` to ``high``: the places before and at their end, id and score.

        An id below 0 is a character without a piece, with its bits inverted.
        """
        start = np.arange(max(0, low - self.longest), high - 1)
        node = self.first_node[chars[start + 1]]
        alone = start[self.piece_at[node] < 0] + 1
        alone = alone[(alone >= low) & (chars[alone] != BORDER)]
        start, node, found = start[node > 0], node[node > 0], []
        for length in range(1, self.longest + 1):
            piece = self.piece_at[node]
            full = np.flatnonzero((piece >= 0) & (start + length >= low))
            found.append((start[full], start[full] + length, piece[full]))
            more = np.flatnonzero((start + length + 1 < high) & self.goes_on[node])
            start, node = start[more], node[more]
            step = node << 21 | chars[start + length + 1]
            at = np.searchsorted(self.steps, step)
            known = np.flatnonzero(self.steps[at] == step)
            start, node = start[known], self.nodes[at[known]]
        kinds, kind = np.unique(chars[alone], return_inverse=True)
        raw = np.array([self._byte_score(chr(c)) for c in kinds.tolist()])[kind] if len(alone) else np.zeros(0)
        start, end, piece = map(np.concatenate, zip(*found))
        return (np.concatenate([start, alone - 1]), np.concatenate([end, alone]),
                np.concatenate([piece, ~chars[alone]]), np.concatenate([self.scores[piece], raw]))

    def _forward(self, words: list[str]) -> tuple[np.ndarray, ...]:
        """For each character of all words, each with a border before it: where words begin, the best score up to
        there, the length and id of the last piece on that way, and what the next-best last piece loses."""
        chars = np.frombuffer(("\0" + "\0".join(words)).encode("utf-32-le"), np.uint32).astype(np.int64)
        begins = np.concatenate([[0], np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)])
        chars[begins[:-1]] = BORDER
        ahead, lost = np.zeros(len(chars)), np.full(len(chars), np.inf)
        back, last = np.zeros(len(chars), np.int32), np.zeros(len(chars), np.int32)
        for low in range(0, len(chars), BLOCK):
            high = min(low + BLOCK, len(chars))
            start, end, piece, score = self._arcs(chars, low, high)
            if not len(end):
                continue
            # Words advance side by side, one character at a time.
            depth = end - np.maximum(begins[np.searchsorted(begins, end, side="right") - 1], low - 1)
            order = np.argsort(depth * BLOCK + end - low, kind="stable")
            start, end, piece, score, depth = start[order], end[order], piece[order], score[order], depth[order]
            firsts = np.flatnonzero(np.diff(end, prepend=-1))
            levels = np.flatnonzero(np.diff(depth[firsts], prepend=-1))
            for a, b in zip(levels, [*levels[1:], len(firsts)]):
                one, two = firsts[a], firsts[b] if b < len(firsts) else len(end)
                ahead[end[firsts[a:b]]] = np.maximum.reduceat(ahead[start[one:two]] + score[one:two], firsts[a:b] - one)
            loss = ahead[end] - (ahead[start] + score)
            chosen = np.flatnonzero(loss == 0)
            chosen = chosen[np.diff(end[chosen], prepend=-1) != 0]
            back[end[chosen]], last[end[chosen]] = (end - start)[chosen], piece[chosen]
            loss[chosen] = np.inf
            lost[end[firsts]] = np.minimum.reduceat(loss, firsts)
        return begins, ahead, back, last, lost

    def _spell(self, pieces: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids with every character that has no piece as its bytes, and how many each of ``pieces`` became."""
        alone = pieces < 0
        chars = [chr(~c) for c in pieces[alone].tolist()]
        counts = np.ones(len(pieces), np.int64)
        counts[alone] = [len(char.encode()) for char in chars]
        ids = np.repeat(pieces, counts).astype(np.int32)
        ids[ids < 0] = self.byte_ids[np.frombuffer("".join(chars).encode(), np.uint8)]
        return ids, counts

    def _best(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The best ids of all words in one array, each word's number of ids and score, and what its second-best way loses.

        The second-best way leaves the best one at one piece and has the best
        start before it, so its loss shows at the places on the best way.
        """
        begins, ahead, back, last, lost = self._forward(words)
        on = np.zeros(len(ahead), bool)
        at = begins[1:] - 1
        while len(at):
            on[at] = True
            at = at - back[at]
            at = at[back[at] > 0]
        places = np.flatnonzero(on)
        firsts = np.searchsorted(places, begins[:-1])
        ids, counts = self._spell(last[places])
        return ids, np.add.reduceat(counts, firsts), ahead[begins[1:] - 1], np.minimum.reduceat(lost[places], firsts)

    def _ways(self, word: str, ahead: list[float]) -> list[tuple[float, list[int]]]:
        """The best ways to write one word, best first.

        ``ahead`` has the best score of every prefix.  These are the exact
        remaining costs for a search from the word's end to its start, so it
        completes the ways in the order of their scores.
        """
        found, turn = [], 0
        queue = [(-ahead[-1], 0, len(word), 0.0, None)]
        while queue and len(found) < self.best:
            cost, _, at, behind, path = heapq.heappop(queue)
            while at:
                # Go on along the best piece; the others wait in the queue.
                into = []
                for start in range(max(0, at - self.longest), at):
                    piece = self.pieces.get(word[start:at])
                    if piece is not None:
                        into.append((ahead[start] + self.score_of[piece] + behind, start, piece))
                if word[at - 1] not in self.pieces:
                    into.append((ahead[at - 1] + self._byte_score(word[at - 1]) + behind, at - 1, ~ord(word[at - 1])))
                go = max(into)
                for total, start, piece in into:
                    if start != go[1]:
                        turn += 1
                        heapq.heappush(queue, (-total, turn, start, total - ahead[start], (piece, path)))
                # Each entry ends in a way of its own, so more than are still wanted never count.
                if len(queue) > 100:
                    queue = heapq.nsmallest(self.best, queue)
                at, behind, path = go[1], go[0] - ahead[go[1]], (go[2], path)
            ids: list[int] = []
            while path:
                ids += [path[0]] if path[0] >= 0 else self.byte_ids[list(chr(~path[0]).encode())].tolist()
                path = path[1]
            found.append((-cost, ids))
        return found

    def _blocks(self, words: list[str]) -> Iterator[list[str]]:
        """Words in lists of about a block's characters; a longer word is alone."""
        size = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) // BLOCK
        cuts = np.flatnonzero(np.diff(size, prepend=-1)).tolist()
        for a, b in zip(cuts, [*cuts[1:], len(words)]):
            yield words[a:b]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[list[tuple[float, list]]]]:
        """All texts' best ids in one array, each text's number of ids and score, and its next ways.

        The next ways are scores with the words that they write otherwise.
        """
        words, at, ends = distinct_words(texts)
        if not words:
            return np.zeros(0, np.int32), np.zeros(len(texts), np.int64), np.zeros(len(texts)), [[]] * len(texts)
        known, counts, own, lost = map(np.concatenate, zip(*map(self._best, self._blocks(words))))
        firsts = np.cumsum(counts) - counts
        sizes = counts[at]
        before = np.concatenate([[0], np.cumsum(sizes)])
        ids = known[np.repeat(firsts[at] - before[:-1], sizes) + np.arange(before[-1])]
        begins = np.concatenate([[0], ends[:-1]])
        scores = [float(own[at[a:b]].sum()) for a, b in zip(begins, ends)]

        # Only the words with the least loss can differ in one of the next ways.
        differ = []
        for a, b in zip(begins.tolist(), ends.tolist()):
            loss = lost[at[a:b]]
            least = np.argpartition(loss, self.best - 1)[:self.best - 1] if b - a >= self.best else np.arange(b - a)
            differ.append([a + i for i in least.tolist() if loss[i] < np.inf] if self.best > 1 else [])
        others = {}
        asked = np.unique(at[[i for places in differ for i in places]]).tolist() if any(differ) else []
        for block in self._blocks([words[i] for i in asked]):
            edges, ahead, *_ = self._forward(block)
            for word, a, b in zip(block, edges.tolist(), edges[1:].tolist()):
                i = asked[len(others)]
                first = known[firsts[i]:firsts[i] + counts[i]].tolist()
                others[i] = [(max(0.0, float(own[i]) - score), way)
                             for score, way in self._ways(word, ahead[a:b].tolist()) if way != first]
        after = []
        for begin, score, places in zip(begins.tolist(), scores, differ):
            ways: list[tuple[float, list]] = [(0.0, [])]
            for i in places:
                more = [(loss + other, [*edits, (i - begin, new)]) for loss, edits in ways for other, new in others[at[i]]]
                ways = heapq.nsmallest(self.best, ways + more, key=lambda way: way[0])
            after.append([(score - loss, edits) for loss, edits in ways[1:]])
        return ids, before[ends] - before[begins], np.array(scores), after


def encode(docs: DataFrame, model_file: str, scores: np.ndarray, best: int = 3, id_column: str = "doc_id",
           text_column: str = "text") -> DataFrame:
    """The id, ``ids`` of the best segmentation, its ``score``, and the ``next`` best ones of every whole text.

    ``scores`` has each piece's log probability, as ``piece_scores`` gives them.
    Each of ``next`` has its score and the words (by position) that it writes in
    other pieces.  Null and empty texts have no ids and a score of 0.  Null ids
    and repeated rows are kept, other columns are ignored, and nothing is
    shuffled.  A text without spaces is one long word; it is searched in blocks
    and needs some 40 bytes of memory per character.
    """
    edits = pa.list_(pa.struct([("word", pa.int32()), ("ids", pa.list_(pa.int32()))]))
    ways = pa.list_(pa.struct([("score", pa.float64()), ("words", edits)]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = PieceLattice(model_file, scores, best)
        for batch in text_slices(batches, "text"):
            ids, sizes, own, after = lattice.encode(batch["text"])
            offsets = pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32))
            others = [[{"score": score, "words": [{"word": at, "ids": new} for at, new in words]}
                       for score, words in found] for found in after]
            yield pa.RecordBatch.from_arrays([batch["id"], pa.ListArray.from_arrays(offsets, pa.array(ids)),
                                              pa.array(own), pa.array(others, ways)], ["id", "ids", "score", "next"])

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, ids array<int>, score double, next array<struct<score: double, "
                                "words: array<struct<word: int, ids: array<int>>>>>").withColumnRenamed("id", id_column)


class PieceTexts:
    """Texts of piece ids; a byte sequence that is not UTF-8 becomes U+FFFD."""

    def __init__(self, model_file: str):
        model = _load(model_file)
        raw = [bytes([int(text[1:-1], 16)]) if model.is_byte(i) else text.replace(SPACE, " ").encode()
               for i, text in enumerate(map(model.id_to_piece, range(model.vocab_size())))]
        self.sizes = np.array([len(part) for part in raw])
        self.begins = np.cumsum(self.sizes) - self.sizes
        self.raw = np.frombuffer(b"".join(raw), np.uint8)

    def decode(self, ids: np.ndarray) -> str:
        sizes = self.sizes[ids]
        ends = np.cumsum(sizes)
        found = self.raw[np.repeat(self.begins[ids] - ends + sizes, sizes) + np.arange(sizes.sum())]
        return found.tobytes().decode(errors="replace")[1:]


def decode(pieces: DataFrame, model_file: str, ids_column: str = "ids", text_column: str = "text") -> DataFrame:
    """``pieces`` with the text of each row's ids; null ids give an empty text."""
    from pyspark.sql.types import StringType, StructType

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = PieceTexts(model_file)
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                texts = [known.decode(ids.values.to_numpy()) if ids.is_valid else "" for ids in part[ids_column]]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], names)

    pieces = pieces.drop(text_column)
    names = [*pieces.columns, text_column]
    return pieces.mapInArrow(run, StructType([*pieces.schema.fields]).add(text_column, StringType()))
