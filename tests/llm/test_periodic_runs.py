import random
from collections import Counter

import numpy as np
import pytest

from wafscope.llm import periodic_runs, queries


def _runs(words):
    """Every run by comparing all words a period apart, for every period."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(6, 4 * period):
                found.setdefault((start, end + period - start), period)
            start = end + 1
    return sorted(((start, length, period) for (start, length), period in found.items()), key=lambda r: (r[0], r[2]))


def _made_up_words(draw):
    words = [f"w{draw.randrange(draw.choice([1, 2, 5, 50]))}" for _ in range(draw.randint(0, draw.choice([12, 60, 300])))]
    for _ in range(draw.randint(0, 3)):
        at, period = draw.randint(0, len(words)), draw.randint(1, max(1, len(words) // 5))
        words[at:at] = ((words[at:at + period] or ["x"]) * 8)[:draw.randint(0, 7 * period)]
    return words


@pytest.mark.parametrize("chunk", [64, 1 << 19])
def test_runs_equal_a_search_for_every_period(spark, chunk, monkeypatch):
    monkeypatch.setattr(periodic_runs, "CHUNK", chunk)
    draw = random.Random(4)
    texts = [_made_up_words(draw) for _ in range(250)]
    # Runs inside the period of longer ones, and words that repeat with a border in between.
    texts += [(["a"] * 20 + ["b"]) * 5, (["a", "b"] * 9 + ["a"]) * 4 + ["c"], ["a"] * 5, ["a"] * 6, ["é", "é "] * 4]
    found = list(periodic_runs.collapse([" \n".join(words).encode() for words in texts]))
    assert sum(len(runs) for _, runs, _ in found) > 200
    for words, (n, runs, left) in zip(texts, found):
        want = _runs(words)
        gone = {i for start, length, period in want for i in range(start + period, start + length)}
        assert (n, [tuple(r) for r in runs.tolist()]) == (len(words), want)
        assert left.decode() == " ".join(w for i, w in enumerate(words) if i not in gone)


def test_block_sums_are_exact_for_large_numbers():
    codes = np.random.default_rng(1).integers(0, 3, 4096) * (1 << 40)
    for size in (1, 2, 8):
        starts, distances = periodic_runs.recurrences(codes, np.arange(0, 4000, size), size)
        want = {(b, d) for b in range(0, 4000, size) for d in range(size, 2 * size)
                if (codes[b:b + size] == codes[b + d:b + d + size]).all()}
        assert set(zip(starts.tolist(), distances.tolist())) == want


def test_rows_with_odd_texts_stay(spark):
    rows = [(1, None, "x"), (None, "a " * 9, "x"), (3, " \t", "x"), (3, " \t", "x"), (4, "b\vb\fb\rb\nb\tb b c", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    found = Counter((r.doc_id, r.n_words, tuple(map(tuple, r.runs)), bytes(r.text))
                    for r in periodic_runs.collapse_runs(docs).collect())
    assert found == Counter({(1, 0, (), b""): 1, (None, 9, ((0, 9, 1),), b"a"): 1, (3, 0, (), b""): 2,
                             (4, 8, ((0, 7, 1),), b"b c"): 1})
    digests = {r.doc_id: r for r in queries.periodic_passages(docs).collect()}
    assert digests[4][1:6] == (1, 0, 7, 1, 7000) and digests[1][1:6] == (0, None, None, None, None)
    assert periodic_runs.collapse_runs(docs.limit(0)).count() == 0
