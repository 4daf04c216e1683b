import math
import os
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from wafscope.llm import language_model, near_dedup, packing, piece_lattice, repeated_text, resharding, token_counts

FOLDER = os.environ.get("TOKENIZER_DIR", "")
needs_tokenizers = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR names no folder")


def _words(text):
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())


def _components(links, ids):
    least = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(least[a], least[b])
            changed |= least[a] != low or least[b] != low
            least[a] = least[b] = low
    return least


@pytest.mark.parametrize("pairs_left", [near_dedup.PAIRS_LEFT, 0])
def test_near_duplicates_equal_all_pairs(documents, pairs_left, monkeypatch):
    monkeypatch.setattr(near_dedup, "PAIRS_LEFT", pairs_left)  # 0: leaders are compared first
    rows = [r for r in documents.collect() if r.doc_id is not None]
    sets = {}
    for r in rows:
        words = _words(r.text)
        sets[r.doc_id] = {tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3))} if words else set()
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and
             100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    want = _components(links, sets)
    found = near_dedup.near_duplicates(documents, words=4).collect()
    assert len(links) > 12 and len(found) == documents.count()
    for r in found:
        assert r.doc_id is None and r.component_id is None and r.kept or r.component_id == want[r.doc_id]
        assert r.doc_id is None or (r.n_shingles, r.kept) == (len(sets[r.doc_id]), r.doc_id == want[r.doc_id])


@pytest.mark.parametrize("bucket_bytes", [1 << 20, 12_000, 700])
def test_repeated_text_equals_a_search_for_every_string(documents, bucket_bytes, monkeypatch):
    monkeypatch.setattr(repeated_text, "BUCKET_BYTES", bucket_bytes)
    rows = [(r.doc_id, (r.text or "").encode()) for r in documents.where("doc_id IS NOT NULL").collect()]
    first = {}
    for i, text in sorted(rows):
        for k in range(len(text) - 49):
            first.setdefault(text[k:k + 50], i)
    want = Counter()
    for i, text in rows:
        gone = [False] * len(text)
        for k in range(len(text) - 49):
            if first[text[k:k + 50]] < i:
                gone[k:k + 50] = [True] * 50
        want[(i, bytes(b for b, x in zip(text, gone) if not x), sum(gone))] += 1
    found = repeated_text.remove_repeats(documents, 50).where("doc_id IS NOT NULL").collect()
    assert Counter((r.doc_id, bytes(r.text), r.n_removed) for r in found) == want
    assert sum(r.n_removed for r in found) > 500 and found[0].bucket == "clash"


def test_a_frequent_line_amid_differing_text_fills_no_bucket(spark, monkeypatch):
    monkeypatch.setattr(repeated_text, "BUCKET_BYTES", 20_000)
    asked, exchange = [], repeated_text._exchange
    monkeypatch.setattr(repeated_text, "_exchange", lambda df, *rest: asked.append(df) or exchange(df, *rest))
    noise = F.sha2(F.col("id").cast("string"), 256)
    docs = spark.range(2000).select(F.col("id").alias("doc_id"),
                                    F.concat(noise, F.lit(" all rights are reserved here "), F.reverse(noise)).alias("text"))
    assert repeated_text.remove_repeats(docs, 50).agg(F.sum("n_removed")).first()[0] == 0
    sizes = [r[0] for r in asked[1].groupBy("bucket").agg(F.sum(F.octet_length("asked"))).collect()]
    assert max(sizes) < sum(sizes) / 4


def test_language_model_base_scores_and_held_out_gain(documents):
    held = F.coalesce(F.col("doc_id") % 5 == 0, F.lit(False))
    rows = documents.collect()
    counts = Counter(w for r in rows if r.doc_id is None or r.doc_id % 5 for w in [*_words(r.text), None])
    total = sum(counts.values())
    for r in language_model.score(documents, ~held).where("doc_id IS NOT NULL").collect():
        tokens = [*_words(next(x.text for x in rows if x.doc_id == r.doc_id)), None]
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in tokens)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens), sum(counts[w] > 0 for w in tokens), total)
        assert r.base_score == pytest.approx(base) and r.score <= 0


def test_shards_are_even_and_gapless(documents):
    placed = resharding.reshard(documents, F.when(F.col("doc_id") < 70, 0).otherwise(1), 3, old_shards=2).collect()
    sizes, slots = Counter(), {}
    for r in placed:
        sizes[r.shard] += r.size
        slots.setdefault(r.shard, []).append(r.slot)
    assert len(placed) == documents.count() and max(sizes.values()) - min(sizes.values()) <= max(r.size for r in placed)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_rewritten_shards_hold_every_row(spark, documents, scratch):
    old = F.when(F.col("doc_id") < 70, F.col("doc_id") % 4).otherwise(5)
    placed = resharding.reshard(documents, old, 2, old_shards=6).cache()
    folder = f"{scratch}/shards"
    assert resharding.rewrite_changed(documents, placed, folder, old) == [0, 1, 2, 3, 5]
    written = spark.read.parquet(folder)
    assert Counter(written.select(*documents.columns).collect()) == Counter(documents.collect())
    places = [r[:] for r in written.select("shard", "slot", "doc_id").collect()]
    assert Counter(places) == Counter(r[:] for r in placed.select("shard", "slot", "doc_id").collect())
    assert {shard for shard, _, _ in places} == {0, 1}


def test_transfers_move_the_fewest_bytes():
    flow = resharding.cheapest_transfers([10, 0, 2], [4, 4, 4])
    assert [sum(row) for row in flow] == [10, 0, 2] and [sum(col) for col in zip(*flow)] == [4, 4, 4]
    assert sum(flow[i][i] for i in range(3)) == 6


@needs_tokenizers
def test_token_counts_and_packed_ids_equal_the_tokenizers(documents):
    import sentencepiece
    from tokenizers import Tokenizer

    model = os.path.join(FOLDER, "piece_bpe_32k.model")
    pieces = sentencepiece.SentencePieceProcessor(model_file=model)
    texts = {r.doc_id: r.text or "" for r in documents.where("doc_id IS NOT NULL").collect()}
    for r in token_counts.count_tokens(documents, model).where("doc_id IS NOT NULL").collect():
        assert r.n_tokens == len(pieces.encode(texts[r.doc_id]))

    bpe = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    once = documents.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"])
    packed = packing.pack(once, os.path.join(FOLDER, "byte_bpe_50k.tiktoken"), size=64).collect()
    found, filled = {}, {}
    for r in sorted(packed, key=lambda r: (r.doc_id, r.start)):
        assert len(found.setdefault(r.doc_id, [])) == r.start
        found[r.doc_id] += np.frombuffer(r.ids, "<u4").tolist()
        filled.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert found == {i: [*bpe.encode(text, add_special_tokens=False).ids, 1] for i, text in texts.items()}
    for places in filled.values():
        assert [at for at, _ in sorted(places)] == np.cumsum([0, *(n for _, n in sorted(places))])[:-1].tolist()


def _all_ways(text, pieces, byte_ids, scores):
    """Every way to write a text whose spaces are U+2581, as (score, ids)."""
    if not text:
        return [(0.0, ())]
    heads = [(text[:n], (pieces[text[:n]],)) for n in range(1, len(text) + 1) if text[:n] in pieces]
    if text[0] not in pieces:
        heads.append((text[0], tuple(byte_ids[b] for b in text[0].encode())))
    return [(sum(scores[i] for i in ids) + score, ids + more) for head, ids in heads
            for score, more in _all_ways(text[len(head):], pieces, byte_ids, scores)]


@needs_tokenizers
@pytest.mark.parametrize("block", [piece_lattice.BLOCK, 7])
def test_best_segmentations_equal_all_ways(block, monkeypatch):
    import pyarrow as pa
    import sentencepiece

    monkeypatch.setattr(piece_lattice, "BLOCK", block)  # 7: words go over several blocks
    file = os.path.join(FOLDER, "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=file)
    ids = range(model.vocab_size())
    pieces = {model.id_to_piece(i): i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))}
    byte_ids = {int(model.id_to_piece(i)[1:-1], 16): i for i in ids if model.is_byte(i)}
    scores = -np.random.default_rng(5).uniform(1, 12, len(ids))
    texts = ["the other", "", None, " ", "a  b ", "international", "\U0001f9ff\0x", "in\nan", "é à", "x", "the the the"]
    found, sizes, best, after = piece_lattice.PieceLattice(file, scores, 4).encode(pa.array(texts))
    ends = np.cumsum(sizes)
    for text, end, size, score, ways in zip(texts, ends, sizes, best, after):
        spaced = ("▁" + text.replace(" ", "▁")) if text else ""
        want = sorted(_all_ways(spaced, pieces, byte_ids, scores), reverse=True)[:4]
        assert tuple(found[end - size:end]) == want[0][1]
        assert [score, *(s for s, _ in ways)] == pytest.approx([s for s, _ in want])


@needs_tokenizers
def test_piece_scores_and_segmentations_of_a_table(documents):
    import sentencepiece

    file = os.path.join(FOLDER, "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=file)
    texts = [r.text or "" for r in documents.collect()]
    scores = piece_lattice.piece_scores(documents, file)
    counts = np.bincount([i for ids in model.encode(texts) for i in ids], minlength=model.vocab_size()) + 0.1
    assert np.exp(scores).sum() == pytest.approx(1)
    assert np.allclose(scores, np.log(counts / counts.sum()), atol=0.01)
    found = piece_lattice.decode(piece_lattice.encode(documents, file, scores), file).collect()
    assert Counter((r.doc_id, r.text) for r in found) == Counter((r.doc_id, r.text or "") for r in documents.collect())
    for r in found:
        ways = [r.score, *(way.score for way in r.next)]
        assert r.score == pytest.approx(sum(scores[r.ids])) and ways == sorted(ways, reverse=True)
    none = documents.limit(0)
    assert piece_lattice.encode(none, file, piece_lattice.piece_scores(none, file)).count() == 0


@pytest.mark.parametrize("run", [near_dedup.near_duplicates, repeated_text.remove_repeats,
                                 lambda d: language_model.score(d, F.lit(True)),
                                 lambda d: resharding.reshard(d, F.lit(0), 8)])
def test_empty_tables_give_no_rows(documents, run):
    assert run(documents.limit(0)).count() == 0
