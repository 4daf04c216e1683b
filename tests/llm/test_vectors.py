import numpy as np

from pyspark.sql import functions as F

from wafscope.llm import embedding_dedup, top_k, toxicity


def _vectors(spark):
    """Made-up vectors: a dense group, random ones, and odd rows."""
    draw = np.random.default_rng(5)
    base = draw.normal(size=16)
    rows = [(i, (base + draw.normal(size=16) * (0.25 if i < 60 else 3)).tolist(), i % 2) for i in range(300)]
    odd = [(300, None, 1), (301, [0.0] * 16, 1), (302, [float("nan")] * 16, 1), (303, [None] * 16, 1),
           (304, rows[0][1], None), (None, rows[0][1], 0), (305, [1.0, 2.0], 0)]
    return rows, spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int").repartition(4)


def test_linked_vectors_equal_all_pairs(spark):
    rows, table = _vectors(spark)
    units = np.array([v for _, v, _ in rows])
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    linked = (units @ units.T >= 0.93) & (np.arange(300)[:, None] % 2 == np.arange(300) % 2) & ~np.eye(300, dtype=bool)
    found = {r.vec_id: r for r in embedding_dedup.near_duplicate_vectors(table).collect()}
    assert linked.sum() > 100 and len(found) == 307
    assert [found[i].n_links for i in range(300)] == linked.sum(1).tolist()
    assert all(found[i].component_id == i and found[i].kept for i in range(300, 306))
    for i, j in zip(*np.nonzero(linked)):
        assert found[i].component_id == found[j].component_id <= i


def test_vectors_are_sent_once_for_each_block_of_their_label(spark, monkeypatch):
    rows = spark.createDataFrame([(i, "a" if i < 400 else "b", 2, [1.0, float(i)]) for i in range(500)],
                                 "id long, label string, dims long, v array<double>")
    sizes = rows.groupBy("label", "dims").agg(F.count("*").alias("n"))
    assert embedding_dedup.paired_blocks(rows, sizes).count() == 500
    monkeypatch.setattr(embedding_dedup, "BLOCK_BYTES", 100 * 16)
    sent = embedding_dedup.paired_blocks(rows, sizes)
    assert {(r.label, r["count"]) for r in sent.groupBy("label").count().collect()} == {("a", 1600), ("b", 100)}


def test_links_across_blocks_and_tiles_equal_all_pairs(spark, monkeypatch):
    _, table = _vectors(spark)
    whole = sorted(map(str, embedding_dedup.near_duplicate_vectors(table).collect()))
    monkeypatch.setattr(embedding_dedup, "BLOCK_BYTES", 40 * 16 * 8)
    assert sorted(map(str, embedding_dedup.near_duplicate_vectors(table).collect())) == whole
    draw = np.random.default_rng(1)
    units = draw.normal(size=(500, 6))
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    monkeypatch.setattr(embedding_dedup, "TILE", 32)
    for second in (np.zeros(500, bool), np.arange(500) % 3 == 0):
        linked = (units @ units.T >= 0.93) & ~np.eye(500, dtype=bool)
        if second.any():
            linked &= second[:, None] != second
        counts, least = embedding_dedup.link_counts(units, np.arange(500), second, 0.93)
        assert counts.tolist() == linked.sum(1).tolist()
        reach = np.arange(500)
        for _ in range(500):
            reach = np.minimum(reach, np.where(linked, reach, 500).min(1))
        assert least.tolist() == reach.tolist()


def test_top_k_equals_sorting_all_scores(spark):
    rows, table = _vectors(spark)
    whole = np.floor(256 * np.array([v for _, v, _ in rows] + [[0.0] * 16, rows[0][1]])).astype(int)
    ids = np.array([*range(300), 301, 304])
    found = {}
    for r in top_k.top_k(table, F.col("id") % 50 == 0).where("query_id < 300").orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    for query in range(0, 300, 50):
        scores = whole @ whole[query]
        order = [k for k in np.lexsort((ids, -scores)) if ids[k] != query][:5]
        assert found[query] == [(ids[k], scores[k]) for k in order]


def test_a_repeated_query_gets_each_answer_once(spark):
    rows = [(i, [float(9 - i), 1.0]) for i in (0, 0, 0, *range(1, 8))]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = top_k.top_k(table, F.col("id") == 0).orderBy("rank").collect()
    assert [r.vec_id for r in found] == [1, 2, 3, 4, 5]
    assert top_k.top_k(table.limit(0), F.col("id") == 0).count() == 0


def test_network_finds_unseen_texts_with_marked_words():
    # Made-up insults with changing endings among random words.
    draw = np.random.default_rng(2)

    def text(toxic):
        words = [f"w{draw.integers(400)}" for _ in range(draw.integers(5, 150))]
        for _ in range(4 if toxic else 0):
            words.insert(draw.integers(len(words)), f"grobble{draw.integers(50)}")
        return " ".join(words).encode()

    labels = np.arange(600) % 2
    model = toxicity.train([text(label) for label in labels], labels)
    found = model.scores([text(label) for label in labels]) >= 0.7
    assert (found == (labels == 1)).mean() > 0.95 and np.isfinite(model.scores([b"", b" "])).all()
