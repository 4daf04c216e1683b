import numpy as np

from wafscope.llm import quality


def _rows(n, start):
    """Made-up texts: sentences of known words, or one of three kinds of junk."""
    draw = np.random.default_rng(start)
    rows = []
    for i in range(start, start + n):
        words = [f"{draw.choice(['re', 'ta', 'lo', 'mi'])}{draw.choice(['n', 's', 'k'])}{draw.integers(30)}"
                 for _ in range(draw.integers(20, 120))]
        junk = [lambda w: f"{w} {w} {w} {w}", lambda w: f"{w.upper()}!!", lambda w: f"{w} |"]
        rows.append((i, " ".join(map(junk[i % 3], words) if i % 2 else words), 1 - i % 2))
    return rows


def test_unseen_texts_get_their_class(spark):
    seen, unseen = _rows(500, 0), _rows(200, 1000)
    docs = spark.createDataFrame([(i, text, "clash") for i, text, _ in [*seen, *seen[:9], (None, "x", 1), (7, None, 0)]],
                                 "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, label) for i, _, label in [*seen, *seen[:5]]] + [(None, 1), (3, None), (8, 5)],
                                   "doc_id long, quality int")
    model = quality.fit(docs, labels)
    again = quality.fit(docs.repartition(7), labels)
    assert (model.parts == again.parts).all() and model.bias == again.bias
    found = model.scores([text.encode() for _, text, _ in unseen])
    assert ((found >= 0.3) == [label == 1 for *_, label in unseen]).mean() > 0.97
    scored = quality.score(docs, model)
    assert scored.columns == ["doc_id", "text", "score"] and scored.count() == docs.count()
    assert scored.where("score IS NULL OR NOT score BETWEEN 0 AND 1").count() == 0


def test_scores_without_labels_or_rows(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None), (3, "")], "doc_id long, text string")
    model = quality.fit(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert len({r.score for r in quality.score(docs, model).collect()}) == 1
    assert quality.score(docs.limit(0), model).count() == 0


def test_features_do_not_reach_across_texts():
    texts = [b"one Two two", b"", b" ", b"x", b"one Two two"]
    together = {}
    for buckets, text in quality.features(texts):
        for bucket, i in zip(buckets.tolist(), text.tolist()):
            together.setdefault(i, []).append(bucket)
    alone = {i: [b for buckets, _ in quality.features([text]) for b in buckets.tolist()] for i, text in enumerate(texts)}
    assert together == {i: found for i, found in alone.items() if found}
    assert together[0] == together[4] and 0 in together[0]
