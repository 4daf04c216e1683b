from pyspark.sql import functions as F

import corpus_pipeline


def _words(name, n):
    return [f"{name}{i}" for i in range(n)]


def test_only_passages_of_over_50_words_are_cut(spark):
    """Made-up texts that share passages of different lengths with the first two."""
    a, b, han = _words("a", 60), _words("b", 60), "".join(chr(0x4E00 + i) for i in range(60))
    texts = {
        1: " ".join(a) + " " + han, 2: " ".join(b),
        3: " ".join(["own", *a[:50], "end"]),
        4: " ".join(["own", *a[5:56], "é end"]),
        5: " ".join(["own", *a[:30], *b[:30], "end"]),
        6: "mine\n" + "\n ".join(a) + "\n",
        7: "own " + han[:50] + "é", 8: "own " + han[3:54] + "é",
        9: None, 10: " ",
    }
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").withColumn(
        "n_chars", F.length("text").cast("long"))
    found = {r.doc_id: r for r in corpus_pipeline.cut_repeated_passages(spark, docs, "").collect()}
    want = texts | {4: "own é end", 6: "mine\n", 8: "own é", 9: ""}
    assert {i: r.text for i, r in found.items()} == want
    assert all(r.n_chars == len(r.text) for r in found.values())


def test_near_duplicates_are_dropped_by_row(spark):
    """Made-up rows: repeated ones, one id with two texts, and copies without an id."""
    a, b, c, d = (" ".join(_words(name, 40)) for name in "abcd")
    rows = [(1, a), (1, a), (2, a), (2, b), (None, b), (None, c), (None, c), (None, c + " more"), (4, d), (3, d),
            (5, None), (6, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = [tuple(r) for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()]
    without_id = [text for i, text in found if i is None]
    assert len(without_id) == 1 and without_id[0] in (c, c + " more")
    assert sorted(r[0] for r in found if r[0]) == [1, 2, 3, 5, 6] and {(1, a), (2, b), (3, d)} < set(found)
