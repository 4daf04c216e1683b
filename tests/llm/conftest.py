import random

import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """Made-up texts: near and exact copies, a shared passage, and odd rows."""
    draw = random.Random(3)
    words = ["alpha", "Beta", "gamma", "é", "x", "delta,", "of", "the"] + [f"w{i}" for i in range(300)]
    texts = [" ".join(draw.choices(words, k=draw.randint(1, 90))) for _ in range(60)]
    for text in texts[:12]:
        parts = text.split(" ")
        parts[draw.randrange(len(parts))] = "changed"
        texts += [text.upper(), " ".join(parts)]
    passage = " ".join(draw.choices(words, k=30))
    texts += [f"{draw.random()} {passage} {draw.random()}" for _ in range(5)]
    texts += [None, "", " \n\t", "a" * 300, "b" + "a" * 120, "one two", "One  two"]
    rows = [(i, text, "clash") for i, text in enumerate(texts)] + [(None, texts[0], "clash"), (3, texts[3], "clash")]
    return spark.createDataFrame(rows, "doc_id long, text string, bucket string").repartition(3)
