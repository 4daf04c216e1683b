import hashlib
from collections import Counter

import numpy as np

from wafscope.llm import centroids


def test_transform_keeps_distances():
    rows = np.random.default_rng(1).integers(-90, 90, (2, 64))
    a, b = centroids.walsh(rows)
    assert ((a - b) ** 2).sum() == 64 * ((rows[0] - rows[1]) ** 2).sum() and a[0] == rows[0].sum()


def test_nearest_equals_all_distances_with_ties():
    draw = np.random.default_rng(2)
    rows, centres = draw.integers(-3, 4, (5000, 64)), draw.integers(-3, 4, (9, 64))
    centres[7], rows[:50] = centres[2], centres[2]
    distances = ((rows[:, None] - centres) ** 2).sum(2)
    number, distance = centroids.nearest(rows, centres)
    assert (number == distances.argmin(1)).all() and (distance == distances.min(1)).all()


def test_clusters_equal_plain_rounds(spark):
    """Made-up vectors around a few centres, with repeated and unusable rows."""
    draw = np.random.default_rng(3)
    middle = draw.normal(size=(5, 64))
    rows = [(i, (middle[i % 5] + draw.normal(size=64) * 0.4).tolist(), "clash") for i in range(400)]
    odd = [(900, None), (901, [0.5] * 63), (902, [0.5] * 63 + [None]), (903, [float("nan")] * 64),
           (904, [float("inf")] + [0.0] * 63), (905, [1e300] * 64)]
    table = spark.createDataFrame(rows + rows[:3] + [(None, rows[5][1], "clash")] + [(*r, "clash") for r in odd],
                                  "vec_id long, embedding array<double>, cluster string").repartition(5)
    kept = [*rows, *rows[:3], (None, rows[5][1])]
    whole = np.floor(64 * np.array([r[1] for r in kept])).astype(int)
    hashes = [(hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), i) for i, r in enumerate(kept) if r[0] is not None]
    centres = whole[[i for _, i in sorted(hashes)[:16]]]
    for _ in range(3):
        nearest = ((whole[:, None] - centres) ** 2).sum(2).argmin(1)
        centres = np.array([whole[nearest == c].sum(0) // (nearest == c).sum() if (nearest == c).any() else centre
                            for c, centre in enumerate(centres)])
    distances = ((whole[:, None] - centres) ** 2).sum(2)
    nearest, least = distances.argmin(1), distances.min(1)
    want = Counter((r[0], int(c), int(d), int(least[nearest == c].sum()), int(least.sum()), tuple(centres[c].tolist()))
                   for r, c, d in zip(kept, nearest, least))
    found = centroids.cluster_vectors(table).collect()
    assert Counter((*r[:5], tuple(r.centroid)) for r in found) == want
    assert centroids.cluster_vectors(table.limit(0)).count() == 0
    assert {r.distance for r in centroids.cluster_vectors(table.where("vec_id < 5").distinct()).collect()} == {0}
