import math
import random
from hashlib import sha256

import pytest

from daily_events.llm import centroids

NAN, INF = float("nan"), float("inf")


def plain(rows, count, rounds, seed, dimensions, scale):
    """Lloyd's rounds over plain lists."""
    kept = [
        (i, [math.floor(scale * x) for x in v])
        for i, v in rows
        if v is not None and len(v) == dimensions and all(x is not None and math.isfinite(x) for x in v)
    ]
    order = sorted(kept, key=lambda r: (r[0] is None, sha256(f"{seed}:{r[0]}".encode()).hexdigest(), r[1]))
    centres = [v for _, v in order[:count]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), k) for k, c in enumerate(centres))

    for _ in range(rounds):
        near = [nearest(v)[1] for _, v in kept]
        for k in range(len(centres)):
            mine = [v for (_, v), n in zip(kept, near, strict=True) if n == k]
            if mine:
                centres[k] = [sum(c) // len(mine) for c in zip(*mine, strict=True)]
    found = [(i, *reversed(nearest(v))) for i, v in kept]
    inertia = {k: sum(d for _, n, d in found if n == k) for k in range(len(centres))}
    digest = [sha256(",".join(map(str, c)).encode()).hexdigest() for c in centres]
    return [(i, k, d, inertia[k], sum(inertia.values()), digest[k]) for i, k, d in found]


def same(spark, rows, partitions=3, **settings):
    settings = {"count": 4, "rounds": 3, "seed": 2, "dimensions": 5, "scale": 16, **settings}
    table = spark.createDataFrame(
        [(i, v, "x", 1) for i, v in rows], "vec_id long, embedding array<float>, cluster string, distance int"
    )
    got = [tuple(r) for r in centroids.clusters(table.repartition(partitions), **settings).collect()]
    key = lambda r: (r[0] is None, r)
    assert sorted(got, key=lambda r: (r[0] is None, r[0] or 0, r[1:])) == sorted(
        plain(rows, **settings), key=lambda r: (r[0] is None, r[0] or 0, r[1:])
    )
    return got


@pytest.mark.parametrize("group_rows", [1, 1 << 16])
def test_clusters_match_plain_rounds(spark, monkeypatch, group_rows):
    monkeypatch.setattr(centroids, "GROUP_ROWS", group_rows)
    rng = random.Random(4)
    rows = [(i, [rng.choice([-2.0, 0.25, 1.0]) + rng.random() for _ in range(5)]) for i in range(300)]
    rows += [(1000 + i, [0.5] * 5) for i in range(150)]
    same(spark, rows)


def test_odd_vectors(spark):
    rows = [
        (1, None), (2, []), (3, [1.0] * 4), (4, [1.0] * 6), (5, [1.0, None, 1.0, 1.0, 1.0]), (6, [1.0, NAN, 1.0, 1.0, 1.0]),
        (7, [INF] + [0.0] * 4), (8, [0.5] * 5), (8, [0.5] * 5), (9, [-0.01] * 5), (None, [3.0] * 5), (10, [0.5] * 5),
    ]
    assert len(same(spark, rows)) == 5
    assert len(same(spark, rows, count=2, rounds=0)) == 5


def test_empty_table_and_too_large_components(spark):
    assert same(spark, []) == []
    with pytest.raises(Exception, match="too large"):
        same(spark, [(1, [1e30] * 5)])


def test_all_embeddings_match_plain_rounds(spark, small_tables):
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{small_tables}/embeddings.parquet").collect()]
    want = plain(rows, 40, 5, 2, 64, 256)
    assert sorted(tuple(r) for r in centroids.vector_clusters(spark, small_tables).collect()) == sorted(want)
