"""Near-duplicate embeddings against all pairs."""

import numpy as np

from gridbook.llm import codes
from gridbook.llm.codes import coarse_groups, codes_of, flip_rate, group_embeddings, learn_rotations, near_embeddings, table_plan


def brute_force(vectors, threshold=0.95):
    """n_links and component by id; ``vectors`` maps usable ids to arrays."""
    ids = np.asarray(sorted(vectors))
    x = np.asarray([vectors[i] for i in ids], dtype=np.float64)
    x = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = x @ x.T >= threshold
    np.fill_diagonal(near, True)
    label = ids
    while True:
        wider = np.where(near, label[None], ids.max()).min(axis=1)
        if (wider == label).all():
            return {int(i): (int(n) - 1, int(c)) for i, n, c in zip(ids, near.sum(axis=1), label, strict=True)}
        label = wider


def clustered(n, rng, dim=16):
    centres = rng.standard_normal((12, dim))
    return {i: (centres[i % 12] + 0.04 * rng.standard_normal(dim) if i % 3 else rng.standard_normal(dim)).astype(np.float32) for i in range(n)}


def test_rotation_fits_better_than_its_start():
    rng = np.random.default_rng(1)
    x = rng.standard_normal((500, 12)) * np.linspace(0.2, 2, 12)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    loss = lambda r: np.square(np.where(x @ r >= 0, 1, -1) / np.sqrt(12) - x @ r).sum()
    assert np.allclose(learn_rotations(x, 1)[0].T @ learn_rotations(x, 1)[0], np.eye(12))
    assert loss(learn_rotations(x, 1)[0]) < loss(learn_rotations(x, 1, steps=0)[0])


def test_all_pairs_with_copies_and_unusable_rows(spark, monkeypatch):
    rng = np.random.default_rng(2)
    good = clustered(900, rng)
    good |= {i: good[1] for i in range(2000, 2300)}  # a third are copies of one vector
    good[3000] = good[2] * 3
    rows = [(i, v.tolist(), 1) for i, v in good.items()]
    bad = [(-1, None, 1), (-2, [0.0] * 16, 1), (-3, [float("nan")] * 16, 1), (-4, [1.0] * 15 + [None], 1), (-5, [float("inf")] * 16, 1)]
    monkeypatch.setattr(codes, "BLOCK", 64)  # several blocks for one group
    df = spark.createDataFrame(rows + bad, "vec_id long, embedding array<float>, component_id int")
    got = {r.vec_id: (r.n_links, r.component_id) for r in near_embeddings(df).collect()}
    expected = brute_force(good)
    assert {i: got.pop(i) for i in expected} == expected
    assert got == {i: (0, i) for i, *_ in bad}
    assert near_embeddings(df.limit(0)).count() == 0


def unit(x):
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def pairs_at(cosine, n, rng, common=0.0, dim=64):
    """``n`` pairs of unit vectors with this cosine; ``common`` is the mean cosine between vectors of different pairs."""
    x = unit(rng.standard_normal((n, dim)) / np.sqrt(dim) * np.sqrt(1 - common) + np.sqrt(common) * np.eye(dim)[0])
    side = rng.standard_normal((n, dim))
    side = unit(side - (side * x).sum(axis=1, keepdims=True) * x)
    return x, cosine * x + np.sqrt(1 - cosine ** 2) * side


def test_pairs_share_a_key_however_long_the_keys():
    rng = np.random.default_rng(3)
    for common, vectors in ((0.0, 1 << 14), (0.0, 1 << 24), (0.0, 1 << 28), (0.7, 1 << 24)):
        a, b = pairs_at(0.95, 3000, rng, common)
        mean = a.mean(axis=0)
        bits, tables = table_plan(vectors, flip_rate(a - mean, 0.95))
        assert common or bits == np.log2(vectors)
        rotations = learn_rotations(a - mean, -(-max(tables * bits, codes.CODE_BITS) // 64), steps=5)
        keys = [codes_of(x - mean, rotations, bits, tables)[0] for x in (a, b)]
        assert (keys[0] == keys[1]).any(axis=1).mean() >= 0.95


def test_vectors_with_a_common_direction_stay_apart(spark):
    rng = np.random.default_rng(4)
    a, b = pairs_at(0.96, 100, rng, common=0.74)
    x = np.concatenate([pairs_at(1.0, 3000, rng, common=0.74)[0], a, b])
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    groups = coarse_groups(df.withColumnRenamed("embedding", "vector"), 0.95)
    assert groups.groupBy("group").count().agg({"count": "max"}).first()[0] < 300
    got = {r.vec_id: (r.n_links, r.component_id) for r in near_embeddings(df).collect()}
    expected = brute_force(dict(enumerate(x)))
    assert sum(got[i] == expected[i] for i in range(3000, 3200)) >= 190
    assert all(got[i][0] <= expected[i][0] for i in expected)


def test_embeddings(spark, small):
    vectors = {r.vec_id: np.asarray(r.embedding) for r in spark.read.parquet(f"{small}/embeddings.parquet").collect()}
    rows = group_embeddings(spark, small).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in rows} == brute_force(vectors)
    assert all(r.kept == (r.vec_id == r.component_id) for r in rows)
