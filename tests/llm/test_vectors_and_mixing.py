"""Hard negatives, whitening and source mixing against plain computations on small rows."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from refectory.llm.hard_negatives import ResidueProducts, mine_hard_negatives
from refectory.llm.mixing import mix_sources, source_targets
from refectory.llm.whitening import squared_distance, whiten, whitened_components

VECTORS = "vec_id long, label int, embedding array<float>, score string, n string, x string, dim string"


def vector_rows(spark, rows):
    """Rows with columns whose names the operators use themselves."""
    return spark.createDataFrame([(*r, "mine", "mine", "mine", "mine") for r in rows], VECTORS).repartition(3)


def sample_vectors(dims, n=300, seed=3):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(4, dims))
    vectors = (centres[rng.integers(0, 4, n)] + 0.7 * rng.normal(size=(n, dims))) / math.sqrt(2 * dims)
    rows = [(i, int(rng.integers(0, 4)), v.astype(np.float32).tolist()) for i, v in enumerate(vectors)]
    rows += [(1000 + i, 1, rows[7][2]) for i in range(40)]  # one vector many times
    rows += [(2000, None, rows[0][2]), (2010, 1, None), (2020, 1, [float("nan")] * dims), (None, 1, rows[0][2])]
    return [*rows, (2030, 1, [None] * dims), (2040, 1, [float("-inf")] * dims), (2050, 2, rows[1][2][:-2]), (2060, 2, [])]


def complete(rows, dims):
    rows = [r for r in rows if r[2] is not None and all(x is not None and math.isfinite(x) for x in r[2])]
    return rows, np.array([r[2] + [0.0] * (dims - len(r[2])) for r in rows], np.float64).reshape(-1, dims)


@pytest.mark.parametrize(("dims", "scale", "group_bytes"), [(8, 256, 1 << 20), (100, 5000, 10_000)])
def test_hard_negatives_match_all_pairs(spark, dims, scale, group_bytes):
    rows = sample_vectors(dims)
    got = mine_hard_negatives(spark, vector_rows(spark, rows), F.col("vec_id") % 10 == 0, scale, group_bytes=group_bytes)
    rows, vectors = complete([r for r in rows if r[0] is not None and r[1] is not None], dims)
    whole = np.floor(scale * vectors).astype(np.int64)
    scores = whole @ whole.T
    want = set()
    for a, (anchor, label, _) in enumerate(rows):
        if anchor % 10:
            continue
        order = sorted(range(len(rows)), key=lambda r: (-scores[a, r], rows[r][0]))
        for p in [r for r in order if rows[r][1] == label and r != a][:5]:
            least, most = 50 * scores[a, p], 95 * scores[a, p]
            hard = [r for r in order if rows[r][1] != label and least <= 100 * scores[a, r] <= most][:3]
            want |= {(anchor, rows[p][0], k, rows[r][0], scores[a, p], scores[a, r]) for k, r in enumerate(hard, 1)}
    found = [tuple(r) for r in got.collect()]
    assert len(found) == len(want) > 50
    assert set(found) == want


def test_hard_negatives_with_repeated_rows_and_without_rows(spark):
    rows = [(10, 1, [1.0, 0.0]), (10, 1, [1.0, 0.0]), (1, 1, [1.0, 0.0]), (2, 2, [0.75, 0.0]), (2, 2, [0.75, 0.0])]
    found = mine_hard_negatives(spark, vector_rows(spark, rows), F.col("vec_id") == 10)
    assert sorted(tuple(r)[:4] for r in found.collect()) == [(10, 1, 1, 2), (10, 1, 2, 2)]
    assert mine_hard_negatives(spark, vector_rows(spark, []), F.col("vec_id") == 10).count() == 0
    assert mine_hard_negatives(spark, vector_rows(spark, rows), F.col("vec_id") == 5).count() == 0


@pytest.mark.parametrize("size", [1, 40, 3000, 1 << 20])
def test_residue_products_are_exact(size):
    rng = np.random.default_rng(size)
    a, b = (rng.integers(-size, size + 1, (30, 130)) for _ in range(2))
    b[0], a[0] = size, -size
    products = ResidueProducts(130 * size * size)
    assert (products.scores(products.residues(a), products.residues(b)).astype(np.int64) == a @ b.T).all()


def test_whitened_vectors_match_a_full_decomposition(spark):
    dims, scale = 6, 64
    rows = sample_vectors(dims)
    got = {r["vec_id"]: r for r in whiten(spark, vector_rows(spark, rows), 4, scale).collect()}
    rows, vectors = complete(rows, dims)
    whole = np.floor(scale * vectors).astype(np.int64)
    n, centred = len(rows), whole - whole.mean(axis=0)
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    want = (centred @ directions / np.sqrt(values))[:, ::-1][:, :4]
    distance = ((n * whole - whole.sum(axis=0)) ** 2).sum(axis=1)
    assert len(got) == n
    for (name, *_), row, far in zip(rows, want, distance, strict=True):
        assert got[name]["n"] == n
        assert got[name]["deviation"] == int(far)
        assert np.allclose(np.abs(got[name]["whitened"]), np.abs(row), atol=1e-9)
        assert np.allclose(got[name]["explained"], values[::-1][:4] / values.sum())
        assert got[name]["identity_error"] < 1e-9


def test_whitening_can_count_each_vector_once(spark):
    rows = [(0, 1, [0.0, 1.0]), (1, 1, [4.0, 0.0]), (2, 1, [2.0, 5.0])]
    once = whiten(spark, vector_rows(spark, rows)).collect()
    repeated = whiten(spark, vector_rows(spark, rows + [(3, 1, [0.0, 1.0])] * 5), by_count=False).collect()
    assert len(repeated) == 8
    assert {round(abs(x), 9) for r in repeated for x in r["whitened"]} == {round(abs(x), 9) for r in once for x in r["whitened"]}


def test_whitening_without_rows_or_variance(spark):
    assert whitened_components(spark, vector_rows(spark, [])).count() == 0
    assert whitened_components(spark, vector_rows(spark, [(1, 1, None)])).count() == 0
    same = whiten(spark, vector_rows(spark, [(1, 1, [2.0, 3.0])] * 4)).collect()
    assert [(r["deviation"], r["whitened"]) for r in same] == [(0, [])] * 4


def test_squared_distances_beyond_64_bits():
    assert squared_distance(np.array([[3, -4], [1 << 40, 1]])) == [25, (1 << 80) + 1]


def test_targets_stop_at_the_cap_and_share_the_excess(spark):
    sizes = [("a", 300), ("b", 10), ("c", 50), (None, 100), ("e", 0)]
    rows = spark.createDataFrame(sizes, "source string, size long")
    got = {r["source"]: r["target"] for r in source_targets(rows).collect()}
    # Weights 1, 2, 3, 1 (e) and 2 (NULL): c, b and e stop at three times their size.
    weights = {"a": 1, "b": 2, "c": 3, "e": 1, None: 2}
    want, free, left = {}, dict(sizes), 460.0
    while over := [s for s in free if left * weights[s] / sum(weights[f] for f in free) > 3 * free[s]]:
        for s in over:
            want[s] = 3 * free.pop(s)
        left = 460.0 - sum(want.values())
    want |= {s: left * weights[s] / sum(weights[f] for f in free) for s in free}
    assert got == pytest.approx(want)


def mixed(spark, rows, parts, **options):
    table = spark.createDataFrame(rows, "doc_id long, source string, size long").repartition(parts)
    return [r.asDict() for r in mix_sources(spark, table, **options).collect()]


def test_mix_meets_targets_and_keeps_expected_shares(spark):
    rng = np.random.default_rng(9)
    rows = [(i, [None, "big", "big", "big", "small"][i % 5], int(rng.integers(0, 200) * rng.integers(0, 3))) for i in range(1500)]
    rows += [(None, "big", 30), (None, "big", 30), (7, "big", 12), (5000, "nothing", 0), (5001, "one", 9)]
    got = mixed(spark, rows, 3, group=20)  # three rounds
    assert Counter((r["doc_id"], r["source"], r["size"]) for r in got) == Counter(rows)
    for source in {r["source"] for r in got}:
        members = [r for r in got if r["source"] == source]
        assert abs(sum(r["taken"] for r in members) - members[0]["target"]) <= 1
        assert sum(r["size"] for r in members) == members[0]["source_size"]
        # One document at most is taken in part.
        assert sum(r["taken"] % max(r["size"], 1) > 0 for r in members) <= 1
        rate = members[0]["target"] / max(members[0]["source_size"], 1)
        assert all(math.floor(rate) * r["size"] <= r["taken"] <= math.ceil(rate) * r["size"] for r in members)
        short = [r for r in members if 0 < r["size"] <= 150]
        if len(short) > 100:
            assert np.mean([r["taken"] / r["size"] for r in short]) == pytest.approx(rate, abs=0.2)


def test_mix_is_the_same_in_a_rerun(spark):
    rows = [(i, f"s{i % 3}", i % 90) for i in range(400)]
    first, again = (mixed(spark, rows[:: 1 if parts == 2 else -1], parts) for parts in (2, 5))
    order = lambda r: r["doc_id"]
    assert sorted(first, key=order) == sorted(again, key=order)
    assert mixed(spark, [], 1) == []
