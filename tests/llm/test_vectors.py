"""Near vectors against the comparison of all pairs.

All vectors are made up for the tests."""

import math
import os

import numpy as np
import pytest

from epiflow.llm import entrypoints, meetings, vectors

SCHEMA = "vec_id long, embedding array<float>, label int, n_links string"


def all_pairs(rows):
    """vec_id, n_links, component_id and kept of every row, by comparing all pairs."""
    def direction(v, label):
        if label is None or not v or any(x is None or not math.isfinite(x) for x in v) or not any(v):
            return None
        v = np.array(v, np.float32).astype(float)
        return v / np.linalg.norm(v)
    units = [direction(v, label) for _, v, label, *_ in rows]
    linked = [[j for j, b in enumerate(units) if i != j and a is not None and b is not None and len(a) == len(b)
               and rows[i][2] == rows[j][2] and a @ b >= 0.93] for i, a in enumerate(units)]
    label = [r[0] for r in rows]
    for _ in rows:
        for i, near in enumerate(linked):
            for j in near:
                label[i] = label[j] = min(label[i], label[j])
    return sorted((r[0], len(near), own, r[0] == own) for r, near, own in zip(rows, linked, label))


@pytest.mark.parametrize("part", [2048, 7])
def test_links_equal_all_pairs(spark, tmp_path, monkeypatch, part):
    monkeypatch.setattr(meetings, "PART_NODES", part)  # small parts: crowded keys are split
    rng = np.random.default_rng(3)
    base = rng.standard_normal((12, 32))
    made = [base[i % 12] + 0.15 * rng.standard_normal(32) * (i % 3) for i in range(150)]
    rows = [(i, [float(x) for x in v], i % 12 % 2, "x") for i, v in enumerate(made)]
    odd = [None, [], [0.0] * 32, [None] + [1.0] * 31, [math.nan] + [1.0] * 31, [math.inf] + [1.0] * 31, [1e30] * 32, [1e-30] * 32, [1.0] * 5, [2.0] * 5]
    rows += [(200 + i, v, 1, "x") for i, v in enumerate(odd)] + [(300, rows[0][1], None, "x"), rows[5], (301, rows[5][1], rows[5][2], "x")]
    found = vectors.similar_vectors(spark.createDataFrame(rows, SCHEMA), str(tmp_path / "v")).collect()
    assert sorted(map(tuple, found)) == all_pairs(rows)


def test_pairs_on_the_threshold_are_found(spark, tmp_path):
    rng = np.random.default_rng(4)
    rows = []
    for i in range(1000):
        a, b = np.linalg.qr(rng.standard_normal((64, 2)))[0].T
        rows += [(2 * i, a.tolist(), 1, ""), (2 * i + 1, (0.9301 * a + math.sqrt(1 - 0.9301 ** 2) * b).tolist(), 1, "")]
    found = vectors.similar_vectors(spark.createDataFrame(rows, SCHEMA), str(tmp_path / "v"))
    assert found.where("not kept").count() >= 970


def test_embedding_classes_of_the_test_table(spark, sf001):
    found = entrypoints.near_vectors(spark, sf001).collect()
    rows = [(r.vec_id, list(r.embedding) if r.embedding is not None else None, r.label) for r in
            spark.read.parquet(os.path.join(sf001, "embeddings.parquet")).collect()]
    assert sorted(map(tuple, found)) == all_pairs(rows)


def test_empty_table(spark, tmp_path):
    assert vectors.similar_vectors(spark.createDataFrame([], SCHEMA), str(tmp_path / "v")).collect() == []
