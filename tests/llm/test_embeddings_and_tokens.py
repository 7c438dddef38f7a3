"""Clusters and whitening of small invented vectors and token ids of invented texts, against plain versions."""

from __future__ import annotations

import hashlib
import math
import os
import random

import numpy as np
import pytest

from retail_lake.llm import clustering, tokenization, vectors, whitening

SCHEMA = "vec_id long, embedding array<float>, label int"


def made_up_vectors(n, width, seed, repeats=0):
    rng = np.random.default_rng(seed)
    rows = [(i, [float(np.float32(x)) for x in rng.normal(0, 0.1 + i % 3, width)], 0) for i in range(n)]
    rows += [(n + i, rows[1][1], 0) for i in range(repeats)]
    bad = [None, [], [1.0] * (width - 1), [None] + [1.0] * (width - 1), [math.nan] * width, [math.inf] + [0.0] * (width - 1), [3e38] * width]
    return rows, [(10_000 + i, v, 0) for i, v in enumerate(bad)]


def plain_clusters(rows, k, rounds):
    """Every vector against every centroid, in whole numbers of any size."""
    points = {i: [math.floor(64 * x) for x in v] for i, v, _ in rows}
    order = sorted(points, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())
    centroids = [points[i] for i in order[:k]]

    def nearest(p):
        return min((sum((a - b) ** 2 for a, b in zip(p, c)), j) for j, c in enumerate(centroids))
    for _ in range(rounds):
        groups = {}
        for p in points.values():
            groups.setdefault(nearest(p)[1], []).append(p)
        centroids = [[sum(x) // len(groups[j]) for x in zip(*groups[j])] if j in groups else c for j, c in enumerate(centroids)]
    return {i: nearest(p)[::-1] for i, p in points.items()}, centroids


@pytest.mark.parametrize("n, k, repeats", [(300, 16, 150), (5, 16, 0), (60, 1, 3)])
def test_clusters_equal_those_of_a_full_search(spark, n, k, repeats):
    rows, bad = made_up_vectors(n, 8, n, repeats)
    members, clusters = clustering.cluster(spark.createDataFrame(rows + bad, SCHEMA), k, 3, 8)
    expected, centroids = plain_clusters(rows, k, 3)
    assert {r.vec_id: (r.cluster, r.distance) for r in members.collect()} == expected
    for r in clusters.collect():
        own = [d for c, d in expected.values() if c == r.cluster]
        assert (r.centroid, r["size"], r.inertia) == (centroids[r.cluster], len(own), sum(own))


def test_tree_search_keeps_ties_and_leaves_branches_out():
    rng = np.random.default_rng(3)
    centroids = rng.integers(-3, 4, (200, 2))  # a small grid: many equal centroids and ties
    points = rng.integers(-4, 5, (500, 2))
    number, squares = clustering.CentroidTree.build(centroids).search(points)
    all_squares = ((points[:, None] - centroids[None]) ** 2).sum(axis=2)
    assert (number == all_squares.argmin(axis=1)).all() and (squares == all_squares.min(axis=1)).all()


def test_no_vectors_give_no_clusters_and_no_components(spark):
    nothing = spark.createDataFrame(made_up_vectors(0, 8, 1)[1][:2], SCHEMA)
    for part in (*clustering.cluster(nothing), whitening.whiten(nothing)[0]):
        assert part.isEmpty()
    same = spark.createDataFrame([(i, [1.0, 2.0], 0) for i in range(3)], SCHEMA)
    assert whitening.whiten(same)[0].isEmpty()


@pytest.mark.parametrize("count_copies", [True, False])
def test_whitening_equals_a_dense_decomposition(spark, count_copies):
    rows, bad = made_up_vectors(200, 8, 5, repeats=100)
    found, model, error = whitening.whiten(spark.createDataFrame(rows + bad, SCHEMA), 5, count_copies)
    got = {r.vec_id: (r.deviation, r.whitened) for r in found.collect()}
    x = np.array([[math.floor(64 * c) for c in v] for _, v, _ in rows])
    fitted = x if count_copies else np.unique(x, axis=0)
    n, sums = len(fitted), fitted.sum(axis=0)
    e, v = np.linalg.eigh(np.cov(fitted.T, bias=True))
    assert model.n == n and error < 1e-9
    assert np.allclose(model.variances, e[::-1][:5]) and np.isclose(model.total_variance, e.sum())
    plain = (x - sums / n) @ v[:, ::-1][:, :5] / np.sqrt(e[::-1][:5])
    values = np.array([got[i][1] for i, _, _ in rows])
    assert np.allclose(values * np.sign((values * plain).sum(axis=0)), plain)
    assert [int(got[i][0]) for i, _, _ in rows] == [sum((n * int(a) - int(s)) ** 2 for a, s in zip(p, sums)) for p in x]
    assert len(got) == len(rows)


def test_usual_width_is_the_commonest(spark):
    rows = [(1, [1.0]), (2, [1.0, 2.0]), (3, [3.0, 4.0]), (4, [])]
    assert vectors.usual_width(spark.createDataFrame(rows, "vec_id long, embedding array<float>")) == 2


@pytest.fixture(scope="module")
def rank_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def odd_texts():
    rng = random.Random(2)
    spaces = " \n\t\r\x0b\x0c\x85\xa0  　"
    letters = "ab don't I'll 12 3é ßИж中文字🙂́'!?-" + spaces
    texts = ["".join(rng.choice(letters) for _ in range(rng.randrange(60))) for _ in range(200)]
    return texts + ["", "a" + " " * 50 + "b", "\n" * 50, "x" * 300, "<|endoftext|>"]


def test_parted_texts_have_the_tokens_of_whole_ones(rank_file, monkeypatch):
    content = open(rank_file, "rb").read()
    split, _ = tokenization.encodings(content, tokenization.SPLIT_PATTERN)
    monkeypatch.setattr(tokenization, "PIECE", 5)
    monkeypatch.setattr(tokenization, "LONG_SPACE", 3)
    monkeypatch.setattr(tokenization, "_long_space", tokenization.re.compile(f"[{tokenization.SPACE}]{{3,}}"))
    for text in odd_texts():
        assert "".join(part for part, _ in tokenization.parts(text)) == text
        assert tokenization.encode_text(text, content).tolist() == split.encode_ordinary(text)


def test_texts_survive_a_round_trip(spark, rank_file):
    # The long ones exhaust the stack of the split pattern if they are encoded in one go.
    texts = odd_texts() + [None, " " * 600_000 + "end", "\n " * 300_000, "word " * 200_000, "z" * 500_000]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)] + [(None, "no id", "clash")], "doc_id long, text string, tokens string")
    vocabulary = tokenization.read_vocabulary(spark, rank_file)
    rows = tokenization.decode(tokenization.encode(docs, vocabulary), vocabulary).collect()
    assert len(rows) == len(texts) + 1
    assert all(bytes(r.bytes) == ("no id" if r.doc_id is None else texts[r.doc_id] or "").encode() for r in rows)


def test_unknown_ids_decode_to_nothing(spark, rank_file):
    vocabulary = tokenization.read_vocabulary(spark, rank_file)
    stored = [np.array(ids, "<u4").tobytes() for ids in ([0, 1], [99_999], [])] + [None, b"abc"]
    encoded = spark.createDataFrame([(i, None if t is None else bytearray(t)) for i, t in enumerate(stored)], "doc_id long, tokens binary")
    found = {r.doc_id: r.bytes for r in tokenization.decode(encoded, vocabulary).collect()}
    assert bytes(found[0]) == b'!"' and found[1] is None and bytes(found[2]) == b"" and found[3] is None and found[4] is None
