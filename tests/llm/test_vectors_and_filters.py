"""Clusters, near copies of vectors and the filter audit against brute force, on rows made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
import math
import re

import numpy as np
import pytest

from pista.llm import centroids, filter_audit, vector_copies

VECTORS = "vec_id long, embedding array<float>, cluster string, width int"
NAN, INF = float("nan"), float("inf")


def _vectors(spark, rows):
    """Vectors with two columns whose names the operators also use."""
    return spark.createDataFrame([(i, v, "x", 0) for i, v in rows], VECTORS)


def _clusters_by_hand(rows, count=16, rounds=3):
    kept = [(i, [math.floor(64 * x) for x in np.float32(v).astype(float).tolist()]) for i, v in rows
            if v and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    middle = [v for _, v in sorted(kept, key=lambda r: (hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))[:count]]

    def near(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(middle))

    for _ in range(rounds):
        owners = [near(v)[1] for _, v in kept]
        for k in set(owners):
            own = [v for (_, v), o in zip(kept, owners) if o == k]
            middle[k] = [sum(column) // len(own) for column in zip(*own)]
    found = [(i, *near(v)) for i, v in kept]
    sums = {k: sum(d for _, d, o in found if o == k) for k in range(count)}
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in middle]
    return sorted((i, k, d, sums[k], sum(sums.values()), digest[k]) for i, d, k in found)


def test_clusters_against_plain_search(spark):
    draw = np.random.default_rng(3)
    middle = draw.normal(size=(9, 64))
    rows = [(i, (middle[i % 9] * 0.2 + draw.normal(size=64) * 0.1).tolist()) for i in range(300)]
    rows += [(400 + i, rows[0][1]) for i in range(40)]
    odd = [(500, None), (501, []), (502, [0.5] * 63), (503, [NAN] + [0.1] * 63), (504, [INF] + [0.1] * 63), (505, [None] + [0.1] * 63)]
    rows += [(506, [0.0] * 64), (0, rows[0][1])]
    got = centroids.cluster_vectors(_vectors(spark, rows + odd), 16, 3)
    assert sorted(map(tuple, got.collect())) == _clusters_by_hand(rows)


def test_clusters_of_few_or_no_vectors(spark):
    few = [(i, [float(i)] * 64) for i in range(3)]
    assert [r.distance for r in centroids.cluster_vectors(_vectors(spark, few)).collect()] == [0, 0, 0]
    assert centroids.cluster_vectors(_vectors(spark, [])).collect() == []


def test_search_keeps_ties_for_the_smaller_number():
    at = centroids.transformed(np.array([[1] * 64, [-1] * 64, [1] * 64]))
    best, distance = centroids.nearest(centroids.transformed(np.array([[0] * 64, [5] * 64])), at)
    assert best.tolist() == [0, 0] and distance.tolist() == [64, 16 * 64]


def _copies_by_hand(rows, least=0.95):
    x = {}
    for n, (i, v) in enumerate(rows):
        if v and all(a is not None and math.isfinite(a) for a in v) and any(v):
            x[n] = np.float32(v).astype(float)
    links = {n: {m for m in x if m != n and len(x[m]) == len(x[n])
                 and x[n] @ x[m] / np.linalg.norm(x[n]) / np.linalg.norm(x[m]) >= least} for n in x}
    out = []
    for n, (i, _) in enumerate(rows):
        seen, queue = {n}, [n]
        while queue:
            more = links.get(queue.pop(), set()) - seen
            seen |= more
            queue += more
        first = min(rows[m][0] for m in seen)
        out.append((i, len(links.get(n, ())), first, first == i))
    return sorted(out)


@pytest.mark.parametrize("tile", [10, 1000])
def test_near_copies_against_all_pairs(spark, monkeypatch, tile):
    monkeypatch.setattr(vector_copies, "TILE", tile)
    monkeypatch.setattr(vector_copies, "TILES", 2)
    draw = np.random.default_rng(4)
    middle = draw.normal(size=(40, 16))
    # Noise around 0.95, groups that touch, scaled vectors and many equal ones.
    rows = [(i, (middle[i % 40] + draw.normal(size=16) * 0.02 * (i % 17)).tolist()) for i in range(240)]
    rows += [(300 + i, middle[0].tolist()) for i in range(60)] + [(400 + i, (middle[1] * 10 ** i).tolist()) for i in range(4)]
    rows += [(500, None), (501, [0.0] * 16), (502, [NAN] * 16), (503, [None] + [1.0] * 15), (504, []), (505, [1.0]), (506, [2.0]), (507, [-1.0])]
    got = sorted(map(tuple, vector_copies.near_copies(_vectors(spark, rows)).collect()))
    assert got == _copies_by_hand(rows)


def test_near_copies_of_an_empty_table(spark):
    assert vector_copies.near_copies(_vectors(spark, [])).collect() == []


def test_rounding_never_hides_more_than_its_bound():
    draw = np.random.default_rng(5)
    x = draw.normal(size=(200, 64)) * draw.choice([1, 1e-6, 1e6], (200, 64))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    steps, step, lost = vector_copies.quantised(x)
    short = steps * step[:, None]
    assert (np.abs(x @ x.T - short @ short.T) <= lost[:, None] + lost + np.outer(lost, lost) + 1e-12).all()


# Sentences made up for the test, with capitals, markup and repeated words.
TEXTS = [None, "", "a", "word " * 300, " ".join(f"w{i}" for i in range(250)), " ".join(f"W{i}" for i in range(250)),
         " ".join(f"w{i}" for i in range(250)), "A & B", "é" * 50, " ".join(f"w{i}" for i in range(199)) + " #", "a"]


def _audit_by_hand(docs, labels):
    rows = []
    for n, (i, text, lang, _) in enumerate(docs):
        t = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", t)
        failed = {f for f, bad in {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * len(re.findall("[A-Z]", t)) > 3 * len(t),
            "D": bool(re.search(r"[#$%&*|]", t)), "E": any((o[1] or "") == t and o[0] < i for o in docs)}.items() if bad}
        rows.append((lang or "", failed, labels.get(i, (None, None))))
    out = []
    for part in {r[0] for r in rows}:
        own = [r for r in rows if r[0] == part]
        steps, total = [], dict.fromkeys("ABCDE", 0)
        for order in map("".join, itertools.permutations("ABCDE")):
            for step, f in enumerate(order, 1):
                left = [r for r in own if not r[1] & set(order[:step - 1])]
                gone = [r for r in left if f in r[1]]
                total[f] += len(gone)
                steps.append((part, order, step, len(left) - len(gone), len(gone), sum(f in r[1] for r in own) - len(gone),
                              sum(r[1] == {f} for r in own), sum(r[2][0] == 1 for r in gone), sum(r[2][1] == 1 for r in gone)))
        out += [(*s, total[s[1][s[2] - 1]]) for s in steps]
    return sorted(out)


def test_filter_audit_against_running_every_order(spark):
    docs = [(i, t, ["en", None, "de"][i % 3], 7) for i, t in enumerate(TEXTS * 2)] + [(3, TEXTS[3], "en", 7)]
    labels = {i: (i % 2, None if i % 5 == 0 else int(i % 3 == 0)) for i in range(15)}
    got = filter_audit.audit_filters(spark.createDataFrame(docs, "doc_id long, text string, lang string, failed int"),
                                     spark.createDataFrame([(i, *v) for i, v in labels.items()], "doc_id long, quality int, toxic int"))
    assert sorted(map(tuple, got.collect())) == _audit_by_hand(docs, labels)
    assert filter_audit.audit_filters(spark.createDataFrame([], "doc_id long, text string, lang string"),
                                      spark.createDataFrame([], "doc_id long, quality int, toxic int")).collect() == []


def test_paths_through_the_lattice():
    edges = filter_audit.path_counts(5)
    assert len(edges) == 80
    assert all(orders == math.factorial(state.bit_count()) * math.factorial(4 - state.bit_count()) for state, _, orders in edges)
