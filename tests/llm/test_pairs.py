"""Operators that compare documents or vectors, against brute force on small rows."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from xmlflux.llm import similar, suffixes, vectors
from xmlflux.llm.graph import components


def groups(near):
    """The smallest number that links connect to each."""
    found, changed = list(range(len(near))), True
    while changed:
        best = [min([found[i], *(found[j] for j in near[i])]) for i in range(len(near))]
        changed, found = best != found, best
    return found


def without_repeats(texts):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + 400] for d in data for i in range(len(d) - 399))
    out = []
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - 399):
            if seen[d[i : i + 400]] > 1:
                gone[i : i + 400] = b"\1" * 400
        runs = sum(gone[i] and not (i and gone[i - 1]) for i in range(len(d)))
        rest = bytes(b for b, x in zip(d, gone) if not x)
        out.append((len(d), sum(gone), runs, hashlib.sha256(rest).hexdigest()))
    return out


@pytest.mark.parametrize("range_size", [40_000, 9])
def test_repeated_passages_equal_brute_force(spark, range_size):
    rng = random.Random(range_size)
    words = lambda n: " ".join("".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 7))) for _ in range(n))
    passages = [words(120) for _ in range(4)]
    texts = [None, "", "x" * 1000, "ab" * 500, words(300)]
    for _ in range(50):
        start = rng.randint(0, 100)
        texts.append(words(rng.randint(0, 60)) + rng.choice(passages)[start : start + rng.randint(380, 520)] + words(rng.randint(0, 60)))
    texts += texts[-3:]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, size string").repartition(4)
    found = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in suffixes.remove_repeats(docs, range_size=range_size).collect()}
    assert [found[i] for i in range(len(texts))] == without_repeats(texts)


def test_cutting_repeats_keeps_rows_and_columns(spark):
    long = " ".join(f"w{i}" for i in range(200))
    docs = spark.createDataFrame([(1, long + " one", 7), (2, "two " + long, 8), (None, None, 9)], "doc_id long, text string, n_chars int")
    rows = sorted(suffixes.drop_repeats(docs).collect(), key=lambda r: r.doc_id or 0)
    assert [(r.doc_id, r.text, r.n_chars) for r in rows] == [(None, None, None), (1, " one", 4), (2, "two ", 4)]
    assert suffixes.drop_repeats(docs.limit(0)).count() == 0


def test_only_passages_of_many_words_are_cut(spark):
    rng = random.Random(6)
    words = lambda n: " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 7))) for _ in range(n))
    shared, phrase = words(60), words(40)
    own = [words(80) for _ in range(6)]
    texts = [f"{own[0]} {shared} {own[1]}", f"{shared} {own[2]}", f"{own[3]} {phrase}", f"{phrase} {own[4]}", own[5]]
    docs = spark.createDataFrame([(i, t, 1, 2) for i, t in enumerate(texts)], "doc_id long, text string, _row int, _size int")
    left = {r.doc_id: r for r in suffixes.drop_repeats(docs).collect()}
    assert [" ".join(left[i].text.split()) for i in range(5)] == [f"{own[0]} {own[1]}", own[2], *texts[2:]]
    assert all((r._row, r._size) == (1, 2) for r in left.values())


def test_near_copies_equal_brute_force(spark):
    rng = random.Random(2)
    base = [[f"w{rng.randint(0, 999)}" for _ in range(rng.randint(1, 100))] for _ in range(20)]
    texts = [None, "", " \n", "a b", "a b"]
    for _ in range(120):
        words = list(rng.choice(base))
        for _ in range(rng.randint(0, 3)):
            words[rng.randrange(len(words))] = f"x{rng.randint(0, 99)}"
        texts.append(" ".join(words))
    sets = []
    for text in texts:
        words = (text or "").split()
        width = min(5, len(words))
        sets.append({tuple(words[i : i + width]) for i in range(len(words) - width + 1)} if words else set())
    alike = lambda a, b: bool(a and b) and 10 * len(a & b) >= 8 * len(a | b)
    near = [[j for j, b in enumerate(sets) if j != i and alike(a, b)] for i, a in enumerate(sets)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    found = {r.doc_id: r for r in similar.near_copies(docs).collect()}
    assert [(found[i].n_links, found[i].group_id) for i in range(len(texts))] == list(zip(map(len, near), groups(near)))
    assert similar.drop_near_copies(docs.union(docs)).count() == len(set(groups(near)))
    assert similar.near_copies(docs.limit(0)).count() == 0


def test_near_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(12, 16))
    points = [(centres[i % 12] + rng.normal(size=16) * (0.1 if i % 3 else 1)).tolist() for i in range(300)]
    points[5] = points[17] = points[40]
    odd = [None, [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0, 2.0], []]
    rows = spark.createDataFrame(list(enumerate(points + odd)), "vec_id long, embedding array<double>")
    unit = np.array(points) / np.linalg.norm(points, axis=1)[:, None]
    near = [np.flatnonzero((unit @ p >= 0.95) & (np.arange(300) != i)).tolist() for i, p in enumerate(unit)]
    found = {r.vec_id: r for r in vectors.near_vectors(rows, list_size=50).collect()}
    exact = sum(map(len, near))
    assert 0.9 * exact <= sum(r.n_links for r in found.values()) <= exact
    assert [found[i].component_id for i in range(300)] == groups(near)
    assert all(found[300 + i][1:] == (0, 300 + i, True) for i in range(len(odd)))
    assert vectors.near_vectors(rows.limit(0)).count() == 0


def test_lists_of_all_near_copies_are_probed_in_uneven_dimensions():
    rng = np.random.default_rng(8)
    spread = np.arange(1, 385) ** -1.0  # few directions dominate
    points = rng.normal(size=(6000, 384)) * spread
    unit = (points / np.linalg.norm(points, axis=1)[:, None]).astype(np.float32)
    index = vectors.Index(unit, 60, 0.1**0.5)
    one, other = np.nonzero(unit @ unit.T >= 0.95)
    lists = vectors.nearest(unit, index.centres)
    assert np.count_nonzero(lists[one] != lists[other]) > 1000
    assert index.probes(unit)[one, lists[other]].all()


def test_vectors_of_every_length_are_linked_in_uneven_dimensions(spark):
    rng = np.random.default_rng(9)
    rows, exact = [], {}
    for width in (64, 96):
        centres = rng.normal(size=(500, width)) * np.arange(1, width + 1) ** -0.5  # some directions dominate
        points = (centres[rng.integers(0, 500, 2500)] + rng.normal(size=(2500, width)) * 0.045).astype(np.float32)
        unit = points / np.linalg.norm(points.astype(float), axis=1)[:, None]
        exact |= {len(rows) + i: int(n) - 1 for i, n in enumerate(np.sum(unit @ unit.T >= 0.95, axis=1))}
        rows += [(len(rows) + i, p.tolist()) for i, p in enumerate(points)]
    table = spark.createDataFrame([*rows, (9999, [1.0])], "vec_id long, embedding array<float>")
    found = {r.vec_id: r.n_links for r in vectors.near_vectors(table, list_size=40).collect()}
    assert found.pop(9999) == 0
    assert sum(exact.values()) > 5000 and all(found[i] <= n for i, n in exact.items())
    assert sum(found.values()) >= 0.95 * sum(exact.values())


def test_components_of_a_path_a_star_and_a_loop(spark):
    edges = [(i, i + 1) for i in range(20)] + [(100, 100 + i) for i in range(1, 9)] + [(50, 50)]
    found = {r.node: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(21), 0), **dict.fromkeys(range(100, 109), 100)}
