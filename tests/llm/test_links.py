"""Near-duplicate documents and vectors against brute force on small invented rows."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from clinreg.llm import components, embedding_links, shingle_join


def parts(nodes, links):
    least = {n: n for n in nodes}
    while any(least[a] != least[b] for a, b in links):
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
    return least


def test_components_of_a_chain_a_star_and_a_loop(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, k) for k in range(101, 150)] + [(200, 200), (301, 300), (300, 301)]
    found = components.smallest_reachable(spark.createDataFrame(links, "a long, b long")).collect()
    real = [(a, b) for a, b in links if a != b]
    expected = parts({x for link in real for x in link}, real)
    assert {r.node: r.component for r in found} == expected and len(found) == len(expected)


@pytest.mark.parametrize("words, percent, block", [(3, 90, 256), (5, 80, 256), (1, 50, 256), (5, 80, 4)])
def test_document_groups_equal_brute_force(spark, monkeypatch, words, percent, block):
    monkeypatch.setattr(shingle_join, "BLOCK", block)
    draw = random.Random(words)
    base = [[f"w{draw.randrange(500)}" for _ in range(n)] for n in (3, 12, 40, 90, 300)]
    texts = [None, "", " \n", "One", "one", "a b", "A\tB"]
    for k in range(120):
        copy = list(base[k % 5])
        for _ in range(draw.randrange(0, 1 + len(copy) // 15)):
            copy[draw.randrange(len(copy))] = f"x{draw.randrange(9)}"
        texts.append(" ".join(copy))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumns({"n": F.lit("mine"), "digest": F.lit(0)})
    found = {r.doc_id: r for r in shingle_join.similar_groups(docs, words=words, percent=percent).collect()}
    sets = {}
    for i, t in enumerate(texts):
        w = (t or "").lower().split()
        sets[i] = {tuple(w[k : k + words]) for k in range(max(1, len(w) - words + 1))} if w else set()
    links = [(i, j) for i in sets for j in sets if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j])]
    assert {i: r.component_id for i, r in found.items()} == parts(sets, links)
    assert {i: r.n_shingles for i, r in found.items()} == {i: len(s) for i, s in sets.items()}
    assert {i: r.n_links for i, r in found.items()} == {i: sum(i in ab for ab in links) for i in sets}


def test_only_sets_of_similar_size_meet():
    rows = [(1, 10, 50), (1, 11, 54), (1, 12, 500), *((2, 100 + k, 200 + 100 * (k // 20)) for k in range(60))]
    gram, digest, n = (pa.array(x) for x in zip(*rows))
    found = [tuple(r.values()) for b in shingle_join.meetings(90)([pa.RecordBatch.from_arrays([gram, digest, n], ["gram", "digest", "n"])]) for r in b.to_pylist()]
    assert (10, 11, 3) in found and len(found) == 1 + 3 * 190


def test_common_words_come_last_in_the_order():
    hashes = np.arange(1, 101, dtype=np.uint64) << np.uint64(48)
    weights = np.zeros(shingle_join.SLOTS, np.int64)
    weights[1:85] = 9
    none = np.zeros(0, np.uint64)
    grams, front = shingle_join.first_grams(hashes, 3, 90, none, none.astype(int), weights)
    assert len(grams) == 98 and set(front) == set(shingle_join.runs(hashes, 3)[-len(front):]) and len(front) == 14


def test_rows_with_the_same_id_are_linked_by_their_own_texts(spark):
    long = [f"w{i}" for i in range(80)]
    texts = [(1, " ".join(long)), (1, "something else entirely here"), (1, " ".join(long)), (5, " ".join(long[:-1] + ["end"])), (7, "something else entirely there")]
    found = shingle_join.similar_groups(spark.createDataFrame(texts, "doc_id long, text string"), words=3, percent=90).collect()
    assert sorted((r.doc_id, r.component_id) for r in found) == [(1, 1), (1, 1), (1, 1), (5, 1), (7, 7)]
    assert sorted((r.doc_id, r.n_links) for r in found) == [(1, 0), (1, 2), (1, 2), (5, 2), (7, 0)]


def test_no_documents_have_no_groups(spark):
    assert shingle_join.similar_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_vector_links_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(embedding_links, "TILE", 16)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(6, 12))
    rows = [(i, (centres[i % 6] + rng.normal(scale=0.25, size=12)).tolist(), i % 2) for i in range(90)]
    rows += [(98, [1.0, 2.0, 3.0], 0), (99, [2.0, 4.0, 6.0], 0), (100, [3.0, 2.0, 1.0], 0)]
    odd = [(90, None, 1), (91, [0.0] * 12, 1), (92, [float("nan")] * 12, 1), (93, rows[0][1], None), (94, [None] * 12, 0), (95, [1e300] * 12, 0), (96, [1e-300] * 12, 0), (97, rows[0][1], 0)]
    found = {r.vec_id: r for r in embedding_links.near_duplicates(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")).collect()}
    sound = [(i, np.array(x) / np.abs(x).max(), y) for i, x, y in rows + odd[5:]]
    cosine = lambda a, b: -1 if len(a) != len(b) else a @ b / np.sqrt((a @ a) * (b @ b))
    links = [(i, j) for i, a, y in sound for j, b, z in sound if i < j and y == z and cosine(a, b) >= 0.93]
    least = parts(range(101), links)
    assert len(links) > 50 and {i: r.component_id for i, r in found.items()} == least
    assert {i: r.n_links for i, r in found.items()} == {i: sum(i in ab for ab in links) for i in range(101)}
    assert all(r.kept == (least[i] == i) for i, r in found.items())
