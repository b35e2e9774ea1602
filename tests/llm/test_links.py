"""Near-duplicate texts and vectors and connected components against brute force."""

import random
import re

import numpy as np

from streamtally.llm import shingle_links, vector_links
from streamtally.llm.components import connected_components


def smallest_reachable(ids, links):
    label = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(200, 230)] + [(3, 3), (9, 8), (8, 9)]
    ids = {x for a, b in links if a != b for x in (a, b)}
    got = dict(tuple(r) for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {i: c for i, c in smallest_reachable(ids | {3}, links).items() if i in ids}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_texts_link_as_by_comparing_all_pairs(spark, no_docs, monkeypatch):
    monkeypatch.setattr(shingle_links, "BLOCK", 8)  # so that tiles are split
    draw = random.Random(2)
    word = lambda: "".join(draw.choice("abcdefgh") for _ in range(4))
    texts = [None, "", " \n", "Hi", "hi", "two words", "a b c d e"]
    for size in (12, 60, 200):
        base = [word() for _ in range(size)]
        for edits in [0, 0, *range(1, 4), *[draw.randrange(size // 6) for _ in range(30)]]:
            copy = list(base)
            for _ in range(edits):
                copy[draw.randrange(size)] = word()
            texts.append(" ".join(copy) if edits % 2 else "\n".join(copy).upper())
    sets = [shingles(t) for t in texts]
    links = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i]) if a and b and 100 * len(a & b) >= 80 * len(a | b)]
    want = smallest_reachable(range(len(texts)), links)
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)] + [(None, "hi", 1)], "doc_id long, text string, n int")
    rows = shingle_links.link_texts(docs).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows if r["doc_id"] is not None} == {
        i: (len(s), want[i]) for i, s in enumerate(sets)
    }
    assert len(rows) == len(texts) + 1 and shingle_links.link_texts(no_docs).count() == 0


def test_vectors_link_as_by_comparing_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vector_links, "BLOCK", 16)
    rng = np.random.default_rng(4)
    centres = np.repeat(rng.normal(size=(6, 32)), 40, axis=0)
    x = centres + rng.normal(size=centres.shape) * 0.12
    x[5], x[6] = x[4], x[4] * 3
    values = [*x.tolist(), None, [0.0] * 32, [float("nan")] * 32, [None] * 32]
    units = x / np.linalg.norm(x, axis=1, keepdims=True)
    hits = units @ units.T >= 0.95
    np.fill_diagonal(hits, False)
    want = smallest_reachable(range(len(values)), np.argwhere(hits).tolist())
    degree = [*hits.sum(1).tolist(), 0, 0, 0, 0]
    schema = "vec_id long, embedding array<double>"
    rows = vector_links.link_vectors(spark.createDataFrame(list(enumerate(values)), schema)).collect()
    found = {r["vec_id"]: r["n_links"] for r in rows}
    assert all(found[i] <= degree[i] for i in found) and sum(found.values()) >= 0.99 * sum(degree)
    assert {r["vec_id"]: r["component_id"] for r in rows} == want
    assert vector_links.link_vectors(spark.createDataFrame([], schema)).count() == 0


def test_texts_are_compared_by_one_python_function_per_task(spark, capsys):
    docs = spark.createDataFrame([(1, "one text of a few words"), (2, "one text of a few words"), (3, "another text")], "doc_id long, text string")
    linked = shingle_links._verified(docs, spark.createDataFrame([(2, 1), (3, 1)], "a long, b long"), 80)
    linked.explain()
    assert capsys.readouterr().out.count("MapInArrow") == 1
    assert [tuple(r) for r in linked.collect()] == [(2, 1)]
