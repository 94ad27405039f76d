import random

import pytest

from windward.llm import near_duplicates as module
from windward.llm.near_duplicates import drop_near_duplicates, near_duplicates


def brute_force(texts, words, percent):
    sets = {}
    for i, text in texts:
        w = (text or "").encode().lower().split()
        runs = {tuple(w[j : j + words]) for j in range(max(1, len(w) - words + 1))}
        sets[i] = runs if w else set()
    root = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            both = len(sets[a] | sets[b])
            if a < b and both and 100 * len(sets[a] & sets[b]) >= percent * both:
                old, new = max(root[a], root[b]), min(root[a], root[b])
                root = {i: new if r == old else r for i, r in root.items()}
    return {i: (len(sets[i]), root[i]) for i in sets}


def test_groups_equal_brute_force(spark):
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(500)]
    texts = [None, "", "  \n", "two words", "Two  WORDS", "two", "É é"]
    for _ in range(12):
        base = rng.choices(vocabulary, k=rng.choice([6, 60, 300]))
        for _ in range(rng.choice([1, 4, 25])):
            copy = list(base)
            for _ in range(rng.choice([0, 1, 3, 12])):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts.append(" ".join(copy))
    rows = list(enumerate(texts))
    rng.shuffle(rows)
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, id string")
    found = near_duplicates(docs, words=4).collect()
    expected = brute_force(rows, 4, 80)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == expected
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_empty_table_and_clashing_columns(spark):
    schema = "doc_id long, text string, path string, n long, component string"
    assert near_duplicates(spark.createDataFrame([], schema)).collect() == []
    docs = spark.createDataFrame([(1, "a b", "p", 1, "c"), (2, "a b", "q", 2, "c")], schema)
    assert [tuple(r) for r in drop_near_duplicates(docs).collect()] == [(1, "a b", "p", 1, "c")]


@pytest.mark.parametrize("shared", [60, 200])
def test_texts_with_a_common_template_are_compared_in_small_groups(spark, monkeypatch, shared):
    rng = random.Random(7)
    template = [f"t{i}" for i in range(shared)]
    texts = []
    for i in range(150):
        own = [f"{i}x{j}" for j in range(60)]
        texts.append(" ".join(template + own))
        if i % 7 == 0:
            texts.append(" ".join(template + own[:-2] + ["edited", "end"]))
    rows = list(enumerate(texts))
    largest = []

    def watched(members, *args, likely_pairs=module.likely_pairs):
        largest.append(max((r["count"] for r in members.groupBy("path", "part").count().collect()), default=0))
        return likely_pairs(members, *args)

    monkeypatch.setattr(module, "NODE_SIZE", 15)
    monkeypatch.setattr(module, "likely_pairs", watched)
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), words=4).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == brute_force(rows, 4, 80)
    assert max(largest) < 4 * module.NODE_SIZE
