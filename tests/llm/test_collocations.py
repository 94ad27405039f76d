import random
import re
from collections import Counter

from windward.llm import collocations as module
from windward.llm.collocations import collocations


def expected(docs, least, top, percent=80):
    """Counts every phrase on its own and compares each with all longer ones."""
    counts, totals = Counter(), Counter()
    for lang, text in docs:
        lang = "und" if lang is None else lang
        lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lowered):
            words = re.findall("[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, 5):
                for i in range(len(words) - size + 1):
                    counts[lang, tuple(words[i : i + size])] += 1
    frequent = {key: a for key, a in counts.items() if a >= least and len(key[1]) > 1}

    def holds(longer, phrase):
        return len(longer) > len(phrase) and any(
            longer[i : i + len(phrase)] == phrase for i in range(len(longer) - len(phrase) + 1)
        )

    rows = []
    for (lang, phrase), a in frequent.items():
        if any(x == lang and holds(q, phrase) and 100 * f >= percent * a for (x, q), f in frequent.items()):
            continue
        cuts = [(counts[lang, phrase[:k]], counts[lang, phrase[k:]], k) for k in range(1, len(phrase))]
        score, _, left, right = min((2_000_000 * a // (x + y), k, x, y) for x, y, k in cuts)
        rows.append((lang, -score, -a, " ".join(phrase).encode(), left, right))
    found, rank = [], Counter()
    for lang, score, a, phrase, left, right in sorted(rows):
        rank[lang] += 1
        if rank[lang] <= top:
            found.append((lang, rank[lang], phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(found)


def odd_docs():
    rng = random.Random(6)
    words = ["a", "B", "ñ", "É", "\x01", " x", "long", "c\x1fd"]
    ends = [" "] * 12 + ["\t ", ", ", ".", "\n", "\r", "\x0b"]
    docs = [
        (rng.choice(["en", "en", "es", None, "und"]), "".join(w + rng.choice(ends) for w in rng.choices(words, k=rng.randint(0, 60))))
        for _ in range(150)
    ]
    docs += [("en", "this line stands in many texts, as it is")] * 40
    docs += [("en", None), (None, ""), ("es", " \t,,;. "), ("de", "one two"), ("en", "b a " * 5000)]
    return docs


def test_phrases_equal_a_plain_count(spark, monkeypatch):
    docs = odd_docs()
    rows = [(i or None, *d, 1) for i, d in enumerate(docs)]
    table = spark.createDataFrame(rows, "doc_id long, lang string, text string, n int").repartition(5)
    for least, top, busy in ((5, 1000, 0.0005), (12, 7, 0.02), (5, 1000, 1)):
        monkeypatch.setattr(module, "BUSY", busy)
        found = sorted(tuple(r) for r in collocations(table, least, top).collect())
        assert found == expected(docs, least, top)
    assert collocations(table.limit(0)).collect() == []


def test_small_blocks_give_the_same_counts(monkeypatch):
    texts = [(text or "").encode() for _, text in odd_docs()]

    def totals():
        found = Counter()
        for data in module.blocks_of(texts):
            runs, counts = module.count_runs(data)
            found.update(dict(zip(runs.to_pylist(), counts.tolist())))
        return found

    whole = totals()
    monkeypatch.setattr(module, "BLOCK", 50)
    assert totals() == whole and len(list(module.blocks_of(texts))) > 50
