import hashlib
import random
import re

import numpy as np
import pytest

from windward.llm.fill_in_middle import BLOCK, CutFinder, digests, fill_in_middle, restored


def expected(doc_id, text, seed=7, percent=100, spm=50):
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    a, b = sorted(x % (len(lines) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(part) for part in (lines[:a], lines[a:b], lines[b:]))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= percent:
        return len(lines), "plain", None, None, text
    if h[3] % 100 < spm:
        return len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def odd_texts():
    rng = random.Random(5)
    texts = [None, "", "\n", "\n\n\n", "no end", "a\r\nb\r", "<", "<P\n>", "x<S>y", "ñ€😀\n" * 3, "\n" * (2 * BLOCK)]
    texts += ["".join(rng.choices("aé😀<P\n", k=rng.randint(1, 60))) for _ in range(80)]
    texts += ["".join(rng.choices("ab ñ😀\n", (9, 9, 9, 3, 1, share), k=40_000)) for share in (0, 0.01, 1, 30)]
    return texts


def test_texts_equal_a_plain_version_and_are_restored(spark):
    texts = odd_texts()
    rows = [(i, t, i) for i, t in enumerate(texts)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, n long")
    found = fill_in_middle(docs).withColumn("restored", restored("output", "form")).collect()
    assert len(found) == len(rows)
    for r in found:
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == expected(r.doc_id, texts[r.doc_id])
        assert r.restored == (texts[r.doc_id] or "")
    assert {r.form for r in found} == {"plain", "psm", "spm"}
    assert fill_in_middle(docs.limit(0)).collect() == []


def test_share_of_cut_texts_and_other_units(spark):
    docs = spark.createDataFrame([(i, "a b c d") for i in range(300)], "doc_id long, text string")
    forms = [r.form for r in fill_in_middle(docs, " ", seed=1, percent=50, spm_percent=0).collect()]
    assert set(forms) == {"plain", "psm"} and 100 < forms.count("plain") < 200
    assert {r.n for r in fill_in_middle(docs, " ").collect()} == {4}
    with pytest.raises(ValueError):
        fill_in_middle(docs, "é")


def test_digests(spark):
    docs = spark.createDataFrame([(None, "a\nb"), (3, None)], "doc_id long, text string")
    found = {r.doc_id: r for r in digests(fill_in_middle(docs)).collect()}
    assert found[None].restored_sha256 == hashlib.sha256(b"a\nb").hexdigest()
    assert found[3].output_sha256 == hashlib.sha256(b"").hexdigest()


def test_every_cut_of_a_long_text():
    rng = random.Random(8)
    text = "".join(rng.choices("aé\n", (50, 20, 1), k=9 * BLOCK))
    finder = CutFinder(np.frombuffer(text.encode(), np.uint8))
    lines = text.splitlines(keepends=True)
    assert finder.units == len(lines)
    ends = np.cumsum([0, *map(len, lines)]).tolist()
    assert [finder.chars_until(k) for k in range(len(lines) + 1)] == ends
