import random

import numpy as np

from windward.llm import license_scan
from windward.llm.fingerprints import BITS, simhash, within_radius
from windward.llm.vector_search import top_by_inner_product, whole_vectors


def test_top_k_equals_brute_force_with_ties_and_odd_vectors(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(900, 6)).round(1)
    vectors[100:400] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1020, [1.0, None]), (1040, [float("nan")] * 6), (1060, [float("inf")] * 6)]
    table = whole_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"))
    found = top_by_inner_product(table, table.filter("vec_id % 20 = 0"), k=20).collect()
    whole = np.floor(vectors * 64)
    expected = set()
    for q in range(0, 900, 20):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(900), -scores)) if i != q][:20]
        expected |= {(q, rank + 1, int(i), int(scores[i])) for rank, i in enumerate(best)}
    assert {tuple(r) for r in found} == expected
    assert top_by_inner_product(table.limit(0), table.limit(0)).collect() == []


def test_large_components_and_empty_vectors(spark):
    rng = np.random.default_rng(5)
    values = rng.integers(-3e7, 3e7, (60, 3)) + 1 / 64
    values[7] = values[8] + [0, 0, 1 / 64]
    rows = [(i, v.tolist()) for i, v in enumerate(values)] + [(60, []), (61, [2.0])]
    table = whole_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    found = top_by_inner_product(table, table.filter("vec_id % 20 = 0"), k=5).collect()
    whole = {i: [int(np.floor(x * 64)) for x in v] for i, v in rows}
    expected = set()
    for q in range(0, 61, 20):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
        expected |= {(q, rank, i, -score) for rank, (score, i) in enumerate(scores[:5], 1)}
    assert {tuple(r) for r in found} == expected


def test_all_fingerprints_within_the_radius(spark):
    rng = random.Random(2)
    numbers = [rng.getrandbits(BITS) for _ in range(60)]
    for n in numbers[:40]:
        for _ in range(3):
            numbers.append(n ^ sum(1 << b for b in rng.sample(range(BITS), rng.randint(0, 5))))
    marks = [f"{n:0{BITS // 4}x}" for n in numbers]
    found = within_radius(spark.createDataFrame([(m,) for m in marks + [None]], "fingerprint string"), 3)
    distinct = sorted(set(marks))
    expected = {
        (a, b, d)
        for i, a in enumerate(distinct)
        for b in distinct[i + 1 :]
        if (d := (int(a, 16) ^ int(b, 16)).bit_count()) <= 3
    }
    assert {tuple(r) for r in found.collect()} == expected
    assert simhash(None) == simhash(" ") == bytes(BITS // 8)


def test_license_places_labels_and_precedence(spark):
    texts = {
        1: "Released under the MIT License. under the-mit/license",
        2: "licensed under CC BY-NC-SA 4.0",
        3: "Apache License, Version 2.0 cc by nc cc by nc",
        4: "a summit licence for nobody",
        5: None,
        6: "SPDX-License-Identifier: GPL-3.0-or-later",
    }
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r.doc_id: r for r in license_scan.scan_licenses(docs).collect()}
    assert (found[1].n_base, found[1].first_word, found[1].last_word) == (2, 1, 5)
    assert found[2].labels == "cc-by-nc,cc-by-nc-sa" and found[2].base_labels == "cc-by-nc"
    assert (found[3].n_base, found[3].base_labels, found[3].last_word) == (3, "apache-2,cc-by-nc", 8)
    assert (found[4].labels, found[4].score, found[4].n_words) == ("", 0.0, 5)
    assert (found[5].n_words, found[5].first_word) == (0, None)
    assert found[6].labels == "gpl-3" and found[6].score == 1.0
    assert license_scan.scan_licenses(docs.limit(0)).collect() == []


def test_licenses_are_found_without_the_word_license(spark):
    texts = {
        "Released under MIT": "mit",
        "distributed under Apache 2.0": "apache-2",
        "covered by Mozilla Public 2.0": "mpl-2",
        "subject to zlib": "zlib",
        "published under FreeBSD": "bsd-2-clause",
        "License: BSD Zero Clause": "0bsd",
    }
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.labels for r in license_scan.scan_licenses(docs).collect()}
    assert [found[i] for i in range(len(texts))] == list(texts.values())


def test_license_texts_are_found_without_a_name(spark):
    grant = "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software"
    bsd = (
        "Redistribution and use in source and binary forms, with or without\nmodification, are permitted "
        "provided that the following conditions are met:"
    )
    endorse = "may be used to endorse or promote products derived from this software"
    isc = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"
    texts = {
        f"{grant} and associated documentation files, to deal in it": "mit",
        f"{grant} and permit persons to whom the Software is furnished to do so. THE SOFTWARE IS PROVIDED AS IS": "mit-0",
        f"{bsd} 1. keep the notice": "bsd-2-clause",
        f"{bsd} 1. keep the notice 2. No names {endorse}.": "bsd-3-clause",
        f"{bsd} 3. All advertising materials mentioning features or use of this software. 4. No names {endorse}.": "bsd-4-clause",
        f"{isc}, provided that the above notice appears": "isc",
        f"{isc}.": "0bsd",
        "This is free and unencumbered software released into the public domain.": "unlicense",
        "In no event will the authors be held liable for any damages arising from the use of this software.": "zlib",
        "the GNU General Public License is intended to guarantee your freedom to share and change all versions of a program": "gpl-3",
        "You may copy and distribute verbatim copies of the Program's source code as you receive it": "gpl-2",
        "for any purpose, without fee, and without a written agreement is hereby granted": "postgresql",
        "Permission is hereby granted to leave the room": "",
    }
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.labels for r in license_scan.scan_licenses(docs).collect()}
    assert [found[i] for i in range(len(texts))] == list(texts.values())


def test_detections_give_way_as_when_all_are_compared(spark):
    rng = random.Random(3)
    documents = []
    for _ in range(60):
        found = []
        for _ in range(rng.randint(0, 12)):
            start, priority = rng.randint(0, 9), rng.randint(0, 3)
            found.append((start, start + rng.randint(1, 6), priority, rng.choice("abcdef"), 1 - priority / 10))
        documents.append(found)

    def covers(other, own):
        if other[:2] == own[:2]:
            return other[2:4] < own[2:4]
        return other[0] <= own[0] and other[1] >= own[1] and other[2] <= own[2]

    schema = "found array<struct<start:int,end:int,priority:int,label:string,confidence:double>>"
    table = spark.createDataFrame([(d,) for d in documents], schema).coalesce(1)
    settled = table.select("found", license_scan.settle(table.found, 4).alias("kept")).collect()
    for row in settled:
        kept = [d for d in row.found if not any(covers(other, d) for other in row.found)]
        assert sorted(row.kept.labels) == sorted({d.label for d in kept})
        assert row.kept.confidence == max((d.confidence for d in kept), default=0.0)


def test_many_mentions_in_one_text(spark):
    text = "Released under the MIT License, not the GPL v3. " * 8000
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    (row,) = license_scan.scan_licenses(docs).collect()
    assert (row.n_base, row.first_word, row.last_word) == (8000, 1, 9 * 7999 + 1)
    assert (row.base_labels, row.labels) == ("mit", "mit")
