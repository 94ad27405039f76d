from windward.llm.personal_data import base_spans, find_personal_data, mask, redact, span_digests

# All names, numbers and accounts in this file are made up for the tests.


def test_fixed_formats_and_near_misses():
    text = "a.b+c@mail.example.org, 10.0.0.255 300.1.1.1, 4111 1111-1111 1111 +1 (202) 555-0143 x@y"
    found = [text[s:e] for s, _, e in base_spans(text)]
    assert found == ["a.b+c@mail.example.org", "10.0.0.255", "4111 1111-1111 1111", "+1 (202) 555-0143"]
    assert base_spans("a" * 200_000 + "@" + "1" * 200_000) == []


def test_counts_per_kind_and_long_runs_of_zeros(spark):
    docs = ["call +1 202 555 0143 or +1 202 555 0144", "a@mail.example.org, 10.0.0.1, b@mail.example.org"]
    docs += ["1.2.3." + "0" * 5000, None]
    table = spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string")
    counts = {r.doc_id: (r.n_email, r.n_ip, r.n_card, r.n_phone) for r in span_digests(table).collect()}
    assert counts == {0: (0, 0, 0, 2), 1: (2, 1, 0, 0), 2: (0, 1, 0, 0), 3: (0, 0, 0, 0)}


def test_context_reveals_accounts(spark):
    known = [f"write to member {n}@mail.example.org today" for n in "abcdef"]
    docs = [*known, "write to member AB-77120-X today", "the year 19950 was warm", None, ""]
    table = spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string")
    spans = {r.doc_id: r.spans for r in find_personal_data(table).collect()}
    assert [docs[6][s.start : s.end] for s in spans[6]] == ["AB-77120-X"]
    assert spans[7] == spans[8] == spans[9] == [] and len(spans) == len(docs)
    cleaned = {r.doc_id: r.text for r in redact(table).collect()}
    assert cleaned[0] == "write to member [EMAIL] today" and cleaned[7] == docs[7]
    assert cleaned[8] is None and "77120" not in cleaned[6]


def test_empty_table_and_overlaps(spark):
    assert span_digests(spark.createDataFrame([], "doc_id long, text string")).collect() == []
    spans = [{"start": 0, "end": 4, "kind": "ip"}, {"start": 2, "end": 6, "kind": "card"}]
    assert mask("0123456789", spans) == "[IP][CARD]6789"


def test_long_chains_of_patterns_are_followed_to_the_end(spark):
    # Four known instances reveal a fifth in each of four patterns; those four are the next link.
    known, docs = [f"{n}@mail.example.org" for n in "abcd"], []
    for link in "pqrst":
        new = [f"{link}{n}-77120" for n in "abcd"]
        docs += [f"{link}{n} {k}" for n, own in zip("abcd", new) for k in [*known, own]]
        known = new
    table = spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string")
    assert all(len(r.spans) == 1 for r in find_personal_data(table).collect())


def test_kind_follows_most_of_a_pattern_and_groups_are_one_identifier(spark):
    docs = [f"write to {n}@mail.example.org today" for n in "abcdefghi"] + ["write to 10.0.0.1 today"]
    docs += ["write to 202 555 0143 today", "write to DE89 3704 0044 0532 0130 00 today"]
    table = spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string")
    spans = {r.doc_id: r.spans for r in find_personal_data(table).collect()}
    found = [(s.kind, docs[i][s.start : s.end]) for i in (9, 10, 11) for s in spans[i]]
    assert found == [
        ("ip", "10.0.0.1"),
        ("email", "202 555 0143"),
        ("email", "DE89 3704 0044 0532 0130 00"),
    ]
