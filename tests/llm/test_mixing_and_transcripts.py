import re
from itertools import islice, product

import pytest

from windward.llm.mixing import BLOCK, exact_shares, in_mixed_order, mix_sources, schedule
from windward.llm.transcripts import TurnModel, fit_turn_model, format_transcripts, line_features


@pytest.mark.parametrize(
    "weights", [{"a": 5, "b": 3.3, None: 0.4, "d": 0.001, "off": 0}, {"a": 1 / 3, "b": 2 / 3}, {"a": 1, "b": 0.0001}]
)
def test_no_source_is_a_block_off_its_weight(weights):
    shares, total = exact_shares(weights), sum(weights.values())
    taken = dict.fromkeys(shares, 0)
    for done, (source, block) in enumerate(islice(schedule(shares, dict.fromkeys(shares, 10**6)), 30_000), 1):
        assert block == taken[source]
        taken[source] += 1
        assert all(abs(taken[s] - done * weights[s] / total) < 1 for s in shares)


def test_a_source_that_ends_leaves_the_others_in_proportion():
    order = [s for s, _ in schedule({"a": 1, "b": 1, "c": 2}, {"a": 100, "b": 0, "c": 10})]
    assert order.count("a") == 100 and order.count("c") == 10 and set(order[20:]) == {"a"}


def test_mixture_holds_every_document_once(spark):
    rows = [(i, "t", "big" if i % 3 else None if i % 2 else "small") for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    weights = {"big": 1.0, None: 1.0}
    order = sorted(mix_sources(docs, weights).collect(), key=lambda r: (r.slot is None, r.slot or 0, r.offset))
    assert sorted(r.doc_id for r in order) == list(range(3000))
    start = [r.source for r in order[: 8 * BLOCK - 30]]
    assert abs(start.count("big") - start.count(None)) <= BLOCK
    assert {r.source for r in order[-500:]} == {"small"}
    mixed = in_mixed_order(docs, weights)
    assert mixed.columns == docs.columns and [r.doc_id for r in mixed.collect()][:50] == [
        r.doc_id for r in order[:50]
    ]
    assert in_mixed_order(docs.limit(0)).collect() == []


def test_all_text_but_speaker_names_is_kept(spark):
    # The chats are made up for the test.
    turns = [
        (c, t, "ab"[t % 2], f"{('Speaker 1', 'Dr. Lee')[t % 2]}: {('is it so?', 'it is')[t % 2]}")
        for c in range(120)
        for t in range(4)
    ]
    turns += [(c, 9, "a", f"Topic {c}: more") for c in range(3)]
    model = fit_turn_model(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    assert model.speakers == {"speaker 1", "dr. lee"}
    chat = "Speaker 1: http://a.example/c ?\nDr. Lee: Summary: it follows\nhttp://b.example\nSummary: it is\nTopic 1: so?"
    docs = spark.createDataFrame([(chat, 1), (chat, 1), (None, 2)], "transcript string, turns int")
    for row in format_transcripts(docs, model).filter("transcript is not null").collect():
        text = "\n".join(t.text for t in row.turns)
        assert text == re.sub("^(Speaker 1|Dr. Lee): ", "", chat, flags=re.M)
        assert [t.role for t in row.turns][:2] == ["a", "b"]
    assert format_transcripts(docs.limit(0), model).collect() == []


def test_roles_are_the_likeliest_of_all_sequences():
    features = [("a", True, "marker x", 5), ("a", True, "marker -", 4), ("a", False, "marker -", 6)]
    features += [("b", True, "marker -", 7), ("b", False, "marker -", 2), ("b", True, "asks True", 6)]
    features += [(r, f, "gap False", n) for r, f, n in (("a", True, 9), ("a", False, 6), ("b", True, 7), ("b", False, 2))]
    model = TurnModel(features, [(None, "a", 5), ("a", "b", 6), ("b", "a", 3), ("b", "b", 1)])
    for lines in product(["x: one", "two?", "three"], repeat=4):
        emitted = [model.emission(f) for _, _, f in line_features(lines, model.speakers)]

        def score(states):
            steps = sum(model.steps[i, j] for i, j in zip(states, states[1:]))
            return model.start[states[0]] + steps + sum(e[s] for e, s in zip(emitted, states))

        best = max(product(range(4), repeat=4), key=score)
        assert [r for r, _ in model.turns("\n".join(lines))] == [model.roles[s] for s in best if s < 2]


def test_roles_are_recovered_where_a_marker_is_missing(spark):
    # The chats are made up for the test.
    turns = []
    for c in range(60):
        for t in range(6):
            role = ("user", "assistant")[t % 2]
            text = "why is that so?" if t % 2 == 0 else "it follows from the first point that we made"
            marker = "" if t and (c + t) % 7 == 0 else ("User: ", "Assistant: ")[t % 2]
            turns.append((c, t, role, marker + text))
    model = fit_turn_model(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    chats = [
        "User: why?\nit follows from the first point that we made\n\nUser: is that so?\nAssistant: yes <|im_end|>",
        None,
        " \n ",
    ]
    docs = spark.createDataFrame(list(enumerate(chats)), "id long, transcript string")
    found = {r.id: r for r in format_transcripts(docs, model).collect()}
    assert [t.role for t in found[0].turns] == ["user", "assistant", "user", "assistant"]
    assert found[0].rendered.count("<|im_end|>") == 4
    assert found[1].turns == found[2].turns == [] and found[1].rendered == ""
