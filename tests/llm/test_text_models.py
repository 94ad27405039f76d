import os

import numpy as np

from windward.llm import boosted_trees, language, quality


def table(spark, root, name):
    return spark.read.parquet(os.path.join(root, "sf0.01", f"{name}.parquet"))


def test_trees_learn_an_interaction_and_constants():
    x = np.random.default_rng(3).random((4000, 3))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.3)).astype(float)
    model = boosted_trees.fit(x[:3000], y[:3000])
    assert ((model.predict(x[3000:]) > 0.5) == y[3000:]).mean() > 0.97
    assert boosted_trees.fit(x, np.ones(4000)).predict(x[:1])[0] > 0.99
    assert boosted_trees.fit(np.empty((0, 3)), np.empty(0)).predict(x[:1]).tolist() == [0.5]


def test_quality_on_held_out_documents(spark, data_root):
    labels = table(spark, data_root, "labels")
    scored = quality.score_quality(table(spark, data_root, "documents"), labels)
    held_out = scored.filter("held_out").join(labels, "doc_id").collect()
    assert np.mean([r.predicted == r.quality for r in held_out]) > 0.93


def test_quality_of_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, "a"), (2, "", "b"), (3, "x " * 9000, "c")], "doc_id long, text string, x string")
    none = spark.createDataFrame([(1, None), (9, 1)], "doc_id long, quality int")
    assert {r.score for r in quality.score_quality(docs, none).collect()} == {0.5}
    assert quality.keep_good(docs, none).columns == docs.columns
    assert quality.score_quality(docs.limit(0), none).collect() == []


def test_language_on_held_out_documents(spark, data_root):
    docs = table(spark, data_root, "documents")
    found = language.identify_languages(docs).filter("held_out").join(docs.select("doc_id", "lang"), "doc_id")
    assert np.mean([r.lang == r.lang_pred for r in found.collect()]) > 0.97


def test_words_come_first_then_shorter_grams():
    grams = [("^sch", "de", 9), ("t", "en", 9), ("t", "de", 1), ("u", "de", 9)]
    words = [("in", "en", 5), ("in", "de", 1), ("und", "de", 9)]
    model = language.LanguageModel(["de", "en"], words, grams)
    assert model.predict("in")[0] == "en"
    assert model.predict("schön")[0] == "de"
    assert model.predict("t")[0] == "en"
    assert model.predict("12 !") == model.predict(None) == ("und", 0.0)


def test_language_without_labels(spark):
    docs = spark.createDataFrame([(1, "word", None), (2, None, "en")], "doc_id long, text string, lang string")
    assert {r.lang_pred for r in language.identify_languages(docs).collect()} == {"und"}


def test_a_rare_language_beside_many_words_of_another(spark, monkeypatch):
    monkeypatch.setattr(language, "MODEL_WORDS", 100)
    monkeypatch.setattr(language, "MODEL_GRAMS", 100)
    letters = "abcdefghij"
    rows = [(i, " ".join(f"w{a}{b}{letters[i]}" for a in letters for b in letters), "en") for i in range(10)] * 2
    rows.append((99, "żółć gęś", "pl"))
    model = language.fit_language_model(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert model.languages == ["en", "pl"]
    assert model.predict("gęś")[0] == "pl" and model.predict("waaa")[0] == "en"
