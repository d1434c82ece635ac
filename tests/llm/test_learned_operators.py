"""Learned operators: accuracy on held-out rows, and defined results on odd ones."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from scriptorium.llm import language_mixture, quality_model, queries, toxicity
from scriptorium.llm.common import in_fold, read

ODD = [None, "", " ", "123 456", "word " * 20_000]


def odd_docs(spark):
    return spark.createDataFrame(list(enumerate(ODD)), "doc_id long, text string").withColumn("score", F.lit("clash"))


def sample_of(spark, rows):
    return spark.createDataFrame(rows, "text string, label long").withColumn("text", F.encode("text", "UTF-8"))


def test_quality_learns_single_features_and_pairs():
    rng = np.random.default_rng(0)
    x = rng.random((4000, 4))
    y = ((x[:, 0] > 0.7) ^ (x[:, 1] > 0.5)).astype(float)  # neither feature tells anything alone at 0.5
    model = quality_model.fit(x[:3000], y[:3000])
    assert ((model.score(x[3000:]) > 0.5) == y[3000:]).mean() > 0.95
    assert np.allclose(quality_model.fit(x[:50], np.ones(50)).score(x), 50.5 / 51)
    assert np.allclose(quality_model.fit(x[:0], y[:0]).score(x), 0.5)


def test_quality_sees_rare_features():
    rng = np.random.default_rng(6)
    x = rng.random((5000, 3))
    x[:, 1] = np.where(rng.random(5000) < 0.01, rng.random(5000) + 0.1, 0)
    y = np.where(x[:, 1] > 0, 0, rng.random(5000) < 0.9).astype(float)  # all texts with the rare feature are bad
    score = quality_model.fit(x, y).score(np.array([[0.5, 0, 0.5], [0.5, 0.3, 0.5], [0.5, 1.0, 0.5]]))
    assert score[0] > 0.8 and max(score[1:]) < 0.3
    for column in ([], [2.0] * 9, [0.0] * 99 + [5.0], [-1.0] + [0.0] * 99):
        edges = quality_model.bin_edges(np.array(column), 24)
        bins = np.searchsorted(edges, column, side="right")
        assert len(set(bins)) == len(set(column))


def test_quality_of_held_out_documents(spark, sf001):
    found = queries.document_quality(spark, sf001).join(read(spark, sf001, "labels"), "doc_id").where("held_out").collect()
    assert np.mean([r.predicted == r.quality for r in found]) > 0.95


def test_quality_of_odd_texts(spark):
    model = quality_model.fit_on(sample_of(spark, [("good text here", 1), ("!! !! !!", 0)] * 20))
    assert quality_model.score_quality(odd_docs(spark).limit(0), model).count() == 0
    found = quality_model.score_quality(odd_docs(spark), model).collect()
    assert len(found) == len(ODD) and all(0 <= r.score <= 1 for r in found)


def test_languages_of_held_out_documents_and_mixtures(spark, sf001):
    docs, held_out = read(spark, sf001, "documents"), in_fold("doc_id", 5, 0)
    model = language_mixture.learn(docs, ~held_out)
    tested = docs.where(held_out)
    found = language_mixture.identify(tested, model).withColumnRenamed("lang", "found").join(tested, "doc_id").collect()
    assert np.mean([r.found == r.lang for r in found]) > 0.97
    texts = {r.lang: r.text for r in tested.where("length(text) between 1000 and 3000").collect()}
    first, second = sorted(texts)[:2]
    mixed = spark.createDataFrame([(1, f"{texts[first]} {texts[second]}")], "doc_id long, text string")
    assert set(language_mixture.identify(mixed, model).first().languages.split(",")) == {first, second}
    signs = spark.createDataFrame([(k, t) for k, t in enumerate(["½ ② ①", "x²", "²", "Ⅷ ¾"])], "doc_id long, text string")
    assert [r.lang == "und" for r in language_mixture.identify(signs, model).orderBy("doc_id").collect()] == [True, False, True, True]
    assert language_mixture.identify(odd_docs(spark).limit(0), model).count() == 0
    odd = {r.doc_id: r for r in language_mixture.identify(odd_docs(spark), model).collect()}
    assert [odd[i].lang for i in range(4)] == ["und"] * 4 and odd[4].lang != "und"


def test_toxic_phrases_count_without_a_toxic_word(spark):
    rows = [(f"the river runs past the old bridge {k}", 0) for k in range(800)]
    insults = [w.rstrip("$") for w in toxicity.INSULTS]
    rows += [(f"the {insults[k % len(insults)]} runs past the old bridge {k}", 1) for k in range(200)]
    model = toxicity.fit_on(sample_of(spark, rows))
    phrase, clean = model.score(["Nobody likes you at the bridge", "Nobody likes rain at the bridge"])
    assert toxicity.Ballot(model.voters).votes("Nobody likes you at the bridge") == {len(model.voters.lexicon) + 1}
    assert clean < 0.3 <= phrase


def test_voters_speak_four_languages():
    ballot = toxicity.Ballot(toxicity.Voters(toxicity.INSULTS))
    insults = ["You are so stupid", "du bist ein Trottel", "Vous êtes minable", "eres una basura", "halt die Klappe!", "Ta gueule.",
               "nadie te quiere", "what an 1d10t", "looooser", "I will find you"]  # made up for the test
    assert all(ballot.votes(t) for t in insults)
    clean = ["You are right", "du bist ein Freund", "Vous êtes ici", "eres una amiga", "the idea of the trail", "I will find it"]
    assert not any(ballot.votes(t) for t in clean)


def test_toxicity_model_corrects_wrong_labels(spark):
    rng = random.Random(5)
    plain = [a + b for a in "river stone bread window garden".split() for b in "abcdefghij"]
    slurs = [f"{a}ish" for a in "zork blaff grunt wimbl snark".split()]  # made-up slurs

    def text(toxic):
        return " ".join(rng.choices(plain, k=25) + rng.sample(slurs, 2) * toxic)

    truth = [k % 6 == 0 for k in range(1200)]
    texts = [text(t) for t in truth]
    wrong = set(rng.sample(range(1200), 120))
    model = toxicity.fit_on(sample_of(spark, [(x, int(t != (k in wrong))) for k, (x, t) in enumerate(zip(texts, truth))]))
    found = model.score(texts) >= 0.3
    assert np.mean([found[k] == truth[k] for k in wrong]) > 0.95
    assert np.mean(found == truth) > 0.98


def test_voters_that_share_texts_are_counted_in_blocks(monkeypatch):
    rng = np.random.default_rng(2)
    fired = rng.random((40, 7)) < 0.3
    weight = rng.random((40, 2))
    for most in (1, 9, 1 << 22):
        monkeypatch.setattr(toxicity, "MAX_PAIRS", most)
        a, b, sums = toxicity.Votes([np.flatnonzero(f) for f in fired], 7).together(weight)
        both = np.zeros((7, 7, 2))
        both[a, b] = sums
        assert np.allclose(both, np.einsum("ti,tj,tk->ijk", fired, fired, weight))


def test_toxicity_without_texts_or_labels(spark):
    for rows in ([], [("the river", 0)] * 5, [("the river", 1)] * 5, [(None, 1), ("", 0)]):
        model = toxicity.fit_on(spark.createDataFrame(rows, "text string, label long").withColumn("text", F.encode("text", "UTF-8")))
        assert all(0 <= r.score <= 1 for r in toxicity.score_toxicity(odd_docs(spark), model).collect())
        assert toxicity.score_toxicity(odd_docs(spark).limit(0), model).count() == 0


def test_whole_words_cover_only_themselves():
    entries = ["trash$", "idiot", "trash$", "trashy$", "trash", "trashes$", "idiots$", "idiot$", "idio"]
    assert toxicity.uncovered(entries) == ("trash$", "idiot", "trashy$", "trash", "idio")
    assert toxicity.uncovered([*toxicity.INSULTS]) == toxicity.INSULTS


def test_toxicity_finds_new_words_and_discounts_copies(spark):
    rng = random.Random(0)
    plain = ["river", "stone", "bread", "window", "garden", "silver", "letter", "summer", "market", "bridge"]

    def text(toxic):
        words = rng.choices(plain, k=30)
        if toxic:  # made-up slurs that always come together
            words += ["zorkish" + rng.choice("abc"), "blaffed"]
        return " ".join(words)

    rows = [(text(k % 5 == 0), int(k % 5 == 0)) for k in range(600)]
    model = toxicity.fit_on(sample_of(spark, rows))
    assert any("zorkisha".startswith(v) for v in model.voters.lexicon)
    fresh = [(text(k % 2 == 0), k % 2 == 0) for k in range(100)]
    assert [s >= 0.3 for s in model.score([t for t, _ in fresh])] == [y for _, y in fresh]
    votes = np.repeat(np.array([[1.0]] * 5 + [[0.0]] * 95), 3, axis=1)
    alone, copies = (toxicity.posterior(toxicity.Votes([np.flatnonzero(x) for x in v], v.shape[1]), votes[:, 0] * 0)
                     for v in (votes[:, :1], votes))
    assert np.allclose(alone, copies, atol=0.05)
    found = toxicity.score_toxicity(odd_docs(spark), model).collect()
    assert len(found) == len(ODD) and all(r.score < 0.3 for r in found)
