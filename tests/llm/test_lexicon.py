"""The toxicity lexicon: what it learns, folds, excepts and scores. All words are made up for the tests."""

from __future__ import annotations

import random

import pytest

from tripflow.llm import lexicon as x

WORDS = ["".join(a + b for b in ("ta", "re", "mo")) for a in "bcdfghjknprstvz"]
SCHEMA = "doc_id long, text string, score string, measure string"


@pytest.fixture(scope="module")
def corpus():
    """Half of the toxic texts hold 'grumol' with some ending; clean ones hold it only in 'fine grumolta'."""
    rng, rows, labels = random.Random(5), [], []
    for i in range(900):
        words, toxic = rng.choices(WORDS, k=40), i % 6 == 0
        if toxic:
            words[rng.randrange(40)] = "grumol" + rng.choice(["ta", "re", "mo"])
            words[rng.randrange(40)] = "vexat"
        elif i % 12 == 1:
            words[7:9] = ["fine", "grumolta"]
        rows.append((i, " ".join(words), "s", "m"))
        labels.append((i, int(toxic)))
    return rows, labels


@pytest.fixture(scope="module")
def learned(spark, corpus):
    rows, labels = corpus
    return x.learn(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([r for r in labels if r[0] % 4] + [(5, None), (10_000, 1)], "doc_id long, toxic int"))


def test_held_out_texts(spark, corpus, learned):
    rows, labels = corpus
    scores = {r.doc_id: r.score for r in x.toxicity_scores(spark.createDataFrame(rows, SCHEMA), learned).collect()}
    wrong = [i for i, toxic in labels if i % 4 == 0 and (scores[i] >= 0.3) != toxic]
    assert not wrong and all(0 <= s <= 1 for s in scores.values())


def test_disguised_words_count_and_excepted_phrases_do_not(spark, learned):
    filler = " ".join(WORDS)
    texts = {1: f"{filler} vexat grumolre", 2: f"{filler} VÉX4T, GRUM0LR\u0435!", 3: f"{filler} fine grumolta", 4: filler, 5: None, 6: "", 7: "?!",
             8: "vexat grumolre " + filler * 3000, 9: f"{filler} vex​at grumolre"}
    rows = [(i, text, "s", "m") for i, text in texts.items()]
    found = x.toxicity_scores(spark.createDataFrame(rows + rows[:1], SCHEMA), learned)
    scores = {r.doc_id: r.score for r in found.collect()}
    assert " fine grumoita " in learned.exceptions
    assert scores[1] == scores[2] == scores[9] > 0.5 > 0.3 > scores[3] == scores[4] == scores[5] == scores[6] == scores[7]
    assert scores[4] <= scores[8] < scores[1] and found.count() == 10


def test_matches_equal_plain_search(learned):
    rng, automaton = random.Random(8), learned.automaton()
    for _ in range(200):
        words = [rng.choice(["fine", "grumoita", "grumoire", "vexat", "vexatre", "mo"]) for _ in range(12)]
        line, expected, place = f" {' '.join(words)} ", {}, 0
        for i, word in enumerate(words):
            weight = max((learned.weights.get(entry, 0) for entry in x.entries(word)), default=0)
            around = {f" {words[i - 1]} {word} " if i else "", f" {word} {words[i + 1]} " if i < 11 else ""}
            if weight and not around & learned.exceptions:
                expected[place] = weight
            place += len(word) + 1
        assert x.matches(automaton, line) == expected


def test_without_toxic_texts(spark):
    docs = spark.createDataFrame([(1, "a", "s", "m")], SCHEMA)
    for labels in ([], [(1, 0)], [(2, 1)]):
        lexicon = x.learn(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
        assert not lexicon.weights and x.toxicity_scores(docs, lexicon).first().score < 0.01
    assert x.toxicity_scores(docs.filter("false"), lexicon).isEmpty()
