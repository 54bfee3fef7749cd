"""Quality classifier and quality rules: against exhaustive sums and searches, and on held-out made-up texts."""

import random
from itertools import product

import numpy as np

from tillroll.llm import line_model, quality_model


def made_up(good: bool, rng: random.Random) -> str:
    """An invented document: sentences, or shouted and repeated fragments."""
    word = lambda: "".join(rng.choices("aeioulnrst", k=rng.randint(2, 8)))
    if good:
        return "\n".join(" ".join(word() for _ in range(12)).capitalize() + "." for _ in range(8))
    return "\n".join(" | ".join([word().upper() + "!!"] * 3 + ["$$$ click"]) for _ in range(20))


def labelled(spark, n=120):
    rng = random.Random(3)
    docs = [(i, made_up(i % 3 > 0, rng), int(i % 3 > 0)) for i in range(n)]
    table = spark.createDataFrame(docs, "doc_id long, text string, quality int")
    return table.drop("quality"), table.select("doc_id", "quality")


def test_pair_term_equals_the_sum_over_all_pairs():
    rng = np.random.default_rng(1)
    model = quality_model.FactorisationMachine(0.3, rng.normal(size=50), rng.normal(size=(50, 4)))
    index, value = np.array([3, 8, 20, 41]), np.array([0.5, 1.0, -2.0, 0.25])
    want = 0.3 + model.weights[index] @ value
    want += sum(model.factors[index[i]] @ model.factors[index[j]] * value[i] * value[j] for i in range(4) for j in range(i))
    assert np.isclose(model.terms(index, value, np.array([0]))[0][0], want)


def test_classifier_is_right_on_held_out_documents(spark):
    docs, labels = labelled(spark)
    model = quality_model.train(docs, labels.where("doc_id % 5 != 0"))
    scores = {r.doc_id: r.score for r in quality_model.score_documents(docs, model).collect()}
    held_out = [i for i in range(120) if i % 5 == 0]
    assert sum((scores[i] >= quality_model.THRESHOLD) == (i % 3 > 0) for i in held_out) >= 0.95 * len(held_out)
    kept = {r.doc_id for r in quality_model.good_documents(docs, model).collect()}
    assert kept == {i for i, s in scores.items() if s >= quality_model.THRESHOLD}


def test_classifier_scores_every_odd_row(spark, odd_documents):
    docs, labels = labelled(spark, 30)
    model = quality_model.train(docs, labels)
    scored = quality_model.score_documents(odd_documents, model).collect()
    assert len(scored) == odd_documents.count() and all(0 <= r.score <= 1 for r in scored)
    assert quality_model.score_documents(odd_documents.limit(0), model).count() == 0
    assert quality_model.good_documents(odd_documents, model).columns == odd_documents.columns
    unlabelled = quality_model.train(docs, labels.limit(0))
    assert {r.score for r in quality_model.score_documents(docs, unlabelled).collect()} == {0.5}


def test_viterbi_finds_the_best_of_all_sequences():
    rng = np.random.default_rng(5)
    for _ in range(50):
        field = line_model.LineField(rng.normal(size=line_model.N_LINE_FEATURES), rng.normal(size=(2, 2)))
        rows = rng.normal(size=(6, line_model.N_LINE_FEATURES))
        speaks = rows @ field.weights
        weight = lambda states: sum(speaks[i] * s for i, s in enumerate(states)) + sum(field.steps[a, b] for a, b in zip(states, states[1:]))
        assert tuple(field.content_lines(rows)) == max(product((0, 1), repeat=6), key=weight)


def test_repeated_words_equal_a_plain_count():
    rng = random.Random(2)
    for _ in range(200):
        words = rng.choices([b"a", b"b", b"c"], k=rng.randint(0, 14))
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        inside = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
        assert line_model.repeated_words(words) == len(inside)


def test_rules_keep_content_and_reject_boilerplate(spark):
    docs, labels = labelled(spark)
    field = line_model.train(docs, labels)
    verdicts = {r.doc_id: r for r in line_model.judge_documents(docs, field).collect()}
    assert all(verdicts[i].kept == (i % 3 > 0) for i in range(120))
    assert {r.doc_id for r in line_model.kept_documents(docs, field).collect()} == {i for i in range(120) if i % 3}


def test_rule_counts_of_odd_rows(spark, odd_documents):
    field = line_model.fit([])
    rows = line_model.judge_documents(odd_documents, field).collect()
    assert len(rows) == odd_documents.count()
    assert all(r.base_failed and not r.kept for r in rows if r.doc_id < 7)
    assert max(r.n_words for r in rows) == 40_000
    text = "A #b\n\nx y\nx y\n \nx y $"
    counts = line_model.judge_text(text, field)
    assert counts[:5] == (9, 10, 2, 1, 6)
    assert line_model.judge_documents(odd_documents.limit(0), field).count() == 0
