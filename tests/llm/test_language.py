import random

import numpy as np
import pytest

from demandlake.llm import language
from demandlake.llm.language import document_languages, keep_identified, pooled_probabilities, train

# Made-up words with the letters of three languages.
SYLLABLES = {"aa": ["sch", "ung", "ei", "ver"], "bb": ["eau", "ou", "é", "tre"], "cc": ["ing", "th", "er", "wh"]}


def text_in(lang, rng, n):
    return " ".join("".join(rng.choice(SYLLABLES[lang]) for _ in range(rng.randint(1, 4))) for _ in range(n))


def test_gradients_match_small_differences(monkeypatch):
    """Backpropagation against the loss itself, for a step in some weights of every kind."""
    rng = np.random.default_rng(0)
    model = language.LanguageModel(
        ["a", "b"], *(language.Direction(rng.standard_normal((256, 6)), rng.standard_normal((3, 6))) for _ in "ab"), rng.standard_normal((6, 2)), np.zeros(2)
    )
    text, sizes, target = rng.integers(0, 9, (5, 4)).astype("u1"), np.full(4, 5), np.array([0, 1, 1, 0])

    def loss():
        scores = language._log_softmax(model._scores(text, sizes)[0].astype("f8"))
        return -scores[:, np.arange(4), target].sum()

    scores, _, ahead, _ = model._scores(text, sizes)
    slope = np.exp(language._log_softmax(scores))
    slope[:, np.arange(4), target] -= 1
    d_bytes, d_state = language._backpropagate(model.forward, text, ahead, (slope @ model.weights.T)[:, :, :3])
    for weights, grads in ((model.forward.bytes_in, d_bytes), (model.forward.state_in, d_state)):
        for at in ((2, 1), (1, 4)):
            weights[at] += 0.01
            more = loss()
            weights[at] -= 0.02
            less = loss()
            weights[at] += 0.01
            assert (more - less) / 0.02 == pytest.approx(grads[at], abs=0.02)


def test_held_out_accuracy_and_odd_texts(make_docs):
    rng = random.Random(1)
    langs = [rng.choice(list(SYLLABLES)) for _ in range(400)]
    texts = [text_in(lang, rng, rng.randint(8, 300)) for lang in langs]
    odd = [None, "", "123 !?", texts[0] * 40]
    docs = make_docs(texts + odd, langs=langs + [None, None, "aa", None])
    rows = {r.doc_id: r for r in document_languages(docs).collect()}
    assert len(rows) == 404
    held_out = [i for i in range(400) if rows[i].held_out]
    assert 40 < len(held_out) < 130
    assert sum(rows[i].lang_pred == langs[i] for i in held_out) >= 0.97 * len(held_out)
    assert [(rows[i].lang_pred, rows[i].score) for i in (400, 401, 402)] == [("und", 0.0)] * 3
    assert rows[403].lang_pred == langs[0] and 0 <= rows[403].score <= 1
    kept = keep_identified(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(rows) - {400, 401, 402}


def test_no_labels_and_no_rows(make_docs):
    docs = make_docs(["some text", "more"], langs=[None, None])
    assert [r.lang_pred for r in document_languages(docs).collect()] == ["und", "und"]
    assert document_languages(docs.limit(0)).count() == 0


def test_every_stretch_of_a_text_counts():
    rng = random.Random(2)
    texts = {lang: [text_in(lang, rng, 200).encode() for _ in range(40)] for lang in SYLLABLES}
    model = train([t for lang in texts for t in texts[lang]], [lang for lang in texts for _ in texts[lang]])
    mixed = texts["aa"][0][:1000] + texts["bb"][0] * 3
    probabilities = pooled_probabilities(model, [mixed, b"", texts["aa"][1]])
    assert model.languages[probabilities[0].argmax()] == "bb" and probabilities[0][0] > 0.1
    assert probabilities[1].sum() == 0 and probabilities[2].argmax() == 0


def test_documents_stay_where_no_language_is_known(make_docs):
    docs = make_docs(["some words", None, "..."], langs=[None] * 3)
    assert [r.text for r in language.keep_identified(docs).collect()] == ["some words"]


def test_columns_named_like_the_predictions_stay(make_docs):
    texts = ["the cat and the dog are in the house"] * 30 + ["der hund und die katze sind in dem haus"] * 30
    docs = make_docs(texts, langs=["en"] * 30 + ["de"] * 30).selectExpr("*", "'s' AS score", "'p' AS lang_pred")
    kept = language.keep_identified(docs)
    assert kept.columns == docs.columns and {(r.score, r.lang_pred) for r in kept.collect()} == {("s", "p")}
