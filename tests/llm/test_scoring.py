import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from demandlake.llm import scoring
from demandlake.llm.scoring import text_scores, text_tokens, train
from demandlake.llm.word_contexts import chances, context_keys, guesses, judge, mixed_chances, pack, pack_rows, unpack, unpack_rows


def test_counts_and_base_score_match_a_plain_count(make_docs, odd_texts, monkeypatch):
    monkeypatch.setattr(scoring, "COMMON_WORDS", 5)
    texts = odd_texts + ["ÀB Cd", "àB cD", "once"]
    rows = {r.doc_id: r for r in text_scores(make_docs(texts)).collect()}
    held_out = {i: zlib.crc32(str(i).encode()) % 5 == 1 for i in range(len(texts))}
    counts = Counter(w for i, t in enumerate(texts) if not held_out[i] for w in text_tokens(t))
    n, v = sum(counts.values()), len(counts)
    assert set(rows) == set(held_out)
    for i, text in enumerate(texts):
        words, r = text_tokens(text), rows[i]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held_out[i], len(words), sum(w in counts for w in words), n)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 0.5) / (n + 0.5 * (v + 1))) for w in words))
        assert r.score < 0 and r.bits_per_byte > 0


def test_model_is_a_distribution_and_learns(spark):
    """Over all one-letter words and their prefixes, probabilities add up to no more than one; words
    like those learned from are more probable than their letters turned round."""
    rng = random.Random(1)
    words = ["".join(rng.choice(["ba", "do", "ki"]) for _ in range(rng.randint(1, 4))).encode() for _ in range(3000)]
    model = train(spark.createDataFrame(list(Counter(words).items()), "word binary, n long"))
    every = [b"", *[bytes([b]) for b in range(256) if b != 32]]
    assert 0 < (10 ** model.log10_probabilities(every)).sum() <= 1.0001
    new = [b"badokibadoki", b"kikidobaki"]
    assert (model.log10_probabilities(new) > model.log10_probabilities([w[::-1] for w in new]) + 3).all()
    assert np.isfinite(model.log10_probabilities([b"\xff" * 3000])).all()


def test_no_rows(make_docs):
    assert text_scores(make_docs(["x"]).limit(0)).count() == 0


def test_guesses_equal_a_plain_count_of_the_other_occurrences():
    rng = np.random.default_rng(5)
    context, word, learned = rng.integers(0, 12, 400), rng.integers(0, 5, 400), rng.integers(0, 2, 400)
    context[:3] = 99, 100, 100
    found = list(zip(*(a.tolist() for a in guesses(context, word, learned))))
    for i in range(400):
        others = Counter(w for k, (c, w, own) in enumerate(zip(context.tolist(), word.tolist(), learned)) if c == context[i] and own and k != i)
        guess = min(others, key=lambda w: (-others[w], w), default=None)
        assert found[i][1:] == (others[guess] if others else 0, others.total())
        assert not others or found[i][0] == guess


def test_contexts_stay_inside_their_text_and_keep_their_places():
    words = np.array([11, 22, 33, 44, 11, 22, 33], "u8")
    starts, learned = np.array([0, 0, 0, 0, 4, 4, 4]), np.array([True] * 4 + [False] * 3)
    part, keys, at = context_keys(words, np.ones(7, "i8"), starts, starts, learned, 3)
    assert sorted(at.tolist()) == [2, 3, 6] and (np.diff(part) >= 0).all()
    by_place = dict(zip(at.tolist(), keys.tolist()))
    assert by_place[2] == by_place[6] + 1 != by_place[3]  # same words, one to learn from
    known, states = judge(keys)
    assert at[known].tolist() == [6] and states[0] & 3 == 2  # guessed rightly from the other text


def test_chances_follow_what_was_tried():
    trials, hits = np.zeros(3072), np.zeros(3072)
    trials[[40, 1500]], hits[[40, 1500]] = 10_000, [9000, 100]
    chance = mixed_chances(trials, hits)
    assert chance[40] == pytest.approx(0.9, abs=0.01) and chance[1500] == pytest.approx(0.01, abs=0.01)
    assert ((chance > 0) & (chance < 1)).all()


@pytest.mark.parametrize("step", [0, 1, 300, 1 << 33])
def test_rows_take_no_more_bytes_than_their_steps(step):
    rows = (5 << 33) + np.arange(1000) * step
    packed = pack_rows(rows)
    assert unpack_rows(packed, 1000).tolist() == rows.tolist()
    assert len(packed) == 8 + 1000 * (8 if step > 1 << 32 else 2 if step > 255 else 1)


def test_gains_of_a_text_are_added_up_over_all_parts(spark):
    """Texts 0 and 2 of two partitions, each judged in three parts; in each, the first guess is right and saves 1 digit."""
    states, saved = pack(np.array([43, 41, 41], "u2")), pack(np.array([512], "u2"))
    judged = [(source, pack_rows((source << 33) + np.array([0, 0, 2])), states, saved) for source in (0, 7) for _ in range(3)]
    gains = chances(spark.createDataFrame(judged, "source long, rows binary, states binary, costs binary"))
    found = {r.row: r.gain for r in gains.collect()}
    right = mixed_chances(*(np.where(np.arange(3072) == 10, n, 0) for n in (18, 6)))[10]
    wrong = math.log10(1 - right)
    first = 3 * (math.log10(right) + 1 + wrong)
    assert found == pytest.approx({0: first, 2: 3 * wrong, 7 << 33: first, (7 << 33) + 2: 3 * wrong}, rel=1e-8)


def test_packed_numbers_come_back_and_small_ones_take_few_bytes():
    for numbers in (np.array([], "u2"), np.array([-1, 1 << 40], "i8"), np.random.default_rng(1).integers(0, 1000, 9000).astype("u2")):
        assert unpack(pack(numbers), str(numbers.dtype)).tolist() == numbers.tolist()
    assert len(pack(numbers)) < 0.75 * numbers.nbytes


def test_word_order_and_repeated_texts_count(make_docs):
    """Made-up texts: sentences from a few phrases, one of them in other order, and a text that occurs twice."""
    rng = random.Random(4)
    phrases = ["the cat sat on the mat", "a dog ran to the gate", "we had tea in the garden", "they went home by train"]
    texts = [" ".join(rng.choice(phrases) for _ in range(8)) for _ in range(300)]
    names = [f"{a}{b}{c}" for a in "bdfgk" for b in "aeiou" for c in "lmnrst"]
    single = [" ".join(rng.choice(names) for _ in range(60)) for _ in range(60)]
    held_out = next(i for i in range(1000, 2000) if zlib.crc32(str(i).encode()) % 5 == 1)
    other = next(i for i in range(held_out + 1, 2000) if zlib.crc32(str(i).encode()) % 5 == 1)
    fluent = " ".join(phrases)
    mixed = fluent.split()
    rng.shuffle(mixed)
    learned = [i for i in range(2000, 3000) if zlib.crc32(str(i).encode()) % 5 != 1]
    ids = [*range(1, 301), held_out, other, *learned[:61]]
    rows = {r.doc_id: r for r in text_scores(make_docs([*texts, fluent, " ".join(mixed), *single, single[0]], ids=ids)).collect()}
    assert rows[held_out].base_score == pytest.approx(rows[other].base_score)
    assert rows[held_out].score > rows[other].score / 2 and rows[held_out].score > rows[held_out].base_score
    twice, once = [rows[learned[0]], rows[learned[60]]], [rows[i] for i in learned[1:60]]
    assert max(r.bits_per_byte for r in twice) < 0.7 * min(r.bits_per_byte for r in once)
