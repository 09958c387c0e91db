import random
import re
from collections import Counter

from demandlake.llm.quality import quality_verdicts

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counted(text):
    text = text or ""
    w = WORD.findall(text)
    windows = [tuple(w[i : i + 3]) for i in range(len(w) - 2)]
    often = Counter(windows)
    covered = {i + k for i, x in enumerate(windows) if often[x] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return len(w), sum(map(len, w)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(covered)


def test_statistics_match_a_plain_count(make_docs, odd_texts):
    rng = random.Random(5)
    repeats = ["a b c a b c", "a a a a a", "x\nx\n\n \nx\ny", "a b c d a b c d e b c d", "|a| <b> & c\n|a| <b> & c"]
    texts = odd_texts + repeats + [" ".join(rng.choice("abc") for _ in range(n)) for n in range(3, 60)]
    rows = quality_verdicts(make_docs(texts)).collect()
    got = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in rows}
    assert got == dict(enumerate(map(counted, texts)))
    for r in rows:
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
        assert not (r.base_failed and r.kept)


def test_rejects_outliers_of_a_group_and_keeps_the_rest(make_docs):
    """Groups differ in what is usual; a tenth of one is full of symbols."""
    rng = random.Random(1)
    words = {"en": [f"w{i}" for i in range(900)], None: [f"very-long-word-{i}" for i in range(900)]}
    texts, langs, odd = [], [], set()
    for lang in words:
        for i in range(260):
            text = " ".join(rng.choice(words[lang]) for _ in range(rng.randint(60, 200)))
            if lang == "en" and i % 10 == 0:
                odd.add(len(texts))
                text = text.replace(" ", "### ")
            texts.append(text)
            langs.append(lang)
    rejected = {r.doc_id for r in quality_verdicts(make_docs(texts, langs=langs)).where("not kept").collect()}
    assert rejected == odd


def test_each_statistic_rejects_by_itself(make_docs):
    """Documents like the rest of their source but for repeated words, repeated lines, symbols or long words."""
    rng = random.Random(4)
    words = [f"w{i}" for i in range(100, 999)]
    lines = lambda n: [" ".join(rng.choice(words) for _ in range(10)) for _ in range(n)]
    phrase = " ".join(rng.sample(words, 9))
    odd = [
        "\n".join([*lines(11), *[f"{phrase} {w}" for w in rng.sample(words, 10)]]),
        "\n".join([*lines(20), *["one two"] * 12]),
        "\n".join(lines(20)).replace("w1", "#1").replace("w2", "#2"),
        "\n".join(lines(20)).replace("w", "wwwww"),
    ]
    rows = quality_verdicts(make_docs(["\n".join(lines(20)) for _ in range(300)] + odd)).collect()
    assert not any(r.base_failed for r in rows)
    assert {r.doc_id for r in rows if not r.kept} == {300, 301, 302, 303}


def test_no_rows(make_docs):
    assert quality_verdicts(make_docs(["x"]).limit(0)).count() == 0
