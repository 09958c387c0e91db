import os
import random

import numpy as np
import pytest
import tiktoken

from demandlake.llm import prefix_bpe
from demandlake.llm.prefix_bpe import SPLIT, EncodedText, Vocabulary, decoded, encoded

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
PARTS = ["a", "th", "the", "ing", " ", "  ", "\n", "-", "--", "0", "12", "é", "ü", "日本", "'re", "'", ".", "<|endoftext|>"]


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.read(PATH)


@pytest.fixture(scope="module")
def library(vocabulary):
    return tiktoken.Encoding("own", pat_str=SPLIT.pattern, mergeable_ranks=vocabulary.ranks, special_tokens={})


def made_up(rng, n):
    return "".join(rng.choice(PARTS) for _ in range(n))


def test_pieces_encode_as_the_library_does(vocabulary, library):
    rng = random.Random(1)
    for text in [made_up(rng, rng.randint(1, 30)) for _ in range(2000)] + [c * n for c in "a- 0" for n in range(1, 200)]:
        ids = [i for piece in SPLIT.findall(text) for i in vocabulary.encode(piece.encode())]
        assert ids == library.encode_ordinary(text)
        assert vocabulary.decode(ids) == text.encode()


def test_last_tokens_hold_the_encoding_of_every_prefix(vocabulary, library):
    data, last = b"internationalisation" * 3, []
    list(vocabulary.grow(data, last))
    for end in range(1, len(data) + 1):
        assert vocabulary.ids(last[:end]) == vocabulary.encode(data[:end])


def test_edited_texts_have_the_ids_of_the_whole_text(vocabulary, library):
    rng = random.Random(2)
    for _ in range(100):
        text = made_up(rng, rng.randint(0, 40)) + rng.choice(["", "ab" * 300])
        edited = EncodedText(vocabulary, text)
        for _ in range(10):
            start = rng.randint(0, len(text))
            end = min(len(text), start + rng.choice([0, 1, 5]))
            new = made_up(rng, rng.randint(0, 3))
            text = text[:start] + new + text[end:]
            edited.replace(start, end, new)
            assert (edited.text, edited.ids()) == (text, library.encode_ordinary(text))
        edited.append("re there")
        assert edited.ids() == library.encode_ordinary(text + "re there")


def test_an_edit_encodes_only_what_lies_near(vocabulary, monkeypatch):
    long = "ab" * 20_000
    edited, steps, grow = EncodedText(vocabulary, long), [], vocabulary.grow
    wanted = vocabulary.encode((long[:20_000] + "x" + long[20_000:]).encode())
    monkeypatch.setattr(vocabulary, "grow", lambda data, last: (steps.append(t) or t for t in grow(data, last)))
    edited.replace(20_000, 20_000, "x")
    assert edited.ids() == wanted and len(steps) < 1_000
    steps.clear()
    edited.append("ab")
    assert len(steps) == 2


def test_every_row_keeps_its_text(make_docs, odd_texts, library, monkeypatch):
    monkeypatch.setattr(prefix_bpe, "_CACHED_WORDS", 50)
    texts = [*odd_texts, "a  b", "trail ", "x \n y", "a\n\n\nb", "<|endoftext|>"]
    docs = make_docs(texts + texts[:3], ids=[None, *range(1, len(texts)), 1, 1, 2])
    wanted = sorted((str(r.doc_id), np.array(library.encode_ordinary(r.text or ""), "<u4").tobytes(), (r.text or "").encode()) for r in docs.collect())
    assert sorted((str(r.doc_id), bytes(r.ids), bytes(r.data)) for r in decoded(encoded(docs)).collect()) == wanted
    assert sorted((str(r.doc_id), bytes(r.ids), bytes(r.data)) for r in encoded(docs, decode=True).collect()) == wanted
    assert decoded(encoded(docs.limit(0))).count() == 0
