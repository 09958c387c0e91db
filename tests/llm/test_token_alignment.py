import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from demandlake.llm import token_alignment
from demandlake.llm.token_alignment import align, aligned, alignment_report, split_merge
from demandlake.llm.tokens import Encoder

A_FILE, B_FILE = (os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model"))


def cuts(rng, n):
    return np.array(sorted({n, *(rng.randint(1, n) for _ in range(rng.randint(0, n)))}))


def test_any_piece_size_finds_all_overlaps_and_groups():
    rng = random.Random(0)
    for _ in range(1000):
        n = rng.randint(1, 30)
        a, b = cuts(rng, n), cuts(rng, n)
        found = align(a, b, rng.choice([1, 2, 3, 7, 100]))
        starts_a, starts_b = [0, *a[:-1]], [0, *b[:-1]]
        wanted = {(i, j) for i in range(len(a)) for j in range(len(b)) if starts_a[i] < b[j] and starts_b[j] < a[i]}
        assert sorted(zip(found.a.tolist(), found.b.tolist())) == sorted(wanted)
        both = set(a.tolist()) & set(b.tolist())
        assert found.a_groups.tolist() == [sum(e < end for e in both) for end in a]
        assert found.b_groups.tolist() == [sum(e < end for e in both) for end in b]


def test_pieces_are_of_equal_work():
    a, b = np.arange(1, 10_001), np.array([5, 10_000])
    sizes = [i.stop - i.start + j.stop - j.start for i, j in split_merge(a, b, 100)]
    assert len(sizes) == 101 and max(sizes) <= 101 and sum(sizes) == 10_002


@pytest.fixture(scope="module")
def plain():
    """Both tokenizations of one text as lists of (id, bytes), straight from the libraries."""
    a, b = Tokenizer.from_file(A_FILE), SentencePieceProcessor(model_file=B_FILE)
    a.encode_special_tokens = True
    data = Encoder(A_FILE).token_bytes()

    def encode(text):
        if not text:
            return [], []
        found = [(i, data[i]) for i in a.encode(" " + text, add_special_tokens=False).ids]
        pieces = [(i, bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("\u2581", " ").encode()) for i in b.encode(text)]
        same = all(b"".join(t for _, t in tokens) == (" " + text).encode() for tokens in (found, pieces))
        return (found, pieces) if same else ([], [])

    return encode


def by_hand(a, b):
    """The groups and links of two lists of (id, bytes), byte by byte."""
    groups, links, group_a, group_b, at_a, at_b = [], Counter(), [], [], 0, 0
    spans = [[(i, sum(len(t) for _, t in tokens[:k]), sum(len(t) for _, t in tokens[: k + 1])) for k, (i, _) in enumerate(tokens)] for tokens in (a, b)]
    for i, start, end in spans[0]:
        links.update((i, j) for j, s, e in spans[1] if start < e and s < end)
    for at in sorted({e for _, _, e in spans[0]} & {e for _, _, e in spans[1]}):
        groups.append("|".join(",".join(str(i) for i, s, e in tokens if at_a <= s and e <= at) for tokens in spans))
        at_a = at
    return groups, links


def test_report_equals_a_byte_by_byte_alignment(make_docs, odd_texts, plain, monkeypatch):
    monkeypatch.setattr(token_alignment, "_HELD_BYTES", 300)
    rng = random.Random(2)
    parts = ["an", "the", "ü", " ", " ", "  ", "\n", ".", "日本", "12", "<|endoftext|>", "</s>", "\t"]
    texts = [t for t in odd_texts if t is None or len(t) < 5000] + ["".join(rng.choices(parts, k=rng.randint(1, 40))) for _ in range(150)]
    texts += ["\u2581 is no space", " lead", "trail ", " ", "a\x00b", "one two", "one two"]
    tokens = [plain(t) for t in texts]
    found = [by_hand(*t) for t in tokens]
    docs_with = Counter(pair for _, links in found for pair in links)
    most = defaultdict(int)
    for (a, _), n in docs_with.items():
        most[a] = max(most[a], n)
    wanted = set()
    for doc_id, ((a, b), (groups, links)) in enumerate(zip(tokens, found)):
        best = sum(n for pair, n in links.items() if docs_with[pair] == most[pair[0]])
        total = sum(n * docs_with[pair] for pair, n in links.items())
        checksum = hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
        wanted.add((doc_id, len(a), len(b), len(groups), sum(links.values()), best, total, checksum))
    report = alignment_report(make_docs(texts))
    assert {tuple(r) for r in report.collect()} == wanted


def test_long_text_and_no_rows(make_docs, plain):
    text = "x" * 30_000 + " " + "the end. " * 3000 + "."
    row = aligned(make_docs([text, None])).where("doc_id = 0").first()
    a, b = plain(text)
    assert (row.n_a, row.n_b) == (len(a), len(b)) and row.groups.count(";") + 1 == row.n_groups
    assert alignment_report(make_docs(["x"]).limit(0)).count() == 0
