import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from demandlake.llm import tokens
from demandlake.llm.tokens import END_ID, Encoder, WaveletMatrix, count_token, read_token_documents, write_token_shards

SPACES = ["a  b", "a   b", "x \n y", "\n  q ", " lead", "trail ", "a  b", "it's  ", "a\n \nb", "a\vb \v c", "  ", "é\t w", "don't 've", " ", "a b\x1c c", "on.\nThe é.\n\nÉ,\nx. ", "\nx a\n y", "a.\n", "ab.,c d's.\ns", "1.\n2 ٣,"]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_cached_encoding_equals_the_tokenizer(tokenizer, odd_texts):
    rng = random.Random(4)
    marks = ["a", "Thé", "it's", " ", " ", "  ", "\n", "\n\n", "\t", "\v", "\x1c", "\x85", "\xa0", ",", ".", "--", "12", "²", "٣", "日本", "<|endoftext|>"]
    mixed = ["".join(rng.choice(marks) for _ in range(rng.randint(1, 12))) for _ in range(5000)]
    encoder = Encoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = ["", "a\n\n\nb", " ", *SPACES, *mixed, *odd_texts]
    found, ends = encoder.encode_all(pa.array(texts, pa.string()))
    for text, start, end in zip(texts, [0, *ends], ends):
        assert found[start:end].tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids, text


def test_wavelet_matrix_answers_like_the_plain_ids():
    rng = np.random.default_rng(0)
    ids = rng.integers(0, 1 << 16, 5000).astype("u2")
    ids[::3] = 7
    matrix = WaveletMatrix.build(ids)
    assert (matrix.ids() == ids).all()
    assert [matrix.access(i) for i in range(0, 5000, 61)] == ids[::61].tolist()
    assert matrix.count(7) == (ids == 7).sum() and matrix.count(7, 1234) == (ids[:1234] == 7).sum()
    places = np.flatnonzero(ids == 7)
    assert [matrix.occurrence(7, k) for k in (0, 9, len(places) - 1)] == places[[0, 9, -1]].tolist()
    with pytest.raises(IndexError):
        matrix.occurrence(7, len(places))
    assert WaveletMatrix.build(ids[:0]).ids().tolist() == []


def test_shards_give_back_every_document(spark, make_docs, odd_texts, tokenizer, tmp_path, monkeypatch):
    monkeypatch.setattr(tokens, "SHARD_TOKENS", 500)
    docs = make_docs(odd_texts, ids=[None, *range(len(odd_texts) - 1, 0, -1)])
    path = str(tmp_path / "shards")
    write_token_shards(docs, path)
    texts = {r.doc_id: r.text for r in docs.collect()}
    before, sevens = 0, 0
    rows = read_token_documents(spark, path).orderBy("start").collect()
    assert [r.doc_id for r in rows] == [None, *range(1, len(odd_texts))]
    for r in rows:
        ids = tokenizer.encode(texts[r.doc_id] or "", add_special_tokens=False).ids + [END_ID]
        assert (r.start, r.n_tokens, r.ids_crc32) == (before, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        before, sevens = before + len(ids), sevens + ids.count(END_ID)
    assert count_token(spark, path, END_ID) == sevens


def test_no_rows(spark, make_docs, tmp_path):
    write_token_shards(make_docs(["x"]).limit(0), str(tmp_path / "none"))
    assert read_token_documents(spark, str(tmp_path / "none")).count() == 0
