import os
import random
import time

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece

from courtside.llm import pieces as module
from courtside.llm.pieces import MODEL_FILE, build_trie, decode, decode_ids, encode, encode_texts, load_pieces
from courtside.llm.words import text_runs


@pytest.fixture(scope="module")
def pieces():
    return load_pieces(os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))


def test_trie_finds_every_key_and_no_other():
    keys = {b"a": 1, b"ab": 2, b"abc": 3, b"b": 4, "é".encode(): 5}
    base, check, value = build_trie(keys)

    def find(key):
        state = 0
        for b in key:
            move = base[state] + b
            if check[move] != state:
                return -1
            state = move
        return value[state]

    assert {k: find(k) for k in keys} == keys
    assert find(b"c") == find(b"abcd") == find("é".encode()[:1]) == -1


def test_ids_score_as_high_as_the_library_s(pieces, texts):
    """The same vocabulary and scores in the library's own unigram model give segmentations of equal score."""
    proto = pytest.importorskip("sentencepiece.sentencepiece_model_pb2").ModelProto()
    with open(os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as f:
        proto.ParseFromString(f.read())
    proto.trainer_spec.model_type = 1
    for i, piece in enumerate(proto.pieces):
        piece.score = float(pieces.score[i])
    library = sentencepiece.SentencePieceProcessor(model_proto=proto.SerializeToString())
    sample = [t for _, t in texts if t and len(t) < 5000]
    for run in text_runs(pa.array(sample)):
        ids, first = encode_texts(pieces, run)
        for i in range(len(run)):
            own, other = ids[first[i] : first[i + 1]].tolist(), library.encode(sample[run.first + i])
            assert own == other or float(pieces.score[own].sum()) == pytest.approx(float(pieces.score[other].sum()), rel=1e-5)


def test_decoding_gives_the_text_back(documents, no_documents, pieces):
    rows = decode(encode(documents, pieces), pieces).collect()
    assert all(r.decoded == (r.text or "").replace("▁", " ") and r.n_tokens == len(r.ids) for r in rows)
    assert encode(no_documents, pieces).count() == 0


def unspaced(n):
    """Made-up text without spaces: Chinese and Japanese characters, rare ones, letters and repeats."""
    draw = random.Random(3)
    parts = ["".join(chr(draw.randint(*draw.choice([(0x4E00, 0x9FFF), (0x3041, 0x3096), (97, 122), (0x1F600, 0x1F64F)]))) for _ in range(9)) for _ in range(500)]
    return "".join(draw.choice([*parts, "aaaaaaaa", "的的", "====="]) for _ in range(n // 8))[:n]


def test_long_words_score_as_high_as_when_searched_together(pieces, monkeypatch):
    texts = pa.array(["short " + unspaced(3000), unspaced(200) + " and more", "a b", "", "é" * 500])
    run = next(text_runs(texts))
    ids, first = encode_texts(pieces, run)
    monkeypatch.setattr(module, "LONG_WORD", 1 << 30)
    others, other_first = encode_texts(pieces, run)
    score = lambda i: np.where(np.isin(i, pieces.byte_ids), 0, pieces.score[i]).sum(dtype=float)
    for k, text in enumerate(texts.to_pylist()):
        own, other = ids[first[k] : first[k + 1]], others[other_first[k] : other_first[k + 1]]
        assert decode_ids(pieces, own) == text
        assert np.isin(own, pieces.byte_ids).sum() == np.isin(other, pieces.byte_ids).sum()
        assert score(own) == pytest.approx(score(other), rel=1e-5)


def test_long_text_without_spaces_is_fast(pieces):
    run = next(text_runs(pa.array([unspaced(200_000)])))
    encode_texts(pieces, next(text_runs(pa.array([unspaced(500)]))))
    began = time.monotonic()
    encode_texts(pieces, run)
    assert time.monotonic() - began < 5


def test_invalid_bytes_become_replacement_characters(pieces):
    assert decode_ids(pieces, [int(pieces.byte_ids[b]) for b in b" a\xff"]) == "a�"
