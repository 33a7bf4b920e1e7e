"""Wavelet matrices against plain arrays, and stored tokens against the tokenizers library."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from mealpath.llm import token_store
from mealpath.llm.texts import blocks
from mealpath.llm.wavelet import WaveletMatrix, bit_planes

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library():
    tokenizer = Tokenizer.from_file(PATH)
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("size", [0, 1, 63, 64, 65, 1000])
@pytest.mark.parametrize("width", [1, 5, 17])
def test_wavelet_matrix_equals_the_array(size, width):
    draw = np.random.default_rng(size)
    values = draw.integers(0, 1 << width, size).astype(np.uint32) & draw.integers(0, 1 << width, size).astype(np.uint32)
    matrix = WaveletMatrix(bit_planes(values, width), size)
    assert (matrix.values() == values).all()
    assert (matrix.access(np.arange(size)) == values).all()
    for value in {0, (1 << width) - 1, 1 << width, *values[:20].tolist()}:
        places = np.arange(size + 1)
        assert (matrix.count(value, places) == np.concatenate(([0], np.cumsum(values == value)))).all()
        assert (matrix.occurrences(value) == np.flatnonzero(values == value)).all()


def test_blocks_encode_as_the_library_does(library):
    import pyarrow as pa
    draw = random.Random(5)
    kinds = ["ab'stre ", "  \t\n  ", "0123½٣", "éßжλ中あ", "🙂́‍", "<|endoftext|>", "'ll 've"]
    texts = ["".join(draw.choice(draw.choice(kinds)) for _ in range(draw.randint(0, 40))) for _ in range(3000)] + ["<|endoftext|>", ""]
    with open(PATH, encoding="utf-8") as file:
        encoder = token_store.BlockTokenizer(file.read())
    for block in blocks(pa.array(texts), 5000):
        ids, bounds = encoder.encode(block)
        for i in range(len(block)):
            assert ids[bounds[i]:bounds[i + 1]].tolist() == library(texts[block.first + i])


@pytest.mark.parametrize("size", [token_store.SHARD_TOKENS, 50])
def test_stored_tokens_come_back(spark, docs, texts, library, tmp_path, monkeypatch, size):
    monkeypatch.setattr(token_store, "SHARD_TOKENS", size)
    monkeypatch.setattr(token_store, "BLOCK", 10 * size)
    path = str(tmp_path / "shards")
    token_store.write_tokens(docs, PATH, path, end_id=0)
    found = {r.id: (r.start, np.frombuffer(r.tokens, "<u4").tolist()) for r in token_store.read_tokens(spark, path).collect()}
    want, start = {}, 0
    for i, text in texts:
        want[i] = start, library(text) + [0]
        start += len(want[i][1])
    assert found == want

    asked = [0, want[0][1][0], 50_000]
    places = {(r.id, r.token): r.places for r in token_store.find_tokens(spark, path, asked).collect()}
    assert places == {(i, t): [k for k, x in enumerate(ids) if x == t] for i, (_, ids) in want.items() for t in asked if t in ids}


def test_odd_tables(spark, no_docs, tmp_path):
    token_store.write_tokens(no_docs, PATH, str(tmp_path / "none"), end_id=0)
    assert token_store.read_tokens(spark, str(tmp_path / "none")).count() == 0
    odd = spark.createDataFrame([(None, "a b"), (None, "a b"), (3, "c"), (3, None)], "doc_id long, text string")
    token_store.write_tokens(odd, PATH, str(tmp_path / "odd"), end_id=7)
    rows = token_store.read_tokens(spark, str(tmp_path / "odd")).orderBy("start").collect()
    assert [r.id for r in rows] == [None, None, 3, 3]
    assert [r.start for r in rows][:3] == [0, 3, 6]
