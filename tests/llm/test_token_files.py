import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from docweave.llm import idcoder, token_files


@pytest.mark.parametrize("ids", [[], [7], [0] * 5000, list(range(3000)), [idcoder.LARGEST_ID, 0, 1] * 900])
def test_coder_round_trip(ids):
    assert idcoder.decode(b"".join(idcoder.encode(np.array(ids, np.int64)))).tolist() == ids


def test_coder_round_trip_of_random_ids():
    rng = np.random.default_rng(3)
    ids = np.concatenate([rng.integers(0, idcoder.LARGEST_ID, 4000), rng.zipf(1.3, 9000) % 50_000])
    blocks = idcoder.encode(ids)
    assert np.array_equal(idcoder.decode(b"".join(blocks)), ids)
    one = idcoder.decode(blocks[3])
    assert np.array_equal(one, ids[3 * idcoder.BLOCK_IDS : 4 * idcoder.BLOCK_IDS])


def test_repeated_ids_take_less_room_than_a_general_compressor_needs():
    """Ids as frequent as words of a language, in random order: only their counts can be predicted."""
    ids = np.random.default_rng(4).zipf(1.2, 200_000) % 50_000
    assert len(b"".join(idcoder.encode(ids))) < len(zlib.compress(ids.astype("<u2").tobytes()))


def test_damaged_block_is_refused():
    data = bytearray(b"".join(idcoder.encode(np.arange(500))))
    data[60] ^= 4
    with pytest.raises(ValueError):
        idcoder.decode(bytes(data))
    with pytest.raises(ValueError):
        idcoder.decode(bytes(data[:-9]))


def test_files_hold_the_ids_of_the_library(spark):
    texts = [None, "", " \n ", "Hello  WORLD's end 2024!!", "é é  x y Σ ΑΣ ΑΣ\tb", "a<|endoftext|>b <|endoftext|>"]
    texts += ["word " * 3000, "It's\x0bI'll 'tis 'T", "́ start", "日本語 テスト 🙂🙂"]
    rows = [(50 - 3 * i, t, i) for i, t in enumerate(texts)] + [(None, "no id", 0)]
    got = token_files.stored_token_ids(spark.createDataFrame(rows, "doc_id long, text string, n_tokens long")).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    start, want = 0, []
    for doc_id, text, _ in sorted(rows, key=lambda r: -1 if r[0] is None else r[0]):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        want.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert sorted(map(tuple, got), key=lambda r: r[1]) == want


@pytest.mark.parametrize("steady", [True, False])
def test_word_ids_do_not_depend_on_the_way_they_are_found(steady):
    """Words whose length changes are refused by the check of lengths and found the other way."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path) as file:
        coder = token_files.WordTokenizer(file.read())
    words = ["end.", "It's", "2024!!", "<|endoftext|>", "тест", "日本語", "\u0130stanbul", "e\u0301"]
    ids, sizes = coder.code(words, steady)
    each = [coder.tokenizer.encode(word, add_special_tokens=False).ids for word in words]
    assert ids.tolist() == [i for some in each for i in some]
    assert sizes.tolist() == [len(some) for some in each]


def test_repeated_rows_are_stored_as_often_as_given(spark):
    rows = [(7, "one two", "x")] * 3 + [(7, "three", "x")]
    got = token_files.stored_token_ids(spark.createDataFrame(rows, "doc_id long, text string, part string")).collect()
    assert [r["doc_id"] for r in got] == [7] * 4 and len({r["ids_crc32"] for r in got}) == 2
    starts = sorted((r["start"], r["n_tokens"]) for r in got)
    assert all(a + n == b for (a, n), (b, _) in zip(starts, starts[1:]))


def test_empty_table(spark):
    assert token_files.stored_token_ids(spark.createDataFrame([], "doc_id long, text string")).collect() == []
