"""Token ids equal tiktoken's, and decoding gives the text back."""

import hashlib

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tablewise.llm import byte_bpe

ODD_TEXTS = [
    None, "", " ", "   ", "\n\n \t x", "a  b \n c ", "don't we'll I'M", "x" * 3000, "ab" * 700, "   é́",
    "漢字かな 🤖🤖 ١٢٣", "  lead", "trail  ", "a\x1cb \x1c c", "=" * 500 + "\n" * 40, "<|endoftext|> 3.14",
]


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_ranks()


@pytest.fixture(scope="module")
def reference(ranks):
    return tiktoken.Encoding("check", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


@pytest.fixture(scope="module")
def codec(ranks):
    return byte_bpe.Codec(ranks, byte_bpe.merge_table(ranks))


def test_ids_and_round_trip_of_odd_texts(spark, reference):
    rows = [(i, text, "x") for i, text in enumerate(ODD_TEXTS)] + [(None, "no id", "x"), (3, "again", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, token_ids string")
    found = sorted(map(tuple, byte_bpe.token_digests(docs).drop("token_ids").collect()), key=str)
    expected = []
    for doc_id, text, _ in rows:
        ids = np.array(reference.encode_ordinary(text or ""), "<u4")
        expected.append((doc_id, len(ids), hashlib.sha256(ids.tobytes()).hexdigest(),
                         hashlib.sha256((text or "").encode()).hexdigest()))
    assert found == sorted(expected, key=str)


def test_decoding_stored_ids(spark):
    docs = spark.createDataFrame(list(enumerate(ODD_TEXTS)), "doc_id long, text string")
    decoded = {row.doc_id: bytes(row.decoded) for row in byte_bpe.decode(byte_bpe.encode(docs)).collect()}
    assert decoded == {i: (text or "").encode() for i, text in enumerate(ODD_TEXTS)}


def test_long_word_of_many_merges(codec, reference):
    word = "".join(np.random.default_rng(5).choice(list("etaoinshrdlu"), 6000))
    assert np.frombuffer(codec.encode(pa.array([word]))[0], "<u4").tolist() == reference.encode_ordinary(word)


@pytest.mark.parametrize("letters", ["ab", "ai", "zr"])
def test_regular_words_stay_apart(codec, reference, letters):
    """Two words of 1,024 letters that polynomials modulo a power of two cannot
    tell apart, whatever their base."""
    one, two = letters[0], letters[1]
    while len(one) < 1024:
        one, two = one + two, two + one
    ids = codec.encode(pa.array([one, two]))
    assert [np.frombuffer(i, "<u4").tolist() for i in ids] == [reference.encode_ordinary(word) for word in (one, two)]
    assert codec.decode(ids) == [one.encode(), two.encode()]


def test_empty_table(spark):
    assert byte_bpe.token_digests(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text(alphabet=st.one_of(st.sampled_from(" \n\t'sab1.é漢"), st.characters(exclude_categories=["Cs"])))))
def test_any_text_matches_and_survives(codec, reference, texts):
    ids = codec.encode(pa.array(texts, pa.string()))
    assert [np.frombuffer(i, "<u4").tolist() for i in ids] == [reference.encode_ordinary(t) for t in texts]
    assert codec.decode(ids) == [t.encode() for t in texts]
