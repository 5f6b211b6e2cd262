"""Tokens against the tokenizers library, and the lexicon against a dictionary."""

import os
import random
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cinelake.llm.tokens import Lexicon, WordTokenizer, with_decoded, with_token_ids

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def own():
    return WordTokenizer(FILE)


@pytest.fixture(scope="module")
def theirs():
    return Tokenizer.from_file(FILE)


@given(st.dictionaries(st.binary(min_size=1, max_size=6), st.lists(st.integers(0, 99), min_size=1, max_size=3), max_size=40),
       st.lists(st.binary(max_size=6), max_size=20))
def test_lexicon_finds_exactly_its_words(tmp_path_factory, words, others):
    path = str(tmp_path_factory.mktemp("lexicon") / "l.npy")
    Lexicon.compiled(words).save(path)
    asked = [*words, *others]
    assert Lexicon.mapped(path).find(asked) == [tuple(words[w]) if w in words else None for w in asked]


def test_words_share_their_endings():
    words = {f"{a}{b}ing".encode(): [1] for a in "abcdef" for b in "ghijk"}
    assert len(Lexicon.compiled(words).keys) == 6 + 5 + 3


@settings(max_examples=300, deadline=None)
@given(st.lists(st.one_of(st.text(max_size=12), st.sampled_from(
    ["Hello", "it's", " we'LL ", "ΟΔΟΣ", "İ", "é", "e\u0301", "<|endoftext|>", "<|startoftext|>", "<|", "123", "!!'s", "\x85", "\x1c", "的世界"])), max_size=8))
def test_encodes_and_decodes_like_the_library(own, theirs, parts):
    text = "".join(parts)
    want = theirs.encode(text, add_special_tokens=False).ids
    ((got,),) = own.encode([text])
    assert got.tolist() == want
    assert own.decode(want) == theirs.decode(want, skip_special_tokens=False)
    assert own.count([text, None]) == [len(want), 0]


@given(st.text("abehinrst", min_size=2, max_size=60))
def test_long_words_are_merged_like_short_ones(own, word):
    ids = [own.inner[b] for b in word[:-1].encode()] + [own.last[ord(word[-1])]]
    assert own._merge_long(ids) == own.merge(word.encode())


def test_long_words_and_many_texts(own, theirs, monkeypatch):
    monkeypatch.setattr("cinelake.llm.tokens.CHUNK_CHARS", 100)
    monkeypatch.setattr("cinelake.llm.tokens.CACHED_WORDS", 5)
    texts = ["abcde" * 3000, "=" * 5000, "", None, *(f"word{i} thing the tion{i % 7}" for i in range(200))]
    assert [x.tolist() for part in own.encode(texts) for x in part] == [theirs.encode(t or "", add_special_tokens=False).ids for t in texts]


def test_counting_unknown_words_is_cheaper_than_encoding_them(own):
    rng = random.Random(7)
    texts = [" ".join("".join(rng.choices("aeinorst", k=12)) for _ in range(500)) for _ in range(60)]
    start = time.process_time()
    counts = own.count(texts)
    middle = time.process_time()
    assert counts == [len(ids) for part in own.encode(texts) for ids in part]
    assert middle - start < 0.7 * (time.process_time() - middle)


def test_columns(spark, own):
    docs = spark.createDataFrame([(1, "Hello there", "x"), (None, None, None)], "doc_id long, text string, tokens string")
    out = with_decoded(with_token_ids(docs, own), own).orderBy("doc_id").collect()
    assert [(len(r["ids"]), r["decoded"]) for r in out] == [(0, ""), (2, "hello</w> there</w>")]
    assert with_token_ids(docs.limit(0), own).count() == 0
