"""Tests that compare byte-pair encoding with tiktoken and WordPiece counts with naive greedy matching."""

import hashlib
import random

import pytest
import tiktoken
from hypothesis import HealthCheck, given, settings, strategies

from millwright.llm import queries
from millwright.llm.bpe import SPLIT_PATTERN, BytePairCodec
from millwright.llm.vocabularies import read_ranks, read_word_pieces, tokenizer_file
from millwright.llm.word_pieces import WordPieceCounter
from tests.llm import brute_force
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def ranks(spark) -> dict[bytes, int]:
    return read_ranks(spark, tokenizer_file(queries.VOCABULARY_FILE))


def make_tiktoken_encoder(ranks: dict[bytes, int]):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.mark.parametrize(
    "name", [queries.VOCABULARY_FILE, "byte_bpe_multi_50k.tiktoken"]
)
def test_bpe_merges_match_tiktoken_across_piece_lengths(spark, name):
    rng = random.Random(3)
    ranks = read_ranks(spark, tokenizer_file(name))
    alphabets = [
        "a",
        "ab",
        "etaoinshr",
        "01",
        "=-",
        " \n",
        "日本語",
        "🙂é",
        " a'sl\t\x1c\x85\xa0 _1²\0",
    ]
    texts = [
        "".join(rng.choices(alphabet, k=size))
        for alphabet in alphabets
        for size in [*range(70), 256, 257, 900]
    ]
    texts += [" " + "".join(rng.choices(alphabet, k=20_000)) for alphabet in alphabets]
    assert BytePairCodec(ranks).encode_texts(texts).to_pylist() == list(
        map(make_tiktoken_encoder(ranks), texts)
    )


@settings(deadline=None, max_examples=300, suppress_health_check=[HealthCheck.too_slow])
@given(
    strategies.lists(
        strategies.from_regex(rb"[ab]{2,5}", fullmatch=True),
        unique=True,
        min_size=3,
        max_size=30,
    ),
    strategies.lists(
        strategies.from_regex(r"(a{1,9}|(ab){1,9}|b){1,9}", fullmatch=True), min_size=1
    ),
)
def test_merge_order_matches_tiktoken_when_token_outranks_its_subtokens(tokens, texts):
    ranks = {
        token: rank
        for rank, token in enumerate([*[bytes([byte]) for byte in range(256)], *tokens])
    }
    assert BytePairCodec(ranks).encode_texts(texts).to_pylist() == list(
        map(make_tiktoken_encoder(ranks), texts)
    )


def test_tokenization_matches_tiktoken_across_unicode_planes(ranks):
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x20000),
        *range(0x20000, 0x110000, 61),
    ]
    texts = [
        "'s".join(map(chr, code_points[start : start + 500]))
        for start in range(0, len(code_points), 499)
    ]
    assert BytePairCodec(ranks).encode_texts(texts).to_pylist() == list(
        map(make_tiktoken_encoder(ranks), texts)
    )


def test_codec_round_trips_edge_case_texts(docs, frame, prose, ranks):
    codec = BytePairCodec(ranks)
    encode = make_tiktoken_encoder(ranks)
    texts = [
        None,
        "",
        " ",
        "<|endoftext|>",
        "it's\r\n",
        "it's\r\n",
        prose(200_000),
        "z" * 20_000,
    ]
    encoded_df = docs([(None, text) for text in texts]).select(
        "text", codec.encode("text").alias("ids")
    )
    for text, ids, decoded in encoded_df.withColumn(
        "decoded", codec.decode("ids")
    ).collect():
        assert (ids, decoded) == (encode(text or ""), (text or "").encode())
    assert docs([]).select(codec.decode(codec.encode("text"))).collect() == []
    invalid_df = frame(
        "ids array<int>", [(None,), ([5, None],), ([-1],), ([len(ranks)],), ([10**9],)]
    )
    assert [row[0] for row in invalid_df.select(codec.decode("ids")).collect()] == [
        None
    ] * 5


def test_codec_rejects_vocabulary_with_missing_bytes():
    with pytest.raises(ValueError, match="256 bytes"):
        BytePairCodec({b"a": 0})


def test_byte_pair_tokens_matches_tiktoken(spark, corpus_dir, corpus, ranks):
    expected = []
    encode = make_tiktoken_encoder(ranks)
    for key, text in corpus:
        packed = b"".join(token.to_bytes(4, "little") for token in encode(text))
        digests = [
            hashlib.sha256(content).hexdigest() for content in (packed, text.encode())
        ]
        expected.append((key, len(packed) // 4, *digests))
    assert_same_rows(queries.byte_pair_tokens(spark, corpus_dir), expected)


@settings(deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(
    strategies.sets(
        strategies.from_regex(rb" ?[abc]{0,4}", fullmatch=True), min_size=8, max_size=40
    ),
    strategies.lists(
        strategies.from_regex(rb"[abc]{1,12}", fullmatch=True), min_size=5
    ),
)
def test_automaton_counts_match_greedy_tokenization(vocabulary, words):
    for pieces in (vocabulary, vocabulary | {b" ", b"a", b"b"}):
        counter = WordPieceCounter(pieces)
        assert list(map(counter.count_word, words)) == [
            brute_force.count_greedy_subwords(word, pieces) for word in words
        ]


def test_counts_edge_case_texts_with_continuation_prefix_vocabulary(
    spark, docs, tmp_path
):
    (tmp_path / "vocab.txt").write_text("un\nuna\n##aff\n##able\nable\n##e\n")
    counter = WordPieceCounter(read_word_pieces(spark, f"{tmp_path}/vocab.txt"))
    # Greedy matching consumes "una" and finds no continuation, so "unaffable" counts as one unknown token.
    counts = {
        None: (0, 0),
        "": (0, 0),
        " \n": (0, 0),
        "unaffable": (1, 1),
        "ableaffable\tune ?": (3, 6),
    }
    counts["un" + "e" * 300_000] = (1, 300_001)
    result_df = docs([(1, text) for text in counts] * 2).select(
        "text", counter.counts("text")
    )
    assert_same_rows(result_df, list(counts.items()) * 2)
    assert docs([]).select(counter.counts("text")).collect() == []


def test_word_piece_counts_matches_brute_force(spark, corpus_dir, corpus, ranks):
    doc_words = {key: text.encode().split() for key, text in corpus}
    expected = [
        (
            key,
            len(words),
            sum(brute_force.count_greedy_subwords(w, ranks) for w in words),
        )
        for key, words in doc_words.items()
    ]
    assert_same_rows(queries.word_piece_counts(spark, corpus_dir), expected)
