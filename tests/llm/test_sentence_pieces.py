import itertools
import os
import random
import struct

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from modelyard.llm import queries
from modelyard.llm.max_plus import find_best_path, product
from modelyard.llm.piece_model import SentencePieceModel
from modelyard.llm.sentence_pieces import decode_tokens, encode, load_model
from tests.llm.corpora import make_documents_df, edge_case_documents, load_documents
from tests.support import assert_rows_equal


@pytest.fixture(scope="module")
def model():
    return load_model(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.PIECE_MODEL_FILE)
    )


def make_synthetic_model(model_type):
    """Build a tiny model of the given type, without byte fallback, from a hand-encoded protobuf."""
    rng = random.Random(0)
    words = [
        "".join(letters)
        for n in (1, 2, 3, 4)
        for letters in itertools.product("abc", repeat=n)
    ]
    pieces = [("<unk>", 2), ("▁", 1), ("▁a", 1)]
    pieces += [(word, 1) for word in words if len(word) == 1 or rng.random() < 0.6]
    proto = b""
    for text, piece_type in pieces:
        score = struct.pack("<f", -rng.uniform(2, 9))
        piece = b"\x0a%c%b\x15%b\x18%c" % (
            len(text.encode()),
            text.encode(),
            score,
            piece_type,
        )
        proto += b"\x0a%c%b" % (len(piece), piece)
    return SentencePieceModel(proto + b"\x12\x02\x18%c" % model_type)


def test_query_matches_sentencepiece_ids_and_round_trips(spark, folder, model):
    processor = SentencePieceProcessor(model_proto=model.proto)
    encoded = [
        (doc_id, None if text is None else processor.encode(text))
        for doc_id, text in load_documents(folder)
    ]
    expected = [(doc_id, len(ids or []), ids, True) for doc_id, ids in encoded]
    assert_rows_equal(queries.document_tokens(spark, folder), expected)


@pytest.mark.parametrize("chunk_chars", [32, 101, 16_384])
def test_chunked_encoding_matches_full_text_encoding(spark, model, chunk_chars):
    rng = random.Random(chunk_chars)
    adversarial_texts = [
        "a" * 700,
        " " * 203,
        "x" + "=" * 300,
        "thereinternationalization" * 30,
        "日本語の文章🙂𓀀" * 40,
        "a\x00b\r\n" * 30,
    ]
    adversarial_texts += [
        "".join(rng.choices("etaoin  \né1𓀀", k=rng.randrange(25, 500)))
        for _ in range(60)
    ]
    docs = [*edge_case_documents(), *enumerate(adversarial_texts, 1000)]
    processor = SentencePieceProcessor(model_proto=model.proto)
    actual_df = encode(make_documents_df(spark, docs), model, chunk_chars).withColumn(
        "text", decode_tokens("token_ids", model)
    )
    assert_rows_equal(
        actual_df,
        [
            (doc_id, None if text is None else processor.encode(text), text)
            for doc_id, text in docs
        ],
    )


@pytest.mark.parametrize("kind", [1, 2], ids=["unigram", "bpe"])
def test_handles_normalization_and_unknown_characters(spark, kind):
    model = make_synthetic_model(kind)
    rng = random.Random(kind)
    processor = SentencePieceProcessor(model_proto=model.proto)
    texts = [
        " " * 50,
        *(
            "".join(rng.choices(letters, k=150))
            for letters in ("abc", "aabbcc  ??")
            for _ in range(20)
        ),
    ]
    encoded_df = encode(make_documents_df(spark, enumerate(texts)), model, 9)
    rows = encoded_df.withColumn("text", decode_tokens("token_ids", model)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        expected = processor.encode(texts[row.doc_id])
        assert row.text == processor.decode(expected)
        assert sum(map(processor.get_score, row.token_ids)) == pytest.approx(
            sum(map(processor.get_score, expected))
        )
        assert kind == 1 or row.token_ids == expected


def test_decode_matches_sentencepiece_and_returns_null_for_invalid_ids(spark, model):
    rng = random.Random(0)
    processor = SentencePieceProcessor(model_proto=model.proto)
    id_sequences = [[], [1, 272, 2], [0, 0, 272]]
    id_sequences += [
        [rng.randrange(n) for _ in range(6)] for n in (300, 32_000) for _ in range(80)
    ]
    df = spark.createDataFrame(
        [(ids,) for ids in (*id_sequences, None, [5, None], [-1], [32_000])],
        "ids array<int>",
    )
    texts = [text for (text,) in df.select(decode_tokens("ids", model)).collect()]
    assert texts == [*map(processor.decode, id_sequences), *[None] * 4]


def test_empty_input_returns_no_rows(spark):
    assert queries.tokenize_and_verify(make_documents_df(spark, [])).count() == 0


@pytest.mark.parametrize("length", range(1, 8))
def test_find_best_path_matches_brute_force(length):
    sizes = [1, *[3] * (length - 1), 1]
    matrices = [
        np.random.default_rng([length, i]).normal(size=sizes[i : i + 2])
        for i in range(length)
    ]

    def score_path(path):
        return sum(
            matrix[edge]
            for matrix, edge in zip(matrices, itertools.pairwise(path), strict=True)
        )

    assert tuple(find_best_path(matrices)) == max(
        itertools.product(*map(range, sizes)), key=score_path
    )


def test_max_plus_product_is_associative():
    a, b, c = np.random.default_rng(0).normal(size=(3, 4, 4))
    assert np.allclose(product(product(a, b), c), product(a, product(b, c)))


def test_verify_flags_round_trip_mismatches(spark, model):
    docs_df = make_documents_df(spark, [(1, "a▁b"), (2, "a▁b" * 50), (3, "a b" * 50)])
    assert_rows_equal(
        encode(docs_df, model, 32, verify=True).drop("token_ids"),
        [(1, False), (2, False), (3, True)],
    )
