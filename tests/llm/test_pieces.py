import os
import random
from itertools import pairwise, product
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from shopstream.llm import plans
from shopstream.llm.piece_lattice import Lattice
from shopstream.llm.pieces import (
    DEFAULT_MODEL,
    find_best_states,
    decode_pieces,
    encode_pieces,
    load_model,
)
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    documents,
    prose,
    read_table_rows,
    with_conflicting_columns,
)

RNG = random.Random(0)
HARD_TEXTS = [
    *filter(None, EDGE_CASE_TEXTS),
    *(
        character * length
        for character in " a=-"
        for length in (62, 63, 64, 65, 127, 128, 301)
    ),
    *(
        "".join(RNG.choices(letters, k=300))
        for letters in ("ab", "ethrn", " e", "= -*", "的一是 😀\n") * 4
    ),
    "internationalization" * 20,
    "<s> <unk> <0x41> </s>",
    prose("words", 300),
]


@pytest.fixture(scope="module")
def model(spark):
    return load_model(spark)


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL))
    )


def encode_texts(spark, model, texts: list[str], chunk_bytes: int) -> list[list[int]]:
    encoded_df = encode_pieces(
        documents(spark, list(enumerate(texts))), model, chunk_bytes
    )
    return [ids for _, ids in sorted(encoded_df.collect())]


def test_sample_corpus_matches_sentencepiece_and_round_trips(
    spark, sample_corpus, library
):
    texts = {
        row["doc_id"]: row["text"]
        for row in read_table_rows(sample_corpus, "documents")
    }
    for doc_id, token_ids, n_tokens, round_trip in plans.encoded_documents(
        spark, sample_corpus
    ).collect():
        assert (token_ids, n_tokens, round_trip) == (
            library.encode(texts.pop(doc_id)),
            len(token_ids),
            True,
        )
    assert not texts


@pytest.mark.parametrize("chunk_bytes", [64, 75])
def test_chunk_boundaries_inside_words_and_runs_preserve_token_ids(
    spark, model, library, chunk_bytes
):
    assert encode_texts(spark, model, HARD_TEXTS, chunk_bytes) == library.encode(
        HARD_TEXTS
    )


@settings(max_examples=300, database=None, deadline=None)
@given(st.text() | st.text(" ▁\nethin=."))
def test_token_ids_match_sentencepiece_for_arbitrary_text(model, library, text):
    assert model.value.best_paths([model.value.normalized(text)]).to_pylist() == [
        library.encode(text)
    ]


def test_unigram_path_score_matches_sentencepiece(spark, library, tmp_path):
    proto = ModelProto.FromString(library.serialized_model_proto())
    rng = random.Random(1)
    proto.trainer_spec.model_type = TrainerSpec.UNIGRAM
    # Use synthetic scores in multiples of 1/16 so that floating-point sums are exact.
    for piece in proto.pieces:
        piece.score = -rng.randrange(16, 160) / 16
    (tmp_path / "unigram.model").write_bytes(proto.SerializeToString())
    unigram = SentencePieceProcessor(model_proto=proto.SerializeToString())
    paths = encode_texts(
        spark,
        load_model(spark, str(tmp_path / "unigram.model")),
        HARD_TEXTS,
        chunk_bytes=64,
    )
    for text, ids in zip(HARD_TEXTS, paths, strict=True):
        assert unigram.decode(ids) == text
        assert sum(map(unigram.get_score, ids)) == sum(
            map(unigram.get_score, unigram.encode(text))
        )


@pytest.mark.parametrize("chunks", range(1, 8))
def test_matrix_product_tree_finds_best_path(chunks):
    rng = np.random.default_rng(chunks)
    sizes = [1, *rng.integers(1, 4, chunks - 1), 1]
    matrices = [rng.normal(size=shape) for shape in pairwise(sizes)]

    def score_path(states: tuple[int, ...]) -> float:
        return sum(
            matrix[transition]
            for matrix, transition in zip(matrices, pairwise(states), strict=True)
        )

    assert tuple(find_best_states(matrices)) == max(
        product(*map(range, sizes)), key=score_path
    )


def test_round_trip_preserves_edge_case_rows_and_columns(spark, model):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(None, prose("long", 20_000))] * 2,
        (1, "x" * 70_000),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows), "token_ids")
    decoded = decode_pieces(encode_pieces(docs_df, model), model).collect()
    assert sorted(((row.doc_id, row.text) for row in decoded), key=str) == sorted(
        rows, key=str
    )
    assert all(row[name] == "mine" for row in decoded for name in CONFLICTING_COLUMNS)
    assert {row.text: row.token_ids for row in decoded if not row.text} == {
        None: None,
        "": [],
    }


def test_verify_flags_text_containing_whitespace_marker(spark, model):
    texts = [None, "", "a b", "a▁b", "a b" * 50, "a▁b" * 50]
    encoded_df = encode_pieces(
        documents(spark, list(enumerate(texts))), model, chunk_bytes=64, verify=True
    )
    assert [row.round_trip for row in sorted(encoded_df.collect())] == [
        True,
        True,
        True,
        False,
        True,
        False,
    ]


def test_invalid_ids_decode_as_unknown_token(spark, model, library):
    hello_ids = library.encode("Hello")
    truncated_utf8_ids = [library.piece_to_id("<0xC3>")]
    encoded_df = spark.createDataFrame(
        [([1, *hello_ids, -1, 10**6, None, *truncated_utf8_ids, 2],)],
        "token_ids array<int>",
    )
    assert decode_pieces(encoded_df, model).first().text == library.decode(
        [1, *hello_ids, 0, 0, 0, *truncated_utf8_ids, 2]
    )


def test_rejects_model_without_byte_fallback(library):
    proto = ModelProto.FromString(library.serialized_model_proto())
    proto.trainer_spec.byte_fallback = False
    with pytest.raises(ValueError, match="byte fallback"):
        Lattice(proto.SerializeToString())
