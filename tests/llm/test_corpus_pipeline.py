import pytest
from pyspark.sql.functions import col, size

import corpus_pipeline
from shopstream.llm.corpus import read_table
from shopstream.llm.pieces import decode_pieces, load_model
from shopstream.scratch import materialize
from tests.llm.corpora import documents, prose, with_conflicting_columns, write_corpus
from tests.llm.test_language import SYLLABLES, generate_text


def test_pipeline_applies_every_stage_and_keeps_clean_documents(spark, tmp_path):
    clean_texts = [
        (generate_text(lang, seed, words=2_000), lang)
        for lang in SYLLABLES
        for seed in range(8)
    ]
    question = generate_text("aa", -1, words=12)
    rejected_texts = [
        "12345",
        None,
        "漢字だけの文章です",
        clean_texts[1][0],
        f"{clean_texts[2][0]} kalomi",
        f"{generate_text('aa', -2)} {question}",
    ]
    texts = [(f"Menu\n{text}", lang) for text, lang in clean_texts] + [
        (text, None) for text in rejected_texts
    ]
    rows = [
        (doc_id, text, lang, "site", 0) for doc_id, (text, lang) in enumerate(texts)
    ]
    result = corpus_pipeline.run(
        spark, write_corpus(tmp_path, documents=rows, benchmark=[(1, question)])
    )

    decoded_df = decode_pieces(result, load_model(spark)).filter(
        col("n_tokens") == size("token_ids")
    )
    expected = [
        (doc_id, text, len(text)) for doc_id, (text, _) in enumerate(clean_texts)
    ]
    assert sorted(decoded_df.select("doc_id", "text", "n_chars").collect()) == expected


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_each_stage_handles_edge_case_rows_and_extra_columns(
    spark, odd_corpus, together, name
):
    docs = with_conflicting_columns(
        read_table(spark, odd_corpus, "documents"),
        "score",
        "n_lines",
        "fingerprint",
        "n_hit",
    )
    expected_drop_counts = {
        "line_dedup": 0,
        "simhash_near_dedup": 5,
        "decontamination": 4,
        "sentencepiece": 0,
    }

    def check(name: str) -> None:
        result = materialize(
            dict(corpus_pipeline.STAGES)[name](spark, docs, odd_corpus)
        )
        assert name == "sentencepiece" or result.dtypes == docs.dtypes
        if name in expected_drop_counts:
            assert docs.count() - result.count() == expected_drop_counts[name]
        else:
            assert (
                0 < result.count() == result.filter(col("text").rlike("[a-z]")).count()
            )

    together(check, name)


def test_heavily_duplicated_document_keeps_one_copy_with_text_intact(spark, tmp_path):
    texts = [generate_text("aa", seed, words=200) for seed in range(3)]
    rows = [
        (doc_id, f"Menu\n{text}", "aa", "site", 0)
        for doc_id, text in enumerate(texts + texts[:1] * 10)
    ]
    data_dir = write_corpus(tmp_path, documents=rows)
    stripped_df = corpus_pipeline.remove_boilerplate(
        spark, read_table(spark, data_dir, "documents"), data_dir
    )
    deduplicated_df = corpus_pipeline.remove_near_duplicates(
        spark, materialize(stripped_df), data_dir
    )
    assert sorted(deduplicated_df.select("doc_id", "text").collect()) == list(
        enumerate(texts)
    )


def test_encode_tokens_flags_round_trip_failures(spark, empty_corpus):
    # These texts are synthetic; U+2581 decodes as a space.
    long_text = prose("giant", 8_000)
    texts = ["plain words", "low\u2581block", None, long_text, f"{long_text}\u2581end"]
    encoded_df = corpus_pipeline.encode_tokens(
        spark, documents(spark, list(enumerate(texts))), empty_corpus
    )
    assert [row.round_trip for row in sorted(encoded_df.collect())] == [
        True,
        False,
        True,
        True,
        False,
    ]


def test_empty_corpus_produces_empty_output(spark, empty_corpus):
    result = corpus_pipeline.run(spark, empty_corpus)
    assert result.columns == [
        "doc_id",
        "lang",
        "source",
        "n_chars",
        "token_ids",
        "round_trip",
        "n_tokens",
    ]
    assert result.isEmpty()
