"""SentencePiece encoding and decoding, with large documents distributed across the cluster by a max-plus scan.

A large document is split into chunks at fixed offsets. The state at a boundary is the piece that covers it, and
each chunk yields a transfer matrix of the best weights from its entry states to its exit states. The max-plus
product is associative, so a tree reduction of these matrices finds the state at every boundary. Each chunk is then
backtraced independently. A single-chunk document has only one state at each end and is backtraced without a shuffle.
"""

import os
from collections.abc import Iterator
from itertools import pairwise
from operator import eq
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    sha2,
    sort_array,
    struct,
    transform,
    when,
)

from shopstream.filesystem import FileSystem
from shopstream.llm.piece_lattice import Chunk, Lattice
from shopstream.llm.tasks import (
    as_text,
    quoted,
    get_shuffle_partitions,
    with_computed_columns,
)
from shopstream.llm.words import to_unicode_strings
from shopstream.scratch import materialize

DEFAULT_MODEL = "piece_bpe_32k.model"
MAX_MODEL_BYTES = 64 << 20

_TOKENS_SCHEMA = pa.schema(
    {"token_ids": pa.list_(pa.int32()), "round_trip": pa.bool_()}
)
_PATHS_SCHEMA = pa.schema(
    {"entry_id": pa.list_(pa.int32()), "further_ids": pa.list_(pa.int32())}
)
_CHUNK_TYPE = pa.struct({"text": pa.binary(), "start": pa.int32(), "stop": pa.int32()})
_MATRICES_SCHEMA = pa.schema({"matrix": pa.list_(pa.list_(pa.float64()))})


def load_model(spark: SparkSession, path: str | None = None) -> Broadcast[Lattice]:
    """Validate and broadcast a model file. Defaults to `DEFAULT_MODEL` in the local directory `$TOKENIZER_DIR`."""
    path = path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL).absolute().as_uri()
    model_bytes = FileSystem(spark, path).read_bytes(path)
    if len(model_bytes) > MAX_MODEL_BYTES:
        raise ValueError(f"{path} has more than {MAX_MODEL_BYTES} bytes")
    return spark.sparkContext.broadcast(Lattice(model_bytes))


def encode_pieces(
    documents: DataFrame,
    model: Broadcast[Lattice],
    chunk_bytes: int = 1 << 15,
    verify: bool = False,
) -> DataFrame:
    """Tokenize the documents, replacing `text` with `token_ids`. The ids do not depend on `chunk_bytes`.

    With `verify`, the ids are decoded and `round_trip` flags whether the result matches the input. Null text yields
    null and empty text yields no ids. Duplicate rows are preserved, as are other columns unless their names collide
    with an output column. Only texts longer than `chunk_bytes` are shuffled. For a BPE model the ids match
    SentencePiece; a unigram model may break ties between paths differently. Empty input yields empty output.
    """
    if chunk_bytes < 2 * model.value.longest:
        raise ValueError("a chunk must be at least twice as long as the longest piece")

    def encode(texts: pa.Array) -> list:
        originals = to_unicode_strings(texts)
        paths = model.value.best_paths(
            [model.value.normalized(text) for text in originals]
        )
        matches = (
            list(map(eq, model.value.decode(paths), originals))
            if verify
            else pa.nulls(len(texts), pa.bool_())
        )
        return [
            pa.ListArray.from_arrays(paths.offsets, paths.values, mask=texts.is_null()),
            matches,
        ]

    output_cols = _TOKENS_SCHEMA.names if verify else ["token_ids"]
    passthrough_cols = [
        quoted(name)
        for name in documents.columns
        if name.lower() not in ("text", *output_cols)
    ]
    is_large = coalesce(octet_length(as_text()) > chunk_bytes, lit(False))
    # A large document's full text is not shuffled with its chunks, so store its digest with the passthrough columns.
    digest = when(is_large, sha2(as_text(), 256))
    input_df = documents.select(
        struct(*passthrough_cols, digest.alias("text")).alias("others"), as_text()
    )

    small_df = with_computed_columns(
        input_df.filter(~is_large), encode, _TOKENS_SCHEMA, col("text")
    )
    large_df = _scan(input_df.filter(is_large), model, chunk_bytes)
    if verify:
        large_df = decode_pieces(large_df, model).withColumn(
            "round_trip", digest.eqNullSafe(col("others.text"))
        )
    return (
        small_df.select("others.*", *output_cols)
        .union(large_df.select("others.*", *output_cols))
        .drop("text")
    )


def decode_pieces(encoded: DataFrame, model: Broadcast[Lattice]) -> DataFrame:
    """Decode `token_ids` into a `text` column, replacing any existing one. Null input yields null.

    If the model does not normalize, this restores the original text, except that U+2581 becomes a space. Control
    ids are dropped, out-of-vocabulary ids decode to the unknown piece, and invalid UTF-8 bytes decode to U+FFFD.
    """

    def decode(ids: pa.Array) -> list:
        return [model.value.decode(ids)]

    return with_computed_columns(
        encoded, decode, pa.schema({"text": pa.string()}), col("token_ids")
    )


def find_best_states(matrices: list[np.ndarray]) -> list[int]:
    """Return the state at each transfer matrix boundary along the best path that starts and ends in state 0."""
    levels = [matrices]
    while len(level := levels[-1]) > 1:
        pairs = zip(level[::2], level[1::2], strict=False)
        products = [(left[:, :, None] + right).max(axis=1) for left, right in pairs]
        levels.append(products + level[2 * len(products) :])

    states = [0, 0]
    for level in reversed(levels[:-1]):
        refined_states = states[:1]
        for left, (entry_state, exit_state) in zip(
            range(0, len(level), 2), pairwise(states), strict=True
        ):
            if left + 1 < len(level):
                refined_states.append(
                    int(
                        np.argmax(
                            level[left][entry_state] + level[left + 1][:, exit_state]
                        )
                    )
                )
            refined_states.append(exit_state)
        states = refined_states
    return states


def _scan(
    large_docs: DataFrame, model: Broadcast[Lattice], chunk_bytes: int
) -> DataFrame:
    """Encode large documents by chunk, returning `others` and `token_ids`.

    Only a document's small transfer matrices and its token ids are collected into a single task.
    """

    def split_texts(texts: pa.Array) -> list:
        normalized = map(model.value.normalized, to_unicode_strings(texts))
        return [
            [
                list(_split_into_chunks(text, chunk_bytes, model.value.longest))
                for text in normalized
            ]
        ]

    def compute_transfer_matrices(*columns: pa.Array) -> list:
        chunks = list(map(Chunk, *(column.to_pylist() for column in columns)))
        return [[matrix.tolist() for matrix in model.value.transfers(chunks)]]

    def find_states(chains: pa.Array) -> list:
        return [
            [
                find_best_states([np.array(matrix) for matrix in chain])
                for chain in chains.to_pylist()
            ]
        ]

    def backtrace(*columns: pa.Array) -> list:
        lattice = model.value
        entry_ids = []
        inner_texts = []
        for text, start, stop, ends in zip(
            *(column.to_pylist() for column in columns), strict=True
        ):
            entry_state = lattice.states(text, start)[ends[0]]
            exit_state = lattice.states(text, stop)[ends[1]]
            entry_ids.append(
                [entry_state.piece] if entry_state.stop > entry_state.start else []
            )
            inner_texts.append(text[entry_state.stop : exit_state.start])
        return [entry_ids, lattice.best_paths(inner_texts)]

    # Materialize a surrogate key, because the input columns may not uniquely identify a document.
    keyed = large_docs.withColumn("document", monotonically_increasing_id())
    chunked = with_computed_columns(
        keyed, split_texts, pa.schema({"chunks": pa.list_(_CHUNK_TYPE)}), col("text")
    )
    exploded = chunked.select(
        "document", "others", posexplode("chunks").alias("position", "chunk")
    )
    first_chunk_passthrough = when(col("position") == 0, col("others")).alias("others")
    materialized = materialize(
        exploded.select("document", "position", "chunk.*", first_chunk_passthrough)
    )
    keys = ["document", "position"]
    chunk_cols = [col(name) for name in _CHUNK_TYPE.names]
    chunks = materialized.drop("others").repartition(
        get_shuffle_partitions(large_docs.sparkSession), *keys
    )

    matrices = with_computed_columns(
        chunks, compute_transfer_matrices, _MATRICES_SCHEMA, *chunk_cols
    )
    chains = matrices.groupBy("document").agg(
        _collect_in_chunk_order("matrix").alias("chain")
    )
    states = with_computed_columns(
        chains, find_states, pa.schema({"states": pa.list_(pa.int32())}), col("chain")
    )
    state_pairs = transform(
        "chain", lambda _, position: F.slice("states", position + 1, 2)
    )
    with_states = chunks.join(
        states.select("document", posexplode(state_pairs).alias("position", "ends")),
        keys,
    )
    paths = with_computed_columns(
        with_states, backtrace, _PATHS_SCHEMA, *chunk_cols, col("ends")
    )
    paths = paths.withColumn("token_ids", concat(*_PATHS_SCHEMA.names))
    tokens = paths.groupBy("document").agg(
        flatten(_collect_in_chunk_order("token_ids")).alias("token_ids")
    )
    return (
        materialized.filter("position = 0")
        .join(tokens, "document")
        .select("others", "token_ids")
    )


def _split_into_chunks(text: bytes, chunk_bytes: int, margin: int) -> Iterator[Chunk]:
    for start, stop in pairwise(
        [0, *range(chunk_bytes, len(text), chunk_bytes), len(text)]
    ):
        offset = max(start - margin, 0)
        yield Chunk(text[offset : stop + margin], start - offset, stop - offset)


def _collect_in_chunk_order(col_name: str) -> Column:
    """Collect a column's values for a document, ordered by chunk position."""
    return sort_array(collect_list(struct("position", col_name)))[col_name]
