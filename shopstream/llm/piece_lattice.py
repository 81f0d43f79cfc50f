"""Encode text by finding the best max-plus (Viterbi) path through a SentencePiece lattice.

In a unigram model, an edge's weight is its piece's score, and any piece may follow any other. In a BPE model the
scores only rank the merges, and summing them would produce different ids than SentencePiece. Instead, a transition
has weight zero if `MergeOrder` allows it and negative infinity otherwise, which leaves exactly one valid path.

Texts are normalized UTF-8 and are processed in batches, so that each step is a vectorized operation.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import count, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from shopstream.llm.arrays import lengths_to_offsets, expand_ranges
from shopstream.llm.merge_order import MergeOrder
from shopstream.llm.tasks import iter_slices

SPACE_MARK = "▁"

# This byte never occurs in UTF-8, so no piece can span it.
_BARRIER = b"\xff"
_MAX_CELLS_PER_BATCH = 1 << 22


class Chunk(NamedTuple):
    """The byte range `start` to `stop` of `text`, with enough context to match pieces that span either boundary."""

    text: bytes
    start: int
    stop: int


class BoundaryState(NamedTuple):
    """A piece that covers a chunk boundary, with its offsets in the chunk's text. Empty at document boundaries."""

    start: int
    stop: int
    piece: int


class _Trie:
    """A double-array trie over the bytes of each piece. A child's index is its parent's base plus the byte value."""

    def __init__(self, ids: dict[bytes, int]):
        transitions = defaultdict(set)
        for surface in ids:
            for length, byte in enumerate(surface):
                transitions[surface[:length]].add(byte)
        nodes, bases, size = {b"": 0}, {}, 256
        for prefix, next_bytes in transitions.items():
            bases[prefix] = size - min(next_bytes)
            nodes.update(
                {prefix + bytes([byte]): bases[prefix] + byte for byte in next_bytes}
            )
            size = bases[prefix] + max(next_bytes) + 1

        self._bases, self._parents, self._pieces = np.full(
            (3, size + 256), -1, np.int32
        )
        for prefix, node in nodes.items():
            self._bases[node], self._pieces[node] = bases.get(prefix, 0), ids.get(
                prefix, -1
            )
            self._parents[node] = nodes[prefix[:-1]] if prefix else -1

    def matches(self, data: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the start offsets and ids of the matching pieces of each length. `data` must end with `_BARRIER`."""
        starts = np.arange(len(data), dtype=np.int32)
        nodes = np.zeros(len(data), np.int32)
        for depth in count():
            children = self._bases.take(nodes) + data[depth:].take(starts)
            active = np.flatnonzero(self._parents.take(children) == nodes)
            if not len(active):
                return
            starts = starts.take(active)
            nodes = children.take(active)
            pieces = self._pieces.take(nodes)
            matched = np.flatnonzero(pieces >= 0)
            yield starts.take(matched), pieces.take(matched)


class _ViterbiBatch:
    """Viterbi tables for a batch of texts: the best path's weight and last piece per position and entry state."""

    def __init__(self, texts: Sequence[bytes], entries: int, sentinel_id: int):
        self.data = np.frombuffer(_BARRIER.join([*texts, b""]), np.uint8)
        sizes = np.fromiter(map(len, texts), np.int64) + 1
        self.bounds = lengths_to_offsets(sizes)
        self.firsts, self.ends = self.bounds[:-1], self.bounds[1:] - 1
        self.offsets = expand_ranges(np.zeros_like(sizes), sizes)[1].astype(
            np.min_scalar_type(sizes.max(initial=0))
        )
        self.weights = np.full((len(self.data), entries), -np.inf)
        self.last = np.full((len(self.data), entries), sentinel_id, np.int32)


class Lattice:
    """A model with byte fallback. In its pieces and in normalized text, a plain space stands for the space mark."""

    def __init__(self, model: bytes):
        proto = _parse_and_validate_model(model)
        self._processor = SentencePieceProcessor(model_proto=model)
        self._prefix = b" " if proto.normalizer_spec.add_dummy_prefix else b""

        # The first id past the vocabulary is a sentinel meaning "no piece".
        self._nothing = len(proto.pieces)
        texts = [*_piece_texts(proto), ""]
        self._scores = np.array([*(piece.score for piece in proto.pieces), 0.0])
        scores = {
            text: score
            for text, score in zip(texts, self._scores.tolist(), strict=True)
            if text
        }
        self._merges = (
            MergeOrder(texts, scores)
            if proto.trainer_spec.model_type == TrainerSpec.BPE
            else None
        )

        surfaces = [text.encode() for text in texts]
        self._ids = {
            surface: piece_id for piece_id, surface in enumerate(surfaces) if surface
        }
        self.longest = max(map(len, surfaces))
        self._trie = _Trie(self._ids)
        self._neighbours = np.zeros(1 << 16, bool)
        self._neighbours[
            [
                left << 8 | right
                for surface in self._ids
                for left, right in pairwise(surface)
            ]
        ] = True

        self._byte_ids = np.array(
            [self._processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)],
            np.int32,
        )
        for byte, piece_id in enumerate(self._byte_ids):
            surfaces[piece_id] = bytes([byte])
        self._lengths = np.array([len(surface) for surface in surfaces], np.int32)
        surfaces[self._processor.unk_id()] = proto.trainer_spec.unk_surface.encode()
        self._surfaces = pa.array(surfaces[:-1], pa.binary())

    def normalized(self, text: str) -> bytes:
        """Apply the model's normalization and return the text as UTF-8 bytes."""
        return self._processor.normalize(text).replace(SPACE_MARK, " ").encode()

    def best_paths(self, texts: Sequence[bytes]) -> pa.ListArray:
        """Encode each text as piece ids, splitting at positions no piece can span and deduplicating the segments."""
        joined = b"".join(texts)
        bounds = lengths_to_offsets([len(text) for text in texts])
        is_break = self._breaks(joined)
        is_break[bounds] = True
        breaks = np.flatnonzero(is_break)
        buffers = [None, pa.py_buffer(breaks), pa.py_buffer(joined)]
        segments = pa.Array.from_buffers(
            pa.large_binary(), len(breaks) - 1, buffers
        ).dictionary_encode()
        paths = self._traced(segments.dictionary.to_numpy(zero_copy_only=False)).take(
            segments.indices
        )
        return pa.ListArray.from_arrays(
            paths.offsets.take(np.searchsorted(breaks, bounds)), paths.values
        )

    def states(self, text: bytes, boundary: int) -> list[BoundaryState]:
        """Return the candidate pieces that cover the byte at `boundary`; one of them is on the best path."""
        if boundary in (0, len(text)):
            return [BoundaryState(boundary, boundary, self._nothing)]
        starts = range(max(boundary - self.longest + 1, 0), boundary + 1)
        spans = (
            (a, b)
            for a in starts
            for b in range(boundary + 1, min(a + self.longest, len(text)) + 1)
        )
        candidates = [
            BoundaryState(a, b, self._ids[text[a:b]])
            for a, b in spans
            if text[a:b] in self._ids
        ]
        return candidates or [
            BoundaryState(boundary, boundary + 1, int(self._byte_ids[text[boundary]]))
        ]

    def transfers(self, chunks: Sequence[Chunk]) -> list[np.ndarray]:
        """Return each chunk's transfer matrix: the best weight per (entry, exit) state pair, up to a constant."""
        trimmed = [self._without_middle(chunk) for chunk in chunks]
        distinct = list(dict.fromkeys(trimmed))
        entries = [self.states(chunk.text, chunk.start) for chunk in distinct]
        matrices = []
        for batch in iter_slices(
            pa.array([chunk.text for chunk in distinct]),
            _MAX_CELLS_PER_BATCH // max(map(len, entries)),
        ):
            matrices += self._crossed(distinct[batch], entries[batch])
        return list(map(dict(zip(distinct, matrices, strict=True)).get, trimmed))

    def decode(self, ids: pa.ListArray) -> list[str | None]:
        """Decode lists of ids to text. Control ids are dropped, and invalid ids decode as the unknown piece."""
        flat_ids = ids.flatten()
        is_valid = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self._surfaces))
        ).fill_null(False)
        pieces = self._surfaces.take(
            pc.if_else(is_valid, flat_ids, self._processor.unk_id())
        )
        bounds = lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy()).astype(
            np.int32
        )
        texts = pc.binary_join(
            pa.ListArray.from_arrays(bounds, pieces, mask=ids.is_null()), b""
        ).to_pylist()
        return [
            (
                None
                if text is None
                else text.removeprefix(self._prefix).decode(errors="replace")
            )
            for text in texts
        ]

    def _breaks(self, text: bytes) -> np.ndarray:
        """Return a mask of breaks: positions, including the end of the text, that every path passes through."""
        codes = np.frombuffer(_BARRIER + text + _BARRIER, np.uint8).astype(np.uint16)
        return ~self._neighbours.take(codes[:-1] << 8 | codes[1:])

    def _without_middle(self, chunk: Chunk) -> Chunk:
        """Drop the bytes between the first and last interior breaks, since they add the same weight to every path."""
        text, start, stop = chunk
        breaks = np.flatnonzero(self._breaks(text))
        inner = breaks[
            (breaks >= start + self.longest) & (breaks <= stop - self.longest)
        ]
        if not len(inner):
            return chunk
        return Chunk(
            text[: inner[0]] + _BARRIER + text[inner[-1] :],
            start,
            int(stop - inner[-1] + inner[0] + 1),
        )

    def _crossed(
        self, chunks: list[Chunk], entries: list[list[BoundaryState]]
    ) -> list[np.ndarray]:
        batch = _ViterbiBatch(
            [chunk.text for chunk in chunks], max(map(len, entries)), self._nothing
        )
        for offset, states in zip(batch.firsts, entries, strict=True):
            for column, state in enumerate(states):
                batch.weights[offset + state.stop, column] = 0
                batch.last[offset + state.stop, column] = state.piece
        self._forward(batch)

        matrices = []
        for offset, chunk, states in zip(batch.firsts, chunks, entries, strict=True):
            starts, _, pieces = np.array(self.states(chunk.text, chunk.stop)).T
            matrices.append(
                self._offers(batch, offset + starts, pieces).T[: len(states)]
            )
        return matrices

    def _traced(self, texts: Sequence[bytes]) -> pa.ListArray:
        batch = _ViterbiBatch(texts, 1, self._nothing)
        batch.weights[batch.firsts] = 0
        self._forward(batch)

        last_pieces = batch.last[:, 0]
        on_path = np.zeros(len(batch.data), bool)
        positions = batch.ends
        while len(positions := positions[batch.offsets[positions] > 0]):
            on_path[positions] = True
            positions = positions - self._lengths[last_pieces[positions]]
        stops = np.flatnonzero(on_path)
        return pa.ListArray.from_arrays(
            np.searchsorted(stops, batch.bounds).astype(np.int32), last_pieces[stops]
        )

    def _forward(self, batch: _ViterbiBatch) -> None:
        """Run the Viterbi forward pass.

        Edges that start at the same offset in their texts are relaxed together, since no two share an end position.
        """
        starts, pieces = self._edges(batch)
        order = np.argsort(batch.offsets[starts], kind="stable")
        starts, pieces = starts[order], pieces[order]
        stops = starts + self._lengths[pieces]
        for low, high in pairwise(
            lengths_to_offsets(np.bincount(batch.offsets[starts])).tolist()
        ):
            candidate_weights = self._offers(batch, starts[low:high], pieces[low:high])
            edges, columns = np.nonzero(
                candidate_weights > batch.weights.take(stops[low:high], axis=0)
            )
            cells = stops[low + edges], columns
            batch.weights[cells], batch.last[cells] = (
                candidate_weights[edges, columns],
                pieces[low + edges],
            )

    def _offers(
        self, batch: _ViterbiBatch, starts: np.ndarray, pieces: np.ndarray
    ) -> np.ndarray:
        """Return the weights of the best paths to `starts` after extending them with `pieces`."""
        weights = batch.weights.take(starts, axis=0)
        pieces = pieces[:, None]
        if self._merges is None:
            return weights + self._scores[pieces]
        return np.where(
            self._merges.stay_apart(batch.last.take(starts, axis=0), pieces),
            weights,
            -np.inf,
        )

    def _edges(self, batch: _ViterbiBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and id of every matching piece, using byte fallback where no piece starts."""
        matches = list(self._trie.matches(batch.data))
        unmatched = np.ones(len(batch.data), bool)
        for positions in (batch.ends, *(starts for starts, _ in matches)):
            unmatched[positions] = False
        matches.append(
            (
                np.flatnonzero(unmatched).astype(np.int32),
                self._byte_ids[batch.data[unmatched]],
            )
        )
        starts, pieces = map(np.concatenate, zip(*matches, strict=True))
        return starts, pieces


def _parse_and_validate_model(model: bytes) -> ModelProto:
    """Parse a serialized model, raising `ValueError` if the lattice cannot reproduce its encoding."""
    proto = ModelProto.FromString(model)
    piece_types = ModelProto.SentencePiece
    if proto.trainer_spec.model_type not in (TrainerSpec.BPE, TrainerSpec.UNIGRAM):
        raise ValueError("only BPE and unigram models are supported")
    if (
        not proto.trainer_spec.byte_fallback
        or proto.trainer_spec.treat_whitespace_as_suffix
    ):
        raise ValueError(
            "the model must have byte fallback and mark spaces at the start of words"
        )
    if any(
        piece.type in (piece_types.USER_DEFINED, piece_types.UNUSED)
        for piece in proto.pieces
    ):
        raise ValueError("user-defined and unused pieces are not supported")
    texts = _piece_texts(proto)
    if not set(texts).issuperset("".join(texts)):
        raise ValueError("every character of a piece must be a piece")
    return proto


def _piece_texts(proto: ModelProto) -> list[str]:
    """Return the text that each id matches, or an empty string for control, unknown and byte pieces."""
    return [
        piece.piece.replace(SPACE_MARK, " ") if piece.type == piece.NORMAL else ""
        for piece in proto.pieces
    ]
