"""Score documents by cross-entropy difference (Moore and Lewis 2010).

Two n-gram models are trained: a target model on the target documents and a background model on the whole corpus.
They share the same vocabulary, order and smoothing, and the background counts are scaled to the target's size.
The vocabulary and n-gram tables grow with the corpus, so they stay distributed. The most frequent words are
broadcast and mapped to short ids that are cheap to shuffle. The remaining rare words are identified by hash.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from shopstream.llm.arrays import (
    lengths_to_offsets,
    find_in_sorted,
    run_start_mask,
    mix64,
)
from shopstream.llm.bundles import Bundles, BatchConverter
from shopstream.llm.pooling import MESSAGE_SCHEMA, KeyedAggregator, sums
from shopstream.llm.tasks import as_text, map_slices, iter_slices
from shopstream.llm.words import PUNCTUATION, TokenizedTexts, to_utf8_bytes, split_words
from shopstream.operators.joins import lookup_join
from shopstream.scratch import materialize

# Three short ids pack into a positive integer. An n-gram with a rare word is keyed by a negative hash instead.
_ID_BITS = 21
_ID_BYTES = 3
_SIGN_BIT = np.int64(-1 << 63)
MAX_ORDER = 3

_BOUNDARY, _UNKNOWN, _FIRST_WORD = 1, 2, 3
_SHORT_IDS = (1 << _ID_BITS) - _FIRST_WORD
_BUNDLE_TOKENS = 1 << 19

_WORD_COUNTS = pa.schema({"word": pa.int64(), "occurrences": pa.int64()})
_ENCODED = pa.schema(
    {"doc_id": pa.int64(), "tokens": pa.binary(), "unlisted": pa.list_(pa.int64())}
)
_BUNDLE_WORDS = pa.schema({"bundle": pa.int64(), "word": pa.int64()})
_SCORES = pa.schema(
    {
        "doc_id": pa.int64(),
        "in_target": pa.bool_(),
        "n_tokens": pa.int64(),
        "target_loss": pa.float64(),
        "background_loss": pa.float64(),
    }
)


def cross_entropy_difference(
    documents: DataFrame,
    target: DataFrame,
    order: int = 3,
    min_word_share: float = 0.0,
    prior_weight: float = 500.0,
) -> DataFrame:
    """Score each row of `documents` (`doc_id`, `text`) by similarity to the documents whose `doc_id` is in `target`.

    Returns `doc_id`, `in_target`, `n_tokens`, `target_loss` and `background_loss` in bits per token, and their
    difference `score`. Lower scores are closer to the target. To target external text, add it to `documents`.

    Tokens are words (ASCII-lowercased), runs of punctuation, and an end-of-document marker. The vocabulary has no
    size limit and includes every word that occurs at least twice; all others map to a single unknown token. Set
    `min_word_share` to also require a minimum relative frequency. Unigrams use add-one smoothing, and each higher
    order uses the next lower order as a prior worth `prior_weight` tokens. Scoring is leave-one-out: a document's
    own counts are excluded from the models that score it.

    Null and blank texts have no tokens and null losses. Duplicate rows are each counted and scored, duplicate
    target ids count once, and a null id is never in the target. If the target is empty, all scores are 0. Other
    columns are ignored, texts are never truncated, and empty input gives empty output.
    """
    if not 1 <= order <= MAX_ORDER or min_word_share < 0 or prior_weight <= 0:
        raise ValueError(
            f"need order 1 to {MAX_ORDER}, min_word_share from 0 and prior_weight above 0"
        )
    texts = documents.select(as_text(), col("doc_id").cast("long"))
    vocabulary = _Vocabulary(texts, min_word_share)
    bundles = Bundles.of(
        texts, "tokens", _BUNDLE_TOKENS * _ID_BYTES, _make_encoder(vocabulary.frequent)
    )
    flagged_docs = _flag_target_documents(bundles, target, like=texts)
    target_docs = flagged_docs.filter("in_target").select("bundle", "doc_id")
    messages = target_docs.unionByName(
        _find_rare_words(bundles, vocabulary.rare), allowMissingColumns=True
    )

    tokens, doc_counts = _count_tokens_and_documents(flagged_docs)
    aggregator = KeyedAggregator.sized(
        documents.sparkSession, sums, width=2, entries=order * int(tokens[1])
    )
    models = _ModelStats(
        order, prior_weight, vocabulary.size, tokens, doc_counts, aggregator
    )
    counts = aggregator.answers(bundles.meet(messages, models.count, MESSAGE_SCHEMA))
    scored = bundles.meet(
        counts.unionByName(messages, allowMissingColumns=True), models.score, _SCORES
    )
    return scored.withColumn("score", col("target_loss") - col("background_loss"))


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    return split_words(to_utf8_bytes(texts), marks=PUNCTUATION, lower=True)


class _Vocabulary:
    """A vocabulary split into `frequent` words, which get short ids, and `rare` words. `size` counts token types."""

    def __init__(self, texts: DataFrame, min_word_share: float):
        def count_words(text_batch: pa.Array) -> list:
            words = _tokenize(text_batch)
            return [words.distinct_hashes, np.bincount(words.codes)]

        partial_counts = map_slices(texts.select("text"), count_words, _WORD_COUNTS)
        counts = materialize(
            partial_counts.groupBy("word").agg(
                F.sum("occurrences").alias("occurrences")
            )
        )
        # Safe to collect: a corpus of n words has fewer than sqrt(2n) distinct counts.
        histogram = (
            counts.groupBy("occurrences")
            .count()
            .toArrow()
            .sort_by([("occurrences", "descending")])
        )
        occurrences, n_words = (column.to_numpy() for column in histogram.columns)
        min_count = max(2, min_word_share * int(occurrences @ n_words))
        is_rare = col("occurrences") <= int(
            occurrences[np.cumsum(n_words) > _SHORT_IDS].max(initial=0)
        )
        known_words = counts.filter(col("occurrences") >= min_count)
        self.frequent = known_words.filter(~is_rare)
        self.rare = known_words.filter(is_rare)
        self.size = int(n_words[occurrences >= min_count].sum()) + _FIRST_WORD - 1


def _make_encoder(frequent_words: DataFrame) -> BatchConverter:
    """Return a batch converter that encodes texts as short ids, with the id bytes grouped by significance.

    A word without a short id is encoded as unknown, and its hash is appended to the document's `unlisted` column.
    """
    by_frequency = (
        frequent_words.toArrow()
        .sort_by([("occurrences", "descending"), ("word", "ascending")])["word"]
        .to_numpy()
    )
    ranks = np.argsort(by_frequency)
    lookup = by_frequency[ranks], np.append(ranks + _FIRST_WORD, _UNKNOWN).astype("<u4")
    broadcast_lookup = frequent_words.sparkSession.sparkContext.broadcast(lookup)

    def encode_texts(texts: pa.Array) -> Iterator[tuple[bytes, np.ndarray]]:
        hashes, ids = broadcast_lookup.value
        words = _tokenize(texts)
        tokens = ids[find_in_sorted(hashes, words.distinct_hashes)][words.codes]
        id_bytes = np.split(
            tokens.view(np.uint8).reshape(-1, 4)[:, :_ID_BYTES], words.bounds[1:-1]
        )
        unknown_idx = np.flatnonzero(tokens == _UNKNOWN)
        unlisted = np.split(
            words.distinct_hashes[words.codes[unknown_idx]],
            unknown_idx.searchsorted(words.bounds[1:-1]),
        )
        return zip(
            (doc_bytes.T.tobytes() for doc_bytes in id_bytes), unlisted, strict=True
        )

    def encode_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = [
            row
            for row_slice in iter_slices(batch["text"])
            for row in encode_texts(batch["text"][row_slice])
        ]
        return pa.record_batch(
            [batch["doc_id"], [row[0] for row in rows], [row[1] for row in rows]],
            schema=_ENCODED,
        )

    return encode_batch


def _find_rare_words(bundles: Bundles, rare_words: DataFrame) -> DataFrame:
    """Return a (`bundle`, `word`) row for each word in a bundle that is in the vocabulary but has no short id."""

    def get_unlisted_words(bundle: int, rows: pa.Table) -> list:
        words = pc.unique(pc.list_flatten(rows["unlisted"]))
        return [np.full(len(words), bundle), words]

    return materialize(
        bundles.map(get_unlisted_words, _BUNDLE_WORDS).join(
            rare_words, "word", "left_semi"
        )
    )


def _flag_target_documents(
    bundles: Bundles, target: DataFrame, like: DataFrame
) -> DataFrame:
    """Return each document's `bundle`, `doc_id`, `length` and `in_target` flag without shuffling its tokens."""

    def get_doc_lengths(bundle: int, rows: pa.Table) -> list:
        return [
            np.full(len(rows), bundle),
            rows["doc_id"].combine_chunks(),
            _BundleTokens.lengths_in(rows),
        ]

    doc_lengths = bundles.map(
        get_doc_lengths,
        pa.schema(dict.fromkeys(("bundle", "doc_id", "length"), pa.int64())),
    )
    target_ids = target.select(
        col("doc_id").cast("long"), lit(True).alias("in_target")
    ).distinct()
    return materialize(lookup_join(doc_lengths, target_ids, "doc_id", "left", like))


def _count_tokens_and_documents(
    flagged_docs: DataFrame,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the token counts and non-empty document counts, each as a (target, background) pair."""
    lengths = when(col("in_target"), col("length")), col("length")
    totals = np.array(
        flagged_docs.filter("length > 0")
        .agg(*map(F.sum, lengths), *map(F.count, lengths))
        .fillna(0)
        .first()
    )
    return totals[:2], totals[2:]


class _BundleTokens:
    """The concatenated tokens of a bundle's documents, with a boundary token ending each document.

    `messages` lists the bundle's target documents and rare words. A rare word's id is its hash with the sign bit set.
    """

    def __init__(self, rows: pa.Table, messages: pa.Table):
        self.lengths = self.lengths_in(rows)
        self.owners = np.repeat(np.arange(len(rows), dtype=np.int32), self.lengths)
        self.is_member = pc.is_in(
            rows["doc_id"], messages["doc_id"].combine_chunks(), skip_nulls=True
        ).to_numpy()
        self.in_target = self.is_member[self.owners]
        self.firsts = lengths_to_offsets(self.lengths)[:-1][self.lengths > 0]
        self.ids = np.full(len(self.owners), _BOUNDARY, "<i8")
        id_bytes = self.ids.view(np.uint8).reshape(-1, 8)
        for start, packed in zip(
            self.firsts, filter(None, rows["tokens"].to_pylist()), strict=True
        ):
            doc_bytes = np.frombuffer(packed, np.uint8).reshape(_ID_BYTES, -1).T
            id_bytes[start : start + len(doc_bytes), :_ID_BYTES] = doc_bytes
        unlisted = pc.list_flatten(rows["unlisted"])
        is_rare = pc.is_in(unlisted, messages["word"].combine_chunks()).to_numpy()
        self.ids[self.ids == _UNKNOWN] = np.where(
            is_rare, unlisted.to_numpy() | _SIGN_BIT, _UNKNOWN
        )

    @staticmethod
    def lengths_in(rows: pa.Table) -> np.ndarray:
        n_words = (
            pc.binary_length(rows["tokens"]).to_numpy().astype(np.int64) // _ID_BYTES
        )
        return n_words + (n_words > 0)

    def before(self, values: np.ndarray, fill_value: np.ndarray | int) -> np.ndarray:
        """Lag `values` by one token, using `fill_value` at the start of each document."""
        shifted = np.roll(values, 1, axis=-1)
        shifted[..., self.firsts] = fill_value
        return shifted

    def grams(self, order: int) -> list[np.ndarray]:
        """Return one array per order with the key of the n-gram ending at each token."""
        ngrams, lagged_ids = [self.ids], self.ids
        for lag in range(1, order):
            lagged_ids = self.before(lagged_ids, _BOUNDARY)
            keys = ngrams[-1] | lagged_ids << _ID_BITS * lag
            rare_idx = np.flatnonzero((ngrams[-1] | lagged_ids) < 0)
            hashes = mix64(
                mix64(ngrams[-1][rare_idx]) + lagged_ids[rare_idx].view(np.uint64)
            )
            keys[rare_idx] = hashes.view(np.int64) | _SIGN_BIT
            ngrams.append(keys)
        return ngrams


@dataclass(frozen=True)
class _ModelStats:
    """Model parameters and totals shared by all tasks. Arrays have one target row and one background row."""

    order: int
    prior_weight: float
    vocabulary_size: int
    tokens: np.ndarray
    documents: np.ndarray
    counts: KeyedAggregator

    def count(self, bundle: int, rows: pa.Table, messages: pa.Table) -> list:
        tokens = _BundleTokens(rows, messages)
        ngrams = np.stack(tokens.grams(self.order))
        keys, background_counts = np.unique(ngrams, return_counts=True)
        target_keys, target_counts = np.unique(
            ngrams[:, tokens.in_target], return_counts=True
        )
        aligned_target_counts = np.zeros_like(background_counts)
        aligned_target_counts[np.searchsorted(keys, target_keys)] = target_counts
        return self.counts.parcels(
            bundle, keys, aligned_target_counts, background_counts
        )

    def score(self, _: int, rows: pa.Table, messages: pa.Table) -> list:
        tokens = _BundleTokens(rows, messages)
        losses = -np.log2(
            self._probabilities(tokens, messages.filter(messages["entries"].is_valid()))
        )
        means = (
            np.bincount(tokens.owners, loss, len(rows)) / tokens.lengths.clip(min=1)
            for loss in losses
        )
        loss_columns = [pa.array(mean, mask=tokens.lengths == 0) for mean in means]
        return [rows["doc_id"], tokens.is_member, tokens.lengths, *loss_columns]

    def _probabilities(
        self, tokens: _BundleTokens, count_messages: pa.Table
    ) -> np.ndarray:
        ngrams_by_order = tokens.grams(self.order)
        keys = np.sort(np.concatenate(ngrams_by_order))
        keys = keys[run_start_mask(keys)]
        counts = self.counts.read(count_messages, keys)

        scale = np.array([[1.0], [self.tokens[0] / max(self.tokens[1], 1)]])
        in_model = np.stack([tokens.in_target, np.ones_like(tokens.in_target)])
        context_counts = scale * (
            self.tokens[:, None] - in_model * tokens.lengths[tokens.owners]
        )
        doc_start_counts = scale * (
            self.documents[:, None] - in_model[:, tokens.firsts]
        )
        probability = 1 / self.vocabulary_size
        weight = self.vocabulary_size
        for ngrams in ngrams_by_order:
            key_idx, counts_in_doc = _get_ngram_indices_and_counts(
                ngrams, tokens.owners, keys
            )
            ngram_counts = scale * (counts[:, key_idx] - in_model * counts_in_doc)
            probability = (ngram_counts + weight * probability) / (
                context_counts + weight
            )
            context_counts = tokens.before(ngram_counts, doc_start_counts)
            weight = self.prior_weight
        return probability


def _get_ngram_indices_and_counts(
    ngrams: np.ndarray, doc_idx: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each n-gram's index in the sorted `keys` and its count within its own document."""
    unique_ngrams, ranks = np.unique(ngrams, return_inverse=True)
    _, pair_idx, pair_counts = np.unique(
        ranks << 32 | doc_idx, return_inverse=True, return_counts=True
    )
    return keys.searchsorted(unique_ngrams)[ranks], pair_counts[pair_idx]
