"""Language identification by logistic regression on the TF-IDF of hashed character n-grams."""

import io
from dataclasses import asdict, dataclass, replace
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    broadcast,
    coalesce,
    col,
    lit,
    row_number,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from shopstream.filesystem import FileSystem
from shopstream.llm.ftrl import Ftrl, fit_temperature, softmax
from shopstream.llm.tasks import as_text, map_slices, quoted, with_computed_columns
from shopstream.llm.words import to_utf8_bytes
from shopstream.scratch import materialize

UNDETERMINED = "und"
LONGEST_GRAM = 3
MAX_LANGUAGES = 4_096

# The model is broadcast, so with many languages the features are hashed into fewer bits to limit its size.
_FEATURE_BITS = 18
_WEIGHT_BITS = 24

_CALIBRATION_FOLDS = 5
_CHARACTERS_AT_ONCE = 1 << 21
_HASH_FACTOR = np.uint32(0x9E3779B1)
_LETTERS_ONLY = bytes(
    code if code > 127 or chr(code).isalpha() else ord(" ") for code in range(256)
)

_FREQUENCIES = pa.schema({"feature": pa.int64(), "documents": pa.int64()})
_VECTORS = pa.schema(
    {"features": pa.list_(pa.int32()), "values": pa.list_(pa.float32())}
)
_PREDICTIONS = pa.schema({"lang_pred": pa.string(), "score": pa.float64()})


class _SparseMatrix(NamedTuple):
    """A sparse text-by-feature matrix in coordinate (COO) format, sorted by row and feature."""

    rows: np.ndarray
    features: np.ndarray
    values: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    """A linear language classifier. `weights` has shape (languages, features) and `idf` has one entry per feature."""

    languages: tuple[str, ...]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def logits(self, texts: pa.Array) -> np.ndarray:
        """Return temperature-scaled logits with one row per text and one column per language."""
        rows, features, values = _tf_idf(texts, self.idf)
        raw_logits = [
            np.bincount(rows, weights[features] * values, len(texts))
            for weights in self.weights
        ]
        return np.stack(raw_logits, axis=1) / self.temperature

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new file so that it can be reused on later crawls."""
        buffer = io.BytesIO()
        np.savez_compressed(buffer, **asdict(self))
        FileSystem(spark, path).publish_bytes(path, buffer.getvalue())

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by `save`."""
        arrays = np.load(io.BytesIO(FileSystem(spark, path).read_bytes(path)))
        return cls(
            tuple(arrays["languages"].tolist()),
            arrays["idf"],
            arrays["weights"],
            float(arrays["temperature"]),
        )


def train_language_model(
    documents: DataFrame, max_examples: int = 12_000, optimizer: Ftrl | None = None
) -> LanguageModel:
    """Train a language classifier on the rows with a non-null `lang` and at least one letter in `text`.

    Document frequencies are computed over all such rows. The classifier uses at most `max_examples` distinct,
    untruncated texts, split evenly across languages and sampled by hash; a fifth are held out for calibration.
    If no rows qualify, the returned model has no languages.
    """
    labelled = documents.select(as_text(), as_text("lang")).filter(
        col("lang").isNotNull() & _has_letter()
    )
    lang_counts = dict(
        labelled.groupBy("lang")
        .count()
        .orderBy("lang")
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(lang_counts) > min(MAX_LANGUAGES, max_examples):
        raise ValueError(
            f"lang has more than {min(MAX_LANGUAGES, max_examples)} values"
        )
    if not lang_counts:
        return LanguageModel((), np.ones(1, np.float32), np.zeros((0, 1), np.float32))

    hash_bits = min(_FEATURE_BITS, _WEIGHT_BITS - (len(lang_counts) - 1).bit_length())
    idf = _compute_idf(labelled, sum(lang_counts.values()), hash_bits)
    sample = materialize(
        _sample_per_language(labelled, lang_counts, max_examples // len(lang_counts))
    )
    broadcast_idf = documents.sparkSession.sparkContext.broadcast(idf)

    def vectorize(texts: pa.Array) -> list:
        rows, features, values = _tf_idf(texts, broadcast_idf.value)
        offsets = np.searchsorted(rows, np.arange(len(texts) + 1)).astype(np.int32)
        return [
            pa.ListArray.from_arrays(offsets, array)
            for array in (features.astype(np.int32), values)
        ]

    examples = with_computed_columns(
        sample.filter(~col("calibrates")), vectorize, _VECTORS, col("text")
    )
    weights = (optimizer or Ftrl()).fit(
        materialize(examples.drop("text")), len(idf), len(lang_counts)
    )
    uncalibrated = LanguageModel(tuple(lang_counts), idf, weights.T.copy())
    return replace(
        uncalibrated, temperature=_calibrate(uncalibrated, sample.filter("calibrates"))
    )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the most likely language of each document's full `text` as `lang_pred` and its probability as `score`.

    Null texts and texts without letters get `und` and 0, as do all texts if the model has no languages. Ties go to
    the language that sorts first. All rows are returned, including duplicates, and empty input gives empty output.
    Other columns do not affect the prediction and are preserved unless they share a name with an output column.
    No shuffle is needed.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)

    def predict(texts: pa.Array, has_letter: pa.Array) -> list:
        if not broadcast_model.value.languages:
            return [[UNDETERMINED] * len(texts), np.zeros(len(texts))]
        is_valid = has_letter.to_numpy(zero_copy_only=False)
        probabilities = softmax(broadcast_model.value.logits(texts))
        predictions = np.array(broadcast_model.value.languages, object)[
            probabilities.argmax(axis=1)
        ]
        return [
            np.where(is_valid, predictions, UNDETERMINED),
            np.where(is_valid, probabilities.max(axis=1), 0.0),
        ]

    return with_computed_columns(
        documents, predict, _PREDICTIONS, as_text(), _has_letter()
    )


def filter_by_language_confidence(
    documents: DataFrame, model: LanguageModel, min_confidence: float = 0.25
) -> DataFrame:
    """Return the documents, unchanged, that are likely to be in one of the model's languages.

    The score must be at least `min_confidence` of the way from chance level to 1, which excludes text in unknown
    scripts. Texts without letters are always dropped. If the model has no languages, all other texts are kept.
    """
    docs_with_letters = documents.filter(_has_letter())
    if not model.languages:
        return docs_with_letters
    chance_level = 1 / len(model.languages)
    scored = identify_languages(
        docs_with_letters.select(
            struct(*map(quoted, documents.columns)).alias("row"), "text"
        ),
        model,
    )
    return scored.filter(
        col("score") >= chance_level + min_confidence * (1 - chance_level)
    ).select("row.*")


def _has_letter() -> Column:
    return coalesce(as_text().rlike(r"\p{L}"), lit(False))


def _sample_per_language(
    labelled: DataFrame, lang_counts: dict[str, int], sample_size: int
) -> DataFrame:
    """Take the `sample_size` distinct texts with the lowest `draw` per language, presampling about twice as many."""
    label = array_position(lit(list(lang_counts)), col("lang")).cast("int") - 1
    text_hash = shiftrightunsigned(xxhash64("text"), 1)
    sample_rate = lit([2 * sample_size / count for count in lang_counts.values()])[
        col("label")
    ]
    candidates = labelled.select(
        "text", label.alias("label"), text_hash.alias("draw")
    ).filter(col("draw") <= sample_rate * 2.0**63)
    rank = row_number().over(Window.partitionBy("label").orderBy("draw"))
    sampled_keys = (
        candidates.select("label", "draw")
        .distinct()
        .withColumn("rank", rank)
        .filter(col("rank") <= sample_size)
    )
    flagged_keys = sampled_keys.select(
        "label", "draw", (col("rank") % _CALIBRATION_FOLDS == 0).alias("calibrates")
    )
    return candidates.dropDuplicates(["label", "draw"]).join(
        broadcast(flagged_keys), ["label", "draw"]
    )


def _compute_idf(labelled: DataFrame, n_documents: int, hash_bits: int) -> np.ndarray:
    def count_doc_frequencies(texts: pa.Array) -> list:
        doc_counts = np.bincount(_count_ngrams(texts, hash_bits).features)
        return [np.flatnonzero(doc_counts), doc_counts[doc_counts > 0]]

    partial_counts = map_slices(
        labelled.select("text"), count_doc_frequencies, _FREQUENCIES
    )
    counts = (
        partial_counts.groupBy("feature")
        .agg(F.sum("documents").alias("documents"))
        .toArrow()
    )
    doc_frequencies = np.zeros(1 << hash_bits)
    doc_frequencies[counts["feature"].to_numpy()] = counts["documents"].to_numpy()
    return (1 + np.log((1 + n_documents) / (1 + doc_frequencies))).astype(np.float32)


def _calibrate(model: LanguageModel, held_out: DataFrame) -> float:
    broadcast_model = held_out.sparkSession.sparkContext.broadcast(model)

    def compute_logits(texts: pa.Array, labels: pa.Array) -> list:
        return [labels, broadcast_model.value.logits(texts).tolist()]

    schema = pa.schema({"label": pa.int32(), "logits": pa.list_(pa.float64())})
    scored = map_slices(
        held_out.select("text", "label"), compute_logits, schema
    ).toArrow()
    logits = np.array(scored["logits"].to_pylist()).reshape(-1, len(model.languages))
    return fit_temperature(logits, scored["label"].to_numpy())


def _tf_idf(texts: pa.Array, idf: np.ndarray) -> _SparseMatrix:
    """Compute L2-normalised TF-IDF vectors with sublinear (log-scaled) term frequencies."""
    rows, features, counts = _count_ngrams(texts, len(idf).bit_length() - 1)
    values = (1 + np.log(counts, dtype=np.float32)) * idf[features]
    norms = np.sqrt(np.bincount(rows, values**2)).astype(np.float32)
    return _SparseMatrix(rows, features, values / norms[rows])


def _count_ngrams(texts: pa.Array, hash_bits: int) -> _SparseMatrix:
    """Count hashed character n-grams after lowercasing and collapsing each run of non-letter ASCII to one space."""
    cleaned = (
        b" ".join(text.translate(_LETTERS_ONLY).split())
        for text in to_utf8_bytes(texts)
    )
    padded = [f" {text.decode(errors='replace').lower()} " for text in cleaned]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    row_prefixes = np.repeat(
        np.arange(len(padded), dtype=np.uint32) << hash_bits,
        [len(text) for text in padded],
    )

    def count_chunk(start: int) -> tuple[np.ndarray, np.ndarray]:
        hashes = np.zeros(min(_CHARACTERS_AT_ONCE, len(code_points) - start), np.uint32)
        keys = []
        for offset in range(LONGEST_GRAM):
            ends = slice(start + offset, start + offset + _CHARACTERS_AT_ONCE)
            size = len(code_points[ends])
            hashes = (
                hashes[:size] ^ hashes[:size] >> 15 ^ code_points[ends]
            ) * _HASH_FACTOR
            keys.append(
                (row_prefixes[ends] | hashes >> 32 - hash_bits)[
                    row_prefixes[ends] == row_prefixes[start : start + size]
                ]
            )
        return np.unique(np.concatenate(keys), return_counts=True)

    keys, counts = count_chunk(0)
    for start in range(_CHARACTERS_AT_ONCE, len(code_points), _CHARACTERS_AT_ONCE):
        chunk_keys, chunk_counts = count_chunk(start)
        keys, key_idx = np.unique(
            np.concatenate([keys, chunk_keys]), return_inverse=True
        )
        counts = np.bincount(key_idx, np.concatenate([counts, chunk_counts]))
    keys = keys.astype(np.int64)
    return _SparseMatrix(keys >> hash_bits, keys & (1 << hash_bits) - 1, counts)
