"""Language identification using error-correcting output codes (ECOC).

Each language has a codeword. One logistic classifier over hashed byte n-grams predicts each bit,
and a text is assigned the language with the nearest codeword under loss-weighted decoding
(Escalera, Pujol and Radeva, "On the Decoding Process in Ternary Error-Correcting Output Codes",
2010).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskledger.llm.batches import broadcast_object, apply_arrow_udf
from deskledger.llm.frames import sanitize_text, with_struct_fields
from deskledger.llm.words import ALPHABETIC, normalize_text

UNDETERMINED = "und"
MAX_LANGUAGES = 256
FEATURE_BITS = 17
MAX_NGRAM_LENGTH = 4

# Training segment length in bytes. Margins of longer texts are scaled down to this length, so
# short or mixed-language texts have small margins and are flagged as ambiguous.
STRETCH_BYTES = 48
_SEGMENTS_PER_STEP = 512
_TRAINING_STEPS = 400
_LEARNING_RATE = 0.05


def build_codewords(n_languages: int) -> np.ndarray:
    """Build one +1/-1 codeword per language, with any two differing in over half of their bits.

    The rows come from a Hadamard code. For up to six languages, every binary split has a bit.
    """
    rank = max(min(n_languages - 1, 5), max(n_languages - 1, 0).bit_length())
    messages = np.array(
        sorted(range(1 << rank), key=int.bit_count)[:n_languages], np.int64
    )
    return np.where(
        np.bitwise_count(messages[:, None] & np.arange(1, 1 << rank)) % 2, 1, -1
    )


def _normalize_text(text: str) -> bytes:
    return b" " * (MAX_NGRAM_LENGTH - 2) + normalize_text(text.lower(), ALPHABETIC)


def _extract_ngram_features(data: np.ndarray) -> list[np.ndarray]:
    """Hash the n-grams ending at each byte, returning one array per n-gram length from 2 up.

    The first ``MAX_NGRAM_LENGTH - 1`` bytes of each row are only used as context.
    """
    data = data.astype(np.uint32)
    ngrams = data[..., MAX_NGRAM_LENGTH - 1 :]
    features = []
    for lag in range(1, MAX_NGRAM_LENGTH):
        ngrams = ngrams << 8 | data[..., MAX_NGRAM_LENGTH - 1 - lag : -lag]
        features.append(
            (ngrams * np.uint32(0x9E3779B1) >> 32 - FEATURE_BITS).astype(np.intp)
        )
    return features


@dataclass(frozen=True)
class LanguageModel:
    """ECOC model with one row of ``weights`` per bit and ``accuracy`` per language and bit."""

    languages: tuple[str, ...]
    weights: np.ndarray
    accuracy: np.ndarray

    def margins(self, texts: list[str]) -> np.ndarray:
        """Return each classifier's log-odds for each text."""
        normalized = [_normalize_text(text) for text in texts]
        lengths = np.array([len(text) for text in normalized])
        starts = np.cumsum(lengths) - lengths
        ngram_counts = lengths - (MAX_NGRAM_LENGTH - 1)
        bounds = np.column_stack([starts, starts + ngram_counts]).ravel()
        features = _extract_ngram_features(
            np.frombuffer(b"".join([*normalized, b" " * MAX_NGRAM_LENGTH]), np.uint8)
        )
        sums = np.zeros((len(texts), len(self.weights)))
        for bit, weights in enumerate(self.weights):
            byte_scores = sum(weights.take(feature) for feature in features)
            sums[:, bit] = np.add.reduceat(byte_scores, bounds, dtype=np.float64)[::2]
        return sums * (STRETCH_BYTES / np.maximum(ngram_counts, STRETCH_BYTES))[:, None]

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Compute language probabilities from the weighted logistic loss against each codeword."""
        codewords = build_codewords(len(self.languages))
        loss_weights = (
            self.accuracy
            * codewords.shape[1]
            / self.accuracy.sum(axis=1, keepdims=True).clip(1e-9)
        )
        loss = np.logaddexp(0, -margins) @ (loss_weights * (codewords > 0)).T
        loss += np.logaddexp(0, margins) @ (loss_weights * (codewords < 0)).T
        odds = np.exp(loss.min(axis=1, keepdims=True) - loss)
        return odds / odds.sum(axis=1, keepdims=True)


def _fit_bit_classifier(
    corpora: list[bytes], signs: np.ndarray, seed: list[int]
) -> tuple[np.ndarray, ...]:
    """Train one bit's classifier with AdaGrad, sampling languages uniformly.

    Returns the weights and the per-language accuracy.
    """
    rng = np.random.default_rng(seed)
    width = STRETCH_BYTES + MAX_NGRAM_LENGTH - 1
    corpora = [corpus * (width // len(corpus) + 1) for corpus in corpora]
    data = np.frombuffer(b"".join(corpora), np.uint8)
    bounds = np.cumsum([0, *map(len, corpora)])

    def sample_segment_features(languages: np.ndarray) -> np.ndarray:
        starts = rng.integers(
            bounds[languages], bounds[languages + 1] - width, endpoint=True
        )
        return np.hstack(
            _extract_ngram_features(data[starts[:, None] + np.arange(width)])
        )

    weights, grad_sq_sum = np.zeros(1 << FEATURE_BITS), np.full(1 << FEATURE_BITS, 1e-2)
    for _ in range(_TRAINING_STEPS):
        languages = rng.integers(len(signs), size=_SEGMENTS_PER_STEP)
        features = sample_segment_features(languages)
        errors = (np.tanh(weights[features].sum(axis=1) / 2) - signs[languages]) / 2
        gradient = np.bincount(
            features.ravel(), errors.repeat(features.shape[1]), len(weights)
        )
        grad_sq_sum += gradient**2
        weights -= _LEARNING_RATE * gradient / np.sqrt(grad_sq_sum)
    accuracy = [
        np.mean(
            sign
            * weights[
                sample_segment_features(np.full(_SEGMENTS_PER_STEP, language))
            ].sum(axis=1)
            > 0
        )
        for language, sign in enumerate(signs)
    ]
    return weights.astype(np.float32), np.array(accuracy)


def has_letter() -> Column:
    return sanitize_text().rlike("\\p{L}")


def _sample_training_data(
    labelled: DataFrame, language_counts: dict[str, int], max_rows: int
) -> DataFrame:
    """Sample the distinct texts with the lowest hashes, splitting ``max_rows`` evenly by language."""
    quota = max(max_rows // len(language_counts), 1)
    sample_key = F.pmod(F.xxhash64("text"), F.lit(1 << 52)) / (1 << 52)
    # Downsample first to avoid sorting every row of a large language in a single task.
    sample_fractions = F.map_from_arrays(
        F.lit(list(language_counts)),
        F.lit([(2 * quota + 50) / count for count in language_counts.values()]),
    )
    downsampled = labelled.filter(
        sample_key < sample_fractions[F.col("lang")]
    ).distinct()
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(sample_key, "text"))
    return downsampled.withColumn("rank", rank).filter(F.col("rank") <= quota)


def fit_languages(
    docs: DataFrame, max_rows: int = 4000, seed: int = 0
) -> LanguageModel:
    """Train a model to predict ``lang`` from ``text``, using one task per bit classifier.

    Training uses a stratified sample of at most ``max_rows`` distinct texts, split evenly across
    languages with at least one text each. The sample and the model are independent of row order
    and partitioning. Rows with a null ``lang`` or no letters are dropped; if none remain, the
    model has no languages. Raises ``ValueError`` if there are more than ``MAX_LANGUAGES`` labels.
    """
    labelled = docs.filter(F.col("lang").isNotNull() & has_letter())
    labelled = labelled.select("lang", sanitize_text().alias("text"))
    counts_df = labelled.groupBy("lang").agg(F.approx_count_distinct("text"))
    language_counts = dict(counts_df.orderBy("lang").limit(MAX_LANGUAGES + 1).collect())
    if len(language_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} distinct values")
    languages = tuple(language_counts)
    codewords = build_codewords(len(language_counts))
    if len(languages) < 2:
        return LanguageModel(languages, np.zeros((0, 0)), np.zeros(codewords.shape))

    def fit(rows: pa.Table) -> pa.Table:
        bit = rows["bit"][0].as_py()
        corpora = {language: bytearray() for language in languages}
        for row in rows.sort_by("rank").to_pylist():
            corpora[row["lang"]] += _normalize_text(row["text"])
        weights, accuracy = _fit_bit_classifier(
            list(corpora.values()), codewords[:, bit], [seed, bit]
        )
        return pa.table({"bit": [bit], "weights": [weights], "accuracy": [accuracy]})

    n_bits = codewords.shape[1]
    fitted = (
        _sample_training_data(labelled, language_counts, max_rows)
        .withColumn("bit", F.explode(F.sequence(F.lit(0), F.lit(n_bits - 1))))
        .repartition(2 * n_bits, "bit")
        .groupBy("bit")
        .applyInArrow(fit, "bit long, weights array<float>, accuracy array<double>")
        .toArrow()
        .sort_by("bit")
    )
    weights, accuracy = (
        np.stack(fitted[name].to_numpy()) for name in ("weights", "accuracy")
    )
    return LanguageModel(languages, weights, accuracy.T)


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_lead: float = 0.2
) -> DataFrame:
    """Add ``lang_pred``, its probability ``score``, and ``is_ambiguous``, using only ``text``.

    A prediction is ambiguous when the top two probabilities differ by less than ``min_lead``.
    Ties are broken alphabetically. Texts that are null or have no letters are labelled ``und``
    with score 0 and flagged as ambiguous, as are all texts if the model has no languages.
    Rows are scored independently and without truncation. Only the model is broadcast, at 0.5 MB
    per codeword bit.
    """
    broadcast_model = broadcast_object(docs.sparkSession, model)

    def predict(column: pa.Array) -> list[tuple[str, float, bool]]:
        texts = column.to_pylist()
        local_model = broadcast_model.value
        predictions = [(UNDETERMINED, 0.0, True)] * len(texts)
        indexes = [index for index, text in enumerate(texts) if text]
        if indexes and local_model.languages:
            probabilities = local_model.decode(
                local_model.margins([texts[index] for index in indexes])
            ).round(9)
            top_two = np.sort(np.pad(probabilities, ((0, 0), (1, 0))))[:, -2:].tolist()
            class_ids = probabilities.argmax(axis=1)
            for index, class_id, (second_score, score) in zip(
                indexes, class_ids, top_two, strict=True
            ):
                predictions[index] = (
                    local_model.languages[class_id],
                    score,
                    score - second_score < min_lead,
                )
        return predictions

    schema = "lang_pred string, score double, is_ambiguous boolean"
    return with_struct_fields(
        docs, apply_arrow_udf(predict, schema, F.when(has_letter(), sanitize_text()))
    )
