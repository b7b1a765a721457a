"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter maps to a fixed random vector of +1 and -1. A trigram is encoded by binding its letter
vectors: each is rotated by its position, and the three are multiplied. A profile bundles (sums) trigram
vectors, and a document is assigned the language whose prototype has the highest cosine similarity to its
profile. Trigrams are weighted by the square root of their count, so a repeated word cannot dominate.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import shake_128

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerhound.llm.columns import with_struct_fields, sanitize_text

UNDETERMINED = "und"
DIMENSIONS = 2048
# Unrelated profiles have a cosine similarity of about 1 / sqrt(DIMENSIONS); this is over three times that.
MIN_SCORE = 0.075
# Caps the prototype matrix, which is sent to every task, at 8 MB with the default dimensions.
MAX_LANGUAGES = 1_000

_NGRAM_SIZE = 3
_LETTER_BITS = 21
_BUNDLING_BATCH_SIZE = 128
# Only distinct trigrams are bundled, so a fixed number of tasks (and partial profiles) suits any corpus size.
_BUNDLING_TASKS = 16
_COUNTING_BATCH_SIZE = 2_000_000


@dataclass(frozen=True)
class LanguageModel:
    """Sorted language labels and a unit-length prototype vector for each."""

    languages: tuple[str, ...]
    prototypes: np.ndarray

    @classmethod
    def fit(cls, documents: DataFrame, dimensions: int = DIMENSIONS) -> "LanguageModel":
        """Train on the full ``text`` of all rows with a non-null ``lang``, including duplicates."""
        labelled_df = documents.where("lang IS NOT NULL").select(
            "lang", sanitize_text().alias("text")
        )
        counts_df = labelled_df.mapInArrow(
            _count_trigrams, "lang string, trigram long, count long"
        )
        # Integer weights make the result independent of summation order.
        weights_df = counts_df.groupBy("lang", "trigram").agg(
            F.round(16 * F.sqrt(F.sum("count"))).alias("weight")
        )

        def bundle_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            space = LetterSpace(dimensions)
            profile_by_lang = defaultdict(float)
            for batch in batches:
                for lang, group in batch.to_pandas().groupby("lang"):
                    profile_by_lang[lang] += space.bundle(
                        group["trigram"].to_numpy(), group["weight"].to_numpy()
                    )
            for lang, profile in profile_by_lang.items():
                yield pa.record_batch({"lang": [lang], "profile": [profile]})

        partials_df = weights_df.repartition(_BUNDLING_TASKS).mapInArrow(
            bundle_batches, "lang string, profile array<double>"
        )
        zeros = F.array_repeat(F.lit(0.0), dimensions)
        profile_sum = F.aggregate(
            F.collect_list("profile"),
            zeros,
            lambda acc, vec: F.zip_with(acc, vec, lambda x, y: x + y),
        )
        profiles = (
            partials_df.groupBy("lang")
            .agg(profile_sum)
            .orderBy("lang")
            .take(MAX_LANGUAGES + 1)
        )
        if len(profiles) > MAX_LANGUAGES:
            raise ValueError(f"lang has more than {MAX_LANGUAGES} different values.")
        prototypes = np.array([profile for _, profile in profiles]).reshape(
            -1, dimensions
        )
        prototypes /= np.linalg.norm(prototypes, axis=1, keepdims=True)
        return cls(tuple(lang for lang, _ in profiles), prototypes.astype(np.float32))

    def identify(self, documents: DataFrame) -> DataFrame:
        """Classify each full ``text`` independently, adding ``lang_pred`` and a cosine ``score`` in [0, 1].

        Null texts and texts without letters get ``und`` with score 0, as do all texts if the model is
        empty. Ties resolve to the first language in sorted order.
        """

        @F.arrow_udf("lang_pred string, score double")
        def predict_language(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            space = LetterSpace(self.prototypes.shape[1])
            for texts in batches:
                predictions = [self._nearest(space, text.as_py()) for text in texts]
                yield pa.array(
                    predictions,
                    pa.struct({"lang_pred": pa.string(), "score": pa.float64()}),
                )

        return with_struct_fields(documents, predict_language(sanitize_text()))

    def _nearest(self, space: "LetterSpace", text: str) -> tuple[str, float]:
        trigrams, counts = np.unique(extract_trigrams(text), return_counts=True)
        if not (len(trigrams) and self.languages):
            return UNDETERMINED, 0.0
        profile = space.bundle(trigrams, np.sqrt(counts, dtype=np.float32))
        similarities = self.prototypes @ profile / np.linalg.norm(profile)
        return self.languages[similarities.argmax()], float(
            similarities.max().clip(0, 1)
        )


def filter_identified_languages(
    documents: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep rows that match a known language, setting ``lang`` to the prediction. Other columns are unchanged.

    An empty model has no basis for rejecting a text, so every row is kept.
    """
    if not model.languages:
        return documents
    scored_df = model.identify(documents.select(F.struct("*").alias("row"), "text"))
    identified_df = scored_df.where(
        (F.col("score") >= min_score) & (F.col("lang_pred") != UNDETERMINED)
    )
    return identified_df.select(
        F.col("row").withField("lang", F.col("lang_pred")).alias("row")
    ).select("row.*")


def extract_trigrams(text: str) -> np.ndarray:
    """Return lowercase character trigrams packed into integers. Runs of non-letters collapse to one space."""
    characters = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), "<U1")
    is_letter = np.strings.isalpha(characters)
    keep_mask = is_letter | np.concatenate([[True], is_letter[:-1]])
    letters = np.where(is_letter, characters.view("<u4"), ord(" "))[keep_mask].astype(
        np.int64
    )
    return (
        letters[:-2] | letters[1:-1] << _LETTER_BITS | letters[2:] << 2 * _LETTER_BITS
    )


class LetterSpace:
    """Bit-packed letter vectors, generated lazily from code points. A set bit represents -1."""

    def __init__(self, dimensions: int):
        if dimensions % 8:
            raise ValueError("The dimensions must be a multiple of 8.")
        self._row_of = np.full(1 << _LETTER_BITS, -1, np.int32)
        self._rotated = np.empty((_NGRAM_SIZE, 0, dimensions // 8), np.uint8)

    def bundle(self, trigrams: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return the weighted sum of the trigram vectors."""
        rows = self._rows(
            trigrams >> _LETTER_BITS * np.arange(_NGRAM_SIZE)[:, None]
            & (1 << _LETTER_BITS) - 1
        )
        negative_sum = 0
        for start in range(0, len(trigrams), _BUNDLING_BATCH_SIZE):
            batch = slice(start, start + _BUNDLING_BATCH_SIZE)
            first, second, third = (
                vectors.take(indices[batch], axis=0)
                for vectors, indices in zip(self._rotated, rows)
            )
            negative_sum += weights[batch] @ np.unpackbits(
                first ^ second ^ third, axis=1
            ).astype(weights.dtype)
        return weights.sum() - 2 * negative_sum

    def _rows(self, letters: np.ndarray) -> np.ndarray:
        if len(uncached := letters[self._row_of[letters] < 0]):
            uncached, (_, num_cached, num_bytes) = (
                np.unique(uncached),
                self._rotated.shape,
            )
            self._row_of[uncached] = np.arange(num_cached, num_cached + len(uncached))
            random_bytes = b"".join(
                shake_128(chr(letter).encode()).digest(num_bytes) for letter in uncached
            )
            bits = np.unpackbits(
                np.frombuffer(random_bytes, np.uint8).reshape(-1, num_bytes), axis=1
            )
            rotated = [
                np.packbits(np.roll(bits, position, axis=1), axis=1)
                for position in range(_NGRAM_SIZE)
            ]
            self._rotated = np.concatenate([self._rotated, rotated], axis=1)
        return self._row_of[letters]


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial trigram counts per language, flushing periodically to bound memory use."""
    buffers, buffered_size = defaultdict(list), 0

    def flush_counts() -> Iterator[pa.RecordBatch]:
        while buffers:
            lang, chunks = buffers.popitem()
            trigrams, counts = np.unique(np.concatenate(chunks), return_counts=True)
            yield pa.record_batch(
                {
                    "lang": pa.repeat(lang, len(counts)),
                    "trigram": trigrams,
                    "count": counts,
                }
            )

    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
            buffers[lang].append(extract_trigrams(text.as_py()))
            buffered_size += 1 + len(buffers[lang][-1])
            if buffered_size >= _COUNTING_BATCH_SIZE:
                yield from flush_counts()
                buffered_size = 0
    yield from flush_counts()
