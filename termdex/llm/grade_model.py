"""Quality grades of texts by ordinal regression on hashed text features.

The model is a cumulative-link one: a text has one score, the sum of the
weights of its features, and ordered thresholds cut the score's range into
grades.  All grades share the weights, so what is learnt about a bad text
also tells a mediocre one from a good one.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termdex.llm.words import code_words, hash_strings, slices

SLOTS = 1 << 20
# Largest number of rated texts that a fit reads: the model, not the corpus, sets what it needs.
MOST_RATED = 10_000
PUNCTUATION = "".join(chr(c) for c in range(33, 127) if not chr(c).isalnum())


@dataclass
class GradeModel:
    """Weights of the feature slots, and the score at which each higher grade becomes likely."""

    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, scores: np.ndarray) -> np.ndarray:
        """Column ``k``: probability of a grade above ``k``."""
        return 1 / (1 + np.exp(np.clip(self.thresholds - scores[:, None], -50, 50)))


def features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """``(text, slot)`` of every distinct feature of each text.

    Features are the lower-case words without surrounding marks, and the marks
    that surround them.
    """
    coded = code_words(column, lower=False)
    plain = pc.utf8_lower(pc.utf8_trim(coded.words, PUNCTUATION))
    marks = pc.replace_substring_regex(coded.words, r"[\p{L}\p{N}]+", "a")
    n, size = len(coded.words), np.uint64(SLOTS)
    slots = np.concatenate([hash_strings(plain) % size, hash_strings(marks) * np.uint64(3) % size]).astype(np.int64)
    text = np.repeat(np.arange(len(coded.offsets) - 1), coded.counts())
    pairs = np.concatenate([text * SLOTS + slots[coded.codes], text * SLOTS + slots[n + coded.codes]])
    # Sorting text by text is faster than sorting a whole batch.
    pairs = np.unique(pairs)
    return pairs // SLOTS, pairs % SLOTS


def fit_grades(row: np.ndarray, slot: np.ndarray, grades: np.ndarray, penalty: float = 3.0, rounds: int = 300) -> GradeModel:
    """Fit by gradient descent on the cumulative logistic loss.

    ``row`` and ``slot`` list the features of the texts whose ``grades``, from
    0, are given; a grade that never occurs is allowed.  A feature counts by
    how unevenly it is spread over the grades, so that the many words that say
    nothing stay silent, and not at all in fewer than three texts.
    """
    n_grades = max(2, int(grades.max(initial=1)) + 1)
    common = np.bincount(slot, minlength=SLOTS)[slot] >= 3
    row, slot = row[common], slot[common]
    used, column = np.unique(slot, return_inverse=True)
    above = (grades[:, None] > np.arange(n_grades - 1)).astype(float)
    rates = above.mean(axis=0).clip(1e-3, 1 - 1e-3) if len(grades) else np.full(n_grades - 1, 0.5)
    thresholds = -np.log(rates / (1 - rates))
    thresholds = np.maximum.accumulate(thresholds)
    # Mean log odds of a higher grade with the feature, against without it.
    seen = np.bincount(column, minlength=len(used))
    lift = np.zeros(len(used))
    for k in range(n_grades - 1):
        high = np.bincount(column, above[row, k], len(used))
        lift += np.log((high + rates[k]) / (seen - high + 1 - rates[k])) - np.log(rates[k] / (1 - rates[k]))
    scale = np.abs(lift) / (n_grades - 1)
    weights, speed_w, speed_t = np.zeros(len(used)), np.full(len(used), 1e-8), np.full(n_grades - 1, 1e-8)
    for _ in range(rounds if len(grades) else 0):
        score = np.bincount(row, (weights * scale)[column], len(grades))
        error = 1 / (1 + np.exp(np.clip(thresholds - score[:, None], -50, 50))) - above
        slope = np.bincount(column, error.sum(axis=1)[row], len(used)) * scale + penalty * weights
        speed_w += slope**2
        weights -= 0.3 * slope / np.sqrt(speed_w)
        slope = -error.sum(axis=0)
        speed_t += slope**2
        thresholds = np.maximum.accumulate(thresholds - 0.3 * slope / np.sqrt(speed_t))
    full = np.zeros(SLOTS, np.float32)
    full[used] = weights * scale
    return GradeModel(full, thresholds)


def _sample_rows(batches):
    for batch in batches:
        for part in slices(batch, "text"):
            row, slot = features(part.column("text"))
            offsets = np.searchsorted(row, np.arange(part.num_rows + 1)).astype(np.int32)
            yield pa.record_batch({
                "grade": part.column("grade"), "slots": pa.ListArray.from_arrays(offsets, slot.astype(np.int32)),
            })


def fit_on_ratings(docs: DataFrame, ratings: DataFrame, most: int = MOST_RATED) -> GradeModel:
    """Fit on at most ``most`` documents that ``ratings (doc_id, grade)`` rate, chosen by a hash of their ids.

    Only their features come to the driver.  Ratings without an id or a grade
    are left out.
    """
    chosen = ratings.where("doc_id IS NOT NULL AND grade IS NOT NULL").select("doc_id", F.col("grade").cast("int"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id", "grade").limit(most)
    # Broadcast: two numbers for each of at most ``most`` documents.
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("grade", "text")
    rows = sample.mapInArrow(_sample_rows, "grade int, slots array<int>").limit(2 * most).toArrow()
    slots = rows["slots"].combine_chunks()
    row = np.repeat(np.arange(len(slots), dtype=np.int32), pc.list_value_length(slots).to_numpy())
    return fit_grades(row, slots.flatten().to_numpy(), rows["grade"].to_numpy())


def _score_rows(model: GradeModel, text_column: str):
    def run(batches):
        for batch in batches:
            for part in slices(batch, text_column):
                row, slot = features(part.column(text_column))
                tails = model.tails(np.bincount(row, model.weights[slot], part.num_rows))
                yield pa.record_batch({
                    "document": part.column("document"), "expected_grade": tails.sum(axis=1),
                    "top_probability": tails[:, -1],
                })

    return run


def grade_documents(
    docs: DataFrame, model: GradeModel, text_column: str = "text", carry: list[str] | None = None
) -> DataFrame:
    """``expected_grade`` and ``top_probability`` (of the highest grade) of each row of ``docs``.

    The columns in ``carry`` (all, if not given) come along in the struct
    ``document``, so none can clash.  A null or empty text has no features and
    gets the grade that the thresholds alone give.
    """
    columns = docs.columns if carry is None else carry
    rows = docs.select(F.struct(*columns).alias("document"), F.col(text_column).alias("text"))
    kind = rows.schema["document"].dataType.simpleString()
    # The model has a fixed number of slots, whatever it was fitted on.
    return rows.mapInArrow(
        _score_rows(model, "text"), f"document {kind}, expected_grade double, top_probability double"
    )


def safety_grades(labels: DataFrame) -> DataFrame:
    """Grades from labels ``(doc_id, quality, toxic)``: 0 for toxic, 1 for poor, 2 for good documents."""
    return labels.select("doc_id", F.expr("CASE WHEN toxic = 1 THEN 0 WHEN quality = 0 THEN 1 WHEN quality = 1 THEN 2 END").alias("grade"))


def keep_top_grade(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are more likely than not to have the top grade, with their columns."""
    graded = grade_documents(docs, fit_on_ratings(docs, safety_grades(labels)))
    return graded.where("top_probability >= 0.5").select("document.*")
