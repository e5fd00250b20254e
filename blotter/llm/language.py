"""Language identification using rank-order profiles of character n-grams.

Implements Cavnar and Trenkle, "N-Gram-Based Text Categorization" (1994). A profile lists the most
frequent n-grams of one to three lower-case letters, with words separated by a single space.
"""

from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.errors import ConfigurationError
from blotter.llm.batches import all_characters, code_points, map_texts, find_run_starts
from blotter.llm.corpus import doc_id, sanitised_text

UNDETERMINED = "und"
PROFILE_SIZE = 400
# All profiles are sent to every task, so their n-grams are limited to 16 MB.
MAX_PROFILE_ENTRIES = 1_000_000

# Each n-gram is packed into one integer, using this many bits per code point.
_CODE_POINT_BITS = 21


class LanguageProfiles(NamedTuple):
    """Languages sorted by name, each with a row of n-grams in rank order, padded with -1."""

    languages: list[str]
    grams: np.ndarray


@cache
def _build_letter_mask() -> np.ndarray:
    return np.char.isalpha(all_characters())


def _extract_trigrams(text: str) -> np.ndarray:
    """Return the packed trigrams starting at each letter and at the space before each word."""
    points = code_points(f"{text.lower()} ")
    is_letter = _build_letter_mask()[points]
    words = np.where(is_letter, points, ord(" "))[is_letter | np.roll(is_letter, 1)]
    padded = np.concatenate([[ord(" ")], words, [ord(" ")]]).astype(np.int64)
    return (
        padded[:-2] << _CODE_POINT_BITS | padded[1:-1]
    ) << _CODE_POINT_BITS | padded[2:]


def _count_ngrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct n-grams and their counts, both empty if there are no letters."""
    counts_by_order = [
        np.unique(np.concatenate([*map(_extract_trigrams, texts)]), return_counts=True)
    ]
    # Shorter n-grams are prefixes of longer ones, so they are already sorted.
    for _ in range(2):
        ngrams, counts = counts_by_order[0]
        starts = find_run_starts(ngrams >> _CODE_POINT_BITS)
        counts_by_order.insert(
            0, (ngrams[starts] >> _CODE_POINT_BITS, np.add.reduceat(counts, starts))
        )
    ngrams, counts = map(np.concatenate, zip(*counts_by_order))
    return ngrams, counts


def _count_by_language(batch: pa.RecordBatch) -> dict:
    texts = pa.table(batch).group_by("lang").aggregate([("text", "list")])
    ngrams, counts = zip(*map(_count_ngrams, texts["text_list"].to_pylist()))
    language_indices = np.repeat(
        np.arange(len(ngrams)), [len(group) for group in ngrams]
    )
    return {
        "lang": texts["lang"].combine_chunks().take(language_indices),
        "gram": np.concatenate(ngrams),
        "count": np.concatenate(counts),
    }


def learn_profiles(
    labelled_docs: DataFrame, size: int = PROFILE_SIZE
) -> LanguageProfiles:
    """Rank the ``size`` most frequent n-grams per ``lang``, using the full text of every row.

    Rows with a null language or no letters are ignored, and duplicate rows are all counted.
    Frequency ties are broken by shortest n-gram, then by lowest code points.
    """
    training_docs = labelled_docs.filter(F.col("lang").isNotNull())
    counts = map_texts(
        training_docs.select(F.col("lang").cast("string"), sanitised_text()),
        _count_by_language,
        "lang string, gram long, count long",
    )
    frequency_window = Window.partitionBy("lang").orderBy(F.desc("count"), "gram")
    entries = (
        counts.groupBy("lang", "gram")
        .agg(F.sum("count").alias("count"))
        .select("lang", "gram", F.row_number().over(frequency_window).alias("rank"))
        .filter(F.col("rank") <= size)
        .take(MAX_PROFILE_ENTRIES + 1)
    )
    language_to_row = {
        name: row for row, name in enumerate(sorted({entry.lang for entry in entries}))
    }
    if len(language_to_row) * size > MAX_PROFILE_ENTRIES:
        raise ConfigurationError(
            f"There are too many languages for profiles of {size} n-grams"
        )
    ngrams = np.full((len(language_to_row), size), -1, np.int64)
    for language, ngram, rank in entries:
        ngrams[language_to_row[language], rank - 1] = ngram
    return LanguageProfiles(list(language_to_row), ngrams)


def _find_nearest_language(text: str, profiles: LanguageProfiles) -> tuple[str, float]:
    ngrams, counts = _count_ngrams([text])
    if not len(ngrams) or not profiles.languages:
        return UNDETERMINED, 0.0
    size = profiles.grams.shape[1]
    top_ngrams = ngrams[np.argsort(-counts, kind="stable")[:size]]
    sort_order = np.argsort(top_ngrams)
    text_ranks = sort_order.take(
        np.searchsorted(top_ngrams[sort_order], profiles.grams), mode="clip"
    )
    is_shared = top_ngrams[text_ranks] == profiles.grams
    out_of_place = np.abs(text_ranks - np.arange(size)).sum(axis=1, where=is_shared)
    distances = out_of_place + size * (len(top_ngrams) - is_shared.sum(axis=1))
    best = distances.argmin()
    return profiles.languages[best], 1 - distances[best] / (size * len(top_ngrams))


def identify_languages(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Predict the language of each full text, returning ``doc_id``, ``lang_pred`` and ``score``.

    The out-of-place distance sums the rank differences between the text's top n-grams and a
    profile, with a penalty of the profile size for each missing n-gram. The score ranges from 1
    (zero distance) to 0 (maximum distance). Ties are broken by language name. The result is ``und``
    with score 0 if the text is null or has no letters, or if there are no profiles. Null ids and
    duplicate rows are preserved.
    """

    def predict(batch: pa.RecordBatch) -> dict:
        languages, scores = zip(
            *(
                _find_nearest_language(text, profiles)
                for text in batch["text"].to_pylist()
            )
        )
        return {"doc_id": batch["doc_id"], "lang_pred": languages, "score": scores}

    rows = docs.select(doc_id(), sanitised_text())
    return map_texts(rows, predict, "doc_id long, lang_pred string, score double")
