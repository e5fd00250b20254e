"""Locality-sensitive hashing (LSH) tables for similar lines, using only DataFrame functions.

Lines that share most of their features get matching MinHash samples, and each table's bucket key
combines four samples. The features are words or, in a second set of tables for lines with few
spaces, character n-grams. The collision probability falls as edits affect more of the features, so
lines with a typo in most of their words can be missed.
"""

from collections.abc import Mapping
from functools import reduce
from itertools import chain, starmap

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SAMPLES_PER_KEY = 4
_SAMPLE_BITS = 64 // _SAMPLES_PER_KEY
# Number of candidate samples for each lane of a key. It is prime, so no two tables share more
# than one sample.
_NUM_CHOICES = 17
MAX_TABLES = _NUM_CHOICES**2

# A sketch stores four bits from each of 64 samples, with one bit plane per column.
SKETCH_COLUMNS = [f"sketch_{bit}" for bit in range(4)]
# Expected number of matches for lines that share a fifth of their features, given a key collision.
_MIN_MATCHING_SAMPLES = 19

_FEW_WORDS_THRESHOLD = 20
_LONG_WORD_LENGTH = 16
_FULL_WEIGHT_LETTERS = 8
# Updating an aggregate costs as much as hashing, so each row pre-aggregates the minimum hash of
# several features. Unused slots are padded with the line's last feature.
_SLOTS = range(4)
_SAMPLE_HASH_SQL = "shiftrightunsigned(xxhash64({sample}, part_{slot}), 20)"


def is_terse(line: Column) -> Column:
    """Check whether a line's words are too few or too long for word matching to tolerate edits."""
    min_spaces = F.greatest(
        F.lit(_FEW_WORDS_THRESHOLD), F.ceil(F.length(line) / _LONG_WORD_LENGTH)
    ).cast("int")
    return F.call_function("substring_index", line, F.lit(" "), min_spaces) == line


def _extract_words(lines: DataFrame) -> DataFrame:
    """Hash each distinct word into a ``part`` column.

    Short words occur in most lines, so they are down-weighted by a ``handicap`` multiplier.
    """
    start = F.col("start")
    last_index = F.size("words") - 1

    def build_slot_columns(slot: int) -> list[Column]:
        word = F.get("words", F.least(start + slot, last_index))
        capped_length = F.least(F.length(word), F.lit(_FULL_WEIGHT_LETTERS))
        # A non-nullable column avoids a null check for every sample hash.
        penalty = F.coalesce(
            ((1 << 16) / (capped_length * capped_length)).cast("long"), F.lit(1)
        )
        return [
            F.xxhash64(word).alias(f"part_{slot}"),
            penalty.alias(f"handicap_{slot}"),
            F.when(start + slot <= last_index, -1).otherwise(0).alias(f"mask_{slot}"),
        ]

    return (
        lines.select("node", F.array_distinct(F.split("line", " ")).alias("words"))
        .withColumn(
            "start", F.explode(F.sequence(F.lit(0), last_index, F.lit(len(_SLOTS))))
        )
        .select(
            "node",
            F.lit(0).alias("width"),
            *chain.from_iterable(map(build_slot_columns, _SLOTS)),
        )
    )


def _extract_char_ngrams(lines: DataFrame, min_similarity: float) -> DataFrame:
    """Hash each ``width``-character n-gram of the space-padded line into a ``part`` column.

    Longer lines need wider n-grams to distinguish them. Each line is also hashed at the widths
    used by the shorter lines it could match.
    """

    def get_ngram_width(length: Column) -> Column:
        return F.greatest(F.ceil(F.log2(length)) - 2, F.lit(2)).cast("int")

    width, length = F.col("width"), F.col("length")
    widths = F.sequence(
        get_ngram_width(F.floor(length * min_similarity)), get_ngram_width(length)
    )
    padding = F.repeat(F.lit(" "), width - 1)
    # UTF-16 code units allow random access, whereas UTF-8 is rescanned from the start per n-gram.
    code_units = F.encode(F.concat(padding, "line", padding), "UTF-16BE")
    last_start = F.length("units") - 2 * width + 1

    def hash_ngram(slot: int) -> Column:
        ngram = F.substring(
            "units", F.least(F.col("start") + 2 * slot, last_start), 2 * width
        )
        return F.xxhash64(ngram).alias(f"part_{slot}")

    return (
        lines.select("node", "line", F.explode(widths).alias("width"))
        .select("node", "width", code_units.alias("units"))
        .withColumn(
            "start", F.explode(F.sequence(F.lit(1), last_start, F.lit(2 * len(_SLOTS))))
        )
        .select("node", "width", *map(hash_ngram, _SLOTS))
    )


def _mask_lane(value_sql: str, lane: int) -> str:
    return (
        f"({value_sql} & shiftleft({(1 << _SAMPLE_BITS) - 1}L, {lane * _SAMPLE_BITS}))"
    )


def _minhash_aggregates(hash_template: str) -> list[Column]:
    """Build aggregates that take the minimum of ``hash_template`` per sample, packed into longs."""

    def build_minhash_sql(sample: int) -> str:
        hashes = (hash_template.format(sample=sample, slot=slot) for slot in _SLOTS)
        return f"xxhash64(min(least({', '.join(hashes)})))"

    def pack_samples(choice: int) -> Column:
        lanes = (
            _mask_lane(build_minhash_sql(lane * _NUM_CHOICES + choice), lane)
            for lane in range(_SAMPLES_PER_KEY)
        )
        return F.expr(" | ".join(lanes)).alias(f"choice_{choice}")

    return [pack_samples(choice) for choice in range(_NUM_CHOICES)]


def word_samples(lines: DataFrame, sums: Mapping[str, str]) -> DataFrame:
    """Compute word MinHash samples for each ``node``'s ``line``, with ``width`` set to 0.

    Args:
        sums: Maps output column names to SQL expressions to sum over the distinct words in the
            same scan. The ``{part}`` placeholder stands for a word's hash.
    """

    def build_sum(name: str, template: str) -> Column:
        terms = (
            f"(({template.format(part=f'part_{slot}')}) & mask_{slot})"
            for slot in _SLOTS
        )
        return F.expr(f"sum({' + '.join(terms)})").alias(name)

    aggregates = *_minhash_aggregates(
        _SAMPLE_HASH_SQL + " * handicap_{slot}"
    ), *starmap(build_sum, sums.items())
    return _extract_words(lines).groupBy("node", "width").agg(*aggregates)


def run_samples(lines: DataFrame, min_similarity: float) -> DataFrame:
    """Compute character n-gram MinHash samples of ``line`` per ``node`` and ``width``.

    The n-gram widths are derived from the line's ``length``.
    """
    return (
        _extract_char_ngrams(lines, min_similarity)
        .groupBy("node", "width")
        .agg(*_minhash_aggregates(_SAMPLE_HASH_SQL))
    )


def key(table_index: int) -> Column:
    """Return the bucket key for a row of samples in the given LSH table."""
    step, offset = divmod(table_index, _NUM_CHOICES)
    lanes = (
        _mask_lane(f"choice_{(offset + n * step) % _NUM_CHOICES}", n)
        for n in range(_SAMPLES_PER_KEY)
    )
    return F.expr(f"xxhash64({table_index}, width, {' | '.join(lanes)})")


def build_sketch_columns() -> list[Column]:
    """Build the ``SKETCH_COLUMNS`` from a row of samples."""
    low_bits_mask = sum(1 << lane * _SAMPLE_BITS for lane in range(_SAMPLES_PER_KEY))

    def build_bit_plane(bit: int) -> Column:
        # Without coalesce, null checks at every step make the generated Java too large to compile.
        shift_template = (
            "shiftleft(shiftright(coalesce(choice_{0}, 0), {1}) & {2}, {0})"
        )
        return F.expr(
            " | ".join(
                shift_template.format(n, bit, low_bits_mask)
                for n in range(_SAMPLE_BITS)
            )
        )

    return [build_bit_plane(bit).alias(name) for bit, name in enumerate(SKETCH_COLUMNS)]


def sketches_match(left: Column, right: Column) -> Column:
    """Check whether two structs' ``SKETCH_COLUMNS`` agree beyond a chance key collision."""
    diff_masks = (left[name].bitwiseXOR(right[name]) for name in SKETCH_COLUMNS)
    return (
        F.bit_count(reduce(lambda a, b: a.bitwiseOR(b), diff_masks))
        <= 64 - _MIN_MATCHING_SAMPLES
    )
