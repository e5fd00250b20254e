"""Exact and near-duplicate line removal using only DataFrame functions.

Each normalised line gets a SimHash of its distinct words, split into blocks. Two fingerprints whose
Hamming distance is less than the number of blocks share at least one block (Manku et al.,
"Detecting Near-Duplicates for Web Crawling", 2007). Most similar lines are further apart than that
and collide in the LSH tables of ``line_tables`` instead. Lines that share a block or a table key
are verified by edit similarity, and each connected component keeps its first occurrence.

Chance collisions increase with the number of lines. Bucket members are therefore stored as numeric
values only, and those that cannot match any other member are filtered out early. Unmatched members
(those not linked to their bucket's leader) are verified inside the join without materialising their
candidate pairs, and every large shuffle runs in multiple passes.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.errors import ConfigurationError
from blotter.llm import buckets, line_tables
from blotter.llm.corpus import (
    DOC_KEY,
    corpus_sort_key,
    doc_key_columns,
    long_array_literal,
    row_id,
    join_decisions,
)
from blotter.llm.passes import MultiPassRunner, total
from blotter.operators.graph import component_roots
from blotter.operators.skew import (
    NARROW_ROW_BYTES,
    fits_broadcast,
    join_lookup,
    join_stored_lookup,
)
from blotter.session import PersistFn, scratch_tables, settings, through_table

# Each long accumulates the votes for seven fingerprint bits, one byte per bit. Votes are randomly
# +1 or -1, so the sums fit in a byte for lines of up to about two thousand distinct words.
# Beyond that a few sums overflow, but they do so consistently for similar lines.
_LANES = 7
_ONE_PER_LANE = sum(1 << 8 * lane for lane in range(_LANES))
_DIGEST_COLUMNS = ["digest_a", "digest_b"]
# In words: the interval at which two lines are realigned, and the offsets to try, smallest first.
_ANCHOR_INTERVAL = 8
_ANCHOR_OFFSETS = sorted(range(-20, 21), key=abs)
# Up to this many characters, exact edit distance is cheaper than anchoring or q-gram filtering.
_ANCHOR_LENGTH_THRESHOLD = 400
# Unmatched members are rarely similar, so anchoring only pays off for longer lines.
_UNMATCHED_ANCHOR_LENGTH_THRESHOLD = 2000
_QGRAM_LENGTH = 4
# Suffix characters per allowed edit. Unrelated suffixes of this length exhaust the edit budget.
_SUFFIX_CHARS_PER_EDIT = 1.5
_NON_BMP_PATTERN = r"[\x{10000}-\x{10ffff}]"
# In characters. When sizing tiles for text comparison, a longer line counts as multiple lines.
_SHORT_LINE_LENGTH = 50
# The shuffle budget of a pass, in bytes, is a third of the lines' total character count.
_PASSES_PER_CORPUS = 3
# Approximate shuffle sizes.
_BUCKET_BYTES = 8
_KEY_BYTES = 16
_MEMBER_BYTES = 32
_ITEM_BYTES = 72
# Compresses text to just over half its size under Parquet's default codec.
_COMPRESSION = "zstd"
# The per-pass tables of a step are read the same way, so their scans can share one generated class.
_CODEGEN_REUSE_CONF = {"spark.sql.codegen.useIdInClassName": "false"}
# Maps each column to the letters whose counts it stores, one byte per letter.
_LETTER_GROUPS = {
    "letters_0": "etaoinsh",
    "letters_1": "rdlucmfw",
    "letters_2": "gypbvkjz",
}
_SAMPLE_KEY = ["node", "width"]
_EDGE_COLUMNS = ["one", "other"]

# Any character other than a letter, combining mark, digit or line feed is a word separator.
_SEPARATOR_PATTERN = r"[^\p{L}\p{M}\p{N}\n]+"
# The same separators, restricted to Latin-1. Java matches a class of single characters in that
# range with one table lookup, which is several times faster than Unicode categories.
_LATIN_SEPARATOR_CODES = [
    code for code in range(256) if not chr(code).isalnum() and chr(code) != "\n"
]
_LATIN_SEPARATOR_PATTERN = (
    "[" + "".join(rf"\x{code:02x}" for code in _LATIN_SEPARATOR_CODES) + "]"
)
_LATIN_IRREGULAR_SEPARATOR_PATTERN = (
    f"{_LATIN_SEPARATOR_PATTERN}(?:{_LATIN_SEPARATOR_PATTERN}++|(?<! ))"
)
_LATIN_ONLY_PATTERN = r"\A[\x00-\xff]*+\z"


@dataclass(frozen=True)
class LineMatchConfig:
    """Configuration for near-duplicate line matching.

    Attributes:
        min_similarity: Minimum edit similarity: 1 - edit distance / length of the longer line.
        blocks: Number of blocks in a fingerprint.
        block_bits: Bits per block, a multiple of 7. Collisions between unrelated lines start to add
            runtime once the corpus has more than ``2 ** block_bits / 100`` distinct lines.
        part_lines: Controls the size of the tiles that a large bucket is split into for comparison.
        tables: Number of LSH tables. More tables improve recall for pairs with edits in most words.
        pass_bytes: Shuffles up to this size always run in a single pass. Does not affect results.
    """

    min_similarity: float = 0.85
    blocks: int = 4
    block_bits: int = 28
    part_lines: int = 1000
    tables: int = 51
    pass_bytes: int = 96 << 20

    def __post_init__(self):
        if self.block_bits not in range(_LANES, 8 * _LANES + 1, _LANES):
            raise ConfigurationError("A block must have a multiple of 7 bits, up to 56")
        sizes = self.blocks, self.part_lines, self.pass_bytes
        if min(sizes) < 1 or not 0 < self.min_similarity <= 1:
            raise ConfigurationError(
                "Sizes must be positive and the similarity above 0, up to 1"
            )
        if not 1 <= self.tables <= line_tables.MAX_TABLES:
            raise ConfigurationError(
                f"There must be 1 to {line_tables.MAX_TABLES} tables"
            )

    @property
    def most_distance(self) -> int:
        """Maximum Hamming distance, typical of lines that share under a third of their words."""
        return 2 * self.blocks * self.block_bits // 5

    @property
    def block_columns(self) -> list[str]:
        """Names of the fingerprint block columns."""
        return [f"block_{block}" for block in range(self.blocks)]


def extract_normalised_lines(docs: DataFrame) -> DataFrame:
    """Return each ``line`` that contains a word, lowercased with single spaces between words."""
    normalised_text = F.when(
        F.col("text").rlike(_LATIN_ONLY_PATTERN),
        F.regexp_replace(F.lower("text"), _LATIN_IRREGULAR_SEPARATOR_PATTERN, " "),
    ).otherwise(F.regexp_replace(F.lower("text"), _SEPARATOR_PATTERN, " "))
    lines = docs.select(*doc_key_columns(), "text").select(
        *DOC_KEY, F.posexplode(F.split(normalised_text, "\n")).alias("line_no", "line")
    )
    return lines.withColumn("line", F.trim("line")).filter(F.col("line") != "")


def simhash_votes(matching: LineMatchConfig = LineMatchConfig()) -> dict[str, str]:
    """Return SQL expressions for a word's SimHash votes, summed by ``line_tables.word_samples``."""

    def vote_sql(index: int) -> str:
        lane_bits = f"(shiftright(xxhash64({{part}}, {index // 8}), {index % 8}) & {_ONE_PER_LANE})"
        return f"shiftleft({lane_bits}, 1) - {_ONE_PER_LANE}"

    num_columns = matching.blocks * matching.block_bits // _LANES
    return {f"votes_{index}": vote_sql(index) for index in range(num_columns)}


def simhash_blocks(matching: LineMatchConfig = LineMatchConfig()) -> list[Column]:
    """Build the SimHash block columns from summed ``simhash_votes``. A tie sets the bit to 1."""
    sums_per_block = matching.block_bits // _LANES

    def majority_bits_sql(index: int) -> str:
        sign_bits = f"((votes_{index} + {_ONE_PER_LANE << 7}) & {_ONE_PER_LANE << 7})"
        return f"shiftright({sign_bits}, {index % sums_per_block})"

    def build_block(block_index: int) -> Column:
        start = block_index * sums_per_block
        return F.expr(
            " | ".join(map(majority_bits_sql, range(start, start + sums_per_block)))
        )

    return [
        build_block(index).alias(name)
        for index, name in enumerate(matching.block_columns)
    ]


def _letter_counts(letters: str) -> Column:
    """Encode each letter's count in ``line`` as a cyclic code where an increment flips one bit."""

    def encode_count(byte_index: int, letter: str) -> str:
        count = f"(octet_length(line) - octet_length(replace(line, '{letter}')))"
        return f"shiftleft(shiftright(shiftleft(255L, {count} & 15), 8) & 255, {8 * byte_index})"

    return F.expr(
        " | ".join(encode_count(index, letter) for index, letter in enumerate(letters))
    )


def _is_candidate_pair(one: str, other: str, matching: LineMatchConfig) -> Column:
    """Check whether two items pass the hash and count filters applied before fetching texts."""

    def hamming_distance(columns: Iterable[str]) -> Column:
        return sum(
            F.bit_count(F.col(one)[name].bitwiseXOR(F.col(other)[name]))
            for name in columns
        )

    lengths = F.col(one)["length"], F.col(other)["length"]
    length_diff = F.abs(lengths[0] - lengths[1])
    max_edits = _max_edits(F.greatest(*lengths), matching)
    # A few edits can change every word of a short line, so its fingerprint cannot rule out a match.
    is_short = F.col(one)["is_terse"] | F.col(other)["is_terse"]
    passes_simhash = is_short | (
        hamming_distance(matching.block_columns) <= matching.most_distance
    )
    # An edit changes two letter counts, or one count and the length. Only short lines have counts.
    within_budget = (length_diff <= max_edits) & (
        F.coalesce(hamming_distance(_LETTER_GROUPS), F.lit(0)) + length_diff
        <= 2 * max_edits
    )
    return (
        line_tables.sketches_match(F.col(one), F.col(other))
        & within_budget
        & passes_simhash
    )


def _max_edits(length: Column, matching: LineMatchConfig) -> Column:
    return F.floor(length * (1 - matching.min_similarity) + 1e-9).cast("int")


def _passes_length_filter(
    one: Column, other: Column, matching: LineMatchConfig
) -> Column:
    return F.abs(one - other) <= _max_edits(F.greatest(one, other), matching)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often it is referenced."""
    return F.transform(F.array(value), func)[0]


def _distance(one: Column, other: Column, most: Column) -> Column:
    """Return the Levenshtein distance, or null if it exceeds ``most``."""
    distance = F.call_function("levenshtein", one, other, most)
    return F.when(one == other, 0).otherwise(
        _evaluate_once(distance, lambda n: F.when(n >= 0, n))
    )


def _is_within_wordwise_distance(one: Column, other: Column, most: Column) -> Column:
    """Check that two word arrays are the same size and ``most`` edits replace all differing words."""

    def replacement_cost(word: Column, other_word: Column) -> Column:
        return F.when(word == other_word, 0).otherwise(
            F.greatest(F.length(word), F.length(other_word))
        )

    remaining_edits = F.aggregate(
        F.zip_with(one, other, replacement_cost), most, lambda acc, edits: acc - edits
    )
    return (F.size(one) == F.size(other)) & (remaining_edits >= 0)


def _is_within_anchored_distance(one: Column, other: Column, most: Column) -> Column:
    """Check whether two word arrays are within ``most`` edits when compared segment by segment.

    Segments end at anchors: three-word sequences found in both arrays near the expected position.
    """

    def make_state(
        one_pos: Column, other_pos: Column, remaining_edits: Column
    ) -> Column:
        return F.struct(
            one_pos.alias("one"),
            other_pos.alias("other"),
            remaining_edits.alias("left"),
        )

    def consume_segment(state: Column, one_pos: Column, other_pos: Column) -> Column:
        segments = (
            F.array_join(F.slice(one, state["one"], one_pos - state["one"]), " "),
            F.array_join(
                F.slice(other, state["other"], other_pos - state["other"]), " "
            ),
        )
        remaining_edits = F.when(
            state["left"] >= 0, state["left"] - _distance(*segments, state["left"])
        )
        return make_state(one_pos, other_pos, remaining_edits)

    def advance(state: Column, one_pos: Column) -> Column:
        def is_anchor(other_pos: Column) -> Column:
            return (other_pos > state["other"]) & (
                F.slice(other, other_pos, 3) == F.slice(one, one_pos, 3)
            )

        def move_to_anchor(other_pos: Column) -> Column:
            return F.when(other_pos.isNull(), state).otherwise(
                consume_segment(state, one_pos, other_pos)
            )

        expected = state["other"] + one_pos - state["one"]
        anchors = F.filter(
            F.transform(
                long_array_literal(_ANCHOR_OFFSETS), lambda offset: expected + offset
            ),
            is_anchor,
        )
        anchor_pos = F.when(is_anchor(expected), expected).when(
            one_pos > 1, F.get(anchors, 0).cast("int")
        )
        return _evaluate_once(anchor_pos, move_to_anchor)

    return F.aggregate(
        F.sequence(F.lit(1), F.size(one), F.lit(_ANCHOR_INTERVAL)),
        make_state(F.lit(1), F.lit(1), most),
        advance,
        lambda state: consume_segment(state, F.size(one) + 1, F.size(other) + 1)[
            "left"
        ].isNotNull(),
    )


def _passes_qgram_filter(one: Column, other: Column, most: Column) -> Column:
    """Apply a q-gram filter that only rejects lines more than ``most`` edits apart.

    ``one`` is split into non-overlapping q-grams. Each edit changes at most one, and the rest must
    appear in ``other``, displaced no further than the edits can shift them and then shift back.
    """
    qgram_bytes = 2 * _QGRAM_LENGTH

    def encode_utf16(line: Column) -> Column:
        return F.encode(F.regexp_replace(line, _NON_BMP_PATTERN, "?"), "UTF-16LE")

    def shares_enough_qgrams(pair: Column) -> Column:
        def is_missing(start: Column) -> Column:
            window_start = F.greatest(start + 2 * pair["shift"], F.lit(1))
            search_window = F.substring(
                pair["other"], window_start, 2 * (pair["most"] + 1) + qgram_bytes
            )
            qgram = F.substring(pair["one"], start, qgram_bytes)
            return ~search_window.cast("string").contains(qgram.cast("string"))

        starts = F.sequence(F.lit(1), F.length(pair["one"]) + 1, F.lit(qgram_bytes))
        return F.size(F.filter(starts, is_missing)) <= pair["most"]

    shift = F.floor((F.length(other) - F.length(one) - most) / 2).cast("int")
    fields = {
        "one": encode_utf16(one),
        "other": encode_utf16(other),
        "most": most,
        "shift": shift,
    }
    return _evaluate_once(
        F.struct(*(value.alias(name) for name, value in fields.items())),
        shares_enough_qgrams,
    )


def _passes_suffix_filter(one: Column, other: Column, most: Column) -> Column:
    """Apply a suffix filter that only rejects lines more than ``most`` edits apart.

    Removing equal-length prefixes never increases the edit distance. The full distance is computed
    left to right, so it would only detect differing suffixes after doing all of its work.
    """
    prefix_length = F.least(F.length(one), F.length(other)) - (
        most * _SUFFIX_CHARS_PER_EDIT
    ).cast("int")
    suffixes = (F.substr(line, prefix_length + 1) for line in (one, other))
    return (prefix_length <= 0) | _distance(*suffixes, most).isNotNull()


def are_similar(
    one: Column,
    other: Column,
    matching: LineMatchConfig = LineMatchConfig(),
    anchors_above: int = _ANCHOR_LENGTH_THRESHOLD,
) -> Column:
    """Check whether two lines meet the minimum edit similarity.

    Edit distance is quadratic in line length. The word-by-word and anchored distances are
    linear-time upper bounds that accept most similar pairs. The q-gram filter rejects most
    unrelated pairs, and the suffix filter rejects many that only share a passage. The rest fall
    back to the exact distance. Lines of up to ``anchors_above`` characters skip the anchored check,
    which affects runtime but not results.
    """

    def check_pair(pair: Column) -> Column:
        text_args = pair["one"], pair["other"], pair["most"]
        word_args = pair["one_words"], pair["other_words"], pair["most"]
        may_match = (pair["length"] <= _ANCHOR_LENGTH_THRESHOLD) | _passes_qgram_filter(
            *text_args
        )
        within_anchored = (
            pair["length"] > anchors_above
        ) & _is_within_anchored_distance(*word_args)
        within_exact = (
            _passes_suffix_filter(*text_args) & _distance(*text_args).isNotNull()
        )
        return _is_within_wordwise_distance(*word_args) | (
            may_match & (within_anchored | within_exact)
        )

    fields = {
        "one": one,
        "other": other,
        "one_words": F.split(one, " "),
        "other_words": F.split(other, " "),
        "length": F.length(one),
        "most": _max_edits(F.greatest(F.length(one), F.length(other)), matching),
    }
    # Spark evaluates a condition's common subexpressions before any of its predicates. Without
    # ``_evaluate_once``, a join would measure both texts even for pairs a cheaper predicate rejects.
    return _evaluate_once(
        F.struct(*(value.alias(name) for name, value in fields.items())), check_pair
    )


def _run_in_passes(
    step: Callable[[Column, PersistFn], DataFrame],
    rows: DataFrame,
    key: list[str],
    row_bytes: Column,
    passes: MultiPassRunner,
) -> DataFrame:
    """Union the results of ``step`` in passes split by ``key``, dropping scratch tables after each."""
    results = []
    for pass_filter in passes.turns(key, total(rows, row_bytes)):
        with scratch_tables(rows.sparkSession, _COMPRESSION) as persist_temp:
            results.append(step(pass_filter, persist_temp))
    return reduce(DataFrame.union, results)


def _lookup_lines(
    nodes: DataFrame, lines: DataFrame, passes: MultiPassRunner, keep: PersistFn
) -> DataFrame:
    """Return the ``line`` for each distinct node in ``nodes``."""

    def fetch_lines(pass_filter: Column) -> DataFrame:
        return (
            lines.filter(pass_filter)
            .join(distinct_nodes.filter(pass_filter), "node", "semi")
            .select("node", "line")
        )

    distinct_nodes = keep(nodes.distinct())
    if fits_broadcast(distinct_nodes):
        return keep(
            lines.join(F.broadcast(distinct_nodes), "node", "semi").select(
                "node", "line"
            )
        )
    return passes.run(fetch_lines, ["node"], total(lines, F.col("length")), keep)


def _verified(
    pairs: DataFrame,
    lines: DataFrame,
    matching: LineMatchConfig,
    passes: MultiPassRunner,
    keep: PersistFn,
) -> DataFrame:
    """Return the node pairs with similar lines. Each pass fetches only the texts it compares."""

    def verify_pairs(pass_filter: Column, persist_temp: PersistFn) -> DataFrame:
        pass_pairs = pairs.filter(pass_filter)
        texts = _lookup_lines(
            pass_pairs.select(F.explode(F.array(*_EDGE_COLUMNS)).alias("node")),
            lines,
            passes,
            persist_temp,
        )
        for side in _EDGE_COLUMNS:
            pass_pairs = join_lookup(
                pass_pairs,
                texts.toDF(side, f"{side}_line"),
                [side],
                spread_by=_EDGE_COLUMNS,
            )
        return keep(pass_pairs.filter(is_similar).select(*_EDGE_COLUMNS))

    is_similar = are_similar(F.col("one_line"), F.col("other_line"), matching)
    with scratch_tables(lines.sparkSession, _COMPRESSION) as persist_temp:
        pairs = persist_temp(pairs.distinct())
        return _run_in_passes(
            verify_pairs, pairs, _EDGE_COLUMNS, 2 * F.col("length"), passes
        )


def _compute_samples(
    lines: DataFrame,
    distinct_lines: DataFrame,
    matching: LineMatchConfig,
    passes: MultiPassRunner,
    keep: PersistFn,
) -> DataFrame:
    """Return the samples and counts of each distinct line. Word samples include a fingerprint."""
    vote_exprs = simhash_votes(matching)

    def sample_lines(
        pass_filter: Column, sampler: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        representatives = distinct_lines.filter(pass_filter).drop(*_DIGEST_COLUMNS)
        return sampler(
            lines.filter(pass_filter).join(representatives.select("node"), "node")
        ).join(representatives, "node")

    def sample_words(pass_filter: Column) -> DataFrame:
        samples = sample_lines(
            pass_filter, partial(line_tables.word_samples, sums=vote_exprs)
        )
        # Computing fingerprints in the aggregation makes its generated Java too large to compile.
        return samples.select("*", *simhash_blocks(matching)).drop(*vote_exprs)

    def sample_runs(pass_filter: Column) -> DataFrame:
        sampler = partial(
            line_tables.run_samples, min_similarity=matching.min_similarity
        )
        return sample_lines(pass_filter & F.col("is_terse"), sampler)

    line_bytes = F.col("length") + _MEMBER_BYTES
    word_samples = passes.run(sample_words, ["node"], total(lines, line_bytes), keep)
    run_samples = passes.run(
        sample_runs, ["node"], total(lines.filter("is_terse"), line_bytes), keep
    )
    return word_samples.unionByName(run_samples, allowMissingColumns=True)


def _build_lsh_buckets(
    lines: DataFrame,
    distinct_lines: DataFrame,
    matching: LineMatchConfig,
    passes: MultiPassRunner,
    keep: PersistFn,
) -> tuple[DataFrame, DataFrame]:
    """Return the hashes and counts used to filter lines in shared buckets, and the bucket members.

    Similar lines collide in most tables. Bucket ids are derived from their members, so identical
    buckets are deduplicated.
    """

    def find_shared_buckets(keys: list[Column]) -> DataFrame:
        length = F.col("length")
        bucket_window = Window.partitionBy("bucket")
        members = samples.select(
            *_SAMPLE_KEY, length, F.explode(F.array(*keys)).alias("bucket")
        )
        collisions = (
            members.dropna()
            .withColumn("size", F.count("*").over(bucket_window))
            .filter("size > 1")
        )
        prev_in_range, next_in_range = (
            _passes_length_filter(
                length, offset_fn(length).over(bucket_window.orderBy(length)), matching
            )
            for offset_fn in (F.lag, F.lead)
        )
        candidates = collisions.withColumn(
            "has_peer", prev_in_range | next_in_range
        ).filter("has_peer")
        bucket_id = F.bit_xor(F.xxhash64(*_SAMPLE_KEY)).over(bucket_window)
        size = F.count("*").over(bucket_window)
        return candidates.select(
            *_SAMPLE_KEY, bucket_id.alias("bucket"), size.alias("size")
        )

    def deduplicate_members(pass_filter: Column) -> DataFrame:
        return all_members.filter(pass_filter).distinct()

    def select_member_items(pass_filter: Column) -> DataFrame:
        member_keys = members.filter(pass_filter).select(*_SAMPLE_KEY).distinct()
        return items.filter(pass_filter).join(member_keys, _SAMPLE_KEY)

    keys = [line_tables.key(table) for table in range(matching.tables)] + [
        F.when(F.col("width") == 0, F.col(name) * matching.blocks + n)
        for n, name in enumerate(matching.block_columns)
    ]
    hash_columns = [*matching.block_columns, *line_tables.build_sketch_columns()]
    with scratch_tables(lines.sparkSession, _COMPRESSION) as persist_temp:
        samples = _compute_samples(
            lines, distinct_lines, matching, passes, persist_temp
        )
        num_passes = min(
            passes.needed(total(samples, len(keys) * _KEY_BYTES)), len(keys)
        )
        all_members = reduce(
            DataFrame.union,
            [
                persist_temp(find_shared_buckets(keys[n::num_passes]))
                for n in range(num_passes)
            ],
        )
        members = passes.run(
            deduplicate_members, ["bucket"], total(all_members, _MEMBER_BYTES), keep
        )
        items = samples.select(
            *_SAMPLE_KEY, "copies", "length", "is_terse", *_LETTER_GROUPS, *hash_columns
        )
        shuffle_bytes = total(members, _KEY_BYTES) + total(samples, _ITEM_BYTES)
        return passes.run(select_member_items, ["node"], shuffle_bytes, keep), members


def _as_structs(items: DataFrame) -> DataFrame:
    return items.select(*_SAMPLE_KEY, F.struct("*").alias("item"))


def _candidates(
    members: DataFrame,
    items: DataFrame,
    matching: LineMatchConfig,
    passes: MultiPassRunner,
    keep: PersistFn,
) -> DataFrame:
    """Return the members that may match another in their bucket, with the most frequent as leader.

    Buckets larger than ``part_lines`` retain all members and are filtered later in tiles. ``size``
    counts a bucket's retained members. Those that may match their ``leader`` have a ``pair_length``.
    """
    item = F.col("item")
    other_item = F.col("rival")
    bucket_window = Window.partitionBy("bucket")
    # Spark does not infer filters through ``coalesce``, so both sides of the join reuse one shuffle.
    may_match = F.coalesce(
        _is_candidate_pair("item", "rival", matching) & (item != other_item),
        F.lit(False),
    )
    is_small = F.col("size") <= matching.part_lines

    def assign_leaders(rows: DataFrame) -> DataFrame:
        ordered_window = bucket_window.orderBy(item["copies"].desc(), item["node"])
        full_window = ordered_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        bucket_columns = {
            "size": F.count("*").over(full_window),
            "rival": F.first(item).over(full_window),
        }
        return rows.withColumns(bucket_columns).select(
            "bucket",
            "size",
            *(item[name].alias(name) for name in _SAMPLE_KEY),
            other_item["node"].alias("leader"),
            F.when(may_match, item["length"].cast("long") + other_item["length"]).alias(
                "pair_length"
            ),
        )

    def filter_members(pass_filter: Column) -> DataFrame:
        pass_members = members.filter(pass_filter).join(_as_structs(items), _SAMPLE_KEY)
        small, large = (
            pass_members.filter(size_filter).select("bucket", "item")
            for size_filter in (is_small, ~is_small)
        )
        small = small.repartition("bucket")
        same_bucket = F.col("bucket") == F.col("rival_bucket")
        filtered = small.join(
            small.toDF("rival_bucket", "rival"), same_bucket & may_match, "semi"
        )
        return assign_leaders(filtered).union(assign_leaders(large))

    return passes.run(
        filter_members, ["bucket"], total(members, _KEY_BYTES + _ITEM_BYTES), keep
    )


def _get_leader_pairs(candidates: DataFrame) -> DataFrame:
    """Pair the node of each bucket leader with that of every member that may match it."""
    return candidates.filter(F.col("pair_length").isNotNull()).select(
        F.least("node", "leader").alias("one"),
        F.greatest("node", "leader").alias("other"),
        F.col("pair_length").alias("length"),
    )


def _with_partition_counts(
    members: DataFrame, cost: Column, part_cost: int
) -> DataFrame:
    """Add ``buckets.partition_counts`` and keep only the buckets that have unmatched members."""

    def sum_cost(condition: Column) -> Column:
        return F.sum(F.when(condition, cost).otherwise(0)).over(
            Window.partitionBy("bucket")
        )

    count_columns = buckets.partition_counts(
        sum_cost(F.col("is_stray")), sum_cost(~F.col("is_stray")), part_cost
    )
    return members.select("*", *count_columns).filter(F.col("stray_parts") > 0)


def _get_unresolved_followers(
    candidates: DataFrame,
    roots: DataFrame,
    matching: LineMatchConfig,
    passes: MultiPassRunner,
    keep: PersistFn,
) -> DataFrame:
    """Return the non-leader members of unresolved buckets.

    A bucket is unresolved if it has three or more members and at least one is unmatched.
    """
    eligible_members = candidates.filter(F.col("size") > 2)
    is_leader = F.col("node") == F.col("leader")
    leader_group = F.max(F.when(is_leader, F.col("group"))).over(
        Window.partitionBy("bucket")
    )

    def select_followers(pass_filter: Column) -> DataFrame:
        with_roots = join_stored_lookup(
            eligible_members.filter(pass_filter),
            roots,
            ["node"],
            spread_by=[],
            how="left",
        )
        members = with_roots.withColumn("group", F.coalesce("root", "node"))
        followers = members.withColumn(
            "is_stray", F.col("group") != leader_group
        ).filter(~is_leader)
        followers = followers.select(
            "bucket", "size", *_SAMPLE_KEY, "group", "is_stray"
        )
        return _with_partition_counts(followers, F.lit(1), matching.part_lines)

    return passes.run(
        select_followers, ["bucket"], total(eligible_members, 2 * _MEMBER_BYTES), keep
    )


def _with_unresolved_buckets(
    items: DataFrame, followers: DataFrame, passes: MultiPassRunner, keep: PersistFn
) -> DataFrame:
    """Return each follower's ``item``, ``group`` and unresolved buckets (``crowds``, largest first)."""
    bucket_ids = F.sort_array(F.collect_list(F.struct("size", "bucket")), asc=False)[
        "bucket"
    ]

    def collect_buckets(pass_filter: Column) -> DataFrame:
        grouped = (
            followers.filter(pass_filter)
            .repartition(*_SAMPLE_KEY)
            .groupBy(*_SAMPLE_KEY, "group")
        )
        return grouped.agg(bucket_ids.alias("crowds")).join(
            _as_structs(items.filter(pass_filter)), _SAMPLE_KEY
        )

    shuffle_bytes = total(followers, _MEMBER_BYTES) + total(items, _ITEM_BYTES)
    return passes.run(collect_buckets, ["node"], shuffle_bytes, keep)


def _alias_for_self_join(tiles: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the right side of a tile self-join, prefixing its columns with ``rival_``."""
    columns = *buckets.TILE_KEY, "partner", "group", "item", "earlier", *extra_columns
    return tiles.select(*(F.col(name).alias(f"rival_{name}") for name in columns))


def _should_compare_in_tile(matching: LineMatchConfig) -> Column:
    """Check whether two members of different groups are a candidate pair assigned to this tile.

    Each pair is assigned to one tile of its first shared unresolved bucket, however many it shares.
    """

    def sides_equal(name: str) -> Column:
        return F.col(name) == F.col(f"rival_{name}")

    is_assigned_tile = ~sides_equal("partner") | (
        F.col("partner") == F.col("stray_parts")
    )
    join_condition = (
        sides_equal("bucket")
        & sides_equal("tile")
        & ~sides_equal("group")
        & is_assigned_tile
    )
    shares_earlier_bucket = F.arrays_overlap("earlier", "rival_earlier")
    return (
        join_condition
        & _is_candidate_pair("item", "rival_item", matching)
        & ~shares_earlier_bucket
    )


def _with_earlier_buckets(members: DataFrame) -> DataFrame:
    """Add ``earlier``: the member's unresolved buckets that precede the current bucket."""
    position = F.array_position("crowds", F.col("bucket")).cast("int")
    return members.withColumn("earlier", F.slice("crowds", 1, position - 1))


def _filter_candidate_followers(
    followers: DataFrame,
    items: DataFrame,
    matching: LineMatchConfig,
    passes: MultiPassRunner,
    keep: PersistFn,
) -> DataFrame:
    """Return the followers that still have a candidate pair to verify in their bucket."""

    def filter_followers(pass_filter: Column) -> DataFrame:
        pass_tiles = _with_earlier_buckets(
            tiles.filter(pass_filter).join(items, _SAMPLE_KEY)
        )
        candidates = pass_tiles.join(
            _alias_for_self_join(pass_tiles), _should_compare_in_tile(matching), "semi"
        )
        return candidates.select("bucket", *_SAMPLE_KEY, "is_stray", "item.length")

    tiles = keep(buckets.dealt_into_tiles(followers.drop("group"), "node"))
    member_bytes = (
        _ITEM_BYTES + _BUCKET_BYTES * (matching.tables + matching.blocks) // 2
    )
    return passes.run(
        filter_followers, buckets.TILE_KEY, total(tiles, 2 * member_bytes), keep
    )


def _assign_tiles_by_length(members: DataFrame, matching: LineMatchConfig) -> DataFrame:
    """Assign tiles like ``buckets.dealt_into_tiles``, but partition each bucket by line length.

    A line skips partitions that fail the length filter. Every unmatched member is also paired with
    the first matched partition, because that tile is where it is compared with its own partition.
    """
    length, is_unmatched, part, unmatched_parts = map(
        F.col, ["length", "is_stray", "part", "stray_parts"]
    )
    part_cost = matching.part_lines * _SHORT_LINE_LENGTH
    cost = F.least(F.greatest(length, F.lit(_SHORT_LINE_LENGTH)), F.lit(part_cost))
    cumulative_cost = F.sum(cost).over(
        Window.partitionBy("bucket", is_unmatched).orderBy(length, "node")
    )
    part_index = F.floor((cumulative_cost - 1) / part_cost) + F.when(
        is_unmatched, 0
    ).otherwise(unmatched_parts)
    part_window = Window.partitionBy("bucket", part)
    bounds = F.min(length).over(part_window).alias("shortest"), F.max(length).over(
        part_window
    ).alias("longest")

    def is_partner(span: Column) -> Column:
        nearest_length = F.least(F.greatest(length, span["shortest"]), span["longest"])
        is_in_range = _passes_length_filter(length, nearest_length, matching)
        return (
            (span["part"] != part)
            & (is_unmatched | (span["part"] < unmatched_parts))
            & is_in_range
        )

    candidate_parts = F.filter("spans", is_partner)["part"]
    partners = F.when(
        is_unmatched, F.array_union(candidate_parts, F.array(unmatched_parts))
    ).otherwise(candidate_parts)
    return (
        _with_partition_counts(members, cost, part_cost)
        .withColumn("part", part_index)
        .withColumn("span", F.struct(part, *bounds))
        .withColumn("spans", F.collect_set("span").over(Window.partitionBy("bucket")))
        .withColumn("partner", F.explode(partners))
        .withColumn(
            "tile",
            F.greatest(part, "partner") * unmatched_parts + F.least(part, "partner"),
        )
        .drop("part", "span", "spans")
    )


def _link_unmatched_members(
    followers: DataFrame,
    items: DataFrame,
    lines: DataFrame,
    matching: LineMatchConfig,
    passes: MultiPassRunner,
    keep: PersistFn,
) -> DataFrame:
    """Return the ``group`` pairs that have similar lines in the same unresolved bucket.

    Each text is shuffled once per tile and compared in the join, so only matches are materialised.
    """

    def find_edges(pass_filter: Column, persist_temp: PersistFn) -> DataFrame:
        pass_tiles = tiles.filter(pass_filter)
        texts = _lookup_lines(pass_tiles.select("node"), lines, passes, persist_temp)
        pass_tiles = _with_earlier_buckets(
            pass_tiles.join(persist_temp(items.join(texts, "node")), _SAMPLE_KEY)
        )
        # Tiles are compute-heavy, so sizing partitions by bytes would produce too few tasks.
        num_partitions = int(
            lines.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        pass_tiles = pass_tiles.repartition(num_partitions, *buckets.TILE_KEY)
        edges = pass_tiles.filter("is_stray").join(
            _alias_for_self_join(pass_tiles, "is_stray", "line"), join_condition
        )
        return keep(edges.select("group", "rival_group").distinct())

    is_similar = are_similar(
        F.col("line"), F.col("rival_line"), matching, _UNMATCHED_ANCHOR_LENGTH_THRESHOLD
    )
    is_canonical_order = ~F.col("rival_is_stray") | (
        F.col("group") < F.col("rival_group")
    )
    join_condition = is_canonical_order & _should_compare_in_tile(matching) & is_similar
    with scratch_tables(lines.sparkSession, _COMPRESSION) as persist_temp:
        candidates = _filter_candidate_followers(
            followers, items, matching, passes, persist_temp
        ).distinct()
        tiles = persist_temp(_assign_tiles_by_length(candidates, matching))
        return _run_in_passes(
            find_edges,
            tiles,
            buckets.TILE_KEY,
            2 * (F.col("length") + _ITEM_BYTES),
            passes,
        )


def _cluster_similar_lines(
    lines: DataFrame, distinct_lines: DataFrame, matching: LineMatchConfig
) -> DataFrame:
    """Cluster the distinct lines and return the component ``root`` of each ``node``.

    As in ``buckets``, members are compared with their leader first, then unmatched ones with the rest.
    """
    passes = MultiPassRunner(
        max(total(lines, F.col("length")) // _PASSES_PER_CORPUS, matching.pass_bytes)
    )
    with scratch_tables(lines.sparkSession, _COMPRESSION) as persist:
        with scratch_tables(lines.sparkSession, _COMPRESSION) as persist_temp:
            items, members = _build_lsh_buckets(
                lines, distinct_lines, matching, passes, persist_temp
            )
            candidates = _candidates(members, items, matching, passes, persist_temp)
            pairs = _get_leader_pairs(candidates)
            roots = component_roots(
                _verified(pairs, lines, matching, passes, persist_temp)
            )
            followers = _get_unresolved_followers(
                candidates, roots, matching, passes, persist
            )
            items = _with_unresolved_buckets(items, followers, passes, persist)
        extra_edges = _link_unmatched_members(
            followers, items, lines, matching, passes, persist
        )
        if extra_edges.isEmpty():
            return roots
        merged_roots = component_roots(extra_edges)
        remapped = join_stored_lookup(
            roots, merged_roots.toDF("root", "new"), ["root"], spread_by=[], how="left"
        )
        return remapped.select("node", F.coalesce("new", "root").alias("root")).union(
            merged_roots
        )


def repeated_lines(
    docs: DataFrame, matching: LineMatchConfig = LineMatchConfig()
) -> DataFrame:
    """Return the ``DOC_KEY`` and zero-based line numbers to remove for each affected document."""
    spark = docs.sparkSession
    with settings(spark, _CODEGEN_REUSE_CONF), scratch_tables(
        spark, _COMPRESSION
    ) as persist:
        metadata_columns = {
            "node": row_id(),
            "length": F.length("line"),
            "is_terse": line_tables.is_terse(F.col("line")),
            **{name: F.xxhash64(F.lit(name), "line") for name in _DIGEST_COLUMNS},
        }
        letter_count_columns = {
            name: F.when(F.col("is_terse"), _letter_counts(letters))
            for name, letters in _LETTER_GROUPS.items()
        }
        lines = persist(
            extract_normalised_lines(docs)
            .withColumns(metadata_columns)
            .withColumns(letter_count_columns)
        )
        distinct_lines = persist(
            lines.groupBy(*_DIGEST_COLUMNS, "length", "is_terse", *_LETTER_GROUPS).agg(
                F.min("node").alias("node"), F.count("*").alias("copies")
            )
        )
        roots = _cluster_similar_lines(lines, distinct_lines, matching)
        components = persist(roots.union(roots.select("root", "root").distinct()))
        groups = persist(
            join_stored_lookup(
                distinct_lines, components, ["node"], spread_by=["node"], how="left"
            )
            .filter(F.col("root").isNotNull() | (F.col("copies") > 1))
            .select(*_DIGEST_COLUMNS, F.coalesce("root", "node").alias("group"))
        )
        sort_key = corpus_sort_key("text_hash", "line_no").alias("place")
        members = join_stored_lookup(
            lines.select(*_DIGEST_COLUMNS, sort_key),
            groups,
            _DIGEST_COLUMNS,
            spread_by=["place"],
        )
        members = persist(members.select("group", "place"))
        first_occurrences = persist(
            members.groupBy("group").agg(F.min("place").alias("first"))
        )
        return through_table(
            join_stored_lookup(
                members, first_occurrences, ["group"], spread_by=["place"]
            )
            .filter(F.col("place") != F.col("first"))
            .select("place.*")
            .groupBy(*DOC_KEY)
            .agg(F.sort_array(F.collect_set("line_no")).alias("removed_lines"))
        )


def _remove_duplicate_lines(docs: DataFrame, matching: LineMatchConfig) -> DataFrame:
    """Return each row as a ``doc`` struct with its ``removed_lines`` and remaining ``text``."""
    removed_lines = F.col("removed_lines")
    text = F.col("doc.text")

    def rebuild_text(lines: Column) -> Column:
        retained_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), removed_lines
        )
        return F.array_join(
            F.transform(retained_indices, lambda line_no: lines[line_no]), "\n"
        )

    row_bytes = NARROW_ROW_BYTES + 4 * F.size(removed_lines)
    return join_decisions(docs, repeated_lines(docs, matching), row_bytes).select(
        "doc",
        F.coalesce(removed_lines, F.array()).alias("removed_lines"),
        F.when(removed_lines.isNull(), text)
        .otherwise(_evaluate_once(F.split(text, "\n"), rebuild_text))
        .alias("text"),
    )


def deduplicate_lines(
    docs: DataFrame, matching: LineMatchConfig = LineMatchConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``removed_lines`` (line numbers) and deduplicated ``text``.

    For each group of identical or similar lines, within or across documents, the first occurrence
    by id and line number is kept. Lines are split on line feeds and compared without truncation.
    Lines with no letter or digit are always kept, so null or empty text is returned unchanged.
    Null ids sort last. Rows with the same id and text are treated as one document and get the same
    result. Empty input produces empty output.
    """
    return _remove_duplicate_lines(docs, matching).select(
        "doc.doc_id", "removed_lines", "text"
    )


def drop_duplicate_lines(
    docs: DataFrame, matching: LineMatchConfig = LineMatchConfig()
) -> DataFrame:
    """Return ``docs`` with the text from ``deduplicate_lines``, dropping rows that become blank."""
    is_emptied = (F.size("removed_lines") > 0) & ~F.col("text").rlike(r"\S")
    deduplicated = _remove_duplicate_lines(docs, matching).filter(~is_emptied)
    return deduplicated.select(
        F.col("doc").withField("text", F.col("text")).alias("doc")
    ).select("doc.*")
