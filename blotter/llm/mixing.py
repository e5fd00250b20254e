"""Mix sources to target weights by proportionate-fair scheduling, using only DataFrame functions.

Block j of a source with weight w is released at slot floor(j / w) and is due before slot
ceil((j + 1) / w). Each slot takes the released block with the earliest deadline, so after any
number of slots every source is less than one block from its share (Baruah et al., "Proportionate
Progress", 1996). With integer quotas the schedule is periodic, so it is computed for one period
and each stream position is mapped to its document arithmetically.
"""

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.errors import ConfigurationError
from blotter.llm.corpus import doc_id, long_array_literal
from blotter.operators.ordering import number_rows
from blotter.operators.skew import join_lookup
from blotter.session import create_small_dataframe, through_table

BLOCK_DOCS = 4
# Maximum period in slots. Also sets the weight resolution and the maximum number of sources.
MAX_PERIOD_LENGTH = 10_000

_DOCUMENT_COLUMNS = ["doc_id", "source"]


def _source_column() -> Column:
    return F.coalesce(F.col("source").cast("string"), F.lit("")).alias("source")


def _integer_divide(dividend: Column, divisor: Column | int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))


def _aggregate_by_source(df: DataFrame, *aggregates: Column) -> dict[str, list[int]]:
    rows = df.groupBy(_source_column()).agg(*aggregates).take(MAX_PERIOD_LENGTH + 1)
    if len(rows) > MAX_PERIOD_LENGTH:
        raise ConfigurationError(
            f"At most {MAX_PERIOD_LENGTH} sources can be mixed; group them first"
        )
    return {source: values for source, *values in sorted(rows)}


def count_by_source(docs: DataFrame) -> dict[str, int]:
    """Count rows per source, treating a null source as the empty string."""
    return {
        source: size
        for source, (size,) in _aggregate_by_source(docs, F.count("*")).items()
    }


def compute_temperature_weights(
    sizes: Mapping[str, int], temperature: float = 2.0
) -> dict[str, float]:
    """Compute sampling weights: proportional to size at temperature 1, more uniform above it."""
    return {source: size ** (1 / temperature) for source, size in sizes.items()}


def cap_source_sizes(
    sizes: Mapping[str, int], max_share: float = 0.15
) -> dict[str, int]:
    """Cap each size at ``max_share`` of the total or at an equal share, whichever is larger."""
    total = sum(sizes.values())
    return {
        source: min(size, math.ceil(max(total * max_share, total / len(sizes))))
        for source, size in sizes.items()
    }


def compute_source_quotas(weights: Mapping[str, float]) -> dict[str, int]:
    """Compute the number of slots per period for each source with a positive weight.

    Quotas match the weight ratios exactly if the period fits within ``MAX_PERIOD_LENGTH``.
    Otherwise the shares are rounded to that resolution, with a minimum of one slot.
    """
    if not all(0 <= weight < math.inf for weight in weights.values()):
        raise ConfigurationError("Weights must be finite and not negative")
    total = sum(weights.values())
    shares = {source: weight / total for source, weight in weights.items() if weight}
    ratios = {
        name: Fraction(share).limit_denominator(MAX_PERIOD_LENGTH)
        for name, share in shares.items()
    }
    period = math.lcm(*(ratio.denominator for ratio in ratios.values()))
    if period <= MAX_PERIOD_LENGTH and all(
        math.isclose(ratios[name], shares[name]) for name in shares
    ):
        return {source: int(ratio * period) for source, ratio in ratios.items()}
    return {
        source: max(round(share * MAX_PERIOD_LENGTH), 1)
        for source, share in shares.items()
    }


def _build_period(spark: SparkSession, quotas: Sequence[int]) -> DataFrame:
    """Return each ``turn`` with its source's index in ``quotas`` and count of earlier turns."""
    period = sum(quotas)
    quota_array = long_array_literal(quotas)

    def schedule_slot(state: Column, slot: Column) -> Column:
        def compute_priority(block: Column, source: Column) -> Column:
            release = _integer_divide(block * period, quota_array[source])
            deadline = _integer_divide(
                (block + 1) * period + quota_array[source] - 1, quota_array[source]
            )
            return F.when(release <= slot, deadline * len(quotas) + source)

        def update_state(next_source: Column) -> Column:
            block_counts = F.transform(
                state["done"], lambda n, source: n + (source == next_source).cast("int")
            )
            order = F.array_append(
                state["order"], state["done"][next_source] * len(quotas) + next_source
            )
            return F.struct(block_counts.alias("done"), order.alias("order"))

        selected_source = F.array_min(
            F.transform(state["done"], compute_priority)
        ) % len(quotas)
        # Wrap the selected source in a one-element array so that it is evaluated only once.
        return F.transform(F.array(selected_source.cast("int")), update_state)[0]

    initial_state = F.struct(
        long_array_literal([0] * len(quotas)).alias("done"),
        long_array_literal([]).alias("order"),
    )
    order = F.aggregate(
        long_array_literal(range(period)),
        initial_state,
        schedule_slot,
        lambda state: state["order"],
    )
    period_slots = spark.range(1, numPartitions=1).select(
        F.posexplode(order).alias("turn", "code")
    )
    return period_slots.select(
        "turn",
        (F.col("code") % len(quotas)).cast("int").alias("source_index"),
        _integer_divide(F.col("code"), len(quotas)).alias("earlier_turns"),
    )


def build_schedule(
    docs: DataFrame,
    weights: Mapping[str, float],
    length: int | None = None,
    *,
    block_docs: int = BLOCK_DOCS,
    seed: int = 0,
) -> DataFrame:
    """Schedule ``length`` documents (default: the document count), mixed according to ``weights``.

    Each zero-based ``position`` has a ``doc_id`` and ``source``, plus the ``slot``, ``release`` and
    ``deadline`` of the source ``block`` containing it. Each source is shuffled using ``seed`` and
    starts a new ``epoch`` when exhausted. Deadline ties are broken by source name.

    Texts are not read. A null source is treated as the empty string, and rows are deduplicated by
    id and source, including null ids. Sources without a weight and weights without documents are
    ignored. The schedule is empty if no sources remain.
    """
    if block_docs < 1:
        raise ConfigurationError("A block needs at least one document")
    spark = docs.sparkSession
    shuffle_key = F.xxhash64("doc_id", F.lit(seed))
    distinct_docs = docs.select(doc_id(), _source_column()).distinct()
    indexed_docs, total = number_rows(distinct_docs, ["source", shuffle_key, "doc_id"])
    source_ranges = _aggregate_by_source(indexed_docs, F.min("pos"), F.count("*"))
    quotas = compute_source_quotas(
        {source: weights.get(source, 0) for source in source_ranges}
    )
    index = F.col("source_index")
    period_slots = _build_period(spark, list(quotas.values())).withColumns(
        {
            "quota": long_array_literal(quotas.values())[index],
            "first_pos": long_array_literal(
                source_ranges[source][0] for source in quotas
            )[index],
            "size": long_array_literal(source_ranges[source][1] for source in quotas)[
                index
            ],
        }
    )

    period = max(sum(quotas.values()), 1)
    position = F.col("id")
    quota = F.col("quota")
    slot = _integer_divide(position, block_docs)
    block = _integer_divide(slot, period) * quota + F.col("earlier_turns")
    source_offset = block * block_docs + position % block_docs
    schedule = (
        spark.range(total if length is None else length)
        .join(F.broadcast(through_table(period_slots)), slot % period == F.col("turn"))
        .select(
            position.alias("position"),
            _integer_divide(source_offset, F.col("size")).alias("epoch"),
            slot.alias("slot"),
            block.alias("block"),
            _integer_divide(block * period, quota).alias("release"),
            _integer_divide((block + 1) * period + quota - 1, quota).alias("deadline"),
            (quota / period).alias("weight"),
            (F.col("first_pos") + source_offset % F.col("size")).alias("pos"),
        )
    )
    scheduled_docs = join_lookup(
        schedule, indexed_docs, ["pos"], spread_by=["position"]
    )
    return scheduled_docs.select(*_DOCUMENT_COLUMNS, *schedule.drop("pos").columns)


def build_schedule_from_sizes(docs: DataFrame, sizes: Mapping[str, int]) -> DataFrame:
    """Build a schedule with exactly ``sizes[source]`` documents from each source in ``docs``.

    Quota rounding makes some sources reach their target later than others. The schedule runs until
    the last one finishes, leaving gaps at the positions of sources that have already finished.
    """
    quotas = compute_source_quotas(sizes)
    period = sum(quotas.values())
    deadlines = (
        math.ceil(Fraction(sizes[name] * period, quotas[name])) for name in quotas
    )
    schedule = build_schedule(docs, sizes, max(deadlines, default=0), block_docs=1)
    target_sizes = create_small_dataframe(
        docs.sparkSession, list(sizes.items()), "source string, wanted long"
    )
    return (
        schedule.join(F.broadcast(target_sizes), "source")
        .filter("block < wanted")
        .select(schedule.columns)
    )


def get_unscheduled_documents(docs: DataFrame, schedule: DataFrame) -> DataFrame:
    """Return the ``doc_id`` and ``source`` of documents that are not in ``schedule``."""
    first_epoch = schedule.filter(F.col("epoch") == 0).select(*_DOCUMENT_COLUMNS)
    return docs.select(doc_id(), _source_column()).subtract(first_epoch)


def get_first_epoch(docs: DataFrame, schedule: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` that appear in ``schedule``, once each and in schedule order."""
    keyed_docs = docs.select(doc_id(), _source_column(), F.struct("*").alias("doc"))
    first_epoch = schedule.filter(F.col("epoch") == 0).select(
        *_DOCUMENT_COLUMNS, "position"
    )
    scheduled_docs = join_lookup(
        keyed_docs, first_epoch, _DOCUMENT_COLUMNS, spread_by=[]
    )
    return scheduled_docs.orderBy("position").select("doc.*")
