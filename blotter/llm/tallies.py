"""Corpus-wide aggregation of high-cardinality keys, with totals joined back to their texts.

With about as many keys as words, one row per key would shuffle many times the corpus size. Instead,
texts are hash-partitioned into blocks of bounded size. Each block pre-aggregates its keys and sends
one packed row per key range to that range's reducer, which responds with a packed row of totals.
A hot key therefore reaches its reducer only once per block.
"""

from collections.abc import Callable, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.batches import (
    arrow_schema,
    pack,
    find_run_starts,
    distribute_library,
    unpack,
)

# A worker needs about 20x the block size in memory. Larger blocks pack more keys per row, so raise
# this for a large corpus as far as executor memory allows. It does not affect results.
BLOCK_BYTES_SETTING = "spark.blotter.textBlockBytes"
DEFAULT_BLOCK_BYTES = 3 << 20

# Per-row overhead, since empty texts also use memory.
_ROW_BYTES = 64
_REQUEST_SCHEMA = "block int, range int, keys binary, values binary"
_RESPONSE_SCHEMA = "block int, range int, changes binary"


def reduce_by_key(
    keys: np.ndarray, values: np.ndarray, combine: np.ufunc
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sorted unique keys, their reduced values, and each input key's index among them."""
    order = np.argsort(keys)
    sorted_keys = keys[order]
    starts = find_run_starts(sorted_keys)
    inverse = np.empty(len(keys), np.int64)
    inverse[order] = np.repeat(
        np.arange(len(starts)), np.diff(starts, append=len(keys))
    )
    return sorted_keys[starts], combine.reduceat(values[order], starts), inverse


def count_blocks(docs: DataFrame) -> int:
    """Return the number of blocks needed to bound block size and fill all shuffle partitions."""
    size = F.coalesce(F.octet_length("text").cast("long"), F.lit(0)) + _ROW_BYTES
    conf = docs.sparkSession.conf
    block_bytes = int(conf.get(BLOCK_BYTES_SETTING, str(DEFAULT_BLOCK_BYTES)))
    min_blocks = (docs.agg(F.sum(size)).first()[0] or 0) // block_bytes + 1
    return max(min_blocks, int(conf.get("spark.sql.shuffle.partitions")))


def map_blocks_with_totals(
    df: DataFrame,
    *,
    blocks: int,
    spread_by: list[str],
    tally: Callable[[pa.Table], tuple],
    combine: np.ufunc,
    finish: Callable[[pa.Table, tuple, np.ndarray], Mapping],
    schema: str,
) -> DataFrame:
    """Apply ``finish`` to each block of rows, passing the totals of its keys across all blocks.

    Args:
        spread_by: The columns used to hash-partition rows into blocks.
        tally: Returns a named tuple with a block's hashed ``keys`` (uint64) and their ``values``
            (int64). It is called twice per block, which is cheaper than persisting its result.
        combine: The ufunc that reduces values with the same key, such as ``np.add``.
        finish: Takes a block, its ``tally`` result and the total for each key in that result, and
            returns the columns of ``schema`` by name.
    """
    request_schema, response_schema, result_schema = map(
        arrow_schema, (_REQUEST_SCHEMA, _RESPONSE_SCHEMA, schema)
    )

    def build_requests(block: pa.Table) -> pa.Table:
        entries = tally(block)
        keys, values, _ = reduce_by_key(entries.keys, entries.values, combine)
        ranges = (keys >> np.uint64(32)) * np.uint64(blocks) >> np.uint64(32)
        starts = find_run_starts(ranges)
        packed_columns = [
            pack(column, np.append(starts, len(keys))) for column in (keys, values)
        ]
        block_ids = pa.repeat(block["block"][0], len(starts))
        return pa.table(
            [block_ids, ranges[starts], *packed_columns], schema=request_schema
        )

    def reduce_range(range_requests: pa.Table) -> pa.Table:
        values, offsets = unpack(range_requests["values"], np.int64)
        _, totals, inverse = reduce_by_key(
            unpack(range_requests["keys"], np.uint64)[0], values, combine
        )
        # Most totals equal the value sent, so XOR yields zeros that compress well in the shuffle.
        deltas = pack(totals[inverse] ^ values, offsets)
        return pa.table(
            [range_requests["block"], range_requests["range"], deltas],
            schema=response_schema,
        )

    def finish_block(block: pa.Table, block_responses: pa.Table) -> pa.Table:
        entries = tally(block)
        _, values, inverse = reduce_by_key(entries.keys, entries.values, combine)
        totals = (
            values ^ unpack(block_responses.sort_by("range")["changes"], np.int64)[0]
        )
        return pa.table(finish(block, entries, totals[inverse]), result_schema)

    distribute_library(df.sparkSession)
    partitioned = df.withColumn(
        "block", F.pmod(F.xxhash64(*spread_by), F.lit(blocks)).cast("int")
    )
    requests = partitioned.groupBy("block").applyInArrow(
        build_requests, _REQUEST_SCHEMA
    )
    responses = requests.groupBy("range").applyInArrow(reduce_range, _RESPONSE_SCHEMA)
    return (
        partitioned.groupBy("block")
        .cogroup(responses.groupBy("block"))
        .applyInArrow(finish_block, schema)
    )
