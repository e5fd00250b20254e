"""Run a step in hash-partitioned passes when its shuffle data would exceed the corpus size."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.session import PersistFn


def total(df: DataFrame, row_bytes: Column | int) -> int:
    """Sum ``row_bytes`` over a materialised table."""
    return df.agg(F.sum(F.lit(row_bytes))).first()[0] or 0


@dataclass(frozen=True)
class MultiPassRunner:
    """Runs a step in passes that each shuffle at most roughly ``most_bytes``.

    A pass's shuffle data is freed once its result is persisted.
    """

    most_bytes: int

    def needed(self, shuffle_bytes: int) -> int:
        """Return the number of passes for a step that shuffles ``shuffle_bytes`` in total."""
        return shuffle_bytes // self.most_bytes + 1

    def turns(self, key_cols: list[str], shuffle_bytes: int) -> list[Column]:
        """Return one filter predicate per pass. Each key in ``key_cols`` matches exactly one."""
        num_passes = self.needed(shuffle_bytes)
        return [
            F.pmod(F.xxhash64(*key_cols), F.lit(num_passes)) == pass_index
            for pass_index in range(num_passes)
        ]

    def run(
        self,
        step: Callable[[Column], DataFrame],
        key_cols: list[str],
        shuffle_bytes: int,
        persist: PersistFn,
    ) -> DataFrame:
        """Run ``step`` once per pass and union the persisted results."""
        return reduce(
            DataFrame.union,
            [
                persist(step(predicate))
                for predicate in self.turns(key_cols, shuffle_bytes)
            ],
        )
