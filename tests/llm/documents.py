"""Small synthetic corpora and the edge-case rows that every operator must handle."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.session import create_small_dataframe

SCHEMA = "doc_id long, text string, lang string, source string"

_SYLLABLES = [
    a + b for a in "bdfgklmnprstvz" for b in ("a", "e", "i", "o", "u", "é", "an", "or")
]
# Column names that the operators use internally.
_CONFLICTING_COLUMNS = (
    "doc text_hash node group bucket block line lines size key slot shard position digest kept "
    "count rows pos id ids start epoch failed_rules removed_lines virtual_slot _salt a.b"
).split()


def words(seed: int, count: int) -> list[str]:
    """Generate random words of two or three syllables."""
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(2, 3))) for _ in range(count)]


def generate_text(seed: int, num_words: int = 80) -> str:
    """Generate one line of random words."""
    return " ".join(words(seed, num_words)) + "."


def replace_random_words(text: str, seed: int, num_edits: int = 1) -> str:
    """Return the text with randomly chosen words replaced."""
    rng, tokens = random.Random(seed), text.split(" ")
    for word in words(-seed - 1_000_000, num_edits):
        tokens[rng.randrange(len(tokens))] = word
    return " ".join(tokens)


LONG_TEXT = generate_text(900, 150_000)

EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \n\t"),
    (4, generate_text(4)),
    (4, generate_text(4)),
    (5, generate_text(5)),
    (5, generate_text(55)),
    (None, generate_text(5)),
    (None, generate_text(6)),
    (-7, "数据 😀 ünï\r\n\0 end "),
    (8, LONG_TEXT),
]


def make_corpus(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a corpus from ``(id, text[, lang[, source]])`` rows, adding conflicting columns."""
    docs = create_small_dataframe(
        spark, [(*row, None, None)[:4] for row in rows], SCHEMA
    )
    return docs.withColumns({name: F.lit("extra") for name in _CONFLICTING_COLUMNS})


def reference_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
