"""Near-duplicate document detection using weighted MinHash over TF-IDF shingles.

A shingle's weight is its term frequency times ``1 + ln((1 + N) / (1 + df))``, where N and df count
distinct texts across the corpus, so boilerplate contributes less to similarity than content does.
Candidate pairs that match in an LSH band are verified by their exact weighted Jaccard similarity.

The content of a frequently copied text has a low IDF, so the edits would dominate the weights.
Texts are therefore also hashed and compared without weights, and the higher of the two similarities
is used. A pair that shares enough shingles is linked regardless of its cluster's size.

Exact document frequencies prune most of the work without changing the result. Shingles unique to
one text can only lower its similarity, so they are collapsed into one. A text with more of them
than the threshold allows, by both weight and count, cannot match and is not sketched at all.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.errors import ConfigurationError
from blotter.llm import buckets, tallies, weighted_sets
from blotter.llm.batches import bounds_of
from blotter.llm.corpus import corpus_sort_key, doc_id, row_id, sanitised_text
from blotter.llm.weighted_sets import TOLERANCE, Postings
from blotter.operators.skew import join_lookup, join_stored_lookup
from blotter.session import PersistFn, scratch_tables, through_table

_SKETCH_FIELDS = {
    "digest": "binary",
    "rarity": "double",
    "cost": "int",
    "shingles": "int",
    "keys": "binary",
    "weights": "binary",
    "bands": "array<long>",
}


@dataclass(frozen=True)
class NearDuplicateConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    The default bands miss one pair in 14,000 at the threshold and one in a million at 0.85.
    ``part_shingles`` sets the size of the tiles that a large bucket is split into for comparison.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 24
    band_samples: int = 5
    part_shingles: int = 100_000

    def __post_init__(self):
        sizes = self.shingle_words, self.bands, self.band_samples, self.part_shingles
        if min(sizes) < 1 or not 0 < self.threshold <= 1:
            raise ConfigurationError(
                "Sizes must be positive and the threshold above 0, up to 1"
            )


def _digest() -> Column:
    return F.unhex(F.sha2(sanitised_text(), 256)).alias("digest")


def _sketch_block(
    block: pa.Table,
    postings: Postings,
    df: np.ndarray,
    texts: int,
    matching: NearDuplicateConfig,
) -> dict:
    weights = postings.counts * (1 + np.log((1 + texts) / (1 + df)))
    total_weight = np.bincount(postings.rows, weights)
    unique_weight = np.bincount(postings.rows, weights * (df == 1))
    sizes = np.bincount(postings.rows)
    num_shared = np.bincount(postings.rows, df > 1)
    offsets = bounds_of(sizes)
    num_samples = matching.bands * matching.band_samples
    cutoff = matching.threshold - TOLERANCE
    sketches = {name: [] for name in _SKETCH_FIELDS}
    for row in np.flatnonzero(
        (total_weight - unique_weight > cutoff * total_weight)
        | (num_shared > cutoff * sizes)
    ):
        row_slice = slice(offsets[row], offsets[row + 1])
        digest = block["digest"][row].as_py()
        keys = postings.keys[row_slice][df[row_slice] > 1]
        values = weights[row_slice][df[row_slice] > 1]
        if unique_weight[row]:
            keys = np.append(keys, np.uint64(xxhash.xxh3_64_intdigest(digest)))
            values = np.append(values, unique_weight[row])
        values = values.astype(np.float32)
        samples = np.append(
            weighted_sets.weighted_minhash(keys, values, num_samples),
            weighted_sets.minhash(postings.keys[row_slice], num_samples),
        )
        sketches["digest"].append(digest)
        sketches["rarity"].append(-np.log(df[row_slice]).mean())
        sketches["cost"].append(len(keys))
        sketches["shingles"].append(sizes[row])
        sketches["keys"].append(keys.tobytes())
        sketches["weights"].append(values.tobytes())
        sketches["bands"].append(weighted_sets.band_keys(samples, 2 * matching.bands))
    return sketches


def _compute_sketches(
    docs: DataFrame, texts: DataFrame, matching: NearDuplicateConfig
) -> DataFrame:
    """Compute the weighted set and band keys of each distinct text that could have a match."""
    duplicated_texts = texts.filter(F.col("copies") > 1).selectExpr(
        "digest", "first.doc_id AS first_id"
    )
    rows = docs.select(doc_id(), _digest(), sanitised_text())
    rows = join_stored_lookup(
        rows, duplicated_texts, ["digest"], spread_by=["doc_id"], how="left"
    )
    first_occurrences = rows.filter(
        F.col("first_id").isNull() | (F.col("doc_id") == F.col("first_id"))
    )

    def deduplicate(block: pa.Table) -> pa.Table:
        return block.group_by("digest", use_threads=False).aggregate(
            [("text", "first")]
        )

    def count_shingles(block: pa.Table) -> Postings:
        return weighted_sets.shingle_postings(
            deduplicate(block)["text_first"], matching.shingle_words
        )

    build_sketches = partial(_sketch_block, texts=texts.count(), matching=matching)
    return tallies.map_blocks_with_totals(
        first_occurrences.select("digest", "text"),
        blocks=tallies.count_blocks(docs),
        spread_by=["digest"],
        tally=count_shingles,
        combine=np.add,
        finish=lambda block, postings, df: build_sketches(
            deduplicate(block), postings, df
        ),
        schema=", ".join(
            f"{name} {data_type}" for name, data_type in _SKETCH_FIELDS.items()
        ),
    )


def _cluster_sketches(
    sketches: DataFrame, matching: NearDuplicateConfig, persist: PersistFn
) -> DataFrame:
    """Assign a cluster ``group`` to each sketched ``digest``.

    The text whose shingles are most common in the corpus is chosen as the leader.
    """
    shingle_sets = sketches.select("node", "shingles", "keys", "weights")

    def verify_candidates(candidates: DataFrame, group_cols: list[str]) -> DataFrame:
        def find_edges(table: pa.Table) -> pa.Table:
            return weighted_sets.find_spanning_edges(table, matching.threshold)

        candidate_sets = join_lookup(
            persist(candidates), shingle_sets, ["node"], spread_by=group_cols
        )
        return candidate_sets.groupBy(*group_cols).applyInArrow(
            find_edges, "one long, other long"
        )

    def compare_with_leaders(followers: DataFrame) -> DataFrame:
        pairs = followers.selectExpr(
            "item.node AS follower", "leader.node AS leader"
        ).distinct()
        endpoints = pairs.withColumn("node", F.explode(F.array("follower", "leader")))
        candidates = endpoints.selectExpr(
            "*", "node AS group", "node = follower AS is_stray"
        )
        return verify_candidates(candidates, ["follower", "leader"])

    def compare_in_tiles(tiles: DataFrame) -> DataFrame:
        return verify_candidates(
            tiles.select(*buckets.TILE_KEY, "item.node", "group", "is_stray"),
            buckets.TILE_KEY,
        )

    item = F.struct("rarity", "node", "cost")
    roots = buckets.find_connected_components(
        sketches.select(item.alias("item"), F.explode("bands").alias("bucket")),
        persist,
        compare_with_leaders=compare_with_leaders,
        compare_in_tiles=compare_in_tiles,
        part_cost=matching.part_shingles,
    )
    sketches_with_roots = sketches.join(roots, "node", "left")
    return persist(
        sketches_with_roots.select("digest", F.coalesce("root", "node").alias("group"))
    )


def _assign_clusters(docs: DataFrame, matching: NearDuplicateConfig) -> DataFrame:
    """Return each ``row`` with ``doc_id``, ``digest``, ``class_size`` and its cluster's ``first``."""
    with scratch_tables(docs.sparkSession) as persist:
        rows = persist(docs.select(doc_id(), _digest(), row_id().alias("row")))
        first_row = F.min(corpus_sort_key("digest", "row")).alias("first")
        texts = persist(
            rows.groupBy("digest").agg(first_row, F.count("*").alias("copies"))
        )
        sketches = persist(
            _compute_sketches(docs, texts, matching).withColumn("node", row_id())
        )
        texts = texts.join(
            _cluster_sketches(sketches, matching, persist), "digest", "left"
        )
        cluster_stats = (
            texts.filter(F.col("group").isNotNull())
            .groupBy("group")
            .agg(
                F.min("first").alias("group_first"), F.sum("copies").alias("group_size")
            )
        )
        clusters = join_stored_lookup(
            texts, persist(cluster_stats), ["group"], spread_by=["digest"], how="left"
        )
        clusters = clusters.select(
            "digest",
            F.coalesce("group_first", "first").alias("first"),
            F.coalesce("group_size", "copies").alias("class_size"),
        )
        return through_table(
            join_lookup(rows, persist(clusters), ["digest"], spread_by=["row"])
        )


def cluster_near_duplicates(
    docs: DataFrame, matching: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Cluster documents, returning ``doc_id``, ``class_id``, ``class_size`` and ``kept`` per row.

    A cluster is a connected component of identical or similar full texts, and ``class_id`` is its
    lowest id. Exactly one row per cluster is marked ``kept``, even if that row is duplicated.

    Case and ASCII punctuation are ignored. A text shorter than the shingle size is one shingle. A
    text without words matches only its exact duplicates, and null is treated as empty. Null ids
    sort last. Empty input gives an empty result.
    """
    return _assign_clusters(docs, matching).selectExpr(
        "doc_id", "first.doc_id AS class_id", "class_size", "row = first.row AS kept"
    )


def drop_near_duplicates(
    docs: DataFrame, matching: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Return one unmodified row per cluster, as selected by ``cluster_near_duplicates``."""
    join_keys = ["doc_id", "digest"]
    is_duplicate_of_first = F.expr("doc_id <=> first.doc_id AND digest = first.digest")
    duplicates = _assign_clusters(docs, matching).filter("row != first.row")
    duplicates = through_table(
        duplicates.select(
            *join_keys, is_duplicate_of_first.alias("one_stays")
        ).distinct()
    )
    keyed_docs = docs.select(doc_id(), _digest(), F.struct("*").alias("doc"))
    flagged_docs = join_stored_lookup(
        keyed_docs, duplicates, join_keys, spread_by=[], how="left"
    )
    deduplicated = flagged_docs.filter(F.col("one_stays").isNull())
    if not duplicates.filter("one_stays").isEmpty():
        deduplicated = deduplicated.union(
            flagged_docs.filter("one_stays").dropDuplicates(join_keys)
        )
    return deduplicated.select("doc.*")
