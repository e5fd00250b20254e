"""Each operator applied to all of ``<data_dir>/documents.parquet``, as ``job(spark, data_dir)``.

A job that stores something takes ``output_dir`` and otherwise uses a new folder under
``spark.checkpoint.dir``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm import (
    fuzzy_lines,
    language,
    mixing,
    near_duplicates,
    pieces,
    quality,
    sharding,
    substrings,
    training_order,
)
from blotter.llm.corpus import DOCUMENTS
from blotter.llm.hash_index import HashIndex
from blotter.operators.skew import repartition_small_scan
from blotter.session import new_scratch_path, through_table


def _read_repartitioned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(DOCUMENTS.read(spark, data_dir), "doc_id")


def training_order_shards(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write the corpus as shuffled sequences of 2,048 token ids and return one row per slot."""
    docs = DOCUMENTS.read(spark, data_dir)
    return training_order.write_training_order(
        docs, output_dir or new_scratch_path(spark)
    )


def pfair_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a corpus-length schedule, weighting each source by the square root of its size.

    Unscheduled documents are included with a null ``position``.
    """
    docs = DOCUMENTS.read(spark, data_dir)
    schedule = through_table(
        mixing.build_schedule(
            docs, mixing.compute_temperature_weights(mixing.count_by_source(docs))
        )
    )
    return schedule.unionByName(
        mixing.get_unscheduled_documents(docs, schedule), allowMissingColumns=True
    )


def sentencepiece_round_trip(
    spark: SparkSession, data_dir: str, *, model_path: str | None = None
) -> DataFrame:
    """Encode and decode every text, returning the token count and digests of both results."""
    return pieces.encode(
        _read_repartitioned_documents(spark, data_dir), model_path, decoded=True
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def weighted_minhash_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near-duplicate documents, and flag the one kept from each cluster."""
    return near_duplicates.cluster_near_duplicates(DOCUMENTS.read(spark, data_dir))


def _is_held_out() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(True))


def rank_order_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language after training on those that are not ``held_out``.

    The holdout set is a fifth of the documents, selected by id checksum, plus rows with a null id.
    """
    docs = _read_repartitioned_documents(spark, data_dir)
    predictions = language.identify_languages(
        docs, language.learn_profiles(docs.filter(~_is_held_out()))
    )
    return predictions.select(
        "doc_id", _is_held_out().alias("held_out"), "lang_pred", "score"
    )


def virtual_slot_shards(
    spark: SparkSession,
    data_dir: str,
    *,
    shards: int = 40,
    output_dir: str | None = None
) -> DataFrame:
    """Assign documents to shards of near-equal byte size. ``slot`` is the position in the shard.

    Assignment depends on record sizes, so ``grown_shard`` cannot be derived from the id alone
    and is null.
    """
    records = through_table(
        sharding.compute_record_metadata(DOCUMENTS.read(spark, data_dir))
    )
    slot_map = sharding.rebalance(
        records, output_dir or new_scratch_path(spark), shards
    )
    return sharding.assign_shards(records, slot_map).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("position").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
        F.lit(slot_map.version).alias("map_version"),
    )


def fuzzy_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of an earlier line from each document."""
    deduplicated = fuzzy_lines.deduplicate_lines(DOCUMENTS.read(spark, data_dir))
    removed_count = F.size("removed_lines").cast("long").alias("n_removed_lines")
    return deduplicated.select("doc_id", removed_count, "removed_lines", "text")


def hash_index_dedup(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Add the documents to a text hash index and report which copy of each is kept."""
    index = HashIndex(spark, output_dir or new_scratch_path(spark))
    return index.add(DOCUMENTS.read(spark, data_dir))


def quality_ledger(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write each document's quality metrics and failed rules, then apply the standard policy."""
    docs = _read_repartitioned_documents(spark, data_dir)
    evaluated = quality.apply_policy(
        quality.write_quality_metrics(docs, output_dir or new_scratch_path(spark))
    )
    base_metrics = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return evaluated.select(
        "doc_id",
        *base_metrics,
        (quality.BASE_POLICY.violations() != 0).alias("base_failed"),
        "kept",
        "reasons",
        "policy_version",
        "failed_rules",
        *(name for name in quality.QualityMetrics._fields if name not in base_metrics),
    )


def quality_rule_ablations(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each quality rule, count the documents and words that only that rule would reject."""
    return quality.compute_rule_ablations(quality_ledger(spark, data_dir))


def chunked_substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate passages within and across documents, and report the removed spans."""
    return substrings.deduplicate_passages(DOCUMENTS.read(spark, data_dir))
