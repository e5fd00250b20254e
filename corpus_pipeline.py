"""Corpus pipeline from raw documents to token ids: filter, deduplicate, mix and encode.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last preserve their input columns. The first stage drops null and empty texts, and the third
removes duplicate rows; each operator documents how it handles other edge cases.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm import fuzzy_lines, mixing, near_duplicates, pieces, quality
from blotter.llm.corpus import DOCUMENTS
from blotter.session import new_scratch_path, scratch_tables, through_table


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the standard quality policy, including null and empty ones."""
    return quality.filter_accepted_documents(
        docs, quality.write_quality_metrics(docs, new_scratch_path(spark))
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate similar lines, keeping the first, and drop documents with no lines left.

    Null and empty texts pass through. ``n_chars`` is recomputed if present.
    """
    docs = fuzzy_lines.drop_duplicate_lines(docs)
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the first by id. Null text is treated as empty."""
    return near_duplicates.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave the sources without repeating documents, downsampling any dominant source.

    Text content is ignored, and rows with a null source are treated as a separate source.
    """
    schedule = mixing.build_schedule_from_sizes(
        docs, mixing.cap_source_sizes(mixing.count_by_source(docs))
    )
    return mixing.get_first_epoch(docs, schedule)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's SentencePiece ``ids`` (none for null text) and its decoded text's hash."""
    return pieces.encode(docs, decoded=True).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        "ids",
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("quality_rules", filter_by_quality),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("mix_sources", mix_sources),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``<sf_dir>/documents.parquet``, storing each result as Parquet."""
    docs = DOCUMENTS.read(spark, sf_dir)
    *intermediate_stages, (_, final_stage) = STAGES
    with scratch_tables(spark) as materialize:
        for _, stage in intermediate_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return through_table(final_stage(spark, docs, sf_dir))
