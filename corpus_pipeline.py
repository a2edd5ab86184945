"""Convert raw documents to training sequences: filter, deduplicate, decontaminate and pack.

Each stage takes the Spark session, the previous stage's output, and the corpus directory containing
the labels and benchmark tables. All stages except the last preserve their input columns. See each
operator's docstring for how it handles nulls, duplicates and empty tables.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm import decontamination, jaccard, line_dedup, packing, quality
from tillhouse.llm.frames import read_table
from tillhouse.runtime.scratch import materialize_and_clean_up


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the co-trained classifiers flag as low quality or toxic."""
    return quality.remove_rejected(docs, read_table(spark, sf_dir, "labels"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that appear in ten or more documents, and documents containing only such lines."""
    return line_dedup.strip_boilerplate(docs).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each cluster of exact and near duplicates."""
    return jaccard.remove_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain benchmark text."""
    return decontamination.remove_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack 2,048-token sequences and return one row per piece, with its position and token IDs."""
    return packing.explode_sequence_pieces(
        packing.pack_sequences(docs, packing.load_vocabulary())
    )


STAGES = [
    ("quality classifier", filter_quality),
    ("line dedup", drop_repeated_lines),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus, materializing each result in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_and_clean_up(spark, partial(stage, spark, docs, sf_dir))
    return docs
