"""Pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the directory of the `documents`, `labels` and `benchmark`
tables. All but the last return the columns of `docs`. Edge cases are documented in each operator's module; in
short, the first stage drops null or empty texts, and rows with the same id and text are treated identically.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook.llm.decontamination import remove_contaminated
from stallbook.llm.jaccard_join import JaccardJoin
from stallbook.llm.line_dedup import remove_repeated_runs
from stallbook.llm.packing import pack_documents
from stallbook.llm.queries import fit_quality_model, read_table
from stallbook.llm.resampling import keep_resampled
from stallbook.llm.tokens import Vocabulary
from stallbook.storage.scratch import materialize


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that importance resampling selects as similar to the highly rated ones."""
    return keep_resampled(
        docs, fit_quality_model(docs, read_table(spark, sf_dir, "labels"))
    )


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate line sequences, drop documents left blank, and recompute `n_chars` if present."""
    deduped_df = remove_repeated_runs(docs).where(F.col("text").rlike(r"\S"))
    return (
        deduped_df.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else deduped_df
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near-duplicates."""
    return JaccardJoin().keep_one_per_class(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with benchmark text."""
    return remove_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokens of every document into training sequences."""
    return pack_documents(docs, Vocabulary())


STAGES = [
    ("quality", keep_quality),
    ("line_dedup", cut_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result in the shared directory for the next stage to read."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
