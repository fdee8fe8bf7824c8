"""Run each operator with its production parameters on the full tables at `<data_dir>/<table>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from stallbook.functions.sql import exprs
from stallbook.llm import (
    decontamination,
    line_dedup,
    packing,
    resampling,
    token_files,
    top_k,
    warc,
)
from stallbook.llm.arrays import MB
from stallbook.llm.jaccard_join import JaccardJoin
from stallbook.llm.language_id import fit_languages
from stallbook.llm.samples import sample_by_label
from stallbook.llm.tokens import Vocabulary
from stallbook.llm.toxicity import fit_toxicity
from stallbook.settings import DEFAULT_NOW
from stallbook.storage.scratch import new_scratch_path

_HELD_OUT_FOR_TOXICITY = "crc32(binary(string(doc_id))) % 3 = 1"
_HELD_OUT_FOR_LANGUAGE = "crc32(binary(string(doc_id))) % 5 = 0"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table: `documents`, `labels`, `benchmark`, `pages` or `embeddings`."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def fit_quality_model(
    docs_df: DataFrame,
    labels_df: DataFrame,
    max_rows: int = 30_000,
    max_bytes: int = 128 * MB,
) -> resampling.ImportanceModel:
    """Fit an importance model targeting a sample of `quality` 1 documents, capped by `max_rows` and `max_bytes`."""
    high_quality_df = labels_df.where("quality = 1").select(
        exprs("doc_id", label="quality")
    )
    return resampling.ImportanceModel.fit(
        sample_by_label(docs_df, high_quality_df, max_rows, max_bytes), docs_df
    )


def huffman_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip all documents through Huffman-coded token files and return their positions and checksums."""
    folder = new_scratch_path(spark, "token-files")
    token_files.write_token_files(
        read_table(spark, data_dir, "documents"), folder, Vocabulary()
    )
    stored_df = token_files.read_token_files(spark, folder)
    return stored_df.select(
        exprs("doc_id", "start", "n_tokens", ids_crc32="crc32(ids)")
    )


def indexed_web_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, read them back through the capture index, and return each record's metadata."""
    pages_df = read_table(spark, data_dir, "pages")
    folder = new_scratch_path(spark, "web-archive")
    warc.write_archives(pages_df, folder, DEFAULT_NOW)
    payload_cols = exprs(
        payload_bytes="bigint(length(payload))", payload_digest="sha2(payload, 256)"
    )
    return warc.fetch_urls(pages_df, folder).select(
        "page_id", *payload_cols, "record_type", "refers_to"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark overlap, a summary of the matched items, and a contamination flag."""
    docs_df, benchmark_df = (
        read_table(spark, data_dir, table) for table in ("documents", "benchmark")
    )
    item_cols = exprs(
        n_items="bigint(size(item_ids))",
        items_sha256="sha2(array_join(item_ids, ','), 256)",
    )
    overlap_df = decontamination.compute_benchmark_overlap(docs_df, benchmark_df)
    return overlap_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        *item_cols,
        "contaminated",
        "longest_match",
        "longest_start",
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the placement of each document chunk in training sequences of 512 to 8,192 tokens."""
    return packing.pack_documents(
        read_table(spark, data_dir, "documents"), Vocabulary()
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic sentences. A third of the labels is held out from training."""
    docs_df, labels_df = (
        read_table(spark, data_dir, table) for table in ("documents", "labels")
    )
    train_labels_df = labels_df.where(f"NOT {_HELD_OUT_FOR_TOXICITY}").select(
        exprs("doc_id", label="toxic")
    )
    prediction_cols = exprs(
        held_out=_HELD_OUT_FOR_TOXICITY, score="score", predicted="int(score >= 0.7D)"
    )
    return (
        fit_toxicity(docs_df, train_labels_df)
        .score(docs_df)
        .select("doc_id", *prediction_cols, "sentences")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and per-language spans. A fifth of the documents is held out from training."""
    docs_df = read_table(spark, data_dir, "documents")
    train_labels_df = docs_df.where(f"NOT {_HELD_OUT_FOR_LANGUAGE}").select(
        exprs("doc_id", label="lang")
    )
    prediction_cols = exprs(held_out=_HELD_OUT_FOR_LANGUAGE, lang_pred="lang")
    return (
        fit_languages(docs_df, train_labels_df)
        .label(docs_df)
        .select("doc_id", *prediction_cols, "score", "spans")
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen runs of lines from each document and report which lines were removed."""
    return line_dedup.build_repeated_run_report(
        read_table(spark, data_dir, "documents")
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count (five-word shingles, Jaccard threshold 0.8)."""
    return JaccardJoin().classes(read_table(spark, data_dir, "documents"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five other vectors by inner product for each vector whose id is divisible by 50."""
    vectors_df = top_k.quantize(read_table(spark, data_dir, "embeddings"))
    return top_k.top_inner_products(vectors_df.where("vec_id % 50 = 0"), vectors_df)


def quality_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight against the high-quality target and whether resampling selects it."""
    docs_df, labels_df = (
        read_table(spark, data_dir, table) for table in ("documents", "labels")
    )
    return resampling.resample(docs_df, fit_quality_model(docs_df, labels_df))
