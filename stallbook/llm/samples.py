"""Deterministic, size-limited sampling of labelled documents for model training."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallbook.functions.sql import exprs, literal
from stallbook.storage.scratch import materialize

MAX_LABELS = 1000


def deterministic_uniform(*columns: str) -> str:
    """Build a SQL expression that hashes `columns` to a uniform value in (0, 1), stable across task retries."""
    return (
        f"((shiftrightunsigned(xxhash64({', '.join(columns)}), 12) + 0.5D) / {2**52}D)"
    )


def sample_by_label(
    docs_df: DataFrame, labels_df: DataFrame, max_rows: int, max_bytes: int
) -> DataFrame:
    """Return a stratified sample of whole documents with their `label` and that label's row count, `population`.

    Labels are sampled evenly, as far as their documents allow, up to `max_rows` ids or `max_bytes` of text.
    Rows with a null id, label or text are excluded, as are texts larger than an eighth of `max_bytes`.
    Only ids are shuffled, never the document text.
    """
    valid_labels_df = labels_df.select("doc_id", "label").dropna().distinct()
    label_counts = (
        valid_labels_df.groupBy("label")
        .agg(*exprs(population="count(*)"))
        .limit(MAX_LABELS + 1)
        .toArrow()
    )
    if len(label_counts) > MAX_LABELS:
        raise ValueError(f"there are more than {MAX_LABELS} labels")
    with_counts_df = valid_labels_df.join(
        F.broadcast(docs_df.sparkSession.createDataFrame(label_counts)), "label"
    )
    candidates_df = with_counts_df.select(
        exprs("*", turn=f"population * {deterministic_uniform('doc_id')}")
    ).where(f"turn < {2 * max_rows}")
    sampled_ids_df = F.broadcast(
        candidates_df.orderBy("turn", "doc_id", "label").limit(max_rows)
    )
    texts_df = docs_df.select("doc_id", "text").where(
        f"octet_length(text) <= {max_bytes // 8}"
    )
    sample_df = materialize(
        texts_df.join(sampled_ids_df, "doc_id").withColumn(
            "bytes", F.octet_length("text")
        ),
        "sample",
    )

    bytes_by_key = sample_df.groupBy("turn").sum("bytes").toArrow().sort_by("turn")
    keys_within_budget = bytes_by_key["turn"].to_numpy()[
        np.cumsum(bytes_by_key[1].to_numpy()) <= max_bytes
    ]
    return sample_df.where(
        f"turn <= {literal(keys_within_budget.max(initial=0.0))}"
    ).drop("turn", "bytes")
