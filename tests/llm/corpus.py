"""Helpers for building small test corpora. All text is synthetic."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t ",
    "?!",
    "x",
    "naïve 東京 🙂  done",
    "w" * 70_000,
    "a b " * 30_000,
]


def make_df(spark, rows, partitions=3, **column_types):
    """Create a DataFrame from tuples with the given Arrow column types and number of partitions."""
    table = pa.Table.from_pylist(
        [dict(zip(column_types, row)) for row in rows], pa.schema(column_types)
    )
    return spark.createDataFrame(table).repartition(partitions)


def make_documents_df(spark, rows, partitions=3):
    """Create a DataFrame from (doc_id, text) pairs."""
    return make_df(spark, rows, partitions, doc_id="int64", text="string")


def with_clashing_columns(docs, *names):
    """Add columns whose names collide with the operators' internal columns, each with its own name as its value."""
    return docs.selectExpr(
        "*", *(f"'{name}' AS `{name}`" for name in (*names, "_salt", "odd.name"))
    )


def read_sample_rows(folder, table, *columns):
    """Read the given columns of a sample table as tuples."""
    return list(
        zip(
            *pq.read_table(f"{folder}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def random_words(seed, count, alphabet="abcdefghijklm"):
    """Generate a reproducible list of `count` random words."""
    rng = random.Random(seed)
    return ["".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(count)]


def split_words(text):
    """Lowercase ASCII letters and tokenize `text` into words using a regular expression."""
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )
