"""Filter a large table to a small set of keys, avoiding a shuffle and skipping most of the scan."""

from collections.abc import Sequence
from functools import cached_property
from heapq import nlargest
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from stallbook.operators.joins import materialize_distinct_keys

MAX_RANGES = 16
_BINS = 4096


class KeyRanges:
    """The distinct values of `key` in `df`, and at most `MAX_RANGES` ranges that cover them.

    Order numbers increase over time, so each file covers a narrow key range. The range predicates are pushed down
    to the Parquet reader to skip row groups, and a semi-join then keeps the exact matches. An outlier, such as an
    old order, gets its own range instead of widening the others. Non-integer keys use only the semi-join.
    """

    def __init__(self, df: DataFrame, key: str):
        self.key = key
        self.values = materialize_distinct_keys(df, key)

    def rows_in(self, df: DataFrame, column: str | None = None) -> DataFrame:
        """Return the rows of `df` whose `column` matches one of the keys. `column` defaults to the key column."""
        column = column or self.key
        if isinstance(self.values.schema[self.key].dataType, IntegralType):
            range_predicates = [
                f"{column} >= {low}L AND {column} <= {high}L"
                for low, high in self.ranges
            ]
            df = df.where(" OR ".join(range_predicates) or "false")
        return df.join(
            self.values.toDF("_wanted"), F.expr(f"{column} = _wanted"), "left_semi"
        )

    @cached_property
    def ranges(self) -> list[tuple[int, int]]:
        """The inclusive (min, max) bounds of each range, in ascending order."""
        min_max_aggs = F.min(self.key), F.max(self.key)
        min_key, max_key = self.values.select(*min_max_aggs).first()
        if min_key is None:
            return []
        # Binning limits the collect to `_BINS` + 1 rows, regardless of the number of keys.
        bin_id = F.shiftright(self.key, ((max_key - min_key) // _BINS).bit_length())
        bins = self.values.dropna().groupBy(bin_id).agg(*min_max_aggs).collect()
        return _split_at_widest_gaps(sorted((low, high) for _, low, high in bins))


def _split_at_widest_gaps(bounds: Sequence[tuple[int, int]]) -> list[tuple[int, int]]:
    splits = nlargest(
        MAX_RANGES - 1,
        range(1, len(bounds)),
        key=lambda i: bounds[i][0] - bounds[i - 1][1],
    )
    return [
        (bounds[start][0], bounds[stop - 1][1])
        for start, stop in pairwise([0, *sorted(splits), len(bounds)])
    ]
