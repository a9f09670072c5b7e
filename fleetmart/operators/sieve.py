"""A DataFrame-backed Bloom filter for prefiltering the large side of a join before the shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetmart.functions.expressions import aliased_columns

# 64 million bits, giving a false positive rate of about 1% with five million members.
CELLS = 2**20
# Above this many members, most non-members are false positives.
CAPACITY = 32 * CELLS


class Sieve:
    """A Bloom filter built from `members` on `key`, a SQL expression for a 64-bit hash.

    The broadcast table has at most `cells` rows of two longs, regardless of the number of members. A saturated
    filter excludes fewer rows but never produces false negatives.
    """

    def __init__(self, members: DataFrame, key: str, cells: int = CELLS) -> None:
        bitmask = " | ".join(
            f"shiftleft(1L, int(shiftright({key}, {shift}) & 63))"
            for shift in (40, 46, 52, 58)
        )
        cell_index = f"pmod({key}, {cells}L)"
        self._cells = F.broadcast(
            members.groupBy(*aliased_columns(_cell=cell_index)).agg(
                *aliased_columns(_bits=f"bit_or({bitmask})")
            )
        )
        self._is_suspect = F.expr(f"{cell_index} = _cell AND ({bitmask}) & ~_bits = 0")

    def suspects(self, df: DataFrame) -> DataFrame:
        """Return rows whose key may be in the filter, including false positives."""
        return df.join(self._cells, self._is_suspect, "semi")

    def cleared(self, df: DataFrame) -> DataFrame:
        """Return rows whose key is definitely not in the filter."""
        return df.join(self._cells, self._is_suspect, "anti")
