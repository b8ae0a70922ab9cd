"""Checksums for testing whether two groups contain the same rows without joining them."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr

from farelake.functions.text import quoted

# Sum row hashes in three chunks, each small enough not to overflow a bigint over four trillion rows.
_PARTS, _PART_BITS = 3, 21


def fingerprint(columns: Sequence[str]) -> Column:
    """Aggregate a group's rows into an order-independent checksum that accounts for duplicates.

    Hashes are summed rather than XORed, because two identical rows would cancel out under XOR.
    """
    # Spark's hash skips nulls, so add null flags to detect a value swapping places with an adjacent null.
    row_hash = f"xxhash64({', '.join(f'{name}, {name} IS NULL' for name in map(quoted, columns))})"
    chunk_sums = [
        f"sum(shiftright({row_hash}, {i * _PART_BITS}) & {2**_PART_BITS - 1})"
        for i in range(_PARTS)
    ]
    return expr(f"array(count(*), {', '.join(chunk_sums)})")
