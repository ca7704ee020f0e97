"""Hash fingerprints of long values and sets, for use as grouping and join keys.

Fingerprints are 128 bits wide: among a trillion distinct values, the probability of any collision
is about one in 10^15.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from hourbook.functions import ColumnOrName, as_column


def fingerprint(*values: ColumnOrName) -> Column:
    """Compute the fingerprint of a sequence of non-null values."""
    return F.struct(
        F.xxhash64(F.lit(1), *values).alias("high"),
        F.xxhash64(F.lit(2), *values).alias("low"),
    )


def set_fingerprint(member: ColumnOrName) -> Column:
    """Aggregate distinct fingerprints into a single set fingerprint without collecting them."""
    member = as_column(member)
    return fingerprint(F.bit_xor(member["high"]), F.bit_xor(member["low"]))
