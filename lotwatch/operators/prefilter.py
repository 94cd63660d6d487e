"""Leaving out rows that cannot match before a join shuffles them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits over all buckets, as powers of two: 8 MB by default and never more than 64 MB.
USUAL_BITS, MOST_BITS = 26, 29
#: Bytes of the bitmap of one bucket.
BUCKET_BYTES = 4096


def bits_for(keys: int) -> int:
    """The power of two that leaves about eight bits for each of so many keys, within bounds."""
    return min(max((8 * keys).bit_length(), 20), MOST_BITS)


def may_match(rows: DataFrame, keys: DataFrame, column: str, bits: int = USUAL_BITS, matching: bool = True) -> DataFrame:
    """Rows whose ``column`` may be among the keys, by a bitmap of 2 ** ``bits`` hashed keys.

    With ``matching`` false, all the other rows, whose ``column`` is surely not among them.

    Never loses a match; a full join must follow, as other rows can pass. The
    bitmap's size is bounded, so that it can always be broadcast; with very many
    keys it only lets more rows pass.
    """
    place = F.pmod(F.xxhash64(column), F.lit(1 << min(bits, MOST_BITS)))
    bitmaps = keys.where(F.col(column).isNotNull()).select(place.alias("_place")).groupBy(F.bitmap_bucket_number("_place").alias("_bucket"))
    bitmaps = bitmaps.agg(F.bitmap_construct_agg(F.bitmap_bit_position("_place")).alias("_bits"))
    # As 32-bit numbers, of which a row reads the one that holds its bit.
    number = F.transform(
        F.sequence(F.lit(1), F.lit(BUCKET_BYTES), F.lit(4)),
        lambda i: F.conv(F.hex(F.call_function("substring", F.col("_bits"), i, F.lit(4))), 16, 10).cast("long"),
    )
    signed = F.transform(number, lambda n: F.when(n < 1 << 31, n).otherwise(n - (1 << 32)).cast("int"))
    bitmaps = bitmaps.select("_bucket", signed.alias("_numbers"))
    at = F.bitmap_bit_position(place).cast("int")
    shift = (3 - F.shiftright(at, 3).bitwiseAND(3)) * 8 + at.bitwiseAND(7)
    is_set = F.call_function("shiftright", F.get("_numbers", F.shiftright(at, 5)), shift).bitwiseAND(1) == 1
    return rows.join(F.broadcast(bitmaps), (F.bitmap_bucket_number(place) == F.col("_bucket")) & is_set, "left_semi" if matching else "left_anti")
