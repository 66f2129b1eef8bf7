"""Bitmaps as tables of 64-bit cells, in DataFrame functions alone.

A few bits per document are small enough to be sent to the texts, which then need no shuffle.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.scratch import materialize

# The most cells that are broadcast: 8 MB of bits, in a hash table of several times that size.
MAX_CELLS = 2**20


def build_bitmap(rows: DataFrame, cell: Column, *places: Column) -> DataFrame:
    """The ``bits`` of each ``cell`` in use. A row sets those at its ``places``, modulo 64.

    Joins broadcast a bitmap of up to ``MAX_CELLS`` cells, and treat a larger one like any table.
    """
    masks = (
        F.call_function("shiftleft", F.lit(1).cast("long"), _bit_index(place))
        for place in places
    )
    bits = F.bit_or(reduce(lambda a, b: a.bitwiseOR(b), masks))
    cells = materialize(
        rows.groupBy(cell.alias("cell")).agg(bits.alias("bits")), "bitmap"
    )
    return F.broadcast(cells) if cells.count() <= MAX_CELLS else cells


def is_set(bits: Column, place: Column) -> Column:
    """Whether a cell has the bit at ``place``, modulo 64. A null cell has none."""
    return F.getbit(bits, _bit_index(place)).eqNullSafe(1)


def _bit_index(place: Column) -> Column:
    return place.bitwiseAND(63).cast("int")
