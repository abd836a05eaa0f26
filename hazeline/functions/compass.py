"""Circular arithmetic for wind directions, which wrap around: 350° is close to 10°."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import atan2, floor, lit, pmod, when

_NORTH_TOLERANCE_DEG = 1e-6


def compass_sector(degrees: Column, num_sectors: int) -> Column:
    """Return the sector index, clockwise from 0 centred on north. Lower bounds are inclusive."""
    width = 360 / num_sectors
    return pmod(floor((degrees + width / 2) / width), lit(num_sectors)).cast("int")


def bearing(east: Column, north: Column) -> Column:
    """Return a vector's bearing in [0, 360). Rounding error near north gives 0, not 359.99."""
    angle = F.degrees(atan2(east, north))
    return when(F.abs(angle) <= _NORTH_TOLERANCE_DEG, 0.0).otherwise(
        pmod(angle, lit(360))
    )
