"""Fixed numeric range buckets (bands) for partitioning a sort without sampling the data."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, floor, least, lit, log2, when

# Upper bound on the absolute base-2 logarithm of any finite, positive double.
_LOG_RANGE = 1075


def log_band(number: Column, bands_per_octave: int) -> Column:
    """Return a monotonically non-decreasing band index, with `bands_per_octave` bands per power of two.

    Floating-point values are also logarithmically spaced, so each band contains a bounded number of
    distinct values. The result is within +/- 2^12 * `bands_per_octave`.
    """
    shifted_log = least(log2(F.abs(number)), lit(_LOG_RANGE)) + _LOG_RANGE
    band = floor(shifted_log * bands_per_octave)
    return coalesce(when(number > 0, band).when(number < 0, -band), lit(0))
