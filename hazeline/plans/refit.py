"""Build a deployable coefficient file from a co-location study."""

from pyspark.sql import DataFrame

from hazeline.config import DEFAULTS, Settings
from hazeline.operators.fitting import build_deployable_curves
from hazeline.session import freeze
from hazeline.sources.curve_file import read_curves, write_curves


def refit_curves(
    pairs: DataFrame, devices: DataFrame, path: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit new curves, write them to `path` and return them as a scheduled run would load them."""
    # Materialise first: the sort samples its input, which would otherwise compute every fit twice.
    write_curves(freeze(build_deployable_curves(pairs, devices, settings)), path)
    return read_curves(pairs.sparkSession, path)
