"""Registry of snapshot queries by name, used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from hazeline.queries import (
    archive,
    calibration,
    ingest,
    publish,
    quality,
    streams,
    study,
    wind,
)


def discover_snapshot_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the query functions whose first parameters are `spark` and `data_dir`, by name."""
    return {
        name: function
        for module in (
            ingest,
            quality,
            calibration,
            publish,
            archive,
            wind,
            study,
            streams,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
