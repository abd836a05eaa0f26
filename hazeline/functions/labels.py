"""Status labels that explain missing particulate values, and the field action for each."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, isnotnull, lit, when

from hazeline.config import Settings

# Label values expected by the dashboard. An OPC is an optical particle counter.
OK = "ok"
OFFLINE = "offline"
OPC_DOWN = "opc_down"
THERMAL_CUTOFF = "thermal_cutoff"
NO_PM = "no_pm"
PM_REASONS = (OK, OPC_DOWN, THERMAL_CUTOFF, NO_PM)

# Live status depends only on a sensor's last reading, last PM value and last overheating.
STATUS_TIMESTAMP_COLUMNS = ["last_seen", "last_pm", "last_hot"]

# A thermal cut-off clears automatically, so it needs no action.
FIELD_ACTIONS = {OFFLINE: "site_visit", OPC_DOWN: "service_call", NO_PM: "investigate"}


def pm_reason(has_pm: Column, counter_alive: Column, hot: Column) -> Column:
    """Return `OK` if PM is present, or the reason it is missing. Null conditions count as false.

    Temperature alone can't distinguish a thermal cut-off from a failed particle counter, which
    also gets hot. A cut-off is reported only if the counter was working at a nearby time.
    """
    missing_reason = when(hot, THERMAL_CUTOFF).otherwise(NO_PM)
    return when(has_pm, OK).when(counter_alive, missing_reason).otherwise(OPC_DOWN)


def reading_status_timestamps(settings: Settings) -> list[Column]:
    """Return the reading's timestamp for each applicable `STATUS_TIMESTAMP_COLUMNS`, else null."""
    event_time = col("timestamp")
    is_hot = col("temp") >= settings.thermal_limit_c
    return [event_time, when(isnotnull("pm25"), event_time), when(is_hot, event_time)]


def status_at(
    now: Column, settings: Settings, timestamps: Iterable[Column] | None = None
) -> Column:
    """Derive a sensor's live status from `timestamps` (default: `STATUS_TIMESTAMP_COLUMNS`)."""
    last_seen, last_pm, last_hot = timestamps or map(col, STATUS_TIMESTAMP_COLUMNS)
    recent_start = now - lit(settings.recent_window)
    reason = pm_reason(
        has_pm=last_pm >= recent_start,
        counter_alive=last_pm >= now - lit(settings.recovery_window),
        hot=last_hot >= recent_start,
    )
    return when(last_seen >= now - lit(settings.offline_after), reason).otherwise(
        OFFLINE
    )


def field_action(status: Column) -> Column:
    """Map a status to its field action, or null if none is needed."""
    return coalesce(
        *[when(status == name, action) for name, action in FIELD_ACTIONS.items()]
    )
