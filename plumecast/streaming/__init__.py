"""Structured Streaming jobs that update tables incrementally.

Each job takes a streaming DataFrame and an output folder and returns the started query. By default it stops
after processing all available data; with an `interval` such as "1 minute" it keeps running. When restarted
on the same folder, it resumes from its checkpoint without double counting.
"""

from plumecast.streaming.alerts import read_tail_alerts, start_tail_alerts
from plumecast.streaming.forecast_errors import (
    read_forecast_errors,
    start_forecast_errors,
)
from plumecast.streaming.means import start_daily_means
from plumecast.streaming.tensor_monitor import read_tensor_monitor, start_tensor_monitor

__all__ = [
    "read_forecast_errors",
    "read_tail_alerts",
    "read_tensor_monitor",
    "start_daily_means",
    "start_forecast_errors",
    "start_tail_alerts",
    "start_tensor_monitor",
]
