"""calorix: sensor time-series analytics on Spark.

The library reads temperature readings from a message topic (or a table of
captured topic records), decodes and validates them, downsamples them to
per-second means, flags sensors that leave a rolling three-sigma band, finds
seasonal outliers per sensor-day with the (Seasonal Hybrid) generalized ESD
test, and builds the status and ranking tables behind an operations map.

Every public operator is a ``DataFrame -> DataFrame`` function; the jobs in
:mod:`calorix.plans` wire them to tables and sinks.
"""

__version__ = "0.1.0"


def _ship_task_code() -> None:
    """Send calorix functions used inside tasks by value, so executors need not have it installed."""
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_task_code()
