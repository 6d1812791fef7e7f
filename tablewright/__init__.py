"""tablewright: composable PySpark DataFrame operators and jobs.

Operators are plain functions from DataFrames to a DataFrame (usable with
``df.transform``); jobs in :mod:`tablewright.plans` bind them to named tables
under a folder and return the result as a lazy DataFrame.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]


def _ship_by_value() -> None:
    """Pickle this package's functions by value, so Python tasks do not need it installed."""
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
