"""martforge: a daily batch load from dirty operational sources to a star schema, on Spark.

The package is layered the way a data team maintains such a job:

* ``functions``  - Column -> Column helpers (date layouts, money, spike tests).
* ``operators``  - DataFrame -> DataFrame building blocks (deduplication, time-series
  repair, type-2 history repair, point-in-time joins, dense surrogate keys, integrity checks).
* ``sources``    - readers for the source formats and the snapshot store the layers are written to.
* ``plans``      - the stage compositions: cleaning, conforming, warehouse and reports.
* ``streaming``  - Structured Streaming variants that keep the same tables current.
* ``jobs``       - runnable jobs, each taking ``(spark, source_dir)`` and returning a DataFrame.
"""

__version__ = "0.1.0"


def _ship_code_by_value() -> None:
    """Pickle this package's functions by value, so Python code run on executors (Arrow
    batch functions, the database reader) works even where the package is not installed."""
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_code_by_value()
