"""tessera: data-lake jobs for a mobile operator, written as Spark DataFrame plans.

Subpackages:

* ``functions``  column expressions (log-line parsing, geohash, text, dates)
* ``operators``  DataFrame -> DataFrame building blocks (keyed tables, as-of join,
  statistics, cleaning, reports)
* ``sources``    file, JDBC and catalog input/output
* ``streaming``  Structured Streaming jobs (restartable totals, topic consumers/publishers)
* ``plans``      the named jobs: each reads its input tables and returns a DataFrame
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Pickle this package's functions by value, so Python workers need not have it installed."""
    try:
        import sys

        from pyspark import cloudpickle

        cloudpickle.register_pickle_by_value(sys.modules[__name__])
    except Exception:  # pyspark absent or an older cloudpickle: workers import the package instead
        pass


_ship_by_value()
