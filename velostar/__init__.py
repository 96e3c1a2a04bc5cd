"""velostar: bike-share trip analytics on Apache Spark.

The library turns raw monthly trip files into a cleaned trip table and a star
schema (five dimensions and a trip fact), audits keys and schemas, loads
warehouse tables all-or-nothing or incrementally, and answers the usual
questions about stations, riders and time.  Everything is expressed as
DataFrame transformations so that Catalyst plans it and the work spreads over
the cluster.

Subpackages:

* ``functions`` - Column expressions (duration, calendar parts, distance,
  weather parsing).
* ``sources`` - readers for raw trips, CSV lines, monthly ZIP archives and the
  recorded tables.
* ``operators`` - DataFrame -> DataFrame building blocks: dedup, cleaning, star
  builders, joins, aggregations, audits, sketches, graphs and models.
* ``plans`` - end-to-end batch jobs that write datasets and load tables.
* ``streaming`` - Structured Streaming versions of the ingest jobs.
* ``jobs`` - one function per named job, taking ``(spark, tables_dir)``.
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    # Functions that run inside executor tasks (archive expansion, provider
    # calls, sketches) are pickled with their code, so executors need no
    # installed copy of this package.
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
