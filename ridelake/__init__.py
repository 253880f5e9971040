"""ridelake: ride-booking analytics on Apache Spark.

The package turns delivered booking lines into a cleaned, typed silver table,
models that table as a star schema (four dimensions and one fact), and answers
business questions about revenue, demand, routes, cancellations, vehicles,
payments and ratings.  Profiling and reconciliation reports cover every layer.

Every operation is a plain function over Spark DataFrames built from Spark's
own primitives, so Catalyst plans it and the work runs on the executors.
"""

__version__ = "0.1.0"
