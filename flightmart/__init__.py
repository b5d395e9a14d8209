"""An airline-booking data warehouse built on PySpark.

Every job is a function ``job(spark, source, ...)`` that returns a DataFrame. The jobs live in
``etl``, ``streaming``, ``quality``, ``layouts``, ``reports``, ``network`` and ``learning``; the
other packages provide shared components.
"""

__version__ = "0.1.0"
