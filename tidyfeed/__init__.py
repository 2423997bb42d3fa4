"""tidyfeed: turn landed report payloads into clean, incrementally loaded tables with Spark.

The package is a set of plain functions. Scalar helpers map ``Column -> Column``
(:mod:`tidyfeed.functions`); readers turn landed pages, files and responses into
DataFrames (:mod:`tidyfeed.sources`); cleaning, calendar, manifest and incremental
operators map ``DataFrame -> DataFrame`` (:mod:`tidyfeed.operators`); stores write and
read results (:mod:`tidyfeed.sinks`); the jobs compose them per data source
(:mod:`tidyfeed.plans`), and :mod:`tidyfeed.streaming` runs some of them continuously.
"""

__version__ = "0.1.0"
