"""burstscope: find and explain bursts of negative feedback in review tables, on Spark.

The package is a set of DataFrame-to-DataFrame operators (``operators``), column
expressions (``functions``), readers and writers (``sources``), end-to-end jobs over
the review tables (``plans``) and incremental versions of the jobs that keep their
results current while records arrive (``streaming``).
"""

__version__ = "0.1.0"
