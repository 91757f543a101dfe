"""forkcast: restaurant review, civic service request and text analytics on Spark.

Every job is a function from DataFrames to a DataFrame, so that composing
jobs yields one Catalyst plan per output.  ``forkcast.plans`` holds the
runnable jobs that read a folder of tables; ``forkcast.operators`` holds the
reusable building blocks they are made of.
"""

__version__ = "0.4.0"
