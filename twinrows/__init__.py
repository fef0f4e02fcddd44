"""twinrows: fit a class-conditional synthesizer to a card-transaction table on
Spark, sample synthetic rows from it, and measure how faithful and how useful
those rows are compared with the real table.

Every public operator takes and returns Spark DataFrames; only fitted models
are Python objects, and those hold nothing but small parameter tables.
"""

__version__ = "0.1.0"
