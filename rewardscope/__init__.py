"""Validator-economics analytics for a proof-of-stake network, built on Spark.

The package turns raw chain exports (reward events, produced blocks), landed API
payloads (vote accounts, MEV lists, price charts) and stake snapshots into the
figures a validator operator or network analyst asks for: revenue by source,
profitability against the daily vote cost, break-even prices, network risk, and
concentration measures such as top-N shares and the Nakamoto coefficient.

Every job is a function from DataFrames to a DataFrame made of built-in Spark
expressions, so Catalyst prunes columns, pushes filters into the Parquet scan
and plans the shuffles.  ``plans`` holds the jobs, ``operators`` the generic
building blocks they share, ``sources`` the schemas, readers and writers,
``functions`` the column helpers and constants, and ``streaming`` the
incremental variants.
"""

__version__ = "0.2.0"
