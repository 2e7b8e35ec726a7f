"""tempora: time and history operators for PySpark DataFrames.

The package resolves rolling snapshot files, expands date spans into monthly
rows, loads replaying sources without duplicates, groups events into sessions,
streaks and runs, maintains and queries Type 2 history, and computes window
reports. Every operator is a function from DataFrames to a DataFrame written
with built-in Spark expressions, so Catalyst plans it and it scales out.

Subpackages:

* ``sources``    reading and writing tables with declared schemas
* ``functions``  column-level helpers (content hashes, dates, exact means)
* ``operators``  the DataFrame operators
* ``plans``      jobs over the stored tables, one function per report
* ``streaming``  Structured Streaming forms of ingest and sessions
"""

__version__ = "0.1.0"
