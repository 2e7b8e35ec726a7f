"""Jobs over the stored tables.

Each job takes a Spark session and the folder holding the tables (one
Parquet table per name, see :data:`tempora.sources.SCHEMAS`), reads what it
needs with the declared schema and returns a DataFrame with fixed columns.
Jobs that keep their result write it to a new location under the session's
checkpoint folder (or ``out`` when given) and return the stored table.
"""
