"""Reading and writing tables.

Every table is read with a declared schema: nothing is inferred, so a file
with a wrong type fails at the scan instead of silently changing a result.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, _parse_datatype_string

from tempora.sources.storage import beside, locate

# Declared schemas of the stored tables. Times carry no zone (timestamp_ntz);
# 9999-12-31 marks an open end.
SCHEMAS: dict[str, str] = {
    "enrollment_snapshots": (
        "file_received_date date, member_id bigint, enrollment_start date, "
        "enrollment_end date, plan_code string"
    ),
    "member_spans": "member_id bigint, enrollment_start date, enrollment_end date",
    "staged_events": (
        "poll_id bigint, polled_at timestamp_ntz, event_id string, user_id bigint, "
        "event_type string, occurred_at timestamp_ntz, payload string"
    ),
    "user_logins": "user_id bigint, logged_in_at timestamp_ntz, channel string",
    "plan_history": (
        "customer_id bigint, plan_code string, valid_from date, valid_to date, "
        "is_current boolean"
    ),
    "plan_changes": (
        "customer_id bigint, plan_code string, effective_date date, "
        "recorded_at timestamp_ntz"
    ),
    "revenue_events": (
        "event_id bigint, customer_id bigint, occurred_at date, "
        "amount_usd decimal(10,2), market string"
    ),
    "daily_revenue": "market string, revenue_date date, revenue_usd decimal(10,2)",
}


def schema_of(ddl: str | StructType) -> StructType:
    if isinstance(ddl, StructType):
        return ddl
    parsed = _parse_datatype_string(ddl)
    if not isinstance(parsed, StructType):
        raise ValueError(f"not a row schema: {ddl!r}")
    return parsed


def read_table(
    spark: SparkSession,
    source: str,
    format: str = "parquet",
    schema: str | StructType | None = None,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Scan a table by path, or by catalog name when ``format="table"``.

    With ``schema`` the reader uses it as is and infers nothing; CSV sources
    should always pass one.
    """
    if format == "table":
        return spark.table(source)
    reader = spark.read.format(format)
    if schema is not None:
        reader = reader.schema(schema_of(schema))
    if options:
        reader = reader.options(**options)
    return reader.load(source)


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the stored table ``name`` from ``data_dir`` with its declared schema."""
    return read_table(spark, f"{data_dir.rstrip('/')}/{name}.parquet", schema=SCHEMAS[name])


def write_table(
    df: DataFrame,
    target: str,
    mode: str = "errorifexists",
    format: str = "parquet",
    partition_by: list[str] | None = None,
    options: Mapping[str, str] | None = None,
) -> None:
    """Write ``df`` to ``target``.

    ``mode`` is ``"overwrite"`` (create or replace), ``"append"``,
    ``"errorifexists"``, ``"ignore"`` or ``"truncate"`` (keep the table and its
    schema, drop all rows).

    A table is replaced by moving a finished new one to its place. So a plan may
    read the table that it replaces, and a failed write changes nothing. The
    replaced table stays in the same folder as ``_NAME-replaced-ID``, which
    Spark skips when it reads the folder, until its owner removes it.
    """
    place = _Replacement(df.sparkSession, target) if mode in ("overwrite", "truncate") else None
    writer = (df.limit(0) if mode == "truncate" else df).write.mode("errorifexists" if place else mode).format(format)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if options:
        writer = writer.options(**options)
    writer.save(place.fresh.toString() if place else target)
    if place:
        place.take()


class _Replacement:
    """A new table beside the one at ``target``, until it takes its place."""

    def __init__(self, spark: SparkSession, target: str):
        self.spark, (self.fs, self.target) = spark, locate(spark, target)
        name, number = self.target.getName(), uuid.uuid4().hex
        self.fresh, self.replaced = (beside(self.target, f"_{name}-{state}-{number}") for state in ("new", "replaced"))

    def take(self) -> None:
        held = self.fs.exists(self.target)
        if held and not self.fs.rename(self.target, self.replaced):
            raise OSError(f"cannot move {self.target}; the new table is {self.fresh}")
        if not self.fs.rename(self.fresh, self.target):
            if held:
                self.fs.rename(self.replaced, self.target)
            raise OSError(f"cannot write {self.target}; the new table is {self.fresh}")
        self.spark.catalog.refreshByPath(self.target.toString())


def save_and_reload(df: DataFrame, target: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet at a new ``target`` and return the stored table.

    Reading the written table back cuts the lineage, so later actions and a
    lost executor never recompute the job.
    """
    write_table(df, target, mode="errorifexists", partition_by=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(target)


def conform(df: DataFrame, ddl: str) -> DataFrame:
    """Select the columns of ``ddl`` in order, cast to the declared types."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema_of(ddl).fields])
