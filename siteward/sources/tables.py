"""Reading the platform's tables with their declared schemas.

A table lives at ``<root>/<name>.parquet`` (a file or a directory of part files).  The file
schema is checked against the declaration before any data is read: a missing column or a
different type raises :class:`SchemaMismatch`.  Extra columns pass through unchanged.

Empty strings in nullable descriptive columns (titles, types, flags) are turned into NULL,
because the source database stores ``''`` as NULL.  Declared NOT NULL columns (ids and keys)
cannot hold ``''`` there and are left untouched: a projection over a column hides it from
Parquet filter pushdown, and keys are what joins and filters run on.
"""

from __future__ import annotations

from copy import copy
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from siteward.sources.schemas import OUTSIDE_TABLES, SOURCE_TABLES


class SchemaMismatch(ValueError):
    """A source file does not carry the declared columns and types."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def check_schema(actual: StructType, declared: StructType, name: str) -> None:
    """Raise SchemaMismatch unless every declared column exists with its declared type."""
    found = {f.name: f.dataType for f in actual.fields}
    problems = []
    for field in declared.fields:
        if field.name not in found:
            problems.append(f"missing column {field.name}")
        elif found[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {found[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"table {name}: " + "; ".join(problems))


def blank_to_null(col: Column) -> Column:
    """NULL for an empty string, the value otherwise."""
    return F.when(col != F.lit(""), col)


def conform(df: DataFrame, declared: StructType, name: str, empty_as_null: bool = True) -> DataFrame:
    """Check ``df`` against ``declared`` and return it with empty strings read as NULL."""
    check_schema(df.schema, declared, name)
    if not empty_as_null:
        return df
    nullable_text = {f.name for f in declared.fields if f.nullable and isinstance(f.dataType, StringType)}
    cols = [
        blank_to_null(F.col(f.name)).alias(f.name) if f.name in nullable_text else F.col(f.name)
        for f in df.schema.fields
    ]
    return df.select(*cols)


def read_table(
    spark: SparkSession,
    root: str,
    name: str,
    schema: StructType | None = None,
    empty_as_null: bool = True,
) -> DataFrame:
    """Read one source table under ``root`` and check it against its declared schema.

    ``name`` is a platform table or one of the outside tables the reports accept (mail aliases,
    resources, mail messages, migrations, deletion requests).  Only the file footers are
    consulted for the check, so it costs no data scan.
    """
    declared = schema if schema is not None else {**SOURCE_TABLES, **OUTSIDE_TABLES}[name]
    df = spark.read.parquet(table_path(root, name))
    return conform(df, declared, name, empty_as_null)


class SourceTables:
    """Lazily loaded source tables of one platform instance (one namespace root).

    Attribute access reads and checks a table once; the result is a lazy DataFrame.
    """

    def __init__(self, spark: SparkSession, root: str, empty_as_null: bool = True):
        self.spark = spark
        self.root = root
        self.empty_as_null = empty_as_null

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name, empty_as_null=self.empty_as_null)

    def read(self, place: str) -> DataFrame:
        """A table that a workflow wrote, by the place that its result names."""
        return self.spark.read.parquet(place)

    def check(self, *names: str) -> None:
        """Find and check the named tables now, so that a missing one stops a workflow before it writes."""
        for name in names:
            getattr(self, name)

    def replace(self, **tables: DataFrame) -> "SourceTables":
        """A copy in which the named tables are replaced, e.g. by a workflow's next state."""
        unknown = set(tables) - set(SOURCE_TABLES)
        if unknown:
            raise KeyError(f"unknown tables {sorted(unknown)}")
        other = copy(self)
        other.__dict__.update(tables)
        return other

    def with_paths(self, **paths: str) -> "SourceTables":
        """A copy in which the named tables are read from other locations, such as a workflow's
        next states, each checked against its declared schema."""
        tables = {
            name: conform(self.read(path), SOURCE_TABLES[name], name, self.empty_as_null)
            for name, path in paths.items()
        }
        return self.replace(**tables)

    @cached_property
    def site(self) -> DataFrame:
        return self.table("site")

    @cached_property
    def realm(self) -> DataFrame:
        return self.table("realm")

    @cached_property
    def realm_role(self) -> DataFrame:
        return self.table("realm_role")

    @cached_property
    def realm_function(self) -> DataFrame:
        return self.table("realm_function")

    @cached_property
    def realm_rl_fn(self) -> DataFrame:
        return self.table("realm_rl_fn")

    @cached_property
    def realm_rl_gr(self) -> DataFrame:
        return self.table("realm_rl_gr")

    @cached_property
    def site_user(self) -> DataFrame:
        return self.table("site_user")

    @cached_property
    def user_id_map(self) -> DataFrame:
        return self.table("user_id_map")

    @cached_property
    def site_page(self) -> DataFrame:
        return self.table("site_page")

    @cached_property
    def site_tool(self) -> DataFrame:
        return self.table("site_tool")

    @cached_property
    def site_tool_property(self) -> DataFrame:
        return self.table("site_tool_property")

    @cached_property
    def probe_response(self) -> DataFrame:
        return self.table("probe_response")


def validate_source_tables(spark: SparkSession, root: str, names: list[str] | None = None) -> DataFrame:
    """Read every source table with its declared schema; one row per table with its row count.

    Every schema is checked before any row is counted, so one bad file stops the whole run.
    """
    names = names if names is not None else list(SOURCE_TABLES)
    tables = {name: read_table(spark, root, name) for name in names}
    counts = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
        for name, df in tables.items()
    ]
    out = counts[0]
    for df in counts[1:]:
        out = out.unionByName(df)
    return out
