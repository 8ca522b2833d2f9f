"""Platform instances whose tables live in catalog namespaces, such as one for production and one for tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from siteward.sources.schemas import OUTSIDE_TABLES, SOURCE_TABLES
from siteward.sources.stores import NamespaceStore
from siteward.sources.tables import SourceTables, conform


class UnknownInstance(ValueError):
    """The catalog has no namespace for the instance."""


class MissingTable(ValueError):
    """An instance's namespace lacks a table."""


class CatalogTables(SourceTables):
    """Source tables of one instance, found by name in the namespace ``prefix + instance``.

    They are checked like files are.  Where the grant table is bucketed by ``realm_key``, joins with
    realms read it without a shuffle.
    """

    def __init__(self, spark: SparkSession, instance: str, prefix: str = "", empty_as_null: bool = True):
        super().__init__(spark, prefix + instance, empty_as_null)
        if not spark.catalog.databaseExists(self.root):
            raise UnknownInstance(f"the catalog has no namespace {self.root!r} for instance {instance!r}")

    def has(self, name: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.root}.{name}")

    def table(self, name: str) -> DataFrame:
        if not self.has(name):
            raise MissingTable(f"namespace {self.root!r} has no table {name!r}")
        declared = {**SOURCE_TABLES, **OUTSIDE_TABLES}[name]
        return conform(self.spark.table(f"{self.root}.{name}"), declared, name, self.empty_as_null)

    def read(self, place: str) -> DataFrame:
        return self.spark.table(place)

    def store(self, run: str, buckets: int | None = None) -> NamespaceStore:
        """Where a workflow of this name keeps its tables: the instance's own namespace."""
        return NamespaceStore(self.spark, self.root, run, buckets)


def register_instance(tables: dict[str, DataFrame], spark: SparkSession, instance: str, prefix: str = "",
                      location: str | None = None, buckets: int | None = None) -> CatalogTables:
    """Create an instance's namespace and save ``tables`` in it, grant tables bucketed by realm.

    An existing namespace is an error.  ``location`` names the folder of its files; without one, they go to
    the warehouse.
    """
    namespace = prefix + instance
    where = "" if location is None else f" LOCATION '{location}'"
    spark.sql(f"CREATE DATABASE {namespace}{where}")
    store = NamespaceStore(spark, namespace, "", buckets)
    for name, df in tables.items():
        store.save(df, store.log_place(name))
    return CatalogTables(spark, instance, prefix)
