"""Storage backends for the bank's tables: a read-only Parquet input directory and a writable warehouse."""

from __future__ import annotations

import json
import re
import uuid
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse import schemas
from tallyhouse.schemas import TableSpec
from tallyhouse.sources import filesystem
from tallyhouse.sources.scratch import new_scratch_path
from tallyhouse.sources.stored import StoredTable


class Bank(ABC):
    """Storage-independent interface for reading the four core tables."""

    spark: SparkSession

    @abstractmethod
    def scan(self, table: TableSpec) -> DataFrame:
        """Read a core table as a DataFrame."""

    @abstractmethod
    def sql_name(self, table: TableSpec) -> str:
        """Return the SQL identifier of a core table."""

    @property
    def customers(self) -> DataFrame:
        return self.scan(schemas.CUSTOMERS)

    @property
    def accounts(self) -> DataFrame:
        return self.scan(schemas.ACCOUNTS)

    @property
    def transactions(self) -> DataFrame:
        return self.scan(schemas.TRANSACTIONS)

    @property
    def loans(self) -> DataFrame:
        return self.scan(schemas.LOANS)


class DataFolder(Bank):
    """A read-only directory with one Parquet file or subdirectory per input dataset, named as below."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def scan(self, table: TableSpec) -> DataFrame:
        return self._read(f"bank_{table.name}", table.schema)

    def sql_name(self, table: TableSpec) -> str:
        return f"parquet.`{filesystem.qualify_path(self.spark, self.path)}/bank_{table.name}.parquet`"

    @property
    def landing_lines(self) -> DataFrame:
        return self._read("landing_lines", schemas.LANDING_LINES)

    @property
    def feed(self) -> DataFrame:
        return self._read("txn_feed", schemas.FEED)

    @property
    def corrections(self) -> DataFrame:
        return self._read("txn_corrections", schemas.CORRECTIONS)

    @property
    def customer_updates(self) -> DataFrame:
        return self._read("customer_updates", schemas.CUSTOMER_UPDATES)

    @property
    def new_loans(self) -> DataFrame:
        return self._read("new_loans", schemas.NEW_LOANS)

    @property
    def fraud_reviews(self) -> DataFrame:
        return self._read("fraud_reviews", schemas.FRAUD_REVIEWS)

    def _read(self, name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.path}/{name}.parquet")


class Warehouse(Bank):
    """A catalog namespace whose tables are stored under one location. The namespace is created if it does not exist."""

    def __init__(self, spark: SparkSession, location: str, namespace: str = "bank"):
        self.spark = spark
        self.location = filesystem.qualify_path(spark, str(location))
        self.namespace = namespace
        spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {namespace} LOCATION {_sql_string_literal(self.location)}"
        )

    @classmethod
    def scratch(cls, spark: SparkSession, prefix: str) -> Warehouse:
        """Create an empty, isolated warehouse in the shared scratch directory."""
        return cls(
            spark, new_scratch_path(spark, prefix), f"{prefix}_{uuid.uuid4().hex[:12]}"
        )

    def scan(self, table: TableSpec) -> DataFrame:
        return self.read(table.name)

    def sql_name(self, table: TableSpec) -> str:
        return f"{self.namespace}.{table.name}"

    def use(self) -> None:
        """Set the session's current namespace so that SQL can use unqualified table and view names."""
        self.spark.catalog.setCurrentDatabase(self.namespace)

    def attach(self) -> Warehouse:
        """Register all persisted tables and views, for a session whose catalog does not contain them yet.

        This is a metadata-only operation: it reads commit files and view definitions, and copies or computes no data.
        """
        for name in filesystem.child_sizes(self.spark, self.location):
            if name.isidentifier() and (versioned_table := self.stored(name)).exists():
                self.publish(versioned_table)
        for file_name in filesystem.child_sizes(self.spark, self._view_folder):
            if file_name.endswith(".json"):
                self._create_view(
                    **json.loads(
                        filesystem.read_bytes(
                            self.spark, f"{self._view_folder}/{file_name}"
                        )
                    )
                )
        return self

    def read(self, name: str) -> DataFrame:
        """Read a table or view in this namespace by its unqualified name."""
        return self.spark.table(f"{self.namespace}.{name}")

    def stored(self, name: str) -> StoredTable:
        """Return the `StoredTable` that backs a catalog table."""
        return StoredTable(self.spark, f"{self.location}/{name}")

    def write(self, name: str, df: DataFrame, tag: str = "") -> DataFrame:
        """Create or replace a table. The catalog entry points to the new files only after the write commits."""
        versioned_table = self.stored(name)
        versioned_table.replace(df, tag)
        self.publish(versioned_table)
        return self.read(name)

    def resume(self, name: str, tag: str) -> bool:
        """Return whether a write with this tag has already committed and, if so, publish the table to the catalog."""
        versioned_table = self.stored(name)
        if not versioned_table.has(tag):
            return False
        self.publish(versioned_table)
        return True

    def publish(self, versioned_table: StoredTable) -> None:
        """Create or update a warehouse table's catalog entry to point to its current data files."""
        relative_paths = [
            path.removeprefix(f"{versioned_table.path}/")
            for path in versioned_table.current_paths()
        ]
        path_glob = f"{versioned_table.path}/{relative_paths[0] if len(relative_paths) == 1 else '{' + ','.join(relative_paths) + '}'}"
        table_name = f"{self.namespace}.{versioned_table.name}"
        df = versioned_table.read()
        if not self.spark.catalog.tableExists(table_name):
            self.spark.catalog.createTable(table_name, path_glob, "parquet", df.schema)
        elif self._catalog_types(table_name) == df.dtypes:
            self.spark.sql(
                f"ALTER TABLE {table_name} SET LOCATION {_sql_string_literal(path_glob)}"
            )
        else:
            raise ValueError(
                f"{table_name} exists with other columns. Rename or drop it, then run the job again."
            )

    def define_view(
        self, name: str, query: str, elsewhere: dict[str, str] | None = None
    ) -> None:
        """Create or replace a view and persist its definition for later sessions.

        `{table}` placeholders in the query resolve to this namespace unless `elsewhere` maps them to SQL identifiers.
        """
        definition = {"name": name, "query": query, "elsewhere": elsewhere or {}}
        self._create_view(**definition)
        filesystem.write_bytes(
            self.spark,
            f"{self._view_folder}/{name}.json",
            json.dumps(definition).encode(),
        )

    @property
    def _view_folder(self) -> str:
        return f"{self.location}/_views"

    def _create_view(self, name: str, query: str, elsewhere: dict[str, str]) -> None:
        resolved_query = re.sub(
            r"\{(\w+)\}",
            lambda match: elsewhere.get(match[1], f"{self.namespace}.{match[1]}"),
            query,
        )
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.namespace}.{name} AS {resolved_query}"
        )

    def _catalog_types(self, table_name: str) -> list[tuple[str, str]]:
        """Return a table's column names and types from the catalog, even if its data files no longer exist."""
        return [
            (row.col_name, row.data_type)
            for row in self.spark.sql(f"DESCRIBE {table_name}").collect()
        ]


def _sql_string_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
