"""Catalogs that list the tables currently in a schema."""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession


class Catalog(Protocol):
    """Interface for listing and reading tables, implemented by ``Database`` and :class:`SessionCatalog`."""

    def list_tables(self, schema: str) -> dict[str, str]:
        """Map each table name in ``schema`` to its identifier for :meth:`read`. Empty if the schema does not exist."""

    def read(self, table: str) -> DataFrame:
        """Read the table with its stored schema."""


@dataclass(frozen=True)
class SessionCatalog:
    """The session's current catalog, excluding temporary views."""

    spark: SparkSession

    def list_tables(self, schema: str) -> dict[str, str]:
        if not self.spark.catalog.databaseExists(_quote_identifier(schema)):
            return {}
        tables = (
            self.spark.sql(f"SHOW TABLES IN {_quote_identifier(schema)}")
            .filter("not isTemporary")
            .collect()
        )
        return {
            table.tableName: f"{_quote_identifier(schema)}.{_quote_identifier(table.tableName)}"
            for table in tables
        }

    def read(self, table: str) -> DataFrame:
        return self.spark.table(table)


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"
