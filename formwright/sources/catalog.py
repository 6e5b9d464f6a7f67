"""Publish normalized tables to the Spark catalog."""

from __future__ import annotations

import json
import re
from collections.abc import Sequence

from pyspark.sql import SparkSession

from formwright.functions.sql import literal, quote
from formwright.model import Relation, require_distinct_names
from formwright.parallel import map_concurrently
from formwright.sources import files
from formwright.sources.store import TableStore

# The session catalog does not support PRIMARY KEY, so the key is stored as a table property.
KEY_PROPERTY = "primary_key"


def save_relations(relations: Sequence[Relation], database: str, location: str) -> None:
    """Create and populate one external table per relation, creating the database if needed.

    All data is written under ``location`` before any table is redefined, so republishing replaces
    the tables and a failed write leaves the old ones intact. A managed table with the same name
    raises an error, because dropping it would delete its files.
    """
    spark = relations[0].df.sparkSession
    location = files.qualify_path(spark, location)
    names = [_qualified_table_name(database, relation.name) for relation in relations]
    require_distinct_names(names)
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {quote(database)} LOCATION {literal(location)}"
    )
    for name in names:
        if (
            spark.catalog.tableExists(name)
            and spark.catalog.getTable(name).tableType != "EXTERNAL"
        ):
            raise ValueError(f"{name} exists and is not an external table")

    store = TableStore(spark, location)
    store.replace(relations)

    def register_table(relation: Relation) -> None:
        name = _qualified_table_name(database, relation.name)
        [folder] = store.paths(store.tables[relation.name])
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.sql(
            f"CREATE TABLE {name} ({relation.df.schema.toNullable().toDDL()}) USING parquet "
            f"LOCATION {literal(folder)} "
            f"TBLPROPERTIES ({KEY_PROPERTY} = {literal(json.dumps(relation.key))})"
        )

    map_concurrently(spark, register_table, relations)


def load_relations(
    spark: SparkSession, database: str, names: Sequence[str]
) -> list[Relation]:
    """Load published tables with their recorded primary keys."""

    def load_relation(table_name: str) -> Relation:
        name = _qualified_table_name(database, table_name)
        properties = dict(spark.sql(f"SHOW TBLPROPERTIES {name}").collect())
        return Relation(
            table_name, spark.table(name), json.loads(properties[KEY_PROPERTY])
        )

    return map_concurrently(spark, load_relation, names)


def _qualified_table_name(database: str, table_name: str) -> str:
    """Sanitize and qualify a table name. Catalogs allow only letters, digits and underscores."""
    return f"{quote(database)}.{quote(re.sub('[^0-9A-Za-z]', '_', table_name))}"
