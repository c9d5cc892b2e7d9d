"""Tests of the published star schema: missing values, repeated keys, broken references."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder.plans.star import DIMENSIONS, FACTS, refresh, with_star
from larder.sources.tables import read_table, write_table

RESULT_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("test", T.StringType()),
        T.StructField("failing_rows", T.LongType()),
        T.StructField("passed", T.BooleanType()),
    ]
)


def _result(counted: DataFrame, column: str, test: str) -> DataFrame:
    """One row from ``counted``, whose one column holds failing rows to add up."""
    return counted.toDF("n").agg(F.coalesce(F.sum("n"), F.lit(0)).alias("failing_rows")).select(F.lit(column).alias("column_name"), F.lit(test).alias("test"), "failing_rows")


def _not_null(table: DataFrame) -> DataFrame:
    """Rows without a value, for every column in one pass."""
    counts = table.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in table.columns])
    return counts.unpivot([], table.columns, "column_name", "failing_rows").select("column_name", F.lit("not_null").alias("test"), "failing_rows")


def _unique(table: DataFrame, columns: list[str], test: str) -> DataFrame:
    """All rows that share their values in ``columns`` with another row."""
    return _result(table.groupBy(*columns).count().where("count > 1").select("count"), ",".join(columns), test)


def _relationship(table: DataFrame, column: str, dimension: DataFrame) -> DataFrame:
    """Rows whose key is missing from its dimension; keys are counted first, so each is looked up once."""
    keys = table.where(F.col(column).isNotNull()).groupBy(column).count()
    return _result(keys.join(dimension, column, "left_anti").select("count"), column, "relationships")


def check_star(dimensions: dict[str, DataFrame], facts: dict[str, DataFrame]) -> DataFrame:
    """One row per table, column and test, with the rows that fail it.

    Every fact has a date, the keys of both dimensions, then its measures.
    """
    results = [_not_null(table).withColumn("table_name", F.lit(name)) for name, table in (dimensions | facts).items()]
    for name, table in dimensions.items():
        results += [_unique(table.where(F.col(c).isNotNull()), [c], "unique").withColumn("table_name", F.lit(name)) for c in table.columns]
    for name, table in facts.items():
        keys = [dimension.columns[0] for dimension in dimensions.values()]
        found = [_relationship(table, key, dimension) for key, dimension in zip(keys, dimensions.values())]
        found.append(_unique(table, [table.columns[0], *keys], "unique_grain"))
        results += [one.withColumn("table_name", F.lit(name)) for one in found]
    return reduce(DataFrame.unionByName, results).withColumn("passed", F.col("failing_rows") == 0).select(RESULT_SCHEMA.names)


def star_schema_tests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the star schema, test its four tables and record the result of every test."""
    run = refresh(spark, tables_dir, None, "null", "star_schema_tests")
    dimensions = {name: run.dimension(name) for name in DIMENSIONS}
    facts = {name: run.fact(name) for name in FACTS}
    write_table(check_star(dimensions, facts), run.path("test_results"))
    return read_table(spark, run.path("test_results"), RESULT_SCHEMA)


# Reference SQL (DuckDB dialect) over the raw tables registered as views.

_GRAINS = {"fact_sales": "sale_date,product_id,store_key", "fact_inventory": "inventory_date,product_id,store_key"}
_COLUMNS = {
    "dim_product": ["product_id", "product_name"],
    "dim_store": ["store_key", "store_id"],
    "fact_sales": ["sale_date", "product_id", "store_key", "qty_sold"],
    "fact_inventory": ["inventory_date", "product_id", "store_key", "qty_on_hand"],
}


def _repeated_sql(table: str, columns: str, test: str, where: str) -> str:
    return f"SELECT '{table}', '{columns}', '{test}', (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM {table} WHERE {where} GROUP BY {columns}) WHERE n > 1)"


STAR_SCHEMA_TESTS_SQL = with_star(
    "SELECT *, failing_rows = 0 AS passed FROM ("
    + " UNION ALL ".join(
        [f"SELECT '{t}' AS table_name, '{c}' AS column_name, 'not_null' AS test, (SELECT count(*) FROM {t} WHERE {c} IS NULL)::BIGINT AS failing_rows" for t, cs in _COLUMNS.items() for c in cs]
        + [_repeated_sql(t, c, "unique", f"{c} IS NOT NULL") for t in DIMENSIONS for c in _COLUMNS[t]]
        + [_repeated_sql(t, grain, "unique_grain", "true") for t, grain in _GRAINS.items()]
        + [
            f"SELECT '{t}', '{key}', 'relationships', (SELECT count(*) FROM {t} WHERE {key} IS NOT NULL AND {key} NOT IN (SELECT {key} FROM {d} WHERE {key} IS NOT NULL))"
            for t in _GRAINS
            for key, d in (("product_id", "dim_product"), ("store_key", "dim_store"))
        ]
    )
    + ")"
)
