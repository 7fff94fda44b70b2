"""Helpers for building small tables and comparing results."""

from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reviewloom.plans import settings
from reviewloom.sources.dataset import SCHEMAS

TINY_LIMITS = {
    settings.BROADCAST_BYTES.key: "40",
    settings.ROWS_PER_KEY.key: "3",
    settings.INLINE_WORDS.key: "2",
    settings.TILE_ROWS.key: "4",
    settings.LINES_PER_CHUNK.key: "3",
}


def make_arrow_table(rows, schema):
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def make_df(spark, rows, schema):
    return spark.createDataFrame(make_arrow_table(rows, schema))


def texts(spark, *values):
    """Build a reviews DataFrame from the given texts, with review IDs starting at 0."""
    return make_df(
        spark, list(enumerate(values)), "review_id bigint, review_text string"
    )


def evaluate_column_function(spark, column_fn, values):
    """Apply a column function to the given strings and return the results in input order."""
    reviews_df = texts(spark, *values)
    return [
        row[1]
        for row in sorted(
            reviews_df.select("review_id", column_fn(reviews_df.review_text)).collect()
        )
    ]


def write_tables(data_dir, tables):
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(rows, SCHEMAS[name]), Path(data_dir) / f"{name}.parquet"
        )
    return str(data_dir)


def run_sql(data_dir, sql):
    """Run a DuckDB query over the Parquet tables in `data_dir` and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(sql))


def to_sorted_rows(result):
    """Convert a DataFrame, Arrow table or list to sorted tuples, excluding floats from the sort key."""
    if isinstance(result, pa.Table):
        result = zip(*[column.to_pylist() for column in result.columns])
    elif isinstance(result, DataFrame):
        result = result.collect()
    return sorted(
        map(tuple, result),
        key=lambda row: repr([value for value in row if not isinstance(value, float)]),
    )


def assert_same_rows(actual, expected, tolerance=1e-9):
    actual = to_sorted_rows(actual)
    expected = to_sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            assert actual_row == tuple(
                pytest.approx(v, tolerance, tolerance) if isinstance(v, float) else v
                for v in expected_row
            )
    assert len(actual) == len(expected)


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def write_export(path, records):
    path.parent.mkdir(exist_ok=True)
    path.write_bytes("".join(f"{record}\n" for record in records).encode())
