"""Test data builders and result comparison helpers."""

import importlib
import importlib.util
from datetime import date, datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gapscope.cli import JOBS
from gapscope.columns import LOSS_DRIVERS
from gapscope.execution import create_small_dataframe
from gapscope.operators.points import PointSet
from gapscope.sources.schemas import TABLE_TYPES, to_ddl

MONDAY = date(2025, 1, 6)
NOON = datetime(2025, 1, 6, 12)


class SimulatedCrash(Exception):
    """Raised to simulate a crash in the middle of a job."""


def week(week_no):
    return MONDAY + timedelta(weeks=week_no)


def node_row(node, seed=0, **overrides):
    """Build a valid node row with random metrics, then apply ``overrides``."""
    rng = np.random.default_rng(seed)
    demand = int(rng.integers(50_000, 250_000))
    no_demand_avail = int(rng.integers(10_000, 150_000))
    demand_avail = int(demand * rng.uniform(0.15, 0.4))
    return {
        "node": node,
        "demand_selection": demand,
        "total_cardinality_oh": demand_avail + no_demand_avail,
        "demand_contr_avail": demand_avail,
        "no_demand_avail": no_demand_avail,
        "gap_pct": round(100 * (1 - demand_avail / demand), 1),
        **{name: round(float(rng.uniform(1, 30)), 1) for name in LOSS_DRIVERS},
        **overrides,
    }


def report_row(report_id, node, week_no=0, **overrides):
    """Build a valid report row whose reported and received timestamps increase with ``report_id``."""
    timestamp = NOON + timedelta(hours=report_id)
    time_fields = {
        "week_start": week(week_no),
        "reported_at": timestamp,
        "received_at": timestamp,
    }
    return {
        "report_id": report_id,
        **time_fields,
        **node_row(node, overrides.pop("seed", report_id), **overrides),
    }


def append_rows(data_dir, table, rows):
    """Append rows to a table as a new Parquet part file."""
    table_dir = Path(data_dir) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    schema = to_arrow_schema(StructType.fromDDL(to_ddl(TABLE_TYPES[table])))
    pq.write_table(
        pa.Table.from_pylist(list(rows), schema),
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
    )


def write_tables(data_dir, models_from=None, **tables):
    """Write all input tables. Omitted tables are empty, except saved models copied from ``models_from`` if set."""
    for table in TABLE_TYPES:
        default_rows = (
            read_stored_rows(models_from, f"{table}.parquet")
            if models_from and table.startswith("saved_")
            else []
        )
        append_rows(data_dir, table, tables.get(table, default_rows))
    return str(data_dir)


def read_stored_rows(base_dir, name):
    return pq.read_table(f"{base_dir}/{name}").to_pylist()


def read_stored_frame(base_dir, name, *sort_cols):
    pdf = pq.read_table(f"{base_dir}/{name}").to_pandas()
    return pdf.sort_values(list(sort_cols), ignore_index=True) if sort_cols else pdf


def local(df, *sort_cols):
    """Collect a Spark DataFrame to pandas, sorted by the given columns."""
    table = df.toArrow()
    return (
        table.sort_by([(name, "ascending") for name in sort_cols])
        if sort_cols
        else table
    ).to_pandas()


def make_vector_df(spark, vectors, **columns):
    """Build a multi-partition DataFrame with a zero-based ``key``, ``features`` and extra integer columns."""
    rows = zip(
        range(len(vectors)),
        np.asarray(vectors, float).tolist(),
        *(map(int, c) for c in columns.values()),
    )
    schema = ", ".join(
        ["key int", "features array<double>", *(f"{name} int" for name in columns)]
    )
    return create_small_dataframe(spark, rows, schema).repartition(3, "key")


def make_point_set(spark, vectors, **columns):
    return PointSet.of(
        make_vector_df(spark, vectors, **columns), ["key"], len(vectors[0])
    )


def get_reference_sql(job_name):
    """Return the job's DuckDB reference query, or None if it has none."""
    module_name = f"{JOBS[job_name].__module__}_sql"
    return importlib.util.find_spec(module_name) and getattr(
        importlib.import_module(module_name), job_name.upper(), None
    )


def run_sql(query, data_dir):
    with duckdb.connect() as connection:
        for table in TABLE_TYPES:
            connection.register(table, pq.read_table(f"{data_dir}/{table}.parquet"))
        return connection.sql(query).to_arrow_table()


def assert_same_rows(actual, expected):
    """Assert two Arrow tables have the same columns, types and rows, ignoring row order and float rounding."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    sort_keys = [
        (field.name, "ascending")
        for field in actual.schema
        if field.type != pa.float64()
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    assert [column.null_count for column in actual.columns] == [
        column.null_count for column in expected.columns
    ]
    actual, expected = (
        table.to_pandas(integer_object_nulls=True) for table in (actual, expected)
    )
    pd.testing.assert_frame_equal(actual, expected, rtol=1e-9, atol=1e-10)


def assert_matches_sql(result_df, job_name, data_dir):
    assert_same_rows(
        result_df.toArrow(), run_sql(get_reference_sql(job_name), data_dir)
    )


def inject_crash(monkeypatch, target, method_name, when):
    """Patch a method on ``target`` to raise :class:`SimulatedCrash` on calls whose arguments satisfy ``when``."""
    original = getattr(target, method_name)

    def wrapper(*args, **kwargs):
        if when(*args, **kwargs):
            raise SimulatedCrash
        return original(*args, **kwargs)

    monkeypatch.setattr(target, method_name, wrapper)


def list_data_files(base_dir):
    """List data files recursively. Spark never reuses a file name, so equal sets mean the data is unchanged."""
    return set(Path(base_dir).rglob("part-*"))


def evict_cached_blocks(spark):
    """Unpersist all cached RDDs to simulate executor loss."""
    for rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
        rdd.unpersist(True)
