"""Test helpers for building small tables and comparing results."""

import bz2
import gzip
import io
import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, date, datetime, timedelta
from pathlib import Path
from urllib.parse import urlsplit

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from apexwatch import schemas
from apexwatch.operators.documents import NAME_FEATURES, build_documents
from apexwatch.sources.landing import DatePartitionedFeed
from apexwatch.sources.tables import FEED_SCHEMAS

NO_BROADCAST_CONFIG = {"spark.sql.autoBroadcastJoinThreshold": -1}


class Crash(Exception):
    """Raised to simulate a job being killed."""


def crash(*_):
    raise Crash("stopped by the test")


def may(day: int) -> date:
    """Return the given day of May 2026. Out-of-range days roll over into earlier or later months."""
    return date(2026, 4, 30) + timedelta(day)


def at(day: int, hour: int = 12, minute: int = 0, second: int = 0) -> datetime:
    return datetime(2026, 4, 30, tzinfo=UTC) + timedelta(
        day, hours=hour, minutes=minute, seconds=second
    )


def make_arrow_table(columns: str, rows: Iterable[tuple | dict]) -> pa.Table:
    """Build an Arrow table from a DDL schema and tuple or dict rows. Columns missing from a dict are null."""
    schema = to_arrow_schema(StructType.fromDDL(columns))
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, schema)


def make_df(columns: str, rows: Iterable[tuple | dict]) -> DataFrame:
    return SparkSession.active().createDataFrame(
        make_arrow_table(columns, rows), columns
    )


def make_string_df(column: str, values: Iterable[str | None]) -> DataFrame:
    return make_df(f"{column} STRING", [(value,) for value in values])


def record(apex: str, query_type: str, response: str, day: int = 29, **fields) -> dict:
    defaults = {
        "ttl": 60,
        "country": "",
        "asn": 0,
        "asn_name": "",
        "ip_prefix": "",
        "basis": "zonefile",
    }
    key = {
        "apex": apex,
        "query_name": apex,
        "query_type": query_type,
        "response": response,
    }
    return {**defaults, **key, "source": "xa", "observed_date": may(day), **fields}


def history(records: Iterable[dict]) -> DataFrame:
    return make_df(schemas.DNS_RECORDS_SCHEMA, records)


def make_corpus_df(*documents: dict) -> DataFrame:
    """Build documents from the given fields, defaulting to the 29 May zone snapshot of each FQDN's TLD."""
    snapshot = {"feed": "zone", "index_date": may(29)}
    rows = [
        {"tld": fields["fqdn"].rpartition(".")[2], **snapshot, **fields}
        for fields in documents
    ]
    return build_documents(make_df(schemas.DOCUMENTS_SCHEMA, rows).drop(*NAME_FEATURES))


def tuples(rows: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, with nulls first and timestamps in UTC."""
    if isinstance(rows, DataFrame):
        rows = (rows.select(*columns) if columns else rows).toArrow()
    row_tuples = zip(
        *(rows[name].to_pylist() for name in columns or rows.column_names), strict=True
    )
    return sorted(
        row_tuples, key=lambda row: [(value is not None, value) for value in row]
    )


def collect_dicts(rows: DataFrame) -> list[dict]:
    return rows.toArrow().to_pylist()


def write_tables(data_dir: Path, tables: Mapping[str, list]) -> str:
    for name, schema in FEED_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def land_text(
    feed: DatePartitionedFeed,
    source: str,
    day: int,
    lines: Iterable[str],
    filename: str = "part.txt",
) -> Path:
    """Write a text file to the feed's landing partition, compressed according to its extension."""
    partition_segments = [f"{key}={source}" for key in feed.keys]
    partition_dir = Path(
        urlsplit(feed.folder.path).path,
        *partition_segments,
        f"{may(day):year=%Y/month=%m/day=%d}",
    )
    partition_dir.mkdir(parents=True, exist_ok=True)
    compress = {".gz": gzip.compress, ".bz2": bz2.compress}.get(
        Path(filename).suffix, bytes
    )
    (partition_dir / filename).write_bytes(
        compress("".join(f"{line}\n" for line in lines).encode())
    )
    return partition_dir / filename


def get_physical_plan(rows: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        rows.explain("formatted")
    return stdout.getvalue()


def run_sql(sql: str, data_dir: str, tables: Iterable[str] = FEED_SCHEMAS) -> pa.Table:
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for name in tables:
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return conn.sql(sql).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables have the same columns and rows, ignoring order and floating-point rounding."""
    assert sorted(actual.column_names) == sorted(expected.column_names)
    float_cols = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_cols = [name for name in actual.column_names if name not in float_cols]
    actual_counts = Counter(tuples(actual, *exact_cols))
    expected_counts = Counter(tuples(expected, *exact_cols))
    assert (
        actual_counts == expected_counts
    ), f"{exact_cols}: unexpected {list(actual_counts - expected_counts)[:5]}, missing {list(expected_counts - actual_counts)[:5]}"
    for name in float_cols:
        pairs = zip(
            tuples(actual, *exact_cols, name),
            tuples(expected, *exact_cols, name),
            strict=True,
        )
        for (*key, value), (*_, expected_value) in pairs:
            assert value == expected_value or math.isclose(
                value, expected_value, abs_tol=1e-12
            ), (key, name, value, expected_value)


@contextmanager
def settings(values: Mapping[str, object]) -> Iterator[None]:
    conf = SparkSession.active().conf
    original_values = {name: conf.get(name, None) for name in values}
    for name, value in values.items():
        conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                conf.unset(name)
            else:
                conf.set(name, value)
