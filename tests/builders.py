"""Builders for test data. All addresses, payloads and timestamps are synthetic."""

import json
import uuid
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from earshot import schemas

# Midnight on a Monday, so it aligns with window, hour and day boundaries.
START_TIME = datetime(2025, 3, 3, tzinfo=timezone.utc)


def at(seconds: float) -> datetime:
    return START_TIME + timedelta(milliseconds=round(seconds * 1000))


def beacon(number: int) -> str:
    return f"18:7a:93:00:{number // 256:02x}:{number % 256:02x}"


def sniffer(number: int) -> str:
    return f"b8:27:eb:00:{number // 256:02x}:{number % 256:02x}"


def fix(beacon_no: int, sniffer_no: int, seconds: float) -> tuple:
    return beacon(beacon_no), sniffer(sniffer_no), at(seconds)


def add_row_ids(rows: list[tuple], first_id: int = 1) -> list[tuple]:
    return [(row_id, *row) for row_id, row in enumerate(rows, first_id)]


def make_reading(
    beacon_no: int, sniffer_no: int, rssi: int, seconds: float, delay: float = 0
) -> tuple:
    """Build a reading row without the ID column."""
    return (
        rssi,
        beacon(beacon_no),
        "acme",
        sniffer(sniffer_no),
        at(seconds),
        at(seconds + delay),
    )


def payload(beacon_no: int, sniffer_no: int, rssi: int, seconds: float) -> str:
    return json.dumps(
        {
            "rssi": rssi,
            "adv_addr": beacon(beacon_no),
            "adv_constructor": "acme",
            "sniffer_addr": sniffer(sniffer_no),
            "datetime": at(seconds).timestamp(),
        }
    )


def make_message(
    beacon_no: int, sniffer_no: int, rssi: int, seconds: float, delay: float = 0
) -> tuple:
    """Build a message row without the ID column."""
    return at(seconds + delay), payload(beacon_no, sniffer_no, rssi, seconds)


def stored(beacon_no: int, sniffer_no: int, seconds: float) -> tuple[str, str]:
    value_template = '{"sniffer_addr": "%s", "adv_addr": "%s", "datetime": %.6f}'
    key = beacon(beacon_no)
    return key, value_template % (sniffer(sniffer_no), key, at(seconds).timestamp())


def listed(
    number: int, site=1, floor=0, zone=None, kind="office", x=0.0, y=0.0
) -> tuple:
    """Build a row of the ``sniffers`` table. The zone defaults to the sniffer's number."""
    return sniffer(number), site, floor, number if zone is None else zone, kind, x, y


def make_arrow_table(rows: list[tuple], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema))


def add_parquet_file(directory: Path, rows: list[tuple], schema: str) -> None:
    """Atomically add a new Parquet file to ``directory``."""
    directory.mkdir(exist_ok=True)
    name = f"{uuid.uuid4().hex}.parquet"
    pq.write_table(make_arrow_table(rows, schema), directory / f"_{name}")
    (directory / f"_{name}").rename(directory / name)


def write_tables(directory: Path, **tables: list[tuple]) -> str:
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(rows, schemas.TABLE_SCHEMAS[name]),
            directory / f"{name}.parquet",
        )
    return str(directory)
