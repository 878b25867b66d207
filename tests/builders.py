"""Builders for small source tables. All clients, cards and addresses are synthetic test data."""

from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import date, datetime, time, timedelta
from decimal import Decimal
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from cohortlift.sources.schemas import CURVES_SCHEMA, SOURCE_SCHEMAS, Schema

Row = dict[str, Any]

START = date(2025, 7, 1)
DEPLOYMENT_ID = "2025182AAA"
ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(15,6)": pa.decimal128(15, 6),
    "decimal(18,2)": pa.decimal128(18, 2),
}


def day(offset: int | None) -> date | None:
    """Return the date ``offset`` days after the default treatment start date."""
    return None if offset is None else START + timedelta(offset)


def decision(
    client: int | str | None, start: int | None = 0, end: int | None = 3, **fields: Any
) -> Row:
    return {
        "tactic_evnt_id": f"{client:012}" if isinstance(client, int) else client,
        "tactic_id": DEPLOYMENT_ID,
        "treatmt_strt_dt": day(start),
        "treatmt_end_dt": day(end),
        "tst_grp_cd": "TG4",
        "rpt_grp_cd": "R1",
        "tactic_cell_cd": "EM",
        "evnt_strt_dt": day(start) or START,
        **fields,
    }


def card(client: int, issued: int, **fields: Any) -> Row:
    dates = {"iss_dt": day(issued), "captr_dt": day(issued)}
    return {"clnt_no": str(client), "sts_cd": "06", "srvc_id": 36, **dates, **fields}


def purchase(client: int, on: int, amount: str = "10", **fields: Any) -> Row:
    txn_codes = {"srvc_cd": 36, "txn_tp": 10, "msg_tp": "0210"}
    dates = {"txn_dt": day(on), "snap_dt": day(on)}
    return {
        "clnt_crd_no": f"900001{client:09}0",
        "amt1": Decimal(amount),
        **txn_codes,
        **dates,
        **fields,
    }


def make_wallet_request(client: int, on: int | None, **fields: Any) -> Row:
    return {
        "clnt_crd_no": f"900001{client:09}0",
        "visa_dr_crd_no": "9000940000000000",
        "tokn_reqstr_id": "400",
        "pos_entr_mode_cd_non_emv": "000",
        "srvc_cd": 36,
        "amt1": Decimal(0),
        "txn_dt": day(on),
        **fields,
    }


def recipient(
    client: int | None, deployment: str = DEPLOYMENT_ID, address: int | None = None
) -> Row:
    return {
        "consumer_id_hashed": f"address-{address or client}",
        "treatment_id": deployment,
        "clnt_no": client,
    }


def event(
    address: int, code: int | None, on: int | None, deployment: str = DEPLOYMENT_ID
) -> Row:
    return {
        "consumer_id_hashed": f"address-{address}",
        "treatment_id": deployment,
        "disposition_cd": code,
        "disposition_dt_tm": (
            None if on is None else datetime.combine(day(on), time(23, 30))
        ),
    }


def offer(client: int | None, on: int, code: str | None = "OF1", **fields: Any) -> Row:
    return {
        "clnt_id": client,
        "offr_id": code,
        "tactic_id": DEPLOYMENT_ID,
        "effectdate": day(on),
        **fields,
    }


def make_reward(
    client: int | None, on: int | None, amount: str = "10", **fields: Any
) -> Row:
    return {
        "clnt_no": client,
        "tactic_id": DEPLOYMENT_ID,
        "amt": Decimal(amount),
        "addnl_data_dt": day(on),
        **fields,
    }


def campaign(
    code: str = "AAA",
    primary: str | None = "card_acquisition",
    secondary: str | None = None,
) -> Row:
    metadata = {
        "campaign_description": f"Campaign {code}",
        "success_type": "ACQUISITION",
    }
    return {
        "mne": code,
        "primary_metric": primary,
        "secondary_metric": secondary,
        **metadata,
    }


def make_curve_rows(
    cumulative_successes: list[int],
    client_count: int,
    arm: str = "TG4",
    segment: str = "R1",
    **fields: Any,
) -> list[Row]:
    """Build the rows of one curve from its cumulative success counts."""
    curve_key = {
        "mne": "AAA",
        "cohort": "2025-07",
        "tst_grp_cd": arm,
        "rpt_grp_cd": segment,
        "metric": "PRIMARY",
    }
    size_fields = {
        "window_days": len(cumulative_successes) - 1,
        "client_cnt": client_count,
    }
    return [
        {
            **curve_key,
            **size_fields,
            "day": day_offset,
            "success_cnt": count,
            "rate": round(100 * count / client_count, 4),
            **fields,
        }
        for day_offset, count in enumerate(cumulative_successes)
    ]


def make_arrow_table(schema: Schema, rows: Iterable[Row]) -> pa.Table:
    return pa.Table.from_pylist(
        list(rows),
        pa.schema({name: ARROW_TYPES[dtype] for name, dtype in schema.items()}),
    )


def make_df(spark: SparkSession, schema: Schema, rows: Iterable[Row]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows))


def make_curves_df(spark: SparkSession, *curves: list[Row]) -> DataFrame:
    return make_df(spark, CURVES_SCHEMA, [row for rows in curves for row in rows])


def write_sources(folder: Path, **rows_by_table: list[Row]) -> str:
    """Write every source table as Parquet. Omitted tables are empty, except for a default campaign and wallet."""
    wallets = [{"token_id": "400", "token_wallet_ind": "Y"}]
    rows_by_table = {
        "campaign_catalog": [campaign()],
        "token_requestors": wallets,
        **rows_by_table,
    }
    for table, schema in SOURCE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, rows_by_table.get(table, [])),
            folder / f"{table}.parquet",
        )
    return str(folder)


def values(df: DataFrame, *columns: str) -> list:
    """Collect sorted values, nulls first: scalars if exactly one column is named, otherwise tuples."""
    rows = [tuple(row) for row in df.select(*columns or df.columns).collect()]
    rows.sort(key=lambda row: [(value is not None, value) for value in row])
    return [value for (value,) in rows] if len(columns) == 1 else rows


@contextmanager
def settings(spark: SparkSession, changed: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_conf = {name: spark.conf.get(name) for name in changed}
    try:
        for name, value in changed.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)
