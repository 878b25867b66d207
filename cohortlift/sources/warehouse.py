"""Metrics defined as SQL queries and pushed down to the warehouse that holds their tables."""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date
from itertools import pairwise
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, to_date

from cohortlift.functions.columns import client_key
from cohortlift.sources.tables import Tables
from cohortlift.validation import require_columns, require_date


@dataclass(frozen=True)
class StoredQuery:
    """A SQL template returning ``clnt_no`` and ``success_dt``, with ``{placeholders}`` for tables and string params."""

    name: str
    tables: tuple[str, ...]
    sql: str


CAMPAIGN_WALLET_PROVISIONING_QUERY = StoredQuery(
    name="wallet_provisioning",
    tables=("auth_log", "token_requestors", "assignments"),
    sql="""
        SELECT '0' || digits AS clnt_no, txn_dt AS success_dt
        FROM (
            SELECT DISTINCT TRIM(LEADING '0' FROM TRIM(SUBSTR(clnt_crd_no, 7, 9))) AS digits, txn_dt
            FROM {auth_log} requests
            WHERE srvc_cd = 36 AND amt1 = 0 AND pos_entr_mode_cd_non_emv = '000'
              AND clnt_crd_no LIKE {card_prefix} || '%' AND visa_dr_crd_no LIKE {network_prefix} || '%'
              AND TRIM(SUBSTR(clnt_crd_no, 7, 9)) <> ''
              AND tokn_reqstr_id IN (
                  SELECT token_id FROM {token_requestors} wallets WHERE token_wallet_ind = 'Y' AND token_id >= '1')
        ) provisioned
        WHERE digits IN (
            SELECT DISTINCT TRIM(LEADING '0' FROM TRIM(tactic_evnt_id))
            FROM {assignments} targeted
            WHERE SUBSTR(tactic_id, 8, 3) = {campaign} AND TRIM(tactic_evnt_id) <> '')
    """,
)


class Warehouse(Protocol):
    """A backend that can run a stored query."""

    def run(self, query: StoredQuery, params: Mapping[str, str]) -> DataFrame:
        """Run the query with its table names and parameters substituted."""


@dataclass(frozen=True)
class SparkWarehouse:
    """Runs stored queries as Spark SQL over source tables."""

    spark: SparkSession
    tables: Tables

    def run(self, query: StoredQuery, params: Mapping[str, str]) -> DataFrame:
        """Run the query with Spark SQL, which quotes the parameters."""
        return self.spark.sql(
            query.sql, **{name: self.tables[name] for name in query.tables}, **params
        )


@dataclass(frozen=True)
class JdbcWarehouse:
    """Runs stored queries over JDBC. Executors fetch the result in parallel, one ``success_dt`` range per connection.

    ``table_names`` maps each table placeholder to its name in the database, and ``properties`` holds the credentials
    and other connection settings. ``period`` is the date range expected to contain most outcomes. It is split into
    ``slices`` ranges that the database can serve with an index or partition pruning. The first and last ranges are
    open-ended and null dates get their own connection, so ``period`` never filters out rows. ``date_literal`` is the
    format string for a date literal in the database's SQL dialect.
    """

    spark: SparkSession
    url: str = field(repr=False)
    table_names: Mapping[str, str]
    period: tuple[date, date]
    slices: int = 24
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    date_literal: str = "DATE '{}'"

    def predicates(self) -> list[str]:
        """Return one predicate per JDBC partition. Every row matches exactly one."""
        start_date, end_date = self.period
        split_dates = sorted(
            {
                start_date + (end_date - start_date) * i // self.slices
                for i in range(1, self.slices)
            }
        )
        conditions = ["success_dt IS NULL"]
        for lower, upper in pairwise(
            [None, *map(self.date_literal.format, split_dates), None]
        ):
            comparisons = [
                f"success_dt {op} {bound}"
                for op, bound in ((">=", lower), ("<", upper))
                if bound
            ]
            conditions.append(" AND ".join(comparisons) or "success_dt IS NOT NULL")
        return conditions

    def run(self, query: StoredQuery, params: Mapping[str, str]) -> DataFrame:
        """Run the query over JDBC. Joins and filters are pushed down, so only outcome rows cross the network."""
        properties = {"fetchsize": "10000", **self.properties}
        return self.spark.read.jdbc(
            self.url,
            f"({self.render(query, params)}) outcomes",
            predicates=self.predicates(),
            properties=properties,
        )

    def render(self, query: StoredQuery, params: Mapping[str, str]) -> str:
        """Render the SQL to send. Escaping rules vary by database, so any input that needs escaping is rejected."""
        identifiers = {
            name: _validate_sql_text(self.table_names[name], r"\w+(\.\w+)*")
            for name in query.tables
        }
        literals = {
            name: "'" + _validate_sql_text(value, r"[\w .-]*") + "'"
            for name, value in params.items()
        }
        return query.sql.format(**identifiers, **literals)


def load_metric(warehouse: Warehouse, query: StoredQuery, **params: str) -> DataFrame:
    """Run a metric's stored query and normalize the result to a client key and a success date."""
    stage = f"metric {query.name}"
    df = require_date(
        require_columns(warehouse.run(query, params), ["clnt_no"], stage),
        "success_dt",
        stage,
    )
    return df.select(
        client_key(col("clnt_no")).alias("clnt_no"),
        to_date("success_dt").alias("success_dt"),
    )


def _validate_sql_text(text: str, pattern: str) -> str:
    if not re.fullmatch(pattern, text, re.ASCII):
        raise ValueError(f"{text!r} cannot be placed in a warehouse query")
    return text
