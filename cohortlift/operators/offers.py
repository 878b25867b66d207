"""Operators for the daily snapshots of client offers."""

import re
from datetime import date
from itertools import islice

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    count_if,
    explode,
    get,
    least,
    lit,
    md5,
    struct,
    unhex,
    when,
)

from cohortlift.functions import strict_json
from cohortlift.functions.columns import (
    count_dates_before,
    explode_variants,
    parse_date,
)
from cohortlift.operators.assignments import CONTACT_KEY
from cohortlift.operators.history import as_of_join
from cohortlift.operators.joins import (
    broadcast_if_small,
    skew_aware_join,
    mark_hot_keys,
)
from cohortlift.session import run_concurrently
from cohortlift.validation import require_columns

OFFER_KEYS = ("clnt_id", "offr_id")
# Sort order for deduplicating offers per client and deployment: keep the latest update, with the rest as tie-breakers.
PRECEDENCE_COLUMNS = (
    "updt_tmstmp",
    "offr_sts_cd",
    "offr_reas_cd",
    "chnl_cd",
    "offr_id",
    "delvry_mthd_cd",
)
DETAIL_COLUMNS = ("offr_id", "chnl_cd", "delvry_mthd_cd", "offr_sts_cd", "offr_reas_cd")
TAG_FIELD = "treatmt_adnl_dtl"
TAG_ATTRIBUTES = ("type", "performance", "level", "impact", "method")
_DAILY_PARTITION_PATTERN = re.compile(r"/effectdate=(\d{4}-\d\d-\d\d)/", re.IGNORECASE)


def list_snapshot_dates(snapshots: DataFrame, newest: int | None = None) -> list[date]:
    """Return all snapshot dates, or only the ``newest`` N, in ascending order. Filtering on them prunes partitions.

    The latest dates are parsed from partition paths, skipping empty partitions, so older partitions are never read.
    """
    date_col = col("effectdate")
    dates_df = require_columns(snapshots, ["effectdate"], "offer snapshots").select(
        date_col
    )
    if newest is None:
        return sorted(dt for (dt,) in dates_df.distinct().collect())
    path_matches = [
        _DAILY_PARTITION_PATTERN.search(path) for path in dates_df.inputFiles()
    ]
    if not path_matches or not all(path_matches):
        return sorted(
            dt for (dt,) in dates_df.distinct().orderBy(date_col.desc()).take(newest)
        )
    partition_dates = sorted(
        {date.fromisoformat(match[1]) for match in path_matches}, reverse=True
    )
    return sorted(
        islice(
            (
                dt
                for dt in partition_dates
                if not dates_df.filter(date_col == dt).isEmpty()
            ),
            newest,
        )
    )


def get_latest_snapshot(snapshots: DataFrame) -> DataFrame:
    """Return the rows of the latest snapshot."""
    return snapshots.filter(
        col("effectdate").isin(list_snapshot_dates(snapshots, newest=1))
    )


def with_offer_dates(offers: DataFrame) -> DataFrame:
    """Parse the offer start and end columns from strings to dates."""
    date_columns = ("offr_strt_dt", "offr_end_dt")
    return require_columns(offers, date_columns, "offers").withColumns(
        {name: parse_date(col(name)) for name in date_columns}
    )


def diff_snapshot_keys(
    snapshots: DataFrame, dates: tuple[date, date] | None = None
) -> DataFrame:
    """Label each offer key as present in one or both of two snapshots, by default the latest two."""
    presence = when(col("older_rows") == 0, "NEWER_ONLY").when(
        col("newer_rows") == 0, "OLDER_ONLY"
    )
    return _count_rows_per_offer(snapshots, dates).select(
        *OFFER_KEYS,
        presence.otherwise("BOTH").alias("presence"),
        "newer_rows",
        "older_rows",
    )


def diagnose_snapshots(
    snapshots: DataFrame, dates: tuple[date, date] | None = None
) -> DataFrame:
    """Infer whether daily partitions are full snapshots or incremental appends from the key overlap of two of them."""
    load_type = when(col("shared_keys") == 0, "APPEND").when(
        col("newer_only_keys") > 0, "SNAPSHOT"
    )
    return (
        _count_rows_per_offer(snapshots, dates)
        .groupBy("newer_dt", "older_dt")
        .agg(
            F.sum("newer_rows").alias("newer_rows"),
            F.sum("older_rows").alias("older_rows"),
            count_if(least("newer_rows", "older_rows") > 0).alias("shared_keys"),
            count_if(col("older_rows") == 0).alias("newer_only_keys"),
            count_if(col("newer_rows") == 0).alias("older_only_keys"),
        )
        .withColumn("verdict", load_type.otherwise("UNDECIDED"))
    )


def with_offer_details(assignments: DataFrame, offers: DataFrame) -> DataFrame:
    """Add the offer row count and the latest offer's details for each assignment's client and deployment."""
    details = (
        require_columns(offers, ("clnt_id", "tactic_id", *PRECEDENCE_COLUMNS), "offers")
        .groupBy(_client_key(), "tactic_id")
        .agg(
            count("*").alias("offer_rows"),
            F.max(struct(*PRECEDENCE_COLUMNS)).alias("latest"),
        )
        .select(
            *CONTACT_KEY,
            "offer_rows",
            *(f"latest.{column}" for column in DETAIL_COLUMNS),
        )
    )
    return skew_aware_join(assignments, details, CONTACT_KEY).fillna(
        0, subset=["offer_rows"]
    )


def get_offer_states(assignments: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return each assignment's point-in-time offer state, one row per ``moment``: treatment ``START`` and ``END``.

    Details come from the latest snapshot on or before ``as_of_dt`` that contains the client and deployment, given as
    ``snapshot_dt``. They are stale if a newer snapshot exists on or before ``as_of_dt``, since the offer was missing
    from it. Snapshots after ``as_of_dt`` never affect a row.
    """
    require_columns(
        snapshots, ("clnt_id", "tactic_id", "effectdate", *PRECEDENCE_COLUMNS), "offers"
    )
    as_of_columns = {"START": "treatmt_strt_dt", "END": "treatmt_end_dt"}
    versions = snapshots.select(
        _client_key(),
        "tactic_id",
        col("effectdate").alias("snapshot_dt"),
        *PRECEDENCE_COLUMNS,
    )
    exploded_states = explode_variants(
        {"moment": name, "as_of_dt": col(column), "state": col(name)}
        for name, column in as_of_columns.items()
    )
    output_columns = [
        "moment",
        "as_of_dt",
        "state.snapshot_dt",
        "is_stale",
        *(f"state.{column}" for column in DETAIL_COLUMNS),
    ]
    latest_snapshot_date = get(
        "taken", count_dates_before("taken", "as_of_dt", inclusive=True) - 1
    )
    return (
        as_of_join(assignments, versions, CONTACT_KEY, "snapshot_dt", as_of_columns)
        .select(*assignments.columns, exploded_states)
        .withColumn("taken", lit(list_snapshot_dates(snapshots)).cast("array<date>"))
        .withColumn("is_stale", latest_snapshot_date > col("state.snapshot_dt"))
        .select(*assignments.columns, *output_columns)
    )


def experiment_tags(snapshots: DataFrame) -> DataFrame:
    """Extract the distinct experiments and their attributes from the JSON tags of each client and deployment.

    A tag is a JSON object with an ``Experiments`` array of names, each of which may also be a top-level key holding an
    object of attributes. Any other text yields no tags. Many offers share the same text, so each distinct value is
    parsed once and joined back on its digest. Offers are deduplicated across days before the join, and skewed digests
    are salted.
    """
    require_columns(snapshots, ("clnt_id", "tactic_id", TAG_FIELD), "offers")
    tagged_offers = snapshots.dropna(subset=[TAG_FIELD])
    digest = unhex(md5(TAG_FIELD))
    tags = (
        _parse_tags(tagged_offers.select(TAG_FIELD).distinct())
        .withColumn("digest", digest)
        .drop(TAG_FIELD)
    )
    offer_digests = tagged_offers.select("clnt_id", "tactic_id", digest.alias("digest"))
    tags, offer_digests = run_concurrently(
        lambda: broadcast_if_small(tags), lambda: mark_hot_keys(offer_digests, "digest")
    )
    return (
        skew_aware_join(offer_digests.distinct(), tags, ["digest"], "inner")
        .drop("digest")
        .distinct()
    )


def with_experiments(assignments: DataFrame, tags: DataFrame) -> DataFrame:
    """Inner join assignments to tags on client and deployment, returning one row per assignment and ``experiment``."""
    return skew_aware_join(
        assignments,
        tags.select(_client_key(), "tactic_id", "experiment").distinct(),
        CONTACT_KEY,
        "inner",
    )


def _client_key() -> Column:
    return col("clnt_id").cast("string").alias("clnt_no")


def _parse_tags(raw_tags: DataFrame) -> DataFrame:
    tag = col("tag")

    def extract_attribute(name: str) -> Column:
        return strict_json.as_string(
            strict_json.get_member(col("attributes"), name)
        ).alias(f"exp_{name}")

    return (
        raw_tags.withColumn("document", strict_json.parse_document(col(TAG_FIELD)))
        .withColumn("tag", strict_json.root_object(col("document")))
        .withColumn(
            "name",
            explode(
                array_distinct(
                    strict_json.as_array(strict_json.get_member(tag, "Experiments"))
                )
            ),
        )
        .withColumn("experiment", strict_json.as_string(col("name")))
        .filter(col("experiment").isNotNull())
        .withColumn(
            "attributes",
            strict_json.as_object(strict_json.get_member(tag, col("experiment"))),
        )
        .select(TAG_FIELD, "experiment", *map(extract_attribute, TAG_ATTRIBUTES))
    )


def _count_rows_per_offer(
    snapshots: DataFrame, dates: tuple[date, date] | None
) -> DataFrame:
    sorted_dates = sorted(dates or list_snapshot_dates(snapshots, newest=2))
    older_date, newer_date = (
        lit(dt).cast("date")
        for dt in (sorted_dates if len(sorted_dates) == 2 else (None, None))
    )
    date_col = col("effectdate")
    return (
        require_columns(snapshots, OFFER_KEYS, "offer snapshots")
        .filter(date_col.isin(older_date, newer_date))
        .groupBy(*OFFER_KEYS)
        .agg(
            count_if(date_col == newer_date).alias("newer_rows"),
            count_if(date_col == older_date).alias("older_rows"),
        )
        .withColumns({"newer_dt": newer_date, "older_dt": older_date})
    )
