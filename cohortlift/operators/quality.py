"""Data quality checks. Each check counts rule violations instead of failing, and raises only on schema errors."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    datediff,
    explode,
    greatest,
    lead,
    lit,
    sequence,
    when,
)

from cohortlift.functions.columns import (
    EMAIL,
    card_client_key,
    client_key,
    explode_variants,
    sum_if,
    uses_channel,
)
from cohortlift.operators.campaigns import CATALOG_COLUMNS, MEASURABLE
from cohortlift.operators.engagement import (
    ALL_EVENTS,
    EMAIL_EVENTS,
    RECIPIENT_KEYS,
    filter_identified_recipients,
)
from cohortlift.sources.schemas import (
    CELL_KEYS,
    CURVES_SCHEMA,
    LOAD_DATE_COLUMNS,
    OUTCOMES_SCHEMA,
)
from cohortlift.sources.tables import Tables, listed
from cohortlift.validation import StageError, require_columns, require_date


def violation_count_columns(rules: Mapping[str, Column]) -> list[Column]:
    """Build aggregates for the ``checked`` row count and each rule's violations (rows where it is false or null)."""
    violation_counts = [
        count(when(~condition.eqNullSafe(True), 1)).alias(name)
        for name, condition in rules.items()
    ]
    return [count("*").alias("checked"), *violation_counts]


def count_violations(
    df: DataFrame, rules: Mapping[str, Column], keys: Sequence[str] = ()
) -> DataFrame:
    """Count checked rows and rule violations per group. See :func:`violation_count_columns`."""
    return df.groupBy(*keys).agg(*violation_count_columns(rules))


def assignment_rules(assignments: DataFrame) -> dict[str, Column]:
    """Validate the required columns and return the data quality rules for assignments."""
    require_columns(
        assignments,
        ("clnt_no", "treatmt_strt_dt", "window_days", "tactic_cell_cd", *CELL_KEYS),
        "assignments",
    )
    return {
        "client_key_present": _all_not_null("clnt_no"),
        "start_date_present": _all_not_null("treatmt_strt_dt"),
        "window_positive": col("window_days") > 0,
        "cell_complete": _all_not_null(*CELL_KEYS),
        "email_keys_present": ~uses_channel(EMAIL).eqNullSafe(True)
        | _all_not_null("clnt_no", "treatmt_strt_dt"),
    }


def campaign_rules(
    metric_names: Sequence[str], success_types: Sequence[str]
) -> dict[str, Column]:
    """Return the data quality rules for the catalog: one per column after the campaign code, in column order."""
    name, success_type, primary, secondary = map(col, CATALOG_COLUMNS[1:])
    return {
        "name_present": name != "",
        "success_type_known": success_type.isin(list(success_types)),
        "primary_metric_known": primary.isin(list(metric_names)),
        "secondary_metric_known": secondary.isNull()
        | secondary.isin(list(metric_names)),
    }


def outcome_rules(outcomes: DataFrame) -> dict[str, Column]:
    """Validate the schema and return the data quality rules for metric outcomes."""
    require_date(
        require_columns(outcomes, OUTCOMES_SCHEMA, "outcomes"), "success_dt", "outcomes"
    )
    return {
        "client_key_present": _all_not_null("clnt_no"),
        "success_date_present": _all_not_null("success_dt"),
    }


def engagement_rules(engagement: DataFrame) -> dict[str, Column]:
    """Validate the required columns and return the data quality rules for email engagement."""
    require_columns(
        engagement,
        ("clnt_no", *EMAIL_EVENTS, *(f"{flag}_dt" for flag in EMAIL_EVENTS)),
        "engagement",
    )
    is_unset = {flag: ~col(flag).eqNullSafe(1) for flag in EMAIL_EVENTS}
    return {
        "flags_binary": reduce(and_, (col(flag).isin(0, 1) for flag in EMAIL_EVENTS)),
        "flag_has_date": reduce(
            and_,
            (is_unset[flag] | _all_not_null(f"{flag}_dt") for flag in EMAIL_EVENTS),
        ),
        "response_has_send": ~col("email_sent").eqNullSafe(0)
        | reduce(and_, is_unset.values()),
    }


def curve_rules(curves: DataFrame) -> dict[str, Column]:
    """Validate the required columns and return the data quality rules for a curve table."""
    require_columns(curves, CURVES_SCHEMA, "curves")
    return {
        "rate_in_range": col("rate").between(0, 100),
        "clients_positive": col("client_cnt") > 0,
        "successes_not_negative": col("success_cnt") >= 0,
        "successes_within_clients": col("success_cnt") <= col("client_cnt"),
        "day_not_negative": col("day") >= 0,
    }


def filter_measurement_candidates(catalog: DataFrame) -> DataFrame:
    """Return the catalog rows that are categorized as measurable or reference a metric."""
    require_columns(catalog, (*CATALOG_COLUMNS, "measurement_category"), "campaigns")
    has_metric = coalesce("primary_metric", "secondary_metric").isNotNull()
    return catalog.filter((col("measurement_category") == MEASURABLE) | has_metric)


def check_assignments(assignments: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Count the violations of each assignment rule for every given campaign."""
    counts_df = count_violations(assignments, assignment_rules(assignments), ["mne"])
    return _unpivot_rule_counts(
        _with_not_empty_check(
            campaigns.select("mne").join(counts_df, "mne", "left").fillna(0)
        ),
        ["mne"],
    )


def check_campaigns(
    catalog: DataFrame, metric_names: Sequence[str], success_types: Sequence[str]
) -> DataFrame:
    """Validate the name, success type and metrics of each campaign that is a candidate for measurement."""
    rules = campaign_rules(metric_names, success_types)
    exploded_rules = explode_variants(
        {
            "rule_name": rule_name,
            "found_value": col(column),
            "violations": (~condition.eqNullSafe(True)).cast("bigint"),
        }
        for column, (rule_name, condition) in zip(
            CATALOG_COLUMNS[1:], rules.items(), strict=True
        )
    )
    return filter_measurement_candidates(catalog).select("mne", exploded_rules)


def check_outcomes(outcomes: DataFrame, metric_names: Sequence[str]) -> DataFrame:
    """Report each metric's row counts, null counts and date range. ``passed`` is true if no client key is null."""
    require_date(
        require_columns(outcomes, OUTCOMES_SCHEMA, "outcomes"), "success_dt", "outcomes"
    )
    row_count = col("count")
    stats_df = (
        outcomes.groupBy(*OUTCOMES_SCHEMA)
        .count()
        .groupBy("metric_name")
        .agg(
            F.sum(row_count).alias("row_cnt"),
            sum_if(col("clnt_no").isNull(), row_count).alias("null_key_rows"),
            sum_if(col("success_dt").isNull(), row_count).alias("null_date_rows"),
            count_if(_all_not_null("clnt_no", "success_dt")).alias("distinct_outcomes"),
            F.min("success_dt").alias("min_success_dt"),
            F.max("success_dt").alias("max_success_dt"),
        )
    )
    return _fill_missing_keys(stats_df, "metric_name", metric_names).withColumn(
        "passed", col("null_key_rows") == 0
    )


def check_engagement(
    engagement: DataFrame, recipients: DataFrame, events: DataFrame
) -> DataFrame:
    """Count inconsistent email engagement rows, and invalid or orphaned feedback events that curves cannot use."""
    engagement_counts = count_violations(engagement, engagement_rules(engagement))
    event_rules = {
        "code_known": col("disposition_cd").isin(list(ALL_EVENTS.values())),
        "time_present": _all_not_null("disposition_dt_tm"),
    }
    known_recipients = (
        filter_identified_recipients(recipients)
        .select(*RECIPIENT_KEYS)
        .distinct()
        .withColumn("known", lit(True))
    )
    event_counts = (
        count_violations(events, event_rules, RECIPIENT_KEYS)
        .join(known_recipients, list(RECIPIENT_KEYS), "left")
        .withColumn("recipient_known", when(col("known").isNull(), col("checked")))
        .agg(
            *(
                F.sum(column).alias(column)
                for column in ("checked", "recipient_known", *event_rules)
            )
        )
        .fillna(0)
    )
    return _unpivot_rule_counts(engagement_counts).union(
        _unpivot_rule_counts(event_counts)
    )


def check_curves(curves: DataFrame) -> DataFrame:
    """Count the rows of a curve table that violate each rule."""
    return _unpivot_rule_counts(
        _with_not_empty_check(count_violations(curves, curve_rules(curves)))
    )


def require_valid_curves(curves: DataFrame) -> int:
    """Raise ``StageError`` if any curve row violates a rule. Otherwise return the row count, which may be zero."""
    results = check_curves(curves).collect()
    failed_rules = [
        f"{rule.rule_name} ({rule.violations} rows)"
        for rule in results
        if rule.checked and rule.violations
    ]
    if failed_rules:
        raise StageError("curves", f"broken rules: {', '.join(failed_rules)}")
    return results[0].checked


def client_key_audit(tables: Tables, decisions: DataFrame) -> DataFrame:
    """Count each source's null and non-numeric client keys, and the keys that match a client in any experiment."""
    key_specs = {
        "cards": (client_key, "clnt_no"),
        "card_txns": (card_client_key, "clnt_crd_no"),
        "auth_log": (card_client_key, "clnt_crd_no"),
        "feedback_master": (client_key, "clnt_no"),
        "fulfillments": (client_key, "clnt_no"),
        "offer_snapshots": (client_key, "clnt_id"),
    }
    key_dfs = (
        require_columns(tables[table], [field], f"key audit of {table}").select(
            lit(table).alias("source_table"), key_fn(col(field)).alias("clnt_no")
        )
        for table, (key_fn, field) in key_specs.items()
    )
    key = col("clnt_no")
    row_count = col("count")
    is_targeted = col("targeted")
    stats_df = (
        reduce(DataFrame.union, key_dfs)
        .groupBy("source_table", "clnt_no")
        .count()
        .join(
            decisions.select("clnt_no").distinct().withColumn("targeted", lit(True)),
            "clnt_no",
            "left",
        )
        .groupBy("source_table")
        .agg(
            F.sum(row_count).alias("row_cnt"),
            sum_if(key.isNull(), row_count).alias("null_key_rows"),
            sum_if(key.rlike("[^0-9]"), row_count).alias("non_digit_rows"),
            count(key).alias("distinct_keys"),
            count(is_targeted).alias("matched_keys"),
            sum_if(is_targeted, row_count).alias("matched_rows"),
        )
    )
    return _fill_missing_keys(stats_df, "source_table", list(key_specs))


def source_freshness(tables: Tables, late_after_days: int = 7) -> DataFrame:
    """Report total, undated and late-arriving row counts and the event date range per daily source and load date.

    Missing dates between a source's first and last load are filled with zero counts, so that gaps are visible.
    """
    event_dates = {
        "assignments": col("treatmt_strt_dt"),
        "cards": greatest("iss_dt", "actv_dt"),
        "card_txns": col("txn_dt"),
    }
    load_stats_dfs = (
        tables[table]
        .groupBy(
            lit(table).alias("source_table"),
            col(LOAD_DATE_COLUMNS[table]).alias("loaded"),
        )
        .agg(
            count("*").alias("row_cnt"),
            count_if(event_date.isNull()).alias("undated_rows"),
            count_if(
                datediff(LOAD_DATE_COLUMNS[table], event_date) > late_after_days
            ).alias("late_rows"),
            F.min(event_date).alias("min_event_dt"),
            F.max(event_date).alias("max_event_dt"),
        )
        for table, event_date in event_dates.items()
    )
    daily_stats = reduce(DataFrame.union, load_stats_dfs)
    next_load_date = lead("loaded").over(
        Window.partitionBy("source_table").orderBy("loaded")
    )
    is_load_date = col("load_dt") == col("loaded")
    return (
        daily_stats.withColumn(
            "quiet_until", coalesce(date_sub(next_load_date, 1), "loaded")
        )
        .withColumn("load_dt", explode(sequence("loaded", "quiet_until")))
        .select(
            "source_table",
            "load_dt",
            *(when(is_load_date, col(c)).alias(c) for c in daily_stats.columns[2:]),
        )
        .fillna(0)
    )


def _all_not_null(*columns: str) -> Column:
    return reduce(and_, (col(column).isNotNull() for column in columns))


def _with_not_empty_check(counts_df: DataFrame) -> DataFrame:
    return counts_df.withColumn("not_empty", (col("checked") == 0).cast("bigint"))


def _unpivot_rule_counts(counts_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    unpivoted_df = counts_df.unpivot(
        [*keys, "checked"], None, "rule_name", "violations"
    )
    return unpivoted_df.select(*keys, "rule_name", "checked", "violations")


def _fill_missing_keys(
    df: DataFrame, key: str, expected_keys: Sequence[str]
) -> DataFrame:
    return listed(df.sparkSession, key, expected_keys).join(df, key, "left").fillna(0)
