"""A measurement run that checks data quality rules at every stage boundary and publishes only validated results.

The stages are campaigns, population, outcomes, email engagement and curves. Each writes its rows to a staging table in
the shared directory, and ``DataFrame.observe`` counts rule violations during that write. Validation therefore needs no
extra scan, and since the counts are taken in the job's final tasks, retries are never double-counted.
"""

import logging
from collections.abc import Callable, Collection, Mapping
from dataclasses import replace
from functools import partial
from typing import Literal, get_args

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, lit, nullif, when

from cohortlift.functions.columns import sum_if
from cohortlift.jobs.analysis import AnalysisResult
from cohortlift.metric_library import SUCCESS_TYPES
from cohortlift.operators import quality
from cohortlift.operators.campaigns import PRIMARY, SECONDARY
from cohortlift.operators.curves import CURVE_KEYS, tally
from cohortlift.operators.engagement import count_email_events
from cohortlift.session import run_concurrently, materialize, resolve_output_dir
from cohortlift.sources.schemas import to_ddl
from cohortlift.sources.tables import save_table
from cohortlift.study import Study
from cohortlift.validation import StageError

log = logging.getLogger(__name__)

Mode = Literal["quarantine", "stop"]
MODES = get_args(Mode)
PUBLISHED = "PUBLISHED"
RULE_COUNTS_SCHEMA = {
    "stage": "string",
    "rule_name": "string",
    "enforced": "boolean",
    "checked": "long",
    "violations": "long",
}
# Rows that violate these rules are counted but not quarantined, since every result is still well defined for them.
ADVISORY_RULES = (
    "cell_complete",
    "success_date_present",
    "flag_has_date",
    "response_has_send",
)


class StageValidator:
    """Validates each stage of a run and accumulates the violation counts."""

    def __init__(
        self,
        spark: SparkSession,
        mode: Mode,
        advisory: Collection[str] = ADVISORY_RULES,
    ):
        if mode not in MODES:
            raise ValueError(f"unknown mode {mode!r}; choose {' or '.join(MODES)}")
        self._spark = spark
        self._mode = mode
        self._advisory = advisory
        self._folder = resolve_output_dir(spark)
        self._counts: list[tuple[str, str, bool, int, int]] = []

    def cross(
        self,
        stage: str,
        df: DataFrame,
        rules: Mapping[str, Column],
        row_filter: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Validate and store a stage's rows, listing violated enforced rules in ``broken_rules`` (null if valid).

        ``row_filter`` may drop rows that no downstream stage needs; they are still counted. In ``stop`` mode, any
        violation of an enforced rule raises a :class:`StageError`.
        """
        enforced_rules = [name for name in rules if name not in self._advisory]
        broken_rules = concat_ws(
            ",", *(when(~rules[name].eqNullSafe(True), name) for name in enforced_rules)
        )
        observation = Observation()
        observed_df = df.observe(observation, *quality.violation_count_columns(rules))
        flagged_df = row_filter(
            observed_df.withColumn("broken_rules", nullif(broken_rules, lit("")))
        )
        staged_df = save_table(flagged_df, f"{self._folder}/{stage}")
        metrics = observation.get
        self._counts += [
            (stage, name, name in enforced_rules, metrics["checked"], metrics[name])
            for name in rules
        ]
        if violations := ", ".join(
            f"{name} ({metrics[name]} rows)" for name in enforced_rules if metrics[name]
        ):
            if self._mode == "stop":
                raise StageError(stage, f"broken rules: {violations}")
            log.warning("%s: holding back what breaks %s", stage, violations)
        return staged_df

    @property
    def counts(self) -> DataFrame:
        """One row per stage and rule, with its ``enforced`` flag and its ``checked`` and ``violations`` row counts."""
        columns = [list(column) for column in zip(*self._counts, strict=True)]
        return self._spark.createDataFrame(
            pa.table(columns, names=list(RULE_COUNTS_SCHEMA)),
            to_ddl(RULE_COUNTS_SCHEMA),
        )


def run_validated(
    study: Study, output_dir: str, mode: Mode = "quarantine", engagement: bool = True
) -> DataFrame:
    """Measure the eligible campaigns with validation at each stage, and return a summary row per campaign.

    In ``quarantine`` mode, rows that violate a rule are quarantined and the run continues without them. A campaign
    with no population, an invalid configuration or no valid curves is not published, which never affects the others. In
    ``stop`` mode the first stage with a violation raises, and no output is written. A completed run overwrites:

    - ``published/curves`` and ``published/channel_breakdown``, for published campaigns only;
    - ``quarantine/campaigns``, ``quarantine/assignments`` and ``quarantine/outcomes``, with their ``broken_rules``;
    - ``accounts/rule_counts`` and ``accounts/campaigns``, which is written last.
    """
    validator = StageValidator(study.catalog.sparkSession, mode)
    catalog = quality.filter_measurement_candidates(study.catalog)
    campaigns = validator.cross(
        "campaign", catalog, quality.campaign_rules(study.metric_names, SUCCESS_TYPES)
    )
    assignments = study.assignments.join(catalog, "mne", "left_semi")
    population = validator.cross(
        "population", assignments, quality.assignment_rules(assignments)
    )
    valid_study = replace(
        study,
        prepared=_filter_valid_rows(population).join(
            _filter_valid_rows(campaigns), "mne", "left_semi"
        ),
    )

    outcomes, email_counts = run_concurrently(
        partial(_validate_outcomes, valid_study, validator),
        lambda: (
            _count_validated_emails(valid_study, validator)
            if engagement and not valid_study.email_deployments.isEmpty()
            else None
        ),
    )
    successes = replace(
        valid_study, stored_outcomes=_filter_valid_rows(outcomes), scoped=False
    ).successes(PRIMARY, SECONDARY)
    counts = tally(successes, (*CURVE_KEYS, "tactic_cell_cd"))
    analysis = AnalysisResult(
        materialize(
            counts if email_counts is None else counts.unionByName(email_counts, True)
        )
    )
    curves = validator.cross(
        "curves", analysis.curves, quality.curve_rules(analysis.curves)
    )

    status = col("status")
    campaign_summary = validator.cross(
        "publication",
        _summarize_campaigns(
            campaigns,
            population,
            _filter_invalid_rows(outcomes),
            study.goals(PRIMARY, SECONDARY),
            curves,
        ),
        {
            "population_not_empty": status != "NO_POPULATION",
            "curves_not_empty": status != "NO_CURVES",
        },
    ).drop("broken_rules")
    published = campaign_summary.filter(status == PUBLISHED)
    tables = {
        "published/curves": _filter_valid_rows(curves).join(
            published, "mne", "left_semi"
        ),
        "published/channel_breakdown": analysis.breakdown.join(
            published, "mne", "left_semi"
        ),
        "quarantine/campaigns": _filter_invalid_rows(campaigns),
        "quarantine/assignments": _filter_invalid_rows(population),
        "quarantine/outcomes": _filter_invalid_rows(outcomes),
        "accounts/rule_counts": validator.counts.coalesce(1),
    }
    run_concurrently(
        *(
            partial(save_table, df, f"{output_dir}/{name}")
            for name, df in tables.items()
        )
    )
    return save_table(campaign_summary, f"{output_dir}/accounts/campaigns")


def _filter_valid_rows(df: DataFrame) -> DataFrame:
    return df.filter(col("broken_rules").isNull()).drop("broken_rules")


def _filter_invalid_rows(df: DataFrame) -> DataFrame:
    return df.filter(col("broken_rules").isNotNull())


def _validate_outcomes(study: Study, boundaries: StageValidator) -> DataFrame:
    """Validate all outcomes, keeping the invalid rows and only those valid rows whose client is in scope for the metric."""
    outcomes = study.of_goals(PRIMARY, SECONDARY).outcomes(countable=True)
    filter_in_scope = partial(
        study.client_filter(PRIMARY, SECONDARY).prune,
        unless=col("broken_rules").isNotNull(),
    )
    return boundaries.cross(
        "outcomes", outcomes, quality.outcome_rules(outcomes), filter_in_scope
    )


def _count_validated_emails(study: Study, boundaries: StageValidator) -> DataFrame:
    feedback = boundaries.cross(
        "engagement",
        study.email_engagement,
        quality.engagement_rules(study.email_engagement),
    )
    return count_email_events(study.population, _filter_valid_rows(feedback))


def _summarize_campaigns(
    campaigns: DataFrame,
    population: DataFrame,
    invalid_outcomes: DataFrame,
    goals: DataFrame,
    curves: DataFrame,
) -> DataFrame:
    """Return each campaign's ``status`` and assignment counts and, if published, its quarantined outcome and curve counts."""
    is_final_primary_row = (col("metric") == PRIMARY) & (
        col("day") == col("window_days")
    )
    assignment_counts = population.groupBy("mne").agg(
        count("*").alias("assignment_cnt"),
        count("broken_rules").alias("assignments_quarantined"),
    )
    quarantine_counts = (
        invalid_outcomes.groupBy("metric_name")
        .count()
        .join(goals.select("mne", "metric_name").distinct(), "metric_name")
        .groupBy("mne")
        .agg(F.sum("count").alias("outcomes_quarantined"))
    )
    curve_stats = curves.groupBy("mne").agg(
        when(count("broken_rules") == 0, count("*")).alias("curve_rows"),
        sum_if(is_final_primary_row, col("client_cnt")).alias("primary_clients"),
        sum_if(is_final_primary_row, col("success_cnt")).alias("primary_successes"),
    )
    status = (
        when(col("assignment_cnt") == col("assignments_quarantined"), "NO_POPULATION")
        .when(col("broken_rules").isNotNull(), "BAD_CONFIG")
        .when(col("curve_rows") == 0, "NO_CURVES")
        .otherwise(PUBLISHED)
    )
    result_cols = [*quarantine_counts.columns[1:], *curve_stats.columns[1:]]
    return (
        campaigns.select("mne", "broken_rules")
        .join(assignment_counts, "mne", "left")
        .join(quarantine_counts, "mne", "left")
        .join(curve_stats, "mne", "left")
        .fillna(0)
        .withColumn("status", status)
        .withColumns(
            {name: when(col("status") == PUBLISHED, col(name)) for name in result_cols}
        )
        .select("mne", "status", *assignment_counts.columns[1:], *result_cols)
    )
