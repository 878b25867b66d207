"""Build the register of all planned, in-market and past experiments and their members.

Experiments are identified by name in the tags of a campaign's offers. Each campaign also has an entry with a null
experiment name that covers all of its assignments, tagged or not.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, struct, when

from cohortlift.operators.assignments import CONTACT_KEY
from cohortlift.operators.joins import skew_aware_join
from cohortlift.operators.offers import experiment_tags
from cohortlift.session import run_concurrently, materialize
from cohortlift.sources.tables import save_table
from cohortlift.study import Study

ENTRY_KEY = ("mne", "experiment")
DESIGN_COLUMNS = ("tactic_id", "tst_grp_cd", "rpt_grp_cd", "treatmt_mn")
DECLARED_ATTRIBUTES = ("exp_type", "exp_impact", "exp_method")


def build_register(study: Study, output_dir: str, run_date: date) -> DataFrame:
    """Replace the tables ``experiment_register`` and ``experiment_members``, and return the first.

    The run date decides each entry's ``status`` and filters nothing. Repeated rows of any source change nothing.
    """
    tags, decisions = run_concurrently(
        lambda: _load_experiment_tags(study),
        lambda: study.with_hot_clients(study.decisions),
    )
    decisions = decisions.dropna(subset=["mne"]).select(
        "mne", "clnt_no", *DESIGN_COLUMNS, "treatmt_strt_dt", "treatmt_end_dt"
    )
    tagged_decisions = skew_aware_join(decisions, tags, CONTACT_KEY, "inner")
    entries = materialize(
        decisions.unionByName(tagged_decisions, allowMissingColumns=True)
    )
    members = save_table(
        entries.select(*ENTRY_KEY, *CONTACT_KEY).distinct(),
        f"{output_dir}/experiment_members",
    )

    # Combine the three summaries with union and groupBy, which, unlike a join, treats null experiment names as equal.
    client_counts = members.groupBy(*ENTRY_KEY).agg(
        count_distinct("clnt_no").alias("unique_clients")
    )
    summaries = (
        _summarize_designs(entries)
        .unionByName(client_counts, True)
        .unionByName(_get_most_common_tags(entries), True)
    )
    summary_columns = (
        "active_from",
        "active_to",
        "deployment_cnt",
        "unique_clients",
        "design_cells",
        *DECLARED_ATTRIBUTES,
    )
    status = when(col("active_from") > run_date, "PLANNED").when(
        col("active_to") < run_date, "PAST"
    )
    register = summaries.groupBy(*ENTRY_KEY).agg(
        *(F.max(name).alias(name) for name in summary_columns)
    )
    register = register.select(
        *ENTRY_KEY, status.otherwise("IN_MARKET").alias("status"), *summary_columns
    )
    return save_table(register, f"{output_dir}/experiment_register")


def _load_experiment_tags(study: Study) -> DataFrame:
    tags = experiment_tags(study.sources["offer_snapshots"])
    return tags.select(
        col("clnt_id").cast("string").alias("clnt_no"),
        "tactic_id",
        "experiment",
        *DECLARED_ATTRIBUTES,
    )


def _summarize_designs(entries: DataFrame) -> DataFrame:
    """Return each entry's active date range and its counts of deployments and design cells.

    A design cell is a distinct combination of deployment, arm, segment and creative.
    """
    return (
        entries.groupBy(*ENTRY_KEY, *DESIGN_COLUMNS)
        .agg(
            F.min("treatmt_strt_dt").alias("first_start"),
            F.max("treatmt_end_dt").alias("last_end"),
        )
        .groupBy(*ENTRY_KEY)
        .agg(
            F.min("first_start").alias("active_from"),
            F.max("last_end").alias("active_to"),
            count_distinct("tactic_id").alias("deployment_cnt"),
            count("*").alias("design_cells"),
        )
    )


def _get_most_common_tags(entries: DataFrame) -> DataFrame:
    """Return the tag value with the most contacts per entry and attribute, breaking ties lexicographically."""
    sort_key = struct(-col("contacts"), "value")
    return (
        entries.unpivot(
            [*ENTRY_KEY, *CONTACT_KEY], list(DECLARED_ATTRIBUTES), "attribute", "value"
        )
        .dropna(subset=["value"])
        .distinct()
        .groupBy(*ENTRY_KEY, "attribute", "value")
        .agg(count("*").alias("contacts"))
        .groupBy(*ENTRY_KEY)
        .agg(
            *(
                F.min(when(col("attribute") == name, sort_key))["value"].alias(name)
                for name in DECLARED_ATTRIBUTES
            )
        )
    )
