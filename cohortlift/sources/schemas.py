"""Schemas of the source tables and published outputs."""

from collections.abc import Mapping

Schema = Mapping[str, str]

SOURCE_SCHEMAS: Mapping[str, Schema] = {
    "assignments": {
        "tactic_evnt_id": "string",
        "tactic_id": "string",
        "treatmt_strt_dt": "date",
        "treatmt_end_dt": "date",
        "tst_grp_cd": "string",
        "rpt_grp_cd": "string",
        "treatmt_mn": "string",
        "tactic_cell_cd": "string",
        "strtgy_src_cd": "string",
        "addnl_decisn_data1": "string",
        "addnl_decisn_data2": "string",
        "addnl_decisn_data3": "string",
        "selt_affinity_mdl_scor": "decimal(15,6)",
        "tactic_decisn_vrb_info": "string",
        "evnt_strt_dt": "date",
    },
    "cards": {
        "clnt_no": "string",
        "sts_cd": "string",
        "srvc_id": "int",
        "iss_dt": "date",
        "actv_dt": "date",
        "captr_dt": "date",
    },
    "card_captures": {
        "card_id": "bigint",
        "clnt_no": "string",
        "sts_cd": "string",
        "srvc_id": "int",
        "iss_dt": "date",
        "actv_dt": "date",
        "captr_dt": "date",
    },
    "card_txns": {
        "clnt_crd_no": "string",
        "srvc_cd": "int",
        "txn_tp": "int",
        "msg_tp": "string",
        "amt1": "decimal(18,2)",
        "txn_dt": "date",
        "snap_dt": "date",
    },
    "auth_log": {
        "clnt_crd_no": "string",
        "visa_dr_crd_no": "string",
        "tokn_reqstr_id": "string",
        "pos_entr_mode_cd_non_emv": "string",
        "srvc_cd": "int",
        "amt1": "decimal(18,2)",
        "txn_dt": "date",
    },
    "token_requestors": {"token_id": "string", "token_wallet_ind": "string"},
    "feedback_master": {
        "consumer_id_hashed": "string",
        "treatment_id": "string",
        "clnt_no": "bigint",
    },
    "feedback_events": {
        "consumer_id_hashed": "string",
        "treatment_id": "string",
        "disposition_cd": "int",
        "disposition_dt_tm": "timestamp_ntz",
    },
    "fulfillments": {
        "clnt_no": "bigint",
        "tactic_id": "string",
        "amt": "decimal(18,2)",
        "addnl_data_dt": "date",
    },
    "offer_snapshots": {
        "offr_id": "string",
        "clnt_id": "bigint",
        "chnl_cd": "int",
        "tactic_id": "string",
        "lang_cd": "string",
        "delvry_mthd_cd": "string",
        "offr_strt_dt": "string",
        "offr_end_dt": "string",
        "offr_sts_cd": "int",
        "offr_reas_cd": "int",
        "updt_tmstmp": "string",
        "treatmt_dtl": "string",
        "treatmt_adnl_dtl": "string",
        "effectdate": "date",
    },
    "client_profiles": {
        "clnt_no": "bigint",
        "open_dt": "date",
        "birth_yr": "int",
        "region_cd": "string",
        "product_cnt": "int",
        "annual_profit": "decimal(18,2)",
    },
    "client_relationships": {
        "clnt_no": "bigint",
        "avg_balance": "decimal(18,2)",
        "end_dt": "date",
    },
    "campaign_catalog": {
        "mne": "string",
        "campaign_description": "string",
        "lob": "string",
        "campaign_category": "string",
        "measurement_category": "string",
        "control_exemption": "string",
        "success_type": "string",
        "primary_metric": "string",
        "secondary_metric": "string",
        "tertiary_metric": "string",
    },
    "group_labels": {
        "mne": "string",
        "grp_field": "string",
        "grp_cd": "string",
        "grp_label": "string",
        "grp_role": "string",
        "planned_pct": "int",
    },
}

# Load date column of each source. A study's year filter applies to these columns, not to event dates.
LOAD_DATE_COLUMNS = {
    "assignments": "evnt_strt_dt",
    "cards": "captr_dt",
    "card_txns": "snap_dt",
}

# Partition column of each source, when it is stored in daily partitions.
PARTITION_DATE_COLUMNS = {**LOAD_DATE_COLUMNS, "offer_snapshots": "effectdate"}

# Date on which a row became available. The authorization log is real-time, so it uses the request date.
ARRIVAL_DATE_COLUMNS = {**LOAD_DATE_COLUMNS, "auth_log": "txn_dt"}

OUTCOMES_SCHEMA: Schema = {
    "metric_name": "string",
    "clnt_no": "string",
    "success_dt": "date",
}

# Curves are computed per cell: one combination of campaign, monthly cohort, arm and segment.
CELL_KEYS = ("mne", "cohort", "tst_grp_cd", "rpt_grp_cd")

CURVES_SCHEMA: Schema = {
    **dict.fromkeys(CELL_KEYS, "string"),
    "metric": "string",
    "day": "int",
    "window_days": "int",
    "client_cnt": "bigint",
    "success_cnt": "bigint",
    "rate": "double",
}

CHANNEL_BREAKDOWN_SCHEMA: Schema = {
    **dict.fromkeys(CELL_KEYS, "string"),
    "channel": "string",
    "client_cnt": "bigint",
    "success_cnt": "bigint",
    "rate": "double",
}


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark's readers."""
    return ", ".join(f"{name} {dtype}" for name, dtype in schema.items())
