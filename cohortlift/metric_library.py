"""Success metric definitions for the debit card campaigns."""

from dataclasses import replace

from cohortlift.operators.metrics import SemiJoinFilter, Metric, Rule

# Source system codes: product, card statuses, (transaction type, message type) pairs and card prefixes.
DEBIT_CARD = 36
ACTIVE, APPROVED = "06", "08"
PURCHASE = (10, "0210")
REFUND = (13, "0210")
CASH_BACK = (12, "0220")
CARD_PREFIX, NETWORK_PREFIX = "90000", "90009"

CARD_ACQUISITION = Metric(
    name="card_acquisition",
    description="A debit card was issued to the client and is active or approved.",
    source="cards",
    client_field="clnt_no",
    date_field="iss_dt",
    rules=(
        Rule("in_list", "sts_cd", (ACTIVE, APPROVED)),
        Rule("equals", "srvc_id", DEBIT_CARD),
        Rule("not_null", "iss_dt"),
    ),
)

CARD_ACTIVATION = replace(
    CARD_ACQUISITION,
    name="card_activation",
    description="The client activated an issued debit card.",
    date_field="actv_dt",
)

CARD_USAGE = Metric(
    name="card_usage",
    description="The client used the debit card for a purchase, a refund or cash back.",
    source="card_txns",
    client_field="clnt_crd_no",
    client_in_card=True,
    date_field="txn_dt",
    rules=(
        Rule("equals", "srvc_cd", DEBIT_CARD),
        Rule("column_pairs", ("txn_tp", "msg_tp"), (PURCHASE, REFUND, CASH_BACK)),
        Rule("greater_than", "amt1", 0),
    ),
)


def wallet_provisioning(
    log_table: str = "auth_log",
    requestor_table: str = "token_requestors",
    card_prefix: str = CARD_PREFIX,
    network_prefix: str = NETWORK_PREFIX,
) -> Metric:
    """Build the wallet metric from zero-amount authorisations. The bank's own requestor IDs start with ``0``."""
    return Metric(
        name="wallet_provisioning",
        description="The client added the debit card to a digital wallet.",
        source=log_table,
        client_field="clnt_crd_no",
        client_in_card=True,
        date_field="txn_dt",
        once_a_day=True,
        rules=(
            Rule("equals", "srvc_cd", DEBIT_CARD),
            Rule("equals", "amt1", 0),
            Rule("equals", "pos_entr_mode_cd_non_emv", "000"),
            Rule("starts_with", "clnt_crd_no", card_prefix),
            Rule("starts_with", "visa_dr_crd_no", network_prefix),
            Rule("at_least", "tokn_reqstr_id", "1"),
        ),
        listed_in=SemiJoinFilter(
            "tokn_reqstr_id",
            requestor_table,
            "token_id",
            (Rule("equals", "token_wallet_ind", "Y"),),
        ),
    )


WALLET_PROVISIONING = wallet_provisioning()

# Ordered by card lifecycle stage.
STANDARD_METRICS = (CARD_ACQUISITION, CARD_ACTIVATION, CARD_USAGE, WALLET_PROVISIONING)

SUCCESS_TYPES = ("ACQUISITION", "ACTIVATION", "USAGE", "TOKENIZATION")
