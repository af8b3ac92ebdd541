"""Column definitions for the three datasets used by the built-in jobs."""

# Card payments: the card_transactions, cards and device_checks tables, and the transaction_csv
# feed, whose schema is defined below.
PAYMENT_FIELDS = {
    "transaction_id": "bigint",
    "card_id": "bigint",
    "occurred_at": "timestamp",
    "is_fraud": "int",
    "amount": "double",
    "product_code": "string",
    "email_domain": "string",
    "billing_zone": "int",
    "distance": "double",
    "address_match": "boolean",
    "v335": "double",
    "v336": "double",
    "v337": "double",
    "v338": "double",
    "v339": "double",
    "memo": "string",
}
PAYMENT_NUMERIC_COLUMNS = tuple(
    name for name, dtype in PAYMENT_FIELDS.items() if dtype == "double"
)

# Account measurements: the account_signals table and the signal_csv feed. Pairwise charts cover
# only the first few measurements.
SIGNAL_PREFIX = "var_"
SIGNAL_COLUMNS = tuple(f"{SIGNAL_PREFIX}{i}" for i in range(200))
SELECTED_SIGNAL_COLUMNS = SIGNAL_COLUMNS[:6]

# Advertising: the ad_campaigns, campaign_briefs, ad_plans and markets tables, and the
# advertising_csv feed, whose schema is defined below.
SPEND_COLUMNS = ("tv", "radio", "newspaper")
SALES_FEATURES = (*SPEND_COLUMNS, "promo_tier")
SALES_LABEL = "sales"
SALES_COLUMNS = (*SALES_FEATURES, SALES_LABEL)
ADVERTISING_FIELDS = {"campaign_id": "bigint"} | dict.fromkeys(SALES_COLUMNS, "double")

# Histogram bin edges for values that lie mostly between 0 and 100.
BIN_EDGES_0_TO_100 = tuple(range(0, 101, 5))
