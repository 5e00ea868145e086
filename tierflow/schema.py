"""The order export schema, and the key and ordering columns shared by all tiers."""

from tierflow.functions.names import snake_case

# The header row of an export file, in order.
EXPORT_HEADER = (
    "index",
    "Order ID",
    "Date",
    "Status",
    "Fulfilment",
    "Sales Channel ",
    "ship-service-level",
    "SKU",
    "Category",
    "Size",
    "ASIN",
    "Courier Status",
    "Qty",
    "currency",
    "Amount",
    "ship-city",
    "ship-state",
    "ship-postal-code",
    "promotion-ids",
    "B2B",
    "fulfilled-by",
    "Unnamed: 22",
)
EXPORT_COLUMNS = tuple(snake_case(name) for name in EXPORT_HEADER)

# Bronze stores every field except the record number as a string, and adds lineage columns.
LINEAGE_SCHEMA = "ingest_timestamp timestamp, source_file string, source_system string"
BRONZE_SCHEMA = ", ".join(
    [
        *(
            f"{name} {'bigint' if name == 'index' else 'string'}"
            for name in EXPORT_COLUMNS
        ),
        LINEAGE_SCHEMA,
    ]
)

# Composite key of an order line (one product in one order). Key comparisons are null-safe.
LINE_KEY = ("order_id", "sku")

# Sort columns that order the rows of one order line from oldest to latest.
ARRIVAL_ORDER = ("ingest_timestamp", "index", "source_file")

# Alternative ordering by the export's record number, for when files may be ingested out of order.
EXPORT_ORDER = ("index", "source_file")
