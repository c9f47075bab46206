"""Input table schemas and schema validation."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

from queuelens.errors import InputError

Schema = Mapping[str, str]

# Columns present in every helpdesk export.
TICKET_FIELDS = {
    "ticket_id": "string",
    "created_at": "timestamp_ntz",
    "first_response_at": "timestamp_ntz",
    "resolved_at": "timestamp_ntz",
    "source_system": "string",
    "channel": "string",
    "category": "string",
    "assigned_team": "string",
    "agent_id": "string",
    "transfers": "int",
    "customer_message": "string",
    "agent_notes": "string",
}
REQUIRED_TICKET_COLUMNS = {"ingest_seq": "bigint", **TICKET_FIELDS}
TICKETS = {
    **REQUIRED_TICKET_COLUMNS,
    "customer_id": "bigint",
    "order_id": "bigint",
    "sku": "string",
    "refund_amount": "double",
    "replacement_sent": "boolean",
    "csat": "int",
}
AGENTS = {
    "roster_seq": "bigint",
    "agent_id": "string",
    "site": "string",
    "team": "string",
    "shift": "string",
    "tier": "string",
    "from_date": "timestamp_ntz",
    "to_date": "timestamp_ntz",
}
TICKET_EXPORTS = {"export_id": "bigint", "file_name": "string", "csv_text": "string"}
SHOP_ORDERS = {
    "order_id": "bigint",
    "customer_id": "bigint",
    "sku": "string",
    "lot_code": "string",
    "ordered_at": "timestamp_ntz",
    "order_value": "double",
}
PRODUCTS = {"sku": "string", "product_name": "string"}
LABEL_CACHE = {"ticket_id": "string", "prompt_version": "string", "label": "string"}
MODEL_CALLS = {
    "call_id": "bigint",
    "request_id": "bigint",
    "attempt": "int",
    "prompt_version": "string",
    "sent_at": "timestamp_ntz",
    "ticket_ids": "array<string>",
    "reply_text": "string",
    "failure": "string",
    "token_usage": "struct<prompt_tokens:bigint,completion_tokens:bigint>",
}
REVIEW_SHEET = {
    "ticket_id": "string",
    "channel": "string",
    "bot_tag": "string",
    "customer_message": "string",
    "agent_notes": "string",
    "gold_label": "string",
}
REVIEWED_LABELS = {**REVIEW_SHEET, "gold_set": "string"}
CATEGORIES = {"label": "string", "list_order": "bigint", "owner_team": "string"}
CHANNELS = {"channel": "string", "sla_minutes": "int", "frontline_team": "string"}
NOTE_RULES = {"rule_order": "bigint", "label": "string", "note_pattern": "string"}
PROMPTS = {"prompt_version": "string", "prompt_text": "string", "ledger_json": "string"}

# Columns that hold a row's position in its source file. Optional in CSV, where they default to the record order.
SEQUENCE_COLUMNS = ("ingest_seq", "roster_seq")


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark readers."""
    return ", ".join(f"{name} {data_type}" for name, data_type in schema.items())


def require_columns(
    columns: Iterable[str], required: Iterable[str], source: str
) -> None:
    """Raise ``InputError`` listing any required columns missing from ``columns``."""
    present = set(columns)
    missing = [name for name in required if name not in present]
    if missing:
        raise InputError(f"{source} lacks the required columns: {', '.join(missing)}")


def validate_schema(
    df: DataFrame, schema: Schema, required: Iterable[str], source: str
) -> DataFrame:
    """Check that the required columns exist and that column types match ``schema``, then return ``df``."""
    actual_types = dict(df.dtypes)
    require_columns(actual_types, required, source)
    type_mismatches = [
        f"{name} is {actual_types[name]}, expected {data_type}"
        for name, data_type in schema.items()
        if actual_types.get(name, data_type) != data_type
    ]
    if type_mismatches:
        raise InputError(f"{source} has mistyped columns: {'; '.join(type_mismatches)}")
    return df
