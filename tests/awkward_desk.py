"""Edge-case version of the small dataset, with nulls, skewed keys, ties, boundary timestamps and adversarial text."""

import csv
import io
import random
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq

from queuelens.sources import schemas
from tests.support import TABLE_SCHEMAS, parse_timestamp, write_tables

NON_NULLABLE_COLUMNS = {"ingest_seq", "ticket_id", "roster_seq", "gold_set"}

# Synthetic strings that exercise edge cases in trimming, splitting, lowercasing and quoting.
ADVERSARIAL_TEXTS = [
    "",
    " \t\u00a0\u2003\r\n",
    "\\n\\N\\\\n",
    'she said "no, thanks",\r\nthen left\r',
    "İSTANBUL ΟΔΟΣ Straße café cafe\u0301 ½² नमस्ते 🙏🙏",
    "x" * 599 + " 🙏 and more after the cut",
    "issue:",
    "ISSUE: \u2003parcel late\u00a0-> sent invoice",
    "a -> b -> c -> invoice",
    "issue: a > b | repair done. \\nissue: buzz\r",
    "wrong\raddress - 2x_2x // ",
]
MALFORMED_REPLIES = [
    '{"labels": []}',
    '{"labels": [null]}',
    '{"labels": [{"id": "A", "category": "Other"}, 7]}',
    '{"labels": {"id": "A", "category": "Other"}}',
    '{"labels": [{"id": "A", "category": "Other"}]} Hope this helps!',
    "{'labels': [{'id': 'A', 'category': 'Other'}]}",
    ' {"labels": [{"id": "A", "category": ["Other"]}, {"id": 12, "category": "Other"}]}\n',
    "null",
]
# Both sides of the cutoff, a time in New York's DST gap, and the last microsecond of a month.
BOUNDARY_TIMES = [
    "2025-01-01 00:00",
    "2024-12-31 23:59:59",
    "2025-03-09 02:30",
    "2025-10-31 23:59:59.999999",
]


def write_edge_case_tables(source: str, folder: Path) -> str:
    """Write the edge-case tables, each shuffled and split across two files, and return the output folder."""
    rng = random.Random(5)
    tables = {
        name: pq.read_table(f"{source}/{name}.parquet").to_pylist()
        for name in TABLE_SCHEMAS
    }
    _perturb_tickets(tables["tickets"], tables["agents"], tables["shop_orders"], rng)
    for row in (*tables["tickets"], *tables["reviewed_labels"], *tables["agents"]):
        nullable_columns = (
            row.keys()
            - NON_NULLABLE_COLUMNS
            - ({"agent_id"} if "roster_seq" in row else set())
        )
        row.update(
            {name: None for name in sorted(nullable_columns) if rng.random() < 0.04}
        )
    tables["reviewed_labels"] += rng.choices(tables["reviewed_labels"], k=10)
    tables["shop_orders"] += tables["shop_orders"][:1] * 400
    for row in rng.sample(tables["label_cache"], 20):
        row["label"] = row["label"].lower()
    tables["model_calls"] += _make_malformed_calls(tables["model_calls"][0]) * 2
    tables["prompts"][0]["ledger_json"] = '{"calls": 3, "tickets": "many"}'
    tables["prompts"][1]["ledger_json"] = '{"calls": 3'
    tables["ticket_exports"] += _make_adversarial_exports(tables["tickets"], rng)
    for name, rows in tables.items():
        rng.shuffle(rows)
        write_tables(folder, **{name: rows[::2]})
        write_tables(folder, **{name: rows[1::2]})
    return str(folder)


def _perturb_tickets(
    tickets: list[dict], agents: list[dict], orders: list[dict], rng: random.Random
) -> None:
    hot_keys = {
        "customer_id": 1,
        "order_id": orders[0]["order_id"],
        "agent_id": agents[0]["agent_id"],
    }
    for name, value in hot_keys.items():
        for row in rng.sample(tickets, len(tickets) // 3):
            row[name] = value
    for row in rng.sample(tickets, 60):
        row["ticket_id"] = tickets[500]["ticket_id"]
    for row in rng.sample(tickets, 90):
        row.update(
            customer_message=rng.choice(ADVERSARIAL_TEXTS),
            agent_notes=rng.choice(ADVERSARIAL_TEXTS),
        )
    for row in rng.sample(tickets, 60):
        row["created_at"] = parse_timestamp(rng.choice(BOUNDARY_TIMES))
        row["first_response_at"] = row["created_at"] + timedelta(
            minutes=15, microseconds=rng.choice([0, 1])
        )
    for row, assignment in zip(
        rng.sample(tickets, 40), (agent for agent in agents if agent["to_date"])
    ):
        row.update(
            agent_id=assignment["agent_id"],
            created_at=assignment["to_date"] + timedelta(hours=rng.choice([0, 9])),
        )
    for i, row in enumerate(rng.sample(tickets, 30)):
        created_at = parse_timestamp("2025-06-01 08:00") + timedelta(minutes=330) * (
            i // 2
        )
        row.update(
            customer_id=2, sku="chained", category="Other", created_at=created_at
        )
    for row in tickets:
        if row["created_at"] and f"{row['created_at']:%Y-%m}" == "2026-04":
            row["created_at"] += timedelta(days=30)


def _make_malformed_calls(base_call: dict) -> list[dict]:
    overrides = {
        "request_id": 9000,
        "prompt_version": "v9",
        "ticket_ids": ["A", None, "A", "12"],
        "token_usage": None,
    }
    calls = [
        base_call
        | overrides
        | {"call_id": 9000 + i, "attempt": i % 6 + 1, "reply_text": reply}
        for i, reply in enumerate(MALFORMED_REPLIES)
    ]
    partial_usage = {"prompt_tokens": None, "completion_tokens": 5}
    return [
        *calls,
        base_call
        | {
            "call_id": 9100,
            "request_id": 9100,
            "ticket_ids": [],
            "token_usage": partial_usage,
        },
    ]


def _make_adversarial_exports(tickets: list[dict], rng: random.Random) -> list[dict]:
    header = [
        "remark",
        *rng.sample(list(schemas.TICKET_FIELDS), len(schemas.TICKET_FIELDS)),
    ]
    buffer = io.StringIO()
    writer = csv.DictWriter(
        buffer, header, extrasaction="ignore", quoting=csv.QUOTE_ALL
    )
    writer.writeheader()
    writer.writerows(rng.sample(tickets, 60))
    for i, message in enumerate(ADVERSARIAL_TEXTS * 2):
        record = {
            "ticket_id": f"NEW-{i % 15}",
            "created_at": "2026-08-01 02:30:00",
            "customer_message": message,
        }
        writer.writerow(
            record
            | {
                "transfers": rng.choice(
                    ["2.0", "007", "", "2.00", "-1", " 1", "1234567890"]
                )
            }
        )
        buffer.write(rng.choice(["", "\n", "\r\n"]))
    malformed_csvs = [
        "",
        "ticket_id\n",
        "channel\nchat",
        "ticket_id,created_at\nA,2025-02-29 10:00:00\nB,\n,\n ",
    ]
    csv_texts = [buffer.getvalue(), *malformed_csvs]
    return [
        {"export_id": 900 + i, "file_name": "late.csv", "csv_text": text}
        for i, text in enumerate(csv_texts)
    ]
