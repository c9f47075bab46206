import csv
import random

import pytest
from pyspark.sql import functions as F
from queuelens.plans.queues import tag_crosstab
from queuelens.plans.teams import monthly_volume_tables
from queuelens.plans.triage import clean_tickets
from queuelens.sources import schemas
from queuelens.sources.csv_records import get_field, read_records
from queuelens.sources.csv_tables import read_csv_table
from queuelens.sources.reports import write_matrix, write_report
from tests.awkward_desk import ADVERSARIAL_TEXTS
from tests.support import (
    parse_timestamp,
    collect_by_key,
    cached,
    read_report,
    make_ticket,
    write_tables,
)

ROSTER_CSV = """\ufeffteam,agent_id,tier,site,shift,to_date,from_date
Billing,A,01," Lakeside, east ",night,2025-03-31,2025-01-01
Logistics,A,1,,,,2025-01-01
Billing,B,1,,,,
,C,1,,,2024-01-01,2025-01-01
"",D,1,,,,2025-01-01
"""


def test_csv_round_trip_preserves_records(spark, spark_config, tmp_path):
    spark_config({"spark.sql.files.maxPartitionBytes": 1500})
    rng, expected = random.Random(8), {}
    for name, line_end, count in [
        ("unix", "\n", 150),
        ("windows", "\r\n", 150),
        ("tiny", "\n", 1),
    ]:
        with (tmp_path / f"{name}.csv").open("w", newline="", encoding="utf-8") as file:
            writer = csv.DictWriter(
                file, rng.sample(["id", "a", "b"], 3), lineterminator=line_end
            )
            writer.writeheader()
            for record_no in range(1, count + 1):
                max_length = 4000 if record_no == 70 else 9
                a, b = (
                    "".join(rng.choices('x,"\n\r\\ é', k=rng.randrange(max_length)))
                    for _ in "ab"
                )
                writer.writerow({"id": f"{name} {record_no}", "a": a, "b": b})
                file.write(rng.choice(["", "", line_end]))
                expected[f"{name} {record_no}"] = (record_no, a or None, b or None)

    records_df = read_records(spark, str(tmp_path))
    parsed_df = records_df.withColumns(
        {name: get_field(name) for name in ("id", "a", "b")}
    )
    assert collect_by_key(parsed_df, "id", "record_no", "a", "b") == expected
    table_df = read_csv_table(
        spark, str(tmp_path), {"ingest_seq": "bigint"}, ["id", "a", "b"]
    )
    file_offsets = {"tiny": 0, "unix": 1, "windows": 151}
    assert collect_by_key(table_df, "id", "ingest_seq", "a", "b") == {
        key: (file_offsets[key.split()[0]] + record_no, a, b)
        for key, (record_no, a, b) in expected.items()
    }


@pytest.mark.parametrize("count", [100, 20_000], ids=["small", "over 16 MiB"])
def test_quote_in_unquoted_field_is_literal_for_any_file_size(spark, tmp_path, count):
    lines = (
        f'{i},my 5" speaker' if i % 50 == 3 else f"{i},{'x' * 900}"
        for i in range(count)
    )
    (tmp_path / "inches.csv").write_text("\n".join(["id,text", *lines]))
    table_df = read_csv_table(spark, str(tmp_path), {"text": "string"}, ["text"])
    for df in (
        table_df,
        read_records(spark, str(tmp_path)).select(get_field("text").alias("text")),
    ):
        assert dict(df.groupBy("text").count().collect()) == {
            'my 5" speaker': count / 50,
            "x" * 900: count * 0.98,
        }


def test_large_field_is_not_truncated(spark, tmp_path):
    (tmp_path / "thread.csv").write_text('text\n"' + 'say ""hi"",\n' * 50_000 + '"')
    assert (
        read_records(spark, str(tmp_path)).select(get_field("text")).first()[0]
        == 'say "hi",\n' * 50_000
    )


def test_clean_tickets_reads_csv_and_deduplicates_keeping_first_occurrence(
    spark, tmp_path
):
    (tmp_path / "agents.csv").write_text(ROSTER_CSV, encoding="utf-8")
    message = 'Hello,\r\nit says "paid"\n'
    with (tmp_path / "tickets.csv").open("w", newline="") as file:
        writer = csv.DictWriter(file, ["priority", *reversed(schemas.TICKET_FIELDS)])
        writer.writeheader()
        base_row = {
            "ticket_id": "T",
            "created_at": "2025-04-02 10:00:00",
            "agent_id": "A",
            "transfers": "2.0",
        }
        writer.writerow(base_row | {"customer_message": message, "priority": "007"})
        writer.writerow(base_row | {"created_at": "2025-02-02 10:00:00"})

    clean_df = clean_tickets(spark, tmp_path, tmp_path / "out")
    assert collect_by_key(
        clean_df,
        "ticket_id",
        "ingest_seq",
        "transfers",
        "customer_message",
        "priority",
        "agent_team",
    ) == {"T": (1, 2, message, "007", "Logistics")}


def test_write_report_preserves_text(spark, tmp_path):
    rows = [[f"{i:02}", text] for i, text in enumerate(ADVERSARIAL_TEXTS)]
    write_report(
        spark.createDataFrame(rows[::-1], "place string, text string"),
        str(tmp_path / "report"),
        "place",
    )
    assert read_report(tmp_path / "report") == [["place", "text"], *rows]


def test_write_matrix_has_one_column_per_value_despite_name_collisions(spark, tmp_path):
    rows = [
        ("2025-02", "a.b"),
        ("2025-02", "a.b"),
        ("2025-01", "A.b"),
        ("2025-01", "month"),
        ("2025-03", None),
    ]
    counts_df = spark.createDataFrame(rows, "month string, tag string").withColumn(
        "tickets", F.lit(2)
    )
    write_matrix(counts_df, str(tmp_path / "wide"), "month", "tag")
    assert read_report(tmp_path / "wide") == [
        ["month", "A.b", "a.b", "month"],
        ["2025-01", "2", "0", "2"],
        ["2025-02", "0", "4", "0"],
    ]


def test_wide_reports_support_high_cardinality_tags(spark, tmp_path):
    tags = [f'tag "{i:05}",' for i in range(10_050)]
    tickets = [
        make_ticket(tag, f"2025-0{1 + i % 2}-10", category=tag)
        for i, tag in enumerate(tags)
    ]
    data_dir = write_tables(
        tmp_path,
        tickets=tickets,
        label_cache=[cached(tag, "Other") for tag in tags[2:]],
        agents=[],
    )

    volumes_df = monthly_volume_tables(spark, data_dir, tmp_path / "out").filter(
        "dimension = 'category'"
    )
    crosstab_df = tag_crosstab(spark, data_dir, tmp_path / "out")

    assert read_report(tmp_path / "out/reports/monthly_by_category") == [
        ["month", *tags],
        ["2025-01", *"10" * 5025],
        ["2025-02", *"01" * 5025],
    ]
    report_rows = read_report(tmp_path / "out/reports/tag_crosstab")
    assert report_rows[2:] == [[tags[1], *"001"], *([tag, *"100"] for tag in tags[2:])]
    assert dict(volumes_df.groupBy("tickets").count().collect()) == {
        0: len(tags),
        1: len(tags),
    }
    assert dict(crosstab_df.groupBy("tickets").count().collect()) == {
        0: 2 * len(tags),
        1: len(tags),
    }
