import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from queuelens.functions.notes import match_note, note_segments
from queuelens.functions.numbers import round_one_decimal, percent, wilson_interval
from queuelens.functions.replies import reply_entries
from queuelens.functions.text import prepare_message
from queuelens.labelling.attempts import is_valid_reply
from queuelens.operators.ownership import add_true_owner
from queuelens.policy import STANDARD_CATEGORIES, STANDARD_CHANNELS, NoteRule

RULES = [
    NoteRule(9, "Delivery", "parcel"),
    NoteRule(2, "Billing", r"invoice|\bemi\b"),
    NoteRule(5, "Pairing", "pair"),
]


def apply_to_texts(spark, column_fn, texts) -> dict:
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return dict(df.select("text", column_fn("text")).collect())


def test_prepare_message_replaces_newlines_strips_then_truncates(spark):
    expected = {
        None: "",
        "\t\u00a0Hello\\nthere\n": "Hello there",
        "a\r\n  b\\N": "a\r   b\\N",
        "  " + "🙏" * 599 + " b": "🙏" * 599 + " ",
    }
    assert (
        apply_to_texts(spark, lambda text: prepare_message(text, 600), expected)
        == expected
    )


def test_note_segments_lists_stated_issue_first(spark):
    expected = {
        None: [],
        " | ": [],
        "A | b -> c // d": ["a", "b", "c"],
        "v1.2 fails. re-paired - ok\\nbye": ["v1.2 fails", "re-paired", "ok"],
        "sent invoice. Issue: parcel late": [
            "parcel late",
            "sent invoice",
            "issue: parcel late",
        ],
        "issue: | x": ["", "issue:", "x"],
    }
    assert apply_to_texts(spark, note_segments, expected) == expected


def test_segment_order_takes_precedence_over_rule_order(spark):
    expected = {
        "Parcel late -> sent invoice": ("Delivery", 9, 1),
        "parcel late and no invoice": ("Billing", 2, 1),
        "sent invoice. issue: parcel late": ("Delivery", 9, 1),
        "premium user | repair": ("Pairing", 5, 2),
        "a -> b -> c -> invoice": None,
        None: None,
    }
    assert (
        apply_to_texts(spark, lambda note: match_note(note, RULES), expected)
        == expected
    )


def test_spark_parser_and_python_validator_accept_only_well_formed_replies(spark):
    valid = '{"labels": [{"id": "A", "category": "Other"}]}'
    # Synthetic model replies.
    expected = {
        valid: [("A", "Other")],
        '\n{"labels": [{"category": null, "id": 7, "why": {"a": 1}}], "seal": 1} ': [
            ("7", None)
        ],
        '{"labels": [{"id": "A", "id": "B", "category": "x"}]}': [("B", "x")],
        '{"labels": []}': [],
        **dict.fromkeys(
            [
                None,
                "",
                "7",
                '"labels"',
                f"[{valid}]",
                valid[:-1],
                f"Sure! {valid}",
                f"{valid} Bye",
            ]
        ),
        **dict.fromkeys(
            [
                f"{valid},{valid}",
                f"{valid}]",
                valid.replace('"', "'"),
                '{"labels": null}',
                '{"labels": ""}',
            ]
        ),
        **dict.fromkeys(
            [
                '{"labels": [{"id": "A"}]}',
                '{"labels": [null]}',
                '{"labels": [["id", "category"]]}',
            ]
        ),
    }
    assert apply_to_texts(spark, reply_entries, expected) == expected
    assert [is_valid_reply(reply) for reply in expected] == [
        entries is not None for entries in expected.values()
    ]


def test_true_owner_falls_back_to_frontline_then_null_or_error(spark):
    cases = [
        ("Returns & Refunds", None),
        ("Other", "social"),
        (None, "voice"),
        ("Other", "kiosk"),
    ]
    tickets_df = spark.createDataFrame(cases, "true_category string, channel string")
    with_owner_df = add_true_owner(tickets_df, STANDARD_CATEGORIES, STANDARD_CHANNELS)

    assert [row.true_owner for row in with_owner_df.collect()] == [
        "Returns Desk",
        "Chat Frontline",
        "Voice Frontline",
        None,
    ]
    with pytest.raises(
        PySparkException, match="No team owns Other tickets on the channel kiosk"
    ):
        add_true_owner(
            tickets_df, STANDARD_CATEGORIES, STANDARD_CHANNELS, required=True
        ).collect()


def test_percentage_rounding_matches_numpy(spark):
    percentages_df = spark.range(2001).select(
        round_one_decimal(percent("id", F.lit(2000)))
    )
    assert [row[0] for row in percentages_df.collect()] == np.around(
        np.arange(2001) / 2000 * 100, 1
    ).tolist()


def test_wilson_interval(spark):
    trials_df = spark.createDataFrame(
        [(45, 50), (0, 7), (7, 7)], "hits bigint, n bigint"
    )
    typical, no_hits, all_hits = trials_df.select(
        *wilson_interval(F.col("hits"), F.col("n"))
    ).collect()
    assert tuple(typical) == pytest.approx((0.786, 0.957), abs=1e-3)
    assert (no_hits[0], all_hits[1]) == (0.0, 1.0)
