"""Tests for labelling runs using scripted models. All messages, replies and API keys are synthetic."""

import io
import json
import os
from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace
from urllib.error import HTTPError

import pytest

from queuelens import Settings
from queuelens.errors import InputError
from queuelens.labelling import attempts, models, runner
from queuelens.labelling.models import HostedModel, Reply
from queuelens.labelling.store import LabelStore
from queuelens.plans import labels
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    collect_by_key,
    cached,
    simulate_crash_at,
    make_ticket,
    write_tables,
)

NO_DELAY_SETTINGS = Settings(pause_seconds=0, backoff_seconds=0, concurrent_requests=1)
TICKET_IDS = [f"T{i:02}" for i in range(27)]
CACHE_MISS_IDS = TICKET_IDS[2:]


@pytest.fixture
def data(spark, tmp_path) -> str:
    prompt = {
        "prompt_version": "v3",
        "prompt_text": "Pick:\n{categories}\n{json}",
        "ledger_json": '{"calls": 100}',
    }
    return write_tables(
        tmp_path / "data",
        tickets=[
            make_ticket(ticket_id, customer_message=f"about\n{ticket_id}")
            for ticket_id in TICKET_IDS
        ],
        label_cache=[
            cached("T00", "Billing"),
            cached("T01", "INVALID"),
            cached("T02", "Billing", "v1"),
        ],
        categories=[
            {"label": "Other", "list_order": 2},
            {"label": "Billing", "list_order": 1},
        ],
        prompts=[prompt],
    )


def make_scripted_model(call_log_path: Path, side_effect=lambda ids, attempt: None):
    """Return a stub model that logs calls to a file and labels all tickets Other unless side_effect returns a reply."""

    def stub_model(system_prompt: str, payload: str) -> Reply:
        assert system_prompt == "Pick:\n- Billing\n- Other\n{json}"
        ids = [
            item["id"]
            for item in json.loads(payload)
            if item["text"] == f"about {item['id']}"
        ]
        with call_log_path.open("a") as file:
            print(*ids, file=file)
        scripted_reply = side_effect(
            ids, call_log_path.read_text().splitlines().count(" ".join(ids))
        )
        return Reply(
            scripted_reply
            or json.dumps(
                {
                    "labels": [
                        {"id": ticket_id, "category": "Other"} for ticket_id in ids
                    ]
                }
            ),
            50,
            5,
        )

    return stub_model


def run_labelling(spark, data_dir, tmp_path, model, settings=NO_DELAY_SETTINGS) -> dict:
    labelled_df = labels.label_with_cache(
        spark, data_dir, tmp_path / "out", settings, model
    )
    return collect_by_key(labelled_df, "ticket_id", "label", "from_cache")


def read_ledger(tmp_path) -> dict:
    (ledger_path,) = (tmp_path / "out/usage_ledger/prompt_version=v3").glob("*.json")
    return json.loads(ledger_path.read_text())


def test_only_cache_misses_are_sent_and_rerun_sends_no_requests(spark, data, tmp_path):
    model = make_scripted_model(tmp_path / "journal")
    expected = {
        "T00": ("Billing", True),
        "T01": ("INVALID", True),
        **dict.fromkeys(CACHE_MISS_IDS, ("Other", False)),
    }

    assert run_labelling(spark, data, tmp_path, model) == expected
    assert run_labelling(spark, data, tmp_path, model) == expected
    requests = [
        line.split() for line in (tmp_path / "journal").read_text().splitlines()
    ]
    assert sorted(requests) == [
        CACHE_MISS_IDS[:10],
        CACHE_MISS_IDS[10:20],
        CACHE_MISS_IDS[20:],
    ]
    assert read_ledger(tmp_path) == {
        "prompt_tokens": 150,
        "completion_tokens": 15,
        "calls": 103,
        "tickets": 25,
    }


def test_failures_are_retried_and_unlabelled_tickets_stay_invalid_until_resubmitted(
    spark, data, tmp_path
):
    def inject_failures(ids, attempt):
        if "T22" in ids or ("T02" in ids and attempt == 1):
            raise TimeoutError
        if "T02" in ids and attempt == 2:
            return '{"labels": [{"id": "T02"'
        if "T12" in ids:
            predictions = [
                ("T12", "Other"),
                ("T12", "Billing"),
                ("T13", "other"),
                ("T00", "Other"),
            ]
            return json.dumps(
                {
                    "labels": [
                        {"id": ticket_id, "category": label}
                        for ticket_id, label in predictions
                    ]
                }
            )

    first_result = run_labelling(
        spark,
        data,
        tmp_path,
        make_scripted_model(tmp_path / "journal", inject_failures),
    )
    expected = ["Billing", "INVALID", *["Other"] * 10, "Billing", *["INVALID"] * 14]
    assert [first_result[ticket_id][0] for ticket_id in TICKET_IDS] == expected
    assert len((tmp_path / "journal").read_text().splitlines()) == 3 + 1 + 6
    assert read_ledger(tmp_path) == {
        "prompt_tokens": 150,
        "completion_tokens": 15,
        "calls": 103,
        "tickets": 25,
    }

    retry_settings = replace(NO_DELAY_SETTINGS, retry_invalid_labels=True)
    retry_result = run_labelling(
        spark, data, tmp_path, make_scripted_model(tmp_path / "again"), retry_settings
    )
    assert [retry_result[ticket_id][0] for ticket_id in TICKET_IDS] == [
        "Billing",
        *["Other"] * 11,
        "Billing",
        *["Other"] * 14,
    ]
    assert read_ledger(tmp_path)["tickets"] == 40


def test_interrupted_runs_resume_without_repeating_completed_requests(
    spark, data, tmp_path
):
    def simulate_expired_key(ids, attempt):
        if "T22" in ids and attempt == 1:
            raise PermissionError("the key has expired")

    model = make_scripted_model(tmp_path / "journal", simulate_expired_key)
    with simulate_crash_at(runner, "latest_answers"), pytest.raises(SimulatedCrash):
        run_labelling(
            spark,
            data,
            tmp_path,
            model,
            replace(NO_DELAY_SETTINGS, requests_between_saves=1),
        )
    with pytest.raises(InputError, match="the key has expired"):
        run_labelling(spark, data, tmp_path, model)

    result = run_labelling(spark, data, tmp_path, model)
    assert {result[ticket_id] for ticket_id in CACHE_MISS_IDS} == {("Other", False)}
    assert sorted((tmp_path / "journal").read_text().split()) == sorted(
        CACHE_MISS_IDS + CACHE_MISS_IDS[20:]
    )
    assert read_ledger(tmp_path) == {
        "prompt_tokens": 150,
        "completion_tokens": 15,
        "calls": 103,
        "tickets": 25,
    }


def test_worker_crash_retries_only_the_current_batch(spark, data, tmp_path):
    def simulate_worker_crash(ids, attempt):
        if "T12" in ids and attempt == 1:
            os._exit(1)

    model = make_scripted_model(tmp_path / "journal", simulate_worker_crash)
    result = run_labelling(
        spark,
        data,
        tmp_path,
        model,
        replace(NO_DELAY_SETTINGS, requests_between_saves=1),
    )

    assert {result[ticket_id] for ticket_id in CACHE_MISS_IDS} == {("Other", False)}
    assert (tmp_path / "journal").read_text().split() == CACHE_MISS_IDS[
        :20
    ] + CACHE_MISS_IDS[10:]
    assert read_ledger(tmp_path)["tickets"] == 25


def test_missing_model_raises_without_writing_unless_all_labels_are_cached(
    spark, data, tmp_path
):
    with pytest.raises(InputError, match="pass a model"):
        run_labelling(spark, data, tmp_path, None)
    assert not (tmp_path / "out").exists()

    write_tables(
        Path(data),
        label_cache=[cached(ticket_id, "Other") for ticket_id in CACHE_MISS_IDS],
    )
    assert {
        from_cache
        for _, from_cache in run_labelling(spark, data, tmp_path, None).values()
    } == {True}


@pytest.mark.parametrize("lanes", [1, 25])
def test_consecutive_request_failures_abort_run_and_are_not_cached(
    spark, data, tmp_path, lanes
):
    def simulate_bad_request(ids, attempt):
        raise ValueError("HTTP 400")

    settings = replace(
        NO_DELAY_SETTINGS, tickets_per_request=1, concurrent_requests=lanes
    )
    with pytest.raises(InputError, match="requests in a row failed.*HTTP 400"):
        run_labelling(
            spark,
            data,
            tmp_path,
            make_scripted_model(tmp_path / "journal", simulate_bad_request),
            settings,
        )

    assert len({*(tmp_path / "journal").read_text().split()}) == max(3, lanes)
    result = run_labelling(
        spark, data, tmp_path, make_scripted_model(tmp_path / "again")
    )
    assert {result[ticket_id] for ticket_id in CACHE_MISS_IDS} == {("Other", False)}


def test_batch_size_increases_for_low_latency_model(spark, data, tmp_path):
    write_tables(
        Path(data),
        tickets=[
            make_ticket(f"U{n}", customer_message=f"about U{n}") for n in range(1500)
        ],
    )
    result = run_labelling(
        spark, data, tmp_path, make_scripted_model(tmp_path / "journal")
    )
    assert sum(label == ("Other", False) for label in result.values()) == 1525
    assert len(list((tmp_path / "out/model_calls").iterdir())) == 2


def test_backoff_increases_per_retry_and_pause_follows_request(monkeypatch):
    sleep_calls = []
    replies = iter([Reply(None), Reply("no"), Reply('{"labels": []}')])
    monkeypatch.setattr(attempts, "time", SimpleNamespace(sleep=sleep_calls.append))
    entries = attempts.send_sequentially(
        [{"payload": "[]"}], lambda prompt, payload: next(replies), "prompt", Settings()
    )
    assert [entry["attempt"] for entry in entries] == [1, 2, 3]
    assert sleep_calls == [15, 30, 2]


def test_upsert_only_replaces_invalid_labels_with_valid_ones(spark, tmp_path):
    def make_cache_df(**labels_by_ticket):
        return spark.createDataFrame(
            [cached(*entry) for entry in labels_by_ticket.items()]
        )

    store = LabelStore(spark, str(tmp_path), ["Billing", "Other"])
    assert store.cached().count() == 0
    store.upsert(
        make_cache_df(a="Billing", b="INVALID", c="junk"),
        make_cache_df(a="Other", d="Other"),
    )
    store.upsert(make_cache_df(a="Other", b="Billing", c="INVALID", e="INVALID"))
    expected = {
        "a": "Billing",
        "b": "Billing",
        "c": "junk",
        "d": "Other",
        "e": "INVALID",
    }
    assert collect_by_key(store.cached("v3"), "ticket_id", "label") == expected


@pytest.mark.parametrize("merge", [labels.merge_label_cache, labels.merge_usage_ledger])
def test_merge_is_idempotent(spark, awkward_desk, tmp_path, merge):
    first_result = merge(spark, awkward_desk, tmp_path).toArrow()
    assert_same_rows(merge(spark, awkward_desk, tmp_path).toArrow(), first_result)


def test_unknown_prompt_or_unconfigured_hosted_model_raises(spark, data):
    with pytest.raises(InputError, match="no prompt v8; the versions are v3"):
        labels.label_requests(spark, data, Settings(prompt_version="v8"))
    with pytest.raises(InputError, match="Set model_url and model_name"):
        labels.label_with_hosted_model(spark, data)


def test_prompts_load_from_text_files_named_by_version(spark, tmp_path):
    (tmp_path / "prompts").mkdir()
    (tmp_path / "prompts/v3.txt").write_text("Sort into:\n{categories}\n")
    (request,) = labels.label_requests(
        spark, write_tables(tmp_path, tickets=[make_ticket("T")])
    ).collect()
    assert request.system_prompt.startswith("Sort into:\n- Delivery & Shipping\n")
    assert json.loads(request.payload) == [{"id": "T", "text": ""}]


def test_hosted_model_requests_json_at_temperature_zero(monkeypatch):
    sent_requests = []

    def fake_open_url(request, timeout):
        sent_requests.append(request)
        response = {
            "choices": [{"message": {"content": "{}"}}],
            "usage": {"prompt_tokens": 9, "completion_tokens": 2},
        }
        return io.StringIO(json.dumps(response))

    monkeypatch.setenv("QUEUELENS_API_KEY", "made-up")
    model = HostedModel(
        "https://model.invalid/chat",
        "small",
        options={"seed": 1},
        open_url=fake_open_url,
    )

    assert model("prompt", "[]") == Reply("{}", 9, 2)
    assert sent_requests[0].get_header("Authorization") == "Bearer made-up"
    assert json.loads(sent_requests[0].data) == {
        "model": "small",
        "messages": [
            {"role": "system", "content": "prompt"},
            {"role": "user", "content": "[]"},
        ],
        "temperature": 0,
        "max_completion_tokens": 4000,
        "response_format": {"type": "json_object"},
        "seed": 1,
    }


@pytest.mark.parametrize(
    ("key", "status", "error", "waits"),
    [
        ("", 200, PermissionError, []),
        ("made-up", 401, PermissionError, []),
        ("made-up", 429, HTTPError, [7]),
    ],
)
def test_auth_errors_are_fatal_and_rate_limits_respect_retry_after(
    monkeypatch, key, status, error, waits
):
    def fake_open_url(request, timeout):
        raise HTTPError(request.full_url, status, "refused", {"Retry-After": "7"}, None)

    sleep_calls = []
    monkeypatch.setattr(models, "time", SimpleNamespace(sleep=sleep_calls.append))
    monkeypatch.setenv("QUEUELENS_API_KEY", key)
    with pytest.raises(error):
        HostedModel("https://model.invalid/chat", "small", open_url=fake_open_url)(
            "prompt", "[]"
        )
    assert sleep_calls == waits
