"""Pacing and retrying the requests of one task."""

import json
import time
from collections.abc import Iterable, Iterator
from datetime import datetime

from queuelens.labelling.models import Model
from queuelens.settings import Settings

ACCESS_DENIED_MESSAGE = "No access to the model"


def send_sequentially(
    requests: Iterable[dict], model: Model, system_prompt: str, settings: Settings
) -> Iterator[dict]:
    """Yield a log entry per call, pausing after each request.

    If access is refused, or request after request gets no reply, the last entry says so and names no tickets. The task
    still succeeds, so the answers that it has already paid for are kept.
    """
    unanswered = 0
    for request in requests:
        try:
            unanswered += 1
            for attempt in _call_with_retries(
                model, system_prompt, request["payload"], settings
            ):
                unanswered = unanswered if "failure" in attempt else 0
                yield request | attempt
            if unanswered >= settings.max_unanswered_requests:
                raise PermissionError(
                    f"{unanswered} requests in a row failed, the last with {attempt['failure']}"
                )
        except PermissionError as error:
            refusal = {
                "attempt": 0,
                "sent_at": datetime.now(),
                "failure": f"{ACCESS_DENIED_MESSAGE}: {error}",
            }
            yield request | refusal | {"ticket_ids": []}
            return
        time.sleep(settings.pause_seconds)


def is_valid_reply(reply_text: str | None) -> bool:
    """The test of ``functions.replies.reply_entries``, made in the task to decide on a retry."""
    try:
        entries = json.loads(reply_text)["labels"]
    except (TypeError, ValueError, KeyError):
        return False
    return isinstance(entries, list) and all(
        isinstance(entry, dict) and {"id", "category"} <= entry.keys()
        for entry in entries
    )


def _call_with_retries(
    model: Model, system_prompt: str, payload: str, settings: Settings
) -> Iterator[dict]:
    """Call until a reply is usable, waiting longer after each failure."""
    for attempt in range(1, settings.max_attempts + 1):
        entry = {
            "attempt": attempt,
            "sent_at": datetime.now(),
            **_call_model(model, system_prompt, payload),
        }
        yield entry
        if is_valid_reply(entry.get("reply_text")):
            return
        time.sleep(settings.backoff_seconds * attempt)


def _call_model(model: Model, system_prompt: str, payload: str) -> dict:
    try:
        reply = model(system_prompt, payload)
    except PermissionError:
        raise
    except Exception as error:
        return {"failure": f"{type(error).__name__}: {error}"}
    return {
        "reply_text": reply.text,
        "token_usage": (reply.prompt_tokens, reply.completion_tokens),
    }
