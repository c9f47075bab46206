"""Clients for the labelling model. A client is any picklable callable ``(system_prompt, payload) -> Reply``.

A client raises ``PermissionError`` if it cannot access the model, which aborts the job instead of caching every ticket
as unanswered. Any other exception counts as a failed attempt and is retried. Such errors abort the job only if every
attempt fails for several consecutive requests.
"""

import json
import os
import re
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from http import HTTPStatus
from typing import NamedTuple

from queuelens.policy import NoteRule

_CHARACTERS_PER_TOKEN = 4
_SETUP_ERRORS = (HTTPStatus.UNAUTHORIZED, HTTPStatus.FORBIDDEN, HTTPStatus.NOT_FOUND)


class Reply(NamedTuple):
    """A model's raw reply text and billed token counts."""

    text: str | None
    prompt_tokens: int = 0
    completion_tokens: int = 0


Model = Callable[[str, str], Reply]


class KeywordModel:
    """A free, offline stub for dry runs that labels each message by the first matching rule.

    It omits messages that match no rule, as real models sometimes do, and estimates token counts from text length.
    """

    def __init__(self, rules: Sequence[NoteRule]):
        self._rules = [
            (re.compile(rule.note_pattern), rule.label) for rule in sorted(rules)
        ]

    def __call__(self, system_prompt: str, payload: str) -> Reply:
        answers = [
            {"id": item["id"], "category": self._label(item["text"])}
            for item in json.loads(payload)
        ]
        text = json.dumps(
            {"labels": [answer for answer in answers if answer["category"] is not None]}
        )
        prompt_chars = len(system_prompt) + len(payload)
        return Reply(
            text,
            prompt_chars // _CHARACTERS_PER_TOKEN,
            len(text) // _CHARACTERS_PER_TOKEN,
        )

    def _label(self, message: str) -> str | None:
        lowered = message.lower()
        return next(
            (label for pattern, label in self._rules if pattern.search(lowered)), None
        )


@dataclass(frozen=True)
class HostedModel:
    """A chat-completions client that requests JSON output at temperature 0.

    The API key is read on the executor from the environment variable named by ``key_variable``, so it is never
    serialised into a task or logged. ``options`` are extra request fields, such as ``{"reasoning_effort": "low"}``.
    """

    url: str
    name: str
    key_variable: str = "QUEUELENS_API_KEY"
    max_completion_tokens: int = 4000
    timeout_seconds: float = 120.0
    options: dict[str, object] = field(default_factory=dict)
    open_url: Callable = urllib.request.urlopen

    def __call__(self, system_prompt: str, payload: str) -> Reply:
        try:
            with self.open_url(
                self._request(system_prompt, payload), timeout=self.timeout_seconds
            ) as response:
                completion = json.load(response)
        except urllib.error.HTTPError as error:
            if error.code in _SETUP_ERRORS:
                raise PermissionError(
                    f"{self.url} answered {error.code}; check the key and model name."
                ) from None
            time.sleep(_parse_retry_after(error))
            raise
        usage = completion.get("usage") or {}
        text = completion["choices"][0]["message"]["content"]
        return Reply(
            text, usage.get("prompt_tokens", 0), usage.get("completion_tokens", 0)
        )

    def _request(self, system_prompt: str, payload: str) -> urllib.request.Request:
        api_key = os.environ.get(self.key_variable)
        if not api_key:
            raise PermissionError(
                f"Set {self.key_variable} on the executors to label uncached tickets."
            )
        body = {
            "model": self.name,
            "messages": [
                {"role": "system", "content": system_prompt},
                {"role": "user", "content": payload},
            ],
            "temperature": 0,
            "max_completion_tokens": self.max_completion_tokens,
            "response_format": {"type": "json_object"},
            **self.options,
        }
        headers = {
            "Authorization": f"Bearer {api_key}",
            "Content-Type": "application/json",
            "User-Agent": "queuelens",
        }
        return urllib.request.Request(self.url, json.dumps(body).encode(), headers)


def _parse_retry_after(error: urllib.error.HTTPError) -> int:
    retry_after = error.headers.get("Retry-After", "")
    return int(retry_after) if retry_after.isdecimal() else 0
