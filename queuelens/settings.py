"""Immutable job configuration: business constants and tuning parameters."""

from dataclasses import dataclass
from datetime import date

from queuelens.errors import InputError

_POSITIVE_FIELDS = (
    "message_chars",
    "tickets_per_request",
    "max_attempts",
    "max_unanswered_requests",
    "requests_between_saves",
    "trial_window_days",
    "recent_months",
)


@dataclass(frozen=True)
class Settings:
    """Job configuration. Pass ``Settings(field=value)`` to any job to override the support desk's defaults."""

    # Cleaning. The legacy helpdesk logged resolutions in UTC; everything else is local time (IST).
    start_date: date = date(2025, 1, 1)
    legacy_source: str = "legacy_fd"
    legacy_offset_minutes: int = 330

    # LLM labelling. `message_chars` is the maximum length of a preprocessed message.
    prompt_version: str = "v3"
    message_chars: int = 600
    tickets_per_request: int = 10
    max_attempts: int = 6
    backoff_seconds: int = 15
    retry_invalid_labels: bool = False

    # Rate limiting. Each of the `concurrent_requests` tasks pauses after every request; 0 means one task if a pause is
    # set, otherwise one per core. Responses are saved roughly when a task reaches the time or request interval,
    # whichever comes first. The run aborts after `max_unanswered_requests` consecutive requests with no response.
    pause_seconds: float = 2.0
    concurrent_requests: int = 0
    seconds_between_saves: int = 120
    requests_between_saves: int = 10_000
    max_unanswered_requests: int = 3

    # The hosted model's chat-completions endpoint, used when no model is passed to the job.
    model_url: str = ""
    model_name: str = ""

    # Sampling for training and manual review.
    training_size: int = 600
    training_seed: int = 42
    dev_size: int = 100
    dev_seed: int = 42
    held_out_size: int = 50
    held_out_seed: int = 7

    # Prompt evaluation. Reserve the held-out set for the final evaluation.
    gold_set: str = "dev"
    top_mistakes: int = 8

    # Classifier. Training minimises loss_weight * summed cross-entropy + half the squared L2 norm of the coefficients
    # and stops within `fit_tolerance` (relative) of the minimum. Vocabularies of up to `broadcast_terms`
    # terms are broadcast; larger ones are joined as DataFrames.
    min_word_tickets: int = 2
    min_fragment_tickets: int = 3
    loss_weight: float = 5.0
    max_iterations: int = 2000
    fit_tolerance: float = 0.0001
    broadcast_terms: int = 500_000
    label_budgets: tuple[int, ...] = (600, 1500)

    # Routing audit. With `require_owner`, a ticket with no owner team raises an error instead of being excluded.
    require_owner: bool = False
    audited_queue: str = "Billing"
    audited_category: str = "Billing & Payments"
    suspected_resolver: str = "Logistics"
    trial_window_days: int = 14

    # Workload. Second-tier teams handle fewer, longer cases, so their ticket counts are not comparable.
    recent_months: int = 6
    incomparable_teams: tuple[str, ...] = ("Escalations & Warranty",)
    hires: int = 2

    # Service and product quality.
    repeat_contact_hours: int = 720
    hardware_categories: tuple[str, ...] = (
        "Connectivity",
        "Charging & Battery",
        "Audio Quality",
        "Warranty & Repair",
    )

    # Streaming. By default, a stream processes all new files in one micro-batch and stops once it has caught up.
    files_per_batch: int = 0
    poll_seconds: int = 0

    # Prices are in rupees, except the model's list prices, which are in dollars per million tokens.
    cost_per_transfer: int = 305
    yearly_cost_per_hire: int = 450_000
    credit_per_breach: int = 200
    prompt_token_price: float = 0.075
    completion_token_price: float = 0.30
    rupees_per_dollar: float = 88.0

    def __post_init__(self) -> None:
        for name in _POSITIVE_FIELDS:
            if getattr(self, name) < 1:
                raise InputError(f"The setting {name} must be at least 1.")


DEFAULTS = Settings()
