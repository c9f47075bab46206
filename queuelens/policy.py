"""The desk's taxonomy, channel policy and note rules as plain values that compile into expressions."""

from typing import NamedTuple

# The label of a ticket for which the language model gave no usable answer.
INVALID = "INVALID"

# The hand-checked sets: one to tune prompts on and one held out.
GOLD_SETS = ("dev", "test")


class Category(NamedTuple):
    """A label of the taxonomy. Without an owner team, the channel's frontline team owns its tickets."""

    label: str
    owner_team: str | None = None


class Channel(NamedTuple):
    """A contact channel with its first-response target and the team that staffs it."""

    channel: str
    sla_minutes: int
    frontline_team: str


class NoteRule(NamedTuple):
    """A regular expression that marks lower-cased text as being about ``label``."""

    rule_order: int
    label: str
    note_pattern: str


# The standard taxonomy, in prompt order, and the standard channels: used when the input has no such table.
STANDARD_CATEGORIES = [
    Category("Delivery & Shipping", "Logistics"),
    Category("Order Change & Cancellation", "Logistics"),
    Category("Billing & Payments", "Billing"),
    Category("Returns & Refunds", "Returns Desk"),
    Category("Warranty & Repair", "Escalations & Warranty"),
    Category("Connectivity"),
    Category("Charging & Battery"),
    Category("Audio Quality"),
    Category("App & Firmware"),
    Category("Account & Login"),
    Category("Product Enquiry"),
    Category("Other"),
]
STANDARD_CHANNELS = [
    Channel("chat", 15, "Chat Frontline"),
    Channel("email", 480, "Email Frontline"),
    Channel("voice", 120, "Voice Frontline"),
    Channel("social", 240, "Chat Frontline"),
]

# The teams of the monthly ownership chart, by column name.
CHARTED_TEAMS = {
    "billing": "Billing",
    "chat_frontline": "Chat Frontline",
    "email_frontline": "Email Frontline",
    "escalations_warranty": "Escalations & Warranty",
    "logistics": "Logistics",
    "returns_desk": "Returns Desk",
    "voice_frontline": "Voice Frontline",
}

# What-if cases: changed owners per category (None hands it to the frontline) and changed agents per team.
OWNERSHIP_SCENARIOS = {
    "base": {},
    "order_change_frontline": {"Order Change & Cancellation": None},
}
STAFFING_SCENARIOS = {
    "hire_logistics": {"Logistics": 2},
    "hire_billing": {"Billing": 2},
    "move_chat_to_logistics": {"Chat Frontline": -2, "Logistics": 2},
}
