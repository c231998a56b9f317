"""Settings shared by the routing and prime flows."""

from __future__ import annotations

from dataclasses import dataclass

# Default destination template; '{code}' stands for the cleaned facility code.
DEFAULT_TEMPLATE = "h-{code}_m-PR"

# Longest legal topic name on a broker, in characters.
MAX_TOPIC_LENGTH = 249

# Twin feeds carry this prefix before the base topic name.
TWIN_PREFIX = "dfz-"

# How old a dispensation header time may be and still reach the prime feed.
PRIME_MAX_AGE_HOURS = 24

# Error texts of the routing checks, in check order.  They are part of the
# dead-letter envelope that existing consumers read, so they must not change.
ERROR_EMPTY = "Empty message"
ERROR_PARSE = "JSON parse error: malformed or mistyped payload"
ERROR_MISSING_HEADER = "Missing msh header"
ERROR_MISSING_CODE = "Missing hmisCode"
ERROR_INVALID_CODE_PREFIX = "Invalid hmisCode: "
ERROR_INVALID_TOPIC_PREFIX = "Invalid topic name: "

# Reason codes of the routing checks, in check order.
ROUTING_REASONS = (
    "empty_message",
    "parse_error",
    "missing_header",
    "missing_code",
    "invalid_code",
    "invalid_topic",
)

# Reason codes of the prime checks, in check order.
PRIME_REASONS = (
    "parse_error",
    "missing_header",
    "missing_timestamp",
    "invalid_timestamp",
    "stale",
    "no_drugs",
    "null_drug",
    "no_medication",
)


@dataclass(frozen=True)
class FlowSettings:
    """Names and limits a deployment may change.

    ``dead_letter_topic`` and ``prime_topic`` are only fallbacks: the jobs in
    ``medroute.plans`` take them from the subscriptions table when it names
    them.
    """

    template: str = DEFAULT_TEMPLATE
    dead_letter_topic: str = "dead-letters"
    prime_topic: str = "dispensations-prime"
    max_topic_length: int = MAX_TOPIC_LENGTH
    prime_max_age_hours: int = PRIME_MAX_AGE_HOURS
    routing_group: str = "message-router"
    prime_group: str = "prime-filter"

    def __post_init__(self) -> None:
        if self.template.count("{code}") != 1:
            raise ValueError("template must hold '{code}' exactly once")

    @property
    def template_parts(self) -> tuple[str, str]:
        prefix, suffix = self.template.split("{code}")
        return prefix, suffix
