"""Column expressions: text clean-up, parsing, status mapping and row rules."""
from ledgerline.functions.rules import (
    email_has_at,
    email_matches_pattern,
    email_present,
    non_negative,
    not_blank,
    reasons,
)
from ledgerline.functions.status import STATUS_MAP, map_status, status_key
from ledgerline.functions.text import (
    normalize_email,
    null_token_to_null,
    state_code,
    strip_text,
    title_case,
)

__all__ = [
    "STATUS_MAP",
    "email_has_at",
    "email_matches_pattern",
    "email_present",
    "map_status",
    "non_negative",
    "normalize_email",
    "not_blank",
    "null_token_to_null",
    "reasons",
    "state_code",
    "status_key",
    "strip_text",
    "title_case",
]
