"""Column expressions: the station-file line grammar and missing-value handling."""

from stationwise.functions.line_grammar import (
    is_footer,
    is_marker,
    may_be_marker,
    observation_values,
    reject_reason,
    tokens,
    trimmed,
    typed_tokens,
)
from stationwise.functions.missing import missing_to_null

__all__ = [
    "is_footer",
    "is_marker",
    "may_be_marker",
    "missing_to_null",
    "observation_values",
    "reject_reason",
    "tokens",
    "trimmed",
    "typed_tokens",
]
