"""Column expressions for the station-file line grammar.

Every function here returns a ``Column`` built from Spark's own string and
array functions, so parsing runs inside whole-stage code generation on the
executors; no Python is called per line.

The grammar, in order:

1. trim characters up to U+0020 from both ends of the line;
2. turn each run of spaces (U+0020 only) into one comma;
3. delete every ``#`` (automatic sensor) and ``*`` (estimate) flag;
4. replace every ``---`` (missing value) with ``-99999``;
5. split on commas and drop empty tokens at the end.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stationwise.schema import (
    MISSING_CODE,
    REASON_BAD_NUMBER,
    REASON_MISSING_KEY,
    REASON_TOO_FEW_FIELDS,
)

# Characters removed by trimming: every code point up to and including space.
EDGE_CHARACTERS = "".join(chr(c) for c in range(0x21))

# A token that is a whole number, and one that is a plain decimal number
# (NaN, Infinity, hex and suffixed forms are not numbers here).  Ints must
# also fit in 32 bits, which the cast checks.  ``$`` would let a line break
# follow the number; ``\z`` does not.
INT_TOKEN = r"^[+-]?[0-9]+\z"
DOUBLE_TOKEN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# Word that ends the file of a closed station, and the unit word whose line
# announces the data.
FOOTER_TEXT = "site closed"
MARKER_UNIT = "degc"

# Value columns of a data line, by token position, with their types.
VALUE_TOKENS: tuple[tuple[str, str], ...] = (
    ("year", "int"),
    ("month", "int"),
    ("max_temp", "double"),
    ("min_temp", "double"),
    ("air_frost", "int"),
    ("rain", "double"),
    ("sun", "double"),
)
REQUIRED_TOKENS = 6

# How most data lines look: year and month, then four or five plain values, each
# perhaps missing or flagged, between spaces; any text may follow the fifth.
_WHOLE = r"(?:-?[0-9]{1,9}+|---)[#*]*+"
_DECIMAL = r"(?:-?[0-9]++(?:\.[0-9]++)?+|---)[#*]*+"
PLAIN_LINE = (
    r"^ *+[0-9]{1,9}+ ++[0-9]{1,9}+"
    rf" ++{_DECIMAL} ++{_DECIMAL} ++{_WHOLE} ++{_DECIMAL}(?: ++{_DECIMAL}(?: .*+)?+)?+ *+\z"
)


def trimmed(line: Column) -> Column:
    """The line without leading and trailing characters up to U+0020."""
    return F.btrim(line, F.lit(EDGE_CHARACTERS))


def tokens(line: Column) -> Column:
    """The cleaned value tokens of a line, as ``array<string>``.

    Only the run-of-spaces step needs a regular expression; trimming, flag
    removal, the missing-value rewrite and dropping trailing separators are
    plain string functions.  An empty or blank line gives an empty array.
    """
    s = F.regexp_replace(trimmed(line), " +", ",")
    s = F.replace(F.replace(s, F.lit("#"), F.lit("")), F.lit("*"), F.lit(""))
    s = F.replace(s, F.lit("---"), F.lit(str(MISSING_CODE)))
    s = F.rtrim(s, F.lit(","))
    return F.when(s == "", F.array().cast("array<string>")).otherwise(F.split(s, ",", -1))


def is_marker(token_array: Column) -> Column:
    """True for the units line: its second token is ``degC``, any case."""
    return F.coalesce(F.lower(F.get(token_array, 1)) == MARKER_UNIT, F.lit(False))


def may_be_marker(line: Column) -> Column:
    """Cheap necessary condition for ``is_marker(tokens(line))``.

    Cleaning only deletes ``#`` and ``*`` inside a token, so a line whose
    second token is ``degC`` holds, lower-cased, either ``degc`` itself or
    (when it has flags) the letters d, e, g, c with only flags between them.
    Used to skip tokenizing most lines when only the marker is wanted.
    """
    low = F.lower(line)
    flagged = line.contains("#") | line.contains("*")
    return low.contains(MARKER_UNIT) | (flagged & low.rlike("d[#*]*e[#*]*g[#*]*c"))


def may_be_rejected(line: Column) -> Column:
    """Cheap necessary condition for a line to have a ``reject_reason``.

    One regular expression knows the lines that plainly parse, which are most of
    them.  Used to skip tokenizing those when only rejected lines are wanted;
    units lines are never among them.
    """
    return ~line.rlike(PLAIN_LINE)


def is_footer(line: Column) -> Column:
    """True for the ``Site Closed`` footer, any case, ignoring edge padding."""
    return F.lower(trimmed(line)) == FOOTER_TEXT


def _typed(token: Column, kind: str) -> Column:
    """The token as ``kind`` when it is a plain number of that kind, else NULL."""
    pattern = INT_TOKEN if kind == "int" else DOUBLE_TOKEN
    return F.when(token.rlike(pattern), token.try_cast(kind))


def typed_tokens(token_array: Column) -> list[Column]:
    """``n_tokens`` and the first seven tokens typed (``v_year`` ...), each
    NULL when absent or not a number of its type.  Computing these once and
    deriving both the values and the reject reason from them keeps every
    regular expression and cast to one evaluation per token."""
    return [F.size(token_array).alias("n_tokens")] + [
        _typed(F.get(token_array, i), kind).alias(f"v_{name}")
        for i, (name, kind) in enumerate(VALUE_TOKENS)
    ]


def observation_values() -> list[Column]:
    """The seven values of a data line from ``typed_tokens``, NULL where
    missing or absent."""
    return [
        F.when(F.col(f"v_{name}") != F.lit(MISSING_CODE), F.col(f"v_{name}")).alias(name)
        for name, _ in VALUE_TOKENS
    ]


def reject_reason() -> Column:
    """Why a data line cannot become an observation, from ``typed_tokens``,
    or NULL when it can.

    First match wins: fewer than six tokens; any of tokens 1-7 present but not
    a number of its type; year or month missing.
    """
    n = F.col("n_tokens")
    bad = None
    for i, (name, _) in enumerate(VALUE_TOKENS):
        invalid = F.col(f"v_{name}").isNull()
        if i >= REQUIRED_TOKENS:
            invalid = (n > i) & invalid
        bad = invalid if bad is None else bad | invalid
    return (
        F.when(n < REQUIRED_TOKENS, F.lit(REASON_TOO_FEW_FIELDS))
        .when(bad, F.lit(REASON_BAD_NUMBER))
        .when(
            (F.col("v_year") == F.lit(MISSING_CODE)) | (F.col("v_month") == F.lit(MISSING_CODE)),
            F.lit(REASON_MISSING_KEY),
        )
    )
