"""Spark SQL expression builders for strict parsing of numeric strings.

A plain cast is too lenient: it also accepts ``nan``, ``inf``, ``1.5f`` and hexadecimal floats.
"""

# An optional sign, ASCII digits with at most one decimal point, and an optional exponent, with
# spaces or tabs around them. Possessive quantifiers keep matching linear on very long fields.
DECIMAL_PATTERN = (
    r"\A[ \t]*+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?[ \t]*+\z"
)

# One to nine ASCII digits and nothing else, so the value always fits an INT.
COUNT_PATTERN = r"\A[0-9]{1,9}\z"


def parse_decimal(text: str) -> str:
    """Return SQL that parses a decimal string to the nearest DOUBLE, or null if malformed."""
    return f"IF({text} RLIKE r'{DECIMAL_PATTERN}', try_cast({text} AS DOUBLE), NULL)"


def parse_count(text: str) -> str:
    """Return SQL that parses an unsigned integer string to an INT, or null if malformed."""
    return f"IF({text} RLIKE r'{COUNT_PATTERN}', try_cast({text} AS INT), NULL)"
