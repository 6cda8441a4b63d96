"""SQL expressions for parsing file names, numbers and timestamps from strings."""

# A decimal number with optional sign, fraction and exponent. Spark's cast is more permissive: it
# also accepts 'NaN', 'inf' and '1d'.
NUMBER_PATTERN = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# A timestamp with second precision, optionally followed by 'Z' or an offset such as '-04:00'.
TIME_PATTERN = (
    r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}"
    r"(Z|[+-]([01][0-9]|2[0-3]):[0-5][0-9])?\z"
)

# A month as it appears in file names, such as '2026-03'.
MONTH_PATTERN = "[0-9]{4}-[0-9]{2}"

NO_MONTH = "none"


def file_name(path: str) -> str:
    """Extract the part of a path after its last slash."""
    return f"substring_index({path}, '/', -1)"


def extract_month(text: str) -> str:
    """Extract the first ``yyyy-MM`` from a string; null if there is no match."""
    return f"regexp_substr({text}, '{MONTH_PATTERN}')"


def extract_month_or_default(text: str) -> str:
    """Extract the first ``yyyy-MM`` from a string, defaulting to ``'none'``."""
    return f"coalesce({extract_month(text)}, '{NO_MONTH}')"


def blank_to_null(text: str) -> str:
    """Trim spaces and convert empty strings to null."""
    return f"nullif(trim({text}), '')"


def parse_number(text: str) -> str:
    """Parse a decimal string as a double, ignoring surrounding spaces; null if invalid."""
    return (
        f"IF(trim({text}) RLIKE r'{NUMBER_PATTERN}', try_cast({text} AS double), NULL)"
    )


def parse_utc_timestamp(text: str) -> str:
    """Trim and parse a string to UTC; null unless a valid timestamp matching ``TIME_PATTERN``."""
    trimmed = f"trim({text})"
    local_ts = f"IF({trimmed} RLIKE r'{TIME_PATTERN}', try_cast(left({trimmed}, 19) AS timestamp_ntz), NULL)"
    offset = f"try_cast(substr({trimmed}, 20) AS interval hour to minute)"
    return f"({local_ts} - IF(length({trimmed}) > 20, {offset}, INTERVAL '0:00' HOUR TO MINUTE))"
