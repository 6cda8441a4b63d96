"""SQL expressions for monetary amounts and percentages."""


def to_cents(amount: str) -> str:
    """Convert a two-decimal amount to whole cents.

    Integer-valued doubles sum exactly below 2**53, so sums and comparisons in cents do not depend
    on row order, and unlike integer types they cannot overflow on a corrupt value.
    """
    return f"rint(({amount}) * 100)"


def exact_sum(amount: str) -> str:
    """Sum two-decimal amounts without rounding error; null if there are none."""
    return f"(sum({to_cents(amount)}) / 100)"


def exact_sum_or_zero(amount: str) -> str:
    """Sum two-decimal amounts without rounding error; 0 if there are none."""
    return f"coalesce({exact_sum(amount)}, 0)"


def sum_where(value: str, condition: str) -> str:
    """Sum ``value`` over the rows that meet ``condition``; 0 if there are none."""
    return f"coalesce(sum({value}) FILTER (WHERE {condition}), 0)"


def percent(numerator: str, denominator: str, digits: int | None = None) -> str:
    """Compute a percentage, rounded half up to ``digits`` if given; null on division by zero."""
    pct = f"try_divide(100D * ({numerator}), {denominator})"
    return pct if digits is None else f"round({pct}, {digits})"


def truncate_to_int(number: str) -> str:
    """Truncate a number toward zero; null if it overflows a 32-bit integer."""
    return f"try_cast({number} AS int)"
