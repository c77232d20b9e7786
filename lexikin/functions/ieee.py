"""IEEE 754 double arithmetic as Spark SQL expression strings.

Spark raises on division by zero and returns null for the logarithm of a non-positive number, and
``sum`` then skips that null. The measures in this library need NaN and infinities instead, so
that an undefined term never silently produces a finite result.

The helpers take and return SQL strings, not Columns. The formulas of a similarity table contain
several hundred operators; parsing them costs one JVM call per column, not one per operator.
"""

NAN = "double('NaN')"
INFINITY = "double('Infinity')"


def divide(numerator: str, denominator: str) -> str:
    """Return the quotient, or an infinity or NaN if the denominator is zero of either sign."""
    return (
        f"coalesce(try_divide(double({numerator}), {denominator}),"
        f" ({numerator}) * pow({denominator}, -1))"
    )


def ln(value: str) -> str:
    """Return the natural logarithm: negative infinity for zero and NaN for negative values."""
    return f"coalesce(ln({value}), if(({value}) = 0, -{INFINITY}, sqrt({value})))"


def log2(value: str) -> str:
    """Return the base-2 logarithm: negative infinity for zero and NaN for negative values."""
    return f"({ln(value)} / ln(2))"


def maximum(left: str, right: str) -> str:
    """Return the larger value. NaN propagates because Spark orders it above every number."""
    return f"greatest({left}, {right})"


def minimum(left: str, right: str) -> str:
    """Return the smaller value. Unlike ``least``, this propagates NaN."""
    return f"(-greatest(-({left}), -({right})))"


def is_finite(value: str) -> str:
    """Return a predicate that is true if the value is neither NaN nor infinite."""
    return f"(abs({value}) < {INFINITY})"


def finite_or(value: str, fallback: str = "null") -> str:
    """Return the value if it is finite, otherwise the fallback."""
    return f"if({is_finite(value)}, {value}, {fallback})"


def literal(number: float) -> str:
    """Return a double literal that round-trips exactly, including non-finite values."""
    return f"double('{number!r}')"
