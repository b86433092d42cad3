"""Money totals, ratios and sketches shared by the reports."""

MONEY_TOTAL_TYPE = "decimal(38,2)"


def sum_money(amount: str, condition: str = "true") -> str:
    """Return the exact sum of `amount` over rows that match `condition`, or 0 if there are none."""
    return f"CAST(coalesce(sum({amount}) FILTER (WHERE {condition}), 0) AS {MONEY_TOTAL_TYPE})"


def distinct_sketch(value: str) -> str:
    """Aggregate a non-null `value` into a HyperLogLog sketch with a standard error of 0.8%.

    Values are hashed first, because the sketch itself would ignore empty strings.
    """
    return f"hll_sketch_agg(xxhash64({value}), 14)"


def ratio(numerator: str, denominator: str) -> str:
    """Divide `numerator` by `denominator` as doubles, returning null if `denominator` is 0."""
    return f"try_divide(double({numerator}), double({denominator}))"


def percent(count: str, total: str) -> str:
    """Return `count` as a percentage of `total` to two decimal places, or null if `total` is 0.

    Both inputs are integers. Rounding uses integer arithmetic, so an exact half always rounds up.
    """
    return f"double((20000L * {count} + {total}) DIV nullif(2L * {total}, 0)) / 100"
