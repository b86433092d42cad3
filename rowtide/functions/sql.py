"""Helpers for quoting and building SQL expressions."""

from collections.abc import Iterable, Mapping
from datetime import date, datetime

from rowtide.functions.times import as_utc


def quoted(name: str) -> str:
    """Quote `name` as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: str | int | date | datetime) -> str:
    """Format `value` as a SQL literal. A datetime becomes a `timestamp_ntz` in UTC."""
    if isinstance(value, datetime):
        return f"TIMESTAMP_NTZ'{as_utc(value).replace(tzinfo=None).isoformat()}'"
    if isinstance(value, date):
        return f"DATE'{value.isoformat()}'"
    if isinstance(value, int):
        return f"{value}L"
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def let(name: str, value: str, body: str) -> str:
    """Evaluate `body` with `name` bound to `value`. Unlike a repeated expression, `value` is computed only once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def is_in(value: str, options: Iterable[str]) -> str:
    """Check whether `value` equals one of the literals in `options`."""
    return f"{value} IN ({', '.join(map(literal, options))})"


def matches(text: str, pattern: str) -> str:
    """Check whether `text` fully matches the regular expression `pattern`."""
    anchored = rf"\A(?:{pattern})\z"
    return f"{text} RLIKE {literal(anchored)}"


def case_when(value: str, cases: Mapping[str, str], otherwise: str = "NULL") -> str:
    """Build a CASE expression on `value` from a mapping of literals to result expressions."""
    branches = " ".join(
        f"WHEN {literal(case)} THEN {result}" for case, result in cases.items()
    )
    return f"CASE {value} {branches} ELSE {otherwise} END"


def struct(columns: Iterable[str]) -> str:
    """Combine `columns` into a struct. Structs compare field by field; nulls compare equal and sort first."""
    return f"struct({', '.join(columns)})"


def labels(conditions: Mapping[str, str]) -> str:
    """Return the comma-separated labels whose condition is true, in the order given."""
    label_exprs = ", ".join(
        f"IF({condition}, {literal(label)}, NULL)"
        for label, condition in conditions.items()
    )
    return f"concat_ws(',', {label_exprs})"


def diff_columns(left: str, right: str, columns: Iterable[str]) -> str:
    """Return the comma-separated `columns` that differ between two structs, or '' if either struct is null."""
    changed_cols = labels(
        {column: f"NOT {left}.{column} <=> {right}.{column}" for column in columns}
    )
    return f"IF({left} IS NULL OR {right} IS NULL, '', {changed_cols})"
