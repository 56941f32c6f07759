"""Check definitions and their translation into Spark expressions.

A check is a frozen description (type, column, bounds, tolerance, row
condition).  :func:`row_predicates` turns a row-level check into three Boolean
columns: whether a row is in scope, whether it is skipped as missing, and
whether it is unexpected.  :mod:`lakecheck.operators.validate` fuses many
checks into one aggregate over one scan.

Counting rules shared by every row check:

* ``element_count``: rows in scope (those meeting the row condition; a NULL
  condition is out of scope).
* ``missing_count``: rows in scope skipped because the checked value is NULL
  (``not_null`` skips nothing; expression checks follow their missing policy).
* ``unexpected_count``: evaluated rows (in scope, not missing) that do not
  pass; a predicate that yields NULL does not pass.
* ``unexpected_percent``: ``100 * unexpected / evaluated``, NULL when nothing
  is evaluated.
* ``success``: no unexpected rows, or with ``mostly`` at least that share of
  evaluated rows passing; with nothing evaluated the check passes.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Row-level checks: each row is judged on its own (unique judges a row by the
# other rows holding the same value).
ROW_CHECKS = ("not_null", "between", "unique", "in_set", "regex", "length", "expression", "custom")
# Checks of a table statistic or of the schema: one observation per table.
TABLE_CHECKS = ("row_count", "min", "max", "distinct_count", "distinct_ratio",
                "column_exists", "column_type", "column_set")
SCHEMA_CHECKS = ("column_exists", "column_type", "column_set")
KNOWN_CHECKS = ROW_CHECKS + TABLE_CHECKS

# Names of the missing-value policies of expression checks, as stored in
# suites, mapped to their short forms.
MISSING_POLICIES = {
    "all_values_are_missing": "all",
    "any_value_is_missing": "any",
    "never": "never",
    "all": "all",
    "any": "any",
}

DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?$"


@dataclass(frozen=True)
class Check:
    """One data-quality rule.  Build with the helper functions below."""

    check_type: str
    column: str | None = None
    columns: tuple[str, ...] = ()
    min: Any = None
    max: Any = None
    strict_min: bool = False
    strict_max: bool = False
    mostly: float | None = None
    values: tuple[Any, ...] = ()
    pattern: str | None = None
    type_name: str | None = None
    exact: bool = False
    expression: str | None = None
    ignore_if_missing: str = "all"
    row_condition: str | None = None
    predicate: Callable[..., Column] | None = None
    name: str | None = None
    check_no: int | None = None
    kwargs_text: str | None = None
    meta: str | None = None

    @property
    def is_row_check(self) -> bool:
        return self.check_type in ROW_CHECKS

    def numbered(self, check_no: int) -> Check:
        return replace(self, check_no=check_no)

    def where(self, condition: str) -> Check:
        """The same check applied only to rows meeting a Spark SQL condition."""
        return replace(self, row_condition=condition)

    def with_tolerance(self, mostly: float) -> Check:
        """The same check, passing when at least ``mostly`` of evaluated rows conform."""
        return replace(self, mostly=mostly)

    def display_column(self) -> str | None:
        if self.column is not None:
            return self.column
        return None


def _bounds(min_value, max_value, strict_min, strict_max) -> dict:
    if min_value is None and max_value is None:
        raise ValueError("a range needs at least one bound")
    if min_value is not None and max_value is not None and min_value > max_value:
        raise ValueError(f"minimum {min_value!r} is above maximum {max_value!r}")
    return dict(min=min_value, max=max_value, strict_min=strict_min, strict_max=strict_max)


def not_null(column: str, mostly: float | None = None, row_condition: str | None = None) -> Check:
    return Check("not_null", column=column, mostly=mostly, row_condition=row_condition)


def between(column: str, min=None, max=None, strict_min=False, strict_max=False,
            mostly: float | None = None, row_condition: str | None = None) -> Check:
    return Check("between", column=column, mostly=mostly, row_condition=row_condition,
                 **_bounds(min, max, strict_min, strict_max))


def unique(column: str | Sequence[str], mostly: float | None = None,
           row_condition: str | None = None) -> Check:
    """No value repeats; a list of columns makes a compound key."""
    if isinstance(column, str):
        return Check("unique", column=column, mostly=mostly, row_condition=row_condition)
    cols = tuple(column)
    return Check("unique", column=",".join(cols), columns=cols, mostly=mostly, row_condition=row_condition)


def in_set(column: str, values: Iterable[Any], mostly: float | None = None,
           row_condition: str | None = None) -> Check:
    return Check("in_set", column=column, values=tuple(values), mostly=mostly, row_condition=row_condition)


def regex(column: str, pattern: str, mostly: float | None = None, row_condition: str | None = None) -> Check:
    """Values contain a match of ``pattern`` (anchor it to match whole values)."""
    return Check("regex", column=column, pattern=pattern, mostly=mostly, row_condition=row_condition)


def length(column: str, min=None, max=None, strict_min=False, strict_max=False,
           mostly: float | None = None, row_condition: str | None = None) -> Check:
    """Text length in characters (code points) lies in a range."""
    return Check("length", column=column, mostly=mostly, row_condition=row_condition,
                 **_bounds(min, max, strict_min, strict_max))


def expression(columns: Sequence[str], expr: str, ignore_if_missing: str = "all",
               mostly: float | None = None, row_condition: str | None = None) -> Check:
    """A Spark SQL predicate over several columns holds on each row.

    ``ignore_if_missing`` skips rows where ``all`` (default) or ``any`` of the
    listed columns are NULL, or ``never`` skips.
    """
    return Check("expression", columns=tuple(columns), expression=expr,
                 ignore_if_missing=MISSING_POLICIES.get(ignore_if_missing, ignore_if_missing),
                 mostly=mostly, row_condition=row_condition)


def custom(name: str, columns: Sequence[str], predicate: Callable[..., Column],
           ignore_if_missing: str = "all", mostly: float | None = None,
           row_condition: str | None = None) -> Check:
    """A user-defined row check: ``predicate`` maps the listed columns to a Boolean column."""
    return Check("custom", name=name, columns=tuple(columns), predicate=predicate,
                 ignore_if_missing=MISSING_POLICIES.get(ignore_if_missing, ignore_if_missing),
                 mostly=mostly, row_condition=row_condition)


def row_count(min=None, max=None, strict_min=False, strict_max=False, row_condition=None) -> Check:
    return Check("row_count", row_condition=row_condition, **_bounds(min, max, strict_min, strict_max))


def min_between(column: str, min=None, max=None, strict_min=False, strict_max=False) -> Check:
    return Check("min", column=column, **_bounds(min, max, strict_min, strict_max))


def max_between(column: str, min=None, max=None, strict_min=False, strict_max=False) -> Check:
    return Check("max", column=column, **_bounds(min, max, strict_min, strict_max))


def distinct_count(column: str, min=None, max=None, strict_min=False, strict_max=False) -> Check:
    return Check("distinct_count", column=column, **_bounds(min, max, strict_min, strict_max))


def distinct_ratio(column: str, min=None, max=None, strict_min=False, strict_max=False) -> Check:
    return Check("distinct_ratio", column=column, **_bounds(min, max, strict_min, strict_max))


def column_exists(column: str) -> Check:
    return Check("column_exists", column=column)


def column_type(column: str, type_name: str) -> Check:
    """The column's Spark type class name, such as ``DateType``, equals ``type_name``."""
    return Check("column_type", column=column, type_name=type_name)


def column_set(columns: Iterable[str], exact: bool = False) -> Check:
    """Column names match a set; ``exact`` forbids extra columns."""
    return Check("column_set", columns=tuple(columns), exact=bool(exact))


def from_stored(check_no: int, check_type: str, column_name: str | None,
                kwargs_text: str | None, meta: str | None = None) -> Check:
    """Rebuild a check from a stored suite row (kwargs as JSON text).

    Unknown types and unreadable arguments are kept, so that validation reports
    them as broken checks instead of failing the suite.
    """
    try:
        kw = json.loads(kwargs_text) if kwargs_text else {}
        if not isinstance(kw, dict):
            raise ValueError("kwargs is not a JSON object")
        return _stored_check(check_no, check_type, column_name, kw, kwargs_text, meta)
    except (TypeError, ValueError) as exc:
        return Check(check_type, column=column_name, check_no=check_no, kwargs_text=kwargs_text,
                     meta=meta, name=f"unreadable kwargs: {exc}")


def _stored_check(check_no: int, check_type: str, column_name: str | None, kw: dict[str, Any],
                  kwargs_text: str | None, meta: str | None) -> Check:
    policy = kw.get("ignore_if_missing") or "all"
    return Check(
        check_type,
        column=column_name,
        columns=tuple(kw.get("columns") or ()),
        min=kw.get("min"),
        max=kw.get("max"),
        strict_min=bool(kw.get("strict_min") or False),
        strict_max=bool(kw.get("strict_max") or False),
        mostly=kw.get("mostly"),
        values=tuple(kw.get("values") or ()),
        pattern=kw.get("pattern"),
        type_name=kw.get("type"),
        exact=bool(kw.get("exact") or False),
        expression=kw.get("expression"),
        ignore_if_missing=MISSING_POLICIES.get(policy, policy),
        row_condition=kw.get("row_condition"),
        check_no=check_no,
        kwargs_text=kwargs_text,
        meta=meta,
    )


def kwargs_of(check: Check) -> dict:
    """The stored form of a check's arguments."""
    out: dict[str, Any] = {}
    for key in ("min", "max", "mostly", "pattern", "expression", "row_condition"):
        value = getattr(check, key)
        if value is not None:
            out[key] = value
    if check.strict_min:
        out["strict_min"] = True
    if check.strict_max:
        out["strict_max"] = True
    if check.values:
        out["values"] = list(check.values)
    if check.type_name:
        out["type"] = check.type_name
    if check.check_type == "column_set":
        out["columns"] = list(check.columns)
        out["exact"] = check.exact
    elif check.columns:
        out["columns"] = list(check.columns)
    if check.ignore_if_missing != "all":
        out["ignore_if_missing"] = check.ignore_if_missing
    return out


# ---------------------------------------------------------------------------
# Translation to columns


class CheckDefinitionError(ValueError):
    """A check that cannot be evaluated against a given table."""


def qcol(name: str) -> Column:
    """A top-level column by exact name, whatever characters it holds."""
    return F.col("`" + name.replace("`", "``") + "`")


def field_type(df: DataFrame, name: str) -> T.DataType:
    for f in df.schema.fields:
        if f.name == name:
            return f.dataType
    raise CheckDefinitionError(f"column {name!r} not found")


def _numeric_view(df: DataFrame, name: str) -> tuple[Column, T.DataType]:
    """The column as compared in range checks.

    Numbers, dates and timestamps compare in their own type.  Text compares as
    a number when, trimmed, it is a decimal literal; other text has no value.
    """
    dtype = field_type(df, name)
    c = qcol(name)
    if isinstance(dtype, T.StringType):
        trimmed = F.regexp_replace(c, r"^\s+|\s+$", "")
        return F.when(trimmed.rlike(DECIMAL_TEXT), trimmed.cast("double")), T.DoubleType()
    return c, dtype


def _bound_literal(value, dtype: T.DataType) -> Column:
    if isinstance(value, bool):
        return F.lit(value)
    if isinstance(value, (dt.date, dt.datetime)):
        # Through ISO text, so the wall-clock value does not depend on any time zone.
        text = value.isoformat(sep=" ") if isinstance(value, dt.datetime) else value.isoformat()
        return F.lit(text).cast(dtype)
    if isinstance(value, str) and isinstance(dtype, T.NumericType):
        float(value)  # text that is no number raises here, before any data is read
    if isinstance(value, (int, float)) and isinstance(dtype, (T.IntegralType, T.DecimalType)):
        return F.lit(value)  # compared in the wider of both types, so fractions and large bounds hold
    return F.lit(value).cast(dtype)


def range_predicate(value: Column, dtype: T.DataType, check: Check) -> Column:
    """``value`` within the check's bounds; NaN is never within."""
    conds = []
    if check.min is not None:
        lo = _bound_literal(check.min, dtype)
        conds.append(value > lo if check.strict_min else value >= lo)
    if check.max is not None:
        hi = _bound_literal(check.max, dtype)
        conds.append(value < hi if check.strict_max else value <= hi)
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        conds.append(~F.isnan(value))
    out = conds[0]
    for c in conds[1:]:
        out = out & c
    return out


def scope_of(check: Check) -> Column:
    if check.row_condition:
        return F.coalesce(F.expr(check.row_condition), F.lit(False))
    return F.lit(True)


def _missing_by_policy(columns: Sequence[str], policy: str) -> Column:
    if not columns or policy == "never":
        return F.lit(False)
    nulls = [qcol(c).isNull() for c in columns]
    out = nulls[0]
    for n in nulls[1:]:
        out = (out & n) if policy == "all" else (out | n)
    return out


@dataclass(frozen=True)
class RowPredicates:
    scope: Column
    missing: Column
    unexpected: Column  # in scope, not missing, and not passing


def row_predicates(df: DataFrame, check: Check) -> RowPredicates:
    """Scope, missing and unexpected flags of a row check (not ``unique``)."""
    scope = scope_of(check)
    t = check.check_type
    if t == "not_null":
        c = qcol(check.column)
        field_type(df, check.column)
        missing = F.lit(False)
        passes = c.isNotNull()
    elif t == "between":
        value, dtype = _numeric_view(df, check.column)
        missing = qcol(check.column).isNull()
        passes = range_predicate(value, dtype, check)
    elif t == "in_set":
        dtype = field_type(df, check.column)
        c = qcol(check.column)
        missing = c.isNull()
        textual = check.values and all(isinstance(v, str) for v in check.values)
        compared = c.cast("string") if textual and not isinstance(dtype, T.StringType) else c
        passes = compared.isin([F.lit(v) for v in check.values]) if check.values else F.lit(False)
    elif t == "regex":
        field_type(df, check.column)
        c = qcol(check.column)
        missing = c.isNull()
        passes = c.cast("string").rlike(check.pattern)
    elif t == "length":
        field_type(df, check.column)
        c = qcol(check.column)
        missing = c.isNull()
        passes = range_predicate(F.char_length(c.cast("string")), T.IntegerType(), check)
    elif t == "expression":
        if not check.expression:
            raise CheckDefinitionError("expression check without an expression")
        for name in check.columns:
            field_type(df, name)
        missing = _missing_by_policy(check.columns, check.ignore_if_missing)
        passes = F.expr(check.expression)
    elif t == "custom":
        for name in check.columns:
            field_type(df, name)
        missing = _missing_by_policy(check.columns, check.ignore_if_missing)
        passes = check.predicate(*[qcol(c) for c in check.columns])
    else:
        raise CheckDefinitionError(f"{t!r} is not a row check")
    unexpected = scope & ~missing & ~F.coalesce(passes, F.lit(False))
    return RowPredicates(scope=scope, missing=missing, unexpected=unexpected)


def unique_key(check: Check) -> list[str]:
    return list(check.columns) if check.columns else [check.column]


def unique_missing(check: Check) -> Column:
    """A key is missing when all of its columns are NULL."""
    return _missing_by_policy(unique_key(check), "all")


def analyse(df: DataFrame, check: Check) -> None:
    """Raise if the check cannot be evaluated on ``df``.

    Analysis only: parse and resolve the check's expressions against the
    schema; no data is read.
    """
    t = check.check_type
    if t not in KNOWN_CHECKS:
        raise CheckDefinitionError(f"unknown check type {t!r}")
    if check.name and check.name.startswith("unreadable kwargs"):
        raise CheckDefinitionError(check.name)
    if t in SCHEMA_CHECKS:
        if t in ("column_exists", "column_type") and not check.column:
            raise CheckDefinitionError(f"{t} needs a column")
        return
    if t in ("between", "length", "row_count", "min", "max", "distinct_count", "distinct_ratio"):
        if check.min is None and check.max is None:
            raise CheckDefinitionError(f"{t} needs at least one bound")
    if t == "regex" and not check.pattern:
        raise CheckDefinitionError("regex check without a pattern")
    if t == "regex":
        try:
            df.sparkSession._jvm.java.util.regex.Pattern.compile(check.pattern)
        except Exception as exc:  # whatever the pattern is, it belongs to this check alone
            raise CheckDefinitionError(f"invalid pattern {check.pattern!r}") from exc
    if check.mostly is not None:
        float(check.mostly)
    exprs: list[Column] = [scope_of(check)]
    if t == "unique":
        for name in unique_key(check):
            field_type(df, name)
    elif t in ROW_CHECKS:
        p = row_predicates(df, check)
        exprs += [p.missing, p.unexpected]
        if t == "expression":
            kind = df.select(F.expr(check.expression).alias("e")).schema["e"].dataType
            if not isinstance(kind, T.BooleanType):
                raise CheckDefinitionError(f"expression is {kind.simpleString()}, not boolean")
    elif t in ("min", "max", "distinct_count", "distinct_ratio"):
        field_type(df, check.column)
    df.select(*exprs).schema  # resolves every expression, raising on errors


def with_parameters(check: Check, **values) -> Check:
    """Fill bounds given as ``{"$PARAMETER": name}`` placeholders with run-time values."""
    def fill(bound):
        if isinstance(bound, dict) and "$PARAMETER" in bound:
            name = bound["$PARAMETER"]
            if name not in values:
                raise CheckDefinitionError(f"no value for parameter {name!r}")
            return values[name]
        return bound

    return replace(check, min=fill(check.min), max=fill(check.max))
