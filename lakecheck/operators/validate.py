"""Evaluate a suite of checks against one table as a handful of Spark jobs.

A suite compiles into at most four kinds of branch, joined by ``unionByName``:

* schema checks (column exists, type, column set): literals, no scan;
* counters (row counts, not-null, ranges, sets, patterns, lengths,
  expressions, custom checks, min and max): **one** aggregate over one scan;
* distinct counts and ratios: one aggregate over only those columns, kept apart
  so that Spark's distinct rewrite does not multiply the counter rows;
* uniqueness: one ``groupBy`` per key, whose partial aggregation combines hot
  keys before the shuffle.

Checks that cannot be evaluated (unknown type, expression that does not parse
or is not Boolean, missing column) become result rows with ``success`` false,
NULL counts and an ``error`` text; the other checks still run.

The result is lazy, one row per check (:data:`RESULT_SCHEMA`).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import (
    AnalysisException,
    ArithmeticException,
    ArrayIndexOutOfBoundsException,
    DateTimeException,
    IllegalArgumentException,
    NumberFormatException,
    PythonException,
    SparkRuntimeException,
)
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakecheck.functions.literal import literal_rows
from lakecheck.operators.checks import (
    SCHEMA_CHECKS,
    Check,
    _numeric_view,
    analyse,
    field_type,
    qcol,
    range_predicate,
    row_predicates,
    scope_of,
    unique_key,
    unique_missing,
)

RESULT_SCHEMA = (
    "check_no int, check_type string, column_name string, success boolean, "
    "element_count bigint, missing_count bigint, unexpected_count bigint, "
    "unexpected_percent double, observed_value double, observed_text string, error string"
)
RESULT_COLUMNS = [f.split()[0] for f in RESULT_SCHEMA.split(", ")]

# Errors that the data or a check's own expression cause; a lost executor is none of them.
DATA_ERRORS = (AnalysisException, ArithmeticException, ArrayIndexOutOfBoundsException, DateTimeException,
               IllegalArgumentException, NumberFormatException, PythonException, SparkRuntimeException)


def number_checks(checks: Sequence[Check]) -> list[Check]:
    """Give every check a number: its own, or its 1-based position."""
    return [c if c.check_no is not None else c.numbered(i) for i, c in enumerate(checks, start=1)]


def _result_struct(check: Check, success, element, missing, unexpected, percent,
                   observed_value=None, observed_text=None, error=None) -> Column:
    def lit_or(value, dtype):
        if isinstance(value, Column):
            return value.cast(dtype)
        return F.lit(value).cast(dtype)

    return F.struct(
        F.lit(check.check_no).cast("int").alias("check_no"),
        F.lit(check.check_type).alias("check_type"),
        F.lit(check.display_column()).cast("string").alias("column_name"),
        lit_or(success, "boolean").alias("success"),
        lit_or(element, "bigint").alias("element_count"),
        lit_or(missing, "bigint").alias("missing_count"),
        lit_or(unexpected, "bigint").alias("unexpected_count"),
        lit_or(percent, "double").alias("unexpected_percent"),
        lit_or(observed_value, "double").alias("observed_value"),
        lit_or(observed_text, "string").alias("observed_text"),
        lit_or(error, "string").alias("error"),
    )


def row_outcome(check: Check, element: Column, missing: Column, unexpected: Column):
    """Success and unexpected percent from the three counts of a row check."""
    evaluated = element - missing
    percent = F.when(evaluated > 0, F.lit(100.0) * unexpected / evaluated)
    if check.mostly is None:
        success = unexpected == 0
    else:
        success = (evaluated == 0) | (
            (evaluated - unexpected).cast("double") / evaluated >= F.lit(float(check.mostly))
        )
    return success, percent


def _observed(value: Column, dtype: T.DataType) -> tuple[Column | None, Column | None]:
    """(observed_value, observed_text) of a statistic in the column's type."""
    if isinstance(dtype, T.NumericType):
        return value.cast("double"), value.cast("string")
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return None, F.date_format(value, "yyyy-MM-dd'T'HH:mm:ss")
    return None, value.cast("string")


def _bounded(value: Column, dtype: T.DataType, check: Check) -> Column:
    return F.coalesce(value.isNotNull() & range_predicate(value, dtype, check), F.lit(False))


def _spark_type_name(dtype: T.DataType) -> str:
    return type(dtype).__name__


def _schema_rows(df: DataFrame, checks: list[Check]) -> list[Column]:
    structs = []
    fields = {f.name: f.dataType for f in df.schema.fields}
    for c in checks:
        if c.check_type == "column_exists":
            ok = c.column in fields
            structs.append(_result_struct(c, ok, None, None, None, None, observed_text=str(ok).lower()))
        elif c.check_type == "column_type":
            observed = _spark_type_name(fields[c.column]) if c.column in fields else None
            ok = observed is not None and observed == c.type_name
            structs.append(_result_struct(c, ok, None, None, None, None, observed_text=observed))
        elif c.check_type == "column_set":
            wanted = set(c.columns)
            present = set(fields)
            missing = sorted(wanted - present)
            extra = sorted(present - wanted)
            ok = not missing and (not extra or not c.exact)
            text = f"missing={missing}; extra={extra}"
            structs.append(_result_struct(c, ok, None, None, None, None, observed_text=text))
    return structs


def _error_struct(check: Check, message: str) -> Column:
    return _result_struct(check, False, None, None, None, None, error=message)


def _literal_frame(df: DataFrame, structs: list[Column]) -> DataFrame:
    """Rows given as literal structs, with no scan of ``df``'s data."""
    one = df.sparkSession.range(1)
    return one.select(F.inline(F.array(*structs))).select(*RESULT_COLUMNS)


def _counter_branch(df: DataFrame, checks: list[Check]) -> DataFrame | None:
    aggs: list[Column] = []
    builders = []
    for i, c in enumerate(checks):
        p = f"c{i}_"
        t = c.check_type
        if t == "row_count":
            aggs.append(F.count_if(scope_of(c)).alias(p + "n"))

            def build(c=c, p=p):
                n = F.col(p + "n")
                ok = _bounded(n, T.LongType(), c)
                return _result_struct(c, ok, n, F.lit(0), F.lit(0), None, observed_value=n,
                                      observed_text=n.cast("string"))
        elif t in ("min", "max"):
            dtype = field_type(df, c.column)
            value, cmp_type = _numeric_view(df, c.column) if isinstance(dtype, T.StringType) else (qcol(c.column), dtype)
            in_scope = F.when(scope_of(c), value)
            stat = F.min(in_scope) if t == "min" else F.max(in_scope)
            aggs += [stat.alias(p + "v"), F.count_if(scope_of(c)).alias(p + "n"),
                     F.count_if(scope_of(c) & qcol(c.column).isNull()).alias(p + "m")]

            def build(c=c, p=p, cmp_type=cmp_type):
                v = F.col(p + "v")
                ok = _bounded(v, cmp_type, c)
                ov, ot = _observed(v, cmp_type)
                return _result_struct(c, ok, F.col(p + "n"), F.col(p + "m"), None, None,
                                      observed_value=ov, observed_text=ot)
        else:
            rp = row_predicates(df, c)
            aggs += [F.count_if(rp.scope).alias(p + "n"),
                     F.count_if(rp.scope & rp.missing).alias(p + "m"),
                     F.count_if(rp.unexpected).alias(p + "u")]

            def build(c=c, p=p):
                n, m, u = F.col(p + "n"), F.col(p + "m"), F.col(p + "u")
                ok, pct = row_outcome(c, n, m, u)
                return _result_struct(c, ok, n, m, u, pct)
        builders.append(build)
    if not aggs:
        return None
    return df.agg(*aggs).select(F.inline(F.array(*[b() for b in builders]))).select(*RESULT_COLUMNS)


def _distinct_branch(df: DataFrame, checks: list[Check]) -> DataFrame | None:
    if not checks:
        return None
    aggs = []
    for i, c in enumerate(checks):
        p = f"d{i}_"
        value = F.when(scope_of(c), qcol(c.column))
        aggs += [F.count_distinct(value).alias(p + "d"), F.count(value).alias(p + "v"),
                 F.count_if(scope_of(c)).alias(p + "n"),
                 F.count_if(scope_of(c) & qcol(c.column).isNull()).alias(p + "m")]
    structs = []
    for i, c in enumerate(checks):
        p = f"d{i}_"
        d, v = F.col(p + "d"), F.col(p + "v")
        if c.check_type == "distinct_count":
            ok = _bounded(d, T.LongType(), c)
            structs.append(_result_struct(c, ok, F.col(p + "n"), F.col(p + "m"), None, None,
                                          observed_value=d, observed_text=d.cast("string")))
        else:
            ratio = F.try_divide(d.cast("double"), v.cast("double"))
            ok = _bounded(ratio, T.DoubleType(), c)
            structs.append(_result_struct(c, ok, F.col(p + "n"), F.col(p + "m"), None, None,
                                          observed_value=ratio, observed_text=ratio.cast("string")))
    return df.agg(*aggs).select(F.inline(F.array(*structs))).select(*RESULT_COLUMNS)


def _unique_branch(df: DataFrame, check: Check) -> DataFrame:
    key = [qcol(k) for k in unique_key(check)]
    missing = unique_missing(check)
    groups = (
        df.where(scope_of(check))
        .groupBy(*key)
        .agg(F.count(F.lit(1)).alias("__n"))
        .withColumn("__missing", missing)
    )
    totals = groups.agg(
        F.coalesce(F.sum("__n"), F.lit(0)).alias("n"),
        F.coalesce(F.sum(F.when(F.col("__missing"), F.col("__n"))), F.lit(0)).alias("m"),
        F.coalesce(F.sum(F.when(~F.col("__missing") & (F.col("__n") > 1), F.col("__n"))), F.lit(0)).alias("u"),
    )
    n, m, u = F.col("n"), F.col("m"), F.col("u")
    ok, pct = row_outcome(check, n, m, u)
    return totals.select(F.inline(F.array(_result_struct(check, ok, n, m, u, pct)))).select(*RESULT_COLUMNS)


def validate(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Evaluate ``checks`` on ``df``; one result row per check, ordered by number."""
    numbered = number_checks(checks)
    schema_checks, counters, distincts, uniques, errors = [], [], [], [], []
    for c in numbered:
        try:
            analyse(df, c)
        except Exception as exc:  # any parse or analysis failure becomes a result row
            errors.append(_error_struct(c, f"{type(exc).__name__}: {exc}"))
            continue
        if c.check_type in SCHEMA_CHECKS:
            schema_checks.append(c)
        elif c.check_type in ("distinct_count", "distinct_ratio"):
            distincts.append(c)
        elif c.check_type == "unique":
            uniques.append(c)
        else:
            counters.append(c)
    frames = []
    literal_structs = _schema_rows(df, schema_checks) + errors
    if literal_structs:
        frames.append(_literal_frame(df, literal_structs))
    for branch in (_counter_branch(df, counters), _distinct_branch(df, distincts)):
        if branch is not None:
            frames.append(branch)
    frames += [_unique_branch(df, c) for c in uniques]
    if not frames:
        return literal_rows(df.sparkSession, [], RESULT_SCHEMA)
    result = frames[0]
    for f in frames[1:]:
        result = result.unionByName(f)
    # One small row per check: gather them in one partition and sort there,
    # without the sampling job and exchange of a global sort.
    return result.coalesce(1).sortWithinPartitions("check_no")


def observe_checks(df: DataFrame, checks: Sequence[Check]) -> tuple[DataFrame, Callable[[], DataFrame]]:
    """Measure row checks while something else reads ``df``.

    Returns the frame to read or write in place of ``df``, and a function that gives the
    results, as :func:`validate` does, once one action on that frame has ended.
    """
    sound, broken, metrics = [], [], [F.count(F.lit(1)).alias("rows")]
    for c in number_checks(checks):
        try:
            if not c.is_row_check or c.check_type == "unique":
                raise ValueError(f"{c.check_type} cannot be measured while rows are read")
            analyse(df, c)
        except Exception as exc:  # as in validate, a broken check becomes a result row
            broken.append(_error_struct(c, f"{type(exc).__name__}: {exc}"))
            continue
        p = row_predicates(df, c)
        flags = {"n": p.scope, "m": p.scope & p.missing, "u": p.unexpected}
        metrics += [F.count_if(flag).alias(f"{k}{c.check_no}") for k, flag in flags.items()]
        sound.append(c)
    observation = Observation()

    def results() -> DataFrame:
        counts = observation.get
        structs = list(broken)
        for c in sound:
            n, m, u = (F.lit(counts[f"{k}{c.check_no}"]) for k in "nmu")
            success, percent = row_outcome(c, n, m, u)
            structs.append(_result_struct(c, success, n, m, u, percent))
        return _literal_frame(df, structs) if structs else literal_rows(df.sparkSession, [], RESULT_SCHEMA)

    return df.observe(observation, *metrics), results


def evaluate(df: DataFrame, checks: Sequence[Check]) -> list[tuple]:
    """Run a suite now and return its result rows, surviving checks that fail on the data.

    A value that a check's expression cannot handle fails the fused job.  The
    suite is then halved until the failing checks stand alone; they are
    reported with their error and the others with their results.  Other
    failures, such as lost executors, are raised.
    """
    numbered = number_checks(checks)
    try:
        return [tuple(r) for r in validate(df, numbered).collect()]
    except DATA_ERRORS as exc:
        if len(numbered) == 1:
            c = numbered[0]
            return [(c.check_no, c.check_type, c.display_column(), False, *[None] * 6, f"{type(exc).__name__}: {exc}")]
        half = len(numbered) // 2
        return evaluate(df, numbered[:half]) + evaluate(df, numbered[half:])


def validate_catching_errors(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """:func:`evaluate` as a table of results."""
    return literal_rows(df.sparkSession, evaluate(df, checks), RESULT_SCHEMA)


def validation_verdict(results: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Reduce results to one pass/fail flag (per group of ``by`` columns)."""
    grouped = results.groupBy(*by) if by else results.groupBy()
    return grouped.agg(
        F.count(F.lit(1)).alias("checks"),
        F.count_if(~F.col("success")).alias("failed"),
        F.coalesce(F.bool_and("success"), F.lit(True)).alias("success"),
    )


def validate_by_group(df: DataFrame, checks: Sequence[Check], by: Sequence[str]) -> DataFrame:
    """Evaluate row checks separately for every group of ``by`` in one aggregate.

    Used to validate many deliveries (runs) at once: one scan, one shuffle of
    partial counts per group, one result row per (group, check).  Only row
    checks other than ``unique``, and row counts, are supported.
    """
    numbered = number_checks(checks)
    aggs: list[Column] = [F.count(F.lit(1)).alias("__rows")]
    builders = []
    for i, c in enumerate(numbered):
        p = f"c{i}_"
        if c.check_type == "row_count":
            aggs.append(F.count_if(scope_of(c)).alias(p + "n"))

            def build(c=c, p=p):
                n = F.col(p + "n")
                return _result_struct(c, _bounded(n, T.LongType(), c), n, F.lit(0), F.lit(0), None,
                                      observed_value=n, observed_text=n.cast("string"))
        elif c.check_type in ("unique",) or not c.is_row_check:
            raise ValueError(f"{c.check_type} cannot be evaluated per group")
        else:
            rp = row_predicates(df, c)
            aggs += [F.count_if(rp.scope).alias(p + "n"), F.count_if(rp.scope & rp.missing).alias(p + "m"),
                     F.count_if(rp.unexpected).alias(p + "u")]

            def build(c=c, p=p):
                n, m, u = F.col(p + "n"), F.col(p + "m"), F.col(p + "u")
                ok, pct = row_outcome(c, n, m, u)
                return _result_struct(c, ok, n, m, u, pct)
        builders.append(build)
    grouped = df.groupBy(*by).agg(*aggs)
    return grouped.select(*by, "__rows", F.inline(F.array(*[b() for b in builders])))
