"""What failed a check: offending rows, ordered samples and offending value counts.

Everything stays distributed: offending rows are a filter (a semi-join for
uniqueness), samples are a top-k, value counts are a grouped aggregate whose
first ``n`` groups are taken with a top-k; nothing is collected unbounded.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakecheck.operators.checks import Check, analyse, qcol, row_predicates, scope_of, unique_key, unique_missing
from lakecheck.operators.validate import number_checks, validate

EMPTY_LABEL = "EMPTY"
NULL_LABEL = "null"


def unexpected_rows(df: DataFrame, check: Check) -> DataFrame:
    """Every offending row, complete and once per occurrence."""
    if check.check_type == "unique":
        key = unique_key(check)
        scoped = df.where(scope_of(check) & ~unique_missing(check))
        named = [qcol(k).alias(f"__key{i}") for i, k in enumerate(key)]
        repeated = scoped.groupBy(*named).agg(F.count(F.lit(1)).alias("__n")).where("__n > 1")
        same = [qcol(k).eqNullSafe(F.col(f"__key{i}")) for i, k in enumerate(key)]
        return scoped.join(repeated, same, "left_semi")
    return df.where(row_predicates(df, check).unexpected)


def unexpected_sample(df: DataFrame, check: Check, columns: Sequence[str], n: int = 5) -> DataFrame:
    """The first ``n`` offenders ordered by ``columns``, numbered ``rank`` from 1."""
    order = [qcol(c).asc_nulls_first() for c in columns]
    top = unexpected_rows(df, check).select(*[qcol(c) for c in columns]).orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), *columns)


def value_label(value: Column) -> Column:
    """How an offending value is shown: ``EMPTY`` for the empty string, ``null`` for NULL."""
    text = value.cast("string")
    return F.when(value.isNull(), F.lit(NULL_LABEL)).when(text == "", F.lit(EMPTY_LABEL)).otherwise(text)


def offending_value(check: Check) -> Column:
    """The value a check judges: its column, or the listed columns as JSON."""
    if check.column and not check.columns:
        return qcol(check.column)
    return F.to_json(F.struct(*[qcol(c) for c in check.columns]))


def unexpected_value_counts(df: DataFrame, check: Check, n: int = 5) -> DataFrame:
    """The ``n`` most frequent offending values with their counts.

    Ordered by count descending, then shown value ascending; ``is_sample`` is
    true when the listed counts do not cover every offending row.
    """
    offenders = unexpected_rows(df, check)
    counts = (offenders.groupBy(offending_value(check).alias("__value")).agg(F.count(F.lit(1)).alias("count"))
              .select(value_label(F.col("__value")).alias("value"), "count"))
    order = [F.desc("count"), F.asc("value")]
    top = counts.orderBy(*order).limit(n)
    total = offenders.agg(F.count(F.lit(1))).scalar()
    ranked = top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "value", "count")
    covered = F.sum("count").over(Window.partitionBy())
    return ranked.select("rank", "value", "count", (covered < total).alias("is_sample"))


DETAIL_LEVELS = ("BOOLEAN_ONLY", "BASIC", "SUMMARY", "COMPLETE")


def _sort_keys(value: Column, dtype: T.DataType) -> tuple[Column, Column]:
    """(numeric key, text key) ordering offending values in their own type."""
    if isinstance(dtype, T.NumericType):
        return value.cast("double"), F.lit(None).cast("string")
    return F.lit(None).cast("double"), value.cast("string")


def offending_values(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Every offending value of the given row checks, from one scan.

    Rows: ``check_no``, ``shown`` (the value as displayed), ``num_key`` and
    ``text_key`` (its order).  Uniqueness checks are not included (their
    offenders depend on other rows).
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    entries = []
    for c in checks:
        value = offending_value(c)
        dtype = types.get(c.column, T.StringType()) if c.column and not c.columns else T.StringType()
        num_key, text_key = _sort_keys(value, dtype)
        entries.append(F.when(row_predicates(df, c).unexpected, F.struct(
            F.lit(c.check_no).alias("check_no"), value_label(value).alias("shown"),
            num_key.alias("num_key"), text_key.alias("text_key"))))
    kept = F.filter(F.array(*entries), lambda x: x.isNotNull())
    return df.select(F.explode(kept).alias("o")).select("o.*")


def _top_per_check(rows: DataFrame, order: list[Column], n: int) -> DataFrame:
    """The first ``n`` rows of each check in ``order``.

    A ``row_number() <= n`` filter lets Spark keep only ``n`` rows per check
    in every task before the shuffle, so one check with very many offenders
    does not gather them in one task.
    """
    w = Window.partitionBy("check_no").orderBy(*order)
    return rows.withColumn("__rank", F.row_number().over(w)).where(F.col("__rank") <= n)


def validate_with_detail(df: DataFrame, checks: Sequence[Check], level: str = "SUMMARY",
                         sample_size: int = 5) -> tuple[DataFrame, dict[int, DataFrame]]:
    """Results at a chosen detail level, plus every offending row at ``COMPLETE``.

    ``BOOLEAN_ONLY`` keeps the flag; ``BASIC`` adds counts and a sample of
    offending values (the first ``sample_size`` in value order); ``SUMMARY``
    adds the most frequent offending values with their counts; ``COMPLETE``
    also returns, per row check, all offending rows as their own DataFrame
    (never collected).  Samples and value counts of all row checks come from
    one scan.
    """
    if level not in DETAIL_LEVELS:
        raise ValueError(f"unknown detail level {level!r}; use one of {DETAIL_LEVELS}")
    numbered = number_checks(checks)
    results = validate(df, numbered)
    base = ["check_no", "check_type", "column_name", "success"]
    if level == "BOOLEAN_ONLY":
        return results.select(*base), {}
    usable = []
    for c in numbered:
        if c.is_row_check:
            try:
                analyse(df, c)
                usable.append(c)
            except Exception:  # a broken check has no offenders to show; its result row says why
                continue
    plain = [c for c in usable if c.check_type != "unique"]
    parts = [offending_values(df, plain)] if plain else []
    for c in usable:
        if c.check_type == "unique":
            value = offending_value(c)
            num_key, text_key = _sort_keys(value, T.StringType())
            parts.append(unexpected_rows(df, c).select(
                F.lit(c.check_no).alias("check_no"), value_label(value).alias("shown"),
                num_key.alias("num_key"), text_key.alias("text_key")))
    out = results.select(*base, "element_count", "missing_count", "unexpected_count", "unexpected_percent",
                         "observed_value", "observed_text", "error")
    if parts:
        offenders = parts[0]
        for p in parts[1:]:
            offenders = offenders.unionByName(p)
        order = [F.col("num_key").asc_nulls_first(), F.col("text_key").asc_nulls_first()]
        sample = _top_per_check(offenders, order, sample_size).groupBy("check_no").agg(
            F.transform(F.array_sort(F.collect_list(F.struct("__rank", "shown"))), lambda x: x["shown"])
            .alias("partial_unexpected_list"))
        out = out.join(sample, "check_no", "left")
        if level in ("SUMMARY", "COMPLETE"):
            counted = offenders.groupBy("check_no", "shown", "num_key", "text_key").agg(
                F.count(F.lit(1)).alias("count"))
            top = _top_per_check(counted, [F.desc("count"), F.asc("shown")], sample_size)
            listed = top.groupBy("check_no").agg(
                F.transform(F.array_sort(F.collect_list(F.struct("__rank", "shown", "count"))),
                            lambda x: F.struct(x["shown"].alias("value"), x["count"].alias("count")))
                .alias("partial_unexpected_counts"))
            out = out.join(listed, "check_no", "left")
    complete = {c.check_no: unexpected_rows(df, c) for c in usable} if level == "COMPLETE" else {}
    return out.coalesce(1).sortWithinPartitions("check_no"), complete


def offending_row_counts(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Per row check, the number of rows its offending-row table holds, from one scan.

    (Uniqueness checks are counted through their own semi-join.)
    """
    numbered = [c for c in number_checks(checks) if c.is_row_check]
    plain = [c for c in numbered if c.check_type != "unique"]
    frames = []
    if plain:
        frames.append(offending_values(df, plain).groupBy("check_no").agg(
            F.count(F.lit(1)).alias("unexpected_rows_returned")))
    for c in numbered:
        if c.check_type == "unique":
            frames.append(unexpected_rows(df, c).agg(F.count(F.lit(1)).alias("unexpected_rows_returned"))
                          .select(F.lit(c.check_no).alias("check_no"), "unexpected_rows_returned"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
