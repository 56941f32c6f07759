"""Profile tables and derive checks from what the data shows.

Each profile is one fused aggregate over one scan (all columns at once),
unpivoted into one row per column with ``inline``.  Exact distinct counts run
in their own aggregate; value sets are collected only for columns whose
distinct count is already known to be under the limit, so no unbounded set
is ever gathered into one row.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakecheck.functions.literal import literal_rows
from lakecheck.operators.checks import qcol
from lakecheck.operators.keys import distinct_values
from lakecheck.operators.quantiles import exact_quantiles

# Candidate text patterns, in order of preference on ties: name and pattern.
# A value matches when the pattern occurs anywhere in it.
CANDIDATE_PATTERNS = [
    ("signed_integer", r"-?\d+"),
    ("decimal", r"-?\d+\.\d+"),
    ("digits_only", r"^\d+$"),
    ("text", r"[A-Za-z]+"),
    ("ipv4", r"(\d{1,3}\.){3}\d{1,3}"),
    ("uuid", r"[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}"),
    ("html_tag", r"</?[A-Za-z][^>]*>"),
    ("url", r"https?://\S+"),
    ("leading_space", r"^\s"),
    ("trailing_space", r"\s$"),
]

# Cardinality classes: name and the largest distinct count in the class.
CARDINALITY_CLASSES = [("none", 0), ("one", 1), ("two", 2), ("very_few", 10), ("few", 100), ("some", 1000)]


def columns_of_type(df: DataFrame, kinds: tuple[type, ...]) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, kinds)]


def string_columns(df: DataFrame) -> list[str]:
    return columns_of_type(df, (T.StringType,))


def timestamp_columns(df: DataFrame) -> list[str]:
    return columns_of_type(df, (T.TimestampType, T.TimestampNTZType))


def select_columns(columns: Sequence[str], include: Sequence[str] | None = None,
                   exclude: Sequence[str] = (), include_suffixes: Sequence[str] = (),
                   exclude_suffixes: Sequence[str] = ()) -> list[str]:
    """Columns chosen by name or suffix, in table order (for profiling a subset)."""
    chosen = []
    for c in columns:
        wanted = (include is None and not include_suffixes) or (include is not None and c in include) or \
            any(c.endswith(s) for s in include_suffixes)
        unwanted = c in exclude or any(c.endswith(s) for s in exclude_suffixes)
        if wanted and not unwanted:
            chosen.append(c)
    return chosen


def _unpivot(agg_row: DataFrame, structs: list[Column]) -> DataFrame:
    return agg_row.select(F.inline(F.array(*structs)))


def profile_nulls(df: DataFrame) -> DataFrame:
    """Per column: row count, NULL count and whether a not-null check fits."""
    aggs = [F.count(F.lit(1)).alias("__n")] + [
        F.count_if(qcol(c).isNull()).alias(f"__z{i}") for i, c in enumerate(df.columns)]
    structs = [F.struct(F.lit(c).alias("column_name"), F.col("__n").alias("row_count"),
                        F.col(f"__z{i}").alias("null_count"), (F.col(f"__z{i}") == 0).alias("suggest_not_null"))
               for i, c in enumerate(df.columns)]
    return _unpivot(df.agg(*aggs), structs)


def profile_lengths(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Per text column: shortest and longest value in characters; NULLs ignored."""
    cols = list(columns) if columns is not None else string_columns(df)
    aggs = []
    for i, c in enumerate(cols):
        n = F.char_length(qcol(c))
        aggs += [F.min(n).alias(f"__lo{i}"), F.max(n).alias(f"__hi{i}")]
    structs = [F.struct(F.lit(c).alias("column_name"), F.col(f"__lo{i}").cast("int").alias("min_length"),
                        F.col(f"__hi{i}").cast("int").alias("max_length")) for i, c in enumerate(cols)]
    return _unpivot(df.agg(*aggs), structs)


def profile_patterns(df: DataFrame, columns: Sequence[str] | None = None,
                     candidates: Sequence[tuple[str, str]] = CANDIDATE_PATTERNS) -> DataFrame:
    """Per text column: the best-matching candidate pattern and its match ratio.

    Ties go to the earlier candidate; no pattern is named when every ratio is
    0.  ``suggest`` marks a ratio of 1, where a pattern check would pass.
    """
    cols = list(columns) if columns is not None else string_columns(df)
    aggs = []
    for i, c in enumerate(cols):
        aggs.append(F.count(qcol(c)).alias(f"__n{i}"))
        for j, (_, pattern) in enumerate(candidates):
            aggs.append(F.count_if(qcol(c).rlike(pattern)).alias(f"__m{i}_{j}"))
    structs = []
    for i, c in enumerate(cols):
        n = F.col(f"__n{i}")
        scored = F.array(*[
            F.struct(F.try_divide(F.col(f"__m{i}_{j}").cast("double"), n.cast("double")).alias("ratio"),
                     F.lit(-j).alias("order"), F.lit(name).alias("name"))
            for j, (name, _) in enumerate(candidates)])
        best = F.array_max(scored)
        ratio = best.getField("ratio")
        structs.append(F.struct(
            F.lit(c).alias("column_name"),
            F.when(ratio > 0, best.getField("name")).alias("best_pattern"),
            ratio.alias("ratio"),
            F.coalesce(ratio == 1.0, F.lit(False)).alias("suggest")))
    return _unpivot(df.agg(*aggs), structs)


def cardinality_class(distinct: Column) -> Column:
    out = F.when(distinct <= CARDINALITY_CLASSES[0][1], CARDINALITY_CLASSES[0][0])
    for name, top in CARDINALITY_CLASSES[1:]:
        out = out.when(distinct <= top, name)
    return out.otherwise("many")


def profile_cardinality(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Per column: exact distinct non-NULL values, their ratio to non-NULL rows, and class."""
    counted = distinct_values(df, list(columns) if columns is not None else df.columns)
    present = F.col("row_count") - F.col("null_count")
    return counted.select("column_name", "distinct_count", F.try_divide("distinct_count", present).alias("distinct_ratio"),
                          cardinality_class(F.col("distinct_count")).alias("class"))


def distinct_counts(df: DataFrame, columns: Sequence[str]) -> dict[str, int]:
    """Exact distinct non-NULL counts (one small row per column to the driver)."""
    if not columns:
        return {}
    return {r["column_name"]: r["distinct_count"] for r in distinct_values(df, columns).collect()}


def value_text(c: Column, dtype: T.DataType) -> Column:
    """A value in its plain text form (dates as yyyy-MM-dd)."""
    return c.cast("string")


def _sketch_rows(df: DataFrame, columns: Sequence[str], rsd: float) -> dict[str, tuple[int, int]]:
    """Per column (non-NULL count, HyperLogLog++ distinct estimate), one pass.

    Values are unpivoted to (column, 64-bit hash) rows so that each column gets
    one sketch per task; one wide aggregate of many sketches is far slower.
    """
    hashed = [F.struct(F.lit(c).alias("column_name"), F.xxhash64(qcol(c)).alias("h"),
                       qcol(c).isNotNull().alias("present")) for c in columns]
    rows = (df.select(F.inline(F.array(*hashed))).where("present")
            .groupBy("column_name").agg(F.count(F.lit(1)).alias("non_null"),
                                        F.approx_count_distinct("h", rsd).alias("approx")).collect())
    found = {r["column_name"]: (r["non_null"], r["approx"]) for r in rows}
    return {c: found.get(c, (0, 0)) for c in columns}


def screen_distinct(df: DataFrame, columns: Sequence[str], rsd: float = 0.01) -> dict[str, int]:
    """HyperLogLog++ estimates of distinct non-NULL values, one sketch per column, one pass."""
    if not columns:
        return {}
    return {c: approx for c, (_, approx) in _sketch_rows(df, columns, rsd).items()}


def profile_value_sets(df: DataFrame, limit: int = 10, columns: Sequence[str] | None = None) -> DataFrame:
    """Per column with at most ``limit`` distinct non-NULL values: the sorted value set as text.

    Exact distinct counts decide which columns have a value set; only those columns are then
    read again for their values.
    """
    counts = distinct_counts(df, list(columns) if columns is not None else df.columns)
    few = [c for c, n in counts.items() if 0 < n <= limit]
    if not few:
        return literal_rows(df.sparkSession, [], "column_name string, value_set array<string>")
    types = {f.name: f.dataType for f in df.schema.fields}
    pairs = [F.struct(F.lit(c).alias("column_name"), value_text(qcol(c), types[c]).alias("value")) for c in few]
    return df.select(F.inline(F.array(*pairs))).groupBy("column_name").agg(F.array_sort(F.collect_set("value")).alias("value_set"))


def profile_temporal(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Per timestamp column: earliest and latest value and the non-NULL count."""
    cols = list(columns) if columns is not None else timestamp_columns(df)
    aggs = []
    for i, c in enumerate(cols):
        aggs += [F.min(qcol(c)).alias(f"__lo{i}"), F.max(qcol(c)).alias(f"__hi{i}"), F.count(qcol(c)).alias(f"__n{i}")]
    structs = [F.struct(F.lit(c).alias("column_name"), F.col(f"__lo{i}").cast("timestamp_ntz").alias("min_value"),
                        F.col(f"__hi{i}").cast("timestamp_ntz").alias("max_value"),
                        F.col(f"__n{i}").alias("non_null")) for i, c in enumerate(cols)]
    return _unpivot(df.agg(*aggs), structs)


QUARTILES = (0.25, 0.5, 0.75)


def profile_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per numeric column: non-NULL count, bounds, mean and exact quartiles."""
    stats = exact_quantiles(df, columns, QUARTILES)
    rows = [(c, s["n"], s["min"], s["max"], s["mean"], *s["quantiles"]) for c, s in stats.items()]
    return literal_rows(
        df.sparkSession, rows, "column_name string, non_null bigint, min_value double, max_value double, mean double, "
              "q1 double, median double, q3 double")


def profile_robust_ranges(df: DataFrame, columns: Sequence[str], fence: float = 1.5) -> DataFrame:
    """Trustworthy ranges from untrusted values: interquartile fences clipped to the data.

    ``lower = max(min, q1 - fence*iqr)``, ``upper = min(max, q3 + fence*iqr)``;
    ``outliers`` counts values outside [lower, upper] (one more scan).
    """
    stats = exact_quantiles(df, columns, (0.25, 0.75))
    rows = []
    for c, s in stats.items():
        q1, q3 = s["quantiles"]
        if q1 is None:
            rows.append((c, None, None, None, None))
            continue
        iqr = q3 - q1
        rows.append((c, q1, q3, max(s["min"], q1 - fence * iqr), min(s["max"], q3 + fence * iqr)))
    fences = literal_rows(df.sparkSession, rows, "column_name string, q1 double, q3 double, lower double, upper double")
    aggs = []
    for i, (c, _, _, lo, hi) in enumerate(rows):
        v = qcol(c).cast("double")
        outside = v.isNotNull() & ((v < F.lit(lo)) | (v > F.lit(hi))) if lo is not None else F.lit(False)
        aggs.append(F.count_if(outside).alias(f"__o{i}"))
    counts = df.agg(*aggs)
    structs = [F.struct(F.lit(c).alias("column_name"), F.col(f"__o{i}").cast("bigint").alias("outliers"))
               for i, (c, *_rest) in enumerate(rows)]
    return fences.join(F.broadcast(_unpivot(counts, structs)), "column_name").select(
        "column_name", "q1", "q3", "lower", "upper", "outliers")


def approx_distinct_screen(df: DataFrame, candidate_limit: int = 20, rsd: float = 0.01,
                           exact_below: int = 50) -> DataFrame:
    """Cheap distinct-count screen of every column.

    One pass builds a HyperLogLog++ sketch per column (relative standard error
    ``rsd``) with exact non-NULL counts.  Then the columns estimated at
    ``exact_below`` values or fewer are counted exactly (cheap: partial
    aggregation collapses them), so small counts are exact and the candidate
    flag (``approx_distinct <= candidate_limit``) is dependable.  Above that
    the sketch's error (about ``rsd``) is far inside a 5% allowance.
    """
    cols = df.columns
    sketches = _sketch_rows(df, cols, rsd)
    estimates = {c: approx for c, (_, approx) in sketches.items()}
    recount = [c for c in cols if 0 < estimates[c] <= max(exact_below, candidate_limit * (1 + 4 * rsd) + 1)]
    estimates.update(distinct_counts(df, recount))
    rows = [(c, sketches[c][0], estimates[c], estimates[c] <= candidate_limit) for c in cols]
    return literal_rows(
        df.sparkSession, rows, "column_name string, non_null bigint, approx_distinct bigint, candidate boolean")


def column_overview(df: DataFrame, table_name: str) -> DataFrame:
    """Per column: position, Spark type, row count, NULL count and exact distinct count."""
    cols = df.columns
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    positions = F.create_map(*[x for i, c in enumerate(cols) for x in (F.lit(c), F.lit(i + 1))])
    kinds = F.create_map(*[x for c in cols for x in (F.lit(c), F.lit(types[c]))])
    return distinct_values(df, cols).select(F.lit(table_name).alias("table_name"), "column_name",
                                            positions[F.col("column_name")].alias("position"),
                                            kinds[F.col("column_name")].alias("data_type"),
                                            "row_count", "null_count", "distinct_count")


# -- suite generation ---------------------------------------------------------

SUITE_SCHEMA = ("check_no int, check_type string, column_name string, kwargs string, "
                "metric string, metric_value string")


def _js(value) -> str:
    return json.dumps(value, sort_keys=True, default=str)


def _profile_row(df: DataFrame, chosen: list[str], texts: list[str], ranged: list[str],
                 candidates: Sequence[tuple[str, str]]):
    """One aggregate over one scan: row count, NULLs, bounds, lengths and pattern matches."""
    aggs = [F.count(F.lit(1)).alias("n")]
    for i, c in enumerate(chosen):
        col = qcol(c)
        aggs += [F.count_if(col.isNull()).alias(f"z_{i}"), F.count(col).alias(f"v_{i}")]
        if c in ranged:
            aggs += [F.min(col).alias(f"lo_{i}"), F.max(col).alias(f"hi_{i}")]
        if c in texts:
            aggs += [F.min(F.char_length(col)).alias(f"ln_{i}"), F.max(F.char_length(col)).alias(f"lx_{i}")]
            aggs += [F.count_if(col.rlike(p)).alias(f"m_{i}_{j}") for j, (_, p) in enumerate(candidates)]
    return df.agg(*aggs).first()


def suggest_suite(df: DataFrame, columns: Sequence[str] | None = None, cardinality_limit: int = 10,
                  exclude_checks: Sequence[str] = (), key: Sequence[str] | None = None,
                  not_null_only: bool = True, table_only: bool = False,
                  semantic_types: Mapping[str, str] | None = None, estimation: str = "exact") -> DataFrame:
    """Build a complete suite from a profile of the whole table.

    Table level: exact row count and column set (all columns).  Per chosen
    column: not-null where there are no NULLs (otherwise, for an all-NULL
    column and ``not_null_only`` false, an ``IS NULL`` expression); min, max
    and range for timestamps and numbers; length range and best pattern for
    text; value set, distinct count and distinct ratio under the cardinality
    limit.  ``key`` adds a uniqueness check on a (compound) key.  Each row
    records the metric that justified the check.

    Work: one aggregate for all counters, bounds, lengths and pattern
    matches; one for distinct counts (``estimation="exact"``) or HyperLogLog
    sketches (``"approximate"``, for very wide or large tables); and value
    sets only for the columns the counts put under the limit.
    """
    spark = df.sparkSession
    excluded = set(exclude_checks)
    chosen = list(columns) if columns is not None else df.columns
    types = {f.name: f.dataType for f in df.schema.fields}
    semantic = dict(semantic_types or {})
    rows: list[tuple] = []

    def add(check_type, column, kwargs, metric, value):
        if check_type not in excluded:
            rows.append((len(rows) + 1, check_type, column, _js(kwargs), metric, _js(value)))

    def kind(c):
        if c in semantic:
            return semantic[c]
        t = types[c]
        if isinstance(t, (T.TimestampType, T.TimestampNTZType, T.DateType)):
            return "datetime"
        if isinstance(t, T.NumericType):
            return "numeric"
        if isinstance(t, T.StringType):
            return "text"
        return "other"

    work = [] if table_only else chosen
    ranged = [c for c in work if kind(c) in ("datetime", "numeric")]
    texts = [c for c in work if kind(c) == "text"]
    prof = _profile_row(df, work, texts, ranged, CANDIDATE_PATTERNS)
    n = prof["n"]
    add("row_count", None, {"min": n, "max": n}, "table.row_count", n)
    add("column_set", None, {"columns": df.columns, "exact": True}, "table.columns", df.columns)
    if table_only:
        return literal_rows(spark, rows, SUITE_SCHEMA)

    if estimation == "approximate":
        distinct = screen_distinct(df, work)
    elif estimation == "exact":
        distinct = distinct_counts(df, work)
    else:
        raise ValueError(f"estimation is 'exact' or 'approximate', not {estimation!r}")
    small = [c for c in work if distinct[c] <= cardinality_limit]
    sets = {}
    if small:
        sets = {r["column_name"]: r["value_set"] for r in profile_value_sets(df, cardinality_limit, small).collect()}

    for i, c in enumerate(work):
        nulls, present = prof[f"z_{i}"], prof[f"v_{i}"]
        if nulls == 0:
            add("not_null", c, {}, "column_values.nonnull.unexpected_count", 0)
        elif nulls == n and n > 0 and not not_null_only:
            add("expression", None, {"columns": [c], "expression": f"`{c}` IS NULL",
                                     "ignore_if_missing": "never"}, "column_values.null.count", nulls)
        if c in ranged and prof[f"lo_{i}"] is not None:
            lo, hi = prof[f"lo_{i}"], prof[f"hi_{i}"]
            lo_v = lo.isoformat() if hasattr(lo, "isoformat") else lo
            hi_v = hi.isoformat() if hasattr(hi, "isoformat") else hi
            add("min", c, {"min": lo_v, "max": lo_v}, "column.min", lo_v)
            add("max", c, {"min": hi_v, "max": hi_v}, "column.max", hi_v)
            add("between", c, {"min": lo_v, "max": hi_v}, "column.min_max", [lo_v, hi_v])
        if c in texts and prof[f"ln_{i}"] is not None:
            lo, hi = prof[f"ln_{i}"], prof[f"lx_{i}"]
            add("length", c, {"min": lo, "max": hi}, "column_values.length.min_max", [lo, hi])
            ratios = [prof[f"m_{i}_{j}"] / present for j in range(len(CANDIDATE_PATTERNS))]
            best = max(range(len(ratios)), key=lambda j: (ratios[j], -j))
            if ratios[best] == 1.0:
                name, pattern = CANDIDATE_PATTERNS[best]
                add("regex", c, {"pattern": pattern}, f"column_values.match_regex.{name}", 1.0)
        if c in sets:
            d = distinct[c]
            add("in_set", c, {"values": sets[c]}, "column.distinct_values", sets[c])
            add("distinct_count", c, {"min": d, "max": d}, "column.distinct_values.count", d)
            if present:
                ratio = d / present
                add("distinct_ratio", c, {"min": ratio, "max": ratio}, "column.unique_proportion", ratio)
    if key:
        add("unique", ",".join(key), {"columns": list(key)}, "compound_columns.unique", None)
    return literal_rows(spark, rows, SUITE_SCHEMA)


def suite_from_overview(suite_name: str, overview_rows: Sequence, columns: Sequence[str]) -> list[dict]:
    """A basic suite from a column overview: exact shape, presence and uniqueness."""
    checks = []
    n = overview_rows[0]["row_count"] if overview_rows else 0
    checks.append(("row_count", None, {"min": n, "max": n}))
    checks.append(("column_set", None, {"columns": list(columns), "exact": True}))
    for r in overview_rows:
        if r["null_count"] == 0:
            checks.append(("not_null", r["column_name"], {}))
        if r["row_count"] > 0 and r["distinct_count"] == r["row_count"] - r["null_count"]:
            checks.append(("unique", r["column_name"], {}))
    return [{"suite_name": suite_name, "check_no": i, "check_type": t, "column_name": c,
             "kwargs": json.dumps(k, sort_keys=True)} for i, (t, c, k) in enumerate(checks, start=1)]


def profile_tables(tables: Mapping[str, DataFrame]) -> tuple[DataFrame, DataFrame]:
    """The same basic profile over several tables, with one generated suite per table.

    Returns (overview, suites): one overview row per (table, column), and the
    suite rows named ``<table>_profiled``.  Each table costs two aggregates;
    only their per-column results reach the driver.
    """
    spark = next(iter(tables.values())).sparkSession
    overviews, suites = [], []
    for name, df in tables.items():
        rows = sorted(column_overview(df, name).collect(), key=lambda r: r["position"])
        overviews += [tuple(r) for r in rows]
        suites += suite_from_overview(f"{name}_profiled", rows, df.columns)
    overview = literal_rows(
        spark, overviews, "table_name string, column_name string, position int, data_type string, row_count bigint, "
                   "null_count bigint, distinct_count bigint")
    suite = literal_rows(
        spark, [(x["suite_name"], x["check_no"], x["check_type"], x["column_name"], x["kwargs"]) for x in suites],
        "suite_name string, check_no int, check_type string, column_name string, kwargs string")
    return overview, suite


def profile_drift(before: DataFrame, after: DataFrame, factor: float = 2.0, share_change: float = 0.05) -> DataFrame:
    """The basic profile of two slices of a table side by side, one row per column.

    A column drifts when its NULL share moves by more than ``share_change`` or
    its distinct count changes by more than ``factor`` either way.  Each slice
    costs its two profile aggregates; only per-column rows are joined.
    """
    a = column_overview(before, "before").select(
        "column_name", F.col("row_count").alias("rows_before"), F.col("null_count").alias("nulls_before"),
        F.col("distinct_count").alias("distinct_before"))
    b = column_overview(after, "after").select(
        "column_name", F.col("row_count").alias("rows_after"), F.col("null_count").alias("nulls_after"),
        F.col("distinct_count").alias("distinct_after"))
    share_a = F.try_divide(F.col("nulls_before").cast("double"), F.col("rows_before").cast("double"))
    share_b = F.try_divide(F.col("nulls_after").cast("double"), F.col("rows_after").cast("double"))
    ratio = F.try_divide(F.col("distinct_after").cast("double"), F.col("distinct_before").cast("double"))
    moved = (F.abs(F.coalesce(share_b, F.lit(0.0)) - F.coalesce(share_a, F.lit(0.0))) > share_change) | \
        F.coalesce((ratio > factor) | (ratio < 1.0 / factor), F.col("distinct_before") != F.col("distinct_after"))
    return a.join(b, "column_name", "full").select(
        "column_name", "rows_before", "rows_after", share_a.alias("null_share_before"),
        share_b.alias("null_share_after"), "distinct_before", "distinct_after", moved.alias("drifted"))
