"""Infer column types of all-text tables (CSV read without a schema).

One aggregate counts, per column and candidate type, the non-NULL values that
parse as that type (values are trimmed first).  A column's type is the first
candidate every value parses as; ``best_type`` is the first candidate that at
least ``share`` of the values parse as, which names the intended type of a
dirty column (a few decimal commas do not make a price column text).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakecheck.functions.literal import literal_rows
from lakecheck.operators.checks import qcol

# Candidate types, narrowest first.
CANDIDATE_TYPES = ["boolean", "int", "bigint", "double", "date", "timestamp"]


def _parses(text: Column, kind: str) -> Column:
    if kind == "boolean":
        return F.lower(text).isin("true", "false")
    if kind == "date":
        return text.rlike(r"^\d{4}-\d{2}-\d{2}$") & F.try_to_date(text, "yyyy-MM-dd").isNotNull()
    if kind == "timestamp":
        return text.rlike(r"^\d{4}-\d{2}-\d{2}[ T]\d") & F.try_to_timestamp(text).isNotNull()
    # Codes such as 12D or 00123 are text: as numbers they would lose characters.
    number = r"^[+-]?(0|[1-9]\d*)$" if kind != "double" else r"^[+-]?(0|[1-9]\d*)?(\.\d*)?([eE][+-]?\d+)?$"
    return text.rlike(number) & text.try_cast(kind).isNotNull()


def infer_types(df: DataFrame, share: float = 0.95) -> DataFrame:
    """Per column: position, strict inferred type, best type by ``share``, its share and the value count.

    One aggregate counts the parseable values; the decision per column is made
    from that single row of counts.
    """
    trimmed = df.select(*[F.regexp_replace(qcol(c).cast("string"), r"^\s+|\s+$", "").alias(f"__t{i}")
                          for i, c in enumerate(df.columns)])
    aggs = []
    for i, _ in enumerate(df.columns):
        text = F.col(f"__t{i}")
        aggs.append(F.count(text).alias(f"__n{i}"))
        aggs += [F.count_if(text.isNotNull() & _parses(text, kind)).alias(f"__ok{i}_{j}")
                 for j, kind in enumerate(CANDIDATE_TYPES)]
    counts = trimmed.agg(*aggs).first()
    rows = []
    for i, c in enumerate(df.columns):
        n = counts[f"__n{i}"]
        parsed = [counts[f"__ok{i}_{j}"] for j in range(len(CANDIDATE_TYPES))]
        strict = next((k for k, ok in zip(CANDIDATE_TYPES, parsed) if n > 0 and ok == n), "string")
        best, best_share = "string", 1.0
        for kind, ok in zip(CANDIDATE_TYPES, parsed):
            if n > 0 and ok / n >= share:
                best, best_share = kind, ok / n
                break
        rows.append((c, i + 1, strict, best, best_share, n))
    return literal_rows(
        df.sparkSession, rows, "column_name string, position int, inferred_type string, best_type string, "
              "best_type_share double, non_null bigint")


def apply_types(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Cast text columns to the given Spark types (such as the inferred ones).

    Values are trimmed first; a value that does not parse becomes NULL rather
    than failing the job, so a check on the typed table can count it.
    Columns not named in ``types`` are kept as they are.
    """
    out = []
    for c in df.columns:
        kind = types.get(c)
        if kind is None or kind == "string":
            out.append(qcol(c))
            continue
        text = F.regexp_replace(qcol(c).cast("string"), r"^\s+|\s+$", "")
        if kind == "boolean":
            value = F.when(F.lower(text) == "true", True).when(F.lower(text) == "false", False)
        elif kind == "date":
            value = F.try_to_date(text, "yyyy-MM-dd")
        elif kind == "timestamp":
            value = F.try_to_timestamp(text)
        else:
            value = text.try_cast(kind)
        out.append(value.alias(c))
    return df.select(*out)
