"""Compare two releases of a table key by key: what was added, removed and changed.

Repeats collapse before anything else, and only the rows of keys that differ are taken apart
into single values, so a release that changes little costs little more than one shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakecheck.operators.checks import qcol
from lakecheck.operators.keys import exact_text


def compare_releases(rows: DataFrame, key: str, in_old: Column, in_new: Column, ignore: Sequence[str] = ()) -> DataFrame:
    """One row per differing key: ``key, change, changed_columns``.

    ``in_old`` and ``in_new`` say which releases a row belongs to; a row may be in both or in
    neither.  ``change`` is ``added``, ``removed`` or ``changed``.  A column has changed if the
    key's rows hold another set of values in it, NULL being a value like others; columns in
    ``ignore`` are not compared.  Exact repeats never matter.
    """
    fields = [f for f in rows.schema.fields if f.name not in (key, *ignore)]
    sides = [F.bool_or("__old").alias("__old"), F.bool_or("__new").alias("__new")]
    flagged = rows.select("*", F.coalesce(in_old, F.lit(False)).alias("__old"), F.coalesce(in_new, F.lit(False)).alias("__new"))
    distinct = flagged.where("__old OR __new").groupBy(qcol(key), *[qcol(f.name) for f in fields]).agg(*sides)
    of_key = Window.partitionBy(qcol(key))
    differing = distinct.select(
        "*", F.bool_or("__old").over(of_key).alias("__had"), F.bool_or("__new").over(of_key).alias("__has"),
        F.bool_or(F.col("__old") != F.col("__new")).over(of_key).alias("__differs")).where("__differs")
    none = F.struct(F.lit(None).cast("string").alias("__column"), F.lit(None).cast("string").alias("__value"))
    cells = F.array(none, *[F.struct(F.lit(f.name).alias("__column"), exact_text(f).alias("__value")) for f in fields])
    both = F.col("__had") & F.col("__has")
    values = differing.select(qcol(key), "__had", "__has", "__old", "__new", F.inline(
        F.when(both, F.slice(cells, 2, len(fields))).otherwise(F.array(none))))
    changed = values.groupBy(qcol(key), "__had", "__has", "__column", "__value").agg(*sides).where("__old != __new")
    change = F.when(~F.col("__had"), "added").when(~F.col("__has"), "removed").otherwise("changed")
    return changed.groupBy(qcol(key), change.alias("change")).agg(F.sort_array(F.collect_set("__column")).alias("changed_columns"))
