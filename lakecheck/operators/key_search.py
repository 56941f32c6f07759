"""Search a table for the smallest combinations of columns that identify a row.

The search goes level by level: single columns, then pairs, and so on.  Two different rows that
agree in some columns prove that no subset of those columns is a key.  One stored file usually
holds such pairs for every combination that is no key, so they are looked for there first.
What is left is tested exactly, on all rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakecheck.functions.literal import literal_rows
from lakecheck.operators.checks import qcol
from lakecheck.session import new_run_folder

KEY_SCHEMA = "key_columns array<string>, column_count int"
INEXACT = (T.DoubleType, T.FloatType, T.VariantType)
TESTS_PER_JOB = 8
PROOFS_PER_TEST = 20


def key_candidates(df: DataFrame) -> list[str]:
    """Columns that can be part of a key: no NULLs, and values that compare exactly."""
    exact = [f.name for f in df.schema.fields if isinstance(f.dataType, T.AtomicType) and not isinstance(f.dataType, INEXACT)]
    if not exact:
        return []
    row = df.select([F.count_if(qcol(c).isNull()).alias(c) for c in exact]).first()
    return [c for c, nulls in zip(exact, row) if nulls == 0]


def _agreement(columns: Sequence[str]) -> Column:
    """The columns in which a group's smallest and largest row agree."""
    same = [F.when(F.col(f"low.`{i}`") == F.col(f"high.`{i}`"), F.lit(i)) for i in range(len(columns))]
    return F.array_compact(F.array(*same))


def _failures(rows: DataFrame, columns: Sequence[str], combination: Sequence[int]) -> DataFrame:
    """Proofs that a combination is no key: none if it is one.

    Proofs that cover the most columns come first, since they rule out the most.
    """
    whole = F.struct(*[F.col(f"`{i}`") for i in combination], *[F.col(f"`{i}`") for i in range(len(columns)) if i not in combination])
    groups = rows.groupBy(*[F.col(f"`{i}`") for i in combination]).agg(F.count("*").alias("rows"), F.min(whole).alias("low"), F.max(whole).alias("high"))
    proofs = groups.where("rows > 1").select(_agreement(columns).alias("same")).distinct()
    return proofs.orderBy(F.size("same").desc()).limit(PROOFS_PER_TEST).select(F.lit(",".join(map(str, combination))).alias("tested"), "same")


def _repeated(rows: DataFrame, combination: Sequence[int]) -> DataFrame:
    """One row if some rows agree in the combination.  Only its own columns are shuffled."""
    groups = rows.groupBy(*[F.col(f"`{i}`") for i in combination]).agg(F.count("*").alias("rows"))
    return groups.where("rows > 1").limit(1).select(F.lit(",".join(map(str, combination))).alias("tested"))


def _without_proof(rows: DataFrame, columns: Sequence[str], left: list[tuple[int, ...]], proofs: set[frozenset[int]]) -> list[tuple[int, ...]]:
    """The combinations that are keys of ``rows``; ``proofs`` grows by those of the others."""
    keys = []
    while left := [c for c in left if not any(p.issuperset(c) for p in proofs)]:
        batch, left = left[:TESTS_PER_JOB], left[TESTS_PER_JOB:]
        found = reduce(DataFrame.unionByName, [_failures(rows, columns, c) for c in batch]).collect()
        proofs.update(frozenset(r.same) for r in found)
        failed = {r.tested for r in found}
        keys += [c for c in batch if ",".join(map(str, c)) not in failed]
    return keys


def _confirmed(rows: DataFrame, columns: Sequence[str], left: list[tuple[int, ...]], proofs: set[frozenset[int]]) -> list[tuple[int, ...]]:
    """The same for combinations that are probably keys: proofs are only looked for where rows repeat."""
    keys = []
    while left := [c for c in left if not any(p.issuperset(c) for p in proofs)]:
        batch, left = left[:TESTS_PER_JOB], left[TESTS_PER_JOB:]
        failed = {r.tested for r in reduce(DataFrame.unionByName, [_repeated(rows, c) for c in batch]).collect()}
        keys += [c for c in batch if ",".join(map(str, c)) not in failed]
        _without_proof(rows, columns, [c for c in batch if c not in keys], proofs)
    return keys


def smallest_keys(df: DataFrame) -> DataFrame:
    """All keys with the fewest columns, one row each; none if the table is empty or has no key.

    Rows equal in all columns count as one.  Columns with NULLs and floating-point columns are
    never part of a key.  The candidate columns of the distinct rows are stored once, so each
    test reads only those.
    """
    spark = df.sparkSession
    columns = key_candidates(df)
    keys: list[tuple[int, ...]] = []
    if columns:
        numbered = df.distinct().select([qcol(c).alias(str(i)) for i, c in enumerate(columns)])
        path = new_run_folder(spark, "key-search")
        numbered.write.parquet(path)
        rows = spark.read.schema(numbered.schema).parquet(path)
        file = F.col("_metadata.file_path")
        if some := rows.select(file).first():
            one_file = rows.where(file == some[0])
            every = tuple(range(len(columns)))
            proofs: set[frozenset[int]] = set()
            _without_proof(one_file, columns, [every], proofs)
            size = 0
            while not keys and frozenset(every) not in proofs:
                size += 1
                if size == 3:  # longer combinations are many; they are only worth a search if the table has a key at all
                    _confirmed(rows, columns, [every], proofs)
                keys = _confirmed(rows, columns, _without_proof(one_file, columns, list(combinations(every, size)), proofs), proofs)
    return literal_rows(spark, [([columns[i] for i in key], len(key)) for key in keys], KEY_SCHEMA)
