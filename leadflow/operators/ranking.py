"""Campaign counts and top-k rankings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def stage_counts(df: DataFrame, by: Sequence[str], key: str = "lead_id", distinct: bool = True,
                 names: tuple[str, str, str] = ("total_leads", "total_mql", "total_sal")) -> DataFrame:
    """Leads, MQLs and SALs per group (NULL a group value).

    With ``distinct`` the counts are exact distinct keys; pass ``distinct=False``
    on a table whose key is already unique and non-NULL, where plain counts
    are equal and need no extra shuffle.
    """
    leads, mql, sal = names
    if distinct:
        aggs = [
            F.count_distinct(key).alias(leads),
            F.count_distinct(F.when(F.col("converted_to_mql"), F.col(key))).alias(mql),
            F.count_distinct(F.when(F.col("converted_to_sal"), F.col(key))).alias(sal),
        ]
    else:
        aggs = [
            F.count(F.lit(1)).alias(leads),
            F.count_if(F.col("converted_to_mql")).alias(mql),
            F.count_if(F.col("converted_to_sal")).alias(sal),
        ]
    return df.groupBy(*by).agg(*aggs)


def top_k(df: DataFrame, metric: str, k: int = 5, tiebreak: Sequence[str] = ()) -> DataFrame:
    """The k rows with the largest metric, metric descending.

    Ties are broken by ``tiebreak`` ascending, NULLs last, so the result is
    repeatable.  Plans as a per-partition top-k and one merge
    (TakeOrderedAndProject), never a full sort.
    """
    order: list[Column] = [F.col(metric).desc()] + [F.col(c).asc_nulls_last() for c in tiebreak]
    return df.orderBy(*order).limit(k)


def top_k_per_group(df: DataFrame, group: Sequence[str], metric: str, k: int = 5,
                    tiebreak: Sequence[str] = ()) -> DataFrame:
    """The k rows with the largest metric within each group.

    ``row_number`` filtered to k lets Spark cut each group to k rows on both
    sides of the shuffle, so a large group never travels whole.
    """
    w = Window.partitionBy(*group).orderBy(F.col(metric).desc(), *[F.col(c).asc_nulls_last() for c in tiebreak])
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= k).drop("_rank")
