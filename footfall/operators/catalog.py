"""Joins of log rows to the file catalog.

The catalog is not assumed to fit in a broadcast: joins are plain equi-joins
and AQE broadcasts a side only when its measured size is under the session's
threshold.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_on_any(df: DataFrame, key: str, catalog: DataFrame,
                candidates: Sequence[str]) -> DataFrame:
    """Inner join where ``df[key]`` equals any of the catalog's ``candidates`` columns.

    An ``OR`` of equalities would force a nested-loop join.  Instead the catalog
    is listed once per distinct candidate value and joined on that single key,
    so a row that matches through two columns of the same catalog row appears
    once.
    """
    keyed = catalog.withColumn(
        "_catalog_key",
        F.explode(F.array_distinct(F.filter(F.array(*[F.col(c) for c in candidates]),
                                            lambda v: v.isNotNull()))))
    return df.join(keyed, df[key] == keyed["_catalog_key"], "inner").drop("_catalog_key")


def label_membership(entities: DataFrame, key: str, lists: DataFrame, label: str,
                     default: str) -> DataFrame:
    """Add ``label`` from a membership table ``lists(key, label)``; ``default`` if absent.

    Membership lists (private repositories, partner organizations) are small
    and grow with the catalog, not with traffic; the join is a plain left join
    that AQE broadcasts when the list is measured small.
    """
    members = lists.select(key, F.col(label).alias("_member_label")).dropDuplicates([key])
    return (entities.join(members, key, "left")
            .withColumn(label, F.coalesce(F.col("_member_label"), F.lit(default)))
            .drop("_member_label"))
