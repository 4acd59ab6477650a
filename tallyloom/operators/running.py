"""Running totals over a whole table, without putting it in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.session import stored


def running_totals(df: DataFrame, order: list[Column], values: dict[str, str]) -> DataFrame:
    """``df`` plus, for each ``name: column``, the total of the column up to and with each row.

    ``order`` should tell rows apart. Rows are range-partitioned by it; each partition's totals,
    one row per partition, are added to the partitions after it.
    """
    ranged = stored(df.repartitionByRange(*order).withColumn("_part", F.spark_partition_id()),
                    "ranged")
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (ranged.groupBy("_part").agg(*[F.sum(c).alias(n) for n, c in values.items()])
             .select("_part", *[F.coalesce(F.sum(n).over(earlier), F.lit(0)).alias(f"_{n}")
                                for n in values]))
    within = (Window.partitionBy("_part").orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (ranged.join(F.broadcast(parts), "_part")
            .withColumns({n: F.col(f"_{n}") + F.sum(c).over(within) for n, c in values.items()})
            .drop("_part", *[f"_{n}" for n in values]))
