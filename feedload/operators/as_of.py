"""As-of joins: each event with the newest value that was known at its time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def join_as_of(events: DataFrame, values: DataFrame, by: str, at: str, known: Sequence[str],
               name: str = "value") -> DataFrame:
    """``events`` with a struct ``name``: the newest of ``values`` with the same ``by``, or null.

    ``known`` lists the columns of ``values`` to take, its time first: of the values
    whose time isn't after the event's ``at``, the greatest in these columns counts.
    Both sides are sorted together by (``by``, time) over all tasks, so one ``by`` may
    hold most rows: a running maximum within each task starts from the greatest
    value of the tasks before it.  Events without ``by`` or ``at`` match nothing.
    """
    kinds = {f.name: f.dataType.simpleString() for f in values.schema.fields}
    value = F.struct(*[F.col(c) for c in known])
    kind = "struct<" + ",".join(f"{c}:{kinds[c]}" for c in known) + ">"
    usable = F.col(by).isNotNull() & F.col(known[0]).isNotNull()
    rows = (events.select(F.col(by).alias("_by"), F.col(at).alias("_at"), F.lit(1).alias("_side"),
                          F.struct(*events.columns).alias("_event"), F.lit(None).cast(kind).alias("_value"))
            .unionByName(values.filter(usable).select(
                F.col(by).alias("_by"), F.col(known[0]).alias("_at"), F.lit(0).alias("_side"),
                value.alias("_value")), allowMissingColumns=True))
    parts = int(events.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # The hash deals events of one moment over several tasks.
    order = ["_by", "_at", "_side", "_tie"]
    ranged = (rows.withColumn("_tie", F.xxhash64("_event")).repartitionByRange(parts, *order)
              .withColumn("_part", F.spark_partition_id()).checkpoint())
    running = Window.partitionBy("_part", "_by").orderBy("_at", "_side").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy("_by").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carried = (ranged.groupBy("_part", "_by").agg(F.max("_value").alias("_last"))
               .withColumn("_carried", F.max("_last").over(earlier))
               .filter("_carried is not null").drop("_last"))
    found = (ranged.withColumn("_value", F.max("_value").over(running)).filter("_side = 1")
             .join(carried, ["_part", "_by"], "left"))
    best = F.when(F.col("_by").isNotNull() & F.col("_at").isNotNull(),
                  F.greatest("_value", "_carried"))
    return found.select("_event.*", best.alias(name))
