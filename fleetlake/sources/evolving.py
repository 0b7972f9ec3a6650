"""Tables whose deliveries change their columns, with a ledger of what was accepted.

A stage table takes new columns, a raw table rejects them; a column of another
type is rejected by both, since no reader could trust it any more. A delivery
that lacks columns is accepted and stores nulls. Acceptance is decided from
schemas alone, so it costs no pass over the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

LOG = "delivery string, status string, reason string, delivered_rows long, table_rows long, table_columns int"
LEDGER = "delivery string, column string, type string"


class EvolvingTable:
    """A table below ``path`` that starts empty with the columns of ``schema``.

    Names are compared without case. ``ledger`` lists each column with the
    delivery that brought it (null: from the start), ``log`` every delivery.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType, accepts_new: bool):
        self.spark, self.path, self.accepts_new = spark, path.rstrip("/"), accepts_new
        self.schema = StructType([*schema.fields])
        self.ledger: list[tuple] = [(None, f.name, f.dataType.simpleString()) for f in schema.fields]
        self.log: list[tuple] = []
        self.rows = 0

    def objection(self, delivered: StructType) -> str | None:
        """Why a delivery of this schema is rejected, or None."""
        known = {f.name.lower(): f.dataType for f in self.schema.fields}
        for f in delivered.fields:
            held = known.get(f.name.lower())
            if held is None and not self.accepts_new:
                return f"new column {f.name}"
            if held is not None and held != f.dataType:
                return f"column {f.name} is {f.dataType.simpleString()}, not {held.simpleString()}"
        return None

    def load(self, frames: Sequence[DataFrame], by: str) -> None:
        """Load deliveries in the order of ``by``, each value of which is one delivery.

        Each frame holds deliveries of one shape. They are decided one by one;
        the accepted ones of a frame are then written together, a folder for each.
        """
        sizes = [(r[by], r["count"], i) for i, frame in enumerate(frames) for r in frame.groupBy(by).count().collect()]
        accepted: dict[int, list] = {}
        for value, rows, i in sorted(sizes):
            reason = self.objection(frames[i].schema)
            if reason is None:
                known = {f.name.lower() for f in self.schema.fields}
                for f in frames[i].schema.fields:
                    if f.name.lower() not in known:
                        self.schema.add(f.name, f.dataType)
                        self.ledger.append((str(value), f.name, f.dataType.simpleString()))
                self.rows += rows
                accepted.setdefault(i, []).append((value,))
            status = "loaded" if reason is None else "rejected"
            self.log.append((str(value), status, reason, rows, self.rows, len(self.schema.fields)))
        for i, values in accepted.items():
            chosen = self.spark.createDataFrame(values, StructType([frames[i].schema[by]]))
            rows = frames[i].join(chosen, by, "left_semi").withColumn("delivery", F.col(by).cast("string"))
            rows.hint("rebalance", "delivery").write.mode("append").partitionBy("delivery").parquet(f"{self.path}/rows")
        self.spark.createDataFrame(self.log, LOG).coalesce(1).write.mode("overwrite").parquet(f"{self.path}/log")
        self.spark.createDataFrame(self.ledger, LEDGER).coalesce(1).write.mode("overwrite").parquet(f"{self.path}/ledger")

    def read(self) -> DataFrame:
        """All rows with all columns; older rows have nulls in newer columns."""
        if not self.rows:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(f"{self.path}/rows").select(*self.schema.fieldNames())
