"""Tables that are replaced as a whole: ordinary Parquet folders, and a view that names the current one.

Plain Parquet can't be changed while it is read. So a job writes its result to a
new folder and then points a view in Spark's catalog to it. Readers of the view
see the old rows or the new ones, never a mixture, and rows that were read
before the switch stay readable. A job that fails leaves the view as it was.

The view also records the `step` that made its rows: a sync run or a micro-batch.
Both change in one statement, so a job that starts again knows whether that step
was still applied. On a cluster with a metastore the view outlives the session.
Without one it ends with the application, and jobs start from their inputs again.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

_STEP = "paceline.step"


class CurrentTable:
    """The current rows of the table kept under `root`, or those of the `base` folder until there are any."""

    def __init__(self, spark: SparkSession, root: str, base: DataFrame):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base = base
        #: name of the view, for use in SQL
        self.name = f"paceline_{hashlib.sha256(self.root.encode()).hexdigest()[:16]}"

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.name)

    def read(self) -> DataFrame:
        return self.spark.table(self.name) if self.exists() else self.base

    def step(self) -> int | None:
        """The step that was applied last, None before the first."""
        if not self.exists():
            return None
        properties = {r["key"]: r["value"] for r in self.spark.sql(f"SHOW TBLPROPERTIES {self.name}").collect()}
        return int(properties[_STEP]) if _STEP in properties else None

    def replace(self, rows: DataFrame, step: int) -> None:
        """Write `rows`, which may derive from the current ones, and make them current."""
        path = f"{self.root}/rows-{uuid.uuid4().hex}"
        rows.write.parquet(path)
        quoted = path.replace("`", "``")
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.name} TBLPROPERTIES ('{_STEP}' = '{step}') AS SELECT * FROM parquet.`{quoted}`")

    def keep(self, step: int) -> None:
        """Record a step that changed nothing."""
        if self.exists():
            self.spark.sql(f"ALTER VIEW {self.name} SET TBLPROPERTIES ('{_STEP}' = '{step}')")
        else:
            self.replace(self.base, step)
