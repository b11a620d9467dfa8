"""Per-athlete local weekly distance kept current while staged batches stream in.

After each micro-batch is merged (see upsert_stream), only the athletes the
batch can have changed are recomputed: those who own a changed row now or did
before. The weeks of all others are carried over. Results are recomputed from the
table, never incremented, so a replayed batch cannot count anything twice.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paceline.operators import rollups
from paceline.operators.filters import local_date_between, near_dates, of_type
from paceline.operators.profiles import with_profile
from paceline.schema import ATHLETE_SCHEMA
from paceline.settings import HALF_YEAR
from paceline.sources.current_table import CurrentTable
from paceline.streaming.upsert_stream import StagedUpsert

WEEKLY_SCHEMA = "athlete_id bigint, week date, weekly_distance double"


def weekly_by_athlete(table: DataFrame, athletes: DataFrame, period: tuple[date, date] = HALF_YEAR) -> DataFrame:
    quarters = rollups.quarter_hours(near_dates(of_type(table), *period), ["athlete_id"])
    rows = local_date_between(with_profile(quarters, athletes), period[0], period[1], F.col("zone"))
    return rollups.weekly_distance(rows, F.col("zone"), "monday", ["athlete_id"])


class WeeklyRefresh(StagedUpsert):
    def __init__(self, root: str, base_table: str, athletes_path: str):
        super().__init__(root, base_table)
        self.athletes_path = athletes_path

    def weeks(self, spark: SparkSession) -> CurrentTable:
        return CurrentTable(spark, f"{self.root}/weekly", spark.createDataFrame([], WEEKLY_SCHEMA))

    def _athletes(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(ATHLETE_SCHEMA).parquet(self.athletes_path)

    def weekly(self, spark: SparkSession) -> DataFrame:
        weeks = self.weeks(spark)
        return weeks.read() if weeks.exists() else weekly_by_athlete(self.table(spark).read(), self._athletes(spark))

    def _rebuild(self, spark: SparkSession, epoch: int) -> None:
        self.weeks(spark).replace(weekly_by_athlete(self.table(spark).read(), self._athletes(spark)), epoch)

    def after_switch(
        self, spark: SparkSession, epoch: int, previous: DataFrame, current: DataFrame, ids: DataFrame
    ) -> None:
        weeks = self.weeks(spark)
        if not weeks.exists():
            self._rebuild(spark, epoch)
            return
        changed = previous.select("id", "athlete_id").unionByName(current.select("id", "athlete_id"))
        touched = changed.join(ids, "id", "left_semi").select("athlete_id").distinct()
        fresh = weekly_by_athlete(current.join(touched, "athlete_id", "left_semi"), self._athletes(spark))
        weeks.replace(weeks.read().join(touched, "athlete_id", "left_anti").unionByName(fresh), epoch)

    def after_replay(self, spark: SparkSession, epoch: int) -> None:
        """Catch up if the job stopped after the table was switched and before the weeks were refreshed."""
        done = self.weeks(spark).step()
        if done is None or done < epoch:
            self._rebuild(spark, epoch)
