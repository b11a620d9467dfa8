"""Set-based replay of many runs equals merging them one after another."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from paceline.operators.replay import apply_runs, run_verdicts
from paceline.schema import ACTIVITY_SCHEMA
from tests import bruteforce as bf
from tests.compare import assert_same_rows

T0 = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def r(id_, km, athlete=1):
    return (id_, T0, Decimal(km), Decimal(1), Decimal(1), Decimal(0), "Run", athlete)


# Made-up runs whose outcomes depend on each other:
#  run 1 inserts id 5 twice; run 2 repeats id 5, which now exists, and fails;
#  run 3 repeats id 1 (in the table) and id 9, and fails, so id 9 does not exist yet;
#  run 4 repeats id 9 and succeeds only because run 3 failed;
#  run 5 repeats id 9 again and fails because run 4 inserted it;
#  run 6 updates id 9 once (every copy); run 7 holds a null id twice (never matches).
TABLE = [r(1, 100), r(2, 200), r(None, 300)]
RUNS = {
    1: [r(5, 1), r(5, 2)],
    2: [r(5, 3), r(5, 4)],
    3: [r(1, 5), r(1, 6), r(9, 7), r(9, 8)],
    4: [r(9, 9), r(9, 10), r(2, 11)],
    5: [r(9, 12), r(9, 13)],
    6: [r(9, 14, athlete=2)],
    7: [r(None, 15), r(None, 15)],
}


def test_chained_outcomes(spark):
    target = spark.createDataFrame(TABLE, ACTIVITY_SCHEMA)
    batches = spark.createDataFrame(
        [(run,) + row for run, rows in RUNS.items() for row in rows],
        "run_id bigint, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in ACTIVITY_SCHEMA.fields),
    )
    verdicts = {row["run"]: row["ok"] for row in run_verdicts(target, batches).collect()}
    assert verdicts == {1: True, 2: False, 3: False, 4: True, 5: False, 6: True, 7: True}
    want = TABLE
    for run in sorted(RUNS):
        want, applied = bf.merge(want, RUNS[run])
        assert applied == verdicts[run]
    final, _ = apply_runs(target, batches, "run_id", insert_null_ids=True)
    assert_same_rows(final.collect(), want)
    nulls_skipped, _ = apply_runs(target, batches, "run_id", insert_null_ids=False)
    assert nulls_skipped.where(F.col("id").isNull()).count() == 1
