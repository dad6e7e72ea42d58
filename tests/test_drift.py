"""Drift between exports, against exact shares. All dates are made up for the tests."""

import datetime as dt
import random

import pytest

from rosterkit.plans import drift
from rosterkit.sources import schemas


def _tables(spark, days, column="type_date", table="member_jobs"):
    def frame(name):
        fields = schemas.SCHEMAS[name]
        empty = spark.createDataFrame([], fields)
        if name != table:
            return empty
        texts = [(d if d is None or isinstance(d, str) else d.isoformat(),) for d in days]
        return empty.drop(column).unionByName(spark.createDataFrame(texts, f"{column} string"), allowMissingColumns=True)
    return {name: frame(name) for name in drift.DATE_COLUMNS}


def _exact(old, new):
    return max(abs(sum(d <= t for d in old) / len(old) - sum(d <= t for d in new) / len(new)) for t in {*old, *new})


def test_drift_matches_exact_shares(spark, scratch):
    rng = random.Random(8)
    day = lambda low, high: dt.date(2015, 1, 1) + dt.timedelta(rng.randrange(low, high))
    first = [day(0, 1000) for _ in range(3000)]
    second = [day(500, 1500) for _ in range(2000)] + [dt.date(2016, 1, 1)] * 900
    shifted = [day(900, 1700) for _ in range(800)]
    for name, days in {"first": first, "second": second, "new": [*shifted, None, "unknown"]}.items():
        drift.summarize_dates(_tables(spark, days)).write.parquet(f"{scratch}/{name}")
    read = lambda *names: spark.read.parquet(*[f"{scratch}/{n}" for n in names])

    # Summaries of two earlier exports count as one.
    got = {(r.table_name, r.column_name): r for r in drift.compare_summaries(read("first", "second"), read("new")).collect()}
    found = got["member_jobs", "type_date"]
    assert len(got) == 5 and (found.old_values, found.new_values) == (5900, 800)
    assert found.drift == pytest.approx(_exact(first + second, shifted), abs=0.01)
    other = got["job_terms", "end_date"]
    assert (other.old_values, other.new_values, other.drift) == (0, 0, None)

    same = drift.compare_summaries(read("first"), read("first")).where("column_name = 'type_date'").first()
    assert same.drift == 0
