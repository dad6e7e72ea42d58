"""A list kept current by changed emails equals the whole list after every increment."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from rosterkit.plans import lists, refresh
from rosterkit.sources.schemas import EXTRACTS, LOOKUPS


@pytest.mark.parametrize("variant", [lists.PERSONAL, lists.WORK])
def test_merged_list_equals_rebuilt_list(spark, data_root, scratch, variant):
    folder, landing = data_root / "odd", f"{scratch}/landing"
    read = lambda name: spark.read.parquet(f"{folder}/{name}.parquet")
    for name in LOOKUPS:
        read(name).write.parquet(f"{landing}/{name}.parquet")
    # Small increments after a large one; the last brings no new jobs.
    share = F.pmod(F.xxhash64("member_id"), F.lit(50))
    steps = [
        {name: read(name).where(share > 3) for name in EXTRACTS},
        {name: read(name).where(share.isin(2, 3)) for name in EXTRACTS},
        {name: read(name).where(share == 1) for name in ("member_contacts", "job_worksites", "member_addresses")},
    ]
    for i, changes in enumerate(steps):
        for name, rows in changes.items():
            rows.write.mode("append").parquet(f"{landing}/{name}.parquet")
        assert refresh.merge_list(spark, landing, f"{scratch}/table", i, variant, changes)
        whole = lists.list_from_folder(spark, landing, variant)
        kept = refresh.maintained_list(spark, f"{scratch}/table", variant).select(*whole.columns)
        assert Counter(map(tuple, kept.collect())) == Counter(map(tuple, whole.collect())), i
    assert not refresh.merge_list(spark, landing, f"{scratch}/table", len(steps) - 1, variant, {})
    emails = refresh.affected_emails(lists.Extracts.of(spark, landing), variant, steps[-1]).count()
    assert 0 < emails < kept.count() / 4
