"""Landing activity: every record is either landed or set aside, once."""

import os
from functools import reduce

from tidewise.plans.activity import SOURCES, activity_landing
from tidewise.sources.tables import read_table


def test_landed_and_quarantined_records_are_all_records(spark, data_root, scratch_dir):
    tables = os.path.join(data_root, "odd")
    landed = activity_landing(spark, tables, scratch_dir)
    aside = spark.read.parquet(f"{scratch_dir}/quarantine")
    record = ["topic", "kpart", "koffset"]
    topics = [read_table(spark, tables, table, record) for table, *_ in SOURCES.values()]
    assert landed.count() + aside.count() == reduce(lambda a, b: a.union(b), topics).distinct().count()
    assert landed.select(*record).intersect(aside.select(*record)).count() == 0
    assert any(name.startswith("day=") for name in os.listdir(f"{scratch_dir}/days"))
