import os

import pyarrow as pa
from tidewise.plans import rooms
from tidewise.sinks.files import write_partitions, write_text


def test_text_folder_is_replaced(spark, scratch_dir):
    out = os.path.join(scratch_dir, "export")
    df = spark.createDataFrame([("001", "joinroom", 10), ("001", "waitformic", 10), ("002", "sendgift", 3)],
                               "room_id string, action string, uv long")
    write_text(spark.createDataFrame([("stale",)], "line string"), out)
    write_text(rooms.export_lines(df, "20250310"), out)
    lines = sorted(r.value for r in spark.read.text(out).collect())
    assert lines == [
        'ktvroomid:001_20250310&{"room_id":"001","joinroom_uv":"10","waitformic_uv":"10","controlmic_uv":"0","exitroom_uv":"0"}',
        'ktvroomid:002_20250310&{"room_id":"002","joinroom_uv":"0","waitformic_uv":"0","controlmic_uv":"0","exitroom_uv":"0"}',
    ]


def test_partition_writer_sees_every_row(spark, scratch_dir):
    out = os.path.join(scratch_dir, "parts")
    os.makedirs(out)

    def writer(part):
        import uuid

        items = [r.id for r in part]
        with open(os.path.join(out, uuid.uuid4().hex), "w") as f:
            f.write("\n".join(str(i) for i in items))

    write_partitions(spark.range(0, 100, numPartitions=4), writer)
    seen = []
    for name in os.listdir(out):
        with open(os.path.join(out, name)) as f:
            seen += [int(x) for x in f.read().split()]
    assert sorted(seen) == list(range(100))
