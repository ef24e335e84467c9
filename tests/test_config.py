from tidewise.config import scale_settings


def test_partitions_follow_input_size():
    small = scale_settings(1 << 30, 16)
    big = scale_settings(100 << 40, 8000)
    assert int(small["spark.sql.shuffle.partitions"]) == 32
    assert int(big["spark.sql.shuffle.partitions"]) == (100 << 40) // (128 << 20)
    assert big["spark.sql.adaptive.skewJoin.enabled"] == "true"


def test_apply_keeps_startup_values(spark):
    from tidewise.config import apply_unset

    applied = apply_unset(spark, scale_settings(1 << 30, 4))
    try:
        assert "spark.sql.shuffle.partitions" not in applied  # set when the test session was built
        assert applied.get("spark.sql.adaptive.skewJoin.enabled") == "true"
    finally:
        for key in applied:
            spark.conf.unset(key)
