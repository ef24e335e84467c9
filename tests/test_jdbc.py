"""The ranged JDBC read passes the caller's connection and range settings to Spark.

No database runs in the tests, so Spark's JDBC reader is replaced by a recorder.
"""

from pyspark.sql.readwriter import DataFrameReader

from tidewise.sources.jdbc import JdbcSource, read_ranges


def test_ranges_and_connection_reach_the_reader(spark, monkeypatch):
    calls = []

    def fake_jdbc(self, url, table, column=None, lowerBound=None, upperBound=None, numPartitions=None,
                  predicates=None, properties=None):
        calls.append(dict(url=url, table=table, column=column, lower=lowerBound, upper=upperBound,
                          parts=numPartitions, props=properties))
        if table.startswith("(SELECT MIN"):
            return spark.createDataFrame([(5, 64005)], "lo long, hi long")
        return spark.createDataFrame([(1,)], "user_id long")

    monkeypatch.setattr(DataFrameReader, "jdbc", fake_jdbc)
    # Made-up connection settings.
    src = JdbcSource("jdbc:example://db/users", "members", {"user": "reader", "driver": "example.Driver"})
    read_ranges(spark, src, "user_id", 16)
    bounds, read = calls
    assert "MIN(user_id)" in bounds["table"] and bounds["props"] == src.properties
    assert (read["column"], read["lower"], read["upper"], read["parts"]) == ("user_id", 5, 64005, 16)
    assert read["url"] == src.url and read["props"] == src.properties
    calls.clear()
    read_ranges(spark, src, "user_id", 4, lower=0, upper=100)
    assert len(calls) == 1 and (calls[0]["lower"], calls[0]["upper"]) == (0, 100)
