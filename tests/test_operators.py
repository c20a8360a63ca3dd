from pyspark.sql import functions as F

from tidemill.functions.text import strip_ws
from tidemill.operators.relational import fail_on_duplicate_keys, top_k, unique_by_key


def test_strip_takes_any_white_space(spark):
    df = spark.createDataFrame([("\t x \n",)], "k string")
    assert df.select(strip_ws(F.col("k")).alias("s")).first().s == "x"


def test_unique_by_key_and_duplicates(spark):
    df = spark.createDataFrame([("A", 1), ("A", 1), ("B", 1), ("B", 2)], "k string, v int")
    assert [tuple(r) for r in unique_by_key(df, "k").collect()] == [("A", 1)]
    checked = fail_on_duplicate_keys(df.distinct(), ["k"], "test")
    try:
        checked.collect()
        raise AssertionError("duplicate key not rejected")
    except Exception as e:
        assert "key repeated" in str(e)


def test_top_k_numbers_ranks(spark):
    df = spark.createDataFrame([(i, i % 3) for i in range(20)], "id int, g int")
    out = top_k(df, [F.col("id").desc()], 5, "rank").collect()
    assert [(r.id, r.rank) for r in out] == [(19, 1), (18, 2), (17, 3), (16, 4), (15, 5)]
