"""Places in a global order against Python's own sort."""

from pyspark.sql import functions as F

from kpiloom.operators.ordering import numbered


def test_places_follow_the_order(spark):
    rows = [((i * 37) % 101, i) for i in range(500)]
    df = spark.createDataFrame(rows, "score int, id int")
    found = {r["id"]: r["place"] for r in numbered(df, [F.desc("score"), F.asc("id")], "place").collect()}
    expected = sorted(rows, key=lambda r: (-r[0], r[1]))
    assert found == {i: place for place, (_, i) in enumerate(expected, 1)}
    assert numbered(df.where("id < 0"), [F.asc("id")]).isEmpty()
