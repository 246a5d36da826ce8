"""Six-decimal labels round half away from zero on the exact value of each double."""

import random
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from proxima.functions.geometry import point_label, six_decimals


def expected(v: float) -> str:
    text = format(Decimal(v).quantize(Decimal("0.000001"), rounding=ROUND_HALF_UP), "f")
    if str(v).startswith("-") and not text.startswith("-"):
        text = "-" + text
    return text


def test_six_decimals_exact(spark):
    rnd = random.Random(3)
    values = [5e-7, 0.0078125, 1.0000005, -169.9999995, 2.5e-7, -5e-7, 123.4567885, 0.0, -0.0, 539.1]
    values += [round(rnd.uniform(-400, 400), 7) for _ in range(3000)]
    values += [rnd.uniform(-400, 400) for _ in range(3000)]
    df = spark.createDataFrame([(v,) for v in values], "x DOUBLE")
    for row in df.select("x", six_decimals(F.col("x")).alias("s")).collect():
        assert row.s == expected(row.x), row.x


def test_point_label(spark):
    df = spark.createDataFrame([("a,b", -169.966984, 0.5)], "id STRING, x DOUBLE, y DOUBLE")
    assert df.select(point_label(F.col("id"), F.col("x"), F.col("y"))).collect()[0][0] == "Point(a,b, -169.966984, 0.500000)"
