import datetime as dt

from pyspark.sql import functions as F

from tablewise.functions import customers as cf
from tablewise.functions import listings as lf


def _one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_age_and_band_boundaries(spark):
    texts = ["1/2/1973", "1/1/1973", "1/2/1952", "1/1/1952", "1/2/1942", "1/1/1942"]
    df = _one_col(spark, texts).select(cf.age_years(cf.parse_mdy_date(F.col("v"))).alias("age"))
    df = df.select("age", cf.age_band(F.col("age")).alias("band"))
    got = [(r.age, r.band) for r in df.collect()]
    assert got == [(24, "<25"), (25, "25-45"), (45, "25-45"), (46, "other"), (55, "other"), (56, ">55")]


def test_leap_day_birthday_counts_as_28_february(spark):
    df = spark.createDataFrame([(dt.date(1972, 2, 29),)], "b date")
    assert df.select(cf.age_years(F.col("b"), "1997-02-28")).first()[0] == 25
    assert df.select(cf.age_years(F.col("b"), "1997-02-27")).first()[0] == 24


def test_birth_date_parsing_rejects_odd_values(spark):
    # made-up birth date texts covering the dirty shapes of an export
    texts = ["4/8/1966", "04/08/1966", "1966-04-08", "NA", None, " 4/8/1966", "2/30/1990", "1/1/2001"]
    rows = _one_col(spark, texts).select(
        cf.parse_mdy_date(F.col("v")).alias("d"),
        cf.age_years(cf.parse_mdy_date(F.col("v"))).alias("age")).collect()
    assert [r.d for r in rows[:2]] == [dt.date(1966, 4, 8)] * 2
    assert all(r.d is None for r in rows[2:7])
    assert rows[7].d == dt.date(2001, 1, 1) and rows[7].age is None


def test_car_and_children_bands(spark):
    df = _one_col(spark, [0, 2, 3, None], "int")
    got = [r[0] for r in df.select(cf.cars_band(F.col("v"))).collect()]
    assert got == ["0", "1-2", ">3", "1-2"]
    kids = [r[0] for r in df.select(cf.kids_band(F.col("v"))).collect()]
    assert kids == ["0 kids", ">0 kids", ">0 kids", "0 kids"]


def test_text_with_unit_truncates_at_fixed_width(spark):
    df = _one_col(spark, ["Hyra 4500 kr/mån", "Hyra 10500 kr/mån", "Yta 105 kvm", "kr/mån", None])
    rent = [r[0] for r in df.select(lf.text_with_unit(F.col("v"), "kr/mån", 5)).collect()]
    assert rent[:2] == ["4500 kr/mån", "0500 kr/mån"]
    assert rent[3] == "kr/mån" and rent[4] is None
    size = df.select(lf.text_with_unit(F.col("v"), "kvm", 3)).collect()[2][0]
    assert size == "05 kvm"


def test_queue_rank_cases(spark):
    boxes = ["2012-02-06 junk", "2011-01-01 junk 2013-01-01", "2010-01-01",
             "2010-01-01 2012-02-05 2012-02-06", "Kötid saknas"]
    df = _one_col(spark, boxes)
    fields = lf.detail_fields(F.lit("Högsta tillåtna ålder: 30 år"), F.lit("Hyra 4500 kr/mån Yta 40 kvm"),
                              F.col("v"))
    rows = df.select(fields["queue_rank"].alias("rank"), fields["reason"].alias("reason")).collect()
    assert [(r.rank, r.reason) for r in rows] == [
        (1, None), (None, "bad_queue_date"), (4, None), (3, None), (None, "no_queue_dates")]


def test_age_text_eligibility_and_rejects(spark):
    articles = ["Högsta tillåtna ålder: 24 år", "Högsta tillåtna ålder: 25 år", "Högsta tillåtna ålder: 2x",
                "Högsta tillåtna ålder: ej angiven", "ingen ålder"]
    df = _one_col(spark, articles)
    fields = lf.detail_fields(F.col("v"), F.lit("Hyra 4500 kr/mån Yta 40 kvm"), F.lit("2013-01-01"))
    rows = df.select(fields["age_text"], fields["max_age"], fields["reason"]).collect()
    assert [tuple(r) for r in rows] == [
        ("24", 24, None), ("25", 25, None), ("2x", None, "bad_age"), ("ej", None, "bad_age"),
        (None, None, "no_age")]


def test_utc_date_ignores_session_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 9, 1, 23, 30, tzinfo=dt.timezone.utc),)], "t timestamp")
    assert df.select(lf.utc_date(F.col("t"))).first()[0] == dt.date(2026, 9, 1)


def test_map_column_applies_user_functions(spark):
    from pyspark.sql import types as T

    from tablewise.functions.mapping import map_column
    df = spark.createDataFrame([("4/8/1966",), (None,), ("12/31/1950",)], "v string")
    years = map_column(F.col("v"), lambda s: int(s.rsplit("/", 1)[1]), T.IntegerType())
    assert [r[0] for r in df.select(years).collect()] == [1966, None, 1950]
    lengths = map_column(F.col("v"), lambda s: s.str.len(), T.LongType(), vectorized=True)
    assert [r[0] for r in df.select(lengths).collect()] == [8, None, 10]


def test_map_values_gives_every_value_as_it_is(spark):
    from pyspark.sql import types as T

    from tablewise.functions.mapping import map_values
    kinds = map_values(F.col("v"), lambda v: None if v == 7 else f"{type(v).__name__} {v}", T.StringType())
    assert [r[0] for r in _one_col(spark, [3, None, 7], "long").coalesce(1).select(kinds).collect()] == ["int 3", "NoneType None", None]


def test_number_between_label_and_unit(spark):
    texts = ["Hyra 10500 kr/mån", "kr/mån Hyra\n 0 kr/mån 7 kr/mån", "Hyra 4 500 kr/mån", "Hyra\u00a0900\u00a0kr/mån", "Hyra kr/mån", "900 kr/mån",
             "Hyra 900", None]
    got = _one_col(spark, texts).coalesce(1).select(lf.number_between(F.col("v"), "Hyra", "kr/mån")).collect()
    assert [r[0] for r in got] == [10500, 0, None, 900, None, None, None, None]
