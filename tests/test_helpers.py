from tests.conftest import tables
from tickmart.operators import feed
from tickmart.plans.silver_jobs import bind_view
from tickmart.sources.tables import read_table


def test_view_binding_and_symbol_tagging(spark):
    bars = read_table(spark, tables("sf0.001"), "price_bars").drop("symbol")
    tagged = feed.tag_symbol(bars, "AAA")
    assert tagged.columns[-1] == "symbol"
    view = bind_view(spark, tagged, "tagged_bars")
    assert spark.sql("SELECT count(DISTINCT symbol) AS n FROM tagged_bars").first().n == 1
    assert view.count() == bars.count()


def test_utc_text_ignores_the_session_zone(spark):
    import datetime as dt

    from tickmart.functions.clock import interval_label, utc_clock_text, utc_date_text, utc_text

    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        t = dt.datetime(2024, 3, 10, 7, 30, 5, tzinfo=dt.timezone.utc)
        df = spark.createDataFrame([(t,)], "t timestamp")
        row = df.select(
            utc_text("t").alias("a"), utc_clock_text("t").alias("b"), utc_date_text("t").alias("c"),
            interval_label("t", 15).alias("d"),
        ).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert tuple(row) == ("2024-03-10 07:30:05", "07:30:05", "2024-03-10", "2024-03-10 07:15:05 - 07:45:05")
