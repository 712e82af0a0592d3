"""Amounts that are summed exactly, long identity chains, late sessions."""

from pyspark.sql import functions as F

from sessionkit.functions.measures import total, total_2dp, total_mean_2dp, total_of, total_value
from sessionkit.operators import features, identity, model


def test_amounts_of_any_size_are_rounded_once(spark):
    rows = [(1, 10.004)] * 5 + [(2, 1e30), (2, 1.0), (3, float("nan")), (3, 2.5), (4, 0.00499999), (4, 0.00000001), (5, None), (6, -0.125), (6, -0.125)]
    agg = spark.createDataFrame(rows, "k int, price double").groupBy("k").agg(total("price").alias("s"), F.count("price").alias("n"))
    both = agg.groupBy("k").agg(total_of("s").alias("s"), F.sum("n").alias("n"))
    for df in (agg, both):
        got = {r[0]: tuple(r[1:]) for r in df.select("k", total_2dp("s"), total_mean_2dp("s", "n"), total_value("s")).collect()}
        assert got == {
            1: (50.02, 10.0, 50.02), 2: (1e30, 5e29, 1e30), 3: (2.5, 1.25, 2.5), 4: (0.01, 0.0, 0.005), 5: (None, None, None), 6: (-0.25, -0.13, -0.25),
        }


def test_lifetime_value_of_long_prices(spark):
    df = spark.createDataFrame([("a", 1e30), ("a", 1.0), ("b", 0.12345678), ("b", 1.0), (None, 3.0)], "user_id string, price double")
    got = {(r.user_id, r.customer_lifetime_value) for r in features.add_lifetime_value(df).collect()}
    assert got == {("a", 1e30), ("b", 1.12345678), (None, 0.0)}


def test_identities_of_a_chain_of_300_users(spark):
    rows = [(f"u{i:03d}", f"m{j}@x.org") for i in range(300) for j in (i, i + 1)] + [("z", None)]
    got = identity.stitch_identities(spark.createDataFrame(rows, "user_id string, email string")).collect()
    assert len(got) == 301
    assert {(r.identity_id, r.identity_users) for r in got} == {("u000", 300), ("z", 1)}


def test_quartile_edges_count_every_row(spark):
    df = spark.createDataFrame([(v,) for v in [1.0] * 6 + [2.0, 3.0, 10.0, None]], "price double")
    assert features.price_quartile_edges(df).first().p_q == df.agg(F.percentile("price", [0.25, 0.5, 0.75])).first()[0]


def test_join_diagnostics_sees_a_repeated_dimension_key(spark, odd, tmp_path):
    from sessionkit.plans import jobs

    staged, users, products, platforms = jobs.stored_tables(spark, odd)
    row = model.join_diagnostics(staged, users, products, platforms).first()
    assert row.total_rows == row.source_rows
    row = model.join_diagnostics(staged, users, products.union(products.limit(1)), platforms).first()
    assert row.total_rows > row.source_rows


def test_csv_export_goes_through_the_cleaning_job(spark, odd, tmp_path):
    from sessionkit.operators import cleaning
    from sessionkit.sources import files
    from sessionkit.sources.schemas import RAW_FIELDS
    from sessionkit.sources.tables import read_activity_raw

    raw = read_activity_raw(spark, odd).orderBy("source_file", "record_no").limit(300)
    for i in (0, 1):
        part = raw.where(F.pmod(F.hash("source_file"), F.lit(2)) == i).coalesce(1).sortWithinPartitions("source_file", "record_no")
        part.select(*RAW_FIELDS).write.option("header", "true").option("escape", '"').option("ignoreLeadingWhiteSpace", "false").option(
            "ignoreTrailingWhiteSpace", "false").mode("append").csv(str(tmp_path / "export"))
    exported = files.read_activity_csv(spark, str(tmp_path / "export"))
    assert exported.count() == raw.count()
    assert exported.select("source_file", "record_no").distinct().count() == raw.count()
    assert cleaning.clean_activity(exported).count() > 0
