"""Links between shop registrations and accounts, judged by serial numbers that the linking never reads."""

import os

import pytest
from pyspark.sql import functions as F

from sensorlake.plans import jobs, shop_links
from sensorlake.sources.landing import Landing


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_links_are_right(spark, data_dir, folder):
    land = Landing(spark, os.path.join(data_dir, folder))
    sales = land.table("shop_registrations")
    owners = land.customers().where("serialnumber IS NOT NULL").groupBy("serialnumber").agg(F.collect_set("email").alias("emails")).where("size(emails) = 1")
    truth = {r["receipt"]: r["emails"][0] for r in sales.join(owners, "serialnumber").collect()}
    rows = jobs.shop_registrations_linked(spark, land.folder).collect()
    links = {r["receipt"]: r["email"] for r in rows}
    assert len(rows) == len(links) == sales.count()
    assert all((r["email"] is None) == (r["probability"] is None) for r in rows)
    given = [r for r in truth if links[r] is not None]
    right = sum(links[r] == truth[r] for r in given)
    assert right >= 0.9 * len(given) and right >= 0.75 * len(truth)
    blind = shop_links.link_registrations(sales.withColumn("serialnumber", F.lit(None)), land.customers().withColumn("serialnumber", F.lit("x")))
    assert {r["receipt"]: r["email"] for r in blind.collect()} == links


def test_odd_rows(spark, data_dir):
    land = Landing(spark, os.path.join(data_dir, "odd"))
    sales = land.table("shop_registrations")
    assert jobs.shop_registrations_linked(spark, land.folder).count() == sales.count()
    nobody = shop_links.link_registrations(sales, land.customers().limit(0)).collect()
    assert len(nobody) == sales.count() and all(r["email"] is None for r in nobody)
    assert shop_links.link_registrations(sales.limit(0), land.customers()).count() == 0


def test_plain_forms(spark):
    """Made-up people, written in several ways."""
    rows = [(1, "Núñez-Ærø, Łukasz ", "+1 (415) 555-0001", "07/23/1960"), (2, "  ł. NUNEZÆRO", None, "1960-07-23"), (3, None, "n/a", "0000-00-00")]
    frame = spark.createDataFrame(rows, "id int, customername string, phone string, birthday string")
    got = {r["key"]: (r["first"], r["last"], r["phone"], r["born"]) for r in shop_links._plain(frame, F.col("id")).collect()}
    assert got == {1: ("lukasz", "nunezæro", "4155550001", "19600723"), 2: ("l", "nunezæro", None, "19600723"), 3: (None, None, None, None)}


def test_accounts_that_agree_alike_are_counted(spark):
    """Made-up accounts that share one phone: a registration keeps one entry for all of them."""
    accounts = spark.createDataFrame([(f"p{i:03}@example.org", "Ann Lee", "4155550001", "1960-07-23") for i in range(300)], "id string, customername string, phone string, birthday string")
    sales = spark.createDataFrame([("r1", "Ann Lee", "4155550001", "1960-07-23"), ("r2", "Ann Lee", "4155550001", None)], accounts.schema)
    by_key = [shop_links._by_key(shop_links._plain(rows, F.col("id"))).localCheckpoint() for rows in (sales, accounts)]
    found = shop_links._candidates(*by_key).collect()
    last = by_key[1].orderBy(F.desc("key")).first()["id"]
    assert len(found) == 2
    assert all([(p["pairs"], p["account"]) for p in r["patterns"]] == [(300, last)] for r in found)
