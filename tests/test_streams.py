"""Streams in several micro-batches with a restart, against the batch jobs."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import timedelta

from pyspark.sql import functions as F

from fundscope.operators import links
from fundscope.plans.loading import landed_for_load
from fundscope.sources.tables import read_table, table_path
from fundscope.streaming import ingest


def land(spark, table, folder, parts, wanted):
    """Write the wanted shares of a table's rows as one landed file each."""
    for part in wanted:
        rows = table.where(f"pmod(xxhash64(*), {parts}) = {part}")
        rows.coalesce(1).write.mode("append").parquet(folder)


def plain(rows):
    """Links without their open ids."""
    return sorted((r.startup_id, r.investor_id, str(r.round_id), r.is_lead_investor,
                   str(r.investment_amount_usd), str(r.created_at)) for r in rows)


def test_links_in_any_split_with_a_restart(spark, small_root, tmp_path):
    folder, work = f"{tmp_path}/landed", f"{tmp_path}/work"
    writes = read_table(spark, small_root, "link_writes")
    # Some writes name an investor that doesn't exist, for the test.
    lost = writes.where("write_id % 9 = 0").withColumn("investor_id", F.lit(-1).cast("bigint"))
    writes = writes.where("write_id % 9 != 0").unionByName(lost)
    tables = [read_table(spark, small_root, n)
              for n in ("startup_investors", "startups", "investors", "funding_rounds")]
    order = random.Random(4).sample(range(5), 5)
    land(spark, writes, folder, 5, order[:3])
    ingest.upsert_links_stream(spark, folder, work, *tables, max_files=1)
    land(spark, writes, folder, 5, order[3:])
    for _ in range(2):  # the second time, nothing new has landed
        merged = ingest.upsert_links_stream(spark, folder, work, *tables, max_files=1)
        want, rejected = links.upsert_links(tables[0], writes, *tables[1:])
        assert plain(merged.collect()) == plain(want.collect())
    found = spark.read.parquet(f"{work}/rejected")
    assert sorted((r.write_id, r.missing_parent) for r in found.collect()) == sorted(
        (r.write_id, r.missing_parent) for r in rejected.collect())
    assert found.select("version").distinct().count() > 1


def test_companies_grow_from_batch_to_batch(spark, small_root, tmp_path):
    folder, work = f"{tmp_path}/landed", f"{tmp_path}/work"
    startups, landed = (read_table(spark, small_root, n) for n in ("startups", "landed_records"))
    counts = [startups.count()]
    for parts in ([0], [1], []):
        if parts:
            land(spark, landed, folder, 2, parts)
        merged = ingest.upsert_landed_stream(spark, folder, work, startups)
        ids = [r.startup_id for r in merged.select("startup_id").collect()]
        assert len(ids) == len(set(ids)) >= counts[-1]
        counts.append(len(ids))
    assert counts[0] < counts[1] < counts[2] == counts[3]
    rejected = landed_for_load(landed).where("not accepted").select("seq").distinct().count()
    assert spark.read.parquet(f"{work}/rejected").select("row_id").distinct().count() == rejected


def test_feed_stream_of_one_file(spark, small_root, tmp_path):
    startups = read_table(spark, small_root, "startups")
    merged = ingest.ingest_feed_stream(spark, table_path(small_root, "feed_payloads"), str(tmp_path), startups)
    assert merged.columns == startups.columns and merged.count() > startups.count()


def weeks_of(deals):
    """Announcements and money per week and stage, each announcement at its first landing."""
    first = {}
    for deal in deals:
        told = str([v for n, v in deal.asDict().items() if n not in ("deal_id", "landed_at")])
        if told not in first or deal.landed_at < first[told].landed_at:
            first[told] = deal
    out = defaultdict(lambda: [0, 0])
    for deal in first.values():
        day = deal.landed_at.date()
        key = day - timedelta(days=day.weekday()), deal.round_type or "seed"
        out[key][0] += 1
        out[key][1] += deal.amount_raised_usd or 0
    return {key: (n, float(total)) for key, (n, total) in out.items()}


def test_deal_flow_in_any_split_with_a_restart(spark, small_root, tmp_path):
    folder, work = f"{tmp_path}/landed", f"{tmp_path}/work"
    deals = read_table(spark, small_root, "landed_deals")
    # Some deals are announced again weeks before or after, for the test.
    copies = deals.where("deal_id % 4 = 0").withColumn(
        "landed_at", F.expr("landed_at + make_dt_interval(cast(deal_id % 60 as int) - 30)"))
    deals = deals.unionByName(copies.withColumn("deal_id", -F.col("deal_id")))
    order = random.Random(7).sample(range(5), 5)
    land(spark, deals, folder, 5, order[:3])
    early = ingest.deal_flow_stream(spark, folder, work, max_files=1).count()
    land(spark, deals, folder, 5, order[3:])
    for _ in range(2):  # the second time, nothing new has landed
        got = ingest.deal_flow_stream(spark, folder, work, max_files=1).collect()
        assert {(r.week_start, r.round_type): (r.deal_count, r.total_announced_usd)
                for r in got} == weeks_of(deals.collect())
    assert early and sorted(map(str, got)) == sorted(map(str, spark.read.parquet(f"{work}/weeks").collect()))
