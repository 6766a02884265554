"""The streaming jobs give the batch result for any batching, arrival order and restart."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from advertflow import jobs
from advertflow.plans import listings as L
from advertflow.sources import tables
from advertflow.streaming import listings_stream as ST
from advertflow.streaming import upsert_log

from compare import normalized


def split_into_files(source: str, target: str, parts: int, reverse: bool = False) -> list[str]:
    """Writes the raw adverts as ``parts`` files, oldest postings last when ``reverse``."""
    table = pq.read_table(os.path.join(source, "listing_items.parquet"))
    order = "descending" if reverse else "ascending"
    table = table.sort_by([("updatedAt", order), ("id", order)])
    size = -(-table.num_rows // parts)
    names = []
    for i in range(parts):
        name = os.path.join(target, f"listing_items_{i:03d}.parquet")
        pq.write_table(table.slice(i * size, size), name)
        names.append(name)
    return names


def staged_source(tmp, source, parts, reverse=False):
    """All files written to a holding folder; ``release`` moves them into the stream folder."""
    holding, incoming = os.path.join(tmp, "holding"), os.path.join(tmp, "incoming")
    os.makedirs(holding)
    os.makedirs(incoming)
    files = split_into_files(source, holding, parts, reverse)

    def release(k):
        for f in files[:k]:
            dest = os.path.join(incoming, os.path.basename(f))
            if not os.path.exists(dest):
                os.link(f, dest)

    return incoming, release


@pytest.mark.parametrize("reverse", [False, True])
def test_clean_listings_stream_equals_batch_across_restarts(spark, sf001, scratch_dir, reverse):
    rules = tables.region_rules(spark, sf001)
    incoming, release = staged_source(scratch_dir, sf001, 5, reverse)
    checkpoint, log = os.path.join(scratch_dir, "ck"), os.path.join(scratch_dir, "log")
    # First run sees two files, one per micro-batch, then stops.
    release(2)
    q = ST.start_clean_listings(ST.raw_stream(spark, incoming, 1), rules, checkpoint, log)
    q.awaitTermination()
    # The job restarts from its checkpoint; the rest arrives, including late rows.
    release(5)
    q = ST.start_clean_listings(ST.raw_stream(spark, incoming, 2), rules, checkpoint, log)
    q.awaitTermination()
    streamed = ST.current_clean_listings(spark, log)
    batch = L.clean_listings(tables.listing_items(spark, sf001), rules)
    assert streamed.columns == batch.columns
    assert normalized(streamed.collect()) == normalized(batch.collect())
    # The stored table follows the latest batch.
    assert normalized(spark.table("main_table").collect()) == normalized(batch.collect())


def test_daily_new_listings_stream_counts_late_rows(spark, sf001, scratch_dir):
    rules = tables.region_rules(spark, sf001)
    incoming, release = staged_source(scratch_dir, sf001, 4, reverse=True)
    checkpoint, log = os.path.join(scratch_dir, "ck"), os.path.join(scratch_dir, "log")
    for k in (1, 3, 4):
        release(k)
        ST.start_daily_new_listings(ST.raw_stream(spark, incoming, 1), rules, checkpoint, log).awaitTermination()
    streamed = ST.current_daily_new_listings(spark, log)
    batch = ST.daily_counts(tables.listing_items(spark, sf001), rules)
    assert normalized(streamed.collect()) == normalized(batch.collect())


def test_merge_rescrapes_is_order_independent(spark, sf001, scratch_dir):
    incoming, release = staged_source(scratch_dir, sf001, 3, reverse=True)
    checkpoint, log = os.path.join(scratch_dir, "ck"), os.path.join(scratch_dir, "log")
    release(1)
    ST.start_merge_rescrapes(ST.raw_stream(spark, incoming, 1), checkpoint, log).awaitTermination()
    release(3)
    ST.start_merge_rescrapes(ST.raw_stream(spark, incoming, 1), checkpoint, log).awaitTermination()
    streamed = ST.current_rescrapes(spark, log)
    raw = tables.listing_items(spark, sf001)
    batch = ST.latest_scrapes(raw.repartition(5, F.rand(11)))
    assert streamed.count() == raw.select("id").distinct().count()
    assert normalized(streamed.collect()) == normalized(batch.select(*streamed.columns).collect())


def test_jobs_read_a_table_folder_at_any_address_and_resume(spark, sf001, scratch_dir):
    folder, state = os.path.join(scratch_dir, "in"), os.path.join(scratch_dir, "state")
    os.makedirs(os.path.join(folder, "listing_items.parquet"))
    os.symlink(os.path.join(sf001, "region_rules.parquet"), os.path.join(folder, "region_rules.parquet"))
    files = split_into_files(sf001, scratch_dir, 2)
    for part, file in enumerate(files):
        os.link(file, os.path.join(folder, "listing_items.parquet", f"part-{part}.parquet"))
        streamed = jobs.daily_new_listings_stream(spark, f"file://{folder}", state)
    batch = ST.daily_counts(tables.listing_items(spark, sf001), tables.region_rules(spark, sf001))
    assert normalized(streamed.collect()) == normalized(batch.collect())
    assert streamed.count() > 0
    batches = spark.read.parquet(f"{state}/log").select(upsert_log.BATCH).distinct().count()
    assert batches == 2
    jobs.merge_rescrapes(spark, f"file://{folder}")
    assert spark.table("latest_scrapes").count() == tables.listing_items(spark, sf001).select("id").distinct().count()


def test_compacted_log_resolves_the_same_and_takes_later_batches(spark, sf001, scratch_dir):
    rules = tables.region_rules(spark, sf001)
    incoming, release = staged_source(scratch_dir, sf001, 4)
    checkpoint, log = os.path.join(scratch_dir, "ck"), os.path.join(scratch_dir, "log")
    release(2)
    ST.start_daily_new_listings(ST.raw_stream(spark, incoming, 1), rules, checkpoint, log).awaitTermination()
    compacted = os.path.join(scratch_dir, "log-compacted")
    columns = ["Date", "Region", "listings"]
    upsert_log.compact(spark, log, compacted, ["Date", "Region"], columns)
    assert normalized(ST.current_daily_new_listings(spark, compacted).collect()) == normalized(
        ST.current_daily_new_listings(spark, log).collect()
    )
    release(4)
    ST.start_daily_new_listings(ST.raw_stream(spark, incoming, 1), rules, checkpoint, compacted).awaitTermination()
    batch = ST.daily_counts(tables.listing_items(spark, sf001), rules)
    assert normalized(ST.current_daily_new_listings(spark, compacted).collect()) == normalized(batch.collect())
