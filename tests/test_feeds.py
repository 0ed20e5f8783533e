"""Product feeds, the paged ride API and retrieval."""

from __future__ import annotations

import json
import tracemalloc
import uuid

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, duckdb_rows
from tripflow.jobs import feeds as job
from tripflow.plans import feeds as fd
from tripflow.plans import retrieval as rt
from tripflow.session import work_dir
from tripflow.sources.paged import resume_pages

CASES = [
    (job.product_field_projection, job.PRODUCT_FIELD_PROJECTION_SQL),
    (job.context_retrieval, job.CONTEXT_RETRIEVAL_SQL),
    (job.prompt_assembly, job.PROMPT_ASSEMBLY_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_statement(spark, sf001, fn, sql):
    assert_same_rows(fn(spark, sf001), sf001, sql)


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_statement_on_odd_rows(spark, odd, fn, sql):
    assert_same_rows(fn(spark, odd), odd, sql)


def test_projection_absent_null_and_text(spark):
    # Made-up feed: absent brand, JSON null brand, quoted price, blanks and non-ASCII kept.
    body = json.dumps({"products": [{"id": 1, "price": 12.5}, {"id": 2, "brand": None, "price": "7.10"},
                                    {"id": 3, "brand": " Škoda ", "price": None}], "total": 3})
    feeds = spark.createDataFrame([(9, body)], "feed_id bigint, body string")
    rows = {r["product_id"]: r for r in fd.project_fields(fd.products(feeds)).collect()}
    assert rows[1]["brand"] == "N/A" and rows[1]["price"] == "12.5"
    assert rows[2]["brand"] is None and rows[2]["price"] == "7.10"
    assert rows[3]["brand"] == " Škoda " and rows[3]["price"] is None


def test_brand_prices_against_brute_force(spark, sf001):
    proj = job.product_field_projection(spark, sf001).collect()
    groups: dict = {}
    for r in proj:
        groups.setdefault(r["brand"], [])
        p = r["price"]
        try:
            if p is not None and p.strip().lstrip("-").replace(".", "", 1).isdigit():
                groups[r["brand"]].append(float(p))
        except AttributeError:
            pass
    got = {r["brand"]: r["avg_price"] for r in job.product_brand_prices(spark, sf001).collect()}
    assert set(got) == set(groups)
    for brand, prices in groups.items():
        if prices:
            assert abs(got[brand] - sum(prices) / len(prices)) <= 0.005 + 1e-9
        else:
            assert got[brand] is None


def test_pages_stop_at_first_empty(spark):
    pages = spark.createDataFrame([(1, "[{}]"), (2, "[{}]"), (3, "[]"), (4, "[{}]")], "page bigint, body string")
    from tripflow.sources.paged import take_pages_until_empty
    assert sorted(r["page"] for r in take_pages_until_empty(pages).collect()) == [1, 2]
    gap = spark.createDataFrame([(1, "[{}]"), (3, "[{}]")], "page bigint, body string")
    assert [r["page"] for r in take_pages_until_empty(gap).collect()] == [1]


def test_paged_rides_load(spark, sf001):
    rides = job.paged_rides_load(spark, sf001)
    assert rides.columns == ["page", "record_no", "vendor_name", "trip_pickup_date_time", "trip_dropoff_date_time",
                             "passenger_count", "trip_distance", "start_lon", "start_lat", "end_lon", "end_lat",
                             "payment_type", "fare_amt", "surcharge", "tip_amt", "tolls_amt", "total_amt"]
    _, rows = duckdb_rows(sf001, """
        WITH p AS (SELECT page, body FROM ride_pages),
             stop AS (SELECT MIN(page) AS s FROM p WHERE body = '[]')
        SELECT SUM(json_array_length(body)) FROM p, stop WHERE page < s""")
    assert rides.count() == rows[0][0]
    assert dict(rides.dtypes)["trip_pickup_date_time"] == "timestamp"


def test_paged_answers(spark, sf001):
    rides = job.rides_table(spark, sf001).collect()
    n = len(rides)
    credit = sum(1 for r in rides if r["payment_type"] == "Credit")
    share = job.paged_payment_share(spark, sf001).collect()[0][0]
    assert abs(share - round(100 * credit / n, 2)) < 1e-9
    tips = job.paged_total_tips(spark, sf001).collect()[0][0]
    assert abs(tips - round(sum(r["tip_amt"] or 0 for r in rides), 2)) < 1e-6
    dr = job.paged_rides_date_range(spark, sf001).collect()[0]
    import datetime as dt
    days = [r["trip_pickup_date_time"].astimezone(dt.timezone.utc).date() for r in rides
            if r["trip_pickup_date_time"] is not None]
    assert dr["start_date"] == min(days) and dr["end_date"] == max(days)


def test_offset_pickups_convert_to_utc(spark):
    # Made-up page of one ride picked up at 22:30 -04:00.
    body = json.dumps([{"Trip_Pickup_DateTime": "2009-06-10T22:30:00-04:00", "Tip_Amt": 1.0}])
    pages = spark.createDataFrame([(1, body), (2, "[]")], "page bigint, body string")
    row = fd.rides_date_range(fd.flatten_rides(pages)).collect()[0]
    assert str(row["start_date"]) == "2009-06-11"


def test_embedding_is_unit_length(spark, sf0001):
    out = job.document_embedding(spark, sf0001)
    norms = out.select(F.aggregate("embedding", F.lit(0.0), lambda a, x: a + x * x).alias("n")).collect()
    assert all(abs(r["n"] - 1.0) < 1e-4 or r["n"] == 0 for r in norms)
    assert out.count() == spark.read.parquet(f"{sf0001}/doc_chunks.parquet").count()


def test_nearest_chunks_blocks_of_questions(spark, sf001, monkeypatch):
    questions = spark.read.parquet(f"{sf001}/questions.parquet")
    chunks = spark.read.parquet(f"{sf001}/doc_chunks.parquet")
    whole = sorted(map(tuple, rt.nearest_chunks(questions, chunks, 3).collect()))
    monkeypatch.setattr(rt, "QUESTION_BLOCK", 20)
    monkeypatch.setattr(rt, "CHUNK_SHARD", 100)
    blocked = sorted(map(tuple, rt.nearest_chunks(questions, chunks, 3).collect()))
    assert [r[:3] for r in whole] == [r[:3] for r in blocked]
    assert all(abs(a[3] - b[3]) < 1e-12 for a, b in zip(whole, blocked))


def test_load_resumes_without_asking_twice(spark, tmp_path):
    """A made-up API of 70 pages; page 66 fails until the flag file exists."""
    from tripflow.sources.paged import PagesMissing, request_with, resume_pages
    flag, asked = tmp_path / "works", tmp_path / "asked"
    asked.mkdir()

    def fetch(page: int) -> str:
        (asked / f"{page}-{uuid.uuid4().hex}").touch()
        if page == 66 and not flag.exists():
            raise OSError("no answer")
        return "[]" if page > 70 else '[{"Total_Amt": 1.5}]'

    with pytest.raises(PagesMissing):
        resume_pages(spark, request_with(fetch), str(tmp_path / "store"), tries=2)
    flag.touch()
    for _ in range(2):
        rows = resume_pages(spark, request_with(fetch), str(tmp_path / "store"), tries=2).collect()
    made = [int(p.name.split("-")[0]) for p in asked.iterdir()]
    assert made.count(66) == 3 and all(made.count(page) == 1 for page in range(1, 129) if page != 66)
    assert len(rows) == len(made) and {r.page for r in rows if r.body != "[]"} == set(range(1, 71))


def test_numbers_stay_as_written(spark):
    # Made-up feed: numbers in several spellings, a text that looks like JSON, escapes, and nested values.
    body = (r'{"products": [{"id": 1, "price": 2.50, "brand": "a \"1.50, 2\" \\"}, {"id":2,"price":12345678.50, "brand": {"n": [1.0,-2]}},'
            r' {"id": 3, "price": 1.5e3, "brand": "7-up"}, {"id": 4, "price": -0.10, "brand": true}], "total": 4}')
    feeds = spark.createDataFrame([(9, body)], "feed_id bigint, body string")
    rows = fd.project_fields(fd.products(feeds)).orderBy("product_id").collect()
    assert [r.price for r in rows] == ["2.50", "12345678.50", "1.5e3", "-0.10"]
    assert [r.brand for r in rows] == ['a "1.50, 2" \\', '{"n":[1.0,-2]}', "7-up", "true"]
    prices = fd.avg_price_by_brand(spark.createDataFrame([("a", "1.5e3"), ("a", "12345678.5")], "brand string, price string"))
    assert prices.first().avg_price == 6173589.25
    with pytest.raises(Exception, match="(?i)malformed"):
        fd.products(feeds.withColumn("body", F.lit('{"products": [{"id": 1'))).collect()


def test_many_pages_take_few_waves(spark):
    """Sixty made-up pages with a first wave of one page: waves grow with what was received."""
    waves = []

    def request(asked):
        waves.append(asked.count())
        return asked.select("page", F.when(F.col("page") <= 60, '[{"vendor_name": "A"}]').otherwise("[]").alias("body"))

    stored = resume_pages(spark, request, work_dir(spark, "test_waves"), wave=1)
    assert len(waves) <= 20 and {r.page for r in stored.collect()} >= set(range(1, 62))


def test_scores_of_a_whole_block_take_little_memory():
    rng = np.random.default_rng(0)
    asked, held = (pd.DataFrame({name: np.arange(n), "embedding": list(rng.standard_normal((n, 8)))})
                   for name, n in (("question_id", rt.QUESTION_BLOCK), ("chunk_id", rt.CHUNK_SHARD)))
    tracemalloc.start()
    best = rt._best_of_shard(3)(asked, held)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(best) == 3 * rt.QUESTION_BLOCK and best["question_id"].is_monotonic_increasing and peak < 64 << 20
