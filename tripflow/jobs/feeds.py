"""Jobs over JSON feeds (product catalogues, the paged ride API) and the retrieval corpus.

Each registered job takes ``(spark, root)``; tables it writes go to fresh
folders under the session's shared work folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripflow.plans import feeds as fd
from tripflow.plans import retrieval as rt
from tripflow.schemas import schema
from tripflow.session import work_dir
from tripflow.sinks.writers import materialize, write_json, write_replace
from tripflow.sources.files import load_table
from tripflow.sources.paged import Request, resume_pages

PRODUCT_FIELDS = ("brand", "price")
PAYMENT_LABEL = "Credit"
RETRIEVAL_K = 3
SYSTEM_MESSAGE = "Answer using only the context."


def product_field_projection(spark: SparkSession, root: str) -> DataFrame:
    """Every product of every feed with its id and the listed fields ('N/A' when absent), as JSON records."""
    projection = fd.project_fields(fd.products(load_table(spark, root, "product_feeds")), PRODUCT_FIELDS)
    target = work_dir(spark, "products_json")
    write_json(projection, target)
    columns = ", ".join(["feed_id bigint", "product_id bigint", *[f"{f} string" for f in PRODUCT_FIELDS]])
    return spark.read.schema(schema(columns)).json(target)


def product_brand_prices(spark: SparkSession, root: str) -> DataFrame:
    """Average numeric price per brand to two places, highest first."""
    projection = fd.project_fields(fd.products(load_table(spark, root, "product_feeds")))
    return fd.avg_price_by_brand(projection)


def rides_table(spark: SparkSession, root: str) -> DataFrame:
    """Flattened rides of the paged API, stored (replacing any earlier copy)."""
    rides = fd.flatten_rides(load_table(spark, root, "ride_pages"))
    rides = fd.drop_all_null_columns(rides, keep=("page", "record_no"))
    return materialize(rides, work_dir(spark, "rides"))


def paged_rides_load(spark: SparkSession, root: str) -> DataFrame:
    """Rides read page by page up to the first empty page, typed and stored."""
    return rides_table(spark, root)


def load_rides(spark: SparkSession, request: Request, store: str, target: str) -> DataFrame:
    """Load the rides from the API itself: receive the pages still missing in ``store``, then replace the rides at ``target``.

    Returns a report per page. After a failed run, calling it again goes on where that one stopped.
    """
    requests = resume_pages(spark, request, store)
    write_replace(fd.flatten_rides(requests.filter("body is not null")), target)
    return fd.page_report(requests, spark.read.parquet(target))


def paged_rides_date_range(spark: SparkSession, root: str) -> DataFrame:
    """First and last UTC pickup date of the loaded rides."""
    return fd.rides_date_range(rides_table(spark, root))


def paged_payment_share(spark: SparkSession, root: str) -> DataFrame:
    """Percentage of loaded rides paid exactly 'Credit'."""
    return fd.payment_share(rides_table(spark, root), PAYMENT_LABEL)


def paged_total_tips(spark: SparkSession, root: str) -> DataFrame:
    """Sum of tips of the loaded rides, to two places."""
    return fd.total_tips(rides_table(spark, root))


def document_embedding(spark: SparkSession, root: str) -> DataFrame:
    """Embed every documentation chunk and replace the stored index."""
    chunks = load_table(spark, root, "doc_chunks").select("chunk_id", "doc_path", "chunk_no", "text")
    index = rt.embed_texts(chunks, "text").drop("text")
    target = work_dir(spark, "chunk_index")
    write_replace(index, target)
    return spark.read.parquet(target)


def context_retrieval(spark: SparkSession, root: str) -> DataFrame:
    """For each question, the three most similar documentation chunks."""
    return rt.nearest_chunks(load_table(spark, root, "questions"), load_table(spark, root, "doc_chunks"),
                             RETRIEVAL_K)


def prompt_assembly(spark: SparkSession, root: str) -> DataFrame:
    """One prompt per question from the system message, ranked context and the question."""
    questions, chunks = load_table(spark, root, "questions"), load_table(spark, root, "doc_chunks")
    hits = rt.nearest_chunks(questions, chunks, RETRIEVAL_K)
    return rt.build_prompts(questions, hits, chunks, SYSTEM_MESSAGE)


# ---------------------------------------------------------------- the same questions as SQL (DuckDB)

PRODUCT_FIELD_PROJECTION_SQL = """
WITH p AS (
  SELECT feed_id, unnest(CAST(json_extract(body, '$.products') AS JSON[])) AS obj FROM product_feeds)
SELECT feed_id, CAST(json_extract(obj, '$.id') AS BIGINT) AS product_id,
       CASE WHEN json_exists(obj, '$.brand') THEN json_extract_string(obj, '$.brand') ELSE 'N/A' END AS brand,
       CASE WHEN json_exists(obj, '$.price') THEN json_extract_string(obj, '$.price') ELSE 'N/A' END AS price
FROM p
"""

CONTEXT_RETRIEVAL_SQL = f"""
WITH s AS (
  SELECT q.question_id, c.chunk_id,
         list_dot_product(CAST(q.embedding AS DOUBLE[]), CAST(c.embedding AS DOUBLE[]))
         / (sqrt(list_dot_product(CAST(q.embedding AS DOUBLE[]), CAST(q.embedding AS DOUBLE[])))
            * sqrt(list_dot_product(CAST(c.embedding AS DOUBLE[]), CAST(c.embedding AS DOUBLE[])))) AS score
  FROM questions q, doc_chunks c WHERE c.embedding IS NOT NULL),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY question_id ORDER BY score DESC, chunk_id ASC) AS rank FROM s)
SELECT question_id, CAST(rank AS INTEGER) AS rank, chunk_id, score FROM r WHERE rank <= {RETRIEVAL_K}
"""

PROMPT_ASSEMBLY_SQL = f"""
WITH hits AS ({CONTEXT_RETRIEVAL_SQL}),
ctx AS (
  SELECT h.question_id, string_agg('[' || h.rank || '] ' || c.text, chr(10) ORDER BY h.rank) AS lines
  FROM hits h JOIN doc_chunks c USING (chunk_id) GROUP BY h.question_id)
SELECT q.question_id,
       '{SYSTEM_MESSAGE}' || chr(10) || chr(10) || 'Context:' || chr(10) || coalesce(ctx.lines, '')
       || chr(10) || chr(10) || 'Question: ' || q.text AS prompt
FROM questions q LEFT JOIN ctx USING (question_id)
"""
