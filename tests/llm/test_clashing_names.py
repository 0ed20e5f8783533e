"""Documents with columns named like the ones that the stages add for themselves."""

from pyspark.sql import functions as F

import corpus_pipeline
from tripflow.llm import identifiers


def test_columns_of_any_name_stay(spark):
    # Made-up texts, one with a made-up address.
    rows = [(1, "write to jo@example.org now", "en", "a"), (2, None, "en", "a"), (3, "six words of plain text here", None, None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    for name in ("spans", "part", "copies", "of_doc", "row"):
        documents = documents.withColumn(name, F.lit(7))
    clean = identifiers.redact(documents)
    assert clean.columns == documents.columns
    assert {r.doc_id: (r.text, r.spans, r.row) for r in clean.collect()} == {
        1: ("write to [EMAIL] now", 7, 7), 2: (None, 7, 7), 3: (rows[2][1], 7, 7)}
    mixed = corpus_pipeline.mix(spark, documents.withColumn("copy", F.lit(9)), "")
    assert mixed.columns == [*documents.columns, "copy"]
    assert {(r.part, r.copies) for r in mixed.collect()} == {(7, 7)}
