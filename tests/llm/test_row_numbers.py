"""Row numbers stay with their rows when a table is split differently from one scan to the next."""

import tempfile

import pytest
from pyspark.sql import functions as F
from martforge.llm.language_model import score_texts
from martforge.llm.mixing import mix_documents, mix_report


@pytest.mark.parametrize("made", [mix_report, mix_documents, lambda docs: score_texts(docs, F.lit(True))])
def test_joins_read_stored_row_numbers(spark, made):
    docs = spark.createDataFrame([(1, "a b c", "x"), (2, "d e", "y")], "doc_id long, text string, source string")
    assert "monotonically_increasing_id" not in made(docs)._jdf.queryExecution().analyzed().toString()
