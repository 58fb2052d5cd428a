"""How stored tables are computed."""

import pyarrow as pa
from pyspark.sql import functions as F

from logmill.llm.storage import stored_from_texts


def test_long_texts_reach_python_in_small_batches(spark):
    docs = spark.range(0, 3000, 1, 1).select(F.repeat(F.lit("word "), 2000).alias("text"))  # 30 MB in one task

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows]), pa.array([batch.nbytes])], names=["n", "size"])

    rows, largest = stored_from_texts(docs.mapInArrow(sizes, "n long, size long"), "sizes").agg(F.sum("n"), F.max("size")).first()
    assert rows == 3000
    assert largest < 8 << 20
