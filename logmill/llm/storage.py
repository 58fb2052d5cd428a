"""Tables that an operator writes once and reads several times."""

from __future__ import annotations

from pyspark.sql import DataFrame

from logmill.session import run_dir, session_conf

#: Bytes of the texts that a Python function gets at a time.  With a limit on their number alone, a
#: batch and all that a task derives from it would grow with the length of the texts.
TEXT_BATCH_BYTES = 4 << 20


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the session's shared folder and read back.

    Later steps scan the written rows: nothing is computed twice, the plan behind ``df`` is
    cut, and a lost executor costs only the tasks it was running.
    """
    path = f"{run_dir(df.sparkSession, name)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_from_texts(df: DataFrame, name: str) -> DataFrame:
    """``stored`` for what Python functions make of texts: they get batches of about ``TEXT_BATCH_BYTES``."""
    with session_conf(df.sparkSession, **{"spark.sql.execution.arrow.maxBytesPerBatch": str(TEXT_BATCH_BYTES)}):
        return stored(df, name)
