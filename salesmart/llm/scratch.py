"""Intermediate tables in the folder that the cluster's machines share."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame

from salesmart.session import checkpoint_root


def stored(df: DataFrame) -> DataFrame:
    """Write a table under the session's checkpoint folder and read it back.

    Later steps then survive lost executors without repeating the work, and
    Spark knows the table's real size when it chooses between a broadcast and
    a shuffle join. The files stay until the checkpoint folder is emptied.
    """
    path = f"{checkpoint_root(df.sparkSession)}/table-{uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
