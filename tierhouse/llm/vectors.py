"""Embedding vectors as whole numbers, so that sums and distances are exact."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    finite = lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))
    return F.coalesce(F.forall(vector, finite), F.lit(False))


def whole_vectors(embeddings: DataFrame, scale: int) -> DataFrame:
    """``vec_id`` and ``vector``, each usable embedding's components times ``scale``, rounded down.

    Components may reach 2**28 after scaling; sums of the squares of much larger ones fail instead of
    wrapping around.
    """
    whole = lambda x: F.floor(x.cast("double") * scale).cast("long")
    rows = embeddings.where(usable(F.col("embedding")))
    return rows.select("vec_id", F.transform("embedding", whole).alias("vector"))
