"""Jobs over embedding vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparkprep.operators.neighbours import nearest_neighbours
from sparkprep.session import prepare, read_table


def embeddings_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest neighbours of every vector."""
    return nearest_neighbours(spark, read_table(prepare(spark), data_dir, "embeddings"), "vec_id", "embedding")
