"""Documents made ready for language-model training, stage by stage.

Toxic and poor documents go, one document of each near-duplicate group stays, secrets
are masked, and what is left is packed into training sequences. Each stage is written
as Parquet and read again by the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scan_catalog.llm.near_text import keep_one_of_each_group
from scan_catalog.llm.packing import pack_tokens
from scan_catalog.llm.quality import keep_good_documents
from scan_catalog.llm.secrets import mask_secrets
from scan_catalog.llm.storage import saved
from scan_catalog.llm.toxicity import drop_toxic

STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", keep_good_documents),
    ("near duplicates", keep_one_of_each_group),
    ("secrets", mask_secrets),
    ("packing", pack_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the whole document table; returns the packed pieces with their token ids."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
