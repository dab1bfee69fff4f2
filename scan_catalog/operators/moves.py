"""Files that moved or were renamed on the share, found by comparing two walks.

A path that is gone and a path that is new belong together when nothing else could: each
is the only one with its name, time and length, or else with its time and length. Counting
candidates for each such combination finds these pairs without comparing paths to paths.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scan_catalog.functions import text_key
from scan_catalog.operators.catalog import CATALOG_COLUMNS, staging_by_key
from scan_catalog.sources.storage import save

_SIDES = ("old", "new")


def moved_files(old_walk: DataFrame, new_walk: DataFrame, checked: bool = False, work_dir: str | None = None) -> DataFrame:
    """``old_name, new_name, new_file_name, same_name`` of every file that has another path in the new walk.

    Path keys must be unique within a walk; the query fails otherwise. ``checked`` says that
    ``check_unique_staging`` has passed both walks. Files whose time, length or name is NULL
    agree with none. With ``work_dir``, a new folder, the files that have no equal path are
    saved there once; otherwise both walks are joined for each of the two ways to pair.
    """
    columns = ("full_name", "file_name", "last_write_time", "length")

    def side(walk: DataFrame, name: str) -> DataFrame:
        keyed = staging_by_key(walk, "length", checked=checked)
        return keyed.select("__key", F.struct(*columns).alias(name))

    both = side(old_walk, "old").join(side(new_walk, "new"), "__key", "full_outer")
    apart = both.where(F.col("old").isNull() | F.col("new").isNull())
    file = F.coalesce("old", "new")
    known = file["last_write_time"].isNotNull() & file["length"].isNotNull()
    alike = apart.where(known).groupBy(
        F.lower(file["file_name"]).alias("name"), file["last_write_time"].alias("time"), file["length"].alias("length")
    )
    by_name = alike.agg(*[x for s in _SIDES for x in (F.count(s).alias(f"n_{s}"), F.max(s).alias(s))])
    if work_dir:
        by_name = save(by_name, work_dir)
    single: Column = (F.col("n_old") == 1) & (F.col("n_new") == 1)
    same_name = single & F.col("name").isNotNull()
    rest = by_name.where(~same_name).groupBy("time", "length")
    by_content = rest.agg(*[x for s in _SIDES for x in (F.sum(f"n_{s}").alias(f"n_{s}"), F.max(s).alias(s))]).where(single)

    def pairs(found: DataFrame, named: bool) -> DataFrame:
        return found.select(
            F.col("old.full_name").alias("old_name"),
            F.col("new.full_name").alias("new_name"),
            F.col("new.file_name").alias("new_file_name"),
            F.lit(named).alias("same_name"),
        )

    return pairs(by_name.where(same_name), True).unionByName(pairs(by_content, False))


def repath_catalog(catalog: DataFrame, moves: DataFrame) -> DataFrame:
    """The catalog with the new paths of moved files, and ``moved_from``: the former path of these rows, else NULL.

    Document names stay, so an image keeps the links that staff gave it.
    """
    targets = moves.select(text_key("old_name").alias("__moved"), "new_name", "new_file_name")
    named = catalog.where(F.col("image").isNotNull()).join(targets, text_key("image") == F.col("__moved"), "left")
    moved = F.col("__moved").isNotNull()
    repathed = named.select(
        # Never NULL, which the last value tells the planner: looking for rows without a path then skips this join.
        F.coalesce("new_name", "image", F.lit("")).alias("image"),
        F.when(moved, F.col("new_file_name")).otherwise(F.col("file_name")).alias("file_name"),
        "date_modified",
        "document_name",
        F.when(moved, F.col("image")).alias("moved_from"),
    )
    return repathed.unionByName(catalog.where(F.col("image").isNull()).select(*CATALOG_COLUMNS), allowMissingColumns=True)
