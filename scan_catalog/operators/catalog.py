"""Catalog sync: bringing the image catalog up to date with a walk of the file share.

The catalog never forgets a path. A sync refreshes the modification time of
known paths whose time changed (in either direction), adds unknown paths with
no document name, and keeps everything else, including rows whose file has
gone. Paths are compared by ``text_key``; stored spellings are kept.

The merge is a pure function of (catalog, staging): one full outer join of the
catalog's paths with a staging table that holds one row per key, so the catalog is
shuffled once. Rows without a path bypass the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scan_catalog.defaults import DOCUMENT_NAME_PATTERN
from scan_catalog.functions import file_name, folder, text_key

CATALOG_COLUMNS = ("image", "file_name", "date_modified", "document_name")
LISTING_COLUMNS = ("full_name", "file_name", "last_write_time", "load_date", "length")


class DuplicateStagingKeys(ValueError):
    """Two staging rows share a path key, which would make the merge ambiguous."""


def latest_walk(listing: DataFrame) -> DataFrame:
    """Rows of the walk with the greatest ``load_date`` (staging for a sync).

    The greatest load date is a scalar subquery, evaluated once; the filter
    then runs in the same scan.
    """
    newest = listing.select(F.max("load_date")).scalar()
    return listing.where(F.col("load_date") == newest)


def stamp_inventory(files: DataFrame, load_date) -> DataFrame:
    """Shape a file listing as a staging walk stamped with the run's single load time.

    ``files`` has ``path`` (full path), ``modified`` and ``size``; the load time is
    one literal for the whole run, taken once by the caller.
    """
    return files.select(
        F.col("path").alias("full_name"),
        file_name("path").alias("file_name"),
        F.col("modified").alias("last_write_time"),
        F.lit(load_date).cast("timestamp_ntz").alias("load_date"),
        F.col("size").cast("long").alias("length"),
    )


def duplicate_inventory_keys(listing: DataFrame) -> DataFrame:
    """Per load and path key, groups listed more than once: ``load_date, path_key, n_rows, n_distinct``."""
    keyed = listing.withColumn("path_key", text_key("full_name"))
    return (
        keyed.groupBy("load_date", "path_key")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct(F.struct(*[F.col(c) for c in LISTING_COLUMNS])).alias("n_distinct"),
        )
        .where(F.col("n_rows") > 1)
    )


def staging_by_key(staging: DataFrame, *more: str, checked: bool = False) -> DataFrame:
    """One row per non-NULL staging key, with the columns ``more``; the plan raises if a key is held by two rows.

    The check runs inside the query (``raise_error``), so nothing downstream is
    written when it fires. With ``checked``, ``check_unique_staging`` has passed the same
    rows, so they are neither grouped nor checked again.
    """
    keyed = staging.where(F.col("full_name").isNotNull()).withColumn("__key", text_key("full_name"))
    if checked:
        return keyed.select("__key", "full_name", "file_name", "last_write_time", *more)
    grouped = keyed.groupBy("__key").agg(
        F.count(F.lit(1)).alias("__n"),
        F.first("full_name").alias("full_name"),
        F.first("file_name").alias("file_name"),
        F.first("last_write_time").alias("last_write_time"),
        *[F.first(c).alias(c) for c in more],
    )
    guard = F.when(
        F.col("__n") > 1,
        F.raise_error(F.concat(F.lit("duplicate staging path key: "), F.col("__key"))),
    ).otherwise(F.lit(True))
    return grouped.where(guard).drop("__n")


def check_unique_staging(staging: DataFrame) -> None:
    """Eagerly reject duplicate staging keys before anything is merged or written.

    Hashes of the keys are counted first, as they are much shorter than paths. Only if
    one repeats are the keys themselves compared.
    """
    keys = staging.where(F.col("full_name").isNotNull()).select(text_key("full_name").alias("path_key"))
    if keys.groupBy(F.xxhash64("path_key")).count().where(F.col("count") > 1).isEmpty():
        return
    dupes = (
        keys.groupBy("path_key")
        .count()
        .where(F.col("count") > 1)
        .limit(5)
        .collect()
    )
    if dupes:
        keys = ", ".join(repr(r["path_key"]) for r in dupes)
        raise DuplicateStagingKeys(f"staging holds paths more than once: {keys}")


def _changes(date_modified: Column, last_write_time: Column) -> Column:
    """A staged time changes a catalog time only when both are known and differ."""
    return date_modified.isNotNull() & last_write_time.isNotNull() & (date_modified != last_write_time)


def merge_catalog(catalog: DataFrame, staging: DataFrame, carried: tuple[str, ...] = (), checked: bool = False) -> DataFrame:
    """Upsert ``staging`` into ``catalog``: update changed times, insert new paths, delete nothing.

    Returns the new catalog (``image, file_name, date_modified, document_name``), with
    the columns ``carried`` of the old one, which are NULL for inserted rows.
    Staging keys must be unique; the query fails otherwise. After ``check_unique_staging``
    has passed the same rows, ``checked`` saves grouping them again. Running the merge
    again on its own output with the same staging changes nothing.

    Plan: one full outer join of the catalog rows that have a path with the
    staged keys yields, row by row, either a kept catalog row (time updated or
    not) or a staged key no catalog row holds (inserted), so the catalog is
    shuffled once. Rows without a path match nothing; they bypass the join and
    are appended, so they never gather in one partition.
    """
    staged = staging_by_key(staging, checked=checked).select(
        F.col("__key"),
        F.col("full_name").alias("__s_name"),
        F.col("file_name").alias("__s_file"),
        F.col("last_write_time").alias("__s_time"),
        F.lit(True).alias("__staged"),
    )
    named = catalog.where(F.col("image").isNotNull()).select(
        *CATALOG_COLUMNS, *carried, text_key("image").alias("__key"), F.lit(True).alias("__in_catalog")
    )
    both = named.join(staged, "__key", "full_outer")
    in_catalog = F.col("__in_catalog").isNotNull()
    merged = both.select(
        F.when(in_catalog, F.col("image")).otherwise(F.col("__s_name")).alias("image"),
        F.when(in_catalog, F.col("file_name")).otherwise(F.col("__s_file")).alias("file_name"),
        F.when(~in_catalog, F.col("__s_time"))
        .when(_changes(F.col("date_modified"), F.col("__s_time")), F.col("__s_time"))
        .otherwise(F.col("date_modified"))
        .alias("date_modified"),
        F.when(in_catalog, F.col("document_name")).alias("document_name"),
        *carried,
    )
    pathless_catalog = catalog.where(F.col("image").isNull()).select(*CATALOG_COLUMNS, *carried)
    pathless_staging = staging.where(F.col("full_name").isNull()).select(
        F.col("full_name").alias("image"),
        "file_name",
        F.col("last_write_time").alias("date_modified"),
        F.lit(None).cast("string").alias("document_name"),
    )
    return merged.unionByName(pathless_catalog).unionByName(pathless_staging, allowMissingColumns=True)


def catalog_changes(catalog: DataFrame, staging: DataFrame) -> DataFrame:
    """What ``merge_catalog`` would insert or update, without the rows that it leaves as they are.

    ``change`` (``insert`` or ``update``), ``image, file_name, document_name`` as the catalog
    stores them, and the times ``date_before`` and ``date_after``. Repeated catalog rows give a
    row each. Staging keys must be unique; the query fails otherwise.
    """
    staged = staging_by_key(staging).select("__key", *[F.col(c).alias(f"__s_{c}") for c in ("full_name", "file_name", "last_write_time")])
    named = catalog.where(F.col("image").isNotNull()).select(*CATALOG_COLUMNS, text_key("image").alias("__key"))
    pathless = staging.where(F.col("full_name").isNull()).select(
        F.lit(None).cast("string").alias("__key"), *[F.col(c).alias(f"__s_{c}") for c in ("full_name", "file_name", "last_write_time")]
    )
    both = named.join(staged, "__key", "right").unionByName(pathless, allowMissingColumns=True)
    new = F.col("image").isNull()
    changed = both.where(new | _changes(F.col("date_modified"), F.col("__s_last_write_time")))
    return changed.select(
        F.when(new, "insert").otherwise("update").alias("change"),
        F.when(new, F.col("__s_full_name")).otherwise(F.col("image")).alias("image"),
        F.when(new, F.col("__s_file_name")).otherwise(F.col("file_name")).alias("file_name"),
        "document_name",
        F.col("date_modified").alias("date_before"),
        F.col("__s_last_write_time").alias("date_after"),
    )

def new_files(catalog: DataFrame, staging: DataFrame) -> DataFrame:
    """Staging rows whose path key no catalog row holds; repeated staging rows stay repeated."""
    catalog_keys = catalog.where(F.col("image").isNotNull()).select(text_key("image").alias("__key")).distinct()
    keyed = staging.withColumn("__key", text_key("full_name"))
    return keyed.join(catalog_keys, "__key", "left_anti").select("full_name", "file_name", "last_write_time", "length")


def changed_files(catalog: DataFrame, staging: DataFrame) -> DataFrame:
    """Pairs of catalog and staging rows with equal keys whose known times differ."""
    c = catalog.where(F.col("image").isNotNull() & F.col("date_modified").isNotNull()).select(
        "image", "date_modified", text_key("image").alias("__key")
    )
    s = staging.where(F.col("last_write_time").isNotNull()).select(
        "full_name", "last_write_time", text_key("full_name").alias("__key")
    )
    pairs = c.join(s, "__key", "inner").where(F.col("date_modified") != F.col("last_write_time"))
    return pairs.select(
        "image", "full_name", "date_modified", "last_write_time", (F.col("last_write_time") > F.col("date_modified")).alias("newer")
    )


def vanished_rows(catalog: DataFrame, staging: DataFrame) -> DataFrame:
    """Catalog rows whose path key no staging row holds; the sync keeps them, this lists them."""
    staged_keys = staging.where(F.col("full_name").isNotNull()).select(text_key("full_name").alias("__key")).distinct()
    keyed = catalog.where(F.col("image").isNotNull()).withColumn("__key", text_key("image"))
    return keyed.join(staged_keys, "__key", "left_anti").select(*CATALOG_COLUMNS)


def sync_report(catalog: DataFrame, staging: DataFrame) -> DataFrame:
    """One row summarising a sync: staged, inserted, updated, unchanged, missing and resulting rows.

    One full outer join of the catalog rows that have a path with the staged
    keys classifies every row, so the catalog is shuffled once. Rows without a
    path on either side can match nothing; they stay out of the join (where
    they would all share one partition) and are counted by scalar subqueries.
    """
    staged = staging_by_key(staging).select(F.col("__key"), F.col("last_write_time").alias("__s_time"), F.lit(True).alias("__staged"))
    named = catalog.where(F.col("image").isNotNull()).select(
        "date_modified", text_key("image").alias("__key"), F.lit(True).alias("__in_catalog")
    )
    both = named.join(staged, "__key", "full_outer")
    in_catalog = F.col("__in_catalog").isNotNull()
    is_staged = F.col("__staged").isNotNull()
    changes = _changes(F.col("date_modified"), F.col("__s_time"))
    stats = both.agg(
        F.count_if(in_catalog).alias("__named"),
        F.count_if(in_catalog & is_staged & changes).alias("n_updated"),
        F.count_if(in_catalog & is_staged & ~changes).alias("n_unchanged"),
        F.count_if(in_catalog & ~is_staged).alias("n_missing"),
        F.count_if(~in_catalog & is_staged).alias("__new_keys"),
    )
    n_staged = staging.select(F.count(F.lit(1))).scalar()
    n_pathless_staged = staging.select(F.count_if(F.col("full_name").isNull())).scalar()
    n_pathless_catalog = catalog.select(F.count_if(F.col("image").isNull())).scalar()
    n_inserted = F.col("__new_keys") + n_pathless_staged
    return stats.select(
        n_staged.alias("n_staged"),
        n_inserted.alias("n_inserted"),
        "n_updated",
        "n_unchanged",
        "n_missing",
        (F.col("__named") + n_pathless_catalog + n_inserted).alias("n_after"),
    )


def key_collisions(catalog: DataFrame) -> DataFrame:
    """Catalog path keys held by more than one row: rows, raw spellings and document keys per key."""
    rows = catalog.where(F.col("image").isNotNull())
    return (
        rows.groupBy(text_key("image").alias("image_key"))
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("image").alias("n_spellings"),
            F.count_distinct(text_key("document_name")).alias("n_documents"),
        )
        .where(F.col("n_rows") > 1)
    )


def stale_file_names(catalog: DataFrame) -> DataFrame:
    """Catalog rows whose stored file name differs (case counting) from the name in their path."""
    rows = catalog.where(F.col("image").isNotNull()).select("image", "file_name", file_name("image").alias("actual_name"))
    return rows.where(~F.col("file_name").eqNullSafe(F.col("actual_name")))


def unlinked_by_folder(catalog: DataFrame) -> DataFrame:
    """Per folder, catalog images still without a document name: count, oldest and newest time."""
    rows = catalog.where(F.col("image").isNotNull() & F.col("document_name").isNull())
    return rows.groupBy(folder("image", none_value="").alias("folder")).agg(
        F.count(F.lit(1)).alias("n_images"), F.min("date_modified").alias("oldest"), F.max("date_modified").alias("newest")
    )


def link_by_name(catalog: DataFrame, surveys: DataFrame, pattern: str = DOCUMENT_NAME_PATTERN) -> DataFrame:
    """Fill a missing document name from the start of the file name when a survey carries it.

    The candidate is the first group of ``pattern`` matched at the start of the
    name part of ``image``; it is used only if some survey's document key equals
    the lower-cased candidate. Existing names never change; ``filled`` flags
    the rows named here.
    """
    candidate = F.regexp_extract(file_name("image"), pattern, 1)
    rows = catalog.select(*CATALOG_COLUMNS).withColumn(
        "__cand",
        F.when(F.col("document_name").isNull() & F.col("image").isNotNull() & (candidate != ""), candidate),
    )
    survey_keys = surveys.where(F.col("document_name").isNotNull()).select(text_key("document_name").alias("__key")).distinct()
    # Only rows with a candidate are joined; the others would all meet under one NULL key.
    tried = rows.where(F.col("__cand").isNotNull()).join(survey_keys, F.lower(F.col("__cand")) == F.col("__key"), "left")
    rest = rows.where(F.col("__cand").isNull()).withColumn("__key", F.lit(None).cast("string"))
    filled = F.col("__key").isNotNull()
    return tried.unionByName(rest).select(
        "image",
        "file_name",
        "date_modified",
        F.when(filled, F.col("__cand")).otherwise(F.col("document_name")).alias("document_name"),
        filled.alias("filled"),
    )


def walk_summary(listing: DataFrame) -> DataFrame:
    """Per walk of the share: its size, and the path keys it added or lost against the walk before it.

    ``load_date, n_rows, n_paths, n_bytes, previous_load_date, n_added, n_lost``.
    ``n_paths`` counts distinct non-NULL path keys; ``n_added`` counts keys of
    the walk missing from the previous one and ``n_lost`` the reverse; both are
    NULL for the first walk. A walk that stopped early shows as a large
    ``n_lost`` before its rows are merged.

    Plan: the sorted list of walk dates is a scalar subquery (one value per
    walk, combined map-side). Each path key gathers the set of walks it
    appears in, which is bounded by the number of walks, and checks the
    neighbouring walks against it; the per-walk counts are then summed. No
    step partitions by load date, which has only a few values.
    """
    walks = listing.select(F.array_sort(F.collect_set("load_date"))).scalar()
    per_key = (
        listing.where(F.col("full_name").isNotNull())
        .groupBy(text_key("full_name").alias("__key"))
        .agg(F.collect_set("load_date").alias("__dates"))
    )
    position = F.array_position(walks, F.col("load_date")).cast("int")
    previous = F.get(walks, position - 2)
    following = F.get(walks, position)
    marks = per_key.select("__dates", F.explode("__dates").alias("load_date")).select(
        F.explode(
            F.array(
                F.struct(
                    F.col("load_date").alias("walk"),
                    F.lit(1).alias("path"),
                    (previous.isNotNull() & ~F.array_contains("__dates", previous)).cast("int").alias("added"),
                    F.lit(0).alias("lost"),
                ),
                F.struct(
                    following.alias("walk"),
                    F.lit(0).alias("path"),
                    F.lit(0).alias("added"),
                    (~F.array_contains("__dates", following)).cast("int").alias("lost"),
                ),
            )
        ).alias("m")
    )
    changes = (
        marks.where(F.col("m.walk").isNotNull())
        .groupBy(F.col("m.walk").alias("load_date"))
        .agg(F.sum("m.path").alias("__paths"), F.sum("m.added").alias("__added"), F.sum("m.lost").alias("__lost"))
    )
    totals = listing.groupBy("load_date").agg(F.count(F.lit(1)).alias("n_rows"), F.sum("length").alias("n_bytes"))
    previous_walk = F.get(walks, F.array_position(walks, F.col("load_date")).cast("int") - 2)
    has_previous = F.col("previous_load_date").isNotNull()
    return (
        totals.join(changes, "load_date", "left")
        .withColumn("previous_load_date", previous_walk)
        .select(
            "load_date",
            "n_rows",
            F.coalesce("__paths", F.lit(0)).cast("long").alias("n_paths"),
            "n_bytes",
            "previous_load_date",
            F.when(has_previous, F.coalesce("__added", F.lit(0))).cast("long").alias("n_added"),
            F.when(has_previous, F.coalesce("__lost", F.lit(0))).cast("long").alias("n_lost"),
        )
    )
