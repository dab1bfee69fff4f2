"""Suggestions for misspelled document names, found without comparing every name to every other."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scan_catalog.defaults import DOCUMENT_NAME_PATTERN
from scan_catalog.functions import file_name, text_key


def shortened(key: Column) -> Column:
    """The key itself and every text that it becomes without one of its characters.

    Two keys that are one edit apart always share one of these.
    """
    places = F.when(F.length(key) > 0, F.sequence(F.lit(1), F.length(key))).otherwise(F.array().cast("array<int>"))
    return F.array_distinct(
        F.concat(F.array(key), F.transform(places, lambda i: F.concat(F.substring(key, F.lit(1), i - 1), F.substring(key, i + 1, F.length(key)))))
    )


def one_edit_apart(a: Column, b: Column) -> Column:
    """True for texts that differ by one character inserted, removed or replaced, or by two neighbours swapped."""
    steps = F.levenshtein(a, b)

    def swapped(i: Column) -> Column:
        return F.concat(F.substring(a, F.lit(1), i - 1), F.substring(a, i + 1, F.lit(1)), F.substring(a, i, F.lit(1)), F.substring(a, i + 2, F.length(a))) == b

    # Only texts of at least two characters can be two steps apart at equal length.
    may_swap = (steps == 2) & (F.length(a) == F.length(b))
    return (steps == 1) | (may_swap & F.exists(F.sequence(F.lit(1), F.greatest(F.length(a) - 1, F.lit(1))), swapped))


def suggest_document_names(catalog: DataFrame, surveys: DataFrame, pattern: str = DOCUMENT_NAME_PATTERN) -> DataFrame:
    """Names that only images carry beside names that only surveys carry, one edit apart.

    ``image_key, survey_key, n_images, n_surveys``. An image without a document name goes by
    the start of its file name, as ``link_by_name`` reads it. Names are counted before they
    are compared, so a name that many images carry costs no more than any other.
    """
    candidate = F.regexp_extract(file_name("image"), pattern, 1)
    name = F.coalesce("document_name", F.when(candidate != "", candidate))
    images = catalog.select(text_key(name).alias("key")).where("key is not null").groupBy("key").agg(F.count("*").alias("n_images"))
    named = surveys.select(text_key("document_name").alias("key")).where("key is not null").groupBy("key").agg(F.count("*").alias("n_surveys"))
    both = images.join(named, "key", "full_outer")
    stray = both.where("n_surveys is null").select(F.col("key").alias("image_key"), "n_images", F.explode(shortened(F.col("key"))).alias("__short"))
    bare = both.where("n_images is null").select(F.col("key").alias("survey_key"), "n_surveys", F.explode(shortened(F.col("key"))).alias("__short"))
    near = stray.join(bare, "__short").drop("__short").distinct()
    return near.where(one_edit_apart(F.col("image_key"), F.col("survey_key"))).select("image_key", "survey_key", "n_images", "n_surveys")
