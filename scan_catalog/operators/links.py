"""Link publishing: ranking a document's images and attaching them to surveys.

A survey polygon names a document; the catalog holds many images per
document. Publishing gives every survey its document's first ``n`` images, in
a fixed order, as web links in columns ``hyperlink1..n``. Names and paths are
compared by ``text_key`` (case and trailing spaces ignored, accents kept).

Plan shape: the top-``n`` filter on ``row_number`` lets Spark cut each group to
``n`` rows inside every map task before the shuffle (a partial
``WindowGroupLimit``), so even a document holding a large share of the
catalog shuffles at most ``n`` rows per input partition. The wide table has one
row per document and joins to surveys with an ordinary equi-join that adaptive
execution can turn into a broadcast when it proves small at run time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scan_catalog.functions import (
    cast_oid,
    extension,
    file_name,
    html_escape,
    is_copy_name,
    is_scan,
    normalize_link,
    path_to_url,
    pdf_output_path,
    rewrite_extension,
    strip_prefix,
    text_key,
)
from scan_catalog.operators.ranking import number_rows_within

SURVEY_COLUMNS = (
    "survey_id",
    "shape",
    "client",
    "survey_date",
    "survey_year",
    "firm",
    "surveyor_key",
    "book_page",
)


def link_columns(n: int, prefix: str = "hyperlink") -> list[str]:
    return [f"{prefix}{i}" for i in range(1, n + 1)]


def publishing_order(image: str = "image") -> list[Column]:
    """Images are published by path key, then raw path, in code-point order; NULL first."""
    return [text_key(image).asc_nulls_first(), F.col(image).asc_nulls_first()]


def named_images(catalog: DataFrame) -> DataFrame:
    """Catalog rows that carry a document name, keyed by ``document_key``."""
    return catalog.where(F.col("document_name").isNotNull()).select(
        text_key("document_name").alias("document_key"), "image"
    )


def rank_images(catalog: DataFrame) -> DataFrame:
    """Number every named catalog image within its document: ``document_key, rn, image``.

    No cap, so the whole group is numbered; hot documents are split across
    tasks by ``number_rows_within`` instead of landing on one core.
    """
    ranked = number_rows_within(named_images(catalog), ["document_key"], publishing_order("image"), "rn")
    return ranked.select("document_key", "rn", "image")


def top_links(catalog: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` images of each document: ``document_key, rn, image`` with ``rn <= n``."""
    w = Window.partitionBy("document_key").orderBy(*publishing_order("image"))
    return named_images(catalog).withColumn("rn", F.row_number().over(w)).where(F.col("rn") <= n)


def widen_links(ranked: DataFrame, value: Column, n: int = 10, key: str = "document_key", prefix: str = "hyperlink") -> DataFrame:
    """Pivot ranks ``1..n`` into columns ``{prefix}1..n`` (missing places NULL), one row per key.

    ``value`` is evaluated only on the at most ``n`` rows per key that survive
    the rank filter.
    """
    aggs = [F.max(F.when(F.col("rn") == i, value)).alias(name) for i, name in enumerate(link_columns(n, prefix), start=1)]
    return ranked.groupBy(key).agg(*aggs)


def document_links_wide(catalog: DataFrame, root: str, base_url: str, n: int = 10) -> DataFrame:
    """One row per document key: ``document_key, n_images, hyperlink1..n``.

    ``n_images`` counts every named row of the document, repeats and rows
    beyond ``n`` included.
    """
    wide = widen_links(top_links(catalog, n), path_to_url("image", root, base_url), n)
    counts = named_images(catalog).groupBy("document_key").agg(F.count(F.lit(1)).alias("n_images"))
    return counts.join(wide, "document_key", "inner").select("document_key", "n_images", *link_columns(n))


def attach_links(surveys: DataFrame, wide: DataFrame, n: int = 10) -> DataFrame:
    """Left-join link columns onto surveys by document key; every survey stays exactly once.

    ``wide`` must have one row per ``document_key``.
    """
    keyed = surveys.withColumn("__survey_key", text_key("document_name"))
    links = wide.select(F.col("document_key").alias("__link_key"), *link_columns(n))
    return keyed.join(links, F.col("__survey_key") == F.col("__link_key"), "left").drop("__survey_key", "__link_key")


def hyperlinked_surveys(surveys: DataFrame, catalog: DataFrame, root: str, base_url: str, n: int = 10) -> DataFrame:
    """Each survey with up to ``n`` ordered web links to its document's scans.

    Columns: ``oid`` (object id narrowed to 32 bits; the query fails on
    overflow), the survey attributes, and ``hyperlink1..n``.
    """
    wide = widen_links(top_links(catalog, n), path_to_url("image", root, base_url), n)
    projected = surveys.select("object_id", *SURVEY_COLUMNS, "document_name")
    joined = attach_links(projected, wide, n)
    return joined.select(cast_oid("object_id").alias("oid"), *SURVEY_COLUMNS, *link_columns(n))


def survey_image_urls(surveys: DataFrame, catalog: DataFrame, root: str, base_url: str) -> DataFrame:
    """Every image of every survey's document with its page position, without the cap.

    ``object_id, rn, url``: one row per (survey, catalog row) pair with equal,
    non-NULL document keys.
    """
    ranked = rank_images(catalog)
    keyed = surveys.where(F.col("document_name").isNotNull()).select(
        "object_id", text_key("document_name").alias("document_key")
    )
    return keyed.join(ranked, "document_key", "inner").select(
        "object_id", "rn", path_to_url("image", root, base_url).alias("url")
    )


def popup_html(links: list[Column]) -> Column:
    """Anchor list for the map popup: ``<a href="U">N</a><br />`` per non-NULL link, in order.

    ``N`` is the text after the last separator of ``U``; both are HTML-escaped.
    """
    anchors = F.filter(F.array(*links), lambda u: u.isNotNull())
    rendered = F.transform(
        anchors,
        lambda u: F.concat(F.lit('<a href="'), html_escape(u), F.lit('">'), html_escape(file_name(u)), F.lit("</a><br />")),
    )
    return F.array_join(rendered, "")


def survey_popups(surveys: DataFrame, catalog: DataFrame, root: str, base_url: str, n: int = 10) -> DataFrame:
    """``object_id, popup_html`` for every survey, from its published links."""
    wide = widen_links(top_links(catalog, n), path_to_url("image", root, base_url), n)
    joined = attach_links(surveys.select("object_id", "document_name"), wide, n)
    return joined.select("object_id", popup_html([F.col(c) for c in link_columns(n)]).alias("popup_html"))


# ---------------------------------------------------------------------------
# Exact-name variant: the notebook matches survey and catalog names as written.
# ---------------------------------------------------------------------------


def join_documents(surveys: DataFrame, catalog: DataFrame, match_nulls: bool = False) -> DataFrame:
    """Many-to-many pairs of surveys and catalog images with exactly equal document names.

    Case, spaces and accents count; NULL matches NULL only with ``match_nulls``.
    """
    s = surveys.select("object_id", "survey_id", F.col("document_name").alias("__s_name"))
    c = catalog.select("image", "file_name", "date_modified", F.col("document_name").alias("__c_name"))
    cond = F.col("__s_name").eqNullSafe(F.col("__c_name")) if match_nulls else F.col("__s_name") == F.col("__c_name")
    return s.join(c, cond, "inner").select(
        "object_id", "survey_id", F.col("__s_name").alias("document_name"), "image", "file_name", "date_modified"
    )


def collect_links(surveys: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per exact document name carried by a survey: its distinct non-NULL images in publishing order.

    ``document_name, links, n_links``. The catalog is first reduced to distinct
    (name, image) pairs, which collapses repeats before any shuffle of the
    lists; a survey name shared by many surveys still yields one list.
    """
    names = surveys.where(F.col("document_name").isNotNull()).select("document_name").distinct()
    pairs = catalog.where(F.col("document_name").isNotNull()).select("document_name", "image").distinct()
    matched = pairs.join(names, "document_name", "left_semi")
    lists = matched.groupBy("document_name").agg(
        F.array_sort(
            F.collect_list(F.when(F.col("image").isNotNull(), F.struct(text_key("image").alias("k"), F.col("image").alias("v"))))
        ).alias("__sorted")
    )
    return lists.select(
        "document_name",
        F.transform("__sorted", lambda e: e["v"]).alias("links"),
        F.size("__sorted").cast("int").alias("n_links"),
    )


def filter_many_links(lists: DataFrame, more_than: int = 6) -> DataFrame:
    """Keep documents whose link list is longer than ``more_than``."""
    return lists.where(F.col("n_links") > more_than)


def split_copies(links: Column, prefix_len: int) -> tuple[Column, Column]:
    """Normalise links, drop ``prefix_len`` characters, and split into (originals, copies).

    A normalised link whose last four characters are ``copy`` is a copy; both
    arrays keep list order and duplicates.
    """
    prefix = "x" * prefix_len
    normalised = F.transform(links, lambda u: strip_prefix(normalize_link(u), prefix))
    copies = F.filter(normalised, lambda u: u.endswith("copy"))
    originals = F.filter(normalised, lambda u: ~u.endswith("copy") | u.isNull())
    return originals, copies


def first_links(surveys: DataFrame, catalog: DataFrame, n: int = 10, prefix: str = "link") -> DataFrame:
    """Per exact document name carried by a survey: its first ``n`` distinct non-NULL images as ``{prefix}1..n``.

    These are the first ``n`` elements of the ``collect_links`` list, found
    without building whole lists: repeats collapse map-side, the
    ``row_number() <= n`` filter keeps at most ``n`` rows per name in each map
    task before the shuffle, and only then are names matched to surveys, so a
    document holding a large share of the catalog never lands on one task.
    """
    pairs = catalog.where(F.col("document_name").isNotNull() & F.col("image").isNotNull()).select("document_name", "image").distinct()
    w = Window.partitionBy("document_name").orderBy(*publishing_order("image"))
    ranked = pairs.withColumn("rn", F.row_number().over(w)).where(F.col("rn") <= n)
    names = surveys.where(F.col("document_name").isNotNull()).select("document_name").distinct()
    return widen_links(ranked.join(names, "document_name", "left_semi"), F.col("image"), n, key="document_name", prefix=prefix)


def linked_surveys(surveys: DataFrame, catalog: DataFrame, n: int = 10) -> DataFrame:
    """Surveys joined to the first ``n`` links of their exact-name document; surveys without links are dropped."""
    wide = first_links(surveys, catalog, n, prefix="link")
    return surveys.select("object_id", "survey_id", "document_name").join(wide, "document_name", "inner").select(
        "object_id", "survey_id", "document_name", *[f"link{i}" for i in range(1, n + 1)]
    )


def audit_links(surveys: DataFrame, catalog: DataFrame, prefix: str, more_than: int = 6) -> DataFrame:
    """Documents with many links, their normalised links split into originals and copies."""
    lists = filter_many_links(collect_links(surveys, catalog), more_than)
    originals, copies = split_copies(F.col("links"), len(prefix))
    return lists.select("document_name", "n_links", originals.alias("originals"), copies.alias("copies"))


def copy_counts(catalog: DataFrame) -> DataFrame:
    """Per document key, how many images are originals and how many are copies."""
    named = catalog.where(F.col("document_name").isNotNull() & F.col("image").isNotNull())
    is_copy = is_copy_name(file_name("image"))
    return (
        named.groupBy(text_key("document_name").alias("document_key"))
        .agg(F.count(F.lit(1)).alias("n_images"), F.count_if(is_copy).alias("n_copies"))
        .withColumn("n_originals", F.col("n_images") - F.col("n_copies"))
    )


def shared_documents(surveys: DataFrame, catalog: DataFrame) -> DataFrame:
    """Survey polygons whose document is carried by more than one polygon.

    ``document_key, n_surveys, n_images, object_id, survey_id, document_name``:
    one row per such polygon, with how many polygons share the document and
    how many named catalog images all of them publish. Counts come from
    partial aggregation, so no document's polygons are gathered into one task.
    """
    keyed = surveys.where(F.col("document_name").isNotNull()).withColumn("document_key", text_key("document_name"))
    shared = keyed.groupBy("document_key").agg(F.count(F.lit(1)).alias("n_surveys")).where(F.col("n_surveys") > 1)
    images = named_images(catalog).groupBy("document_key").agg(F.count(F.lit(1)).alias("n_images"))
    return (
        keyed.join(shared, "document_key")
        .join(images, "document_key", "left")
        .select(
            "document_key",
            "n_surveys",
            F.coalesce("n_images", F.lit(0)).alias("n_images"),
            "object_id",
            "survey_id",
            "document_name",
        )
    )


def dead_links(surveys: DataFrame, catalog: DataFrame, walk: DataFrame, root: str, base_url: str, n: int = 10) -> DataFrame:
    """Published places whose image the walk no longer lists: ``object_id, place, image, url``.

    Images outside the share are included, since a walk never lists them. The
    walk is matched against the at most ``n`` images per document that are
    published, before these are given to the document's surveys.
    """
    published = top_links(catalog, n).where(F.col("image").isNotNull())
    listed = walk.where(F.col("full_name").isNotNull()).select(text_key("full_name").alias("__listed"))
    gone = published.join(listed, text_key("image") == F.col("__listed"), "left_anti")
    keyed = surveys.where(F.col("document_name").isNotNull()).select("object_id", text_key("document_name").alias("document_key"))
    return keyed.join(gone, "document_key").select(
        "object_id", F.col("rn").alias("place"), "image", path_to_url("image", root, base_url).alias("url")
    )


def link_changes(surveys: DataFrame, before: DataFrame, after: DataFrame, root: str, base_url: str, n: int = 10) -> DataFrame:
    """Surveys whose published links differ between two catalogs: ``oid, links_before, links_after``.

    Links are compared place by place and exactly; the lists hold the links
    that are not NULL, in place order. Only documents whose links changed are
    joined to the surveys.
    """

    def places(catalog: DataFrame, name: str) -> DataFrame:
        wide = widen_links(top_links(catalog, n), path_to_url("image", root, base_url), n)
        return wide.select("document_key", F.array(*link_columns(n)).alias(name))

    empty = F.array(*[F.lit(None).cast("string")] * n)
    both = places(before, "__old").join(places(after, "__new"), "document_key", "full_outer")
    changed = both.select("document_key", F.coalesce("__old", empty).alias("__old"), F.coalesce("__new", empty).alias("__new")).where(
        ~F.col("__old").eqNullSafe(F.col("__new"))
    )
    keyed = surveys.select("object_id", text_key("document_name").alias("document_key"))
    return keyed.join(changed, "document_key").select(
        cast_oid("object_id").alias("oid"),
        F.array_compact("__old").alias("links_before"),
        F.array_compact("__new").alias("links_after"),
    )


def links_to_mirror(catalog: DataFrame, outputs: DataFrame, root: str, base_url: str, target: str, n: int = 10) -> DataFrame:
    """Each document's published places, pointed at the PDF mirror where the PDF exists.

    ``document_key, rn, image, pdf_ready, link``. An image under ``root`` with a
    scan extension is ready when ``outputs`` holds a file of its mirror path
    that is not empty, letter case ignored. Its link then ends in ``.pdf`` as
    ``rewrite_extension`` defines; every other link stays as it is.
    """
    published = top_links(catalog, n).where(F.col("image").isNotNull())
    below = F.translate(F.col("image").substr(F.lit(len(root) + 1), F.length("image")), "\\", "/")
    under_root = F.lower("image").startswith(root.lower()) & is_scan(extension(file_name(below)))
    wanted = published.withColumn("__pdf", F.when(under_root, F.lower(pdf_output_path(below, target))))
    usable = outputs.where(F.col("size") > 0).select(F.lower("output_path").alias("__pdf")).distinct().withColumn("__there", F.lit(True))
    # Places without a mirror path would all meet under one NULL key, so they stay out of the join.
    found = wanted.where(F.col("__pdf").isNotNull()).join(usable, "__pdf", "left")
    rest = wanted.where(F.col("__pdf").isNull()).withColumn("__there", F.lit(None).cast("boolean"))
    ready = F.coalesce("__there", F.lit(False))
    url = path_to_url("image", root, base_url)
    return found.unionByName(rest).select(
        "document_key", "rn", "image", ready.alias("pdf_ready"), F.when(ready, rewrite_extension(url)).otherwise(url).alias("link")
    )
