"""Link publishing jobs over the tables in one folder.

Each job takes ``(spark, tables_dir)`` plus optional parameters and returns a
lazy DataFrame. Beside each job is the DuckDB statement that states the same
result over the tables registered as views; tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scan_catalog.defaults import AUDIT_PREFIX, BASE_URL, DOCUMENT_NAME_PATTERN, LINKS_PER_SURVEY, SHARE_ROOT
from scan_catalog.functions import encoded_url, file_name, path_to_url, rewrite_extension, text_key
from scan_catalog.operators import links as L
from scan_catalog.operators.catalog import latest_walk
from scan_catalog.operators.catalog import link_by_name as _link_by_name
from scan_catalog.operators.layers import query_layer
from scan_catalog.plans._sql import key, name, url
from scan_catalog.sources.tables import Tables

_N = LINKS_PER_SURVEY
_SLOTS = ", ".join(f"hyperlink{i}" for i in range(1, _N + 1))
_SURVEY_COLS = ", ".join(f"s.{c}" for c in L.SURVEY_COLUMNS)

_RANKED_SQL = f"""
ranked AS (
  SELECT {key('document_name')} AS document_key, image,
         row_number() OVER (PARTITION BY {key('document_name')}
                            ORDER BY {key('image')} ASC NULLS FIRST, image ASC NULLS FIRST) AS rn
  FROM image_catalog WHERE document_name IS NOT NULL
)"""

_WIDE_SQL = (
    "wide AS (SELECT document_key, "
    + ", ".join(f"max(CASE WHEN rn = {i} THEN {url('image')} END) AS hyperlink{i}" for i in range(1, _N + 1))
    + f" FROM ranked WHERE rn <= {_N} GROUP BY document_key)"
)


def hyperlinked_surveys(spark: SparkSession, tables_dir: str, root: str = SHARE_ROOT, base_url: str = BASE_URL, n: int = _N) -> DataFrame:
    """Each survey polygon with up to ``n`` ordered web links to its document's scans."""
    t = Tables(spark, tables_dir)
    return L.hyperlinked_surveys(t.survey_polygons, t.image_catalog, root, base_url, n)


HYPERLINKED_SURVEYS_SQL = f"""
WITH {_RANKED_SQL}, {_WIDE_SQL}
SELECT CAST(s.object_id AS INTEGER) AS oid, {_SURVEY_COLS}, {_SLOTS}
FROM survey_polygons s LEFT JOIN wide w ON {key('s.document_name')} = w.document_key
"""


def hyperlinked_surveys_pdf(spark: SparkSession, tables_dir: str, root: str = SHARE_ROOT, base_url: str = BASE_URL, n: int = _N) -> DataFrame:
    """The published links repointed at the PDF mirror: final ``.jpg/.tif/.tiff`` become ``.pdf``.

    Ranking still uses the original paths, and the catalog itself is not
    rewritten, so later syncs keep matching the original files.
    """
    published = hyperlinked_surveys(spark, tables_dir, root, base_url, n)
    return published.select(
        *[c for c in published.columns if not c.startswith("hyperlink")],
        *[rewrite_extension(c).alias(c) for c in L.link_columns(n)],
    )


def _repointed_sql(expr: str) -> str:
    low = f"lower({expr})"
    return (
        f"CASE WHEN {low} LIKE '%.tiff' THEN left({expr}, length({expr}) - 5) || '.pdf' "
        f"WHEN {low} LIKE '%.tif' OR {low} LIKE '%.jpg' THEN left({expr}, length({expr}) - 4) || '.pdf' "
        f"ELSE {expr} END"
    )


HYPERLINKED_SURVEYS_PDF_SQL = f"""
WITH {_RANKED_SQL}, {_WIDE_SQL}
SELECT CAST(s.object_id AS INTEGER) AS oid, {_SURVEY_COLS},
       {", ".join(f"{_repointed_sql(f'hyperlink{i}')} AS hyperlink{i}" for i in range(1, _N + 1))}
FROM survey_polygons s LEFT JOIN wide w ON {key('s.document_name')} = w.document_key
"""


def document_links_wide(spark: SparkSession, tables_dir: str, root: str = SHARE_ROOT, base_url: str = BASE_URL, n: int = _N) -> DataFrame:
    """One row per document key with its first ``n`` links, the table joined to surveys."""
    return L.document_links_wide(Tables(spark, tables_dir).image_catalog, root, base_url, n)


DOCUMENT_LINKS_WIDE_SQL = f"""
WITH {_RANKED_SQL}, {_WIDE_SQL},
counts AS (SELECT document_key, count(*) AS n_images FROM ranked GROUP BY document_key)
SELECT c.document_key, c.n_images, {_SLOTS} FROM counts c JOIN wide w USING (document_key)
"""


def rank_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every named catalog image numbered within its document in publishing order."""
    return L.rank_images(Tables(spark, tables_dir).image_catalog)


RANK_IMAGES_SQL = f"WITH {_RANKED_SQL} SELECT document_key, CAST(rn AS INTEGER) AS rn, image FROM ranked"


def survey_image_urls(spark: SparkSession, tables_dir: str, root: str = SHARE_ROOT, base_url: str = BASE_URL) -> DataFrame:
    """Every image of every survey as a web link with its page position, without the cap."""
    t = Tables(spark, tables_dir)
    return L.survey_image_urls(t.survey_polygons, t.image_catalog, root, base_url)


SURVEY_IMAGE_URLS_SQL = f"""
WITH {_RANKED_SQL}
SELECT s.object_id, CAST(r.rn AS INTEGER) AS rn, {url('r.image')} AS url
FROM survey_polygons s JOIN ranked r ON {key('s.document_name')} = r.document_key
"""


def survey_popups(spark: SparkSession, tables_dir: str, root: str = SHARE_ROOT, base_url: str = BASE_URL, n: int = _N) -> DataFrame:
    """Each survey's published links rendered as the popup's HTML anchor list."""
    t = Tables(spark, tables_dir)
    return L.survey_popups(t.survey_polygons, t.image_catalog, root, base_url, n)


def _escape_sql(expr: str) -> str:
    out = expr
    for raw, entity in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#x27;")):
        out = f"replace({out}, '{raw.replace(chr(39), chr(39) * 2)}', '{entity}')"
    return out


SURVEY_POPUPS_SQL = f"""
WITH {_RANKED_SQL}, {_WIDE_SQL}
SELECT s.object_id,
       {" || ".join(
           f"coalesce('<a href=\"' || {_escape_sql(f'hyperlink{i}')} || '\">' || {_escape_sql(name(f'hyperlink{i}'))} || '</a><br />', '')"
           for i in range(1, _N + 1))} AS popup_html
FROM survey_polygons s LEFT JOIN wide w ON {key('s.document_name')} = w.document_key
"""


def join_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Surveys paired with catalog images whose document names are exactly equal."""
    t = Tables(spark, tables_dir)
    return L.join_documents(t.survey_polygons, t.image_catalog)


JOIN_DOCUMENTS_SQL = """
SELECT s.object_id, s.survey_id, s.document_name, c.image, c.file_name, c.date_modified
FROM survey_polygons s JOIN image_catalog c ON s.document_name = c.document_name
"""

_LISTS_SQL = f"""
lists AS (
  SELECT p.document_name,
         coalesce(list(p.image ORDER BY {key('p.image')}, p.image) FILTER (WHERE p.image IS NOT NULL), []) AS links
  FROM (SELECT DISTINCT document_name, image FROM image_catalog WHERE document_name IS NOT NULL) p
  WHERE p.document_name IN (SELECT document_name FROM survey_polygons)
  GROUP BY p.document_name
)"""


def document_link_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each document named by a survey, its distinct image paths in publishing order."""
    t = Tables(spark, tables_dir)
    return L.collect_links(t.survey_polygons, t.image_catalog)


DOCUMENT_LINK_LISTS_SQL = f"WITH {_LISTS_SQL} SELECT document_name, links, CAST(len(links) AS INTEGER) AS n_links FROM lists"


def linked_surveys(spark: SparkSession, tables_dir: str, n: int = _N) -> DataFrame:
    """Surveys joined to their exact-name link lists; surveys without links are dropped."""
    t = Tables(spark, tables_dir)
    return L.linked_surveys(t.survey_polygons, t.image_catalog, n)


LINKED_SURVEYS_SQL = f"""
WITH {_LISTS_SQL}
SELECT s.object_id, s.survey_id, s.document_name, {", ".join(f"l.links[{i}] AS link{i}" for i in range(1, _N + 1))}
FROM survey_polygons s JOIN lists l ON s.document_name = l.document_name WHERE len(l.links) > 0
"""


def audit_links(spark: SparkSession, tables_dir: str, prefix: str = AUDIT_PREFIX, more_than: int = 6) -> DataFrame:
    """Documents with many links, their normalised links split into originals and copies."""
    t = Tables(spark, tables_dir)
    return L.audit_links(t.survey_polygons, t.image_catalog, prefix, more_than)


_NORMALISED = "substr(left(lower(replace(u, '\\', '/')), length(u) - length(" + "regexp_extract(regexp_extract(lower(replace(u, '\\', '/')), '([^/]*)$', 1), '(?s)^\\.*[^.].*(\\.[^.]*)$', 1))), 33)"

AUDIT_LINKS_SQL = f"""
WITH {_LISTS_SQL},
norm AS (SELECT document_name, len(links) AS n, list_transform(links, lambda u: {_NORMALISED}) AS nl FROM lists WHERE len(links) > 6)
SELECT document_name, CAST(n AS INTEGER) AS n_links,
       list_filter(nl, lambda x: NOT suffix(x, 'copy')) AS originals,
       list_filter(nl, lambda x: suffix(x, 'copy')) AS copies
FROM norm
"""


def truncated_documents(spark: SparkSession, tables_dir: str, n: int = _N) -> DataFrame:
    """Documents with more images than the publishing places, and how many surveys they feed."""
    t = Tables(spark, tables_dir)
    counts = (
        L.named_images(t.image_catalog).groupBy("document_key").agg(F.count(F.lit(1)).alias("n_images")).where(F.col("n_images") > n)
    )
    surveys = (
        t.survey_polygons.where(F.col("document_name").isNotNull())
        .groupBy(text_key("document_name").alias("document_key"))
        .agg(F.count(F.lit(1)).alias("n_surveys"))
    )
    return counts.join(surveys, "document_key", "left").select(
        "document_key",
        "n_images",
        (F.col("n_images") - F.lit(n)).alias("n_dropped"),
        F.coalesce("n_surveys", F.lit(0)).alias("n_surveys"),
    )


TRUNCATED_DOCUMENTS_SQL = f"""
WITH c AS (SELECT {key('document_name')} AS document_key, count(*) AS n_images
           FROM image_catalog WHERE document_name IS NOT NULL GROUP BY 1 HAVING count(*) > {_N}),
s AS (SELECT {key('document_name')} AS document_key, count(*) AS n_surveys
      FROM survey_polygons WHERE document_name IS NOT NULL GROUP BY 1)
SELECT c.document_key, c.n_images, c.n_images - {_N} AS n_dropped, coalesce(s.n_surveys, 0) AS n_surveys
FROM c LEFT JOIN s USING (document_key)
"""


def _document_stats(catalog: DataFrame) -> DataFrame:
    """Per document key: all rows (``n_rows``) and rows with an image (``n_with_image``)."""
    return L.named_images(catalog).groupBy("document_key").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count("image").alias("n_with_image")
    )


def _surveys_with_stats(surveys: DataFrame, catalog: DataFrame, cols: list[str]) -> DataFrame:
    keyed = surveys.select(*cols, text_key("document_name").alias("__key"))
    stats = _document_stats(catalog).withColumnRenamed("document_key", "__key")
    return keyed.join(stats, "__key", "left")


def link_coverage_by_year(spark: SparkSession, tables_dir: str, n: int = _N) -> DataFrame:
    """Per survey year: surveys, surveys published with links, and surveys that lose pages to the cap."""
    t = Tables(spark, tables_dir)
    joined = _surveys_with_stats(t.survey_polygons, t.image_catalog, ["survey_year"])
    return joined.groupBy("survey_year").agg(
        F.count(F.lit(1)).alias("n_surveys"),
        F.count_if(F.coalesce(F.col("n_with_image"), F.lit(0)) > 0).alias("n_linked"),
        F.count_if(F.coalesce(F.col("n_rows"), F.lit(0)) > n).alias("n_truncated"),
    )


_STATS_SQL = f"""
stats AS (SELECT {key('document_name')} AS k, count(*) AS n_rows, count(image) AS n_with_image
          FROM image_catalog WHERE document_name IS NOT NULL GROUP BY 1)"""

LINK_COVERAGE_BY_YEAR_SQL = f"""
WITH {_STATS_SQL}
SELECT s.survey_year, count(*) AS n_surveys,
       count(*) FILTER (WHERE coalesce(st.n_with_image, 0) > 0) AS n_linked,
       count(*) FILTER (WHERE coalesce(st.n_rows, 0) > {_N}) AS n_truncated
FROM survey_polygons s LEFT JOIN stats st ON {key('s.document_name')} = st.k
GROUP BY s.survey_year
"""


def survey_image_counts(spark: SparkSession, tables_dir: str, n: int = _N) -> DataFrame:
    """How many catalog images each survey has and how many of them get published."""
    t = Tables(spark, tables_dir)
    joined = _surveys_with_stats(t.survey_polygons, t.image_catalog, ["object_id"])
    n_images = F.coalesce(F.col("n_rows"), F.lit(0))
    return joined.select("object_id", n_images.alias("n_images"), F.least(n_images, F.lit(n).cast("long")).alias("n_published"))


SURVEY_IMAGE_COUNTS_SQL = f"""
WITH {_STATS_SQL}
SELECT s.object_id, coalesce(st.n_rows, 0) AS n_images, least(coalesce(st.n_rows, 0), {_N}) AS n_published
FROM survey_polygons s LEFT JOIN stats st ON {key('s.document_name')} = st.k
"""


def surveys_without_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Survey polygons that get no image link, for staff to scan or link."""
    t = Tables(spark, tables_dir)
    imaged = L.named_images(t.image_catalog).where(F.col("image").isNotNull()).select(F.col("document_key").alias("__key")).distinct()
    keyed = t.survey_polygons.select("object_id", "survey_id", "document_name", text_key("document_name").alias("__key"))
    return keyed.join(imaged, "__key", "left_anti").select("object_id", "survey_id", "document_name")


SURVEYS_WITHOUT_IMAGES_SQL = f"""
SELECT object_id, survey_id, document_name FROM survey_polygons s
WHERE s.document_name IS NULL OR NOT EXISTS (
  SELECT 1 FROM image_catalog c WHERE c.image IS NOT NULL AND c.document_name IS NOT NULL
    AND {key('c.document_name')} = {key('s.document_name')})
"""


def orphan_document_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog document names that no survey carries, so their images are never published."""
    t = Tables(spark, tables_dir)
    named = t.image_catalog.where(F.col("document_name").isNotNull())
    per_key = named.groupBy(text_key("document_name").alias("document_key")).agg(
        F.count(F.lit(1)).alias("n_images"), F.array_sort(F.collect_set("document_name")).alias("spellings")
    )
    survey_keys = t.survey_polygons.select(text_key("document_name").alias("document_key"))
    return per_key.join(survey_keys, "document_key", "left_anti")


ORPHAN_DOCUMENT_NAMES_SQL = f"""
SELECT {key('document_name')} AS document_key, count(*) AS n_images, list_sort(list_distinct(list(document_name))) AS spellings
FROM image_catalog c WHERE document_name IS NOT NULL
  AND {key('document_name')} NOT IN (SELECT {key('document_name')} FROM survey_polygons WHERE document_name IS NOT NULL)
GROUP BY 1
"""


def name_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Survey and catalog names that match only when case and trailing spaces are ignored."""
    t = Tables(spark, tables_dir)
    catalog_names = (
        t.image_catalog.where(F.col("document_name").isNotNull())
        .groupBy(F.col("document_name").alias("catalog_document_name"))
        .agg(F.count(F.lit(1)).alias("n_images"))
        .withColumn("__key", text_key("catalog_document_name"))
    )
    surveys = t.survey_polygons.select(
        "object_id", F.col("document_name").alias("survey_document_name"), text_key("document_name").alias("__key")
    )
    joined = surveys.join(catalog_names, "__key", "inner").where(F.col("survey_document_name") != F.col("catalog_document_name"))
    return joined.select("object_id", "survey_document_name", "catalog_document_name", "n_images")


NAME_MISMATCHES_SQL = f"""
WITH c AS (SELECT document_name, count(*) AS n_images FROM image_catalog WHERE document_name IS NOT NULL GROUP BY 1)
SELECT s.object_id, s.document_name AS survey_document_name, c.document_name AS catalog_document_name, c.n_images
FROM survey_polygons s JOIN c ON {key('s.document_name')} = {key('c.document_name')}
WHERE s.document_name <> c.document_name
"""


def document_copy_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how many catalog images are originals and how many are marked as copies."""
    return L.copy_counts(Tables(spark, tables_dir).image_catalog)


_STEM_LOWER = "lower(left(nm, length(nm) - length(" + "regexp_extract(nm, '(?s)^\\.*[^.].*(\\.[^.]*)$', 1))))"

DOCUMENT_COPY_COUNTS_SQL = f"""
WITH c AS (SELECT {key('document_name')} AS document_key, {name('image')} AS nm
           FROM image_catalog WHERE document_name IS NOT NULL AND image IS NOT NULL)
SELECT document_key, count(*) AS n_images, count(*) FILTER (WHERE suffix({_STEM_LOWER}, 'copy')) AS n_copies,
       count(*) - count(*) FILTER (WHERE suffix({_STEM_LOWER}, 'copy')) AS n_originals
FROM c GROUP BY document_key
"""


def image_urls(spark: SparkSession, tables_dir: str, root: str = SHARE_ROOT, base_url: str = BASE_URL) -> DataFrame:
    """Catalog paths as web links, plain and percent-encoded."""
    catalog = Tables(spark, tables_dir).image_catalog.where(F.col("image").isNotNull())
    linked = catalog.select("image", path_to_url("image", root, base_url).alias("url"))
    return linked.select("image", "url", encoded_url("url", base_url).alias("url_encoded"))


IMAGE_URLS_SQL = f"""
WITH u AS (SELECT image, {url('image')} AS url FROM image_catalog WHERE image IS NOT NULL)
SELECT image, url,
       CASE WHEN starts_with(url, '{BASE_URL}')
            THEN '{BASE_URL}' || replace(url_encode(replace(substr(url, {len(BASE_URL) + 1}), '\\', '/')), '%2F', '/')
            ELSE url END AS url_encoded
FROM u
"""


def foreign_root_images(spark: SparkSession, tables_dir: str, root: str = SHARE_ROOT) -> DataFrame:
    """Linked catalog images outside the share root; their published links stay file paths."""
    catalog = Tables(spark, tables_dir).image_catalog
    outside = ~F.lower(F.col("image")).contains(root.lower())
    return catalog.where(F.col("image").isNotNull() & F.col("document_name").isNotNull() & outside).select("image", "document_name")


FOREIGN_ROOT_IMAGES_SQL = f"""
SELECT image, document_name FROM image_catalog
WHERE image IS NOT NULL AND document_name IS NOT NULL AND NOT contains(lower(image), lower('{SHARE_ROOT}'))
"""


def link_by_name(spark: SparkSession, tables_dir: str, pattern: str = DOCUMENT_NAME_PATTERN) -> DataFrame:
    """Fill missing document names from file names when a survey carries that name."""
    t = Tables(spark, tables_dir)
    return _link_by_name(t.image_catalog, t.survey_polygons, pattern)


LINK_BY_NAME_SQL = f"""
WITH c AS (SELECT *, regexp_extract({name('image')}, '^(CS [0-9]+)', 1) AS cand FROM image_catalog),
k AS (SELECT DISTINCT {key('document_name')} AS k FROM survey_polygons WHERE document_name IS NOT NULL)
SELECT c.image, c.file_name, c.date_modified,
       CASE WHEN c.document_name IS NULL AND c.image IS NOT NULL AND c.cand <> '' AND k.k IS NOT NULL
            THEN c.cand ELSE c.document_name END AS document_name,
       (c.document_name IS NULL AND c.image IS NOT NULL AND c.cand <> '' AND k.k IS NOT NULL) AS filled
FROM c LEFT JOIN k ON lower(c.cand) = k.k
"""


def survey_shapes_web_mercator(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All survey features with all fields, geometry in web-map coordinates (EPSG:3857)."""
    return query_layer(Tables(spark, tables_dir).survey_polygons, where="1=1", out_fields="*", out_srid=3857)


_MERC_POINT = (
    "{'x': 6378137.0 * radians(p.x), "
    "'y': 6378137.0 * ln(tan(pi() / 4 + radians(greatest(least(p.y, 85.051129), -85.051129)) / 2))}"
)

SURVEY_SHAPES_WEB_MERCATOR_SQL = f"""
SELECT object_id, survey_id,
       list_transform(shape, lambda r: list_transform(r, lambda p: {_MERC_POINT})) AS shape,
       client, survey_date, survey_year, firm, surveyor_key, book_page, document_name
FROM survey_polygons
"""


def shared_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Survey polygons that share their document with other polygons, which all publish the same links."""
    t = Tables(spark, tables_dir)
    return L.shared_documents(t.survey_polygons, t.image_catalog)


SHARED_DOCUMENTS_SQL = f"""
WITH keyed AS (SELECT *, {key('document_name')} AS document_key FROM survey_polygons WHERE document_name IS NOT NULL),
shared AS (SELECT document_key, count(*) AS n_surveys FROM keyed GROUP BY 1 HAVING count(*) > 1),
images AS (SELECT {key('document_name')} AS document_key, count(*) AS n_images
           FROM image_catalog WHERE document_name IS NOT NULL GROUP BY 1)
SELECT k.document_key, s.n_surveys, coalesce(i.n_images, 0) AS n_images, k.object_id, k.survey_id, k.document_name
FROM keyed k JOIN shared s USING (document_key) LEFT JOIN images i USING (document_key)
"""


def dead_links(spark: SparkSession, tables_dir: str, root: str = SHARE_ROOT, base_url: str = BASE_URL, n: int = _N) -> DataFrame:
    """Published links that lead nowhere, because the latest walk of the share no longer lists their file."""
    t = Tables(spark, tables_dir)
    return L.dead_links(t.survey_polygons, t.image_catalog, latest_walk(t.file_listing), root, base_url, n)


DEAD_LINKS_SQL = f"""
WITH {_RANKED_SQL},
walk AS (SELECT {key('full_name')} AS k FROM file_listing WHERE load_date = (SELECT max(load_date) FROM file_listing))
SELECT s.object_id, CAST(r.rn AS INTEGER) AS place, r.image, {url('r.image')} AS url
FROM survey_polygons s JOIN ranked r ON {key('s.document_name')} = r.document_key
WHERE r.rn <= {_N} AND r.image IS NOT NULL AND NOT EXISTS (SELECT 1 FROM walk WHERE walk.k = {key('r.image')})
"""
