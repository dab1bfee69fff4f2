"""How far the word use of text sources lies apart, for every pair of sources of a language.

Term counts are cut into a cube of cells, (group block, group block, term block). A slice
of counts is copied to each cell that needs it, a task compares the groups of its cell over
the terms of its cell, and the parts of each pair are summed along the term axis. Blocks
have a fixed size, so more groups or terms make more cells and not larger ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scan_catalog.llm.storage import saved
from scan_catalog.llm.texts import slices, split_texts

SCALE = 1_000_000_000
#: Bytes of UTF-8 by their part in a term: letters in lower case, marks and digits as spaces, all others as they are.
TERM_BYTES = bytes(b if b > 127 else ord(chr(b).lower()) if chr(b).isalpha() else 32 for b in range(256))


def with_spaced_terms(texts: pa.Array) -> pa.Array:
    """The texts with A to Z in lower case and a space in place of every character that is no part of a term."""
    texts = texts.cast(pa.large_string())
    _, ends, data = texts.buffers()
    data = pa.py_buffer(data.to_pybytes().translate(TERM_BYTES) if data else b"")
    return pa.Array.from_buffers(pa.large_string(), len(texts), [None, ends, data], offset=texts.offset)


def slice_counts(part: pa.RecordBatch) -> pa.Table:
    """``lang, source, term, n, docs`` of one slice of rows (lang, source, text) without NULLs."""
    terms, codes, lengths = split_texts(part.column(2), pc.ascii_split_whitespace)
    groups = pa.StructArray.from_arrays(part.columns[:2], names=["lang", "source"])
    names = {g: i for i, g in enumerate(dict.fromkeys((g["lang"], g["source"]) for g in groups.to_pylist()))}
    group = np.array([names[g["lang"], g["source"]] for g in groups.to_pylist()], np.int64)
    width = max(1, len(terms))
    in_text, n = np.unique(np.repeat(np.arange(len(lengths)), lengths) * width + codes, return_counts=True)
    in_group, place = np.unique(group[in_text // width] * width + in_text % width, return_inverse=True)
    pairs = np.array(list(names), object).reshape(-1, 2)[in_group // width]
    counts = pa.table({
        "lang": pa.array(pairs[:, 0], pa.string()),
        "source": pa.array(pairs[:, 1], pa.string()),
        "term": terms.take(pa.array(in_group % width)).cast(pa.string()),
        "n": np.bincount(place, n, len(in_group)).astype(np.int64),
        "docs": np.bincount(place, minlength=len(in_group)),
    })
    return counts.filter(pc.not_equal(counts["term"], ""))


def term_counts(docs: DataFrame, rows: int = 1_000_000) -> DataFrame:
    """Partial counts ``lang, source, term, n, docs`` of the terms of all texts; several rows may hold one term.

    A term is a run of letters or characters beyond ASCII, only A to Z in lower case. Each
    task adds up its own counts and hands them on whenever they fill half of ``rows``.
    """
    columns = [F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")]
    keys = ["lang", "source", "term"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own: list[pa.Table] = []

        def added() -> pa.Table:
            sums = pa.concat_tables(own).group_by(keys).aggregate([("n", "sum"), ("docs", "sum")])
            return sums.rename_columns([*keys, "n", "docs"])

        for batch in batches:
            batch = batch.set_column(2, "text", with_spaced_terms(batch.column(2)))
            for part in slices(batch, 2):
                own.append(slice_counts(part))
                if sum(t.num_rows for t in own) > rows:
                    own = [added()]
                    if own[0].num_rows > rows // 2:
                        yield from own.pop().to_batches(max_chunksize=100_000)
        if own:
            yield from added().to_batches(max_chunksize=100_000)

    return docs.select(*columns).mapInArrow(run, "lang string, source string, term string, n long, docs long")


def kept_terms(partial: DataFrame, least_docs: int = 3) -> DataFrame:
    """``lang, source, term, n, lang_n`` of the terms in at least ``least_docs`` documents of the language."""
    own_term = Window.partitionBy("lang", "term")
    # Dealing by language and term serves both the sums and the window over all sources of a term.
    summed = partial.repartition("lang", "term").groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    total = summed.withColumn("_docs", F.sum("docs").over(own_term)).withColumn("lang_n", F.sum("n").over(own_term))
    return total.where(F.col("_docs") >= least_docs).drop("docs", "_docs")


def group_sizes(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """One row for each occurring group: ``lang, source, size, lang_size, terms``, sizes counted in kept terms."""
    groups = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source")]).distinct()
    sizes = kept.groupBy("lang", "source").agg(F.sum("n").alias("size"))
    terms = kept.select("lang", "term", "lang_n").distinct().groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_n").alias("lang_size"))
    return groups.join(sizes, ["lang", "source"], "left").join(terms, "lang", "left").fillna(0, ["size", "terms", "lang_size"])


def share(n: Column | str, size: str, terms: str = "terms") -> Column:
    """A term's smoothed share of its group in units of 1 / SCALE, rounded down, and one more: exact at any size."""
    n = F.col(n) if isinstance(n, str) else n
    whole = F.greatest(F.col(size) + F.col(terms), F.lit(1))
    fraction = F.call_function("div", (n + 1).cast("decimal(20,0)") * F.lit(SCALE), whole.cast("decimal(20,0)"))
    return F.lit(1) + fraction.cast("long")


def distance(p: str, q: str) -> Column:
    gap = F.col(p) - F.col(q)
    return F.call_function("div", gap * gap, F.col(q))


def compare_cell(table: pa.Table) -> pa.Table:
    """Partial distances of all pairs of groups of one cell over its terms, ready to be summed.

    Rows without a term name the groups of the cell and their share of a term that they
    lack. Groups of one block meet only in the cell of that block with itself.
    """
    data = {name: table.column(name).to_numpy() for name in ("block", "low", "high", "p")}
    source = table.column("source").combine_chunks().dictionary_encode()
    term = table.column("term").combine_chunks().dictionary_encode()
    rows, names = source.indices.to_numpy(), source.dictionary
    absent = term.indices.is_null().to_numpy(zero_copy_only=False)
    lacking, block = np.empty(len(names), np.int64), np.empty(len(names), np.int64)
    lacking[rows[absent]], block[rows[absent]] = data["p"][absent], data["block"][absent]
    shares = np.repeat(lacking[:, None], len(term.dictionary), axis=1)
    columns = term.indices.drop_null().to_numpy()
    shares[rows[~absent], columns] = data["p"][~absent]
    low, high = data["low"][0], data["high"][0]
    left, right, parts, rests = [], [], [], []
    for one in range(len(names)):
        others = np.flatnonzero((block != block[one]) if low != high else (np.arange(len(names)) != one))
        gap = shares[one] - shares[others]
        left.append(np.full(len(others), one))
        right.append(others)
        parts.append((gap * gap // shares[others]).sum(axis=1))
        rests.append((lacking[one] - lacking[others]) ** 2 // lacking[others])
    count = sum(map(len, left))
    values = [np.concatenate(x) if x else np.zeros(0, np.int64) for x in (left, right, parts, rests)]
    return pa.table({
        "lang": pa.repeat(table.column("lang")[0], count),
        "source": names.take(pa.array(values[0])),
        "item": names.take(pa.array(values[1])),
        "part": values[2],
        "rest": values[3],
        "seen": np.full(count, len(term.dictionary)),
    })


def pair_distances(kept: DataFrame, sizes: DataFrame, group_block: int = 32, term_block: int = 20_000) -> DataFrame:
    """``lang, source, item, value`` for every ordered pair of sources of a language."""
    blocks = F.greatest(F.lit(1), F.ceil(F.col("terms") / term_block))
    n_groups = sizes.groupBy("lang").agg(F.ceil(F.count("*") / group_block).cast("int").alias("blocks"))
    sizes = sizes.join(n_groups, "lang").withColumn("block", F.pmod(F.xxhash64("source"), "blocks")).withColumn("term_blocks", blocks)
    own = ["lang", "source", "block", "blocks"]
    present = kept.join(sizes, ["lang", "source"]).select(
        *own, F.pmod(F.xxhash64("term"), "term_blocks").alias("term_block"), "term", share("n", "size").alias("p")
    )
    absent = sizes.select(
        *own,
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("term_blocks") - 1)).alias("term_block"),
        F.lit(None).cast("string").alias("term"),
        share(F.lit(0), "size").alias("p"),
    )
    slices = present.unionByName(absent).withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    cells = slices.select(
        "lang", "source", "term_block", "term", "p", "block", F.least("block", "_other").alias("low"), F.greatest("block", "_other").alias("high")
    )
    compared = cells.groupBy("lang", "term_block", "low", "high").applyInArrow(
        compare_cell, "lang string, source string, item string, part long, rest long, seen long"
    )
    summed = compared.groupBy("lang", "source", "item").agg(F.sum("part").alias("part"), F.sum("seen").alias("seen"), F.max("rest").alias("rest"))
    terms = sizes.select("lang", "terms").distinct()
    return summed.join(terms, "lang").select("lang", "source", "item", (F.col("part") + (F.col("terms") - F.col("seen")) * F.col("rest")).alias("value"))


def typical_terms(kept: DataFrame, sizes: DataFrame) -> DataFrame:
    """``lang, source, item, value`` for the terms that a source uses more than its language does."""
    shares = kept.join(sizes, ["lang", "source"]).select(
        "lang", "source", F.col("term").alias("item"), share("n", "size").alias("p"), share("lang_n", "lang_size").alias("q")
    )
    return shares.where("p > q").select("lang", "source", "item", distance("p", "q").alias("value"))


def source_divergence(docs: DataFrame, n_terms: int = 200) -> DataFrame:
    """Ranked distances between the sources of each language, and the terms most typical of each source.

    Returns ``lang, source, part, item, value, rank``: part ``pair`` has every other source of
    the language, part ``term`` the first ``n_terms`` terms. NULL texts, languages and sources
    count as empty strings; repeated rows count each time. A language without common terms has
    distances of 0, an empty table gives no rows.
    """
    kept = saved(kept_terms(term_counts(docs)), "term-counts")
    sizes = saved(group_sizes(docs, kept), "group-sizes")
    best = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = pair_distances(kept, sizes).withColumn("rank", F.row_number().over(best))
    terms = typical_terms(kept, sizes).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n_terms)
    parts = [df.select("lang", "source", F.lit(part).alias("part"), "item", "value", "rank") for part, df in (("pair", pairs), ("term", terms))]
    return parts[0].unionByName(parts[1])


def document_source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The distances between all sources of the document table."""
    return source_divergence(spark.read.parquet(f"{tables_dir}/documents.parquet"))
