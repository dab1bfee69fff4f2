"""How text filters overlap: what each one removes in every order in which they could run.

Documents are first counted by the set of filters they fail, so a table of any size
becomes at most 2^n cells for each part. Every cell is then folded along every order of
the filters by higher-order SQL functions, and the results are summed element by element.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

WORD_BREAK = r"[\x20\x09-\x0D]+"
STEP_COUNTS = ("kept", "removed", "redundant", "unique_fails")


def with_failed_filters(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with a column ``failed``: the letters of the filters that each text fails.

    A: too short. B: repeats too many of its words. C: too many capitals. D: symbols of markup or code.
    """
    body, size = F.col(text), F.col("_words.size")
    words = docs.withColumn("_words", F.filter(F.split(body, WORD_BREAK), lambda w: w != ""))
    words = words.withColumn("_words", F.struct(F.size("_words").alias("size"), F.size(F.array_distinct("_words")).alias("distinct")))
    rules = {
        "A": size < 100,
        "B": 100 * F.col("_words.distinct") < 80 * size,
        "C": 100 * F.regexp_count(body, F.lit("[A-Z]")) > 10 * F.length(body),
        "D": body.rlike("[#$%&*|]"),
    }
    return words.withColumn("failed", F.concat(*[F.when(fails, name).otherwise("") for name, fails in rules.items()])).drop("_words")


def failure_cells(docs: DataFrame, labels: DataFrame, part: str = "lang", repeats: str = "E") -> DataFrame:
    """Documents counted by part and failed filters: ``part, failed, n, good, toxic``.

    A text fails the filter named ``repeats`` if a smaller ``doc_id`` anywhere in the table
    has the same text. Equal texts are counted by part and labels before they meet, so a text
    held by a third of all rows is no burden to any task. NULL texts and parts are empty
    strings. Rows with a NULL ``doc_id`` have no labels and neither are nor make repeats;
    rows that repeat an id do not make each other repeats. If an id has several label rows,
    one that says 1 is enough.
    """
    named = docs.select("doc_id", *[F.coalesce(F.col(c), F.lit("")).alias(to) for c, to in ((part, "part"), ("text", "text"))])
    marked = with_failed_filters(named).withColumn("digest", F.unhex(F.sha2("text", 256))).drop("text")
    judged = labels.groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic")
    )
    marked = marked.join(judged, "doc_id", "left").fillna(0, ["good", "toxic"])
    alike = ["digest", "part", "failed", "good", "toxic"]
    by_id = marked.groupBy("doc_id", *alike).agg(F.count("*").alias("n"))
    by_text = by_id.groupBy(*alike).agg(
        F.sum("n").alias("n"),
        F.min("doc_id").alias("first_id"),
        F.min_by("n", "doc_id").alias("n_first"),
        F.coalesce(F.sum(F.when(F.col("doc_id").isNull(), F.col("n"))), F.lit(0)).alias("n_unnamed"),
    )
    is_first = F.col("first_id") == F.min("first_id").over(Window.partitionBy("digest"))
    originals = F.col("n_unnamed") + F.when(is_first, F.col("n_first")).otherwise(0)
    split = by_text.withColumn("n_original", originals).select(
        "part",
        "good",
        "toxic",
        F.explode(
            F.array(
                F.struct("failed", F.col("n_original").alias("n")),
                F.struct(F.concat("failed", F.lit(repeats)).alias("failed"), (F.col("n") - F.col("n_original")).alias("n")),
            )
        ).alias("cell"),
    )
    n = F.col("cell.n")
    return split.groupBy("part", F.col("cell.failed").alias("failed")).agg(
        F.sum(n).alias("n"), F.sum(n * F.col("good")).alias("good"), F.sum(n * F.col("toxic")).alias("toxic")
    )


def filter_interactions(cells: DataFrame, filters: str, lost: tuple[str, ...] = ("good", "toxic")) -> DataFrame:
    """What each filter keeps and removes at each step of each order, for every part in ``cells``.

    ``cells`` has ``part``, ``failed`` (the letters of the failed filters), ``n`` and one
    count for each name in ``lost``. Returns a row for every part, order and step, zeros
    included; a filter's ``shapley`` is what it removes, summed over all orders. An empty
    table gives no rows. The number of orders is the factorial of the number of filters.
    """
    orders = F.array(*[F.lit("".join(p)) for p in permutations(filters)])
    counts = [*STEP_COUNTS, *[f"{c}_lost" for c in lost]]
    no_steps = F.array().cast("array<struct<" + ",".join(f"{c}:bigint" for c in counts) + ">>")

    def fold(order: Column) -> Column:
        """One order applied to the cell: its documents are still there until the first filter that they fail."""

        def apply(state: Column, letter: Column) -> Column:
            fails, here = F.contains(F.col("failed"), letter), state["here"]
            happened = [here & ~fails, here & fails, ~here & fails, F.col("failed") == letter]
            step = [F.when(x, F.col("n")).otherwise(0).alias(c) for x, c in zip(happened, STEP_COUNTS, strict=True)]
            step += [F.when(here & fails, F.col(c)).otherwise(0).alias(f"{c}_lost") for c in lost]
            return F.struct((here & ~fails).alias("here"), F.array_append(state["steps"], F.struct(*step)).alias("steps"))

        start = F.struct(F.lit(True).alias("here"), no_steps.alias("steps"))
        return F.aggregate(F.split(order, ""), start, apply, lambda state: state["steps"])

    folded = cells.select("part", F.posexplode(F.flatten(F.transform(orders, fold))).alias("place", "step"))
    summed = folded.groupBy("part", "place").agg(*[F.sum(f"step.{c}").alias(c) for c in counts])
    size = len(filters)
    order = F.get(orders, F.floor(F.col("place") / size).cast("int"))
    named = summed.select(
        "part", order.alias("filter_order"), (F.col("place") % size + 1).cast("int").alias("step"), *counts
    )
    own_filter = Window.partitionBy("part", F.substring("filter_order", F.col("step"), F.lit(1)))
    return named.withColumn("shapley", F.sum("removed").over(own_filter))


def document_filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The interactions of five filters over the whole document table, by language."""
    docs, labels = (spark.read.parquet(f"{tables_dir}/{name}.parquet") for name in ("documents", "labels"))
    return filter_interactions(failure_cells(docs, labels), "ABCDE")
