"""Mixing sources to target weights by entropy balancing.

Each source has a share of the mix in words. Of all document rates that give a source its
share, the ones closest in entropy to taking every document once have the form
``exp(lambda * size)``; one multiplier for each source is the convex dual's solution, found
by Newton steps whose sums Spark computes over all documents. Rates are then rounded into
whole copies so that each source's words meet its target.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from mixwright.llm.tables import by_position, read
from mixwright.session import cut_lineage

WORD = r"[^\x20\x09-\x0D]+"
RESULT = ("size", "source_size", "target", "copies", "taken")


def source_targets(cells: DataFrame, weights: tuple[float, ...], most: float) -> DataFrame:
    """Per source: its size in words and its target.

    Sources in code-point order, null last, take ``weights`` in turn and share the words of
    all sources. A target stops at ``most`` times the source's size, and what is over is
    shared again by weight: sources fill up in the order of size over weight, so running
    sums over the sources tell where filling stops. The windows see one row a source.
    """
    turn = F.row_number().over(Window.orderBy("_source")) - 1
    rows = cells.groupBy("_source").agg(
        F.sum(F.col("_size") * F.col("_n")).alias("source_size"),
        F.sum(F.col("_size").cast("double") * F.col("_size") * F.col("_n")).alias("_squares"))
    rows = rows.withColumn("_weight", F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int")))
    rows = rows.withColumn("_limit", F.col("source_size") * F.lit(float(most)))
    every = Window.partitionBy()
    earlier = (Window.orderBy(F.col("_limit") / F.col("_weight"), "_source")
               .rowsBetween(Window.unboundedPreceding, -1))
    before = lambda c: F.coalesce(F.sum(c).over(earlier), F.lit(0.0))
    total, weight = F.sum("source_size").over(every), F.sum("_weight").over(every)
    rows = rows.withColumn("_full", (total - before("_limit")) / (weight - before("_weight")) * F.col("_weight") > F.col("_limit"))
    of = lambda full, c: F.coalesce(F.sum(F.when(F.col("_full") == full, F.col(c))).over(every), F.lit(0.0))
    share = (total - of(True, "_limit")) * F.col("_weight") / of(False, "_weight")
    return rows.select("_source", "source_size", F.when(F.col("_full"), F.col("_limit")).otherwise(share).alias("target"),
                       F.greatest(F.col("_squares") / F.greatest("source_size", F.lit(1)), F.lit(1.0)).alias("_scale"))


def _rate(most: float) -> Column:
    return F.least(F.lit(float(most)), F.exp(F.least(F.col("_lambda") * F.col("_size") / F.col("_scale"), F.lit(50.0))))


def balance(cells: DataFrame, targets: DataFrame, most: float, tolerance: float = 1e-6, steps: int = 100) -> DataFrame:
    """``targets`` with each source's multiplier ``_lambda``.

    A Newton step that leaves the interval known to hold the solution is replaced by its
    middle, so the search always ends; if it doesn't within ``steps`` the job fails.
    """
    smallest = cells.filter("_size > 0").groupBy("_source").agg(F.min("_size").alias("_least"))
    state = cut_lineage(targets.join(smallest, "_source", "left").withColumns({
        "_lambda": F.lit(0.0), "_low": F.lit(-1e12),
        "_high": F.log(F.lit(float(most))) * F.col("_scale") / F.coalesce("_least", F.lit(1)) + 1}).drop("_least"))
    unclipped = F.when(_rate(most) < most, _rate(most)).otherwise(0.0)
    words = F.col("_size") * F.col("_n")
    for _ in range(steps):
        sums = (cells.join(state, "_source").groupBy("_source")
                .agg(F.sum(words * _rate(most)).alias("_words"),
                     F.sum(words * unclipped * F.col("_size") / F.col("_scale")).alias("_slope")))
        gap = F.col("_words") - F.col("target")
        done = F.abs(gap) <= F.greatest(F.col("target") * tolerance, F.lit(0.5))
        low, high = F.when(gap < 0, F.col("_lambda")).otherwise(F.col("_low")), F.when(gap > 0, F.col("_lambda")).otherwise(F.col("_high"))
        newton = F.col("_lambda") - gap / F.col("_slope")
        inside = (F.col("_slope") > 0) & (newton > low) & (newton < high)
        state = cut_lineage(state.drop("_done").join(sums, "_source").select(
            "_source", "source_size", "target", "_scale",
            F.when(done, F.col("_lambda")).when(inside, newton).otherwise((low + high) / 2).alias("_lambda"),
            low.alias("_low"), high.alias("_high"), done.alias("_done")))
        if not state.filter("not _done").take(1):
            return state.drop("_low", "_high", "_done")
    raise RuntimeError(f"source rates did not converge in {steps} steps")


def round_sizes(cells: pd.DataFrame, most: float) -> pd.DataFrame:
    """Copies for each size of one source: longest first, each step making up for the last."""
    cells = cells.sort_values("_size", ascending=False)
    owed, copies = 0.0, []
    for size, n, rate in zip(cells["_size"], cells["_n"], cells["_rate"], strict=True):
        owed += size * n * rate
        taken = min(max(round(owed / size), 0), int(most * n)) if size else n
        owed -= taken * size
        copies.append(taken)
    return cells.assign(_copies=copies)[["_source", "_size", "_n", "_copies"]]


def mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
        weights: tuple[float, ...] = (1.0, 2.0, 3.0), most: int = 3, buckets: int = 64) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target``, ``copies`` and ``taken``.

    ``copies`` says how often the mix holds a document, 0 to ``most``; ``taken`` is that many
    times its words. A null text has no words and is taken once; null is a source of its
    own. The same rows give the same copies whatever their order. Input columns named like a
    result column are replaced.

    Documents of one source and size share a rate. Which of them get the extra copy is
    decided by rank of a hash, counted in ``buckets`` parts so that no task holds a hot group.
    """
    return by_position(docs, lambda rows, **names: _mixed(rows, **names, weights=weights, most=most, buckets=buckets),
                       RESULT, id_col=id_col, text_col=text_col, source_col=source_col)


def _mixed(docs: DataFrame, id_col: str, text_col: str, source_col: str, weights: tuple[float, ...], most: int, buckets: int) -> DataFrame:
    source = F.col(f"`{source_col}`")
    keyed = docs.withColumns({
        "_source": F.when(source.isNull(), F.lit("t")).otherwise(F.concat(F.lit("s"), source.cast("string"))),
        "_size": F.regexp_count(F.coalesce(F.col(f"`{text_col}`"), F.lit("")), F.lit(WORD)).cast("long"),
        "_bucket": F.pmod(F.xxhash64(F.col(f"`{id_col}`")), F.lit(buckets))})
    stock = cut_lineage(keyed.groupBy("_source", "_size", "_bucket").agg(F.count(F.lit(1)).alias("_n")))
    cells = cut_lineage(stock.groupBy("_source", "_size").agg(F.sum("_n").alias("_n")))
    state = balance(cells, source_targets(cells, weights, most), most)
    # One row a distinct text length, so a source's rows are few however many documents it has.
    rated = cells.join(state, "_source").select("_source", "_size", "_n", _rate(most).alias("_rate"))
    copies = rated.groupBy("_source").applyInPandas(lambda part: round_sizes(part, most),
                                                    "_source string, _size long, _n long, _copies long")
    before = Window.partitionBy("_source", "_size").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    plan = (stock.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
            .join(copies, ["_source", "_size"]).join(state.drop("_scale", "_lambda"), "_source"))
    rank = F.row_number().over(Window.partitionBy("_source", "_size", "_bucket")
                               .orderBy(F.xxhash64(F.col(f"`{id_col}`"), F.lit(1)), f"`{id_col}`"))
    rank = rank - 1 + F.col("_before")
    taken = F.floor(F.col("_copies") / F.col("_n")) + F.when(rank < F.col("_copies") % F.col("_n"), 1).otherwise(0)
    return (keyed.join(plan, ["_source", "_size", "_bucket"]).withColumn("copies", taken)
            .withColumns({"size": F.col("_size"), "taken": F.col("copies") * F.col("_size")})
            .drop("_source", "_size", "_bucket", "_before", "_n", "_copies"))


def take_mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", **options) -> DataFrame:
    """The mix itself: each document as often as ``mix`` takes it, with the columns of ``docs``."""
    def repeated(rows: DataFrame, **names: str) -> DataFrame:
        return mix(rows, **names, **options).filter("copies > 0").withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))

    return by_position(docs, repeated, id_col=id_col, text_col=text_col, source_col=source_col)


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text", "source")
    return mix(docs).select("doc_id", "size", "source_size", "target", "taken")
