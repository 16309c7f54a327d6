"""Lines that many documents share, found with levelled sorted runs of line hashes.

An index of lines grows batch by batch. Each batch is merge-anti-joined with the runs already
there, which leaves out lines that are known to be common, and what remains becomes a run
of its own. Every few runs of one level are compacted into one run of the next level,
so a line is rewritten only as often as there are levels. Common lines are then cut from the texts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mixwright.llm.tables import Membership, read
from mixwright.session import cut_lineage, job_dir

SPACE = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
RUN = "line binary, docs long"


def line_hashes(text: Column, least_chars: int = 1) -> Column:
    """A 128-bit hash in hexadecimal for each line of ``text``, null for lines shorter than ``least_chars``.

    Space at both ends of a line and the case of A-Z don't count.
    """
    key = lambda line: F.translate(F.btrim(line, F.lit(SPACE)), UPPER, LOWER)
    return F.transform(F.split(text, "\n", -1), lambda line: F.when(F.length(key(line)) >= least_chars, F.md5(key(line))))


class LineRuns:
    """Sorted runs of (line hash, documents that hold it) under ``folder``.

    ``batches`` says how many batches the folder already holds; the runs that exist then follow
    from it, so a job that stopped within a batch opens the index again with the last
    finished number and repeats that batch. Finished runs are never changed.
    """

    def __init__(self, spark: SparkSession, folder: str, min_docs: int = 10, fanout: int = 4, batches: int = 0):
        self.spark, self.folder, self.min_docs, self.fanout, self.batches = spark, folder, min_docs, fanout, batches

    def spans(self, batches: int) -> list[tuple[int, int]]:
        """First and end batch of each run, oldest first, after so many batches."""
        size, start, out = 1, 0, []
        while size * self.fanout <= batches:
            size *= self.fanout
        while size:
            while start + size <= batches:
                out.append((start, start + size))
                start += size
            size //= self.fanout
        return out

    def _read(self, spans: list[tuple[int, int]]) -> DataFrame:
        runs = [self.spark.read.schema(RUN).parquet(f"{self.folder}/{a}-{b}") for a, b in spans]
        return reduce(DataFrame.unionByName, runs) if runs else self.spark.createDataFrame([], RUN)

    def _write(self, lines: DataFrame, span: tuple[int, int]) -> None:
        lines.sortWithinPartitions("line").write.mode("overwrite").parquet(f"{self.folder}/{span[0]}-{span[1]}")

    def add(self, batch: DataFrame) -> None:
        """Adds the lines of one batch: ``line`` and ``docs``, one row a line."""
        old = self.spans(self.batches)
        common = self._read(old).filter(F.col("docs") >= self.min_docs).select("line")
        own = (self.batches, self.batches + 1)
        self._write(batch.join(common.hint("merge"), "line", "left_anti"), own)
        newest = self.spans(self.batches + 1)[-1]
        if newest != own:
            self._write(self._totals([*(s for s in old if s[0] >= newest[0]), own]), newest)
        self.batches += 1

    def _totals(self, spans: list[tuple[int, int]]) -> DataFrame:
        return self._read(spans).groupBy("line").agg(F.sum("docs").alias("docs"))

    def common(self) -> DataFrame:
        """The lines that at least ``min_docs`` documents of all batches hold."""
        return self._totals(self.spans(self.batches)).filter(F.col("docs") >= self.min_docs).select("line")


def common_lines(docs: DataFrame, text_col: str = "text", min_docs: int = 10, least_chars: int = 1, batches: int = 6,
                 folder: str | None = None) -> DataFrame:
    """Hashes (``line``) of the lines that at least ``min_docs`` rows of ``docs`` hold.

    One scan counts the lines of every batch; the batches then enter the index one after the other.
    """
    spark = docs.sparkSession
    folder = folder or job_dir(spark, "lines")
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    (docs.select(F.pmod(F.xxhash64(text), F.lit(batches)).alias("batch"), F.explode(F.array_distinct(line_hashes(text, least_chars))).alias("line"))
     .filter("line is not null").groupBy("batch", F.unhex("line").alias("line")).agg(F.count(F.lit(1)).alias("docs"))
     .sortWithinPartitions("batch", "line").write.parquet(f"{folder}/counted"))
    counted = spark.read.parquet(f"{folder}/counted")
    runs = LineRuns(spark, f"{folder}/runs", min_docs)
    for batch in range(batches):
        runs.add(counted.filter(F.col("batch") == batch).select("line", "docs"))
    return runs.common()


def cut_common_lines(docs: DataFrame, text_col: str = "text", min_docs: int = 10, least_chars: int = 1) -> DataFrame:
    """Each row of ``docs`` as the struct ``row``, with ``kept_text``, ``n_lines`` and ``n_dropped``.

    A line that at least ``min_docs`` rows hold goes from all of them; a row counts once however
    often it repeats the line. Other lines stay as they are, joined by line breaks. A null text
    counts as one empty line; lines shorter than ``least_chars`` without outer space always stay. As
    the input lies in one struct, its columns may have any names.
    """
    common = cut_lineage(common_lines(docs, text_col, min_docs, least_chars))
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    rows = docs.select(F.struct("*").alias("row"), text.alias("text"), F.unhex(F.md5(text)).alias("text_key"))

    # Equal texts share their lines, so the places of each text's common lines are looked up once.
    held = (rows.select("text_key", F.posexplode(line_hashes(F.col("text"), least_chars)).alias("place", "line"))
            .filter("line is not null").withColumn("line", F.unhex("line")))
    suspects = Membership(common, F.col("line")).mark(held, F.col("line"), "maybe").filter("maybe").select("text_key", "place", "line")
    hits = cut_lineage(cut_lineage(suspects).join(common, "line").groupBy("text_key").agg(F.collect_set("place").alias("common")))

    marked = Membership(hits, F.col("text_key")).mark(rows, F.col("text_key"), "maybe")
    whole = marked.filter("not maybe").withColumn("common", F.lit(None).cast("array<int>"))
    found = marked.filter("maybe").join(hits, "text_key", "left").select(*whole.columns)
    lines = F.split("text", "\n", -1)
    places = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "common")
    kept_text = F.when(F.col("common").isNull(), F.col("text")).otherwise(F.array_join(F.transform(places, lambda at: F.get("lines", at)), "\n"))
    return (whole.unionByName(found).withColumn("lines", lines)
            .select("row", kept_text.alias("kept_text"), F.size("lines").cast("long").alias("n_lines"),
                    F.when(F.col("common").isNull(), 0).otherwise(F.size("common")).cast("long").alias("n_dropped")))


def documents_without_common_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its lines, how many of them are common, and the digest of what stays."""
    cut = cut_common_lines(read(spark, data_dir, "documents").select("doc_id", "text"))
    return cut.select("row.doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))
