"""Removes passages that occurred earlier in the corpus, whole lines at a time.

A window is the shortest run of lines from a given line on, or up to a given
line, that holds at least ``min_words`` words. Any repeated run of that length
is made up of windows inside it, which are repeated with it: those that start
in it reach all but its last few words, and the one up to its end holds these.
So hashes of all windows find every repeated line, whichever earlier document
holds it and however long its neighbours are. The first copy of every passage
stays. Within a document a copy counts as later only from the first one's end
on: of equal lines in a row, as many stay as make up one window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.text import packed, unpacked, word_count
from strata.session import scratch_dir


def _windows(documents: DataFrame, min_words: int, text: str) -> DataFrame:
    """One row per window: its first and last line, the next line with words
    after it, and a hash of all its lines."""
    document = Window.partitionBy("doc_id", "text_hash")
    by_line = document.orderBy("line")
    onward = document.orderBy("start").rangeBetween(Window.currentRow, min_words - 1)
    back = document.orderBy("end").rangeBetween(1 - min_words, Window.currentRow)
    lines = (
        documents.select("doc_id", F.xxhash64(text).alias("text_hash"), F.posexplode(F.split(text, "\n")).alias("line", "_content"))
        .select("doc_id", "text_hash", "line", F.xxhash64("_content").alias("hash"), word_count(F.col("_content")).alias("words"))
        .filter("words > 0")
        .repartition("doc_id", "text_hash")
        .dropDuplicates(["doc_id", "text_hash", "line"])
        .withColumn("next_line", F.coalesce(F.lead("line").over(by_line), F.col("line") + 1))
        .withColumn("end", F.sum("words").over(by_line))
        .withColumn("start", F.col("end") - F.col("words"))
    )

    def window(frame):
        return F.struct(
            F.min("line").over(frame).alias("first_line"),
            F.max("line").over(frame).alias("last_line"),
            F.max("next_line").over(frame).alias("next_line"),
            F.xxhash64(F.collect_list("hash").over(frame)).alias("passage"),
        )

    # A window up to a line that is also the shortest from its first line on is listed there.
    found = F.array(
        F.when(F.sum("words").over(onward) >= min_words, window(onward)),
        F.when(F.sum("words").over(back) - F.col("words") >= min_words, window(back)),
    )
    return lines.select("doc_id", "text_hash", found.alias("found")).select("doc_id", "text_hash", F.inline(F.array_compact("found")))


def repeated_runs(documents: DataFrame, min_words: int = 50, text: str = "text") -> DataFrame:
    """Runs of lines that occurred earlier in the corpus: ``doc_id``,
    ``text_hash``, the run's ``first_line`` and ``last_line`` (from 0), and
    ``next_line``, the next one with words. Runs of one document may overlap;
    together they hold every repeated line.

    Earlier means a smaller doc_id (null first), then lines before these.
    """
    folder = scratch_dir(documents.sparkSession, "line-dedup")
    _windows(documents, min_words, text).write.parquet(f"{folder}/windows")
    windows = documents.sparkSession.read.parquet(f"{folder}/windows")
    place = F.struct("doc_id", "text_hash", "first_line", "last_line")
    same_text = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("text_hash") == F.col("first.text_hash"))
    overlaps = same_text & (F.col("first_line") <= F.col("first.last_line"))
    first = (
        windows.groupBy("passage")
        .agg(F.min(place).alias("first"), F.max(place).alias("last"))
        .filter("first <> last")
        .select("passage", "first")
    )
    return windows.join(first, "passage").filter((place > F.col("first")) & ~overlaps).drop("passage", "first")


def without_repeated_lines(documents: DataFrame, min_words: int = 50, text: str = "text") -> DataFrame:
    """``documents`` with later copies of passages deleted from ``text``.

    Adds ``removed_lines``, the number of deleted lines (blank ones between
    them included); a column of that name is replaced. Passages are runs of
    whole lines with at least ``min_words`` words. Lines are compared
    exactly. A text left without lines becomes empty; null stays null. Rows
    with equal doc_id and text are one document and get the same result.
    """
    document = Window.partitionBy("doc_id", "text_hash").orderBy("first_line", "last_line")
    earlier = document.rowsBetween(Window.unboundedPreceding, -1)
    kept = F.when(F.col("first_line") > F.col("next_text"), F.struct((F.col("gone") + 2).alias("at"), (F.col("first_line") - F.col("gone") - 1).alias("lines")))
    edits = (
        repeated_runs(documents, min_words, text)
        .withColumn("gone", F.coalesce(F.max("last_line").over(earlier), F.lit(-1)))
        .withColumn("next_text", F.coalesce(F.max("next_line").over(earlier), F.lit(0)))
        .groupBy(F.col("doc_id").alias("_doc_id"), F.col("text_hash").alias("_text_hash"))
        .agg(F.array_sort(F.collect_list(kept)).alias("_kept"), F.max("last_line").alias("_last"))
    )
    lines = F.split(text, "\n")
    pieces = F.transform("_kept", lambda piece: F.slice("_lines", piece["at"], piece["lines"]))
    rest = F.slice("_lines", F.col("_last") + 2, F.size("_lines"))
    cleaned = (
        packed(documents, "doc_id", text)
        .withColumn("_hash", F.xxhash64(text))
        .join(edits, F.col("doc_id").eqNullSafe(F.col("_doc_id")) & (F.col("_hash") == F.col("_text_hash")), "left")
        .withColumn("_lines", F.when(F.col("_last").isNotNull(), lines))
        .withColumn("_left", F.concat(F.flatten(pieces), rest))
        .withColumn(text, F.when(F.col("_last").isNull(), F.col(text)).otherwise(F.array_join("_left", "\n")))
        .withColumn("removed_lines", F.when(F.col("_last").isNull(), 0).otherwise(F.size("_lines") - F.size("_left")))
    )
    names = [name for name in documents.columns if name != "removed_lines"] + ["removed_lines"]
    return unpacked(cleaned, names, {name: F.col(name) for name in ("doc_id", text, "removed_lines")})
