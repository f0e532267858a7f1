"""Repeated runs of lines: winnowing finds them, extension covers them, later copies go.

Every line starts a stretch: itself and as many further lines as it takes to
reach 25 words. Of the stretches that start within 25 words, the one with the
smallest hash is a fingerprint. So any run of 50 words or more holds a
fingerprint, and the same one wherever the run occurs. Positions with equal
fingerprints are joined. Around them, matches extend both ways: every
stretch of 50 words that holds such a position, counted ahead from a line or
back from one, is a later copy if it occurs earlier as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridcast.llm.tables import stored

STRETCH_WORDS = 25
RUN_WORDS = 50
KEY = ("doc_id", "version")


def plain_spaces(text: str) -> Column:
    """The text with one space for each run of white space within a line; line feeds stay."""
    one = F.regexp_replace(text, r"[\t\x0B\f\r\x1C-\x1F\x85\p{Z}&&[^ ]]", " ")
    return F.regexp_replace(one, "  +", " ")


def repeated_runs(documents: DataFrame, stretch_words: int = STRETCH_WORDS, run_words: int = RUN_WORDS) -> DataFrame:
    """Later copies of repeated runs: returns doc_id, version (hash of the text), first_line and last_line (from 0).

    These are the runs of whole lines with at least `run_words` words that
    occur before as a whole, in a document of smaller id or further up in the
    same one, and no others; runs that overlap come as one. Lines are
    compared by their words, whatever white space parts or surrounds them.
    Blank lines are passed over, also within a run. Rows that repeat id and
    text count as one document.
    """
    lines = (
        documents.where("text is not null")
        .select("doc_id", F.xxhash64("text").alias("version"), F.posexplode(F.split(plain_spaces("text"), "\n")).alias("line", "content"))
        .withColumn("content", F.trim("content")).where("content <> ''")
        .select(*KEY, "line", F.xxhash64("content").alias("hash"),
                (F.length("content") - F.length(F.replace("content", F.lit(" "), F.lit(""))) + 1).cast("long").alias("words"))
        .repartition(*KEY).dropDuplicates([*KEY, "line"])
    )
    document = Window.partitionBy(*KEY)
    before = F.sum("words").over(document.orderBy("line").rowsBetween(Window.unboundedPreceding, 0)) - F.col("words")

    def ahead(words: int):
        return document.orderBy("before").rangeBetween(0, words - 1)

    def back(words: int):
        return document.orderBy("after").rangeBetween(1 - words, 0)

    def stretch(window, words: int):
        return F.when(F.sum("words").over(window) >= words, F.xxhash64(F.collect_list("hash").over(window)))

    near = run_words - stretch_words
    least = F.min(F.when(F.col("stretch").isNotNull(), F.struct("stretch", "before"))).over(document.orderBy("before").rangeBetween(0, near))
    chosen = F.array_contains(F.collect_set("least.before").over(document.orderBy("before").rangeBetween(-near, 0)), F.col("before"))
    lines = (
        lines.withColumn("before", before).withColumn("after", F.col("before") + F.col("words"))
        .withColumn("stretch", stretch(ahead(stretch_words), stretch_words)).withColumn("least", least)
        .select(*KEY, "line", "hash", "words", "before", "after", F.when(chosen, F.col("stretch")).alias("fingerprint"))
    )
    lines = stored(lines, "fingerprints-of-lines")

    fingerprints = lines.where("fingerprint is not null").select(*KEY, "line", "fingerprint")
    shared = fingerprints.groupBy("fingerprint").agg(F.count("*").alias("n")).where("n > 1").select("fingerprint")
    positions = fingerprints.join(shared, "fingerprint", "left_semi").select(*KEY, "line", F.lit(True).alias("shared"))
    matched = lines.join(positions.select(*KEY).distinct(), [*KEY], "left_semi").join(positions, [*KEY, "line"], "left")

    def side(window):
        return F.when(F.max("shared").over(window), F.struct(
            stretch(window, run_words).alias("stretch"), F.min("line").over(window).alias("first_line"), F.max("line").over(window).alias("last_line")))

    sides = (
        matched.select(*KEY, side(ahead(run_words)).alias("ahead"), side(back(run_words)).alias("back"))
        .select(*KEY, F.posexplode(F.array("ahead", "back")).alias("side", "run")).where("run.stretch is not null")
        .select(*KEY, "side", "run.*")
    )
    place = F.struct(*KEY, "first_line")
    first = sides.groupBy("side", "stretch").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    copied = sides.join(first, ["side", "stretch"]).where(place > F.col("first")).select(*KEY, "first_line", "last_line").distinct()

    order = document.orderBy("first_line", "last_line")
    covered = F.max("last_line").over(order.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.coalesce((F.col("first_line") > covered).cast("int"), F.lit(1))
    return (copied.withColumn("starts", starts).withColumn("run", F.sum("starts").over(order)).groupBy(*KEY, "run")
            .agg(F.min("first_line").alias("first_line"), F.max("last_line").alias("last_line")).drop("run"))


def drop_repeated_lines(documents: DataFrame, stretch_words: int = STRETCH_WORDS, run_words: int = RUN_WORDS) -> DataFrame:
    """Documents without later copies of repeated runs of lines, one row for each input row.

    All columns stay; `text` loses the lines, and `removed_lines` (replaced if
    it is there already) tells how many. Blank lines and all other text stay
    as they are. Null texts stay null, and a document that repeats others
    entirely ends up blank. See `repeated_runs`.
    """
    gone = (repeated_runs(documents, stretch_words, run_words).groupBy(*KEY)
            .agg(F.flatten(F.collect_list(F.sequence("first_line", "last_line"))).alias("lines"))
            .select(F.struct(*KEY).alias("_place"), F.col("lines").alias("_gone")))
    joined = documents.join(gone, F.struct("doc_id", F.xxhash64("text").alias("version")) == F.col("_place"), "left")
    # The lines are a column of their own, so that they are split once, not once for each line.
    split = joined.withColumn("_lines", F.when(F.col("_gone").isNotNull(), F.split("text", "\n")))
    found = split.withColumn("_gone", F.filter("_gone", lambda i: F.trim(plain_spaces(F.get("_lines", i))) != ""))
    left = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), F.col("_gone"))
    text = F.array_join(F.transform(left, lambda i: F.get("_lines", i)), "\n")
    return (found.withColumn("text", F.when(F.col("_gone").isNull(), F.col("text")).otherwise(text))
            .withColumn("removed_lines", F.coalesce(F.size("_gone"), F.lit(0))).drop("_place", "_gone", "_lines"))
