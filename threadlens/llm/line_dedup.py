"""Remove blocks of lines that occur earlier in the corpus, found as content-defined chunks.

A chunk ends where a rolling hash over the hashes of two neighbouring lines is smaller than at the lines around
it, so the same lines are cut the same way wherever they stand, an inserted line only changes the chunks next
to it, and no chunk is a single line, which would be too little to tell a repeated block by. Only line hashes are compared across the corpus at first; the text of chunks whose hashes repeat is then compared
byte by byte. Everything runs as built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from threadlens.llm.slices import free_name
from threadlens.session import checkpoint_dir

MEAN_CHUNK_LINES = 3


def line_chunks(texts: DataFrame, mean_lines: int = MEAN_CHUNK_LINES) -> DataFrame:
    """The chunks of ``texts`` (``_id``, ``_version``, ``text``): ``first`` line, number of lines ``n`` and
    ``hash`` of their line hashes. Every line is in one chunk, and only a text of one line has a chunk of one."""
    split = texts.select("_id", "_version", F.posexplode(F.split("text", "\n", -1)).alias("line", "content")).select(
        "_id", "_version", "line", F.xxhash64("content").alias("h"))
    lines = split.repartition("_id", "_version").dropDuplicates(["_id", "_version", "line"])  # rows may repeat
    in_order = Window.partitionBy("_id", "_version").orderBy("line")
    reach = max(1, mean_lines // 2)  # one line in 2 * reach + 1 has the smallest of so many hashes

    def rolling(back: int) -> Column:
        return F.xxhash64(F.lag("h", back + 1).over(in_order), F.lag("h", back).over(in_order))

    smallest = rolling(0) < F.least(*[rolling(k) for k in range(-reach, reach + 1) if k])
    ends = smallest & (F.col("line") >= reach) & F.lead("h", reach + 1).over(in_order).isNotNull()
    chunk = F.coalesce(F.sum(F.col("ends").cast("int")).over(in_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    numbered = lines.withColumn("ends", ends).withColumn("chunk", chunk)
    grouped = numbered.groupBy("_id", "_version", "chunk").agg(
        F.min("line").alias("first"), F.count("*").cast("int").alias("n"),
        F.array_sort(F.collect_list(F.struct("line", "h"))).alias("hashes"))
    return grouped.select("_id", "_version", "first", "n", F.xxhash64(F.col("hashes.h")).alias("hash"))


def remove_repeated_chunks(docs: DataFrame, mean_lines: int = MEAN_CHUNK_LINES) -> DataFrame:
    """``docs`` with repeated chunks cut out of ``text``, and ``n_lines`` and ``n_removed_lines``.

    The first occurrence by ``doc_id`` and line stays; later ones of the same bytes go. Texts of one line are
    never cut, and blank chunks only go where a cut text would keep nothing else. A null text stays null (with null counts), an empty one is one line.
    Rows without an id are left as they are; rows that repeat an id and its text are treated alike. Columns
    of ``docs`` with the two count names are replaced.
    """
    checkpoint_dir(docs.sparkSession)
    docs = docs.drop("n_lines", "n_removed_lines")
    version = F.xxhash64("text")
    texts = docs.where("doc_id is not null and instr(text, '\n') > 0").select(
        F.col("doc_id").alias("_id"), version.alias("_version"), "text")
    chunks = line_chunks(texts, mean_lines).checkpoint()
    repeated = chunks.groupBy("hash").agg(F.count("*").alias("times")).where("times > 1").select("hash")
    spans = chunks.join(repeated, "hash", "left_semi").groupBy("_id", "_version").agg(
        F.collect_set(F.struct("first", "n")).alias("spans"))

    held = texts.join(spans, ["_id", "_version"]).select(
        "_id", "_version", F.split("text", "\n", -1).alias("lines"), F.explode("spans").alias("span"))
    held = held.select("_id", "_version", "span", F.array_join(
        F.slice("lines", F.col("span.first") + 1, F.col("span.n")), "\n").alias("bytes")).where(F.col("bytes").rlike(r"\S"))
    place = F.struct("_id", "_version", "span.first")
    first = held.groupBy("bytes").agg(F.min(place).alias("keep"), F.max(place).alias("last")).where("keep <> last")
    later = held.join(first.select("bytes", "keep"), "bytes").where(place != F.col("keep"))
    cuts = later.groupBy("_id", "_version").agg(F.collect_set("span").alias("_cuts"))

    cut_id, cut_version, cut, rest = (free_name(docs.columns, c) for c in ("_cut_id", "_cut_version", "_cuts", "_rest"))
    cuts = cuts.toDF(cut_id, cut_version, cut)
    joined = docs.join(cuts, (F.col("doc_id") == F.col(cut_id)) & (version == F.col(cut_version)), "left")
    joined = joined.withColumn(rest, F.when(F.col(cut).isNotNull(), _without(F.col("text"), cut)))
    blank = ~F.col(rest).rlike(r"\S")
    n_lines = F.length("text") - F.length(F.translate("text", "\n", "")) + 1
    n_removed = F.when(blank, n_lines).otherwise(F.coalesce(F.aggregate(cut, F.lit(0), lambda n, c: n + c["n"]), F.lit(0)))
    kept = F.when(blank, "").otherwise(F.coalesce(rest, "text"))
    return joined.select(
        *[kept.alias("text") if c == "text" else F.col(c) for c in docs.columns],
        n_lines.alias("n_lines"), F.when(F.col("text").isNotNull(), n_removed).alias("n_removed_lines"))


def _without(text: Column, cuts: str) -> Column:
    """The lines of ``text`` outside every cut."""
    return F.array_join(F.filter(F.split(text, "\n", -1), lambda _, i: ~F.exists(
        cuts, lambda c: (i >= c["first"]) & (i < c["first"] + c["n"]))), "\n")
