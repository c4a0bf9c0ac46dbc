"""Lines that recur across documents, found as log templates.

Lines go down a tree of fixed depth: by their number of words, then by their leading words,
where words with digits share one branch. Within a leaf, lines that agree at most positions
are one template with other values filled in. To find them, the words of a line are cut into
one band more than words may vary, so that two such lines have a band in common, and each
line is compared with the first line of each of its bands. Other lines can share a band and
come first, so each line also has keys that leave out a gap, no wider than words may vary:
whoever shares such a key agrees. Lines that differ in one word, or within one gap, thus
always meet, whatever else the documents hold. A template that recurs across documents
stays in the first one and is dropped from the others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.components import connected_components
from ..session import reliable_checkpoint

#: Bits of the filter for lines that have company in their leaf, and bits in one of its rows.
_FILTER_BITS, _ROW_BITS = 1 << 24, 1 << 15


def free_name(name: str, columns: list[str]) -> str:
    """``name``, with underscores added until no column is called so in any case."""
    taken = {c.lower() for c in columns}
    while name.lower() in taken:
        name += "_"
    return name


def _words(line: Column) -> Column:
    """What stands between spaces; a word with a digit counts as any number."""
    masked = F.when(line.rlike("[0-9]"), F.regexp_replace(line, "[^ ]*[0-9][^ ]*", "0")).otherwise(line)
    return F.filter(F.split(masked, " "), lambda w: w != "")


def _roughly_in(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """The rows whose ``key`` is among ``keys``, and a few others, without shuffling ``rows``.

    The keys are broadcast as a bit each, 2 MB in all; the more keys, the more others pass.
    """
    slot = F.pmod(F.col(key), F.lit(_FILTER_BITS))
    row, at = F.floor(slot / _ROW_BITS), slot % _ROW_BITS
    bits = keys.groupBy(row.alias("_row")).agg(F.bitmap_construct_agg(at).alias("_bits"))
    byte = F.conv(F.hex(F.substr("_bits", F.floor(at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    bit = F.floor(byte / F.pow(F.lit(2), at % 8)).cast("int") % 2
    return rows.join(F.broadcast(bits), row == F.col("_row")).filter(bit == 1).drop("_row", "_bits")


def _templates(lines: DataFrame, texts: DataFrame, depth: int, wild_share: float) -> DataFrame:
    """``(line, template)`` for lines that agree with another line of their leaf.

    ``lines``: ``(line, leaf)`` hashes of distinct lines with more than ``depth`` words;
    ``texts``: ``(line, text)`` with at least one row per distinct line.
    """
    once = _roughly_in(texts, lines, "line").groupBy("line", "text").agg(F.lit(1))
    hashes = F.transform(_words(F.col("text")), lambda w: F.hash(w))
    worded = reliable_checkpoint(once.join(lines, "line").select("line", "leaf", hashes.alias("words")))
    size = F.size("words")
    wild = F.floor(size * wild_share).cast("int")
    start = lambda band: (depth + F.floor(band * (size - depth) / (wild + 1))).cast("int")
    band = lambda i: F.xxhash64("leaf", i, F.slice("words", start(i) + 1, start(i + 1) - start(i)))
    gaps = F.ceil((size - depth) / F.greatest(wild, F.lit(1))).cast("int")
    gap_start = lambda gap: (depth + F.floor(gap * (size - depth) / gaps)).cast("int")
    around = lambda i: F.xxhash64("leaf", -1 - i, F.slice("words", 1, gap_start(i)), F.slice("words", gap_start(i + 1) + 1, size))
    keys = F.concat(F.transform(F.sequence(F.lit(0), wild), band), F.transform(F.sequence(F.lit(0), gaps - 1), around))
    banded = worded.select("line", F.explode(keys).alias("band"))
    first = banded.groupBy("band").agg(F.min("line").alias("first"), F.count("*").alias("n")).filter("n > 1").select("band", "first")
    pairs = banded.join(first, "band").filter("line <> first").select("line", "first").distinct()
    other = worded.select(F.col("line").alias("first"), F.col("words").alias("others"))
    differing = F.size(F.filter(F.zip_with("words", "others", lambda a, b: a != b), lambda x: x))
    alike = pairs.join(worded, "line").join(other, "first").filter(differing <= wild)
    links = alike.select(F.col("line").alias("src"), F.col("first").alias("dst"))
    found = connected_components(worded.select(F.col("line").alias("id")), links, contract=False)
    return found.select(F.col("id").alias("line"), F.col("label").alias("template"))


def recurring_lines(docs: DataFrame, depth: int = 4, wild_share: float = 0.2, min_repeated_words: int = 20, long_line: int = 8) -> DataFrame:
    """``(doc_id, version, line_no, dropped)`` for every line with words of ``docs(doc_id, text)``.

    ``depth`` leading words lead to a leaf, and ``wild_share`` of a line's words may vary
    from one line of a template to the next. Of shorter lines only the numbers may vary.
    A template of ``long_line`` words or more recurs with its second document. A shorter
    one does when the words that it repeats, its length times the documents after the
    first, reach ``min_repeated_words``: a single word only where it is common. ``version`` is a hash of the text and tells apart rows that share
    an id. Rows without an id or a text have no lines here.
    """
    split = docs.filter("doc_id IS NOT NULL AND text IS NOT NULL").select(
        "doc_id", F.xxhash64("text").alias("version"), F.posexplode(F.split("text", "\n")).alias("line_no", "text"))
    split = split.withColumn("line", F.xxhash64("text"))
    lead = F.slice("words", 1, depth)
    worded = split.withColumn("words", _words(F.col("text"))).filter(F.size("words") > 0)
    lines = reliable_checkpoint(worded.select("doc_id", "version", "line_no", "line", F.size("words").alias("n"),
                                             F.xxhash64(F.size("words"), lead).alias("leaf")))
    distinct = lines.select("line", "leaf", "n").distinct()
    crowded = distinct.groupBy("leaf").count().filter("count > 1").select("leaf")
    varied = distinct.filter(F.col("n") > depth).join(crowded, "leaf", "left_semi")
    varied = reliable_checkpoint(varied.select("line", "leaf"))
    templates = _templates(varied, split.select("line", "text"), depth, wild_share)
    # The leaf of a line of up to ``depth`` words is a hash of all its words.
    alone = F.when(F.col("n") <= depth, F.col("leaf")).otherwise(F.col("line"))
    known = distinct.join(templates, "line", "left").select("line", F.coalesce("template", alone).alias("template"))
    known = reliable_checkpoint(known)
    placed = lines.join(known, "line")
    spread = placed.groupBy("template").agg(F.countDistinct("doc_id").alias("docs"), F.min("doc_id").alias("first"), F.max("n").alias("n"))
    enough = (F.col("n") >= long_line) | ((F.col("docs") - 1) * F.col("n") >= min_repeated_words)
    recurring = spread.filter((F.col("docs") > 1) & enough).select("template", "first")
    marked = placed.join(recurring, "template", "left")
    return marked.select("doc_id", "version", "line_no", F.coalesce(F.col("first") != F.col("doc_id"), F.lit(False)).alias("dropped"))


def drop_recurring_lines(docs: DataFrame, count_as: str = "lines_dropped", **options) -> DataFrame:
    """``docs`` with recurring lines cut from ``text``, and their number per row in ``count_as``.

    Every row stays, with all its columns but one named ``count_as``, which is replaced; a
    text of nothing but recurring lines becomes empty. Rows without an id or a text stay as
    they are, and an empty table gives no rows. Options as in :func:`recurring_lines`.
    """
    doc, version, cut = (free_name(name, docs.columns) for name in ("_doc", "_version", "_cut"))
    lines = recurring_lines(docs, **options).filter("dropped")
    cuts = lines.groupBy(F.col("doc_id").alias(doc), F.col("version").alias(version)).agg(
        F.array_sort(F.collect_set("line_no")).alias(cut))
    joined = docs.join(cuts, (F.col("doc_id") == F.col(doc)) & (F.xxhash64("text") == F.col(version)), "left")
    # Text between two cut lines is one run of whole lines.
    all_lines = F.split("text", "\n")
    after = F.concat(F.array(F.lit(-1)), F.col(cut))
    until = F.concat(F.col(cut), F.array(F.size(all_lines)))
    runs = F.zip_with(after, until, lambda a, b: F.slice(all_lines, a + 2, b - a - 1))
    text = F.when(F.col(cut).isNull(), F.col("text")).otherwise(F.array_join(F.flatten(runs), "\n"))
    kept = [text.alias(c) if c == "text" else F.col(f"`{c}`") for c in docs.columns if c.lower() != count_as.lower()]
    return joined.select(*kept, F.coalesce(F.size(cut), F.lit(0)).alias(count_as))
