"""Conversations rebuilt from messages that quote each other.

A quoted line starts with one ``>`` for each level. Its normalised text is
looked up by hash among what earlier messages of the conversation had one level
further out; the latest that had it is a candidate. The message that wrote most
of the outermost quotes is the one replied to.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightwx.llm.tables import stored

_MARKS = r"^\s*(?:>\s?)+"


def _level(line: Column) -> Column:
    return F.length(F.regexp_replace(F.regexp_extract(line, _MARKS, 0), "[^>]", ""))


def _plain(line: Column) -> Column:
    """Letters and digits of a line without its marks, in lower case."""
    return F.trim(F.regexp_replace(F.lower(F.regexp_replace(line, _MARKS, "")), r"[^\p{L}\p{N}]+", " "))


def link_quotations(messages: DataFrame) -> DataFrame:
    """``conv_id``, ``turn``, ``role``, ``text`` without quotes, ``replies_to``, ``root``, ``depth`` and ``quoted_levels`` of every message.

    Ordering a conversation by ``root``, ``depth`` and ``turn`` gives its
    replies in order. ``replies_to`` is the turn replied to, null for a message
    that quotes nothing known; of several candidates with equally many lines the
    one that quoted more of the deeper levels counts, then the latest. A null text is empty. Messages without ``conv_id`` or
    ``turn`` are kept, but linked with nothing. A turn that is repeated keeps
    its rows; each has the link of the turn. A line that starts with ``>`` but
    quotes no earlier message, such as ``>>> print(1)``, belongs to the text.
    """
    lines = messages.select("conv_id", "turn", F.explode(F.split("text", "\n")).alias("line"))
    lines = lines.select("conv_id", "turn", _level(F.col("line")).alias("level"), F.xxhash64(_plain(F.col("line"))).alias("passage"), (_plain(F.col("line")) != "").alias("any"))
    lines = lines.where("any AND conv_id IS NOT NULL AND turn IS NOT NULL")
    lines = stored(lines.groupBy("conv_id", "turn", "level", "passage").agg(F.count(F.lit(1)).alias("lines")), "lines")
    written = lines.select("conv_id", "passage", (F.col("level") + 1).alias("level"), F.col("turn").alias("source"))
    quoted = lines.where("level > 0")
    both = written.withColumn("turn", F.col("source")).unionByName(quoted.drop("lines"), allowMissingColumns=True)
    # At the same turn quotes come first, so that none is found in its own message.
    before = Window.partitionBy("conv_id", "passage", "level").orderBy("turn", F.col("source").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    latest = both.withColumn("latest", F.max("source").over(before)).where("source IS NULL AND latest IS NOT NULL")
    found = latest.groupBy("conv_id", "turn").agg(F.collect_set(F.xxhash64("level", "passage")).alias("found"))
    candidates = latest.select("conv_id", "turn", F.col("latest").alias("source")).distinct()
    votes = quoted.join(candidates, ["conv_id", "turn"]).join(written, ["conv_id", "source", "level", "passage"]).groupBy("conv_id", "turn", "source")
    votes = votes.agg(F.sum(F.when(F.col("level") == 1, F.col("lines"))).alias("n"), F.sum(F.when(F.col("level") > 1, F.col("lines")).otherwise(0)).alias("deeper"))
    parents = votes.where("n > 0").groupBy("conv_id", "turn").agg(F.max(F.struct("n", "deeper", "source")).alias("best"))
    parents = stored(parents.select("conv_id", "turn", F.col("best.source").alias("replies_to")), "parents")

    # Each round doubles how far a message looks back, until all see their root.
    above = stored(parents.select("conv_id", "turn", F.col("replies_to").alias("root"), F.lit(1).alias("depth")), "above")
    while True:
        further = above.select("conv_id", F.col("turn").alias("root"), F.col("root").alias("next"), F.col("depth").alias("more"))
        joined = stored(above.join(further, ["conv_id", "root"], "left"), "above")
        if joined.where("next IS NOT NULL").isEmpty():
            break
        above = joined.select("conv_id", "turn", F.coalesce("next", "root").alias("root"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"))

    split = F.split(F.coalesce("text", F.lit("")), "\n")
    # A quote's blank lines go with it.
    known = lambda line: F.array_contains("found", F.xxhash64(_level(line), F.xxhash64(_plain(line))))
    quotes = lambda line: F.col("found").isNotNull() & (_level(line) > 0) & (known(line) | (_plain(line) == ""))
    own = F.trim(F.array_join(F.filter(split, lambda line: ~quotes(line)), "\n"))
    levels = F.array_max(F.transform(split, lambda line: F.when(quotes(line), _level(line)).otherwise(0)))
    rows = messages.join(found, ["conv_id", "turn"], "left").select("conv_id", "turn", "role", own.alias("text"), levels.alias("quoted_levels"))
    rows = rows.join(parents, ["conv_id", "turn"], "left").join(above, ["conv_id", "turn"], "left")
    return rows.select("conv_id", "turn", "role", "text", "replies_to", F.coalesce("root", "turn").alias("root"), F.coalesce("depth", F.lit(0)).alias("depth"), "quoted_levels")
