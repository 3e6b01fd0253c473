"""Finding benchmark questions in documents, also with other numbers, names or units.

Texts are reduced to templates: every number, run of capitalised words and unit
becomes a placeholder of its kind. Windows of the benchmark's templates are joined by
hash to every fourth window of a document's, which is enough to meet any item
of ``WINDOW + STEP - 1`` words or more. Where enough windows of an item line up
in a document, its placeholders must have been filled consistently: one value
of the item stands for one value of the document throughout. All items are looked
up by their own words as well, whatever their case.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightwx.llm.tables import broadcast_ids, stored

WINDOW = 8  # words
STEP = 4
SHARE = 50  # % of an item's windows that must be found
PLAIN = 5  # words other than placeholders that a short item needs to be looked up as a template
VAGUE = 20  # letters; fewer, in under PLAIN words without a name or number, may stand in any text

NUMBER, NAME, UNIT = "0", "1", "2"  # the placeholders; no digit is left in a template
# Capitals up to the Cyrillic ones, and their small letters. lower() takes minutes for a long text with accents.
_CASES = tuple("".join(x) for x in zip(*((chr(c), chr(c).lower()) for c in range(65, 0x530) if len(chr(c).lower()) == 1 and chr(c).isupper())))
UNITS = "mm cm m km g kg mg t l ml s min h hour hours minute minutes second seconds day days week weeks month months year years mile miles feet inches pound pounds euro euros dollar dollars cent cents percent % °C °F".split()
# A number with its separators, a run of capitalised words or another word; a unit that is glued to its number is a word of its own.
_VALUE = r"\p{N}++(?:[.,'\u2019\u00a0\u202f]\p{N}++)*+|\p{Lu}\p{Ll}\p{L}*+(?:[\s-]\p{Lu}\p{Ll}\p{L}*+)*+|[\p{L}%°]++"


def _words(text: Column) -> Column:
    """Words with their case; signs between them are dropped."""
    return F.filter(F.split(text, r"[^\p{L}\p{N}%°]+"), lambda w: w != "")


def _plain(text: Column) -> Column:
    """Words in lower case."""
    return _words(F.translate(text, *_CASES))


def _values(text: Column) -> Column:
    """The words of ``text`` as they stand, one for each word of its template."""
    return F.regexp_extract_all(text, F.lit(_VALUE), F.lit(0))


def _templates(texts: DataFrame) -> DataFrame:
    """``texts`` with ``words``: the column ``values`` with placeholders.

    The explodes keep the optimizer from working an array out again for every word or window.
    """
    texts = texts.withColumn("values", F.explode(F.array("values")))
    number = lambda word: word.rlike(r"^\p{N}")

    def word(value: Column, i: Column) -> Column:
        small = F.lower(value)
        unit = value.isin(UNITS) & F.coalesce(number(F.get("values", i - 1)), F.lit(False))
        other = F.when(small == value, F.when(number(value), NUMBER).otherwise(value)).when(value.rlike(r"^\p{Lu}\p{Ll}"), NAME).otherwise(small)
        return F.when(unit, UNIT).otherwise(other)

    return texts.withColumn("words", F.explode(F.array(F.transform("values", word))))


def _windows(words: Column, size: int, whole: bool) -> Column:
    """The windows of ``size`` words at every ``STEP``-th word, or at every word for ``whole`` items.

    Words are fetched one by one, since slicing would copy the whole text for every window.
    """
    last = F.size(words) - size
    starts = F.when(last >= 0, F.sequence(F.lit(0), last, F.lit(1 if whole else STEP))).otherwise(F.array().cast("array<int>"))
    window = lambda i: F.struct(F.lit(size).alias("width"), F.lit(whole).alias("whole"), i.alias("place"), F.xxhash64(*(F.get(words, i + k) for k in range(size))).alias("hash"))
    return F.transform(starts, window)


def _listed(items: DataFrame) -> DataFrame:
    """All windows of ``items``, an item of fewer than ``WINDOW + STEP - 1`` words being one, with the share of ``blanks`` in %."""
    width = F.when(F.col("n") < WINDOW + STEP - 1, F.col("n")).otherwise(WINDOW)
    rows = items.select("item_id", "n", "words", width.alias("width")).withColumn("at", F.explode(F.sequence(F.lit(0), F.col("n") - F.col("width"))))
    rows = rows.withColumn("part", F.slice("words", F.col("at") + 1, F.col("width")))
    blanks = F.size(F.filter("part", lambda w: w.isin(NUMBER, NAME, UNIT))) * 100 / F.col("width")
    hashes = F.coalesce(*(F.when(F.col("width") == k, F.xxhash64(*(F.get("part", F.lit(i)) for i in range(k)))) for k in range(1, WINDOW + STEP - 1)))
    return rows.select("item_id", "n", "width", "at", hashes.alias("hash"), blanks.alias("blanks"))


def _occurrences(words: DataFrame, lists: DataFrame) -> DataFrame:
    """``doc_id``, ``item_id``, ``n``, ``start`` and ``windows`` where enough windows of an item in ``lists`` line up in the ``words`` of a document."""
    kinds = sorted(lists.select("width", F.col("n") < WINDOW + STEP - 1).distinct().collect()) or [(WINDOW, False)]
    found = words.select("doc_id", F.inline(F.concat(*(_windows(F.col("words"), width, whole) for width, whole in kinds))))
    lists = lists.select("item_id", "n", "width", (F.col("n") < WINDOW + STEP - 1).alias("whole"), "at", "hash")
    hits = found.join(broadcast_ids(lists), ["hash", "width", "whole"])
    # Windows of one occurrence have the same distance from the item's.
    hits = hits.groupBy("doc_id", "item_id", "n", "width", (F.col("place") - F.col("at")).alias("start")).agg(F.count_distinct("place").alias("windows"))
    expected = F.when(F.col("n") < WINDOW + STEP - 1, 1).otherwise(F.greatest(F.lit(1), F.floor((F.col("n") - F.col("width") + 1) / STEP)))
    return stored(hits.where(F.col("windows") * 100 >= expected * SHARE).drop("width"), "hits")


def find_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id``, ``item_id`` and ``windows`` (those found) for every document that holds an item of ``benchmark``.

    Clean documents give no row. Items of fewer than ``WINDOW + STEP - 1`` words
    are looked up whole, at every word. Windows that placeholders fill by more
    than half, and short items with fewer than ``PLAIN`` other words, say nothing
    about a text, so these are found by their own words only. An item such as
    "What is it?" (see ``VAGUE``) counts only where it fills a line. Null and
    wordless texts match nothing; an item or document that is repeated under one
    id counts once.
    """
    items = _templates(benchmark.select("item_id", F.col("text").alias("item_text"), _values(F.col("text")).alias("values")))
    items = stored(items.where("item_id IS NOT NULL AND size(words) > 0").withColumn("n", F.size("words")), "items")
    templates = stored(_listed(items).where("blanks <= 50").where((F.col("width") == WINDOW) | (F.col("width") * (100 - F.col("blanks")) >= PLAIN * 100)).distinct(), "windows")
    told = F.exists(F.transform("words", lambda w, i: (w == NUMBER) | (w == NAME) & (i > 0)), lambda x: x)
    literal = items.select("item_id", _plain(F.col("item_text")).alias("words"), told.alias("told")).withColumn("n", F.size("words")).where("n > 0")
    literal = stored(literal.withColumn("vague", ~F.col("told") & (F.col("n") < PLAIN) & (F.length(F.array_join("words", "")) < VAGUE)), "literal")

    known = docs.where("doc_id IS NOT NULL")
    hits = _occurrences(_templates(known.select("doc_id", _values(F.col("text")).alias("values"))), templates)
    copies = _occurrences(known.select("doc_id", F.explode(F.array(_plain(F.col("text")))).alias("words")), stored(_listed(literal).distinct(), "literal_windows"))
    vague = literal.where("vague").select("item_id", F.col("words").alias("item")).distinct()
    lines = known.select("doc_id", "text").join(broadcast_ids(copies.join(F.broadcast(vague), "item_id")), "doc_id")
    lines = lines.where(F.exists(F.split("text", "\n"), lambda line: _plain(line) == F.col("item")))
    copies = copies.join(F.broadcast(vague), "item_id", "left_anti").select("doc_id", "item_id", "windows").union(lines.select("doc_id", "item_id", "windows"))

    # The words behind the placeholders, side by side.
    both = docs.select("doc_id", "text").join(broadcast_ids(hits.select("doc_id").distinct()), "doc_id", "left_semi").join(broadcast_ids(hits), "doc_id")
    both = both.join(items.select("item_id", F.col("values").alias("item"), F.col("words").alias("template")), "item_id")
    raw = F.slice(F.concat(F.array_repeat(F.lit(""), F.greatest(-F.col("start"), F.lit(0))), _values(F.col("text"))), F.greatest(F.col("start"), F.lit(0)) + 1, F.col("n"))
    slots = F.arrays_zip(F.col("template").alias("kind"), F.col("item"), raw.alias("doc"))
    # A name at an end may have run into the words around the item.
    inner = lambda s, i: (s.kind != NAME) | (i > 0) & (i < F.col("n") - 1)
    slots = F.filter(slots, lambda s, i: inner(s, i) & s.kind.isin(NUMBER, NAME, UNIT) & (s.doc != "") & s.item.isNotNull())
    both = both.select("doc_id", "item_id", "windows", slots.alias("slots"))
    pairs = F.size(F.array_distinct(F.transform("slots", lambda s: F.struct(s.item, s.doc))))
    one_each = pairs - F.size(F.array_distinct(F.transform("slots", lambda s: s.item)))
    # The words at an occurrence's ends may differ, so one slot may.
    alike = both.where(one_each <= 1).select("doc_id", "item_id", "windows").union(copies)
    return alike.groupBy("doc_id", "item_id").agg(F.max("windows").alias("windows"))


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs``, with all their columns, that hold no item of ``benchmark``."""
    found = stored(find_benchmark(docs, benchmark).select("doc_id").distinct(), "found")
    return docs.join(broadcast_ids(found), "doc_id", "left_anti").select(docs.columns)
