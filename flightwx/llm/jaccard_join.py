"""Near-duplicate documents: an exact join of word-shingle sets by Jaccard similarity.

Small and large sets take different ways. A small set lists its subsets of
two fixed sizes (all of it, and all but one shingle); two small sets that are
alike list the same one. For a large set that would be too many rows, so its
rarest shingles are looked up in inverted lists. ``light_limit`` draws the line
where the subsets would cost more rows than the lists.

Work follows the number of different texts, not of pairs: equal sets are one
node, and within a list every set is first compared with one other only. Pairs
are formed just among what is then still apart and passes a bound on the
overlap that the shingles' positions allow.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightwx.llm.components import components
from flightwx.llm.tables import broadcast_ids, stored
from flightwx.llm.words import mixed, shingles, text_slices

SPARE = 12  # one more shingle in so many is sampled, and must be shared as well


def least_overlap(size: int, percent: int) -> int:
    """Shingles that a set of ``size`` has in common with any set that is ``percent`` % alike."""
    return -(-percent * size // 100)


def sampled(size: int, percent: int) -> int:
    """Shingles that are looked at to tell whether a set may be like any other."""
    return min(size, size - least_overlap(size, percent) + -(-size // SPARE))


def light_limit(percent: int) -> int:
    """The largest size for which listing subsets costs no more rows than looking shingles up."""
    size = 1
    while (size + 1) - least_overlap(size + 1, percent) <= 1 and size + 2 <= size + 1 + sampled(size + 1, percent):
        size += 1
    return size


def _alike(common: Column, one: Column, other: Column, percent: int) -> Column:
    return common * (100 + percent) >= (one + other) * percent


def _measure(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Each document's set: its size, a digest, and what small and large sets are looked up by."""
    light = light_limit(percent)
    heavy_from = least_overlap(light + 1, percent)

    def measured(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[bytes] = set()  # of this partition; a set is looked up once
        for batch in batches:
            for part in text_slices(batch.column("text")):
                sizes, sets, subsets, samples = [], [], [], []
                for a, b in zip(part.bounds, part.bounds[1:]):
                    items = shingles(part.hashes[a:b], width) if b > a else np.zeros(0, np.uint64)
                    digest = hashlib.blake2b(items.tobytes(), digest_size=16).digest() if b > a else None
                    new = digest is not None and digest not in seen
                    seen.add(digest)
                    sizes.append(len(items))
                    sets.append(digest)
                    whole = mixed(items).sum(dtype=np.uint64) if new and len(items) <= light else None
                    subsets.append(None if whole is None else np.append(whole, whole - mixed(items)).view(np.int64))
                    samples.append(items[: sampled(len(items), percent)].view(np.int64) if new and len(items) >= heavy_from else None)
                ids = batch.column("doc_id").slice(part.first, len(part))
                longs = pa.list_(pa.int64())
                columns = [ids, pa.array(sizes, pa.int64()), pa.array(sets, pa.binary()), pa.array(subsets, longs), pa.array(samples, longs)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "set", "subsets", "sample"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_shingles long, set binary, subsets array<long>, sample array<long>"
    return docs.select("doc_id", "text").mapInArrow(measured, schema)


def _light_links(measured: DataFrame, percent: int) -> DataFrame:
    """Links between small sets: each set with the smallest one that lists the same subset.

    If two sets link through a subset, both also link to the smallest set that
    holds it, so no component is lost.
    """
    rows = measured.where("subsets IS NOT NULL").select("set", "n_shingles", F.posexplode("subsets").alias("at", "subset"))
    rows = rows.select("set", "n_shingles", "subset", (F.col("n_shingles") - (F.col("at") > 0).cast("int")).alias("common"))
    rows = rows.where("common > 0").distinct()
    first = rows.groupBy("subset", "common").agg(F.min(F.struct("n_shingles", "set")).alias("first"))
    pairs = rows.join(first, ["subset", "common"]).where("set <> first.set")
    return pairs.where(_alike(F.col("common"), F.col("n_shingles"), F.col("first.n_shingles"), percent)).select(F.col("set").alias("a"), F.col("first.set").alias("b"))


def _candidates(measured: DataFrame, percent: int) -> DataFrame:
    """Large sets that share enough of their sampled shingles with other sets to be like one of them.

    Of two sets that are alike, each holds all but ``size - least_overlap`` of
    its sample in common with the other's.
    """
    known = measured.where("sample IS NOT NULL")
    node = F.xxhash64("set")
    rows = known.select(node.alias("node"), F.explode("sample").alias("item"))
    lists = rows.groupBy("item").agg(F.min("node").alias("first"), F.max("node").alias("last")).where("first <> last").select("item")
    shared = rows.distinct().join(lists, "item", "left_semi").groupBy("node").count()
    size = F.col("n_shingles")
    missing = size - F.ceil(size * percent / 100)
    sets = known.select("doc_id", "set", size, F.size("sample").alias("looked"), node.alias("node")).join(shared, "node")
    return sets.where(F.col("count") >= F.col("looked") - missing).select("doc_id", "set")


def _ranked(docs: DataFrame, chosen: DataFrame, width: int) -> DataFrame:
    """The chosen sets with all their shingles, rarest first."""

    def listed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column("text")):
                items = [shingles(part.hashes[a:b], width) if b > a else np.zeros(0, np.uint64) for a, b in zip(part.bounds, part.bounds[1:])]
                sets = [hashlib.blake2b(x.tobytes(), digest_size=16).digest() for x in items]
                yield pa.RecordBatch.from_arrays([pa.array(sets, pa.binary()), pa.array([x.view(np.int64) for x in items], pa.list_(pa.int64()))], ["set", "items"])

    ids = broadcast_ids(chosen.groupBy("set").agg(F.min("doc_id").alias("doc_id")).select("doc_id").distinct())
    texts = docs.select("doc_id", "text").join(ids, "doc_id", "left_semi").select("text")
    sets = texts.mapInArrow(listed, "set binary, items array<long>").join(chosen.select("set").distinct(), "set", "left_semi")
    rows = stored(sets.dropDuplicates(["set"]), "sets").select("set", F.explode("items").alias("item"))
    often = rows.groupBy("item").agg(F.count(F.lit(1)).alias("n"))
    return rows.join(often, "item").groupBy("set").agg(F.sort_array(F.collect_list(F.struct("n", "item"))).alias("items"))


def _heavy_links(sets: DataFrame, percent: int) -> DataFrame:
    """Links between large sets, enough of them to connect all that belong together."""
    size = F.size("items")
    first = F.slice("items", 1, (size - F.ceil(size * percent / 100) + 1).cast("int"))
    lists = sets.select("set", size.alias("size"), F.posexplode(first).alias("at", "entry")).where("entry.n > 1")
    lists = stored(lists.select("set", "size", "at", F.col("entry.item").alias("item")), "lists")
    left = lambda x: F.col(f"{x}.size") - F.col(f"{x}.at")  # shingles from this one on
    possible = _alike(F.least(left("x"), left("y")), F.col("x.size"), F.col("y.size"), percent)

    def verified(pairs: DataFrame) -> DataFrame:
        x = sets.select(F.col("set").alias("a"), F.col("items.item").alias("of_a"))
        y = sets.select(F.col("set").alias("b"), F.col("items.item").alias("of_b"))
        both = pairs.distinct().join(x, "a").join(y, "b")
        common = F.size(F.array_intersect("of_a", "of_b"))
        return stored(both.where(_alike(common, F.size("of_a"), F.size("of_b"), percent)).select("a", "b"), "pairs")

    hubs = lists.groupBy("item").agg(F.min(F.struct("at", "size", "set")).alias("hub")).select("item", "hub.*")
    pairs = lists.alias("x").join(hubs.alias("y"), "item").where((F.col("x.set") != F.col("y.set")) & possible)
    near = verified(pairs.select(F.greatest("x.set", "y.set").alias("a"), F.least("x.set", "y.set").alias("b")))

    grouped = lists.join(components(near).withColumnRenamed("node", "set"), "set", "left")
    grouped = grouped.withColumn("label", F.coalesce("label", "set"))
    apart = grouped.groupBy("item").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low <> high").select("item")
    rest = stored(grouped.join(apart, "item", "left_semi"), "apart")
    pairs = rest.alias("x").join(rest.alias("y"), "item").where((F.col("x.label") != F.col("y.label")) & (F.col("x.set") > F.col("y.set")) & possible)
    return near.union(verified(pairs.select(F.col("x.set").alias("a"), F.col("y.set").alias("b"))))


def similar_documents(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for every row of ``docs``.

    A document's set holds its distinct runs of ``width`` words, A to Z in lower
    case; a shorter text is one run. Documents link when their sets' Jaccard
    similarity is ``percent`` % or more, and ``component_id`` is the smallest
    ``doc_id`` that links lead to. Null and wordless texts link with nothing.
    Rows without ``doc_id`` take the component of equal texts, else null.
    """
    measured = stored(_measure(docs, width, percent), "measured")
    chosen = stored(_candidates(measured, percent), "candidates")
    sets = stored(_ranked(docs, chosen, width), "ranked")
    links = _light_links(measured, percent).union(_heavy_links(sets, percent))
    labels = components(links).withColumnRenamed("node", "set")

    firsts = measured.where("set IS NOT NULL").groupBy("set").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("n"))
    known = firsts.join(labels.select("set", "label").union(labels.select("label", "label").distinct()), "set", "left").where("n > 1 OR label IS NOT NULL")
    known = stored(known.select("set", F.coalesce("label", "set").alias("label"), "first"), "classes")
    smallest = known.groupBy("label").agg(F.min("first").alias("component_id"))
    classes = known.join(smallest, "label").select("set", "component_id")
    rows = measured.select("doc_id", "n_shingles", "set").join(classes, "set", "left")
    return rows.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def one_of_each(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with only the document of smallest ``doc_id`` of each group of similar ones, all columns kept.

    A row that is repeated under one ``doc_id`` stays once. Rows without
    ``doc_id`` stay.
    """
    found = stored(similar_documents(docs, width, percent), "similar")
    per_id = found.where("doc_id IS NOT NULL").groupBy("doc_id")
    per_id = per_id.agg(F.count(F.lit(1)).alias("n"), F.min(F.col("component_id") == F.col("doc_id")).alias("first"))
    odd = broadcast_ids(per_id.where("n > 1 OR NOT first").select("doc_id"))
    again = broadcast_ids(per_id.where("n > 1 AND first").select("doc_id"))
    return docs.join(odd, "doc_id", "left_anti").select(docs.columns).union(docs.join(again, "doc_id", "left_semi").select(docs.columns).dropDuplicates(["doc_id"]))
