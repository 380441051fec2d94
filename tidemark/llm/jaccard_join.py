"""Exact similarity join of documents on the Jaccard distance of their word n-grams.

Unrelated texts share no n-gram and so are all at distance 1 from each other
and from any fixed pivot.  Pivots are therefore chosen inside regions of
texts that share a rare n-gram:

1. Documents with equal sets become one entity.
2. In an order of the n-grams that all sets share, two linked sets have one of
   their first few n-grams in common (their anchors).  Each anchor is a region
   and its lowest entity the pivot; the regions of one pivot form its cell.
3. Bucket counts of the sets are a cheaper metric that is never larger than
   the symmetric difference.  Entities without a possible partner in their
   cell under it are done.
4. The remaining entities are joined again, in the exact order of frequency
   among themselves.  Each region measures its entities' distances to its most
   central one, the pivot.  Entities that its links leave in another component
   are compared with those of their region whose distance to the pivot differs
   by no more than a link spans: the triangle inequality rules out the others.
"""

from __future__ import annotations

from itertools import accumulate

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.common import Among, stored
from tidemark.llm.components import connected_components

WORDS = 5
#: Least similarity of linked sets in hundredths.
PERCENT = 80
#: One document in so many is read to find frequent n-grams; they only change the order of anchors.
SAMPLE = 16
MAX_FREQUENT = 500_000
#: Larger cells keep all their entities in step 3.
CELL = 2000


def shingles(text: str | None) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct word n-grams; all words as one if they are fewer."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.zeros(0, "u8")
    line = b" ".join(words)
    ends = [*accumulate(len(w) + 1 for w in words)]
    starts, digest = [0, *ends], xxhash.xxh3_64_intdigest
    grams = [digest(line[a:b - 1]) for a, b in zip(starts, ends[WORDS - 1:] or ends[-1:])]
    return np.unique(np.array(grams, "u8"))


def prefix_length(n: Column | int) -> Column | int:
    """How many of the first n-grams of a set of ``n`` must hold one of any linked set."""
    return n - (n * PERCENT + 99) // 100 + 1 if isinstance(n, int) else n - F.ceil(n * PERCENT / 100) + 1


def _profile(text: Column, frequent) -> Column:
    """Size, digest, anchors and bucket counts of the set of a text."""

    @F.pandas_udf("n_shingles long, digest binary, anchors array<long>, n_rare int, common long, buckets binary")
    def run(texts: pd.Series) -> pd.DataFrame:
        late, out = frequent.value, []
        for text in texts:
            s = shingles(text)
            is_late = np.zeros(len(s), bool)
            if len(late) and len(s):
                is_late = late[np.minimum(np.searchsorted(late, s), len(late) - 1)] == s
            order = np.concatenate([s[~is_late], s[is_late]])
            width = 1 << max(5, (len(s) // 8).bit_length())
            buckets = np.minimum(np.bincount((s % np.uint64(width)).astype("i8"), minlength=width), 255)
            anchors = order[:prefix_length(len(s))] if len(s) else s
            share = int(15 * is_late.mean()) if len(s) else 0
            rare = int((~is_late).sum())
            out.append((len(s), xxhash.xxh3_128_digest(s.tobytes()), anchors.view("i8"), rare, share, buckets.astype("u1").tobytes()))
        return pd.DataFrame(out, columns=["n_shingles", "digest", "anchors", "n_rare", "common", "buckets"])

    return run(text)


def _sets(docs: DataFrame, wanted: Among | None = None) -> DataFrame:
    """Digest and n-gram hashes of each text that is not null, or of those with a ``wanted`` doc_id and a few more."""
    place = wanted.place(F.xxhash64("doc_id")) if wanted else F.lit(1).cast("long")
    test = wanted.test() if wanted else lambda places: np.ones(len(places), bool)

    def run(batches):
        for batch in batches:
            # tested here, because a condition of its own would need a second worker for each task
            texts = batch["text"][test(batch["place"].to_numpy())]
            sets = [shingles(t) for t in texts if t is not None]
            digests = [xxhash.xxh3_128_digest(s.tobytes()) for s in sets]
            yield pd.DataFrame({"digest": digests, "shingles": [s.view("i8") for s in sets]}, dtype="object")

    return docs.select("text", place.alias("place")).mapInPandas(run, "digest binary, shingles array<long>")


def _frequent(docs: DataFrame) -> np.ndarray:
    """The most frequent n-grams of a sixteenth of the documents, sorted."""
    few = docs.filter(F.pmod(F.xxhash64("doc_id"), F.lit(SAMPLE)) == 0)
    grams = _sets(few).select(F.explode("shingles").alias("s")).groupBy("s").count().filter("count > 2")
    top = grams.orderBy(F.desc("count"), "s").limit(MAX_FREQUENT).select("s").toPandas()["s"]
    return np.sort(top.to_numpy("i8").view("u8"))


def _with_partner(sizes: np.ndarray, buckets: list[bytes]) -> np.ndarray:
    """Which sets of a cell may be linked to another one of it by their bucket counts.

    A set has a power of two of buckets, about as many as a sixth of its size.
    Linked sets have equally many, or one has twice as many, which are then
    folded in two.
    """
    widths, found = np.array([len(b) for b in buckets]), np.zeros(len(buckets), bool)
    for width in set(widths.tolist()):
        some = np.flatnonzero((widths == width) | (widths == 2 * width))
        if len(some) < 2:
            continue
        counts = np.array([np.frombuffer(buckets[i], "u1").reshape(-1, width).sum(0, "i4") for i in some])
        for i in np.flatnonzero(widths[some] == width):
            apart = np.abs(counts - counts[i]).sum(1)
            # at most a ninth of the summed sizes at a similarity of 0.8
            near = (100 + PERCENT) * apart <= (100 - PERCENT) * (sizes[some] + sizes[some[i]])
            near[i] = False
            found[some[near]] = True
            found[some[i]] |= near.any()
    return found


def _possible(cells: pd.DataFrame) -> pd.DataFrame:
    """Entities with a possible partner in one of several cells."""
    cells = cells.sort_values("pivot", kind="stable")
    sizes, buckets = cells["n_shingles"].to_numpy(), cells["buckets"].tolist()
    ends = [*np.flatnonzero(np.diff(cells["pivot"].to_numpy())) + 1, len(cells)]
    found = [_with_partner(sizes[a:b], buckets[a:b]) for a, b in zip([0, *ends], ends)]
    return cells.loc[np.concatenate(found), ["entity"]].drop_duplicates()


def _candidates(entities: DataFrame) -> DataFrame:
    """Entities that may have a link, by anchors and bucket counts."""
    rows = entities.select("entity", "n_rare", F.posexplode("anchors").alias("place", "anchor"))
    # frequent anchors can hold a large share of all rows: their pivots are aggregated first and joined
    often = rows.filter("place >= n_rare").select("anchor", "entity")
    lowest = often.groupBy("anchor").agg(F.min("entity").alias("pivot"))
    before = Window.partitionBy("anchor").orderBy("entity").rowsBetween(Window.unboundedPreceding, 0)
    rare = rows.filter("place < n_rare").select("entity", F.first("entity").over(before).alias("pivot"))
    others = often.join(lowest, "anchor").select("entity", "pivot").unionByName(rare).filter("entity != pivot").distinct()
    cells = others.unionByName(others.select(F.col("pivot").alias("entity"), "pivot").distinct())
    cells = stored(cells, "jaccard-cells")

    large = cells.groupBy("pivot").count().filter(F.col("count") > CELL).select("pivot")
    members = cells.join(large, "pivot", "left_anti").join(entities.select("entity", "n_shingles", "buckets"), "entity")
    several = F.pmod(F.xxhash64("pivot"), F.lit(8 * int(entities.sparkSession.conf.get("spark.sql.shuffle.partitions"))))
    found = members.groupBy(several).applyInPandas(_possible, "entity long")
    return found.unionByName(cells.join(large, "pivot", "left_semi").select("entity")).distinct()


def _measured(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) with the Jaccard distance of their sets and whether it makes a link."""
    side = lambda x: sets.select(F.col("entity").alias(x), F.col("shingles").alias(f"set_{x}"))
    common = F.size(F.array_intersect("set_a", "set_b")).alias("common")
    total = (F.size("set_a") + F.size("set_b")).alias("total")
    both = pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", common, total)
    total = F.col("total") - F.col("common")
    return both.select("a", "b", (1 - F.col("common") / total).alias("distance"), (100 * F.col("common") >= PERCENT * total).alias("linked"))


def _regions(sets: DataFrame) -> DataFrame:
    """Each entity in the region of each of its anchors, in the exact order of frequency.

    ``place`` counts the n-grams of the set before the anchor, ``before`` is
    the anchor before it, and the least ``rank`` of a region is its pivot.
    """
    grams = sets.select("entity", F.size("shingles").alias("n"), F.explode("shingles").alias("s"))
    times = grams.groupBy("s").agg(F.count("*").cast("int").alias("times")).filter("times > 1")
    shared = grams.join(times, "s").groupBy("entity", "n").agg(F.sort_array(F.collect_list(F.struct("times", "s"))).alias("grams"))
    # n-grams of no other set come first in the order
    own = F.col("n") - F.size("grams")
    anchors = F.slice("grams", 1, F.greatest(F.lit(0), prefix_length(F.col("n")) - own).cast("int"))["s"]
    rank = F.struct((own / F.col("n")).alias("own"), "entity").alias("rank")
    placed = shared.select(rank, "entity", "n", own.alias("own"), anchors.alias("anchors")).select("*", F.posexplode("anchors").alias("i", "s"))
    before = F.get("anchors", F.col("i") - 1).alias("before")
    return stored(placed.select("rank", "entity", "n", "s", (F.col("own") + F.col("i")).alias("place"), before), "jaccard-regions")


def _links(sets: DataFrame) -> DataFrame:
    """Links (a, b) that connect all entities that a path of links connects."""
    regions = _regions(sets)
    pivots = regions.groupBy("s").agg(F.min("rank")["entity"].alias("a"), F.count("*").alias("size")).filter("size > 1")
    members = regions.drop("rank").join(pivots.drop("size"), "s")
    measured = stored(_measured(members.select("a", F.col("entity").alias("b")).filter("a != b").distinct(), sets), "jaccard-distances")
    links = measured.filter("linked").select("a", "b")

    # an entity outside the largest component of its region is compared with the others in its window
    component = connected_components(links)
    members = members.join(measured.select("a", F.col("b").alias("entity"), "distance"), ["a", "entity"], "left")
    labels = members.join(component, F.col("entity") == F.col("node"), "left").select(
        "s", "entity", "n", "place", "before",
        F.coalesce("distance", F.lit(0.0)).alias("distance"), F.coalesce("component", "entity").alias("label"),
    )
    main = labels.groupBy("s", "label").count().groupBy("s").agg(F.max(F.struct("count", "label"))["label"].alias("main"))
    side = lambda rows, x: rows.select("s", *(F.col(c).alias(f"{c}_{x}") for c in labels.columns if c != "s"))
    strays = side(labels.join(main, "s").filter("label != main"), "a")
    # linked sets are about equally far from the pivot, by the triangle inequality
    window = F.abs(F.col("distance_a") - F.col("distance_b")) <= 1 - PERCENT / 100 + 1e-9
    # at the first anchor that two sets share, the rest of both must be able to hold what a link needs
    rest = F.least(F.col("n_a") - F.col("place_a"), F.col("n_b") - F.col("place_b"))
    enough = (100 + PERCENT) * rest >= PERCENT * (F.col("n_a") + F.col("n_b"))
    # two entities with the same anchor before this one have met there
    new = F.coalesce(F.col("before_a") != F.col("before_b"), F.lit(True))
    pair = [F.least("entity_a", "entity_b").alias("a"), F.greatest("entity_a", "entity_b").alias("b")]
    near = (F.col("label_a") != F.col("label_b")) & window & enough & new
    others = strays.join(side(labels, "b"), "s").filter(near).select(*pair).distinct()
    return links.unionByName(_measured(others, sets).filter("linked").select("a", "b"))


def one_of_each(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` without near-duplicates: of each component the one with the smallest doc_id.

    Rows are told apart by their own number, not by doc_id, which may repeat or
    be null; null ids come last.  Rows without n-grams all stay.
    """
    # stored, because a row has the same number each time only when it is read back
    numbered = docs.select(F.struct(*docs.columns).alias("doc"), F.monotonically_increasing_id().alias("key"))
    rows = stored(numbered, "jaccard-documents")
    found = _grouped(rows.select("doc.doc_id", "doc.text", "key")).filter("component is not null")
    found = stored(found.select("key", "doc_id", "component"), "jaccard-groups")
    first = found.groupBy("component").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "key"))["key"].alias("key"))
    others = found.join(first, "key", "left_anti").select("key")
    return rows.join(others, "key", "left_anti").select("doc.*")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Rows of (doc_id, n_shingles, component_id), one for each row of ``docs``.

    Two documents are linked if the Jaccard similarity of their sets of 5-word
    n-grams is 0.8 or more; a component is named by its smallest doc_id.
    Letters A to Z count as small ones, words are separated by ASCII white
    space.  Null texts and texts without words have no n-gram and no link.
    Rows with a null doc_id take part, and name a component only if all of its
    ids are null.  Equal n-grams are recognised by 64-bit hashes.
    """
    return _grouped(docs.select("doc_id", "text", F.lit(None).alias("key"))).select("doc_id", "n_shingles", "component_id")


def _grouped(docs: DataFrame) -> DataFrame:
    """Rows of (key, doc_id, n_shingles, component_id, component), one for each row of ``docs``.

    ``component`` is a number of the component, null for rows without n-grams.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", F.col("text").cast("string").alias("text"), F.col("key").cast("long").alias("key"))
    frequent = spark.sparkContext.broadcast(_frequent(docs))
    # texts of frequent n-grams come first, so that they become pivots
    number = F.monotonically_increasing_id() + F.shiftleft((15 - F.col("common")).cast("long"), 58)
    profile = docs.select("key", "doc_id", _profile(F.col("text"), frequent).alias("p")).select("key", "doc_id", "p.*")
    rows = stored(profile.withColumn("row", number), "jaccard-profiles")
    known = rows.filter("n_shingles > 0").groupBy("digest").agg(
        F.min("row").alias("entity"), F.min("doc_id").alias("first_id"),
        *(F.first(c).alias(c) for c in ("n_shingles", "anchors", "n_rare", "buckets")),
    )
    possible = known.select("entity", "digest", "first_id").join(_candidates(known), "entity", "left_semi")
    possible = stored(possible, "jaccard-candidates")
    sets = _sets(docs, Among(possible.select(F.xxhash64("first_id")))).join(possible, "digest").select("entity", "shingles")
    component = connected_components(_links(stored(sets.dropDuplicates(["entity"]), "jaccard-sets")))
    named = component.join(known.select("entity", "digest", "first_id"), F.col("node") == F.col("entity"))
    names = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    grouped = named.join(names, "component").select(F.col("digest").alias("of"), "component_id", "component")
    alone = known.join(grouped, F.col("digest") == F.col("of"), "left_anti").select(
        F.col("digest").alias("of"), F.col("first_id").alias("component_id"), F.col("entity").alias("component")
    )
    result = rows.join(grouped.unionByName(alone), (F.col("n_shingles") > 0) & (F.col("digest") == F.col("of")), "left")
    own = F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component_id"))
    return result.select("key", "doc_id", "n_shingles", own.alias("component_id"), "component")
