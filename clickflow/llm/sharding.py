"""Shards for documents by a tree of regions, racks and shards with weighted hash draws.

At each level every child draws a hash of the document's id and its own name and
scales the draw by its weight; the best draw wins.  A child therefore gets its
weight's share of the documents, and a changed weight moves documents only into
or out of the subtrees that hold it.  A shard in a region of its own, as
``layout`` adds it once all regions are full, takes documents from everywhere and
moves none between the old shards.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickflow.llm.tables import stored

#: Shards in a rack and racks in a region of the standard layout.
RACK, REGION = 5, 2
#: Bytes that a document takes besides its text.
OVERHEAD = 16

Tree = dict[str, dict[str, float]]


def layout(shards: int) -> Tree:
    """Shards 0 to ``shards - 1`` of weight 1, filled rack by rack and region by region."""
    return tree({shard: (shard // (RACK * REGION), shard // RACK, 1.0) for shard in range(shards)})


def tree(places: dict[int, tuple[int, int, float]]) -> Tree:
    """Each node's children and their weights, from {shard: (region, rack, weight)}."""
    children: Tree = defaultdict(lambda: defaultdict(float))
    for shard, (region, rack, weight) in places.items():
        path = ["", f"{region}", f"{region}/{rack}", f"{region}/{rack}/{shard}"]
        for parent, child in zip(path, path[1:]):
            children[parent][child] += weight
    return children


def shard_of(key: Column, nodes: Tree) -> Column:
    """The shard that ``key`` reaches from the root; a null key has a place like any other."""
    child = F.create_map(*(x for parent, below in nodes.items() for x in (
        F.lit(parent), F.array(*(F.struct(F.lit(name).alias("name"), F.lit(weight).alias("weight"))
                                 for name, weight in below.items())))))

    def draw(node):
        # A hash as a number between 0 and 1, never either.
        even = (F.shiftrightunsigned(F.xxhash64(key, node["name"]), 11) + F.lit(0.5)) / F.lit(2.0 ** 53)
        return F.struct((F.log(even) / node["weight"]).alias("draw"), node["name"].alias("name"))

    place = F.lit("")
    for _ in range(3):
        place = F.array_max(F.transform(F.element_at(child, place), draw))["name"]
    return F.substring_index(place, "/", -1).cast("int")


def place_documents(docs: DataFrame, nodes: Tree, grown: Tree | None = None,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return (id_col, size, text_crc32, shard, slot, grown_shard), one row per row of ``docs``.

    ``slot`` numbers a shard's documents from 0 without gaps; ``grown_shard`` is
    the place in the tree ``grown``.  A null text counts as an empty one, and rows
    with one id, null included, share a shard but not a slot.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    key = F.col(id_col)
    placed = stored(docs.select(
        key.alias("id"), (F.octet_length(text) + OVERHEAD).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), shard_of(key, nodes).alias("shard"),
        (shard_of(key, grown) if grown else F.lit(None).cast("int")).alias("grown_shard"),
        F.shiftright(F.monotonically_increasing_id(), 33).alias("block")), "placed")
    # A shard's rows are numbered per input block, after the rows of earlier blocks.
    earlier = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (placed.groupBy("shard", "block").agg(F.count("*").alias("held"))
              .select("shard", "block", F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("before")))
    within = Window.partitionBy("shard", "block").orderBy("id", "text_crc32", "size")
    return (placed.withColumn("row", F.row_number().over(within)).join(blocks, ["shard", "block"])
            .select(F.col("id").alias(id_col), "size", "text_crc32", "shard",
                    (F.col("before") + F.col("row") - 1).alias("slot"), "grown_shard"))
