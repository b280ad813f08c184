"""Near-duplicate documents: an exact Jaccard join on sets of word shingles.

A document's set holds its distinct runs of ``SHINGLE`` words; with fewer words
the whole sequence is its one member, and a document without words has an empty
set that links with nothing.  Two documents link when their sets' intersection
has at least ``PERCENT`` per cent of the members of their union.  Every link
between different sets counts, and the result names each document's component.

The join follows the token-group matrix, with shingles as tokens:

1. *Who can have a partner.*  Sets are ordered by hash.  If two sets link, the
   first tokens of both (one and a half times the share that may differ) have
   many tokens in common, so a set that shares too few of its first tokens
   with any other set is done.  Only these tokens are shuffled.
2. *Groups.*  The remaining sets, ordered by their least token, are cut into
   blocks of bounded size, in which all links are found.  A few rounds under
   different orders join even thousands of copies without comparing all pairs.
   The first round's blocks are the groups.
3. *Matrix.*  A row (token, group) says that the union of the group's tokens
   has the token.  Groups meet at the rarest tokens of sets that other components
   have as well; a set then opens a group only if its overlap with the group's
   union could reach the limit, and only then are members compared.

Tokens are 64-bit hashes, so a wrong link or a missed one needs a collision.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.llm.tables import if_small, stored
from clickflow.llm.words import U64, hashed_words, mix

SHINGLE = 5
PERCENT = 80
#: Sets and tokens in one block; a larger single set has a block of its own.
BLOCK_SETS, BLOCK_TOKENS = 256, 500_000
#: Orders under which sets are put into blocks.
ROUNDS = 4
#: Sets compared with one copy of a group.
QUERIES = 256


def shingle_sets(texts: pa.Array, size: int = SHINGLE) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each row."""
    for _, words, bounds in hashed_words(texts):
        runs = words[:max(len(words) - size + 1, 0)].copy()
        for k in range(1, size):
            runs = mix(runs * U64(3) + words[k:len(runs) + k])
        for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            if end - start >= size:
                yield np.unique(runs[start:end - size + 1])
            elif end > start:
                short = words[start:start + 1] + U64(end - start)
                for word in words[start + 1:end]:
                    short = mix(short * U64(5) + word)
                yield short
            else:
                yield words[:0]


def _identity(tokens: np.ndarray) -> int:
    """One signed 64-bit number for a whole set."""
    return xxhash.xxh3_64_intdigest(tokens.tobytes()) - (1 << 63)


def _binary(parts: list[np.ndarray]) -> pa.Array:
    return pa.array([p.tobytes() for p in parts], pa.binary())


def _documents(batches, size):
    for batch in batches:
        sets = list(shingle_sets(batch.column(1), size))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array([len(s) for s in sets], pa.int64()),
             pa.array([_identity(s) for s in sets], pa.int64())], ["id", "n", "set_id"])


def _first_tokens(batches, size, percent):
    """Rows (token, set) for the lowest-hashed tokens of every set."""
    for batch in batches:
        tokens, owners, held = [], [], 0
        for s in shingle_sets(batch.column(0), size):
            if len(s):
                tokens.append(s[:len(s) * 3 * (100 - percent) // 200 + 1])
                owners.append(np.full(len(tokens[-1]), _identity(s)))
                held += len(tokens[-1])
            if held > BLOCK_TOKENS:
                yield _token_rows(tokens, owners)
                tokens, owners, held = [], [], 0
        if held:
            yield _token_rows(tokens, owners)


def _token_rows(tokens, owners):
    return pa.RecordBatch.from_arrays(
        [pa.array(np.concatenate(tokens).view(np.int64)), pa.array(np.concatenate(owners))],
        ["token", "set_id"])


def _whole_sets(batches, size):
    for batch in batches:
        sets = [s for s in shingle_sets(batch.column(0), size) if len(s)]
        yield pa.RecordBatch.from_arrays(
            [pa.array([_identity(s) for s in sets], pa.int64()),
             pa.array([len(s) for s in sets], pa.int64()), _binary(sets)], ["set_id", "n", "tokens"])


def _links(overlap, n, m, percent):
    return 100 * overlap >= percent * (n + m - overlap)


def block_groups(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the index of the first set of its component within this block."""
    sizes = np.array([len(s) for s in sets])
    _, index = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.cumsum(sizes) - sizes
    leader = np.full(len(sets), -1)
    present = np.zeros(int(index.max()) + 1, np.int64)
    for first in range(len(sets)):
        if leader[first] >= 0:
            continue
        leader[first], todo = first, [first]
        while todo:
            pivot = todo.pop()
            own = index[starts[pivot]:starts[pivot] + sizes[pivot]]
            present[own] = 1
            overlap = np.add.reduceat(present[index], starts)
            present[own] = 0
            near = np.flatnonzero((leader < 0) & _links(overlap, sizes[pivot], sizes, percent))
            leader[near] = first
            todo.extend(near.tolist())
    return leader


def _grouped_blocks(batches, percent):
    """Cut sorted sets into blocks; yield each with the first set linked to it and the first of its block."""
    def flush():
        leader = block_groups([np.frombuffer(t, U64) for _, t in rows], percent)
        ids = np.array([r[0] for r in rows], np.int64)
        return pa.RecordBatch.from_arrays([pa.array(ids), pa.array(ids[leader]), pa.array(np.full(len(ids), ids[0]))],
                                          ["set_id", "leader", "unit"])

    rows, held = [], 0
    for batch in batches:
        for row in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if rows and (len(rows) == BLOCK_SETS or held + len(row[1]) // 8 > BLOCK_TOKENS):
                yield flush()
                rows, held = [], 0
            rows.append(row)
            held += len(row[1]) // 8
    if rows:
        yield flush()


def _least_token(batches, seed):
    for batch in batches:
        least = [mix(np.frombuffer(t, U64) + U64(seed)).min() for t in batch.column(1).to_pylist()]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.array(least, U64).view(np.int64))],
                                         ["set_id", "tokens", "least"])


def _neighbour_groups(sets: DataFrame, seed: int, percent: int) -> DataFrame:
    """Link sets that are close under one order: (set_id, leader, unit), stored."""
    ordered = (sets.select("set_id", "tokens")
               .mapInArrow(lambda b: _least_token(b, seed), "set_id long, tokens binary, least long")
               .repartitionByRange("least", "set_id").sortWithinPartitions("least", "set_id"))
    return stored(ordered.select("set_id", "tokens").mapInArrow(
        lambda b: _grouped_blocks(b, percent), "set_id long, leader long, unit long"), "groups")


def _exploded(batches):
    """One row per token of every set."""
    for batch in batches:
        for i, t in enumerate(batch.column("tokens").to_pylist()):
            tokens = np.frombuffer(t, np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(tokens), batch.column(k)[i].as_py())) for k in ("set_id", "n", "part", "unit")]
                + [pa.array(tokens)], ["set_id", "n", "part", "unit", "token"])


def _opened(batches, percent):
    """Compare waiting sets with a group's members where the union's overlap allows a link."""
    for batch in batches:
        found = set()
        for row in batch.to_pylist():
            members = [np.frombuffer(m["tokens"], U64) for m in row["members"]]
            parts = np.array([m["part"] for m in row["members"]])
            sizes = np.array([len(m) for m in members])
            union, index = np.unique(np.concatenate(members), return_inverse=True)
            starts, present = np.cumsum(sizes) - sizes, np.zeros(len(union), np.int64)
            for query in row["queries"]:
                tokens = np.frombuffer(query["tokens"], U64)
                place = np.searchsorted(union, tokens)
                place = place[union[np.minimum(place, len(union) - 1)] == tokens]
                if 100 * len(place) < percent * len(tokens):
                    continue
                present[place] = 1
                near = _links(np.add.reduceat(present[index], starts), len(tokens), sizes, percent)
                found.update((query["part"], part) for part in parts[near].tolist() if part != query["part"])
                present[place] = 0
        yield pa.RecordBatch.from_arrays([pa.array([f[k] for f in found], pa.int64()) for k in (0, 1)],
                                         ["a", "b"])


def _links_between_parts(sets: DataFrame, percent: int) -> DataFrame:
    """All links (a, b) between components ``part`` that the rounds left apart.

    ``sets`` has set_id, n, tokens, unit (its group) and part (its component so far).
    """
    rows = sets.mapInArrow(_exploded, "set_id long, n long, part long, unit long, token long")
    shared = stored(rows.groupBy("token").agg(F.count("*").alias("df"), F.min("part").alias("low"),
                                              F.max("part").alias("high"))
                    .where("low <> high").select("token", "df"), "shared")
    # Tokens of one component alone come first in the order, then the rarest.
    # A set whose share that may differ is used up by the former has no partner.
    probes = (rows.join(shared, "token").groupBy("set_id", "n", "part", "unit")
              .agg(F.sort_array(F.collect_list(F.struct("df", "token"))).alias("shared"))
              .withColumn("take", F.expr(f"n * {100 - percent} div 100 + 1 - (n - size(shared))")).where("take > 0")
              .select("set_id", "n", "part", "unit",
                      F.explode(F.expr("slice(shared, 1, cast(take as int)).token")).alias("token")))
    matrix = stored(probes.groupBy("token", "unit").agg(
        F.collect_set("set_id").alias("sets"), F.min("part").alias("low"), F.max("part").alias("high"),
        F.min("n").alias("least"), F.max("n").alias("most")), "matrix")
    # All links inside a group are known, and each two groups need to meet only once.
    other = matrix.select("token", *(F.col(c).alias(f"to_{c}") for c in ("unit", "low", "high", "least", "most")))
    meets = stored(matrix.join(other, "token")
                   .where(f"""unit < to_unit and least(low, to_low) < greatest(high, to_high)
                              and {percent} * least <= 100 * to_most and {percent} * to_least <= 100 * most""")
                   .groupBy("unit", "to_unit").agg(F.array_distinct(F.flatten(F.collect_list("sets"))).alias("sets"))
                   .select(F.col("to_unit").alias("unit"), F.explode("sets").alias("set_id")), "meets")
    copies = meets.groupBy("unit").agg(F.ceil(F.count("*") / QUERIES).alias("copies"))
    queries = (meets.join(sets.select("set_id", "tokens", "part"), "set_id")
               .join(copies, "unit").withColumn("copy", F.expr("pmod(hash(set_id), copies)"))
               .groupBy("unit", "copy").agg(F.collect_list(F.struct("part", "tokens")).alias("queries")))
    members = (sets.join(copies, "unit", "left_semi")
               .groupBy("unit").agg(F.collect_list(F.struct("part", "tokens")).alias("members")))
    return queries.join(members, "unit").select("members", "queries").mapInArrow(
        lambda b: _opened(b, percent), "a long, b long").distinct()


def connected(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (a, b); the root is the component's least node."""
    edges = stored(edges.select("a", "b"), "edges")
    links = stored(edges.union(edges.select("b", "a")), "links")
    roots = stored(links.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
                   .select(F.col("a").alias("node"), "root"), "roots")
    while not edges.isEmpty():
        near = (links.join(roots, links.b == roots.node).groupBy("a").agg(F.min("root").alias("other")))
        step = (roots.join(near, roots.node == near.a).select("node", "root", F.least("root", "other").alias("new")))
        # Jump to the root's own root, which halves the distance left.
        above = roots.select(F.col("node").alias("new"), F.col("root").alias("up"))
        step = stored(step.join(above, "new", "left")
                      .select("node", "root", F.least("new", F.coalesce("up", "new")).alias("new")), "roots")
        roots = step.select("node", F.col("new").alias("root"))
        if step.where("root <> new").isEmpty():
            break
    return roots


def _possible_sets(documents: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """(set_id, n, tokens), stored, of every set that may link with another one."""
    first = texts.select("text").mapInArrow(lambda b: _first_tokens(b, size, percent), "token long, set_id long")
    shared = (first.groupBy("token").agg(F.min("set_id").alias("low"), F.max("set_id").alias("high"))
              .where("low <> high").select("token"))
    hits = first.join(shared, "token").groupBy("set_id").agg(F.count("*").alias("hits"))
    copies = documents.where("n > 0").groupBy("set_id").agg(
        F.max("n").alias("n"), F.count("*").alias("copies"), F.min("id").alias("chosen"))
    # Of n tokens at most n * slack differ from a partner's; half as many again were sent.
    slack = 100 - percent
    chosen = stored(hits.join(copies, "set_id").where(f"20000 * hits >= {slack * percent} * n * copies")
                    .select("chosen"), "chosen")
    return stored(texts.join(if_small(chosen), F.col("id").eqNullSafe(F.col("chosen")), "left_semi").select("text")
                  .mapInArrow(lambda b: _whole_sets(b, size), "set_id long, n long, tokens binary")
                  .dropDuplicates(["set_id"]), "sets")


def _components(sets: DataFrame, percent: int) -> DataFrame:
    """(set_id, part): the component of each set, named by one of its sets."""
    rounds = [_neighbour_groups(sets, seed, percent) for seed in range(ROUNDS)]
    near = reduce(DataFrame.union, rounds).where("set_id <> leader").select(F.col("set_id").alias("a"), F.col("leader").alias("b"))
    parts = stored(sets.select("set_id").join(connected(near.distinct()).toDF("set_id", "root"), "set_id", "left")
                   .select("set_id", F.coalesce("root", "set_id").alias("part")), "parts")
    members = stored(sets.join(parts, "set_id").join(rounds[0].select("set_id", "unit"), "set_id"), "members")
    # Few components are linked with another one; beyond that, Spark can split a component of many sets in this join.
    edges = stored(connected(_links_between_parts(members, percent)).where("node <> root").toDF("part", "root"), "joined")
    return parts.join(if_small(edges), "part", "left").select("set_id", F.coalesce("root", "part").alias("part"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """Return (id_col, n_shingles, component_id), one row for each row of ``docs``.

    ``component_id`` is the least id that links lead to, the row's own included.
    Rows with a null or empty text have no shingles and are alone, as is any row
    in an empty table's place: no rows give no rows.  Rows that share an id or
    repeat each other are compared like any others; rows with a null id take
    part but give no component its name.  Other columns are not read.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    documents = stored(texts.mapInArrow(lambda b: _documents(b, shingle), f"id {id_type}, n long, set_id long"),
                       "documents")
    parts = _components(_possible_sets(documents, texts, shingle, percent), percent)
    named = (documents.where("n > 0").groupBy("set_id").agg(F.min("id").alias("least"))
             .join(parts, "set_id", "left").withColumn("part", F.coalesce("part", "set_id")))
    named = stored(named.select("set_id", "part", "least"), "named")
    # Only sets in company need to be told their component's name.
    names = stored(named.groupBy("part").agg(F.min("least").alias("component_id"), F.count("*").alias("sets"))
                   .where("sets > 1").select("part", "component_id"), "names")
    by_set = stored(named.join(if_small(names), "part", "left")
                    .select("set_id", F.coalesce("component_id", "least").alias("component_id")), "components")
    return (documents.join(by_set, "set_id", "left")
            .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
                    F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id")))
