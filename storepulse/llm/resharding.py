"""Evens out the shards of a corpus by moving as few bytes as possible.

What to move follows from the old shards' sizes and the new ones' capacities alone, as a
minimum-cost flow: bytes that stay cost nothing, bytes that move cost one each. Every shard
keeps the first part of its documents and gives stretches of the rest away. Documents of a
shard are ordered by content, so equal texts stay together but where a cut falls between them.

Documents so long that a cut could miss its aim by them are few; they are placed first,
longest first, where they are if there is room. A shard is never brought together in one
task: it consists of many blocks, whose sizes are summed beforehand.
"""

from __future__ import annotations

from collections import defaultdict, deque

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.session import shared_dir

#: Blocks of all shards together; their sizes are broadcast, about 40 bytes each.
BLOCKS = 160_000
#: Documents above a shard's capacity over this count as long: at most so many for each shard.
LONG = 64


def cheapest_flow(arcs: list[tuple[str, str, int, int]], source: str, sink: str) -> dict[tuple[str, str], int]:
    """The flow from source to sink over arcs (from, to, capacity, cost): all that fits, at least cost.

    Sends as much as it can along the cheapest path left, again and again; a path may take
    back what an earlier one sent.
    """
    room: dict[tuple[str, str], int] = defaultdict(int)
    cost: dict[tuple[str, str], int] = {}
    near: dict[str, dict[str, None]] = defaultdict(dict)
    for a, b, capacity, price in arcs:
        room[a, b] += capacity
        cost[a, b], cost[b, a] = price, -price
        near[a][b] = near[b][a] = None
    while True:
        price_to, before, waiting = {source: 0}, {}, deque([source])
        while waiting:
            a = waiting.popleft()
            for b in near[a]:
                if room[a, b] and price_to[a] + cost[a, b] < price_to.get(b, float("inf")):
                    price_to[b], before[b] = price_to[a] + cost[a, b], a
                    waiting.append(b)
        if sink not in before:
            return {(a, b): room[b, a] for a, b, _, _ in arcs if room[b, a]}
        path = [sink]
        while path[-1] != source:
            path.append(before[path[-1]])
        steps = list(zip(path[1:], path))
        sent = min(room[step] for step in steps)
        for a, b in steps:
            room[a, b] -= sent
            room[b, a] += sent


def transfers(sizes: dict[int, int], capacities: list[int]) -> list[tuple[int, int, int]]:
    """(old shard, new shard, bytes) that fill no new shard beyond its capacity and move the
    fewest bytes; what stays is listed too, as a transfer to the same shard."""
    arcs = [("all", f"old {i}", size, 0) for i, size in sizes.items()]
    arcs += [(f"old {i}", f"new {i}", size, 0) for i, size in sizes.items() if i < len(capacities)]
    # all bytes that move pass one node, so there are few arcs however many shards there are
    arcs += [(f"old {i}", "moved", size, 1) for i, size in sizes.items()]
    arcs += [("moved", f"new {i}", capacity, 0) for i, capacity in enumerate(capacities)]
    arcs += [(f"new {i}", "end", capacity, 0) for i, capacity in enumerate(capacities)]
    flow = cheapest_flow(arcs, "all", "end")
    out = [(i, i, flow[f"old {i}", f"new {i}"]) for i in sizes if (f"old {i}", f"new {i}") in flow]
    wanted = deque([i, flow["moved", f"new {i}"]] for i in range(len(capacities)) if ("moved", f"new {i}") in flow)
    for i in sizes:
        left = flow.get((f"old {i}", "moved"), 0)
        while left:
            sent = min(left, wanted[0][1])
            out.append((i, wanted[0][0], sent))
            left, wanted[0][1] = left - sent, wanted[0][1] - sent
            if not wanted[0][1]:
                wanted.popleft()
    return out


def place_long(documents: list[tuple[int, int]], total: int, shards: int) -> tuple[list[int], list[int]]:
    """A shard for each long document (old shard, size), longest first, and the room that is
    then left in each shard so that all get equally full."""
    load, placed = [0] * shards, []
    for old, size in documents:
        stays = old < shards and load[old] + size <= total // shards
        placed.append(old if stays else load.index(min(load)))
        load[placed[-1]] += size
    left, open_shards = total - sum(load), sorted(range(shards), key=load.__getitem__)
    while open_shards and load[open_shards[-1]] * len(open_shards) > left + sum(load[i] for i in open_shards):
        open_shards.pop()  # full with long documents alone
    level = -(-(left + sum(load[i] for i in open_shards)) // max(len(open_shards), 1))
    return placed, [max(0, level - x) for x in load]


def reshard(documents: DataFrame, old_shard: Column, shards: int, id_column: str = "doc_id",
            text_column: str = "text", overhead: int = 16) -> DataFrame:
    """All columns of ``documents`` with their new ``shard`` and ``slot``, gapless from 0 in each shard.

    ``old_shard`` says where a document lies now, as whole numbers from 0. New shards, 0 to
    ``shards`` - 1, get nearly equal sizes; a document's size is its text in UTF-8 (null: none)
    and ``overhead``. Columns called ``shard`` or ``slot`` are replaced. Repeated rows are
    separate documents. An empty table stays empty.
    """
    shared_dir(documents.sparkSession)
    blocks = max(1, BLOCKS // shards)
    content, row = F.xxhash64(text_column), F.xxhash64(id_column, text_column)
    # copies of a text share the first digit; the second one spreads them
    block = F.pmod(F.shiftright(content, 24), F.lit(max(1, blocks // 128))) * 128 + F.pmod(row, F.lit(128))
    rows = documents.select(
        F.struct("*").alias("document"), old_shard.cast("int").alias("old"), block.cast("int").alias("block"),
        content.alias("content"), row.alias("row"),
        (F.coalesce(F.octet_length(text_column), F.lit(0)) + overhead).cast("long").alias("size"))
    brief = rows.drop("document").checkpoint()
    total = brief.agg(F.sum("size")).first()[0] or 0
    is_long = F.col("size") > total // (shards * LONG)

    # Long documents: at most LONG for each shard, whatever the size of the corpus.
    long = brief.where(is_long).select("old", "size", "row").orderBy(F.desc("size"), "row", "old").collect()
    chosen, capacities = place_long([(x.old, x.size) for x in long], total, shards)
    held = [0] * shards
    homes: dict[int, list[tuple[int, int]]] = defaultdict(list)
    for x, shard in zip(long, chosen):
        homes[x.row].append((shard, held[shard]))
        held[shard] += 1

    short = brief.where(~is_long)
    sizes = {x.old: x.size for x in short.groupBy("old").agg(F.sum("size").alias("size")).orderBy("old").collect()}
    at, cuts = dict.fromkeys(sizes, 0), []
    for old, new, size in transfers(sizes, capacities):
        cuts.append((old, at[old], at[old] + size, new))
        at[old] += size
    spark = documents.sparkSession
    cut_at = F.broadcast(spark.createDataFrame(cuts, "old int, since long, until long, shard int"))
    starts = F.broadcast(short.groupBy("old", "block").agg(F.sum("size").alias("bytes")).select(
        "old", "block", F.expr("sum(bytes) OVER (PARTITION BY old ORDER BY block) - bytes").alias("start")).checkpoint())

    def located(some: DataFrame) -> DataFrame:
        """Each short document's place in its block and, by the middle of its bytes, its new shard."""
        order = "(PARTITION BY old, block ORDER BY content, row, size ROWS UNBOUNDED PRECEDING)"
        placed = some.where(~is_long).join(starts, ["old", "block"]).selectExpr(
            "*", f"start + sum(size) OVER {order} - size + size div 2 AS middle", f"row_number() OVER {order} AS place")
        return placed.join(cut_at, "old").where("middle >= since AND middle < until")

    counts = located(short).groupBy("shard", "old", "block").agg(F.count("*").alias("n"), F.min("place").alias("first"))
    taken = F.broadcast(spark.createDataFrame(list(enumerate(held)), "shard int, held long"))
    slots = F.broadcast(counts.join(taken, "shard").select(
        "shard", "old", "block", F.expr("held + sum(n) OVER (PARTITION BY shard ORDER BY old, block) - n - first")
        .alias("before")).checkpoint())
    columns = [F.col("document")[name].alias(name) for name in documents.columns if name.lower() not in ("shard", "slot")]
    # Neighbouring blocks meet in a task, so that most of its documents go to one shard.
    near = rows.where(~is_long).repartitionByRange("old", "block")
    short_placed = located(near).join(slots, ["shard", "old", "block"]).select(
        *columns, "shard", (F.col("before") + F.col("place")).cast("long").alias("slot"))
    home = F.broadcast(spark.createDataFrame(
        list(homes.items()), "row long, homes array<struct<shard: int, slot: long>>"))
    long_placed = rows.where(is_long).join(home, "row").selectExpr(
        "document", "homes[row_number() OVER (PARTITION BY row ORDER BY size) - 1] AS home").select(
        *columns, "home.shard", "home.slot")
    return short_placed.unionByName(long_placed)


def write_shards(placed: DataFrame, folder: str) -> DataFrame:
    """Writes documents to a folder for each shard and reads them back."""
    placed.write.partitionBy("shard").parquet(folder)
    return placed.sparkSession.read.schema(placed.schema).parquet(folder)


def rewrite_affected(spark: SparkSession, folder: str, new_folder: str, shards: int, **options: str) -> dict[int, str]:
    """Evens out the shards in ``folder``; writes only those that gain or lose documents.

    ``folder`` is laid out as ``write_shards`` does and stays as it is. Returns the folder that
    holds each new shard.
    """
    documents = spark.read.parquet(folder)
    old = F.col("shard").alias("old_shard")
    placed = reshard(documents.withColumn("old_shard", old), old, shards, **options)
    moved = placed.where("shard <> old_shard").select(F.explode(F.array("shard", "old_shard")).alias("shard")).distinct()
    affected = {x[0] for x in moved.collect()}
    placed.where(F.col("shard").isin(affected)).drop("old_shard").write.partitionBy("shard").parquet(new_folder)
    return {i: new_folder if i in affected else folder for i in range(shards)}
