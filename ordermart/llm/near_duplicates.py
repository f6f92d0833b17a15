"""Group near-duplicate texts by BagMinHash signatures and verified overlap.

A text is the bag of its windows of five words.  Each window is the source of a
Poisson process over its weight axis (how often it occurs), cut into dyadic
levels; the earliest point to reach a register is the register's value, so two
texts agree in a register with the probability of their weighted Jaccard
similarity.  Registers form bands, texts that share a band are candidates, and
candidates are linked only if their bags really overlap by ``SIMILARITY``.

Buckets of a few texts are compared pair by pair.  In larger ones every text
first meets the bucket's most connected member, which in a family of edited
copies is the original.  Texts that these links leave outside the bucket's
largest class then meet all of the bucket that is not in their own class, so no
pair stays uncompared.  They meet in tiles of bounded size that hold the bags
themselves; a tile gives only the links that join two classes, at most one less
than it has texts.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.llm.columns import map_texts
from ordermart.session import checkpoint_root

WINDOW, SIMILARITY = 5, 0.8
# 24 bands of 4 registers: two texts at the threshold share no band once in 300,000 times.
BANDS, BAND_REGISTERS = 24, 4
REGISTERS = BANDS * BAND_REGISTERS
# Buckets up to this size are compared pair by pair.
PAIRED = 8
# Bytes of a large bucket, bags included, that are compared with as many others at once.
BLOCK = 16_000_000
# Registers agree with a standard deviation of 0.04 at the threshold; four of these below it cannot be a link.
LEAST_AGREEMENT = 0.64

BASE, GOLDEN, MIX_1, MIX_2 = (
    np.uint64(n) for n in (0x100000001B3, 0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


def scramble(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * MIX_1
    x = (x ^ (x >> np.uint64(27))) * MIX_2
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=1)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of BASE and of its inverse modulo 2**64, up to 2**bits of them."""
    inverse = np.uint64(pow(int(BASE), -1, 1 << 64))
    return tuple(np.cumprod(np.r_[np.uint64(1), np.full((1 << bits) - 1, b)]) for b in (BASE, inverse))


def window_hashes(text: str) -> np.ndarray:
    """A hash for every window of five words; a shorter text is one window, one without words has none."""
    data = np.frombuffer(f" {text.lower()} ".encode("utf-8", "surrogatepass"), np.uint8)
    blank = data <= 32
    starts, ends = np.flatnonzero(blank[:-1] & ~blank[1:]) + 1, np.flatnonzero(~blank[:-1] & blank[1:]) + 1
    if not len(starts):
        return np.zeros(0, np.uint64)
    powers, inverses = _powers(max(17, int(len(data)).bit_length()))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(data * powers[: len(data)])])
    words = scramble((sums[ends] - sums[starts]) * inverses[starts])
    n = max(1, len(words) - WINDOW + 1)
    out = np.zeros(n, np.uint64)
    for i in range(min(WINDOW, len(words))):
        out = out * GOLDEN + words[i : i + n]
    return scramble(out)


def bag(text: str) -> np.ndarray:
    """Sorted hashes of windows, the second, third, ... occurrence of one being hashes of their own.

    They have 32 bits: of a million windows, about 200 meet a wrong one.
    """
    windows, times = np.unique(window_hashes(text), return_counts=True)
    nth = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
    hashes = scramble(np.repeat(windows, times) + nth.astype(np.uint64) * GOLDEN)
    return np.unique((hashes >> np.uint64(32)).astype(np.uint32).view(np.int32))


def signature(text: str) -> np.ndarray | None:
    """The text's registers as 64-bit values; None for a text without words."""
    windows, times = np.unique(window_hashes(text), return_counts=True)
    if not len(windows):
        return None
    # Level 0 is the weight from 0 to 1, level n that from 2**(n-1) to 2**n.
    levels = [(0, windows, times)]
    while (above := times > 1 << len(levels) - 1).any():
        levels.append((len(levels), windows[above], times[above]))
    width = [1] + [1 << n - 1 for n, _, _ in levels[1:]]
    weight = sum(w * len(x) for w, (_, x, _) in zip(width, levels))
    horizon = REGISTERS * (np.log(REGISTERS) + 4) / weight  # by then almost surely every register has a point
    while True:
        when, value = [], []
        for rate, (level, sources, most) in zip(width, levels):
            expected = horizon * rate
            points = np.arange(1, int(expected + 6 * np.sqrt(expected) + 8), dtype=np.uint64)
            seeds = scramble(sources + np.array([level], np.uint64) * MIX_1)
            draws = scramble(seeds[:, None] + points * GOLDEN)
            gaps = -np.log(((draws >> np.uint64(11)) + np.uint64(1)) * 2.0**-53)
            times_of = np.cumsum(gaps, axis=1) / rate
            valid = times_of <= horizon
            if level:  # a point lies somewhere in the level, perhaps above the window's weight
                place = (scramble(draws + MIX_2) >> np.uint64(11)) * 2.0**-53
                valid &= rate * (1 + place) <= most[:, None]
            when.append(times_of[valid])
            value.append(draws[valid])
        when, value = np.concatenate(when), np.concatenate(value)
        value = scramble(value ^ GOLDEN)
        order = np.argsort(-when)
        registers, value = (value[order] >> np.uint64(32)) % np.uint64(REGISTERS), value[order]
        if len(np.unique(registers)) == REGISTERS:
            out = np.empty(REGISTERS, np.uint64)
            out[registers] = value  # of points in one register, the last one written is the earliest
            return out
        horizon *= 2


def band_keys(registers: np.ndarray) -> np.ndarray:
    keys = np.zeros(BANDS, np.uint64)
    for column in registers.reshape(BANDS, BAND_REGISTERS).T:
        keys = scramble(keys * GOLDEN + column)
    return keys


def _signed(texts: DataFrame, key: str, text: str) -> DataFrame:
    """Key, ``node`` (digest of the text), band keys, and the low byte of each register."""

    def sign(batch: list) -> list[list]:
        found = [signature(t) if t else None for t in batch]
        keys = [None if s is None else band_keys(s).astype(np.int64) for s in found]
        return [keys, [None if s is None else s.astype(np.uint8).tobytes() for s in found]]

    rows = texts.select(F.struct(F.col(key).alias("key"), _node(text).alias("node")).alias("row"), F.col(text).alias("text"))
    signed = map_texts(rows, lambda: sign, "bands array<long>, registers binary", "row", "text")
    return signed.select("row.key", F.when(F.col("bands").isNotNull(), F.col("row.node")).alias("node"), "bands", "registers")


def _node(text: str) -> F.Column:
    return F.unhex(F.md5(F.col(text).cast("string").cast("binary")))


def _pair(a: str, b: str) -> list[F.Column]:
    return [F.least(a, b).alias("a"), F.greatest(a, b).alias("b")]


def candidate_pairs(signed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Pairs of nodes (a < b) that share a bucket, and the large buckets (band, bucket, node, n), of which these are not all."""
    rows = signed.select("node", F.posexplode("bands").alias("band", "bucket"))
    sizes = rows.groupBy("band", "bucket").agg(F.count("*").alias("n")).where("n > 1")
    shared = rows.join(sizes, ["band", "bucket"]).checkpoint()
    few, many = shared.where(F.col("n") <= PAIRED), shared.where(F.col("n") > PAIRED)
    each = few.join(few.select("band", "bucket", F.col("node").alias("other")), ["band", "bucket"]).where("node < other")
    links = shared.groupBy("node").agg(F.sum("n").alias("links"))
    most = many.join(links, "node").groupBy("band", "bucket").agg(F.max(F.struct("links", "node")).alias("most"))
    star = many.join(most.select("band", "bucket", F.col("most.node").alias("other")), ["band", "bucket"])
    pairs = each.select(*_pair("node", "other")).union(star.where("node != other").select(*_pair("node", "other")))
    return pairs.distinct(), many


def _agreement(a: pd.Series, b: pd.Series) -> pd.Series:
    """Share of registers with equal low bytes."""
    x, y = (np.frombuffer(b"".join(s), np.uint8).reshape(-1, REGISTERS) for s in (a, b))
    return pd.Series((x == y).mean(1))


def likely_pairs(pairs: DataFrame, signed: DataFrame) -> DataFrame:
    """The pairs whose registers allow a link."""
    registers, agreement = signed.select("node", "registers"), F.pandas_udf(_agreement, "double")
    both = pairs.join(registers.toDF("a", "of_a"), "a").join(registers.toDF("b", "of_b"), "b")
    return both.where(agreement("of_a", "of_b") >= LEAST_AGREEMENT).select("a", "b")


def bags_of(nodes: DataFrame, texts: DataFrame, text: str) -> DataFrame:
    """(node, bag) for the given nodes."""
    whole = texts.select(_node(text).alias("node"), F.col(text).alias("text"))
    once = whole.join(nodes, "node", "left_semi").dropDuplicates(["node"])
    return map_texts(once, lambda: lambda batch: [[bag(t) for t in batch]], "bag array<int>", "node", "text")


def verified_links(pairs: DataFrame, bags: DataFrame) -> DataFrame:
    """The pairs whose bags overlap by SIMILARITY."""
    both = F.size(F.array_intersect("bag_a", "bag_b"))
    return (
        pairs.join(bags.toDF("a", "bag_a"), "a")
        .join(bags.toDF("b", "bag_b"), "b")
        .where(both >= SIMILARITY * (F.size("bag_a") + F.size("bag_b") - both))
        .select("a", "b")
    )


def tile_links(tile: pa.Table) -> pa.Table:
    """Links (a, b) that join the classes of one tile: its texts ``asks`` against those that are ``asked``.

    A pair is looked at only in the first band that both texts share.
    """
    tile = tile.combine_chunks()
    band = tile["band"][0].as_py()
    asks, asked = (tile[c].to_numpy() for c in ("asks", "asked"))
    registers = np.frombuffer(b"".join(tile["registers"].to_pylist()), np.uint8).reshape(-1, REGISTERS)
    bands = tile["bands"].chunk(0).flatten().to_numpy().reshape(-1, BANDS)
    label = tile["component"].chunk(0).dictionary_encode().indices.to_numpy().copy()
    bags = tile["bag"].chunk(0)
    sizes = bags.value_lengths().to_numpy().astype(np.int64)
    starts = np.cumsum(sizes) - sizes
    different, windows = np.unique(bags.flatten().to_numpy(), return_inverse=True)
    held, found = np.zeros(len(different), bool), []
    for x in np.flatnonzero(asks):
        y = np.flatnonzero(asked & (label != label[x]))
        y = y[np.minimum(sizes[y], sizes[x]) >= SIMILARITY * np.maximum(sizes[y], sizes[x])]
        y = y[np.count_nonzero(registers[y] == registers[x], axis=1) >= LEAST_AGREEMENT * REGISTERS]
        y = y[~(bands[y, :band] == bands[x, :band]).any(1)]
        if not len(y):
            continue
        of_x = windows[starts[x] : starts[x] + sizes[x]]
        held[of_x] = True
        for other in y:
            if label[other] != label[x]:
                both = np.count_nonzero(held[windows[starts[other] : starts[other] + sizes[other]]])
                if both >= SIMILARITY * (sizes[x] + sizes[other] - both):
                    found.append((x, other))
                    label[label == label[other]] = label[x]
        held[of_x] = False
    a, b = np.array(found, np.int64).reshape(-1, 2).T
    return pa.table({"a": tile["node"].take(pa.array(a)), "b": tile["node"].take(pa.array(b))})


def missing_links(large: DataFrame, components: DataFrame, signed: DataFrame, bags: DataFrame) -> DataFrame:
    """Links that join different components inside large buckets.

    Pairs within a bucket's largest component need no look, so only the nodes
    outside it meet the whole bucket, block by block.
    """
    bucket = ["band", "bucket"]
    named = large.join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    sizes = named.groupBy(*bucket, "component").agg(F.count("*").alias("size"))
    main = sizes.groupBy(bucket).agg(F.max(F.struct("size", "component")).alias("main"), F.count("*").alias("parts"))
    # A bucket that is one component has nothing left to compare.
    split = named.join(main.where("parts > 1").select(*bucket, F.col("main.component").alias("main")), bucket)
    weights = bags.select("node", (4 * F.size("bag") + 500).alias("bytes"))
    weighed = split.join(weights, "node").checkpoint()
    blocks = weighed.groupBy(bucket).agg(F.ceil(F.sum("bytes") / BLOCK).cast("int").alias("blocks"))
    # Tile (p, q) holds what block p has outside the largest component, and all of block q.
    block, every = F.pmod(F.xxhash64("node"), "blocks").cast("int"), F.sequence(F.lit(0), F.col("blocks") - 1)
    as_asked = F.transform(every, lambda p: F.struct(p.alias("p"), F.col("block").alias("q")))
    as_asking = F.transform(every, lambda q: F.struct(F.col("block").alias("p"), q.alias("q")))
    outside = F.col("component") != F.col("main")
    placed = weighed.join(blocks, bucket).withColumn("block", block)
    placed = placed.withColumn("tile", F.explode(F.when(outside, F.array_union(as_asked, as_asking)).otherwise(as_asked)))
    members = placed.select(
        *bucket, "tile", "node", "component",
        (outside & (F.col("tile.p") == F.col("block"))).alias("asks"), (F.col("tile.q") == F.col("block")).alias("asked"),
    )
    full = members.join(signed, "node").join(bags, "node")
    return full.groupBy(*bucket, "tile").applyInArrow(tile_links, "a binary, b binary").distinct()


def connected(links: DataFrame) -> DataFrame:
    """(node, component) for every linked node; a component is named by its least node."""
    edges = links.union(links.select("b", "a")).toDF("node", "other").checkpoint()
    labels = edges.groupBy("node").agg(F.min("other").alias("near"))
    labels = labels.select("node", F.least("node", "near").alias("component")).checkpoint()
    while True:
        of_other = labels.toDF("other", "theirs")
        near = edges.join(of_other, "other").groupBy("node").agg(F.min("theirs").alias("near"))
        closer = labels.join(near, "node").select("node", "component", F.least("component", "near").alias("next"))
        # Follow the label one step further, which halves long chains.
        ahead = labels.toDF("next", "further")
        step = closer.join(ahead, "next").select(
            "node", F.least("next", "further").alias("component"), (F.least("next", "further") != F.col("component")).alias("moved")
        ).checkpoint()
        labels = step.select("node", "component")
        if step.where("moved").isEmpty():
            return labels


def joined(components: DataFrame, links: DataFrame) -> DataFrame:
    """The components after further links between their nodes or single ones."""
    of_a, of_b = components.toDF("a", "of_a"), components.toDF("b", "of_b")
    between = links.join(of_a, "a", "left").join(of_b, "b", "left")
    between = between.select(F.coalesce("of_a", "a").alias("a"), F.coalesce("of_b", "b").alias("b")).distinct()
    merged = connected(between).toDF("old", "new")
    known = components.join(merged, F.col("component") == F.col("old"), "left")
    known = known.select("node", F.coalesce("new", "component").alias("component"))
    single = merged.join(components, F.col("old") == F.col("node"), "left_anti").toDF("node", "component")
    return known.union(single)


def near_duplicate_classes(texts: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Key and ``class_id``, the least key among all near duplicates, for every row.

    Equal texts are always one class.  Null texts and texts without words are
    each a class of their own; their class is their key.  Null keys are never
    the least unless a class has no other.  Repeated rows are returned as often
    as they occur.
    """
    checkpoint_root(texts.sparkSession)
    signed = _signed(texts, key, text).checkpoint()
    once = signed.where(F.col("node").isNotNull()).select("node", "bands", "registers").dropDuplicates(["node"]).checkpoint()
    pairs, large = candidate_pairs(once)
    likely = likely_pairs(pairs, once).checkpoint()
    needed = likely.select(F.explode(F.array("a", "b")).alias("node")).union(large.select("node")).distinct()
    bags = bags_of(needed, texts, text).checkpoint()
    components = connected(verified_links(likely, bags)).checkpoint()
    if not large.isEmpty():
        components = joined(components, missing_links(large, components, once, bags))
    named = signed.where(F.col("node").isNotNull()).groupBy("node").agg(F.min("key").alias("least"))
    named = named.join(components, "node", "left").select("node", "least", F.coalesce("component", "node").alias("component"))
    classes = named.groupBy("component").agg(F.min("least").alias("class_id"))
    of_node = named.join(classes, "component").select("node", "class_id")
    return signed.select("key", "node").join(of_node, "node", "left").select(
        F.col("key").alias(key), F.coalesce("class_id", "key").alias("class_id")
    )
