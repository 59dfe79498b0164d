"""Near copies: documents that share most of their word sequences.

Texts are compared as sets of distinct shingles (runs of words).  Two texts
link when their sets overlap by a given share of their union.  The work is
narrowed down in steps, each spread over the cluster:

1. Equal sets become one class, so copies are never compared.
2. Classes meet in blocks.  Every class has ``BANDS`` signatures of a few
   minimum hashes each; sets that reach the share agree in at least one, but for
   a chance below ``MISS``.
3. In a block, every class searches all others by T-occurrence: a link needs at
   least T common shingles, so the short inverted lists are merged and only
   members that can still reach T are looked up in the long ones (DivideSkip).

Large blocks are dealt into tiles of bounded size, each pair of parts meeting in
one.  A tile returns how many links each class has and one class it is joined
with, so a dense family costs a row per member and tile, not one per link.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from math import ceil, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricelens.llm.components import components
from pricelens.llm.row_keys import with_keys
from pricelens.llm.text_arrays import Texts, in_row, mix, slices
from pricelens.runtime import materialize

BANDS, MISS = 100, 1e-12
#: Classes and shingles per side of a tile, and the length from which an inverted list is long.
TILE, TILE_SHINGLES, LONG_LIST = 1_000, 500_000, 64
#: Bits that tell which texts are compared: 4 MB in all, for any number of documents.
ID_BITS = 1 << 25


def band_rows(share: int) -> int:
    """Most minimum hashes per signature at which a link is missed with a chance below MISS."""
    rows = 1
    while (1 - (share / 100) ** (rows + 1)) ** BANDS < MISS:
        rows += 1
    return rows


def shingle_sets(texts: Texts, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of every distinct shingle, by row; a shorter text is one shingle."""
    words = texts.word_hash(lower=True)
    first, value = texts.windows(words, width)
    row = texts.row[first]
    for r in np.flatnonzero((texts.n_words > 0) & (texts.n_words < width)):
        at = np.searchsorted(texts.row, r)
        n = texts.n_words[r]
        row = np.append(row, r)
        value = np.append(value, mix(words[at : at + n] + np.arange(n, dtype=np.uint64)).sum(dtype=np.uint64) + np.uint64(n))
    one = np.unique(in_row(row, value), return_index=True)[1]
    row, value = row[one], value[one]
    order = np.lexsort((value, row))
    return row[order], value[order]


def _signatures(value: np.ndarray, start: np.ndarray, rows: int) -> np.ndarray:
    """BANDS hashes for each set; sets lie one after the other from ``start``."""
    factors = mix(np.arange(1, BANDS * rows + 1, dtype=np.uint64)).astype(np.uint32) | np.uint32(1)
    short = (value >> np.uint64(32)).astype(np.uint32)
    out = np.empty((len(start), BANDS), np.uint64)
    for band in range(BANDS):
        key = np.full(len(start), band + 1, np.uint64)
        for factor in factors[band * rows : (band + 1) * rows]:
            key = mix(key + np.minimum.reduceat(short * factor, start))
        out[:, band] = key
    return out


def _class_keys(value: np.ndarray, size: np.ndarray) -> np.ndarray:
    """One key for each set of ``size`` values, 0 for an empty one; sets lie one after the other."""
    key, full = np.zeros(len(size), np.int64), np.flatnonzero(size)
    if len(full):
        key[full] = np.add.reduceat(mix(value), (np.cumsum(size) - size)[full]).view(np.int64)
    return key


def classes_of(docs: DataFrame, width: int, share: int) -> DataFrame:
    """``_id, n, class, signatures`` of every document; no words: n = 0 and null class."""
    rows = band_rows(share)

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, to, texts in slices(batch.column(1)):
                row, value = shingle_sets(texts, width)
                size = np.bincount(row, minlength=texts.rows)
                full = np.flatnonzero(size)
                start = np.concatenate([[0], np.cumsum(size[full])[:-1]]).astype(np.int64) if len(full) else full
                key, bands = _class_keys(value, size), np.zeros((texts.rows, BANDS), np.int64)
                if len(full):
                    bands[full] = _signatures(value, start, rows).view(np.int64)
                listed = pa.ListArray.from_arrays(pa.array(np.arange(texts.rows + 1) * BANDS, pa.int32()), pa.array(bands.ravel()))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, to - at), pa.array(size), pa.array(key, mask=size == 0), listed],
                    names=["_id", "n", "class", "signatures"])

    return docs.mapInArrow(signed, "_id bigint, n bigint, class bigint, signatures array<bigint>")


def long_lists(lists: dict[int, np.ndarray], members: int) -> dict[int, np.ndarray]:
    """The lists of over ``LONG_LIST`` members as one flag per member, so that a look-up needs no search."""
    flags = {v: np.zeros(members, np.uint8) for v, held in lists.items() if len(held) > LONG_LIST}
    for v, flag in flags.items():
        flag[lists[v]] = 1
    return flags


def t_occurrence(query: Iterable[int], lists: dict[int, np.ndarray], flags: dict[int, np.ndarray],
                 least: int) -> tuple[np.ndarray, np.ndarray]:
    """Members that hold at least ``least`` of a query's values, and how many they hold.

    ``lists`` has the sorted members of each value, ``flags`` the long ones again.
    DivideSkip: long lists are set aside, but fewer than ``least``; a member must
    then occur in ``least`` minus that many of the rest.
    """
    found = sorted((v for v in query if v in lists), key=lambda v: len(lists[v]))
    if len(found) < least or not found:
        return np.empty(0, int), np.empty(0, int)
    long = min(least - 1, sum(v in flags for v in found))
    # A stable sort merges lists that are sorted already.
    merged = np.sort(np.concatenate([lists[v] for v in found[: len(found) - long]]), kind="stable")
    first = np.flatnonzero(np.diff(merged, prepend=-1))
    member, count = merged[first], np.diff(np.append(first, len(merged)))
    able = count + long >= least
    member, count = member[able], count[able]
    if long and len(member):
        count = count + np.sum([flags[v] for v in found[-long:]], axis=0, dtype=np.int32)[member]
        able = count >= least
        member, count = member[able], count[able]
    return member, count


def _search(share: int):
    """Per class of a tile: its links with the other part, counted in documents, and a class it is joined with."""

    def search(tile: pa.Table) -> pa.Table:
        key, one = np.unique(tile["class"].to_numpy(), return_index=True)
        tile = tile.take(pa.array(one))
        part, copies = tile["part"].to_numpy(), tile["copies"].to_numpy()
        low, high = tile["low"][0].as_py(), tile["high"][0].as_py()
        sets = [values.values.to_numpy() for values in tile["shingles"]]
        size = np.array([len(values) for values in sets])

        value, holder = np.concatenate(sets), np.repeat(np.arange(len(key)), size)
        order = np.argsort(value, kind="stable")
        value, holder = value[order], holder[order]
        start = np.flatnonzero(np.append(True, value[1:] != value[:-1]))
        shared = np.diff(np.append(start, len(value))) > 1
        keep = np.repeat(shared, np.diff(np.append(start, len(value)))) & (part[holder] == low)
        value, holder = value[keep], holder[keep]
        start = np.flatnonzero(np.diff(value, prepend=value[:1] - 1))
        lists = dict(zip(value[start].tolist(), np.split(holder, start[1:])))
        flags = long_lists(lists, len(key))

        links, joined = np.zeros(len(key), np.int64), np.arange(len(key))
        for q in np.flatnonzero(part == high):
            near, both = t_occurrence(sets[q].tolist(), lists, flags, -(-share * int(size[q]) // 100))
            near = near[(100 * both >= share * (size[q] + size[near] - both)) & (near != q)]
            if not len(near):
                continue
            links[q] += copies[near].sum()
            if low != high:
                links[near] += copies[q]
            groups = np.unique(joined[np.append(near, q)])
            if len(groups) > 1:
                joined[np.isin(joined, groups)] = groups[0]
        hit = links > 0
        return pa.table({"u": key[hit], "v": key[joined[hit]], "links": links[hit]})

    return search


def likely_among(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """The ``rows`` whose ``_id`` is in ``ids``, and few others.

    The ids go to every task as bits, so that texts nobody asks for are left out before a join moves them.
    """
    place = F.pmod(F.xxhash64("_id"), F.lit(ID_BITS)) + 1
    bit = F.bitmap_bit_position(place).cast("int")
    maps = ids.groupBy(F.bitmap_bucket_number(place).alias("_bucket")).agg(F.bitmap_construct_agg(bit.cast("bigint")).alias("_bits"))
    byte = F.conv(F.hex(F.substring("_bits", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return rows.withColumn("_bucket", F.bitmap_bucket_number(place)).join(F.broadcast(maps), "_bucket").where(
        F.getbit(byte, bit % 8) == 1).select(*rows.columns)


def near_copies(docs: DataFrame, width: int = 5, share: int = 80, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """Group documents whose shingle sets overlap by ``share`` percent of their union.

    Returns ``<id_col>, n_shingles, component_id, n_links``: the smallest id that
    can be reached over links, and the number of other documents linked with this
    one, copies included.  Words are lower-cased (A-Z).  A text with fewer words
    than a shingle is one shingle; null and empty texts have none and link with
    nothing.  Repeated rows are each returned.
    """
    texts = docs.select(F.col(id_col).cast("bigint").alias("_id"), F.coalesce(F.col(text_col), F.lit("")).alias("_text"))
    signed = materialize(classes_of(texts, width, share), "shingle-classes")
    classes = signed.where("n > 0").groupBy("class").agg(
        F.min("_id").alias("_id"), F.max("n").alias("n"), F.count(F.lit(1)).alias("copies"))

    bands = signed.where("n > 0").select("class", F.explode("signatures").alias("band"))
    # A window moves the signatures once; a grouped minimum joined back would move them twice.
    met = bands.select(F.col("class").alias("u"), F.min("class").over(Window.partitionBy("band")).alias("v")).where("u > v")
    blocks = components(met)
    blocks = blocks.unionByName(blocks.select(F.col("component").alias("node"), "component").distinct())

    chosen = materialize(blocks.join(classes, blocks["node"] == classes["class"]).select(
        "_id", "class", "copies", "n", F.col("component").alias("block")), "shingle-blocks")
    compared = likely_among(texts, chosen.select("_id"))
    tiles = F.ceil(F.greatest(F.count(F.lit(1)) / TILE, F.sum("n") / TILE_SHINGLES)).cast("int")
    chosen = chosen.join(chosen.groupBy("block").agg(tiles.alias("tiles")), "block").select(
        "_id", "class", "copies", "block", "tiles", F.pmod(F.xxhash64("class"), F.col("tiles")).cast("int").alias("part"))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, to, part in slices(batch.column(batch.num_columns - 1)):
                row, value = shingle_sets(part, width)
                size = np.bincount(row, minlength=part.rows)
                listed = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(size)), pa.int32()), pa.array(value.view(np.int64)))
                held = pa.RecordBatch.from_arrays([*(c.slice(at, to - at) for c in batch.columns[:-1]), listed],
                                                  names=[*batch.schema.names[:-1], "shingles"])
                # An id can be repeated with another text, which belongs to another class.
                yield held.filter(pa.array(held["class"].to_numpy() == _class_keys(value, size)))

    members = compared.join(chosen, "_id").select("class", "copies", "block", "tiles", "part", "_text").mapInArrow(
        sets, "class bigint, copies bigint, block bigint, tiles int, part int, shingles array<bigint>")
    tile = members.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))).select(
        "class", "copies", "block", "part", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "shingles")
    links = materialize(tile.groupBy("block", "low", "high").applyInArrow(_search(share), "u bigint, v bigint, links bigint"),
                        "shingle-links")

    groups = classes.join(components(links.select("u", "v")), F.col("class") == F.col("node"), "left").select(
        "class", "_id", "copies", F.coalesce("component", "class").alias("component"))
    least = groups.groupBy("component").agg(F.min("_id").alias("component_id"))
    counts = links.groupBy(F.col("u").alias("class")).agg(F.sum("links").alias("links"))
    found = groups.join(least, "component").join(counts, "class", "left").select(
        "class", "component_id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    return signed.select("_id", "n", "class").join(found, "class", "left").select(
        F.col("_id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component_id", "_id").alias("component_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"))


def keep_one_of_each(docs: DataFrame, width: int = 5, share: int = 80, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """One document of each group of near copies, that with the smallest id; all columns kept.

    Rows without an id come after the others.
    """
    keyed, key = with_keys(docs, id_col)
    kept = near_copies(keyed, width, share, key, text_col).where(F.col(key) == F.col("component_id")).select(
        F.col(key).alias("_kept_id"))
    return keyed.join(kept, keyed[key] == kept["_kept_id"], "left_semi").select(*docs.columns)


def linked_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Group documents that share 85 percent of their four-word shingles."""
    return near_copies(spark.read.parquet(f"{tables}/documents.parquet"), width=4, share=85)
