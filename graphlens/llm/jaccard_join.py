"""Similarity join of documents on word shingles by a token-group matrix.

Two documents link when the Jaccard similarity of their sets of shingles
reaches a threshold.  The join loses no link between different sets:

1. Documents with one and the same set are joined to the smallest id among
   them, and only that document goes on.
2. A set is cut into parts by hash value, at least two more parts than the
   number of shingles in which two linked sets of that size may differ.
   Linked sets then agree on at least two whole parts.  The hash of a part is
   a token.  Empty parts say little: there are spare parts in their place, and
   they count only in a set that has more of them than spare parts.
3. Documents are partitioned into groups by the most common tokens around
   them, so that similar documents meet; a large group is dealt out to
   groups of bounded size.
4. The token-group matrix has a row for each token in the union of a group.
   A group whose union holds fewer than two tokens of a document cannot have
   a member that links with it, and is not opened for it.
5. Each document takes a small parity sketch of its set along.  Where two of
   them differ in more bits than linked sets may differ in shingles, the sets
   cannot link.  Only documents that may link with a member stay in the group,
   and only their shingles are sent there.
6. In an opened group a document is held against the union of the members'
   shingles first, and against the members only if that overlap could reach
   the threshold.

An opened group returns a spanning set of its links, never all of them, so
the result grows with the documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from graphlens.llm.documents import broadcast_if_small, numbered, scramble, window_hashes, word_hashes
from graphlens.operators.components import connected_components
from graphlens.operators.iteration import RoundStore, written
from graphlens.session import run_dir

#: Shingles of all documents in a group, about, once a large group is dealt out.
GROUP_SHINGLES = 1_000_000
#: Tokens, the most common ones, whose holders are spread over all tasks while they are counted.
COMMON_TOKENS = 10_000
#: Bits of a parity sketch; they tell sets of up to some 4,000 shingles apart, longer ones mostly stay for the exact comparison.
PARITY_BITS = 2_048


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct hashes of the shingles of a text, A-Z in lower case.

    A text with fewer words is one shingle; a text without words has none.
    """
    hashes = word_hashes((text or "").encode().lower().split())
    return np.unique(window_hashes(hashes, min(words, max(len(hashes), 1))))


def size_bands(largest: int, percent: int) -> list[int]:
    """First set size of each band; linked sets lie in one band or in neighbours."""
    starts = [1]
    while starts[-1] <= largest:
        starts.append(starts[-1] * 100 // percent + 1)
    return [*starts, starts[-1] * 100 // percent + 1, 2**62]


def part_tokens(shingles: np.ndarray, percent: int) -> np.ndarray:
    """The tokens of a set: hashes of its parts, for its own band of sizes and the next."""
    n = len(shingles)
    starts = size_bands(n, percent)
    band = int(np.searchsorted(starts, n, side="right")) - 1
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(scramble(shingles), dtype=np.uint64)])
    found = []
    for level in (band, band + 1):
        # linked sets of n1 and n2 shingles differ in at most (n1 + n2) (1 - t) / (1 + t) of them
        differ = 2 * (starts[level + 1] - 1) * (100 - percent) // (100 + percent)
        if differ:
            smallest = starts[max(level - 1, 0)]
            empty = (differ + 2) * np.exp(-smallest / (differ + 2))
            spare = int(np.ceil(empty + 3 * np.sqrt(empty)))
            parts = differ + 2 + spare
            edges = (np.arange(1, parts, dtype=np.float64) * (2.0**64 / parts)).astype(np.uint64)
            at = np.concatenate([[0], np.searchsorted(shingles, edges), [n]])
            names = scramble(np.arange(parts, dtype=np.uint64) + np.uint64(level << 32))
            tokens = scramble((sums[at[1:]] - sums[at[:-1]]) ^ names)
            full = at[1:] > at[:-1]
            found.append(tokens[full] if np.count_nonzero(~full) <= spare else tokens)
    return np.concatenate(found) if found else np.zeros(0, np.uint64)


def parity_sketch(shingles: np.ndarray) -> bytes:
    """For each of ``PARITY_BITS`` residues, whether an odd number of shingles has it.

    The sketches of two sets differ in at most as many bits as the sets differ in shingles.
    """
    counts = np.bincount((shingles % np.uint64(PARITY_BITS)).astype(np.int64), minlength=PARITY_BITS)
    return np.packbits((counts & 1).astype(np.uint8)).tobytes()


def may_link(sizes: np.ndarray, is_member: np.ndarray, sketches: list[bytes], percent: int) -> np.ndarray:
    """Which documents of a group may link with a member, or as a member with another document."""
    bits = np.frombuffer(b"".join(sketches), np.uint64).reshape(len(sizes), -1)
    members = np.flatnonzero(is_member)
    members = members[np.argsort(sizes[members], kind="stable")]
    member_sizes, member_bits = sizes[members], bits[members]
    low = np.searchsorted(member_sizes, -(-sizes * percent // 100))
    high = np.searchsorted(member_sizes, sizes * 100 // percent, side="right")
    found = np.zeros(len(sizes), bool)
    for q in range(len(sizes)):
        at = slice(low[q], high[q])
        differ = np.bitwise_count(member_bits[at] ^ bits[q]).sum(1, dtype=np.int64)
        near = members[at][(100 + percent) * differ <= (100 - percent) * (member_sizes[at] + sizes[q])]
        near = near[near != q]
        found[near] = True
        found[q] |= len(near) > 0
    return found


def _blocks(frames: Iterator[pd.DataFrame], rows: int = 500) -> Iterator[pd.DataFrame]:
    """Few texts at a time, so that little waits in memory."""
    for df in frames:
        for i in range(0, len(df), rows):
            yield df.iloc[i:i + rows]


def _sketches(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """``doc_id, n_shingles``, two hashes of the whole set, its parity sketch and its tokens."""
    def run(frames):
        for df in _blocks(frames):
            rows = []
            for text in df["text"]:
                s = shingle_set(text, words)
                whole = np.array([s.sum(dtype=np.uint64), scramble(s).sum(dtype=np.uint64)], np.uint64).view(np.int64)
                rows.append((len(s), *map(int, whole), parity_sketch(s), part_tokens(s, percent).view(np.int64) if len(s) else []))
            out = pd.DataFrame(rows, columns=["n_shingles", "set_a", "set_b", "parity", "tokens"])
            yield out.assign(doc_id=df["doc_id"].to_numpy())[["doc_id", "n_shingles", "set_a", "set_b", "parity", "tokens"]]
    return docs.where("doc_id is not null").select("doc_id", "text").mapInPandas(
        run, "doc_id long, n_shingles long, set_a long, set_b long, parity binary, tokens array<long>")


def _shingles(docs: DataFrame, words: int) -> DataFrame:
    def run(frames):
        for df in _blocks(frames):
            yield pd.DataFrame({"doc_id": df["doc_id"], "shingles": [shingle_set(t, words).view(np.int64) for t in df["text"]]})
    return docs.select("doc_id", "text").mapInPandas(run, "doc_id long, shingles array<long>")


def linked_in_block(doc_ids: np.ndarray, is_member: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """A spanning set of the links from any of these documents to the members of a group."""
    sizes, n = np.array([len(s) for s in sets]), len(sets)
    owner = np.repeat(np.arange(n, dtype=np.int32), sizes)
    column = pd.factorize(np.concatenate(sets))[0].astype(np.int32)
    inside = is_member[owner]
    held, members = column[inside], owner[inside]
    members = members[np.argsort(held, kind="stable")]
    at = np.concatenate([[0], np.cumsum(np.bincount(held, minlength=column.max() + 1))])
    ends = np.concatenate([[0], np.cumsum(sizes)])
    root = list(range(n))

    def top(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    links = []
    for q in range(n):
        own = column[ends[q]:ends[q + 1]]
        low, many = at[own], at[own + 1] - at[own]
        if 100 * np.count_nonzero(many) < percent * sizes[q]:
            continue  # the union of the group cannot hold enough of this document
        places = np.repeat(low - np.concatenate([[0], np.cumsum(many)[:-1]]), many) + np.arange(many.sum())
        both = np.bincount(members[places], minlength=n)
        for m in np.flatnonzero(100 * both >= percent * (sizes + sizes[q] - both)):
            if m != q and top(q) != top(m):
                root[top(q)] = top(m)
                links.append((int(doc_ids[q]), int(doc_ids[m])))
    return links


def _open_groups(visits: DataFrame, percent: int) -> DataFrame:
    def run(block: pd.DataFrame) -> pd.DataFrame:
        sets = [np.asarray(s, np.int64) for s in block["shingles"]]
        links = linked_in_block(block["doc_id"].to_numpy(), block["member"].to_numpy(), sets, percent)
        return pd.DataFrame(links, columns=["src", "dst"], dtype="int64")
    return visits.groupBy("group", "part").applyInPandas(run, "src long, dst long")


def _held_tokens(single: DataFrame, folder: str) -> DataFrame:
    """``doc_id, token, n`` for each token that ``n`` > 1 documents hold.

    The holders of most tokens meet in one task.  Those of the most common
    tokens, found in one of 16 documents, may be a large part of all: they
    are counted where they lie, and the counts are sent to them.
    """
    tokens = single.select("doc_id", F.explode("tokens").alias("token"))
    sample = tokens.where(F.pmod(F.xxhash64("doc_id"), F.lit(16)) == 0).groupBy("token").agg(F.count("*").alias("n"))
    common = written(sample.where("n > 1").orderBy(F.desc("n"), "token").limit(COMMON_TOKENS).select("token"), f"{folder}/common_tokens")
    counts = tokens.join(F.broadcast(common), "token").groupBy("token").agg(F.count("*").alias("n"))
    counts = written(counts, f"{folder}/common_counts")
    others = tokens.join(F.broadcast(common), "token", "left_anti").withColumn("n", F.count("*").over(Window.partitionBy("token")))
    return others.where("n > 1").select("doc_id", "token", "n").unionByName(tokens.join(F.broadcast(counts), "token").select("doc_id", "token", "n"))


def _groups(held: DataFrame, sketches: DataFrame, group_shingles: int, folder: str) -> DataFrame:
    """``doc_id, n_shingles, group`` for each document with two tokens that others have as well.

    A document turns to its most common token, and from there to the most
    common one that any holder of that token turns to.
    """
    common = F.struct("n", "token")
    turned = held.groupBy("doc_id").agg(F.max(common).alias("first"), F.count("*").alias("held")).where("held > 1")
    onward = held.join(turned.select("doc_id", "first"), "doc_id").groupBy("token").agg(F.max("first").alias("leader"))
    onward = written(onward, f"{folder}/leaders_of_tokens")  # one row a token, so that the join below can split a common one
    sizes = sketches.groupBy("doc_id").agg(F.max("n_shingles").alias("n_shingles"))
    led = (turned.select("doc_id", F.col("first.token").alias("token")).join(onward, "token")
           .select("doc_id", F.col("leader.token").alias("leader")).join(sizes, "doc_id"))
    parts = led.groupBy("leader").agg(F.ceil(F.sum("n_shingles") / group_shingles).alias("parts"))
    return led.join(parts, "leader").select("doc_id", "n_shingles", F.xxhash64("leader", F.pmod(F.xxhash64("doc_id"), "parts")).alias("group"))


def _visits(held: DataFrame, groups: DataFrame, group_shingles: int, folder: str) -> DataFrame:
    """``doc_id, group, part, member``: which documents meet where.

    A document calls on each later group whose union holds two of its tokens.
    Many callers of one group are dealt out to parts, each with all members.
    """
    own = held.join(groups, "doc_id").withColumnRenamed("group", "own")
    matrix = written(own.select("token", F.col("own").alias("group")).distinct(), f"{folder}/matrix")
    calls = written(own.join(matrix, "token").where("own < group").groupBy("doc_id", "n_shingles", "group")
                    .agg(F.count("*").alias("overlap")).where("overlap > 1"), f"{folder}/calls")
    parts = calls.groupBy("group").agg(F.ceil(F.sum("n_shingles") / group_shingles).alias("parts"))
    callers = calls.join(parts, "group").select("doc_id", "group", F.pmod(F.xxhash64("doc_id"), "parts").alias("part"), F.lit(False).alias("member"))
    several = groups.groupBy("group").agg(F.count("*").alias("members")).join(parts, "group", "left").where("members > 1 or parts > 0")
    every_part = F.sequence(F.lit(0).cast("long"), F.coalesce("parts", F.lit(1)) - 1)
    members = groups.join(several, "group").select("doc_id", "group", F.explode(every_part).alias("part"), F.lit(True).alias("member"))
    return callers.unionByName(members)


def _promising(visits: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """The ``visits`` of documents that may link with one they meet."""
    def run(block: pd.DataFrame) -> pd.DataFrame:
        stays = may_link(block["n_shingles"].to_numpy(), block["member"].to_numpy(), list(block["parity"]), percent)
        return block.loc[stays, ["doc_id", "group", "part", "member"]].drop_duplicates()
    return (visits.join(sketches.select("doc_id", "n_shingles", "parity"), "doc_id").groupBy("group", "part")
            .applyInPandas(run, "doc_id long, group long, part long, member boolean"))


def similar_documents(docs: DataFrame, words: int = 5, percent: int = 80, group_shingles: int = GROUP_SHINGLES) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for each document.

    ``component_id`` is the smallest id that can be reached over links of
    at least ``percent`` per cent similarity.  A text without words links
    with nothing.  Rows with one id are one document with several texts; a
    row without an id is returned with a null component.  Only ``doc_id`` and
    ``text`` of the input are used.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "jaccard_join")
    docs = docs.select("doc_id", "text")
    sketches = written(_sketches(docs, words, percent), f"{folder}/sketches")

    same_set = sketches.where("n_shingles > 0").groupBy("set_a", "set_b").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n"))
    repeated = written(same_set.where("n > 1"), f"{folder}/repeated_sets")
    copies = written(sketches.select("doc_id", "set_a", "set_b").join(broadcast_if_small(repeated), ["set_a", "set_b"])
                     .where("doc_id > first_id").select("doc_id", "first_id", "set_a", "set_b"), f"{folder}/copies")
    firsts = sketches.join(broadcast_if_small(repeated), ["set_a", "set_b"]).where("doc_id = first_id")
    single = (sketches.join(broadcast_if_small(repeated), ["set_a", "set_b"], "left_anti").select("doc_id", "tokens")
              .unionByName(firsts.dropDuplicates(["set_a", "set_b"]).select("doc_id", "tokens")))

    held = written(_held_tokens(single, folder), f"{folder}/held_tokens")
    groups = written(_groups(held, sketches, group_shingles, folder), f"{folder}/groups")

    visits = written(_promising(_visits(held, groups, group_shingles, folder), sketches, percent), f"{folder}/visits")
    visitors = written(visits.select("doc_id").distinct(), f"{folder}/visitors")
    texts = docs.join(broadcast_if_small(visitors), "doc_id")
    several = written(sketches.groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1").select("doc_id"), f"{folder}/repeated_ids")
    if not several.isEmpty():
        texts = texts.distinct()
    sets = written(_shingles(texts, words), f"{folder}/shingles")
    links = written(_open_groups(visits.join(sets, "doc_id"), percent), f"{folder}/links")

    # an id that occurs with several texts is reached over each of them
    by_text = copies.join(several, "doc_id", "left_semi").select(F.col("doc_id").alias("src"), F.col("first_id").alias("dst"))
    joined = links.unionByName(by_text)
    components = connected_components(joined, store=RoundStore(spark, f"{folder}/components"))
    smallest = written(components.select(F.col("id").alias("first_id"), "component"), f"{folder}/smallest")
    leaders = copies.groupBy("doc_id").agg(F.min("first_id").alias("first_id"))
    linked = (sketches.select("doc_id", "n_shingles").join(broadcast_if_small(written(leaders, f"{folder}/leaders")), "doc_id", "left")
              .withColumn("first_id", F.coalesce("first_id", "doc_id")).join(broadcast_if_small(smallest), "first_id", "left")
              .select("doc_id", "n_shingles", F.coalesce("component", "first_id").alias("component_id")))
    return linked.unionByName(_sketches_without_id(docs, words))


def _sketches_without_id(docs: DataFrame, words: int) -> DataFrame:
    def run(frames):
        for df in frames:
            yield pd.DataFrame({"doc_id": None, "n_shingles": [len(shingle_set(t, words)) for t in df["text"]], "component_id": None})
    return docs.where("doc_id is null").mapInPandas(run, "doc_id long, n_shingles long, component_id long")


def one_of_each_group(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row of each group of similar texts: that of the smallest id, nulls last.

    Each row is judged by its own text, whether or not others share its id.
    A row whose text has no words stays.
    """
    folder = run_dir(docs.sparkSession, "jaccard_join_dropped")
    rows = numbered(docs)
    found = similar_documents(rows.select(F.col("_place").alias("doc_id"), "text"), words, percent)
    linked = written(found.where("component_id < doc_id").select(F.col("doc_id").alias("_place"), F.col("component_id").alias("group")), f"{folder}/linked")
    members = linked.unionByName(linked.select(F.col("group").alias("_place"), "group").distinct())
    members = written(rows.select("_place", "doc_id").join(broadcast_if_small(members), "_place"), f"{folder}/members")
    stays = members.groupBy("group").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_place"))["_place"].alias("stays"))
    dropped = members.join(broadcast_if_small(written(stays, f"{folder}/stays")), "group").where("_place != stays").select("_place")
    dropped = written(dropped, f"{folder}/rows")
    return rows.join(broadcast_if_small(dropped), "_place", "left_anti").select(*docs.columns)
