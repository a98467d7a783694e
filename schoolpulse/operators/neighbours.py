"""What the friends of each user have in common.

A row for every friend's every item would be far more data than the friends and
the items themselves. So users are dealt to groups, each friend's items travel
once to every group that needs them, as a compact list, and are counted there.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GROUP_ITEMS = 5_000_000  # friends' items, repeats counted, that a group of users looks through
NO_VALUE = np.iinfo(np.int64).min  # stands for null in packed lists; the lowest, as null sorts first


def pack(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unsigned integers as bytes of seven bits each, small ones in few, and the bytes that each takes."""
    size = np.ones(len(values), dtype=np.int64)
    for k in range(1, 10):
        size += values >> np.uint64(7 * k) > 0
    at = np.cumsum(size) - size
    data = np.empty(int(size.sum()), dtype=np.uint8)
    for k in range(int(size.max(initial=0))):
        on = size > k
        data[at[on] + k] = (values[on] >> np.uint64(7 * k) & np.uint64(127)) | np.where(size[on] > k + 1, 128, 0).astype(np.uint64)
    return data, size


def unpack(data: np.ndarray) -> np.ndarray:
    """The integers that ``pack`` wrote."""
    ends = np.flatnonzero(data < 128) + 1
    at = np.concatenate([[0], ends])[:-1]
    size = ends - at
    values = np.zeros(len(ends), dtype=np.uint64)
    for k in range(int(size.max(initial=0))):
        on = size > k
        values[on] |= (data[at[on] + k] & 127).astype(np.uint64) << np.uint64(7 * k)
    return values


def _pack_lists(batches):
    """Each friend's sorted items as packed differences, and their times."""
    for batch in batches:
        lists = batch.column("entries")
        bounds = lists.offsets.to_numpy().astype(np.int64)
        bounds -= bounds[0]
        entries = lists.flatten()
        items, times = (entries.field(name).cast(pa.int64()).fill_null(NO_VALUE).to_numpy().view(np.uint64)
                        for name in ("item", "at"))
        steps = np.diff(items, prepend=np.uint64(0))
        steps[bounds[:-1]] = items[bounds[:-1]]
        packed = []
        for values in (steps, times):
            data, size = pack(values)
            cuts = np.concatenate([[0], np.cumsum(size)])[bounds].astype(np.int32)
            packed.append(pa.Array.from_buffers(pa.binary(), len(lists), [None, pa.py_buffer(cuts), pa.py_buffer(data)]))
        yield pa.RecordBatch.from_arrays([batch.column("friend_id"), pa.array(np.diff(bounds)), *packed],
                                         ["friend_id", "size", "items", "times"])


def _top_items(n: int):
    """A function that ranks the items of a group's users, given the lists of all their friends."""
    def rank(users: pa.Table, lists: pa.Table) -> pa.Table:
        size = lists.column("size").to_numpy()
        ends = np.cumsum(size)
        steps, times = (unpack(np.frombuffer(b"".join(lists.column(c).to_pylist()), dtype=np.uint8)) for c in ("items", "times"))
        total = np.cumsum(steps, dtype=np.uint64)
        first = ends - size
        items = (total - np.repeat(total[first] - steps[first], size)).view(np.int64)
        times = times.view(np.int64)
        dated = (times != 0).any()
        spans = {f: slice(a, b) for f, a, b in zip(lists.column("friend_id").to_pylist(), first.tolist(), ends.tolist())}
        found = []
        for user, friends, left_out in zip(*(users.column(c).to_pylist() for c in ("user_id", "friends", "left_out"))):
            theirs = [spans[f] for f in friends if f in spans]
            if not theirs:
                continue
            seen = np.concatenate([items[s] for s in theirs])
            ids, counts = np.unique(seen, return_counts=True)
            if left_out:
                out = np.array(left_out, dtype=np.int64)
                place = np.minimum(np.searchsorted(ids, out), len(ids) - 1)
                stay = np.ones(len(ids), dtype=bool)
                stay[place[ids[place] == out]] = False
                ids, counts = ids[stay], counts[stay]
            at = np.concatenate([times[s] for s in theirs]) if dated else None
            for place, k in enumerate(np.argsort(-counts, kind="stable")[:n], start=1):
                latest = int(at[seen == ids[k]].max()) if dated else NO_VALUE
                found.append((user, place, int(ids[k]), int(counts[k]), latest))
        columns = list(zip(*found)) or [()] * 5
        value = lambda k: pa.array([None if v == NO_VALUE else v for v in columns[k]], pa.int64())
        return pa.table({"user_id": pa.array(columns[0], pa.int64()), "rank": pa.array(columns[1], pa.int32()), "item": value(2),
                         "friends": pa.array(columns[3], pa.int64()), "latest": value(4).cast(pa.timestamp("us"))})

    return rank


def top_items_of_friends(friends: DataFrame, items: DataFrame, left_out: DataFrame, n: int,
                         group_items: int = GROUP_ITEMS) -> DataFrame:
    """Per user the ``n`` items that most friends have, ties by lower item.

    ``friends`` has (user_id, friend_id), ``items`` (friend_id, item, at) and
    ``left_out`` (user_id, item) the items that a user is not to get. Where times
    don't matter, ``at`` is 1970-01-01 throughout, which takes no room. Returns
    (user_id, rank, item, friends, latest): how many friends have the item, and the
    latest ``at`` among them, of no meaning without times. Repeated rows count each.
    """
    sizes = items.groupBy("friend_id").agg(F.count(F.lit(1)).alias("size"))
    reach = friends.groupBy("friend_id").agg(F.count(F.lit(1)).alias("followers")).join(sizes, "friend_id")
    groups = 1 + (reach.agg(F.sum(F.col("followers") * F.col("size"))).first()[0] or 0) // group_items
    group = F.pmod(F.xxhash64("user_id"), F.lit(groups)).alias("group")
    lists = (items.groupBy("friend_id").agg(F.sort_array(F.collect_list(F.struct("item", "at"))).alias("entries"))
             .mapInArrow(_pack_lists, "friend_id long, size long, items binary, times binary"))
    needed = friends.groupBy("friend_id").agg(F.collect_set(group).alias("groups"))
    sent = needed.join(lists, "friend_id").withColumn("group", F.explode("groups")).drop("groups")
    users = (friends.groupBy("user_id").agg(F.collect_list("friend_id").alias("friends"))
             .join(left_out.groupBy("user_id").agg(F.collect_set("item").alias("left_out")), "user_id", "left")
             .withColumn("group", group))
    return (users.groupBy("group").cogroup(sent.groupBy("group"))
            .applyInArrow(_top_items(n), "user_id long, rank int, item long, friends long, latest timestamp_ntz"))
