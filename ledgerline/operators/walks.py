"""Random walks over links between accounts, on links that are packed into arrays once.

Accounts are dealt into blocks, and each has a place in its block. All links from one block to another
form a tile: a few arrays of places. A step of a walk then moves one number for each account that a tile
leads to, and neither names nor links. Since every link runs both ways, the two blocks of a tile find
the same accounts in the same order, each from its own links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.session import checkpoint

# A block has about this many accounts and links at most, and there are at least so many blocks.
BLOCK_ACCOUNTS = 1 << 19
BLOCK_LINKS = 1 << 24
MIN_BLOCKS = 12
# Steps between two looks at how close the shares are. They are one query, which shuffles the tiles once.
STEPS = 8
# In place of another block: the walker's return to the known accounts, and a block's own shares.
HOME = -1
TILE = "block int, peer int, sources binary, starts binary, targets binary"
MAIL = "block int, peer int, numbers binary, reached long, earlier long, change double, least double, most double"


def packed_tiles(links: DataFrame, blocks: int) -> DataFrame:
    """One row for each two linked blocks, from links (``block``, ``node``, ``peer``, ``other``).

    ``sources`` has the place of each link's account, ordered by the other account, whose links begin at
    ``starts``. ``targets`` has the places of all accounts with a link in the tile.
    """

    def tile(name: tuple[int, int], held: list) -> pa.RecordBatch:
        other, place = (np.concatenate(x) for x in zip(*held))
        starts = np.flatnonzero(np.append(True, other[1:] != other[:-1]))
        arrays = [x.astype("i4").tobytes() for x in (place, starts, np.unique(place))]
        columns = [*(pa.array([x], pa.int32()) for x in name), *(pa.array([x], pa.binary()) for x in arrays)]
        return pa.RecordBatch.from_arrays(columns, ["block", "peer", "sources", "starts", "targets"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, held = None, []
        for batch in filter(len, batches):
            block, peer, other, place = (c.to_numpy() for c in batch.columns)
            cuts = np.flatnonzero((block[1:] != block[:-1]) | (peer[1:] != peer[:-1])) + 1
            for start, end in zip([0, *cuts], [*cuts, len(block)]):
                name = int(block[start]), int(peer[start])
                if held and name != last:
                    yield tile(last, held)
                    held = []
                last = name
                held.append((other[start:end], place[start:end]))
        if held:
            yield tile(last, held)

    place = F.dense_rank().over(Window.partitionBy("block").orderBy("node")) - 1
    placed = links.repartition(blocks, "block").select("block", "peer", "other", place.alias("place"))
    return checkpoint(placed.sortWithinPartitions("block", "peer", "other").mapInArrow(pack, TILE))


def walked(tiles: DataFrame, mail: DataFrame, restart: float, known: int, weight: float | None, send: bool) -> DataFrame:
    """One step for all blocks: take in what the others sent, and send what follows from it.

    Without a ``weight`` the shares stay as they are and are only sent.
    """

    def step(links: pa.Table, mail: pa.Table) -> pa.Table:
        order = ["block", "peer", "numbers", "reached", "earlier", "change", "least", "most"]
        ways = {r["peer"]: [np.frombuffer(r[c], "i4") for c in ("sources", "starts", "targets")] for r in links.to_pylist()}
        home = ways.pop(HOME, [np.zeros(0, "i4")])[0]
        count = 1 + max(int(way[2][-1]) for way in ways.values())
        got = {peer: np.frombuffer(x.as_py(), "f8") for peer, x in zip(mail.column("peer").to_pylist(), mail.column("numbers"))}
        value, before = got.pop(HOME, np.zeros(2 * count)).reshape(-1, count)[:2]
        kept, facts = [value, before], [None] * 5
        if weight is not None:
            degree, flow = np.zeros(count), np.zeros(count)
            for peer in sorted(ways):
                degree += np.bincount(ways[peer][0], minlength=count)
                flow[ways[peer][2]] += got[peer]
            share = (1 - restart) * flow / degree
            share[home] += restart / known / degree[home]
            reached = share[share != 0]
            facts = [len(reached), np.count_nonzero(value), np.abs(share - value).max(), reached.min(initial=np.inf), reached.max(initial=0.0)]
            kept = [before + weight * (share - before), value, share]
        block = links.column("block")[0].as_py()
        rows = [[block, HOME, np.concatenate(kept if not send else kept[:2]).tobytes(), *facts]]
        if send:
            rows += [[peer, block, np.add.reduceat(kept[0][way[0]], way[1]).tobytes(), *[None] * 5] for peer, way in sorted(ways.items())]
        kinds = [pa.int32(), pa.int32(), pa.binary(), pa.int64(), pa.int64(), *[pa.float64()] * 3]
        return pa.table([pa.array(x, kind) for x, kind in zip(zip(*rows), kinds)], names=order)

    return tiles.groupBy("block").cogroup(mail.groupBy("block")).applyInArrow(step, MAIL)


def shares_per_link(tiles: DataFrame, restart: float, known: int, tolerance: float) -> DataFrame:
    """The share of its steps that a walker spends at each account, for each of the account's links:
    ``block``, ``place`` and ``share``.

    The shares are solved by Chebyshev iteration. A step is an average over an account's links, so the
    largest change, divided by ``restart``, bounds the error of all accounts. It ends when that is below
    ``tolerance`` of the smallest share, or when doubles can't get closer.
    """
    follow, weight = 1 - restart, 1.0
    state = tiles.sparkSession.createDataFrame([], MAIL)
    while True:
        state = walked(tiles, state, restart, known, None, True)
        for step in range(STEPS):
            state = walked(tiles, state, restart, known, weight, step < STEPS - 1)
            weight = 1 / (1 - follow**2 / 2) if weight == 1.0 else 1 / (1 - follow**2 * weight / 4)
        state = checkpoint(state)
        now = state.agg(*[f(c).alias(c) for f, c in ((F.sum, "reached"), (F.sum, "earlier"), (F.max, "change"), (F.min, "least"), (F.max, "most"))]).first()
        close = now["change"] * follow / restart <= tolerance * now["least"] or now["change"] <= 1e-15 * now["most"]
        if close and now["reached"] == now["earlier"]:
            break

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, numbers in zip(batch.column(0).to_pylist(), batch.column(1)):
                share = np.frombuffer(numbers.as_py(), "f8").reshape(3, -1)[2]
                columns = [np.full(len(share), block, "i4"), np.arange(len(share), dtype="i4"), share]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["block", "place", "share"])

    return state.select("block", "numbers").mapInArrow(unpack, "block int, place int, share double")
