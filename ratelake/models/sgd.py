"""Bias SGD and biased matrix factorisation (SVD) by stochastic gradient descent in rotating blocks.

Model: ``r ~ mu + b_u + b_i (+ p_u . q_i)``.  Per rating, with the error
``e = r - estimate`` and the old vectors on the right-hand side:

    b_u += lr * (e - reg * b_u)          p_u += lr * (e * q_i - reg * p_u)
    b_i += lr * (e - reg * b_i)          q_i += lr * (e * p_u - reg * q_i)

Users and items are hashed into ``B`` blocks each (Gemulla et al., KDD 2011).
Task ``t`` keeps the parameters of user block ``t`` for the whole fit, and reads the
ratings of one step at a time.  Item blocks rotate: in step ``s`` of an epoch, task ``t`` holds item block
``(t + s) mod B``, so no two tasks ever hold the same user or item, and the result
is that of a plain loop over the ratings in that order.  The tasks run as one
barrier stage, so all at once, and hand item blocks on to their neighbours through
the shared checkpoint folder; a lost task restarts the stage.

A user with more than ``max_user_rows`` ratings would fill one task.  Such users
have one copy of their parameters too, but it travels: in step ``s`` it visits the
task that holds item block ``B - 1 - s``, which also stores those ratings.

Several settings (epochs and rate) can be trained at once: parameters have an axis
for them, and the ratings are read and laid out once for all.
"""

from __future__ import annotations

import math
import re
import time
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import BarrierTaskContext, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratelake.functions.expressions import portable_hash
from ratelake.models.model import RatingModel
from ratelake.session import checkpoint_root, written

PARAMETERS = "side string, id long, trial int, bias double, factors array<double>"


def initial_factors(seed: int, side: str | Column, id_col, n_factors: int, std: float = 0.1):
    """N(0, std^2) factors drawn from (seed, side, id, k) by Box-Muller, partition-independent."""
    if n_factors == 0:
        return F.array().cast("array<double>")
    two31 = float(2**31)

    def uniform(k, j):
        h = F.pmod(F.xxhash64(F.lit(seed), F.lit(side), id_col, k * 2 + j), F.lit(2**31))
        return (h.cast("double") + 1.0) / (two31 + 1.0)

    return F.transform(
        F.sequence(F.lit(0), F.lit(n_factors - 1)),
        lambda k: F.sqrt(-2.0 * F.log(uniform(k, 0))) * F.cos(2 * math.pi * uniform(k, 1)) * std,
    )


class Exchange:
    """Named sets of arrays in a shared folder.  A set appears there whole or not at all."""

    def __init__(self, path: str):
        self.files, self.path = pyarrow.fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path))
        self.files.create_dir(self.path, recursive=True)

    def save(self, name: str, **arrays: np.ndarray) -> None:
        with self.files.open_output_stream(f"{self.path}/{name}.part") as out:
            np.savez(out, **arrays)
        self.files.move(f"{self.path}/{name}.part", f"{self.path}/{name}.npz")

    def load(self, name: str, *only: str) -> dict[str, np.ndarray]:
        """The arrays of a set, or ``only`` some."""
        with self.files.open_input_file(f"{self.path}/{name}.npz") as file, np.load(file) as found:
            return {key: found[key] for key in only or found.files}

    def wait(self, name: str) -> dict[str, np.ndarray]:
        """Load a set that another task saves, once it is there."""
        pause = 0.002
        while self.files.get_file_info(f"{self.path}/{name}.npz").type == pyarrow.fs.FileType.NotFound:
            time.sleep(pause)
            pause = min(2 * pause, 0.5)
        return self.load(name)

    def remove(self, name: str) -> None:
        self.files.delete_file(f"{self.path}/{name}.npz")

    def take(self, name: str) -> dict[str, np.ndarray]:
        """Wait for a set that another task saves, and remove it."""
        found = self.wait(name)
        self.remove(name)
        return found


#: Ratings of one user or item in a cell above which they are updated in runs, out of their order in the cell.
MANY_RATINGS = 64
#: The most ratings in a run.
RUN = 32
#: Vectors that are updated in one piece of a level, so that they stay in the processor's cache.
PIECE = 2048
#: Repeats of a pair in a cell from which on they form runs of their own.
MANY_REPEATS = 4
LEVEL, USER_RUN, ITEM_RUN, PAIR_RUN = range(4)


@dataclass
class Cell:
    """The ratings of one step of a task, as places of users and items.

    With factors they are laid out in pieces.  The ratings of a level touch
    different users and items, so they are updated together.  Those of a run share
    their user (or item) and touch different items (or users); ``update_run`` solves them
    together.  Those that repeat one pair many times are for ``update_pair``.  The result is that of a plain loop over the ratings as laid out.
    """

    user: np.ndarray
    item: np.ndarray
    rating: np.ndarray
    bounds: np.ndarray
    kinds: np.ndarray


def _cuts(groups: np.ndarray, largest: int) -> np.ndarray:
    """Where pieces begin if each has rows of one group, at most ``largest``.  ``groups`` is sorted."""
    begins = np.flatnonzero(np.diff(groups, prepend=groups[0] - 1))
    since = np.arange(len(groups)) - np.repeat(begins, np.diff(begins, append=len(groups)))
    return np.flatnonzero(since % largest == 0)


def _repeats(user: np.ndarray, item: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row, how often its pair came before, and how often it is there at all."""
    order = np.lexsort((item, user))
    begins = np.flatnonzero((np.diff(user[order], prepend=-1) != 0) | (np.diff(item[order], prepend=-1) != 0))
    sizes = np.diff(begins, append=len(order))
    before, times = np.empty((2, len(order)), np.int64)
    before[order], times[order] = np.arange(len(order)) - np.repeat(begins, sizes), np.repeat(sizes, sizes)
    return before, times


def layout(user: np.ndarray, item: np.ndarray, rating: np.ndarray, in_pieces: bool) -> Cell:
    if not in_pieces or not len(user):
        return Cell(user, item, rating, np.zeros(1, np.int64), np.zeros(0, np.int8))
    of_user, of_item = np.bincount(user)[user], np.bincount(item)[item]
    alone = np.maximum(of_user, of_item) <= MANY_RATINGS
    rest = np.flatnonzero(alone)
    last_user, last_item = [0] * (int(user.max()) + 1), [0] * (int(item.max()) + 1)
    level = np.empty(len(rest), np.int64)
    for n, (u, i) in enumerate(zip(user[rest].tolist(), item[rest].tolist())):
        level[n] = last_user[u] = last_item[i] = max(last_user[u], last_item[i]) + 1
    by_level = np.argsort(level, kind="stable")
    orders, starts, kinds = [rest[by_level]], [_cuts(level[by_level], PIECE) if len(rest) else rest], [LEVEL]
    before, times = _repeats(user, item)
    repeated = ~alone & (times >= MANY_REPEATS)
    by_user, by_item = ~alone & ~repeated & (of_user >= of_item), ~alone & ~repeated & (of_user < of_item)
    for kind, chosen, key, then in ((USER_RUN, by_user, user, before), (ITEM_RUN, by_item, item, before), (PAIR_RUN, repeated, user, item)):
        rows = np.flatnonzero(chosen)
        if len(rows):
            order = np.lexsort((then[rows], key[rows]))
            group = np.cumsum((np.diff(key[rows][order], prepend=-1) != 0) | (np.diff(then[rows][order], prepend=-1) != 0))
            orders.append(rows[order])
            starts.append(_cuts(group, RUN))
            kinds.append(kind)
    # Runs follow each other as their first ratings came, which mixes users and items.
    pieces = [(part[0] if kind else -1, kind, part) for order, cut, kind in zip(orders, starts, kinds) for part in np.split(order, cut[1:]) if len(part)]
    pieces.sort(key=lambda piece: piece[0])
    order = np.concatenate([part for _, _, part in pieces])
    return Cell(user[order], item[order], rating[order], np.cumsum([0, *(len(part) for _, _, part in pieces)]), np.array([kind for _, kind, _ in pieces], np.int8))


def update_biases(cell: Cell, mu: float, rates: np.ndarray, reg: float, users: np.ndarray, items: np.ndarray, at_once: int = 100_000) -> None:
    """One pass over a cell without factors, for each setting.  ``users`` and ``items`` hold a bias and a one, or the reverse."""
    for trial, rate in enumerate(rates.tolist()):
        b_u, b_i = users[:, trial, 0].tolist(), items[:, trial, 1].tolist()
        keep = 1 - rate * reg
        for start in range(0, len(cell.user), at_once):
            part = slice(start, start + at_once)
            for u, i, r in zip(cell.user[part].tolist(), cell.item[part].tolist(), (cell.rating[part] - mu).tolist()):
                x, y = b_u[u], b_i[i]
                step = rate * (r - x - y)
                b_u[u] = keep * x + step
                b_i[i] = keep * y + step
        users[:, trial, 0], items[:, trial, 1] = b_u, b_i


def fading(rates: np.ndarray, reg: float) -> tuple[np.ndarray, np.ndarray]:
    """For each setting, what regularisation leaves of a vector after so many ratings, and of each step in a run at each later rating."""
    left = (1 - rates * reg)[:, None] ** np.arange(RUN)
    gap = np.arange(RUN)[:, None] - np.arange(RUN) - 1
    return left, np.where(gap >= 0, rates[:, None, None] * left[:, np.maximum(gap, 0)], 0.0)


def update_run(one: np.ndarray, others: np.ndarray, rating: np.ndarray, rates: np.ndarray, reg: float, fixed: int,
               left: np.ndarray, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The vectors after ratings, one after the other, that share ``one`` and touch different ``others``.

    ``one`` has a row per setting, ``others`` one per setting and rating; ``one`` stays 1
    at ``fixed``, the others at ``1 - fixed``.  Each error depends on the errors before it
    through the shared vector only, and linearly, so a triangular system gives them all.
    ``left`` and ``steps`` come from ``fading``.
    """
    n = others.shape[1]
    steps, rate = steps[:, :n, :n], rates[:, None, None]
    moving = others.copy()
    moving[:, :, fixed] = 0
    system = moving @ moving.transpose(0, 2, 1)
    system *= steps
    system.reshape(len(rates), -1)[:, ::n + 1] = 1
    # The shared vector without its one, which does not fade, scores the ratings as it was at first.
    begin = one.copy()
    begin[:, fixed] = 0
    expected = (moving @ begin[:, :, None])[:, :, 0] * left[:, :n] + others[:, :, fixed]
    error = np.linalg.solve(system, (rating - expected)[:, :, None])
    before = (steps * error.transpose(0, 2, 1)) @ moving
    before += left[:, :n, None] * begin[:, None, :]
    last = before[:, -1] + rate[:, 0] * (error[:, -1] * moving[:, -1] - reg * before[:, -1])
    last[:, fixed] = before[:, :, fixed] = 1
    before *= rate * error
    changed = others * (1 - rate * reg)
    changed += before
    changed[:, :, 1 - fixed] = 1
    return last, changed


def update_pair(p: np.ndarray, q: np.ndarray, rating: list[float], rates: np.ndarray, reg: float) -> None:
    """Change a user's and an item's vectors, one per setting, by ratings of this pair one after the other.

    Whatever the ratings, the factors stay sums of the two first ones, so only their shares are followed.
    """
    for trial, rate in enumerate(rates.tolist()):
        x, y = p[trial, 2:].copy(), q[trial, 2:].copy()
        xx, xy, yy = float(x @ x), float(x @ y), float(y @ y)
        b_u, b_i, keep = float(p[trial, 0]), float(q[trial, 1]), 1 - rate * reg
        px, py, qx, qy = 1.0, 0.0, 0.0, 1.0
        for r in rating:
            step = rate * (r - b_u - b_i - px * qx * xx - (px * qy + py * qx) * xy - py * qy * yy)
            b_u, b_i = keep * b_u + step, keep * b_i + step
            px, py, qx, qy = keep * px + step * qx, keep * py + step * qy, keep * qx + step * px, keep * qy + step * py
        p[trial, 0], q[trial, 1] = b_u, b_i
        p[trial, 2:], q[trial, 2:] = px * x + py * y, qx * x + qy * y


def update_factors(cell: Cell, mu: float, rates: np.ndarray, reg: float, users: np.ndarray, items: np.ndarray) -> None:
    """One pass over a cell with factors, piece by piece, for all settings together.

    A user's vector is its bias, a one and its factors; an item's is a one, its
    bias and its factors.  Their product is the score, and the ones stay.
    """
    trials, width = len(rates), users.shape[2]
    user_rate, item_rate = (np.repeat(rates[:, None], width, axis=1) for _ in range(2))
    user_rate[:, 1] = item_rate[:, 0] = 0
    rating, bounds = cell.rating - mu, cell.bounds.tolist()
    left, steps = fading(rates, reg)
    for kind, start, stop in zip(cell.kinds.tolist(), bounds, bounds[1:]):
        single = stop - start == 1
        u, i = (cell.user[start], cell.item[start]) if single else (cell.user[start:stop], cell.item[start:stop])
        if kind == PAIR_RUN:
            at_user, at_item = cell.user[start], cell.item[start]
            update_pair(users[at_user], items[at_item], rating[start:stop].tolist(), rates, reg)
            continue
        if kind != LEVEL and not single:
            sides = (users, items, u[0], i, 1) if kind == USER_RUN else (items, users, i[0], u, 0)
            shared, touched, at, places, fixed = sides
            last, changed = update_run(shared[at, :trials], touched[places, :trials].transpose(1, 0, 2), rating[start:stop], rates, reg, fixed, left, steps)
            shared[at, :trials], touched[places, :trials] = last, changed.transpose(1, 0, 2)
            continue
        r = rating[start] if single else rating[start:stop, None]
        p, q = users[u, :trials], items[i, :trials]
        error = (r - (p * q).sum(axis=-1))[..., None]
        moved = p + user_rate * (error * q - reg * p)
        items[i, :trials] = q + item_rate * (error * p - reg * q)
        users[u, :trials] = moved


def _parameters(start: Exchange, places: list[int], trials: int, n_factors: int, bias_at: int) -> tuple[list[np.ndarray], np.ndarray]:
    """The ids of some blocks and their first vectors of (bias, one, factors), or (one, bias, factors), for each setting."""
    found = [start.load(f"start-{place}") for place in places]
    whole = np.zeros((sum(len(block["ids"]) for block in found), trials, 2 + n_factors))
    whole[:, :, 1 - bias_at] = 1
    at = 0
    for place, block in zip(places, found):
        for part in range(int(block["parts"])):
            factors = start.load(f"start-{place}-{part}")["factors"]
            whole[at:at + len(factors), :, 2:] = factors[:, None]
            at += len(factors)
    return [block["ids"] for block in found], whole


def _rows(side: str, ids: np.ndarray, values: np.ndarray, bias_at: int, at_once: int = 5_000) -> Iterator[pa.RecordBatch]:
    for trial, start in ((t, s) for t in range(values.shape[1]) for s in range(0, len(ids), at_once)):
        some, part = ids[start:start + at_once], values[start:start + at_once, trial]
        ends = pa.array(np.arange(len(some) + 1, dtype=np.int32) * (part.shape[1] - 2))
        yield pa.RecordBatch.from_arrays(
            [pa.array([side] * len(some), pa.string()), pa.array(some, pa.int64()), pa.array(np.full(len(some), trial, np.int32)),
             pa.array(part[:, bias_at].copy()), pa.ListArray.from_arrays(ends, pa.array(part[:, 2:].ravel()))],
            ["side", "id", "trial", "bias", "factors"])


def _save_start(folder: str, n_factors: int):
    """Write the ids of each block, which come in order, and their first factors in parts."""

    def save(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start, place, ids, parts = Exchange(folder), TaskContext.get().partitionId(), [np.zeros(0, np.int64)], 0
        for batch in batches:
            ids.append(batch.column("id").to_numpy())
            if n_factors:
                start.save(f"start-{place}-{parts}", factors=batch.column("factors").flatten().to_numpy().reshape(-1, n_factors))
                parts += 1
        start.save(f"start-{place}", ids=np.concatenate(ids), parts=np.array(parts))
        yield pa.RecordBatch.from_arrays([pa.array([sum(map(len, ids))])], ["n"])

    return save


def _by_step(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        steps = batch.column("step").to_numpy()
        for step in np.unique(steps).tolist():
            first, end = np.searchsorted(steps, [step, step + 1])
            yield step, batch.slice(first, end - first)


def _save_cells(batches: Iterator[pa.RecordBatch], start: Exchange, kept: Exchange, me: int, blocks: int, own: np.ndarray,
                travelling: np.ndarray, in_pieces: bool) -> None:
    """Lay out the ratings of each step and save them, so that a task holds those of one step only.

    The rows come in order of their step.  Places for users and items take half the room of ids.
    """
    empty = (np.zeros(0, np.int32), np.zeros(0, np.int32), np.zeros(0))
    missing = set(range(blocks))
    for step, found in groupby(_by_step(batches), key=lambda piece: piece[0]):
        ids, parts = start.load(f"start-{blocks + (me + step) % blocks}", "ids")["ids"], []
        for _, batch in found:
            hot, user_id, item_id, rating = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("hot", "user_id", "item_id", "rating"))
            user = np.where(hot, len(own) + np.searchsorted(travelling, user_id), np.searchsorted(own, user_id))
            parts.append((user.astype(np.int32), np.searchsorted(ids, item_id).astype(np.int32), rating.astype(np.float64)))
        kept.save(f"cell-{me}-{step}", **vars(layout(*map(np.concatenate, zip(*parts)), in_pieces)))
        missing.remove(step)
    for step in missing:
        kept.save(f"cell-{me}-{step}", **vars(layout(*empty, in_pieces)))


def _trainer(folder: str, blocks: int, mu: float, epochs: list[int], rates: list[float], reg: float, n_factors: int, any_hot: bool):
    """The work of one task: its user block against every item block, epoch by epoch.

    ``epochs`` falls from setting to setting, so those still training come first.
    """

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        me, start = TaskContext.get().partitionId(), Exchange(folder)
        # A restarted stage must not meet the files of its first attempt.
        run = BarrierTaskContext.get().allGather(uuid.uuid4().hex)[0] if blocks > 1 else uuid.uuid4().hex
        passed = Exchange(f"{folder}/{run}")
        own, travelling = (start.load(f"start-{place}", "ids")["ids"] for place in (me, 2 * blocks))
        _save_cells(batches, start, passed, me, blocks, own, travelling, n_factors > 0)
        _, users = _parameters(start, [me, 2 * blocks], len(epochs), n_factors, 0)
        update = update_factors if n_factors else update_biases
        visited = False
        for turn in range(epochs[0] * blocks):
            epoch, step = divmod(turn, blocks)
            block = (me + step) % blocks
            if turn == 0:
                (ids,), items = _parameters(start, [blocks + block], len(epochs), n_factors, 1)
            elif blocks > 1:
                items = None  # makes room for the next block
                items = passed.take(f"items-{block}-{turn - 1}")
                ids, items = items["ids"], items["values"]
            visited = any_hot and block == blocks - 1 - step
            if visited and turn and blocks > 1:
                users[len(own):] = passed.take(f"users-{turn - 1}")["values"]
            active = sum(e > epoch for e in epochs)
            update(Cell(**passed.load(f"cell-{me}-{step}")), mu, np.array(rates[:active]), reg, users, items)
            if blocks > 1 and turn + 1 < epochs[0] * blocks:
                passed.save(f"items-{block}-{turn}", ids=ids, values=items)
                if visited:
                    passed.save(f"users-{turn}", values=users[len(own):])
        for step in range(blocks):
            passed.remove(f"cell-{me}-{step}")
        yield from _rows("u", own, users[:len(own)], 0)
        yield from _rows("i", ids, items, 1)
        if visited:
            yield from _rows("u", travelling, users[len(own):], 0)

    return train


def fit_settings(
    train: DataFrame,
    settings: list[tuple[int, float]],
    reg: float = 0.02,
    n_factors: int = 0,
    min_rating: float | None = None,
    max_rating: float | None = None,
    n_blocks: int | None = None,
    seed: int = 5,
    init_std: float = 0.1,
    max_user_rows: int = 1_000_000,
    block_rows: int = 250_000,
) -> list[RatingModel]:
    """Fit one model per setting ``(epochs, lr)`` in one pass over (user_id, item_id, rating) rows.

    Without ``n_blocks`` there is a block for every ``block_rows`` ratings, up to
    the tasks that can run at once.  More than one block needs a fixed number
    of executors, as barrier stages do.
    """
    spark = train.sparkSession
    folder = f"{checkpoint_root(spark).rstrip('/')}/sgd-{uuid.uuid4().hex[:12]}"
    ratings = train.select("user_id", "item_id", "rating")
    by_user = written(ratings.groupBy("user_id").agg(
        F.count("*").alias("n"), F.sum("rating").alias("total"), F.min("rating").alias("lo"), F.max("rating").alias("hi")), "by-user")
    stats = by_user.agg((F.sum("total") / F.sum("n")).alias("mu"), F.min("lo").alias("lo"), F.max("hi").alias("hi"), F.coalesce(F.sum("n"), F.lit(0)).alias("n")).first()
    if stats["n"] == 0:
        raise ValueError("no training rows")
    mu = float(stats["mu"])
    lo = float(stats["lo"] if min_rating is None else min_rating)
    hi = float(stats["hi"] if max_rating is None else max_rating)
    blocks = int(n_blocks or min(math.ceil(stats["n"] / block_rows), spark.sparkContext.defaultParallelism))

    # No more than n / max_user_rows users can be above the limit, which bounds this table.
    hot = by_user.where(F.col("n") > max_user_rows).select("user_id", F.lit(True).alias("hot"))
    any_hot = not hot.isEmpty()

    def block_of(side: str, key: str):
        return F.pmod(F.xxhash64(F.lit(side), key, F.lit(0)), F.lit(blocks)).cast("int")

    # In step s, task t holds item block (t + s) mod B; a hot user meets item block B - 1 - s there.
    own_step = F.pmod(F.col("ib") - F.col("ub"), F.lit(blocks))
    hot_step = F.lit(blocks - 1) - F.col("ib")
    placed = ratings.join(F.broadcast(hot), "user_id", "left").withColumn("hot", F.coalesce("hot", F.lit(False))).withColumn(
        "ub", block_of("u", "user_id")).withColumn("ib", block_of("i", "item_id"))
    rows = placed.select(
        "user_id", "item_id", "rating", "hot", "ub", "ib", F.when(F.col("hot"), hot_step).otherwise(own_step).alias("step"),
        F.when(F.col("hot"), F.pmod(F.col("ib") - hot_step, F.lit(blocks))).otherwise(F.col("ub")).cast("int").alias("task"),
        portable_hash(seed, "user_id", "item_id").alias("ord"))

    users = by_user.select(F.when(F.col("n") > max_user_rows, 2 * blocks).otherwise(block_of("u", "user_id")).alias("place"), F.lit("u").alias("side"), F.col("user_id").alias("id"))
    items = ratings.select("item_id").distinct().select((F.lit(blocks) + block_of("i", "item_id")).alias("place"), F.lit("i").alias("side"), F.col("item_id").alias("id"))
    # Factors are drawn after the ids have moved.
    users.unionByName(items).repartitionById(2 * blocks + 1, "place").sortWithinPartitions("id").select(
        "id", initial_factors(seed, F.col("side"), F.col("id"), n_factors, init_std).alias("factors")).mapInArrow(
        _save_start(folder, n_factors), "n long").agg(F.sum("n")).collect()

    order = sorted(range(len(settings)), key=lambda t: -int(settings[t][0]))
    work = _trainer(folder, blocks, mu, [int(settings[t][0]) for t in order], [float(settings[t][1]) for t in order], float(reg), int(n_factors), any_hot)
    dealt = rows.repartitionById(blocks, "task").sortWithinPartitions("step", "ord", "user_id", "item_id", "rating")
    dealt.select("step", "hot", "user_id", "item_id", "rating").mapInArrow(work, PARAMETERS, barrier=blocks > 1).write.parquet(f"{folder}/fitted")
    fitted = spark.read.parquet(f"{folder}/fitted")

    def side_table(side: str, key: str, trial: int) -> DataFrame:
        return fitted.where((F.col("side") == side) & (F.col("trial") == trial)).select(F.col("id").alias(key), "bias", "factors")

    place = {t: n for n, t in enumerate(order)}
    return [RatingModel("svd" if n_factors else "sgd", mu, lo, hi, side_table("u", "user_id", place[t]), side_table("i", "item_id", place[t]),
                        int(epochs), float(lr), int(n_factors)) for t, (epochs, lr) in enumerate(settings)]


def fit_sgd(train: DataFrame, epochs: int = 10, lr: float = 0.005, reg: float = 0.02, **options) -> RatingModel:
    """Fit bias SGD (``n_factors=0``) or SVD on (user_id, item_id, rating) rows; for ``options`` see ``fit_settings``."""
    return fit_settings(train, [(epochs, lr)], reg, **options)[0]
