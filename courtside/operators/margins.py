"""Team ratings from score margins alone, by least squares over each season's games.

The ratings solve one sparse linear system per season. All seasons are solved together by
conjugate gradients. A season's teams are dealt into blocks, and its pairings into cells, one for
every two blocks, which stay on their machines. A step sends each cell its opponents' numbers and
gets back one sum per team, so it moves teams and not games; only four sums per block reach
the driver.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.session import materialize

#: A season is solved when its residual, in points, is no longer than this.
RESIDUAL = 1e-9
#: Teams of a season that make up one block, about.
BLOCK = 50_000


def pairings(games: DataFrame) -> DataFrame:
    """season, team_id, opp_id, games `n` and summed `margin`, both ways round; repeated rows count once."""
    played = games.where("w_team_id <> l_team_id").select(
        "season", "day_num", "w_team_id", "l_team_id", (F.col("w_score") - F.col("l_score")).alias("by")).distinct()
    side = lambda team, opponent, margin: F.struct(F.col(team).alias("team_id"), F.col(opponent).alias("opp_id"), margin.alias("margin"))
    views = played.select("season", F.inline(F.array(side("w_team_id", "l_team_id", F.col("by")), side("l_team_id", "w_team_id", -F.col("by")))))
    return views.groupBy("season", "team_id", "opp_id").agg(F.count(F.lit(1)).alias("n"), F.sum("margin").alias("margin"))


@dataclass(frozen=True)
class Cell:
    """Pairings of one block's teams with another's, sorted by team: `opponents[place]` were met `n` times."""

    teams: np.ndarray
    starts: np.ndarray
    opponents: np.ndarray
    place: np.ndarray
    n: np.ndarray

    def gather(self, ids: np.ndarray, values: np.ndarray, pools: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The teams, each one's sum of its opponents' `values`, game by game, and the smallest of their `pools`."""
        at = np.searchsorted(ids, self.opponents)[self.place]
        return self.teams, np.add.reduceat(self.n * values[at], self.starts), np.minimum.reduceat(pools[at], self.starts)


@dataclass(frozen=True)
class Block:
    """Teams of one season, sorted by id, with the state of their solution; `found` comes from their opponents."""

    team_id: np.ndarray
    n_games: np.ndarray
    total: np.ndarray
    pool_id: np.ndarray
    rating: np.ndarray
    rest: np.ndarray
    way: np.ndarray
    found: np.ndarray
    moved: bool = True

    def receive(self, parts: list) -> Block:
        """The block with what its cells gathered, added in the order of the opponents' blocks."""
        found, pool = np.zeros(len(self.team_id)), self.pool_id.copy()
        for _, (teams, sums, pools) in sorted(parts, key=lambda part: part[0]):
            at = np.searchsorted(self.team_id, teams)
            found[at] += sums
            pool[at] = np.minimum(pool[at], pools)
        return replace(self, found=found, pool_id=pool, moved=bool((pool < self.pool_id).any()))

    def change(self) -> np.ndarray:
        return self.n_games * self.way - self.found

    def sums(self) -> np.ndarray:
        change = self.change()
        return np.array([self.rest @ self.rest, self.way @ change, self.rest @ change, change @ change])

    def step(self, length: float, turn: float) -> Block:
        rest = self.rest - length * self.change()
        return replace(self, rating=self.rating + length * self.way, rest=rest, way=rest + turn * self.way)


def _cell(pairs: pa.Table) -> pa.Table:
    team, opponent, n = (pairs[c].to_numpy() for c in ("team_id", "opp_id", "n"))
    order = np.lexsort((opponent, team))
    teams, starts = np.unique(team[order], return_index=True)
    opponents, place = np.unique(opponent[order], return_inverse=True)
    cell = Cell(teams, starts, opponents, place.astype(np.int32), n[order].astype(float))
    return pa.table([pairs[c][:1] for c in ("season", "block", "opp_block")] + [pa.array([pickle.dumps(cell)])],
                    names=["season", "block", "opp_block", "packed"])


def _block(teams: pa.Table) -> pa.Table:
    teams = teams.sort_by("team_id")
    ids, n_games, total = (teams[c].to_numpy() for c in ("team_id", "n_games", "total"))
    zero = np.zeros(len(ids))
    block = Block(ids, n_games, total, ids, zero, total, total, zero)
    return pa.table([teams["season"][:1], teams["block"][:1], pa.array([pickle.dumps(block)])], names=["season", "block", "packed"])


def _unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per team of solved blocks."""
    for batch in batches:
        for season, packed in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            b = pickle.loads(packed)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(b.team_id), season), batch.schema.field("season").type), pa.array(b.team_id), pa.array(b.pool_id),
                 pa.array(b.n_games), pa.array(b.total / b.n_games), pa.array(b.found / b.n_games), pa.array(b.rating)],
                names=["season", "team_id", "pool_id", "n_games", "avg_margin", "opp_rating", "rating"])


def _ask_opponents(state: RDD, grid: RDD, blocks: int, value: str) -> RDD:
    """The blocks of `state` with the sums of their opponents' `value` in `found`, and pools joined over one more game."""
    tasks = grid.getNumPartitions()
    sent = state.flatMap(lambda item: [
        ((item[0][0], block, item[0][1]), (item[1].team_id, getattr(item[1], value), item[1].pool_id)) for block in range(blocks)])
    gathered = grid.join(sent.partitionBy(tasks), tasks).map(
        lambda item: (item[0][:2], (item[0][2], item[1][0].gather(*item[1][1])))).partitionBy(tasks)
    return state.cogroup(gathered, tasks).mapValues(lambda both: next(iter(both[0])).receive(list(both[1]))).persist(StorageLevel.MEMORY_AND_DISK)


def margin_ratings(games: DataFrame, block: int = BLOCK) -> DataFrame:
    """season, team_id, pool_id, n_games, avg_margin, opp_rating and rating of every team with a game.

    A rating is the mean score margin plus the mean rating of the opponents met. Ratings sum to 0
    in each pool of teams linked by games, and compare teams of one pool only. `pool_id` is the smallest
    id among all teams linked by a chain of games.
    """
    pairs = materialize(pairings(games), "pairings")
    teams = materialize(pairs.groupBy("season", "team_id").agg(
        F.sum("n").alias("n_games"), F.sum("margin").cast("double").alias("total")), "rated-teams")
    count, most = teams.groupBy("season").count().agg(F.coalesce(F.sum("count"), F.lit(1)), F.coalesce(F.max("count"), F.lit(1))).first()
    tasks, blocks = -(-count // block), -(-most // block)
    place = lambda team: F.pmod(F.xxhash64(team), F.lit(blocks)).cast("int")
    cells = pairs.select("season", place("team_id").alias("block"), place("opp_id").alias("opp_block"), "team_id", "opp_id", "n")
    grid = cells.groupBy("season", "block", "opp_block").applyInArrow(
        _cell, cells.select("season", "block", "opp_block").schema.add("packed", "binary")).rdd.map(
        lambda row: (tuple(row[:3]), pickle.loads(row[3]))).partitionBy(tasks).persist(StorageLevel.MEMORY_AND_DISK)
    dealt = teams.withColumn("block", place("team_id"))
    state = dealt.groupBy("season", "block").applyInArrow(_block, dealt.select("season", "block").schema.add("packed", "binary")).rdd.map(
        lambda row: (tuple(row[:2]), pickle.loads(row[2]))).partitionBy(tasks).persist(StorageLevel.MEMORY_AND_DISK)

    last, going = state, True
    while going:
        asked = _ask_opponents(state, grid, blocks, "way")
        sums, going = {}, False
        for (season, _), (part, moved) in sorted(asked.mapValues(lambda b: (b.sums(), b.moved)).collect(), key=lambda item: item[0]):
            sums[season] = sums.get(season, 0.0) + part
            going |= moved
        steps = {}
        for season, (rest, slope, mixed, change) in sums.items():
            if rest > RESIDUAL**2 and slope > 0:
                length = float(rest / slope)
                steps[season] = length, float(max(rest - 2 * length * mixed + length**2 * change, 0.0) / rest)
        going |= bool(steps)
        last.unpersist()
        last = asked
        state = asked.map(lambda item, steps=steps: (item[0], item[1].step(*steps.get(item[0][0], (0.0, 0.0)))), preservesPartitioning=True)
    solved = _ask_opponents(state, grid, blocks, "rating")
    packed = games.sparkSession.createDataFrame(
        solved.map(lambda item: (item[0][0], bytearray(pickle.dumps(item[1])))), pairs.select("season").schema.add("packed", "binary"))
    ratings = materialize(packed.mapInArrow(
        _unpacked, pairs.select("season", "team_id", F.col("team_id").alias("pool_id")).schema.add("n_games", "long")
        .add("avg_margin", "double").add("opp_rating", "double").add("rating", "double")), "ratings")
    for stored in (grid, last, solved):
        stored.unpersist()
    return ratings
