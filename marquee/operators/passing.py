"""Passing numbers between people who share teams, round after round.

Teams are divided into parts by their members and people by their ids, as many as keep each part small. Who sits in which team is
sent once and kept by the executors. A round then moves bare numbers in an order that both ends know: one for each
person and part with teams of theirs, and one back, however many teams these are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import count
from zlib import crc32

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.sources.storage import materialize, shared_dir

SEATS_PER_PART = 1_000_000
# After so many rounds the state is written, so that what an executor loses needn't be worked out from the start.
ROUNDS_UNTIL_WRITTEN = 10


@dataclass
class People:
    """Numbers about the people of one part, in order of ids.

    ``titles`` counts all titles of each and ``shared`` those with others. ``weights`` adds up the weights of their teams.
    ``places`` says which of the people have shared titles in each part of the teams.
    """

    titles: np.ndarray
    shared: np.ndarray
    weights: np.ndarray
    places: dict[int, np.ndarray]


def _read_teams(part: int, rows: Iterable[tuple[list[str], int]], parts: int) -> Iterator[tuple]:
    """(part, (seats, people)) for one part of the teams; ``people`` has ids and numbers for each part of the people."""
    seated, sizes, titles = [], [], []
    for members, count in rows:
        seated += members
        sizes.append(len(members))
        titles.append(count)
    sizes, titles = np.array(sizes, dtype=np.int64), np.array(titles, dtype=np.float64)
    shared = np.where(sizes > 1, titles, 0.0)
    weight = shared / np.maximum(sizes - 1, 1)
    ids = sorted(set(seated))
    at = {person: i for i, person in enumerate(ids)}
    person = np.fromiter((at[i] for i in seated), dtype=np.int64, count=len(seated))
    owner = np.fromiter((crc32(i.encode()) % parts for i in ids), dtype=np.int64, count=len(ids))
    team = np.repeat(np.arange(len(sizes)), sizes)
    counts = np.array([np.bincount(person, each[team], len(ids)) for each in (titles, shared, weight)])
    # Numbers arrive from one part of the people after the other, and only for people with shared titles.
    waiting = np.flatnonzero(counts[1] > 0)
    waiting = waiting[np.argsort(owner[waiting], kind="stable")]
    place = np.zeros(len(ids), dtype=np.int32)
    place[waiting] = np.arange(len(waiting))
    together = sizes[team] > 1
    seats = place[person[together]], team[together].astype(np.int32), weight
    own = {int(a): np.flatnonzero(owner == a) for a in np.unique(owner)}
    yield part, (seats, {a: ([ids[i] for i in which], counts[:, which]) for a, which in own.items()})


def _gather_people(known: Iterable[tuple]) -> tuple[list[str], People]:
    """Ids and numbers of one part of the people, from what the parts of the teams know about them."""
    known = list(known)
    ids = sorted(set().union(*[some for _, (some, _) in known]))
    at = {person: i for i, person in enumerate(ids)}
    sums, places = np.zeros((3, len(ids))), {}
    for part, (some, counts) in known:
        here = np.fromiter((at[i] for i in some), dtype=np.int32, count=len(some))
        sums[:, here] += counts
        if (counts[1] > 0).any():
            places[part] = here[counts[1] > 0]
    return ids, People(*sums, places)


def _hand_out(owner: int, people: People, values: np.ndarray) -> Iterator[tuple]:
    """One number for each person and part of the teams, however many of their teams are in it."""
    for part, here in people.places.items():
        yield part, (owner, values[here].astype(np.float32))


def _add_up(item: tuple) -> Iterator[tuple]:
    """For the people with seats in one part of the teams, the weighted sums of these teams."""
    part, (seats, sent) = item
    sent = sorted(sent, key=lambda one: one[0])
    if sent:
        (place, team, weight), = seats
        values = np.concatenate([some for _, some in sent]).astype(np.float64)
        sums = weight * np.bincount(team, values[place], len(weight))
        back = np.bincount(place, sums[team], len(values)).astype(np.float32)
        for (owner, _), some in zip(sent, np.split(back, np.cumsum([len(some) for _, some in sent])[:-1])):
            yield owner, (part, some)


def _take(people: People, back: Iterable[tuple]) -> np.ndarray:
    """What each person gets from all parts of the teams."""
    total = np.zeros(len(people.titles))
    for part, values in back:
        total[people.places[part]] += values
    return total


class Network:
    """People and their teams in parts, which executors keep until :meth:`release`.

    ``people`` has a :class:`People` for each part of the people, and ``ids`` their ids in the same order.
    """

    def __init__(self, teams: DataFrame):
        """``teams`` has each set of ``members`` once, with the number of its ``titles``."""
        self.spark, self.kept = teams.sparkSession, []
        shared_dir(self.spark)
        seats = teams.agg(F.sum(F.size("members"))).first()[0] or 0
        self.parts = parts = max(1, -(-seats // SEATS_PER_PART))
        rows = teams.select("members", "titles").repartition(parts, "members").rdd
        read = self.keep(rows.mapPartitionsWithIndex(lambda part, some: _read_teams(part, some, parts)))
        self.teams = self.keep(read.mapValues(lambda known: known[0]).partitionBy(parts))
        known = read.flatMap(lambda item: [(owner, (item[0], some)) for owner, some in item[1][1].items()])
        gathered = self.keep(known.groupByKey(parts).mapValues(_gather_people))
        self.ids = gathered.mapValues(lambda both: both[0])
        self.people = self.keep(gathered.mapValues(lambda both: both[1]))

    def keep(self, rdd: RDD) -> RDD:
        self.kept.append(rdd.persist(StorageLevel.MEMORY_AND_DISK))
        return rdd

    def rounds(self, begin: RDD, give: Callable, take: Callable, until: float) -> RDD:
        """What each part of the people has after as many rounds as it takes until nothing changes by more than ``until``.

        ``begin`` is what they have at first. In each round ``give(now, round)`` has one number for each person, which goes to their
        teams with others. Everyone gets the sum over these teams of what all members gave, times titles / (members - 1).
        ``take(people, now, received, round)`` then returns what they have next and the largest change.

        Numbers travel in single precision. Where errors would add up, give how much a value has changed.
        """
        state = self.people.join(begin).mapValues(lambda both: (*both, 0.0))
        for done in count(1):
            before, state = state, self._round(state, give, take, done).persist(StorageLevel.MEMORY_AND_DISK)
            if done % ROUNDS_UNTIL_WRITTEN == 0:
                state.checkpoint()
            most = state.values().map(lambda item: item[2]).fold(0.0, max)
            before.unpersist()
            if most <= until:
                return self.keep(state).mapValues(lambda item: item[1])

    def _round(self, state: RDD, give: Callable, take: Callable, done: int) -> RDD:
        def taken(both: tuple) -> tuple:
            ((people, now, _),), back = both
            return people, *take(people, now, _take(people, back), done)

        sent = state.flatMap(lambda item: _hand_out(item[0], item[1][0], give(item[1][1], done))).partitionBy(self.parts)
        back = self.teams.cogroup(sent).flatMap(_add_up).partitionBy(self.parts)
        return state.cogroup(back).mapValues(taken)

    def table(self, values: RDD, column: str) -> DataFrame:
        """(nconst, ``column``) for all people whose value isn't NaN, written once."""
        rows = self.ids.join(values).values().flatMap(lambda both: ((i, v) for i, v in zip(both[0], both[1].tolist()) if v == v))
        return materialize(self.spark.createDataFrame(rows, f"nconst string, {column} double", verifySchema=False), "write")

    def release(self) -> None:
        for rdd in self.kept:
            rdd.unpersist()
