"""Aggregates that a user writes in Python, with partial results merged across tasks."""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from typing import Any, Protocol

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class Aggregate(Protocol):
    """What a user's aggregate does. A state is any object that can be pickled."""

    def add(self, state: Any, rows: pd.DataFrame) -> Any:
        """The state with some rows of a key added; ``state`` is None at first."""

    def merge(self, a: Any, b: Any) -> Any:
        """One state from two of the same key, whatever their order."""

    def finish(self, state: Any) -> tuple:
        """The values of the result columns."""


#: A task passes its partial results on when it holds this many keys.
HELD_KEYS = 10_000


def aggregate_rows(rows: DataFrame, keys: list[str], aggregate: Aggregate, schema: str) -> DataFrame:
    """Apply ``aggregate`` to the rows of every key: ``keys`` and the columns of ``schema`` (Spark DDL).

    Each task adds up its own rows first, so only one state per task and key is shuffled, also for a key that holds most
    rows. States are merged in a first round in groups by task, then to one. Null keys are equal.
    """
    key = F.to_json(F.struct(*keys))
    values = rows.select(key.alias("_key"), *(c for c in rows.columns if c not in keys))

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        states: dict[str, Any] = {}

        def packed() -> pd.DataFrame:
            return pd.DataFrame({"_key": list(states), "_state": [pickle.dumps(s) for s in states.values()]})

        for batch in batches:
            for k, part in batch.groupby("_key", sort=False):
                states[k] = aggregate.add(states.get(k), part.drop(columns="_key"))
            if len(states) > HELD_KEYS:
                yield packed()
                states.clear()
        yield packed()

    def merged(group: pd.DataFrame) -> Any:
        state, *others = (pickle.loads(s) for s in group["_state"])
        for other in others:
            state = aggregate.merge(state, other)
        return state

    def merge(group: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"_key": group["_key"].iloc[:1], "_state": [pickle.dumps(merged(group))]})

    names = [part.split()[0] for part in schema.split(",")]

    def finish(group: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame([[group["_key"].iloc[0], *aggregate.finish(merged(group))]], columns=["_key", *names])

    states = values.mapInPandas(partial, "_key string, _state binary").withColumn("_part", F.floor(F.sqrt(F.spark_partition_id())))
    states = states.groupBy("_key", "_part").applyInPandas(merge, "_key string, _state binary")
    out = states.groupBy("_key").applyInPandas(finish, f"_key string, {schema}")
    return out.withColumn("_key", F.from_json("_key", rows.select(*keys).schema)).select(*(F.col(f"_key.{k}").alias(k) for k in keys), *names)
