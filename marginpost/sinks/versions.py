"""Merge-on-read tables for frequent small upserts, with write cost proportional to the change."""

from __future__ import annotations

import json
from contextlib import suppress
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginpost.folders import Folder
from marginpost.sinks.tables import Table

_IS_LIVE = "is_live"
_UNCOMPACTED_LAYERS = 6
_MAX_LISTED_KEYS = 200


@dataclass(frozen=True)
class VersionedTable:
    """A log-structured Parquet table where each key is read from the newest layer containing it.

    Each upsert appends a layer. Once the layer count exceeds a threshold, the newest layers are
    compacted; an older layer is included only when the newer ones total at least half its size.
    Layer count and write amplification therefore grow logarithmically with the number of upserts.
    Layers are sorted by key, so lookups can skip most rows. A change is committed only when a
    state file lists its layer, so a job can safely fail at any point. Supports one writer at a
    time.

    Attributes:
        folder: The table location.
        key: Non-null key columns. A key may have multiple rows, which are replaced together.
    """

    folder: Folder
    key: tuple[str, ...]

    def exists(self) -> bool:
        """Return whether at least one write to the table has completed."""
        return bool(self._layers())

    def read(self) -> DataFrame:
        """Read the current snapshot."""
        return _drop_tombstones(self._merged(self._layers()))

    def read_for(self, keys_df: DataFrame) -> DataFrame:
        """Read current rows matching ``keys_df``, which may have a subset of the key columns."""
        candidates_df = self._merged(self._layers(), _key_pushdown_filter(keys_df))
        return _drop_tombstones(candidates_df).join(
            keys_df, keys_df.columns, "left_semi"
        )

    def upsert(self, df: DataFrame, keys_df: DataFrame | None = None) -> None:
        """Replace all rows for the keys in ``df`` and delete any other keys in ``keys_df``."""
        layers = self._layers()
        changes_df = df.withColumn(_IS_LIVE, F.lit(True))
        if layers and keys_df is not None:
            tombstones_df = keys_df.distinct().withColumn(_IS_LIVE, F.lit(False))
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        self._add_layer(changes_df, on_top_of=layers)
        if len(layers) >= _UNCOMPACTED_LAYERS:
            self._compact()

    def _compact(self) -> None:
        layers = self._layers()
        sizes = [self._layer(layer_id).folder.size_in_bytes() for layer_id in layers]
        start = len(layers) - 1
        while start and sizes[start - 1] <= 2 * sum(sizes[start:]):
            start -= 1
        if len(layers[start:]) > 1:
            merged_df = self._merged(layers[start:])
            self._add_layer(
                merged_df if start else merged_df.filter(_IS_LIVE),
                on_top_of=layers[:start],
            )

    def _merged(self, layers: list[int], condition: Column | str = "true") -> DataFrame:
        """Return each key's rows, including tombstones, from the newest layer containing it."""
        if not layers:
            raise FileNotFoundError(f"No finished table at {self.folder.path}")
        base_df, *delta_dfs = (
            self._layer(layer_id).read().filter(condition) for layer_id in layers
        )
        if not delta_dfs:
            return base_df
        versioned_dfs = (
            df.withColumn("_version", F.lit(i)) for i, df in enumerate(delta_dfs)
        )
        changes_df = reduce(DataFrame.unionByName, versioned_dfs)
        latest_df = changes_df.groupBy(*self.key).agg(
            F.max("_version").alias("_version")
        )
        current_df = changes_df.join(
            latest_df, [*self.key, "_version"], "left_semi"
        ).drop("_version")
        unchanged_df = base_df.join(
            changes_df.select(*self.key), list(self.key), "left_anti"
        )
        return unchanged_df.unionByName(current_df).select(*base_df.columns)

    def _add_layer(self, df: DataFrame, on_top_of: list[int]) -> None:
        revision, active_layers = self._state()
        free_layer_id = min(set(range(len(active_layers) + 1)) - set(active_layers))
        self._layer(free_layer_id).replace(df.orderBy(*self.key))
        # Alternate between two state files so the previous state survives a partial write.
        state = json.dumps([revision + 1, [*on_top_of, free_layer_id]])
        self.folder.write_note(f"_layers_{revision % 2}.json", state)

    def _layer(self, layer_id: int) -> Table:
        return Table(self.folder / f"layer_{layer_id}")

    def _layers(self) -> list[int]:
        return self._state()[1]

    def _state(self) -> list:
        """Return the latest revision number and the active layer IDs, oldest first."""
        states = [[0, []]]
        for slot in range(2):
            with suppress(json.JSONDecodeError):
                states.append(json.loads(self.folder.read_note(f"_layers_{slot}.json")))
        return max(states)


def _drop_tombstones(df: DataFrame) -> DataFrame:
    return df.filter(_IS_LIVE).drop(_IS_LIVE)


def _key_pushdown_filter(keys_df: DataFrame) -> Column:
    """Build a Parquet pushdown filter: IN lists for a small key set, otherwise min/max ranges."""
    key_rows = keys_df.distinct().take(_MAX_LISTED_KEYS + 1)
    if len(key_rows) <= _MAX_LISTED_KEYS:
        return reduce(
            and_,
            (
                F.col(name).isin({row[name] for row in key_rows})
                for name in keys_df.columns
            ),
        )
    ranges = keys_df.agg(
        *(F.array(F.min(name), F.max(name)) for name in keys_df.columns)
    ).first()
    return reduce(
        and_,
        (F.col(name).between(*bounds) for name, bounds in zip(keys_df.columns, ranges)),
    )
