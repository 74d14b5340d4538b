"""A table index stored as a checkpoint plus a change log, so that a commit writes only the entries it changes.

Each version writes its added entries and tombstones (flagged copies) for removed ones. It also records its *chain*:
the versions, back to the last checkpoint, needed to reconstruct the index. Once a chain reaches its maximum length,
the next commit writes a new checkpoint.

Legacy tables have no chain and store a full snapshot of the index in every version. They remain readable, and
writing a checkpoint starts a chain.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsegrid.sources.dataset import Dataset
from pulsegrid.sources.tables import scan

MAX_CHAIN_LENGTH = 16

_TABLE = "index"


class IndexLog:
    """A checkpointed change log of index entries.

    ``key_columns`` must uniquely identify an entry across the full history of the index. ``defaults`` supplies
    values for columns missing from legacy entries written before the first chain.
    """

    def __init__(
        self,
        dataset: Dataset,
        key_columns: Sequence[str],
        longest_chain: int = MAX_CHAIN_LENGTH,
        defaults: Mapping[str, Column] | None = None,
    ):
        self._dataset = dataset
        self._identity = list(key_columns)
        self._longest_chain = longest_chain
        self._defaults = defaults or {}

    def has_chain(self) -> bool:
        """Return whether the latest version has a chain, which incremental changes require."""
        return self._dataset.folder.exists(_chain_file(self._dataset.latest()))

    def read(self) -> DataFrame:
        """Read the active entries. Only versions with tombstones are scanned twice, so appends need no join."""
        if not self.has_chain():
            return self._with_defaults(self._dataset.read(_TABLE))
        chain = self._chain()
        entries_df = self._scan(chain["versions"]).where("NOT removed").drop("removed")
        if not chain["removing"]:
            return entries_df
        tombstones_df = (
            self._scan(chain["removing"]).where("removed").select(*self._identity)
        )
        return entries_df.join(tombstones_df, self._identity, "left_anti").select(
            *entries_df.columns
        )

    def read_all_ever(self) -> DataFrame:
        """Read the entries of all committed versions. The result may contain duplicates."""
        return self._with_defaults(self._dataset.read_history(_TABLE).drop("removed"))

    def checkpoint(self, version: int, entries_df: DataFrame) -> None:
        """Write the entries as a full snapshot of the index, starting a new chain."""
        self._write(
            version,
            entries_df.withColumn("removed", F.lit(False)),
            {"versions": [version], "removing": []},
        )

    def change(
        self, version: int, added_df: DataFrame, removed_df: DataFrame | None = None
    ) -> None:
        chain = self._chain()
        if len(chain["versions"]) >= self._longest_chain:
            retained_df = (
                self.read()
                if removed_df is None
                else self.read().join(removed_df, self._identity, "left_anti")
            )
            self.checkpoint(
                version, added_df.unionByName(retained_df).hint("rebalance")
            )
            return
        changes_df = added_df.withColumn("removed", F.lit(False))
        if removed_df is not None:
            changes_df = changes_df.unionByName(
                removed_df.withColumn("removed", F.lit(True))
            ).hint("rebalance")
            chain["removing"].append(version)
        checkpoint_schema = self._dataset.schema(_TABLE, chain["versions"][0])
        changes_df = changes_df.selectExpr(
            *(
                f"CAST({field.name} AS {field.dataType.simpleString()})"
                for field in checkpoint_schema
            )
        )
        self._write(
            version, changes_df, chain | {"versions": [*chain["versions"], version]}
        )

    def _with_defaults(self, entries_df: DataFrame) -> DataFrame:
        filled_columns = {
            name: F.coalesce(name, value)
            for name, value in self._defaults.items()
            if name in entries_df.columns
        }
        return entries_df.withColumns({**self._defaults, **filled_columns})

    def _write(
        self, version: int, changes_df: DataFrame, chain: dict[str, list[int]]
    ) -> None:
        self._dataset.write(_TABLE, version, changes_df)
        self._dataset.folder.create(_chain_file(version), json.dumps(chain))

    def _chain(self) -> dict[str, list[int]]:
        return json.loads(
            self._dataset.folder.read(_chain_file(self._dataset.latest()))
        )

    def _scan(self, versions: list[int]) -> DataFrame:
        paths = (self._dataset.path(_TABLE, version) for version in versions)
        return scan(
            self._dataset.spark, self._dataset.schema(_TABLE, versions[0]), *paths
        )


def _chain_file(version: int) -> str:
    return f"{_TABLE}/version={version}/_chain.json"
