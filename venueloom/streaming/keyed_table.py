"""A merge-on-read table that supports streaming upserts without a full rewrite per batch."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from venueloom.sources.warehouse import Warehouse
from venueloom.streaming.runner import parse_batch_id, make_batch_tag

# Maximum number of change sets to accumulate before compacting them into the base table.
FOLD_AFTER = 16

_CHANGE_METADATA_COLUMNS = ("batch_id", "deleted")


class KeyedTable:
    """A base table plus the change sets of recent batches, stored in `<name>_updates`.

    Each batch writes only the rows it changes. Applying a change set is idempotent, so an
    interruption at any point leaves the base table and its change sets consistent.
    """

    def __init__(
        self, output: Warehouse, name: str, key: Sequence[str], initial: DataFrame
    ) -> None:
        """Open the table, seeding it with `initial` unless an earlier run already did."""
        self._output = output
        self.name = name
        self._key = list(key)
        self._updates = f"{name}_updates"
        self._columns = initial.columns
        output.replace(name, initial, "initial")

    def read(
        self,
        keys_df: DataFrame | None = None,
        before_batch: int | None = None,
        in_months: Column | None = None,
    ) -> DataFrame:
        """Read the current table, or its state prior to the in-progress batch `before_batch`.

        `keys_df` restricts the result to its keys. It is applied before merging, so a small batch
        filters the table during the scan without shuffling it. `in_months` prunes partitions.
        """
        base_df = self._output.read(self.name, in_months=in_months).select(
            self._columns
        )
        batch_ids = [
            n for n in self._batch_ids() if before_batch is None or n < before_batch
        ]
        if not batch_ids:
            return base_df if keys_df is None else self._picked(base_df, keys_df)
        updates = self._output.read(self._updates, in_months=in_months)
        updates = updates.filter(F.col("batch_id") <= batch_ids[-1]).select(
            *self._columns, *_CHANGE_METADATA_COLUMNS
        )
        base_df = base_df.withColumns({"batch_id": F.lit(-1), "deleted": F.lit(False)})
        if keys_df is None:
            merged_df = self._overlaid(base_df, updates, batch_ids)
        else:
            merged_df = self._latest(
                self._picked(base_df.unionByName(updates), keys_df)
            )
        return merged_df.filter(~F.col("deleted")).select(self._columns)

    def _batch_ids(self) -> list[int]:
        """Return the batch IDs of the current change sets, oldest first."""
        return [
            parse_batch_id(folder)
            for folder in self._output.current_folders(self._updates)
        ]

    def _picked(self, df: DataFrame, keys_df: DataFrame) -> DataFrame:
        return df.join(keys_df, self._key, "left_semi").select(df.columns)

    def _latest(self, df: DataFrame) -> DataFrame:
        """Return the row from the latest batch for each key.

        A key has at most one row per change set. Unlike aggregating whole rows, a window shuffles
        only the columns that are read, and shares that shuffle with joins on the key.
        """
        max_batch_id = F.max("batch_id").over(Window.partitionBy(self._key))
        flagged_df = df.withColumn("is_latest", F.col("batch_id") == max_batch_id)
        return flagged_df.filter("is_latest").drop("is_latest")

    def _overlaid(
        self, base_df: DataFrame, updates: DataFrame, batch_ids: list[int]
    ) -> DataFrame:
        """Merge the change sets into the base table, with the same result as `_latest`.

        Anti-joins avoid shuffling the base table when the change sets are small, and the latest
        change set needs no shuffle.
        """
        is_latest_batch = F.col("batch_id") == batch_ids[-1]
        latest_updates = updates.filter(is_latest_batch)
        merged_df = latest_updates.unionByName(
            base_df.join(updates, self._key, "left_anti")
        )
        if len(batch_ids) == 1:
            return merged_df
        older_updates = updates.filter(~is_latest_batch)
        if len(batch_ids) > 2:
            older_updates = self._latest(older_updates)
        join_condition = [
            F.col(f"older.{name}").eqNullSafe(F.col(f"new.{name}"))
            for name in self._key
        ]
        retained_updates = older_updates.alias("older").join(
            latest_updates.alias("new"), join_condition, "left_anti"
        )
        return merged_df.unionByName(retained_updates)

    def has_batch(self, batch_id: int) -> bool:
        return self._output.has(self._updates, make_batch_tag(self.name, batch_id))

    def apply(
        self, batch_id: int, changes: DataFrame, deleted: Column | None = None
    ) -> DataFrame:
        """Upsert `changes`, deleting the rows where `deleted` is true. Keys must be unique.

        Idempotent per batch. Returns the change set as written.
        """
        write = self._output.append
        needs_compaction = (
            len(self._output.current_folders(self._updates)) >= FOLD_AFTER
        )
        if needs_compaction and not self.has_batch(batch_id):
            self.fold()
            write = self._output.replace
        metadata_columns = {
            "batch_id": F.lit(batch_id),
            "deleted": F.lit(False) if deleted is None else deleted,
        }
        return write(
            self._updates,
            changes.withColumns(metadata_columns),
            make_batch_tag(self.name, batch_id),
        )

    def fold(self) -> DataFrame:
        """Compact and return the table, so readers can use it without merging change sets."""
        last_update_tag = self._output.last_tag(self._updates)
        return self._output.replace(
            self.name, self.read(), last_update_tag or "initial"
        )
