"""A merge-on-read table that supports streaming upserts without a full rewrite per batch."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import coalesce, col, desc, lit, rank, struct

from sessionbook.operators.joins import join_on, small_lookup_join
from sessionbook.sources.scratch import Scratch
from sessionbook.sources.warehouse import DraftVersion, Version


@dataclass(frozen=True)
class KeyedTable:
    """A table where upserts append their rows and reads return the latest version of each key.

    The table is compacted only once it has accumulated ``max_parts`` upserts.
    """

    name: str
    key: Sequence[str]
    max_parts: int = 8

    def read(self, version: Version, keys_df: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally filtering by key first to avoid sorting the rest."""
        df = version.read(self.name)
        if keys_df is not None:
            df = small_lookup_join(df, keys_df.select(*self.key).distinct(), self.key)
        if len(version.table(self.name).folders) > 1:
            df = self._latest(df)
        return df.drop("_version")

    def upsert(self, draft: DraftVersion, df: DataFrame) -> None:
        """Insert or replace all rows for each key in ``df``. A key may have multiple rows."""
        df = df.withColumn("_version", lit(draft.number))
        if (
            self.name in draft.tables
            and len(draft.table(self.name).folders) >= self.max_parts
        ):
            draft.replace(
                self.name, self._latest(draft.read(self.name).unionByName(df))
            )
        else:
            draft.append(self.name, df)

    def accumulate(
        self,
        draft: DraftVersion,
        totals_df: DataFrame,
        combiners: Mapping[str, Callable[[Column, Column], Column]],
    ) -> None:
        """Merge a batch's aggregates (one row per key) into the table using per-column combiners."""
        if self.name not in draft.tables:
            self.upsert(draft, totals_df)
            return
        merged_cols = {
            name: coalesce(combine(col(f"_stored.{name}"), col(name)), name)
            for name, combine in combiners.items()
        }
        with Scratch(draft.spark) as scratch:
            totals_df = scratch.store(totals_df)
            stored_struct = struct(*combiners).alias("_stored")
            stored_df = self.read(draft, totals_df).select(*self.key, stored_struct)
            joined_df = join_on(totals_df, stored_df, self.key, "left")
            self.upsert(draft, joined_df.withColumns(merged_cols).drop("_stored"))

    def _latest(self, df: DataFrame) -> DataFrame:
        version_window = Window.partitionBy(*self.key).orderBy(desc("_version"))
        return (
            df.withColumn("_age", rank().over(version_window))
            .filter("_age = 1")
            .drop("_age")
        )
