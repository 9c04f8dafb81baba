"""A stored index of searchable names, emails and ids, so that account lookups need not build the warehouse.

The index holds the searchable cells of one delivery and the parts (six-character sequences) of every value, sorted in each
file, so that a substring is found by reading a few pages of every file. A new delivery replaces the cells and adds the parts of values that
are new to the index. After some deliveries the added parts are merged, and those of values that are gone are left out.
One small table names the files that belong together and is switched last: a stopped update leaves the former index.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from revline.operators import resolve as RS
from revline.plans.refresh import read_table, replace_table, write_version
from revline.settings import materialize

#: Sets of added parts after which they are merged.
MERGE_AFTER = 5


class NameIndex:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def current(self) -> Row | None:
        """The delivery that the index holds and where its files are, or null before the first one."""
        try:
            return read_table(self.spark, f"{self.root}/current").first()
        except FileNotFoundError:
            return None

    def holds(self, delivery: str) -> bool:
        now = self.current()
        return now is not None and now.delivery == delivery

    def update(self, marts: Mapping[str, DataFrame], staging: Mapping[str, DataFrame], delivery: str) -> None:
        """Take over a delivery's tables; delivery is its name. The one that the index already holds changes nothing."""
        if self.holds(delivery):
            return
        now, read = self.current(), self.spark.read.parquet
        found = RS.search_index(marts, "marts", RS.TASK_ROWS).unionByName(RS.search_index(staging, "staging", RS.TASK_ROWS))
        cells = write_version(RS.limited_index(found), f"{self.root}/cells")
        accounts = write_version(marts["dim_accounts"].select("account_id", "name"), f"{self.root}/accounts")
        values = read(cells).select("value_lower").distinct()
        parts = list(now.parts) if now else []
        if not parts:
            added = RS.name_parts(values)
        else:
            kept = read(*parts)
            added = RS.name_parts(values.join(kept.select("value_lower").distinct(), "value_lower", "left_anti"))
            if len(parts) >= MERGE_AFTER:
                added, parts = added.unionByName(kept.join(values, "value_lower", "left_semi")), []
        parts.append(write_version(added.sortWithinPartitions("gram"), f"{self.root}/parts"))
        replace_table(self.spark.createDataFrame([(delivery, cells, accounts, parts)],
                                                 "delivery string, cells string, accounts string, parts array<string>").coalesce(1),
                      f"{self.root}/current")

    def resolve(self, inputs: DataFrame) -> DataFrame:
        """Ranked account candidates of (input_id, query) inputs, as ``resolve_accounts`` gives them for the delivery."""
        now, read = self.current(), self.spark.read.parquet
        cells, accounts = read(now.cells), read(now.accounts)
        # the parts are those of both layers' values, so they are searched once for both
        holding = materialize(RS.values_holding(RS.classify_inputs(inputs), cells.select("value_lower").distinct(), read(*now.parts)))

        def search(queries: DataFrame, layer: str) -> DataFrame:
            hits = RS.match_limited(queries, cells.where(F.col("layer") == layer), holding)
            return RS.score_candidates(RS.link_accounts(hits, accounts))
        return RS.resolve_by(inputs, search)
