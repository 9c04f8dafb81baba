"""The warehouse as lazily composed layers: raw, staging and marts.

A ``Warehouse`` holds one as_of instant and one rep roster, and builds each
staged table and mart at most once, so a report over several marts shares
one plan for each of them.  Its inputs are either a source folder or a
mapping of raw DataFrames (for example tables already loaded in a catalog).
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from revline.operators import marts as M
from revline.operators.staging import stage
from revline.settings import DEFAULT_AS_OF, DEFAULT_ROSTER
from revline.sources import RAW_TABLES, RawTables

MART_NAMES = ("dim_accounts", "dim_reps", "fct_opportunities", "fct_calls", "fct_funnel",
              "fct_product_usage")


class Warehouse:
    def __init__(self, spark: SparkSession, raw: RawTables | Mapping[str, DataFrame],
                 as_of: str = DEFAULT_AS_OF,
                 roster: Iterable[tuple[int, str]] = DEFAULT_ROSTER):
        self.spark = spark
        self.raw = raw
        self.as_of = as_of
        self.roster = tuple(roster)
        self._staged: dict[str, DataFrame] = {}
        self._marts: dict[str, DataFrame] = {}

    @classmethod
    def from_dir(cls, spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF,
                 roster: Iterable[tuple[int, str]] = DEFAULT_ROSTER, fmt: str = "parquet") -> "Warehouse":
        return cls(spark, RawTables(spark, source_dir, fmt), as_of, roster)

    def stg(self, raw_name: str) -> DataFrame:
        """The staged table of one raw table (``stg_`` + raw name)."""
        if raw_name.startswith("stg_"):
            raw_name = raw_name[4:]
        if raw_name not in self._staged:
            self._staged[raw_name] = stage(raw_name, self.raw[raw_name], self.as_of)
        return self._staged[raw_name]

    def staged_tables(self) -> dict[str, DataFrame]:
        return {f"stg_{name}": self.stg(name) for name in RAW_TABLES}

    def mart(self, name: str) -> DataFrame:
        if name not in self._marts:
            self._marts[name] = self._build(name)
        return self._marts[name]

    def marts(self) -> dict[str, DataFrame]:
        return {name: self.mart(name) for name in MART_NAMES}

    def _build(self, name: str) -> DataFrame:
        s = self.stg
        if name == "dim_accounts":
            return M.dim_accounts(s("accounts"), s("opportunities"), s("contacts"))
        if name == "dim_reps":
            return M.dim_reps(M.roster_frame(self.spark, self.roster), s("opportunities"), s("calls"))
        if name == "fct_opportunities":
            return M.fct_opportunities(s("opportunities"), s("accounts"), s("calls"),
                                       s("call_trackers"), s("contact_roles"), s("leads"), self.as_of)
        if name == "fct_calls":
            return M.fct_calls(s("calls"), s("opportunities"), s("accounts"), s("call_trackers"))
        if name == "fct_funnel":
            return M.fct_funnel(s("leads"), s("lead_activities"), s("campaigns"), s("opportunities"))
        if name == "fct_product_usage":
            return M.fct_product_usage(s("product_events"), s("accounts"))
        raise KeyError(name)
