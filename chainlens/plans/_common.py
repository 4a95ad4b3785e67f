"""Shared parameters and table access of the named jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from chainlens.session import use_utc
from chainlens.sources.tables import read_table

# Standard parameters of the named reports: the month and day they report on, the
# top-k size and the token scale.
REPORT_MONTH = dt.date(2021, 12, 1)
REPORT_DAY = dt.date(2021, 12, 7)
TOP_K = 25
TOKEN_DECIMALS = 6
SINCE = dt.datetime(2022, 1, 1)
SERIES_START = dt.date(2021, 12, 1)
SERIES_END = dt.date(2021, 12, 31)
RECENT_AS_OF = dt.date(2022, 1, 31)
RECENT_DAYS = 30
LOOKUP_SYMBOL = "USDQ"
REJECT_START = dt.datetime(2021, 12, 1)
REJECT_END = dt.datetime(2022, 1, 1)


class Tables:
    """Lazy access to the tables of one folder, in a UTC session."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = use_utc(spark)
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)
