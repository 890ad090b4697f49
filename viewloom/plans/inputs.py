"""The cleaned inputs every job starts from."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from viewloom.operators.cleaning import clean_users, clean_videos
from viewloom.sources.tables import read_history, read_table


@dataclass
class Inputs:
    """Raw tables of one data folder and the cleaned dimensions derived from them."""
    spark: SparkSession
    root: str

    def raw(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @property
    def history(self) -> DataFrame:
        return read_history(self.spark, self.root)

    @property
    def users(self) -> DataFrame:
        return clean_users(self.raw("user_lines"))

    @property
    def videos(self) -> DataFrame:
        return clean_videos(self.raw("video_catalog"))

    @property
    def profiles(self) -> DataFrame:
        return self.raw("category_profiles")

    @property
    def quotas(self) -> DataFrame:
        return self.raw("view_quotas")
