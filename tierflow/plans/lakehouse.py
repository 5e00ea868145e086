"""Orchestration of the Bronze, Silver and Gold stages under one storage root."""

import logging
from collections.abc import Collection, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tierflow.plans.gold.publishing import CORE_TABLES, publish_gold
from tierflow.plans.silver.rebuild import SILVER_LAYOUT, rebuild_silver
from tierflow.plans.silver.withdrawal import withdraw_files
from tierflow.schema import ARRIVAL_ORDER
from tierflow.sources.tables import read_table
from tierflow.sources.versions import VersionedTable
from tierflow.streaming.ingest import Ingestion

log = logging.getLogger(__name__)

STAGES = ("bronze", "silver", "gold")


class Lakehouse:
    """Pipeline from landing files to Gold tables. Stages share only storage, so each can be run or rerun independently.

    `line_order` determines which row Silver keeps when deduplicating an order line. The landing directory defaults
    to `<root>/landing`. All tiers are stored in `file_format`. With `by_header`, Bronze maps columns by header name
    instead of by position.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        landing: str | None = None,
        line_order: Sequence[str] = ARRIVAL_ORDER,
        file_format: str = "parquet",
        by_header: bool = False,
    ):
        self.spark = spark
        self.line_order = line_order
        self.file_format = file_format
        self.by_header = by_header
        self.landing = landing or f"{root}/landing"
        self.checkpoint = f"{root}/checkpoints/bronze"
        self.bronze = f"{root}/bronze"
        self.silver = f"{root}/silver"
        self.gold = f"{root}/gold"

    def run(self, stages: Collection[str] = STAGES) -> None:
        """Run the given stages in tier order. Each validates its row counts; a failure stops downstream stages."""
        ingestion = Ingestion(
            self.spark,
            self.landing,
            self.bronze,
            self.checkpoint,
            file_format=self.file_format,
        )
        silver_layout = replace(SILVER_LAYOUT, file_format=self.file_format)
        jobs = {
            "bronze": ingestion.by_header if self.by_header else ingestion.by_position,
            "silver": lambda: rebuild_silver(
                self.spark, self.bronze, self.silver, self.line_order, silver_layout
            ),
            "gold": lambda: publish_gold(
                self.spark, self.silver, self.gold, file_format=self.file_format
            ),
        }
        if unknown_stages := set(stages) - jobs.keys():
            raise ValueError(
                f"unknown stages {sorted(unknown_stages)}; choose from {STAGES}"
            )
        for stage, job in jobs.items():
            if stage in stages:
                log.info("running stage %s", stage)
                job()

    def read_gold(self) -> dict[str, DataFrame]:
        """Read the core Gold tables, keyed by table name."""
        return {
            name: read_table(self.spark, f"{self.gold}/{name}") for name in CORE_TABLES
        }


def roll_back_delivery(
    files: DataFrame, bronze_path: str, silver_path: str, gold_path: str
) -> DataFrame:
    """Roll back `files` (source_file) in Silver, republish the core Gold tables and return the affected lines."""
    spark = files.sparkSession
    silver = VersionedTable(spark, silver_path)
    changes = withdraw_files(read_table(spark, bronze_path), silver, files)
    publish_gold(
        spark, silver_path, gold_path, file_format=silver.version().layout.file_format
    )
    return changes
