"""Registry jobs: add or rename towns, activate crawlers, register discovered
URLs and delete towns. Each job writes the new table to a new folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inmoframe.operators import registry
from inmoframe.session import run_folder
from inmoframe.sources import schemas
from inmoframe.sources.tables import read_table
