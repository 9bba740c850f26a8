"""Intermediate tables and models that the driver and all executors share."""

from __future__ import annotations

import pickle
import uuid
from typing import Any

from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession

from veld.session import work_dir


def new_folder(spark: SparkSession, name: str) -> str:
    """A fresh path under the session's shared work folder (``spark.checkpoint.dir``)."""
    return f"{work_dir(spark)}/staged/{name}-{uuid.uuid4().hex[:12]}"


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet and read it back: cuts its lineage and survives lost executors."""
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def share(spark: SparkSession, model: Any) -> Broadcast:
    """Broadcast an object of this package's classes to executors that need not have the package; see ``shared``."""
    return spark.sparkContext.broadcast(cloudpickle.dumps(model))


def shared(sent: Broadcast) -> Any:
    """The object that ``share`` has sent; tasks call it once."""
    return pickle.loads(sent.value)
