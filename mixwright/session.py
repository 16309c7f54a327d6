"""Session-level helpers: where durable intermediate results go.

Jobs that cut lineage or persist stage outputs write under the folder the cluster names
in ``spark.checkpoint.dir``. When a local session has none (a laptop, a unit test) its
warehouse folder is used instead and registered as the checkpoint folder, so that
``DataFrame.checkpoint()`` works too. A cluster's machines would not share that folder, so
there the setting is required.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from mixwright import __version__


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs of this session."""
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if not conf_dir:
        conf_dir = spark.sparkContext.getCheckpointDir()
    if not conf_dir:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir", "spark-warehouse")
        conf_dir = warehouse.rstrip("/") + "/_mixwright_checkpoints"
        spark.sparkContext.setCheckpointDir(conf_dir)
    return conf_dir.rstrip("/")


def job_dir(spark: SparkSession, name: str, run_id: str | None = None) -> str:
    """A folder for one job's outputs: ``<checkpoint root>/<name>/<run id>``.

    A fixed ``run_id`` lets a restarted job find the stages it already completed.
    """
    rid = run_id or uuid.uuid4().hex[:12]
    return f"{checkpoint_root(spark)}/{name}/{rid}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably (survives executor loss) and return the re-read frame."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def _matches(spark: SparkSession, pattern: str) -> list:
    """The status of each file or folder that matches ``pattern`` on its file system, by name."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    system = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(system.globStatus(path) or [], key=lambda f: f.getPath().toString())


def run_fingerprint(spark: SparkSession, inputs: Sequence[str], **parameters) -> str:
    """A name for a job's run that follows from its input files, its parameters and the library's version.

    Files count by path, size and time of change. A table's folder counts with the files in it.
    """
    files = [f for path in inputs for pattern in (path, f"{path.rstrip('/')}/*") for f in _matches(spark, pattern)]
    seen = [(f.getPath().toString(), f.getLen(), f.getModificationTime()) for f in files]
    return hashlib.sha256(json.dumps([__version__, seen, parameters], sort_keys=True, default=str).encode()).hexdigest()[:24]


def completed_stage(spark: SparkSession, path: str, build: Callable[[], DataFrame]) -> DataFrame:
    """The table that an earlier run completed under ``path``, else the one that ``build`` returns, written there.

    Every attempt has a folder of its own, so one that was stopped halfway is never read or touched again.
    """
    done = _matches(spark, f"{path}/*/_SUCCESS")
    if not done:
        build().write.parquet(f"{path}/{uuid.uuid4().hex}")
        done = _matches(spark, f"{path}/*/_SUCCESS")
    return spark.read.parquet(done[0].getPath().getParent().toString())


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (any Hadoop URI)."""
    return bool(_matches(spark, path))
