"""Session construction and the shared folder for written tables.

Jobs that write (raw layer, staging, quarantine, streaming checkpoints) put
their output under the folder the cluster names in ``spark.checkpoint.dir``.
Only a local-mode session without that setting gets a private temporary
folder, because there the machine-local disk is the whole cluster.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

#: Compressed input of one shuffle task over clinic tables, about.
TASK_BYTES = 16 * 1024 ** 2
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None,
    app_name: str = "carepulse",
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a session with the settings the reports rely on.

    Dates are bucketed by calendar year and month, so the session time zone
    is pinned to UTC.  Adaptive execution is on so that join strategy,
    partition counts and skewed partitions are decided from runtime sizes.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    Read from ``spark.checkpoint.dir`` or the context's checkpoint directory.
    When neither is set and the session runs in local mode, a fresh private
    folder is created and registered as the checkpoint directory.  A cluster
    session without the setting is an error: a machine-local folder is not
    visible to other executors.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir")
    if not configured:
        try:
            configured = sc.getCheckpointDir()
        except Exception:
            configured = None
    if configured:
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; it must name a folder shared by all executors"
        )
    local = tempfile.mkdtemp(prefix="carepulse-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir().rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the checkpoint folder."""
    return f"{checkpoint_dir(spark)}/{job}-{uuid.uuid4().hex[:12]}"


def export_bytes(spark: SparkSession, path: str) -> int:
    """Total bytes under ``path`` on whatever file system it lives on."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return int(fs.getContentSummary(hpath).getLength())


def fit_shuffles(spark: SparkSession, path: str) -> None:
    """Let the session's tasks over the table under ``path`` take about ``TASK_BYTES`` of it each.

    A task that sorts, groups and joins visits takes some thirty times its
    compressed input in memory, whether it reads files or a shuffle.  With this,
    larger tables make more tasks and not larger ones, which would spill.
    Settings that spread the work more are kept.
    """
    partitions = -(-2 * export_bytes(spark, path) // TASK_BYTES)
    if partitions > int(spark.conf.get("spark.sql.shuffle.partitions")):
        spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    size_of = spark.sparkContext._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    for name in ("spark.sql.adaptive.advisoryPartitionSizeInBytes", "spark.sql.files.maxPartitionBytes"):
        if size_of(spark.conf.get(name)) > TASK_BYTES:
            spark.conf.set(name, str(TASK_BYTES))


def sizing_conf(input_bytes: int, partition_bytes: int = 256 * 1024 ** 2,
                total_cores: int | None = None) -> dict[str, str]:
    """Settings that keep every task's input near ``partition_bytes``.

    Scan splits are ``partition_bytes``; the initial shuffle partition count
    covers the whole input at that size (at least two waves of the cluster's
    cores), and adaptive execution coalesces small ones and splits skewed
    ones toward the same target.
    """
    parts = max(1, -(-input_bytes // partition_bytes))
    if total_cores:
        parts = max(parts, 2 * total_cores)
    return {
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.shuffle.partitions": str(max(parts, 8)),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(4 * partition_bytes),
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    }


def apply_sizing(spark: SparkSession, path: str, total_cores: int | None = None) -> dict[str, str]:
    """Size the session's runtime settings for the export under ``path``."""
    conf = sizing_conf(export_bytes(spark, path), total_cores=total_cores)
    for key, value in conf.items():
        spark.conf.set(key, value)
    return conf
