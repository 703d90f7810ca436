"""Session settings and the shared work folder that jobs write into.

Iterative jobs and sinks write their tables below the folder named by the
session setting ``spark.checkpoint.dir``; on a cluster that is shared storage,
so a written table survives the loss of any executor and a stopped job can
resume from it.
"""

from __future__ import annotations

import functools
import hashlib
import json
import pathlib
import uuid

from pyspark.sql import DataFrame, SparkSession

WORK_SUBDIR = "graphlens"


def build_session(master: str = "local[*]", app_name: str = "graphlens",
                  checkpoint_dir: str | None = None,
                  shuffle_partitions: int | None = None, driver_memory: str = "12g") -> SparkSession:
    """A session with the settings the library is tuned for.

    Adaptive execution re-plans joins at run time (broadcasting only a side
    whose measured size is small, and splitting skewed partitions).  In
    local mode the driver is the only executor, so its memory is the heap
    every task shares.  The number of shuffle partitions is left as the
    cluster sets it unless one is given.
    """
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    )
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if checkpoint_dir is not None:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The folder below ``spark.checkpoint.dir`` where this library writes."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        current = spark.sparkContext.getCheckpointDir()
        root = current.rsplit("/", 1)[0] if current else None
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage so "
            "iterative jobs can write their rounds and resume after a stop")
    return root.rstrip("/") + "/" + WORK_SUBDIR


def hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = hadoop_fs(spark, path)
    return bool(fs.exists(hpath))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, hpath = hadoop_fs(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(hpath) if st.isDirectory())


def remove_path(spark: SparkSession, path: str) -> None:
    """Delete a folder; callers only pass folders they wrote in this run."""
    fs, hpath = hadoop_fs(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)


def write_marker(spark: SparkSession, path: str, text: str) -> None:
    fs, hpath = hadoop_fs(spark, path)
    out = fs.create(hpath, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()


def input_signature(spark: SparkSession, frames: list[DataFrame]) -> list[list]:
    """Files read by the frames with their size and modification time."""
    sig = []
    for df in frames:
        for f in sorted(df.inputFiles()):
            fs, hpath = hadoop_fs(spark, f)
            st = fs.getFileStatus(hpath)
            sig.append([f, int(st.getLen()), int(st.getModificationTime())])
    return sig


@functools.lru_cache(maxsize=1)
def code_fingerprint() -> str:
    """Hash of this library's source, so results of other code are never resumed."""
    root = pathlib.Path(__file__).resolve().parent
    digest = hashlib.sha256()
    for f in sorted(root.rglob("*.py")):
        digest.update(f.relative_to(root).as_posix().encode("utf-8"))
        digest.update(f.read_bytes())
    return digest.hexdigest()[:16]


def lasting_dir(spark: SparkSession, job: str, source: str, params: dict | None = None) -> str:
    """The folder in which a job keeps state about one source across deliveries.

    Its name depends on the job, its parameters and the source's path alone,
    so it stays the same when files arrive or the library changes.
    """
    _, hpath = hadoop_fs(spark, source)
    key = json.dumps([hpath.toUri().getPath(), params or {}], sort_keys=True, default=str)
    return f"{work_root(spark)}/{job}/{hashlib.sha256(key.encode('utf-8')).hexdigest()[:20]}"


def run_dir(spark: SparkSession, job: str, inputs: list[DataFrame] | None = None,
            params: dict | None = None) -> str:
    """A folder for one job on one input, stable across reruns.

    The name hashes the job, its parameters, the files it reads (with size
    and modification time) and the library's own source, so a rerun on
    unchanged input with unchanged code finds the rounds of the previous run
    and resumes, while changed input or code gets a new folder.
    Without inputs the folder is unique to this call.
    """
    if inputs is None:
        key = uuid.uuid4().hex
    else:
        payload = json.dumps([job, params or {}, input_signature(spark, inputs), code_fingerprint()],
                             sort_keys=True, default=str)
        key = hashlib.sha256(payload.encode("utf-8")).hexdigest()[:20]
    return f"{work_root(spark)}/{job}/{key}"
