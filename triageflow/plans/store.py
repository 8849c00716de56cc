"""Tables as logs of commits: a write adds its own rows only, and several writers may work at once.

Where a lakehouse format (Delta, Iceberg) is available, its MERGE does this job; plain Parquet has no
transactions. Here every commit has a folder ``v=<n>`` of its own. Its number is claimed by
creating a file that must not exist yet, so no two writers share one, and its rows count once the
``_COMMITTED`` marker is in place. A writer that stops earlier leaves a folder that readers ignore.

An upsert writes the new rows and nothing else; readers take the rows of the last commit for each
key. Once many commits have piled up, they are merged into one, which readers then use instead.
Commits that arrive meanwhile stay valid, as rows remember the commit they came from. Old folders
are left to the storage's own retention. Paths go through the Hadoop file system API.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_CLAIM, _MARK = "_CLAIMED", "_COMMITTED"
# Columns of stored rows: the commit they came from, and whether they only tell that a key has no rows.
_VERSION, _GONE = "_version", "_gone"
# With more folders than this to read, an upsert or append merges them.
MOST_FOLDERS = 16


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def make_folder(spark: SparkSession, path: str) -> None:
    fs, p, _ = _fs(spark, path)
    fs.mkdirs(p)


def _folders(spark: SparkSession, table: str) -> list[int]:
    fs, p, _ = _fs(spark, table)
    if not fs.exists(p):
        return []
    names = [st.getPath().getName() for st in fs.listStatus(p)]
    return sorted(int(n[2:]) for n in names if n.startswith("v="))


def _commits(spark: SparkSession, table: str) -> dict[int, dict]:
    """The marker of every committed version, by version."""
    found = {}
    for v in _folders(spark, table):
        fs, mark, jvm = _fs(spark, f"{table}/v={v}/{_MARK}")
        if fs.exists(mark):
            stream = fs.open(mark)
            found[v] = json.loads(bytes(stream.readAllBytes()).decode())
            stream.close()
    return found


def current_version(spark: SparkSession, table: str) -> int | None:
    return max(_commits(spark, table), default=None)


def _sources(commits: dict[int, dict]) -> dict[int, list[int]]:
    """For each folder to read, the commits whose rows to take from it.

    Nothing before the last replacement of the whole table counts. A commit that was merged is read
    from the last folder that holds it.
    """
    first = max((v for v, mark in commits.items() if mark["replaces"]), default=0)
    folder_of = {held: v for v in sorted(commits) for held in commits[v]["holds"] if held >= first}
    sources: dict[int, list[int]] = {}
    for held, v in folder_of.items():
        sources.setdefault(v, []).append(held)
    return sources


def _stored_rows(spark: SparkSession, table: str, commits: dict[int, dict], part: str) -> DataFrame | None:
    frames = []
    for v, held in _sources(commits).items():
        if part in commits[v]["parts"]:
            rows = spark.read.parquet(f"{table}/v={v}/{part}")
            frames.append(rows if len(held) == len(commits[v]["holds"]) else rows.where(F.col(_VERSION).isin(held)))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames) if frames else None


def _latest(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The rows of each key's last commit. Only one row a key is joined, so a key may have any number of rows."""
    last = rows.groupBy(*[F.col(k).alias(f"_key_{k}") for k in keys]).agg(F.max(_VERSION).alias("_last"))
    same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_key_{k}")) for k in keys], F.col(_VERSION) == F.col("_last"))
    return rows.join(last, same, "left_semi")


def read_current(spark: SparkSession, table: str, part: str = "data") -> DataFrame | None:
    """The rows of ``table`` (its ``part`` dataset) as of now, or None if nothing was committed."""
    commits = _commits(spark, table)
    rows = _stored_rows(spark, table, commits, part)
    if rows is None:
        return None
    keys = commits[max(commits)]["keys"]
    if keys and len(_sources(commits)) > 1:
        rows = _latest(rows, keys)
    if _GONE in rows.columns:
        rows = rows.where(~F.coalesce(_GONE, F.lit(False)))
    return rows.drop(_VERSION, _GONE)


def _claim(spark: SparkSession, table: str) -> int:
    """A version number that no other writer has or gets."""
    v = max(_folders(spark, table), default=0)
    while True:
        v += 1
        fs, path, jvm = _fs(spark, f"{table}/v={v}/{_CLAIM}")
        fs.mkdirs(path.getParent())
        if fs.getScheme() == "file":  # the local file system's own check and creation are two steps
            if jvm.java.io.File(path.toUri().getPath()).createNewFile():
                return v
        else:
            try:
                fs.create(path, False).close()
                return v
            except Exception:
                if not fs.exists(path):
                    raise


def commit(spark: SparkSession, table: str, parts: dict[str, DataFrame], partition_by: Sequence[str] = (), keys: Sequence[str] = (),
           replaces: bool = True, holds: Sequence[int] = ()) -> int:
    """Write ``parts`` as a new version and mark it committed; returns the version.

    By default it replaces the whole table. With ``replaces`` off its rows are added; if ``keys`` are
    given, they take the place of earlier rows with the same keys. ``holds`` names the commits that
    the rows were merged from.
    """
    v = _claim(spark, table)
    for name, df in parts.items():
        rows = df if holds else df.withColumn(_VERSION, F.lit(v))
        rows.write.mode("overwrite").partitionBy(*partition_by).parquet(f"{table}/v={v}/{name}")
    fs, written, jvm = _fs(spark, f"{table}/v={v}/_marker")
    stream = fs.create(written, True)
    marker = {"keys": list(keys), "parts": list(parts), "partition_by": list(partition_by), "replaces": replaces, "holds": list(holds) or [v]}
    stream.write(bytearray(json.dumps(marker).encode()))
    stream.close()
    fs.rename(written, jvm.org.apache.hadoop.fs.Path(f"{table}/v={v}/{_MARK}"))
    return v


def compact(spark: SparkSession, table: str, pick: dict[str, Callable[[DataFrame], DataFrame]] | None = None) -> int:
    """Merge all commits into one folder, keeping the last rows of each key.

    ``pick`` gives other rules for parts without keys; they must keep all columns.
    """
    commits = _commits(spark, table)
    last = commits[max(commits)]
    parts = {}
    for name in last["parts"]:
        rows = _stored_rows(spark, table, commits, name)
        parts[name] = _latest(rows, last["keys"]) if last["keys"] else (pick or {}).get(name, lambda df: df)(rows)
    held = sorted(h for own in _sources(commits).values() for h in own)
    return commit(spark, table, parts, last["partition_by"], last["keys"], replaces=False, holds=held)


def append(spark: SparkSession, table: str, parts: dict[str, DataFrame], pick: dict[str, Callable[[DataFrame], DataFrame]] | None = None) -> int:
    """Add rows to ``table``; see ``compact`` for ``pick``."""
    v = commit(spark, table, parts, replaces=False)
    if len(_sources(_commits(spark, table))) > MOST_FOLDERS:
        compact(spark, table, pick)
    return v


def upsert(spark: SparkSession, table: str, new: DataFrame, keys: Sequence[str],
           partition_by: Sequence[str] = (), replaced: DataFrame | None = None) -> int:
    """Replace rows of ``table`` whose ``keys`` appear in ``new``, add the others; only ``new`` is written.

    ``replaced`` names the keys to replace where some of them may have no new rows.
    """
    if replaced is not None:
        new = new.unionByName(replaced.select(*keys).distinct().withColumn(_GONE, F.lit(True)), allowMissingColumns=True)
    v = commit(spark, table, {"data": new}, partition_by, keys, replaces=False)
    if len(_sources(_commits(spark, table))) > MOST_FOLDERS:
        compact(spark, table)
    return v


def latest_by_key(changes: DataFrame, keys: Sequence[str], version: str = "batch_id") -> DataFrame:
    """From an append-only change log, the last row per key."""
    payload = [c for c in changes.columns if c not in keys and c != version]
    return changes.groupBy(*keys).agg(F.max(F.struct(version, *payload)).alias("_r")).select(
        *keys, *[F.col(f"_r.{c}").alias(c) for c in payload]
    )
