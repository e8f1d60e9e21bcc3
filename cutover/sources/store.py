"""A versioned Parquet table store that publishes many tables in one switch.

Layout under ``root``::

    versions/<version>/<table>/part-*.parquet   one folder per table per attempt
    manifests/<seq>.json                        one immutable file per publish

A manifest names, for every table, the folder holding its current data, plus
free-form metadata (next ids, merge counts, committed stream batches). The
current state is the manifest with the highest sequence number. Publishing
writes a new manifest to a temporary name and renames it into place, so
readers see either the old set of tables or the new one, never a mix; data
written by an attempt that never published is simply not referenced.

Files go through Hadoop's FileSystem API, so the root may be any shared
file system the cluster mounts (HDFS, an object store connector, NFS).
Publishing assumes a single writer per store.
"""

from __future__ import annotations

import datetime
import hashlib
import json
import os
import re
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cutover.session import work_path

MANIFESTS = "manifests"
VERSIONS = "versions"


class PublishConflict(RuntimeError):
    """Another writer published the same manifest sequence number."""


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    # ----- manifests -----------------------------------------------------------------

    def _manifest_seqs(self) -> list[int]:
        folder = self._Path(f"{self.root}/{MANIFESTS}")
        if not self._fs.exists(folder):
            return []
        seqs = []
        for status in self._fs.listStatus(folder):
            name = status.getPath().getName()
            if name.endswith(".json") and name[:-5].isdigit():
                seqs.append(int(name[:-5]))
        return sorted(seqs)

    def _read_text(self, path: str) -> str:
        stream = self._fs.open(self._Path(path))
        try:
            reader = self.spark.sparkContext._jvm.java.io.BufferedReader(
                self.spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8")
            )
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(line)
                line = reader.readLine()
            return "\n".join(lines)
        finally:
            stream.close()

    def manifest(self) -> dict | None:
        """The current manifest, or None before the first publish."""
        seqs = self._manifest_seqs()
        if not seqs:
            return None
        return json.loads(self._read_text(f"{self.root}/{MANIFESTS}/{seqs[-1]:012d}.json"))

    def publish(self, version: str, tables: dict[str, str], meta: dict | None = None, keep_others: bool = True) -> dict:
        """Make ``tables`` (name to folder) current in one switch.

        With ``keep_others`` tables of the previous manifest that are not in
        ``tables`` stay published unchanged. A table without any folder is no longer published.
        """
        current = self.manifest()
        seq = (current["seq"] + 1) if current else 1
        merged = dict(current["tables"]) if (current and keep_others) else {}
        merged.update(tables)
        body = {
            "seq": seq,
            "version": version,
            "published_at": datetime.datetime.now(datetime.timezone.utc).isoformat(),
            "tables": {name: path for name, path in merged.items() if path},
            "meta": {**(current.get("meta", {}) if current else {}), **(meta or {})},
        }
        data = json.dumps(body, sort_keys=True, default=str).encode("utf-8")
        folder = f"{self.root}/{MANIFESTS}"
        self._fs.mkdirs(self._Path(folder))
        tmp = self._Path(f"{folder}/_tmp-{uuid.uuid4().hex}")
        final = self._Path(f"{folder}/{seq:012d}.json")
        out = self._fs.create(tmp, False)
        try:
            out.write(bytearray(data))
        finally:
            out.close()
        if self._fs.exists(final) or not self._fs.rename(tmp, final):
            self._fs.delete(tmp, False)
            raise PublishConflict(f"manifest {seq} already exists")
        return body

    # ----- data ----------------------------------------------------------------------

    def begin(self) -> str:
        """A fresh version id for one attempt."""
        stamp = datetime.datetime.now(datetime.timezone.utc).strftime("%Y%m%dT%H%M%S")
        return f"{stamp}-{uuid.uuid4().hex[:12]}"

    def path(self, version: str, name: str) -> str:
        return f"{self.root}/{VERSIONS}/{version}/{name}"

    def write(self, version: str, name: str, df: DataFrame) -> str:
        """Write ``df`` as table ``name`` of ``version``; the folder must not exist yet."""
        target = self.path(version, name)
        df.write.mode("errorifexists").option("compression", "zstd").parquet(target)
        return target

    def append(self, version: str, name: str, rows: DataFrame) -> list[str]:
        """Write only ``rows`` and return the folders that now make up table ``name``, oldest first.

        Nothing is current until the folders are published.
        """
        held = self.tables().get(name) or []
        return [*(held if isinstance(held, list) else [held]), self.write(version, name, rows)]

    def compact(self, name: str, combine: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> None:
        """Rewrite a table that ``append`` has grown as one folder, its rows combined by ``combine``.

        A job for the table's owner to run when reading many folders gets slow; no other
        writer may publish meanwhile.
        """
        version = self.begin()
        self.publish(version, {name: [self.write(version, name, combine(self.read(name)))]})

    def read_path(self, path, schema: StructType | None = None) -> DataFrame:
        """One folder, or a list of folders holding parts of one table; a known ``schema`` saves a look into the files."""
        paths = path if isinstance(path, list) else [path]
        return (self.spark.read.schema(schema) if schema else self.spark.read).parquet(*paths)

    def tables(self) -> dict[str, str]:
        m = self.manifest()
        return dict(m["tables"]) if m else {}

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        """The published data of table ``name``; ``schema`` as in ``read_path``."""
        tables = self.tables()
        if name not in tables:
            raise KeyError(f"table {name!r} is not published in {self.root}")
        return self.read_path(tables[name], schema)

    def meta(self) -> dict:
        m = self.manifest()
        return dict(m.get("meta", {})) if m else {}


def replace_table(store: TableStore, name: str, df: DataFrame, columns) -> DataFrame:
    """Replace a stored table with ``df`` cast to its declared ``(name, type)`` columns, in one switch.

    Readers see the old rows or the new ones, never an empty or half-written table.
    """
    typed = df.select(*[F.col(c).cast(t).alias(c) for c, t in columns])
    version = store.begin()
    path = store.write(version, name, typed)
    store.publish(version, {name: path})
    return store.read(name)


def source_tag(base_dir: str) -> str:
    """A short name for a source folder, the same from wherever the job is started.

    Plain local paths are made absolute; URIs are kept as they are.
    """
    whole = base_dir if re.match(r"[A-Za-z][A-Za-z0-9+.-]*:", base_dir) else os.path.abspath(base_dir)
    return hashlib.sha1(whole.rstrip("/").encode()).hexdigest()[:12]


def store_for(spark: SparkSession, base_dir: str, name: str = "consolidated") -> TableStore:
    """The store of one source folder, below the session's shared checkpoint folder."""
    return TableStore(spark, work_path(spark, "cutover-store", f"{name}-{source_tag(base_dir)}"))
