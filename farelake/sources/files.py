"""File listing, Parquet footer and small JSON file utilities for any file system available to Spark."""

import json
import uuid
from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager
from datetime import UTC, datetime
from functools import cache, partial

from pyspark.sql import SparkSession


class Files:
    """Hadoop FileSystem wrapper that resolves local, HDFS and object store paths the same way Spark does."""

    def __init__(self, spark: SparkSession) -> None:
        self._class = cache(partial(getattr, spark._jvm))
        self._conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._path = self._class("org.apache.hadoop.fs.Path")

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def uri(self, path: str) -> str:
        """Return the fully qualified URI, for readers that don't know the session's default file system."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toUri().toASCIIString()

    def is_file(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()

    def size(self, path: str) -> int:
        """Return the total size of a file or directory in bytes."""
        fs, hadoop_path = self._locate(path)
        return fs.getContentSummary(hadoop_path).getLength()

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted matching paths, fetched as one string to avoid a slow Py4J call per path."""
        fs, hadoop_path = self._locate(pattern)
        if not (matches := fs.globStatus(hadoop_path)):
            return []
        paths = self._class("org.apache.hadoop.fs.FileUtil").stat2Paths(matches)
        return sorted(
            self._class("scala.Predef")
            .genericWrapArray(paths)
            .mkString("\n")
            .split("\n")
        )

    def parquet_layout(self, path: str) -> str:
        """Return the physical schema in a file's footer as a comparable string. Raises if the file is not Parquet."""
        source = self._class("org.apache.parquet.hadoop.util.HadoopInputFile").fromPath(
            self._path(path), self._conf
        )
        options = (
            self._class("org.apache.parquet.HadoopReadOptions")
            .builder(self._conf)
            .build()
        )
        with closing(
            self._class("org.apache.parquet.hadoop.ParquetFileReader").open(
                source, options
            )
        ) as reader:
            return reader.getFileMetaData().getSchema().getFields().toString()

    def read_json(self, path: str) -> dict:
        fs, hadoop_path = self._locate(path)
        with closing(fs.open(hadoop_path)) as stream:
            return json.loads(stream.readAllBytes())

    def write_json(self, path: str, document: Mapping) -> None:
        """Create a JSON file by writing and renaming a hidden temp file, so readers never see a partial write."""
        fs, target_path = self._locate(path)
        temp_path = self._path(target_path.getParent(), f".draft-{uuid.uuid4().hex}")
        with closing(fs.create(temp_path, False)) as stream:
            stream.write(json.dumps(document, indent=2, default=str).encode())
        if fs.exists(target_path) or not fs.rename(temp_path, target_path):
            raise FileExistsError(f"could not create {path}")

    def write_dated_json(self, directory: str, prefix: str, document: Mapping) -> str:
        """Write a JSON file with the current UTC timestamp in its name and content, and return its path."""
        now = datetime.now(UTC)
        path = f"{directory}/{prefix}_{now:%Y%m%d_%H%M%S_%f}.json"
        self.write_json(path, {**document, "created_at_utc": now.isoformat()})
        return path

    def read_latest_json(self, directory: str, prefix: str) -> dict:
        """Return the latest document written by `write_dated_json` for `prefix`, or an empty dict if there is none."""
        paths = self.glob(f"{directory}/{prefix}_*.json")
        return self.read_json(paths[-1]) if paths else {}

    @contextmanager
    def staging_area(self, parent_dir: str) -> Iterator[tuple[str, str]]:
        """Yield unique paths for a staging directory and the manifest that marks it complete. The caller creates both.

        On success, both are deleted, manifest first. On failure, they are left in place for recovery.
        """
        staging_dir = f"{parent_dir}/{uuid.uuid4().hex}"
        manifest_path = f"{staging_dir}.json"
        yield staging_dir, manifest_path
        self.discard(manifest_path)
        self.discard(staging_dir)

    def move(self, source: str, target: str) -> None:
        """Move a file or directory to `target`, which must not already exist."""
        fs, target_path = self._locate(target)
        fs.mkdirs(target_path.getParent())
        if fs.exists(target_path) or not fs.rename(self._path(source), target_path):
            raise OSError(f"could not move {source} to {target}")

    def discard(self, path: str) -> None:
        """Recursively delete a file or directory. Use only for uniquely named paths created by the current run."""
        fs, hadoop_path = self._locate(path)
        fs.delete(hadoop_path, True)

    def _locate(self, path: str):
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._conf), hadoop_path
