"""File utilities for any Hadoop-compatible file system."""

import uuid
from collections.abc import Sequence
from contextlib import closing

from pyspark.sql import SparkSession


class FileSystem:
    """Hadoop FileSystem wrapper that takes string paths, such as ``hdfs://...``, ``s3a://...`` or ``/mnt/shared/...``."""

    def __init__(self, spark: SparkSession):
        self._hadoop = spark._jvm.org.apache.hadoop
        self._gateway = spark.sparkContext._gateway
        self._to_path = self._hadoop.fs.Path
        self._configuration = spark._jsc.hadoopConfiguration()

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._resolve(path)
        return fs.exists(hadoop_path)

    def names_in(self, directory: str) -> list[str]:
        """Return the sorted entry names of a directory, or an empty list if it does not exist."""
        fs, hadoop_path = self._resolve(directory)
        if not fs.exists(hadoop_path):
            return []
        return sorted(
            status.getPath().getName() for status in fs.listStatus(hadoop_path)
        )

    def make_folder(self, path: str) -> None:
        fs, hadoop_path = self._resolve(path)
        fs.mkdirs(hadoop_path)

    def touch(self, path: str) -> None:
        fs, hadoop_path = self._resolve(path)
        fs.createNewFile(hadoop_path)

    def read(self, path: str) -> bytes:
        fs, hadoop_path = self._resolve(path)
        with closing(fs.open(hadoop_path)) as input_stream:
            return bytes(input_stream.readAllBytes())

    def write(self, path: str, content: bytes) -> None:
        fs, hadoop_path = self._resolve(path)
        with closing(fs.create(hadoop_path, False)) as output_stream:
            output_stream.write(content)

    def move(self, source: str, destination: str) -> None:
        fs, hadoop_path = self._resolve(source)
        if not fs.rename(hadoop_path, self._to_path(destination)):
            raise OSError(f"could not move {source} to {destination}")

    def concatenate(self, prefix: bytes, part_paths: Sequence[str], path: str) -> None:
        """Write ``prefix`` followed by the contents of each part file to a new file."""
        fs, hadoop_path = self._resolve(path)
        with closing(fs.create(hadoop_path, False)) as output_stream:
            output_stream.write(prefix)
            for part_fs, part_path in map(self._resolve, part_paths):
                with closing(part_fs.open(part_path)) as input_stream:
                    self._hadoop.io.IOUtils.copyBytes(
                        input_stream, output_stream, self._configuration, False
                    )

    def hidden_beside(self, path: str, prefix: str) -> str:
        """Return a unique sibling path with a leading underscore, so readers of the parent directory skip it."""
        return self._to_path(
            self._to_path(path).getParent(), f"_{prefix}-{uuid.uuid4().hex}"
        ).toString()

    def put_in_place(self, staging_path: str, path: str) -> None:
        """Move a staged file or directory to ``path``. A file replaces another file in a single rename.

        No file system supports that for directories, so in other cases the existing target is first moved to a hidden
        backup path. The backup is restored if the move fails and is left in place otherwise.
        """
        (fs, source), target = self._resolve(staging_path), self._to_path(path)
        if not fs.exists(target):
            self.move(staging_path, path)
        elif fs.getFileStatus(source).isFile() and fs.getFileStatus(target).isFile():
            rename_options = self._gateway.new_array(self._hadoop.fs.Options.Rename, 1)
            rename_options[0] = self._hadoop.fs.Options.Rename.OVERWRITE
            context = self._hadoop.fs.FileContext.getFileContext(
                fs.getUri(), self._configuration
            )
            context.rename(
                fs.makeQualified(source), fs.makeQualified(target), rename_options
            )
        else:
            backup_path = self.hidden_beside(path, "replaced")
            self.move(path, backup_path)
            try:
                self.move(staging_path, path)
            except BaseException:
                self.move(backup_path, path)
                raise

    def _resolve(self, path: str):
        hadoop_path = self._to_path(path)
        return hadoop_path.getFileSystem(self._configuration), hadoop_path
