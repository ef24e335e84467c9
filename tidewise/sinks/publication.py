"""Publishing a table through a writer of the caller's own, all or nothing.

Tasks write new files aside. Only when all have succeeded does Spark's driver replace the
list of current files, in one step. So a task that fails and runs again leaves each row
once, and a job that fails leaves the earlier publication as it was.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyarrow import fs
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage

CURRENT = "_current.json"


@dataclass
class Written(WriterCommitMessage):
    """The file that one task has written, or none."""

    file: str | None


def _source(folder: str, write: Callable[[Iterator[Row], str], None]) -> type[DataSource]:
    class Writer(DataSourceWriter):
        def write(self, rows: Iterator[Row]) -> Written:
            file = f"{folder}/{uuid.uuid4().hex}"
            system, path = fs.FileSystem.from_uri(file)
            system.create_dir(path.rpartition("/")[0])
            write(rows, file)
            return Written(file if system.get_file_info(path).type != fs.FileType.NotFound else None)

        def commit(self, messages: list[Written | None]) -> None:
            system, path = fs.FileSystem.from_uri(f"{folder}/{CURRENT}")
            system.create_dir(path.rpartition("/")[0])
            new = f"{path}.{uuid.uuid4().hex}"
            with system.open_output_stream(new) as out:
                out.write(json.dumps([m.file for m in messages if m and m.file]).encode())
            system.move(new, path)

        def abort(self, messages: list[Written | None]) -> None:
            """Nothing to take back: files are current only once they are listed."""

    class Publication(DataSource):
        @classmethod
        def name(cls) -> str:
            return "publication"

        def writer(self, schema, overwrite: bool) -> DataSourceWriter:
            return Writer()

    return Publication


def publish_rows(df: DataFrame, folder: str, write: Callable[[Iterator[Row], str], None]) -> None:
    """Replace the publication in ``folder`` by ``df``.

    ``write(rows, file)`` runs once per partition, in the executors, and writes a new file of
    any format; it may leave out an empty partition. ``folder`` is a URI or absolute path
    that the driver and all executors share. Files of earlier publications and of failed
    tasks stay there unlisted.
    """
    spark = df.sparkSession
    spark.dataSource.register(_source(folder, write))
    df.write.format("publication").mode("append").save()


def published_files(folder: str) -> list[str]:
    """The files of the current publication; none before the first."""
    system, path = fs.FileSystem.from_uri(f"{folder}/{CURRENT}")
    if system.get_file_info(path).type == fs.FileType.NotFound:
        return []
    with system.open_input_stream(path) as found:
        return json.loads(found.read())


def read_published(spark: SparkSession, folder: str, schema: str, fmt: str = "parquet") -> DataFrame:
    """The current publication as a table."""
    files = published_files(folder)
    return spark.read.schema(schema).format(fmt).load(files) if files else spark.createDataFrame([], schema)
