"""Export archived deliveries as CSV files."""

from __future__ import annotations

import re
from collections.abc import Iterator
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame

from shiftpay.toolkit.filesystem import FileSystem


def export_files(files_df: DataFrame, output_dir: str) -> None:
    """Write each ``content`` to ``<file_id>.csv`` in a new directory; null gives an empty file.

    Spark's writers cannot set file names, so tasks write through Arrow, which supports mounted
    directories, HDFS, S3 and GCS. Each file is renamed into place, so task retries are safe.
    """
    hadoop_fs = FileSystem(files_df.sparkSession, output_dir)
    if hadoop_fs.exists(output_dir):
        raise FileExistsError(output_dir)
    hadoop_fs.make_folder(output_dir)
    uri = quote(re.sub("^s3a:", "s3:", hadoop_fs.absolute(output_dir)), safe=":/@")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow_fs, root = fs.FileSystem.from_uri(uri)
        for batch in batches:
            for file_id, content in zip(*batch.columns, strict=True):
                temp_path = f"{root}/_{uuid4().hex}"
                with arrow_fs.open_output_stream(temp_path) as stream:
                    stream.write(content.as_buffer())
                arrow_fs.move(temp_path, f"{root}/{file_id}.csv")
        return iter(())

    contents_df = files_df.selectExpr("file_id", "coalesce(content, '') AS content")
    contents_df.mapInArrow(write_partition, "unused int").write.format("noop").mode(
        "append"
    ).save()
