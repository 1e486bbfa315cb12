"""Write one plain file per row."""

import posixpath
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floorsift.storage import Storage


def write_files(files_df: DataFrame, folder: str) -> int:
    """Write each row's ``body`` to its ``path`` under ``folder`` and return the file count.

    Spark's writers generate their own file names, but a CSV bucket needs exact ones.
    Task retries are idempotent: they write the same bytes to the same paths.
    """
    target = Storage(files_df.sparkSession).for_tasks(folder)

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = target.open()
        for batch in batches:
            for path, body in zip(batch["path"].to_pylist(), batch["body"]):
                if ".." in path.split("/"):
                    raise ValueError(f"{path} leads out of {target.uri}")
                file_system.create_dir(posixpath.dirname(f"{root}/{path}"))
                with file_system.open_output_stream(
                    f"{root}/{path}", compression=None
                ) as stream:
                    stream.write(body.as_buffer())
            yield pa.record_batch({"files": [batch.num_rows]})

    counts_df = files_df.select("path", "body").mapInArrow(write_batches, "files long")
    return counts_df.agg(F.sum("files")).first()[0] or 0
