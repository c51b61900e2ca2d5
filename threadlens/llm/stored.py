"""Tables written once and read back, to cut lineage and to fix row placement."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame

from threadlens.session import checkpoint_dir


@dataclass
class StoredTable:
    """A table in the session's shared checkpoint folder."""

    frame: DataFrame
    path: str

    def drop(self) -> None:
        """Delete the table's own folder once nothing reads it any more."""
        jvm_path = self.frame.sparkSession._jvm.org.apache.hadoop.fs.Path(self.path)
        conf = self.frame.sparkSession._jsc.hadoopConfiguration()
        jvm_path.getFileSystem(conf).delete(jvm_path, True)


def stored(df: DataFrame) -> StoredTable:
    """Write ``df`` as Parquet to the shared checkpoint folder and read it back.

    A lost executor then costs a reread of files instead of a recomputation, and
    later steps all see the same rows whatever happens to the source.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/table-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return StoredTable(spark.read.schema(df.schema).parquet(path), path)
