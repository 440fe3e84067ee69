"""Read and write payload files, each containing one GeoJSON document that may span multiple lines."""

from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, when

from tremorlake.functions.json_features import split_features
from tremorlake.session import shuffle_partitions, use_small_arrow_batches
from tremorlake.storage import make_folder, qualified_uri


def write_payload_files(payloads: DataFrame, output_dir: str) -> int:
    """Write each row's `body` as the UTF-8 file `file_name` in `output_dir`, and return the number of files.

    Spark's writers choose their own file names, so executors write these through Arrow's file systems.
    Task retries are idempotent: they write the same bytes to the same paths.
    """
    spark = payloads.sparkSession
    make_folder(spark, output_dir)
    uri = qualified_uri(spark, output_dir).replace("s3a://", "s3://", 1)

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, path = FileSystem.from_uri(uri)
        for batch in batches:
            for name, body in zip(
                batch["file_name"].to_pylist(), batch["body"], strict=True
            ):
                if "/" in name:
                    raise ValueError(f"Not a plain file name: {name}")
                with file_system.open_output_stream(f"{path}/{name}") as file:
                    file.write(body.as_buffer())
            yield pa.record_batch({"n_files": [batch.num_rows]})

    file_counts_df = payloads.select("file_name", "body").mapInArrow(
        write_batches, "n_files bigint"
    )
    with use_small_arrow_batches(spark):
        return file_counts_df.agg(F.sum("n_files")).first()[0] or 0


def read_payload_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Decode each non-empty file into one row: its URI as `source_file`, its `features`, and a `reason` if corrupt."""
    # The binary reader has far less per-file overhead than the text reader.
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    files = reader.load(input_dir).selectExpr("path AS source_file", "content")
    # Spark packs only a few dozen small files into each task, so coalesce to avoid many small files downstream.
    files = files.coalesce(
        max(spark.sparkContext.defaultParallelism, shuffle_partitions(spark))
    )
    reason = when(isnull("document"), "parse_error").when(
        isnull("document.features"), "wrong_format"
    )
    documents = files.withColumn("document", split_features(col("content")))
    return documents.select("source_file", reason.alias("reason"), "document.*")
