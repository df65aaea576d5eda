"""Hash-bucketed Parquet folders that support key lookups without a full scan.

A large folder is partitioned by the leading bits of the key hash, as `bits=<n>/bucket=<number>`,
with enough bits for buckets of about `BUCKET_BYTES`. A small folder is left unpartitioned.
"""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, shiftrightunsigned, xxhash64
from pyspark.sql.types import StructType

from cinelake.filesystem import glob_paths, folder_size
from cinelake.scratch import new_scratch_path, scratch_scope

BUCKET_BYTES = 32 * 2**20
# Lookups that span more buckets than this fall back to a full scan.
MAX_BUCKETS_LOOKED_UP = 10_000


class KeyBuckets:
    """A Parquet folder with a known `schema`, bucketed by `keys`."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, keys: Sequence[str]
    ):
        self._spark = spark
        self._path = path
        self._schema = schema
        self._keys = keys

    @classmethod
    def write(cls, df: DataFrame, path: str, keys: Sequence[str]) -> "KeyBuckets":
        """Overwrite `path` with `df`, which is staged and sized before the target is modified."""
        spark = df.sparkSession
        dataset = cls(spark, path, df.schema, keys)
        with scratch_scope(spark):
            staging_path = new_scratch_path(spark)
            df.write.parquet(staging_path)
            bits = (folder_size(spark, staging_path) // BUCKET_BYTES).bit_length()
            staged_df = dataset._scan([staging_path])
            if bits:
                bucketed_df = staged_df.withColumns(
                    {"bits": lit(bits), "bucket": dataset._bucket(bits)}
                )
                writer = bucketed_df.hint("rebalance", "bucket").write.partitionBy(
                    "bits", "bucket"
                )
            else:
                writer = staged_df.write
            writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
            writer.mode("overwrite").parquet(path)
        return dataset

    def read(self, keys_of: DataFrame | None = None) -> DataFrame:
        """Read the folder, pruning to the buckets of the keys in `keys_of` if selective enough."""
        if keys_of is not None and self._bits:
            buckets_df = keys_of.select(self._bucket(self._bits)).distinct()
            bucket_ids = [
                str(bucket_id)
                for bucket_id, in buckets_df.take(MAX_BUCKETS_LOOKED_UP + 1)
            ]
            if len(bucket_ids) <= min(MAX_BUCKETS_LOOKED_UP, 2**self._bits // 2):
                pattern = f"bits={self._bits}/bucket={{{','.join(bucket_ids)}}}"
                return self._scan(glob_paths(self._spark, self._path, pattern))
        return self._scan([self._path])

    @cached_property
    def _bits(self) -> int:
        partition_paths = glob_paths(self._spark, self._path, "bits=*")
        return int(partition_paths[0].rpartition("=")[2]) if partition_paths else 0

    def _bucket(self, bits: int) -> Column:
        key_columns = [col(key).cast(self._schema[key].dataType) for key in self._keys]
        return shiftrightunsigned(xxhash64(*key_columns), 64 - bits)

    def _scan(self, paths: list[str]) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(
            *paths, recursiveFileLookup=True
        )
