"""Compact the message archive's closed date partitions and deduplicate resent messages.

Each run with files to compact writes one generation: the rewritten partitions, followed by a
manifest of their appended source files. A generation is committed only once its manifest is
complete, so an interrupted run is invisible to readers.
"""

from collections import defaultdict
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from cinelake.filesystem import CreatedFolderTracker, join_path, glob_paths, glob_escape
from cinelake.functions.instants import utc_date
from cinelake.schemas import MESSAGE_SCHEMA, to_ddl
from cinelake.streaming import routing
from cinelake.streaming.run import StreamConfig

COMPACTED_FOLDER = "compacted_archive"


class MessageArchive:
    """The archive written by `routing.start_archive`, together with its compacted partitions."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder
        self._compacted = join_path(folder, COMPACTED_FOLDER)
        self._written = CreatedFolderTracker(spark)

    def start_appending(
        self, messages_df: DataFrame, config: StreamConfig
    ) -> StreamingQuery:
        """Start the stream that appends messages."""
        self._written.claim(join_path(self._folder, routing.ARCHIVE_FOLDER))
        return routing.start_archive(messages_df, self._folder, config)

    def read(self) -> DataFrame:
        """Read all messages, with `sent_date` and each row's occurrence count in `copies`."""
        appended_files = [path for paths in self._appended().values() for path in paths]
        return self._scan([*self._compacted_days().values(), *appended_files])

    def compact(self, rows_per_file: int = 1_000_000) -> None:
        """Compact each date partition that has new files, except the archive's latest partition.

        Superseded files are deleted if this instance wrote them. `superseded` lists the rest.
        """
        appended_by_day = self._appended()
        compacted_by_day = self._compacted_days()
        days = sorted(
            appended_by_day.keys()
            - {max([*appended_by_day, *compacted_by_day], default=None)}
        )
        if not days:
            return
        new_files = [path for day in days for path in appended_by_day[day]]
        source_df = self._scan(
            [
                *new_files,
                *(compacted_by_day[day] for day in days if day in compacted_by_day),
            ]
        )
        generation_path = join_path(self._compacted, f"{len(self._generations()):010d}")
        self._written.claim(generation_path)
        deduplicated_df = source_df.groupBy("sent_date", "sent_at", "key", "value").agg(
            F.min("msg_offset").alias("msg_offset"), F.sum("copies").alias("copies")
        )
        num_partitions = -(-source_df.count() // rows_per_file)
        writer = deduplicated_df.repartitionByRange(
            num_partitions, "sent_date", "msg_offset"
        ).write.mode("overwrite")
        writer.save(
            generation_path,
            "parquet",
            partitionBy="sent_date",
            maxRecordsPerFile=rows_per_file,
        )

        if _messages_per_day(self._scan([generation_path])) != _messages_per_day(
            source_df
        ):
            raise RuntimeError(
                f"{generation_path} does not stand for the messages that it replaces."
            )
        manifest_df = self._spark.createDataFrame(
            [(_relative_file_path(path),) for path in new_files], "file string"
        )
        manifest_df.coalesce(1).write.parquet(join_path(generation_path, "sources"))
        self._written.remove_within(self.superseded())

    def superseded(self) -> list[str]:
        """List the files and folders superseded by compaction, which `read` no longer scans."""
        active_partitions = set(self._compacted_days().values())
        archive_files = glob_paths(
            self._spark,
            join_path(self._folder, routing.ARCHIVE_FOLDER),
            "*=*/*.parquet",
        )
        compacted_sources = self._absorbed()
        stale_partitions = [
            path for path in self._day_folders() if path not in active_partitions
        ]
        return [
            *stale_partitions,
            *(
                path
                for path in archive_files
                if _relative_file_path(path) in compacted_sources
            ),
        ]

    def _generations(self) -> list[str]:
        markers = glob_paths(self._spark, self._compacted, "*/sources/_SUCCESS")
        return sorted(marker.rsplit("/", 2)[0] for marker in markers)

    def _day_folders(self) -> list[str]:
        return [
            partition
            for path in self._generations()
            for partition in glob_paths(self._spark, path, "*=*")
        ]

    def _compacted_days(self) -> dict[str, str]:
        """Map each date partition to its path in the latest generation that contains it."""
        return {path.rpartition("/")[2]: path for path in self._day_folders()}

    def _absorbed(self) -> set[str]:
        manifest_paths = [
            glob_escape(join_path(path, "sources")) for path in self._generations()
        ]
        return {
            file
            for file, in self._spark.read.schema("file string")
            .parquet(*manifest_paths)
            .collect()
        }

    def _appended(self) -> dict[str, list[str]]:
        """Return the stream's committed but uncompacted files, grouped by date partition."""
        compacted_sources = self._absorbed()
        files_by_day = defaultdict(list)
        for path in map(
            unquote, routing.read_archive(self._spark, self._folder).inputFiles()
        ):
            if _relative_file_path(path) not in compacted_sources:
                files_by_day[path.split("/")[-2]].append(path)
        return files_by_day

    def _scan(self, paths: list[str]) -> DataFrame:
        reader = self._spark.read.schema(f"{to_ddl(MESSAGE_SCHEMA)}, copies bigint")
        df = reader.parquet(*map(glob_escape, paths), recursiveFileLookup=True)
        return df.withColumn("sent_date", utc_date(col("sent_at"))).fillna(
            {"copies": 1}
        )


def _relative_file_path(path: str) -> str:
    """Return the partition folder and file name, which stay the same if the archive is moved."""
    return "/".join(path.split("/")[-2:])


def _messages_per_day(df: DataFrame) -> dict:
    return dict(df.groupBy("sent_date").sum("copies").collect())
