"""Stored tables that are updated incrementally from catalog exports.

Merges are idempotent, and the result does not depend on how exports are ordered or batched.
When a merge writes two tables, the second write commits it. Until then readers see the pre-merge
state, and a retry rewrites the same version.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from cinelake.plans import exports, income_ledger
from cinelake.schemas import RAW_MOVIE_SCHEMA, to_ddl
from cinelake.scratch import materialize, scratch_scope
from cinelake.sinks.keyed_table import TableSpec

_LINEAGE_DDL = "source_file string, record_no bigint"
CATALOG = TableSpec(
    "catalog", f"{to_ddl(RAW_MOVIE_SCHEMA)}, {_LINEAGE_DDL}", ["id"], skewed=True
)
INCOME_LEDGER = TableSpec("income_ledger", income_ledger.COLUMNS, income_ledger.KEYS)
RATING_VERSIONS = TableSpec(
    "rating_history",
    "id string, version int, rating double, from_file string, to_file string, exports bigint",
    ["id"],
)
# A late-arriving file can split an existing version, so per-file ratings are stored as well.
REPORTED_RATINGS = TableSpec(
    "reported_ratings", f"id string, rating double, {_LINEAGE_DDL}", ["id"]
)


class StoredCatalog:
    """The stored raw catalog, where the latest update for an id replaces all of its rows."""

    def __init__(self, spark: SparkSession, folder: str):
        self._movies = CATALOG.open(spark, folder)
        self._ledger = INCOME_LEDGER.open(spark, folder)

    def initialize(self, raw_df: DataFrame) -> None:
        """Store `raw_df` as the initial snapshot, unless the catalog is already initialized."""
        if self._movies.next_version() == 0:
            null_lineage = {"source_file": lit(None), "record_no": lit(None)}
            self._movies.upsert(raw_df.withColumns(null_lineage), 0)

    def track_income(self) -> None:
        """Initialize the genre income ledger from the current catalog. Later merges update it."""
        if not self._tracks_income():
            opening_balances_df = income_ledger.aggregate_balances(
                income_ledger.compute_deltas(self._movies.read(), +1)
            )
            self._ledger.upsert(opening_balances_df, self._next_merge() - 1)

    def merge(self, records_df: DataFrame) -> None:
        """Upsert the updates in the CSV records that are newer than the stored rows."""
        version = self._next_merge()
        with scratch_scope(records_df.sparkSession):
            updates_df = self._newer_than_stored(
                materialize(exports.get_latest_updates(records_df))
            )
            if self._tracks_income():
                updates_df = materialize(updates_df)
                self._post_income(updates_df, version)
            self._movies.upsert(updates_df, version)

    def read(self) -> DataFrame:
        """Read the merged catalog. `source_file` identifies the export that updated a row."""
        return self._movies.read().drop("record_no")

    def income_by_genre(self) -> DataFrame:
        """Return the entry count and average income per genre. Requires `track_income`."""
        if not self._tracks_income():
            raise ValueError("This catalog does not track its income.")
        return income_ledger.build_income_report(
            self._ledger.read(before=self._next_merge())
        )

    def _next_merge(self) -> int:
        version = self._movies.next_version()
        if version == 0:
            raise ValueError("The catalog has not been initialized.")
        return version

    def _tracks_income(self) -> bool:
        return self._ledger.next_version() > 0

    def _newer_than_stored(self, updates_df: DataFrame) -> DataFrame:
        stored_updates_df = self._movies.read(keys_of=updates_df).filter(
            col("source_file").isNotNull()
        )
        applied_order_df = stored_updates_df.select(
            "id", exports.export_order().alias("applied")
        )
        is_newer = col("applied").isNull() | (exports.export_order() > col("applied"))
        return (
            updates_df.join(applied_order_df, "id", "left")
            .filter(is_newer)
            .drop("applied")
        )

    def _post_income(self, updates_df: DataFrame, version: int) -> None:
        ledger_df = (
            self._ledger.read(before=version)
            .union(
                income_ledger.compute_deltas(self._movies.read(keys_of=updates_df), -1)
            )
            .union(income_ledger.compute_deltas(updates_df, +1))
        )
        self._ledger.upsert(income_ledger.aggregate_balances(ledger_df), version)


class RatingHistory:
    """SCD Type 2 history of movie ratings, with each version's validity bounded by export files."""

    def __init__(self, spark: SparkSession, folder: str):
        self._reported = REPORTED_RATINGS.open(spark, folder)
        self._versions = RATING_VERSIONS.open(spark, folder)

    def merge(self, records_df: DataFrame) -> None:
        """Rebuild the history for only the ids that the CSV records update."""
        version = self._versions.next_version()
        with scratch_scope(records_df.sparkSession):
            incoming_df = materialize(
                exports.parse_updates(records_df).select(*self._reported.schema.names)
            )
            existing_df = self._reported.read(before=version, keys_of=incoming_df)
            reported_df = self._reported.upsert(
                exports.get_latest_per_file(existing_df.union(incoming_df)), version
            )
            self._versions.upsert(exports.build_rating_history(reported_df), version)

    def read(self) -> DataFrame:
        """Return one row per movie id and version."""
        return self._versions.read()
