"""Append-only tables in a Spark catalog. They require only a session, so they also work over Spark Connect."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit
from pyspark.sql.types import StringType, StructType

from wattloom.session import observe_row_count
from wattloom.sinks.commits import validate_schema, conform_to_schema, new_commit_id

COMMIT_ID_COL = "commit_id"


class CatalogTable:
    """An existing catalog table in any format that the cluster supports, such as Iceberg.

    DataSource V2 tables are written with ``writeTo(name).append()``, which resolves columns by name and commits
    through the catalog. V1 tables don't support that, so they fall back to ``insertInto`` in table column order.

    If the table has an extra string column ``commit_id``, it is used to make appends idempotent.
    Without it, a retry after a crash can write duplicates. Each ID is first recorded in a small journal table,
    ``<name>_commits``, created in ``table_format``, so the main table is scanned only on a retry.
    All ``planned`` commit IDs are looked up and recorded in one batch with the first append, so no other writer
    may use them while this one is active.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        schema: StructType,
        table_format: str | None = None,
        planned: Collection[str] = (),
    ) -> None:
        self.spark = spark
        self.name = name
        self.schema = schema
        self.table_format = table_format
        self.journal = (
            f"{name[:-1]}_commits`" if name.endswith("`") else f"{name}_commits"
        )
        self.is_v2: bool | None = None
        self._planned = set(planned)
        self._untried: set[str] = set()

    def check(self) -> StructType:
        """Validate that the table exists with the expected schema, and return it, including any ``commit_id``."""
        return resolve_stored_schema(
            _read_refreshed_table(self.spark, self.name).schema, self.schema, self.name
        )

    def append(self, df: DataFrame, commit_id: str | None = None) -> int:
        schema = self.check()
        commit_id = commit_id or new_commit_id()
        if COMMIT_ID_COL not in self.schema.names:
            df = df.withColumn(COMMIT_ID_COL, lit(commit_id))
        df = conform_to_schema(df, schema, self.name)
        if (
            COMMIT_ID_COL in schema.names
            and not self._is_first_try(commit_id)
            and self.has_commit(commit_id)
        ):
            return 0
        # A micro-batch runs in its own session, whose cached file listings may be stale.
        df.sparkSession.catalog.refreshTable(self.name)
        return self._insert(df)

    def has_commit(self, commit_id: str) -> bool:
        """Return whether rows were appended with this ID. Checks the journal first, if it exists."""
        table_names = (
            [self.journal, self.name]
            if self.spark.catalog.tableExists(self.journal)
            else [self.name]
        )
        return all(
            not _read_refreshed_table(self.spark, name)
            .filter(col(COMMIT_ID_COL) == commit_id)
            .isEmpty()
            for name in table_names
        )

    def read(self, commit_id: str | None = None) -> DataFrame:
        df = _read_refreshed_table(self.spark, self.name)
        return (df.filter(col(COMMIT_ID_COL) == commit_id) if commit_id else df).select(
            self.schema.names
        )

    def _insert(self, df: DataFrame) -> int:
        """Write ``df`` and return its row count, detecting on the first append whether the table is V1 or V2.

        Falling back to V1 is safe because a write that fails analysis has written nothing.
        """
        observed_df, get_row_count = observe_row_count(df)
        if self.is_v2 is False:
            observed_df.write.insertInto(self.name)
            return get_row_count()
        try:
            observed_df.writeTo(self.name).append()
        except AnalysisException:
            if self.is_v2:
                raise
            self.is_v2 = False
            return self._insert(df)
        self.is_v2 = True
        return get_row_count()

    def _is_first_try(self, commit_id: str) -> bool:
        """Ensure the ID is in the journal, and return whether this is guaranteed to be its first append attempt."""
        if commit_id not in self._untried:
            self._untried |= self._note({commit_id, *self._planned})
            self._planned.clear()
        is_first_attempt = commit_id in self._untried
        self._untried.discard(commit_id)
        return is_first_attempt

    def _note(self, commit_ids: set[str]) -> set[str]:
        """Record any missing IDs in the journal and return them. A new journal is seeded with the table's IDs."""
        if not self.spark.catalog.tableExists(self.journal):
            self.spark.table(self.name).select(
                COMMIT_ID_COL
            ).distinct().write.saveAsTable(self.journal, self.table_format)
        existing_ids_df = _read_refreshed_table(self.spark, self.journal).filter(
            col(COMMIT_ID_COL).isin(sorted(commit_ids))
        )
        new_ids = commit_ids - {row[COMMIT_ID_COL] for row in existing_ids_df.collect()}
        if new_ids:
            new_ids_df = self.spark.range(1, numPartitions=1).select(
                explode(lit(sorted(new_ids))).alias(COMMIT_ID_COL)
            )
            new_ids_df.write.insertInto(self.journal)
        return new_ids


def resolve_stored_schema(
    stored_schema: StructType, schema: StructType, table_name: str
) -> StructType:
    """Return ``schema`` in ``stored_schema`` order, adding ``commit_id`` if the table has it. Raise on a mismatch."""
    if COMMIT_ID_COL in stored_schema.names and COMMIT_ID_COL not in schema.names:
        schema = StructType(list(schema)).add(COMMIT_ID_COL, StringType())
    validate_schema(stored_schema, schema, table_name)
    return StructType([schema[name] for name in stored_schema.names])


def _read_refreshed_table(spark: SparkSession, table_name: str) -> DataFrame:
    spark.catalog.refreshTable(table_name)
    return spark.table(table_name)
