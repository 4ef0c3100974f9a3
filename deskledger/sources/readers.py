"""Separate readers for the source extracts and the audited ground truth tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from deskledger.period import Period
from deskledger.sources.schemas import SOURCES, TRUTH, TableSpec
from deskledger.sources.store import Store


class MissingSourceError(FileNotFoundError):
    """Raised when a required input table is missing."""


def resolve_table_path(store: Store, name: str) -> str:
    """Return a table's relative path: either the directory ``name`` or ``name.parquet``."""
    for candidate in (name, f"{name}.parquet"):
        if store.exists(candidate):
            return candidate
    raise MissingSourceError(f"{store.root} holds neither {name} nor {name}.parquet")


def is_delivered(spark: SparkSession, root: str, name: str) -> bool:
    try:
        return bool(resolve_table_path(Store(spark, root), name))
    except MissingSourceError:
        return False


def expected_tables(spark: SparkSession, root: str) -> dict[str, TableSpec]:
    """Return specs for all ten sources and any optional ground truth tables under ``root``."""
    return SOURCES | {
        name: TRUTH[name] for name in TRUTH if is_delivered(spark, root, name)
    }


def source_fingerprint(spark: SparkSession, root: str) -> str:
    """Hash file paths, sizes and modification times to detect changes without opening files."""
    store = Store(spark, root)
    paths = [
        store.path(resolve_table_path(store, name))
        for name in expected_tables(spark, root)
    ]
    files = spark.read.load(paths, format="binaryFile", recursiveFileLookup=True)
    return str(
        files.selectExpr("bit_xor(xxhash64(path, length, modificationTime))").first()[0]
    )


def _read_table(store: Store, name: str, spec: TableSpec) -> DataFrame:
    return store.read(resolve_table_path(store, name), spec.ddl).selectExpr(*spec.types)


def read_source(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a source extract, matching its columns by name to the declared schema."""
    return _read_table(Store(spark, root), name, SOURCES[name])


def read_truth(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a ground truth table. Only evaluation and training code may call this."""
    return _read_table(Store(spark, root), name, TRUTH[name])


def read_tap_folders(spark: SparkSession, root: str, period: Period) -> DataFrame:
    """Read taps from the ``dt=`` partitions in ``period``, pruning all other partitions."""
    store = Store(spark, root)
    taps = store.read(
        resolve_table_path(store, "badge_taps"), f"{SOURCES['badge_taps'].ddl}, dt date"
    )
    return taps.filter(period.covers("dt"))


class Sources:
    """The ten source extracts, keyed by name and loaded lazily.

    Labelling and sizing read their input only through this class, which exposes no ground truth.
    ``location`` returns the URI of a table that maps directly to a set of Parquet files.
    """

    def __init__(
        self,
        spark: SparkSession,
        open_table: Callable[[str], DataFrame],
        location: Callable[[str], str | None] = lambda name: None,
    ) -> None:
        self.spark = spark
        self.location = location
        self._open_table = open_table
        self._tables: dict[str, DataFrame] = {}

    @classmethod
    def open(cls, spark: SparkSession, root: str) -> Sources:
        """Open Parquet extracts in ``root``. For a catalog, use ``Sources(spark, spark.table)``."""
        store = Store(spark, root)
        return cls(
            spark,
            lambda name: read_source(spark, root, name),
            lambda name: store.within(
                store.current(resolve_table_path(store, name))
            ).location(),
        )

    def __getitem__(self, name: str) -> DataFrame:
        if name not in SOURCES:
            raise KeyError(f"{name} is not one of the source extracts")
        if name not in self._tables:
            df = self._open_table(name)
            expected_columns = list(SOURCES[name].types)
            self._tables[name] = (
                df if df.columns == expected_columns else df.select(expected_columns)
            )
        return self._tables[name]

    def replacing(self, **overrides: DataFrame) -> Sources:
        """Return a copy of these sources with the given tables overridden."""
        return Sources(
            self.spark,
            lambda name: overrides[name] if name in overrides else self[name],
            lambda name: None if name in overrides else self.location(name),
        )
