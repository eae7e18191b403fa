"""Access to the warehouse tables stored under a common root directory."""

from pyspark.sql import SparkSession

from ratehouse.schemas import TableSpec
from ratehouse.session import apply_tuning, work_folder
from ratehouse.settings import DEFAULT_SETTINGS, Settings
from ratehouse.sources.inputs import input_segments
from ratehouse.sources.table import Table


class Warehouse:
    """Looks up tables by spec, as in ``warehouse[STAGING].read()``. Each table supports one writer at a time."""

    def __init__(
        self, spark: SparkSession, root: str, settings: Settings = DEFAULT_SETTINGS
    ):
        self.spark = apply_tuning(spark)
        self.root = str(root).rstrip("/")
        self.settings = settings
        self._tables: dict[str, Table] = {}

    @classmethod
    def scratch(
        cls,
        spark: SparkSession,
        data_dir: str,
        *seed_specs: TableSpec,
        settings: Settings = DEFAULT_SETTINGS
    ) -> "Warehouse":
        """Create a warehouse in the shared work directory, seeding the given tables from the input tables.

        No data is copied, and the inputs are never modified.
        """
        warehouse = cls(spark, work_folder(spark, "warehouse"), settings)
        for spec in seed_specs:
            warehouse[spec].create(starting_from=input_segments(spark, data_dir, spec))
        return warehouse

    def __getitem__(self, spec: TableSpec) -> Table:
        if spec.name not in self._tables:
            self._tables[spec.name] = Table(self.spark, self.root, spec)
        return self._tables[spec.name]
