"""Helpers for running NumPy and Arrow code on size-bounded batches inside Spark tasks."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from ratehouse.llm.corpus import text_or_empty
from ratehouse.session import set_if_unset, work_folder
from ratehouse.sources.files import Folder

TEXT_SLICE_BYTES = 2 << 20

# Cap the batch size, or the executor and its Python workers would hold several copies of each 10,000-document batch.
_ARROW_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "8m"}
_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_contexts_with_package: WeakSet[SparkContext] = WeakSet()


def distribute_package(spark: SparkSession) -> None:
    """Ship this package to executors. If it runs from an archive, ``--py-files`` has already shipped it."""
    if spark.sparkContext in _contexts_with_package or not _PACKAGE_DIR.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for source in _PACKAGE_DIR.rglob("*.py"):
            archive.writestr(
                source.relative_to(_PACKAGE_DIR.parent).as_posix(), source.read_bytes()
            )
    folder = Folder(spark, work_folder(spark, "library"))
    archive_name = f"{_PACKAGE_DIR.name}-{uuid.uuid4().hex}.zip"
    folder.publish(archive_name, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(f"{folder.path}/{archive_name}")
    _contexts_with_package.add(spark.sparkContext)


def prepare_task_schema(df: DataFrame, schema: pa.Schema) -> StructType:
    """Prepare the session of ``df`` to run Arrow tasks and convert the output ``schema`` to a Spark schema."""
    distribute_package(df.sparkSession)
    set_if_unset(df.sparkSession, _ARROW_CONF)
    return from_arrow_schema(schema)


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert sizes to cumulative offsets, starting at 0 and ending with the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def slice_by_bytes(
    texts: pa.Array, max_bytes: int = TEXT_SLICE_BYTES
) -> Iterator[slice]:
    """Yield row slices holding at most ``max_bytes`` of text each. A text over the limit gets its own slice."""
    offsets = sizes_to_offsets(pc.binary_length(texts).to_numpy())
    start = 0
    while start < len(texts):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_bytes, side="right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def _release_memory() -> None:
    """Release unused memory to the OS. Spark reuses Python workers, so each would otherwise stay at peak usage."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def with_text_annotations(
    docs: DataFrame, annotate_fn: Callable[[pa.Array], Sequence], schema: pa.Schema
) -> DataFrame:
    """Add the columns that ``annotate_fn`` computes for each batch of texts. Only the text is sent to Python."""

    @F.arrow_udf(prepare_task_schema(docs, schema))
    def annotate_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            output_batches = [
                pa.record_batch(list(annotate_fn(texts[row_slice])), schema=schema)
                for row_slice in slice_by_bytes(texts)
            ]
            yield pa.concat_batches(output_batches).to_struct_array()
        _release_memory()

    result = annotate_udf(text_or_empty())
    return docs.withColumns({name: result[name] for name in schema.names})


def map_partitions(
    df: DataFrame,
    partition_fn: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    schema: pa.Schema,
) -> DataFrame:
    """Apply ``partition_fn`` to each partition's batches. It must yield sequences of columns in schema order."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in partition_fn(batches):
            yield pa.record_batch(list(columns), schema=schema)
        _release_memory()

    return df.mapInArrow(process_partition, prepare_task_schema(df, schema))
