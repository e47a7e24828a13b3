"""Incrementally update the XML output and the field catalog as workbooks arrive."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from regatlas.jobs.catalog import FieldCatalog
from regatlas.jobs.convert import IncrementalConverter
from regatlas.sources.store import Store
from regatlas.streaming.runner import start_foreach_batch


def start_conversion(
    files: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Convert a stream of workbook files to XML in `output` using `IncrementalConverter`."""
    return start_foreach_batch(
        files,
        lambda batch_df: IncrementalConverter(batch_df.sparkSession, output).update(
            batch_df
        ),
        output,
        interval,
    )


def start_catalog(
    workbooks: DataFrame, store: Store, output: str, interval: str | None = None
) -> StreamingQuery:
    """Merge a stream of incoming workbooks into the `FieldCatalog` in `output`, reading their rows from `store`."""

    def merge_batch(batch_df: DataFrame) -> None:
        FieldCatalog(batch_df.sparkSession, output).merge(store, batch_df)

    return start_foreach_batch(workbooks, merge_batch, output, interval)
