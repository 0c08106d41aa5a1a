"""Run streaming queries that update stored tables through ``foreachBatch``."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from playmart.sources.warehouse import Warehouse

BatchUpdate = Callable[[Warehouse, DataFrame, int], None]


def drain(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    update_fn: BatchUpdate,
    mode: str = "append",
) -> None:
    """Apply ``update_fn`` to all data that arrived since the job ``name`` last ran, then return.

    ``update_fn`` receives the warehouse, a micro-batch and its id. A failed batch is replayed on the
    next run. Checkpoints are stored in the warehouse's ``checkpoints`` folder, alongside its tables.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        update_fn(warehouse.in_session(batch.sparkSession), batch, batch_id)

    query = (
        stream.writeStream.outputMode(mode)
        .foreachBatch(process_batch)
        .option("checkpointLocation", f"{warehouse.location('checkpoints')}/{name}")
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
