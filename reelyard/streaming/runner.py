"""Apply each micro-batch of a stream to a store exactly once."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from reelyard.sources.store import Draft, Store, Tables
from reelyard.streaming.arrivals import set_partition_period

_QUERY_ID_PROPERTY = "sql.streaming.queryId"


@dataclass(frozen=True)
class Consumer:
    """A micro-batch handler. `tables` maps each table it requires to its DDL schema."""

    name: str
    apply_batch: Callable[[Draft, DataFrame], None]
    tables: Mapping[str, str]

    def run(
        self,
        stream: DataFrame,
        store: Store,
        every_seconds: int | None = None,
        period: str | None = None,
    ) -> Tables:
        """Commit one store version per batch and return the latest version.

        The query ends once all available data is processed or, with `every_seconds`, polls until
        stopped. On restart Spark replays the batch that was in progress. The batch id is committed
        atomically with the batch's changes, so an already committed batch is skipped.
        """
        schemas = {name: StructType.fromDDL(ddl) for name, ddl in self.tables.items()}
        last_batch_key = f"last_batch_of_{self.name}"

        def create_draft() -> Draft:
            draft = store.draft()
            for name, schema in schemas.items():
                draft.create_if_missing(name, schema)
            if period:
                set_partition_period(draft, period)
            return draft

        def commit_batch(batch: DataFrame, batch_id: int) -> None:
            draft = create_draft()
            # Batch ids restart with a new checkpoint directory, but the query id changes too.
            idempotency_key = [
                store.spark.sparkContext.getLocalProperty(_QUERY_ID_PROPERTY),
                batch_id,
            ]
            if draft.state.get(last_batch_key) != idempotency_key:
                self.apply_batch(draft, batch)
                draft.state[last_batch_key] = idempotency_key
                draft.commit()

        writer = stream.writeStream.foreachBatch(commit_batch)
        if every_seconds is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(processingTime=f"{every_seconds} seconds")
        writer.start(
            checkpointLocation=f"{store.root}/_streams/{self.name}"
        ).awaitTermination()
        return create_draft()
