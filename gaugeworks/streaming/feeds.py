"""Validate and load feed uploads continuously as they arrive."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from gaugeworks.plans.feeds.job import FeedSetup, load_uploads
from gaugeworks.plans.feeds.tables import FeedStore
from gaugeworks.streaming.core import Schedule
from gaugeworks.workspace import temporary_results


def start_loading(
    uploads: DataFrame, setup: FeedSetup, store: FeedStore, schedule: Schedule
) -> StreamingQuery:
    """Start a query that loads each micro-batch of uploads into the store.

    The load skips already processed uploads and never overwrites a newer file with an older one,
    so duplicate uploads, late files and replayed batches need no streaming state.
    """

    def load_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with temporary_results(batch_df.sparkSession):
            load_uploads(batch_df, setup, store)

    return schedule.start(uploads.writeStream.foreachBatch(load_batch))
