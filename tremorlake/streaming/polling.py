"""Poll the live service as a restartable stream."""

import logging

from pyspark.sql import DataFrame, SparkSession

from tremorlake.plans.incremental import LoadFailedError
from tremorlake.plans.live import EventLoad, IncompleteWindowError
from tremorlake.sources.poll_clock import PollClock
from tremorlake.streaming.runner import Job

log = logging.getLogger(__name__)


def poll_service(
    spark: SparkSession, load: EventLoad, fixed_time: int | None = None
) -> Job:
    """Run `load` on every trigger. If given, `fixed_time` is used instead of the current time.

    Each poll resumes from the stored cursor, or from the lookback if there is none, so polling produces the same table
    as batch runs at the same times. For the same reason, an incomplete window is only logged: the next poll requests
    it again. Any other failure stops the job, which retries the poll on restart.
    """

    def poll(ticks: DataFrame, _batch_id: int) -> None:
        try:
            load.run(ticks.first()["run_at"])
        except LoadFailedError as exc:
            if not isinstance(exc.__cause__, IncompleteWindowError):
                raise
            log.warning("%s %s", exc, exc.__cause__)

    spark.dataSource.register(PollClock)
    options = {} if fixed_time is None else {"clock": str(fixed_time)}
    ticks = spark.readStream.format(PollClock.name()).options(**options).load()
    return {"polls": ticks.writeStream.foreachBatch(poll)}
