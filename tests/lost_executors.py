"""Simulate executor loss in a local Spark session by discarding shuffle output."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event


@contextmanager
def losing_shuffles(spark, every=3):
    """Unregister all shuffle output once per ``every`` jobs, forcing Spark to recompute it.

    Each job is affected at most once, so its stages stay within their retry limit. Fails if no
    stage was recomputed, since the wrapped block would not have exercised recovery.
    """
    status_tracker = spark.sparkContext.statusTracker()
    spark_env = spark.sparkContext._jsc.env()
    map_output_tracker = spark_env.mapOutputTracker()
    executor_id = spark_env.executorId()
    stop_event = Event()

    def inject_shuffle_loss():
        affected_job_ids = []
        while not stop_event.wait(0.005):
            job_id = max(status_tracker.getActiveJobsIds(), default=None)
            if job_id is not None and (
                not affected_job_ids or job_id >= affected_job_ids[-1] + every
            ):
                map_output_tracker.removeOutputsOnExecutor(executor_id)
                affected_job_ids.append(job_id)
        return affected_job_ids

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_shuffle_loss)
        try:
            yield
        finally:
            stop_event.set()

    # Adaptive query execution runs one stage per job, unless upstream shuffle output was lost.
    affected_job_ids = future.result()
    jobs = filter(
        None,
        map(
            status_tracker.getJobInfo,
            range(affected_job_ids[0], affected_job_ids[-1] + every),
        ),
    )
    stages_per_job = [
        filter(None, map(status_tracker.getStageInfo, job.stageIds)) for job in jobs
    ]
    assert any(
        sum(stage.numCompletedTasks > 0 for stage in stages) > 1
        for stages in stages_per_job
    )
