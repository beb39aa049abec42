"""Test that jobs that shuffle or write files return the same results after a simulated executor loss."""

from concurrent.futures import ThreadPoolExecutor, wait
from time import monotonic

from itemlens.llm import jobs
from tests.llm.corpora import row_counts

JOBS = (
    jobs.near_duplicates,
    jobs.nearest_embeddings,
    jobs.repeated_passages,
    jobs.source_mix,
    jobs.benchmark_leaks,
    jobs.archived_pages,
    jobs.repeated_word_runs,
    jobs.filter_interactions,
)
# Spark aborts a stage after four consecutive failed attempts.
EXECUTOR_LOSS_COUNT = 3


def simulate_executor_loss(spark) -> None:
    """Simulate an executor loss by killing running tasks and unregistering all shuffle output."""
    context = spark._jsc.sc()
    running_task_ids = list(
        context.taskScheduler().taskIdToTaskSetManager().keySet().toArray()
    )
    context.env().mapOutputTracker().removeOutputsOnExecutor(context.env().executorId())
    for task_id in running_task_ids:
        context.killTaskAttempt(task_id, False, "lost on purpose")


def test_jobs_recover_from_killed_tasks_and_lost_shuffle_output(spark, data):
    def run_job(job):
        return row_counts(job(spark, data.folder))

    with ThreadPoolExecutor(len(JOBS)) as pool:
        start = monotonic()
        expected = list(pool.map(run_job, JOBS))
        failure_interval = (monotonic() - start) / (3 * EXECUTOR_LOSS_COUNT)

        futures = [pool.submit(run_job, job) for job in JOBS]
        for _ in range(EXECUTOR_LOSS_COUNT):
            wait(futures, failure_interval)
            simulate_executor_loss(spark)
        assert [future.result() for future in futures] == expected
