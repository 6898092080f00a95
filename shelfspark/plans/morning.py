"""Orchestrate the scheduled morning jobs, with a run log for resuming interrupted runs."""

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor, as_completed
from datetime import datetime

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.defaults import RUN_TIME
from shelfspark.plans.catalog import all_jobs, build_job_options, run_job
from shelfspark.plans.settings import Settings
from shelfspark.sinks.tables import StoredTable
from shelfspark.sinks.workspace import new_temp_path
from shelfspark.sources.extract import Extract
from shelfspark.sources.literals import create_literal_df

STARTED = "started"
FINISHED = "finished"
FAILED = "failed"

# Default jobs, highest priority first.
ROUTINE = (
    "circ_trends",
    "notice_letters",
    "monitor_alerts",
    "long_in_transit",
    "high_holds",
    "refresh_ledger",
    "check_isbns",
    "collection_check",
)
# Jobs that write the shared borrower history, which is stored in the first job's output directory.
HISTORY_JOBS = ("circ_trends", "circ_trends_daily")
# Maps each input table to the job option that supplies an alternative source for it.
TABLE_SUBSTITUTES = {
    "collection_forms": "forms",
    "copies": "areas_file",
    "isbn_probes": "list_file",
    "monitor_messages": "exported_messages",
    "txlog": "last_checkouts_dir",
    "vendor_ledger": "ledger_sheet",
}


class MorningRun:
    """A resumable batch of jobs for one run time. Each job writes to ``<out_dir>/<job name>``.

    Jobs that read or write the borrower history share one history directory and run sequentially
    in the order given.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        out_dir: str,
        as_of: datetime,
        settings: Settings = Settings(),
    ):
        self._spark = spark
        self._data_dir = data_dir
        self._out_dir = out_dir
        self._as_of, self._settings = as_of, settings
        self._jobs = all_jobs()
        self._history_dir = f"{out_dir}/{HISTORY_JOBS[0]}"
        self._record = StoredTable(
            spark,
            f"{out_dir}/run_record/run_time={as_of:%Y%m%dT%H%M%S}",
            "job string, attempt int, outcome string, row_count long",
        )

    def attempt(
        self,
        names: Sequence[str] = (),
        stop_after: int | None = None,
        max_workers: int = 4,
    ) -> DataFrame:
        """Run the unfinished jobs in ``names`` (default: ``ROUTINE``) and return ``finished()``.

        Settings and all pending jobs' inputs are validated before anything is written. A failed
        job is logged and does not block the others; errors are raised together once all are done.
        """
        if unknown_jobs := [
            name for name in (*names, *self._settings.jobs) if name not in self._jobs
        ]:
            raise ValueError(f"there is no job called {', '.join(unknown_jobs)}")
        finished_job = F.when(F.col("outcome") == FINISHED, F.col("job"))
        finished_jobs, last_attempt = (
            self.history().agg(F.collect_set(finished_job), F.max("attempt")).first()
        )
        pending_jobs = [
            name
            for name in dict.fromkeys(names or ROUTINE)
            if name not in finished_jobs
        ]
        self._check_inputs(pending_jobs)
        if jobs_to_run := pending_jobs[:stop_after]:
            self._run(jobs_to_run, (last_attempt or 0) + 1, max_workers)
        return self.finished()

    def finished(self) -> DataFrame:
        """Return each finished ``job`` with its successful ``attempt`` and ``row_count``."""
        return self.history().where(F.col("outcome") == FINISHED).drop("outcome")

    def history(self) -> DataFrame:
        """Return every start, finish and failure logged for this run time."""
        return self._record.read()

    def _options(self, name: str) -> dict[str, object]:
        return build_job_options(
            self._jobs[name], self._as_of, self._settings, self._history_dir
        )

    def _check_inputs(self, names: list[str]) -> None:
        extract = Extract(self._spark, self._data_dir)
        for name in names:
            options, input_tables = self._options(name), self._jobs[name].tables
            extract.check(
                table
                for table in input_tables
                if not options.get(TABLE_SUBSTITUTES.get(table))
            )

    def _run(self, names: list[str], attempt: int, max_workers: int) -> None:
        def run_and_count_rows(name: str) -> int:
            job_dir = f"{self._out_dir}/{name}"
            io_dirs = (
                self._data_dir,
                self._history_dir if name in HISTORY_JOBS else job_dir,
            )
            return run_job(
                self._jobs[name], self._spark, *io_dirs, **self._options(name)
            ).count()

        self._note(names, attempt, STARTED)
        errors = []
        with ThreadPoolExecutor(max_workers) as parallel_pool, ThreadPoolExecutor(
            1
        ) as serial_pool:
            future_to_name = {}
            for name in names:
                uses_history = name in HISTORY_JOBS or "history_dir" in self._options(
                    name
                )
                task = inheritable_thread_target(self._spark)(run_and_count_rows)
                future_to_name[
                    (serial_pool if uses_history else parallel_pool).submit(task, name)
                ] = name
            for future in as_completed(future_to_name):
                if future.exception() is None:
                    self._note(
                        [future_to_name[future]], attempt, FINISHED, future.result()
                    )
                else:
                    self._note([future_to_name[future]], attempt, FAILED)
                    errors.append(future.exception())
        if errors:
            raise ExceptionGroup(f"attempt {attempt} left jobs unfinished", errors)

    def _note(
        self, names: list[str], attempt: int, outcome: str, rows: int | None = None
    ) -> None:
        entry = {
            "attempt": attempt,
            "outcome": outcome,
            "row_count": F.lit(rows).cast("long"),
        }
        self._record.append(
            create_literal_df(self._spark, [{"job": name, **entry} for name in names])
        )


def scheduled_reports(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: datetime = RUN_TIME,
    urgent_jobs: int = 4,
    settings: Settings = Settings(),
) -> DataFrame:
    """Run the morning jobs in two attempts: those needed before opening, then the rest.

    Returns the run log entries for the finished jobs.
    """
    run = MorningRun(
        spark, data_dir, out_dir or new_temp_path(spark, "morning"), as_of, settings
    )
    run.attempt(stop_after=urgent_jobs)
    return run.attempt()
