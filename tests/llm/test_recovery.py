"""Tests that jobs produce the same results after task failures or shuffle file loss as in a failure-free run."""

import uuid
from contextlib import contextmanager
from pathlib import Path
from threading import Event, Thread

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import octet_length

from forecourt.llm.capture_index import build_capture_index
from forecourt.llm.html_extraction import extract_main_text
from forecourt.llm.line_dedup import delete_repeated_runs
from forecourt.llm.queries import WORD_TOKENIZER
from forecourt.llm.sharding import assign_shards, shuffle_key
from forecourt.llm.simhash import near_duplicate_groups
from forecourt.llm.token_files import read_token_files, write_token_files
from forecourt.llm.warc import read_archives, resolve_revisits, write_archives
from tests.helpers import collect_sorted_tuples
from tests.llm.corpus import documents, generate_text

ROWS = [(n, generate_text(n % 45)) for n in range(60)]


def fail_first_attempt(df, marker_dir):
    """Return ``df`` with each task's first attempt failing after half a batch and writing a marker to ``marker_dir``."""

    def inject_failure(batches):
        task_context = TaskContext.get()
        for batch in batches:
            if task_context.attemptNumber() == 0:
                yield batch.slice(0, len(batch) // 2)
                (marker_dir / f"task-{task_context.taskAttemptId()}").touch()
                raise OSError("This failure is made up for the test")
            yield batch

    return df.mapInArrow(inject_failure, df.schema)


@contextmanager
def simulate_shuffle_file_loss(spark):
    """Simulate executor loss by deleting one data file from each new shuffle, then assert that a stage was retried."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    stop_event = Event()
    folder = Path(sc.getConf().get("spark.local.dir"))

    def get_file_per_shuffle():
        return {
            path.name.split("_")[1]: path
            for path in folder.glob("blockmgr-*/*/shuffle_*.data")
        }

    def delete_new_shuffle_files(seen_ids):
        while not stop_event.wait(0.001):
            files = get_file_per_shuffle()
            for shuffle_id in files.keys() - seen_ids:
                files[shuffle_id].unlink(missing_ok=True)
            seen_ids.update(files)

    thread = Thread(target=delete_new_shuffle_files, args=[set(get_file_per_shuffle())])
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    thread.start()
    try:
        yield
    finally:
        stop_event.set()
        thread.join()
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    assert any(
        info and info.currentAttemptId > 0
        for info in map(tracker.getStageInfo, stage_ids)
    )


def to_pages(docs):
    return docs.selectExpr(
        "doc_id AS page_id",
        "concat('http://example.com/', doc_id) AS url",
        "text AS html",
    )


def run_warc_round_trip(docs, folder, _):
    write_archives(to_pages(docs), folder)
    records = resolve_revisits(read_archives(docs.sparkSession, folder))
    return records.select(
        "page_id", "record_type", "refers_to", "digest", "payload_bytes"
    )


def run_capture_indexing(docs, *_):
    url_expr = "concat('http://example.com/', doc_id % 7) AS url"
    return build_capture_index(
        docs.selectExpr("string(doc_id) AS record_id", url_expr, "'2024-01-01' AS date")
    )


def run_text_extraction(docs, *_):
    return extract_main_text(to_pages(docs))


def run_tokenisation(docs, folder, tokenizer_dir):
    write_token_files(docs, folder, f"{tokenizer_dir}/{WORD_TOKENIZER}", end_id=1)
    return read_token_files(docs.sparkSession, folder)


def run_sharding(docs, *_):
    return assign_shards(docs, 4, shuffle_key(), octet_length("text"))


def run_near_duplicate_grouping(docs, *_):
    return near_duplicate_groups(docs)


def run_line_dedup(docs, *_):
    return delete_repeated_runs(docs)


JOBS = [
    run_warc_round_trip,
    run_capture_indexing,
    run_text_extraction,
    run_tokenisation,
    run_sharding,
    run_near_duplicate_grouping,
    run_line_dedup,
]


@pytest.mark.parametrize("job", JOBS)
def test_job_recovers_from_shuffle_file_loss(spark, tmp_path, tokenizer_dir, job):
    docs = documents(spark, ROWS)
    expected = collect_sorted_tuples(job(docs, str(tmp_path / "calm"), tokenizer_dir))
    with simulate_shuffle_file_loss(spark):
        actual = collect_sorted_tuples(
            job(docs, str(tmp_path / "disturbed"), tokenizer_dir)
        )
    assert actual == expected and len(actual) == len(ROWS)


@pytest.mark.parametrize("job", JOBS)
def test_task_retries_do_not_drop_or_duplicate_rows(
    spark, tmp_path, tokenizer_dir, job
):
    docs = documents(spark, ROWS)
    expected = collect_sorted_tuples(job(docs, str(tmp_path / "calm"), tokenizer_dir))
    actual = collect_sorted_tuples(
        job(
            fail_first_attempt(docs, tmp_path),
            str(tmp_path / "disturbed"),
            tokenizer_dir,
        )
    )
    assert list(tmp_path.glob("task-*"))
    assert actual == expected and len(actual) == len(ROWS)
