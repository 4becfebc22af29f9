"""Check that file-writing tasks are idempotent when Spark retries them."""

from concurrent.futures import ProcessPoolExecutor
from multiprocessing import get_context

from pyspark import TaskContext

from boardpulse.llm import queries
from boardpulse.session import build_session
from tests.llm.corpora import to_multiset

WRITING_QUERIES = (queries.token_record_digests, queries.archived_pages)


def results_after_lost_attempts(folder):
    """Run the queries with retries, failing each ``mapInArrow`` task once after its work is done."""
    spark = build_session(
        "retries", "local[2,2]", {"spark.sql.shuffle.partitions": "2"}
    )
    spark.sparkContext.setLogLevel("OFF")
    dataframe_cls = type(spark.range(0))
    original_map_in_arrow = dataframe_cls.mapInArrow

    def map_in_arrow_with_failure(df, func, schema):
        def fail_first_attempt(batches):
            yield from func(batches)
            if TaskContext.get().attemptNumber() == 0:
                raise RuntimeError("a failure that is made up for the test")

        return original_map_in_arrow(df, fail_first_attempt, schema)

    dataframe_cls.mapInArrow = map_in_arrow_with_failure
    with spark:
        return [to_multiset(query(spark, folder)) for query in WRITING_QUERIES]


def test_task_retries_after_write_do_not_change_results(spark, small_sample):
    with ProcessPoolExecutor(1, get_context("spawn")) as pool:
        retry_future = pool.submit(results_after_lost_attempts, small_sample)
        expected = [
            to_multiset(query(spark, small_sample)) for query in WRITING_QUERIES
        ]
        assert retry_future.result() == expected
