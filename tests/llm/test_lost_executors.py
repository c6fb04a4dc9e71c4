"""The operators that shuffle, while all that executors hold is lost again and again."""

from functools import partial
from pathlib import Path

from feedloom.llm import jobs
from feedloom.runtime import run_concurrently
from tests.compare import to_multiset

SHUFFLING_JOBS = (
    jobs.personal_data,
    jobs.archived_pages,
    jobs.shard_assignments,
    jobs.exact_duplicates,
    jobs.near_duplicates,
    jobs.packed_pieces,
)


def test_the_results_are_the_same(spark, sample_dir, request):
    folder = str(Path(sample_dir).with_name("sf0.001"))

    def result_of(job):
        return job.__name__, to_multiset(job(spark, folder))

    actions = [partial(result_of, job) for job in SHUFFLING_JOBS]
    undisturbed = dict(run_concurrently(spark, actions))
    request.getfixturevalue("losses")
    assert dict(run_concurrently(spark, actions)) == undisturbed
