"""Fault injection helpers that simulate a node failure partway through a job."""

from contextlib import contextmanager
from unittest import mock

from feedloom.storage import filesystem


class Stopped(Exception):
    pass


@contextmanager
def stop_at_write(folder: str):
    """Fail any write whose path contains `folder` after its data files are written but before it commits."""
    original_make_empty_file = filesystem.make_empty_file

    def make_empty_file_or_fail(spark, path: str) -> None:
        if folder in path.rpartition("/warehouse/")[2]:
            raise Stopped(path)
        original_make_empty_file(spark, path)

    with mock.patch.object(filesystem, "make_empty_file", make_empty_file_or_fail):
        yield
