"""Fault injection that simulates a node failure partway through a job."""

from contextlib import contextmanager
from unittest import mock

from pulsegrid.sources.dataset import Dataset


class SimulatedCrash(Exception):
    pass


@contextmanager
def stop_after_writing(table: str, times: int = 1):
    """Raise ``SimulatedCrash`` after ``times`` writes to ``table``, before its version is committed."""
    original_write, written_tables = Dataset.write, []

    def write_and_crash(dataset, name, *args):
        original_write(dataset, name, *args)
        written_tables.append(name)
        if written_tables.count(table) == times:
            raise SimulatedCrash

    with mock.patch.object(Dataset, "write", write_and_crash):
        yield
