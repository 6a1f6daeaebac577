"""Fault injection: simulate a job crash immediately after a given write."""

from contextlib import contextmanager
from itertools import count

import pytest

from nightporter.sources.journal import Journal
from nightporter.sources.tables import Table

_WRITE_METHODS = ((Table, "append"), (Table, "_overwrite_partitions"), (Journal, "add"))


class SimulatedCrash(Exception):
    pass


@contextmanager
def stopped_after_write(num_writes):
    """Inject a crash after ``num_writes`` table or journal writes and assert the block raises."""
    write_counter = count(1)

    def inject_crash(write):
        def wrapper(*args, **kwargs):
            write(*args, **kwargs)
            if next(write_counter) == num_writes:
                raise SimulatedCrash("stopped on purpose")

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        for cls, method_name in _WRITE_METHODS:
            patch.setattr(cls, method_name, inject_crash(getattr(cls, method_name)))
        with pytest.raises(Exception, match="stopped on purpose"):
            yield
