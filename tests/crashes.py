"""Fault injection helpers for simulating job crashes."""

from contextlib import contextmanager
from itertools import count

import pytest

from viewtally.sources.folders import Folder


class SimulatedCrash(Exception):
    pass


@contextmanager
def crashing_at_rename(monkeypatch, number: int):
    """Allow ``number`` calls to ``Folder.move``, then raise ``SimulatedCrash`` and expect the block to fail with it."""
    original_move, call_counter = Folder.move, count()

    def failing_move(*args, **kwargs):
        if next(call_counter) == number:
            raise SimulatedCrash
        original_move(*args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Folder, "move", failing_move)
        yield
