"""Multi-step jobs write several outputs at a time, and compare what they publish with its source."""

from __future__ import annotations

from threading import Barrier

import pytest

from basketlens.operators.common import OUTPUTS_AT_ONCE, at_once


def test_outputs_are_written_at_the_same_time(spark):
    together = Barrier(OUTPUTS_AT_ONCE, timeout=30)

    def write(name, rows):
        together.wait()
        return name, rows
    outputs = [(str(i), i) for i in range(OUTPUTS_AT_ONCE)]
    assert at_once(spark, write, outputs) == outputs
