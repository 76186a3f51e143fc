"""Tasks that hand back memory yield what they would yield anyway, and fail where they would fail."""

import pyarrow as pa
import pytest

from tidecount.llm.workers import returning_memory


def batches(*values):
    return (pa.record_batch([pa.array(v, pa.int64())], ["x"]) for v in values)


def test_batches_pass_unchanged():
    assert [b.to_pydict() for b in returning_memory(iter)(batches([1, None], [], [1]))] == [{"x": [1, None]}, {"x": []}, {"x": [1]}]
    assert list(returning_memory(iter)(batches())) == []


def test_errors_are_passed_on():
    def fail(rows):
        yield next(rows)
        raise ValueError("made up for the test")

    task = returning_memory(fail)(batches([1], [2]))
    assert next(task).num_rows == 1
    with pytest.raises(ValueError, match="made up"):
        next(task)
