"""Test chunked file writes, since stored models can be far too large to pass to the JVM in one call."""

import numpy as np
import pytest

from tests.support import measure_peak_memory
from wellsift.distributed.files import Folder


@pytest.mark.parametrize("size", [0, 1, 20_000_001])
def test_file_is_written_in_chunks_and_round_trips(spark, tmp_path, size):
    folder = Folder(spark, str(tmp_path))
    content = np.random.default_rng(1).bytes(size)
    _, peak_bytes = measure_peak_memory(lambda: folder.write("model", content))
    assert folder.read("model") == content
    assert peak_bytes < 10_000_000
