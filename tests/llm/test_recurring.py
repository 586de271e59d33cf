from collections import Counter

import numpy as np
import pytest

from cartlake.llm import recurring
from tests.support import make_df, rows


@pytest.mark.parametrize("fan_out", [recurring.FAN_OUT, 3])
def test_duplicate_fingerprints_match_brute_force(spark, monkeypatch, fan_out):
    def decode_fingerprints(data):
        fingerprints = np.frombuffer(data, np.uint64)
        return fingerprints, np.arange(len(fingerprints)) + 1

    monkeypatch.setattr(recurring, "FAN_OUT", fan_out)
    rng = np.random.default_rng(0)
    fingerprints_by_doc = [rng.zipf(1.2, size).astype(np.uint64) for size in range(100)]
    docs_df = make_df(
        spark,
        "owner long, data binary",
        enumerate(array.tobytes() for array in fingerprints_by_doc),
    )
    entries = [
        (fingerprint, doc_id, tag)
        for doc_id, fingerprints in enumerate(fingerprints_by_doc)
        for tag, fingerprint in enumerate(fingerprints.tolist(), start=1)
    ]
    counts = Counter(fingerprint for fingerprint, _, _ in entries)
    expected = sorted(entry for entry in entries if counts[entry[0]] > 1)
    assert (
        rows(
            recurring.find_duplicate_fingerprints(
                docs_df, decode_fingerprints, per_byte=1 / 8
            )
        )
        == expected
    )
