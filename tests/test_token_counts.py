"""Job outputs checked row by row against a direct computation in Python."""

import os

import xxhash

from scribeflow.jobs.captions import fingerprint_transcripts


def test_fingerprint_is_xxhash64_of_utf8(spark, data_root):
    rows = fingerprint_transcripts(spark, os.path.join(data_root, "odd")).collect()
    assert rows
    for r in rows:
        unsigned = xxhash.xxh64_intdigest(r.transcript.encode("utf-8"), seed=42)
        assert r.transcript_hash == unsigned - (1 << 64 if unsigned >= 1 << 63 else 0)
