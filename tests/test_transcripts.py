"""Transcript table steps on neutral rows with known results."""

from scribeflow.plans.transcripts import build_transcripts, narrow_rows, transcript_outcomes

CDN = "https://cdn.example.org"
# (ingest_seq, video_id, mp4_url, transcript, expected)
ROWS = [
    (1, 1, "/a.mp4", "first text", "kept"),
    (2, 1, "/z.mp4", "other text", "duplicate_id"),
    (3, 2, "/a.mp4", "second text", "duplicate_media"),
    (4, 3, "/c.mp4", "second text", "kept"),
    (5, 4, "/d.mp4", "first text", "duplicate_content"),
    (6, 5, "/e.mp4", "First text", "kept"),
    (7, 6, "/mp4/f.mp4", "folder text", "bad_media_url"),
    (8, 7, "/g.mp4?t=1", "query text", "bad_media_url"),
    (9, 8, "/h.mp4", ".", "placeholder"),
    (10, 9, "/i.mp4", "héllo", "too_short"),
    (11, 10, "/j.mp4", "hello!", "kept"),
]


def frame(spark):
    rows = [(seq, vid, "s" + str(vid), "unknown", "title", f"https://media.example.org/watch?id={vid}",
             CDN + path, f"WEBVTT\n\n{seq}\n00:00:00.000 --> 00:00:01.000\n{text}\n")
            for seq, vid, path, text, _ in ROWS]
    return spark.createDataFrame(rows, "ingest_seq long, video_id long, section string, speaker string, "
                                       "title string, video_url string, mp4_url string, vtt string")


def test_golden_transcripts(spark):
    out = build_transcripts(frame(spark), "ingest_seq", ["video_id", "ingest_seq"])
    kept = {r.video_id: r for r in out.collect()}
    assert set(kept) == {seq_vid for _, seq_vid, _, _, e in ROWS if e == "kept"}
    assert kept[1].mp3_url == CDN + "/a.mp3" and kept[1].vtt_url == CDN + "/a.vtt"
    assert kept[1].transcript == "first text" and kept[1].transcript_hash is not None
    assert kept[5].transcript_hash != kept[1].transcript_hash


def test_outcomes(spark):
    order = ["video_id", "ingest_seq"]
    out = transcript_outcomes(narrow_rows(frame(spark), "ingest_seq", order), "ingest_seq", order)
    assert {r.ingest_seq: r.outcome for r in out.collect()} == {r[0]: r[4] for r in ROWS}


def test_dedup_steps_do_not_commute(spark):
    # media dedup runs before content dedup: video 3 survives because its
    # twin (video 2) was already removed for sharing video 1's media file
    out = build_transcripts(frame(spark), "ingest_seq", ["video_id", "ingest_seq"])
    assert 3 in {r.video_id for r in out.collect()}
