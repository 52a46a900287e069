"""Reference SQL (DuckDB dialect) for the jobs whose result SQL can state exactly.

Each constant is a query over views named like the archive tables.  They are
written independently of the Spark plans (regex rewrites through a recursive
CTE, captions parsed with list lambdas) so that comparing the two checks both.
RE2's \\d and \\b are ASCII-only, unlike the Unicode-aware Spark rules; the
archive's rules only meet ASCII letters and digits there.
"""

from __future__ import annotations

# ---------------------------------------------------------------- shared pieces

_WS = r"[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
_TIMING = r"^\s*(?:[0-9]+:)?[0-9]{2}:[0-9]{2}\.[0-9]{3}\s*-->\s*(?:[0-9]+:)?[0-9]{2}:[0-9]{2}\.[0-9]{3}"
_MEDIA = r"(https?://)?(www\.)?[a-zA-Z0-9]+([-.][a-zA-Z0-9]+)*\.[a-zA-Z]{2,5}(:[0-9]{1,5})?(/.*)?"
_PAGE = "https://media.example.org/watch?id="


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def _cues(vtt: str) -> str:
    """Cue texts of a caption file (NULL unless it starts with WEBVTT)."""
    norm = f"regexp_replace({vtt}, '\\r\\n?', chr(10), 'g')"
    blocks = f"string_split_regex(regexp_replace({norm}, '(\\n[ \\t]*)+$', ''), '\\n(?:[ \\t]*\\n)+')"
    return f"""CASE WHEN starts_with({norm}, 'WEBVTT') THEN
      list_transform(
        list_filter(
          list_transform({blocks}, lambda b, i: {{'i': i, 'ls': string_split(b, chr(10))}}),
          lambda s: s.i > 1 AND (regexp_matches(s.ls[1], '{_TIMING}')
                                 OR coalesce(regexp_matches(s.ls[2], '{_TIMING}'), false))),
        lambda s: regexp_replace(array_to_string(
            s.ls[CASE WHEN regexp_matches(s.ls[1], '{_TIMING}') THEN 2 ELSE 3 END:], chr(10)),
            '<[^>]*>', '', 'g'))
    END"""


def _collapse(cues: str) -> str:
    return f"list_filter({cues}, lambda x, i: x != coalesce({cues}[i - 1], ''))"


def _text(vtt: str) -> str:
    return _strip(f"array_to_string({_collapse(_cues(vtt))}, ' ')")


def _media_ok(col: str, suffix: str) -> str:
    return f"coalesce(regexp_full_match({col}, '{_MEDIA}{suffix}'), false)"


def _first_mp4(col: str, suffix: str) -> str:
    return (f"CASE WHEN strpos({col}, 'mp4') > 0 THEN substr({col}, 1, strpos({col}, 'mp4') - 1) "
            f"|| '{suffix}' || substr({col}, strpos({col}, 'mp4') + 3) ELSE {col} END")


_LEGACY_TEXT = f"""legacy AS (
  SELECT *, {_text('vtt')} AS transcript,
         {_first_mp4('mp4_url', 'mp3')} AS mp3_url, {_first_mp4('mp4_url', 'vtt')} AS vtt_url
  FROM legacy_transcripts)"""

# Transcript table of the legacy dump, step by step.
_TRANSCRIPTS = _LEGACY_TEXT + f""",
t1 AS (SELECT * FROM legacy QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY ingest_seq) = 1),
t2 AS (SELECT * FROM t1 WHERE {_media_ok('mp4_url', 'mp4')} AND {_media_ok('mp3_url', 'mp3')}
                          AND {_media_ok('vtt_url', 'vtt')}),
t3 AS (SELECT * FROM t2 WHERE transcript IS NOT NULL AND transcript != '.'
                          AND length(vtt) > 5 AND length(transcript) > 5),
t4 AS (SELECT * FROM t3 QUALIFY row_number() OVER (PARTITION BY mp4_url ORDER BY video_id, ingest_seq) = 1),
transcripts AS (SELECT * FROM t4
                QUALIFY row_number() OVER (PARTITION BY transcript ORDER BY video_id, ingest_seq) = 1)"""


def _windows(words: str) -> str:
    n = f"len({words})"
    count = f"(CASE WHEN {n} = 0 THEN 0 WHEN {n} <= 256 THEN 1 ELSE 1 + ceil(({n} - 256) / 226.0)::BIGINT END)"
    return (f"CASE WHEN {count} = 0 THEN []::VARCHAR[] ELSE list_transform(range(0, {count}), "
            f"lambda j: array_to_string({words}[j * 226 + 1 : j * 226 + 256], ' ')) END")


def _words(text: str) -> str:
    return f"list_filter(string_split_regex(coalesce({text}, ''), '{_WS}+'), lambda w: w != '')"


def _chunks_of(transcripts: str, more: str = "") -> str:
    """Word chunks of a transcript table, which may carry ``more`` columns."""
    return f""",
tw AS (SELECT video_id, section, speaker, title, video_url, mp4_url{more},
              {_words('transcript')} AS w FROM {transcripts}),
tc AS (SELECT *, len(w) AS n, {_windows('w')} AS cs FROM tw),
ex AS (SELECT *, unnest(range(0, len(cs))) AS p FROM tc),
chunks AS (
  SELECT video_id, section, speaker, title, video_url, mp4_url,
         video_id::VARCHAR || '_' || (p + 1)::VARCHAR AS chunk_id, (p + 1)::BIGINT AS chunk_number,
         len(cs)::BIGINT AS chunks_count, least(256, n - p * 226)::BIGINT AS token_count, cs[p + 1] AS chunk{more}
  FROM ex)"""


_CHUNKS = _TRANSCRIPTS + _chunks_of("transcripts")

_CHUNK_COLS = ("video_id, section, speaker, title, video_url, mp4_url, chunk_id, chunk_number, "
               "chunks_count, token_count, chunk")

# Catalog of link records, step by step; {known} is the ingested-id set.
_REWRITES = r"""rules AS (
  SELECT target, pattern, regexp_replace(replacement, '\$\{?([0-9])\}?', '\\\1', 'g') AS repl,
         row_number() OVER (PARTITION BY target ORDER BY priority, rule_id) AS k
  FROM rewrite_rules),
sec_vals AS (SELECT DISTINCT section AS v FROM link_records WHERE section IS NOT NULL
             UNION SELECT section FROM section_speakers),
title_vals AS (SELECT DISTINCT title AS v FROM link_records WHERE title IS NOT NULL),
sec_rw(v, k, val) AS (
  SELECT v, 0, v FROM sec_vals
  UNION ALL
  SELECT s.v, s.k + 1, regexp_replace(s.val, r.pattern, r.repl, 'g')
  FROM sec_rw s JOIN rules r ON r.target = 'section' AND r.k = s.k + 1),
title_rw(v, k, val) AS (
  SELECT v, 0, v FROM title_vals
  UNION ALL
  SELECT s.v, s.k + 1, regexp_replace(s.val, r.pattern, r.repl, 'g')
  FROM title_rw s JOIN rules r ON r.target = 'title' AND r.k = s.k + 1),
sec_map AS (SELECT v, val FROM sec_rw QUALIFY k = max(k) OVER (PARTITION BY v)),
title_map AS (SELECT v, val FROM title_rw QUALIFY k = max(k) OVER (PARTITION BY v))"""

_VIDEO_ID = "TRY_CAST(regexp_extract(video_url, 'id=([0-9]+)', 1) AS BIGINT)"

_KEYED = f"""keyed AS (
  SELECT l.listing_id, l.pos, sm.val AS section, tm.val AS title, {_VIDEO_ID} AS video_id
  FROM link_records l JOIN sec_map sm ON sm.v = l.section LEFT JOIN title_map tm ON tm.v = l.title
  WHERE l.section NOT IN (SELECT section FROM blocked_sections))"""


def _catalog(known: str = "SELECT video_id FROM ingested_videos", lookup: str = "section_speakers") -> str:
    return f"""{_KEYED},
first AS (SELECT * FROM keyed WHERE video_id IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY listing_id, pos) = 1),
new AS (SELECT * FROM first WHERE video_id NOT IN ({known})),
mapped AS (SELECT n.*, lk.speaker AS lk FROM new n JOIN {lookup} lk ON lk.section = n.section),
hits AS (SELECT m.video_id, a.speaker FROM mapped m JOIN speaker_aliases a
           ON m.lk = 'evaluate' AND contains(m.title, a.alias)
         QUALIFY row_number() OVER (PARTITION BY m.video_id ORDER BY a.priority) = 1),
catalog AS (
  SELECT m.video_id, m.section,
         CASE WHEN m.lk = 'evaluate' THEN coalesce(h.speaker, 'unknown') ELSE m.lk END AS speaker,
         CASE WHEN h.speaker IS NOT NULL THEN h.speaker || ' ' || m.section ELSE m.title END AS title,
         '{_PAGE}' || m.video_id::VARCHAR AS video_url
  FROM mapped m LEFT JOIN hits h USING (video_id))"""


_CATALOG = "WITH RECURSIVE " + _REWRITES + ",\n" + _catalog() + "\n"
_CATALOG_SELECT = _CATALOG + "SELECT video_id, section, speaker, title, video_url FROM catalog"

# ---------------------------------------------------------------- link records

DROP_BLOCKED_SECTIONS = """
SELECT listing_id, pos, section, title, video_url, scraped_at FROM link_records
WHERE section IS NOT NULL AND section NOT IN (SELECT section FROM blocked_sections)"""

REWRITE_SECTIONS_TITLES = "WITH RECURSIVE " + _REWRITES + """
SELECT l.listing_id, l.pos, sm.val AS section, tm.val AS title
FROM link_records l LEFT JOIN sec_map sm ON sm.v = l.section LEFT JOIN title_map tm ON tm.v = l.title"""

CANONICALIZE_VIDEO_URLS = f"""
SELECT listing_id, pos, {_VIDEO_ID} AS video_id, '{_PAGE}' || ({_VIDEO_ID})::VARCHAR AS video_url
FROM (SELECT DISTINCT listing_id, pos, video_url FROM link_records)"""

DEDUP_LINKS_BY_VIDEO = f"""
SELECT video_id, listing_id, pos, section, title
FROM (SELECT *, {_VIDEO_ID} AS video_id FROM link_records)
WHERE video_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY listing_id, pos) = 1"""

SKIP_INGESTED_VIDEOS = f"""
SELECT DISTINCT listing_id, pos, {_VIDEO_ID} AS video_id FROM link_records
WHERE {_VIDEO_ID} IS NOT NULL AND {_VIDEO_ID} NOT IN (SELECT video_id FROM ingested_videos)"""

_MAPPED = "WITH RECURSIVE " + _REWRITES + """,
d AS (SELECT DISTINCT listing_id, pos, section, title FROM link_records
      WHERE section IS NOT NULL AND section NOT IN (SELECT section FROM blocked_sections)),
m AS (SELECT d.listing_id, d.pos, sm.val AS section, tm.val AS title, ss.speaker
      FROM d JOIN sec_map sm ON sm.v = d.section LEFT JOIN title_map tm ON tm.v = d.title
      JOIN section_speakers ss ON ss.section = sm.val)
"""

ATTACH_SECTION_SPEAKER = _MAPPED + "SELECT listing_id, pos, section, speaker FROM m"

RESOLVE_EVALUATED_SPEAKERS = _MAPPED + """,
e AS (SELECT * FROM m WHERE speaker = 'evaluate'),
h AS (SELECT e.listing_id, e.pos, a.speaker FROM e JOIN speaker_aliases a ON contains(e.title, a.alias)
      QUALIFY row_number() OVER (PARTITION BY e.listing_id, e.pos ORDER BY a.priority) = 1)
SELECT e.listing_id, e.pos, e.section, coalesce(h.speaker, 'unknown') AS speaker,
       CASE WHEN h.speaker IS NOT NULL THEN h.speaker || ' ' || e.section ELSE e.title END AS title
FROM e LEFT JOIN h USING (listing_id, pos)"""

CATALOG_FROM_LINK_RECORDS = _CATALOG_SELECT

CATALOG_WITH_NORMALIZED_KEYS = ("WITH RECURSIVE " + _REWRITES + """,
norm_lookup AS (SELECT sm.val AS section, ss.speaker FROM section_speakers ss JOIN sec_map sm ON sm.v = ss.section
                QUALIFY row_number() OVER (PARTITION BY sm.val ORDER BY ss.section) = 1),
""" + _catalog(lookup="norm_lookup") + "\nSELECT video_id, section, speaker, title, video_url FROM catalog")

UNMATCHED_SECTIONS_REPORT = "WITH RECURSIVE " + _REWRITES + f""",
d AS (SELECT DISTINCT listing_id, pos, section, video_url FROM link_records
      WHERE section IS NOT NULL AND section NOT IN (SELECT section FROM blocked_sections)),
k AS (SELECT sm.val AS section, d.section AS raw_section, {_VIDEO_ID} AS video_id
      FROM d JOIN sec_map sm ON sm.v = d.section WHERE {_VIDEO_ID} IS NOT NULL)
SELECT section, list_sort(list(DISTINCT raw_section)) AS raw_sections, count(*) AS n_records,
       count(DISTINCT video_id) AS n_videos
FROM k WHERE section NOT IN (SELECT section FROM section_speakers) GROUP BY section"""

CATALOG_DROP_REASONS = "WITH RECURSIVE " + _REWRITES + f""",
d AS (SELECT DISTINCT listing_id, pos, section, title, video_url FROM link_records),
r AS (SELECT d.listing_id, d.pos, d.section AS raw, sm.val AS section, {_VIDEO_ID} AS video_id,
             d.section IN (SELECT section FROM blocked_sections) AS blocked
      FROM d LEFT JOIN sec_map sm ON sm.v = d.section),
c AS (SELECT *, row_number() OVER (PARTITION BY video_id ORDER BY listing_id, pos) AS rk
      FROM r WHERE raw IS NOT NULL AND NOT blocked AND video_id IS NOT NULL)
SELECT r.listing_id, r.pos, r.video_id,
  CASE WHEN r.raw IS NULL THEN 'null_section'
       WHEN r.blocked THEN 'blocked'
       WHEN r.video_id IS NULL THEN 'null_id'
       WHEN c.rk > 1 THEN 'duplicate_id'
       WHEN r.video_id IN (SELECT video_id FROM ingested_videos) THEN 'ingested'
       WHEN r.section NOT IN (SELECT section FROM section_speakers) THEN 'unmapped_section'
       ELSE 'kept' END AS outcome
FROM r LEFT JOIN c USING (listing_id, pos)"""

CROSS_LISTED_VIDEOS = f"""
SELECT video_id, count(*) AS n_sections, list_sort(list(section)) AS sections
FROM (SELECT DISTINCT {_VIDEO_ID} AS video_id, section FROM link_records
      WHERE section IS NOT NULL AND {_VIDEO_ID} IS NOT NULL)
GROUP BY video_id HAVING count(*) >= 2"""

ORPHAN_INGESTED_IDS = f"""
SELECT video_id, count(*) AS n_entries, min(ingested_at) AS first_ingested_at FROM ingested_videos
WHERE video_id NOT IN (SELECT {_VIDEO_ID} FROM link_records WHERE {_VIDEO_ID} IS NOT NULL)
GROUP BY video_id"""

VALIDATE_CATALOG_CONTRACT = _CATALOG + """,
agg AS (SELECT
  count(*) FILTER (WHERE video_id IS NULL) AS video_id_nn,
  count(*) FILTER (WHERE section IS NULL) AS section_nn,
  count(*) FILTER (WHERE speaker IS NULL) AS speaker_nn,
  count(*) FILTER (WHERE title IS NULL) AS title_nn,
  count(*) FILTER (WHERE video_url IS NULL) AS video_url_nn,
  count(*) FILTER (WHERE length(section) < 3) AS section_ml,
  count(*) FILTER (WHERE length(speaker) < 3) AS speaker_ml,
  count(*) FILTER (WHERE length(title) < 3) AS title_ml,
  count(video_id) - count(DISTINCT video_id) AS video_id_u,
  count(video_url) - count(DISTINCT video_url) AS video_url_u,
  count(*) FILTER (WHERE video_url IS NOT NULL
                   AND NOT regexp_full_match(video_url, 'https://media\\.example\\.org/watch\\?id=[0-9]+')) AS video_url_p
  FROM catalog)
SELECT * FROM (VALUES ('video_id', 'present', 0), ('section', 'present', 0), ('speaker', 'present', 0),
                      ('title', 'present', 0), ('video_url', 'present', 0)) AS v("column", rule, n_bad)
UNION ALL SELECT 'video_id', 'not_null', video_id_nn FROM agg
UNION ALL SELECT 'section', 'not_null', section_nn FROM agg
UNION ALL SELECT 'speaker', 'not_null', speaker_nn FROM agg
UNION ALL SELECT 'title', 'not_null', title_nn FROM agg
UNION ALL SELECT 'video_url', 'not_null', video_url_nn FROM agg
UNION ALL SELECT 'section', 'min_length', section_ml FROM agg
UNION ALL SELECT 'speaker', 'min_length', speaker_ml FROM agg
UNION ALL SELECT 'title', 'min_length', title_ml FROM agg
UNION ALL SELECT 'video_id', 'unique', video_id_u FROM agg
UNION ALL SELECT 'video_url', 'unique', video_url_u FROM agg
UNION ALL SELECT 'video_url', 'pattern', video_url_p FROM agg"""

QUARANTINE_CATALOG_VIOLATIONS = _CATALOG + """
SELECT video_id, CASE WHEN length(section) < 3 THEN 'short_section' WHEN length(title) < 3 THEN 'short_title'
                      WHEN length(speaker) < 3 THEN 'short_speaker' ELSE 'bad_video_url' END AS reason
FROM catalog
WHERE length(section) < 3 OR length(title) < 3 OR length(speaker) < 3
   OR NOT regexp_full_match(video_url, 'https://media\\.example\\.org/watch\\?id=[0-9]+')"""

SPEAKER_ATTRIBUTION_SUMMARY = _CATALOG + """
SELECT c.section, count(*) AS n_videos,
       count(*) FILTER (WHERE ss.speaker NOT IN ('evaluate', 'unknown')) AS by_lookup,
       count(*) FILTER (WHERE ss.speaker = 'evaluate' AND c.speaker != 'unknown') AS by_alias,
       count(*) FILTER (WHERE ss.speaker = 'evaluate' AND c.speaker = 'unknown') AS unresolved,
       count(*) FILTER (WHERE ss.speaker = 'unknown') AS unknown_section
FROM catalog c JOIN section_speakers ss ON ss.section = c.section GROUP BY c.section"""

BACKFILL_CATALOG_BY_DAY = "WITH RECURSIVE " + _REWRITES + f""",
keyed AS (
  SELECT l.listing_id, l.pos, l.scraped_at::DATE AS scrape_day, sm.val AS section, {_VIDEO_ID} AS video_id
  FROM link_records l JOIN sec_map sm ON sm.v = l.section
  WHERE l.section NOT IN (SELECT section FROM blocked_sections)),
daily AS (SELECT * FROM keyed WHERE video_id IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY video_id, scrape_day ORDER BY listing_id, pos) = 1),
ok AS (SELECT * FROM daily WHERE video_id NOT IN (SELECT video_id FROM ingested_videos)
         AND section IN (SELECT section FROM section_speakers)),
firsts AS (SELECT video_id, min(scrape_day) AS scrape_day FROM ok GROUP BY video_id),
days AS (SELECT scrape_day, count(*) AS records
         FROM (SELECT DISTINCT listing_id, pos, scraped_at::DATE AS scrape_day FROM link_records) GROUP BY 1),
news AS (SELECT scrape_day, count(*) AS new_videos FROM firsts GROUP BY 1)
SELECT scrape_day, records, coalesce(new_videos, 0) AS new_videos,
       sum(coalesce(new_videos, 0)) OVER (ORDER BY scrape_day)::BIGINT AS total_videos
FROM days LEFT JOIN news USING (scrape_day)"""

_HISTORY = _REWRITES + f""",
scrapes AS (SELECT day, row_number() OVER (ORDER BY day) AS k FROM (SELECT DISTINCT scraped_at::DATE AS day FROM link_records)),
listed AS (
  SELECT l.listing_id, l.pos, l.scraped_at::DATE AS day, sm.val AS section, tm.val AS title, {_VIDEO_ID} AS video_id
  FROM link_records l JOIN sec_map sm ON sm.v = l.section LEFT JOIN title_map tm ON tm.v = l.title
  WHERE l.section NOT IN (SELECT section FROM blocked_sections)),
once AS (SELECT * FROM listed WHERE video_id IS NOT NULL
         QUALIFY row_number() OVER (PARTITION BY video_id, day ORDER BY listing_id, pos) = 1),
told AS (SELECT o.*, s.speaker AS said,
                (SELECT arg_min(a.speaker, a.priority) FROM speaker_aliases a
                 WHERE s.speaker = 'evaluate' AND contains(o.title, a.alias)) AS who
         FROM once o JOIN section_speakers s ON s.section = o.section),
entries AS (SELECT video_id, day, k, section, CASE WHEN said = 'evaluate' THEN coalesce(who, 'unknown') ELSE said END AS speaker,
                   CASE WHEN who IS NOT NULL THEN who || ' ' || section ELSE title END AS title
            FROM told JOIN scrapes USING (day)),
steps AS (SELECT *, row(section, speaker, title) AS entry, lag(k) OVER w AS last_k, lag(row(section, speaker, title)) OVER w AS last_entry
          FROM entries WINDOW w AS (PARTITION BY video_id ORDER BY k)),
marked AS (SELECT *, CASE WHEN last_k IS NULL THEN 'new' WHEN last_k < k - 1 THEN 'relisted'
                          WHEN entry IS DISTINCT FROM last_entry THEN 'edited' END AS began FROM steps),
numbered AS (SELECT *, count(began) OVER (PARTITION BY video_id ORDER BY k) AS period FROM marked),
history AS (SELECT video_id, section, speaker, title, min(day) AS first_scrape, max(day) AS last_scrape, max(began) AS began,
                   max(k) = (SELECT max(k) FROM scrapes) AS is_current
            FROM numbered GROUP BY video_id, period, section, speaker, title)"""

CATALOG_HISTORY = "WITH RECURSIVE " + _HISTORY + """
SELECT video_id, section, speaker, title, first_scrape, last_scrape, began, is_current FROM history"""

# ---------------------------------------------------------------- legacy captions

DERIVE_MEDIA_URLS_FIRST = f"""
SELECT ingest_seq, mp4_url, {_first_mp4('mp4_url', 'mp3')} AS mp3_url, {_first_mp4('mp4_url', 'vtt')} AS vtt_url
FROM legacy_transcripts"""

DERIVE_MEDIA_URLS_SUFFIX = """
SELECT ingest_seq, mp4_url,
  CASE WHEN ends_with(mp4_url, 'mp4') THEN substr(mp4_url, 1, length(mp4_url) - 3) || 'mp3' ELSE mp4_url END AS mp3_url,
  CASE WHEN ends_with(mp4_url, 'mp4') THEN substr(mp4_url, 1, length(mp4_url) - 3) || 'vtt' ELSE mp4_url END AS vtt_url
FROM legacy_transcripts"""

FILTER_MEDIA_URLS = f"WITH {_LEGACY_TEXT}\n" + f"""
SELECT ingest_seq, mp4_url, mp3_url, vtt_url FROM legacy
WHERE {_media_ok('mp4_url', 'mp4')} AND {_media_ok('mp3_url', 'mp3')} AND {_media_ok('vtt_url', 'vtt')}"""

LOAD_LEGACY_CHECKED = """
SELECT ingest_seq, video_id, section, speaker, title, video_url, mp4_url, vtt FROM legacy_transcripts
WHERE ingest_seq IS NOT NULL AND video_id IS NOT NULL AND section IS NOT NULL AND speaker IS NOT NULL
  AND title IS NOT NULL AND video_url IS NOT NULL AND mp4_url IS NOT NULL AND vtt IS NOT NULL"""

PARSE_CAPTION_CUES = f"SELECT ingest_seq, video_id, {_cues('vtt')} AS cues FROM legacy_transcripts"

COLLAPSE_REPEATED_CUES = f"""
SELECT ingest_seq, {_collapse('cues')} AS cues FROM (SELECT ingest_seq, {_cues('vtt')} AS cues FROM legacy_transcripts)"""

CAPTIONS_TO_TEXT = f"SELECT ingest_seq, video_id, {_text('vtt')} AS transcript FROM legacy_transcripts"

FILTER_USABLE_CONTENT = f"WITH {_LEGACY_TEXT}\n" + """
SELECT ingest_seq, video_id, transcript FROM legacy
WHERE transcript IS NOT NULL AND transcript != '.' AND length(vtt) > 5 AND length(transcript) > 5"""

DEDUP_TRANSCRIPTS_BY_MEDIA = """
SELECT mp4_url, ingest_seq, video_id FROM legacy_transcripts WHERE mp4_url IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY mp4_url ORDER BY video_id, ingest_seq) = 1"""

DEDUP_TRANSCRIPTS_BY_CONTENT = f"WITH {_LEGACY_TEXT}\n" + """
SELECT ingest_seq, video_id, length(transcript)::BIGINT AS transcript_chars FROM legacy
WHERE transcript IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY transcript ORDER BY video_id, ingest_seq) = 1"""

TRANSCRIPT_DROP_REASONS = f"WITH {_LEGACY_TEXT}" + f""",
a AS (SELECT *, row_number() OVER (PARTITION BY video_id ORDER BY ingest_seq) AS r_id,
             {_media_ok('mp4_url', 'mp4')} AND {_media_ok('mp3_url', 'mp3')} AND {_media_ok('vtt_url', 'vtt')} AS urls_ok
      FROM legacy),
b AS (SELECT *, CASE WHEN r_id > 1 THEN 'duplicate_id' WHEN NOT urls_ok THEN 'bad_media_url'
                     WHEN transcript = '.' THEN 'placeholder'
                     WHEN transcript IS NULL OR length(vtt) <= 5 OR length(transcript) <= 5 THEN 'too_short'
                END AS early FROM a),
c AS (SELECT *, row_number() OVER (PARTITION BY mp4_url ORDER BY video_id, ingest_seq) AS r_m
      FROM b WHERE early IS NULL),
d AS (SELECT *, row_number() OVER (PARTITION BY transcript ORDER BY video_id, ingest_seq) AS r_t
      FROM c WHERE r_m = 1)
SELECT ingest_seq, video_id, early AS outcome FROM b WHERE early IS NOT NULL
UNION ALL SELECT ingest_seq, video_id, 'duplicate_media' FROM c WHERE r_m > 1
UNION ALL SELECT ingest_seq, video_id, CASE WHEN r_t > 1 THEN 'duplicate_content' ELSE 'kept' END FROM d"""

MEDIA_URL_COLLISIONS = """
SELECT mp4_url, count(DISTINCT video_id) AS n_videos, list_sort(list(DISTINCT video_id)) AS video_ids
FROM legacy_transcripts WHERE mp4_url IS NOT NULL GROUP BY mp4_url HAVING count(DISTINCT video_id) >= 2"""

DUPLICATE_TRANSCRIPT_GROUPS = f"WITH {_LEGACY_TEXT}\n" + """
SELECT list_sort(list(DISTINCT video_id)) AS video_ids, count(DISTINCT video_id) AS n_videos,
       length(transcript)::BIGINT AS transcript_chars
FROM legacy WHERE transcript IS NOT NULL AND transcript != ''
GROUP BY transcript HAVING count(DISTINCT video_id) >= 2"""

CONFLICTING_REINGESTS = f"WITH {_LEGACY_TEXT}\n" + """
SELECT video_id, count(*) AS n_ingests, count(DISTINCT transcript) AS n_transcripts,
       min(ingest_seq) AS first_ingest_seq, count(DISTINCT transcript) >= 2 AS conflicting
FROM legacy GROUP BY video_id HAVING count(*) >= 2"""

SECTION_TRANSCRIPT_STATS = f"WITH {_TRANSCRIPTS}\n" + """
SELECT section, count(*) AS n_transcripts, sum(length(transcript))::BIGINT AS total_chars,
       min(length(transcript))::BIGINT AS min_chars, max(length(transcript))::BIGINT AS max_chars,
       avg(length(transcript)) AS avg_chars
FROM transcripts GROUP BY section"""

SPLIT_TRANSCRIPT_WINDOWS = f"""
SELECT ingest_seq, {_windows('w')} AS chunks
FROM (SELECT ingest_seq, {_words(_text('vtt'))} AS w FROM legacy_transcripts)"""

CHUNKS_WORDS_FROM_TRANSCRIPTS = f"WITH {_CHUNKS}\nSELECT {_CHUNK_COLS} FROM chunks"

SPEAKER_CORPUS_SUMMARY = f"WITH {_CHUNKS}\n" + """
SELECT speaker, count(DISTINCT video_id) AS n_videos, count(*) AS n_chunks, sum(token_count)::BIGINT AS total_tokens,
       sum(token_count) / count(*) AS avg_tokens
FROM chunks GROUP BY speaker"""

DUPLICATE_CHUNK_REPORT = f"WITH {_CHUNKS}\n" + """
SELECT chunk, count(*) AS n_chunks, list_sort(list(chunk_id)) AS chunk_ids
FROM chunks GROUP BY chunk HAVING count(*) >= 2"""

CHUNK_TABLE_HOUSEKEEPING = f"WITH {_CHUNKS}\nSELECT count(*) AS chunk_rows FROM chunks"

CHUNK_DOCUMENTS_WORDS = f"""
WITH tw AS (SELECT doc_id, {_words('text')} AS w FROM documents),
tc AS (SELECT doc_id, len(w) AS n, {_windows('w')} AS cs FROM tw),
ex AS (SELECT *, unnest(range(0, len(cs))) AS p FROM tc)
SELECT doc_id, (p + 1)::BIGINT AS chunk_number, len(cs)::BIGINT AS chunks_count,
       least(256, n - p * 226)::BIGINT AS token_count, cs[p + 1] AS chunk
FROM ex"""

USABLE_DOCUMENTS_PER_SOURCE = """
WITH u AS (SELECT * FROM documents WHERE text IS NOT NULL AND text != '.' AND length(text) > 5
           QUALIFY row_number() OVER (PARTITION BY text ORDER BY doc_id) = 1)
SELECT source, count(*) AS n_docs, sum(length(text))::BIGINT AS total_chars, min(length(text))::BIGINT AS min_chars,
       max(length(text))::BIGINT AS max_chars, avg(length(text)) AS avg_chars
FROM u GROUP BY source"""

# ---------------------------------------------------------------- crawl snapshot

FETCH_LATEST_RESPONSES = """
WITH c AS (SELECT DISTINCT * FROM crawl_responses),
latest AS (SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC) = 1),
n AS (SELECT url, count(DISTINCT fetched_at) AS attempts FROM c GROUP BY url)
SELECT url, fetched_at, status, content_type, CASE WHEN status BETWEEN 200 AND 299 THEN body END AS body, attempts
FROM latest JOIN n USING (url)"""

FAILED_FETCH_REPORT = f"""
WITH latest AS (SELECT * FROM crawl_responses QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC) = 1),
agg AS (SELECT url, max(fetched_at) FILTER (WHERE status BETWEEN 200 AND 299) AS last_success_at,
               count(DISTINCT fetched_at) AS attempts FROM crawl_responses GROUP BY url)
SELECT url, CASE WHEN starts_with(url, '{_PAGE}') THEN 'detail' ELSE 'captions' END AS kind,
       status AS latest_status, last_success_at, attempts
FROM latest JOIN agg USING (url) WHERE status NOT BETWEEN 200 AND 299"""

CAPTION_ERROR_REPORT = f"""
WITH latest AS (SELECT * FROM crawl_responses WHERE NOT starts_with(url, '{_PAGE}')
                QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC) = 1)
SELECT url, fetched_at, content_type, length(body)::BIGINT AS body_chars FROM latest
WHERE status BETWEEN 200 AND 299 AND ({_text('body')}) IS NULL"""

REFRESH_CORPUS_FROM_REFETCHES = f"WITH {_TRANSCRIPTS}" + f""",
latest AS (SELECT * FROM caption_refetches QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC) = 1),
texts AS (SELECT url, {_text('body')} AS new_text FROM latest WHERE status BETWEEN 200 AND 299),
refreshed AS (SELECT t.* EXCLUDE (transcript), coalesce(n.new_text, t.transcript) AS transcript,
                     coalesce(n.new_text != t.transcript, false) AS changed
              FROM transcripts t LEFT JOIN texts n ON n.url = t.vtt_url AND length(n.new_text) > 5),
distinct_texts AS (SELECT * FROM refreshed QUALIFY row_number() OVER (PARTITION BY transcript ORDER BY video_id) = 1)
""" + _chunks_of("distinct_texts", ", changed") + f"SELECT {_CHUNK_COLS}, changed FROM chunks"

SEARCH_TRANSCRIPT_CHUNKS = f"WITH {_CHUNKS}" + r""",
bags AS (SELECT video_id, chunk_number, chunk_id, regexp_extract_all(lower(chunk), '[\p{L}\p{N}]+') AS terms FROM chunks),
corpus AS (SELECT count(*) AS n_all, avg(len(terms)) AS mean_len FROM bags),
words AS (SELECT video_id, chunk_number, chunk_id, len(terms) AS l, unnest(terms) AS term FROM bags),
counts AS (SELECT video_id, chunk_number, chunk_id, l, term, count(*) AS f FROM words GROUP BY ALL),
spread AS (SELECT term, count(*) AS n FROM counts GROUP BY term),
asked AS (SELECT DISTINCT query_id, unnest(regexp_extract_all(lower(text), '[\p{L}\p{N}]+')) AS term FROM search_queries),
scores AS (SELECT query_id, video_id, chunk_number, chunk_id,
                  sum(ln(1 + (n_all - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * l / mean_len))) AS score
           FROM asked JOIN counts USING (term) JOIN spread USING (term), corpus GROUP BY ALL)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY round(score, 9) DESC, video_id, chunk_number) AS rank,
       chunk_id, video_id, score
FROM scores QUALIFY rank <= 10"""


SYNC_CHUNKS_WITH_ARCHIVE = "WITH RECURSIVE " + _HISTORY + ",\n" + _CHUNKS + f""",
now AS (SELECT * FROM history QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY last_scrape DESC) = 1),
gone AS (SELECT url FROM crawl_responses GROUP BY url HAVING arg_max(status, fetched_at) IN (404, 410))
SELECT c.video_id, CASE WHEN n.video_id IS NULL THEN c.section ELSE n.section END AS section,
       CASE WHEN n.video_id IS NULL THEN c.speaker ELSE n.speaker END AS speaker,
       CASE WHEN n.video_id IS NULL THEN c.title ELSE n.title END AS title,
       video_url, mp4_url, chunk_id, chunk_number, chunks_count, token_count, chunk,
       n.video_id IS NOT NULL AND row(c.section, c.speaker, c.title) IS DISTINCT FROM row(n.section, n.speaker, n.title) AS relabelled
FROM chunks c LEFT JOIN now n ON n.video_id = c.video_id
WHERE '{_PAGE}' || c.video_id::VARCHAR NOT IN (SELECT url FROM gone)"""


def reference_sql() -> dict[str, str]:
    """Job name -> reference SQL, for the jobs that have one."""
    same_as_catalog = _CATALOG_SELECT
    return {
        "drop_blocked_sections": DROP_BLOCKED_SECTIONS,
        "rewrite_sections_titles": REWRITE_SECTIONS_TITLES,
        "canonicalize_video_urls": CANONICALIZE_VIDEO_URLS,
        "dedup_links_by_video": DEDUP_LINKS_BY_VIDEO,
        "skip_ingested_videos": SKIP_INGESTED_VIDEOS,
        "attach_section_speaker": ATTACH_SECTION_SPEAKER,
        "resolve_evaluated_speakers": RESOLVE_EVALUATED_SPEAKERS,
        "catalog_from_link_records": CATALOG_FROM_LINK_RECORDS,
        "catalog_with_normalized_keys": CATALOG_WITH_NORMALIZED_KEYS,
        "incremental_catalog_rerun": same_as_catalog,
        "stream_catalog_from_link_records": same_as_catalog,
        "unmatched_sections_report": UNMATCHED_SECTIONS_REPORT,
        "catalog_drop_reasons": CATALOG_DROP_REASONS,
        "cross_listed_videos": CROSS_LISTED_VIDEOS,
        "orphan_ingested_ids": ORPHAN_INGESTED_IDS,
        "validate_catalog_contract": VALIDATE_CATALOG_CONTRACT,
        "quarantine_catalog_violations": QUARANTINE_CATALOG_VIOLATIONS,
        "backfill_catalog_by_day": BACKFILL_CATALOG_BY_DAY,
        "speaker_attribution_summary": SPEAKER_ATTRIBUTION_SUMMARY,
        "derive_media_urls_first": DERIVE_MEDIA_URLS_FIRST,
        "derive_media_urls_suffix": DERIVE_MEDIA_URLS_SUFFIX,
        "filter_media_urls": FILTER_MEDIA_URLS,
        "load_legacy_checked": LOAD_LEGACY_CHECKED,
        "parse_caption_cues": PARSE_CAPTION_CUES,
        "collapse_repeated_cues": COLLAPSE_REPEATED_CUES,
        "captions_to_text": CAPTIONS_TO_TEXT,
        "filter_usable_content": FILTER_USABLE_CONTENT,
        "dedup_transcripts_by_media": DEDUP_TRANSCRIPTS_BY_MEDIA,
        "dedup_transcripts_by_content": DEDUP_TRANSCRIPTS_BY_CONTENT,
        "transcript_drop_reasons": TRANSCRIPT_DROP_REASONS,
        "media_url_collisions": MEDIA_URL_COLLISIONS,
        "duplicate_transcript_groups": DUPLICATE_TRANSCRIPT_GROUPS,
        "conflicting_reingests": CONFLICTING_REINGESTS,
        "section_transcript_stats": SECTION_TRANSCRIPT_STATS,
        "split_transcript_windows": SPLIT_TRANSCRIPT_WINDOWS,
        "chunks_words_from_transcripts": CHUNKS_WORDS_FROM_TRANSCRIPTS,
        "incremental_chunk_append": CHUNKS_WORDS_FROM_TRANSCRIPTS,
        "replace_video_chunks": CHUNKS_WORDS_FROM_TRANSCRIPTS,
        "stream_chunk_append": CHUNKS_WORDS_FROM_TRANSCRIPTS,
        "speaker_corpus_summary": SPEAKER_CORPUS_SUMMARY,
        "duplicate_chunk_report": DUPLICATE_CHUNK_REPORT,
        "chunk_table_housekeeping": CHUNK_TABLE_HOUSEKEEPING,
        "chunk_documents_words": CHUNK_DOCUMENTS_WORDS,
        "usable_documents_per_source": USABLE_DOCUMENTS_PER_SOURCE,
        "catalog_history": CATALOG_HISTORY,
        "sync_chunks_with_archive": SYNC_CHUNKS_WITH_ARCHIVE,
        "search_transcript_chunks": SEARCH_TRANSCRIPT_CHUNKS,
        "merge_crawl_snapshot": FETCH_LATEST_RESPONSES,
    }
