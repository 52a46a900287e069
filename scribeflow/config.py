"""Fixed values of the archive being processed.

The canonical page prefix and the URL patterns describe the video archive's
address scheme; chunk sizes are the defaults of the chunk stage.
"""

# Canonical detail page of a video: this prefix followed by the decimal id.
PAGE_PREFIX = "https://media.example.org/watch?id="

# Whole-string pattern of a catalog page URL.
PAGE_URL_PATTERN = r"^https://media\.example\.org/watch\?id=[0-9]+$"

# Whole-string pattern of a media file URL; the suffix (mp4, mp3 or vtt) is
# case-sensitive, no dot is required before it and '.' does not cross a line
# feed.  Spark evaluates an equivalent non-recursive form (functions.urls).
MEDIA_URL_PATTERN = (
    r"^(https?://)?(www\.)?[a-zA-Z0-9]+([-.][a-zA-Z0-9]+)*\.[a-zA-Z]{2,5}"
    r"(:[0-9]{1,5})?(/.*)?{suffix}$"
)

# White space as Python's str.isspace() sees it, written as a Java regex
# character-class body: ASCII controls 9-13 and 28-31, space, and the Unicode
# White_Space characters.
WHITESPACE_CLASS = (
    "\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x85\\xA0\\u1680\\u2000-\\u200A"
    "\\u2028\\u2029\\u202F\\u205F\\u3000"
)

# The same characters as a plain string.
WHITESPACE = "".join(c for c in map(chr, range(0x3001)) if c.isspace())

# Chunk stage defaults: window size and overlap, in tokens.
CHUNK_SIZE = 256
CHUNK_OVERLAP = 30

# Minimum lengths used by the content filter and the contracts (code points).
MIN_LABEL_CHARS = 3
MIN_CONTENT_CHARS = 5

# A transcript that is only this placeholder is not content.
PLACEHOLDER_TRANSCRIPTS = (".",)
