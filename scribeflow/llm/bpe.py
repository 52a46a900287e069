"""Byte-level BPE encoding and decoding by dynamic programming over prefixes.

The BPE encoding of a prefix is the encoding of a shorter prefix plus one last
token, and that last token is unique.  So one pass over a word suffices: an
automaton lists the vocabulary entries ending at each position, and the one
that could stand next to the shorter prefix's last token is stored.  Following
the stored tokens back from the end gives exactly the ids that merging pair by
pair would give.

Two tokens can stand side by side if no merge would have crossed their border
while they were being built.  Merges happen in the order of their rank, so it is
enough to take both tokens apart again, latest merge first, and to look whether
the two pieces touching the border had a merge of their own that came sooner.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame

from scribeflow.llm.caches import Memo
from scribeflow.llm.tables import map_texts

#: Splits a text into the pieces that are merged independently of each other.
PRE_TOKENS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Unicode white space.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Stretches of text whose borders are always borders of pre-tokens.
STRETCHES = re.compile(rf"[{SPACE}]+(?![^{SPACE}])|[{SPACE}]?[^{SPACE}]+")
NEVER = float("inf")


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def byte_characters() -> dict[str, str]:
    """The printable character that stands for each byte in a vocabulary file."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 255 and b != 173]
    spare = [b for b in range(256) if b not in plain]
    return {chr(b): chr(b) for b in plain} | {chr(256 + i): chr(b) for i, b in enumerate(spare)}


class Codec:
    """Encodes and decodes with the vocabulary and merges of a tokenizer file."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        to_byte = str.maketrans(byte_characters())
        added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        if model["type"] != "BPE" or any(t["lstrip"] or t["rstrip"] or t["single_word"]
                                         for t in spec["added_tokens"]):
            raise ValueError(f"{path}: only plain byte-level BPE vocabularies are supported")
        names = {name.translate(to_byte): i for name, i in model["vocab"].items() if name not in added}
        size = 1 + max([*names.values(), *added.values()])
        self.size, self.text_of = size, [b""] * size
        for name, i in names.items():
            self.text_of[i] = name.encode("latin-1")
        for name, i in added.items():
            self.text_of[i] = name.encode()
        self.halves: dict[int, tuple[int, int]] = {}
        self.made_at = [-1] * size          # rank of the merge that makes a token
        self.rank: dict[int, int] = {}      # of a merge, by left * size + right
        for rank, merge in enumerate(model["merges"]):
            a, b = merge.split(" ") if isinstance(merge, str) else merge
            left, right = names[a.translate(to_byte)], names[b.translate(to_byte)]
            whole = names[(a + b).translate(to_byte)]
            if whole in self.halves:
                raise ValueError(f"{path}: two merges make token {whole}")
            self.rank[left * size + right] = rank
            self.halves[whole], self.made_at[whole] = (left, right), rank
        self.tokens: dict[str, tuple[int, int]] = {}    # id and length, by text
        usable = set()
        for i in sorted(names.values(), key=self.made_at.__getitem__):
            a, b = self.halves.get(i, (None, None))
            if a is None or a in usable and b in usable and self.side_by_side(a, b, self.made_at[i]):
                usable.add(i)
                self.tokens[self.text_of[i].decode("latin-1")] = (i, len(self.text_of[i]))
        self.starts = {name[:n] for name in self.tokens for n in range(len(name) + 1)}
        self.step, self.endings = Memo(self._step), Memo(self._endings)
        self.added = added
        self.at_added = re.compile("|".join(map(re.escape, sorted(added, key=len, reverse=True)))) if added else None
        self.pre_tokens = regex.compile(PRE_TOKENS)
        self.fits = lru_cache(maxsize=1 << 19)(self.side_by_side)
        self.word = Memo(self._word)
        self.stretch = Memo(lambda s: b"".join(map(self.word.__getitem__, self.pre_tokens.findall(s))))

    def side_by_side(self, left: int, right: int, before: float = NEVER) -> bool:
        """Whether no merge of a rank under ``before`` crosses the border of two tokens."""
        rank, made_at, halves, size = self.rank, self.made_at, self.halves, self.size
        left_until = right_until = before    # when a piece is merged into a larger one
        while True:
            crossing = rank.get(left * size + right, NEVER)
            # of equal merges the leftmost comes first
            if crossing < left_until and crossing <= right_until:
                return False
            if made_at[left] > made_at[right]:
                left_until, left = made_at[left], halves[left][1]
            elif made_at[right] >= 0:
                right_until, right = made_at[right], halves[right][0]
            else:
                return True

    def _step(self, text: str) -> str:
        """The automaton's state after ``text``: its longest suffix that starts some token."""
        while text not in self.starts:
            text = text[1:]
        return text

    def _endings(self, state: str) -> list[tuple[int, int]]:
        """The tokens that end where the automaton is in ``state``, longest first."""
        return [self.tokens[state[i:]] for i in range(len(state)) if state[i:] in self.tokens]

    def _word(self, word: str) -> bytes:
        """The ids of one pre-token, packed as little-endian 32-bit integers."""
        text = word.encode().decode("latin-1")
        last: list = [None]     # the last token of each prefix, and its length
        step, endings, fits = self.step.__getitem__, self.endings.__getitem__, self.fits
        state = ""
        for end, byte in enumerate(text, 1):
            state = step(state + byte)
            for found in endings(state):
                if end == found[1] or fits(last[end - found[1]][0], found[0]):
                    last.append(found)
                    break
        ids, end = [], len(text)
        while end:
            token, length = last[end]
            ids.append(token)
            end -= length
        return np.array(ids[::-1], dtype="<u4").tobytes()

    def encode(self, text: str | None) -> bytes:
        """The ids of a text, packed as little-endian 32-bit integers; none for null."""
        if not text:
            return b""
        get = self.stretch.__getitem__
        if self.at_added is None or not self.at_added.search(text):
            return b"".join(map(get, STRETCHES.findall(text)))
        out, start = [], 0
        for hit in self.at_added.finditer(text):
            out += map(get, STRETCHES.findall(text[start:hit.start()]))
            out.append(self.added[hit[0]].to_bytes(4, "little"))
            start = hit.end()
        return b"".join([*out, *map(get, STRETCHES.findall(text[start:]))])

    def decode(self, ids: bytes) -> str:
        text_of = self.text_of
        return b"".join([text_of[i] for i in np.frombuffer(ids, "<u4").tolist()]).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def codec(path: str) -> Codec:
    return Codec(path)


def encode_and_decode(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Token ids of every whole text, and the text decoded from them.

    Returns ``doc_id``, ``ids`` (binary: little-endian unsigned 32-bit integers)
    and ``decoded``, one row per input row, repeated rows included.  Null and
    empty texts have no ids and decode to an empty text; other columns are not
    read.  ``tokenizer`` is the path of a byte-level BPE file that every machine
    can open.
    """
    path = tokenizer or default_tokenizer()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tool = codec(path)
        for rows in batches:
            ids = [tool.encode(t) for t in rows["text"]]
            yield pd.DataFrame({"doc_id": rows["doc_id"], "ids": ids, "decoded": [tool.decode(x) for x in ids]})

    return map_texts(docs, run, "ids binary, decoded string")
