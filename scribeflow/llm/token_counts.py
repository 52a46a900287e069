"""Token counts of whole texts under a sentence-piece BPE model.

Words repeat, and most of them are whole tokens.  When the model is loaded, every
vocabulary entry that starts with a space is encoded alone; those that come out
as one token are known to count 1.  A text is cut before each run of spaces,
where no merge can reach across, and its words are looked up.  Only the words
that are no such token are merged, each once while it is remembered.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame

from scribeflow.llm.caches import Memo
from scribeflow.llm.tables import map_texts

#: Stands for a space inside the model's vocabulary.
SPACE_MARK = "▁"
#: A run of spaces with the word after it.
WORDS = re.compile(r" +[^ ]*")


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


class Counter:
    """Counts tokens with one model."""

    def __init__(self, path: str) -> None:
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        if any(SPACE_MARK in p.lstrip(SPACE_MARK) for p in pieces):
            raise ValueError(f"{path}: tokens reach across words, so words can't be counted alone")
        # the model puts a space before every text, so a word is encoded without its first one
        last_space = len(model.encode("a ")) - len(model.encode("a"))
        self.words = Memo(lambda word: len(model.encode(word[1:])) if len(word) > 1 else last_space)
        alone = [p.replace(SPACE_MARK, " ") for p in pieces if p[:1] == SPACE_MARK and len(p) > 1]
        self.words.update({w: 1 for w, ids in zip(alone, model.encode([w[1:] for w in alone])) if len(ids) == 1})
        self.words.limit += len(self.words)

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        return sum(map(self.words.__getitem__, WORDS.findall(" " + text.replace(SPACE_MARK, " "))))


@lru_cache(maxsize=2)
def counter(path: str) -> Counter:
    return Counter(path)


def count_tokens(docs: DataFrame, model: str | None = None) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every whole text.

    One row per input row, repeated rows included; null and empty texts have no
    bytes and no tokens.  Other columns are not read.  No begin or end tokens are
    counted.  ``model`` is the path of a model file that every machine can open.
    """
    path = model or default_model()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tool = counter(path)
        for rows in batches:
            yield pd.DataFrame({
                "doc_id": rows["doc_id"],
                "n_bytes": [len(t.encode()) if t else 0 for t in rows["text"]],
                "n_tokens": [tool.count(t) for t in rows["text"]]})

    return map_texts(docs, run, "n_bytes bigint, n_tokens bigint")
