"""Byte-level BPE encoding and decoding of whole texts.

Ordinary text is split into words first, and each word is encoded by itself. A run that
the split leaves whole, such as a long stretch of letters without a space, is cut into
halves until the pieces are short; the pieces are encoded in parallel and joined in a
tree. At each join a growing window of tokens around the cut is encoded anew until it
starts and ends with the very tokens that both sides have there. An encoding is right
exactly when every pair of neighbouring tokens is, so nothing outside the window changes.
"""

from __future__ import annotations

import hashlib
import json
import os
from functools import cached_property, lru_cache

import numpy as np
import pandas as pd
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from volumewatch.llm.tables import read_table

# How byte-level vocabularies of this family split text into words.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY = "byte_bpe_50k.json"
LONG_RUN = 1024
PIECE_CHARS = 256


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def _byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 bytes stand for themselves; the others take the code points from
    256 on, in order.
    """
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteBpe:
    """Encoder and decoder for a byte-level vocabulary in the ``tokenizers`` JSON format.

    The vocabulary must number its tokens in merge order. Special tokens in a text
    are encoded as such.
    """

    def __init__(self, vocabulary: str):
        """``vocabulary``: the JSON text."""
        model = json.loads(vocabulary)
        special = {t["content"]: t["id"] for t in model["added_tokens"]}
        alphabet = _byte_alphabet()
        self.ranks = {
            bytes(alphabet[c] for c in token): number
            for token, number in model["model"]["vocab"].items()
            if token not in special
        }
        self.special = special
        self._special_split = regex.compile("(" + "|".join(map(regex.escape, special)) + ")") if special else None

    def __reduce__(self):
        raise TypeError("send the vocabulary's text to tasks, and build the encoder there")

    @cached_property
    def encoding(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=self.ranks, special_tokens=self.special
        )

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text, as unsigned 32-bit integers."""
        if len(text) > LONG_RUN and _may_hold_long_run(text):
            return np.array(self._encode_with_long_runs(text), np.uint32)
        return self.encoding.encode_to_numpy(text, allowed_special="all")

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids, special tokens included; invalid UTF-8 becomes U+FFFD."""
        return self.encoding.decode_bytes(ids.tolist()).decode("utf-8", "replace")

    def _encode_with_long_runs(self, text: str) -> list[int]:
        ids: list[int] = []
        for stretch in self._special_split.split(text) if self._special_split else [text]:
            if stretch in self.special:
                ids.append(self.special[stretch])
                continue
            for word in regex.finditer(SPLIT_PATTERN, stretch):
                run = word.group()
                ids += self.encode_run(run) if len(run) > PIECE_CHARS else self.encoding.encode_ordinary(run)
        return ids

    def encode_run(self, run: str) -> list[int]:
        """The ids of a run that the split pattern leaves whole, by tree concatenation."""
        pieces = [run]
        while len(pieces[0]) > PIECE_CHARS:
            pieces = [half for p in pieces for half in (p[: len(p) // 2], p[len(p) // 2 :])]
        encoded = self.encoding.encode_ordinary_batch(pieces)
        while len(encoded) > 1:
            encoded = [self._join(a, b) for a, b in zip(encoded[::2], encoded[1::2], strict=True)]
        return encoded[0]

    def _join(self, left: list[int], right: list[int]) -> list[int]:
        size = 4
        while True:
            start = self._character_edge(left, len(left) - size, -1)
            end = self._character_edge(right, size, 1)
            around = self.encoding.decode_bytes(left[start:] + right[:end]).decode("utf-8")
            window = self.encoding.encode_ordinary(around)
            if (start == 0 or window[0] == left[start]) and (end == len(right) or window[-1] == right[end - 1]):
                return left[:start] + window + right[end:]
            size *= 2

    def _character_edge(self, ids: list[int], at: int, step: int) -> int:
        """The nearest index from ``at`` on where a token starts with a whole character."""
        while 0 < at < len(ids) and self.encoding.decode_single_token_bytes(ids[at])[0] & 0xC0 == 0x80:
            at += step
        return min(max(at, 0), len(ids))


def _may_hold_long_run(text: str) -> bool:
    words = text.split()
    blanks = len(text) - sum(map(len, words)) - len(words)
    return blanks > LONG_RUN or max(map(len, words), default=0) > LONG_RUN


@lru_cache(maxsize=2)
def codec(vocabulary: str) -> ByteBpe:
    """The encoder for a vocabulary's JSON text, built once per process."""
    return ByteBpe(vocabulary)


def read_vocabulary(path: str | None = None) -> str:
    with open(path or default_vocabulary(), encoding="utf-8") as file:
        return file.read()


def encode_texts(docs: DataFrame, vocabulary_path: str | None = None) -> DataFrame:
    """``docs`` with ``ids`` (array<bigint>), the tokens of ``text``; NULL counts as empty."""
    vocabulary = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary_path))

    @F.pandas_udf("array<bigint>")
    def ids(texts: pd.Series) -> pd.Series:
        bpe = codec(vocabulary.value)
        return texts.map(lambda t: bpe.encode(t or "").astype(np.int64))

    return docs.withColumn("ids", ids("text"))


def decode_ids(encoded: DataFrame, vocabulary_path: str | None = None) -> DataFrame:
    """``encoded`` with ``text`` decoded from ``ids``; NULL ids give the empty text."""
    vocabulary = encoded.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary_path))

    @F.pandas_udf("string")
    def text(ids: pd.Series) -> pd.Series:
        bpe = codec(vocabulary.value)
        return ids.map(lambda i: "" if i is None else bpe.decode(np.asarray(i)))

    return encoded.withColumn("text", text("ids"))


def token_digests(docs: DataFrame, vocabulary_path: str | None = None) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256`` of every text, in one pass.

    ``ids_sha256`` is over the ids as little-endian unsigned 32-bit integers, and
    ``decoded_sha256`` over the text decoded from them: equal to the input's own digest
    when the round trip is exact. A NULL text counts as empty; other columns are ignored.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary_path))

    @F.pandas_udf("n_tokens bigint, ids_sha256 string, decoded_sha256 string")
    def digests(texts: pd.Series) -> pd.DataFrame:
        bpe = codec(vocabulary.value)
        rows = []
        for text in texts:
            ids = bpe.encode(text or "")
            decoded = bpe.decode(ids).encode()
            rows.append(
                (len(ids), hashlib.sha256(ids.astype("<u4").tobytes()).hexdigest(), hashlib.sha256(decoded).hexdigest())
            )
        return pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", digests("text").alias("d")).select("doc_id", "d.*")


def document_token_digests(spark: SparkSession, location: str) -> DataFrame:
    """Token count and digests of ids and decoded text, for every document."""
    return token_digests(read_table(spark, location, "documents"))
