"""Packing of tokenised examples into training sequences of fixed length.

Each task packs the examples it reads. A sequence has simultaneous limits on
tokens, on segments (pieces of examples) and on tokens that bear loss. The next
piece is the one whose demand has the largest dot product with the room left
(Panigrahy et al., 2011). When no waiting piece fits whole, one is cut.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import chain, islice

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonnecast.llm.text import read_corpus

END_OF_TEXT = 1
WAITING = 256
CACHED_WORDS = 400_000
TEXT_BLOCK_CHARS = 4_000_000

_SPACES = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")
#: Latin-1 characters by kind: comma or full stop, a control character that only Python takes for a space,
#: letter, digit or space, and anything else.
_KINDS = bytes(ord("." if chr(c) in ",." else "#" if 0x1c <= c <= 0x1f else "a" if chr(c).isalnum() or chr(c).isspace() else "!")
               for c in range(256))
_SEPARATORS = re.compile("[\x1c-\x1f]")


class Numbers(dict):
    """Gives every new key the next number."""

    def __missing__(self, key: str) -> int:
        number = self[key] = len(self)
        return number


def _simplified(text: str) -> str:
    """A text with the same tokens and fewer different words, for a tokenizer that lower-cases.

    Only for Latin-1 texts, where letter case and composed letters are simple, and
    without what could be a special token. Commas and full stops are set apart
    unless they touch other punctuation, which the tokenizer would join with them.
    """
    try:
        kinds = text.encode("latin-1").translate(_KINDS)
    except UnicodeEncodeError:
        return text
    if "<|" in text or b"#" in kinds:
        return text
    text = text.lower()
    if b".." in kinds or b".!" in kinds or b"!." in kinds:
        return text
    return text.replace(",", " , ").replace(".", " . ")


class WordTokenizer:
    """Token ids of texts, for tokenizers that drop white space and mark the last token of each word.

    Such a tokenizer treats each stretch between white space alone, so the ids of
    a stretch are computed once and remembered, up to ``CACHED_WORDS`` of them.
    """

    WORD_END = "</w>"
    JOINED = 1000

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith(self.WORD_END)]] = True
        self.forget()

    def forget(self) -> None:
        """Give the memory of all known words back."""
        self.numbers = Numbers()
        self.starts = self.lengths = np.empty(0, np.int64)
        self.ids = np.empty(0, np.uint32)

    def _encode_each(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids and number of ids of each part."""
        encoded = [e.ids for e in self.tokenizer.encode_batch_fast(parts, add_special_tokens=False)]
        lengths = np.fromiter(map(len, encoded), np.int64, len(parts))
        return np.fromiter(chain.from_iterable(encoded), np.uint32, lengths.sum()), lengths

    def _encode_joined(self, parts: list[str], words: int) -> tuple[np.ndarray, np.ndarray]:
        """The same for parts of ``words`` tokenizer words each: one call for all of them, cut after word ends."""
        ids = np.array(self.tokenizer.encode(" ".join(parts), add_special_tokens=False).ids, np.uint32)
        ends = np.flatnonzero(self.ends_word[ids]) + 1
        if len(ends) != words * len(parts):
            return self._encode_each(parts)
        return ids, np.diff(ends[words - 1::words], prepend=0)

    def _learn(self, parts: list[str]) -> None:
        """Remember the ids of new parts; ``numbers`` lists them in this order after the known ones."""
        kinds = np.fromiter((1 if p.isalpha() else 2 if p[-1] in ",." and p[:-1].isalpha() else 0 for p in parts),
                            np.int64, len(parts))
        starts, lengths = np.zeros((2, len(parts)), np.int64)
        blocks, size = [self.ids], len(self.ids)
        for kind in range(3):
            of_kind = np.flatnonzero(kinds == kind)
            for at in range(0, len(of_kind), self.JOINED):
                rows = of_kind[at:at + self.JOINED]
                some = [parts[i] for i in rows]
                ids, lengths[rows] = self._encode_joined(some, kind) if kind else self._encode_each(some)
                starts[rows] = size + np.cumsum(lengths[rows]) - lengths[rows]
                blocks.append(ids)
                size += len(ids)
        self.ids = np.concatenate(blocks)
        self.starts, self.lengths = np.r_[self.starts, starts], np.r_[self.lengths, lengths]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text, as the tokenizer gives them without special tokens."""
        if len(self.numbers) > CACHED_WORDS:
            self.forget()
        known = len(self.numbers)
        split = []
        for text in texts:
            text = _simplified(text)
            # str.split also splits at four control characters that are no white space to the tokenizer.
            parts = text.split() if not _SEPARATORS.search(text) else [p for p in _SPACES.split(text) if p]
            split.append(np.fromiter(map(self.numbers.__getitem__, parts), np.int64, len(parts)))
        if len(self.numbers) > known:
            self._learn(list(islice(self.numbers, known, None)))
        out = []
        for parts in split:
            lengths = self.lengths[parts]
            before = np.cumsum(lengths) - lengths
            out.append(self.ids[np.repeat(self.starts[parts] - before, lengths) + np.arange(lengths.sum())])
        return out


@lru_cache(maxsize=1)
def shared_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of this process, loaded once."""
    return WordTokenizer(path)


@dataclass
class Example:
    """Token ids of one example; those from ``loss_from`` on bear loss."""

    id: object
    ids: np.ndarray
    loss_from: int = 0


class Packer:
    """Places pieces of examples into sequences; ``add`` and ``finish`` return the pieces placed so far.

    A piece is (example, start, length, sequence number, offset in the sequence).
    """

    def __init__(self, tokens: int, segments: int, loss_tokens: int):
        self.limits = np.array([tokens, segments, loss_tokens], np.int64)
        self.waiting: list[tuple[Example, int]] = []
        # Tokens, segments and loss-bearing tokens of what waits, row by row. A piece has a token at least.
        self.demand = np.zeros((max(WAITING, 2 * tokens) + 2, 3), np.int64)
        self.tokens = 0
        self.sequence = 0

    def add(self, example: Example) -> list[tuple]:
        self._wait(example, 0)
        placed = []
        # Short examples wait until they can fill a sequence.
        while len(self.waiting) > WAITING and self.tokens > 2 * self.limits[0]:
            placed += self._fill(int(self.limits[0]))
        return placed

    def finish(self) -> list[tuple]:
        """Place what waits. The last tokens go to shorter sequences whose lengths are powers of two."""
        placed = []
        while self.waiting:
            placed += self._fill(min(int(self.limits[0]), 1 << (self.tokens.bit_length() - 1)))
        return placed

    def _wait(self, example: Example, start: int) -> None:
        end = len(example.ids)
        self.demand[len(self.waiting)] = end - start, 1, end - max(start, example.loss_from)
        self.tokens += end - start
        self.waiting.append((example, start))

    def _take(self, at: int) -> tuple[Example, int]:
        """Remove a waiting piece; the last one takes its place."""
        piece, last = self.waiting[at], self.waiting.pop()
        self.tokens -= len(piece[0].ids) - piece[1]
        if at < len(self.waiting):
            self.waiting[at] = last
            self.demand[at] = self.demand[len(self.waiting)]
        return piece

    def _fill(self, tokens: int) -> list[tuple]:
        """One sequence of at most ``tokens`` tokens."""
        room = self.limits.copy()
        room[0] = tokens
        placed = []
        while self.waiting and room[0] and room[1]:
            demand = self.demand[:len(self.waiting)]
            fit = demand * (room / self.limits ** 2)
            value = np.where((demand <= room).all(axis=1), fit.sum(axis=1), -1)
            best = int(value.argmax())
            if value[best] >= 0:
                example, start = self._take(best)
                length = len(example.ids) - start
            else:
                best = int(demand[:, 0].argmax())
                example, start = self.waiting[best]
                free = max(0, example.loss_from - start)
                length = int(min(room[0], len(example.ids) - start, free + room[2]))
                if not length:
                    break
                self._take(best)
                self._wait(example, start + length)
            placed.append((example, start, length, self.sequence, tokens - int(room[0])))
            room -= (length, 1, max(0, start + length - max(start, example.loss_from)))
        self.sequence += 1
        return placed


def _pack(batches: Iterator[pd.DataFrame], tokenizer_path: str, limits: tuple[int, int, int]) -> Iterator[pd.DataFrame]:
    tokenizer, packer = shared_tokenizer(tokenizer_path), Packer(*limits)
    first = TaskContext.get().partitionId() << 40

    def rows(placed: list[tuple]) -> pd.DataFrame:
        return pd.DataFrame(
            [(e.id, start, length, e.ids[start:start + length].astype("<u4").tobytes(), len(e.ids), first + sequence, offset)
             for e, start, length, sequence, offset in placed],
            columns=["id", "start", "length", "token_ids", "example_tokens", "sequence_id", "offset"])

    for batch in batches:
        ids, prompts, texts = (batch[c].tolist() for c in ("id", "prompt", "text"))
        at = 0
        while at < len(ids):
            until, size = at, 0
            while until < len(ids) and (until == at or size < TEXT_BLOCK_CHARS):
                size += len(prompts[until]) + len(texts[until])
                until += 1
            placed = []
            encoded = tokenizer.encode(prompts[at:until] + texts[at:until])
            for row_id, prompt, text in zip(ids[at:until], encoded, encoded[until - at:]):
                placed += packer.add(Example(row_id, np.r_[prompt, text, np.uint32(END_OF_TEXT)], len(prompt)))
            yield rows(placed)
            at = until
    # A worker process outlives its tasks.
    tokenizer.forget()
    yield rows(packer.finish())


def pack_texts(df: DataFrame, tokenizer_path: str, max_tokens: int = 2048, max_segments: int | None = None,
               max_loss_tokens: int | None = None, id_col: str = "doc_id", text_col: str = "text",
               prompt_col: str | None = None) -> DataFrame:
    """Pack every row's tokens, followed by an end token, into sequences.

    ``tokenizer_path`` names a tokenizer file whose tokenizer drops white space;
    every executor must have it. For instruction data ``prompt_col`` names the
    text before the answer, whose tokens bear no loss. Without ``max_segments`` or
    ``max_loss_tokens`` only ``max_tokens`` limits a sequence. Returns a row per piece:
    the row's id, ``start`` (tokens of the row before the piece), ``length``,
    ``token_ids`` (little-endian unsigned 32-bit), ``example_tokens`` (of the
    whole row), ``sequence_id`` and ``offset`` in the sequence.

    Null texts are empty and give the end token alone. Rows that repeat an id or
    have none are packed each for itself. An empty table gives no pieces. Other
    columns are ignored.
    """
    limits = (max_tokens, max_segments or max_tokens, max_loss_tokens or max_tokens)
    if min(limits) < 1 or max_tokens & (max_tokens - 1):
        raise ValueError("the limits must be positive and max_tokens a power of two")
    prompt = F.col(prompt_col) if prompt_col else F.lit("")
    packed = df.select(F.col(id_col).cast("string").alias("id"), F.coalesce(prompt, F.lit("")).alias("prompt"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("text")).mapInPandas(
        partial(_pack, tokenizer_path=tokenizer_path, limits=limits),
        "id string, start long, length long, token_ids binary, example_tokens long, sequence_id long, offset long")
    return packed.select(F.col("id").cast(df.schema[id_col].dataType).alias(id_col), *packed.columns[1:])


def default_tokenizer() -> str:
    """The word tokenizer in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which part of which document goes where in training sequences of 2048 tokens."""
    packed = pack_texts(read_corpus(spark, data_dir, "documents"), default_tokenizer())
    return packed.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"),
                         F.col("example_tokens").alias("doc_tokens"), "sequence_id", "offset")
