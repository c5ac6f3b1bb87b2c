"""Byte-level byte-pair encoding and decoding with exact merges in linear time.

Merging pairs one by one costs more the longer a word is.  Here a word's
tokens are found from left to right instead.  Two facts make that exact: a
row of tokens is what merging would give if and only if every two neighbours
would stay apart when merged alone, and there is only one such row.  So the
encoder takes the longest token at each place, checks it against the one
before, and falls back to shorter ones; a place from which nothing led to
the end is never tried again.

The longest token at a place comes from an automaton over all tokens, with
every byte mapped to the Latin-1 character of its value.

Short words gain nothing from that, so those that a batch of texts brings for
the first time are merged by rank, all together with array arithmetic.
"""

from __future__ import annotations

import base64
import gc
import uuid
from array import array
from collections.abc import Callable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.texts import lists, sliced, with_fields
from paddock.llm.word_lexicon import Merges

# How texts are parted before merging, as published with the vocabulary.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Words kept with their ids by each task, and the longest that is worth keeping.
REMEMBERED, LONGEST = 250_000, 48

# Characters searched for longest tokens at once.
WINDOW = 1024

START = "\0"
LINE = START + "\n"

# White space that isn't just one character between two words.
_WIDE = regex.compile(r"\s\s|^\s|\s\Z").search


class ByteMerges(Merges):
    """The merges of a vocabulary of bytes, where a token's rank is its id."""

    def __init__(self, single: list[int], joined: dict[tuple[int, int], int]) -> None:
        self.inner = self.last = np.array(single, np.int32)
        keys = np.array([a << 32 | b for a, b in joined] or [-2], np.int64)
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], np.array([*joined.values()] or [0], np.int32)[order]
        self.made = np.arange(self.ranks.max() + 1, dtype=np.int32)


class BytePairs(dict):
    """Maps a word to its token ids, packed as 32-bit integers.

    A word is what stands between single spaces, and its ids include those of
    the space before it; ``START`` before a word says that it has none.  Words
    looked up before are remembered, up to a fixed number.
    """

    def __init__(self, ranks: dict[bytes, int], split: str = SPLIT) -> None:
        super().__init__()
        self.find = regex.compile(split).findall
        self.pieces: dict[str, bytes] = {}
        self.ranks = {token.decode("latin-1"): rank for token, rank in ranks.items()}
        self.size = {rank: len(token) for token, rank in self.ranks.items()}
        self.trie = ahocorasick.Automaton()
        for token, rank in self.ranks.items():
            self.trie.add_word(token, rank)
        self.trie.make_automaton()
        self.reach = max(map(len, self.ranks))
        # The next shorter token that begins like each one; -1: none.
        self.shorter = {rank: next((self.ranks[token[:n]] for n in range(len(token) - 1, 0, -1)
                                    if token[:n] in self.ranks), -1) for token, rank in self.ranks.items()}
        self.joined: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int]] = {}
        self.fits: dict[tuple[int, int], bool] = {}
        for token, rank in sorted(self.ranks.items(), key=lambda x: x[1]):
            for cut in range(1, len(token)):
                a, b = self.ranks.get(token[:cut]), self.ranks.get(token[cut:])
                if a is not None and b is not None and a < rank > b and self._apart(a, b):
                    self.joined[a, b], self.parts[rank] = rank, (a, b)
                    break
        self.fits.clear()
        single = [self.ranks.get(chr(b), -1) for b in range(256)]
        self.merges = ByteMerges(single, self.joined) if min(single) >= 0 else None

    def _apart(self, left: int, right: int) -> bool:
        """Whether merging leaves a boundary between two tokens.

        Undoes the merges of both in reverse order of their ranks.  Had the
        ends at the boundary been a pair of lower rank than the merge undone
        before, merging would have joined them first.
        """
        limit = len(self.size) + len(self.joined) + (1 << 30)
        while True:
            if self.joined.get((left, right), limit) < limit:
                return False
            a, b = left if left in self.parts else -1, right if right in self.parts else -1
            if a < 0 and b < 0:
                return True
            if a > b:
                limit, left = left, self.parts[left][1]
            else:
                limit, right = right + 1, self.parts[right][0]

    def _fits(self, last: int, token: int) -> bool:
        known = self.fits.get((last, token))
        if known is None:
            if len(self.fits) >= REMEMBERED:
                self.fits.clear()
            known = self.fits[last, token] = last < 0 or self._apart(last, token)
        return known

    def tokens(self, piece: str) -> list[int]:
        """Token ids of one piece, given as Latin-1 characters."""
        if piece in self.ranks:
            return [self.ranks[piece]]
        n, size, fits = len(piece), self.size, self._fits
        path, last, at, dead = [], -1, 0, set()
        while at < n:
            # The longest tokens one after another, as long as they fit.
            sure = at + WINDOW - self.reach if at + WINDOW < n else n
            for _, token in self.trie.iter_long(piece[at:at + WINDOW]):
                if at >= sure:
                    break
                if not fits(last, token) or at + size[token] in dead:
                    token = self.shorter[token]
                    while token < 0 or not fits(last, token) or at + size[token] in dead:
                        if token < 0:
                            if not path:
                                raise ValueError("the vocabulary lacks a single byte")
                            dead.add(at)
                            token = path.pop()
                            at -= size[token]
                            last = path[-1] if path else -1
                        token = self.shorter[token]
                    path.append(token)
                    at, last = at + size[token], token
                    break
                path.append(token)
                at, last = at + size[token], token
        return path

    def _piece(self, piece: str) -> bytes:
        ids = self.pieces.get(piece)
        if ids is None:
            ids = array("I", self.tokens(piece.encode().decode("latin-1"))).tobytes()
            if len(piece) <= LONGEST:
                if len(self.pieces) >= REMEMBERED:
                    self.pieces.clear()
                self.pieces[piece] = ids
        return ids

    def learn(self, words: set[str]) -> None:
        """Remember the ids of all these words, but of long ones and of line breaks."""
        new = [w for w in words.difference(self) if len(w) <= LONGEST and w not in ("", START, LINE)]
        if len(self) + len(new) > REMEMBERED:
            self.clear()
            new = [w for w in words if len(w) <= LONGEST and w not in ("", START, LINE)]
        if not new or self.merges is None:
            return
        # Each word follows the one white space that parts it from the others; a line break isn't its own.
        text = "".join([" " + w if w[0] != START else "\n" + w[1:] for w in new])
        data = np.frombuffer(text.encode(), np.uint8)
        last = np.cumsum([*map(len, self.find(text))])
        if len(data) != len(text):
            last = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))[last]
        first = np.append(0, last[:-1])
        own = data[first] != ord("\n")
        first, last = first[own], last[own]
        ids, counts = self.merges.merge(data, first, last)
        begin = np.flatnonzero((data == ord(" ")) | (data == ord("\n")))
        ends = np.append(0, np.cumsum(counts))[np.append(np.searchsorted(first, begin), len(first))] * 4
        packed, ends = ids.astype(np.int32).tobytes(), ends.tolist()
        self.update(zip(new, map(packed.__getitem__, map(slice, ends, ends[1:])), strict=True))

    def __missing__(self, word: str) -> bytes:
        text = word[1:] if word[:1] == START else " " + word
        ids = b"".join(map(self._piece, self.find(text)))
        if len(word) <= LONGEST:
            if len(self) >= REMEMBERED:
                self.clear()
            self[word] = ids
        return ids


def read_ranks(path: str) -> dict[bytes, int]:
    """The tokens of a rank file: a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


_loaded: dict[object, BytePairs] = {}


def _tables(ranks: Broadcast, split: str) -> BytePairs:
    """The tables of a vocabulary, kept for all tasks that a worker process runs."""
    key = (ranks.value[1], split)
    if key not in _loaded:
        _loaded.clear()
        _loaded[key] = BytePairs(ranks.value[0], split)
        gc.freeze()  # or each collection would go through the tables again
    return _loaded[key]


def encoded(texts: list[str], words: BytePairs) -> list[bytes]:
    """Packed token ids of whole texts.

    A single space between two words belongs to the second one, and nothing
    beyond the space bears on how the word is split.  A line break between two
    words stands alone.  Texts with longer white space are split as a whole.
    """
    parted = [None if not text or _WIDE(text) or START in text else
              (START + text.replace("\n", f" {LINE} {START}")).split(" ") for text in texts]
    words.learn(set().union(*filter(None, parted)))
    return [b"".join(map(words.__getitem__, parts) if parts else map(words._piece, words.find(text)))
            for text, parts in zip(texts, parted, strict=True)]


def _encode(ranks: Broadcast, split: str, column: str,
            ids: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _tables(ranks, split)
        for batch in sliced(batches, column, 1 << 21):
            packed = encoded([text or "" for text in batch.column(column).to_pylist()], words)
            ends = np.r_[0, np.cumsum([len(x) // 4 for x in packed])]
            tokens = lists(np.frombuffer(b"".join(packed), np.int32), ends)
            yield pa.RecordBatch.from_arrays([*batch.columns, tokens], [*batch.schema.names, ids])
    return run


def encode(documents: DataFrame, ranks: dict[bytes, int], text_column: str = "text",
           ids_column: str = "token_ids", split: str = SPLIT) -> DataFrame:
    """All rows and columns, with the text's token ids as an array of ints.

    Ids are those of merging by rank, without special tokens.  A null or empty
    text has an empty array.  A column that is already named like
    ``ids_column`` is replaced.
    """
    sent = documents.sparkSession.sparkContext.broadcast((ranks, uuid.uuid4().hex))
    rest = documents.drop(ids_column)
    return rest.mapInArrow(_encode(sent, split, text_column, ids_column),
                           with_fields(rest.schema, **{ids_column: "array<int>"}))


def _decode(ranks, column: str, out: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        named = {rank: token for token, rank in ranks.value.items()}
        tokens = pa.array([named.get(k) for k in range(max(named, default=0) + 1)], pa.binary())
        for batch in batches:
            ids = batch.column(column)
            found = tokens.take(ids.flatten())
            if found.null_count:
                raise ValueError("the vocabulary lacks a token id")
            # The tokens lie in a row, so a text is what stands between its first and its last one.
            at = np.append(0, np.cumsum(pc.fill_null(ids.value_lengths(), 0).to_numpy(zero_copy_only=False), dtype=np.int64))
            ends = np.frombuffer(found.buffers()[1], np.int32)[at] if len(found) else at.astype(np.int32)
            texts = pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(ends), found.buffers()[2]])
            yield pa.RecordBatch.from_arrays([*batch.columns, pc.if_else(ids.is_valid(), texts, None)],
                                             [*batch.schema.names, out])
    return run


def decode(encoded: DataFrame, ranks: dict[bytes, int], ids_column: str = "token_ids",
           bytes_column: str = "decoded") -> DataFrame:
    """All rows and columns, with the bytes that the token ids stand for; null for null ids."""
    sent = encoded.sparkSession.sparkContext.broadcast(ranks)
    rest = encoded.drop(bytes_column)
    return rest.mapInArrow(_decode(sent, ids_column, bytes_column),
                           with_fields(rest.schema, **{bytes_column: "binary"}))


def token_digests(documents: DataFrame, rank_file: str) -> DataFrame:
    """Per document the number of tokens and digests of its ids and of the text decoded from them."""
    ranks = read_ranks(rank_file)
    encoded = encode(documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")), ranks).drop("text")
    return decode(encoded, ranks).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("token_ids").cast("array<string>")).cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
