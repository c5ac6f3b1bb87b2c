"""Byte-pair encoding of words, with those of the vocabulary looked up in a minimal automaton.

For tokenizers that split texts into words and merge within each.  The ids of
the vocabulary's whole words are compiled in advance into a lexicon: the
smallest acyclic automaton that accepts these words, in which words with equal
ends share states.  Each transition has a number, and the sum along a word's
path is the word's place in a table of ids.  The lexicon is one file that
every task maps into memory, so the tasks of a machine share one copy.

All words of a batch walk through the automaton together, one byte a step.
Words that it doesn't accept are merged by rank when an encoder first meets
them, and remembered.  Neither changes a result.
"""

from __future__ import annotations

import heapq
import json
import re
import tempfile
import unicodedata
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import count, islice

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from paddock.llm.texts import lists, sliced, with_fields

# Bytes of text handled at once, and the longest word (in bytes) that is merged together with others.
TOGETHER, SHORT = 1 << 21, 24

# Bytes of merged words that an encoder remembers before it starts anew.
REMEMBERED = 1 << 22

SPACE, LETTER, NUMBER, OTHER, NEWER = range(5)
NONE = np.int32(1 << 30)

# Characters with the property White_Space.
WHITE = [*range(9, 14), 32, 133, 160, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]

# Endings that are words of their own after a lone apostrophe.
ENDINGS = ("s", "t", "re", "ve", "m", "ll", "d")


def _byte_characters() -> list[str]:
    """The character that stands for each byte in vocabularies of bytes: itself if it can be printed, else one from 256 on."""
    printed = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in printed else next(others)) for b in range(256)]


class Words:
    """Splits texts into words: runs of letters, single digits, and runs of other characters but white space.

    Texts are composed (NFC) and put in lower case first.  Characters that
    Python's tables don't know yet are judged by the tokenizer.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        self.tokenizer = tokenizer
        first = [unicodedata.category(chr(c)) for c in range(0x110000)]
        kind = {"L": LETTER, "N": NUMBER}
        self.kinds = np.array([NEWER if c == "Cn" else kind.get(c[0], OTHER) for c in first], np.uint8)
        self.newer = self.kinds == NEWER
        self.kinds[WHITE] = SPACE

    def _plain(self, texts: list[str]) -> list[str]:
        if all(map(str.isascii, texts)):
            return [t.lower() for t in texts]
        if self.newer[np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)].any():
            return [*map(self.tokenizer.normalizer.normalize_str, texts)]
        # A sigma at a word's end has a lower case of its own, which the tokenizer doesn't use.
        return [unicodedata.normalize("NFC", t).replace("Σ", "σ").lower() for t in texts]

    def _kind(self, code: int) -> int:
        parts = [b - a for _, (a, b) in self.tokenizer.pre_tokenizer.pre_tokenize_str(f"a{chr(code)}{chr(code)}-")]
        return {(3, 1): LETTER, (1, 1, 1, 1): NUMBER, (1, 3): OTHER}.get(tuple(parts), SPACE)

    def split(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The texts' bytes in a row, where each word starts and ends there, and the n+1 word offsets of the texts."""
        plain = self._plain(texts)
        joined = "\n".join([*plain, "\n"])
        codes = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        kinds = self.kinds[codes]
        if (kinds == NEWER).any():
            for code in np.unique(codes[kinds == NEWER]).tolist():
                self.kinds[code] = self._kind(code)
            kinds = self.kinds[codes]
        starts = np.ones(len(codes), bool)
        starts[1:] = (kinds[1:] != kinds[:-1]) | (kinds[1:] == NUMBER)
        marks = np.flatnonzero((codes[:-1] == ord("'")) & starts[:-1] & (kinds[1:] == LETTER))
        following = np.append(codes, [0, 0]) if len(marks) else codes
        for ending in ENDINGS:
            here = marks
            for k, letter in enumerate(ending, 1):
                here = here[following[here + k] == ord(letter)]
            starts[here + 1] = False
            starts[here + len(ending) + 1] = True
        edges = np.flatnonzero(starts)
        word = np.flatnonzero(kinds[edges] != SPACE)
        owners = np.searchsorted(edges[word], np.cumsum([0, *(len(p) + 1 for p in plain)]))
        data = np.frombuffer(joined.encode(), np.uint8)
        if len(data) != len(codes):
            edges = np.flatnonzero((data & 0xC0) != 0x80)[edges]
        return data, edges[word], edges[word + 1] if len(word) else word, owners


class Merges:
    """The merges of a vocabulary, applied to many words at once."""

    def __init__(self, description: dict) -> None:
        model = description["model"]
        ids, end = model["vocab"], model["end_of_word_suffix"]
        self.inner = np.array([ids[c] for c in _byte_characters()], np.int32)
        self.last = np.array([ids[c + end] for c in _byte_characters()], np.int32)
        pairs = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        keys = np.array([ids[a] << 32 | ids[b] for a, b in pairs], np.int64)
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], order.astype(np.int32)
        self.made = np.array([ids[a + b] for a, b in pairs], np.int32)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair's merge; NONE where there is none."""
        pairs = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.keys, pairs), len(self.keys) - 1)
        return np.where(self.keys[at] == pairs, self.ranks[at], NONE)

    def _merge_short(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of words given as rows, padded with -1, and how many each has."""
        rows, (n, width) = np.arange(len(tokens)), tokens.shape
        out = np.full((n, width), -1, np.int32)
        ranks = self.rank(tokens[:, :-1], tokens[:, 1:])
        while len(rows):
            at = ranks.argmin(1) if ranks.shape[1] else np.zeros(len(rows), np.int64)
            every = np.arange(len(rows))
            best = ranks[every, at] if ranks.shape[1] else np.full(len(rows), NONE)
            more = best < NONE
            out[rows[~more], :tokens.shape[1]] = tokens[~more]
            rows, tokens, ranks, at, best = rows[more], tokens[more], ranks[more], at[more], best[more]
            if not len(rows):
                break
            every = np.arange(len(rows))
            tokens[every, at] = self.made[best]
            stay = np.ones(tokens.shape, bool)
            stay[every, at + 1] = False
            tokens = tokens[stay].reshape(len(rows), -1)
            stay = np.ones(ranks.shape, bool)
            stay[every, at] = False
            ranks = ranks[stay].reshape(len(rows), -1)
            for side in (at - 1, at):
                near = np.flatnonzero((side >= 0) & (side < ranks.shape[1]))
                ranks[near, side[near]] = self.rank(tokens[near, side[near]], tokens[near, side[near] + 1])
        found = out >= 0
        return out[found], found.sum(1)

    def _merge_long(self, tokens: list[int]) -> list[int]:
        """Tokens of one word, in time that hardly grows faster than its length."""
        after, before = [*range(1, len(tokens) + 1)], [*range(-1, len(tokens) - 1)]
        first = self.rank(np.array(tokens[:-1]), np.array(tokens[1:])).tolist()
        queue = [(r, k, tokens[k], tokens[k + 1]) for k, r in enumerate(first) if r < NONE]
        heapq.heapify(queue)
        known: dict[tuple[int, int], int] = {}
        while queue:
            rank, k, left, right = heapq.heappop(queue)
            other = after[k]
            if tokens[k] != left or other == len(tokens) or tokens[other] != right:
                continue  # one of the two was merged meanwhile
            tokens[k], tokens[other] = int(self.made[rank]), -1
            after[k] = after[other]
            if after[k] < len(tokens):
                before[after[k]] = k
            for a, b in ((before[k], k), (k, after[k])):
                if a >= 0 and b < len(tokens):
                    pair = tokens[a], tokens[b]
                    if pair not in known:
                        known[pair] = int(self.rank(np.array(pair[:1]), np.array(pair[1:]))[0])
                    if known[pair] < NONE:
                        heapq.heappush(queue, (known[pair], a, *pair))
        return [t for t in tokens if t >= 0]

    def merge(self, data: np.ndarray, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of the words that lie at some ranges of ``data``, in a row, and how many each has."""
        sizes = last - first
        counts, found, order = np.zeros(len(first), np.int64), [], []
        for low in range(0, SHORT, 4):
            some = np.flatnonzero((sizes > low) & (sizes <= low + 4))
            for part in np.array_split(some, len(some) // 50_000 + 1):
                at = np.arange(low + 4)
                text = data[np.minimum(first[part, None] + at, len(data) - 1)]
                tokens = np.where(at < sizes[part, None] - 1, self.inner[text], self.last[text])
                tokens[at >= sizes[part, None]] = -1
                ids, counts[part] = self._merge_short(tokens)
                found.append(ids)
                order.append(part)
        for k in np.flatnonzero(sizes > SHORT).tolist():
            text = data[first[k]:last[k]]
            ids = self._merge_long([*self.inner[text[:-1]].tolist(), int(self.last[text[-1]])])
            counts[k] = len(ids)
            found.append(np.array(ids, np.int32))
            order.append(np.array([k]))
        if not found:
            return np.zeros(0, np.int32), counts
        order = np.concatenate(order)
        starts = np.empty(len(first), np.int64)
        starts[order] = np.cumsum(counts[order]) - counts[order]
        return gathered(np.concatenate(found), starts, counts), counts


def gathered(pool: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Ranges of a pool in a row."""
    shift = np.repeat(starts - (np.cumsum(counts) - counts), counts)
    return pool[shift + np.arange(len(shift))]


def _smallest_automaton(words: list[bytes]) -> list[tuple[bool, tuple[tuple[int, int], ...]]]:
    """States (whether a word ends there, and transitions (byte, state)) of sorted words; the last one is the start.

    States are made from the ends of words backwards, and equal ones are one.
    """
    states: dict[tuple[bool, tuple], int] = {}
    path: list[tuple[list[bool], list]] = [([False], [])]
    previous = b""

    def close(depth: int) -> None:
        while len(path) > depth:
            (ends,), edges = path.pop()
            state = states.setdefault((ends, tuple(edges)), len(states))
            path[-1][1].append((previous[len(path) - 1], state))

    for word in words:
        same = next((k for k, (a, b) in enumerate(zip(previous, word, strict=False)) if a != b), min(len(previous), len(word)))
        close(same + 1)
        path.extend(([False], []) for _ in word[same:])
        path[-1][0][0] = True
        previous = word
    close(1)
    (ends,), edges = path[0]
    return [*states, (ends, tuple(edges))]


def compile_lexicon(words: list[bytes], merges: Merges) -> np.ndarray:
    """The automaton of some words with their ids, as one row of integers.

    A state is a place in a row of slots, and its transition by a byte lies
    that many slots further.  States overlap where their transitions leave
    room; the byte kept in a slot tells whether a transition is the state's
    own, as no two states have the same place.
    """
    words = sorted(set(words) - {b""})
    states = _smallest_automaton(words)
    used, taken, low, size = bytearray(256 * (len(states) + 2)), set(), 0, 0
    places = np.zeros(len(states), np.int64)
    for state in sorted(range(len(states)), key=lambda s: -len(states[s][1])):
        letters = [b for b, _ in states[state][1]]
        if not letters:
            break
        if len(letters) == 1 < size:
            low = 0  # fills the gaps that larger states left
        size, free, tries = len(letters), used.find(0, low), 0
        while (place := free - letters[0]) < 0 or place in taken or any(used[place + b] for b in letters):
            free, tries = used.find(0, free + 1), tries + 1
        if tries > 8:
            low += (free - low) // 4 + 1  # slots up to here are nearly full
        taken.add(place)
        places[state] = place
        for b in letters:
            used[place + b] = 1
    slots = max(taken, default=0) + 512
    byte, target, step, ends = np.full(slots, -1), np.full(slots, slots - 256), np.zeros(slots, int), np.zeros(slots, int)
    below = [0] * len(states)
    for state, (accepts, edges) in enumerate(states):
        number = int(accepts)
        for b, other in edges:
            at = places[state] + b
            byte[at], step[at], ends[at] = b, number, states[other][0]
            target[at] = places[other] if states[other][1] else slots - 256
            number += below[other]
        below[state] = number
    data = np.frombuffer(b"".join(words), np.uint8)
    last = np.cumsum([len(w) for w in words], dtype=np.int64)
    ids, counts = merges.merge(data, np.append(0, last[:-1])[:len(last)], last)
    head = [slots, len(words), places[-1]]
    return np.concatenate([head, byte, target, step, ends, np.append(0, np.cumsum(counts)), ids]).astype(np.int32)


class Lexicon:
    """A compiled lexicon, which may lie in a mapped file."""

    def __init__(self, data: np.ndarray) -> None:
        slots, words, self.start = data[:3].tolist()
        self.byte, self.target, self.step, self.ends = data[3:3 + 4 * slots].reshape(4, slots)
        self.offsets = data[3 + 4 * slots:][:words + 1]
        self.ids = data[4 + 4 * slots + words:]

    def numbers(self, data: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """The number of each word at some ranges of ``data``; -1 for words that the lexicon lacks."""
        out = np.full(len(first), -1, np.int64)
        rows, at, last = np.arange(len(first)), first, last
        state, number = np.full(len(first), self.start, np.int32), np.zeros(len(first), np.int32)
        while len(rows):
            letter = data[at]
            slot = state + letter
            on = np.flatnonzero(self.byte[slot] == letter)
            rows, at, last, slot = rows[on], at[on] + 1, last[on], slot[on]
            number = number[on] + self.step[slot]
            over = at == last
            done = over & (self.ends[slot] == 1)
            out[rows[done]] = number[done]
            on = np.flatnonzero(~over)
            rows, at, last, number, state = rows[on], at[on], last[on], number[on], self.target[slot[on]]
        return out


class Remembered:
    """Merges words, each only once as long as it is remembered."""

    def __init__(self, merges: Merges, most: int = REMEMBERED) -> None:
        self.merges, self.most = merges, most
        self._forget()

    def _forget(self) -> None:
        self.numbers: defaultdict[bytes, int] = defaultdict(count().__next__)
        self.size, self.ids, self.offsets = 0, np.zeros(0, np.int32), np.zeros(1, np.int64)

    def merge(self, data: np.ndarray, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For the words at some ranges of ``data``: a pool of tokens, where each word's start there, and how many it has."""
        if self.size > self.most:
            self._forget()
        known, ranges = len(self.numbers), map(slice, first.tolist(), last.tolist())
        number = np.fromiter(map(self.numbers.__getitem__, map(data.tobytes().__getitem__, ranges)), np.int64, len(first))
        if new := [*islice(self.numbers, known, None)]:
            ends = np.cumsum([*map(len, new)], dtype=np.int64)
            ids, counts = self.merges.merge(np.frombuffer(b"".join(new), np.uint8), np.append(0, ends[:-1]), ends)
            self.offsets = np.append(self.offsets, len(self.ids) + np.cumsum(counts))
            self.ids = np.append(self.ids, ids)
            self.size += int(ends[-1])
        return self.ids, self.offsets[number], self.offsets[number + 1] - self.offsets[number]


class WordEncoder:
    """Encodes texts with a tokenizer's description and a lexicon of some words.

    Without ``special``, names of special tokens are ordinary text.
    """

    def __init__(self, tokenizer_json: str, lexicon: np.ndarray | None = None, special: bool = True) -> None:
        description = json.loads(tokenizer_json)
        self.words, self.merges = Words(Tokenizer.from_str(tokenizer_json)), Merges(description)
        self.lexicon = Lexicon(compile_lexicon([], self.merges) if lexicon is None else lexicon)
        self.others = Remembered(self.merges)
        self.special = {t["content"]: t["id"] for t in description["added_tokens"] if special}
        self.parted = re.compile("(" + "|".join(map(re.escape, self.special)) + ")").split if self.special else None

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and the n+1 offsets of the texts."""
        parts, owners, marks = texts, None, []
        if self.parted and any(s in t for s in self.special for t in texts):
            parts, owners = [], [0]
            for text in texts:
                for k, part in enumerate(self.parted(text)):
                    if k % 2:
                        marks.append((len(parts), self.special[part]))
                    else:
                        parts.append(part)
                owners.append(len(parts))
        data, first, last, offsets = self.words.split(parts)
        number = self.lexicon.numbers(data, first, last)
        other = np.flatnonzero(number < 0)
        ids, starts_other, counts_other = self.others.merge(data, first[other], last[other])
        starts, counts = self.lexicon.offsets[number].astype(np.int64), np.zeros(len(number), np.int64)
        known = np.flatnonzero(number >= 0)
        counts[known] = self.lexicon.offsets[number[known] + 1] - starts[known]
        counts[other] = counts_other
        starts[other] = len(self.lexicon.ids) + starts_other
        pool = np.concatenate([self.lexicon.ids, ids, np.array([i for _, i in marks], np.int32)])
        if owners:
            before = np.array([part for part, _ in marks])
            places = offsets[before]
            starts = np.insert(starts, places, len(pool) - len(marks) + np.arange(len(marks)))
            counts = np.insert(counts, places, 1)
            offsets = (offsets + np.searchsorted(before, np.arange(len(offsets)), "right"))[owners]
        return gathered(pool, starts, counts), np.append(0, np.cumsum(counts))[offsets]


_loaded: dict[str, object] = {}


def _once(key: str, make: Callable[[], object]):
    """What ``make`` gives, kept by this worker process until another key comes."""
    if key not in _loaded:
        _loaded.clear()
        _loaded[key] = make()
    return _loaded[key]


def vocabulary_words(tokenizer_json: str, most: int | None = None) -> list[bytes]:
    """The whole words of a vocabulary (the ``most`` first of them), which are the frequent ones of the texts it was made from."""
    model = json.loads(tokenizer_json)["model"]
    end, byte = model["end_of_word_suffix"], {c: b for b, c in enumerate(_byte_characters())}
    names = (name.removesuffix(end) for name in sorted(model["vocab"], key=model["vocab"].get) if name.endswith(end))
    words = [bytes(map(byte.get, name)) for name in names if all(c in byte for c in name)]
    return words[:most]


def share_lexicon(spark: SparkSession, tokenizer_json: str, most: int | None = None) -> str:
    """Compile a vocabulary's words to a lexicon and send it to all machines as a file; returns its name."""
    file = f"{tempfile.mkdtemp(prefix='lexicon-')}/{uuid.uuid4().hex}.npy"
    np.save(file, compile_lexicon(vocabulary_words(tokenizer_json, most), Merges(json.loads(tokenizer_json))))
    spark.sparkContext.addFile(file)
    return file.rsplit("/", 1)[1]


def shared_encoder(tokenizer_json: str, lexicon: str, special: bool = True) -> WordEncoder:
    """In a task: the encoder that uses a file of :func:`share_lexicon`."""
    return _once(f"{lexicon} {special}", lambda: WordEncoder(
        tokenizer_json, np.load(SparkFiles.get(lexicon), mmap_mode="r"), special))


def encode(documents: DataFrame, tokenizer_json: str, text_column: str = "text", words: int | None = None) -> DataFrame:
    """All rows and columns, and ``token_ids``: what the tokenizer gives for each whole text.

    ``tokenizer_json`` describes a byte-level tokenizer that merges pairs
    within lower-case words.  Names of its special tokens in a text become
    these tokens.  Null and empty texts have no ids; a column already named
    ``token_ids`` is replaced.  All whole words of the vocabulary go into the
    lexicon, or its ``words`` first ones, which affects speed alone.
    """
    tokenizer = documents.sparkSession.sparkContext.broadcast(tokenizer_json)
    lexicon = share_lexicon(documents.sparkSession, tokenizer_json, words)
    rest = documents.drop("token_ids")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(tokenizer.value, lexicon)
        for batch in sliced(batches, text_column, TOGETHER):
            ids, offsets = encoder.encode([t or "" for t in batch.column(text_column).to_pylist()])
            yield pa.RecordBatch.from_arrays([*batch.columns, lists(ids, offsets)], [*batch.schema.names, "token_ids"])

    return rest.mapInArrow(run, with_fields(rest.schema, token_ids="array<int>"))


def decode(encoded: DataFrame, tokenizer_json: str) -> DataFrame:
    """All rows and columns but ``token_ids``, and ``decoded``: the tokens' names, parted by spaces.

    That is how such tokenizers decode, as they keep no white space.
    """
    tokenizer = encoded.sparkSession.sparkContext.broadcast(tokenizer_json)
    rest = encoded.drop("decoded", "token_ids")
    keep = rest.columns

    def names() -> list[str]:
        description = json.loads(tokenizer.value)
        ids = description["model"]["vocab"] | {t["content"]: t["id"] for t in description["added_tokens"]}
        out = [""] * (max(ids.values()) + 1)
        for name, k in ids.items():
            out[k] = name
        return out

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = _once(f"names {tokenizer.value}", names).__getitem__
        for batch in batches:
            for part in range(0, len(batch), 256):
                rows = batch.slice(part, 256)
                ids = rows.column("token_ids")
                flat, ends = ids.flatten().to_numpy(), np.cumsum(ids.value_lengths().fill_null(0).to_numpy()).tolist()
                texts = [" ".join(map(name, flat[a:b].tolist())) for a, b in zip([0, *ends], ends, strict=False)]
                yield pa.RecordBatch.from_arrays([*(rows.column(c) for c in keep), pa.array(texts, pa.string())],
                                                 [*keep, "decoded"])

    return encoded.mapInArrow(run, with_fields(rest.schema, decoded="string"))
