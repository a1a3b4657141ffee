"""Byte-pair encoding of texts, and decoding, with a vocabulary that marks the ends of words.

In such an encoding the last token of a piece of text, and the encoding of what stands before
it, settle each other: a token can follow another one if their border outlives all merges. The
distinct words of some texts form a trie. A walk through it, depth first, finds the last token
of every prefix from those of shorter prefixes, so words that begin alike share that work.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from leadfunnel.llm.common import read_documents
from leadfunnel.llm.tokens import SLAB_BYTES, text_bytes

VOCABULARY_FILE = "word_bpe_49k.json"
# How texts are cut into words: the only pattern supported.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
ENDINGS = ("s", "t", "re", "ve", "m", "ll", "d")
# Characters that no text can hold stand for the ends of texts and for special tokens.
END_OF_TEXT, FIRST_SPECIAL = 0xD8FF, 0xD800
UNKNOWN, SPACE, LETTER, NUMBER, OTHER, SPECIAL = range(6)
KNOWN_WORDS = 1 << 18  # encodings kept at hand; beyond it they are worked out anew


def byte_of() -> dict[str, int]:
    """Characters that stand for bytes: visible ones for themselves, the others from U+0100 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = sorted(set(range(256)) - set(visible))
    return {chr(byte): byte for byte in visible} | {chr(256 + i): byte for i, byte in enumerate(hidden)}


def shared_start(a: bytes, b: bytes) -> int:
    """How many bytes two words have in common at the start."""
    for i, (x, y) in enumerate(zip(a, b, strict=False)):
        if x != y:
            return i
    return min(len(a), len(b))


@dataclass
class Vocabulary:
    """Tokens as bytes, and the merges that made them."""

    inner: dict[bytes, int]  # tokens inside a word
    final: dict[bytes, int]  # tokens at the end of a word
    halves: dict[int, tuple[int, int]]  # the two tokens merged into each longer one
    made: dict[int, int]  # when that merge takes place; -1 for single bytes
    merges: dict[tuple[int, int], int]  # the same by the two tokens
    names: list[str]  # how each token is written
    special: list[tuple[str, int]]
    rules: str  # how texts are normalised and cut, as a tokenizer without a vocabulary

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        with open(path, encoding="utf-8") as file:
            data = json.load(file)
        model, end = data["model"], data["model"]["end_of_word_suffix"]
        if data["decoder"] or not end or data["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"] != PATTERN:
            raise ValueError(f"{path} is not a vocabulary of word pieces with marked ends")
        ids, code = model["vocab"], byte_of()
        merges = [tuple(pair.split(" ")) if isinstance(pair, str) else tuple(pair) for pair in model["merges"]]
        names = [""] * (max([*ids.values(), *(token["id"] for token in data["added_tokens"])]) + 1)
        for name, i in [*ids.items(), *((token["content"], token["id"]) for token in data["added_tokens"])]:
            names[i] = name
        halves = {ids[a + b]: (ids[a], ids[b]) for a, b in merges}
        made = {i: -1 for i in ids.values()} | {ids[a + b]: rank for rank, (a, b) in enumerate(merges)}
        out = cls({}, {}, halves, made, {(ids[a], ids[b]): rank for rank, (a, b) in enumerate(merges)}, names, [(token["content"], token["id"]) for token in data["added_tokens"]], "")
        out.rules = json.dumps(data | {"added_tokens": [], "model": {"type": "BPE", "vocab": {}, "merges": []}})
        reached = {i for i in ids.values() if i not in halves}
        for i, (a, b) in halves.items():  # in the order of merges: halves come first
            if a in reached and b in reached and out.lasts(a, b, made[i]):
                reached.add(i)
        for name, i in ids.items():
            if i in reached:
                text, kind = (name[: -len(end)], out.final) if name.endswith(end) and name != end else (name, out.inner)
                kind[bytes(code[char] for char in text)] = i
        return out

    def lasts(self, a: int, b: int, until: float = float("inf")) -> bool:
        """Whether the border between two neighbouring tokens outlives all merges before ``until``.

        The merges of both are undone, last ones first; at each step the two tokens at the
        border must not have been able to merge before the next step joined them to others.
        """
        while True:
            merge = self.merges.get((a, b))
            if merge is not None and merge < until:
                return False
            if self.made[a] < 0 and self.made[b] < 0:
                return True
            # Equal pairs merge from left to right, so of equal tokens the right one is younger.
            if self.made[b] >= self.made[a]:
                until, b = self.made[b] + 1, self.halves[b][0]
            else:
                until, a = self.made[a], self.halves[a][1]


class Trie:
    """Walks through tries of words and remembers what it learnt about tokens on the way."""

    def __init__(self, vocabulary: Vocabulary):
        self.inner, self.final = vocabulary.inner, vocabulary.final
        self.sizes = {i: len(text) for tokens in (self.inner, self.final) for text, i in tokens.items()}
        self.packed = {i: i.to_bytes(4, "little") for i in self.sizes}
        self.starts = {text[:i] for tokens in (self.inner, self.final) for text in tokens for i in range(len(text) + 1)}
        self.lasts, self.step, self.end = cache(vocabulary.lasts), cache(self._step), cache(self._end)

    def _step(self, text: bytes) -> tuple[bytes, list[tuple[int, int]]]:
        """The longest end of a text that starts some token, and all tokens that the text ends with."""
        ends = [text[i:] for i in range(len(text) + 1)]
        return next(end for end in ends if end in self.starts), [(len(end), self.inner[end]) for end in ends if end in self.inner]

    def _end(self, text: bytes) -> list[tuple[int, int]]:
        """The same tokens for a text that ends a word."""
        return [(len(text) - i, self.final[text[i:]]) for i in range(len(text)) if text[i:] in self.final]

    def encode(self, words: Iterable[bytes]) -> dict[bytes, bytes]:
        """Token ids of distinct words, packed as little-endian unsigned 32-bit integers.

        On the way down, each prefix gets its last token: the one that can stand after the last
        token of what remains without it.
        """
        lasts, step, sizes, packed = self.lasts, self.step, self.sizes, self.packed
        out, branch, states, last = {}, b"", [b""], [-1]
        for word in sorted(words):  # in this order a branch is left only once it is done
            depth = shared_start(branch, word[:-1])
            del states[depth + 1 :], last[depth + 1 :]
            state = states[depth]
            for at in range(depth + 1, len(word)):
                state, tokens = step(state + word[at - 1 : at])
                states.append(state)
                last.append(next(token for size, token in tokens if size == at or lasts(last[at - size], token)))
            branch, at = word[:-1], len(word)
            token = next(token for size, token in self.end(state + word[-1:]) if size == at or lasts(last[at - size], token))
            ids = packed[token]
            while at := at - sizes[token]:
                token = last[at]
                ids = packed[token] + ids
            out[word] = ids
        return out


class Words:
    """Cuts texts into words as the vocabulary's rules do.

    Single characters are looked up in tables, which ask those rules once for each character.
    """

    def __init__(self, vocabulary: Vocabulary):
        from tokenizers import Tokenizer

        rules = Tokenizer.from_str(vocabulary.rules)
        self.normalizer, self.cutter = rules.normalizer, rules.pre_tokenizer
        self.special = [(text, chr(FIRST_SPECIAL + i)) for i, (text, _) in enumerate(vocabulary.special)]
        self.kinds = np.zeros(0x110000, np.uint8)
        self.kinds[FIRST_SPECIAL:END_OF_TEXT] = SPECIAL
        self.kinds[END_OF_TEXT] = SPACE
        self.plain = np.zeros(0x110000, np.uint8)  # 1: lower case and composition as Python has them, 2: not
        self.plain[FIRST_SPECIAL : END_OF_TEXT + 1] = 1

    def normalized(self, text: str) -> str:
        points = code_points(text)
        for point in np.unique(points[self.plain[points] == 0]):
            char = chr(point)
            same = self.normalizer.normalize_str(char).strip() == unicodedata.normalize("NFC", char).lower().strip()
            self.plain[point] = 1 if same and unicodedata.category(char) != "Cn" else 2
        if (self.plain[points] == 2).any():
            return re.sub("[^\ud800-\udfff]+", lambda part: self.normalizer.normalize_str(part[0]), text)
        # In Python a sigma at the end of a word has a small letter of its own.
        return unicodedata.normalize("NFC", text).replace("\u03a3", "\u03c3").lower()

    def kind(self, char: str) -> int:
        twice = len(self.cutter.pre_tokenize_str(char * 2))
        if twice != 1:
            return NUMBER if twice else SPACE
        return LETTER if len(self.cutter.pre_tokenize_str("a" + char)) == 1 else OTHER

    def cut(self, texts: list[str]) -> tuple[pa.Array, np.ndarray]:
        """The bytes of all words, and the number of words up to each text."""
        text = "".join(own + chr(END_OF_TEXT) for own in texts)
        for name, mark in self.special:
            text = text.replace(name, mark)
        text = self.normalized(text)
        points = code_points(text)
        for point in np.unique(points[self.kinds[points] == UNKNOWN]):
            self.kinds[point] = self.kind(chr(point))
        kinds = self.kinds[points]
        opens = (kinds == NUMBER) | (kinds == SPECIAL)
        opens[1:] |= kinds[1:] != kinds[:-1]
        opens[:1] = True
        self.join_endings(points, kinds, opens)
        inside = kinds != SPACE
        before = np.append(0, np.cumsum(opens & inside))[np.flatnonzero(points == END_OF_TEXT)]
        data = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
        widths = 1 + (points > 0x7F).astype(np.int32) + (points > 0x7FF) + (points > 0xFFFF)
        ends = np.append(0, np.cumsum(widths[inside]))
        starts = np.flatnonzero(opens[inside])
        data = data[np.repeat(inside, widths)]
        offsets = np.append(ends[starts], len(data)).astype(np.int32)
        return pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data)]), np.append(0, before)

    def join_endings(self, points: np.ndarray, kinds: np.ndarray, opens: np.ndarray) -> None:
        """Let a lone apostrophe and an ending after it, as in "it's", be one word."""
        marks = np.flatnonzero((points[:-1] == ord("'")) & opens[:-1] & (kinds[1:] == LETTER))
        for ending in ENDINGS:  # none is the start of another one
            fits = marks[marks + len(ending) < len(points)]
            for i, char in enumerate(ending, 1):
                fits = fits[points[fits + i] == ord(char)]
            opens[fits + 1] = False
            after = fits + 1 + len(ending)
            opens[after[kinds[after] == LETTER]] = True


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def slices(texts: pa.Array) -> Iterator[pa.Array]:
    """Parts of a text column with a few megabytes, or one text, each."""
    _, offsets = text_bytes(texts)
    low = 0
    while low < len(texts):
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + SLAB_BYTES, side="right")) - 1)
        yield texts.slice(low, high - low)
        low = high


def joined(parts: pa.Array, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of consecutive parts, and where those from each bound to the next one lie."""
    data, offsets = text_bytes(parts)
    return data, offsets[bounds]


def binary(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)])


class Encoder:
    """Encodes texts slice by slice and keeps the encodings of words that it has met."""

    def __init__(self, vocabulary: Vocabulary):
        self.trie, self.words = Trie(vocabulary), Words(vocabulary)
        self.special = {mark.encode("utf-8", "surrogatepass"): np.uint32(i).tobytes() for (_, mark), (_, i) in zip(self.words.special, vocabulary.special, strict=True)}
        self.known: dict[bytes, bytes] = dict(self.special)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        words, bounds = self.words.cut(texts.fill_null("").to_pylist())
        words = words.dictionary_encode()
        distinct = words.dictionary.to_pylist()
        if len(self.known) > KNOWN_WORDS:
            self.known = dict(self.special)
        self.known.update(self.trie.encode(word for word in distinct if word not in self.known))
        ids = pa.array([self.known[word] for word in distinct], pa.large_binary())
        return binary(*joined(ids.take(words.indices), bounds))


def decoder(names: list[str]) -> pa.Array:
    """What each id adds to a text: a space and the token as it is written."""
    return pa.array([" " + name for name in names], pa.large_string()).cast(pa.large_binary())


def decode(ids: pa.Array, table: pa.Array) -> pa.Array:
    """Texts of packed ids: the tokens as written, parted by spaces."""
    data, offsets = text_bytes(ids)
    data, offsets = joined(table.take(pa.array(data.view("<u4"))), offsets // 4)
    some = np.diff(offsets) > 0
    data = np.delete(data, offsets[:-1][some])
    return binary(data, offsets - np.append(0, np.cumsum(some))).cast(pa.large_string()).cast(pa.string())


def encode_texts(docs: DataFrame, vocabulary_path: str, decoded: bool = False) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_tokens and ``ids``, packed as little-endian unsigned 32-bit integers.

    With ``decoded``, a column of that name holds the text that the ids stand for: lower-case
    word pieces with their end marks, parted by spaces. The names of special tokens inside a
    text become those tokens. A null or empty text, or one of white space only, has no tokens.
    Repeated rows are encoded alike; other columns are ignored; an empty table gives an empty
    result.
    """
    vocabulary = Vocabulary.load(vocabulary_path)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, table = Encoder(vocabulary), decoder(vocabulary.names)
        for batch in batches:
            low = 0
            for texts in slices(batch.column("text")):
                ids = encoder.encode(texts)
                own = [batch.column("doc_id").slice(low, len(texts)), pa.array(np.diff(text_bytes(ids)[1]) // 4), ids.cast(pa.binary())]
                yield pa.RecordBatch.from_arrays([*own, *([decode(ids, table)] if decoded else [])], names)
                low += len(texts)

    names = ["doc_id", "n_tokens", "ids", *(["decoded"] if decoded else [])]
    schema = StructType([docs.schema["doc_id"]]).add("n_tokens", "long").add("ids", "binary")
    return docs.select("doc_id", "text").mapInArrow(encode, schema.add("decoded", "string") if decoded else schema)


def decode_ids(encoded: DataFrame, vocabulary_path: str) -> DataFrame:
    """``encoded`` with ``decoded``, the text of its column ``ids``, in place of any such column; null ids count as none."""
    names = Vocabulary.load(vocabulary_path).names
    encoded = encoded.drop("decoded")

    def turn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = decoder(names)
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, decode(batch.column("ids"), table)], [*batch.schema.names, "decoded"])

    return encoded.mapInArrow(turn, StructType([*encoded.schema.fields]).add("decoded", "string"))


def document_tokens(spark: SparkSession, tables_dir: str, vocabulary_path: str | None = None) -> DataFrame:
    """Number of tokens of every document, with digests of its ids and of the text they decode to.

    The vocabulary defaults to the one in TOKENIZER_DIR.
    """
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    rows = encode_texts(read_documents(spark, tables_dir), path, decoded=True)
    return rows.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
