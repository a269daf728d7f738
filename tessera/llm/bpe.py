"""Byte-pair encoding and decoding of whole texts."""

from __future__ import annotations

import hashlib
import json
import os
import unicodedata
from functools import lru_cache
from heapq import heapify, heappop, heappush

import regex
from pyspark.sql import DataFrame, SparkSession

from tessera.llm.rows import per_text
from tessera.llm.words import Memo, find_words

_NEVER = 1 << 30
#: Words of more parts than this find their next merge in a heap, not by a scan.
SHORT = 200


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in byte-level vocabularies: Latin-1's
    visible characters stand for themselves, the other bytes for letters from 256 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(256, 512))
    return [chr(byte if byte in visible else next(spare)) for byte in range(256)]


class WordBpe:
    """Encodes words with a tokenizer file that lower-cases, drops white space and marks word ends.

    White space never takes part in a merge, so texts are encoded word by word. Most new words
    are known ones with other case or punctuation, so what is remembered are their parts."""

    def __init__(self, definition: str):
        parsed = json.loads(definition)
        model = parsed["model"]
        vocabulary: dict[str, int] = model["vocab"]
        end = model["end_of_word_suffix"] or ""
        pairs = [tuple(pair.split(" ") if isinstance(pair, str) else pair) for pair in model["merges"]]
        self.ranks = {(vocabulary[left], vocabulary[right]): rank for rank, (left, right) in enumerate(pairs)}
        self.merged = [vocabulary[left + right] for left, right in pairs]
        self.letters = [vocabulary[letter] for letter in byte_letters()]
        self.last_letters = [vocabulary[letter + end] for letter in byte_letters()]
        self.special = {token["content"]: token["id"] for token in parsed["added_tokens"]}
        self.tokens = {number: token for token, number in (vocabulary | self.special).items()}
        self.split_special = regex.compile(f"({'|'.join(map(regex.escape, self.special)) or '(?!)'})").split
        steps = parsed["pre_tokenizer"]["pretokenizers"]
        self.find_parts = regex.compile(next(x["pattern"]["Regex"] for x in steps if x["type"] == "Split")).findall
        self.encoded = Memo(self._encode_part)

    def encode(self, text: str) -> list[int]:
        return [number for word in find_words(text) for number in self.encode_word(word)]

    def decode(self, ids: list[int]) -> str:
        """The tokens' own strings, a space between them, as the file names no decoder."""
        return " ".join([self.tokens[number] for number in ids])

    def encode_word(self, word: str) -> list[int]:
        found: list[int] = []
        for piece in self.split_special(word):
            if piece in self.special:
                found.append(self.special[piece])
            else:
                # letter by letter, a capital sigma has only one small form, also at a word's end
                plain = unicodedata.normalize("NFC", piece).replace("Σ", "σ").lower()
                for part in self.find_parts(plain):
                    found += self.encoded[part]
        return found

    def _encode_part(self, part: str) -> tuple[int, ...]:
        *letters, last = part.encode()
        return tuple(self.merge([*map(self.letters.__getitem__, letters), self.last_letters[last]]))

    def merge(self, parts: list[int]) -> list[int]:
        """Merges neighbouring parts, always the leftmost pair of the lowest rank."""
        if len(parts) > SHORT:
            return self._merge_long(parts)
        rank = self.ranks.get
        ranks = [rank(pair, _NEVER) for pair in zip(parts, parts[1:])]
        while ranks and (least := min(ranks)) < _NEVER:
            at = ranks.index(least)
            parts[at] = whole = self.merged[least]
            del parts[at + 1], ranks[at]
            if at < len(ranks):
                ranks[at] = rank((whole, parts[at + 1]), _NEVER)
            if at:
                ranks[at - 1] = rank((parts[at - 1], whole), _NEVER)
        return parts

    def _merge_long(self, parts: list[int]) -> list[int]:
        """The same for long words: deleted boundaries stay in place as links, so that a
        merge moves nothing, and a heap gives the minimum. Entries whose rank has changed
        since are skipped."""
        count, rank = len(parts), self.ranks.get
        after, before = list(range(1, count + 1)), list(range(-1, count - 1))
        ranks = [rank(pair, _NEVER) for pair in zip(parts, parts[1:])] + [_NEVER]
        waiting = [(least, at) for at, least in enumerate(ranks) if least < _NEVER]
        heapify(waiting)

        def refresh(at: int) -> None:
            right = after[at]
            ranks[at] = rank((parts[at], parts[right]), _NEVER) if right < count else _NEVER
            if ranks[at] < _NEVER:
                heappush(waiting, (ranks[at], at))

        while waiting:
            least, at = heappop(waiting)
            if ranks[at] != least:
                continue
            gone = after[at]
            parts[at] = self.merged[least]
            parts[gone], ranks[gone] = -1, _NEVER
            after[at] = after[gone]
            if after[at] < count:
                before[after[at]] = at
            refresh(at)
            if at:
                refresh(before[at])
        return [part for part in parts if part >= 0]


def encode(documents: DataFrame, tokenizer: str) -> DataFrame:
    """``documents`` with ``ids``, the tokens of each whole text, in place of ``text``.

    ``tokenizer`` is the file's path. A null or empty text has no tokens. Repeated rows
    stay; an empty table gives an empty table; a column ``ids`` is replaced."""
    shared = _shared(documents, tokenizer)

    def make():
        bpe = WordBpe(shared.value)
        return lambda text: (bpe.encode(text),)

    return per_text(documents, "ids array<int>", make)


def digests(documents: DataFrame, tokenizer: str) -> DataFrame:
    """``documents`` with digests of the encoding of each whole text, in place of ``text``:
    ``n_tokens``, ``ids_sha256`` of the decimal ids joined by spaces, and ``decoded_sha256``
    of the text decoded from those ids. Odd rows are treated as in :func:`encode`."""
    shared = _shared(documents, tokenizer)

    def make():
        known = _word_digests(shared.value)

        def digest(text: str) -> tuple[int, str, str]:
            words = [found for found in map(known.__getitem__, find_words(text)) if found]
            counts, ids, decoded = zip(*words, strict=True) if words else ((), (), ())
            return sum(counts), _sha256(" ".join(ids)), _sha256(" ".join(decoded))

        return digest

    return per_text(documents, "n_tokens long, ids_sha256 string, decoded_sha256 string", make)


@lru_cache(maxsize=1)
def _word_digests(definition: str) -> Memo:
    """A word's token count, ids and decoded tokens. They outlive a task, as Spark gives a
    Python process one task after another."""
    bpe = WordBpe(definition)

    def both(word: str) -> tuple[int, str, str] | None:
        ids = bpe.encode_word(word)
        return (len(ids), " ".join(map(str, ids)), bpe.decode(ids)) if ids else None

    return Memo(both)


def _shared(documents: DataFrame, tokenizer: str):
    with open(tokenizer, encoding="utf-8") as file:
        return documents.sparkSession.sparkContext.broadcast(file.read())


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def encoding_digests(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's token count, and digests of its ids and of their decoding."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return digests(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text"), path)
