"""BPE encoding and decoding of whole corpora, sharing the work between words with common prefixes.

A byte-pair encoding has two useful properties: every prefix of an encoding is the encoding
of the text it covers, and a sequence is an encoding exactly if each two neighbouring tokens
are one. So the last token of a prefix follows from the last tokens of shorter prefixes. New
distinct words are visited in the order of a depth-first walk through their trie (sorted
order), keeping the last token of every prefix on a stack, so a prefix that many words share
is worked out once.

The normaliser, the splitting into words, the vocabulary and the special tokens come from a
tokenizer file of the ``tokenizers`` library, and the ids equal those of the library.
"""

from __future__ import annotations

import gc
import hashlib
import json
import re
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from martkit.llm.workers import Shared, map_rows

# Words, and pieces of text, whose codes a worker keeps; those that were not met for longest go first.
CACHED_WORDS = 800_000
CACHED_NEIGHBOURS = 500_000
TEXTS_AT_ONCE = 500
# Stands for a text position between two pieces while they are normalised together.
_BREAK = "\x00"


class TrieEncoder:
    """Encodes words (strings of the vocabulary's symbols) of one BPE model.

    ``ids`` maps token to id and ``merges`` lists the token pairs by rank. ``end`` is the
    suffix that marks the last symbol of a word.
    """

    def __init__(self, ids: dict[str, int], merges: list, end: str = ""):
        pairs = (tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in merges)
        self.ranks = {pair: rank for rank, pair in enumerate(pairs)}
        self.ids, self.end = ids, end
        self.inner = {t: len(t) for t in ids if not end or not t.endswith(end)}
        self.final = {t.removesuffix(end): t for t in ids if t.endswith(end)} if end else {t: t for t in ids}
        self.longest = max(map(len, ids), default=1)
        self.neighbours: dict[tuple[str, str], bool] = {}

    def _merge(self, symbols: list[str]) -> list[str]:
        """The encoding by definition: join the pair of lowest rank, leftmost first, until none is left."""
        rank_of, none = self.ranks.get, len(self.ranks)
        ranks = [rank_of(pair, none) for pair in zip(symbols, symbols[1:])]
        while ranks and (rank := min(ranks)) < none:
            at = ranks.index(rank)
            symbols[at : at + 2] = [symbols[at] + symbols[at + 1]]
            del ranks[at]
            if at:
                ranks[at - 1] = rank_of((symbols[at - 1], symbols[at]), none)
            if at < len(ranks):
                ranks[at] = rank_of((symbols[at], symbols[at + 1]), none)
        return symbols

    def _symbols(self, word: str, final: bool) -> list[str]:
        return [*word[:-1], word[-1] + self.end] if final else list(word)

    def _fits(self, left: str, token: str, text: str, final: bool) -> bool:
        """Whether ``left`` and ``token`` (which covers ``text``) are the encoding of what they cover."""
        known = self.neighbours.get((left, token))
        if known is None:
            expected = [left, token] if left else [token]
            known = self._merge(self._symbols(left + text, final)) == expected
            self.neighbours[left, token] = known
        return known

    def _last(self, word: str, size: int, last: list[str], final: bool) -> str | None:
        """The last token of the encoding of ``word[:size]``, given those of all shorter prefixes."""
        tokens = self.final if final else self.inner
        for start in range(max(0, size - self.longest), size):
            text = word[start:size]
            if text in tokens and last[start] is not None:
                token = self.final[text] if final else text
                if self._fits(last[start], token, text, final):
                    return token
        return None

    def encode(self, words: set[str]) -> dict[str, list[str]]:
        """The tokens of each word. Symbols that the vocabulary lacks are left out."""
        if len(self.neighbours) > CACHED_NEIGHBOURS:
            self.neighbours.clear()
        encoded, last, before = {}, [""], ""
        for word in sorted(words):
            shared = 0
            for a, b in zip(before, word):
                if a != b:
                    break
                shared += 1
            del last[shared + 1 :]
            for size in range(len(last), len(word)):
                last.append(self._last(word, size, last, final=False))
            token, at, tokens = self._last(word, len(word), last, final=True), len(word), []
            while token:
                tokens.append(token)
                at -= len(token.removesuffix(self.end) if len(tokens) == 1 and self.end else token)
                token = last[at]
            if token is None:
                tokens = [t for t in self._merge(self._symbols(word, True)) if t in self.ids][::-1]
            encoded[word], before = tokens[::-1], word
        return encoded


class Recent:
    """What is known of the keys met lately: at most ``size`` of them.

    Keys live in two halves. When the newer is full, the older is dropped, but for keys met since, which move up.
    """

    def __init__(self, size: int):
        self.half, self.newer, self.older = size // 2, {}, {}

    def unknown(self, keys: set) -> set:
        """The keys whose value has to be added to ``newer``, where all others are now."""
        if len(self.newer) > self.half:
            self.newer, self.older = {}, self.newer
        absent = keys - self.newer.keys()
        met = absent & self.older.keys()
        self.newer.update([(key, self.older[key]) for key in met])
        return absent - met


class CorpusCodec:
    """Encodes and decodes texts by white-space separated pieces, which recur all over a corpus."""

    def __init__(self, definition: str):
        self.library = Tokenizer.from_str(definition)
        parts = json.loads(definition)
        model = parts["model"]
        self.trie = TrieEncoder(model["vocab"], model["merges"], model.get("end_of_word_suffix") or "")
        self.special = {t["content"]: t["id"] for t in parts["added_tokens"]}
        ids = model["vocab"] | self.special
        self.names = np.full(max(ids.values(), default=0) + 1, "", object)
        self.names[list(ids.values())] = list(ids)
        self.digits = np.array([str(i) for i in range(len(self.names))], object)
        self.specials = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")")
        # Ids as 32-bit numbers in a row.
        self.words, self.pieces = Recent(CACHED_WORDS), Recent(CACHED_WORDS)

    def decode(self, ids: np.ndarray) -> str:
        """The tokens' texts, separated by spaces (the file has no decoder of its own)."""
        return " ".join(self.names[ids].tolist())

    def spelled(self, ids: np.ndarray) -> str:
        """The decimal ids, separated by spaces."""
        return " ".join(self.digits[ids].tolist())

    def _split(self, pieces: list[str]) -> list[list[str]]:
        """The words of each piece, as the library normalises and splits it."""
        text = _BREAK.join(pieces)
        if self.library.normalizer is not None:
            text = self.library.normalizer.normalize_str(text)
        normal = text.split(_BREAK)
        # White space parts words, so all pieces are split at once; a word's place says whose it is.
        ends = np.cumsum([len(piece) + 1 for piece in normal])
        words = self.library.pre_tokenizer.pre_tokenize_str(" ".join(normal))
        split = [[] for _ in pieces]
        for (word, _), piece in zip(words, np.searchsorted(ends, [start for _, (start, _) in words], "right").tolist()):
            split[piece].append(word)
        return split

    def learn(self, pieces: set[bytes]) -> None:
        """Work out the codes of new pieces."""
        texts = [piece.decode() for piece in pieces]
        # What each piece consists of: special tokens and plain parts, most often itself alone.
        parts = [self.specials.split(t) if self.special and self.specials.search(t) else [t] for t in texts]
        plain = list({part for cut in parts for part in cut if part and part not in self.special})
        simple = [part for part in plain if _BREAK not in part]
        split = dict(zip(simple, self._split(simple))) if simple else {}
        split |= {part: self._alone(part) for part in plain if _BREAK in part}
        new = self.words.unknown({word for words in split.values() for word in words})
        for word, tokens in self.trie.encode(new).items():
            self.words.newer[word] = np.array([self.trie.ids[t] for t in tokens], np.int32).tobytes()
        code = self.words.newer
        for piece, cut in zip(pieces, parts):
            self.pieces.newer[piece] = b"".join([
                np.int32(self.special[part]).tobytes() if part in self.special else b"".join([code[w] for w in split[part]])
                for part in cut if part
            ])

    def _alone(self, part: str) -> list[str]:
        """The words of a part that holds the character which otherwise stands between pieces."""
        normal = self.library.normalizer.normalize_str(part) if self.library.normalizer else part
        return [word for word, _ in self.library.pre_tokenizer.pre_tokenize_str(normal)]

    def code(self, texts: list[str | None]) -> Iterator[np.ndarray]:
        """The ids of each text."""
        for at in range(0, len(texts), TEXTS_AT_ONCE):
            pieces = [text.encode().split() if text else [] for text in texts[at : at + TEXTS_AT_ONCE]]
            new = self.pieces.unknown(set().union(*pieces))
            if new:
                gc.disable()  # the caches hold no cycles, and scanning them takes long
                self.learn(new)
                gc.enable()
            ids = self.pieces.newer.__getitem__
            for own in pieces:
                yield np.frombuffer(b"".join(map(ids, own)), np.int32)


def read_definition(path: str) -> str:
    """The text of a tokenizer file on the submitting machine; workers get it with their tasks."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode_texts(spark: SparkSession, documents: DataFrame, tokenizer_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Token ids and decoded text of every whole text.

    Returns ``key``, ``ids`` (array of int) and ``decoded``. Null and empty texts give no ids
    and an empty decoded text. White space is not kept by word tokenizers, so ``decoded`` is
    what the ids spell, not the original text. Every row gives a row, repeated or not.
    """
    codec = Shared(spark, "corpus codec", read_definition(tokenizer_file), CorpusCodec)

    def run(batch) -> dict:
        ids = list(codec.get().code(batch.column(1).to_pylist()))
        return {"key": batch.column(0), "ids": ids, "decoded": [codec.get().decode(i) for i in ids]}

    kind = documents.schema[key].dataType.simpleString()
    return map_rows(documents.select(key, text), run, f"key {kind}, ids array<int>, decoded string").withColumnRenamed("key", key)


def coding_digests(spark: SparkSession, documents: DataFrame, tokenizer_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Token count and SHA-256 digests of ids and decoded text, for comparing two encoders.

    ``ids_sha256`` covers the decimal ids joined by one space. Null texts count as empty.
    """
    codec = Shared(spark, "corpus codec", read_definition(tokenizer_file), CorpusCodec)

    def sha(value: str) -> str:
        return hashlib.sha256(value.encode()).hexdigest()

    def run(batch) -> dict:
        coder = codec.get()
        rows = [(len(ids), sha(coder.spelled(ids)), sha(coder.decode(ids))) for ids in coder.code(batch.column(1).to_pylist())]
        counts, ids_sha, decoded_sha = zip(*rows)
        return {"key": batch.column(0), "n_tokens": counts, "ids_sha256": ids_sha, "decoded_sha256": decoded_sha}

    kind = documents.schema[key].dataType.simpleString()
    schema = f"key {kind}, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    return map_rows(documents.select(key, text), run, schema).withColumnRenamed("key", key)
