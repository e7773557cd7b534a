"""Byte-pair encoding and decoding of whole texts with a stored word-level vocabulary.

A text is normalised and split into words; each distinct word is encoded once.
Distinct words are inserted into a trie. Walking it depth first, every node
gets the last token of its prefix's encoding: the one vocabulary entry ending
there that may follow the last token of the shorter prefix it starts from. A
prefix shared by many words is thus encoded once, and a word's encoding is read
off by stepping back from its end, last token by last token.

Texts never leave their task, so encoding needs no shuffle.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reviewscope.llm.arrays import slices

WORD_END = "</w>"
TOKENIZER_NAME = "word_bpe_49k.json"

# Characters whose classes and lower case are the same in every Unicode version in use, without the control
# characters that only some libraries count as white space. Texts with others are normalised and split by the
# tokenizer's own tables.
_SETTLED = regex.compile(r"[\u0000-\u001B\u0020-\u0557\u2000-\u206F]*")
_CHUNK = regex.compile(r"[^ \t\r\n]+")  # splits at white space that is such by any table

_TRIE_WORDS = 20_000  # words per trie; bounds its memory
_TRIE_LETTERS = 200  # a longer word shares no useful prefix and is walked alone
_CACHED = 250_000  # encodings kept of words and of chunks, each; when full, only those in use stay
_CACHED_PAIRS = 500_000


def _byte_letters() -> list[str]:
    """The printable character that stands for each byte in the vocabulary.

    Bytes that print stand for themselves, the others for the characters from U+0100 on, in order.
    """
    printing = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [b for b in range(256) if b not in printing]
    return [chr(b) if b in printing else chr(256 + others.index(b)) for b in range(256)]


class WordEncoder:
    """Encodes texts to token ids and decodes ids to text, equal to the vocabulary's own tokenizer."""

    def __init__(self, tokenizer_file: str):
        with open(tokenizer_file, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        vocab: dict[str, int] = model["vocab"]
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.strings = {i: s for s, i in (vocab | special).items()}
        ends = model["end_of_word_suffix"]
        self._inner = {s: i for s, i in vocab.items() if not s.endswith(ends) and s not in special}
        self._final = {s.removesuffix(ends): i for s, i in vocab.items() if s.endswith(ends)}
        self._longest = max(map(len, [*self._inner, *self._final]))
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self._ranks = {(vocab[a], vocab[b]): (rank, vocab[a + b]) for rank, (a, b) in enumerate(pairs)}
        self._fits: dict[tuple[int, int], bool] = {}
        self._words: dict[str, bytes] = {}
        self._chunks: dict[str, bytes] = {}  # of text between white space, as written
        self._special = {s: np.uint32(i).tobytes() for s, i in special.items()}
        self._special_at = regex.compile("(" + "|".join(map(regex.escape, special)) + ")") if special else None
        self._letters = dict(enumerate(_byte_letters()))
        split = next(p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self._split = regex.compile(split)
        own = Tokenizer.from_file(tokenizer_file)
        self._own_normalizer, self._own_splitter = own.normalizer, own.pre_tokenizer

    def _symbols(self, token: int) -> list[int]:
        """The token's letters, as tokens of their own."""
        text = self.strings[token]
        if text.endswith(WORD_END) and text != WORD_END:
            body = text.removesuffix(WORD_END)
            return [self._inner[c] for c in body[:-1]] + [self._final[body[-1]]]
        return [self._inner[c] for c in text]

    def _may_follow(self, first: int, second: int) -> bool:
        """Whether merging the letters of both tokens gives back just these two."""
        if (first, second) in self._ranks:
            return False
        parts = self._symbols(first) + self._symbols(second)
        while len(parts) > 2:
            best = min(((self._ranks[p][0], i) for i, p in enumerate(zip(parts, parts[1:])) if p in self._ranks), default=None)
            if best is None:
                return False
            i = best[1]
            parts[i:i + 2] = [self._ranks[parts[i], parts[i + 1]][1]]
        return parts == [first, second]

    def _last_token(self, tokens: dict[str, int], tail: str, depth: int, last: list[int]) -> tuple[int, int]:
        """The last token, and its length, of the encoding of a prefix of ``depth`` letters ending in ``tail``."""
        fits = self._fits
        for length in range(1, len(tail) + 1):
            token = tokens.get(tail[-length:])
            if token is None:
                continue
            if length == depth:
                return token, length
            pair = last[depth - length], token
            ok = fits.get(pair)
            if ok is None:
                ok = fits[pair] = self._may_follow(*pair)
            if ok:
                return token, length
        raise ValueError(f"the vocabulary can't encode {tail!r}")

    def _read_back(self, token: int, length: int, depth: int, last: list[int], lengths: list[int]) -> bytes:
        ids = [token]
        depth -= length
        while depth:
            ids.append(last[depth])
            depth -= lengths[depth]
        return np.array(ids[::-1], dtype="<u4").tobytes()

    def _encode_trie(self, words: list[tuple[str, str]]) -> None:
        """Encode ``(word, its letters)`` together, each shared prefix once."""
        root: dict = {}
        for word, letters in words:
            node = root
            for c in letters[:-1]:
                node = node.setdefault(c, {})
            node[letters[-1] + WORD_END] = word
        deepest = max(len(letters) for _, letters in words)
        last, lengths = [0] * (deepest + 1), [0] * (deepest + 1)
        stack = [(root, 0, "")]
        longest = self._longest
        while stack:
            node, depth, tail = stack.pop()
            if depth:
                last[depth], lengths[depth] = self._last_token(self._inner, tail, depth, last)
            for c, child in node.items():
                below = (tail + c[0])[-longest:]
                if len(c) == 1:
                    stack.append((child, depth + 1, below))
                else:
                    token, length = self._last_token(self._final, below, depth + 1, last)
                    self._words[child] = self._read_back(token, length, depth + 1, last, lengths)

    def _encode_alone(self, word: str, letters: str) -> None:
        last, lengths = [0] * len(letters), [0] * len(letters)
        for depth in range(1, len(letters)):
            tail = letters[max(0, depth - self._longest):depth]
            last[depth], lengths[depth] = self._last_token(self._inner, tail, depth, last)
        token, length = self._last_token(self._final, letters[-self._longest:], len(letters), last)
        self._words[word] = self._read_back(token, length, len(letters), last, lengths)

    def _learn(self, words: set[str]) -> None:
        if len(self._fits) > _CACHED_PAIRS:
            self._fits.clear()
        spelled = sorted((w, w if w.isascii() and w.isprintable() else w.encode().decode("latin-1").translate(self._letters)) for w in words)
        short = [x for x in spelled if len(x[1]) <= _TRIE_LETTERS]
        for at in range(0, len(short), _TRIE_WORDS):
            self._encode_trie(short[at:at + _TRIE_WORDS])
        for word, letters in spelled:
            if len(letters) > _TRIE_LETTERS:
                self._encode_alone(word, letters)

    def _split_words(self, text: str) -> list[str]:
        if text.isascii() and text.isalpha():
            return [text.lower()]
        if _SETTLED.fullmatch(text):
            # Lower-casing letter by letter, as the tokenizer does: no special form of sigma at a word's end.
            return self._split.findall(unicodedata.normalize("NFC", text).replace("Σ", "σ").lower())
        plain = self._own_normalizer.normalize_str(text)
        return [plain[a:b] for _, (a, b) in self._own_splitter.pre_tokenize_str(plain)]

    def _pieces(self, text: str) -> list[str]:
        """The chunks between white space, which are encoded on their own."""
        return text.split() if _SETTLED.fullmatch(text) else _CHUNK.findall(text)

    def encode(self, texts: list[str]) -> list[bytes]:
        """The token ids of each text, as little-endian unsigned 32-bit integers."""
        special = self._special
        pieces: list[list[str]] = []
        for text in texts:
            if special and any(s in text for s in special):
                parts = self._special_at.split(text)
                pieces.append([x for k, part in enumerate(parts) for x in ([part] if k % 2 else self._pieces(part))])
            else:
                pieces.append(self._pieces(text))
        chunks = self._chunks
        missing = set().union(*pieces).difference(chunks)
        if len(chunks) + len(missing) > _CACHED:
            used = {chunk: chunks[chunk] for chunk in set().union(*pieces).difference(missing)}
            chunks.clear()
            chunks.update(used)
        split = {chunk: self._split_words(chunk) for chunk in missing if chunk not in special}
        if len(self._words) > _CACHED:
            self._words = {word: self._words[word] for word in {w for c in chunks for w in c.lower().split()}.intersection(self._words)}
        self._learn(set().union(*split.values()).difference(self._words))
        word_ids = self._words.__getitem__
        chunks.update((chunk, b"".join(map(word_ids, words))) for chunk, words in split.items())
        chunks.update((chunk, special[chunk]) for chunk in missing if chunk in special)
        return [b"".join(map(chunks.__getitem__, x)) for x in pieces]

    def decode(self, ids: bytes) -> str:
        """The tokens' strings joined by spaces, special tokens included."""
        return " ".join(map(self.strings.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))


_encoders: dict[str, WordEncoder] = {}


def _encoder(tokenizer_file: str) -> WordEncoder:
    """One encoder per worker process, kept for the next task: its frequent words are then known from the start."""
    if tokenizer_file not in _encoders:
        _encoders[tokenizer_file] = WordEncoder(tokenizer_file)
    return _encoders[tokenizer_file]


def default_tokenizer() -> str:
    """The vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_NAME)


def encode_texts(docs: DataFrame, tokenizer_file: str | None = None, id_col: str = "doc_id", text_col: str = "text",
                 decoded: bool = False) -> DataFrame:
    """``(id, n_tokens, token_ids[, decoded_text])`` of every row's whole text.

    ``token_ids`` packs the ids as little-endian unsigned 32-bit integers. Null
    texts count as empty and have no tokens. The vocabulary file must lie at the
    same path on every machine.
    """
    tokenizer_file = tokenizer_file or default_tokenizer()
    rows = docs.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    fields = f"`{id_col}` {rows.schema[0].dataType.simpleString()}, n_tokens long, token_ids binary"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_file)
        for part in slices(batches, 1):
            ids = encoder.encode(part.column(1).to_pylist())
            columns = [part.column(0), pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary())]
            names = [id_col, "n_tokens", "token_ids"]
            if decoded:
                columns.append(pa.array(map(encoder.decode, ids), pa.string()))
                names.append("decoded_text")
            yield pa.RecordBatch.from_arrays(columns, names)

    return rows.mapInArrow(run, fields + (", decoded_text string" if decoded else ""))


def decode_ids(encoded: DataFrame, tokenizer_file: str | None = None, ids_col: str = "token_ids") -> DataFrame:
    """Add ``decoded_text`` to rows with packed token ids; null ids give a null text."""
    tokenizer_file = tokenizer_file or default_tokenizer()

    @F.pandas_udf("string")
    def decoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = _encoder(tokenizer_file)
        for ids in batches:
            yield ids.map(lambda x: None if x is None else encoder.decode(x))

    return encoded.withColumn("decoded_text", decoded(F.col(ids_col)))


def token_digests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprints of every document's token ids and of the text decoded from them, to compare tokenizations."""
    coded = encode_texts(spark.read.parquet(f"{base_dir.rstrip('/')}/documents.parquet"), decoded=True)
    return coded.select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"),
                        F.sha2("decoded_text", 256).alias("decoded_sha256"))
