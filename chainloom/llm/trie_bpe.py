"""BPE encoding that shares the work of common word beginnings, and decoding.

The distinct words of a batch go into a trie.  The encoding of a word's
beginning is that of a shorter beginning and one last token, so a walk down
the trie needs to find one token at each node: the one that ends there and
that BPE would leave apart from the last token before it.  Words that begin
alike share those nodes.  The result equals the ``tokenizers`` library's for
files with word-end marks, lower case and byte-level characters.
"""

from __future__ import annotations

import json
import re
import struct
import unicodedata
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from chainloom.llm.subwords import byte_signs

WORD_END = "</w>"
_PIECE = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
#: Characters that Python, but not the tokenizer, takes for white space.
_SEPARATORS = re.compile("[\x1c-\x1f]")
_SPACE = regex.compile(r"[^\S\x1c-\x1f]+")
#: Characters whose class, case or composition may differ between Unicode versions; the tokenizer's own rules split them.
_RARE = re.compile("[^\x00-\u024f\u0391-\u03c9\u0410-\u044f\u2010-\u2027\u20ac]")
#: Runs of characters, words, and pairs of tokens remembered per Python worker, some 100 MB each; beyond that a table starts anew.
REMEMBERED = 500_000
#: Characters of text whose words share one trie, which takes some 200 MB.
_TRIE_TEXT = 8_000_000
_NEVER = 1 << 62

_codecs: dict[str, TrieCodec] = {}


class TrieCodec:
    """Encoder and decoder of one tokenizer file."""

    def __init__(self, tokenizer_path: str) -> None:
        with open(tokenizer_path, encoding="utf-8") as file:
            spec = json.load(file)
        self.vocab: dict[str, int] = spec["model"]["vocab"]
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = {i: t for t, i in (self.vocab | self.added).items()}
        self._added_split = re.compile("(" + "|".join(map(re.escape, self.added)) + ")") if self.added else None
        self._signs = dict(enumerate(byte_signs()))
        self._merges: dict[tuple[int, int], int] = {}
        self._halves: dict[int, tuple[int, int]] = {}
        for rank, pair in enumerate(spec["model"]["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            a, b = self.vocab[left], self.vocab[right]
            self._merges[a, b] = rank
            self._halves.setdefault(self.vocab[left + right], (a, b))
        # Lengths that a last token may have, longest first, by the last four characters.
        ends: dict[str, set[int]] = {}
        for token in self.vocab:
            length = len(token.removesuffix(WORD_END))
            if length > 3:
                ends.setdefault(token[length - 4 :], {1, 2, 3}).add(length)
        self._lengths = {end: tuple(sorted(n, reverse=True)) for end, n in ends.items()}
        self._edges: dict[tuple[int, int], list[tuple[int, int]]] = {}
        self._apart: dict[int, bool] = {}  # by both tokens in one number
        self._known: dict[str | int, bytes] = {}
        self._words: dict[str, bytes] = {}
        library = Tokenizer.from_file(tokenizer_path)
        self._normalizer, self._splitter = library.normalizer, library.pre_tokenizer

    # -------------------------------------------------------------- tokens side by side

    def _edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """The tokens at one edge of ``token`` while BPE builds it, each with the rank of the merge that ends it."""
        if (token, side) not in self._edges:
            out, until, at = [], _NEVER, token
            while True:
                out.append((at, until))
                if at not in self._halves:
                    break
                until = self._merges[self._halves[at]]
                at = self._halves[at][side]
            self._edges[token, side] = out[::-1]
        return self._edges[token, side]

    def stay_apart(self, left: int, right: int) -> bool:
        """Whether BPE keeps the two tokens when it encodes them written together.

        Follows the two tokens that touch, in the order of merges.  They join
        if a merge for them comes before those that would take either away;
        of equal merges the leftmost goes first.
        """
        found = self._apart.get(left << 32 | right)
        if found is None:
            a, b = iter(self._edge(left, 1)), iter(self._edge(right, 0))
            (x, x_until), (y, y_until) = next(a), next(b)
            while True:
                joins = self._merges.get((x, y), _NEVER)
                if joins < x_until and joins <= y_until and joins < _NEVER:
                    found = False
                    break
                if x_until == y_until == _NEVER:
                    found = True
                    break
                if x_until <= y_until:
                    x, x_until = next(a)
                else:
                    y, y_until = next(b)
            if len(self._apart) > REMEMBERED:
                self._apart.clear()
            self._apart[left << 32 | right] = found
        return found

    # -------------------------------------------------------------- trie

    def encode_words(self, words: Iterable[str]) -> dict[str, list[int]]:
        """Token ids of distinct words in byte-level characters, by one walk over their trie."""
        trie: dict = {}
        for word in words:
            node = trie
            for sign in word[:-1]:
                node = node.setdefault(sign, {})
            node[word[-1] + WORD_END] = word
        out: dict[str, list[int]] = {}
        last: list[tuple[int, int]] = [(-1, 0)]  # by depth: last token and the depth where it begins
        stack = [(0, "", "", trie)]
        while stack:
            depth, text, sign, node = stack.pop()
            if sign:
                text += sign
                del last[depth:]
                last.append(self._last_token(text, depth, last))
            if isinstance(node, str):
                ids, at = [], depth
                while at:
                    token, at = last[at]
                    ids.append(token)
                out[node] = ids[::-1]
            else:
                stack += [(depth + 1, text, s, n) for s, n in node.items()]
        return out

    def _last_token(self, text: str, depth: int, last: list[tuple[int, int]]) -> tuple[int, int]:
        """The last token of ``text``, ``depth`` characters long, given those of its beginnings."""
        for length in self._lengths.get(text[depth - 4 :], (3, 2, 1)) if depth > 3 else range(depth, 0, -1):
            begin = depth - length
            if begin < 0 or (token := self.vocab.get(text[begin:])) is None:
                continue
            if not begin:
                return token, 0
            apart = self._apart.get(last[begin][0] << 32 | token)
            if self.stay_apart(last[begin][0], token) if apart is None else apart:
                return token, begin
        raise ValueError(f"the vocabulary cannot spell {text!r}")

    # -------------------------------------------------------------- texts

    def _runs(self, text: str) -> list[str | int]:
        """A text's runs without white space, in lower case, and the ids of added tokens spelled out in it."""
        out: list[str | int] = []
        for part in self._added_split.split(text) if self._added_split else [text]:
            if part in self.added:
                out.append(self.added[part])
                continue
            if _RARE.search(part):
                out += filter(None, self._normalizer.normalize_str(part).split(" "))
                continue
            part = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
            out += filter(None, _SPACE.split(part)) if _SEPARATORS.search(part) else part.split()
        return out

    def _pieces(self, run: str) -> list[str]:
        """The words, digits and signs of a run, in byte-level characters."""
        if _RARE.search(run):
            return [piece for piece, _ in self._splitter.pre_tokenize_str(run)]
        return [p if p.isascii() and p.isprintable() else p.encode().decode("latin-1").translate(self._signs) for p in _PIECE.findall(run)]

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Token ids of texts; null texts and those without visible characters have none."""
        known, words = self._known, self._words
        for table in (known, words):
            if len(table) > REMEMBERED:
                table.clear()
        runs = [self._runs(t or "") for t in texts]
        new = {r for text in runs for r in text if r not in known}
        pieces = {r: self._pieces(r) for r in new if isinstance(r, str)}
        unseen = {p for own in pieces.values() for p in own if p not in words}
        words.update((w, struct.pack(f"<{len(ids)}I", *ids)) for w, ids in self.encode_words(unseen).items())
        known.update((r, b"".join([words[p] for p in own])) for r, own in pieces.items())
        known.update((r, struct.pack("<I", r)) for r in new if isinstance(r, int))
        return [np.frombuffer(b"".join(map(known.__getitem__, text)), "<u4") for text in runs]

    def decode(self, ids: list[int]) -> str:
        """The tokens of ``ids``, special ones too, joined by spaces, as files without a decoder have it."""
        return " ".join(map(self.tokens.__getitem__, ids))


def codec(tokenizer_path: str) -> TrieCodec:
    """The codec of a file, made once for each Python worker."""
    if tokenizer_path not in _codecs:
        _codecs[tokenizer_path] = TrieCodec(tokenizer_path)
    return _codecs[tokenizer_path]


def _groups(texts: pa.Array) -> Iterator[list[str | None]]:
    """Texts in lists of about ``_TRIE_TEXT`` characters."""
    held, size = [], 0
    for text in texts:
        held.append(text.as_py())
        size += len(held[-1] or "")
        if size >= _TRIE_TEXT:
            yield held
            held, size = [], 0
    if held:
        yield held


def encode_texts(
    docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text", decoded: bool = False
) -> DataFrame:
    """``id_col`` and ``ids``, the token ids of each whole text; no ids for a null text.

    With ``decoded``, a column of that name has the text that the ids decode
    to, as :func:`decode_ids` would add it, without a second pass in Python.
    Rows are kept one to one, repeated ones too; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(tokenizer_path)
        for batch in batches:
            at = 0
            for texts in _groups(batch.column(1)):
                ids = own.encode(texts)
                ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                lists = pa.ListArray.from_arrays(ends, np.concatenate(ids).astype(np.int32))
                columns = {"id": batch.column(0).slice(at, len(texts)), "ids": lists}
                if decoded:
                    columns["decoded"] = pa.array([own.decode(i.tolist()) for i in ids], pa.string())
                yield pa.RecordBatch.from_pydict(columns)
                at += len(texts)

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"id {kind}, ids array<int>" + ", decoded string" * decoded
    return rows.mapInArrow(run, schema).withColumnRenamed("id", id_col)


def decode_ids(encoded: DataFrame, tokenizer_path: str, ids_col: str = "ids") -> DataFrame:
    """``encoded`` with a column ``decoded``: the text of each row's token ids (empty for null)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(tokenizer_path)
        for batch in batches:
            texts = [own.decode(ids.values.to_pylist() if ids.is_valid else []) for ids in batch.column(ids_col)]
            keep = [k for k, name in enumerate(batch.schema.names) if name != "decoded"]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(k) for k in keep), pa.array(texts, pa.string())],
                [*(batch.schema.names[k] for k in keep), "decoded"],
            )

    columns = [c for c in encoded.columns if c != "decoded"]
    return encoded.mapInArrow(run, encoded.select(*columns).schema.add("decoded", "string"))
