"""Token ids of whole texts by a byte-level BPE whose file the ``tokenizers`` library wrote.

The vocabulary and the merges come from the file; ``tiktoken`` applies them,
in a sixth of the library's time and with the same ids.
"""

from __future__ import annotations

import json
from collections.abc import Callable

import numpy as np

#: The pre-tokenizer's split: contractions, words, numbers, other signs, white space.
_PIECE = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

_encoders: dict[str, Callable[[str | None], np.ndarray]] = {}


def byte_signs() -> str:
    """The 256 characters that stand for the byte values in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves; the other bytes take
    the characters from U+0100 on, in order.
    """
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return "".join(chr(b if b in plain else next(others)) for b in range(256))


def encoder(tokenizer_path: str) -> Callable[[str | None], np.ndarray]:
    """A function from a text to its token ids (unsigned 32-bit, little-endian).

    The file must describe a byte-level BPE without normalizer.  No special
    tokens are added; those spelled out in a text get their own ids, as the
    library gives them.  A null text has no ids.  One encoder per file lives
    as long as its Python worker.
    """
    if tokenizer_path not in _encoders:
        _encoders[tokenizer_path] = _make_encoder(tokenizer_path)
    return _encoders[tokenizer_path]


def _make_encoder(tokenizer_path: str) -> Callable[[str | None], np.ndarray]:
    from tiktoken import Encoding
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(tokenizer_path)
    library.no_truncation()
    library.no_padding()
    special = [t.content for t in library.get_added_tokens_decoder().values()]

    # Single bytes and then the merges, in the order in which they apply.
    with open(tokenizer_path, encoding="utf-8") as file:
        model = json.load(file)["model"]
    signs = byte_signs()
    merged = (merge if isinstance(merge, list) else merge.split(" ") for merge in model["merges"])
    tokens = list(dict.fromkeys([*signs, *map("".join, merged)]))
    as_bytes = {ord(sign): byte for byte, sign in enumerate(signs)}
    ranks = {token.translate(as_bytes).encode("latin-1"): rank for rank, token in enumerate(tokens)}
    # Without any special token tiktoken looks for one at every character, which takes as long as all the rest.
    bpe = Encoding(tokenizer_path, pat_str=_PIECE, mergeable_ranks=ranks, special_tokens={"<|unused|>": len(ranks)})
    ids = np.array([model["vocab"][token] for token in tokens], "<u4")

    def encode(text: str | None) -> np.ndarray:
        if not text:
            return np.empty(0, "<u4")
        if any(s in text for s in special):
            return np.array(library.encode(text, add_special_tokens=False).ids, "<u4")
        return ids[bpe.encode_to_numpy(text, disallowed_special=())]

    return encode
