"""Encoders for tokenizer files, loaded once per Python worker.

``.json`` files are encoded as the tokenizers library does, ``.model`` files as
sentencepiece does: no begin, end or added special tokens, special strings inside a
text treated as the library's default, no truncation.  A plain byte-level BPE file
(GPT-2 splitting, no normalizer) is run by tiktoken on the file's own vocabulary,
which gives the same ids several times faster.  Its splitter gives up on about a million
white-space characters in a row; the tokenizers library encodes the part that has them.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable
from functools import lru_cache

import numpy as np

SPLIT = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
_WORD_GAP = re.compile(r"(?<=\S) (?=\S)")


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the folder in TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def byte_of_character() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves, the others from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def _is_plain_byte_bpe(spec: dict) -> bool:
    model, splitter = spec["model"], spec.get("pre_tokenizer") or {}
    if model.get("type") != "BPE" or spec.get("normalizer") or splitter.get("type") != "ByteLevel":
        return False
    if splitter.get("add_prefix_space") or not splitter.get("use_regex", True):
        return False
    if any(model.get(k) for k in ("dropout", "unk_token", "continuing_subword_prefix", "end_of_word_suffix",
                                  "byte_fallback", "ignore_merges")):
        return False
    if any(t["lstrip"] or t["rstrip"] or t["single_word"] or t["normalized"] for t in spec["added_tokens"]):
        return False
    merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
    return all(model["vocab"].get(a + b) == 256 + i for i, (a, b) in enumerate(merges))


def safe_pieces(text: str, limit: int) -> list[str]:
    """Cut a long text before single spaces between words, each piece at least ``limit`` characters.

    A byte-level splitter starts a new unit at such a space whatever surrounds it, so
    the pieces' tokens are exactly the text's.  A text without such a gap stays whole.
    """
    pieces, start = [], 0
    while len(text) - start > limit and (gap := _WORD_GAP.search(text, start + limit)):
        pieces.append(text[start : gap.start()])
        start = gap.start()
    return [*pieces, text[start:]]


@lru_cache(maxsize=4)
def _library_encoder(path: str) -> Callable[[str], np.ndarray]:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(path)
    library.no_truncation()
    library.no_padding()
    return lambda text: np.array(library.encode(text, add_special_tokens=False).ids, np.uint32)


@lru_cache(maxsize=4)
def load_encoder(path: str) -> Callable[[str], np.ndarray]:
    """Return a function from a text to its token ids (an unsigned 32-bit array)."""
    if path.endswith(".model"):
        import sentencepiece

        pieces = sentencepiece.SentencePieceProcessor(model_file=path)
        return lambda text: np.array(pieces.encode(text), np.uint32)
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    if _is_plain_byte_bpe(spec):
        import tiktoken

        byte, special = byte_of_character(), {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {bytes(byte[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
        fast = tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)

        def encode(text: str) -> np.ndarray:
            try:
                return fast.encode_to_numpy(text, allowed_special="all")
            except ValueError:
                pieces = safe_pieces(text, 1 << 16)
                return np.concatenate([encode(p) for p in pieces]) if len(pieces) > 1 else _library_encoder(path)(text)

        return encode
    return _library_encoder(path)


@lru_cache(maxsize=4)
def splits_at_spaces(path: str) -> bool:
    """Whether no token of this file spans the gap before a single space between two words."""
    if path.endswith(".model"):
        return False
    with open(path, encoding="utf-8") as file:
        return _is_plain_byte_bpe(json.load(file))


@lru_cache(maxsize=4)
def sentence_marks(path: str, size: int = 1 << 17) -> tuple[np.ndarray, np.ndarray]:
    """For every id: does its text end a sentence or line, and does it begin with white space?"""
    ends, opens = np.zeros(size, bool), np.zeros(size, bool)
    if path.endswith(".model"):
        import sentencepiece

        pieces = sentencepiece.SentencePieceProcessor(model_file=path)
        vocabulary = {pieces.id_to_piece(i): i for i in range(pieces.get_piece_size())}
    else:
        with open(path, encoding="utf-8") as file:
            vocabulary = json.load(file)["model"]["vocab"]
    for token, i in vocabulary.items():
        if i < size:
            text = token.removesuffix("</w>")
            ends[i] = text.endswith((".", "!", "?", "Ċ"))
            opens[i] = text.startswith(("Ġ", "Ċ", "▁"))
    return ends, opens
