"""Exact token ids of short pieces of text, several times faster than the tokenizer file's own library.

Both kinds of byte-pair vocabulary keep their merges in id order, so the merge loop of tiktoken gives
the same ids. Pieces outside plain Latin text, and those that may hold a special token, go through the
tokenizer library itself.
"""

import json
import os

import numpy as np
import regex
import tiktoken

# Printable ASCII, Latin-1 letters and common punctuation: characters every Unicode version treats alike.
_PLAIN = regex.compile(r"[\n\x20-\x7EÀ-ÖØ-öø-ÿŒœ‘’“”–—…]*")
_BYTE_LEVEL_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_WORD_SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
_WORD_END = "</w>"
# Stands for the end of a word inside tiktoken; pieces that hold it aren't plain.
_END = "\0"


def _byte_of_symbol() -> dict:
    """The byte that each printable symbol of a byte-level vocabulary stands for."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class PieceEncoder:
    """Token ids and counts of pieces under the tokenizer stored in one file."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self.library = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as f:
            model = json.load(f)
        special = {t["content"] for t in model["added_tokens"]}
        self.ends_words = model["model"].get("end_of_word_suffix") == _WORD_END
        byte = _byte_of_symbol()
        ranks, self.ends = {}, np.zeros(1 << 16, bool)
        for token, i in model["model"]["vocab"].items():
            if token in special:
                continue
            end = self.ends_words and token.endswith(_WORD_END)
            ranks[bytes(byte[c] for c in (token[:-len(_WORD_END)] if end else token)) + _END.encode() * end] = i
            self.ends[i] = end
        self.fast = tiktoken.Encoding("pieces", mergeable_ranks=ranks, special_tokens={},
                                      pat_str=r"[^\x00]+\x00" if self.ends_words else _BYTE_LEVEL_SPLIT)

    @staticmethod
    def _plain(piece: str) -> bool:
        return "<|" not in piece and _PLAIN.fullmatch(piece) is not None

    def lengths(self, pieces: list) -> list:
        """Token counts of pieces under a byte-level vocabulary."""
        encode, plain = self.fast.encode_ordinary, self._plain
        return [len(encode(p)) if plain(p) else len(self.library.encode(p, add_special_tokens=False))
                for p in pieces]

    def ids(self, pieces: list) -> list:
        """Token ids of pieces, as little-endian 32-bit bytes, under a vocabulary with word ends."""
        out, words, counts = [b""] * len(pieces), [], []
        for i, p in enumerate(pieces):
            if self._plain(p):
                found = _WORD_SPLIT.findall(p.lower())
                words += found
                counts.append((i, len(found)))
            else:
                out[i] = np.array(self.library.encode(p, add_special_tokens=False).ids, "<u4").tobytes()
        if words:
            ids = np.array(self.fast.encode_ordinary(_END.join(words) + _END), "<u4")
            word_ends = np.concatenate([[0], np.flatnonzero(self.ends[ids]) + 1]) * 4
            data, word = ids.tobytes(), 0
            ends = word_ends.tolist()
            for i, n in counts:
                out[i] = data[ends[word]:ends[word + n]]
                word += n
        return out


_encoders: dict = {}


def encoder(path: str) -> PieceEncoder:
    """The encoder of a tokenizer file, loaded once per process."""
    if path not in _encoders:
        _encoders[path] = PieceEncoder(path)
    return _encoders[path]
