"""Tokenizers for whole texts, built from vocabulary files."""

from __future__ import annotations

import base64
import os
import re
from array import array
from functools import lru_cache

#: Split pattern of the byte-level vocabulary.
BYTE_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space that the pattern can't take at once: its look-ahead needs stack for every character.
LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class ByteTokens:
    """Ids of the byte-level vocabulary whose ranks lie in ``path``.  Special
    strings inside a text become their single id, as the tokenizer's own file
    declares them."""

    def __init__(self, path: str, special: tuple[tuple[str, int], ...] = ()):
        import tiktoken
        with open(path, "rb") as f:
            ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
        self.special = dict(special)
        self.encoding = tiktoken.Encoding("bytes", pat_str=BYTE_PATTERN, mergeable_ranks=ranks,
                                          special_tokens=self.special)

    def ids(self, text: str) -> list[int]:
        if len(text) >= 10_000 and LONG_SPACE.search(text):
            return self._spaced(text)
        if any(s in text for s in self.special):
            return self.encoding.encode(text, allowed_special="all")
        return self.encoding.encode_ordinary(text)

    def _spaced(self, text: str) -> list[int]:
        """The ids of a text with very long white space, which is one piece of
        the split but for its last character if more text follows."""
        out: list[int] = []
        for part in re.split("(" + "|".join(map(re.escape, self.special)) + ")", text) if self.special else [text]:
            if part in self.special:
                out.append(self.special[part])
                continue
            at = 0
            for m in LONG_SPACE.finditer(part):
                end = m.end() - (m.end() < len(part))
                out += self.encoding.encode_ordinary(part[at:m.start()])
                out += self.encoding._encode_single_piece(part[m.start():end])
                at = end
            out += self.encoding.encode_ordinary(part[at:])
        return out

    def packed(self, text: str) -> bytes:
        """The ids as unsigned 32-bit integers, concatenated."""
        return array("I", self.ids(text)).tobytes()


class PieceCounts:
    """Number of tokens of a text under a sentencepiece model.

    ``whole`` holds the vocabulary strings proven to encode, as a word on their
    own, to exactly their one piece.  Such words count one each; the other words
    of a text are joined and merged by the library.  That is exact if no piece
    spans the start of a word and the model leaves the text as it is; where a
    model fails this proof, whole texts are encoded."""

    def __init__(self, path: str):
        import sentencepiece
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.vocab_size())]
        probe = "a  b\tﬁ ① "
        self.by_word = (not any(re.search("[^▁]▁", p) for p in pieces)
                        and "".join(self.model.encode(probe, out_type=str)).replace("<0x09>", "\t")
                        .replace("<0xE2><0x91><0xA0>", "①") == "▁" + probe.replace(" ", "▁"))
        words = [p[1:] for p in pieces if re.fullmatch("▁[^▁]+", p)]
        self.whole = {w for w, ids in zip(words, self.model.encode(words, num_threads=1)) if len(ids) == 1}

    def merged(self, text: str) -> int:
        return len(self.model.encode(text, num_threads=1))

    def count(self, text: str) -> int:
        words = text.split(" ")
        if not self.by_word or "" in words or "▁" in text:
            return self.merged(text)
        whole = self.whole
        rest = [w for w in words if w not in whole]
        return len(words) - len(rest) + self.merged(" ".join(rest))


@lru_cache(maxsize=2)
def byte_tokens(path: str, special: tuple[tuple[str, int], ...] = ()) -> ByteTokens:
    """The tokenizer of a file, built once per Python worker."""
    return ByteTokens(path, special)


@lru_cache(maxsize=2)
def piece_counts(path: str) -> PieceCounts:
    return PieceCounts(path)
