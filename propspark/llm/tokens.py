"""Token ids of whole texts, as the tokenizers library gives them, at corpus speed.

The library spends most of its time on bookkeeping per token. Natural text
repeats its words, so each distinct word is encoded once per worker and kept
in a bounded cache; only the byte-pair merges of new words are computed, by
tiktoken's merge loop over the same vocabulary. Texts that contain one of the
tokenizer's special strings go to the library itself.
"""

from __future__ import annotations

import json
import os
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from tokenizers import Tokenizer

from propspark.llm.words import gather, split_words, text_column

# Words whose ids one worker keeps (about 60 MB); the cache starts anew beyond it.
CACHE_WORDS = 300_000
# Longer words, such as whole sentences of languages without spaces, are encoded each time and never kept.
LONGEST_KEPT = 64
# Unicode's White_Space, written out since regex libraries differ in what \s covers.
WHITE_SPACE = "\\x09-\\x0D\\x20\\x85\\xA0\\u1680\\u2000-\\u200A\\u2028\\u2029\\u202F\\u205F\\u3000"
ASCII_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
GPT_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def tokenizer_path(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _white_space(pattern: str) -> str:
    return pattern.replace(r"[^\s", f"[^{WHITE_SPACE}").replace(r"\S", f"[^{WHITE_SPACE}]").replace(
        r"\s", f"[{WHITE_SPACE}]")


def _byte_letters() -> dict[str, int]:
    """The letter that byte-level vocabularies write for each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class WordEncoder:
    """Encodes words of one byte-level BPE file of the tokenizers library.

    ``spaced`` is True for vocabularies whose pieces carry the white space
    before a word, False for those that drop white space and mark word ends.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        self.library = Tokenizer.from_file(path)
        self.special = [t["content"] for t in spec["added_tokens"]]
        self.end = model.get("end_of_word_suffix") or ""
        self.spaced = not self.end
        split = GPT_SPLIT if self.spaced else spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.pieces = regex.compile(_white_space(split)).findall
        # Byte 0xFF never occurs in UTF-8, so it can stand for the end of a word.
        letter, mark = _byte_letters(), b"\xff" if self.end else b""
        ranks = {}
        for piece, i in model["vocab"].items():
            if piece not in self.special:
                ends = bool(self.end) and piece.endswith(self.end)
                body = piece[: -len(self.end)] if ends else piece
                ranks[bytes(letter[c] for c in body) + (mark if ends else b"")] = i
        self._mark = mark
        self._merge = tiktoken.Encoding(
            os.path.basename(path), pat_str=".", mergeable_ranks=ranks, special_tokens={}
        )._core_bpe.encode_single_piece
        self.n_ids = self.library.get_vocab_size()
        self.known: dict[str, bytes] = {}

    def ids(self, word: str) -> list[int]:
        """Ids of a piece of text whose borders the tokenizer would split at anyway."""
        if not word.isascii():  # the library's own Unicode tables decide what a letter is
            return self.library.encode(word, add_special_tokens=False).ids
        if not self.spaced:
            word = word.lower()
            # Most words are letters, perhaps with one sign at their end.
            if word.isalpha():
                return self._merge(word.encode() + self._mark)
            if word[:-1].isalpha() and word[-1] in ".,;:!?":
                return self._merge(word[:-1].encode() + self._mark) + self._merge(word[-1].encode() + self._mark)
        found: list[int] = []
        for piece in self.pieces(word):
            found += self._merge(piece.encode() + self._mark)
        return found

    def packed(self, words: list[str]) -> list[bytes]:
        """Ids of each word as 32-bit integers, through the worker's cache."""
        known = self.known
        if len(known) > CACHE_WORDS:
            known.clear()
        out = [known.get(w) for w in words]
        for i, have in enumerate(out):
            if have is None:
                out[i] = array("I", self.ids(words[i])).tobytes()
                if len(words[i]) <= LONGEST_KEPT:
                    known[words[i]] = out[i]
        return out

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and where each text's ids start (one more than texts)."""
        texts = text_column(column)
        words = split_words(texts, None if self.spaced else ASCII_LOWER)
        packed = self.packed(words.distinct.to_numpy(zero_copy_only=False).tolist())
        pool = np.frombuffer(b"".join(packed), np.uint32)
        size = np.fromiter(map(len, packed), np.int64, len(packed)) // 4
        begin = np.cumsum(size) - size
        per_word = size[words.codes]
        ids = gather(pool, begin[words.codes], per_word)
        starts = np.concatenate([[0], np.cumsum(per_word)])[words.starts]
        return self._with_special(texts, ids, starts)

    def _with_special(self, texts: pa.Array, ids: np.ndarray, starts: np.ndarray):
        rows = special_rows(texts, self.special)
        if not rows:
            return ids, starts
        parts = [ids[a:b] for a, b in zip(starts, starts[1:])]
        for i in rows:
            parts[i] = np.array(self.library.encode(texts[i].as_py(), add_special_tokens=False).ids, np.uint32)
        return np.concatenate(parts), np.concatenate([[0], np.cumsum([len(p) for p in parts])])


def special_rows(texts: pa.Array, special: list[str]) -> list[int]:
    """Rows whose text contains one of the special strings."""
    hit = np.zeros(len(texts), bool)
    for s in special:
        hit |= pa.compute.match_substring(texts, s).to_numpy(zero_copy_only=False)
    return np.flatnonzero(hit).tolist()


@lru_cache(maxsize=4)
def encoder(path: str) -> WordEncoder:
    """The worker's encoder for a vocabulary file; its cache outlives single tasks."""
    return WordEncoder(path)
