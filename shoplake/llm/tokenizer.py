"""Encoding batches of texts with a public tokenizer file inside Spark tasks.

Byte-level BPE cuts a text before every space that starts a word, and no merge
crosses a cut. A corpus repeats most of its words, so each task encodes a word
once, remembers its ids and assembles the texts from them with array
operations. Tokenizers of other designs, and texts whose white space could
move a cut, are encoded whole; the ids are the same either way.
"""

from __future__ import annotations

import gc
import json
import os
from array import array
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORDS_KEPT = 500_000  # words a task remembers, about 150 MB

# White space as Unicode defines it, for RE2.
_SPACE = r"[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
# The published split pattern of byte-level BPE.
_PRETOKEN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

_loaded: dict[tuple[str, int], "TextEncoder"] = {}


def tokenizer_path(name: str = "byte_bpe_50k.json", folder: str | None = None) -> str:
    """Path of a tokenizer file; `folder` defaults to environment variable TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def encoder(path: str) -> "TextEncoder":
    """The tokenizer at `path`, loaded once in each Python worker."""
    key = (path, os.stat(path).st_mtime_ns)
    if key not in _loaded:
        _loaded[key] = TextEncoder(path)
    return _loaded[key]


def _byte_alphabet() -> dict[int, str]:
    """Byte-level BPE writes each byte as a visible character: itself, or the next free one from 256 on."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in visible]
    return {b: chr(b) for b in visible} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class TextEncoder:
    """Encodes Arrow string arrays; `.json` files by tokenizers, `.model` files by sentencepiece.

    No begin, end or added special tokens, no truncation or padding. Special
    strings inside texts are handled as the library does by default.
    """

    def __init__(self, path: str):
        self.words: dict[str, bytes] = {}
        self.pieces: dict[str, bytes] = {}
        self.by_word = False
        if path.endswith(".model"):
            import sentencepiece

            model = sentencepiece.SentencePieceProcessor(model_file=path)
            self.whole = lambda texts: model.encode(texts, num_threads=1)
            return
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.whole = lambda texts: [e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        config = json.loads(tokenizer.to_str())
        split, model, added = config["pre_tokenizer"] or {}, config["model"], config["added_tokens"]
        self.by_word = (
            split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split["add_prefix_space"]
            and not config["normalizer"] and model["type"] == "BPE" and not model.get("dropout")
            and not any(t["lstrip"] or t["rstrip"] or t["single_word"] or " " in t["content"] for t in added)
        )
        if self.by_word:
            import regex

            self.model = tokenizer.model
            self.split = regex.compile(_PRETOKEN).findall
            self.special = [t["content"] for t in added]
            self.alphabet = _byte_alphabet()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row (uint32), and where each text's ids start (one more than texts); null is empty."""
        gc.disable()  # many small live objects: collections would cost a quarter of the time and free nothing
        try:
            return self._encode(pc.fill_null(texts.cast(pa.large_string()), ""))
        finally:
            gc.enable()

    def _encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if not self.by_word:
            return _joined([np.asarray(ids, np.uint32).tobytes() for ids in self.whole(texts.to_pylist())])
        # A space with white space on both sides (or the end behind it) belongs to a longer run.
        runs = pc.match_substring_regex(texts, rf"{_SPACE} ({_SPACE}|\z)")
        if not pc.any(runs).as_py():
            return self._from_words(texts)
        runs = runs.to_numpy(zero_copy_only=False)
        odd = [np.asarray(ids, np.uint32).tobytes() for ids in self.whole(texts.filter(pa.array(runs)).to_pylist())]
        ids, starts = self._from_words(texts.filter(pa.array(~runs)))
        plain = iter(zip(starts[:-1], starts[1:]))
        whole = iter(odd)
        return _joined([next(whole) if r else ids[slice(*next(plain))].tobytes() for r in runs])

    def _from_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        lists = pc.split_pattern(texts, " ")
        starts = lists.offsets.to_numpy() - lists.offsets[0].as_py()
        words = lists.flatten().dictionary_encode()
        codes = words.indices.to_numpy().copy()
        spaced = [" " + w for w in words.dictionary.to_pylist()]
        # The first word of a text has no space before it.
        first = starts[:-1]
        opening, place = np.unique(codes[first], return_inverse=True)
        codes[first] = len(spaced) + place
        words = self._encoded(spaced)
        ids, at = _joined(words + [self._word(spaced[i][1:]) for i in opening])
        sizes = np.diff(at)[codes]
        ends = np.concatenate(([0], np.cumsum(sizes)))
        from_ = np.repeat(at[codes] - ends[:-1], sizes) + np.arange(ends[-1])
        return ids[from_], ends[starts]

    def _encoded(self, spaced: list[str]) -> list[bytes]:
        """Ids of distinct words. Unknown ones go through the split pattern in one string: the space each starts with keeps them apart."""
        found = [*map(self.words.get, spaced)]
        new = [i for i, ids in enumerate(found) if ids is None]
        plain = [i for i in new if len(spaced[i]) > 1 and not spaced[i][1].isspace()]
        text = "".join(unknown := [spaced[i] for i in plain])
        if plain and not any(s in text for s in self.special):
            pieces = self.split(text)
            own = {p: self._piece(p) for p in set(pieces).difference(self.pieces)}
            parts = [self.pieces.get(p) or own[p] for p in pieces]
            ids, ends = b"".join(parts), np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)))
            last = np.searchsorted(np.cumsum([*map(len, pieces)]), np.cumsum([*map(len, unknown)]))
            start = 0
            for i, end in zip(plain, ends[last].tolist()):
                found[i] = ids[start:end]
                start = end
            self.words.update(islice(((w, found[i]) for w, i in zip(unknown, plain)), WORDS_KEPT - len(self.words)))
            self.pieces.update(islice(own.items(), max(0, WORDS_KEPT - len(self.pieces))))
        return [self._word(w) if ids is None else ids for w, ids in zip(spaced, found)]

    def _word(self, word: str) -> bytes:
        if any(s in word for s in self.special):
            return np.asarray(self.whole([word])[0], np.uint32).tobytes()
        return b"".join(self.pieces.get(p) or self._piece(p) for p in self.split(word))

    def _piece(self, piece: str) -> bytes:
        visible = piece.encode().decode("latin-1").translate(self.alphabet)
        return array("I", [t.id for t in self.model.tokenize(visible)]).tobytes()


def _joined(parts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    sizes = np.fromiter(map(len, parts), np.int64, len(parts)) // 4
    return np.frombuffer(b"".join(parts), np.uint32), np.concatenate(([0], np.cumsum(sizes)))
