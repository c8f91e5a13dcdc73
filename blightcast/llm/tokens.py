"""Token ids of texts by a tokenizers file, with each distinct word encoded once."""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: White space of Unicode: no token of a byte-level vocabulary reaches from other characters into it.
SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
PIECE = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
WIDE_GAP = re.compile(f"[{SPACE}] ")
LINE_END = re.compile(r"(?<=\S)\n(?=\S)")
#: Behind the letters of a word these begin a token of their own.
MARKS = ".,;:!?$%&*#|<>()\"-+=/@"
MOST_CACHED, LONGEST_CACHED = 200_000, 64
CHARACTERS_AT_ONCE = 3_000_000
WORDS_AT_ONCE, WORDS_IN_TEXT = 10_000, 25


def default_tokenizer() -> str:
    """The byte-level tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class _Known(dict):
    """Ids by piece of text, each encoded at its first use behind ``prefix``.

    Lines and the marks behind a word end tokens as well, so a new piece is put
    together from its parts, most of which are known.  Neither long parts nor
    those that come when the cache is full are kept.
    """

    def __init__(self, tokenizer, prefix: str, parts: dict | None = None):
        super().__init__()
        self.tokenizer, self.prefix, self.parts = tokenizer, prefix, self if parts is None else parts

    def __missing__(self, piece: str) -> bytes:
        first, *lines = LINE_END.split(piece) if "\n" in piece else (piece,)
        word = piece.rstrip(MARKS)
        if lines:
            found = self.parts["\n"].join([self[first], *map(self.parts.__getitem__, lines)])
        elif word != piece and word[-1:].isalpha():
            found = self[word] + self.parts[piece[len(word):]]
        else:
            ids = self.tokenizer.encode_batch_fast([self.prefix + piece], add_special_tokens=False)[0].ids
            found = np.array(ids, dtype="<u4").tobytes()
            if len(self) < MOST_CACHED and len(piece) <= LONGEST_CACHED:
                self[piece] = found
        return found


class Encoder:
    """Ids as little-endian unsigned 32-bit numbers, for byte-level vocabularies that split texts at white space.

    A text is cut before each run of white space, which is where tokens end
    anyway.  Words repeat, so most pieces are found in a cache of bounded size.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        tokenizer.encode_special_tokens = True
        self.plain = _Known(tokenizer, "")
        self.spaced = _Known(tokenizer, " ", self.plain)
        vocabulary = tokenizer.get_vocab()
        #: Whether a token begins with a blank, which byte-level vocabularies write as this letter.
        self.opens = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.opens[[i for token, i in vocabulary.items() if token.startswith("\u0120")]] = True

    def encode_all(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """The ids of each text; within a group of texts each distinct word is looked up or encoded once."""
        group, size = [], 0
        for text in texts:
            group.append(text)
            size += len(text or "")
            if size >= CHARACTERS_AT_ONCE:
                yield from self._encode_group(group)
                group, size = [], 0
        yield from self._encode_group(group)

    def _encode_group(self, group: list[str | None]) -> Iterator[bytes]:
        usual = [bool(text) and not WIDE_GAP.search(text) for text in group]
        cuts = [text.partition(" ") for text, plain in zip(group, usual) if plain]
        words = pc.split_pattern(pa.array([rest if blank else None for _, blank, rest in cuts], pa.large_string()), " ")
        ends = np.cumsum(pc.fill_null(pc.list_value_length(words), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        coded = words.flatten().dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        self.prepare(distinct)
        ids = pa.array(map(self.spaced.__getitem__, distinct), pa.large_binary()).take(coded.indices)
        _, offsets, data = ids.buffers()
        marks = np.frombuffer(offsets, dtype=np.int64)[:len(ids) + 1] if len(ids) else np.zeros(1, dtype=np.int64)
        bounds, data = [0, *marks[ends].tolist()], memoryview(data or b"")
        found = ((self.plain[first] if first else b"") + data[a:b] for (first, _, _), a, b in zip(cuts, bounds, bounds[1:]))
        for text, plain in zip(group, usual):
            yield next(found) if plain else self.encode(text)

    def prepare(self, words: list[str]) -> None:
        """Encode what is new among ``words``, of several lines the first, without the marks behind them.

        The tokenizer takes about a kilobyte for each word while it runs, so it gets a bounded number at once.
        A full cache keeps only what is among ``words``.
        """
        if len(self.spaced) >= MOST_CACHED:
            wanted = {*words, *(w.rstrip(MARKS) for w in words)} & self.spaced.keys()
            kept = {w: self.spaced[w] for w in wanted}
            self.spaced.clear()
            self.spaced.update(kept)
        new = [w.partition("\n")[0] if "\n" in w else w for w in words if w not in self.spaced]
        bare = {word if word[-1:].isalpha() else whole for whole, word in zip(new, (w.rstrip(MARKS) for w in new))}
        fresh = [w for w in bare - self.spaced.keys() if w and len(w) <= LONGEST_CACHED and w == w.strip()]
        for start in range(0, len(fresh), WORDS_AT_ONCE):
            self.learn(fresh[start:start + WORDS_AT_ONCE])

    def learn(self, words: list[str]) -> None:
        """Encode words that hold no blank in short texts, in which each begins with the only token that opens with one.

        The tokenizer's time for a word grows with the length of the text around it.
        """
        texts = ["".join(f" {w}" for w in words[i:i + WORDS_IN_TEXT]) for i in range(0, len(words), WORDS_IN_TEXT)]
        found = self.plain.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = np.fromiter(chain.from_iterable(e.ids for e in found), dtype="<u4")
        data, starts = ids.tobytes(), (4 * np.flatnonzero(self.opens[ids])).tolist()
        if len(starts) == len(words):
            self.spaced.update(zip(words, (data[a:b] for a, b in zip(starts, [*starts[1:], len(data)]))))

    def encode(self, text: str | None) -> bytes:
        """The ids of a text; a missing text has none."""
        if not text:
            return b""
        if WIDE_GAP.search(text):
            return b"".join(map(self.plain.__getitem__, PIECE.findall(text)))
        first, *rest = text.split(" ")
        return (self.plain[first] if first else b"") + b"".join(map(self.spaced.__getitem__, rest))


_encoders: dict[str, Encoder] = {}


def encoder(path: str) -> Encoder:
    """One encoder per worker process and file."""
    if path not in _encoders:
        _encoders[path] = Encoder(path)
    return _encoders[path]
