"""Fast whole-text encoding by remembered chunks.

Byte-pair encoders first split a text into pieces and encode each piece by
itself.  Words repeat, so a worker remembers the ids of the chunks it has seen
and encodes only new words, many at a time.  A text whose white space makes
cutting it into chunks unsafe is encoded as it is.
"""

from __future__ import annotations

import re

import numpy as np

# Chunks a worker remembers before it starts afresh (about 150 bytes each).
REMEMBERED = 800_000
WORDS_PER_CALL = 1024

_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
# A word, with the space before it, and the marks that end it.
_PLAIN = re.compile(rf"( ?[{_LETTERS}]+)([.,;:!?|*#$%&]*)")


class ChunkedEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids, chunk by chunk."""

    def __init__(self):
        self.known: dict[str, bytes] = {}
        self.risky: set[str] = set()

    def encode_whole(self, text: str) -> bytes:
        """Ids of any text, without cutting it into chunks."""
        raise NotImplementedError

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Ids of each of these runs of letters, which may start with a space."""
        raise NotImplementedError

    def chunks(self, text: str) -> list[str] | None:
        """Parts that encode independently of each other; None: not separable."""
        raise NotImplementedError

    def joins_pieces(self, chunk: str) -> bool:
        """Whether the chunk's white space may belong to a piece before it."""
        return False

    def encode(self, texts: list[str]) -> list[bytes]:
        cut = [self.chunks(t) for t in texts]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        self._learn(set().union(*(c for c in cut if c)) - self.known.keys())
        out = []
        for text, parts in zip(texts, cut):
            if parts is None or self.risky and not self.risky.isdisjoint(parts):
                out.append(self.encode_whole(text))
            else:
                out.append(b"".join(map(self.known.__getitem__, parts)))
        return out

    def _learn(self, new: set[str]) -> None:
        known, composed, words = self.known, [], set()
        for chunk in new:
            m = _PLAIN.fullmatch(chunk)
            if m is None:
                if self.joins_pieces(chunk):
                    self.risky.add(chunk)
                known[chunk] = self.encode_whole(chunk)
                continue
            word, marks = m.groups()
            if word not in known:
                words.add(word)
            if marks:
                composed.append((chunk, word, marks))
                if marks not in known:
                    known[marks] = self.encode_whole(marks)
        ordered = list(words)
        for i in range(0, len(ordered), WORDS_PER_CALL):
            some = ordered[i:i + WORDS_PER_CALL]
            known.update(zip(some, self.encode_words(some)))
        for chunk, word, marks in composed:
            known[chunk] = known[word] + known[marks]


class SpacedChunks(ChunkedEncoder):
    """Chunks for vocabularies whose pieces keep the space before a word.

    Cutting before a space that a non-space follows, and around a line feed
    between two words, never cuts a piece.
    """

    def chunks(self, text: str) -> list[str] | None:
        if "\0" in text or "  " in text or "\n\n" in text or " \n" in text or "\n " in text \
                or text[-1:].isspace():
            return None
        return text.replace(" ", "\0 ").replace("\n", "\0\n\0").split("\0") if text else []

    def joins_pieces(self, chunk: str) -> bool:
        return chunk != "\n" and chunk[:1].isspace() and (chunk[0] != " " or chunk[1:2].isspace())


def _load(content: bytes):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_str(content.decode("utf-8"))
    tokenizer.encode_special_tokens = True
    return tokenizer


def _encode_with(tokenizer, text: str) -> bytes:
    ids = tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
    return np.asarray(ids, dtype="<u4").tobytes()


class ByteLevelEncoder(SpacedChunks):
    """A byte-level vocabulary of the ``tokenizers`` library."""

    def __init__(self, content: bytes):
        super().__init__()
        self.tokenizer = _load(content)
        self.line_feed = int(np.frombuffer(self.encode_whole("\n"), "<u4")[0])

    def encode_whole(self, text: str) -> bytes:
        return _encode_with(self.tokenizer, text)

    def encode_words(self, words: list[str]) -> list[bytes]:
        ids = np.frombuffer(self.encode_whole("\n".join(words) + "\n"), "<u4")
        ends = np.flatnonzero(ids == self.line_feed)
        return _cut(ids, np.append(0, ends[:-1] + 1), ends)


class WordEndEncoder(ChunkedEncoder):
    """A vocabulary of that library that drops white space and marks word ends."""

    def __init__(self, content: bytes):
        super().__init__()
        self.tokenizer = _load(content)
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for t, i in vocabulary.items() if t.endswith("</w>")]] = True

    def chunks(self, text: str) -> list[str] | None:
        return text.replace("\n", " ").split(" ")

    def encode_whole(self, text: str) -> bytes:
        return _encode_with(self.tokenizer, text)

    def encode_words(self, words: list[str]) -> list[bytes]:
        ids = np.frombuffer(self.encode_whole(" ".join(words)), "<u4")
        ends = np.flatnonzero(self.ends_word[ids]) + 1
        return _cut(ids, np.append(0, ends[:-1]), ends)


def _cut(ids: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
    data = ids.tobytes()
    return [data[s:e] for s, e in zip((starts * 4).tolist(), (ends * 4).tolist())]
