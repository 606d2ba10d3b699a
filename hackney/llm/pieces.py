"""Token ids of many texts at once, by encoding each distinct piece once.

Texts are cut at single spaces, where no token reaches across.  Arrow finds
the distinct pieces of a batch, the vocabulary encodes the words in them that
it has not met lately, and Arrow puts the ids of all pieces together again.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

#: Anything but characters that all releases of Unicode class alike and that do not combine with each other.
_OTHER = r"[^\n -~\x{a1}-\x{24f}]"
#: White space of any kind.
_SPACE = r"[\s\x0b\x1c-\x1f\x{85}\p{Z}]"
#: Words that a worker remembers, at most twice over.
_KEPT = 500_000
#: Marks that often follow a word and are a word of their own.
_STOPS = (".", ",")
#: Bytes of text encoded at once.
AT_ONCE = 12 << 20


def parts(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """(first, number) of consecutive texts that together have about AT_ONCE bytes; a longer text is alone."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy().astype(np.int64))
    first = 0
    while first < len(texts):
        before = ends[first - 1] if first else 0
        number = max(1, int(np.searchsorted(ends, before + AT_ONCE, "right")) - first)
        yield first, number
        first += number


class Recent(dict):
    """What ``make`` gives for a key, remembered for the keys that recur.

    After every ``size`` new keys, those that were not asked for since the last
    time are forgotten, so keys that occur once make room.
    """

    def __init__(self, make: Callable[[str], bytes], size: int) -> None:
        self.make, self.size, self.older = make, size, {}

    def __missing__(self, key: str) -> bytes:
        found = self.older.get(key)
        if found is None:
            found = self.make(key)
        if len(self) >= self.size:
            self.older = dict(self)
            self.clear()
        self[key] = found
        return found


class PieceEncoder:
    """Encodes whole texts with a vocabulary of the tokenizers library.

    ``gap`` is what a piece keeps of the space before it, ``words`` how the
    vocabulary splits a text before merging, and ``uncut`` a pattern of texts
    that can't be cut at their spaces.
    """

    def __init__(self, vocabulary: str, gap: str, words: str, uncut: str = "", lower: bool = False) -> None:
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_str(vocabulary)
        self.type = np.dtype("<u2" if self.library.get_vocab_size() <= 1 << 16 else "<u4")
        self.gap, self.split, self.lower = gap, regex.compile(words), lower
        special = [re.escape(t.content) for t in self.library.get_added_tokens_decoder().values()]
        self.uncut = "|".join(filter(None, [*special, uncut]))
        self.shown = shown_bytes()
        self.packed = [i.to_bytes(self.type.itemsize, "little") for i in range(self.library.get_vocab_size())]
        self.words, self.others = Recent(self._word, _KEPT), Recent(self._library, _KEPT // 10)

    def _library(self, text: str) -> bytes:
        return np.array(self.library.encode(text, add_special_tokens=False).ids, self.type).tobytes()

    def _word(self, word: str) -> bytes:
        shown = word.encode().decode("latin-1").translate(self.shown)
        return b"".join([self.packed[t.id] for t in self.library.model.tokenize(shown)])

    def _pieces(self, pieces: pa.Array, gap: str) -> list[bytes]:
        names = pieces.to_pylist()
        strange = {int(i): names[i] for i in np.flatnonzero(pc.match_substring_regex(pieces, _OTHER))}
        for i in strange:
            names[i] = ""
        if self.lower:
            # No other piece holds a carriage return, so all can be lower-cased at once.
            names = "\r".join(names).lower().split("\r")
        words, parts = self.words, []
        for name in names:
            if name.isalpha():
                parts.append(words[gap + name])
            elif name[-1:] in _STOPS and name[:-1].isalpha():
                parts.append(words[gap + name[:-1]] + words[name[-1]])
            else:
                parts.append(b"".join(map(words.__getitem__, self.split.findall(gap + name))))
        for i, name in strange.items():
            parts[i] = self.others[gap + name]
        return parts

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in order, without added tokens, and their number per text.

        A NULL text counts as an empty one.
        """
        if not len(texts):
            return np.empty(0, self.type), np.empty(0, np.int64)
        texts = pc.fill_null(texts, "")
        whole = np.flatnonzero(pc.match_substring_regex(texts, self.uncut))
        lists = pc.split_pattern(texts, " ")
        starts, flat = lists.offsets.to_numpy() - lists.offsets[0].as_py(), lists.flatten()
        coded = flat.dictionary_encode()
        parts = self._pieces(coded.dictionary, self.gap)
        which = coded.indices.to_numpy().astype(np.int64)
        if self.gap:
            # No space stands before the first piece of a text.
            which[starts[:-1]] = len(parts) + np.arange(len(texts))
            parts += self._pieces(flat.take(pa.array(starts[:-1])), "")
        for i in whole:
            # The library takes the text as it is; the pieces after the first give nothing.
            which[starts[i] : starts[i + 1]] = len(parts)
            which[starts[i]] = len(parts) + 1
            parts += [b"", self._library(texts[int(i)].as_py())]

        sizes = np.fromiter(map(len, parts), np.int64, len(parts)) // self.type.itemsize
        known = pa.array(np.frombuffer(b"".join(parts), self.type))
        known = pa.LargeListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(sizes)))), known)
        ends = np.concatenate(([0], np.cumsum(sizes[which])))[starts]
        return known.take(pa.array(which)).flatten().to_numpy(), np.diff(ends)


def word_encoder(vocabulary: str) -> PieceEncoder:
    """For vocabularies that lower-case a text and drop its white space."""
    return PieceEncoder(vocabulary, "", r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+", lower=True)


def byte_encoder(vocabulary: str) -> PieceEncoder:
    """For byte-level vocabularies, where a word carries the space before it.

    Where white space is next to a space, a cut at the space could change the split.
    """
    words = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    return PieceEncoder(vocabulary, " ", words, f" {_SPACE}|{_SPACE} | $")


def shown_bytes() -> dict[int, str]:
    """The visible character that byte-level vocabularies write for each byte."""
    from tokenizers import pre_tokenizers

    # Learnt from characters whose UTF-8 forms hold every byte there is.
    level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
    samples = [*range(0x800), *range(0x800, 0xD000, 0x400), *range(0xE000, 0x10000, 0x400)]
    samples += [0xD000, *range(0x10000, 0x110000, 0x10000)]
    return {b: s for c in map(chr, samples) for b, s in zip(c.encode(), level.pre_tokenize_str(c)[0][0])}
