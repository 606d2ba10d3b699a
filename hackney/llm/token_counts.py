"""Counts of byte-pair-encoding tokens, by merging many pieces of text at once.

Texts are cut where no vocabulary entry reaches across, and each distinct
piece is merged once.  All pieces lie in one flat array of symbols with their
boundaries; in every round each piece merges its lowest-ranked adjacent pair,
until no piece has a pair left.  What survives are the tokens.
"""

from __future__ import annotations

import re
from collections import ChainMap
from collections.abc import Iterator
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hackney.llm.words import slices

_SPACE = "▁"
#: Spaces, then all up to the next space.
_PIECE = re.compile(f"{_SPACE}*[^{_SPACE}]+|{_SPACE}+")
_NONE = np.int64(2**62)
#: Pieces whose counts a worker keeps: the first, as common ones come early.
_KEPT = 1_000_000


class MergeTable:
    """The merges of a sentencepiece byte-pair model, as sorted arrays."""

    def __init__(self, model: bytes) -> None:
        from sentencepiece import SentencePieceProcessor

        self.library = SentencePieceProcessor(model_proto=model)
        size = self.library.get_piece_size()
        plain = [
            i
            for i in range(size)
            if not (self.library.is_control(i) or self.library.is_byte(i) or self.library.is_unknown(i))
        ]
        # Rank 0 is merged first; equal scores keep the order of ids.
        plain.sort(key=lambda i: (-self.library.get_score(i), i))
        rank = {self.library.id_to_piece(i): r for r, i in enumerate(plain)}
        # A character that stands in pieces only is a symbol too, of a higher rank than any piece.
        self.symbols = dict(rank)
        for c in sorted(set(chain.from_iterable(rank)) - rank.keys()):
            self.symbols[c] = len(self.symbols)
        self.pieces = len(rank)
        self.width = np.int64(len(self.symbols) + 1)
        self.characters = np.full(0x110000, self.width - 1, np.int64)
        for symbol, number in self.symbols.items():
            if len(symbol) == 1:
                self.characters[ord(symbol)] = number
        pairs = sorted(
            (self.symbols[p[:k]] * int(self.width) + self.symbols[p[k:]], r)
            for p, r in rank.items()
            for k in range(1, len(p))
            if p[:k] in self.symbols and p[k:] in self.symbols
        )
        self.keys = np.array([k for k, _ in pairs] or [-1], np.int64)
        self.ranks = np.array([r for _, r in pairs] or [0], np.int64)
        self.counts: dict[str, int] = {}

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of what two neighbouring symbols merge to, or _NONE."""
        keys = left * self.width + right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        # The last symbol number stands for characters that the model lacks.
        known = (self.keys[at] == keys) & (left < self.width - 1) & (right < self.width - 1)
        return np.where(known, self.ranks[at], _NONE)

    def merge(self, pieces: list[str]) -> np.ndarray:
        """The number of tokens of each piece."""
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        text = "".join(pieces)
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
        symbols = self.characters[codes]
        owner = np.repeat(np.arange(len(pieces)), lengths)
        # A character outside the vocabulary counts as its UTF-8 bytes.
        strange = symbols >= self.pieces
        cost = np.where(strange, (codes > 0x7F).astype(np.int64) + (codes > 0x7FF) + (codes > 0xFFFF), 0)

        result = np.zeros(len(pieces), np.int64)
        ranks = np.full(len(symbols), _NONE)
        inside = np.flatnonzero(owner[1:] == owner[:-1])
        ranks[inside] = self.pair_ranks(symbols[inside], symbols[inside + 1])
        while len(symbols):
            starts = np.flatnonzero(np.concatenate(([True], owner[1:] != owner[:-1])))
            spans = np.diff(np.append(starts, len(owner)))
            best = np.minimum.reduceat(ranks, starts)
            done = best == _NONE
            result[owner[starts[done]]] = spans[done] + np.add.reduceat(cost, starts)[done]
            live = np.repeat(~done, spans)
            symbols, owner, ranks, cost = symbols[live], owner[live], ranks[live], cost[live]
            if not len(symbols):
                break
            hits = np.flatnonzero(ranks == np.repeat(best[~done], spans[~done]))
            # In a row of equal symbols, pairs are taken from the left and do not overlap.
            run = np.cumsum(np.concatenate(([True], np.diff(hits) != 1)))
            first = np.searchsorted(run, run)
            hits = hits[(np.arange(len(hits)) - first) % 2 == 0]
            symbols[hits] = ranks[hits]
            cost[hits] = 0
            stay = np.ones(len(symbols), bool)
            stay[hits + 1] = False
            changed = np.zeros(len(symbols), bool)
            changed[hits] = True
            changed[np.maximum(hits - 1, 0)] = True
            # The neighbour to the left may be two places back, if it merged as well.
            changed[np.maximum(hits - 2, 0)] = True
            symbols, owner, ranks, cost, changed = (x[stay] for x in (symbols, owner, ranks, cost, changed))
            at = np.flatnonzero(changed)
            inner = at[at < len(symbols) - 1]
            inner = inner[owner[inner] == owner[inner + 1]]
            ranks[at] = _NONE
            ranks[inner] = self.pair_ranks(symbols[inner], symbols[inner + 1])
        return result

    def count(self, texts: list[str | None]) -> np.ndarray:
        """The number of tokens of each text, as the library gives it."""
        total = np.zeros(len(texts), np.int64)
        for part in slices(texts):
            cut = [_PIECE.findall(self.normalize(text)) if text else [] for text in texts[part]]
            new = [p for p in dict.fromkeys(chain.from_iterable(cut)) if p not in self.counts]
            counts = self.counts
            if new:
                found = zip(new, self.merge(new).tolist())
                self.counts.update(islice(found, max(0, _KEPT - len(self.counts))))
                counts = ChainMap(self.counts, rest) if (rest := dict(found)) else self.counts
            get = counts.__getitem__
            total[part] = [sum(map(get, pieces)) for pieces in cut]
        return total

    def normalize(self, text: str) -> str:
        return self.library.normalize(text)


_tables: dict[str, MergeTable] = {}


def count_tokens(docs: DataFrame, model_path: str, limit: int = 4096, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Tokens of every whole text under a sentencepiece byte-pair model.

    Returns the id, ``n_bytes`` (UTF-8), ``n_tokens`` without begin and end
    tokens, and ``over_limit`` (more than ``limit`` tokens), one row per input
    row.  A NULL or empty text has 0 of both.  Names of special tokens inside
    a text are ordinary text.
    """
    with open(model_path, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _tables.get(model_path) or _tables.setdefault(model_path, MergeTable(model.value))
        for batch in batches:
            tokens = table.count(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("n_bytes"), pa.array(tokens)], ["id", "n_bytes", "n_tokens"]
            )

    id_type = docs.schema[id_column].dataType.simpleString()
    text = F.coalesce(F.col(text_column), F.lit(""))
    return (
        docs.select(F.col(id_column).alias("id"), F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text"))
        .mapInArrow(count, f"id {id_type}, n_bytes long, n_tokens long")
        .select(F.col("id").alias(id_column), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
    )
