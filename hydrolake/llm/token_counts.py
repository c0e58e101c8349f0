"""Token counts of a byte-pair vocabulary, merged for many words at once."""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydrolake.llm.text import broadcast_value, text_slices
from hydrolake.session import ship_package

NO_MERGE = np.iinfo(np.int64).max
CACHED_WORDS = 300_000


@dataclass(frozen=True)
class MergeTable:
    """A vocabulary's merges as sorted pair keys, with rank and resulting symbol."""

    keys: np.ndarray
    ranks: np.ndarray
    merged: np.ndarray
    byte_symbols: np.ndarray  # inside a word
    last_symbols: np.ndarray  # at a word's end
    words: str
    specials: list[str]


def byte_letters() -> list[str]:
    """The printable letter that byte-level vocabularies write for each byte.

    Visible Latin-1 characters stand for themselves, the other bytes in order
    for the characters from U+0100 on.
    """
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in visible]
    return [chr(b) if b in visible else chr(256 + hidden.index(b)) for b in range(256)]


def load_merges(path: str) -> MergeTable:
    """Read a word-end byte-pair vocabulary from a tokenizer's JSON file."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    vocab, end = spec["model"]["vocab"], spec["model"]["end_of_word_suffix"]
    pairs = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
    keys = np.array([vocab[a] << 32 | vocab[b] for a, b in pairs])
    order = np.argsort(keys)
    letters = byte_letters()
    return MergeTable(
        keys[order],
        order,
        np.array([vocab[a + b] for a, b in pairs])[order],
        np.array([vocab[c] for c in letters]),
        np.array([vocab[c + end] for c in letters]),
        spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"],
        [t["content"] for t in spec["added_tokens"]],
    )


def count_symbols(words: list[bytes], table: MergeTable) -> np.ndarray:
    """Symbols left in each word once no merge applies.

    All words lie end to end in one array.  In every round each word finds
    its own lowest-ranked pair and merges all places where it stands; words
    without a pair are done and leave.  A merge's symbol only takes part in
    later ranks, so this gives what merging one place at a time gives.
    """
    sizes = np.array([len(w) for w in words], dtype=np.int64)
    symbols = table.byte_symbols[np.frombuffer(b"".join(words), dtype=np.uint8)]
    ends = np.cumsum(sizes) - 1
    symbols[ends] = table.last_symbols[np.frombuffer(b"".join(w[-1:] for w in words), dtype=np.uint8)]
    owner = np.repeat(np.arange(len(words)), sizes)
    left = sizes.copy()
    while len(symbols) > 1:
        key = symbols[:-1] << 32 | symbols[1:]
        at = np.minimum(np.searchsorted(table.keys, key), len(table.keys) - 1)
        fits = (table.keys[at] == key) & (owner[:-1] == owner[1:])
        rank = np.append(np.where(fits, table.ranks[at], NO_MERGE), NO_MERGE)
        starts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
        span = np.diff(np.append(starts, len(owner)))
        lowest = np.repeat(np.minimum.reduceat(rank, starts), span)
        chosen = np.flatnonzero((rank == lowest) & (rank != NO_MERGE))
        if not len(chosen):
            break
        # In a run of one symbol the pair stands at neighbouring places; take every other one.
        new_run = np.append(True, np.diff(chosen) > 1)
        run_start = np.maximum.accumulate(np.where(new_run, np.arange(len(chosen)), 0))
        chosen = chosen[(np.arange(len(chosen)) - run_start) % 2 == 0]
        symbols[chosen] = table.merged[at[chosen]]
        left -= np.bincount(owner[chosen], minlength=len(left))
        stays = lowest != NO_MERGE
        stays[chosen + 1] = False
        symbols, owner = symbols[stays], owner[stays]
    return left


class TokenCounter:
    """Counts tokens text by text, remembering the counts of words seen before."""

    def __init__(self, table: MergeTable) -> None:
        self.table = table
        self.words = regex.compile(table.words)
        self.specials = regex.compile("|".join(map(regex.escape, table.specials))) if table.specials else None
        self.known: dict[str, int] = {}

    def split(self, text: str) -> tuple[list[str], int]:
        """The words of a text and the number of special tokens written out in it."""
        if self.specials is None or not self.specials.search(text):
            return self.words.findall(self._normal(text)), 0
        parts = self.specials.split(text)
        return [w for part in parts for w in self.words.findall(self._normal(part))], len(parts) - 1

    @staticmethod
    def _normal(text: str) -> str:
        # Letters are lowered one by one, so a capital sigma never takes its word-end form.
        return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()

    def count(self, texts: list[str]) -> list[int]:
        cut = [self.split(t) for t in texts]
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        new = list({w for words, _ in cut for w in words}.difference(self.known))
        if new:
            self.known.update(zip(new, count_symbols([w.encode() for w in new], self.table).tolist()))
        return [sum(map(self.known.__getitem__, words)) + extra for words, extra in cut]


def token_counts(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``n_bytes`` and ``n_tokens`` of every whole text; null counts as empty.

    ``vocabulary`` is the tokenizer file's path on the machine that starts the
    job; its merges go to the executors.  No begin or end tokens are added,
    and special tokens written out in a text count as one each.
    """
    ship_package(docs.sparkSession)
    shared = broadcast_value(docs.sparkSession, load_merges(vocabulary))
    text = F.coalesce(F.col(text_col), F.lit(""))
    slim = docs.select(F.col(id_col).alias("id"), text.alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(shared.value)
        for part, texts in text_slices(batches, "text"):
            sizes = pa.array([len(t.encode()) for t in texts], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), sizes, pa.array(counter.count(texts), pa.int64())], ["id", "n_bytes", "n_tokens"]
            )

    kind = slim.schema["id"].dataType.simpleString()
    return slim.mapInArrow(run, f"id {kind}, n_bytes long, n_tokens long").withColumnRenamed("id", id_col)
