"""Token counts of whole texts under a byte-pair vocabulary, without building the tokens."""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

# Words whose counts a task remembers before it starts afresh.
REMEMBERED_WORDS = 1_000_000
# Texts of other characters are normalised and split by the tokenizer library,
# since Unicode tables and white space differ between libraries.  A capital
# sigma is among them: some libraries let its neighbours decide its lower case.
_OTHER_CHARACTERS = regex.compile("[^\\x00-\\x1b\\x20-\\u02ff\\u1e00-\\u1eff\\u2010-\\u2027\\u20ac]")


def _byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    return [chr(b) if b in plain else chr(256 + b - sum(p < b for p in plain)) for b in range(256)]


class WordCounts(dict):
    """Tokens by word; a missing word is merged once and remembered.

    The word's symbols form a doubly linked list, and a heap holds the
    adjacent pairs that the vocabulary can merge.  The pair of the lowest
    rank, the leftmost of equal ones, is merged until none is left; each
    merge takes one from the count.
    """

    def __init__(self, merges: list[tuple[str, str]], word_end: str) -> None:
        numbers: dict[str, int] = {}

        def number(symbol: str) -> int:
            return numbers.setdefault(symbol, len(numbers))

        self.inner = [number(s) for s in _byte_symbols()]
        self.last = [number(s + word_end) for s in _byte_symbols()]
        # Two symbols' numbers make one key; ranks are the positions in the list of merges.
        self.ranks = {number(a) << 24 | number(b): i for i, (a, b) in enumerate(merges)}
        self.joined = [number(a + b) for a, b in merges]

    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[word] = count = self.merged(word)
        return count

    def merged(self, word: str) -> int:
        data, rank_of, joined = word.encode(), self.ranks.get, self.joined
        symbols = [self.inner[b] for b in data]
        symbols[-1] = self.last[data[-1]]
        count = n = len(symbols)
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        # A heap entry is a rank and the place of the pair's left symbol, as one number.
        heap = [r << 32 | i for i in range(n - 1) if (r := rank_of(symbols[i] << 24 | symbols[i + 1])) is not None]
        heapify(heap)
        while heap:
            entry = heappop(heap)
            i = entry & 0xFFFFFFFF
            j = after[i]
            # Either symbol may have been merged with its other neighbour.
            if j >= n or symbols[i] < 0 or rank_of(symbols[i] << 24 | symbols[j]) != entry >> 32:
                continue
            symbols[i], symbols[j] = joined[entry >> 32], -1
            after[i] = k = after[j]
            count -= 1
            if k < n:
                before[k] = i
                if (r := rank_of(symbols[i] << 24 | symbols[k])) is not None:
                    heappush(heap, r << 32 | i)
            if (h := before[i]) >= 0 and (r := rank_of(symbols[h] << 24 | symbols[i])) is not None:
                heappush(heap, r << 32 | h)
        return count


class TokenCounter(dict):
    """Counts tokens as the tokenizer library does for the same JSON file, without added begin or end tokens.

    It remembers the counts of the chunks between white space.
    """

    def __init__(self, vocabulary: str) -> None:
        spec = json.loads(vocabulary)
        steps = [x["type"] for x in (spec["normalizer"] or {}).get("normalizers", [])]
        split, *rest = (spec["pre_tokenizer"] or {}).get("pretokenizers", [{}])
        known = steps == ["NFC", "Replace", "Lowercase"] and split.get("invert") and [x["type"] for x in rest] == ["ByteLevel"]
        if not known or spec["model"]["type"] != "BPE":
            raise ValueError("the vocabulary is not a lower-case, byte-level BPE with word ends")
        self.words = regex.compile(split["pattern"]["Regex"])
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in spec["model"]["merges"]]
        self.counts = WordCounts(pairs, spec["model"]["end_of_word_suffix"] or "")
        self.special = regex.compile("|".join(regex.escape(t["content"]) for t in spec["added_tokens"]) or "(?!)")
        self.library = Tokenizer.from_str(vocabulary)

    def __missing__(self, chunk: str) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[chunk] = count = sum(map(self.counts.__getitem__, self.words.findall(chunk)))
        return count

    def _count(self, text: str) -> int:
        if not _OTHER_CHARACTERS.search(text):
            # No word crosses white space, and most chunks between it have been seen before.
            return sum(map(self.__getitem__, unicodedata.normalize("NFC", text).lower().split()))
        text = self.library.normalizer.normalize_str(text)
        return sum(self.counts[text[a:b]] for _, (a, b) in self.library.pre_tokenizer.pre_tokenize_str(text))

    def count(self, text: str) -> int:
        parts = self.special.split(text) if "<" in text else [text]
        return len(parts) - 1 + sum(map(self._count, parts))


@lru_cache(maxsize=1)
def _counter(vocabulary: str) -> TokenCounter:
    """One counter for all tasks of a Python worker, so that each starts with the words of those before it."""
    return TokenCounter(vocabulary)


def text_tokens(vocabulary: str, texts: pa.Array) -> pa.Array:
    """The number of tokens of each text; a null text has none."""
    counter = _counter(vocabulary)
    return pa.array([counter.count(t.as_py() or "") for t in texts], pa.int64())


def token_counts(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text", limit: int = 2048) -> DataFrame:
    """``id_col, n_bytes, n_tokens, over_limit`` for each row.

    ``vocabulary`` is the content of a tokenizer's JSON file: a byte-level
    BPE over lower-cased words.  Special tokens that occur in a text count
    as one token each.  A null text counts as an empty one, with no tokens;
    null and repeated ids keep their rows, and other columns are ignored.
    """
    kind = docs.schema[id_col].dataType.simpleString()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), text_tokens(vocabulary, batch.column(2))], ["id", "n_bytes", "n_tokens"])

    size = F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long")
    counted = docs.select(F.col(id_col), size, F.col(text_col)).mapInArrow(count, f"id {kind}, n_bytes long, n_tokens long")
    return counted.select(F.col("id").alias(id_col), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
