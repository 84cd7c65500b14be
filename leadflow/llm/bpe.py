"""Byte-pair encoding and decoding with batched numpy merge rounds.

The words of many documents are encoded together.  Their symbols lie in one
flat array; each round finds every word's lowest-ranked pair and merges all
its occurrences at once.  A pair is looked up by binary search over the
sorted keys of all merges, and only pairs touched by a merge are looked up
again.  Words occurring several times in a batch are merged once.

The vocabulary is a public tokenizer file of the kind "BPE with word ends":
texts are normalised to NFC and lower case, split into letters, single
digits and runs of other marks, and white space is dropped.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

NO_PAIR = np.iinfo(np.int32).max
SLICE_ITEMS = 4_000_000


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    stand_in = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(stand_in)) for b in range(256)]


def vocabulary(path: str | None = None) -> dict:
    """Lookup tables of a vocabulary file; by default word_bpe_49k.json in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        spec = json.load(file)
    vocab: dict[str, int] = spec["model"]["vocab"]
    end = spec["model"]["end_of_word_suffix"]
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    names = [""] * (max([*vocab.values(), *special.values()]) + 1)
    for token, i in [*vocab.items(), *special.items()]:
        names[i] = token
    pairs = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
    keys = np.array([vocab[a] * len(names) + vocab[b] for a, b in pairs], np.int64)
    order = np.argsort(keys)
    return {
        "special": special, "names": names, "pattern": spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"],
        "inner": np.array([vocab[c] for c in byte_symbols()], np.int32),
        "last": np.array([vocab[c + end] for c in byte_symbols()], np.int32),
        "keys": keys[order], "ranks": order.astype(np.int32),
        "product": np.array([vocab[a + b] for a, b in pairs], np.int32),
    }


class WordBpe:
    """Encoder and decoder over the tables that ``vocabulary`` returns."""

    def __init__(self, tables: dict):
        self.special, self.size = tables["special"], len(tables["names"])
        self.names = pa.array(tables["names"], pa.string())
        self.special_split = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.words = regex.compile(tables["pattern"].replace(r"\s", r"\p{White_Space}"))
        self.inner, self.last = tables["inner"], tables["last"]
        self.keys, self.ranks, self.product = tables["keys"], tables["ranks"], tables["product"]

    def rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left.astype(np.int64) * self.size + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.ranks[at], NO_PAIR)

    def merge(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all words in one array, and where each word starts in it."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        flat = np.frombuffer(b"".join(words), np.uint8)
        ends = np.cumsum(sizes)
        symbol = self.inner[flat]
        symbol[ends - 1] = self.last[flat[ends - 1]]
        word = np.repeat(np.arange(len(words)), sizes)
        rank = np.full(len(symbol), NO_PAIR, np.int32)
        rank[:-1] = np.where(word[:-1] == word[1:], self.rank_of(symbol[:-1], symbol[1:]), NO_PAIR)
        done = []
        while len(symbol):
            first = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            best = np.minimum.reduceat(rank, first)
            sizes = np.diff(np.r_[first, len(word)])
            low = np.repeat(best, sizes)
            settled = low == NO_PAIR
            if settled.any():
                done.append((word[settled], symbol[settled]))
                symbol, word, rank, low = (x[~settled] for x in (symbol, word, rank, low))
                if not len(symbol):
                    break
            at = np.flatnonzero(rank == low)
            # In a run like "aaa" the pair matches at neighbouring places; every second one counts.
            run = np.flatnonzero(np.r_[True, np.diff(at) != 1])
            at = at[(np.arange(len(at)) - np.repeat(run, np.diff(np.r_[run, len(at)]))) % 2 == 0]
            symbol[at] = self.product[rank[at]]
            keep = np.ones(len(symbol), bool)
            keep[at + 1] = False
            at = at - np.arange(len(at))
            symbol, word, rank = symbol[keep], word[keep], rank[keep]
            changed = np.concatenate([at, at[at > 0] - 1])
            inside = changed[changed < len(word) - 1]
            rank[changed] = NO_PAIR
            inside = inside[word[inside] == word[inside + 1]]
            rank[inside] = self.rank_of(symbol[inside], symbol[inside + 1])
        word = np.concatenate([w for w, _ in done]) if done else np.empty(0, np.int64)
        order = np.argsort(word, kind="stable")
        tokens = np.concatenate([s for _, s in done])[order] if done else np.empty(0, np.int32)
        return tokens, np.r_[0, np.cumsum(np.bincount(word, minlength=len(words)))]

    def split(self, text: str) -> list[str]:
        """The words of a text; a special token's own string stays one word."""
        if any(name in text for name in self.special):
            return [w for part in self.special_split.split(text)
                    for w in ([part] if part in self.special else self.split_plain(part))]
        return self.split_plain(text)

    def split_plain(self, text: str) -> list[str]:
        # Lower-casing is by character: a final capital sigma gets no special form.
        return self.words.findall(unicodedata.normalize("NFC", text).replace("Σ", "σ").lower())

    def encode(self, texts: list[str | None]) -> pa.ListArray:
        """Token ids of each text; null and empty texts have none."""
        number: dict[str, int] = {}
        places, counts = [], []
        for text in texts:
            words = self.split(text) if text else []
            places.append(np.fromiter((number.setdefault(w, len(number)) for w in words), np.int64, len(words)))
            counts.append(len(words))
        distinct = list(number)
        tokens, starts = self.merge([w.encode() for w in distinct])
        for name in self.special.keys() & number.keys():
            i = number[name]
            tokens[starts[i]] = self.special[name]
        sizes = np.diff(starts)
        for name in self.special.keys() & number.keys():
            sizes[number[name]] = 1
        place = np.concatenate(places) if places else np.empty(0, np.int64)
        n = sizes[place]
        ends = np.cumsum(n)
        source = np.repeat(starts[place] - (ends - n), n) + np.arange(ends[-1] if len(ends) else 0)
        upto = np.r_[0, ends][np.r_[0, np.cumsum(counts)].astype(np.int64)]
        return pa.ListArray.from_arrays(pa.array(upto, pa.int32()), pa.array(tokens[source], pa.int32()))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Each row's token strings joined by a space, word ends included; an unknown id is an error."""
        names = self.names.take(ids.flatten())
        offsets = pa.array(np.r_[0, np.cumsum(lengths(ids))], pa.int32())
        return pc.binary_join(pa.ListArray.from_arrays(offsets, names), " ")


def lengths(column: pa.Array) -> np.ndarray:
    """Bytes of each text, or items of each list; 0 for null."""
    size = pc.list_value_length if pa.types.is_list(column.type) else pc.binary_length
    return pc.fill_null(size(column), 0).to_numpy(zero_copy_only=False)


def slices(batch: pa.RecordBatch, column: str, items: int = SLICE_ITEMS) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that a slice holds about ``items`` bytes or list items, or one longer row."""
    sizes = np.cumsum(lengths(batch[column]), dtype=np.int64)
    start = 0
    while start < batch.num_rows:
        base = sizes[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(sizes, base + items)))
        yield batch.slice(start, end - start)
        start = end


def _with_column(df: DataFrame, name: str, kind: T.DataType, column: str, tables: dict, make) -> DataFrame:
    """``df`` with column ``name`` that ``make(coder, slice of column)`` computes."""
    fields = [f for f in df.schema.fields if f.name != name]
    others = [f.name for f in fields]
    shared = df.sparkSession.sparkContext.broadcast(tables)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = WordBpe(shared.value)
        for batch in batches:
            for part in slices(batch, column):
                yield pa.RecordBatch.from_arrays([*[part[c] for c in others], make(coder, part[column])], [*others, name])

    return df.mapInArrow(run, T.StructType([*fields, T.StructField(name, kind)]))


def encode_texts(docs: DataFrame, tables: dict, text_col: str = "text", ids_col: str = "ids") -> DataFrame:
    """``docs`` with an array of token ids; null and empty texts get an empty array.

    ``tables`` is what ``vocabulary`` returns: the driver reads the file, so
    executors need no copy.  A column named ``ids_col`` is replaced.
    """
    return _with_column(docs, ids_col, T.ArrayType(T.IntegerType()), text_col, tables,
                        lambda coder, column: coder.encode(column.to_pylist()))


def decode_ids(encoded: DataFrame, tables: dict, ids_col: str = "ids", text_col: str = "decoded") -> DataFrame:
    """``encoded`` with the text that its token ids spell; a null array spells the empty text."""
    return _with_column(encoded, text_col, T.StringType(), ids_col, tables, lambda coder, column: coder.decode(column))
