"""Pack tokenized documents into training sequences of a fixed length with little padding.

Documents longer than a sequence are cut into full sequences and a rest. The rests are packed by
length alone: a histogram of lengths is turned into packing patterns, longest lengths first, each
into the emptiest pattern that can take it. How often each pattern is used fixes which pieces
belong together, so pieces find their sequence by their rank among pieces of the same length.
The histogram has one entry for each length and is all that reaches the driver.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from revlens.llm import arrays
from revlens.session import work_dir

SEQUENCE = 2048
END_ID = 1
CACHED_WORDS = 400_000

# Marks that the tokenizer always parts from a letter before them; apostrophes may stay with it.
_MARKS = np.isin(np.arange(256), np.frombuffer(b"!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~", np.uint8))
# Lower-case letters of ASCII and Latin-1 in UTF-8.
_LETTERS = re.compile(rb"(?:[a-z]|\xc3[\x9f-\xb6\xb8-\xbf])+")
_PIECES = "doc_id long, start long, length int, ids_crc32 long, doc_tokens long"


class WordTokenizer:
    """Token ids of texts, word by word, for vocabularies that never join words across a blank
    and ignore the case of A to Z. Ids of frequent words are kept. Texts with a marker of the
    vocabulary, such as ``<|endoftext|>``, go to tokenizers whole, which gives the marker its own id.

    Most words that are not kept have plain letters only. tiktoken merges those much faster than
    tokenizers, in the same order and so with the same ids; all others go to tokenizers.
    """

    def __init__(self, definition: bytes):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_buffer(definition)
        self.known: dict[bytes, bytes] = {}
        definition = json.loads(definition)
        self.markers = [token["content"].lower().encode() for token in definition.get("added_tokens") or ()]
        self.merger, self.ids_of, self.ends = _letter_merger(definition["model"])

    def split(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[bytes]:
        """Ids of each text of a batch."""
        whole = {}
        lower = arrays.LOWER[data].tobytes()
        if any(marker in lower for marker in self.markers):
            for i, (a, b) in enumerate(zip(offsets.tolist(), offsets[1:].tolist())):
                if any(lower.find(marker, a, b) >= 0 for marker in self.markers):
                    ids = self.tokenizer.encode(data[a:b].tobytes().decode(), add_special_tokens=False).ids
                    whole[i] = np.array(ids, "<u4").tobytes()
        data = arrays.LOWER[data]
        accented = np.zeros(len(data), bool)
        accented[1:] = data[:-1] == 0xC3
        data[accented & (data < 0x9F) & (data != 0x97)] += 32
        letter = (data >= 97) & (data <= 122) | accented & (data != 0xB7)
        marks = np.flatnonzero(letter[:-1] & _MARKS[data[1:]]) + 1
        offsets = offsets + np.searchsorted(marks, offsets)
        parted = np.insert(data, marks, 0x20).tobytes()
        texts = [b"" if i in whole else parted[a:b] for i, (a, b) in enumerate(zip(offsets.tolist(), offsets[1:].tolist()))]
        return (whole.get(i, ids) for i, ids in enumerate(self.ids(texts)))

    def ids(self, texts: list[bytes]) -> Iterator[bytes]:
        """Ids of each lower-case text, as little-endian 32-bit numbers."""
        texts = [text.split() for text in texts]
        known = self.known
        unknown = {word for words in texts for word in words if word not in known}
        if len(known) + len(unknown) > CACHED_WORDS:
            # New words stay for these texts only.
            known = dict(known)
        letters = [word for word in unknown if _LETTERS.fullmatch(word)]
        known.update(zip(letters, self._merged(letters)))
        others = list(unknown.difference(letters))
        known.update(zip(others, self._encoded(others)))
        for words in texts:
            yield b"".join([known[word] for word in words])

    def _merged(self, words: list[bytes]) -> Iterator[bytes]:
        ranks = self.merger.encode_to_numpy((b"!".join(words) + b"!" if words else b"").decode())
        ids = self.ids_of[ranks].tobytes()
        at = 0
        for end in (4 * (np.flatnonzero(self.ends[ranks]) + 1)).tolist():
            yield ids[at:end]
            at = end

    def _encoded(self, words: list[bytes]) -> Iterator[bytes]:
        if not words:
            return
        encoded = self.tokenizer.encode([w.decode() for w in words], is_pretokenized=True, add_special_tokens=False)
        ids = np.array(encoded.ids, "<u4")
        of = np.array([-1 if w is None else w for w in encoded.word_ids])
        bounds = np.searchsorted(of, np.arange(len(words) + 1)).tolist()
        for a, b in zip(bounds, bounds[1:]):
            yield ids[a:b].tobytes()


def _letter_merger(model: dict):
    """A tiktoken encoder for words of plain letters that each end in ``!``, the vocabulary id of
    each of its ranks, and whether the rank ends a word."""
    import tiktoken

    # Byte-level vocabularies write a byte as its own character where it is printable, and the
    # others as the characters from 256 on.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in printable}
    byte_of |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in printable)}

    def raw(token: str) -> bytes:
        end = token.endswith("</w>")
        return bytes(byte_of[c] for c in (token[:-4] if end else token)) + b"!" * end

    vocabulary = model["vocab"]
    # A word's last letter and its end are one symbol from the start, so those merge first.
    tokens = [token for token in vocabulary if len(token.removesuffix("</w>")) == 1 and token != "!"]
    tokens.sort(key=lambda token: not token.endswith("</w>"))
    ids = {raw(token): vocabulary[token] for token in tokens}
    ids[b"!"] = vocabulary["!"]
    for merge in model["merges"]:
        left, right = merge.split(" ") if isinstance(merge, str) else merge
        if "!" not in left + right:
            ids.setdefault(raw(left + right), vocabulary[left + right])
    merger = tiktoken.Encoding("words", pat_str="[^!]+!", special_tokens={},
                               mergeable_ranks={token: rank for rank, token in enumerate(ids)})
    return merger, np.array(list(ids.values()), "<u4"), np.array([t.endswith(b"!") for t in ids])


_tokenizers: dict[int, WordTokenizer] = {}


def tokenized_pieces(docs: DataFrame, definition: bytes, length: int = SEQUENCE, keep_ids: bool = False) -> DataFrame:
    """Pieces of at most ``length`` ids that hold each id of every document once, end id included.

    ``definition`` is the content of a tokenizers file. ``keep_ids`` adds the ids as binary.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = zlib.crc32(shared.value)
        tokenizer = _tokenizers.get(key) or _tokenizers.setdefault(key, WordTokenizer(shared.value))
        end = np.array([END_ID], "<u4").tobytes()
        for batch in batches:
            for part in arrays.text_slices(batch):
                data, offsets = arrays.text_bytes(part.column("text"))
                rows = []
                for doc_id, ids in zip(part.column("doc_id").to_pylist(), tokenizer.split(data, offsets)):
                    ids += end
                    for a in range(0, len(ids), 4 * length):
                        piece = ids[a:a + 4 * length]
                        rows.append((doc_id, a // 4, len(piece) // 4, zlib.crc32(piece), len(ids) // 4, piece)[:5 + keep_ids])
                kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]
                names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "ids"][:5 + keep_ids]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

    return docs.select("doc_id", "text").mapInArrow(cut, _PIECES + (", ids binary" if keep_ids else ""))


def packing_patterns(histogram: dict[int, int], length: int = SEQUENCE) -> list[tuple[int, tuple[int, ...]]]:
    """``(uses, piece lengths)`` of each pattern for a histogram of piece lengths."""
    open_packs: dict[int, Counter] = {length: Counter()}   # free space -> patterns
    full: Counter = Counter()
    for piece in sorted(histogram, reverse=True):
        left = histogram[piece]
        while left:
            free = max((f for f, packs in open_packs.items() if packs), default=0)
            if free >= piece:
                pattern, uses = next(iter(open_packs[free].items()))
                taken = min(uses, left)
                open_packs[free][pattern] -= taken
                if taken == uses:
                    del open_packs[free][pattern]
            else:
                pattern, taken, free = (), left, length
            rest = free - piece
            (open_packs.setdefault(rest, Counter()) if rest else full)[pattern + (piece,)] += taken
            left -= taken
    patterns = full + sum(open_packs.values(), Counter())
    return [(uses, pattern) for pattern, uses in sorted(patterns.items(), reverse=True)]


def slots(patterns: Iterable[tuple[int, tuple[int, ...]]]) -> np.ndarray:
    """Rows of ``length, first rank, first sequence, offset``, sorted: where ranks of a length go."""
    rows, used, sequence = [], Counter(), 0
    for uses, pattern in patterns:
        offset = 0
        for piece in pattern:
            rows.append((piece, used[piece], sequence, offset))
            used[piece] += uses
            offset += piece
        sequence += uses
    return np.array(sorted(rows), np.int64).reshape(-1, 4)


def pack(pieces: DataFrame, length: int = SEQUENCE) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: gapless places in sequences of ``length``.

    ``pieces`` has ``doc_id``, ``start`` and ``length`` and is read several times, so it should be
    a stored table. No pieces give no rows.
    """
    spark = pieces.sparkSession
    histogram = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    places = spark.sparkContext.broadcast(slots(packing_patterns(histogram, length)))
    # Rank among pieces of a length, counted in parts so that a frequent length is no single task.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    pieces = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "start"), F.lit(parts)).cast("int"))
    counts = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("part")) - F.col("n")
    within = F.row_number().over(Window.partitionBy("length", "part").orderBy("doc_id", "start"))
    ranked = (pieces.withColumn("within", within)
              .join(counts.select("length", "part", before.alias("before")), ["length", "part"])
              .withColumn("rank", F.col("before") + F.col("within") - 1).drop("part", "before", "within"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = places.value
        # Lengths stay below 2**20 and ranks below 2**43, so both fit one sorted key.
        keys = (table[:, 0] << 43) + table[:, 1]
        for batch in batches:
            rank = batch.column("rank").to_numpy(zero_copy_only=False)
            sizes = batch.column("length").to_numpy(zero_copy_only=False).astype(np.int64)
            slot = table[np.searchsorted(keys, (sizes << 43) + rank, side="right") - 1]
            columns = [c for name, c in zip(batch.schema.names, batch.columns) if name != "rank"]
            names = [name for name in batch.schema.names if name != "rank"]
            yield pa.RecordBatch.from_arrays(
                columns + [pa.array(slot[:, 2] + rank - slot[:, 1]), pa.array(slot[:, 3])],
                names=names + ["sequence_id", "offset"])

    fields = ", ".join(f"`{n}` {t}" for n, t in ranked.drop("rank").dtypes)
    return ranked.mapInArrow(place, f"{fields}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer_file: str, length: int = SEQUENCE, keep_ids: bool = False) -> DataFrame:
    """Tokenize ``docs`` (``doc_id``, ``text``) and pack the ids into sequences.

    Null and empty texts have the end id alone. Rows that repeat a doc_id are packed each.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, "rb") as f:
        definition = f.read()
    path = work_dir(spark, "pieces")
    tokenized_pieces(docs, definition, length, keep_ids).write.parquet(path)
    return pack(spark.read.parquet(path), length).withColumn("length", F.col("length").cast("long"))


def tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of every piece of every document in sequences of 2048 tokens."""
    return pack_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"), tokenizer_path()).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")
