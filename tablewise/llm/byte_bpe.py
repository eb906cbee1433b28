"""Byte-level BPE token ids of whole texts, and texts from token ids.

Both directions run as DuckDB queries inside each Spark task.  Encoding
starts from one row per word and byte position, joins neighbouring tokens to
the merge table and contracts each word's leftmost pair of the smallest rank,
in a recursive query, until no pair of any word can merge.  Decoding joins
token ids to the vocabulary and concatenates the bytes in token order.

A text is first cut into words by the vocabulary's split pattern.  Words
recur, so each task keeps the ids of words it has met, in a table of bounded
size; a word never depends on its neighbours.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from tablewise.llm.corpus import read_corpus
from tablewise.llm.texts import range_hashes, release_memory, small_batches, text_buffer
from tablewise.shipping import ship_package

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
KEPT_WORDS = 500_000
WORDS_PER_QUERY = 10_000
LONG_WORD = 64

# First bytes of the white-space characters outside ASCII, and of others.
_MAYBE_SPACE = [0xC2, 0xE1, 0xE2, 0xE3]
_POSITION_BITS = 32

_MERGE_QUERY = f"""
WITH RECURSIVE state(step, word, pos, tok, nxt) AS (
    SELECT 0, word, pos, tok, nxt FROM start
    UNION ALL
    (WITH best AS (
        SELECT word, min((merged::BIGINT << {_POSITION_BITS}) + pos) AS code
        FROM state JOIN merges ON tok = lhs AND nxt = rhs
        GROUP BY word
    ), pair AS (
        SELECT word, (code >> {_POSITION_BITS})::INTEGER AS merged,
               (code & {(1 << _POSITION_BITS) - 1})::INTEGER AS spot
        FROM best
    ), contraction AS (
        SELECT state.word, merged, spot, state.nxt AS after
        FROM state JOIN pair ON state.word = pair.word AND state.pos = pair.spot + 1
    )
    SELECT step + 1, state.word,
           CASE WHEN pos > spot THEN pos - 1 ELSE pos END,
           CASE WHEN pos = spot THEN merged ELSE tok END,
           CASE WHEN pos = spot THEN after WHEN pos = spot - 1 THEN merged ELSE nxt END
    FROM state JOIN contraction ON state.word = contraction.word
    WHERE pos <> spot + 1)
)
SELECT step, word, pos, tok FROM state
"""
# Keeps only the latest row of each position, so a word of any length takes
# room once, not once a step; slower for short words.
_LONG_WORD_QUERY = _MERGE_QUERY.replace("nxt) AS (", "nxt) USING KEY (word, pos) AS (", 1).replace("UNION ALL", "UNION")

_DECODE_QUERY = """
SELECT text, list(packed ORDER BY pos, part) AS packed
FROM ids JOIN vocabulary USING (tok)
GROUP BY text
ORDER BY text
"""


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """Token bytes and ranks of a ``.tiktoken`` file.  ``path`` is the file
    or its folder; by default the folder that TOKENIZER_DIR names."""
    path = path or os.environ["TOKENIZER_DIR"]
    if os.path.isdir(path):
        path = os.path.join(path, RANKS_FILE)
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def merge_table(ranks: dict[bytes, int]) -> pa.Table:
    """Every pair of tokens that together spell a token."""
    rows = [(ranks[token[:i]], ranks[token[i:]], rank)
            for token, rank in ranks.items() for i in range(1, len(token))
            if token[:i] in ranks and token[i:] in ranks]
    columns = np.array(rows, dtype=np.int32).reshape(-1, 3).T
    return pa.table(dict(zip(("lhs", "rhs", "merged"), columns)))


def packed_vocabulary(ranks: dict[bytes, int]) -> pa.Table:
    """The bytes of each token, seven to a number: the lowest byte holds how
    many there are.  Longer tokens take several rows."""
    rows = [(rank, part // 7, int.from_bytes(bytes([len(token[part:part + 7])]) + token[part:part + 7], "little"))
            for token, rank in ranks.items() for part in range(0, len(token), 7)]
    tok, part, packed = zip(*rows)
    return pa.table({"tok": pa.array(tok, pa.int32()), "part": pa.array(part, pa.int32()),
                     "packed": pa.array(packed, pa.uint64())})


def _hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return range_hashes(data.astype(np.uint64) + np.uint64(1), starts, ends)


def slices(raw: bytes, ends: list[int]) -> list[bytes]:
    return [raw[a:b] for a, b in zip([0, *ends[:-1]], ends)]


class KnownWords:
    """Token ids of words already met, by a 64-bit hash of their bytes.

    Sorted arrays hold some 30 bytes a word, and whole batches are looked up
    at once.
    """

    def __init__(self):
        self.hashes = np.zeros(0, dtype=np.uint64)
        self.starts = np.zeros(0, dtype=np.int64)
        self.counts = np.zeros(0, dtype=np.int64)
        self.ids = np.zeros(0, dtype=np.uint32)

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place of each hash, and whether it is there."""
        place = np.searchsorted(self.hashes, hashes)
        place[place == len(self.hashes)] = 0
        return place, self.hashes[place] == hashes if len(self.hashes) else np.zeros(len(hashes), dtype=bool)

    def add(self, hashes: np.ndarray, ids: list[bytes]) -> None:
        """Take up new hashes, all different."""
        counts = np.fromiter((len(i) // 4 for i in ids), np.int64, len(ids))
        starts = len(self.ids) + np.cumsum(counts) - counts
        order = np.argsort(hashes)
        at = np.searchsorted(self.hashes, hashes[order])
        self.hashes = np.insert(self.hashes, at, hashes[order])
        self.starts = np.insert(self.starts, at, starts[order])
        self.counts = np.insert(self.counts, at, counts[order])
        self.ids = np.concatenate([self.ids, np.frombuffer(b"".join(ids), "<u4")])

    def ids_at(self, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the words at these places, one after the other, and how many
        each has."""
        counts = self.counts[place]
        before = np.cumsum(counts) - counts
        return self.ids[np.repeat(self.starts[place] - before, counts) + np.arange(counts.sum())], counts


def pieces(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where texts can be cut without cutting a word: at their starts and at
    spaces that a visible character follows.  Characters that may be white
    space outside ASCII are not cut off."""
    visible = (data > 32) & ~np.isin(data, _MAYBE_SPACE)
    cut = np.zeros(len(data), dtype=bool)
    cut[:-1] = (data[:-1] == 32) & visible[1:]
    inner = offsets[(offsets > 0) & (offsets < len(data))]
    cut[inner - 1] = False
    cut[offsets[:-1][np.diff(offsets) > 0]] = True
    return np.flatnonzero(cut)


class Codec:
    """Encodes and decodes columns of texts with one vocabulary."""

    def __init__(self, ranks: dict[bytes, int], merges: pa.Table):
        self.ranks = ranks
        self.merges = merges
        self.pattern = regex.compile(SPLIT_PATTERN)
        self.known = KnownWords()

    @cached_property
    def encoder(self) -> duckdb.DuckDBPyConnection:
        db = duckdb.connect(config={"threads": 1, "memory_limit": "1GB"})
        db.register("merge_rows", self.merges)
        db.execute("CREATE TABLE merges AS SELECT * FROM merge_rows")
        return db

    @cached_property
    def decoder(self) -> duckdb.DuckDBPyConnection:
        db = duckdb.connect(config={"threads": 1, "memory_limit": "1GB"})
        db.register("token_rows", packed_vocabulary(self.ranks))
        db.execute("CREATE TABLE vocabulary AS SELECT * FROM token_rows")
        return db

    def rest(self) -> None:
        """Give back what only a running task needs.  Idle Python workers live
        on beside those of later stages; the word table stays."""
        for name in ("encoder", "decoder"):
            if name in self.__dict__:
                self.__dict__.pop(name).close()
        release_memory()

    @cached_property
    def byte_tokens(self) -> np.ndarray:
        return np.array([self.ranks[bytes([b])] for b in range(256)], dtype=np.int32)

    def _merge(self, words: list[bytes], query: str) -> list[bytes]:
        """Ids of words that are no tokens themselves."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        tokens = self.byte_tokens[np.frombuffer(b"".join(words), np.uint8)]
        firsts = np.cumsum(lengths) - lengths
        following = np.append(tokens[1:], -1).astype(np.int32)
        following[firsts + lengths - 1] = -1
        start = pa.table({"word": np.repeat(np.arange(len(words), dtype=np.int32), lengths),
                          "pos": (np.arange(len(tokens)) - np.repeat(firsts, lengths)).astype(np.int32),
                          "tok": tokens, "nxt": following})
        self.encoder.register("start", start)
        states = self.encoder.sql(query).to_arrow_table()
        step, word, pos, tok = (states.column(c).to_numpy() for c in ("step", "word", "pos", "tok"))
        # What a word's last step left are its tokens.
        last = np.zeros(len(words), dtype=step.dtype)
        np.maximum.at(last, word, step)
        final = step == last[word]
        word, pos, tok = word[final], pos[final], tok[final]
        order = np.argsort((word.astype(np.int64) << _POSITION_BITS) + pos)
        return slices(tok[order].astype("<u4").tobytes(),
                      (4 * np.cumsum(np.bincount(word, minlength=len(words)))).tolist())

    def _learn(self, new: list[bytes], hashes: np.ndarray) -> None:
        """Take up the ids of new pieces, word by word."""
        cut = [[text] if text.isalpha() or text[0] == " " and text[1:].isalpha() else self.pattern.findall(text)
               for text in (piece.decode() for piece in new)]
        words = list({word for piece in cut for word in piece})
        raw = [word.encode() for word in words]
        data = np.frombuffer(b"".join(raw), np.uint8)
        ends = np.cumsum(np.fromiter(map(len, raw), np.int64, len(raw)))
        word_hashes = _hashes(data, np.concatenate([[0], ends[:-1]]), ends)
        there = self.known.find(word_hashes)[1]
        fresh = [word for word, old in zip(raw, there.tolist()) if not old]
        tokens = [self.ranks.get(word) for word in fresh]
        unmerged = [word for word, token in zip(fresh, tokens) if token is None]
        merged = {}
        for query, some in ((_MERGE_QUERY, [word for word in unmerged if len(word) <= LONG_WORD]),
                            (_LONG_WORD_QUERY, [word for word in unmerged if len(word) > LONG_WORD])):
            for at in range(0, len(some), WORDS_PER_QUERY):
                part = some[at:at + WORDS_PER_QUERY]
                merged.update(zip(part, self._merge(part, query)))
        self.known.add(word_hashes[~there], [
            merged[word] if token is None else token.to_bytes(4, "little") for word, token in zip(fresh, tokens)])
        # Pieces of several words are kept as well.
        mixed = [i for i, piece in enumerate(cut) if len(piece) > 1]
        place = dict(zip(words, self.known.find(word_hashes)[0].tolist()))
        rows = np.array([place[word] for i in mixed for word in cut[i]], dtype=np.int64)
        ids, counts = self.known.ids_at(rows)
        sizes = np.fromiter((len(cut[i]) for i in mixed), np.int64, len(mixed))
        ends = 4 * np.concatenate([[0], np.cumsum(counts)])[np.cumsum(sizes)]
        self.known.add(hashes[mixed], slices(ids.tobytes(), ends.tolist()))

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Token ids of each text, as little-endian unsigned 32-bit integers."""
        data, offsets = text_buffer(texts)
        if len(self.known.hashes) > KEPT_WORDS:
            self.known = KnownWords()
        starts = pieces(data, offsets)
        ends = np.append(starts[1:], len(data))
        hashes, first, piece = np.unique(_hashes(data, starts, ends), return_index=True, return_inverse=True)
        place, there = self.known.find(hashes)
        if not there.all():
            raw, rows = data.tobytes(), first[~there]
            self._learn([raw[a:b] for a, b in zip(starts[rows].tolist(), ends[rows].tolist())], hashes[~there])
            place = self.known.find(hashes)[0]
        ids, counts = self.known.ids_at(place[piece])
        upto = np.concatenate([[0], np.cumsum(counts)])
        return slices(ids.tobytes(), (4 * upto[np.searchsorted(starts, offsets[1:])]).tolist())

    def decode(self, texts: list[bytes]) -> list[bytes]:
        """The bytes that each text's packed token ids stand for."""
        counts = np.fromiter((len(ids) // 4 for ids in texts), np.int64, len(texts))
        if not counts.sum():
            return [b""] * len(texts)
        tokens = np.frombuffer(b"".join(texts), "<u4").astype(np.int32)
        self.decoder.register("ids", pa.table({
            "text": np.repeat(np.arange(len(texts), dtype=np.int32), counts),
            "pos": np.arange(len(tokens), dtype=np.int32), "tok": tokens}))
        found = self.decoder.sql(_DECODE_QUERY).to_arrow_table().combine_chunks()
        lists = found.column("packed").chunk(0)
        numbers = lists.flatten().to_numpy().view(np.uint8).reshape(-1, 8)
        sizes = np.zeros(len(texts), dtype=np.int64)
        starts = lists.offsets.to_numpy()[:-1] - lists.offsets[0].as_py()
        sizes[found.column("text").to_numpy()] = np.add.reduceat(numbers[:, 0].astype(np.int64), starts)
        return slices(numbers[:, 1:][np.arange(7) < numbers[:, :1]].tobytes(), np.cumsum(sizes).tolist())


_codecs: dict[str, Codec] = {}


@contextmanager
def _codec(key: str, shared) -> Iterator[Codec]:
    """The worker's codec for a vocabulary; its word table outlives a task."""
    if key not in _codecs:
        _codecs.clear()
        _codecs[key] = Codec(*shared.value)
    try:
        yield _codecs[key]
    finally:
        _codecs[key].rest()


def _share(spark: SparkSession, vocabulary: str | None):
    """Send the vocabulary, whose size the file bounds, to all workers."""
    ship_package(spark)
    ranks = read_ranks(vocabulary)
    return f"{vocabulary}:{len(ranks)}", spark.sparkContext.broadcast((ranks, merge_table(ranks)))


def encode(docs: DataFrame, vocabulary: str | None = None, id_col: str = "doc_id",
           text_col: str = "text", and_back: bool = False) -> DataFrame:
    """Token ids of every text: ``id_col`` and ``token_ids``, the ids packed
    as little-endian unsigned 32-bit integers.  With ``and_back``, the same
    Python workers also decode the ids into ``decoded``, as ``decode`` would.

    A null text counts as empty and gives no ids.  Repeated rows and null ids
    are kept; other columns of ``docs`` are left out.
    """
    key, shared = _share(docs.sparkSession, vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with _codec(key, shared) as codec:
            for batch in batches:
                for part in small_batches(batch, "text"):
                    ids = codec.encode(part.column("text"))
                    columns = {"id": part.column("id"), "token_ids": pa.array(ids, pa.binary())}
                    if and_back:
                        columns["decoded"] = pa.array(codec.decode(ids), pa.binary())
                    yield pa.record_batch(columns)

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    schema = f"id {kind}, token_ids binary" + (", decoded binary" if and_back else "")
    return rows.mapInArrow(run, schema).withColumnRenamed("id", id_col)


def decode(encoded: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Add ``decoded``, the bytes that each row's ``token_ids`` stand for.
    Null ids give no bytes."""
    key, shared = _share(encoded.sparkSession, vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with _codec(key, shared) as codec:
            for batch in batches:
                for part in small_batches(batch, "token_ids", 2_000_000):
                    decoded = codec.decode([ids or b"" for ids in part.column("token_ids").to_pylist()])
                    yield pa.record_batch([*part.columns, pa.array(decoded, pa.binary())],
                                          names=[*part.schema.names, "decoded"])

    rows = encoded.drop("decoded")
    return rows.mapInArrow(run, StructType([*rows.schema, StructField("decoded", BinaryType())]))


def token_digests(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Per document, the number of token ids, SHA-256 digests of the ids and
    of the text decoded from them, and the ids.  The second digest equals that
    of the text itself."""
    return encode(docs, vocabulary, and_back=True).select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token digests of all documents."""
    return token_digests(read_corpus(spark, data_dir)).drop("token_ids")
