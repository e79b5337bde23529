"""Packing documents into training sequences: shortest pack first over the histogram of lengths.

Documents become token pieces of at most one sequence. Packing looks only at how many pieces there are
of each length: lengths are placed from the longest down, each into the emptiest open packs it fits, and
equal packs are counted as one pattern. Pieces then find their pattern by their rank within their length.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from feedlens.llm.common import releasing, stored
from feedlens.session import ship_package

RANK_PARTS = 256
SLOTS = pa.schema([(c, pa.int64()) for c in ("length", "first_rank", "last_rank", "first_sequence", "offset")])
PIECES = "doc_id long, start long, length long, doc_tokens long, ids binary"
#: A letter, and a sign that no token shares with it.
WORD_END = "([a-z\u00df-\u00f6\u00f8-\u00ff])([!-&(-/:-@])"
#: Runs that stay as they are when text is normalised: visible characters up to U+00FF without capitals.
PLAIN = re.compile("[!-@\\[-~\u00a1-\u00bf\u00d7\u00df-\u00ff]+").fullmatch


class WordTokenizer:
    """Token ids of texts as little-endian 32-bit numbers, remembering the ids of each run between blanks.

    For tokenizers that ignore case, drop white space, and never join over it or join letters to signs other than an
    apostrophe, a text's ids are those of its runs in order; most runs repeat, so few need the tokenizer itself. So that
    more of them are equal, A-Z are lower-cased and a blank parts words from the sign behind them, but not in texts that
    may hold the name of a special token. At ``keep`` runs a new memory is begun, which takes from the
    one before what is still in use; so frequent runs stay known, and never more than twice ``keep`` are held.
    """

    def __init__(self, path: str, keep: int = 100_000):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = False
        self.keep, self.known, self.older = keep, {}, {}
        # In a byte-level vocabulary each character of a token stands for one byte of text.
        vocabulary = self.tokenizer.get_vocab()
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, dtype=np.int64)
        for token, i in vocabulary.items():
            self.token_bytes[i] = len(token.removesuffix("</w>"))

    def encode(self, texts: list[str]) -> list[bytes]:
        whole = pa.array([text.replace("\n", " ") for text in texts], pa.large_string())
        parted = pc.replace_substring_regex(pc.ascii_lower(whole), WORD_END, r"\1 \2")
        runs = pc.split_pattern(pc.if_else(pc.match_substring(whole, "<|"), whole, parted), " ")
        every = runs.flatten().dictionary_encode()
        distinct, places, ends = every.dictionary.to_pylist(), every.indices.to_numpy(), runs.offsets.to_pylist()
        missing = [run for run in distinct if run not in self.known]
        if len(self.known) + len(missing) > self.keep:
            self.older, self.known, missing = self.known, {}, distinct
        self.known.update((run, self.older[run]) for run in missing if run in self.older)
        new = [run for run in missing if run not in self.older]
        plain = [run for run in new if PLAIN(run)]
        for i in range(0, len(plain), 1000):
            self.known.update(self.encode_plain(plain[i:i + 1000]))
        new = [run for run in new if run not in self.known]
        for run, found in zip(new, self.tokenizer.encode_batch_fast(new, add_special_tokens=False)):
            self.known[run] = struct.pack(f"<{len(found.ids)}I", *found.ids)
        ids = [self.known[run] for run in distinct]
        return [b"".join(map(ids.__getitem__, places[a:b].tolist())) for a, b in zip(ends, ends[1:])]

    def encode_plain(self, runs: list[str]) -> Iterator[tuple[str, bytes]]:
        """Runs with their ids, encoded as one text, which takes half the time; none if that doesn't work out.

        The tokenizer doesn't alter plain runs, so the bytes that tokens stand for tell where each run's ids end.
        """
        text = " ".join(runs)
        if "<|" in text:
            return iter(())
        ids = np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, dtype="<u4")
        sizes = pc.binary_length(pa.array(runs)).to_numpy()
        tokens_to, runs_to = np.cumsum(self.token_bytes[ids]), np.cumsum(sizes)
        ends = np.searchsorted(tokens_to, runs_to) + 1
        if ends[-1] != len(ids) or (tokens_to[ends - 1] != runs_to).any():
            return iter(())
        data, ends = ids.tobytes(), (4 * ends).tolist()
        return zip(runs, [data[a:b] for a, b in zip([0, *ends], ends)])


@lru_cache(maxsize=1)
def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of a Python worker, which keeps what it remembers from one task to the next."""
    return WordTokenizer(path)


def token_pieces(docs: DataFrame, tokenizer_path: str, end_id: int, max_length: int) -> DataFrame:
    """Token pieces (doc_id, start, length, doc_tokens, ids) of all texts, each ended by ``end_id``.

    A document longer than a sequence is cut every ``max_length`` tokens. Null text is empty and gives
    one piece holding the end id alone. ``ids`` are little-endian unsigned 32-bit numbers.
    """
    ship_package(docs.sparkSession)
    end = end_id.to_bytes(4, "little")
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()),
                        ("doc_tokens", pa.int64()), ("ids", pa.binary())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(tokenizer_path)
        for batch in batches:
            for at in range(0, batch.num_rows, 2048):
                part = batch.slice(at, 2048)
                rows = []
                for doc_id, ids in zip(part.column(0).to_pylist(), tokenizer.encode(part.column(1).to_pylist())):
                    ids += end
                    n = len(ids) // 4
                    rows += [(doc_id, s, min(max_length, n - s), n, ids[4 * s:4 * (s + max_length)])
                             for s in range(0, n, max_length)]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)

    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(releasing(cut), PIECES)


def pack_histogram(counts: dict[int, int], max_length: int) -> list[tuple[int, list[int]]]:
    """Packing patterns (number of packs, lengths in order) that hold every length as often as counted."""
    open_packs: dict[int, list[tuple[int, tuple]]] = {}
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            space = max(open_packs, default=0)
            if space >= length:
                n, pattern = open_packs[space].pop()
                fits = min(left, n)
                if n > fits:
                    open_packs[space].append((n - fits, pattern))
                if not open_packs[space]:
                    del open_packs[space]
            else:
                # Nothing open has room: as many new packs as would hold all that is left of this length.
                space, pattern, fits = max_length, (), -(-left // (max_length // length))
            open_packs.setdefault(space - length, []).append((fits, (pattern, length)))
            left -= fits
    out = []
    for packs in open_packs.values():
        for n, pattern in packs:
            lengths = []
            while pattern:
                pattern, length = pattern
                lengths.append(length)
            out.append((n, lengths[::-1]))
    return out


def pack_pieces(pieces: DataFrame, max_length: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to a written table of pieces (doc_id, start, length, ...).

    Only counts by length reach the driver: at most ``max_length`` rows at any input size. Pieces of one
    length are ranked in ``RANK_PARTS`` parts, so a length that many documents share is not one task's.
    """
    part = F.pmod(F.xxhash64("doc_id", "start"), F.lit(RANK_PARTS))
    pieces = pieces.withColumn("_part", part)
    counted = pieces.groupBy("length", "_part").agg(F.count("*").alias("n"))
    counts = {r.length: r.n for r in counted.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    slots, first_sequence, used = [], 0, dict.fromkeys(counts, 0)
    for n, lengths in pack_histogram(counts, max_length):
        offset = 0
        for length in lengths:
            slots.append({"length": length, "first_rank": used[length], "last_rank": used[length] + n - 1,
                          "first_sequence": first_sequence, "offset": offset})
            used[length] += n
            offset += length
        first_sequence += n
    slots = pieces.sparkSession.createDataFrame(pa.Table.from_pylist(slots, SLOTS))
    before = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counted.select("length", "_part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_before"))
    in_part = Window.partitionBy("length", "_part").orderBy("doc_id", "start")
    ranked = (pieces.withColumn("_rank", F.row_number().over(in_part) - 1).join(starts, ["length", "_part"])
              .withColumn("_rank", F.col("_rank") + F.col("_before")).drop("_before", "_part"))
    return (ranked.join(F.broadcast(slots), (ranked.length == slots.length)
                        & F.col("_rank").between(F.col("first_rank"), F.col("last_rank")))
            .drop(slots["length"])
            .withColumn("sequence_id", F.col("first_sequence") + F.col("_rank") - F.col("first_rank"))
            .drop("first_sequence", "first_rank", "last_rank", "_rank"))


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int = 2, max_length: int = 4096) -> DataFrame:
    """Where each piece of each document lies: sequence, offset there, and a checksum of its ids."""
    pieces = token_pieces(docs, tokenizer_path, end_id, max_length)
    pieces = stored(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), "pieces")
    return pack_pieces(pieces, max_length).select("doc_id", "start", "length", "ids_crc32", "doc_tokens",
                                                  "sequence_id", "offset")
