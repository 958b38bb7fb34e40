"""Byte-level BPE over a corpus: encode texts to token ids and decode them.

Words repeat, so each task collects the distinct words of a run of documents
and replays the vocabulary's merges on all of them at once, as a training run
would: an index leads from each mergeable pair to the places where it stands,
pairs are taken in rank order, and a merge updates only its two neighbours.
"""

from __future__ import annotations

import base64
import hashlib
import itertools
import os
import re
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from panelspark.operators.common import ship_by_value

# What is encoded separately: contractions, words, numbers, signs, white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
# A run of other characters with the space before it, or white space: no match
# of PATTERN reaches over the border of two runs. White space is listed since
# the two regular expression libraries define it differently.
BLANK = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
RUNS = re.compile(rf" ?[^{BLANK}]+|[{BLANK}]+(?![^{BLANK}])|[{BLANK}]+").findall
# Text whose distinct words are merged together, unless one text is longer.
CHUNK_CHARS = 3_000_000


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes to id, from lines of base64 text and rank."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


class Encoder:
    """Encodes texts by replaying merges over their distinct words."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.single = np.array([ranks[bytes([b])] for b in range(256)])
        self.split = regex.compile(PATTERN).findall
        halves = [(ranks[t[:i]], ranks[t[i:]], r) for t, r in ranks.items() for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks]
        a, b, merged = np.array(halves, np.int64).reshape(-1, 3).T
        order = np.argsort(a << 32 | b)
        self.pair_keys, self.pair_ranks = (a << 32 | b)[order], merged[order]
        # Tokens that can join a token of lower rank than their own.
        self.unsteady = {*a[merged < a].tolist(), *b[merged < b].tolist()}

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The token ids of each text. Runs are numbered as they come, so a
        text is held as numbers, not as strings."""
        runs: defaultdict[str, int] = defaultdict(itertools.count().__next__)
        found = [np.fromiter(map(runs.__getitem__, RUNS(text)), np.int64) for text in texts]
        words: defaultdict[str, int] = defaultdict(itertools.count().__next__)
        parts = [[words[word] for word in self.split(run)] for run in runs]
        word_ids, word_ends = self.replay([word.encode() for word in words])
        in_run = np.fromiter(itertools.chain.from_iterable(parts), np.int64)
        run_ids, run_ends = gather(word_ids, word_ends, in_run, np.cumsum([0, *map(len, parts)]))
        return [gather(run_ids, run_ends, f, np.array([0, len(f)]))[0] for f in found]

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))

    def merged(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Ids of the tokens that ``a`` and ``b`` form together, or -1."""
        key = (a << 32) + b
        at = np.minimum(np.searchsorted(self.pair_keys, key), len(self.pair_keys) - 1)
        return np.where((self.pair_keys[at] == key) & (a >= 0) & (b >= 0), self.pair_ranks[at], -1)

    def replay(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in one array, and where each word begins and ends.
        A word that is a token itself stays whole."""
        data = np.frombuffer(b"\0".join([*words, b""]), np.uint8)  # a gap after each word
        gaps = np.cumsum([len(word) + 1 for word in words], dtype=np.int64) - 1
        begins = np.append(0, gaps + 1)[:-1]
        ids = self.single[data] if len(data) else np.empty(0, np.int64)
        ids[gaps] = -1
        for number, word in enumerate(words):
            whole = self.ranks.get(word)
            if whole is not None:
                ids[begins[number] : gaps[number]] = -1
                ids[begins[number]] = whole
        pair = np.append(self.merged(ids[:-1], ids[1:]), -1) if len(ids) else ids
        order = np.argsort(pair, kind="stable")
        order = order[np.searchsorted(pair[order], 0) :]
        present, edges = np.unique(pair[order], return_index=True)
        index = defaultdict(list, {rank: part.tolist() for rank, part in zip(present.tolist(), np.split(order, edges[1:])) if len(part)})
        left, right = np.arange(-1, len(ids) - 1), np.arange(1, len(ids) + 1)
        rank, last = 0, int(self.pair_ranks.max())
        while rank <= last:
            if rank not in index:
                rank += 1
                continue
            places = np.unique(np.array(index.pop(rank)))
            places = places[pair[places] == rank]
            if not len(places):
                continue
            if rank in self.unsteady:
                # A lower rank may arise and goes first: one merge in each word at a time.
                _, first = np.unique(np.searchsorted(gaps, places), return_index=True)
                if len(first) < len(places):
                    index[rank] = np.delete(places, first).tolist()
                    places = places[first]
            # Of pairs that overlap, as in "aaa", every second one merges, from the left.
            apart = np.append(True, right[places[:-1]] != places[1:])
            if not apart.all():
                number = np.arange(len(places))
                places = places[(number - np.maximum.accumulate(np.where(apart, number, 0))) % 2 == 0]
            after = right[places]
            beyond = right[after]
            ids[places], ids[after], pair[after] = rank, -1, -1
            right[places], left[beyond] = beyond, places
            before = left[places]
            at = np.concatenate([places, before])
            new = self.merged(ids[at], ids[np.concatenate([beyond, places])])
            pair[at] = new
            formed = new >= 0
            for r, place in zip(new[formed].tolist(), at[formed].tolist()):
                index[r].append(place)
            if formed.any():
                rank = min(rank, int(new[formed].min()))
        kept = ids >= 0
        return ids[kept].astype("<u4"), np.append(0, np.cumsum(kept)[gaps])


def gather(values: np.ndarray, ends: np.ndarray, wanted: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Join the slices ``values[ends[i]:ends[i + 1]]`` of all ``wanted`` ``i``;
    also returns where the groups that begin at ``bounds`` begin now."""
    begins, sizes = ends[wanted], ends[wanted + 1] - ends[wanted]
    total = np.append(0, np.cumsum(sizes))
    return values[np.arange(total[-1]) + np.repeat(begins - total[:-1], sizes)], total[bounds]


def encode_documents(documents: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``doc_id, tokens, decoded`` for every row of ``documents`` (``doc_id``,
    ``text``; further columns are ignored): the token ids as little-endian
    32-bit numbers and the bytes they decode to. Null and empty texts have no
    tokens."""
    return documents.select("doc_id", "text").mapInArrow(_coder(ranks, lambda tokens, decoded: [tokens, list(decoded)]), "doc_id bigint, tokens binary, decoded binary")


def encode_only(documents: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``doc_id, tokens`` as ``encode_documents`` returns them, without the
    work and memory of decoding them again."""
    return documents.select("doc_id", "text").mapInArrow(_coder(ranks, lambda tokens, decoded: [tokens]), "doc_id bigint, tokens binary")


def encoding_digests(documents: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256``: size and digests of
    what ``encode_documents`` returns, taken where the tokens are made."""

    def digests(tokens: list[bytes], decoded: Iterator[bytes]) -> list[list]:
        return [[len(t) // 4 for t in tokens], [hashlib.sha256(t).hexdigest() for t in tokens], [hashlib.sha256(d).hexdigest() for d in decoded]]

    return documents.select("doc_id", "text").mapInArrow(_coder(ranks, digests), "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string")


def _coder(ranks: dict[bytes, int], columns: Callable) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(ranks)
        for batch in batches:
            begin = 0
            lengths = np.cumsum(pa.compute.fill_null(pa.compute.utf8_length(batch.column(1)), 0).to_numpy(zero_copy_only=False))
            while begin < len(batch):
                end = max(begin + 1, int(np.searchsorted(lengths, (lengths[begin - 1] if begin else 0) + CHUNK_CHARS, "right")))
                encoded = encoder.encode([t or "" for t in batch.column(1).slice(begin, end - begin).to_pylist()])
                made = columns([ids.tobytes() for ids in encoded], map(encoder.decode, encoded))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(begin, end - begin), *map(pa.array, made)], names=["doc_id", *"abc"[: len(made)]])
                begin = end

    return run


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts and digests of ``documents`` in the multilingual
    vocabulary of ``tokenizer_dir`` (default: the variable TOKENIZER_DIR)."""
    ranks = read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE))
    return encoding_digests(spark.read.parquet(f"{data_dir}/documents.parquet"), ranks)


ship_by_value(__name__)
