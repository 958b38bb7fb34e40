"""Which tokens of two tokenizers stand for the same piece of text.

Both tokenizers read every document. Where a token of each ends at the same
byte the two are linked, and the text between such places forms a group. How
often a pair of token ids is linked in the whole corpus tells the usual
translation of a token from chance.

Two tokens that end together end in the same bytes, so one of them is the
tail of the other. The vocabularies thus bound the pairs that can ever be
linked, whatever the corpus. A minimal perfect hash gives each pair a slot in
a dense vector of counts. Every task counts into a vector of its own, the
vectors are added up in a tree, and a second pass aligns the documents again
and looks the counts up.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.llm.bpe import PATTERN, gather
from panelspark.llm.scratch import stored
from panelspark.llm.words import mix, stream
from panelspark.operators.common import ship_by_value

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
# No token of either kind reaches over a space that follows another character,
# so what stands between two such places is encoded once for a run of texts.
SPANS = re.compile(r" \s*\S*(?:[^\S ]\s*\S*)*").findall
# Characters encoded, and tokens aligned, at once. Aligning needs about 200 bytes
# for each token in every worker of an executor.
CHUNK_CHARS = 500_000
CHUNK_TOKENS = 100_000
# Slots in one part of a count vector, and vectors added up in one task.
PART_SLOTS = 1 << 16
FAN_IN = 32


class PairSlots:
    """A minimal perfect hash of pairs of ids: slots from 0, one for each pair.

    Pairs that fall on a place of their own stay there; the others try again
    in a further table. A slot is the number of taken places before it."""

    def __init__(self, a: np.ndarray, b: np.ndarray):
        keys = np.unique(a.astype(np.uint64) << np.uint64(32) | b.astype(np.uint64))
        self.tables: list[tuple[np.ndarray, np.ndarray]] = []
        self.seeds = stream(13, 64)
        rest, before = keys, 0
        while len(rest):
            place = self.place(rest, len(self.tables), 2 * len(rest))
            taken = np.bincount(place.astype(np.int64), minlength=2 * len(rest)) == 1
            self.tables.append((taken, (np.cumsum(taken) - taken + before).astype(np.int32)))
            before += int(taken.sum())
            rest = rest[~taken[place]]
        self.keys = np.zeros(len(keys), np.uint64)
        self.keys[self.find(keys)] = keys

    def place(self, keys: np.ndarray, table: int, size: int) -> np.ndarray:
        return mix(keys + self.seeds[table]) % np.uint64(size)

    def find(self, keys: np.ndarray) -> np.ndarray:
        slots = np.full(len(keys), -1)
        open_ = np.arange(len(keys))
        for number, (taken, before) in enumerate(self.tables):
            place = self.place(keys[open_], number, len(taken))
            here = taken[place]
            slots[open_[here]] = before[place[here]]
            open_ = open_[~here]
        return slots

    def of(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The slots of known pairs; the stored keys tell whether they are known."""
        keys = np.asarray(a, np.uint64) << np.uint64(32) | np.asarray(b, np.uint64)
        slots = self.find(keys)
        if len(slots) and (self.keys[slots] != keys).any():
            raise ValueError("a pair of tokens that cannot end together")
        return slots


class Tokenizers:
    """A byte-level tokenizer and one of word pieces, made from the contents of
    their files, so that tasks need no file of their own."""

    def __init__(self, byte_json: str, piece_model: bytes):
        import sentencepiece
        import tiktoken

        content = json.loads(byte_json)
        special = {token["id"] for token in content["added_tokens"]}
        shown = {character: byte for byte, character in enumerate(byte_characters())}
        ranks = {bytes(map(shown.__getitem__, token)): i for token, i in content["model"]["vocab"].items() if i not in special}
        self.a = tiktoken.Encoding("bytes", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.a_bytes = {i: token for token, i in ranks.items()}
        self.b = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        self.b_bytes = {i: self.piece_bytes(i) for i in range(self.b.get_piece_size())}
        self.space = self.b.piece_to_id("▁")

    def piece_bytes(self, i: int) -> bytes:
        piece = self.b.id_to_piece(i)
        if self.b.is_control(i) or self.b.is_unknown(i):
            return b""
        return bytes([int(piece[3:-1], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()

    def pairs(self) -> np.ndarray:
        """All pairs of ids of which one token is the tail of the other."""
        ids = [defaultdict(list), defaultdict(list)]
        for of_bytes, vocabulary in zip(ids, (self.a_bytes, self.b_bytes)):
            for i, token in vocabulary.items():
                of_bytes[token].append(i)
        found = {(i, j) for i, token in self.a_bytes.items() for k in range(len(token)) for j in ids[1].get(token[k:], ())}
        found |= {(i, j) for j, token in self.b_bytes.items() for k in range(len(token)) for i in ids[0].get(token[k:], ())}
        return np.array(sorted(found), np.int64).reshape(-1, 2)

    def encode(self, texts: list[str | None]) -> tuple[list[bytes], list[bytes]]:
        """Each text's token ids, preceded by a space, as 32-bit numbers. None
        for null and empty texts and those that the pieces don't give back."""
        found = [SPANS(" " + text) if text else [] for text in texts]
        spans = {span: number for number, span in enumerate(dict.fromkeys(chain.from_iterable(found)))}
        sizes = np.array([len(span.encode()) for span in spans], np.int64)
        a = self.a.encode_to_numpy("".join(spans)).astype(np.int64)
        a_ends = np.searchsorted(np.cumsum([len(self.a_bytes[i]) for i in a.tolist()], dtype=np.int64), np.cumsum(sizes)) + 1
        # The pieces' model adds the first space itself, but not to an empty text.
        of_b = [ids or [self.space] for ids in self.b.encode([span[1:] for span in spans], num_threads=1)]
        whole = np.array([b"".join(map(self.b_bytes.__getitem__, ids)) == span.encode() for ids, span in zip(of_b, spans)], bool)
        b = np.fromiter(chain.from_iterable(of_b), np.int64)
        b_ends = np.cumsum([*map(len, of_b)], dtype=np.int64)
        wanted = [np.fromiter(map(spans.__getitem__, text), np.int64, len(text)) for text in found]
        wanted = [text if whole[text].all() else text[:0] for text in wanted]
        bounds = np.cumsum([0, *map(len, wanted)])
        return tuple(cut(*gather(ids, np.append(0, ends), np.concatenate([*wanted, bounds[:0]]), bounds)) for ids, ends in ((a, a_ends), (b, b_ends)))


def cut(ids: np.ndarray, bounds: np.ndarray) -> list[bytes]:
    data = ids.astype("<u4").tobytes()
    return [data[4 * a : 4 * b] for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]


def byte_characters() -> list[str]:
    """The character that stands for each byte in byte-level vocabularies:
    printable ones for themselves, the others from U+0100 on, in order."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(byte) if byte in printable else chr(next(others)) for byte in range(256)]


def runs(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Consecutive rows of together about ``limit``; a larger row comes alone."""
    ends, begin = np.cumsum(sizes), 0
    while begin < len(sizes):
        end = max(begin + 1, int(np.searchsorted(ends, (ends[begin - 1] if begin else 0) + limit, "right")))
        yield begin, end
        begin = end


class Links:
    """The linked tokens of consecutive texts. ``a`` and ``b`` are the ids of
    all their tokens, ``a_rows`` and ``b_rows`` where each text begins, ``at_a``
    and ``at_b`` the places of the linked ones and ``rows`` their bounds."""

    def __init__(self, a: pa.Array, b: pa.Array, a_sizes: np.ndarray, b_sizes: np.ndarray):
        self.a, self.a_rows = flat(a)
        self.b, self.b_rows = flat(b)
        a_ends, b_ends = np.cumsum(a_sizes[self.a]), np.cumsum(b_sizes[self.b])
        ends = np.zeros((2, int(a_ends[-1]) + 1 if len(a_ends) else 1), bool)
        ends[0, a_ends], ends[1, b_ends] = True, True
        self.at_a, self.at_b = np.flatnonzero(ends[1, a_ends]), np.flatnonzero(ends[0, b_ends])
        self.rows = np.searchsorted(self.at_a, self.a_rows)

    def sums(self, values: np.ndarray) -> np.ndarray:
        """The sum of one value for each link, by text."""
        return np.diff(np.append(0, np.cumsum(values))[self.rows])

    def groups(self) -> list[str]:
        """Each text's groups of ids, as ``a1,a2|b1;a3|b2,b3``."""
        # A group's tokens of the first kind stand before those of the second.
        a_group = np.searchsorted(self.at_a, np.arange(len(self.a)))
        b_group = np.searchsorted(self.at_b, np.arange(len(self.b)))
        a_place = np.arange(len(self.a)) + np.append(0, self.at_b + 1)[a_group]
        b_place = np.arange(len(self.b)) + (self.at_a + 1)[b_group]
        ids, mark = np.zeros(len(self.a) + len(self.b), np.int64), np.full(len(self.a) + len(self.b), ord(","), np.uint8)
        ids[a_place], ids[b_place] = self.a, self.b
        mark[a_place[self.at_a]], mark[b_place[self.at_b]] = ord("|"), ord(";")
        digits = 1 + sum((ids >= 10**k).astype(np.int64) for k in range(1, 10))
        ends = np.cumsum(digits + 1)
        text = np.empty(int(ends[-1]) if len(ends) else 0, np.uint8)
        text[ends - 1] = mark
        for k in range(int(digits.max(initial=0))):
            long = digits > k
            text[ends[long] - 2 - k] = ord("0") + ids[long] // 10**k % 10
        bounds = np.append(0, ends)[self.a_rows + self.b_rows].tolist()
        return [text[a : max(a, b - 1)].tobytes().decode() for a, b in zip(bounds[:-1], bounds[1:])]


def flat(ids: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all rows in one array, and where each row begins."""
    rows = ids.to_pylist()
    return np.frombuffer(b"".join(rows), "<u4").astype(np.int64), np.cumsum([0, *map(len, rows)]) // 4


class Aligner:
    """Counts and looks up the links of a corpus. Holds only what the two
    vocabularies bound, so it can be sent to every task."""

    def __init__(self, byte_json: str, piece_model: bytes):
        self.files = byte_json, piece_model
        tokenizers = Tokenizers(*self.files)
        self.slots = PairSlots(*tokenizers.pairs().T)
        self.sizes = [np.zeros(max(vocabulary) + 1, np.int64) for vocabulary in (tokenizers.a_bytes, tokenizers.b_bytes)]
        for sizes, vocabulary in zip(self.sizes, (tokenizers.a_bytes, tokenizers.b_bytes)):
            sizes[list(vocabulary)] = [*map(len, vocabulary.values())]

    def encode(self, documents: DataFrame) -> DataFrame:
        """``doc_id, a, b``: each text's token ids in both tokenizers as
        little-endian 32-bit numbers."""
        files = self.files

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            tokenizers = Tokenizers(*files)
            for batch in batches:
                chars = pa.compute.fill_null(pa.compute.utf8_length(batch.column(1)), 0).to_numpy(zero_copy_only=False)
                for begin, end in runs(chars, CHUNK_CHARS):
                    part = batch.slice(begin, end - begin)
                    yield pa.RecordBatch.from_arrays([part.column(0), *(pa.array(ids, pa.binary()) for ids in tokenizers.encode(part.column(1).to_pylist()))], ["doc_id", "a", "b"])

        return documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(run, "doc_id bigint, a binary, b binary")

    def links(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, Links]]:
        """Ids and links of all rows of ``encode``, in runs of bounded size."""
        for batch in batches:
            for begin, end in runs(pa.compute.binary_length(batch.column(1)).to_numpy(zero_copy_only=False) // 4, CHUNK_TOKENS):
                part = batch.slice(begin, end - begin)
                yield part.column(0), Links(part.column(1), part.column(2), *self.sizes)

    def count_links(self, encoded: DataFrame) -> np.ndarray:
        """How often each pair is linked in all rows of ``encode``, by slot."""

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            from pyspark import TaskContext

            total = np.zeros(len(self.slots.keys), np.int64)
            for _, links in self.links(batches):
                total += np.bincount(self.slots.of(links.a[links.at_a], links.b[links.at_b]), minlength=len(total))
            parts = [total[i : i + PART_SLOTS].tobytes() for i in range(0, len(total), PART_SLOTS)]
            if total.any():
                yield pa.RecordBatch.from_pydict({"part": np.arange(len(parts)), "branch": np.full(len(parts), TaskContext.get().partitionId()), "counts": parts})

        def add(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
            total = sum(np.frombuffer(counts, np.int64) for counts in rows["counts"])
            return pd.DataFrame({"part": [key[0]], "branch": [key[1]], "counts": [total.tobytes()]})

        schema = "part bigint, branch bigint, counts binary"
        vectors = stored(encoded.mapInArrow(count, schema), "link-counts")
        last = vectors.agg(F.max("branch")).first()[0]
        while last:
            vectors = vectors.groupBy("part", F.floor(F.col("branch") / FAN_IN).alias("branch")).applyInPandas(add, schema)
            last //= FAN_IN
        total = np.zeros(len(self.slots.keys), np.int64)
        for row in vectors.collect():
            total[row.part * PART_SLOTS :][:PART_SLOTS] += np.frombuffer(row.counts, np.int64)
        return total

    def link_table(self, spark: SparkSession, counts: np.ndarray) -> DataFrame:
        """``a_id, b_id, n``: the linked pairs with their counts."""
        pairs = self.slots.keys[counts > 0]
        table = pd.DataFrame({"a_id": (pairs >> np.uint64(32)).astype(np.int64), "b_id": (pairs & np.uint64(0xFFFFFFFF)).astype(np.int64), "n": counts[counts > 0]})
        return spark.createDataFrame(table, "a_id bigint, b_id bigint, n bigint")

    def align(self, encoded: DataFrame, counts: np.ndarray, shown: Callable[[str], str] = str, name: str = "groups") -> DataFrame:
        """``doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum`` for every
        row of ``encode``, and as ``name`` what ``shown`` makes of its groups."""
        ids = (self.slots.keys & np.uint64(0xFFFFFFFF)).astype(np.int64)
        most = np.zeros(int(ids.max()) + 1, np.int64)
        np.maximum.at(most, ids, counts)
        is_best = counts == most[ids]

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for doc_ids, links in self.links(batches):
                slots = self.slots.of(links.a[links.at_a], links.b[links.at_b])
                figures = [np.diff(links.a_rows), np.diff(links.b_rows), np.diff(links.rows), np.diff(links.rows), links.sums(is_best[slots]), links.sums(counts[slots])]
                groups = [shown(text) if text else "" for text in links.groups()]
                yield pa.RecordBatch.from_arrays([doc_ids, *map(pa.array, figures), pa.array(groups, pa.string())], names)

        names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", name]
        return encoded.mapInArrow(run, ", ".join(f"{column} bigint" for column in names[:-1]) + f", {name} string")


def read_aligner(tokenizer_dir: str | None = None) -> Aligner:
    """The aligner of the two tokenizers in ``tokenizer_dir`` (default: the
    variable TOKENIZER_DIR). The files are read here and sent to the tasks."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, BYTE_TOKENIZER), encoding="utf-8") as vocabulary, open(os.path.join(folder, PIECE_TOKENIZER), "rb") as model:
        return Aligner(vocabulary.read(), model.read())


def align_documents(documents: DataFrame, aligner: Aligner, shown: Callable[[str], str] = str, name: str = "groups") -> DataFrame:
    """One row for every row of ``documents`` (``doc_id``, ``text``; further
    columns are ignored).

    ``n_a`` and ``n_b`` are its tokens in both tokenizers, ``groups`` their ids
    between the places where both end (``a1,a2|b1;a3|b2,b3``), ``n_groups`` the
    number of these groups and ``n_links`` that of the linked tokens, which is
    the same. ``count_sum`` adds up how often the pairs are linked in all
    ``documents``; ``n_best`` counts the links that no other partner of their
    second token has more often. A repeated row counts as often as it occurs.
    With ``shown`` and ``name``, a column ``name`` holds what the function
    ``shown`` makes of the groups instead.

    Null and empty texts, and those that one tokenizer does not give back byte
    by byte, have no tokens: zeros and an empty text. An empty table gives an
    empty result."""
    encoded = stored(aligner.encode(documents), "token-ids")
    return aligner.align(encoded, aligner.count_links(encoded), shown, name)


def document_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alignment figures of ``documents`` with a digest of the groups."""
    digest = lambda groups: hashlib.sha256(groups.encode()).hexdigest()
    return align_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), read_aligner(), digest, "groups_sha256")


ship_by_value(__name__)
