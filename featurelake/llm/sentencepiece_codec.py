"""SentencePiece encoding and decoding for merge-type (BPE) vocabularies.

A text is split before each run of spaces.  No piece of such a vocabulary holds a
space after another character, so no merge crosses such a border and the chunks can
be encoded one by one.  Within a chunk, an agenda holds all adjacent symbol pairs that
form a piece and always merges the pair of the highest score, the leftmost first.
Every distinct chunk of an Arrow batch is checked once against the sentencepiece
library; a difference stops the job, as the vocabulary is then not of this type.

A null text is encoded as the empty text: only the begin and end ids.
"""

from __future__ import annotations

import codecs
import hashlib
import heapq
import os
import re
from array import array
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelake.sources.tables import read_table

SPACE = "▁"
MODEL_FILE = "piece_bpe_32k.model"
CHUNK = re.compile(" +[^ ]*")
# Distinct chunks that a task remembers, and the longest that it does.
REMEMBERED_CHUNKS, REMEMBERED_CHARS = 400_000, 48

codecs.register_error("mark_each_byte", lambda e: ("�" * (e.end - e.start), e.end))


def model_bytes(path: str | None = None) -> bytes:
    """The model file's content; by default the 32k vocabulary in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as f:
        return f.read()


class PieceCodec:
    """Encodes texts to ids and decodes ids, for one merge-type vocabulary."""

    def __init__(self, model: bytes):
        import sentencepiece

        codecs.register_error("mark_each_byte", lambda e: ("�" * (e.end - e.start), e.end))
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(self.library.get_piece_size())
        special = {i for i in ids if self.library.is_control(i) or self.library.is_unknown(i)}
        pieces = [self.library.id_to_piece(i) for i in ids]
        is_byte = [self.library.is_byte(i) for i in ids]
        self.score = {pieces[i]: self.library.get_score(i) for i in ids if i not in special and not is_byte[i]}
        self.ids = {p: array("I", [self.library.piece_to_id(p)]).tobytes() for p in self.score}
        self.byte_ids = {int(pieces[i][3:5], 16): array("I", [i]).tobytes() for i in ids if is_byte[i]}
        self.content = [
            b"" if i in special else bytes([int(pieces[i][3:5], 16)]) if is_byte[i] else pieces[i].replace(SPACE, " ").encode()
            for i in ids
        ]
        self.begin, self.end = (array("I", [i]).tobytes() for i in (self.library.bos_id(), self.library.eos_id()))
        if any(SPACE in p.lstrip(SPACE) for p in self.score):
            raise ValueError("the vocabulary has pieces that span words; its texts cannot be split at spaces")
        self.known: dict[str, bytes] = {}

    def merge(self, chunk: str) -> bytes:
        """Ids of one chunk, by merging its best adjacent pair until no pair forms a piece."""
        score = self.score
        symbols: list[str] = list(chunk)
        after = list(range(1, len(symbols) + 1))
        before = list(range(-1, len(symbols) - 1))
        agenda = []
        for i in range(len(symbols) - 1):
            pair = symbols[i] + symbols[i + 1]
            if pair in score:
                agenda.append((-score[pair], i, i + 1, pair))
        heapq.heapify(agenda)
        while agenda:
            _, left, right, pair = heapq.heappop(agenda)
            if not symbols[left] or after[left] != right or symbols[left] + symbols[right] != pair:
                continue  # one of the two has been merged since
            symbols[left], symbols[right] = pair, ""
            after[left] = following = after[right]
            if following < len(symbols):
                before[following] = left
                pair = symbols[left] + symbols[following]
                if pair in score:
                    heapq.heappush(agenda, (-score[pair], left, following, pair))
            if (previous := before[left]) >= 0:
                pair = symbols[previous] + symbols[left]
                if pair in score:
                    heapq.heappush(agenda, (-score[pair], previous, left, pair))
        return b"".join(
            self.ids[s] if s in self.ids else b"".join(self.byte_ids[b] for b in s.encode()) for s in symbols if s
        )

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers, with begin and end ids."""
        if len(self.known) > REMEMBERED_CHUNKS:
            self.known.clear()
        known, long_ones, out = self.known, {}, []
        fresh: list[str] = []
        for text in texts:
            chunks = CHUNK.findall(" " + text.replace(SPACE, " ")) if text else []
            parts = []
            for chunk in chunks:
                ids = known.get(chunk)
                if ids is None and (ids := long_ones.get(chunk)) is None:
                    ids = self.merge(chunk.replace(" ", SPACE))
                    (known if len(chunk) <= REMEMBERED_CHARS else long_ones)[chunk] = ids
                    fresh.append(chunk)
                parts.append(ids)
            out.append(self.begin + b"".join(parts) + self.end)
        self.check(fresh, {**long_ones} if long_ones else known)
        return out

    def check(self, chunks: list[str], long_ones: dict[str, bytes]) -> None:
        """Compare the ids of newly met chunks with the library's; the library adds the first space itself."""
        for start in range(0, len(chunks), 10_000):
            block = chunks[start : start + 10_000]
            own = b"".join(self.known[c] if c in self.known else long_ones[c] for c in block)
            theirs = self.library.encode([c[1:] or " " for c in block if c != " "], num_threads=1)
            if " " in block:  # the library cannot be asked for a lone first space
                own = b"".join(self.known[c] if c in self.known else long_ones[c] for c in block if c != " ")
            if array("I", chain.from_iterable(theirs)).tobytes() != own:
                raise ValueError("the ids differ from the sentencepiece library's; is this a merge-type vocabulary?")

    def decode(self, ids: bytes) -> str:
        """The text of ids: control ids are left out, and each byte that is not UTF-8 becomes U+FFFD."""
        content = self.content
        text = b"".join([content[i] for i in memoryview(ids).cast("I").tolist()]).decode("utf-8", "mark_each_byte")
        return text[1:] if text.startswith(" ") else text


def encode_documents(docs: DataFrame, model: bytes, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row per document: its key, ``ids`` (array of int) and ``decoded``, the text those ids stand for.

    Other columns of ``docs`` are left out.  Repeated rows stay; an empty table gives an empty one.
    """

    def run(batches):
        codec = PieceCodec(model)
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                part = batch.slice(start, 512)
                ids = codec.encode(part.column(1).to_pylist())
                ends = array("i", [0])
                for one in ids:
                    ends.append(ends[-1] + len(one) // 4)
                values = pa.Array.from_buffers(pa.int32(), ends[-1], [None, pa.py_buffer(b"".join(ids))])
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), lists, pa.array([codec.decode(x) for x in ids], pa.string())], names=["key", "ids", "decoded"]
                )

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    out = rows.mapInArrow(run, f"key {kind}, ids array<int>, decoded string")
    return out.withColumnRenamed("key", key)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text, for every document.

    The digests are taken in the same pass, so ids never leave the Python workers.
    """
    model = model_bytes()

    def run(batches):
        codec = PieceCodec(model)
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                part = batch.slice(start, 512)
                ids = codec.encode(part.column(1).to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0),
                        pa.array([len(x) // 4 for x in ids], pa.int64()),
                        pa.array([hashlib.sha256(x).hexdigest() for x in ids]),
                        pa.array([hashlib.sha256(codec.decode(x).encode()).hexdigest() for x in ids]),
                    ],
                    names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
                )

    return (
        read_table(spark, folder, "documents")
        .select("doc_id", "text")
        .mapInArrow(run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
    )
