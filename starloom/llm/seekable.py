"""Reader and writer for token shards: files in the Zstandard seekable format with one frame per document.

    one frame per document   little-endian token ids, compressed independently
    skippable frame          document index: bytes per token id, then each document's id and not-null flag
    skippable frame          seek table: each frame's compressed size, uncompressed size and checksum, then a footer

Any Zstandard tool can decompress a whole shard to the raw stream of token ids.
"""

from __future__ import annotations

import struct

import numpy as np
import pyarrow as pa
import xxhash
import zstandard

from starloom.llm.words import lengths_to_offsets

# Magic numbers, footer flag and table entry of the seekable format. The document index uses its own skippable magic.
_DOCUMENTS_MAGIC = 0x184D2A50
_SEEK_TABLE_MAGIC = 0x184D2A5E
_FOOTER_MAGIC = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80
_HEADER, _FOOTER = "<II", "<IBI"
_ENTRY = np.dtype([("compressed", "<u4"), ("plain", "<u4"), ("checksum", "<u4")])
_DOCUMENT = np.dtype([("id", "<i8"), ("has_id", "?")])


class ShardWriter:
    """Appends documents to an open file. The shard is not valid until ``finish`` is called."""

    def __init__(self, sink: pa.NativeFile, id_bytes: int, level: int = 3) -> None:
        self._sink, self._id_bytes = sink, id_bytes
        self._compressor = zstandard.ZstdCompressor(level=level)
        self._entries = bytearray()
        self._documents = bytearray()

    def add(self, doc_id: int | None, token_ids: np.ndarray) -> None:
        uncompressed = token_ids.astype(f"<u{self._id_bytes}").tobytes()
        self._add_frame(self._compressor.compress(uncompressed), uncompressed)
        self._documents += struct.pack("<q?", doc_id or 0, doc_id is not None)

    def finish(self) -> None:
        doc_index = bytes([self._id_bytes]) + self._documents
        self._add_frame(
            _skippable_frame(
                _DOCUMENTS_MAGIC, doc_index + struct.pack("<I", _checksum(doc_index))
            ),
            b"",
        )
        footer = struct.pack(
            _FOOTER,
            len(self._entries) // _ENTRY.itemsize,
            _HAS_CHECKSUMS,
            _FOOTER_MAGIC,
        )
        self._sink.write(_skippable_frame(_SEEK_TABLE_MAGIC, self._entries + footer))

    def _add_frame(self, frame: bytes, uncompressed: bytes) -> None:
        self._sink.write(frame)
        self._entries += struct.pack(
            "<III", len(frame), len(uncompressed), _checksum(uncompressed)
        )


class ShardReader:
    """Loads the metadata at the end of a shard, then reads frames on demand. Raises ``ValueError`` on corrupt data.

    ``doc_ids`` lists the documents in file order, and ``starts`` holds the token offset of each.
    """

    def __init__(self, source: pa.NativeFile) -> None:
        self._source = source
        self._decompressor = zstandard.ZstdDecompressor()
        self._entries = self._read_seek_table()
        self._offsets = lengths_to_offsets(self._entries["compressed"])
        frame = self._frame(len(self._entries) - 1)
        doc_index, (checksum,) = frame[struct.calcsize(_HEADER) : -4], struct.unpack(
            "<I", frame[-4:]
        )
        if _checksum(doc_index) != checksum:
            raise ValueError("The shard's list of documents is damaged")
        self._id_bytes = doc_index[0]
        documents = np.frombuffer(doc_index, _DOCUMENT, offset=1)
        self.doc_ids = pa.array(documents["id"].copy(), mask=~documents["has_id"])
        self.starts = (
            lengths_to_offsets(self._entries["plain"][:-1])[:-1] // self._id_bytes
        )

    def read(self, index: int) -> np.ndarray:
        """Return the token ids of the document at position ``index`` in the shard."""
        try:
            uncompressed = self._decompressor.decompress(self._frame(index))
        except zstandard.ZstdError as error:
            raise ValueError(f"Frame {index} of the shard is damaged") from error
        if _checksum(uncompressed) != self._entries["checksum"][index]:
            raise ValueError(f"Frame {index} of the shard is damaged")
        return np.frombuffer(uncompressed, f"<u{self._id_bytes}")

    def _read_seek_table(self) -> np.ndarray:
        footer_size = struct.calcsize(_FOOTER)
        end = max(self._source.size() - footer_size, 0)
        n_frames, flags, magic = struct.unpack(
            _FOOTER, self._source.read_at(footer_size, end).ljust(footer_size)
        )
        if (flags, magic) != (
            _HAS_CHECKSUMS,
            _FOOTER_MAGIC,
        ) or not 0 < n_frames * _ENTRY.itemsize <= end:
            raise ValueError("The shard's seek table is missing or damaged")
        return np.frombuffer(
            self._source.read_at(
                n_frames * _ENTRY.itemsize, end - n_frames * _ENTRY.itemsize
            ),
            _ENTRY,
        )

    def _frame(self, index: int) -> bytes:
        return self._source.read_at(
            self._entries["compressed"][index], self._offsets[index]
        )


def _skippable_frame(magic: int, content: bytes) -> bytes:
    return struct.pack(_HEADER, magic, len(content)) + content


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF
