"""File format for fixed-width, bit-packed token ids. All numbers are little-endian.

blocks          ids of ``bits`` bits each, LSB first; all but the last hold ``block_ids`` ids
block offsets   start byte offset of each block, then the end offset of the last, as uint64
documents       per document: id as int64, non-null flag, and end token offset as int64
footer          magic bytes, ``bits``, ``block_ids``, block count and document count
"""

from __future__ import annotations

import struct
from collections.abc import Sequence
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs

MAGIC = b"TOKBITS1"
# Must be a multiple of 8 so that blocks are byte-aligned at any bit width.
BLOCK_IDS = 4096
_FOOTER_FORMAT = "<8sIIQQ"
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("end", "<i8")])


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Pack ids into ``bits`` bits each, zero-padding the output to a byte boundary."""
    if len(ids) and int(ids.max()) >> bits:
        raise ValueError(f"id {ids.max()} does not fit in {bits} bits")
    bit_array = np.unpackbits(
        np.ascontiguousarray(ids, "<u4").view(np.uint8), bitorder="little"
    )
    return np.packbits(bit_array.reshape(-1, 32)[:, :bits], bitorder="little").tobytes()


def unpack(packed: bytes, bits: int, count: int) -> np.ndarray:
    """Unpack the first ``count`` ids.

    Each group of eight ids occupies exactly ``bits`` bytes, so eight strided reads cover all ids.
    """
    n_groups = -(-count // 8)
    padded = packed.ljust((n_groups + 1) * bits + 8, b"\0")
    ids = np.empty((n_groups, 8), "<u4")
    for lane in range(8):
        byte_offset, shift = divmod(lane * bits, 8)
        lane_values = np.ndarray(
            n_groups, "<u8", padded, offset=byte_offset, strides=bits
        )
        ids[:, lane] = (lane_values >> np.uint64(shift)) & np.uint64(2**bits - 1)
    return ids.ravel()[:count]


def resolve_uri(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style URI (unescaped, with a scheme) to an Arrow file system and path."""
    return fs.FileSystem.from_uri(quote(uri, safe="/:@"))


class TokenWriter:
    """Streaming token file writer that buffers only the document index and one partial block."""

    def __init__(self, stream: pa.NativeFile, bits: int):
        self._stream, self._bits = stream, bits
        self._pending = np.empty(0, "<u4")
        self._documents = []
        self.n_tokens = self.n_documents = 0

    def add(
        self, doc_ids: Sequence[int | None], ids: np.ndarray, end_offsets: np.ndarray
    ) -> None:
        """Append documents, given their concatenated token ``ids`` and ``end_offsets``."""
        index = np.empty(len(doc_ids), _DOCUMENT_DTYPE)
        index["doc_id"] = [doc_id or 0 for doc_id in doc_ids]
        index["has_id"] = [doc_id is not None for doc_id in doc_ids]
        index["end"] = end_offsets + self.n_tokens
        self._documents.append(index)
        self.n_tokens += len(ids)
        self.n_documents += len(index)

        buffered_ids = np.concatenate([self._pending, ids])
        flush_count = len(buffered_ids) - len(buffered_ids) % BLOCK_IDS
        self._stream.write(pack(buffered_ids[:flush_count], self._bits))
        self._pending = buffered_ids[flush_count:]

    def finish(self) -> None:
        self._stream.write(pack(self._pending, self._bits))
        data_size = self._stream.tell()
        offsets = np.append(
            np.arange(0, data_size, BLOCK_IDS * self._bits // 8), data_size
        ).astype("<u8")
        for table in (offsets, *self._documents):
            self._stream.write(table.tobytes())
        counts = (len(offsets) - 1, self.n_documents)
        self._stream.write(
            struct.pack(_FOOTER_FORMAT, MAGIC, self._bits, BLOCK_IDS, *counts)
        )


class TokenReader:
    """Random-access token file reader. Document ``i`` starts at token offset ``bounds[i]``."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        footer_size = struct.calcsize(_FOOTER_FORMAT)
        footer_offset = max(file.size() - footer_size, 0)
        footer = file.read_at(footer_size, footer_offset)
        if len(footer) < footer_size or not footer.startswith(MAGIC):
            raise ValueError("not a whole file of packed token ids")
        _, self.bits, self._block_ids, n_blocks, n_documents = struct.unpack(
            _FOOTER_FORMAT, footer
        )

        offsets_size = 8 * (n_blocks + 1)
        index_size = _DOCUMENT_DTYPE.itemsize * n_documents
        tables = file.read_at(
            offsets_size + index_size, footer_offset - offsets_size - index_size
        )
        self._offsets = np.frombuffer(tables[:offsets_size], "<u8")
        index = np.frombuffer(tables[offsets_size:], _DOCUMENT_DTYPE)
        self.doc_ids = pa.array(index["doc_id"].copy(), mask=~index["has_id"])
        self.bounds = np.append(0, index["end"])

    def read(self, start: int, stop: int) -> np.ndarray:
        """Read the token ids in ``[start, stop)``, fetching only the blocks that contain them."""
        if not 0 <= start <= stop <= self.bounds[-1]:
            raise IndexError(
                f"ids {start} to {stop} are not among the file's {self.bounds[-1]}"
            )
        first_block, offset_in_block = divmod(start, self._block_ids)
        start_byte = int(self._offsets[first_block])
        end_byte = int(self._offsets[-(-stop // self._block_ids)])
        packed = self._file.read_at(end_byte - start_byte, start_byte)
        return unpack(packed, self.bits, offset_in_block + stop - start)[
            offset_in_block:
        ]

    def document(self, doc_index: int) -> np.ndarray:
        return self.read(self.bounds[doc_index], self.bounds[doc_index + 1])
